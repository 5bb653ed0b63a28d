"""DuckDB reference queries for the effect jobs.

The joint fit is omitted because it has no unique solution.
"""

from starcast.plans.inputs_sql import (
    NO_PENALTIES,
    TRAIN_CTE,
    chain,
    model_effects_sql,
    score_rows_sql,
    snap_to_zero_sql,
    week_sql,
)

_UNREGULARISED_CTES = f"{TRAIN_CTE}, {chain('plain', NO_PENALTIES, test=None)}"


def _effects_sql(model_name: str, key: str) -> str:
    return f"SELECT {key}, {snap_to_zero_sql('effect')} AS effect, n FROM {model_name}_{key}"


def _backfit_sql(n_passes: int) -> str:
    """Build the backfitting CTEs. Every row holds all four effects, and each step updates one."""
    initial_effects = ", ".join(f"0::DOUBLE AS {key}_effect" for key in NO_PENALTIES)
    ctes = [
        f"step_0 AS (SELECT *, rating - avg(rating) OVER () AS centred, {initial_effects} FROM train)"
    ]
    for step, key in enumerate(list(NO_PENALTIES) * n_passes, 1):
        other_effects = " - ".join(
            f"{other_key}_effect" for other_key in NO_PENALTIES if other_key != key
        )
        ctes.append(f"""
step_{step} AS MATERIALIZED (
    SELECT * REPLACE (sum(centred - {other_effects}) OVER own / (count(*) OVER own + 3) AS {key}_effect)
    FROM step_{step - 1} WINDOW own AS (PARTITION BY {key}))""")
    return ",".join([*ctes, f" backfitted AS (FROM step_{len(ctes) - 1})"])


GLOBAL_MEAN = "SELECT avg(rating) AS mu, count(rating) AS n FROM ratings"

WEEK_MEANS = f"WITH {TRAIN_CTE}, {chain('alone', {'week': [0]}, test=None)} {_effects_sql('alone', 'week')}"

SHRUNK_USER_MEANS = f"""
WITH {TRAIN_CTE}, {chain("alone", {"user_id": [3]}, test=None)} {_effects_sql("alone", "user_id")}"""

MOVIE_EFFECTS = f"WITH {_UNREGULARISED_CTES} {_effects_sql('plain', 'movie_id')}"

USER_EFFECTS = f"WITH {_UNREGULARISED_CTES} {_effects_sql('plain', 'user_id')}"

WEEK_EFFECTS = f"WITH {_UNREGULARISED_CTES} {_effects_sql('plain', 'week')}"

GENRE_EFFECTS = f"WITH {_UNREGULARISED_CTES} {_effects_sql('plain', 'genres')}"

RESIDUALS = f"""
WITH {_UNREGULARISED_CTES}
SELECT user_id, movie_id, rating, rated_at, {snap_to_zero_sql("raw")} AS fitted,
    {snap_to_zero_sql("rating - raw")} AS residual
FROM {score_rows_sql("train", "plain")}"""

EFFECT_HISTOGRAM = f"""
WITH {_UNREGULARISED_CTES},
effects AS (SELECT round(effect, 9) AS x FROM plain_movie_id),
extent AS (
    SELECT min(x) AS low, max(x) AS high, nullif(high - low, 0) / ceil(log2(count(*)) + 1) AS raw,
        pow(10, floor(log10(raw))) AS unit, round(raw / unit, 6) AS c,
        unit * CASE WHEN c <= 1.4 THEN 1 WHEN c <= 2.8 THEN 2 WHEN c <= 7 THEN 5 ELSE 10 END
            AS width,
        floor(round(low / width, 12))::INT AS lowest, ceil(round(high / width, 12))::INT AS highest
    FROM effects HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, coalesce(round((lowest + bin - 1) * width, 12), low) AS lower_break,
        coalesce(round((lowest + bin) * width, 12), low) AS upper_break
    FROM (SELECT *, unnest(generate_series(1, coalesce(highest - lowest, 1))) AS bin FROM extent))
SELECT *,
    (SELECT count(*) FROM effects WHERE x <= upper_break AND (x > lower_break OR bin = 1)) AS n
FROM bins"""

BEST_AND_WORST_MOVIES = f"""
WITH candidates AS (
    SELECT movie_id, rating - (SELECT avg(rating) FROM ratings) AS residual,
        unnest([0, 3])::DOUBLE AS penalty
    FROM ratings WHERE rating IS NOT NULL),
effects AS (
    SELECT penalty, movie_id, sum(residual) / (count(*) + penalty) AS effect, count(*) AS n,
        unnest(['best', 'worst']) AS side
    FROM candidates GROUP BY penalty, movie_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY penalty, side
        ORDER BY round(effect, 9) * if(side = 'best', -1, 1), n DESC, movie_id)::INT AS position
    FROM effects)
SELECT penalty, side, position, movie_id, title, {snap_to_zero_sql("effect")} AS effect, n
FROM ranked LEFT JOIN movies USING (movie_id) WHERE position <= 10"""

_ORDER_LINE_PENALTIES = {
    "l_partkey": [5],
    "l_suppkey": [7],
    "week": [20],
    "l_returnflag": [0],
}

ORDER_LINE_EFFECTS = f"""
WITH priced AS (
    SELECT *, {week_sql("epoch(l_shipdate)")} AS week FROM lineitem WHERE isfinite(l_extendedprice)),
{chain("prices", _ORDER_LINE_PENALTIES, "priced", None, "l_extendedprice")}
SELECT * EXCLUDE (penalty) FROM ({model_effects_sql("prices", list(_ORDER_LINE_PENALTIES), "1e-4")})"""

BACKFITTED_EFFECTS = f"WITH {TRAIN_CTE}, {_backfit_sql(5)}" + " UNION ALL".join(f"""
SELECT '{key}' AS stage, {key}::VARCHAR AS key_value,
    {snap_to_zero_sql(f"any_value({key}_effect)")} AS effect, count(*) AS n
FROM backfitted GROUP BY {key}""" for key in NO_PENALTIES)
