"""Top-N recommendations from the additive model, and their hit rate and recall."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from starcast.functions.numeric import clamp, double
from starcast.models.effects import EffectModel
from starcast.operators.lookup import lookup, lookup_all
from starcast.operators.numbering import (
    take_top_n_per_group,
    add_row_numbers,
    repeat_rows,
)
from starcast.sources.scratch import materialize


def recommend_unrated_movies(
    model: EffectModel, train: DataFrame, catalogue: DataFrame, n: int = 10
) -> DataFrame:
    """Return, for each user in the training data, the top `n` catalogue movies they have not rated.

    The model orders movies identically for all users, so they are ranked once. A user who has rated
    `k` movies has `n` unrated ones within the first `n + k` ranks, and needs only one extra rank per
    rated movie in that range. This bound is exact and keeps the work linear in the number of ratings.
    """
    effects = {stage.key: stage.effects for stage in model.stages}
    users = effects["user_id"]
    max_rank = n + (users.agg(F.max("n")).first()[0] or 0)
    all_ranks = _rank_movies(effects["movie_id"], effects["genres"], catalogue)
    ranking = materialize(all_ranks.where(col("rank") <= max_rank))

    tables = {"movie_id": ranking.drop("appeal"), "user_id": users.drop("effect")}
    ranked_df = lookup_all(train.select("user_id", "movie_id"), tables)
    rated_in_range = (
        ranked_df.where(col("rank") <= col("n") + n)
        .select("user_id", "rank")
        .distinct()
    )
    rated_ranks = materialize(rated_in_range)

    skip_counts = rated_ranks.groupBy("user_id").agg(count("*").alias("skips"))
    depth = (coalesce("skips", lit(0)) + n).alias("depth")
    user_depths = materialize(
        users.join(skip_counts, "user_id", "left").select("user_id", "effect", depth)
    )
    candidates = repeat_rows(user_depths, "depth", "rank").join(
        rated_ranks, ["user_id", "rank"], "anti"
    )
    top_candidates = materialize(
        take_top_n_per_group(candidates, "user_id", ["rank"], n)
    )

    prediction = clamp(double(model.mu) + col("appeal") + col("effect"), *model.bounds)
    return (
        lookup(top_candidates, ranking, "rank")
        .where(col("movie_id").isNotNull())
        .select("user_id", "position", "movie_id", prediction.alias("prediction"))
    )


def compute_hit_rates(
    recommendations: DataFrame, liked: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Compute hit counts, hit rate and mean recall of liked movies at each `cutoff` from 1 to `n`.

    Each liked (user, movie) pair counts once, whether or not it could be recommended. Users with a
    liked movie are evaluated if they appear in `users`, and otherwise counted as cold-start users.
    """
    join_keys = ["user_id", "movie_id"]
    user_hits = (
        liked.select(join_keys)
        .distinct()
        .join(recommendations, join_keys, "left")
        .groupBy("user_id")
        .agg(count("*").alias("n_liked"), collect_list("position").alias("positions"))
        .join(users.selectExpr("user_id", "true AS judged"), "user_id", "left")
    )

    def build_metrics(cutoff: int) -> Column:
        is_evaluated = col("judged")
        hits = when(
            is_evaluated,
            size(F.filter("positions", lambda position: position <= cutoff)),
        )
        return struct(
            lit(cutoff).alias("cutoff"),
            count(is_evaluated).alias("n_users"),
            count_if(is_evaluated.isNull()).alias("n_cold_users"),
            zeroifnull(F.sum(when(is_evaluated, col("n_liked")))).alias("n_liked"),
            zeroifnull(F.sum(hits)).alias("n_hits"),
            count_if(hits > 0).alias("n_users_hit"),
            avg((hits > 0).cast("int")).alias("hit_rate"),
            avg(hits / col("n_liked")).alias("mean_recall"),
        )

    cutoff_metrics = array(*map(build_metrics, range(1, n + 1))).alias("cutoffs")
    return user_hits.agg(cutoff_metrics).select(inline("cutoffs"))


def _rank_movies(
    movies: DataFrame, genres: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Rank catalogue movies by `appeal`, the sum of the movie and genre effects."""
    matched_df = movies.join(catalogue.select("movie_id", "genres"), "movie_id")
    effects_df = lookup(
        matched_df,
        genres.select("genres", col("effect").alias("genre_effect")),
        "genres",
    )
    scored_df = effects_df.select(
        "movie_id", (col("effect") + col("genre_effect")).alias("appeal")
    )
    return add_row_numbers(scored_df, [F.round("appeal", 9).desc(), "movie_id"], "rank")
