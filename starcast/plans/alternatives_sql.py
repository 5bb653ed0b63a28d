"""Brute-force DuckDB reference query for exact movie neighbours. Learned models have no query."""

SIMILAR_MOVIES = """
WITH scores AS (
    SELECT user_id, movie_id, avg(rating) AS score
    FROM ratings WHERE rating IS NOT NULL GROUP BY ALL),
deviations AS (SELECT *, score - avg(score) OVER (PARTITION BY movie_id) AS deviation FROM scores),
varied AS MATERIALIZED (
    SELECT *, sum(deviation * deviation) OVER (PARTITION BY movie_id) AS squares FROM deviations
    QUALIFY squares >= 1e-9),
pairs AS (
    SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_common,
        sum(a.deviation * b.deviation) / sqrt(any_value(a.squares * b.squares)) AS similarity
    FROM varied a JOIN varied b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INT
        AS position,
    neighbor_id, similarity, n_common
FROM pairs WHERE n_common >= 5 AND similarity > 1e-9 QUALIFY position <= 10"""
