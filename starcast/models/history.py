"""Point-in-time features for each rating, for models that must avoid leakage from future data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, zeroifnull

from starcast.defaults import PENALTY
from starcast.functions.numeric import regularized_mean, snap_to_zero
from starcast.operators.running import with_earlier_sums
from starcast.sources.scratch import materialize
from starcast.sources.tables import RATING_COLUMNS


def build_point_in_time_features(
    ratings: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return rows with a rating and a timestamp, adding the point-in-time mean and effects.

    Features use only ratings from strictly earlier seconds; if there are none, the mean `mu` is
    null. `movie_effect` is the regularized mean deviation of the movie's `n_movie` prior ratings
    from this row's `mu`. `user_effect` is the regularized mean residual of the user's `n_user`
    prior ratings, each as of its own timestamp. Later ratings therefore never change a row.
    """
    rating, mu = col("rating"), col("mu")

    def with_prior_totals(
        df: DataFrame, count_col: str, value: Column, key: str | None = None
    ) -> DataFrame:
        return with_earlier_sums(
            df, "rated_at", {count_col: lit(1), "total": value}, key
        )

    def compute_effect(total: Column, count_col: str) -> Column:
        return zeroifnull(regularized_mean(total, col(count_col), penalty))

    valid_df = ratings.select(*RATING_COLUMNS).dropna(subset=["rating", "rated_at"])
    means = with_prior_totals(valid_df, "n", rating).select(
        *valid_df.columns, expr("try_divide(total, n) mu")
    )
    movie_features = with_prior_totals(
        materialize(means), "n_movie", rating, "movie_id"
    ).withColumn(
        "movie_effect", compute_effect(col("total") - col("n_movie") * mu, "n_movie")
    )
    residual = zeroifnull(rating - mu - col("movie_effect"))
    user_features = with_prior_totals(
        materialize(movie_features.drop("total")), "n_user", residual, "user_id"
    )
    return user_features.select(
        *means.columns,
        "n_movie",
        snap_to_zero(col("movie_effect")).alias("movie_effect"),
        "n_user",
        snap_to_zero(compute_effect(col("total"), "n_user")).alias("user_effect"),
    )
