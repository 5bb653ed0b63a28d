"""Jobs that prevent data leakage from overlapping splits and from future ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcast.functions.metrics import rmse
from starcast.models.history import build_point_in_time_features
from starcast.operators.overlap import (
    CLEAN,
    list_overlap_statuses,
    require_disjoint,
    with_overlap_status,
)
from starcast.operators.prepare import prepare_for_scoring, rated, with_week
from starcast.plans.inputs import RatingData
from starcast.sources.scratch import materialize, output_folder, temporary_scratch
from starcast.sources.tables import create_small_table
from starcast.sources.versions import new_version, publish, write_table
from starcast.workflows import train

_HOLDOUT_SETS = ("test", "validation")


@temporary_scratch()
def audit_holdout_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove leaked and duplicate user-movie pairs from the holdouts, retune and report RMSE.

    Writes `test`, `validation` and `quarantine` to a new version of `output`/sets, committed only
    if training, test and validation share no pair. `output`/model is tuned on the clean test set.
    Returns, per holdout and status, the row count `n` and the RMSE on the `n_covered` scored rows.
    """
    data = RatingData(spark, data_dir)
    output = output_folder(spark, output)
    train_ratings = rated(data.table("ratings"))
    holdouts = {name: rated(data.table(f"{name}_ratings")) for name in _HOLDOUT_SETS}
    flagged = materialize(with_overlap_status(train_ratings, holdouts))
    is_clean = col("status") == CLEAN
    with new_version(spark, f"{output}/sets") as path:

        def write_clean_holdout(name: str) -> DataFrame:
            clean_rows = flagged.where(is_clean & (col("holdout") == name))
            return write_table(clean_rows.drop("holdout", "status"), f"{path}/{name}")

        write_table(flagged.where(~is_clean), f"{path}/quarantine")
        require_disjoint([train_ratings, *map(write_clean_holdout, _HOLDOUT_SETS)])

    model = train(
        spark, data.path("ratings"), f"{path}/test", data.path("movies"), output
    )
    holdout_layout = prepare_for_scoring(
        with_week(flagged).drop("row_no", "rated_at"), data.genres()
    )
    scored = model.predict_covered(holdout_layout)
    rmse_expr = rmse(col("rating"), col("prediction"))
    group_keys = ("holdout", "status")
    row_counts = {
        row[:2]: row[2] for row in flagged.groupBy(*group_keys).count().collect()
    }
    metrics = {
        row[:2]: row[2:]
        for row in scored.groupBy(*group_keys).agg(count("*"), rmse_expr).collect()
    }
    return create_small_table(
        spark,
        [
            (*k, row_counts.get(k, 0), *metrics.get(k, (0, None)))
            for k in list_overlap_statuses(_HOLDOUT_SETS)
        ],
        "holdout STRING, status STRING, n BIGINT, n_covered BIGINT, rmse DOUBLE",
    )


@temporary_scratch()
def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each rating with the mean, movie effect and user effect from earlier ratings only."""
    features = build_point_in_time_features(
        RatingData(spark, data_dir).table("ratings")
    )
    return publish(features, f"{output_folder(spark, output)}/features")
