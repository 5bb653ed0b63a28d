"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Both
classifiers are trained on the labelled documents in that directory, so training is independent of
upstream filtering.

The four filter stages preserve all input columns, regardless of column names or nulls. Every stage
treats null text as empty, processes long texts without truncation, and returns an empty result for
empty input. Duplicate rows are kept or dropped together, except in deduplication, which keeps one.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import jobs
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.jaccard import drop_near_duplicates
from starcast.sources.scratch import output_folder, temporary_scratch
from starcast.sources.tables import read_table
from starcast.sources.versions import publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score at or above the threshold."""
    return jobs.quality_model(spark, sf_dir).keep_good(docs, jobs.SCORE_THRESHOLD)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score at or above the threshold."""
    return jobs.toxicity_model(spark, sf_dir).drop_toxic(docs, jobs.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write training sequences to `output`/sequences and return a manifest of their segments."""
    return jobs.store_sequences(docs, f"{output_folder(spark, output)}/sequences")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, publishing each result under `output` and reading it back."""
    output_dir = output_folder(spark, output)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        options = {"output": output_dir} if stage is pack else {}
        with temporary_scratch():
            docs = publish(
                stage(spark, docs, sf_dir, **options), f"{output_dir}/{name}"
            )
    return docs
