"""Bounded, reproducible samples of documents for fitting small classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from starcast.llm.tasks import document_id, sanitized_text
from starcast.sources.scratch import materialize


def sample_texts(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` candidates with the lowest `doc_id` hashes, joined to their `text`.

    Candidates are deduplicated. Each id yields one text even if several documents share it, and
    null ids are dropped.
    """
    id_hash = xxhash64("doc_id")
    # Pre-filter by hash so the final task's input stays near the limit at any table size.
    n_ids = candidates.agg(approx_count_distinct("doc_id")).first()[0]
    filtered_df = candidates.where(
        id_hash / 2.0**64 + 0.5 <= 2 * limit / max(n_ids, 1)
    ).distinct()
    sample_df = filtered_df.orderBy(id_hash, *candidates.columns).limit(limit)
    texts_df = docs.select(document_id(), sanitized_text()).join(
        broadcast(sample_df), "doc_id"
    )
    return materialize(
        texts_df.groupBy(candidates.columns).agg(F.min("text").alias("text"))
    )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` documents labelled 0 or 1 in `label_col`: `doc_id`, `label`, `text`."""
    labels_df = labels.select(document_id(), col(label_col).cast("int").alias("label"))
    valid_df = labels_df.where("label IN (0, 1)").join(
        docs.select(document_id()), "doc_id", "semi"
    )
    return sample_texts(docs, valid_df, limit)
