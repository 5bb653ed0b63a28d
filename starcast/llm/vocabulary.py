"""Corpus term counts and per-document sums of term values.

The vocabulary grows with the corpus, so it cannot be broadcast, and a few terms occur in nearly
every document, so a shuffle by term would be skewed. The join therefore has two parts. A bounded
head of the most frequent terms is broadcast and looked up map-side, and the tail, which has no hot
keys, goes through a shuffle join. The head size never affects the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, lit, log2

from starcast.llm.arrays import offsets_to_run_ids
from starcast.llm.tasks import (
    CHUNK_BYTES,
    document_id,
    map_chunks,
    broadcast_with_code,
    text_hash,
    sanitized_text,
)
from starcast.llm.words import Terms

Splitter = Callable[[pa.Array], Terms]

# Head size limit. A long term counts as one extra term for every `_BYTES_PER_TERM` bytes.
HEAD_TERMS = 1 << 18
_BYTES_PER_TERM = 128

# Larger chunks emit fewer duplicate terms overall.
_TERM_CHUNK_BYTES = 4 * CHUNK_BYTES


def count_terms(docs: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct `term` in the texts, as bytes, with its occurrence count `n`."""

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        terms = split(chunk["text"])
        yield terms.distinct, np.bincount(terms.codes, minlength=len(terms.distinct))

    texts = docs.select(sanitized_text())
    counts = map_chunks(texts, count_chunk, "term BINARY, n BIGINT", _TERM_CHUNK_BYTES)
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def select_most_frequent(
    counts: DataFrame, limit: int, size: Column | int = 1
) -> DataFrame:
    """Select the rows with the highest `n` whose total size is at most `limit`, without a sort."""
    bucket = floor(8 * log2("n"))
    histogram = counts.groupBy(bucket).agg(F.sum(lit(size))).collect()
    total = 0
    for bucket_id, bucket_size in sorted(histogram, reverse=True):
        total += bucket_size
        if total > limit:
            return counts.where(bucket > bucket_id)
    return counts


def sum_over_terms(
    docs: DataFrame,
    split: Splitter,
    vocabulary: DataFrame,
    head_terms: int = HEAD_TERMS,
) -> DataFrame:
    """Sum vocabulary values over each document's terms; out-of-vocabulary terms add nothing.

    `vocabulary` is a materialized table of `term`, its frequency `n` and numeric value columns. The
    result has one row per distinct `doc_id` and `text_hash`, with its input row count in `copies`.
    `n_bytes`, `n_terms` and the sums (as doubles) describe a single copy.
    """
    value_cols = [name for name in vocabulary.columns if name not in ("term", "n")]
    head = select_most_frequent(
        vocabulary, head_terms, expr(f"1 + length(term) DIV {_BYTES_PER_TERM}")
    )
    broadcast_head = broadcast_with_code(
        docs.sparkSession, head.select("term", *value_cols).toArrow().combine_chunks()
    )

    def split_head_and_tail(chunk: pa.RecordBatch) -> Iterator[list]:
        return _emit_head_and_tail_rows(
            chunk, split(chunk["text"]), broadcast_head.value
        )

    partials = map_chunks(
        docs.select(document_id(), text_hash(), sanitized_text()),
        split_head_and_tail,
        "doc_id BIGINT, text_hash BIGINT, term BINARY, frequency BIGINT, subtotals ARRAY<DOUBLE>",
        _TERM_CHUNK_BYTES,
    )
    subtotals = col("subtotals")
    copies = count("subtotals")
    sums = [
        (F.sum(coalesce(subtotals[i], col(name) * col("frequency"))) / copies).alias(
            name
        )
        for i, name in enumerate(value_cols, start=2)
    ]
    return (
        partials.join(vocabulary.drop("n"), "term", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            copies.alias("copies"),
            F.max(subtotals[0]).cast("long").alias("n_bytes"),
            F.max(subtotals[1]).cast("long").alias("n_terms"),
            *sums,
        )
    )


def _emit_head_and_tail_rows(
    chunk: pa.RecordBatch, terms: Terms, head: pa.Table
) -> Iterator[list]:
    """Yield a row per text with its sizes and head subtotals, then a row per text and tail term."""
    pairs, frequency = np.unique(
        offsets_to_run_ids(terms.offsets) << 32 | terms.codes, return_counts=True
    )
    text_idx = pairs >> 32
    term_codes = pairs & 0xFFFFFFFF
    head_idx = np.asarray(pc.index_in(terms.distinct, head["term"]).fill_null(-1))[
        term_codes
    ]
    subtotals = [np.asarray(pc.binary_length(chunk["text"])), np.diff(terms.offsets)]
    for column in head.columns[1:]:
        subtotals.append(
            np.bincount(
                text_idx, np.append(column, 0.0)[head_idx] * frequency, len(chunk)
            )
        )
    # Subtotal rows get salted join keys to avoid skew. The keys are invalid UTF-8, so match no term.
    salts = np.asarray(chunk["text_hash"]) + np.arange(len(chunk))
    salted_keys = [b"\xff" + salt.tobytes() for salt in salts]
    doc_keys = chunk.select(["doc_id", "text_hash"])
    yield [
        *doc_keys.columns,
        salted_keys,
        pa.nulls(len(chunk)),
        np.column_stack(subtotals).tolist(),
    ]
    tail_idx = np.flatnonzero(head_idx < 0)
    tail_terms = terms.distinct.take(term_codes[tail_idx])
    yield [
        *doc_keys.take(text_idx[tail_idx]).columns,
        tail_terms,
        frequency[tail_idx],
        pa.nulls(len(tail_idx)),
    ]
