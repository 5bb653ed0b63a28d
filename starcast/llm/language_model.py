"""Language models that are trained on a corpus and assign a probability to each text."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log10, zeroifnull

from starcast.llm.arrays import (
    binary_array,
    run_start_mask,
    distinct,
    equal_run_slices,
    delta_encode,
    string_buffers,
    mix64,
    delta_decode,
)
from starcast.llm.contexts import (
    END_MARKER,
    HASH_BITS,
    NIBBLE_VALUES,
    ContextTable,
    split_segments,
    gram_keys,
    node_logits,
    rank_grams,
    segment_grams,
)
from starcast.llm.first_weights import (
    EVIDENCE_SCHEMA,
    context_evidence,
    learn_first_weights,
)
from starcast.llm.mixer import STEP_BYTES, Mixer
from starcast.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    document_id,
    map_batches,
    map_buckets,
    broadcast_with_code,
    group_sorted_batches,
    iter_text_chunks,
    text_hash,
    sanitized_text,
)
from starcast.llm.vocabulary import (
    HEAD_TERMS,
    count_terms,
    select_most_frequent,
    sum_over_terms,
)
from starcast.llm.words import Terms, WordSpans
from starcast.session import shuffle_partitions
from starcast.sources.scratch import materialize

# Each worker holds the broadcast head and one bucket in memory, at about 32 bytes per context.
HEAD_CONTEXTS = 1 << 20
_CONTEXTS_PER_BUCKET = 1 << 21

# Even a small table is split into up to this many buckets so that lookups run in parallel.
_BUSY_BUCKETS = 512

# Maximum mixer steps per segment, and maximum distinct n-grams per multi-segment work unit.
SEGMENT_STEPS = 1024
_MAX_GRAMS_PER_UNIT = 1 << 19

# Distinct n-grams a task buffers before flushing its counts, and n-grams per output batch.
_GRAMS_PER_MERGE = 1 << 21
_GRAMS_PER_BATCH = 1 << 16

# Each task distributes its units round-robin, offset by this stride from the previous task's start.
_PARTITION_STRIDE = 7919

_UNIT_SCHEMA = (
    "unit BIGINT, part INT, doc_id BIGINT, text_hash BIGINT, n_bytes BIGINT, segment BINARY,"
    " bucket INT, keys BINARY"
)
_RESPONSE_SCHEMA = "unit BIGINT, part INT, bucket INT, paths BINARY"
_SCORE_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, n_bytes BIGINT, log10_probability DOUBLE,"
    " bits_per_byte DOUBLE"
)

GramCounts = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContextMixingModel:
    """Hashed-context bit predictors, mixed online as described in `mixer`.

    `contexts` is a materialized table with the frequency `n` and `logits` of every `context` seen
    in training. It grows with the corpus, so only the most frequent rows (the head) are broadcast
    and the rest (the tail) are bucketed by hash. Scoring has three stages:

    1. Texts are materialized as bounded work units: many short texts, or one segment of a long one.
       Each unit requests the distinct keys missing from the head, in one packed request per bucket.
    2. The task that owns a bucket responds with one path per key, in request order.
    3. Units are co-partitioned with their responses and scored. The parts of a long text go through
       a single mixer in order.

    Each text's mixer is initialized with `first_weights`.
    """

    contexts: DataFrame
    first_weights: np.ndarray

    def score(
        self,
        docs: DataFrame,
        *,
        head_contexts: int = HEAD_CONTEXTS,
        segment_steps: int = SEGMENT_STEPS,
    ) -> DataFrame:
        """Return `doc_id`, `text_hash`, `n_bytes`, `log10_probability` and `bits_per_byte` per row.

        The end of a text is predicted as an extra byte, so null and empty texts have finite scores.
        Identical texts get identical scores, and every row is scored regardless of `doc_id` or
        length. Empty input returns an empty result, and other columns are ignored. `head_contexts`
        and `segment_steps` do not affect the scores.
        """
        spark = docs.sparkSession
        first_weights = self.first_weights
        head_rows = select_most_frequent(self.contexts, head_contexts).toArrow()
        head = broadcast_with_code(spark, _build_context_table(head_rows))
        n_partitions = shuffle_partitions(spark)
        n_tail = self.contexts.count() - len(head_rows)
        n_buckets = max(
            n_tail // _CONTEXTS_PER_BUCKET + 1, min(n_partitions, _BUSY_BUCKETS)
        )
        bucket_width = (1 << HASH_BITS) // n_buckets + 1
        tail = self.contexts.where(
            col("n") < (pc.min(head_rows["n"]).as_py() or math.inf)
        )
        tail = tail.selectExpr(
            "context", "logits", f"context DIV {bucket_width} AS bucket"
        )

        def build_units(batches: Batches) -> Iterator[list]:
            return _build_units_and_requests(
                batches, head.value, segment_steps * STEP_BYTES, bucket_width
            )

        def score_units(batches: Batches) -> Iterator[list]:
            return _score_units(batches, head.value, first_weights)

        texts = docs.select(document_id(), text_hash(), sanitized_text())
        units = materialize(
            map_batches(texts, build_units, _UNIT_SCHEMA), compression="zstd"
        )
        requests = units.where("bucket IS NOT NULL").select(
            "unit", "part", "bucket", "keys"
        )
        responses = map_buckets(
            tail, requests, n_buckets, _answer_requests, _RESPONSE_SCHEMA
        )
        partition_key = f"shiftright(unit, 32) * {_PARTITION_STRIDE} + unit % {1 << 32}"
        units_with_responses = (
            units.where("bucket IS NULL")
            .drop("keys")
            .unionByName(responses, allowMissingColumns=True)
            .repartitionById(
                n_partitions, expr(f"int(({partition_key}) % {n_partitions})")
            )
            .sortWithinPartitions("unit", "part", "bucket")
        )
        return map_batches(units_with_responses, score_units, _SCORE_SCHEMA)


def fit_context_mixing(docs: DataFrame) -> ContextMixingModel:
    """Count all contexts in the corpus, one row per context, and fit the initial mixer weights.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, the model
    predicts a probability of 0.5 for every bit.
    """
    n_partitions = shuffle_partitions(docs.sparkSession)

    def count_grams(batches: Batches) -> Iterator[tuple]:
        for grams, counts in _merge_counts_in_batches(_count_grams(batches)):
            # Co-locate n-grams that differ only in their first two bytes, as they share most keys.
            partition_ids = (mix64(grams >> 16) % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            groups = [order[run] for run in equal_run_slices(partition_ids[order])]
            yield (
                [partition_ids[group[0]] for group in groups],
                [delta_encode(grams[group]) for group in groups],
                [delta_encode(counts[group].cumsum()) for group in groups],
            )

    schema = "task INT, grams BINARY, running_counts BINARY"
    partial_counts = map_batches(docs.select(sanitized_text()), count_grams, schema)
    schema = "context BIGINT, value BIGINT, n BIGINT"
    value_counts = map_batches(
        partial_counts.repartitionById(n_partitions, "task"), _count_values, schema
    )
    pivot_exprs = [
        expr(f"sum(if(value = {value}, n, 0)) AS n{value}")
        for value in range(NIBBLE_VALUES)
    ]
    counts = value_counts.groupBy("context").agg(*pivot_exprs)
    schema = f"context BIGINT, n BIGINT, logits BINARY, {EVIDENCE_SCHEMA}"
    contexts = materialize(map_batches(counts, _context_logits, schema))
    return ContextMixingModel(
        contexts.select("context", "n", "logits"), learn_first_weights(contexts)
    )


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with add-one smoothing, used as a baseline for other models.

    Tokens are whitespace-delimited words with ASCII lowercasing, plus one end token per text.
    """

    counts: DataFrame
    n_ends: int
    n_tokens: int
    n_distinct: int

    def score(self, docs: DataFrame, *, head_terms: int = HEAD_TERMS) -> DataFrame:
        """Return `n_tokens`, `n_known` and `log10_probability` per (`doc_id`, `text_hash`) pair.

        A null or empty text consists of only the end token.
        """
        term_values = self.counts.withColumns(
            {"known": lit(1), "weight": log10(col("n") + 1)}
        )
        n_tokens = col("n_terms") + 1
        log_count_sum = col("weight") + math.log10(self.n_ends + 1)
        log_normalizer = math.log10(self.n_tokens + self.n_distinct + 1)
        return sum_over_terms(
            docs, _tokenize_lowercase, term_values, head_terms
        ).select(
            "doc_id",
            "text_hash",
            n_tokens.alias("n_tokens"),
            (col("known").cast("long") + int(self.n_ends > 0)).alias("n_known"),
            (log_count_sum - n_tokens * log_normalizer).alias("log10_probability"),
        )


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Fit a unigram model from the word counts of the corpus."""
    counts = materialize(count_terms(docs, _tokenize_lowercase))
    n_ends = docs.count()
    n_words, n_distinct = counts.agg(zeroifnull(F.sum("n")), count("*")).first()
    return UnigramModel(counts, n_ends, n_words + n_ends, n_distinct + (n_ends > 0))


def _count_grams(batches: Batches) -> GramCounts:
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        for _, _, segments in split_segments(chunk["text"], SEGMENT_STEPS * STEP_BYTES):
            yield np.unique(segment_grams(segments)[0], return_counts=True)


def _merge_counts_in_batches(tallies: GramCounts) -> GramCounts:
    """Merge partial counts, each sorted by n-gram, into fewer batches of bounded size."""
    buffer, n_buffered, n_merged = [], 0, 0
    for partial_counts in tallies:
        buffer.append(partial_counts)
        n_buffered += len(partial_counts[0])
        if n_buffered >= min(4 * n_merged, 2 * _GRAMS_PER_MERGE):
            buffer = [_merge_counts(buffer)]
            n_buffered = n_merged = len(buffer[0][0])
        if n_merged >= _GRAMS_PER_MERGE:
            yield buffer.pop()
            n_buffered = n_merged = 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    tallies: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*tallies))
    # The inputs are already sorted, so a stable sort only has to merge them.
    order = np.argsort(grams, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(grams[order]))
    return grams[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _count_values(batches: Batches) -> Iterator[tuple]:
    def decode_counts(
        grams: bytes, running_counts: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(delta_decode(running_counts).view(np.int64), prepend=0)
        return delta_decode(grams).view(np.int64), counts

    rows = (row for batch in batches for row in batch.drop_columns("task").to_pylist())
    for grams, counts in _merge_counts_in_batches(decode_counts(**row) for row in rows):
        for start in range(0, len(grams), _GRAMS_PER_BATCH):
            keys, key_indices = gram_keys(grams[start : start + _GRAMS_PER_BATCH])
            totals = np.zeros(len(keys), np.int64)
            increments = np.repeat(
                counts[start : start + _GRAMS_PER_BATCH], key_indices[0].size
            )
            np.add.at(totals, key_indices.ravel(), increments)
            yield keys // NIBBLE_VALUES, keys % NIBBLE_VALUES, totals


def _context_logits(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        counts = np.column_stack(batch.columns[1:])
        logits = binary_array(
            node_logits(counts), NIBBLE_VALUES * np.arange(len(batch) + 1)
        )
        evidence = context_evidence(np.asarray(batch["context"]), counts)
        yield batch["context"], counts.sum(1), logits, *evidence


def _build_context_table(rows: pa.Table) -> ContextTable:
    logits = string_buffers(rows["logits"].combine_chunks())[0].view(np.int8)
    return ContextTable(rows["context"].to_numpy(), logits)


def _build_units_and_requests(
    batches: Batches, head: ContextTable, segment_bytes: int, bucket_width: int
) -> Iterator[list]:
    """For each part of each unit, yield one row per segment, then one per requested bucket."""
    unit_id = TaskContext.get().partitionId() << 32
    for chunk in iter_text_chunks(batches, 4 * CHUNK_BYTES):
        metadata = chunk["doc_id"], chunk["text_hash"], pc.binary_length(chunk["text"])
        for text_indices, part, segments in split_segments(
            chunk["text"], segment_bytes
        ):
            for span, grams in _split_by_gram_limit(segments, slice(0, len(segments))):
                unit_id += part == 0
                n = span.stop - span.start
                unit_metadata = [column.take(text_indices[span]) for column in metadata]
                yield [
                    [unit_id] * n,
                    [part] * n,
                    *unit_metadata,
                    segments[span],
                    *[pa.nulls(n)] * 2,
                ]

                keys, _ = gram_keys(grams)
                missing_keys = distinct(keys[head.find(keys) < 0])
                bucket_ids = missing_keys // NIBBLE_VALUES // bucket_width
                requests = [
                    delta_encode(missing_keys[run])
                    for run in equal_run_slices(bucket_ids)
                ]
                n = len(requests)
                yield [
                    [unit_id] * n,
                    [part] * n,
                    *[pa.nulls(n)] * 4,
                    distinct(bucket_ids),
                    requests,
                ]


def _split_by_gram_limit(
    segments: pa.Array, span: slice
) -> Iterator[tuple[slice, np.ndarray]]:
    """Recursively bisect `span` to fit the n-gram limit, yielding (slice, distinct n-grams)."""
    grams = distinct(segment_grams(segments[span])[0])
    middle = (span.start + span.stop) // 2
    if len(grams) <= _MAX_GRAMS_PER_UNIT or middle == span.start:
        yield span, grams
    else:
        yield from _split_by_gram_limit(segments, slice(span.start, middle))
        yield from _split_by_gram_limit(segments, slice(middle, span.stop))


def _answer_requests(bucket: pa.RecordBatch, batches: Batches) -> Iterator[tuple]:
    table = _build_context_table(pa.table(bucket))
    for batch in batches:
        requests = (
            delta_decode(keys).view(np.int64) for keys in batch["keys"].to_pylist()
        )
        paths = [table.paths(keys, table.find(keys)).tobytes() for keys in requests]
        yield batch["unit"], batch["part"], batch["bucket"], paths


def _score_units(
    batches: Batches, head: ContextTable, first_weights: np.ndarray
) -> Iterator[list]:
    """Score units using their lookup responses. Input must be sorted by unit, part and bucket."""
    for (_, part), part_batches in group_sorted_batches(batches, "unit", "part"):
        rows = pa.concat_batches(part_batches)
        texts = rows.filter(rows["bucket"].is_null())
        responses = string_buffers(rows["paths"].drop_null())[0].view(np.uint32)
        if part == 0:
            mixer = Mixer(len(texts), first_weights)
        grams, offsets = segment_grams(texts["segment"])
        grams, codes = rank_grams(grams)
        mixer.code(_gram_paths(grams, head, responses), codes, offsets)
        if texts["segment"][0].as_py().endswith(END_MARKER):
            bits_per_byte = (
                mixer.nats / math.log(2) / (np.asarray(texts["n_bytes"]) + 1)
            )
            metadata = texts.select(["doc_id", "text_hash", "n_bytes"]).columns
            yield [*metadata, -mixer.nats / math.log(10), bits_per_byte]


def _gram_paths(
    grams: np.ndarray, head: ContextTable, responses: np.ndarray
) -> np.ndarray:
    """Return paths indexed by (n-gram, nibble, context order).

    `responses` holds the paths for keys missing from the head, in ascending key order.
    """
    keys, key_indices = gram_keys(grams)
    rows = head.find(keys)
    paths = head.paths(keys, rows)
    paths[rows < 0] = responses[np.unique(keys[rows < 0], return_inverse=True)[1]]
    return paths.take(key_indices)


def _tokenize_lowercase(texts: pa.Array) -> Terms:
    return WordSpans(pc.ascii_lower(texts)).terms()
