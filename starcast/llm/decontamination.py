"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of three-word shingles. A passage missing at most k of them
must contain one of the first k + 1 in any fixed order, so only that prefix is joined, ordered by
ascending corpus frequency. For full containment, the prefix is just the rarest shingle. Where a
document contains a prefix shingle, length and position filters prune impossible matches, and the
remaining candidate passages are verified against the window word by word.

Neither table is broadcast unless it is small enough. Size-bounded Bloom filters drop nearly all
corpus shingles before the shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    zeroifnull,
)

from starcast.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from starcast.llm.bloom import BloomFilter, build_bloom_filter
from starcast.llm.tasks import (
    document_id,
    map_chunks,
    broadcast_with_code,
    sanitized_text,
)
from starcast.llm.words import NOT_ALPHANUMERIC, WordSpans
from starcast.operators.lookup import lookup
from starcast.sources.scratch import materialize

_SHINGLE_SIZE = 3
_PASSAGES_PER_BATCH = 10_000
_WINDOW_SCHEMA = "item_id STRING, words ARRAY<BINARY>, shingles ARRAY<BIGINT>"
_PROBE_SCHEMA = (
    "doc_id BIGINT, digest BINARY, n_words BIGINT,"
    " shingle BIGINT, position INT, context_start INT, context ARRAY<BINARY>"
)

# Count the window's shingles that do not match the passage at the same position.
_MISSING_SHINGLES_SQL = f"""size(filter(
    sequence(1, size(words) - {_SHINGLE_SIZE - 1}),
    i -> slice(passage, i, {_SHINGLE_SIZE}) != slice(words, i, {_SHINGLE_SIZE})))"""

# Count the words covered by sorted spans, without double-counting overlaps.
_COVERED_WORDS_SQL = """aggregate(
    spans,
    named_struct('words', 0L, 'end', 0),
    (seen, span) -> named_struct(
        'words', seen.words + greatest(span.end - greatest(span.start, seen.end), 0),
        'end', greatest(span.end, seen.end)),
    seen -> seen.words)"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is any `window` consecutive words of an item, or the whole item if it is shorter. A
    passage matches if it has at least `containment_percent` of the window's shingles at the same
    positions. A text is contaminated if it has matches and they cover at least `min_percent` of
    its words.
    """

    window: int = 13
    containment_percent: int = 100
    min_percent: int = 5

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 < self.containment_percent <= 100:
            raise ValueError(
                "A window needs a word, and a containment above 0 and up to 100"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` for each row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. `spans` holds
    the `start` and `end` word offsets of every window match, `n_hit` counts the words they cover,
    and `item_ids` lists the matched items, sorted as strings. Thresholds are inclusive.

    Null and empty texts in either table have no words, and long texts are not truncated. An item
    with a null id counts towards `n_hit` but is omitted from `item_ids`, and a repeated id is
    listed once. Duplicate documents, and those with a duplicate or missing `doc_id`, each get their
    own row. An empty benchmark matches nothing, empty `docs` returns no rows, and other columns
    are ignored.
    """
    doc_stats, matches = _find_matches(docs, benchmark, rule)
    return (
        lookup(doc_stats, matches.drop("n_words"), "digest")
        .select(
            "doc_id",
            "n_words",
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("spans", array()).alias("spans"),
        )
        .withColumn("contaminated", _is_contaminated(rule))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, rule)
    contaminated = materialize(
        matches.where(_is_contaminated(rule)).select("digest", "n_hit")
    )
    keyed_docs = docs.select(struct("*").alias("row"), document_id(), _digest())
    return (
        lookup(keyed_docs, contaminated, "digest")
        .where("n_hit IS NULL")
        .select("row.*")
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    return (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.min_percent * col("n_words")
    )


def _digest() -> Column:
    return substring(unhex(sha2(sanitized_text(), 256)), 1, 16).alias("digest")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and word count, and the matches aggregated per distinct text."""
    windows = materialize(_build_item_windows(benchmark, rule.window))
    shingle_size = least(F.size("words"), lit(_SHINGLE_SIZE))
    shingle_sizes = [
        size for (size,) in windows.select(shingle_size).distinct().collect()
    ]
    prefixes = materialize(
        _build_prefixes(windows, docs, shingle_sizes, rule.containment_percent)
    )
    probes = materialize(
        _probe_documents(
            docs, build_bloom_filter(prefixes, "shingle"), shingle_sizes, rule.window
        )
    )
    occurrences = (
        lookup(probes.where("shingle IS NOT NULL"), prefixes, "shingle")
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(words) AS end"
        )
        .where("size(words) <= n_words AND start >= 0 AND end <= n_words")
        .withColumn("first", expr("greatest(start - context_start, 0) + 1"))
        .withColumn("passage", F.slice("context", col("first"), F.size("words")))
        .where(
            f"passage = words OR may_lack > 0 AND {_MISSING_SHINGLES_SQL} <= may_lack"
        )
    )
    matches = occurrences.groupBy("digest", "n_words").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
    )
    doc_stats = probes.where("shingle IS NULL").select("doc_id", "digest", "n_words")
    return doc_stats, materialize(matches.withColumn("n_hit", expr(_COVERED_WORDS_SQL)))


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def extract_windows(chunk: pa.RecordBatch) -> Iterator[tuple]:
        words = _tokenize(chunk)
        shingle_starts, hashes = words.shingles(min(_SHINGLE_SIZE, window_size))
        for window_starts in _iter_batches(words.shingles(window_size)[0]):
            lengths = np.minimum(words.counts[words.text[window_starts]], window_size)
            counts = np.maximum(lengths - _SHINGLE_SIZE + 1, 1)
            shingles = hashes.view(np.int64)[
                concat_ranges(np.searchsorted(shingle_starts, window_starts), counts)
            ]
            item_ids = chunk["item_id"].take(words.text[window_starts])
            yield item_ids, _extract_passages(
                words, window_starts, lengths
            ), list_array(shingles, lengths_to_offsets(counts))

    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), sanitized_text()
    )
    return map_chunks(items, extract_windows, _WINDOW_SCHEMA)


def _build_prefixes(
    windows: DataFrame,
    docs: DataFrame,
    shingle_sizes: list[int],
    containment_percent: int,
) -> DataFrame:
    """Return one row per window and prefix `shingle` found in the corpus, with its `offset`."""
    shingles = windows.selectExpr(
        "item_id", "words", "posexplode(shingles) AS (offset, shingle)"
    )
    broadcast_filter = broadcast_with_code(
        docs.sparkSession, build_bloom_filter(shingles, "shingle")
    )

    def count_shingles(chunk: pa.RecordBatch) -> Iterator[tuple]:
        yield np.unique(
            _find(_tokenize(chunk), broadcast_filter.value, shingle_sizes)[1],
            return_counts=True,
        )

    partial_counts = map_chunks(
        docs.select(sanitized_text()), count_shingles, "shingle BIGINT, n BIGINT"
    )
    by_frequency = sort_array(collect_set(struct(zeroifnull("n"), "shingle", "offset")))
    prefix_expr = "inline(slice(ordered, 1, may_lack + 1)) AS (n, shingle, offset)"
    return (
        shingles.join(
            partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")),
            "shingle",
            "left",
        )
        .groupBy("item_id", "words")
        .agg(by_frequency.alias("ordered"))
        .withColumn(
            "may_lack",
            expr(f"int(size(ordered) * {100 - containment_percent} DIV 100)"),
        )
        .selectExpr("item_id", "words", "may_lack", prefix_expr)
        .where("n > 0")
    )


def _probe_documents(
    docs: DataFrame,
    prefix_filter: BloomFilter,
    shingle_sizes: list[int],
    window_size: int,
) -> DataFrame:
    """Return one row per document, plus one per candidate prefix shingle with its context words."""
    broadcast_filter = broadcast_with_code(docs.sparkSession, prefix_filter)

    def probe_chunk(chunk: pa.RecordBatch) -> Iterator[tuple]:
        words = _tokenize(chunk)
        doc_stats = chunk.select(["doc_id", "digest"]).append_column(
            "n_words", pa.array(words.counts)
        )
        yield *doc_stats.columns, *[pa.nulls(len(chunk))] * 4
        shingle_starts, hashes = _find(words, broadcast_filter.value, shingle_sizes)
        for batch in _iter_batches(np.arange(len(shingle_starts))):
            doc_indices = words.text[shingle_starts[batch]]
            position = shingle_starts[batch] - words.offsets[doc_indices]
            context_start = np.maximum(
                position - max(window_size - _SHINGLE_SIZE, 0), 0
            )
            lengths = (
                np.minimum(position + window_size, words.counts[doc_indices])
                - context_start
            )
            context = _extract_passages(
                words, words.offsets[doc_indices] + context_start, lengths
            )
            yield *doc_stats.take(doc_indices).columns, hashes[
                batch
            ], position, context_start, context

    return map_chunks(
        docs.select(document_id(), _digest(), sanitized_text()),
        probe_chunk,
        _PROBE_SCHEMA,
    )


def _tokenize(chunk: pa.RecordBatch) -> WordSpans:
    return WordSpans(pc.ascii_lower(chunk["text"]), NOT_ALPHANUMERIC)


def _find(
    words: WordSpans, bloom_filter: BloomFilter, shingle_sizes: list[int]
) -> np.ndarray:
    """Return the start indices and hashes of shingles of the given sizes that pass the filter."""
    candidates = [np.zeros((2, 0), np.int64)]
    for size in shingle_sizes:
        starts, hashes = words.shingles(size)
        passing = bloom_filter.passing(hashes.view(np.int64))
        candidates.append(np.array([starts[passing], hashes.view(np.int64)[passing]]))
    return np.concatenate(candidates, axis=1)


def _extract_passages(
    words: WordSpans, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return list_array(
        words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )


def _iter_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(values), _PASSAGES_PER_BATCH):
        yield values[start : start + _PASSAGES_PER_BATCH]
