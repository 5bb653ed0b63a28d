"""Line-level boilerplate classification, and document filtering by share of content.

A conditional random field (CRF) labels all lines of a text jointly, so ambiguous lines are resolved
by context: a heading between paragraphs is content, while the same words in a menu are not.
Training is weakly supervised and needs no annotated data. Heuristic rules label the unambiguous
lines, and the CRF is fitted to those labels.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from starcast.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    string_buffers,
    sum_runs,
)
from starcast.llm.crf import UNKNOWN, ChainModel, StatisticsFn
from starcast.llm.signals import (
    Lines,
    count_characters,
    count_repeat_words,
    count_stutters,
    safe_divide,
    split_lines,
)
from starcast.llm.tasks import (
    ddl_to_arrow_schema,
    document_id,
    apply_text_udf,
    map_chunks,
    sanitized_text,
)
from starcast.llm.words import WordSpans
from starcast.sources.scratch import materialize, temporary_scratch

# Prior weight of each line feature; positive values favour content. Symbols and stutters are
# normalised by word count; digits and excess capitals (beyond one per word) by character count. The
# last three features describe a line relative to its text. The labelling rules do not use them, so
# their weights are learned entirely from the data.
_PRIOR_WEIGHTS = {
    "bias": -1.5,
    "log_words": 1.1,
    "ends_sentence": 1.5,
    "symbols": -16.0,
    "capitals": -14.0,
    "digits": -3.0,
    "stutters": -9.0,
    "repeated": -8.0,
    "notice": -7.0,
    "first_line": 0.0,
    "last_line": 0.0,
    "relative_length": 0.0,
}
PRIOR_MODEL = ChainModel(np.array(list(_PRIOR_WEIGHTS.values())), 0.7 * np.eye(2))

# Phrases typical of legal notices and navigation. Only matched in lines of up to _MAX_NOTICE_WORDS.
_NOTICE_PATTERN = (
    "all rights reserved|copyright|©|(licensed|released|distributed) under|privacy policy"
    "|terms of (use|service)|uses? cookies|click here|read more|skip to|sign up|subscribe"
)
_MAX_NOTICE_WORDS = 25

# A line is considered garbled if any of these ratios is exceeded.
_GARBLED_THRESHOLDS = {"symbols": 0.3, "capitals": 0.4, "stutters": 0.5}

# Cap on the word count used for the line length features.
_LONG_LINE = 40

# Approximate minimum number of lines per task, to limit overhead as fitting makes several passes.
_LINES_PER_TASK = 1 << 17

_RESULT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,"
    " n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE,"
    " line_is_content ARRAY<BOOLEAN>, content STRING"
)


@temporary_scratch()
def fit_line_model(docs: DataFrame) -> ChainModel:
    """Fit the CRF to convergence, treating the lines of each text as one chain.

    Chains are deduplicated, so duplicate texts add no weight. Returns `PRIOR_MODEL` if there are
    no lines.
    """
    schema = "digest BINARY, features BINARY, hints BINARY"
    weakly_labelled = map_chunks(docs.select(sanitized_text()), _hinted_chains, schema)
    chains = materialize(weakly_labelled.distinct().drop("digest"))
    n_lines = chains.agg(zeroifnull(F.sum(length("hints")))).first()[0]
    chains = chains.coalesce(n_lines // _LINES_PER_TASK + 1)
    return (
        PRIOR_MODEL.refine_over(partial(_sum_over_chains, chains))
        if n_lines
        else PRIOR_MODEL
    )


def label_lines(
    docs: DataFrame,
    model: ChainModel,
    *,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, labels for its non-blank lines, `content` and filter result.

    Words are delimited by whitespace. `n_words`, `word_chars` and `n_symbols` count the words,
    their code points and their `#*$%&|<>` symbols. `n_dup_lines` counts duplicates of earlier
    lines, and `n_repeat_words` counts words in repeated trigrams. `base_failed` is set if a text
    has too few words or too many such repeats. Otherwise `kept` is set if its `content_share`,
    measured in word code points, is at least `min_content_share`.

    Null or empty texts have no words and are not kept. Long texts are not truncated, and label ties
    resolve to content. Rows are evaluated independently, including duplicates and rows without a
    `doc_id`. Empty input produces empty output, and other columns are ignored.
    """
    arrow_schema = ddl_to_arrow_schema(_RESULT_SCHEMA)

    def classify_texts(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        lines = split_lines(texts, words)
        n_repeat_words = count_repeat_words(words)
        features, char_counts = _extract_line_features(lines)
        labels = model.decode(_to_feature_matrix(features), lines.offsets)
        word_chars = sum_runs(char_counts["all"], lines.offsets)
        content_share = safe_divide(
            sum_runs(char_counts["all"] * labels, lines.offsets), word_chars
        )
        base_failed = (words.counts < min_words) | (
            100 * n_repeat_words > max_repeat_percent * words.counts
        )
        content_lines = list_array(
            lines.strings.filter(labels), lengths_to_offsets(labels)[lines.offsets]
        )
        columns = {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": sum_runs(char_counts["symbols"], lines.offsets),
            "n_dup_lines": sum_runs(lines.repeated, lines.offsets),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "line_is_content": list_array(labels, lines.offsets),
            "content": pc.binary_join(content_lines, "\n"),
        }
        return pa.record_batch(columns, schema=arrow_schema).to_struct_array()

    results = docs.select(
        document_id(), apply_text_udf(classify_texts, _RESULT_SCHEMA).alias("verdict")
    )
    return results.select("doc_id", "verdict.*")


def _extract_line_features(
    lines: Lines,
) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Return the features and character counts of each line."""
    words = WordSpans(lines.strings)
    char_counts = count_characters(words)
    is_short = words.counts <= _MAX_NOTICE_WORDS
    is_notice = np.zeros(len(is_short), bool)
    is_notice[is_short] = pc.match_substring_regex(
        lines.strings.filter(is_short), _NOTICE_PATTERN, ignore_case=True
    )
    last_bytes = words.data[(words.starts + words.lengths - 1)[words.offsets[1:] - 1]]
    text_idx = offsets_to_run_ids(lines.offsets)
    log_words = np.log1p(np.minimum(words.counts, _LONG_LINE))
    line_idx = np.arange(len(text_idx)) - lines.offsets[text_idx]
    n_lines = np.diff(lines.offsets)[text_idx]
    features = {
        "bias": np.ones(len(is_short)),
        "log_words": log_words,
        "ends_sentence": np.isin(last_bytes, list(b'.!?"')),
        "symbols": np.minimum(safe_divide(char_counts["symbols"], words.counts), 1),
        "capitals": safe_divide(
            np.maximum(char_counts["capitals"] - words.counts, 0), char_counts["all"]
        ),
        "digits": safe_divide(char_counts["digits"], char_counts["all"]),
        "stutters": safe_divide(count_stutters(words), words.counts),
        "repeated": lines.repeated,
        "notice": is_notice,
        "first_line": line_idx == 0,
        "last_line": line_idx == n_lines - 1,
        "relative_length": log_words
        - np.bincount(text_idx, log_words)[text_idx] / n_lines,
    }
    return features, char_counts


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _weak_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label obvious boilerplate 0, obvious prose 1, and all other lines `UNKNOWN`."""
    n_words = np.expm1(features["log_words"]).round()
    ends_sentence = features["ends_sentence"]
    is_garbled = np.any(
        [features[name] > threshold for name, threshold in _GARBLED_THRESHOLDS.items()],
        axis=0,
    )
    is_boilerplate = is_garbled | features["repeated"] | features["notice"]
    is_prose = (features["symbols"] < 0.1) & (n_words >= np.where(ends_sentence, 3, 12))
    return np.select([is_boilerplate, is_prose], [0, 1], UNKNOWN)


def _hinted_chains(chunk: pa.RecordBatch) -> Iterator[tuple]:
    lines = split_lines(chunk["text"], WordSpans(chunk["text"]))
    features, _ = _extract_line_features(lines)
    offsets = np.unique(lines.offsets)
    chains = pc.binary_join(list_array(lines.strings, offsets), "\n").cast(pa.binary())
    digests = [hashlib.sha256(chain).digest() for chain in chains.to_pylist()]
    packed_features = binary_array(
        _to_feature_matrix(features).ravel(), offsets * len(features)
    )
    yield digests, packed_features, binary_array(
        _weak_labels(features).astype(np.int8), offsets
    )


def _sum_over_chains(chains: DataFrame, measure: StatisticsFn) -> np.ndarray:
    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        weak_labels, offsets = string_buffers(batch["hints"])
        features = (
            string_buffers(batch["features"])[0]
            .view(np.float64)
            .reshape(len(weak_labels), -1)
        )
        return measure(features, weak_labels.view(np.int8), offsets)

    def sum_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_stats := [compute_batch_stats(batch) for batch in batches]:
            yield pa.record_batch({"sums": [np.sum(batch_stats, axis=0)]})

    partition_stats = chains.mapInArrow(
        sum_partition_stats, "sums ARRAY<DOUBLE>"
    ).collect()
    return np.sum([row.sums for row in partition_stats], axis=0)
