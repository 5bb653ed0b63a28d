"""Document quality scoring with an additive model over surface-level text features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from starcast.llm.additive import AdditiveModel, fit_additive
from starcast.llm.arrays import sum_runs
from starcast.llm.samples import sample_labelled
from starcast.llm.signals import (
    count_characters,
    count_distinct_words,
    count_repeat_words,
    count_stutters,
    safe_divide,
    split_lines,
)
from starcast.llm.tasks import document_id, apply_text_udf, map_chunks
from starcast.llm.words import WordSpans
from starcast.sources.scratch import temporary_scratch

_CHARACTER_FEATURES = (
    "letters",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "exclamations",
    "other",
)
_WORD_FEATURES = (
    "word_length",
    "short_words",
    "distinct_words",
    "repeat_words",
    "stutters",
)
FEATURES = (
    *_CHARACTER_FEATURES,
    *_WORD_FEATURES,
    "repeated_lines",
    "words_per_line",
    "words",
)

_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier backed by lookup tables over `FEATURES`, which depend only on the text."""

    tables: AdditiveModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its text is of good quality.

        Null texts are scored as empty texts, whose features are all zero. Long texts are not
        truncated. Identical texts get identical scores, including in duplicate rows and rows without
        a `doc_id`. Empty input produces empty output, and other columns are ignored.
        """
        return docs.select(document_id(), self._score().alias("score"))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return docs.where(self._score() >= threshold)

    def _score(self) -> Column:
        model = self.tables

        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(model.predict(_extract_features(texts)))

        return apply_text_udf(score_quality, "double")


@temporary_scratch()
def fit_quality(
    docs: DataFrame, labels: DataFrame, *, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model that predicts `labels.quality`, using at most `sample_size` labelled documents.

    Labels that are null or match no document are dropped, and duplicates count once. If only one
    class is present, the model always predicts it. With no labels, every text is classified as good.
    """
    schema = "doc_id BIGINT, label INT, " + ", ".join(
        f"{name} DOUBLE" for name in FEATURES
    )
    sample = sample_labelled(docs, labels, "quality", sample_size)
    training_data = map_chunks(sample, _training_rows, schema).toArrow()
    training_data = training_data.sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )
    features = np.column_stack([training_data[name].to_numpy() for name in FEATURES])
    return QualityModel(fit_additive(features, training_data["label"].to_numpy()))


def _training_rows(chunk: pa.RecordBatch) -> Iterator[tuple]:
    yield chunk["doc_id"], chunk["label"], *_extract_features(chunk["text"]).T


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = WordSpans(texts)
    char_counts = count_characters(words)
    lines = split_lines(texts, words)
    word_feature_counts = {
        "word_length": char_counts["all"],
        "short_words": sum_runs(words.lengths <= _SHORT_WORD_BYTES, words.offsets),
        "distinct_words": count_distinct_words(words),
        "repeat_words": count_repeat_words(words),
        "stutters": count_stutters(words),
    }
    features = {
        **{
            name: safe_divide(char_counts[name], char_counts["all"])
            for name in _CHARACTER_FEATURES
        },
        **{
            name: safe_divide(counts, words.counts)
            for name, counts in word_feature_counts.items()
        },
        "repeated_lines": safe_divide(
            sum_runs(lines.repeated, lines.offsets), np.diff(lines.offsets)
        ),
        "words_per_line": safe_divide(words.counts, np.diff(lines.offsets)),
        "words": words.counts,
    }
    return np.column_stack([features[name] for name in FEATURES])
