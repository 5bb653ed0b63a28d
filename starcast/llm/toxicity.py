"""Document toxicity scoring based on abusive clauses matched by a grammar."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, lit, pmod, xxhash64

from starcast.llm.arrays import run_start_mask, list_array, logistic, translate
from starcast.llm.grammar import HARM, INSULT, PAUSE, Transducer, build_abuse_grammar
from starcast.llm.jaccard import jaccard_join
from starcast.llm.lexicon import Lexicon, learn_lexicons, split_words
from starcast.llm.samples import sample_labelled
from starcast.llm.tasks import document_id, apply_text_udf, map_chunks
from starcast.sources.scratch import materialize, temporary_scratch

_IS_CLAUSE_DELIMITER = np.isin(np.arange(256), list(b".!?;\n"))
_RESULT_SCHEMA = (
    "score DOUBLE, clauses ARRAY<STRUCT<start: BIGINT, end: BIGINT, weight: DOUBLE>>"
)

# Prior coefficients: the intercept (log-odds of a text with no matches), then the coefficients for
# the log of the total clause weight and the log of the clause weight per hundred words.
_PRIOR = (-4.0, 2.0, 2.0)
_PRIOR_STRENGTH = 0.5
_CALIBRATION_STEPS = 500

# Smooths the word count in the density feature, so one weak match cannot dominate a short text.
_DENSITY_WORDS = 20

_NUM_FOLDS = 4

# Weights are rounded up to multiples of 1 / this value, so their sums are exact in any order.
_WEIGHT_RESOLUTION = 1 << 28


class _ClauseMatches(NamedTuple):
    """Text index, byte span and weight of each matched clause, plus each text's word count."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    weights: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients for clause features. The defaults need no labels."""

    lexicon: Lexicon = Lexicon({})
    coefficients: tuple[float, ...] = _PRIOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, toxicity probability `score` and matched `clauses`.

        Each clause has `start` and `end` offsets into the text's UTF-8 bytes, and a `weight`.
        A null or empty text has no clauses and scores like any text without matches; long texts are
        not truncated. Identical texts get identical scores, even in duplicate rows or rows without
        a `doc_id`. Empty input gives empty output, and other columns are ignored.
        """
        results = docs.select(document_id(), self._verdict().alias("verdict"))
        return results.select("doc_id", "verdict.*")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below `threshold`, keeping all columns."""
        return docs.where(self._verdict()["score"] < threshold)

    def _verdict(self) -> Column:
        grammar = build_abuse_grammar()
        lexicon = self.lexicon
        coefficients = self.coefficients

        def score_toxicity(texts: pa.Array) -> pa.Array:
            matches = _match_clauses(texts, lexicon, grammar)
            spans = pa.StructArray.from_arrays(matches[1:4], ["start", "end", "weight"])
            clauses = list_array(
                spans, np.searchsorted(matches.text, np.arange(len(texts) + 1))
            )
            scores = logistic((_extract_features(matches) * coefficients).sum(axis=1))
            return pa.StructArray.from_arrays([scores, clauses], ["score", "clauses"])

        return apply_text_udf(score_toxicity, _RESULT_SCHEMA)


@temporary_scratch()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, sample_size: int = 30_000
) -> ToxicityModel:
    """Fit an insult lexicon and coefficients to `labels.toxic` on up to `sample_size` documents.

    All sampled documents are used, weighted by `assign_weights_and_folds`. Calibration is
    out-of-fold: each document is matched with a lexicon learned without it or its duplicates. Null
    labels and labels with no matching document are dropped. With no labels, returns the default model.
    """
    sample = assign_weights_and_folds(
        sample_labelled(docs, labels, "toxic", sample_size)
    )
    *fold_lexicons, lexicon = learn_lexicons(sample, _NUM_FOLDS)
    grammar = build_abuse_grammar()

    def extract_out_of_fold_features(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for fold, fold_lexicon in enumerate(fold_lexicons):
            holdout = chunk.filter(np.asarray(chunk["fold"]) == fold)
            features = _extract_features(
                _match_clauses(holdout["text"], fold_lexicon, grammar)
            )
            yield holdout["doc_id"], holdout["label"], holdout["weight"], *features.T

    schema = "doc_id BIGINT, label INT, weight DOUBLE, one DOUBLE, total DOUBLE, density DOUBLE"
    rows = (
        map_chunks(sample, extract_out_of_fold_features, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    _, label, weight, *features = (column.to_numpy() for column in rows.columns)
    return ToxicityModel(lexicon, _calibrate(np.column_stack(features), label, weight))


def assign_weights_and_folds(sample: DataFrame) -> DataFrame:
    """Add `weight` and `fold` to a bounded sample, based on each row's `jaccard_join` component.

    Duplicates and near-duplicates share a fold and a total weight of 1. Otherwise every rare word in
    a heavily duplicated toxic text would be learned as an insult. Unique texts keep full weight.
    """
    components = jaccard_join(sample, count_links=False).select(
        "doc_id", "component_id"
    )
    members = materialize(components.groupBy("doc_id", "component_id").count())
    weight_units = ceil(_WEIGHT_RESOLUTION / F.sum("count"))
    weights = members.groupBy("component_id").agg(
        (weight_units / _WEIGHT_RESOLUTION).alias("weight")
    )
    fold = pmod(xxhash64("component_id"), lit(_NUM_FOLDS)).alias("fold")
    assignments = members.join(broadcast(weights), "component_id").select(
        "doc_id", "weight", fold
    )
    return sample.join(broadcast(materialize(assignments)), "doc_id")


def _match_clauses(
    texts: pa.Array, lexicon: Lexicon, grammar: Transducer
) -> _ClauseMatches:
    """Run the grammar over each clause that contains an insult or harm trigger word."""
    words, terms = split_words(texts)
    roles, strengths = (
        values[terms.codes] for values in lexicon.look_up(terms.distinct)
    )
    is_boundary = np.append(run_start_mask(words.text), True)
    is_boundary[
        np.searchsorted(
            words.starts, np.flatnonzero(translate(words.data, _IS_CLAUSE_DELIMITER))
        )
    ] = True
    bounds = np.flatnonzero(is_boundary)
    triggers = np.flatnonzero((roles == INSULT) | (roles == HARM))
    next_bound_idx = np.unique(np.searchsorted(bounds, triggers, "right"))
    start_word = bounds[next_bound_idx - 1]
    end_word = bounds[next_bound_idx]
    # Pass each comma to the grammar as a PAUSE token before the next word.
    pauses = np.searchsorted(words.starts, np.flatnonzero(words.data == ord(",")))
    roles, strengths = np.insert(roles, pauses, PAUSE), np.insert(strengths, pauses, 0)
    spans = zip(
        *(bound + np.searchsorted(pauses, bound) for bound in (start_word, end_word))
    )
    weights = [
        grammar.weigh(roles[start:end].tolist(), strengths[start:end])
        for start, end in spans
    ]
    text_idx = words.text[start_word]
    starts = words.starts[start_word]
    ends = words.starts[end_word - 1] + words.lengths[end_word - 1]
    text_starts = words.bounds[text_idx]
    return _ClauseMatches(
        text_idx,
        starts - text_starts,
        ends - text_starts,
        np.array(weights, float),
        words.counts,
    )


def _extract_features(clauses: _ClauseMatches) -> np.ndarray:
    """Return one feature row per text: intercept, log total clause weight and log density."""
    total = np.bincount(clauses.text, clauses.weights, len(clauses.n_words))
    density = 100 * total / (clauses.n_words + _DENSITY_WORDS)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(density)])


def _calibrate(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression shrunk towards the prior, using a quadratic bound for stable steps."""
    coefficients = np.array(_PRIOR)
    penalty = _PRIOR_STRENGTH * np.eye(len(_PRIOR))
    rhs = features.T @ (weights * (labels - 0.5)) + penalty @ _PRIOR
    for _ in range(_CALIBRATION_STEPS):
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        curvatures = weights * np.tanh(margins / 2) / (2 * margins)
        coefficients = np.linalg.solve(
            (features.T * curvatures) @ features + penalty, rhs
        )
    return tuple(coefficients.tolist())
