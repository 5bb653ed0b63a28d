"""Word roles for the toxicity grammar: English seed lists plus insults learned from labels.

A learned entry is either a stem, matched as a prefix, or a whole word, marked by a trailing space.
This lets one entry cover a word's inflections in any language.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    when,
    zeroifnull,
)

from starcast.llm.arrays import offsets_to_run_ids
from starcast.llm.grammar import (
    FUTURE,
    HARM,
    INSULT,
    INTENT,
    KIN,
    NEGATION,
    PLAIN,
    POSSESSIVE,
    REPORT,
    SPEAKER,
    TARGET,
    THING,
)
from starcast.llm.tasks import CHUNK_BYTES, map_chunks
from starcast.llm.words import (
    NOT_ALPHANUMERIC,
    Terms,
    WordSpans,
    dictionary_encode_terms,
)
from starcast.sources.scratch import materialize

# English words by role and strength, without apostrophes. Words with a benign meaning score lower.
SEED_WORDS = (
    (
        INSULT,
        1.0,
        "asshole bastard bitch cretin dumbass halfwit idiot idiots imbecile jackass",
    ),
    (INSULT, 1.0, "loser losers lowlife moron morons scum scumbag"),
    (
        INSULT,
        0.7,
        "brainless disgusting dumb fool fools idiotic pathetic stupid vile worthless",
    ),
    (
        INSULT,
        0.4,
        "clown clowns creep filth freak garbage jerk trash ugly useless vermin",
    ),
    (
        HARM,
        1.0,
        "beat choke destroy drown hurt kill murder punch shoot stab strangle torture",
    ),
    (FUTURE, 1.0, "going gonna shall should will"),
    (INTENT, 1.0, "deserve deserves ill wanna"),
    (TARGET, 1.0, "you youre yourself yourselves"),
    (SPEAKER, 1.0, "i im ive we weve"),
    (THING, 1.0, "it its that thats this which"),
    (POSSESSIVE, 1.0, "your"),
    (
        KIN,
        1.0,
        "children daughter face family father head husband kids mother neck son wife",
    ),
    (
        NEGATION,
        1.0,
        "aint arent dont hardly isnt never nobody not wasnt werent wont wouldnt",
    ),
    (
        REPORT,
        1.0,
        "alleged called claimed quoted reported said says shouted testified wrote",
    ),
)

_SEPARATORS = NOT_ALPHANUMERIC.replace(b"'", b"")
_STEM_LENGTHS = range(4, 11)

# A learned entry needs this many occurrences in toxic texts, and this lift over clean texts.
_MIN_OCCURRENCES = 3
_MIN_LIFT = 20

# An entry's strength is its fraction of toxic occurrences, smoothed by this clean pseudocount.
_STRENGTH_SMOOTHING = 5

_REDUNDANT_STEM_RATIO = 0.9


class Lexicon:
    """Lookup table of seed words and learned insults with their strengths."""

    def __init__(self, learned: Mapping[str, float]) -> None:
        self.learned = dict(learned)
        seeds = [
            (word, role, strength)
            for role, strength, line in SEED_WORDS
            for word in line.split()
        ]
        words, roles, strengths = zip(*seeds)
        self._seeds = pa.array(words)
        self._stems = pa.array(list(learned), pa.string())
        # Unknown words map to index -1, so the last element of each array is the default.
        self._roles = np.array([*roles, PLAIN])
        self._strengths = np.array([*strengths, 0.0])
        self._stem_strengths = np.array([*learned.values(), 0.0])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the role and strength of each word, using its strongest matching entry."""
        seed_indices = _lookup_indices(words, self._seeds)
        roles = self._roles[seed_indices]
        strengths = self._strengths[seed_indices]
        padded = pc.binary_join_element_wise(words, "", " ")
        stems = [
            padded,
            *(pc.utf8_slice_codeunits(padded, 0, n) for n in _STEM_LENGTHS),
        ]
        learned = np.max(
            [
                self._stem_strengths[_lookup_indices(stem, self._stems)]
                for stem in stems
            ],
            0,
        )
        use_learned = learned > strengths
        return np.where(use_learned, INSULT, roles), np.where(
            use_learned, learned, strengths
        )


def split_words(texts: pa.Array) -> tuple[WordSpans, Terms]:
    """Tokenize texts into word spans and terms normalized to lowercase letters and digits."""
    spans = WordSpans(texts, _SEPARATORS)
    raw = spans.terms()
    stripped = pc.replace_substring_regex(
        raw.distinct.view(pa.string()), r"[^\pL\pM\pN]", ""
    )
    normalized = dictionary_encode_terms(pc.utf8_lower(stripped), raw.offsets)
    return spans, normalized._replace(codes=normalized.codes[raw.codes])


def learn_lexicons(sample: DataFrame, n_folds: int) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all folds.

    `sample` must have the columns `text`, `label`, `weight` and `fold`.
    """
    # One count column per fold and label: fold 0 clean, fold 0 toxic, fold 1 clean, ...
    count_cols = [f"n{i}" for i in range(2 * n_folds)]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    def count_documents(chunk: pa.RecordBatch) -> Iterator[tuple]:
        _, terms = split_words(chunk["text"])
        pairs, _ = np.unique(
            offsets_to_run_ids(terms.offsets) << 32 | terms.codes, return_counts=True
        )
        col_indices = (2 * np.asarray(chunk["fold"]) + np.asarray(chunk["label"]))[
            pairs >> 32
        ]
        weights = np.asarray(chunk["weight"])[pairs >> 32]
        counts = np.zeros((len(count_cols), len(terms.distinct)))
        np.add.at(
            counts.ravel(),
            col_indices * len(terms.distinct) + (pairs & 0xFFFFFFFF),
            weights,
        )
        yield terms.distinct, *counts

    schema = "word STRING, " + ", ".join(f"{name} DOUBLE" for name in count_cols)
    partial_counts = map_chunks(sample, count_documents, schema, 4 * CHUNK_BYTES)
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs))
    n_words, *totals = word_counts.agg(
        F.count("*"), *map(zeroifnull, sum_exprs)
    ).first()
    n_clean = sum(totals[0::2])
    n_toxic = sum(totals[1::2])
    if not n_clean or not n_toxic:
        return [Lexicon({})] * (n_folds + 1)

    def compute_strength(holdout_fold: int) -> Column:
        train_offsets = [2 * fold for fold in range(n_folds) if fold != holdout_fold]
        counts = (
            sum(col(count_cols[i + label]) for i in train_offsets) for label in (0, 1)
        )
        return _strength(*counts, n_toxic / (n_toxic + n_clean), n_words)

    padded = concat("word", lit(" "))
    stems = array_distinct(
        array(padded, *(left(padded, lit(n)) for n in _STEM_LENGTHS))
    )
    entries = (
        word_counts.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(*sum_exprs)
        .withColumn("toxic", sum(map(col, count_cols[1::2])))
        .select(
            "stem",
            "toxic",
            array(*map(compute_strength, range(n_folds + 1))).alias("strengths"),
        )
        .where(array_max("strengths") > 0)
        .collect()
    )
    pruned = _drop_redundant_stems(sorted(entries))
    return [
        Lexicon(
            {stem: strengths[fold] for stem, _, strengths in pruned if strengths[fold]}
        )
        for fold in range(n_folds + 1)
    ]


def _drop_redundant_stems(entries: list[Row]) -> list[Row]:
    """Drop stems whose toxic count is dominated by one longer entry, e.g. "path" by "pathetic"."""
    max_child_counts = Counter()
    for stem, n_toxic, _ in entries:
        parent = stem[:-1][: _STEM_LENGTHS[-1]]
        max_child_counts[parent] = max(max_child_counts[parent], n_toxic)
    return [
        entry
        for entry in entries
        if max_child_counts[entry.stem] < _REDUNDANT_STEM_RATIO * entry.toxic
    ]


def _strength(
    n_clean: Column, n_toxic: Column, toxic_prior: float, n_candidates: int
) -> Column:
    """Return an entry's strength, or 0 unless it is significantly associated with toxic texts.

    The significance threshold accounts for multiple comparisons across `n_candidates`.
    """
    n = n_clean + n_toxic

    def compute_llr_term(count: Column, prior: float) -> Column:
        return when(count > 0, count * log(count / (n * prior))).otherwise(0.0)

    log_likelihood_ratio = compute_llr_term(n_toxic, toxic_prior) + compute_llr_term(
        n_clean, 1 - toxic_prior
    )
    has_min_lift = n_toxic / toxic_prior >= _MIN_LIFT * (n_clean + 0.5) / (
        1 - toxic_prior
    )
    is_significant = (n_toxic >= _MIN_OCCURRENCES) & (
        log_likelihood_ratio >= math.log(n_candidates)
    )
    return when(
        has_min_lift & is_significant, n_toxic / (n + _STRENGTH_SMOOTHING)
    ).otherwise(0.0)


def _lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return np.asarray(pc.index_in(words, vocabulary).fill_null(-1))
