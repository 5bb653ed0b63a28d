"""Test the abuse grammar and toxicity model training. All abusive texts are synthetic test data."""

import math
import random
import re

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import jobs
from starcast.llm.grammar import (
    ATTACK,
    INSULT,
    PAUSE,
    PLAIN,
    ROLES,
    build_abuse_grammar,
    build_cascade,
)
from starcast.llm.lexicon import SEED_WORDS, Lexicon
from starcast.llm.toxicity import ToxicityModel, fit_toxicity, assign_weights_and_folds
from starcast.sources.tables import create_small_table
from tests.llm.corpus import documents, exact_log_odds, generate_text
from tests.support import row_counts, data_folder

GRAMMAR = build_abuse_grammar()
CASCADE = build_cascade()
LABELS = "doc_id BIGINT, toxic INT"


def reference_clause_weight(clause: list[int], strengths: list[float]) -> float:
    roles = list(clause)
    weights = list(strengths)
    final_weight = 1.0
    for transducer in CASCADE:
        state = 0
        for i, role in enumerate(roles):
            state, roles[i], weight = transducer.arcs[state][role]
            weights[i] *= weight
        final_weight *= transducer.final_weights[state]
    return final_weight * sum(
        weight for role, weight in zip(roles, weights) if role == ATTACK
    )


def reference_score(
    text: str, learned_stems: dict[str, float], coefficients: tuple
) -> float:
    seed_lexicon = {
        word: (role, strength)
        for role, strength, line in SEED_WORDS
        for word in line.split()
    }
    total_weight, n_words = 0.0, 0
    for clause in re.split(r"[.!?;\n]", text.lower()):
        roles, strengths = [], []
        for token in re.findall(r"[\w'’]+|,", clause):
            word = re.sub("['’]", "", token)
            role, strength = (
                (PAUSE, 0.0) if word == "," else seed_lexicon.get(word, (PLAIN, 0.0))
            )
            for stem, stem_strength in learned_stems.items():
                if f"{word} ".startswith(stem) and stem_strength > strength:
                    role, strength = INSULT, stem_strength
            roles.append(role)
            strengths.append(strength)
        total_weight += reference_clause_weight(roles, strengths)
        n_words += len(roles) - roles.count(PAUSE)
    features = (
        1,
        math.log1p(total_weight),
        math.log1p(100 * total_weight / (n_words + 20)),
    )
    return 1 / (
        1 + math.exp(-sum(c * value for c, value in zip(coefficients, features)))
    )


@given(st.lists(st.sampled_from(ROLES[:-1]), max_size=15))
def test_composed_transducer_matches_sequential_cascade(clause):
    expected = reference_clause_weight(clause, [1.0] * len(clause))
    assert GRAMMAR.weigh(clause, [1.0] * len(clause)) == pytest.approx(expected)


def test_scores_match_reference_implementation(spark):
    rng = random.Random(0)
    coefficients = (-3, 0.7, 0.4)
    learned_stems = {"zorb": 0.8, "fool ": 0.9, "jerk": 0.1}
    words = [word for _, _, line in SEED_WORDS for word in line.split()[:3]]
    words += ["Zorblat", "FOOL", "fools", "jerk", "don't", "I’ll", *["ché", "an"] * 9]
    separators = [*[" "] * 12, ", ", ",,", ". ", "!\n", "; ,", " - "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in range(80)
    ]
    scored_df = ToxicityModel(Lexicon(learned_stems), coefficients).score(
        documents(spark, list(enumerate(texts)))
    )
    expected = [reference_score(text, learned_stems, coefficients) for text in texts]
    assert [row.score for row in scored_df.collect()] == pytest.approx(expected)


def test_toxicity_depends_on_clause_context(spark):
    expected = {
        "You are an IDIOT.": True,
        "I’ll hurt you!": True,
        "It is not late. You moron.": True,
        "You aren't an idiot.": False,
        "I will never hurt you.": False,
        "The witness said you are an idiot.": False,
        "Kill the process, then restart it.": False,
        "Take out the trash. You may go then.": False,
        "Don't talk, you idiot.": True,
        "I said you are an idiot.": True,
        "She said, you are an idiot.": False,
        "This will kill your process.": False,
        "I will kill your whole family.": True,
    }
    scored = (
        ToxicityModel().score(documents(spark, list(enumerate(expected)))).collect()
    )
    assert {text: row.score >= 0.7 for text, row in zip(expected, scored)} == expected


def test_matched_clauses_report_byte_offsets(spark):
    text = "Schöne Grüße! Well, you fool; goodbye"
    _, row = (
        ToxicityModel().score(documents(spark, [(0, "first"), (1, text)])).collect()
    )
    assert [text.encode()[c.start : c.end] for c in row.clauses] == [b"Well, you fool"]


def test_fit_learns_stems_without_overfitting_to_near_duplicates(spark):
    def make_toxic_text(n: int) -> str:
        return f"{generate_text(n, 40)} zorblat{generate_text(n, 1)} {generate_text(-n, 20)} zorblat{'xyz'[n % 3]}".lower()

    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    rows += [(n, f"{make_toxic_text(5)} quince {n}") for n in range(1000, 1200, 5)]
    labels_df = create_small_table(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows], LABELS
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    unseen_rows = [
        (1, f"Zorblatness {generate_text('a', 50)} zorblats"),
        (2, f"Quince {generate_text('a', 50)} quince"),
    ]
    inflected, non_toxic = model.score(documents(spark, unseen_rows)).collect()
    assert inflected.score >= 0.7 > non_toxic.score


def test_downweights_near_duplicates_but_not_texts_with_shared_footer(spark):
    footer_rows = [
        (n, f"{generate_text(n, 30)}\n{generate_text('footer', 30)}")
        for n in range(2000)
    ]
    near_duplicates = [
        (5000 + n, f"{generate_text('copied', 60)} {n % 7}") for n in range(1000)
    ]
    sample_df = documents(spark, footer_rows + near_duplicates).selectExpr(
        "doc_id", "1 AS label", "text"
    )
    weighted = (
        assign_weights_and_folds(sample_df).toPandas().set_index("doc_id").sort_index()
    )
    assert weighted.weight.loc[:1999].tolist() == [1] * 2000
    assert weighted.weight.loc[5000:].tolist() == pytest.approx(
        [1 / 1000] * 1000, abs=2**-28
    )
    assert weighted.fold.loc[5000:].nunique() == 1 < weighted.fold.nunique()


def test_toxicity_threshold_is_inclusive(spark):
    model = ToxicityModel(coefficients=(exact_log_odds(0.7), 0, 0))
    docs = documents(spark, [(1, "Anything.")])
    assert model.score(docs).first().score == 0.7
    assert model.drop_toxic(docs, 0.7).isEmpty()
    assert (
        jobs.with_predictions(model.score(docs), jobs.TOXICITY_FOLD).first().predicted
        == 1
    )


def test_drop_toxic_keeps_all_non_toxic_rows(shuffling, rows):
    labels = [
        (7, 0),
        (7, 0),
        (3, 0),
        (4, None),
        (None, 1),
        (55, 1),
        (10, 1),
        (110, 0),
        (111, 0),
    ]
    docs = documents(shuffling, rows)
    model = fit_toxicity(docs, create_small_table(shuffling, labels, LABELS))
    scored = model.score(docs).collect()
    assert [(row.doc_id, row.clauses) for row in scored] == [
        (doc_id, []) for doc_id, _ in rows
    ]
    assert row_counts(model.drop_toxic(docs, 0.7)) == row_counts(docs)


def test_job_predicts_held_out_labels(spark):
    data_dir = data_folder("sf0.1")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = (
        jobs.toxicity_scores(spark, data_dir).where("held_out").toPandas().merge(labels)
    )
    # Some corrupted texts are still labeled toxic but no longer contain any abusive words.
    assert (
        held_out[(held_out.toxic == 1) & (held_out.quality == 1)].predicted.mean()
        > 0.98
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.95
