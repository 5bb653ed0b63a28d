"""Small test corpora. All texts in this directory, including abusive ones, are synthetic."""

import math
import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.llm.arrays import logistic
from starcast.llm.tokenizer import get_tokenizer_path
from starcast.sources.tables import create_small_table

Rows = Sequence[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key lot rank slice size score label verdict digest n_hit term count first group shard"
    " length offset text_hash part fold a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int, per_line: int = 14) -> str:
    """Generate deterministic synthetic text with one sentence per line."""
    rng = random.Random(seed)
    syllables = "an be ché do el fi gu ho ki lä mo nu or pa re si ta ul ve wo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))
    return "\n".join(f"{line.capitalize()}." for line in lines)


EDGE_CASE_ROWS = [
    (3, None),
    (4, ""),
    (5, " \t\r\n\v\f"),
    (-(2**62), "one"),
    (2**62, "ONE"),
    (
        6,
        "It's 12,5% <|endoftext|> <|ENDOFTEXT|> İ ΟΔΟΣ é, 漢字。🙂\x00\x1c a b \n\n  c ",
    ),
    (7, generate_text(1, 80)),
    (7, generate_text(1, 80)),
    (7, generate_text(2, 70)),
    (None, generate_text(1, 80)),
    (None, generate_text(3, 60)),
    (None, None),
    (8, generate_text(4, 180_000)),
    (9, "x" * 30_000),
    (10, "la " * 400),
    (11, "menu | home\n \nmenu | home\n \nmenu | home\r\n" + generate_text(5, 90)),
    *((100 + i, generate_text(i + 10, 37 * i + 1)) for i in range(25)),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with null metadata and extra columns to test name collisions."""
    df = create_small_table(spark, rows, "doc_id BIGINT, text STRING")
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def read_text_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read a generated table as a list of (id, text) tuples."""
    pdf = pd.read_parquet(Path(data_dir, f"{table_name}.parquet"))
    return list(pdf.iloc[:, :2].itertuples(index=False, name=None))


def split_words(
    text: str | None, pattern: str = r"[^ \t-\r]+", lower: bool = True
) -> list[str]:
    """Tokenize text into words. By default, split on ASCII whitespace and lowercase only A-Z."""
    return re.findall(pattern, (text or "").translate(_TO_LOWER if lower else {}))


def ngrams(words: list[str], size: int) -> list[tuple]:
    """Return word n-grams. Non-empty input shorter than `size` yields one shorter n-gram."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def reference_token_ids(
    tokenizer_name: str, texts: Sequence[str | None]
) -> list[list[int]]:
    """Return the token IDs that the `tokenizers` library produces for each text."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def exact_log_odds(probability: float) -> float:
    """Return log-odds that `logistic` maps to exactly `probability`, with no rounding error."""
    candidates = math.log(probability / (1 - probability)) + np.arange(-8, 9) * 2.0**-53
    return candidates[logistic(candidates) == probability][0]
