"""Tests for parsing the text exports. The malformed lines are synthetic."""

from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.sources import text
from starcast.sources.tables import create_small_table
from tests.awkward import MOVIE_LINES, RATING_LINES
from tests.support import row_counts


def as_table(spark, lines):
    return create_small_table(spark, [(line,) for line in lines], text.LINE_SCHEMA)


def digits(piece: str, most: float = float("inf")) -> bool:
    return piece.isascii() and piece.isdigit() and len(piece) <= most


def reference_rejection_reason(line: str) -> str | None:
    """Return a rating line's rejection reason, or None if it is valid, without using regexes."""
    fields = [field.strip(" ") for field in line.split("::")]
    if fields == [""]:
        return "blank"
    if len(fields) != 4:
        return "field_count"
    user_id, movie_id, rating, rated_at = fields
    is_decimal = all(map(digits, rating.split(".", 1)))
    field_checks = {
        "user_id": digits(user_id, 18),
        "movie_id": digits(movie_id, 18),
        "rating": is_decimal and Fraction(rating) * 2 in range(1, 11),
        "rated_at": digits(rated_at.removeprefix("-"), 12),
    }
    return next((name for name, is_valid in field_checks.items() if not is_valid), None)


FIELDS = st.sampled_from(["1", "4", "4.5", " 05 "]) | st.text("0145.- :\t٣", max_size=4)
LINES = st.lists(FIELDS, min_size=3, max_size=5).map("::".join)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(LINES, min_size=100, max_size=100))
def test_every_line_is_parsed_or_rejected_with_reason(spark, generated_lines):
    lines = generated_lines + RATING_LINES
    valid_rows = [
        line.split("::") for line in lines if not reference_rejection_reason(line)
    ]
    assert row_counts(text.parse_ratings(as_table(spark, lines))) == Counter(
        (int(user_id), int(movie_id), float(rating), int(rated_at))
        for user_id, movie_id, rating, rated_at in valid_rows
    )
    assert row_counts(text.rejected_ratings(as_table(spark, lines))) == Counter(
        (line, line.count("::") + 1, reference_rejection_reason(line))
        for line in lines
        if reference_rejection_reason(line)
    )


def test_parse_movies_preserves_quotes_and_tolerates_invalid_ids(spark):
    expected_by_line = {
        '40::"Delta" Days (2003)::Drama': (40, '"Delta" Days (2003)', "Drama"),
        " 050 ::Short": (50, "Short", ""),
        "60::A::B::C": (60, "A", "B::C"),
        "1e3::Bad::Drama": (None, "Bad", "Drama"),
        "": (None, "", ""),
    }
    assert row_counts(text.parse_movies(as_table(spark, expected_by_line))) == Counter(
        expected_by_line.values()
    )


def test_write_and_read_lines_round_trip(spark, tmp_path):
    lines = RATING_LINES + MOVIE_LINES + ["", ""]
    text.write_lines(as_table(spark, lines), f"{tmp_path}/lines")
    assert row_counts(text.read_lines(spark, f"{tmp_path}/lines")) == Counter(
        (line,) for line in lines
    )
