"""Parse headerless text exports: `user_id::movie_id::rating::rated_at`, `movie_id::title::genres`.

Spark's CSV reader is unsuitable because it interprets quotes, drops extra trailing fields and
accepts numbers that the export format forbids.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from starcast.functions.text import (
    SEPARATOR,
    count_fields,
    matches_padded,
    parse_number,
    split_fixed,
)

LINE_SCHEMA = "line STRING"


class Field(NamedTuple):
    """A numeric export field and the regex that validates its raw text."""

    name: str
    pattern: str
    data_type: str

    def parse(self, text: Column) -> Column:
        """Cast the text to the field's type, returning null if it does not match the pattern."""
        return parse_number(text, self.pattern, self.data_type).alias(self.name)


_MOVIE_ID = Field("movie_id", r"[0-9]{1,18}", "bigint")

# The rating pattern matches exactly 0.5, 1, ... 5, so casting cannot round a bad value into range.
RATING_FIELDS = (
    Field("user_id", r"[0-9]{1,18}", "bigint"),
    _MOVIE_ID,
    Field("rating", r"0*(?:[1-5](?:\.0+)?|[0-4]\.50*)", "double"),
    Field("rated_at", r"-?[0-9]{1,12}", "bigint"),
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per line, including blank lines."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the `line` column as UTF-8 text files to a folder that must not exist yet."""
    lines.select("line").write.text(path)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid rating lines into four typed columns, dropping malformed lines."""
    return lines.where(_is_valid_rating_line(col("line"))).select(
        _parse_rating_fields(col("line"))
    )


def parse_ratings_with_rejects(lines: DataFrame) -> DataFrame:
    """Parse valid lines and keep malformed ones in `line` with null fields, in a single pass."""
    flagged_df = lines.withColumn("good", _is_valid_rating_line(col("line")))
    valid_line, invalid_line = (
        when(col("good") == flag, col("line")) for flag in (True, False)
    )
    return flagged_df.select(
        *_parse_rating_fields(valid_line), invalid_line.alias("line")
    )


def rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return the rows `parse_ratings` drops, with `n_fields` and the first rejection `reason`."""
    line = col("line")
    n_fields = count_fields(line)
    reason = when(trim(line) == "", "blank").when(
        n_fields != len(RATING_FIELDS), "field_count"
    )
    for field, token in zip(RATING_FIELDS, split_fixed(line, len(RATING_FIELDS))):
        reason = reason.when(~matches_padded(token, field.pattern), field.name)
    return lines.where(~_is_valid_rating_line(line)).withColumns(
        {"n_fields": n_fields, "reason": reason}
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse each catalogue line into an id (null if malformed) and verbatim title and genres."""
    movie_id, title, genres = split_fixed(col("line"), 3)
    return lines.select(
        _MOVIE_ID.parse(movie_id), title.alias("title"), genres.alias("genres")
    )


def _parse_rating_fields(line: Column) -> list[Column]:
    tokens = split_fixed(line, len(RATING_FIELDS))
    return [
        token.try_cast(f.data_type).alias(f.name)
        for f, token in zip(RATING_FIELDS, tokens)
    ]


def _is_valid_rating_line(line: Column) -> Column:
    """Validate the whole line with a single regex, so valid lines are scanned only once."""
    return matches_padded(
        line, f" *+{SEPARATOR} *+".join(f.pattern for f in RATING_FIELDS)
    )
