"""Helpers for locating test data and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


class Setup(NamedTuple):
    """The Spark session and data directory passed to a job."""

    spark: SparkSession
    data_dir: str


def data_folder(scale: str) -> str:
    """Return the path of a generated dataset: sf0.001, sf0.01 or sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def link_tables(data_dir: str, target_dir: Path, table_names: Iterable[str]) -> str:
    """Symlink the named tables from `data_dir` into `target_dir` and return its path."""
    target_dir.mkdir(exist_ok=True)
    for name in table_names:
        (target_dir / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(target_dir)


def overwrite_with_subset(
    data_dir: str, target_dir: Path, name: str, row_slice: slice
) -> None:
    """Overwrite a table in `target_dir` with a slice of the same table from `data_dir`."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    pq.write_table(
        table.take(np.arange(table.num_rows)[row_slice]), target_dir / f"{name}.parquet"
    )


def read_rated(data_dir: str, name: str = "ratings") -> pd.DataFrame:
    """Read the rows that have a rating into pandas, for computing expected results."""
    return pd.read_parquet(Path(data_dir, f"{name}.parquet")).dropna(subset="rating")


def row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name].cast(actual[name].type)), name


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, omitting the display time zone of timestamps."""
    return [(field.name, str(field.type).split(",")[0]) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in table.column_names if name not in float_cols}
    keys |= {name: pc.round(pc.add(table[name], 1.234e-7), 6) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
