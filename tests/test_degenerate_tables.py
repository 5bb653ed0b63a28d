"""Tests that jobs handle empty tables, and constant ratings with an empty movies table."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.plans import (
    effects,
    exploration,
)
from tests.awkward import write_edge_case_tables
from tests.support import Setup

pytestmark = pytest.mark.parametrize("setup", ["empty", "constant"], indirect=True)


@pytest.fixture(scope="module")
def setups(spark, tmp_path_factory) -> dict[str, Setup]:
    empty_dir = tmp_path_factory.mktemp("empty")
    constant_dir = tmp_path_factory.mktemp("constant")
    write_edge_case_tables(constant_dir)
    for path in constant_dir.iterdir():
        table = pq.read_table(path)
        pq.write_table(table.slice(0, 0), empty_dir / path.name)
        if path.stem == "movies":
            pq.write_table(table.slice(0, 0), path)
        elif "rating" in table.column_names:
            constant_ratings = pa.repeat(3.5, table.num_rows)
            rating_index = table.column_names.index("rating")
            pq.write_table(
                table.set_column(rating_index, "rating", constant_ratings), path
            )
    return {
        "empty": Setup(spark, str(empty_dir)),
        "constant": Setup(spark, str(constant_dir)),
    }


@pytest.mark.parametrize("job", [effects.joint_linear_model])
def test_joint_fit_effects_are_zero(result):
    assert all(
        row["effect"] == 0 for row in result.to_pylist() if row["stage"] != "intercept"
    )


@pytest.mark.parametrize("job", [exploration.approx_key_levels])
def test_every_key_has_a_cardinality_estimate(result):
    assert result.drop_null().num_rows == 5
