"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import array, col, lit, to_timestamp_ntz

from starcast.functions import calendar, metrics, numeric, text
from starcast.sources.tables import create_small_table

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression or aggregate on a list of values."""

    def evaluate(func, values, data_type="DOUBLE"):
        df = create_small_table(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(func(col("x"))).collect()]

    return evaluate


def utc(seconds: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def test_nearest_week_rounds_up_from_wednesday_noon(apply):
    expected_sundays = {
        1613260800: date(2021, 2, 14),
        1613563199: date(2021, 2, 14),
        1613563200: date(2021, 2, 21),
        1613865599: date(2021, 2, 21),
        1609416000: date(2021, 1, 3),
        0: date(1970, 1, 4),
        -43201: date(1969, 12, 28),
        2147483647: date(2038, 1, 17),
    }
    weeks = apply(calendar.nearest_week, expected_sundays, "BIGINT")
    assert [utc(week).date() for week in weeks] == list(expected_sundays.values())
    assert all(week % calendar.DAY == 0 for week in weeks)
    assert apply(calendar.nearest_week, [*weeks, None], "BIGINT") == [*weeks, None]


def test_utc_text_and_date_ignore_session_time_zone(apply):
    dst_gap_time = 1541291400
    times = [0, -1, dst_gap_time, 2**31 + 5]
    assert apply(calendar.utc_text, times, "BIGINT") == [
        f"{utc(t):%F %T}" for t in times
    ]
    assert apply(calendar.utc_date, times, "BIGINT") == [utc(t).date() for t in times]


def test_utc_text_is_null_for_null_or_out_of_range_input(apply):
    assert apply(calendar.utc_text, [None, 2**62], "BIGINT") == [None, None]


def test_ntz_to_epoch_seconds_floors_fractional_seconds(apply):
    timestamps = ["1969-12-31 23:59:59.999999", "2018-11-04 00:30:00.5", None]
    seconds = apply(
        lambda x: calendar.ntz_to_epoch_seconds(to_timestamp_ntz(x)),
        timestamps,
        "STRING",
    )
    assert seconds == [-1, 1541291400, None]


def test_clamp_preserves_null_and_nan(apply):
    *clamped, nan_result = apply(
        lambda x: numeric.clamp(x, 1, 5), [0.4, 3.2, 5.7, INF, None, NAN]
    )
    assert clamped == [1, 3.2, 5, 5, None]
    assert math.isnan(nan_result)


def test_is_present_and_is_finite_never_return_null(apply):
    values = [3.2, None, NAN, -INF]
    assert apply(numeric.is_present, values) == [True, False, False, True]
    assert apply(numeric.is_finite, values) == [True, False, False, False]


def test_snap_to_zero_only_affects_values_within_tolerance(apply):
    assert apply(numeric.snap_to_zero, [-1e-12, 1e-9, None]) == [0, 1e-9, None]


def test_nearest_half_rounds_ties_up(apply):
    assert apply(numeric.nearest_half, [1.24, 1.25, 4.75, 5.0]) == [1, 1.5, 5, 5]


def test_power_of_two_floor_is_exact(apply):
    counts = [1, 7, 8, 2**29, 2**60 - 1]
    assert apply(numeric.power_of_two_floor, counts, "BIGINT") == [
        1,
        4,
        8,
        2**29,
        2**59,
    ]


@pytest.mark.parametrize("missing", [None, NAN])
def test_metrics_are_null_if_any_prediction_is_missing(apply, missing):
    def build_metrics(x):
        return array(
            metrics.rmse(lit(0), x), metrics.min_value(x), metrics.max_value(x)
        )

    assert apply(build_metrics, [1.0, -7.0]) == [[5, -7, 1]]
    assert (
        apply(build_metrics, [1.0, missing])
        == apply(build_metrics, [])
        == [[None, None, None]]
    )


def test_split_fixed_pads_and_keeps_remainder(apply):
    lines = ["", "50::Short", "60::A::B::C", "5::A:::B"]
    fields = apply(lambda x: array(*text.split_fixed(x, 3)), lines, "STRING")
    assert fields == [
        ["", "", ""],
        ["50", "Short", ""],
        ["60", "A", "B::C"],
        ["5", "A", ":B"],
    ]


def test_separators_are_literal_and_do_not_overlap(apply):
    assert apply(text.count_fields, ["", ":::", "::::"], "STRING") == [1, 2, 3]
    assert apply(lambda x: text.count_fields(x, "|"), ["a|b"], "STRING") == [2]
    assert apply(lambda x: text.replace_separator(x, "$"), ["a:::b"], "STRING") == [
        "a$:b"
    ]
