import math

import pytest

from tests.helpers import collect_column, rows, create_df
from tests.odd_rows import COUNTS, NUMBERS, RECEIVED, TIMES
from tonewire.functions import values


def collect_parsed(spark, parse_fn, texts):
    return collect_column(
        create_df(spark, "text string", *zip(texts)).select(parse_fn("text"))
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_decimals(spark, set_option, ansi):
    set_option("spark.sql.ansi.enabled", ansi)
    numbers = [0.0, 1.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 0.0, 2.0, -1.0, 0.5]
    assert collect_parsed(spark, values.parse_number, NUMBERS) == numbers + [None] * 11


def test_parse_number_normalizes_negative_zero(spark):
    (zero,) = collect_parsed(spark, values.parse_number, ["-0.0"])
    assert math.copysign(1, zero) == 1


def test_parse_integer_accepts_only_int32_literals(spark):
    integers = [1, 7, 3, -2, 7, 0, 2**31 - 1]
    assert collect_parsed(spark, values.parse_integer, COUNTS) == integers + [None] * 5


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    def round_trip(column):
        return values.format_time(values.parse_time(column))

    assert collect_parsed(spark, round_trip, TIMES) == TIMES[:4] + [None] * 9


def test_timestamps_are_truncated_without_timezone_conversion(spark):
    result = create_df(spark, "at timestamp_ntz", *zip(RECEIVED)).select(
        values.format_time("at"), values.format_hour("at"), values.format_day("at")
    )
    assert rows(result) == [
        ("2024-03-10 02:30:00", "2024-03-10 02:00:00", "2024-03-10"),
        ("2024-11-03 01:30:00", "2024-11-03 01:00:00", "2024-11-03"),
        ("2024-03-11 23:59:59", "2024-03-11 23:00:00", "2024-03-11"),
    ]


def test_hours_since_epoch_ignores_daylight_saving_time(spark):
    def to_epoch_hours(column):
        return values.hours_since_epoch(values.parse_time(column))

    before, after = collect_parsed(
        spark, to_epoch_hours, ["2024-03-09 12:59:00", "2024-03-10 12:00:00"]
    )
    assert after - before == 24
