"""Tests for the parsing and arithmetic column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from telegrid.functions import channels, times, values
from telegrid.workspace import create_local_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, data_type="string"):
        df = create_local_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return assert_outputs


def test_parse_time_accepts_only_complete_valid_timestamps(check):
    valid = {
        "2020-02-29T23:59:59.9999999Z": datetime(2020, 2, 29, 23, 59, 59, 999999),
        "2020-01-01 00:30:00+05:45": datetime(2019, 12, 31, 18, 45),
        "2015-03-08 02:30:00-00:00": datetime(2015, 3, 8, 2, 30),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
    }
    invalid = [
        "2021-02-29 00:00:00",
        "2020-01-01",
        "2020-01-01 00:00",
        "2020-01-01 00:00:60",
        "2020-1-1 00:00:00",
    ]
    invalid += [
        "2020-01-01 00:00:00.",
        "2020-01-01 00:00:00+0100",
        "2020-01-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    check(times.parse_time, valid | dict.fromkeys([*invalid, None]))


def test_microseconds_round_trip_before_and_after_unix_epoch(check):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 31, 1, 2, 3, 4),
    ]
    check(
        lambda ts: times.from_micros(times.to_micros(ts)),
        {ts: ts for ts in timestamps},
        "timestamp_ntz",
    )
    check(
        lambda number: times.floor_div(number, 60),
        {-61: -2, -60: -1, -1: -1, 0: 0, 59: 0},
        "bigint",
    )


def test_parse_rule_accepts_only_positive_integer_seconds_minutes_or_hours(check):
    valid = {
        "10s": 10,
        "007min": 420,
        "25h": 90_000,
        "9" * 30 + "h": times.ALL_TIME_SECONDS,
    }
    check(
        times.parse_rule,
        valid | dict.fromkeys(["0min", "5 min", "1d", "min", "-1s", "1.5h"]),
    )


def test_parse_resample_rule_accepts_fixed_and_calendar_frequencies():
    valid = {
        "10s": 10,
        "007min": 420,
        "25h": 90_000,
        "min": 60,
        "1.5h": 5_400,
        "2D": 172_800,
    }
    valid |= {
        "500ms": 0.5,
        "1500ms": 1.5,
        "1MS": "MS",
        "W": "W-SUN",
        "2MS": "2MS",
        "W-WED": "W-WED",
    }
    assert {rule: times.parse_resample_rule(rule) for rule in valid} == valid
    for rule in ["0min", "-1s", "1500ns", "0MS", "-1W", "BME", "fast"]:
        with pytest.raises(ValueError, match="resample rule"):
            times.parse_resample_rule(rule)


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = ["NaN", "Infinity", "1e999", "0x10", "1f", " 1", "1_0", "", "."]
    check(
        values.parse_number,
        {"-1.5e+2": -150.0, "+.5": 0.5, "3.": 3.0} | dict.fromkeys(invalid),
    )


def test_channel_names_are_parsed_strictly_or_leniently(check):
    names = ["channel_7", "channel_07", " 7", "Channel_7", "channel_7 "]
    check(
        channels.exact_channel_id,
        dict(zip(names, [7, None, None, None, None], strict=True)),
    )
    check(
        channels.lenient_channel_id, dict(zip(names, [7, 7, 7, None, 7], strict=True))
    )
    check(
        channels.parse_channel_list, {" 3,,03, 1 ,": [3, 1], "3,x": [3, None], "": []}
    )


def test_focal_loss_is_finite_for_confident_misclassification(spark):
    df = create_local_df(
        spark, [(0.0, True), (0.5, False)], "score double, positive boolean"
    )
    losses = [
        row[0]
        for row in df.select(values.focal_loss(col("score"), col("positive"))).collect()
    ]
    assert losses == pytest.approx(
        [-0.25 * math.log(1e-7), 0.0625 * math.log(2)], rel=1e-6
    )
