"""Tests for column expressions, checked against hand-computed or standard library results."""

import math
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import index_by_key, make_df, records, make_state
from wakeline.functions.coerce import finite_number, iso_instant, whole_number
from wakeline.functions.geo import great_circle_m
from wakeline.functions.text import WHITE_SPACE, plain_decimal, trimmed
from wakeline.operators.alerts import (
    ASSESSMENT_COLUMNS,
    describe_flights,
    score_states,
    with_forecast,
)
from wakeline.settings import AlertSettings


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(zip(values)), f"given {data_type}")
    return [
        row["result"]
        for row in records(df.select(column_fn(col("given")).alias("result")))
    ]


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = [
        f"{WHITE_SPACE}a\u2003b{WHITE_SPACE}",
        "\u200bzero width stays",
        WHITE_SPACE,
        None,
    ]
    assert evaluate(spark, trimmed, texts) == ["a\u2003b", texts[1], "", None]


def test_formats_numbers_as_shortest_plain_decimals(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        300.0,
        1e7,
        1e-4,
        -2.5e-7,
        2e23,
        2.0**-44,
        1.7976931348623157e308,
    ]
    numbers += [round(rng.uniform(-2e4, 2e4), rng.randrange(6)) for _ in range(500)]
    numbers += [
        float(f"{rng.uniform(-9, 9):.9f}e{rng.randint(-30, 30)}") for _ in range(500)
    ]
    formatted = [format(Decimal(repr(number)), "f") for number in numbers]
    expected = [text if "." in text else f"{text}.0" for text in formatted]
    assert evaluate(spark, plain_decimal, [*numbers, None], "double") == [
        *expected,
        None,
    ]


def test_number_parsing_accepts_only_finite_decimals(spark):
    cases = {" -1.5e2 ": -150.0, ".5": 0.5, "1e308": 1e308}
    cases |= dict.fromkeys(
        ["1e309", "NaN", "Infinity", "0x1p3", "1d", "1,5", "", "-", None]
    )
    assert evaluate(spark, finite_number, cases) == list(cases.values())


def test_integer_parsing_is_exact_across_int64_range(spark):
    cases = {
        "2.0": 2,
        "1.7e9": 1_700_000_000,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(["2.5", str(2**63), "1e9999", "1e-99999999", "two"])
    cases |= {"1200e-2": 12, "0.0e-7": 0, " +.5e1 ": 5, "-30.": -30}
    cases |= dict.fromkeys(
        ["1739077707.00000001", f"1.{'0' * 50}1", "1250e-2", "1e-400"]
    )
    assert evaluate(spark, whole_number, cases) == list(cases.values())


def test_timestamps_without_offset_parse_as_utc_in_any_session_timezone(spark):
    valid = [
        "2025-03-11 01:02:00",
        "2025-03-11T01:02",
        "20250311T010200Z",
        "2025-03-11T03:02+02",
    ]
    valid += ["2025-03-10T19:32:00,000-0530", "2025-03-11 01:02:00+00:00"]
    invalid = [
        "2025-03-11",
        "2025-3-11 01:02:00",
        "2025-02-29 00:00:00",
        "01:02:00",
        "now",
        "",
    ]
    expected = [datetime(2025, 3, 11, 1, 2, tzinfo=UTC)] * len(valid) + [None] * len(
        invalid
    )
    assert evaluate(spark, iso_instant, valid + invalid) == expected


def test_distances_stay_finite_at_the_antipode_and_beyond_the_pole(spark):
    half_circumference_m = math.pi * 6_371_000
    cases = {
        (0.0, 0.0, 0.0, 90.0): half_circumference_m / 2,
        (37.1, 10.0, -37.1, -170.0): half_circumference_m,
        (95.0, 0.0, 85.0, 180.0): 0,
        (0.0, 179.5, 0.0, -179.5): half_circumference_m / 180,
    }
    columns = ["latitude", "longitude", "next_latitude", "next_longitude"]
    df = spark.createDataFrame([*cases, (None, 0.0, 0.0, 0.0)], columns)
    distances = [row[0] for row in df.select(great_circle_m("", "next_")).collect()]
    assert distances == pytest.approx([*cases.values(), None], abs=0.5)


def test_dead_reckoning_falls_back_to_geometric_altitude(spark):
    rows = [
        make_state(
            1, latitude=60.0, velocity=111.32, baro_altitude=0.0, vertical_rate=-2.0
        ),
        make_state(2, baro_altitude=None, geo_altitude=None),
        make_state(3, true_track=None),
    ]
    forecasts = index_by_key(with_forecast(make_df(spark, rows)), "state_id")
    columns = ("forecast_latitude", "forecast_longitude", "forecast_altitude_m")
    assert [forecasts[1][name] for name in columns] == pytest.approx([60, 17.18, 4920])
    assert [forecasts[2][name] is None for name in columns] == [False, False, True]
    assert [forecasts[3][name] for name in columns] == [None] * 3


def test_alert_rules_at_threshold_boundaries(spark):
    rapid_descent = {"baro_altitude": 100.0, "velocity": 200.0, "vertical_rate": -15.0}
    cases = [
        ({"baro_altitude": 300.0, "velocity": 170.0}, "normal", 15, 0, "passive"),
        ({"baro_altitude": 299.0, "on_ground": None}, "watch", 50, 1, "observe"),
        ({"baro_altitude": 1499.0, "vertical_rate": -6.1}, "watch", 45, 1, "observe"),
        (rapid_descent, "critical", 100, 5, "check_landing"),
        (
            rapid_descent | {"baro_altitude": 1400.0, "velocity": 100.0},
            "critical",
            85,
            3,
            "track_descent",
        ),
        (rapid_descent | {"on_ground": True}, "ground", 5, 0, "none"),
    ]
    scored_df = score_states(
        make_df(spark, [make_state(i, **case[0]) for i, case in enumerate(cases)])
    )
    assessments = scored_df.orderBy("state_id").select(*ASSESSMENT_COLUMNS).collect()
    actual = [
        (status, score, len(matches), action)
        for status, score, matches, action in assessments
    ]
    assert actual == [case[1:] for case in cases]


def test_custom_thresholds_change_status_and_reason(spark):
    strict_settings = AlertSettings(
        high_velocity_ms=100, attention_threshold=30, critical_threshold=10
    )
    [flight] = records(
        describe_flights(make_df(spark, [make_state(1)]), strict_settings.thresholds)
    )
    assert (flight["status"], flight["recommended_action"]) == (
        "critical",
        "manual_check",
    )
    assert "high velocity" in flight["reason"]
