"""Tests for column expressions. The malformed text is synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martwright.functions import dates, parsing, text
from martwright.functions.geo import EARTH_RADIUS_KM, distance_km
from martwright.functions.money import cents
from tests.comparing import rows_of


def assert_column_mapping(
    spark, column_fn, expected: dict, input_type: str = "string"
) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert (
        dict(rows_of(input_df.select("value", column_fn(F.col("value"))))) == expected
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_int_truncates_fractional_part(spark, any_ansi_mode):
    integers = {"+4": 4, "\t5\n": 5, "007": 7, "2147483647": 2**31 - 1}
    truncated = {
        "12.": 12,
        "12.7": 12,
        "-3.9": -3,
        " 7.2 ": 7,
        "-2147483648.9": -(2**31),
    }
    zeros = dict.fromkeys([".5", ".", "-.", "+.5", "-.5"], 0)
    invalid = [
        "",
        " ",
        "-",
        "+",
        "1.x",
        "2147483648.0",
        "0x1F",
        "1e3",
        "5 6",
        "1.2.3",
        "٣",
        None,
    ]
    assert_column_mapping(
        spark, parsing.to_int, integers | truncated | zeros | dict.fromkeys(invalid)
    )


def test_to_double_accepts_only_finite_decimals(spark, any_ansi_mode):
    valid = {"12.": 12.0, ".5": 0.5, "1e3": 1000.0, "1290e-2": 12.9, " +7.5\r\n": 7.5}
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "1d",
        "2f",
        "0x1p3",
        "12,90",
        "1e",
        None,
    ]
    assert_column_mapping(spark, parsing.to_double, valid | dict.fromkeys(invalid))


def test_to_timestamp_requires_exact_format_and_valid_datetime(spark, any_ansi_mode):
    in_dst_gap = "2023-03-12 02:30:00"
    in_gregorian_cutover_gap = "1582-10-10 00:00:00"
    valid = [
        in_dst_gap,
        in_gregorian_cutover_gap,
        "0001-01-01 00:00:00",
        "2024-02-29 23:59:59",
    ]
    out_of_range = ["2023-02-29 00:00:00", "2023-01-01 24:00:00", "2023-01-01 23:59:60"]
    wrong_format = [
        "2023-01-01",
        "2023-1-1 00:00:00",
        "2023-01-01T00:00:00",
        f"{valid[0]}\n",
    ]
    invalid = dict.fromkeys([*out_of_range, *wrong_format, "0000-01-01 00:00:00"])
    assert_column_mapping(
        spark,
        parsing.to_timestamp,
        {ts: datetime.fromisoformat(ts) for ts in valid} | invalid,
    )


def test_to_timestamp_with_custom_format_ignores_session_time_zone(spark):
    expected = {"12.03.2023 02:30": datetime(2023, 3, 12, 2, 30), "soon": None}
    assert_column_mapping(
        spark, lambda value: parsing.to_timestamp(value, "dd.MM.yyyy HH:mm"), expected
    )


def test_to_boolean(spark, any_ansi_mode):
    assert_column_mapping(
        spark, parsing.to_boolean, {"TRUE": True, "n": False, "1": True, "maybe": None}
    )


def test_cents_rounds_half_up(spark):
    expected = {
        1.005: 101,
        0.285: 29,
        0.004: 0,
        12.9: 1290,
        1e17: 10**19,
        1e300: 10**26,
    }
    assert_column_mapping(spark, lambda _: cents("value"), expected, "double")


def test_date_arithmetic_uses_calendar_boundaries_and_wall_clock_time(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2023-01-31 23:59:00' AS a, TIMESTAMP_NTZ '2023-02-01 00:01:00' AS b,"
        " TIMESTAMP_NTZ '2023-03-13 00:01:00' AS c"
    )
    seconds = dates.seconds_between(F.col("b"), F.col("c"))
    actual_df = timestamps_df.select(
        dates.months_crossed("a", "b"), seconds, dates.timestamp_key("a")
    )
    assert rows_of(actual_df) == [(1, 40 * 86400, 20230131235900)]


def test_case_conversion_accent_folding_and_tokenization(spark):
    assert_column_mapping(
        spark, text.lower_case, {" SÃO IVO ": " são ivo ", "ΟΔΟΣ": "οδος", None: None}
    )
    assert_column_mapping(spark, text.upper_case, {"ß": "SS", "pi": "PI"})
    assert_column_mapping(
        spark, text.fold_accents, {" são ": "sao", "sa\u0303o": "sao", None: None}
    )
    assert_column_mapping(
        spark, text.words, {"Bad,\nBAD😠 nº1": ["bad", "bad", "😠", "nº1"], "?!": []}
    )


def test_distance_km_handles_same_point_antimeridian_antipodes_and_null(spark):
    point_pairs = [
        ((1.0, 2.0), (1.0, 2.0)),
        ((0.0, 179.5), (0.0, -179.5)),
        ((8.0, 0.0), (-8.0, 180.0)),
    ]
    point_type = "struct<lat: double, lng: double>"
    points_df = spark.createDataFrame(
        [*point_pairs, (None, (0.0, 0.0))], f"a {point_type}, b {point_type}"
    )
    half_circumference = math.pi * EARTH_RADIUS_KM
    distances = [km for (km,) in rows_of(points_df.select(distance_km("a", "b")))]
    assert distances == [
        0,
        pytest.approx(half_circumference / 180),
        pytest.approx(half_circumference),
        None,
    ]
