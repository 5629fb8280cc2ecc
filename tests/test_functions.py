"""Edge-case tests for column expressions. All invalid values are synthetic."""

import json
import sys
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, parse_json, struct

from skyledger.functions import geo, json_values, numbers, text, times
from tests.builders import INF, NAN, make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input of the given type to its expected output."""

    def assert_outputs(
        column_fn: Callable[[Column], Column], data_type: str, cases: dict
    ) -> None:
        input_df = make_dataframe(
            spark, f"value {data_type}", [(value,) for value in cases]
        )
        outputs = [
            result for (result,) in input_df.select(column_fn(col("value"))).collect()
        ]
        assert dict(zip(cases, outputs)) == cases

    return assert_outputs


def test_gold_rounds_half_even_in_floating_point(check):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        1.015: 1.01,
        8.345: 8.35,
        -0.125: -0.12,
        None: None,
    }
    check(lambda value: numbers.round_half_even(value, 2), "double", cases)


@pytest.mark.parametrize(
    ("readings", "mean"),
    [
        ([0.12, 0.13], 0.13),
        ([-0.12, -0.13], -0.13),
        ([1.015, NAN, INF, None], 1.02),
        ([NAN], None),
        ([1e17, 3.0, -1e17], 1.0),
    ],
)
def test_views_round_exact_mean_half_away_from_zero(spark, readings, mean):
    df = make_dataframe(spark, "speed double", [(reading,) for reading in readings])
    assert df.agg(numbers.rounded_mean("speed", 2)).first()[0] == mean


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rounded_mean_raises_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(
        Exception, match="speed has a value too large for an exact mean"
    ):
        make_dataframe(spark, "speed double", [(1e300,)]).agg(
            numbers.rounded_mean("speed", 2)
        ).collect()


def test_nan_becomes_null_and_zero_is_preserved(check):
    check(
        numbers.nan_to_null,
        "double",
        {NAN: None, 0.0: 0.0, 245.3: 245.3, INF: INF, None: None},
    )


def test_normalize_text_trims_and_nulls_placeholders_but_preserves_case(check):
    cases = {
        "TST1  ": "TST1",
        "\tA b\r\n": "A b",
        " None ": None,
        "none": "none",
        "": None,
        "~é~": "~é~",
        None: None,
    }
    check(text.normalize_text, "string", cases)


def test_strip_trims_all_unicode_whitespace_and_preserves_other_characters(check):
    spaces = [
        chr(code)
        for code in range(sys.maxunicode)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    ]
    cases = {f"{space} a{space}b {space}": f"a{space}b" for space in spaces}
    check(text.strip, "string", {**cases, "​a﻿": "​a﻿"})


def test_floor_to_window_rounds_down_and_nulls_out_of_range_epochs(check):
    cases = {
        299: datetime(1970, 1, 1),
        300: datetime(1970, 1, 1, 0, 5),
        -1: datetime(1969, 12, 31, 23, 55),
        1772937010: datetime(2026, 3, 8, 2, 30),
        2**63 - 1: None,
        -(2**63): None,
    }
    check(times.floor_to_window, "long", cases)


def test_parse_timestamp_accepts_exactly_three_formats(check):
    valid_cases = dict.fromkeys(
        ["2026-03-09 00:00:00", "2026-03-09", "1773014400"], datetime(2026, 3, 9)
    )
    invalid_inputs = [
        "2026-02-30",
        " 2026-03-09",
        "2026-03-09\n",
        "2026-03-09T00:00:00",
        "2026-03-09 23:59:60",
        "-1",
        "",
    ]
    check(
        times.parse_timestamp,
        "string",
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_time_threshold_comparison_does_not_overflow(check):
    check(
        lambda earlier: times.exceeds_by(lit(901), earlier, 900),
        "long",
        {0: True, 1: False, 2**63 - 1: False},
    )


def test_is_json_requires_exactly_one_valid_json_value(check):
    valid = ['{"a": 1}', " [] \n", "null", "0", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} {}",
        "1, 2",
        "1] [2",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        "01",
        "<html>",
    ]
    check(
        json_values.is_json,
        "string",
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


@pytest.mark.parametrize(
    ("convert", "cases"),
    [
        (
            json_values.to_number,
            {"1.5": 1.5, '"-2e1"': -20.0, '"12f"': None, '"NaN"': None, "1e999": None},
        ),
        (json_values.to_number, {"true": None, "[1]": None, "null": None, '""': None}),
        (
            json_values.to_integer,
            {
                "7.9": 7,
                '"-7.9"': -7,
                str(2**63 - 1): 2**63 - 1,
                "1e19": None,
                "true": None,
            },
        ),
        (
            json_values.to_flag,
            {"true": True, "0": False, "-0.5": True, '"true"': None, "null": None},
        ),
        (
            json_values.is_truthy,
            {"null": False, "0.00": False, '""': False, '"false"': True, "2": True},
        ),
        (
            json_values.to_integers,
            {
                "[1, -2]": [1, -2],
                "[]": [],
                "[1.5]": None,
                '"[1]"': None,
                "[3000000000]": None,
            },
        ),
        (json_values.to_text, {json.dumps(" 00é "): " 00é ", "12": "12", "null": None}),
    ],
)
def test_json_values_convert(check, convert, cases):
    check(lambda value: convert(parse_json(value)), "string", cases)


def _make_equator_point(longitude: Column) -> Column:
    return struct(lit(0.0).alias("latitude"), longitude.alias("longitude"))


def test_distance_uses_shortest_arc_across_antimeridian(check):
    def compute_distance_from_179_east(longitude: Column) -> Column:
        return F.round(
            geo.distance_km(
                _make_equator_point(lit(179.0)), _make_equator_point(longitude)
            )
        )

    check(
        compute_distance_from_179_east,
        "double",
        {179.0: 0.0, -179.0: 222.0, -1.0: 20015.0},
    )


def test_interpolation_crosses_antimeridian(check):
    def compute_midpoint_from_179_east(longitude: Column) -> Column:
        return geo.interpolate(
            _make_equator_point(lit(179.0)), _make_equator_point(longitude), lit(0.5)
        )["longitude"]

    check(
        compute_midpoint_from_179_east,
        "double",
        {177.0: 178.0, -179.0: -180.0, -175.0: -178.0},
    )
