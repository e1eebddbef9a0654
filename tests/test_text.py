"""Tests for parsing values from text. The malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import struct

from lotwatch.functions import text
from lotwatch.operators.frames import create_small_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def read(request, spark):
    """Evaluate an expression over input strings in the ``raw`` column, with ANSI mode on and off."""

    def evaluate(expression, raw_values):
        df = create_small_df(
            spark, [{"raw": raw} for raw in raw_values], "raw string"
        ).repartition(1)
        return dict(df.select("raw", expression).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield evaluate
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_amount_extracts_first_unsigned_number_unless_it_contains_comma(read):
    expected = {
        "$250.00": 250.0,
        "fee 12.5 of 30": 12.5,
        "-5": 5.0,
        ".5": 5.0,
        "1e3": 1.0,
        "7, or 8": 7.0,
        **dict.fromkeys(["$1,500.00", "250,00", "＄２５０", "n/a", "", None]),
    }
    assert read(text.parse_amount("raw"), expected) == expected
    unparseable_flags = read(text.has_unparseable_amount("raw"), expected)
    assert {raw for raw, flagged in unparseable_flags.items() if flagged} == {
        "$1,500.00",
        "250,00",
    }


def test_number_accepts_only_decimal_notation(read):
    expected = {
        "42.5": 42.5,
        "\b -8.3E1\n": -83.0,
        "+.5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            [
                "NaN",
                "Infinity",
                "inf",
                "42,35",
                "1d",
                "2f",
                "0x1p3",
                "４２",
                "4 2",
                "\xa04",
                ".",
                "",
                None,
            ]
        ),
    }
    assert read(text.number("raw"), expected) == expected


def test_parse_truncated_int_rounds_toward_zero_and_returns_null_on_overflow(read):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        "-0.5": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "1e999": None,
    }
    assert read(text.parse_truncated_int("raw"), expected) == expected


def test_parse_point_uses_first_single_line_parenthesized_group(read):
    # Expected values are (is_geotagged, latitude, longitude, has_unparseable_point).
    expected = {
        "1 A St\nTown\n(42.3, -83.1)": (True, 42.3, -83.1, False),
        "1 A St\bTown\b(\b42.3 ,-83.1, 9)": (True, 42.3, -83.1, False),
        "((42.3, (-83.1))": (True, 42.3, -83.1, False),
        "1 A St (SIDE\n(42.3, -83.1) (1.0, 2.0)": (True, 42.3, -83.1, False),
        "1 A St (SIDE\b(42.3, -83.1)": (True, None, -83.1, True),
        "1 A St (REAR)\n(42.3, -83.1)": (True, None, None, True),
        **{
            f"1 A St (RE{line_break}AR) (42.3, -83.1)": (True, 42.3, -83.1, False)
            for line_break in "\n\r\x85\u2028\u2029"
        },
        "(42.3,\n-83.1)": (True, None, None, False),
        "(42.3)": (False, 42.3, None, True),
        "()": (False, None, None, True),
        "(42.3, -83.1": (False, None, None, False),
        "PO BOX 7": (False, None, None, False),
    }
    result_col = struct(
        text.is_geotagged("raw"),
        *text.parse_point("raw"),
        text.has_unparseable_point("raw"),
    )
    assert read(result_col, expected) == expected


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        ("int", {"+7": 7, "-007": -7, "2147483648": None, "7.0": None, " 7": None}),
        ("bigint", {"2147483648": 2**31, "9223372036854775808": None}),
        (
            "timestamp_ntz",
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-02-30 00:00:00": None,
                "2025": None,
            },
        ),
    ],
)
def test_cast_field_returns_null_for_invalid_values(read, kind, expected):
    assert read(text.cast_field("raw", kind), expected) == expected
