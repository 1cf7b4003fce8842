"""Test column functions on edge cases. The malformed values are synthetic."""

import csv
import itertools
import math
from datetime import date

import pytest
from pyspark.sql.functions import struct

from blotter.functions.crime_fields import is_firearm, is_located, off_null_island
from blotter.functions.temporal import (
    calendar_day,
    clock_time,
    part_of_day,
    written_month,
    written_year,
)
from blotter.functions.text import code_number, code_set, plain_decimal, tidy_address
from blotter.operators.bounded import create_local_df


def apply_to_texts(spark, function, texts):
    """Apply a column function to each string and return a mapping of input to result."""
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            written_year,
            {
                "01/08/2010 12:00:00 AM": 2010,
                "02/30/1900": 1900,
                "UNKNOWN": None,
                "": None,
                None: None,
            },
        ),
        (
            written_month,
            {"01/08/2010": 1, "25/12/2015": 25, "1/5/2015": None, "+1/01/2015": 1},
        ),
        (
            calendar_day,
            {
                "02/29/2016 12:00:00 AM": date(2016, 2, 29),
                "02/29/2015": None,
                "25/12/2015": None,
                "1/5/2015": None,
                "2015-01-05": None,
                "01/01/0000": None,
            },
        ),
        (
            code_number,
            {
                "07": 7,
                " 7 ": 7,
                "000000007": 7,
                "0000000007": None,
                "+7": None,
                "7.0": None,
                "7\n": None,
            },
        ),
        (
            plain_decimal,
            {
                "-118.25": -118.25,
                "+07": 7.0,
                "1.": None,
                ".5": None,
                "1e3": None,
                "NaN": None,
                " 1": None,
            },
        ),
        (
            tidy_address,
            {
                "1 A ST": "1 A ST",
                " 1  a\t\nst ": "1 A ST",
                "östra väg": "ÖSTRA VÄG",
                " \t": None,
                "": None,
            },
        ),
        (code_set, {" b  a b ": ["a", "b"], "10 9 1": ["1", "10", "9"], "": []}),
    ],
)
def test_parses_edge_case_values(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def test_clock_time_accepts_all_and_only_valid_times(spark):
    texts = {f"{number:0{width}d}" for number in range(3000) for width in (1, 3, 4, 5)}
    valid = {
        text
        for text in texts
        if len(text) <= 4 and int(text) < 2400 and int(text) % 100 < 60
    }
    assert apply_to_texts(spark, clock_time, texts) == {
        text: int(text) if text in valid else None for text in texts
    }


def test_part_of_day_supports_clock_and_minutes_encodings(spark):
    expected = {
        "30": ("Night", "Night"),
        "459": ("Night", "Morning"),
        "500": ("Morning", "Morning"),
        "0830": ("Morning", "Afternoon"),
        "1159": ("Morning", "Evening"),
        "1200": ("Afternoon", "Evening"),
        "1659": ("Afternoon", "Night"),
        "1700": ("Evening", "Night"),
        "2059": ("Evening", "Night"),
        "2100": ("Night", "Night"),
        "1175": (None, "Evening"),
        None: (None, None),
    }

    def apply_both_encodings(column):
        return struct(part_of_day(column), part_of_day(column, "minutes"))

    assert apply_to_texts(spark, apply_both_encodings, expected) == expected


@pytest.mark.parametrize(
    "rule, kept",
    [
        (off_null_island, [0, 2, 3, 5, 6]),
        (lambda: off_null_island("either"), [0, 5, 6]),
        (is_located, [0]),
    ],
)
def test_coordinate_filters(spark, rule, kept):
    points = [
        (34.0, -118.2),
        (0.0, 0.0),
        (0.0, -118.3),
        (None, -118.3),
        (None, None),
        (-118.2, 34.0),
        (math.nan, 1.0),
    ]
    df = create_local_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "n int, lat double, lon double",
    )
    assert [row.n for row in df.filter(rule()).collect()] == kept


def test_firearm_codes_are_compared_as_raw_strings(spark):
    codes = create_local_df(
        spark,
        zip(["102", "1", "102.0", "0102", " 102", "", None]),
        "weapon_used_cd string",
    )
    assert [is_match for (is_match,) in codes.select(is_firearm()).collect()] == [
        True
    ] * 3 + [False] * 4
