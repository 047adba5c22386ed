"""Test column expressions on boundary values."""

import sys
from datetime import date, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from stagewarden.functions import grading, text, times
from stagewarden.functions.measures import percent
from tests.support.landing import create_df
from tests.support.results import collect_sorted_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each string to its expected value."""

    def assert_mapping(column_fn, expected):
        input_df = create_df(spark, "value string", [(value,) for value in expected])
        assert (
            dict(
                collect_sorted_tuples(
                    input_df, "value", column_fn("value").alias("result")
                )
            )
            == expected
        )

    return assert_mapping


def test_supported_timestamp_formats_parse_as_utc(check):
    check(
        times.parse_time_text,
        {
            "2026-05-01": datetime(2026, 5, 1),
            "2026-05-01T08:30:00": datetime(2026, 5, 1, 8, 30),
            "2026-03-08 02:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000),
            "2026-05-01T08:30:00.999999999999Z": datetime(
                2026, 5, 1, 8, 30, 0, 999_999
            ),
            "2026-05-01T01:00:00+05:30": datetime(2026, 4, 30, 19, 30),
            "2026-05-01 23:00:00-07:00": datetime(2026, 5, 2, 6),
            "20240229T235959Z": datetime(2024, 2, 29, 23, 59, 59),
            "0001-01-01": datetime.min,
            "9999-12-31T23:59:59.999999Z": datetime.max,
            "0": datetime(1970, 1, 1),
            "0" * 30 + "60": datetime(1970, 1, 1, 0, 1),
            "10000000000": datetime(2286, 11, 20, 17, 46, 40),
            "10000000001": datetime(1970, 4, 26, 17, 46, 40, 1_000),
            "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999_000),
        },
    )


def test_invalid_timestamps_parse_as_null(check):
    unsupported = [
        None,
        "",
        "now",
        "2026-05",
        "T08:15:00",
        "2026-05-01T08:30",
        "2026-05-01Z",
        "-5",
    ]
    malformed = [
        " 2026-05-01",
        "2026-05-01\n",
        "1 ",
        "2026-05-01T08:30:00T00:00:00",
        "٣٣",
        "1.5",
    ]
    nonexistent = [
        "2026-02-29",
        "2026-05-01T24:00:00",
        "2026-05-01T08:30:60Z",
        "20261301T000000Z",
    ]
    out_of_range = [
        "253402300800000",
        "9" * 20,
        "9999-12-31T23:00:00-01:00",
        "0000-12-31",
    ]
    check(
        times.parse_time_text,
        dict.fromkeys(unsupported + malformed + nonexistent + out_of_range),
    )


def test_dates_and_weeks_use_utc(check):
    parse = times.parse_time_text
    sunday = "2026-05-03T23:59:59"
    monday = "2026-05-04"
    before_epoch = "1969-12-31T23:00:00"
    check(
        lambda value: times.utc_date(parse(value)),
        {
            sunday: date(2026, 5, 3),
            monday: date(2026, 5, 4),
            before_epoch: date(1969, 12, 31),
        },
    )
    check(
        lambda value: times.utc_week_start(parse(value)),
        {sunday: date(2026, 4, 27), monday: date(2026, 5, 4)},
    )
    check(
        lambda value: times.format_utc_timestamp(parse(value)),
        {"2026-05-01T08:30:59.9Z": "2026-05-01T08:30:59+00:00"},
    )


def test_name_key_strips_exactly_unicode_whitespace(check):
    spaces = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if chr(codepoint).isspace()
    ]
    expected = {f"{space}A{space}B{space}": f"a{space}b" for space in spaces}
    expected |= {None: "", " \t": "", "\u200bÄ": "\u200bä", "ΟΔΟΣ": "οδος", "à…": "à…"}
    check(text.name_key, expected)


def test_normalize_item_type_removes_every_synapse_occurrence(check):
    check(
        text.normalize_item_type,
        {"SynapseJobSynapse": "Job", "synapse": "synapse", None: ""},
    )


def test_path_to_item_returns_first_segment_up_to_first_dot(check):
    paths = {
        "/Plan v3.1.Report/x": "Plan v3",
        "//Fin//Close.Report": "Fin",
        "/.config": "",
    }
    check(text.path_to_item, paths)
    check(
        text.has_path_segment,
        {"/": False, "": False, "//": False, "/ ": True, "a": True},
    )


def test_ticket_convention(check):
    valid = ["OPS-12: Fix totals", "A-1: é", "A2B-007: x\nmore"]
    invalid = [
        None,
        " OPS-1: x",
        "ops-1: x",
        "1A-1: x",
        "OPS-: x",
        "OPS-1:x",
        "OPS-1: ",
        "A-1: \xa0x",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, "x\nOPS-1: x"], False
    )
    check(text.follows_ticket_convention, expected)


def test_rounded_percentages_are_exact(spark):
    pairs = [
        (part, whole) for whole in (16, 28, 400, 2000) for part in range(whole + 1)
    ]
    rate = percent("part", "whole")
    rates_df = create_df(spark, "part long, whole long", pairs).select(
        "*", F.bround(rate, 1).alias("half_even"), F.round(rate, 1).alias("half_up")
    )
    for part, whole, half_even, half_up in collect_sorted_tuples(rates_df):
        tenths = Fraction(1000 * part, whole)
        assert (half_even, half_up) == (
            round(tenths) / 10,
            int(tenths + Fraction(1, 2)) / 10,
        )


def test_severity_for_all_rule_combinations(spark):
    schema = ", ".join(
        f"{rule} boolean" for rule in (*grading.RULE_POINTS, "v4_direct_edit_prod")
    )
    scored_df = create_df(spark, schema, product([False, True], repeat=5)).select(
        "*",
        grading.score_severity().alias("severity"),
        grading.flag_violation().alias("violation"),
    )
    for v1, v2, v3, v4_test, v4_prod, severity, violation in collect_sorted_tuples(
        scored_df
    ):
        severity_by_points = ["NONE", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "HIGH"]
        assert severity == (
            "CRITICAL" if v4_prod else severity_by_points[v1 + v3 + 2 * (v2 + v4_test)]
        )
        assert violation == (severity != "NONE")
