"""Tests for timestamp, percentage and CSV parsing column expressions. The malformed lines are synthetic."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curate.functions.clock import (
    hour_start,
    timestamp_ntz_literal,
    resolve_as_of,
    seconds_between,
)
from curate.functions.compare import percent
from curate.operators.parsing import parse_lines
from curate.schema import LINE_SCHEMA, RECORD_COLUMNS
from tests.support import at, delta, make_df


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def parse(spark, *lines: str):
    return parse_lines(
        make_df(spark, [{"line_text": line} for line in lines], LINE_SCHEMA)
    ).collect()


def test_as_of_defaults_to_6am_next_day_across_dst_change(spark):
    deltas_df = make_df(spark, [delta(batch_date=date(2024, 3, 9))])
    assert deltas_df.select(resolve_as_of()).first()[0] == at("2024-03-10 06:00")


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    singapore_time = datetime(2024, 3, 1, 8, tzinfo=timezone(timedelta(hours=8)))
    assert evaluate_expression(spark, timestamp_ntz_literal(singapore_time)) == at(
        "2024-03-01 00:00"
    )


def test_hour_start_ignores_dst_gap_in_session_timezone(spark):
    assert evaluate_expression(
        spark, hour_start(timestamp_ntz_literal(at("2024-03-10 02:30")))
    ) == at("2024-03-10 02:00")


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    earlier = timestamp_ntz_literal(at("2024-03-01 00:00:00"))
    later = timestamp_ntz_literal(at("2024-03-01 00:00:01.5"))
    assert evaluate_expression(
        spark, F.array(seconds_between(earlier, later), seconds_between(later, earlier))
    ) == [1, -2]


@pytest.mark.parametrize(
    ("part", "whole", "expected"), [(201, 20_000, 1.01), (2, 3, 66.67), (0, 0, None)]
)
def test_percentages_are_rounded_half_up(spark, part, whole, expected):
    assert evaluate_expression(spark, percent(F.lit(part), F.lit(whole))) == expected


def test_reports_parse_error_for_each_malformed_line(spark):
    expected_errors = {
        "A,2024-03-01T10:00:00,Jo,1990-01-01,SG,TRUE,": None,
        ',,"Doe, Jo",,,,""': None,
        "A,nonsense,Jo": "TOO_FEW_FIELDS",
        "A,2024-03-01T10:00:00,Jo,1990-01-01,SG,true,,": "TOO_MANY_FIELDS",
        "A,2024-03-01 10:00:00,Jo,nonsense,SG,true,": "source_updated_at",
        "A,2024-03-01T10:00:00,Jo,2023-02-29,SG,true,": "dob",
        "A,2024-03-01T10:00:00,Jo,1990-01-01,SG,yes,": "is_deleted",
        "A,2024-03-01T10:00:00,Jo,1990-01-01,SG,true,2024-03-01": "ingested_at",
    }
    assert {
        row.line_text: row.problem for row in parse(spark, *expected_errors)
    } == expected_errors


def test_unparseable_value_nulls_only_its_own_column(spark):
    (row,) = parse(spark, " A ,2024-13-01T10:00:00,NULL,1990-01-01,060,False,")
    assert [row[name] for name in RECORD_COLUMNS] == [
        " A ",
        None,
        "NULL",
        date(1990, 1, 1),
        "060",
        False,
        None,
    ]


def test_long_quoted_field_is_not_truncated(spark):
    (row,) = parse(spark, 'A,,"' + 'ab, \\"' * 50_000 + '",,SG,,')
    assert (row.name, row.country) == ('ab, "' * 50_000, "SG")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(' ,"aë日\t#$1', min_size=1), min_size=20, max_size=40))
def test_quoted_text_round_trips(spark, names):
    escaped_names = (name.replace('"', '\\"') for name in names)
    rows = parse(spark, *(f'A,,"{text}",,SG,,' for text in escaped_names))
    assert [(row.name, row.problem) for row in rows] == [(name, None) for name in names]
