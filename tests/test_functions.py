"""Parsing and derived-value column functions on worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from visitflow.functions import (
    age_group,
    age_years,
    parse_compact_date,
    parse_iso_datetime,
    parse_mixed_datetime,
    parse_wait_end,
    parse_wait_start,
    sla_flag,
    weekday_name,
)

# text -> does it parse as (compact date, ISO date-time, wait start, wait end, mixed)
CASES = [
    ("2024-03-04 08:00:00.5", (False, True, True, False, True)),
    ("2024-03-04 08:00:00.1234567", (False, True, True, False, True)),
    ("2024-03-04 08:00:00", (False, True, True, False, True)),
    ("2024-03-04T08:00:00.250", (False, True, False, True, True)),
    ("2024-03-04T08:00:00", (False, True, False, False, True)),
    ("20240304", (True, False, False, False, True)),
    ("20240230", (False, False, False, False, False)),
    ("junk", (False, False, False, False, False)),
    (" 2024-03-04 08:00:00", (False, False, False, False, False)),
    ("2024-03-04", (False, True, False, False, True)),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parsers(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(
        parse_compact_date("s").isNotNull(),
        parse_iso_datetime("s").isNotNull(),
        parse_wait_start("s").isNotNull(),
        parse_wait_end("s").isNotNull(),
        parse_mixed_datetime("s").isNotNull(),
    ).first()
    assert tuple(row) == expected


def test_fractions_truncate_to_microseconds(spark):
    df = spark.createDataFrame([("2024-03-04 08:00:00.1234567",), ("2024-03-04T08:00:00.250",)], "s string")
    got = [r[0] for r in df.select(parse_iso_datetime("s")).collect()]
    assert got == [dt.datetime(2024, 3, 4, 8, 0, 0, 123456), dt.datetime(2024, 3, 4, 8, 0, 0, 250000)]


def test_compact_date_from_numbers(spark):
    df = spark.createDataFrame([(20240304,), (2024031,), (20241301,), (None,)], "d bigint")
    got = [r[0] for r in df.select(parse_compact_date("d")).collect()]
    assert got == [dt.date(2024, 3, 4), None, None, None]


def test_mixed_reads_eight_digits_as_midnight(spark):
    df = spark.createDataFrame([("20000101",), ("1999-12-31 23:59:59",)], "s string")
    got = [r[0] for r in df.select(parse_mixed_datetime("s")).collect()]
    assert got == [dt.datetime(2000, 1, 1), dt.datetime(1999, 12, 31, 23, 59, 59)]


def test_age_groups(spark):
    years = [2007, 2006, 1985, 1984, 1960, 1959, 2030]
    df = spark.createDataFrame([(f"{y}-05-01",) for y in years] + [(None,)], "b string")
    out = df.select(age_group(age_years(parse_iso_datetime("b"), "2024-12-31")).alias("g")).collect()
    assert [r.g for r in out] == [
        "Niño/a", "Joven", "Joven", "Adulto", "Adulto", "Adulto mayor", "Niño/a", None,
    ]


def test_sla_flag_and_weekday(spark):
    df = spark.createDataFrame([(0.0,), (20.0,), (20.5,), (None,)], "w double")
    assert [r[0] for r in df.select(sla_flag("w")).collect()] == [True, True, False, False]
    day = spark.createDataFrame([(dt.datetime(2024, 3, 4, 8),)], "t timestamp_ntz")
    assert day.select(weekday_name("t")).first()[0] == "Monday"
    assert day.select(F.hour("t")).first()[0] == 8
