"""Waiting rooms, opening hours and backtests against results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from visitflow.plans import capacity


def at(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-03-{text}")


def test_most_waiting(spark):
    rows = [
        ("a", at("04 08:00"), at("04 08:20")), ("a", at("04 08:10"), at("04 08:30")), ("a", at("04 08:20"), at("04 08:40")),
        ("a", at("05 09:00"), at("05 09:10")), ("a", at("05 09:10"), at("05 09:20")),  # one leaves as the other comes
        ("b", at("04 10:00"), at("04 10:05")), ("b", at("04 10:00"), at("04 10:05")),  # repeated
        ("b", at("06 10:00"), at("06 10:00")), ("b", at("06 23:00"), at("07 01:00")), ("b", None, at("06 10:00")),
        (None, at("04 08:00"), at("04 08:20")),
    ]
    waits = spark.createDataFrame(rows, "branch string, wait_start timestamp_ntz, wait_end timestamp_ntz").repartition(3)
    found = {(r.branch, r.day.day): (r.waits, r.peak, r.peak_at) for r in capacity.most_waiting(waits).collect()}
    assert found == {
        ("a", 4): (3, 2, at("04 08:10")),
        ("a", 5): (2, 1, at("05 09:00")),
        ("b", 4): (2, 2, at("04 10:00")),
    }


def test_regular_hours(spark):
    first = datetime(2024, 3, 1)
    seen = [(7, 2), (8, 15), (15, 6), (21, 1), (9, 20)]
    rows = [("a", first + timedelta(days=d, hours=hour)) for hour, days in seen for d in range(days)]
    visits = spark.createDataFrame(rows * 2, "branch string, wait_start timestamp_ntz")
    assert [tuple(r) for r in capacity.regular_hours(visits).collect()] == [("a", 20, 7, 15)]


def test_backtest(spark):
    roster = spark.createDataFrame([("a", 8, 20), ("a", 9, 10)], "branch string, hour int, staff_capacity long")
    rows = [("a", 8, 1, 12), ("a", 8, 2, 25), ("a", 8, 3, 31), ("a", 23, 1, 99)]
    cells = spark.createDataFrame(rows, "branch string, hour int, day int, visits long")
    found = {tuple(r) for r in capacity.backtest(roster, cells).collect()}
    assert found == {("a", 8, 20, 3, 31, 2, 16), ("a", 9, 10, 0, 0, 0, 0)}
