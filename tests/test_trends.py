"""Unusual days, forecasts and spellings against results worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

from visitflow.plans import trends

MONDAY = date(2024, 1, 1)


def test_outlier_days(spark):
    rows = [("a", MONDAY + timedelta(weeks=w), 5.0) for w, n in enumerate([10, 11, 12, 13, 40]) for _ in range(n)]
    rows += [("a", MONDAY + timedelta(days=1), 900.0), (None, MONDAY, 1.0), ("a", None, 1.0), ("b", MONDAY, None)]
    visits = spark.createDataFrame(rows, "branch string, visit_date date, wait_min double").repartition(3)
    found = [tuple(r) for r in trends.outlier_days(visits).collect()]
    assert found == [("a", MONDAY + timedelta(weeks=4), "visits", 40.0, 8.0, 16.0)]


def test_forecast_follows_hours_and_weekdays(spark):
    days = [MONDAY + timedelta(days=d) for d in range(21)]
    rows = [("a", d, h, n * (2 if d.weekday() == 0 else 1)) for d in days for h, n in ((8, 8), (9, 4))]
    rows += [("a", MONDAY, 3, 500), ("late", days[-1], 8, 5), ("a", None, 8, 5)]
    cells = spark.createDataFrame(rows, "branch string, day date, hour int, visits long")
    found = {(r.branch, r.visit_date, r.hour): (r.actual, round(r.predicted, 9)) for r in trends.forecast_visits(cells, MONDAY, weeks=2, ahead=7).collect()}
    assert len(found) == 7 * 14 and {b for b, _, _ in found} == {"a"}
    assert found["a", days[14], 8] == (16, 16) and found["a", days[15], 9] == (4, 4) and found["a", days[15], 10] == (0, 0)
