"""Cleaning cohorts and filters on hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import minutes, raw_visits
from visitflow.operators import cleaning


def test_iqr_filter_is_sequential(spark):
    pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 11), (100, 50)]
    cohorts = cleaning.visit_cohorts(minutes(spark, pairs), ["no_outliers"])
    kept = sorted((r.wait_min, r.service_min) for r in cohorts.collect())
    # Wait fences [-2.5, 11.5] drop (100, 50); service fences of the rest [-2, 10] drop (7, 11).
    assert kept == [(float(i), float(i)) for i in range(1, 7)]


def test_long_wait_bounds_are_inclusive(spark):
    pairs = [(19, 5), (20, 1), (240, 1000), (241, 5), (30, 0)]
    cohorts = cleaning.visit_cohorts(minutes(spark, pairs), ["long_wait"])
    assert sorted((r.wait_min, r.service_min) for r in cohorts.collect()) == [(20.0, 1.0), (240.0, 1000.0)]


def test_validity_needs_both_times_in_order(spark):
    rows = [
        {"TEPHoraFin": "2024-03-04T08:30:00.1"},  # after the start
        {"TEPHoraFin": "2024-03-04T08:00:00.5"},  # equal to the start
        {"TEPHoraFin": "2024-03-04T07:00:00.0"},  # before the start
        {"TEPHoraFin": "2024-03-04T09:00:00"},  # no fraction: unreadable
        {"TEPMinutos": 30.0, "TAPMinutos": 5.0},  # default end 08:12:00.500
    ]
    df = raw_visits(spark, [dict(r, TEPMinutos=r.get("TEPMinutos", 30.0)) for r in rows])
    valid = cleaning.visit_cohorts(df, ["long_wait_valid"]).collect()
    assert sorted(r.TEPHoraFin for r in valid) == sorted(
        ["2024-03-04T08:12:00.500", "2024-03-04T08:00:00.5", "2024-03-04T08:30:00.1"]
    )


def test_complete_treats_nan_as_missing(spark):
    df = raw_visits(spark, [{}, {"TEPMinutos": float("nan")}, {"Sucursal": None}, {}])
    assert cleaning.visit_cohorts(df, ["complete"]).count() == 2


def test_repeated_rows_stay(spark):
    df = raw_visits(spark, [{}, {}, {}])
    assert cleaning.visit_cohorts(df, ["complete"]).count() == 3


def test_validation_reasons_sorted(spark):
    df = raw_visits(
        spark,
        [
            {},
            {"TEPMinutos": -1.0, "TEPFechaEspera": 19991231, "TEPHoraInicio": "junk"},
            {"TEPHoraFin": "2024-03-04T07:00:00.0"},
            {"EstudioModalidad": None},
        ],
    )
    got = [r.reasons for r in cleaning.validation_reasons(df).collect()]
    assert got == [[], ["bad_date", "bad_wait_start", "negative_minutes"], ["end_before_start"], ["missing_value"]]


def test_approx_fences_stay_within_rank_error(spark):
    pairs = [(float(i % 97), float(i % 31)) for i in range(5000)] + [(5000.0, 1.0)]
    raw = minutes(spark, pairs)
    exact = cleaning.visit_cohorts(raw, ["no_outliers"]).count()
    approx = cleaning.no_outliers_raw(raw, accuracy=10000).count()
    assert abs(exact - approx) <= 0.002 * len(pairs)
    assert cleaning.no_outliers_raw(raw).filter(F.col("TEPMinutos") == 5000.0).count() == 0


def test_generic_filters(spark):
    pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 11), (100, 50)]
    df = spark.createDataFrame([(float(w), float(s)) for w, s in pairs], "wait_min double, service_min double")
    kept = sorted((r.wait_min, r.service_min) for r in cleaning.filter_iqr(df, ["wait_min", "service_min"]).collect())
    assert kept == [(float(i), float(i)) for i in range(1, 7)]
    mixed = spark.createDataFrame(
        [(-1.0, 2.0), (3.0, float("nan")), (None, 1.0), (20.0, 1.0), (240.0, 1000.0), (241.0, 5.0)],
        "wait_min double, service_min double",
    )
    assert cleaning.drop_incomplete(mixed).count() == 4
    assert cleaning.drop_incomplete(mixed, ["wait_min"]).count() == 5
    assert cleaning.filter_non_negative(mixed.na.drop()).count() == 3
    assert cleaning.filter_long_waits(mixed).count() == 2


def test_filter_chronological(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 4, 8)
    df = spark.createDataFrame(
        [(t, t + dt.timedelta(minutes=5)), (t, t), (t, t - dt.timedelta(minutes=1)), (t, None)],
        "wait_start timestamp_ntz, wait_end timestamp_ntz",
    )
    assert cleaning.filter_chronological(df).count() == 2
