"""Laws every result must satisfy, on generated inputs and on the test tables."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitflow.operators import cleaning, demand, metrics, stats, staffing
from visitflow.plans import staffing as staffing_jobs

FEW = settings(max_examples=8, deadline=None)
MANY = settings(max_examples=200, deadline=None)

values = st.lists(st.one_of(st.none(), st.integers(-50, 2000).map(float)), min_size=1, max_size=40)


@FEW
@given(vals=values, bins=st.integers(1, 60))
def test_histogram_counts_sum_to_rows(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    hist = stats.histogram(df, "v", bins).collect()
    n = sum(v is not None for v in vals)
    assert sum(r["count"] for r in hist) == n
    assert len(hist) == (bins if n else 0)


@FEW
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 50).map(float)), st.one_of(st.none(), st.integers(-5, 50).map(float))), min_size=1, max_size=30))
def test_correlations_are_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    cells = {(r.row_metric, r.col_metric): r.r for r in stats.pearson_matrix(df, ["a", "b"]).collect()}
    assert cells[("a", "b")] == cells[("b", "a")]
    for v in cells.values():
        assert v is None or -1.0 - 1e-12 <= v <= 1.0 + 1e-12


dates = st.sampled_from(["19991231", "20000101", "20240230", "2024-03-04", "1999-12-31 23:59:59", "junk", None, "20240304"])


@FEW
@given(rows=st.lists(st.tuples(dates, dates), min_size=1, max_size=25))
def test_date_floor_rejects_plus_kept_equal_input(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    kept = cleaning.filter_min_date(df, ["a", "b"]).count()
    rejected = sum(r.rejected for r in cleaning.min_date_audit(df, ["a", "b"]).collect())
    assert kept + rejected == len(rows)


SHIFTS = [(s, 8, 150.0) for s in range(7)] + [(s, 4, 90.0) for s in range(11)]


@MANY
@given(required=st.lists(st.integers(0, 40), min_size=14, max_size=14))
def test_every_plan_covers_every_hour(required):
    counts, objective = staffing.min_cost_cover(required, SHIFTS)
    cover = [0] * 14
    for (s, n, _), c in zip(SHIFTS, counts):
        assert c >= 0
        for h in range(s, s + n):
            cover[h] += c
    assert all(c >= r for c, r in zip(cover, required))
    assert objective == sum(c * k for (_, _, k), c in zip(SHIFTS, counts))


def test_results_do_not_change_under_repartition(spark):
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.01", "visit_export.parquet"))
    a = demand.hourly_demand(metrics.prepare_visits(raw)).collect()
    b = demand.hourly_demand(metrics.prepare_visits(raw.repartition(13, "TEPMinutos"))).collect()
    def key(r):
        return (r.branch, r.hour)

    assert sorted(a, key=key) == sorted(b, key=key)


def test_roster_and_cost_laws(spark):
    folder = os.path.join(data_root(), "odd")
    roster = staffing_jobs.hourly_roster(spark, folder)
    for r in roster.collect():
        assert r.full_time_staff + r.part_time_staff >= r.required
        assert r.staff_capacity >= r.demand
    cost = staffing_jobs.hourly_cost(spark, folder)
    per_branch = cost.groupBy("branch").agg(
        (F.sum("full_time_cost") / 150).alias("ft_hours"), (F.sum("part_time_cost") / 90).alias("pt_hours")
    )
    plan = staffing_jobs.staffing_plan(spark, folder).groupBy("branch").agg(
        F.sum(F.when(F.col("kind") == "full_time", F.col("headcount"))).alias("ft"),
        F.sum(F.when(F.col("kind") == "part_time", F.col("headcount"))).alias("pt"),
    )
    # Plans are not unique; compare each branch's hours with its own plan from the same run.
    joined = per_branch.join(plan, "branch").collect()
    assert joined
    for r in joined:
        assert r.ft_hours == 8 * r.ft and r.pt_hours == 4 * r.pt
