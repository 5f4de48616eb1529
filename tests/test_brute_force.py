"""Queries without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitflow.operators import cleaning
from visitflow.plans import dashboard


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_reservations_within_error(spark, folder):
    raw = spark.read.parquet(f"{folder}/visit_export.parquet")
    exact = {
        r.branch: (r.rows, r.exact)
        for r in raw.filter(F.col("Sucursal").isNotNull())
        .groupBy(F.col("Sucursal").alias("branch"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ReservacionSP").alias("exact"))
        .collect()
    }
    got = dashboard.approx_distinct_reservations(spark, folder).collect()
    assert {r.branch for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[r.branch]
        assert r.rows == rows
        assert abs(r.reservations - distinct) <= 0.05 * distinct + 2


def test_approx_quartiles_within_rank_error(spark, folder):
    rows = cleaning.working_visits(spark.read.parquet(f"{folder}/visit_export.parquet")).filter("is_complete")
    values = rows.groupBy("branch").agg(F.sort_array(F.collect_list("wait_min")).alias("v")).collect()
    sorted_by_branch = {r.branch: r.v for r in values}
    for r in dashboard.approx_wait_quartiles_by_branch(spark, folder).collect():
        v = sorted_by_branch[r.branch]
        n = len(v)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(v) if x == q]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_violin_density_brute_force(spark, folder):
    panel = dashboard.panel_rows(spark, folder).filter("branch IS NOT NULL AND total_min IS NOT NULL")
    values = {r.branch: np.array(r.v) for r in panel.groupBy("branch").agg(F.collect_list("total_min").alias("v")).collect()}
    curve = dashboard.branch_violin_profile(spark, folder).toPandas()
    checked = 0
    for branch, group in curve.groupby("branch"):
        v = values[branch]
        n = len(v)
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        h = 1.059 * min(v.std(ddof=1), (q3 - q1) / 1.349) * n ** -0.2
        group = group.sort_values("point")
        assert group["bandwidth"].iloc[0] == pytest.approx(h)
        assert (group["q1"].iloc[0], group["median"].iloc[0], group["q3"].iloc[0]) == pytest.approx((q1, med, q3))
        xs = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 200)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        assert np.allclose(group["x"].to_numpy(), xs, rtol=1e-9, atol=1e-9)
        assert np.allclose(group["density"].to_numpy(), dens, rtol=1e-9, atol=1e-12)
        checked += 1
        if checked >= 10:
            break
    assert checked > 0


def _python_csv(content: bytes):
    text = content.decode("utf-8-sig")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]
