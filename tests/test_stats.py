"""Statistics operators on the worked examples."""

from __future__ import annotations

import math

import pytest

from visitflow.operators import stats


def _values(spark, vals, name="v"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in vals], f"{name} double")


def test_describe(spark):
    row = stats.describe(_values(spark, [1, 2, 3, 4, 5, 6, 7, 100]), ["v"]).first()
    assert (row.n, row.mean, row.std) == (8, 16.0, 34.0)
    assert (row.q25, row.q50, row.q75, row.min, row.max) == (2.75, 4.5, 6.25, 1.0, 100.0)


def test_describe_single_value_has_no_std(spark):
    assert stats.describe(_values(spark, [5]), ["v"]).first().std is None


def test_box_stats(spark):
    row = stats.box_stats(_values(spark, [1, 2, 3, 4, 5, 6, 7, 100]), ["v"]).first()
    assert (row.lower_whisker, row.upper_whisker, row.outliers) == (1.0, 7.0, 1)


def test_histogram_and_density(spark):
    hist = stats.histogram(_values(spark, [0, 1, 2, 5, 10]), "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in hist] == [2, 1, 1, 0, 1]
    assert [r["count"] / (r.upper - r.lower) for r in hist] == [1.0, 0.5, 0.5, 0.0, 0.5]


def test_histogram_constant_input(spark):
    hist = stats.histogram(_values(spark, [3, 3, 3]), "v", 4).orderBy("bin").collect()
    assert hist[0].lower == 2.5 and hist[-1].upper == 3.5
    assert sum(r["count"] for r in hist) == 3


def test_histogram_counts_sum_to_rows(spark):
    vals = [i * 0.37 for i in range(1000)]
    hist = stats.histogram(_values(spark, vals), "v", 5000).collect()
    assert len(hist) == 5000 and sum(r["count"] for r in hist) == 1000


def test_kde_scott(spark):
    curve = stats.kde(_values(spark, [1, 2, 3, 4]), "v", points=4, rule="scott").orderBy("point").collect()
    assert curve[0].bandwidth == pytest.approx(0.978391, abs=1e-6)
    h = curve[0].bandwidth
    expected = sum(math.exp(-0.5 * ((2.5 - v) / h) ** 2) for v in [1, 2, 3, 4]) / (4 * h * math.sqrt(2 * math.pi))
    assert expected == pytest.approx(0.241865, abs=1e-6)
    # Brute force over the four grid points 1, 2, 3, 4.
    for r in curve:
        direct = sum(math.exp(-0.5 * ((r.x - v) / h) ** 2) for v in [1, 2, 3, 4]) / (4 * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(direct, rel=1e-12)


def test_kde_needs_spread(spark):
    assert stats.kde(_values(spark, [2, 2, 2]), "v").count() == 0
    assert stats.kde(_values(spark, [2]), "v").count() == 0


def _pairs(spark, pairs):
    return spark.createDataFrame(
        [(None if x is None else float(x), None if y is None else float(y)) for x, y in pairs], "x double, y double"
    )


def test_pearson_and_ols(spark):
    df = _pairs(spark, [(1, 2), (2, 1), (3, 4), (4, 3), (9, None), (None, 50)])
    cells = {(r.row_metric, r.col_metric): r.r for r in stats.pearson_matrix(df, ["x", "y"]).collect()}
    assert cells[("x", "y")] == pytest.approx(0.6) and cells[("y", "x")] == pytest.approx(0.6)
    assert cells[("x", "x")] == 1.0
    fit = stats.ols_trend(df, "x", "y").first()
    assert (fit.n, fit.slope, fit.intercept, fit.r2) == (4, pytest.approx(0.6), pytest.approx(1.0), pytest.approx(0.36))


def test_constant_sides(spark):
    flat_y = _pairs(spark, [(1, 5), (2, 5), (3, 5)])
    fit = stats.ols_trend(flat_y, "x", "y").first()
    assert (fit.slope, fit.intercept, fit.r2) == (0.0, 5.0, None)
    cells = {(r.row_metric, r.col_metric): r.r for r in stats.pearson_matrix(flat_y, ["x", "y"]).collect()}
    assert cells[("x", "y")] is None and cells[("y", "y")] is None
    zeros = {(r.row_metric, r.col_metric): r.r for r in stats.pearson_matrix(flat_y, ["x", "y"], undefined=0.0).collect()}
    assert zeros[("y", "y")] == 0.0 and zeros[("x", "x")] == 1.0
    one = stats.ols_trend(_pairs(spark, [(1, 1)]), "x", "y").first()
    assert (one.slope, one.intercept, one.r2) == (None, None, None)


def test_fitted_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 1.0), ("a", 3.0, 4.0), ("a", 4.0, 3.0), ("b", 1.0, 5.0), ("b", 2.0, 5.0)],
        "g string, x double, y double",
    )
    fitted = {(r.g, r.x): r.fitted for r in stats.ols_fitted(df, "x", "y", by=["g"]).collect()}
    assert fitted[("a", 1.0)] == pytest.approx(1.6) and fitted[("a", 4.0)] == pytest.approx(3.4)
    assert fitted[("b", 2.0)] == pytest.approx(5.0)
