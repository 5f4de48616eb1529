"""Exact quantiles and outlier fences against plain computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitflow.operators import cleaning
from visitflow.operators.quantiles import exact_quantiles

WANTED = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


def counted(rows):
    return rows.groupBy("key", "value").agg(F.count("*").alias("cnt"))


@pytest.mark.parametrize("ranges", [2, 128])
def test_quantiles_equal_sorting(spark, ranges):
    rng = np.random.default_rng(3)
    groups = {
        "spread": np.exp(rng.normal(0, 40, 3001)),  # from tiny to huge
        "hot": np.r_[np.full(2000, 7.0), rng.normal(7, 1, 1000)],
        "negative": -rng.random(10),
        "pair": np.array([1.0, 2.0]),
        "one": np.array([5.0]),
        None: np.arange(100.0),
    }
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("hot", None), ("nothing", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    found = {r.key: r.quantiles for r in exact_quantiles(counted(df), ["key"], WANTED, ranges).collect()}
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        assert found[key] == pytest.approx(np.quantile(values, WANTED), rel=1e-12)


def test_quantiles_of_many_distinct_values(spark):
    values = spark.range(1_000_001).select(F.lit("all").alias("key"), F.sqrt("id").alias("value"), F.lit(1).alias("cnt"))
    (row,) = exact_quantiles(values, ["key"], [0.25, 0.5, 0.75]).collect()
    assert row.quantiles == pytest.approx([250_000**0.5, 500_000**0.5, 750_000**0.5], rel=1e-15)


def test_quantiles_without_groups_or_rows(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1)], "value double, cnt long")
    assert [r.quantiles for r in exact_quantiles(df, [], [0.5, 1.0]).collect()] == [[1.0, 2.0]]
    assert exact_quantiles(df.limit(0), [], [0.5]).collect() == []


def test_fences_in_turn_read_the_rows_once(spark, scratch):
    rng = np.random.default_rng(5)
    pairs = np.column_stack([rng.exponential(20, 2000).round(1), rng.exponential(9, 2000).round(1)])
    spark.createDataFrame(pairs.tolist(), "a double, b double").write.parquet(f"{scratch}/pairs")
    df = spark.read.parquet(f"{scratch}/pairs")
    first, second = cleaning.fences_in_turn(df, "a", "b")
    kept = df.filter(cleaning.within_fences("a", first) & cleaning.within_fences("b", second))

    def inside(values, of):
        low, high = np.quantile(of, [0.25, 0.75])
        return (values >= low - 1.5 * (high - low)) & (values <= high + 1.5 * (high - low))

    a_inside = inside(pairs[:, 0], pairs[:, 0])
    expected = pairs[a_inside & inside(pairs[:, 1], pairs[a_inside, 1])]
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, expected.tolist()))
    assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
