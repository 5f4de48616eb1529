"""Inputs that tidy tables do not show: equal values over partitions, empty exports, odd names."""

from __future__ import annotations

from pyspark.sql import functions as F
from visitflow.functions import columns
from visitflow.operators import stats


def test_equal_values_over_partitions_have_no_correlation_trend_or_density(spark):
    rows = spark.range(196).repartition(4).select(F.lit(1.1).alias("x"), (F.col("id") % 7).cast("double").alias("y"))
    assert {r["r"] for r in stats.pearson_matrix(rows, ["x"]).collect()} == {None}
    assert {r["r"] for r in stats.pearson_matrix(rows, ["x"], undefined=0.0).collect()} == {0.0}
    line = stats.ols_trend(rows, "x", "y").first()
    assert (line["n"], line["slope"], line["r2"]) == (196, None, None)
    assert stats.kde(rows, "x").count() == 0


def test_text_with_a_line_break_is_no_date(spark):
    row = spark.createDataFrame([("20240304\n", "2024-03-04 08:00:00\n", 20240304.0)], "a string, b string, c double").select(
        columns.parse_compact_date("a"), columns.parse_wait_start("b"), columns.parse_compact_date("c").cast("string"),
        columns.parse_compact_date(F.lit("2024-03-04").cast("date")).cast("string"),
    )
    assert tuple(row.first()) == (None, None, "2024-03-04", "2024-03-04")
