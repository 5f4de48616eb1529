"""Exact quantiles of columns with any number of distinct values.

Spark's own exact percentile keeps a counter per distinct value of a group in one task. Here
a group's values are cut into ranges, the ranges are counted, and only those that hold a
wanted rank are sorted. A quantile sketch proposes the cuts: it decides how even the ranges
are, never the result. No task holds more than one range, and a range that is too large for
memory is sorted on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 128


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Sequence[float], ranges: int = RANGES
) -> DataFrame:
    """``by`` and ``quantiles``: an array of linearly interpolated quantiles, as ``percentile`` gives.

    ``counts`` has the columns ``by``, ``value`` (double) and ``cnt``, each value of a group
    once. Null values do not count, and a group without others has no row. Null keys form a
    group of their own. NaN is larger than any number.
    """
    # Structs are equal where their nulls are, so groups with null keys join as well.
    rows = counts.filter(F.col("value").isNotNull()).select(F.struct(F.lit(0).alias("_"), *by).alias("group"), "value", "cnt")
    steps = [n / ranges for n in range(1, ranges)]
    cuts = rows.groupBy("group").agg(F.percentile_approx("value", steps, 100 * ranges).alias("cuts"))
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    dealt = rows.join(cuts, "group").select("group", below.alias("range"), "value", "cnt")

    def rank(n: int) -> Column:
        return F.lit(float(probabilities[n])) * (F.col("total") - 1)

    def holds(position: Column) -> Column:
        return (position >= F.col("before")) & (position < F.col("before") + F.col("cnt"))

    in_order = Window.partitionBy("group").orderBy("range")
    sizes = dealt.groupBy("group", "range").agg(F.sum("cnt").alias("cnt"))
    sizes = sizes.select(
        "group", "range", "cnt",
        (F.sum("cnt").over(in_order) - F.col("cnt")).alias("before"),
        F.sum("cnt").over(Window.partitionBy("group")).alias("total"),
    )
    wanted = F.lit(False)
    for n in range(len(probabilities)):
        wanted = wanted | holds(F.floor(rank(n))) | holds(F.ceil(rank(n)))
    chosen = sizes.filter(wanted).select("group", "range", F.col("before").alias("start"), "total")

    by_value = Window.partitionBy("group", "range").orderBy("value")
    ranked = dealt.join(chosen, ["group", "range"]).select(
        "group", "total", "value", "cnt", (F.col("start") + F.sum("cnt").over(by_value) - F.col("cnt")).alias("before")
    )
    ends = [
        F.max(F.when(holds(edge(rank(n))), F.col("value"))).alias(f"{name}{n}")
        for n in range(len(probabilities))
        for name, edge in (("low", F.floor), ("high", F.ceil))
    ]
    found = ranked.groupBy("group", "total").agg(*ends)
    results = []
    for n in range(len(probabilities)):
        low, high, part = F.col(f"low{n}"), F.col(f"high{n}"), rank(n) - F.floor(rank(n))
        results.append(F.when(low == high, low).otherwise((1 - part) * low + part * high))
    return found.select(*[F.col("group")[c].alias(c) for c in by], F.array(*results).alias("quantiles"))
