"""Running totals over groups of any size, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    rows: DataFrame, group: str, order: list[str], amount: Column, name: str, chunks: int = 1024
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the same ``group``.

    Each group is dealt into ``chunks`` by a hash of its ``order`` columns, so a group that
    holds most rows is summed by many tasks. The chunks' totals are a small table; a row's
    result is the total of the chunks before its own plus the rows before it in its chunk.
    ``group`` must not be null. ``rows`` is read twice and must give the same rows each time.
    """
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int")).withColumn("_amount", amount)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_chunk").agg(F.sum("_amount").alias("_total"))
    offsets = totals.select(group, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
    placed = summed.join(offsets, [group, "_chunk"])
    return placed.withColumn(name, F.col("_before") + F.col("_within")).drop("_chunk", "_amount", "_before", "_within")
