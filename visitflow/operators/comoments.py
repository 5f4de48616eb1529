"""Pearson correlations between any number of columns, from one pass over the rows.

Each task sums, for every pair of columns, the rows that have both: their number, sums, squares
and products. Those are matrix products of the values and of the places that are filled, so the
query plan does not grow with the number of pairs, and the sums of all tasks simply add up.
Values are taken relative to their column's mean, which keeps large values with small
differences exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")
_PAIR = "kind int, table_name string, x int, y int, " + ", ".join(f"{s} double" for s in _SUMS)
_PAIR += ", low_x double, high_x double, low_y double, high_y double"


def pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """For all pairs of columns: counts, sums and extremes over the rows that have both; NaN is missing."""
    there = ~np.isnan(values)
    filled, mask = np.where(there, values, 0.0), there.astype(float)
    sums, squares = filled.T @ mask, (filled**2).T @ mask
    low, high = np.full(sums.shape, np.inf), np.full(sums.shape, -np.inf)
    # Columns that are filled in the same rows limit all others alike.
    patterns, of = np.unique(there, axis=1, return_inverse=True)
    for n, rows in enumerate(patterns.T):
        if rows.any():
            some, columns = values[rows], np.flatnonzero(of.ravel() == n)
            low[:, columns] = np.fmin.reduce(some, axis=0)[:, None]
            high[:, columns] = np.fmax.reduce(some, axis=0)[:, None]
    return {
        "n": mask.T @ mask, "sx": sums, "sy": sums.T, "sxx": squares, "syy": squares.T, "sxy": filled.T @ filled,
        "low_x": low, "high_x": high, "low_y": low.T, "high_y": high.T,
    }


def _summed(means: Mapping[str, list[float | None]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def frame(kind: int, table: str, total: dict[str, np.ndarray]) -> pd.DataFrame:
        x, y = np.triu_indices(len(total["n"]))
        return pd.DataFrame({"kind": kind, "table_name": table, "x": x, "y": y} | {k: v[x, y] for k, v in total.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind, table, total = None, None, {}
        for batch in batches:
            for name, rows in batch.groupby("table_name", sort=False):
                centre = np.array([0.0 if m is None else m for m in means[name]])
                values = np.array(rows["metrics"].tolist(), dtype=float).reshape(len(rows), -1) - centre
                found = pair_sums(values)
                if name != table:
                    if total:
                        yield frame(kind, table, total)
                    kind, table, total = rows["kind"].iloc[0], name, found
                    continue
                for key, value in found.items():
                    merge = np.fmin if key.startswith("low") else np.fmax if key.startswith("high") else np.add
                    total[key] = merge(total[key], value)
        if total:
            yield frame(kind, table, total)

    return run


def correlations(tables: Mapping[str, tuple[DataFrame, list[str]]]) -> DataFrame | None:
    """The Pearson matrix of each table's metrics: ``table_name, row_metric, col_metric, n, r``.

    ``tables`` gives each table's rows and the names of its metrics. ``n`` counts the rows that
    have both; ``r`` is null if there are fewer than two, or one of the metrics is constant in
    them. NaN counts as missing. None if no table has metrics.
    """
    return correlations_together(
        [(rows, F.lit(table), metrics) for table, (rows, metrics) in tables.items()]
    )


def correlations_together(groups: list[tuple[DataFrame, Column, list[str]]]) -> DataFrame | None:
    """:func:`correlations` of tables that come in groups with the same metrics.

    Each group has the rows of all its tables, a column expression that names a row's table, and
    the metrics. The query plan grows with the groups, not with the tables.
    """
    parts = []
    names = [metrics for _, _, metrics in groups if metrics]
    for rows, table, metrics in groups:
        if metrics:
            values = [F.col(f"`{m}`").cast("double") for m in metrics]
            known = F.array(*[F.when(~F.isnan(v), v) for v in values])
            parts.append(rows.select(F.lit(len(parts)).alias("kind"), table.alias("table_name"), known.alias("metrics")))
    if not parts:
        return None
    centres = [
        part.groupBy("table_name").agg(F.array(*[F.avg(F.col("metrics")[i]) for i in range(len(metrics))]).alias("means"))
        for part, metrics in zip(parts, names)
    ]
    while len(parts) > 1:  # merged in pairs, so the plan stays flat for many groups
        parts = [a.unionAll(*b) if b else a for a, *b in (parts[i : i + 2] for i in range(0, len(parts), 2))]
        centres = [a.unionAll(*b) if b else a for a, *b in (centres[i : i + 2] for i in range(0, len(centres), 2))]
    means = {r["table_name"]: r["means"] for r in centres[0].collect()}  # one number per column
    sums = parts[0].mapInPandas(_summed(means), _PAIR)
    ends = [getattr(F, "min" if c.startswith("low") else "max")(c).alias(c) for c in ("low_x", "high_x", "low_y", "high_y")]
    pairs = sums.groupBy("kind", "table_name", "x", "y").agg(*[F.sum(s).alias(s) for s in _SUMS], *ends)

    n = F.col("n")
    spread = [n * F.col(f"s{a}{a}") - F.col(f"s{a}") * F.col(f"s{a}") for a in "xy"]
    shared = n * F.col("sxy") - F.col("sx") * F.col("sy")
    varies = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    r = F.when(F.col("x") == F.col("y"), F.lit(1.0)).otherwise(F.try_divide(shared, F.sqrt(spread[0]) * F.sqrt(spread[1])))
    result = pairs.withColumn("r", F.when((n > 1) & varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))
    both = F.array(F.struct(F.col("x").alias("a"), F.col("y").alias("b")), F.when(F.col("x") != F.col("y"), F.struct(F.col("y").alias("a"), F.col("x").alias("b"))))
    cells = result.select("kind", "table_name", F.explode(F.filter(both, lambda c: c.isNotNull())).alias("at"), "n", "r")
    spelled = sums.sparkSession.createDataFrame(list(enumerate(names)), "kind int, metrics array<string>")
    return cells.join(spelled, "kind").select(
        "table_name", F.get("metrics", F.col("at.a")).alias("row_metric"), F.get("metrics", F.col("at.b")).alias("col_metric"),
        F.col("n").cast("long").alias("n"), "r",
    )
