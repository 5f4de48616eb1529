"""Nearest neighbours by inner product, searched along shifted Hilbert curves.

Vectors are projected onto a few random directions, shifted, and ordered by a Hilbert curve
through the projected space; several such orderings are made. Vectors that are near each
other are mostly near on some of the curves. Each curve is cut into blocks of about equal
size. A query is compared with all vectors in a window around its own place on every curve,
and the best of all windows are merged.

How wide the windows are follows from the data: a bounded sample shows how far apart true
neighbours lie on the nearest of the curves, and the windows hold the wanted share of them. On
vectors without any structure that is most of the table; on clustered ones it is little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from visitflow.llm.storage import stored

BLOCK = 16_384  # vectors compared at once
BITS = 8  # of each projected coordinate
SCORES = 1 << 22  # inner products held at once


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on a Hilbert curve of each row of ``cells``, whole numbers below ``2 ** bits``.

    Cells that follow each other on the curve are neighbours in space. The coordinates are
    unfolded bit by bit from the coarsest (Skilling, 2004), then read across.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for n, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(upper, low, swapped)
            axes[n] = axes[n] ^ swapped if n else axes[0]
    for n in range(1, len(axes)):
        axes[n] = axes[n] ^ axes[n - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(1, bits):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            key = key << 1 | (axis ^ turned) >> bit & 1
    return key


@dataclass
class Curve:
    """One ordering: a projection, a shift, and the sorted keys of the sample."""

    directions: np.ndarray
    low: np.ndarray
    scale: np.ndarray
    sample: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors @ self.directions - self.low) * self.scale
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64))

    def span(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shares of the sample before and up to each vector's cell."""
        keys, n = self.keys(vectors), max(len(self.sample), 1)
        return np.searchsorted(self.sample, keys, "left") / n, np.searchsorted(self.sample, keys, "right") / n


def _curve(sample: np.ndarray, axes: int, rng: np.random.Generator) -> Curve:
    directions, _ = np.linalg.qr(rng.normal(size=(sample.shape[1], min(axes, sample.shape[1]))))
    placed = sample @ directions
    low, high = placed.min(axis=0), placed.max(axis=0)
    room = np.maximum(high - low, 1e-12)
    # The space is twice as wide as the sample, so each curve can cut it at other places.
    curve = Curve(directions, low - room * rng.uniform(0, 1, len(room)), (1 << BITS) / (2 * room), np.zeros(0))
    curve.sample = np.sort(curve.keys(sample))
    return curve


def fit_curves(
    sample: np.ndarray, k: int, curves: int = 3, axes: int = 4, recall: float = 0.97, tries: int = 400, seed: int = 11
) -> tuple[list[Curve], float]:
    """``curves`` orderings, and how far windows must reach on them, as a share of all vectors.

    The first ``tries`` vectors of the sample look for their ``k`` nearest in it; ``recall``
    of these lie within the reach on one curve at least.
    """
    rng = np.random.default_rng(seed)
    fitted = [_curve(sample, axes, rng) for _ in range(curves)]
    asked = sample[:tries]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return fitted, 1.0
    true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    apart = np.ones(true.shape)
    for curve in fitted:
        first, last = curve.span(sample)
        middle = (first + last) / 2
        gap = np.maximum(first[: len(asked), None] - middle[true], middle[true] - last[: len(asked), None])
        apart = np.minimum(apart, np.maximum(gap, 0))
    return fitted, float(np.quantile(apart, recall))


def _places(fitted: list[Curve], reach: float, blocks: int) -> Callable[[Column, Column], Column]:
    """Per curve: a vector's own block, and the first and last block of its window."""

    @F.pandas_udf("array<struct<own: int, first: int, last: int>>")
    def place(vectors: pd.Series, spread: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        values, found = np.stack(vectors.to_numpy()).astype(np.float64), []
        for curve in fitted:
            first, last = curve.span(values)
            # Vectors of one crowded cell are dealt evenly to the blocks that it fills.
            own = first + (last - first) * spread.to_numpy()
            found.append([np.clip(at * blocks, 0, blocks - 1).astype(int) for at in (own, first - reach, last + reach)])
        columns = np.array(found).transpose(2, 0, 1).tolist()
        return pd.Series([[{"own": o, "first": a, "last": b} for o, a, b in row] for row in columns])

    return place


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``k`` best ``vectors``; of equal scores the smaller id's."""
    for at in range(0, len(queries), max(1, SCORES // max(len(vectors), 1))):
        some = queries[at : at + max(1, SCORES // max(len(vectors), 1))]
        rough = some @ vectors.T
        limit = np.partition(rough, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(some), -np.inf)
        margin = 1e-9 * (1 + np.abs(rough).max(axis=1, initial=0))
        for query, scores, least in zip(some, rough, limit - margin):
            near = np.flatnonzero(scores >= least)
            # Summed row by row, a pair has the same score in whatever block it meets.
            exact = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield ids[near][order], exact[order]


def _search(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Compare the queries of each block with its vectors, which arrive before them."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        home, held, ids = None, [], []
        for batch in batches:
            for (block, asks), rows in batch.groupby(["home", "asks"], sort=True):
                if block != home:
                    home, held, ids = block, [], []
                values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
                if not asks:
                    held.append(values)
                    ids.append(rows["id"].to_numpy())
                elif held:
                    if len(held) > 1:
                        held, ids = [np.concatenate(held)], [np.concatenate(ids)]
                    near = [
                        [{"far": -score, "id": i} for i, score in zip(found.tolist(), scores.tolist())]
                        for found, scores in best(values, held[0], ids[0], k)
                    ]
                    yield pd.DataFrame({"name": rows["id"].to_numpy(), "near": near})

    return search


def nearest(
    vectors: DataFrame, asking: str, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    curves: int = 3, recall: float = 0.97, sample: int = 20_000, block: int = BLOCK,
) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which the SQL condition ``asking`` holds.

    Gives ``query_id``, ``rank`` from 1, the neighbour's ``id`` and ``score``, the inner
    product in double precision. Equal scores go to the smaller id. Of a query with fewer than
    ``k`` candidates, all are found.

    Rows without an id take no part, nor do vectors that are null, empty, zero, or hold null or
    non-finite numbers. Shorter vectors count as filled up with zeros. Rows that share an id are
    candidates of their own, but never neighbours of each other; rows that repeat id and vector
    count once. The orderings are fitted to at most ``sample`` vectors; all are searched.
    """
    number, at = F.col(id).cast("long"), F.col(vector)
    fine = F.forall(at, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(number.isNotNull() & fine & F.exists(at, lambda x: x != 0))
    rows = usable.select(number.alias("id"), at.alias("vector"), F.coalesce(F.expr(asking), F.lit(False)).alias("asks"))
    size = rows.agg(F.count("*"), F.max(F.size("vector")), F.min(F.size("vector"))).first()
    if not size[0]:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias(id), F.lit(0.0).alias("score"))
    if size[1] != size[2]:
        kind = usable.schema[vector].dataType.elementType
        zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(size[1]) - F.size("vector"))
        rows = rows.withColumn("vector", F.concat("vector", zeros))

    drawn = rows.select("vector").orderBy(F.xxhash64("id", "vector"), "id").limit(sample).toPandas()["vector"]
    fitted, reach = fit_curves(np.stack(drawn.to_numpy()).astype(np.float64), k, curves, recall=recall)
    blocks = -(-size[0] // block)
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    place = _places(fitted, reach, blocks)

    # However often a vector is repeated, only its k + 1 smallest ids can be among the k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = rows.select("id", "vector").distinct()
    few = distinct.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1)
    placed = few.select("id", "vector", F.posexplode(place("vector", spread)).alias("curve", "at"))
    held = placed.select((F.col("curve") * blocks + F.col("at.own")).alias("home"), F.lit(False).alias("asks"), "id", "vector")
    # Equal queries are searched once, under their smallest id.
    asked = rows.filter("asks").groupBy("vector").agg(F.min("id").alias("id"))
    looking = asked.select("id", "vector", F.posexplode(place("vector", spread)).alias("curve", "at"))
    windows = F.explode(F.sequence(F.col("curve") * blocks + F.col("at.first"), F.col("curve") * blocks + F.col("at.last")))
    looking = looking.select(windows.alias("home"), F.lit(True).alias("asks"), "id", "vector")

    dealt = held.unionByName(looking).repartition("home").sortWithinPartitions("home", "asks")
    found = dealt.mapInPandas(_search(k + 1), "name long, near array<struct<far: double, id: long>>")
    merged = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, 2 * (k + 1))
    found = stored(found.groupBy("name").agg(merged.alias("near")), "neighbours")

    members = rows.filter("asks").select(F.col("id").alias("query_id"), "vector").distinct()
    named = members.join(asked.withColumnRenamed("id", "name"), "vector").select("query_id", "name")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    ranked = named.join(found, "name").select("query_id", F.posexplode(others).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("near.id").alias(id), (-F.col("near.far")).alias("score"))
