"""Near-duplicate documents by SimHash.

A fingerprint takes each of its 64 bits from the majority of the text's shingle hashes. Two
fingerprints that differ in few bits must agree on some of the blocks that both are cut into
(the pigeonhole principle), so only those that share such blocks are compared, and every
candidate's Hamming distance is checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import components
from visitflow.llm.storage import stored
from visitflow.llm.texts import text_udf, utf8
from visitflow.llm.tiles import meeting_groups

# The most fingerprints compared at once in one task.
TILE = 4096


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set where more than half of ``hashes`` have them set."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.int64)[0])


def _fingerprints(shingle: int) -> Callable[[Iterable[bytes]], Iterator[tuple]]:
    def measure(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in texts:
            words = text.lower().split()
            joined = b" ".join(words)
            ends = list(accumulate((len(w) + 1 for w in words), initial=0))
            last = max(len(words) - shingle + 1, min(len(words), 1))
            hashes = [
                xxhash.xxh64_intdigest(joined[a : b - 1], 42)
                for a, b in zip(ends[:last], ends[min(shingle, len(words)) :])
            ]
            yield (majority(np.array(hashes, np.uint64)),)

    return measure


def fingerprint(text: str | Column, shingle: int = 4) -> Column:
    """The SimHash of a text's word shingles, as a long.

    A-Z count as lower case. A text with fewer words than a shingle is one shingle; a null
    text or one without words has fingerprint 0.
    """
    return text_udf("value long", _fingerprints(shingle))(utf8(text))["value"]


def _block_keys(value: Column, distance: int, blocks: int) -> Column:
    """One key for each choice of blocks on which two near fingerprints may agree."""
    edges = [64 * n // blocks for n in range(blocks + 1)]
    parts = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(parts, blocks - distance)):
        bits = sum(chosen)
        keys.append(F.struct(F.lit(n).alias("choice"), value.bitwiseAND(F.lit(bits - (bits >> 63 << 64))).alias("bits")))
    return F.explode(F.array(*keys))


def links_among(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``values`` that chains of near neighbours connect.

    Each value is compared with those no chain has reached yet, so a dense group of n values
    gives n - 1 links and needs few comparisons.
    """
    left, right, unseen = [], [], values
    while len(unseen):
        waiting, unseen = [unseen[0]], unseen[1:]
        while waiting and len(unseen):
            value = waiting.pop()
            near = np.bitwise_count(unseen ^ value) <= distance
            if near.any():
                found = unseen[near]
                left.append(np.full(len(found), value))
                right.append(found)
                waiting.extend(found)
                unseen = unseen[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([*left, none]), np.concatenate([*right, none])


def _link_groups(distance: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within groups of rows that follow each other."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ends = np.flatnonzero(np.diff(held["home"].to_numpy())) + 1
            if len(ends):
                yield groups(held.iloc[: ends[-1]], ends)
                held = held.iloc[ends[-1] :]
        if held is not None and len(held):
            yield groups(held, np.flatnonzero(np.diff(held["home"].to_numpy())) + 1)

    def groups(rows: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
        values = rows["value"].to_numpy().view(np.uint64)
        bounds = [0, *ends[ends < len(rows)].tolist(), len(rows)]
        found = [links_among(values[a:b], distance) for a, b in zip(bounds, bounds[1:]) if b - a > 1]
        none = np.zeros(0, np.uint64)
        a, b = (np.concatenate([none, *[pair[n] for pair in found]]).view(np.int64) for n in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    return link


def near_links(values: DataFrame, distance: int = 4, blocks: int = 7, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``value``) that connect all near ones.

    Most block keys hold few values. A key with more than ``tile`` values is dealt into tiles,
    and each pair of tiles is a group of its own: every pair of values still meets, and no
    task holds more than two tiles at once.
    """
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Each value becomes many rows, so all tasks get some. Dealt by the value itself, they would
    # stay where an earlier grouping by value has left them.
    dealt = values.repartition(tasks, F.xxhash64("value"))
    keyed = dealt.select("value", _block_keys(F.col("value"), distance, blocks).alias("_key")).select("value", "_key.*")
    counts = keyed.groupBy("choice", "bits").agg(F.count("*").alias("members")).filter("members > 1")
    met = keyed.join(counts, ["choice", "bits"])
    groups = meeting_groups(met, ["choice", "bits"], "members", tile, F.xxhash64("value"), "home").select("home", "value")
    sorted_ = groups.repartition("home").sortWithinPartitions("home")
    return sorted_.mapInPandas(_link_groups(distance), "a long, b long").distinct()


def _with_roots(values: DataFrame, distance: int) -> DataFrame:
    """Add ``root``, the same for all fingerprints (column ``value``, each once) that links connect."""
    roots = components(near_links(values.select("value"), distance))
    rooted = values.join(roots.withColumnRenamed("node", "value"), "value", "left")
    return stored(rooted.withColumn("root", F.coalesce("root", "value")), "fingerprint_groups")


def near_duplicates(docs: DataFrame, distance: int = 4, shingle: int = 4, text: str = "text") -> DataFrame:
    """Per document its fingerprint and ``component_id``: the smallest id that links lead to.

    Null ids count only where a component has no other: its id is then null. Texts without
    words are linked like all others. Repeated rows share a component.
    """
    prints = stored(docs.select("doc_id", fingerprint(text, shingle).alias("value")), "fingerprints")
    rooted = _with_roots(prints.groupBy("value").agg(F.min("doc_id").alias("low")), distance)
    smallest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    ids = rooted.join(smallest, "root").select("value", "component_id")
    return prints.join(ids, "value").select(
        "doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, distance: int = 4, shingle: int = 4, text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with all columns: the one with the smallest id.

    Documents without an id stay only where their whole group has none. Among documents that
    share the smallest id, or all lack one, a hash of the text decides. Rows that repeat both
    id and text count once.
    """
    hashed = F.xxhash64(text)
    prints = stored(docs.select("doc_id", hashed.alias("hash"), fingerprint(text, shingle).alias("value")), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "hash")
    rooted = _with_roots(prints.groupBy("value").agg(F.min(order).alias("first")), distance)
    kept = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.hash")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), hashed.alias("text_hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("hash"))
    first = rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_hash"])
    return first.select(*[F.col("row")[c].alias(c) for c in docs.columns])
