"""Placing documents on shards by a tree of weighted hash draws.

Shards stand in racks and racks in regions. A document draws one region, then one of its
racks, then one of its shards; a node's chance is its weight. Draws depend only on the
document's id and the node's name, so a changed weight moves documents only into or out of
the subtree that changed. A shard that opens a region of its own takes documents only into
itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.numbering import running_total
from visitflow.llm.storage import stored


@dataclass(frozen=True)
class Shard:
    """A shard, where it stands, and its weight (its share of the documents)."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def shard_tree(shards: int, settled: int = 24, region_size: int = 8, rack_size: int = 4) -> list[Shard]:
    """The tree for a number of shards.

    The first ``settled`` shards fill regions of ``region_size`` and racks of ``rack_size``.
    Each later one opens a region of its own, so growth moves nothing between older shards.
    """
    return [
        Shard(n, f"region {n // region_size}", f"rack {n // rack_size}")
        if n < settled
        else Shard(n, f"region of {n}", f"rack of {n}")
        for n in range(shards)
    ]


def _draw(children: dict[str, float], key: Column) -> Column:
    """The child with the shortest waiting time: exponential, at the rate of its weight."""
    waits = []
    for name, weight in children.items():
        # 52 bits of the hash, moved off zero, as a uniform number between 0 and 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + F.lit(0.5)) / F.lit(2.0**52)
        waits.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(name).alias("name")))
    return F.array_min(F.array(*waits))["name"] if len(waits) > 1 else F.lit(next(iter(children)))


def _by_parent(parent: Column, children: dict[str, dict[str, float]], key: Column) -> Column:
    """Draw among the children of the node that ``parent`` names."""
    chosen = None
    for name, own in children.items():
        found = _draw(own, key)
        chosen = F.when(parent == name, found) if chosen is None else chosen.when(parent == name, found)
    return chosen


def place(docs: DataFrame, tree: list[Shard], key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Add the shard of each document. Shards without weight get nothing.

    A null key counts as one more key. Equal keys share a shard.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight > 0:
            regions[s.region] = regions.get(s.region, 0.0) + s.weight
            own = racks.setdefault(s.region, {})
            own[s.rack] = own.get(s.rack, 0.0) + s.weight
            shards.setdefault(s.rack, {})[str(s.number)] = s.weight
    if not regions:
        raise ValueError("no shard has a weight")
    id_ = F.coalesce(F.col(key).cast("string"), F.lit("null"))
    drawn = docs.withColumn("_region", _draw(regions, id_))
    drawn = drawn.withColumn("_rack", _by_parent(F.col("_region"), racks, id_))
    return drawn.withColumn(name, _by_parent(F.col("_rack"), shards, id_).cast("int")).drop("_region", "_rack")


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text") -> DataFrame:
    """Per document its size, checksum, shard, place in the shard, and shard after growth.

    ``size`` is the text's UTF-8 bytes (none for null) and 8 more; ``slot`` counts from 0 in
    each shard without gaps; ``grown_shard`` is the shard if there were one more. Repeated
    rows share a shard and have slots of their own.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = stored(place(rows, shard_tree(shards)), "shards")
    slots = running_total(placed, "shard", ["doc_id", "text_crc32"], F.lit(1), "slot")
    grown = place(slots, shard_tree(shards + 1), name="grown_shard")
    return grown.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
