"""The trie of shared conversation beginnings, with totals over every subtree.

Each distinct sequence of first turns is a node. Depths are cut in half again and again, as in a
van Emde Boas layout: into an upper trie and the forest of lower tries below the cut. All
tries of one height are built side by side. The totals of the lower tries' roots are then
grafted on to their ancestors in the upper trie, from small tries to large ones, so a trie of
depth d takes log2(d) joins, whatever its shape.

A prefix is named by a chained digest. Its node is then known by the smallest conversation that
begins with it, its owner, and its depth. The owner's own turns lead to all its ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.storage import stored

_TOTALS = ("n_leaves", "saved_tokens")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Per turn: ``conv``, its place ``at`` from 1, ``token`` (a digest of role and text) and ``chars``.

    Turns come in the order of ``turn``, null first; equal ones in the order of role and the
    text's digest. A null role or text is an empty one. Rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    token = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", role.alias("role"), token.alias("token"), F.length(text).cast("long").alias("chars")
    )
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "token")
    return rows.select("conv", F.row_number().over(order).alias("at"), "token", "chars")


def with_shared_openings(turns: DataFrame, group: int = 100, most: int = 5) -> DataFrame:
    """Conversations in which some first turns come from the first conversation of their group.

    Conversation ``c`` begins with the first ``h`` turns of ``c - c % group`` (all if there are
    fewer), where ``h`` is the CRC-32 of its number modulo ``most + 1``; its own turns after the
    first ``h`` follow. ``turns`` and the result are as from ``ordered_turns``; each conversation
    also has a row with ``at`` 0, so those without turns are kept.
    """
    taken = F.crc32(F.col("conv").cast("string").cast("binary")) % (most + 1)
    own = turns.withColumns({"base": F.col("conv") - F.col("conv") % group, "taken": taken.cast("int")})
    turn = F.struct("at", "token", "chars")
    openings = turns.filter((F.col("conv") % group == 0) & (F.col("at") <= most)).groupBy(F.col("conv").alias("base"))
    joined = own.join(openings.agg(F.sort_array(F.collect_list(turn)).alias("opening")), "base", "left")
    opening = F.slice(F.coalesce("opening", F.array().cast("array<struct<at:int,token:binary,chars:bigint>>")), F.lit(1), F.col("taken"))
    moved = F.struct((F.col("at") - F.col("taken") + F.size(opening)).alias("at"), "token", "chars")
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("token"), F.lit(0).cast("long").alias("chars"))
    none = F.array().cast("array<struct<at:int,token:binary,chars:bigint>>")
    rows = F.concat(
        F.when(F.col("at") == 1, F.concat(F.array(start), opening)).otherwise(none),
        F.when(F.col("at") > F.col("taken"), F.array(moved)).otherwise(none),
    )
    return joined.select("conv", F.inline(rows))


def _named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name each prefix by a digest of the prefix before it and the turn; rows come in order."""
    conv, name = None, b""
    for batch in batches:
        names = []
        for own, token in zip(batch["conv"].tolist(), batch["token"]):
            name = hashlib.blake2b(name + token, digest_size=16).digest() if own == conv else b""
            conv = own
            names.append(name)
        yield pd.DataFrame({"conv": batch["conv"], "depth": batch["at"], "name": names, "chars": batch["chars"]})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's sorted conversations, joined by commas, fed number by number."""
    node, digest = None, None
    columns = ["owner", "depth", "ends_sha256"]
    for batch in batches:
        done = []
        for (owner, depth), rows in batch.groupby(["owner", "depth"], sort=True):
            if (owner, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (owner, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, rows["conv"].tolist())).encode())
        yield pd.DataFrame(done, columns=columns)
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=columns)


def _graft(totals: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sum ``totals`` of nodes (``owner``, ``depth``) over their subtrees, below the root."""
    height = 1
    while height < deepest:
        level = F.col("depth") - 1
        # Roots of lower tries meet the part of their owner's path that lies in the upper trie.
        roots = totals.filter(level % (2 * height) == height)
        roots = roots.select(F.col("owner").alias("conv"), F.floor(level / height - 1).alias("part"), *_TOTALS)
        above = paths.select("conv", F.floor(level / height).alias("part"), "owner", "depth")
        grafted = roots.join(above, ["conv", "part"]).select("owner", "depth", *_TOTALS)
        summed = totals.unionByName(grafted).groupBy("owner", "depth").agg(*[F.sum(t).alias(t) for t in _TOTALS])
        totals = stored(summed, "trie_totals")
        height *= 2
    return totals


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie over conversations (``conv``, ``at``, ``token``, ``chars``).

    ``at`` counts a conversation's turns from 1; each conversation also has a row with ``at`` 0.
    Gives ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (both over the subtree: childless nodes, and
    characters that all members but one need not store), and ``ends_sha256``, a digest of the
    members that end at the node. Without conversations there are no nodes.
    """
    ordered = turns.repartition("conv").sortWithinPartitions("conv", "at")
    named = stored(ordered.mapInPandas(_named, "conv long, depth int, name binary, chars long"), "trie_prefixes")
    first, deepest = named.agg(F.min("conv"), F.max("depth")).first()
    nodes = named.filter("depth > 0").groupBy("name").agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"))
    below = named.filter("depth > 0").join(nodes, "name").select("conv", "depth", "owner", "n_convs", "chars")
    # All conversations share the root, so it needs no join.
    root = named.filter("depth = 0").select(
        "conv", "depth", F.lit(first).cast("long").alias("owner"), F.lit(None).cast("long").alias("n_convs"), "chars"
    )
    along = Window.partitionBy("conv").orderBy("depth")
    paths = below.unionByName(root).withColumns(
        {"parent": F.lag("owner").over(along), "ends": F.lead("depth").over(along).isNull()}
    )
    paths = stored(paths, "trie_paths")

    own = paths.filter("conv = owner AND depth > 0")
    children = own.groupBy(F.col("parent").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    own = own.select("owner", "depth", "parent", "n_convs", "chars").join(children, ["owner", "depth"], "left")
    own = stored(own.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie_nodes")
    values = own.select(
        "owner", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
    )
    totals = _graft(values, paths.filter("depth > 0"), deepest or 0)
    top = totals.filter("depth = 1").agg(
        F.count("*").alias("n_children"), F.greatest(F.coalesce(F.sum("n_leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    members = paths.filter("depth = 0").agg(F.min("owner").alias("owner"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    top = members.crossJoin(top).withColumns({"depth": F.lit(0), "parent": F.lit(None).cast("long")})  # one row each
    counted = own.drop("chars").join(totals, ["owner", "depth"]).unionByName(top)

    ending = paths.filter("ends").select("owner", "depth", "conv")
    ending = ending.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv")
    ends = ending.mapInPandas(_digests, "owner long, depth int, ends_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return counted.join(ends, ["owner", "depth"], "left").select(
        F.col("owner").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
