"""Dealing large groups into pairs of tiles, so that all members still meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meeting_groups(rows: DataFrame, key: list[str], members: str, tile: int, spread: Column, name: str) -> DataFrame:
    """Add ``name``, a group number such that any two rows with equal ``key`` share a group.

    ``members`` holds the number of rows of the key. Up to ``tile`` rows are one group. More
    are dealt into tiles by the hash ``spread``, and every pair of tiles is a group: a row
    then occurs once for each other tile, and no group is much larger than two tiles. Two
    keys may share a group number by chance.
    """
    tiles = F.ceil(F.col(members) / tile).cast("int")
    own = F.pmod(spread, tiles).cast("int")
    others = F.filter(F.sequence(F.lit(0), tiles - 1), lambda t: (t != own) | (tiles == 1))
    met = rows.withColumn("_own", own).withColumn("_other", F.explode(others))
    group = F.xxhash64(*key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return met.withColumn(name, group).drop("_own", "_other", members)
