"""Stored tables by name, where each name leads to a complete version.

A store is a folder with a log. Tables are written to folders of their own first; then one small
file is added to the log, which lists all current tables with their folders, columns and rows.
Readers follow the newest list. A write that is stopped before its list is complete changes
nothing for them, and all tables of one load change places at the same moment.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from visitflow.functions.columns import SNAPSHOT_PATTERN

ENTRY = "table_name string, path string, columns string, row_count bigint"
LOG = f"version bigint, content string, {ENTRY}"


def current(spark: SparkSession, store: str) -> DataFrame:
    """The newest list of tables; empty for a store that does not exist yet.

    ``content`` says what the tables were loaded from. Of two lists written at the same time,
    the one with the later ``content`` counts.
    """
    try:
        log = spark.read.schema(LOG).parquet(f"{store}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)
    newest = log.select(F.max(F.struct("version", "content"))).scalar()
    return log.filter(F.struct("version", "content") == newest)


def publish(spark: SparkSession, store: str, tables: DataFrame, content: str, keep_others: bool = False) -> None:
    """Make ``tables`` (see ``ENTRY``) the current ones, in one step.

    With ``keep_others``, tables of other names stay current too. Folders of earlier versions
    are left in place, so requests that still read them can finish.
    """
    before = current(spark, store)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    if keep_others:
        tables = tables.unionByName(before.join(tables, "table_name", "left_anti").select(*tables.columns))
    entries = tables.select(F.lit(version).alias("version"), F.lit(content).alias("content"), *tables.columns)
    entries.coalesce(1).write.mode("append").parquet(f"{store}/log")


def default_table(tables: DataFrame) -> str:
    """The first of ``tables`` by name that is not a timestamped snapshot."""
    name = tables.filter(~F.col("table_name").rlike(SNAPSHOT_PATTERN)).agg(F.min("table_name")).first()[0]
    if name is None:
        raise ValueError("no stored table qualifies as the default table")
    return name


def read_stored(spark: SparkSession, store: str, table_name: str | None = None) -> DataFrame:
    """The rows of a current table, by default the default one. Fails if there is no such table."""
    tables = current(spark, store)
    name = table_name or default_table(tables)
    entry = tables.filter(F.col("table_name") == name).first()
    if entry is None:
        raise ValueError(f"no table {name!r} is stored")
    schema = T.StructType.fromJson(json.loads(entry["columns"]))
    # A table without rows may have no folder.
    return spark.read.schema(schema).parquet(entry["path"]) if entry["row_count"] else spark.createDataFrame([], schema)
