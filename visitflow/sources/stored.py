"""Stored tables: typed writes, loader-style reads and the default table of a database.

Tables live in the Spark catalog (``database.table``) or, with ``jdbc`` options, in an
external database reached through Spark's JDBC source, partitioned by a numeric column
when one is given so that reads and writes run on many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.columns import BOOLEAN_PATTERN, DECIMAL_PATTERN, SNAPSHOT_PATTERN, WHOLE_PATTERN
from visitflow.sources import files
from visitflow.sources.csv_records import read_typed_csv
from visitflow.sources.uploads import INGEST_MISSING


def storage_type(data_type: T.DataType) -> T.DataType:
    """The five-way storage mapping: integers -> bigint, floats -> double, booleans,
    timestamps without zone, everything else text."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return T.DoubleType()
    if isinstance(data_type, T.BooleanType):
        return T.BooleanType()
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return T.TimestampNTZType()
    return T.StringType()


def to_storage_types(df: DataFrame) -> DataFrame:
    """Cast every column to its storage type; NaN becomes null."""
    cols = []
    for f in df.schema.fields:
        target = storage_type(f.dataType)
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.cast(target).alias(f.name))
    return df.select(*cols)


def write_table(
    df: DataFrame,
    table: str,
    jdbc: dict | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` with storage types to a catalog table, or through JDBC.

    With ``jdbc`` (``url``, optional ``user``, ``password``, ``batchsize`` ...), each task
    inserts its partition in batches; the table is created with the mapped types.
    """
    typed = to_storage_types(df)
    if jdbc:
        writer = typed.write.mode(mode).format("jdbc").option("dbtable", table)
        for key, value in jdbc.items():
            writer = writer.option(key, value)
        writer.save()
    else:
        typed.write.mode(mode).saveAsTable(table)


def read_table(
    spark: SparkSession,
    table: str,
    jdbc: dict | None = None,
    nrows: int | None = None,
    fraction: float | None = None,
    seed: int = 42,
) -> DataFrame:
    """All columns of a stored table, optionally limited to ``nrows`` rows and then
    sampled to ``fraction`` of them (repeatable).

    ``nrows`` of None or 0 and fractions outside (0, 1) mean no limit and no sample. JDBC
    reads accept ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` in ``jdbc`` to split the scan.
    """
    if jdbc:
        reader = spark.read.format("jdbc").option("dbtable", table)
        for key, value in jdbc.items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        df = spark.read.table(table)
    return files.limited_sample(df, nrows, fraction, seed)


def default_table_name(spark: SparkSession, database: str) -> str:
    """First table of ``database`` by name that is not a timestamped snapshot.

    Raises ``ValueError`` when there is none.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database))
    for name in names:
        if not re.search(SNAPSHOT_PATTERN, name):
            return name
    raise ValueError(f"database {database!r} has no table that is not a snapshot")


def read_default_table(spark: SparkSession, database: str) -> DataFrame:
    """The rows of :func:`default_table_name`, read afresh."""
    return spark.read.table(f"`{database}`.`{default_table_name(spark, database)}`")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Headed CSV with missing-value tokens as null.

    With ``schema`` the fields are cast to it. Without, every column is read as text and
    typed from its non-null values: whole numbers -> bigint, decimal numbers -> double,
    true/false -> boolean, else text; timestamps stay text so that format-specific parsers
    can check them.
    """
    if schema is not None:
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return read_typed_csv(spark, path, schema, missing=INGEST_MISSING)
    text = files.read_csv(spark, path)
    text = text.select(*[F.when(~F.col(f"`{c}`").isin(*INGEST_MISSING), F.col(f"`{c}`")).alias(c) for c in text.columns])
    checks = []
    for i, c in enumerate(text.columns):
        col = F.col(f"`{c}`")
        checks += [
            F.bool_and(F.when(col.isNotNull(), col.rlike(WHOLE_PATTERN))).alias(f"w{i}"),
            F.bool_and(F.when(col.isNotNull(), col.rlike(DECIMAL_PATTERN))).alias(f"d{i}"),
            F.bool_and(F.when(col.isNotNull(), col.rlike(BOOLEAN_PATTERN))).alias(f"b{i}"),
        ]
    kinds = text.agg(*checks).first() if checks else None
    out = []
    for i, c in enumerate(text.columns):
        col = F.col(f"`{c}`")
        if kinds[f"w{i}"]:
            out.append(col.try_cast("bigint").alias(c))
        elif kinds[f"d{i}"]:
            out.append(col.try_cast("double").alias(c))
        elif kinds[f"b{i}"]:
            out.append((F.lower(col) == "true").alias(c))
        else:
            out.append(col.alias(c))
    return text.select(*out)
