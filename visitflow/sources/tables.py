"""Reading the input tables of a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``; columns are pruned lazily."""
    return spark.read.parquet(table_path(tables_dir, name))


def visit_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_export")


def upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "upload_files")


def staffing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staffing_requests")


def shift_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shift_catalog")
