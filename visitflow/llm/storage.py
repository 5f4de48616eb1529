"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from visitflow.session import work_dir


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once as a table of the shared work folder and read it back.

    Later steps then neither compute the rows again nor lose them with an executor, and all
    of them see the same rows.
    """
    path = work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
