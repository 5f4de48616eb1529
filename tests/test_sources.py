"""CSV folders, limits and repeatable samples."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def test_min_date_filter_and_audit(spark):
    from visitflow.operators import cleaning

    df = spark.createDataFrame(
        [("19991231", "junk"), ("20000101", "junk"), ("20000101", "20000101")], "a string, b string"
    )
    assert cleaning.filter_min_date(df, ["a", "b", "absent"]).count() == 1
    audit = {r.column_name: r.rejected for r in cleaning.min_date_audit(df, ["a", "b"]).collect()}
    assert audit == {"a": 1, "b": 1}


def test_stored_tables_round_trip(spark, scratch):
    from visitflow.sources import stored

    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_store LOCATION '{scratch}/db'")
    df = spark.createDataFrame([(1, 2.5, float("nan"), True, "x")], "i int, d double, n double, b boolean, s string")
    for name in ("a_limpia_20240101_120000", "b_limpia", "c"):
        stored.write_table(df, f"t_store.{name}")
    back = stored.read_default_table(spark, "t_store")
    assert dict(back.dtypes) == {"i": "bigint", "d": "double", "n": "double", "b": "boolean", "s": "string"}
    assert back.first().n is None
    assert stored.default_table_name(spark, "t_store") == "b_limpia"
    assert stored.read_table(spark, "t_store.c", nrows=0, fraction=1.5).count() == 1


def test_csv_reader_types_columns(spark, scratch):
    from visitflow.sources import stored

    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as fh:  # made-up rows
        fh.write("n,x,flag,t\n1,1.5,True,a\nNA,2,false,N/A\n-3,1e2,TRUE,\n")
    df = stored.read_csv(spark, path)
    assert dict(df.dtypes) == {"n": "bigint", "x": "double", "flag": "boolean", "t": "string"}
    rows = df.collect()
    assert sorted(r.t for r in rows if r.t is not None) == ["a"]
    assert sorted(r.n for r in rows if r.n is not None) == [-3, 1]


def test_projection_helpers(spark):
    from visitflow.operators.projection import normalize_columns, select_metrics

    df = spark.createDataFrame([(1, 2.0, 3, True, "x")], "`Hora inicio de espera` int, wait double, TEPFechaEspera bigint, f boolean, s string")
    norm = normalize_columns(df, find={"HOUR": "HORA_INICIO"})
    assert norm.columns[:1] == ["HORA_INICIO_DE_ESPERA"] and "HOUR" in norm.columns
    assert select_metrics(df).columns == ["Hora inicio de espera", "wait"]
    assert select_metrics(df, include=["wait", "f"]).columns == ["wait", "f"]
