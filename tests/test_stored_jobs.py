"""Stored tables: versions that switch in one step, and the jobs that read them. All files are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from visitflow.operators.comoments import correlations
from visitflow.plans import  stored_tables
from visitflow.sources import registry

CHART_HEADER = "Sucursal,Fecha,Hora inicio de espera limpia,Hora inicio de atencion,Minutos de espera,Minutos de atencion"


def entry(spark, scratch, name, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    path = f"{scratch}/{name}_{len(values)}"
    rows.write.parquet(path)
    return name, path, rows.schema.json(), len(values)


def test_a_store_switches_all_tables_at_once_and_keeps_old_versions(spark, scratch):
    store = f"{scratch}/store"
    assert registry.current(spark, store).isEmpty()
    first = [entry(spark, scratch, "b", [1]), entry(spark, scratch, "c", [2])]
    registry.publish(spark, store, spark.createDataFrame(first, registry.ENTRY), "one")
    old = registry.read_stored(spark, store, "b")
    registry.publish(spark, store, spark.createDataFrame([entry(spark, scratch, "b", [3, 4])], registry.ENTRY), "two", keep_others=True)
    assert registry.read_stored(spark, store).count() == 2 and registry.read_stored(spark, store, "c").count() == 1
    assert [r.v for r in old.collect()] == [1]
    registry.publish(spark, store, spark.createDataFrame([entry(spark, scratch, "d", [])], registry.ENTRY), "three")
    assert [r.table_name for r in registry.current(spark, store).collect()] == ["d"]
    assert registry.read_stored(spark, store).columns == ["v"]
    with pytest.raises(ValueError):
        registry.read_stored(spark, store, "b")


def test_branch_panels_need_birth_dates_and_the_service_level_flag(spark, scratch):
    columns = {c: F.lit("2024-03-04 08:00:00") for c in stored_tables.CHART_COLUMNS.values()}
    table = spark.range(2).select(*[v.alias(c) for c, v in columns.items()])
    visits = stored_tables.stored_visits(table)
    assert stored_tables.write_branch_panels(visits, f"{scratch}/none") == ["PacienteFechaNacimiento", "Cumple_20min"]
    full = table.withColumns({"PacienteFechaNacimiento": F.lit("1990-01-01"), "Cumple_20min": F.lit("True")})
    assert stored_tables.write_branch_panels(stored_tables.stored_visits(full), f"{scratch}/panels") == []
    assert [r.pct_within for r in spark.read.parquet(f"{scratch}/panels/daily_sla").collect()] == [100.0]


def test_correlations_of_200_columns_equal_plain_ones(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(400, 200)) + rng.normal(size=(400, 1)) + 1e6
    values[rng.random(values.shape) < 0.2] = np.nan
    values[:, 3], values[:, 4] = 0.1, np.where(np.isnan(values[:, 5]), 7.0, 0.3)  # constant, and constant where column 5 is filled
    values[:, 6] = np.nan
    names = [f"c.{n}" for n in range(200)]
    table = spark.createDataFrame([[None if n % 3 and math.isnan(v) else v for n, v in enumerate(row)] for row in values.tolist()], ", ".join(f"`{n}` double" for n in names))
    few = spark.createDataFrame([(1, None), (1, 2)], "a long, b long")
    found = correlations({"wide": (table.repartition(3), names), "few": (few, ["a", "b"]), "none": (few, [])}).collect()
    assert len(found) == 200 * 200 + 4
    cells = {(r.table_name, r.row_metric, r.col_metric): (r.n, r.r) for r in found}
    assert cells["few", "a", "a"] == (2, None) and cells["few", "a", "b"] == (1, None)
    for x, y in [(random.Random(1).randrange(200), n) for n in range(200)] + [(5, 4), (3, 3), (6, 6), (9, 9), (4, 4), (0, 3)]:
        both = ~np.isnan(values[:, x]) & ~np.isnan(values[:, y])
        a, b = values[both, x], values[both, y]
        n, r = cells["wide", names[x], names[y]]
        assert n == both.sum() and cells["wide", names[y], names[x]] == (n, r)
        if len(a) < 2 or a.min() == a.max() or b.min() == b.max():
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
