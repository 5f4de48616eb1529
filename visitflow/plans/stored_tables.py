"""Jobs over visit tables that are already stored: dashboard charts and correlations.

The tables are found through ``sources.registry``; the upload folder is only loaded again when
its files have changed.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions import parse_iso_datetime, total_minutes, weekday_name
from visitflow.functions.columns import parse_number
from visitflow.operators import comoments, demand, metrics, stats
from visitflow.plans import dashboard
from visitflow.plans.uploads import stored_uploads
from visitflow.session import work_dir
from visitflow.sources import registry

LOG = logging.getLogger(__name__)

# Where a stored table keeps what the charts are made of.
CHART_COLUMNS = {
    "branch": "Sucursal",
    "visit_date": "Fecha",
    "wait_start": "Hora inicio de espera limpia",
    "service_start": "Hora inicio de atencion",
    "wait_min": "Minutos de espera",
    "service_min": "Minutos de atencion",
}
PANEL_COLUMNS = {"birth_date": "PacienteFechaNacimiento", "within_sla": "Cumple_20min"}
# Numeric columns that measure nothing: dates and the reservation key, under both their names.
NO_METRICS = ["Fecha", "TEPFechaEspera", "Fecha tiempo de atencion", "TAPFechaAtencion", "Clave servicio realizado", "ReservacionSP"]


def stored_visits(table: DataFrame) -> DataFrame:
    """Dashboard visits from a stored table, with its panel columns if it has them.

    Fails, naming the columns, if one that the charts need is missing. Minutes that are no
    numbers are null; rows without a wait or service start are left out.
    """
    metrics.check_columns(table, list(CHART_COLUMNS.values()))
    found = {name: F.col(f"`{c}`") for name, c in (CHART_COLUMNS | PANEL_COLUMNS).items() if c in table.columns}
    moments = {c: parse_iso_datetime(found[c].cast("timestamp_ntz").cast("string")) for c in ("wait_start", "service_start")}
    found |= moments | {c: parse_number(found[c]) for c in ("wait_min", "service_min")}
    found |= {"branch": found["branch"].cast("string"), "visit_date": F.to_date(found["visit_date"])}
    rows = table.select(*[c.alias(name) for name, c in found.items()])
    rows = rows.filter("wait_start IS NOT NULL AND service_start IS NOT NULL")
    return rows.withColumns({"total_min": total_minutes("wait_min", "service_min"), "weekday": weekday_name("wait_start")})


def chart_rows(prepared: DataFrame) -> DataFrame:
    """The dashboard's charts in one table: ``chart, series, x, lower, upper, y``."""

    def chart(name: str, rows: DataFrame, series: str | Column, x: str | Column, y: str) -> DataFrame:
        edges = [F.col(c) if c in rows.columns else F.lit(None).cast("double").alias(c) for c in ("lower", "upper")]
        return rows.select(
            F.lit(name).alias("chart"), (F.col(series) if isinstance(series, str) else series).alias("series"),
            (F.col(x) if isinstance(x, str) else x).cast("string").alias("x"), *edges, F.col(y).cast("double").alias("y"),
        )

    everything = F.lit("all")
    named = prepared.filter("branch IS NOT NULL")
    volume = named.filter("visit_date IS NOT NULL").groupBy("branch", "visit_date").agg(F.count("*").alias("visits"))
    total = stats.histogram(prepared, "total_min", 40).withColumn("density", F.col("count") / (F.col("upper") - F.col("lower")))
    return reduce(DataFrame.unionByName, [
        chart("hourly_demand", demand.hourly_demand(prepared), "branch", "hour", "demand"),
        chart("hourly_demand_matrix", demand.hourly_demand_matrix(prepared), "branch", "hour", "demand"),
        chart("daily_volume", volume, "branch", "visit_date", "visits"),
        chart("branch_mean_total_time", named.groupBy("branch").agg(F.avg("total_min").alias("mean")), "branch", everything, "mean"),
        chart("weekday_wait_histogram", stats.histogram(prepared, "wait_min", 40, by=["weekday"], bin_by=[]), "weekday", "bin", "count"),
        chart("total_time_density_histogram", total, everything, "bin", "density"),
    ])


def write_branch_panels(prepared: DataFrame, folder: str, as_of: str = metrics.AS_OF) -> list[str]:
    """Write the tables of the per-branch panels into ``folder``, one folder each.

    The service level is that of the stored flag. Returns the names of the columns that are
    missing for it; nothing is written then.
    """
    missing = [column for name, column in PANEL_COLUMNS.items() if name not in prepared.columns]
    if not missing:
        panel = metrics.panel_rows(prepared, as_of).filter("branch IS NOT NULL")
        within = 100.0 * F.count_if(F.lower(F.col("within_sla").cast("string")) == "true") / F.count("*")
        levels = panel.groupBy("branch", "visit_date").agg(F.count("*").alias("visits"), within.alias("pct_within"))
        for name, rows in (dashboard.branch_panels(panel) | {"daily_sla": levels}).items():
            rows.write.parquet(f"{folder}/{name}")
    return missing


def stored_table_dashboard(spark: SparkSession, tables_dir: str, table_name: str | None = None) -> DataFrame:
    """All charts of a dashboard request, from a stored table (by default the default one).

    The branch panels are written beside them if the table has the columns for it; else a log
    message names those that are missing.
    """
    table = registry.read_stored(spark, stored_uploads(spark, tables_dir), table_name)
    folder = work_dir(spark, "stored_dashboard")
    visits = stored_visits(table)
    visits.write.parquet(f"{folder}/visits")  # parsed once for all charts
    prepared = spark.read.schema(visits.schema).parquet(f"{folder}/visits")
    missing = write_branch_panels(prepared, f"{folder}/panels")
    if missing:
        LOG.warning("no branch panels: the stored table has no column %s", ", ".join(missing))
    return chart_rows(prepared)


def stored_table_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored table with rows, the Pearson matrix of its numeric columns but dates and keys.

    Tables with the same metrics are read together; a row's folder tells its table.
    """
    stored = registry.current(spark, stored_uploads(spark, tables_dir)).filter("row_count > 0")
    folders: dict[tuple, list[str]] = {}
    for alike in stored.groupBy("columns").agg(F.collect_list("path").alias("paths")).collect():
        fields = T.StructType.fromJson(json.loads(alike["columns"])).fields
        metrics = [f for f in fields if isinstance(f.dataType, (T.LongType, T.DoubleType)) and f.name not in NO_METRICS]
        if metrics:
            folders.setdefault(tuple((f.name, f.dataType) for f in metrics), []).extend(alike["paths"])
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    groups = []
    for metrics, paths in folders.items():
        rows = spark.read.schema(T.StructType([T.StructField(*m) for m in metrics])).parquet(*paths)
        groups.append((rows, folder, [name for name, _ in metrics]))
    found = comoments.correlations_together(groups)
    if found is None:
        return spark.createDataFrame([], "table_name string, row_metric string, col_metric string, n bigint, r double")
    names = stored.select(F.element_at(F.split("path", "/"), -1).alias("folder"), F.col("table_name").alias("name"))
    named = found.join(names, found["table_name"] == names["folder"])
    return named.select(F.col("name").alias("table_name"), "row_metric", "col_metric", "n", "r")
