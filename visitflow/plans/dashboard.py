"""Dashboard jobs: per-branch panels, hourly demand, histograms and service-level tables.

All jobs start from :func:`prepare_visits`. The six per-branch panels use only the panel
rows (a readable birth date and a visit date); the other tables use every prepared row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions import RAW_COLUMNS
from visitflow.operators import cleaning, demand, metrics, stats
from visitflow.session import work_dir
from visitflow.sources.tables import visit_export

AS_OF = metrics.AS_OF
TIME_METRICS = ["wait_min", "service_min", "total_min"]


def prepare_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard visits: parsed dates and times, rows without a wait or service start dropped, total minutes and weekday added."""
    return metrics.prepare_visits(visit_export(spark, tables_dir))


def panel_rows(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Prepared visits with a readable birth date and a visit date, with age and age group."""
    return metrics.panel_rows(prepare_visits(spark, tables_dir), as_of)


def _branch_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_rows(spark, tables_dir).filter(F.col("branch").isNotNull())


def branch_violin_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: count, mean, quartiles and a density curve of total minutes."""
    curve = stats.kde(_branch_panel(spark, tables_dir), "total_min", by=["branch"], points=200, rule="silverman", extend=2.0)
    return curve.select("branch", "point", "x", "density", "bandwidth", "n", "mean", "q1", "median", "q3")


def branch_wait_service_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, the least-squares line of service minutes on wait minutes."""
    return stats.ols_trend(_branch_panel(spark, tables_dir), "wait_min", "service_min", by=["branch"])


def branch_daily_mean_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and visit date, visits and mean service minutes; days without visits are absent."""
    out = metrics.daily_mean(_branch_panel(spark, tables_dir), "service_min")
    return out.select("branch", "visit_date", "visits", "mean_service")


def branch_time_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, Pearson correlations of wait, service and total minutes; undefined cells are 0."""
    return stats.pearson_matrix(_branch_panel(spark, tables_dir), TIME_METRICS, by=["branch"], undefined=0.0)


def branch_age_group_daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, mean daily visits of each of the four age groups, 0 for groups never seen."""
    return metrics.age_group_daily_mean(_branch_panel(spark, tables_dir))


def branch_daily_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and visit date, visits and the percentage within the 20-minute target."""
    rates = metrics.sla_rates(_branch_panel(spark, tables_dir), by=["branch", "visit_date"])
    return rates.select("branch", "visit_date", "visits", "pct_within")


def total_time_density_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Histogram of total minutes with ``density = count / width`` (area n)."""
    hist = stats.histogram(prepare_visits(spark, tables_dir), "total_min", bins)
    return hist.withColumn("density", F.col("count") / (F.col("upper") - F.col("lower")))


def weekday_wait_histogram(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Wait histogram per weekday on edges shared by all weekdays."""
    return stats.histogram(prepare_visits(spark, tables_dir), "wait_min", bins, by=["weekday"], bin_by=[])


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visits per branch and hour of day, over the days on which that hour had visits."""
    return demand.hourly_demand(prepare_visits(spark, tables_dir))


def hourly_demand_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly demand as an hour x branch grid, empty cells 0."""
    return demand.hourly_demand_matrix(prepare_visits(spark, tables_dir))


def branch_peak_hours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three busiest hours of each branch by mean demand, ties to the earlier hour."""
    return demand.peak_hours(hourly_demand(spark, tables_dir), k)


def weekday_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visits per branch, weekday and hour, with the number of days seen."""
    return demand.weekday_hour_demand(prepare_visits(spark, tables_dir))


def patient_age_groups(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every export row with the patient's age and age group as of a fixed date."""
    return metrics.patient_ages(visit_export(spark, tables_dir), as_of)


def branch_mean_total_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, visits and mean total (wait plus service) minutes."""
    prepared = prepare_visits(spark, tables_dir).filter(F.col("branch").isNotNull())
    return prepared.groupBy("branch").agg(F.count(F.lit(1)).alias("visits"), F.avg("total_min").alias("mean_total"))


def daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per visit date and branch, for the daily volume chart."""
    prepared = prepare_visits(spark, tables_dir)
    return (
        prepared.filter(F.col("branch").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visit_date", "branch")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def monthly_sla_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and calendar month, visits and the percentage within the 20-minute target."""
    prepared = prepare_visits(spark, tables_dir).filter(F.col("branch").isNotNull() & F.col("visit_date").isNotNull())
    prepared = prepared.withColumn("month", F.trunc("visit_date", "month"))
    return metrics.sla_rates(prepared, by=["branch", "month"]).select("branch", "month", "visits", "pct_within")


def hourly_long_wait_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and hour of arrival, visits and the percentage waiting over 20 minutes."""
    prepared = prepare_visits(spark, tables_dir).filter(F.col("branch").isNotNull())
    prepared = prepared.withColumn("hour", F.hour("wait_start"))
    return metrics.sla_rates(prepared, by=["branch", "hour"]).select("branch", "hour", "visits", "pct_breach")


def service_hour_breach_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and hour of arrival: visits and the share waiting over 20 minutes.

    Shows which studies back up at which hours (for example the morning peak). Prepared
    rows with a service; a missing wait counts as a visit that did not breach.
    """
    prepared = prepare_visits(spark, tables_dir).filter(F.col("service").isNotNull())
    prepared = prepared.withColumn("hour", F.hour("wait_start"))
    return metrics.sla_rates(prepared, by=["service", "hour"]).select("service", "hour", "visits", "pct_breach")


def age_group_wait_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and age group, visits and mean wait and service minutes."""
    panel = _branch_panel(spark, tables_dir)
    return panel.groupBy("branch", "age_group").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("wait_min").alias("mean_wait"), F.avg("service_min").alias("mean_service")
    )


def _complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.working_visits(visit_export(spark, tables_dir)).filter("is_complete")


def branch_service_level_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch over complete rows: volume, mean and median wait, mean service, SLA."""
    rows = _complete_rows(spark, tables_dir)
    return rows.groupBy("branch").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait_min").alias("mean_wait"),
        F.percentile("wait_min", 0.5).alias("median_wait"),
        F.avg("service_min").alias("mean_service"),
        (100.0 * F.count_if(F.col("wait_min") <= 20) / F.count(F.lit(1))).alias("pct_within"),
        (100.0 * F.count_if(F.col("wait_min") > 20) / F.count(F.lit(1))).alias("pct_breach"),
    )


def branch_service_wait_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and service over complete rows: visits, mean wait and service, breach rate."""
    rows = _complete_rows(spark, tables_dir)
    return rows.groupBy("branch", "service").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("wait_min").alias("mean_wait"),
        F.avg("service_min").alias("mean_service"),
        (100.0 * F.count_if(F.col("wait_min") > 20) / F.count(F.lit(1))).alias("pct_breach"),
    )


def approx_wait_quartiles_by_branch(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Sketch quartiles of wait per branch: constant memory per group, rank error <= n/accuracy."""
    rows = _complete_rows(spark, tables_dir)
    q = F.percentile_approx("wait_min", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("branch").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("branch", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def approx_distinct_reservations(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct reservations per branch."""
    raw = visit_export(spark, tables_dir).filter(F.col("Sucursal").isNotNull())
    return raw.groupBy(F.col("Sucursal").alias("branch")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("ReservacionSP", rsd).alias("reservations")
    )


def dashboard_tables(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> dict[str, DataFrame]:
    """Everything behind one dashboard request, after checking the required columns.

    The six per-branch panels see the panel rows; the hourly, daily, histogram and
    mean-time tables see every prepared row.
    """
    raw = visit_export(spark, tables_dir)
    metrics.check_columns(raw, RAW_COLUMNS)
    prepared = metrics.prepare_visits(raw)
    # Twelve tables read the prepared rows: parse them once and read the written copy.
    path = work_dir(spark, "dashboard_rows")
    prepared.write.parquet(path)
    prepared = spark.read.parquet(path)
    panel = metrics.panel_rows(prepared, as_of).filter(F.col("branch").isNotNull())
    return branch_panels(panel) | {
        "total_time_density": stats.histogram(prepared, "total_min", 40).withColumn(
            "density", F.col("count") / (F.col("upper") - F.col("lower"))
        ),
        "weekday_wait_histogram": stats.histogram(prepared, "wait_min", 40, by=["weekday"], bin_by=[]),
        "hourly_demand_matrix": demand.hourly_demand_matrix(prepared),
        "hourly_demand": demand.hourly_demand(prepared),
        "mean_total_time": prepared.filter(F.col("branch").isNotNull()).groupBy("branch").agg(F.avg("total_min").alias("mean_total")),
        "daily_volume": prepared.filter(F.col("branch").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visit_date", "branch")
        .agg(F.count(F.lit(1)).alias("visits")),
    }


def branch_panels(panel: DataFrame) -> dict[str, DataFrame]:
    """The six tables behind the per-branch panels, from panel rows with a branch."""
    return {
        "violin": stats.kde(panel, "total_min", by=["branch"], points=200, rule="silverman", extend=2.0),
        "trend": stats.ols_trend(panel, "wait_min", "service_min", by=["branch"]),
        "daily_mean_service": metrics.daily_mean(panel, "service_min"),
        "correlations": stats.pearson_matrix(panel, TIME_METRICS, by=["branch"], undefined=0.0),
        "age_group_daily_mean": metrics.age_group_daily_mean(panel),
        "daily_sla": metrics.sla_rates(panel, by=["branch", "visit_date"]),
    }


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`dashboard_tables` in one long table: table, branch, item, statistic, value."""
    parts = []
    for name, df in dashboard_tables(spark, tables_dir).items():
        keys = [c for c in df.columns if c in ("branch",)]
        numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "long", "integer") and f.name not in ("point", "bin", "hour", "group_order")]
        items = [c for c in df.columns if c not in numeric and c != "branch"]
        item = F.concat_ws("|", *[F.col(c).cast("string") for c in items]) if items else F.lit("")
        branch = F.col("branch") if keys else F.lit(None).cast("string")
        long = df.select(
            branch.alias("branch"), item.alias("item"), *[F.col(c).cast("double").alias(c) for c in numeric]
        ).unpivot(["branch", "item"], numeric, "statistic", "value")
        parts.append(long.select(F.lit(name).alias("table"), "branch", "item", "statistic", "value"))
    return reduce(DataFrame.unionByName, parts)
