"""Days out of the ordinary, and forecasts of the days ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators import demand, stats
from visitflow.plans import dashboard
from visitflow.sources.tables import visit_export


def outlier_days(visits: DataFrame, k: float = 1.5) -> DataFrame:
    """Days whose visits or mean wait lie outside the fences of the branch's same weekdays.

    ``visits`` has ``branch, visit_date, wait_min``; rows without branch or date are left out.
    Rows shrink to one per branch and day before anything is compared. A value that misses a
    fence by rounding only is no outlier.
    """
    known = visits.filter(F.col("branch").isNotNull() & F.col("visit_date").isNotNull())
    days = known.groupBy("branch", "visit_date").agg(F.count("*").alias("visits"), F.avg("wait_min").alias("mean_wait"))
    values = stats.melt(days, ["branch", "visit_date"], ["visits", "mean_wait"]).filter("value IS NOT NULL")
    values = values.withColumn("weekday", F.weekday("visit_date"))
    same = ["branch", "metric", "weekday"]
    quartiles = values.groupBy(*same).agg(F.percentile("value", [0.25, 0.75]).alias("q"))
    reach = (F.col("q")[1] - F.col("q")[0]) * k
    fences = quartiles.select(*same, (F.col("q")[0] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper"))
    beyond = F.greatest(F.col("lower") - F.col("value"), F.col("value") - F.col("upper"))
    rounding = 1e-9 * F.greatest(F.abs("value"), F.abs("lower"), F.abs("upper"))
    found = values.join(fences, same).filter(beyond > rounding)
    return found.select("branch", "visit_date", "metric", "value", "lower", "upper")


def branch_outlier_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with unusually many or few visits, or long or short waits, for the branch and weekday."""
    return outlier_days(dashboard.prepare_visits(spark, tables_dir))


def forecast_visits(
    cells: DataFrame,
    start: date,
    weeks: int = 22,
    ahead: int = 28,
    first: int = demand.OPEN_HOUR,
    last: int = demand.CLOSE_HOUR,
) -> DataFrame:
    """Visits expected per branch, day and hour over ``ahead`` days, beside those that came.

    ``cells`` has ``branch, day, hour, visits``. The forecast learns from the ``weeks`` whole
    weeks from ``start`` only: the branch's daily mean of the hour, times how busy that
    weekday is at the branch. Branches without visits in those weeks have no forecast.
    """
    begin = F.lit(start)
    open_ = cells.filter(F.col("hour").between(first, last))
    learnt = open_.filter((F.col("day") >= begin) & (F.col("day") < F.date_add(begin, 7 * weeks)))
    by_hour = [F.sum(F.when(F.col("hour") == h, F.col("visits")).otherwise(0)) for h in range(first, last + 1)]
    by_weekday = [F.sum(F.when(F.weekday("day") == d, F.col("visits")).otherwise(0)) for d in range(7)]
    branches = learnt.groupBy("branch").agg(
        F.array(*by_hour).alias("by_hour"), F.array(*by_weekday).alias("by_weekday"), F.sum("visits").alias("total")
    )
    days = F.sequence(F.date_add(begin, 7 * weeks), F.date_add(begin, 7 * weeks + ahead - 1))
    grid = branches.withColumn("day", F.explode(days)).select("*", F.posexplode("by_hour").alias("at", "in_hour"))
    share = F.get("by_weekday", F.weekday("day")) / F.col("total")  # of a week's visits
    grid = grid.select(
        "branch", "day", (F.col("at") + first).alias("hour"), (F.col("in_hour") / weeks * share).alias("predicted")
    )
    return grid.join(open_, ["branch", "day", "hour"], "left").select(
        "branch", F.col("day").alias("visit_date"), "hour", F.coalesce("visits", F.lit(0)).alias("actual"), "predicted"
    )


def forecast_hourly_demand(spark: SparkSession, tables_dir: str, start: date = date(2024, 1, 1)) -> DataFrame:
    """Visits expected per branch, day and opening hour over the four weeks after 22 weeks of history."""
    return forecast_visits(demand.cell_counts(demand.export_day_hour(visit_export(spark, tables_dir))), start)
