"""Was there room and staff enough? Waiting rooms, opening hours and plans against past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions import parse_wait_end, parse_wait_start
from visitflow.operators import demand
from visitflow.plans import dashboard, staffing
from visitflow.sources.tables import visit_export


def most_waiting(waits: DataFrame) -> DataFrame:
    """Per branch and day: number of waits, the most at one moment, and the first such moment.

    ``waits`` has ``branch, wait_start, wait_end``; a wait ends just before ``wait_end``. Rows
    with a null, and waits that do not end later on the same day, are left out. Arrivals and
    departures are added up per moment before the running total is taken.
    """
    valid = waits.filter(
        F.col("branch").isNotNull()
        & (F.col("wait_end") > F.col("wait_start"))
        & (F.to_date("wait_end") == F.to_date("wait_start"))
    )
    arrive, leave = (
        F.struct(F.col(c).alias("moment"), F.lit(step).alias("step"), F.lit(int(step > 0)).alias("begun"))
        for c, step in (("wait_start", 1), ("wait_end", -1))
    )
    events = valid.select("branch", F.to_date("wait_start").alias("day"), F.inline(F.array(arrive, leave)))
    moments = events.groupBy("branch", "day", "moment").agg(F.sum("step").alias("step"), F.sum("begun").alias("begun"))
    so_far = Window.partitionBy("branch", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    levels = (
        moments.withColumn("waiting", F.sum("step").over(so_far))
        .groupBy("branch", "day", "waiting")
        .agg(F.min("moment").alias("since"), F.sum("begun").alias("begun"))
    )
    top = levels.groupBy("branch", "day").agg(F.sum("begun").alias("waits"), F.max(F.struct("waiting", "since")).alias("top"))
    return top.select("branch", "day", "waits", F.col("top.waiting").alias("peak"), F.col("top.since").alias("peak_at"))


def waiting_room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and day, the most patients waiting at once and when, to size waiting rooms."""
    return most_waiting(
        visit_export(spark, tables_dir).select(
            F.col("Sucursal").alias("branch"),
            parse_wait_start("TEPHoraInicio").alias("wait_start"),
            parse_wait_end("TEPHoraFin").alias("wait_end"),
        )
    )


def regular_hours(visits: DataFrame, one_in: int = 10) -> DataFrame:
    """Per branch: days with visits, and the first and last hour that has some on one day in ``one_in``.

    ``visits`` has ``branch`` and ``wait_start``.
    """
    cells = demand.cell_counts(demand.with_day_hour(visits))
    days = cells.groupBy("branch").agg(F.count_distinct("day").alias("days"))
    seen = cells.groupBy("branch", "hour").agg(F.count("*").alias("seen"))
    regular = F.when(F.col("seen") * one_in >= F.col("days"), F.col("hour"))
    return seen.join(days, "branch").groupBy("branch", "days").agg(
        F.min(regular).alias("first_hour"), F.max(regular).alias("last_hour")
    )


def branch_opening_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, the first and last hour with regular visits; null for a branch without any."""
    hours = regular_hours(dashboard.prepare_visits(spark, tables_dir))
    branches = demand.distinct_branches(visit_export(spark, tables_dir))
    return branches.join(hours, "branch", "left").select(
        "branch", F.coalesce("days", F.lit(0)).cast("long").alias("days"), "first_hour", "last_hour"
    )


def backtest(roster: DataFrame, cells: DataFrame) -> DataFrame:
    """How past days would have gone with the staff of ``roster``, per branch and hour.

    ``roster`` has ``branch, hour, staff_capacity``, ``cells`` has ``branch, day, hour, visits``.
    """
    over = F.greatest(F.col("visits") - F.col("staff_capacity"), F.lit(0))
    return (
        roster.select("branch", "hour", "staff_capacity")
        .join(cells, ["branch", "hour"], "left")
        .groupBy("branch", "hour", "staff_capacity")
        .agg(
            F.count("visits").alias("days"),
            F.coalesce(F.max("visits"), F.lit(0)).cast("long").alias("busiest"),
            F.count_if(F.col("visits") > F.col("staff_capacity")).alias("days_over"),
            F.coalesce(F.sum(F.when(F.col("visits").isNotNull(), over)), F.lit(0)).cast("long").alias("visits_over"),
        )
    )


def staffing_plan_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the staffing plan against every past day: days and visits beyond the staff's capacity."""
    cells = demand.cell_counts(demand.export_day_hour(visit_export(spark, tables_dir)))
    return backtest(staffing.hourly_roster(spark, tables_dir), cells)
