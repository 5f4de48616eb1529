"""Hourly demand: visits per branch, day and hour, averaged over the days with visits.

Two aggregations: rows are counted per (branch, day, hour) with map-side partial
aggregation, so even a branch holding a third of all rows only ships one small count per
task and cell; the mean then runs over those cells. Grids that need zeros (opening hours,
the hour x branch matrix) are generated per branch with ``sequence``/``explode`` and
left-joined, never by pairing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions import parse_compact_date, parse_iso_datetime, weekday_name

OPEN_HOUR = 6
CLOSE_HOUR = 19


def cell_counts(df: DataFrame, key: str = "branch", day: str = "day", hour: str = "hour") -> DataFrame:
    """Rows per (key, day, hour); null keys, days and hours are left out."""
    return (
        df.select(F.col(key).alias("branch"), F.col(day).alias("day"), F.col(hour).cast("int").alias("hour"))
        .filter(F.col("branch").isNotNull() & F.col("day").isNotNull() & F.col("hour").isNotNull())
        .groupBy("branch", "day", "hour")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def mean_over_days(cells: DataFrame, keys: tuple[str, ...] = ("branch", "hour")) -> DataFrame:
    """Mean of the cell counts over the days on which the cell had visits."""
    return cells.groupBy(*keys).agg(F.avg("visits").alias("demand"))


def with_day_hour(df: DataFrame, ts: str = "wait_start") -> DataFrame:
    """Add ``day`` (calendar date) and ``hour`` (0..23) of ``ts``."""
    return df.withColumns({"day": F.to_date(F.col(ts)), "hour": F.hour(F.col(ts))})


def hourly_demand(prepared: DataFrame, ts: str = "wait_start", key: str = "branch") -> DataFrame:
    """Mean visits per branch and hour of day over the days that hour had visits.

    Sparse: only (branch, hour) cells with at least one visit appear.
    """
    cells = cell_counts(with_day_hour(prepared, ts), key)
    return mean_over_days(cells).select("branch", F.col("hour").cast("int"), F.col("demand").cast("double"))


def hourly_demand_matrix(prepared: DataFrame, ts: str = "wait_start", key: str = "branch") -> DataFrame:
    """:func:`hourly_demand` as an hour x branch grid with empty cells 0.

    Rows: every hour with a visit at some branch, for every branch with a visit.
    """
    demand = hourly_demand(prepared, ts, key)
    hours = demand.select(F.array_sort(F.collect_set("hour")).alias("h")).scalar()
    grid = demand.select("branch").distinct().select("branch", F.explode(hours).alias("hour"))
    out = grid.join(demand, ["branch", "hour"], "left")
    return out.select("hour", "branch", F.coalesce("demand", F.lit(0.0)).alias("demand"))


def hour_grid(branches: DataFrame, first: int = OPEN_HOUR, last: int = CLOSE_HOUR) -> DataFrame:
    """``(branch, hour)`` for every branch and every hour first..last."""
    return branches.select("branch", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"))


def distinct_branches(df: DataFrame, key: str = "Sucursal") -> DataFrame:
    """Distinct non-null values of ``key``, compared exactly, as ``branch``."""
    return df.select(F.col(key).alias("branch")).filter(F.col("branch").isNotNull()).distinct()


def export_day_hour(raw: DataFrame, day_col: str = "TEPFechaEspera", time_col: str = "TEPHoraInicio") -> DataFrame:
    """Raw export -> ``branch, day, hour`` as staff planning reads it.

    The day is the yyyymmdd visit date; the hour comes from the wait start read as an ISO
    date-time, and an unreadable wait start counts as hour 0.
    """
    return raw.select(
        F.col("Sucursal").alias("branch"),
        parse_compact_date(day_col).alias("day"),
        F.coalesce(F.hour(parse_iso_datetime(time_col)), F.lit(0)).alias("hour"),
    )


def opening_hours_demand(
    day_hour: DataFrame,
    branches: DataFrame | None = None,
    first: int = OPEN_HOUR,
    last: int = CLOSE_HOUR,
) -> DataFrame:
    """Mean demand on the full grid of hours first..last for every branch.

    ``day_hour`` has ``branch, day, hour``. Rows are counted once per (branch, day, hour),
    keeping rows without a day or outside the hours; the branch list defaults to every
    branch of those counts, so one scan of the input serves both the grid and the means
    (Spark reuses the shared shuffle). Hours without visits get 0 and other hours are
    discarded; a branch with no usable rows still gets a full row of zeros.
    """
    all_cells = (
        day_hour.select("branch", "day", F.col("hour").cast("int").alias("hour"))
        .filter(F.col("branch").isNotNull())
        .groupBy("branch", "day", "hour")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    if branches is None:
        branches = all_cells.select("branch").distinct()
    usable = all_cells.filter(F.col("day").isNotNull() & F.col("hour").between(first, last))
    means = mean_over_days(usable)
    out = hour_grid(branches, first, last).join(means, ["branch", "hour"], "left")
    return out.select(
        "branch", F.col("hour").cast("int"), F.coalesce(F.col("demand"), F.lit(0.0)).cast("double").alias("demand")
    )


def weekday_hour_demand(prepared: DataFrame, ts: str = "wait_start", key: str = "branch") -> DataFrame:
    """Mean visits per branch, weekday and hour over the days of that weekday with visits."""
    cells = cell_counts(with_day_hour(prepared, ts), key).withColumn("weekday", weekday_name(F.col("day")))
    return cells.groupBy("branch", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("days_seen"), F.avg("visits").alias("demand")
    )


def peak_hours(demand: DataFrame, k: int = 3) -> DataFrame:
    """Per branch, the ``k`` hours with the highest demand; ties go to the earlier hour.

    A window over a per-branch table of at most 24 rows.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("branch").orderBy(F.col("demand").desc(), F.col("hour").asc())
    ranked = demand.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("branch", F.col("rank").cast("int"), "hour", "demand")
