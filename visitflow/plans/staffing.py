"""Staff planning jobs: demand on the opening-hour grid, requirements, optimal plans,
rosters, hourly costs, and what-if costs for submitted staffing forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions.columns import DECIMAL_PATTERN, WHOLE_PATTERN
from visitflow.operators import demand, staffing
from visitflow.operators.projection import normalize_columns
from visitflow.plans import uploads
from visitflow.session import materialize
from visitflow.sources import registry
from visitflow.sources.tables import shift_catalog, staffing_requests, visit_export

# Default costs per shift and patients served per employee and hour.
CAPACITY = staffing.DEFAULT_CAPACITY
COST_FULL = staffing.DEFAULT_COST_FULL
COST_PART = staffing.DEFAULT_COST_PART


def branch_demand(raw: DataFrame) -> DataFrame:
    """Export -> mean demand of every branch on hours 6..19 (zeros included)."""
    return demand.opening_hours_demand(demand.export_day_hour(raw))


def opening_hours_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean demand of every branch on hours 6..19, zeros included: the input of staff planning."""
    return branch_demand(visit_export(spark, tables_dir))


def shift_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch and opening hour paired with the catalogue shifts covering it."""
    branches = demand.distinct_branches(visit_export(spark, tables_dir))
    return staffing.shift_coverage(demand.hour_grid(branches), shift_catalog(spark, tables_dir))


def required_staff(spark: SparkSession, tables_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Staff needed per branch and opening hour: max(1, ceil(demand / capacity))."""
    return staffing.required_staff(opening_hours_demand(spark, tables_dir), capacity)


def plan_from_demand(
    demand_df: DataFrame,
    catalog: DataFrame,
    cost_full: float = COST_FULL,
    cost_part: float = COST_PART,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Demand on the opening-hour grid -> optimal plan per branch."""
    staffing.check_parameters(cost_full, cost_part, capacity)
    required = staffing.required_staff(demand_df, capacity)
    return staffing.optimize_shifts(required, catalog, cost_full, cost_part, "shift")


def staffing_plan(
    spark: SparkSession,
    tables_dir: str,
    cost_full: float = COST_FULL,
    cost_part: float = COST_PART,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Per branch and shift: an optimal whole headcount and the least cost."""
    return plan_from_demand(
        opening_hours_demand(spark, tables_dir), shift_catalog(spark, tables_dir), cost_full, cost_part, capacity
    )


def optimize_shifts(spark: SparkSession, tables_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Least cost per branch when shifts are charged per shift and per hour worked."""
    required = materialize(required_staff(spark, tables_dir, capacity))
    catalog = shift_catalog(spark, tables_dir)
    per_basis = []
    for basis in ("shift", "hour"):
        plan = staffing.optimize_shifts(required, catalog, COST_FULL, COST_PART, basis)
        per_basis.append(
            plan.groupBy("branch").agg(F.first("objective").alias("objective")).select(
                "branch", F.lit(basis).alias("cost_basis"), "objective"
            )
        )
    return per_basis[0].unionByName(per_basis[1])


def hourly_roster(spark: SparkSession, tables_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Per branch and hour, staff on duty under the optimal plan, their capacity, demand and requirement."""
    raw = visit_export(spark, tables_dir)
    catalog = shift_catalog(spark, tables_dir)
    required = materialize(staffing.required_staff(branch_demand(raw), capacity))
    plan = staffing.optimize_shifts(required, catalog, COST_FULL, COST_PART, "shift")
    coverage = staffing.shift_coverage(required, catalog)
    return staffing.hourly_roster(plan, coverage, required, capacity)


def hourly_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and hour, the cost of the staff on duty, each charged their kind's rate."""
    return staffing.hourly_cost(hourly_roster(spark, tables_dir), COST_FULL, COST_PART)


def _trimmed(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Staffing form rows -> ``request_id, cost_full, cost_part, capacity`` for valid rows.

    Absent fields take the defaults; a field that does not read as a number, a negative
    cost, or a capacity <= 0 leaves the request out. Double submissions stay separate.
    """
    def number(c: str, default: float) -> F.Column:
        t = _trimmed(c)
        return F.when(F.col(c).isNull(), F.lit(default)).when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))

    t_cap = _trimmed("t_capacity")
    capacity = F.when(F.col("t_capacity").isNull(), F.lit(CAPACITY)).when(t_cap.rlike(WHOLE_PATTERN), t_cap.try_cast("int"))
    parsed = requests.select(
        "request_id",
        number("t_cost_full", COST_FULL).alias("cost_full"),
        number("t_cost_part", COST_PART).alias("cost_part"),
        capacity.alias("capacity"),
    )
    finite = float("inf")
    ok = (
        F.col("cost_full").isNotNull() & (F.col("cost_full") >= 0) & (F.col("cost_full") < finite)
        & F.col("cost_part").isNotNull() & (F.col("cost_part") >= 0) & (F.col("cost_part") < finite)
        & F.col("capacity").isNotNull() & (F.col("capacity") > 0)
    )
    return parsed.filter(ok)


def scenario_costs(requests: DataFrame, demand_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Least staffing cost of every branch under every valid request's costs and capacity.

    Costs enter the optimum only through the totals of full- and part-time shifts, so every
    request is answered by a minimum over the corners of a cost frontier. A frontier depends on
    the staff required per hour, which changes with the capacity in steps: each distinct
    requirement is solved once, whatever branches and capacities lead to it. From a branch's
    largest demand on, all capacities require one person per hour and count as one.
    """
    valid = parse_requests(requests)
    hours = F.array_sort(F.collect_list(F.struct("hour", "demand")))
    branches = demand_df.groupBy("branch").agg(F.transform(hours, lambda h: h["demand"]).alias("demands"))
    branches = materialize(branches.withColumn("most", F.greatest(F.ceil(F.array_max("demands")), F.lit(1)).cast("int")))
    # Capacities beyond the largest demand of all are one, so the set is bounded by demand.
    most = branches.select(F.max("most")).scalar()
    valid = valid.withColumn("cap_key", F.least("capacity", most))
    capacities = valid.select(F.collect_set("cap_key")).scalar()
    pairs = branches.select("branch", "demands", "most", F.explode(capacities).alias("cap_key"))
    own = F.least("cap_key", "most")
    required = F.transform("demands", lambda d: F.greatest(F.lit(1), F.ceil(d / own)).cast("int"))
    pairs = pairs.select("branch", "cap_key", required.alias("required"))
    frontiers = pairs.join(staffing.requirement_frontiers(pairs, catalog), "required").drop("required")
    cost = F.array_min(
        F.transform("frontier", lambda p: F.col("cost_full") * p["full"] + F.col("cost_part") * p["part"])
    )
    return valid.join(frontiers, "cap_key").select(
        "request_id", "branch", "cost_full", "cost_part", "capacity", cost.alias("min_cost")
    )


def staffing_request_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least staffing cost of every branch under each valid submitted form's costs and capacity."""
    return scenario_costs(
        staffing_requests(spark, tables_dir), opening_hours_demand(spark, tables_dir), shift_catalog(spark, tables_dir)
    )


def stored_day_hour(table: DataFrame) -> DataFrame:
    """A stored visit table -> ``branch, day, hour`` as the staffing request reads it.

    Names are normalized first. The day is the date of ``FECHA``; the hour comes from the
    first column, in table order, whose name contains ``HORA_INICIO`` (an unreadable
    value counts as hour 0). Missing columns fail the job with their names.
    """
    from visitflow.functions import parse_compact_date, parse_iso_datetime

    df = normalize_columns(table)
    hour_cols = [c for c in df.columns if "HORA_INICIO" in c]
    missing = [c for c in ("SUCURSAL", "FECHA") if c not in df.columns] + ([] if hour_cols else ["*HORA_INICIO*"])
    if missing:
        raise ValueError(f"stored table lacks required columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    fecha = F.col("FECHA")
    if types["FECHA"].startswith("timestamp") or types["FECHA"] == "date":
        day = F.to_date(fecha)
    else:
        day = F.coalesce(parse_compact_date(fecha), F.to_date(parse_iso_datetime(fecha)))
    start = F.col(f"`{hour_cols[0]}`")
    ts = start if types[hour_cols[0]].startswith("timestamp") else parse_iso_datetime(start)
    return df.select(
        F.col("SUCURSAL").cast("string").alias("branch"), day.alias("day"), F.coalesce(F.hour(ts), F.lit(0)).alias("hour")
    )


def plan_from_stored_table(
    table: DataFrame,
    catalog: DataFrame,
    cost_full: float = COST_FULL,
    cost_part: float = COST_PART,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Optimal plan per branch from a stored visit table (see :func:`stored_day_hour`)."""
    return plan_from_demand(demand.opening_hours_demand(stored_day_hour(table)), catalog, cost_full, cost_part, capacity)


def stored_table_staffing_plan(
    spark: SparkSession,
    tables_dir: str,
    cost_full: float = COST_FULL,
    cost_part: float = COST_PART,
    capacity: int = CAPACITY,
) -> DataFrame:
    """A staffing request end to end: read the default stored table afresh and plan shifts for
    every branch in it. The upload folder is loaded only if it has changed."""
    staffing.check_parameters(cost_full, cost_part, capacity)
    table = registry.read_stored(spark, uploads.stored_uploads(spark, tables_dir))
    return plan_from_stored_table(table, shift_catalog(spark, tables_dir), cost_full, cost_part, capacity)


def weekday_staffing_plan(
    spark: SparkSession,
    tables_dir: str,
    cost_full: float = COST_FULL,
    cost_part: float = COST_PART,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Per branch and weekday, the cheapest shifts covering that weekday's mean demand.

    Demand is counted as for :func:`staffing_plan` (visit date, hour of the wait start,
    hours 6..19) and averaged over the days of each weekday on which the cell had visits;
    every branch gets a plan for each weekday it has visit days on, with zero demand where
    no visit fell in opening hours.
    """
    from visitflow.functions import weekday_name

    staffing.check_parameters(cost_full, cost_part, capacity)
    raw = visit_export(spark, tables_dir)
    day_hour = demand.export_day_hour(raw).withColumn("weekday", weekday_name(F.col("day")))
    # One aggregation of the export; the grid and the means both come from its cells.
    cells = (
        day_hour.filter(F.col("branch").isNotNull() & F.col("day").isNotNull())
        .groupBy("branch", "weekday", "day", "hour")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    means = (
        cells.filter(F.col("hour").between(demand.OPEN_HOUR, demand.CLOSE_HOUR))
        .groupBy("branch", "weekday", "hour")
        .agg(F.avg("visits").alias("demand"))
    )
    grid = (
        cells.select("branch", "weekday")
        .distinct()
        .select("branch", "weekday", F.explode(F.sequence(F.lit(demand.OPEN_HOUR), F.lit(demand.CLOSE_HOUR))).alias("hour"))
    )
    demand_df = grid.join(means, ["branch", "weekday", "hour"], "left").select(
        "branch", "weekday", "hour", F.coalesce("demand", F.lit(0.0)).alias("demand")
    )
    required = staffing.required_staff(demand_df, capacity)
    return staffing.optimize_shifts(
        required, shift_catalog(spark, tables_dir), cost_full, cost_part, "shift", keys=("branch", "weekday")
    )
