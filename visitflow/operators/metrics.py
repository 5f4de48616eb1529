"""Visit preparation for the dashboard and grouped service metrics.

All metrics are single hash aggregations with partial (map-side) aggregation; rates are
``100 * count_if(...) / count(*)`` so that a missing wait stays in the denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.functions import (
    AGE_GROUP_LABELS,
    age_group,
    age_years,
    breach_flag,
    nan_to_null,
    parse_compact_date,
    parse_iso_datetime,
    sla_flag,
    total_minutes,
    weekday_name,
)

SLA_LIMIT = 20.0
AS_OF = "2024-12-31"
# Columns the dashboard checks before it draws anything.
DASHBOARD_REQUIRED = ("branch", "visit_date", "birth_date", "wait_min", "service_min", "total_min")

PREPARED_COLUMNS = [
    "branch",
    "service_key",
    "service",
    "birth_date",
    "visit_date",
    "wait_start",
    "service_start",
    "wait_min",
    "service_min",
    "total_min",
    "weekday",
]


def prepare_visits(raw: DataFrame) -> DataFrame:
    """Raw export -> dashboard visits.

    Parses the visit date (yyyymmdd), the wait start and service start (ISO date or
    date-time, value by value), drops rows lacking either start, turns NaN minutes into
    null, and adds ``total_min`` and the English ``weekday`` of the wait start.
    """
    df = raw.select(
        F.col("Sucursal").alias("branch"),
        F.col("ReservacionSP").alias("service_key"),
        F.col("EstudioModalidad").alias("service"),
        F.col("PacienteFechaNacimiento").alias("birth_date"),
        parse_compact_date("TEPFechaEspera").alias("visit_date"),
        parse_iso_datetime("TEPHoraInicio").alias("wait_start"),
        parse_iso_datetime("TAPHoraInicio").alias("service_start"),
        nan_to_null("TEPMinutos").alias("wait_min"),
        nan_to_null("TAPMinutos").alias("service_min"),
    )
    df = df.filter(F.col("wait_start").isNotNull() & F.col("service_start").isNotNull())
    return df.withColumns(
        {"total_min": total_minutes("wait_min", "service_min"), "weekday": weekday_name("wait_start")}
    ).select(*PREPARED_COLUMNS)


def panel_rows(prepared: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Rows the per-branch panels use: a readable birth date and a visit date.

    Adds ``birth`` (parsed), ``age`` and ``age_group`` as of ``as_of``.
    """
    df = prepared.withColumn("birth", parse_iso_datetime("birth_date"))
    df = df.filter(F.col("birth").isNotNull() & F.col("visit_date").isNotNull())
    df = df.withColumn("age", age_years("birth", as_of))
    return df.withColumn("age_group", age_group("age"))


def check_columns(df: DataFrame, required: Sequence[str] = DASHBOARD_REQUIRED) -> None:
    """Fail early, naming the missing columns, before any panel is computed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def patient_ages(raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every export row with the patient's age in years and age group as of ``as_of``."""
    birth = parse_iso_datetime("PacienteFechaNacimiento")
    age = age_years(birth, as_of)
    return raw.select(
        "Sucursal", "ReservacionSP", "PacienteFechaNacimiento",
        age.alias("age"), age_group(age).alias("age_group"),
    )


def mean_times_by(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Visits, mean wait and mean service per value of ``key`` (null keys left out)."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.avg("wait_min").alias("mean_wait"),
            F.avg("service_min").alias("mean_service"),
        )
    )


def sla_rates(df: DataFrame, by: Sequence[str] = (), limit: float = SLA_LIMIT) -> DataFrame:
    """Rows, percentage within the limit and percentage breaching it, per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("visits"),
        (100.0 * F.count_if(sla_flag("wait_min", limit)) / F.count(F.lit(1))).alias("pct_within"),
        (100.0 * F.count_if(breach_flag("wait_min", limit)) / F.count(F.lit(1))).alias("pct_breach"),
    )


def top_k(df: DataFrame, partition: Sequence[str], metric: str, key: str, k: int | F.Column) -> DataFrame:
    """The ``k`` rows with the highest ``metric`` per partition, ties by ``key``; adds ``rank``."""
    w = Window.partitionBy(*partition).orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.filter(F.col("rank") <= limit)


def daily_mean(df: DataFrame, value: str, key: str = "branch", day: str = "visit_date") -> DataFrame:
    """Per key and day: rows and the mean of ``value``; days without rows are absent."""
    return (
        df.filter(F.col(key).isNotNull() & F.col(day).isNotNull())
        .groupBy(key, day)
        .agg(F.count(F.lit(1)).alias("visits"), F.avg(value).alias(f"mean_{value.replace('_min', '')}"))
    )


def age_group_daily_mean(panel: DataFrame, key: str = "branch") -> DataFrame:
    """Per branch and each of the four age groups: mean daily visits over days seen, else 0.

    Counts per (branch, day, group), averages per (branch, group), then fills the fixed
    four-group grid generated per branch.
    """
    counts = (
        panel.filter(F.col(key).isNotNull() & F.col("age_group").isNotNull())
        .groupBy(key, "visit_date", "age_group")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    means = counts.groupBy(key, "age_group").agg(F.avg("n").alias("mean_daily"))
    groups = F.array(
        *[F.struct(F.lit(g).alias("age_group"), F.lit(i).alias("group_order")) for i, g in enumerate(AGE_GROUP_LABELS, 1)]
    )
    grid = (
        panel.filter(F.col(key).isNotNull())
        .select(F.col(key).alias("branch"))
        .distinct()
        .select("branch", F.explode(groups).alias("_g"))
        .select("branch", "_g.*")
    )
    out = grid.join(means.withColumnRenamed(key, "branch"), ["branch", "age_group"], "left")
    return out.select(
        "branch", "age_group", F.col("group_order").cast("int"),
        F.coalesce(F.col("mean_daily"), F.lit(0.0)).alias("mean_daily"),
    )
