"""Cleaning the raw visit export into analysis cohorts.

The cohorts overlap, so instead of one scan per cohort the export is scanned once: every
row gets membership flags, and rows are exploded into one copy per cohort they belong to.
The outlier fences are quartile aggregates evaluated as scalar subqueries: Spark computes
each one once, ships a single value to every task, and no join or driver round trip is
needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions import (
    RAW_COLUMNS,
    nan_to_null,
    parse_wait_end,
    parse_wait_start,
)

# Raw export names that the cleaning steps rename; other columns keep their raw names.
WORKING_NAMES = {
    "Sucursal": "branch",
    "ReservacionSP": "service_key",
    "EstudioModalidad": "service",
    "TEPMinutos": "wait_min",
    "TAPMinutos": "service_min",
}

# Columns of a cleaned cohort row, in order.
COHORT_COLUMNS = [
    "branch",
    "service_key",
    "service",
    "PacienteFechaNacimiento",
    "TEPFechaEspera",
    "TEPHoraInicio",
    "TEPHoraFin",
    "wait_min",
    "TAPFechaAtencion",
    "TAPHoraInicio",
    "TAPHoraFin",
    "service_min",
    "within_sla",
    "wait_start",
    "wait_end",
]

MAIN_COHORTS = ("complete", "no_outliers", "long_wait")
ALL_COHORTS = ("complete", "no_outliers", "long_wait", "no_outliers_valid", "long_wait_valid")
# Cohorts that depend on each row alone (no whole-table statistics).
ROW_LOCAL_COHORTS = ("complete", "long_wait", "long_wait_valid")

SLA_LIMIT = 20.0
LONG_WAIT_RANGE = (20.0, 240.0)
LONG_WAIT_SERVICE_RANGE = (1.0, 1000.0)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename the raw export columns that are present; unknown columns pass through."""
    mapping = WORKING_NAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: nan_to_null(c) for c in floats}) if floats else df


def no_missing(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null (apply after :func:`nan_as_null`)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (null or NaN) in any column, or in ``subset``."""
    df = nan_as_null(df)
    return df.na.drop(subset=list(subset) if subset else None)


def filter_non_negative(df: DataFrame, cols: Sequence[str] = ("wait_min", "service_min")) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= 0)
    return df.filter(cond)


def quartile_fences(df: DataFrame, col: str, k: float = 1.5, accuracy: int | None = None) -> Column:
    """Scalar subquery giving ``[Q1 - k*IQR, Q3 + k*IQR]`` of ``col`` over ``df``.

    Exact quartiles interpolate linearly between order statistics. With ``accuracy`` the
    quartiles come from Spark's streaming quantile sketch instead, whose rank error is at
    most ``n / accuracy``: constant memory per task for very large inputs.
    """
    if accuracy is None:
        q = F.percentile(F.col(col), [0.25, 0.75])
    else:
        q = F.percentile_approx(F.col(col), [0.25, 0.75], accuracy)
    qs = df.select(q.alias("q"))
    iqr = F.col("q")[1] - F.col("q")[0]
    return qs.select(F.array(F.col("q")[0] - k * iqr, F.col("q")[1] + k * iqr)).scalar()


def fences_in_turn(df: DataFrame, first: str, second: str, k: float = 1.5) -> tuple[Column, Column]:
    """Exact fences of ``first``, and those of ``second`` over the rows inside the former.

    Both come from one table of how often each pair of values occurs, so ``df`` is read once.
    The second quartiles leave out pairs by a condition inside the aggregate: as a filter it
    would move below the counting and make Spark read and count ``df`` again.
    """
    pairs = df.groupBy(first, second).agg(F.count("*").alias("times"))

    def fences(value: Column) -> Column:
        quartiles = pairs.select(F.percentile(value, [0.25, 0.75], F.col("times")).alias("q"))
        reach = k * (F.col("q")[1] - F.col("q")[0])
        return quartiles.select(F.array(F.col("q")[0] - reach, F.col("q")[1] + reach)).scalar()

    outer = fences(F.col(first))
    return outer, fences(F.when(within_fences(first, outer), F.col(second)))


def within_fences(col: str, fences: Column) -> Column:
    """Inclusive fence test; null fences (empty input) keep nothing.

    Both bounds come from the same scalar subquery, which adaptive execution runs once.
    """
    return F.coalesce(F.col(col).between(fences[0], fences[1]), F.lit(False))


def filter_iqr(
    df: DataFrame, cols: Sequence[str], k: float = 1.5, accuracy: int | None = None
) -> DataFrame:
    """Keep rows inside the IQR fences of each column in turn.

    The fences of a later column are computed on the survivors of the earlier ones.
    """
    for c in cols:
        df = df.filter(within_fences(c, quartile_fences(df, c, k, accuracy)))
    return df


def filter_long_waits(
    df: DataFrame,
    wait: tuple[float, float] = LONG_WAIT_RANGE,
    service: tuple[float, float] = LONG_WAIT_SERVICE_RANGE,
) -> DataFrame:
    """Keep rows with wait and service inside the given inclusive ranges."""
    return df.filter(
        F.col("wait_min").between(*wait) & F.col("service_min").between(*service)
    )


def chronological(start: str = "wait_start", end: str = "wait_end") -> Column:
    """True when both times are set and the end is not before the start."""
    return F.coalesce(F.col(end) >= F.col(start), F.lit(False))


def filter_chronological(df: DataFrame, start: str = "wait_start", end: str = "wait_end") -> DataFrame:
    return df.filter(chronological(start, end))


def working_visits(raw: DataFrame) -> DataFrame:
    """Raw export -> renamed columns with NaN as null, parsed wait times and the SLA flag.

    Adds ``is_complete``: no null among the twelve export columns.
    """
    df = raw.select(*RAW_COLUMNS)
    df = df.withColumns({"TEPMinutos": nan_to_null("TEPMinutos"), "TAPMinutos": nan_to_null("TAPMinutos")})
    df = df.withColumn("is_complete", no_missing(RAW_COLUMNS))
    df = rename_columns(df)
    return df.withColumns(
        {
            "within_sla": F.col("wait_min") <= F.lit(SLA_LIMIT),
            "wait_start": parse_wait_start("TEPHoraInicio"),
            "wait_end": parse_wait_end("TEPHoraFin"),
        }
    )


def flag_cohorts(raw: DataFrame, k: float = 1.5, accuracy: int | None = None) -> DataFrame:
    """Working visits with one boolean column per cohort (``in_<cohort>``).

    * complete: no null among the twelve export columns.
    * no_outliers: complete, both minutes >= 0, inside the wait fences, then inside the
      service fences computed on the rows that passed the wait fences.
    * long_wait: complete, 20 <= wait <= 240 and 1 <= service <= 1000.
    * *_valid: the cohort's rows whose wait end is set and not before the wait start.
    """
    df = working_visits(raw)
    non_negative = df.is_complete & (F.col("wait_min") >= 0) & (F.col("service_min") >= 0)
    if accuracy is None:
        wait_fences, service_fences = fences_in_turn(df.filter(non_negative), "wait_min", "service_min", k)
        after_wait = non_negative & within_fences("wait_min", wait_fences)
    else:
        wait_fences = quartile_fences(df.filter(non_negative), "wait_min", k, accuracy)
        after_wait = non_negative & within_fences("wait_min", wait_fences)
        service_fences = quartile_fences(df.filter(after_wait), "service_min", k, accuracy)
    no_outliers = after_wait & within_fences("service_min", service_fences)
    long_wait = (
        df.is_complete
        & F.col("wait_min").between(*LONG_WAIT_RANGE)
        & F.col("service_min").between(*LONG_WAIT_SERVICE_RANGE)
    )
    valid = chronological()
    return df.withColumns(
        {
            "in_complete": df.is_complete,
            "in_no_outliers": no_outliers,
            "in_long_wait": long_wait,
            "in_no_outliers_valid": no_outliers & valid,
            "in_long_wait_valid": long_wait & valid,
        }
    )


def explode_cohorts(flagged: DataFrame, cohorts: Sequence[str] = ALL_COHORTS) -> DataFrame:
    """One row per (cohort, member row): a generator over the flags, no extra scan."""
    tags = F.array_compact(F.array(*[F.when(F.col(f"in_{c}"), F.lit(c)) for c in cohorts]))
    return flagged.select(F.explode(tags).alias("cohort"), *COHORT_COLUMNS)


def visit_cohorts(
    raw: DataFrame,
    cohorts: Sequence[str] = ALL_COHORTS,
    k: float = 1.5,
    accuracy: int | None = None,
) -> DataFrame:
    """All requested cohorts as one tagged DataFrame (``cohort`` + :data:`COHORT_COLUMNS`)."""
    return explode_cohorts(flag_cohorts(raw, k, accuracy), cohorts)


def no_outliers_raw(raw: DataFrame, k: float = 1.5, accuracy: int | None = 10000) -> DataFrame:
    """The outlier-free rows with the twelve raw columns unchanged.

    By default the quartiles come from the quantile sketch (rank error at most n/10000), so
    the fences cost constant memory per task on exports of any size.
    """
    flagged = flag_cohorts(raw, k, accuracy)
    # Only the cohort flag is needed; the raw values are re-read unchanged.
    return flagged.filter("in_no_outliers").select(
        F.col("branch").alias("Sucursal"),
        F.col("service_key").alias("ReservacionSP"),
        F.col("service").alias("EstudioModalidad"),
        "PacienteFechaNacimiento",
        "TEPFechaEspera",
        "TEPHoraInicio",
        "TEPHoraFin",
        F.col("wait_min").alias("TEPMinutos"),
        "TAPFechaAtencion",
        "TAPHoraInicio",
        "TAPHoraFin",
        F.col("service_min").alias("TAPMinutos"),
    )


def write_cohort_exports(flagged: DataFrame, out_dir: str) -> dict[str, str]:
    """Write each exported cohort of :func:`flag_cohorts` rows as a headed CSV folder.

    ``no_outliers`` and ``long_wait`` are written without the derived columns; the two
    ``_valid`` cohorts with ``within_sla``, ``wait_start`` and ``wait_end``. Returns the
    folder of each cohort.
    """
    from visitflow.sources.files import write_csv

    plain = [c for c in COHORT_COLUMNS if c not in ("within_sla", "wait_start", "wait_end")]
    layout = {
        "no_outliers": plain,
        "long_wait": plain,
        "no_outliers_valid": COHORT_COLUMNS,
        "long_wait_valid": COHORT_COLUMNS,
    }
    written = {}
    for name, cols in layout.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(flagged.filter(f"in_{name}").select(*cols), path)
        written[name] = path
    return written


def filter_min_date(df: DataFrame, cols: Sequence[str], floor: str = "2000-01-01") -> DataFrame:
    """Parse each present column of ``cols`` (yyyymmdd, else ISO date-time) in place and
    keep rows where all of them are set and not before ``floor``. One fused filter."""
    from visitflow.functions import parse_mixed_datetime

    present = [c for c in cols if c in df.columns]
    df = df.withColumns({c: parse_mixed_datetime(F.col(f"`{c}`")) for c in present})
    limit = F.lit(floor).cast("timestamp_ntz")
    cond = F.lit(True)
    for c in present:
        cond = cond & F.coalesce(F.col(f"`{c}`") >= limit, F.lit(False))
    return df.filter(cond)


def min_date_audit(df: DataFrame, cols: Sequence[str], floor: str = "2000-01-01") -> DataFrame:
    """Rows :func:`filter_min_date` rejects, per column: ``column_name, rejected``.

    A row counts once, against the first listed present column it fails; every present
    column is reported, zeros included. One aggregation pass.
    """
    from visitflow.functions import parse_mixed_datetime

    present = [c for c in cols if c in df.columns]
    limit = F.lit(floor).cast("timestamp_ntz")
    first = None
    for c in present:
        ts = parse_mixed_datetime(F.col(f"`{c}`"))
        fails = ~F.coalesce(ts >= limit, F.lit(False))
        first = F.when(fails, F.lit(c)) if first is None else first.when(fails, F.lit(c))
    if first is None:
        return df.sparkSession.createDataFrame([], "column_name string, rejected bigint")
    counts = df.agg(*[F.count_if(first == F.lit(c)).alias(f"c{i}") for i, c in enumerate(present)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("rejected")) for i, c in enumerate(present)])
    return counts.select(F.explode(cells).alias("_c")).select("_c.*")


def validation_reasons(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reasons``: the cleaning rules it breaks, in alphabetical order.

    Rules: missing_value (a null or NaN among the twelve columns), negative_minutes,
    bad_wait_start / bad_wait_end (set but not in the export format), end_before_start
    (both parse, end earlier), bad_date (a set visit or service date that is not a real
    yyyymmdd date or is before 2000-01-01).
    """
    from visitflow.functions import parse_compact_date

    df = raw.select(*RAW_COLUMNS)
    wait = nan_to_null("TEPMinutos")
    service = nan_to_null("TAPMinutos")
    missing = ~no_missing([c for c in RAW_COLUMNS if c not in ("TEPMinutos", "TAPMinutos")]) | wait.isNull() | service.isNull()
    start = parse_wait_start("TEPHoraInicio")
    end = parse_wait_end("TEPHoraFin")
    floor = F.lit("2000-01-01").cast("date")

    def bad_date(c: str) -> Column:
        d = parse_compact_date(c)
        return F.col(c).isNotNull() & (d.isNull() | (d < floor))

    checks = [
        ("bad_date", bad_date("TEPFechaEspera") | bad_date("TAPFechaAtencion")),
        ("bad_wait_end", F.col("TEPHoraFin").isNotNull() & end.isNull()),
        ("bad_wait_start", F.col("TEPHoraInicio").isNotNull() & start.isNull()),
        ("end_before_start", F.coalesce(end < start, F.lit(False))),
        ("missing_value", missing),
        ("negative_minutes", F.coalesce(wait < 0, F.lit(False)) | F.coalesce(service < 0, F.lit(False))),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return df.withColumn("reasons", reasons)
