"""Scalar column expressions: parsing of the export's text fields and derived values.

All functions take and return ``pyspark.sql.Column`` objects built from Spark built-ins, so
they stay inside whole-stage code generation. Formats are checked with an anchored regular
expression first and only then cast, because Spark's casts trim white space and accept
shapes (single-digit months, bare dates) that the export rules reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve columns of the raw visit export, in export order.
RAW_COLUMNS = [
    "Sucursal",
    "ReservacionSP",
    "EstudioModalidad",
    "PacienteFechaNacimiento",
    "TEPFechaEspera",
    "TEPHoraInicio",
    "TEPHoraFin",
    "TEPMinutos",
    "TAPFechaAtencion",
    "TAPHoraInicio",
    "TAPHoraFin",
    "TAPMinutos",
]

# 'yyyy-mm-dd', optionally followed by a space or 'T', hh:mm:ss and a 1-9 digit fraction.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?\z"
# Wait start as exported: space separated, optional 1-9 digit fraction.
WAIT_START_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
# Wait end as exported: 'T' separated with a mandatory 1-9 digit fraction.
WAIT_END_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,9}\z"
COMPACT_DATE_PATTERN = r"^\d{8}\z"

# Text that is a whole number, a decimal number, or true or false in any case.
WHOLE_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
BOOLEAN_PATTERN = r"(?i)^(true|false)\z"
# Stored tables whose name ends like this are timestamped snapshots, never the default. The end
# is written so that Spark and Python read it alike.
SNAPSHOT_PATTERN = r"_limpia_\d{8}_\d{6}(?![\s\S])"

# Patient age groups: (upper age bound, exclusive, label), youngest first.
AGE_GROUPS = [(18, "Niño/a"), (40, "Joven"), (65, "Adulto"), (None, "Adulto mayor")]
AGE_GROUP_LABELS = [label for _, label in AGE_GROUPS]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes SQL NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str) -> Column:
    """Numbers, and text that is a decimal number, as double; NaN and anything else is null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _date_text(c: Column | str) -> Column:
    """A value as text; whole floating numbers without exponent or fraction."""
    c = _col(c)
    text = c.cast("string")
    number = text.try_cast("double")
    whole = F.typeof(c).isin("double", "float") & (number == F.floor(number))
    return F.when(whole, number.try_cast("bigint").cast("string")).otherwise(text)


def parse_compact_date(c: Column | str) -> Column:
    """A yyyymmdd number or text as a date; anything that is not a real date is null.

    Numbers may be floating, and columns that already hold dates or times keep their dates.
    """
    text = _date_text(c)
    parsed = F.when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(text, "yyyyMMdd"))
    is_date = F.typeof(_col(c)).isin("date", "timestamp", "timestamp_ntz")
    return F.when(is_date, F.substring(text, 1, 10).try_cast("date")).otherwise(parsed)


def _timestamp_if(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_iso_datetime(c: Column | str) -> Column:
    """ISO date or date-time text (space or 'T', optional 1-9 digit fraction) as timestamp_ntz.

    Bare dates read as midnight; any other text, including bare yyyymmdd, is null.
    """
    return _timestamp_if(_col(c).cast("string"), ISO_DATETIME_PATTERN)


def parse_wait_start(c: Column | str) -> Column:
    """Wait start: 'yyyy-mm-dd hh:mm:ss' with an optional 1-9 digit fraction, else null."""
    return _timestamp_if(_col(c).cast("string"), WAIT_START_PATTERN)


def parse_wait_end(c: Column | str) -> Column:
    """Wait end: 'yyyy-mm-ddThh:mm:ss.' plus 1-9 fraction digits, else null."""
    return _timestamp_if(_col(c).cast("string"), WAIT_END_PATTERN)


def parse_mixed_datetime(c: Column | str) -> Column:
    """Exactly eight digits read as that date at midnight, otherwise an ISO date-time."""
    text = _date_text(c)
    compact = F.try_to_date(text, "yyyyMMdd").cast("timestamp_ntz")
    return F.when(text.rlike(COMPACT_DATE_PATTERN), compact).otherwise(
        _timestamp_if(text, ISO_DATETIME_PATTERN)
    )


def total_minutes(wait: Column | str, service: Column | str) -> Column:
    """Wait plus service minutes; null if either is null."""
    return _col(wait) + _col(service)


def weekday_name(ts: Column | str) -> Column:
    """Full English day name ('Monday'..'Sunday')."""
    return F.date_format(_col(ts), "EEEE")


def age_years(birth: Column | str, as_of: str) -> Column:
    """Years between the birth year and the year of ``as_of``; birthdays are ignored."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(_col(birth))).cast("int")


def age_group(age: Column | str) -> Column:
    """Age group label; a null age stays null and a negative age is in the youngest group."""
    age = _col(age)
    expr = None
    for bound, label in AGE_GROUPS:
        if bound is None:
            expr = expr.when(age.isNotNull(), F.lit(label))
        elif expr is None:
            expr = F.when(age < bound, F.lit(label))
        else:
            expr = expr.when(age < bound, F.lit(label))
    return expr


def age_group_order(group: Column | str) -> Column:
    """Position 1..4 of an age group label, youngest first."""
    group = _col(group)
    expr = None
    for i, label in enumerate(AGE_GROUP_LABELS, start=1):
        expr = F.when(group == label, F.lit(i)) if expr is None else expr.when(group == label, F.lit(i))
    return expr


def sla_flag(wait: Column | str, limit: float = 20) -> Column:
    """True when the wait is at most ``limit`` minutes; exactly the limit complies.

    A null wait gives false, so it stays in rate denominators without complying.
    """
    return F.coalesce(_col(wait) <= F.lit(limit), F.lit(False))


def breach_flag(wait: Column | str, limit: float = 20) -> Column:
    """True when the wait exceeds ``limit`` minutes; a null wait gives false."""
    return F.coalesce(_col(wait) > F.lit(limit), F.lit(False))
