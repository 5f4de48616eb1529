"""Column expressions used across the library."""

from visitflow.functions.columns import (
    AGE_GROUP_LABELS,
    RAW_COLUMNS,
    age_group,
    age_group_order,
    breach_flag,
    age_years,
    nan_to_null,
    parse_compact_date,
    parse_iso_datetime,
    parse_mixed_datetime,
    parse_wait_end,
    parse_wait_start,
    sla_flag,
    total_minutes,
    weekday_name,
)

__all__ = [
    "AGE_GROUP_LABELS",
    "RAW_COLUMNS",
    "age_group",
    "age_group_order",
    "breach_flag",
    "age_years",
    "nan_to_null",
    "parse_compact_date",
    "parse_iso_datetime",
    "parse_mixed_datetime",
    "parse_wait_end",
    "parse_wait_start",
    "sla_flag",
    "total_minutes",
    "weekday_name",
]
