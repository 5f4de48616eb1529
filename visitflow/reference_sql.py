"""Reference SQL for the registered queries, keyed by query name.

Each statement runs on DuckDB over views named after the input tables and states the
query's result independently of the Spark code; tests compare the two. Queries whose
result is not fixed (several optimal plans, approximate answers, reports) have none.
Streaming queries end with the same result as their batch counterpart.
"""

from __future__ import annotations

from visitflow.plans import capacity_sql, cohorts_sql, dashboard_sql, quality_sql, staffing_sql, trends_sql

_MODULES = {
    capacity_sql: ["waiting_room_occupancy", "branch_opening_hours"],
    cohorts_sql: [
        "cohort_describe", "cohort_sla_overall", "cohort_mean_times", "cohort_sla_breach", "cohort_top_groups",
        "cohort_box_stats", "cohort_correlations", "cohort_wait_histogram", "cohort_wait_kde",
        "cleaning_funnel_counts", "clean_visit_export", "export_cohort_csv", "stream_clean_visits",
    ],
    dashboard_sql: [
        "prepare_visits", "hourly_demand", "hourly_demand_matrix", "branch_peak_hours", "weekday_hour_demand",
        "daily_volume", "branch_mean_total_time", "monthly_sla_trend", "hourly_long_wait_share",
        "service_hour_breach_matrix",
        "branch_daily_sla", "branch_daily_mean_service", "age_group_wait_summary", "branch_age_group_daily_mean",
        "branch_wait_service_trend", "branch_time_correlations", "total_time_density_histogram",
        "weekday_wait_histogram", "patient_age_groups", "branch_service_level_scorecard",
        "branch_service_wait_matrix",
    ],
    trends_sql: ["branch_outlier_days"],
    staffing_sql: ["opening_hours_demand", "required_staff", "shift_coverage"],
    quality_sql: [
        "distinct_branches", "load_table_sample", "duplicate_visit_report", "profile_columns",
        "validate_visit_export",
    ],
}

# Streaming queries end with the result of a batch statement.
STREAM_DAILY_SLA = dashboard_sql.MONTHLY_SLA_TREND.replace(
    "CAST(date_trunc('month', visit_date) AS DATE) AS month", "visit_date"
)


def all_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for module, names in _MODULES.items():
        for name in names:
            out[name] = getattr(module, name.upper())
    out["stream_hourly_demand"] = dashboard_sql.HOURLY_DEMAND
    out["stream_daily_volume"] = dashboard_sql.DAILY_VOLUME
    out["stream_daily_sla"] = STREAM_DAILY_SLA
    return out
