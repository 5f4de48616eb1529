"""Reference SQL (DuckDB) for jobs of :mod:`visitflow.plans.trends`."""

from visitflow.plans.sql_parts import PREPARED

BRANCH_OUTLIER_DAYS = f"""
WITH {PREPARED},
days AS (
    SELECT branch, visit_date, CAST(COUNT(*) AS DOUBLE) AS visits, AVG(wait_min) AS mean_wait
    FROM prepared WHERE branch IS NOT NULL AND visit_date IS NOT NULL GROUP BY ALL
),
long AS (
    SELECT branch, visit_date, 'visits' AS metric, visits AS value FROM days
    UNION ALL SELECT branch, visit_date, 'mean_wait', mean_wait FROM days WHERE mean_wait IS NOT NULL
),
quartiles AS (
    SELECT *, quantile_cont(value, 0.25) OVER same AS q1, quantile_cont(value, 0.75) OVER same AS q3
    FROM long WINDOW same AS (PARTITION BY branch, metric, dayofweek(visit_date))
),
fences AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles)
SELECT branch, visit_date, metric, value, lower, upper FROM fences
WHERE greatest(lower - value, value - upper) > 1e-9 * greatest(abs(value), abs(lower), abs(upper))
"""
