"""Reference SQL (DuckDB) for the cohort jobs of :mod:`visitflow.plans.cohorts`."""

from visitflow.plans.sql_parts import COHORTS

_METRICS = """
long AS (
    SELECT cohort, 'wait_min' AS metric, wait_min AS value FROM cohorts
    UNION ALL SELECT cohort, 'service_min' AS metric, service_min AS value FROM cohorts
)"""

COHORT_DESCRIBE = f"""
WITH {COHORTS}, {_METRICS}
SELECT cohort, metric, COUNT(value) AS n, AVG(value) AS mean, stddev_samp(value) AS std, MIN(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       MAX(value) AS max
FROM long GROUP BY cohort, metric
"""

COHORT_SLA_OVERALL = f"""
WITH {COHORTS}
SELECT cohort, COUNT(*) AS rows, 100.0 * count_if(wait_min <= 20) / COUNT(*) AS pct_within,
       100.0 - 100.0 * count_if(wait_min <= 20) / COUNT(*) AS pct_outside
FROM cohorts GROUP BY cohort
"""

_GROUPED = """
grouped AS (
    SELECT cohort, 'branch' AS group_by, branch AS group_value, wait_min, service_min FROM cohorts
    UNION ALL SELECT cohort, 'service' AS group_by, service AS group_value, wait_min, service_min FROM cohorts
)"""

COHORT_MEAN_TIMES = f"""
WITH {COHORTS}, {_GROUPED}
SELECT cohort, group_by, group_value, COUNT(*) AS visits, AVG(wait_min) AS mean_wait, AVG(service_min) AS mean_service
FROM grouped GROUP BY cohort, group_by, group_value
"""

COHORT_SLA_BREACH = f"""
WITH {COHORTS}, {_GROUPED}
SELECT cohort, group_by, group_value, COUNT(*) AS visits, 100.0 * count_if(wait_min > 20) / COUNT(*) AS pct_breach
FROM grouped GROUP BY cohort, group_by, group_value
"""

COHORT_TOP_GROUPS = f"""
WITH {COHORTS}, {_GROUPED},
means AS (
    SELECT cohort, group_by, group_value, AVG(wait_min) AS mean_wait, AVG(service_min) AS mean_service
    FROM grouped GROUP BY cohort, group_by, group_value
),
long AS (
    SELECT cohort, group_by, 'mean_wait' AS metric, group_value, mean_wait AS value FROM means
    UNION ALL SELECT cohort, group_by, 'mean_service' AS metric, group_value, mean_service AS value FROM means
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cohort, group_by, metric ORDER BY value DESC, group_value) AS rank
    FROM long
)
SELECT cohort, group_by, metric, CAST(rank AS INTEGER) AS rank, group_value, value FROM ranked
WHERE rank <= CASE WHEN cohort = 'complete' AND metric = 'mean_wait' THEN 10 ELSE 5 END
"""

COHORT_BOX_STATS = f"""
WITH {COHORTS}, {_METRICS},
q AS (
    SELECT cohort, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY cohort, metric
)
SELECT q.cohort, q.metric, q.q1, q.median, q.q3,
       MIN(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count_if(l.value < q.q1 - 1.5 * (q.q3 - q.q1) OR l.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l USING (cohort, metric)
GROUP BY q.cohort, q.metric, q.q1, q.median, q.q3
"""

COHORT_CORRELATIONS = f"""
WITH {COHORTS},
pairs AS (
    SELECT cohort, 'wait_min' AS row_metric, 'wait_min' AS col_metric, wait_min AS x, wait_min AS y FROM cohorts
    UNION ALL SELECT cohort, 'wait_min', 'service_min', wait_min, service_min FROM cohorts
    UNION ALL SELECT cohort, 'service_min', 'wait_min', service_min, wait_min FROM cohorts
    UNION ALL SELECT cohort, 'service_min', 'service_min', service_min, service_min FROM cohorts
),
agg AS (
    SELECT cohort, row_metric, col_metric, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx,
           regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
    FROM pairs GROUP BY ALL
)
SELECT cohort, row_metric, col_metric,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN CASE WHEN row_metric = col_metric THEN 1.0 ELSE sxy / sqrt(sxx * syy) END END AS r
FROM agg
"""

COHORT_WAIT_HISTOGRAM = f"""
WITH {COHORTS},
rng AS (
    SELECT cohort, CASE WHEN cohort = 'complete' THEN 5000 ELSE 50 END AS bins,
           CASE WHEN min(wait_min) = max(wait_min) THEN min(wait_min) - 0.5 ELSE min(wait_min) END AS lo,
           CASE WHEN min(wait_min) = max(wait_min) THEN max(wait_min) + 0.5 ELSE max(wait_min) END AS hi
    FROM cohorts GROUP BY cohort
),
edges AS (
    SELECT cohort, bins, b.bin, lo + (b.bin - 1) * ((hi - lo) / bins) AS lower, lo + b.bin * ((hi - lo) / bins) AS upper
    FROM rng, LATERAL (SELECT range AS bin FROM range(1, bins + 1)) b
)
SELECT e.cohort, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, COUNT(c.wait_min) AS count
FROM edges e LEFT JOIN cohorts c ON c.cohort = e.cohort AND c.wait_min >= e.lower
     AND (c.wait_min < e.upper OR (e.bin = e.bins AND c.wait_min <= e.upper))
GROUP BY e.cohort, e.bin, e.lower, e.upper
"""

COHORT_WAIT_KDE = f"""
WITH {COHORTS},
st AS (
    SELECT cohort, COUNT(*) AS n, stddev_samp(wait_min) * pow(COUNT(*), -0.2) AS h,
           MIN(wait_min) AS lo, MAX(wait_min) AS hi
    FROM cohorts GROUP BY cohort
),
grid AS (
    SELECT cohort, n, h, p.point, lo + p.point * ((hi - lo) / 199) AS x
    FROM st, range(0, 200) p(point) WHERE n >= 2 AND h > 0
)
SELECT g.cohort, CAST(g.point AS INTEGER) AS point, g.x,
       SUM(exp(-0.5 * ((g.x - c.wait_min) / g.h) * ((g.x - c.wait_min) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM grid g JOIN cohorts c USING (cohort)
GROUP BY g.cohort, g.point, g.x, g.n, g.h
"""

CLEANING_FUNNEL_COUNTS = f"""
WITH {COHORTS},
raw AS (SELECT Sucursal AS branch, COUNT(*) AS raw_rows FROM visit_export WHERE Sucursal IS NOT NULL GROUP BY 1),
per_cohort AS (
    SELECT branch,
           count_if(cohort = 'complete') AS complete_rows,
           count_if(cohort = 'no_outliers') AS no_outliers_rows,
           count_if(cohort = 'long_wait') AS long_wait_rows,
           count_if(cohort = 'no_outliers' AND valid) AS no_outliers_valid_rows,
           count_if(cohort = 'long_wait' AND valid) AS long_wait_valid_rows
    FROM (SELECT *, coalesce(wait_end >= wait_start, false) AS valid FROM cohorts) GROUP BY branch
)
SELECT r.branch, r.raw_rows, coalesce(complete_rows, 0) AS complete_rows,
       coalesce(no_outliers_rows, 0) AS no_outliers_rows, coalesce(long_wait_rows, 0) AS long_wait_rows,
       coalesce(no_outliers_valid_rows, 0) AS no_outliers_valid_rows,
       coalesce(long_wait_valid_rows, 0) AS long_wait_valid_rows
FROM raw r LEFT JOIN per_cohort p USING (branch)
"""

CLEAN_VISIT_EXPORT = f"""
WITH {COHORTS},
all_cohorts AS (
    SELECT * FROM cohorts
    UNION ALL SELECT 'no_outliers_valid', * EXCLUDE (cohort) FROM cohorts
        WHERE cohort = 'no_outliers' AND wait_end >= wait_start
    UNION ALL SELECT 'long_wait_valid', * EXCLUDE (cohort) FROM cohorts
        WHERE cohort = 'long_wait' AND wait_end >= wait_start
)
SELECT * FROM all_cohorts
"""

EXPORT_COHORT_CSV = f"""
WITH {COHORTS}
SELECT * EXCLUDE (cohort) FROM cohorts WHERE cohort = 'long_wait' AND wait_end >= wait_start
"""

STREAM_CLEAN_VISITS = f"""
WITH {COHORTS}
SELECT * FROM cohorts WHERE cohort IN ('complete', 'long_wait')
UNION ALL SELECT 'long_wait_valid', * EXCLUDE (cohort) FROM cohorts WHERE cohort = 'long_wait' AND wait_end >= wait_start
"""
