"""Reference SQL (DuckDB) for jobs of :mod:`visitflow.plans.capacity`."""

from visitflow.plans.sql_parts import PREPARED, WAIT_END_RE, WAIT_START_RE, timestamp_if

WAITING_ROOM_OCCUPANCY = f"""
WITH parsed AS (
    SELECT Sucursal AS branch, {timestamp_if('TEPHoraInicio', WAIT_START_RE)} AS a, {timestamp_if('TEPHoraFin', WAIT_END_RE)} AS b
    FROM visit_export WHERE Sucursal IS NOT NULL
),
waits AS (SELECT *, CAST(a AS DATE) AS day FROM parsed WHERE b > a AND CAST(a AS DATE) = CAST(b AS DATE)),
starts AS (SELECT branch, day, a, COUNT(*) AS n FROM waits GROUP BY ALL),
levels AS (
    SELECT s.branch, s.day, s.a, COUNT(*) AS waiting
    FROM starts s JOIN waits w ON w.branch = s.branch AND w.day = s.day AND w.a <= s.a AND w.b > s.a GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY branch, day ORDER BY waiting DESC, a) AS place FROM levels),
totals AS (SELECT branch, day, COUNT(*) AS waits FROM waits GROUP BY ALL)
SELECT branch, day, waits, waiting AS peak, a AS peak_at FROM ranked JOIN totals USING (branch, day) WHERE place = 1
"""

BRANCH_OPENING_HOURS = f"""
WITH {PREPARED},
days AS (SELECT branch, COUNT(DISTINCT CAST(wait_start AS DATE)) AS days FROM prepared GROUP BY branch),
hours AS (
    SELECT branch, hour(wait_start) AS hour, COUNT(DISTINCT CAST(wait_start AS DATE)) AS seen FROM prepared GROUP BY ALL
),
regular AS (
    SELECT branch, MIN(hour) AS first_hour, MAX(hour) AS last_hour
    FROM hours JOIN days USING (branch) WHERE 10 * seen >= days GROUP BY branch
)
SELECT b.branch, coalesce(days, 0) AS days, CAST(first_hour AS INTEGER) AS first_hour, CAST(last_hour AS INTEGER) AS last_hour
FROM (SELECT DISTINCT Sucursal AS branch FROM visit_export WHERE Sucursal IS NOT NULL) b
LEFT JOIN days USING (branch) LEFT JOIN regular USING (branch)
"""
