"""Reference SQL (DuckDB) for the staffing jobs of :mod:`visitflow.plans.staffing`."""

from visitflow.plans.sql_parts import OPENING_DEMAND

OPENING_HOURS_DEMAND = f"WITH {OPENING_DEMAND} SELECT * FROM opening_demand"

REQUIRED_STAFF = f"""
WITH {OPENING_DEMAND}
SELECT branch, hour, demand, CAST(greatest(1, ceil(demand / 10.0)) AS INTEGER) AS required FROM opening_demand
"""

SHIFT_COVERAGE = """
WITH branches AS (SELECT DISTINCT Sucursal AS branch FROM visit_export WHERE Sucursal IS NOT NULL),
usable AS (
    SELECT * FROM shift_catalog WHERE start_hour >= 6 AND start_hour + length_hours - 1 <= 19 AND length_hours > 0
)
SELECT b.branch, CAST(h.hour AS INTEGER) AS hour, s.shift_id, s.kind
FROM branches b CROSS JOIN range(6, 20) h(hour)
JOIN usable s ON h.hour BETWEEN s.start_hour AND s.start_hour + s.length_hours - 1
"""
