"""Reference SQL (DuckDB) for the data-quality jobs of :mod:`visitflow.plans.quality`."""

from visitflow.plans.sql_parts import WAIT_END_RE, WAIT_START_RE, compact_date, no_nan, timestamp_if

RAW = """Sucursal, ReservacionSP, EstudioModalidad, PacienteFechaNacimiento, TEPFechaEspera, TEPHoraInicio,
       TEPHoraFin, TEPMinutos, TAPFechaAtencion, TAPHoraInicio, TAPHoraFin, TAPMinutos"""

DISTINCT_BRANCHES = "SELECT DISTINCT Sucursal AS branch FROM visit_export WHERE Sucursal IS NOT NULL"

LOAD_TABLE_SAMPLE = f"SELECT {RAW} FROM visit_export"

DUPLICATE_VISIT_REPORT = f"""
SELECT {RAW}, COUNT(*) AS copies FROM visit_export GROUP BY ALL HAVING COUNT(*) > 1
"""

_COLUMNS = [
    ("Sucursal", "string"), ("ReservacionSP", "bigint"), ("EstudioModalidad", "string"),
    ("PacienteFechaNacimiento", "string"), ("TEPFechaEspera", "bigint"), ("TEPHoraInicio", "string"),
    ("TEPHoraFin", "string"), ("TEPMinutos", "double"), ("TAPFechaAtencion", "bigint"),
    ("TAPHoraInicio", "string"), ("TAPHoraFin", "string"), ("TAPMinutos", "double"),
]

PROFILE_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, {i} AS position, '{kind}' AS data_type, "
    f"COUNT({no_nan(name) if kind == 'double' else name}) AS non_null, COUNT(*) AS rows FROM visit_export"
    for i, (name, kind) in enumerate(_COLUMNS, start=1)
)

_MISSING = " OR ".join(f"{c} IS NULL" for c, _ in _COLUMNS) + " OR isnan(TEPMinutos) OR isnan(TAPMinutos)"


def _bad_date(c: str) -> str:
    d = compact_date(c)
    return f"({c} IS NOT NULL AND ({d} IS NULL OR {d} < DATE '2000-01-01'))"


_START = timestamp_if("TEPHoraInicio", WAIT_START_RE)
_END = timestamp_if("TEPHoraFin", WAIT_END_RE)

VALIDATE_VISIT_EXPORT = f"""
SELECT * FROM (
    SELECT {RAW}, list_filter([
        CASE WHEN {_bad_date('TEPFechaEspera')} OR {_bad_date('TAPFechaAtencion')} THEN 'bad_date' END,
        CASE WHEN TEPHoraFin IS NOT NULL AND {_END} IS NULL THEN 'bad_wait_end' END,
        CASE WHEN TEPHoraInicio IS NOT NULL AND {_START} IS NULL THEN 'bad_wait_start' END,
        CASE WHEN coalesce({_END} < {_START}, false) THEN 'end_before_start' END,
        CASE WHEN {_MISSING} THEN 'missing_value' END,
        CASE WHEN coalesce(TEPMinutos < 0, false) OR coalesce(TAPMinutos < 0, false) THEN 'negative_minutes' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM visit_export
) WHERE len(reasons) > 0
"""
