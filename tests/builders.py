"""Small made-up inputs for unit tests (all values are invented for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitflow.functions import RAW_COLUMNS

RAW_SCHEMA = (
    "Sucursal string, ReservacionSP bigint, EstudioModalidad string, PacienteFechaNacimiento string, "
    "TEPFechaEspera bigint, TEPHoraInicio string, TEPHoraFin string, TEPMinutos double, "
    "TAPFechaAtencion bigint, TAPHoraInicio string, TAPHoraFin string, TAPMinutos double"
)

DEFAULTS = {
    "Sucursal": "B01",
    "ReservacionSP": 1001,
    "EstudioModalidad": "lab",
    "PacienteFechaNacimiento": "1980-06-15",
    "TEPFechaEspera": 20240304,
    "TEPHoraInicio": "2024-03-04 08:00:00.500",
    "TEPHoraFin": "2024-03-04T08:12:00.500",
    "TEPMinutos": 12.0,
    "TAPFechaAtencion": 20240304,
    "TAPHoraInicio": "2024-03-04 08:12:00",
    "TAPHoraFin": "2024-03-04 08:19:00",
    "TAPMinutos": 7.0,
}


def raw_visits(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Export rows: each dict overrides the defaults above."""
    data = [tuple({**DEFAULTS, **r}[c] for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def minutes(spark: SparkSession, pairs: list[tuple]) -> DataFrame:
    """Export rows with the given (wait, service) minutes."""
    return raw_visits(spark, [{"TEPMinutos": float(w), "TAPMinutos": float(s)} for w, s in pairs])
