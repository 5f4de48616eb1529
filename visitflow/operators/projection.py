"""Column-level projections: name normalization and choice of metric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Numeric export columns that are identifiers or dates, not measurements.
NOT_METRICS = ("ReservacionSP", "TEPFechaEspera", "TAPFechaAtencion", "service_key")


def normalize_columns(df: DataFrame, find: dict[str, str] | None = None) -> DataFrame:
    """Upper-case names with spaces turned into '_'.

    ``find`` maps an alias to a substring: the first column (in table order) whose
    normalized name contains the substring is also given that alias, e.g.
    ``{"HORA": "HORA_INICIO"}``. A missing match raises ``ValueError``.
    """
    names = [c.upper().replace(" ", "_") for c in df.columns]
    out = df.toDF(*names)
    for alias, part in (find or {}).items():
        match = next((n for n in names if part in n), None)
        if match is None:
            raise ValueError(f"no column contains {part!r}")
        out = out.withColumn(alias, out[f"`{match}`"])
    return out


def select_metrics(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = NOT_METRICS) -> DataFrame:
    """Numeric measurement columns.

    Without ``include``: every numeric (non-boolean) column except ``exclude``. With it:
    the listed columns that are numeric or boolean, and at least two of them, else
    ``ValueError``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if include is None:
        keep = [n for n, t in fields.items() if isinstance(t, T.NumericType) and n not in exclude]
        return df.select(*[f"`{n}`" for n in keep])
    keep = [n for n in include if n in fields and isinstance(fields[n], (T.NumericType, T.BooleanType))]
    if len(keep) < 2:
        raise ValueError(f"need at least two numeric metrics, got {keep}")
    return df.select(*[f"`{n}`" for n in keep])
