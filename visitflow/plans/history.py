"""One typed visit history from files whose headers and formats differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions import parse_mixed_datetime
from visitflow.functions.columns import parse_number
from visitflow.plans.uploads import top_level_files
from visitflow.sources import uploads
from visitflow.sources.tables import upload_files

# The columns of the history with their types, and the other name under which uploads have them.
HISTORY_COLUMNS = [
    ("Sucursal", "string", None),
    ("ReservacionSP", "bigint", "Clave servicio realizado"),
    ("EstudioModalidad", "string", "Servicio realizado"),
    ("PacienteFechaNacimiento", "date", None),
    ("TEPFechaEspera", "date", "Fecha"),
    ("TEPHoraInicio", "timestamp_ntz", "Hora inicio de espera"),
    ("TEPHoraFin", "timestamp_ntz", "Hora fin de espera"),
    ("TEPMinutos", "double", "Minutos de espera"),
    ("TAPFechaAtencion", "date", "Fecha tiempo de atencion"),
    ("TAPHoraInicio", "timestamp_ntz", "Hora inicio de atencion"),
    ("TAPHoraFin", "timestamp_ntz", "Hora fin de atencion"),
    ("TAPMinutos", "double", "Minutos de atencion"),
]


def _typed(text: Column, column_type: str) -> Column:
    """A field's text as ``column_type``; null if it can't be read as that."""
    if column_type == "string":
        return text
    if column_type == "double":
        return parse_number(text)
    if column_type == "bigint":
        whole = F.when(parse_number(text).isNotNull(), text.try_cast("decimal(38,10)"))
        return F.when(whole == F.floor(whole), whole.try_cast("bigint"))
    moment = parse_mixed_datetime(text)
    return F.to_date(moment) if column_type == "date" else moment


def visit_history(records: DataFrame) -> DataFrame:
    """Decoded upload records (``sources.uploads.decode_records``) in the columns of the export.

    A column is found by its export name, else by its working name, both compared exactly;
    what a file lacks is null and what the export lacks is left out. Every data record is kept.
    Missing-value tokens and values that can't be read as the column's type are null.
    """

    def place(name: str, other: str | None) -> Column:
        own, known = F.array_position("header", F.lit(name)), F.array_position("header", F.lit(other or name))
        return F.nullif(F.when(own > 0, own).otherwise(known), F.lit(0)).cast("int") - 1

    def field(name: str, column_type: str) -> Column:
        value = F.get("fields", F.col(name))
        if column_type in ("date", "timestamp_ntz"):
            # Workbook numbers shown as dates are moments; yyyymmdd may come as a decimal number.
            value = F.regexp_replace(uploads.readable_dates(value, F.get("kinds", F.col(name))), r"^(\d{8})\.0+\z", "$1")
        return uploads.null_tokens(value, uploads.TEXT_MISSING).alias(name)

    # Step by step, so that no step works out another one's result several times.
    rows = records.filter("row_number > 0")
    rows = rows.select("path", "row_number", "fields", "kinds", *[place(name, other).alias(name) for name, _, other in HISTORY_COLUMNS])
    rows = rows.select("path", "row_number", *[field(name, kind) for name, kind, _ in HISTORY_COLUMNS])
    return rows.select("path", "row_number", *[_typed(F.col(name), kind).alias(name) for name, kind, _ in HISTORY_COLUMNS])


def consolidate_uploaded_visits(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every data row of every top-level CSV file and ``.xlsx`` workbook, as one visit history."""
    files = top_level_files(upload_files(spark, tables_dir), ("csv", "xlsx"), folder)
    return visit_history(uploads.decode_records(files, surplus_cells=False))
