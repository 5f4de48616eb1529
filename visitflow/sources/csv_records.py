"""Headed CSV text of any size, with quoted line breaks, read by many tasks.

A line break ends a record only outside quotes, that is, after an even number of quotation marks.
Spark splits files at line breaks. So the marks in each split are counted first; their running
sum tells which splits begin inside a quoted field. Each task then joins the lines of its own
split to records. A record that reaches into other splits leaves a fragment in each, and the
fragments, at most two per split, are put together at the end.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.functions.columns import BOOLEAN_PATTERN, WHOLE_PATTERN, parse_number

_PARTS = "path string, split bigint, heading boolean, starts boolean, ends boolean, text string, fields array<string>"


def parse_records(records: list[str]) -> list[list[str | None]]:
    """The fields of each record; an empty field without quotes is null."""
    csv.field_size_limit(sys.maxsize)
    # One record in, one out: a blank line has no fields.
    return [next(csv.reader([r], quoting=csv.QUOTE_NOTNULL), []) for r in records]


def _joined(lines: np.ndarray, ends: np.ndarray) -> list[str]:
    """Records of one line or more, given which lines end one."""
    stops = np.flatnonzero(ends) + 1
    starts = np.concatenate([[0], stops[:-1]])
    if len(stops) == len(lines):
        return lines.tolist()
    return [lines[a] if b - a == 1 else "\n".join(lines[a:b]) for a, b in zip(starts, stops)]


def _assemble(inside: Collection[tuple[str, int]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Lines, in order, to records and fragments. ``inside`` names the splits that begin in quotes."""
    columns = [c.split()[0] for c in _PARTS.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, held, odd, cut = None, [], False, False  # cut: the first record began in an earlier split
        for batch in batches:
            for split, rows in batch.groupby(["path", "split"], sort=False):
                if split != own:
                    if held:
                        yield pd.DataFrame([(*own, False, not cut, False, "\n".join(held), None)], columns=columns)
                    own, held, odd, cut = split, [], split in inside, split in inside
                    first = True
                lines = rows["value"].to_numpy(object)
                quotes = rows["value"].str.count('"').to_numpy()
                ends = (np.cumsum(quotes) + odd) % 2 == 0
                odd = not ends[-1]
                whole = int(np.flatnonzero(ends)[-1]) + 1 if ends.any() else 0
                if whole:
                    found = _joined(lines[:whole], ends[:whole])
                    found[0] = "\n".join([*held, found[0]])
                    if cut:
                        yield pd.DataFrame([(*own, False, False, True, found.pop(0), None)], columns=columns)
                    if found:
                        heading = np.arange(len(found)) < (first and own[1] == 0)
                        done = {"path": own[0], "split": own[1], "heading": heading, "starts": True, "ends": True, "text": None}
                        yield pd.DataFrame(done | {"fields": parse_records(found)}, columns=columns)
                    held, cut, first = [], False, False
                held += lines[whole:].tolist()
        if held:
            yield pd.DataFrame([(*own, False, not cut, False, "\n".join(held), None)], columns=columns)

    return run


def _fields(records: pd.Series) -> pd.Series:
    return pd.Series(parse_records(records.tolist()), dtype=object)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The data records of a headed CSV file or folder, as ``fields``; blank lines are none.

    Every file has a header of one line. An empty field is null, a quoted empty one is empty text.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"), "value")
    marks = F.length("value") - F.length(F.replace("value", F.lit('"')))
    counts = lines.groupBy("path", "split").agg(F.sum(marks).alias("marks"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("before", F.sum("marks").over(before)).filter("before % 2 = 1").select("path", "split")
    # Few splits begin inside quotes, and there is one row for each at most.
    parts = lines.mapInPandas(_assemble({tuple(r) for r in inside.collect()}), _PARTS)

    parsed = F.pandas_udf(_fields, "array<string>")
    records = parts.filter("starts AND ends AND NOT heading").select("fields")
    # A fragment that starts a record is followed by those of later splits up to its end.
    order = Window.partitionBy("path").orderBy("split", "starts")
    fragments = parts.filter("NOT (starts AND ends)").withColumn("record", F.count_if("starts").over(order))
    pieces = F.sort_array(F.collect_list(F.struct("split", "starts", "text")))
    joined = fragments.groupBy("path", "record").agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    return records.unionByName(joined.select(parsed("text").alias("fields"))).filter(F.size("fields") > 0)


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return parse_number(text).cast(kind)
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE_PATTERN), text.try_cast(kind))
    if isinstance(kind, T.BooleanType):
        return F.when(text.rlike(BOOLEAN_PATTERN), F.lower(text) == "true")
    return text.try_cast(kind)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, missing: Collection[str] = ()) -> DataFrame:
    """A headed CSV file or folder in the columns and types of ``schema``, found by name.

    Fields that are wholly one of the ``missing`` tokens are null, quoted or not, and so are those
    that can't be read as their column's type or that a file lacks. All other text is kept
    exactly. All files of a folder have the same header.
    """
    header = spark.read.option("header", True).option("escape", '"').csv(path).columns
    columns = []
    for field in schema.fields:
        text = F.get("fields", F.lit(header.index(field.name))) if field.name in header else F.lit(None).cast("string")
        columns.append(_typed(F.when(~text.isin(*missing), text) if missing else text, field.dataType).alias(field.name))
    return csv_records(spark, path).select(*columns)
