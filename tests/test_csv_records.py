"""CSV text that many tasks read at once, against a reader of the whole text. All texts are made up."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest
from pyspark.sql import types as T
from visitflow.sources.csv_records import csv_records, read_typed_csv

SCHEMA = T.StructType([T.StructField(n, t) for n, t in (("a", T.StringType()), ("n", T.LongType()), ("x", T.DoubleType()), ("b", T.StringType()))])


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("seed", range(3))
def test_records_that_cross_splits_are_read_once(spark, scratch, small_splits, end, seed):
    rng = random.Random(seed)
    parts = ['"', "\n", ",", "x", "é", " ", "\n\n", "some text", "\\", "\r\n"]
    rows = [[str(i), "".join(rng.choice(parts) for _ in range(rng.choice([0, 3, 9, 40, 400])))] for i in range(150)]
    text = io.StringIO()
    csv.writer(text, lineterminator=end, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerows([["id", "text"], *rows])
    with open(f"{scratch}/one.csv", "w", encoding="utf-8", newline="") as out:
        out.write(text.getvalue() + end)
    records = csv_records(spark, f"{scratch}/one.csv")
    assert spark.read.text(f"{scratch}/one.csv").rdd.getNumPartitions() > 20
    assert Counter((r.fields[0], r.fields[1] or "") for r in records.collect()) == Counter(map(tuple, rows))


def test_values_of_another_type_and_absent_columns_are_null(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as out:
        out.write('x,n,a\nInfinity,1.5,k\n\n"2","3"\n')
    found = read_typed_csv(spark, f"{scratch}/t.csv", SCHEMA).collect()
    assert {tuple(r) for r in found} == {("k", None, None, None), (None, 3, 2.0, None)}
    with open(f"{scratch}/h.csv", "w") as out:
        out.write("x,n,a\n")
    assert read_typed_csv(spark, f"{scratch}/h.csv", SCHEMA).count() == 0
