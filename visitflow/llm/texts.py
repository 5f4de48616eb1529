"""Helpers shared by the jobs that read whole document texts in Python tasks.

Texts travel as UTF-8 bytes. Work that repeats for equal words is done once per word and
kept in a memory of bounded size, so a task's memory does not grow with its input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space. ``bytes.split()`` cuts at
# exactly these characters, so Python and SQL agree on words.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python tasks in batches of at most 1,000 rows.

    Spark counts rows, not bytes, and its usual 10,000 documents and their results can fill
    a task's memory. Smaller settings stay as they are.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= 1000:
        spark.conf.set(key, "1000")


def text_udf(schema: str, measure: Callable[[Iterable[bytes]], Iterator[tuple]]) -> Callable[[Column], Column]:
    """A column function giving one struct of ``schema`` per text, computed batch by batch."""
    small_batches(SparkSession.active())
    names = [field.split()[0] for field in schema.split(",")]

    @F.pandas_udf(schema)
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(measure(texts)), columns=names)

    return run


class Memory:
    """Results by key, in two generations of at most ``limit`` new keys each.

    When the younger generation is full it becomes the older one; keys still in use are
    carried over as they are met again, all others are forgotten.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 250_000):
        self.compute, self.limit = compute, limit
        self.young: dict = {}
        self.old: dict = {}

    def of(self, keys: Iterable) -> dict:
        """A mapping holding the results of all ``keys`` (and of others)."""
        if len(self.young) >= self.limit:
            self.old, self.young = self.young, {}
        missing = []
        for key in set(filterfalse(self.young.__contains__, keys)):
            if key in self.old:
                self.young[key] = self.old[key]
            else:
                missing.append(key)
        self.young.update(zip(missing, self.compute(missing), strict=True))
        return self.young


# ASCII marks that are no part of a word: all but the apostrophe.
_MARKS = re.escape(string.punctuation.replace("'", "").encode())
# White space run (if any) and the word after it, without the marks that follow a last ASCII
# letter or digit; or white space that ends the text.
_UNIT = re.compile(
    rb"[ \t-\r]*(?:[^ \t-\r%b]*[A-Za-z0-9](?![^ \t-\r%b])|[^ \t-\r]+)|[ \t-\r]+" % (_MARKS, _MARKS)
)
# White space beyond ASCII, as UTF-8 bytes; the e2 80 block also holds dashes and quotes.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LONG = 1 << 20


def units(text: bytes, pieces: Callable[[str], list[str]]) -> Iterator[list[bytes]]:
    """Lists of byte strings that a byte-level tokenizer may encode one by one.

    Such tokenizers never join a non-space character with white space after it, nor a letter
    or digit with a mark after it, so a text can be cut there. Texts with white space outside ASCII are cut by the tokenizer's own
    split, ``pieces``. Long texts come in several lists, so memory stays bounded.
    """
    if _WIDE_SPACE.search(text):
        yield [p.encode() for p in pieces(text.decode("utf-8", "replace"))]
        return
    start = 0
    while start < len(text):
        end = len(text)
        if end - start > _LONG and (cut := re.compile(rb"(?<=[^ \t-\r])[ \t-\r]").search(text, start + _LONG)):
            end = cut.start()
        yield _UNIT.findall(text, start, end)
        start = end
