"""Documents made up for the tests: random words, copies, odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    """Random words of a small language of its own, with commas and line breaks."""
    parts = []
    for _ in range(words):
        word = "".join(rng.choice("aeioubdklmnrstéß") for _ in range(rng.randint(2, 9)))
        parts.append(word + rng.choice(["", "", "", "", ",", ".", ".\n"]))
    return " ".join(parts)


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Plain texts, exact and near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.choice([3, 20, 80, 300])) for _ in range(n)]
    passage = sentence(rng, 90)
    shared = [f"{sentence(rng, 40)} {passage} {sentence(rng, k)}" for k in range(6)]
    near = [plain[3].replace("a", "e", 1), plain[3] + " end", plain[4].upper(), plain[5], plain[5]]
    odd = [None, None, "", "", " \n\t ", "x", "one two", "a a a a a a a a", "  wide space 　", "é" * 700, "z" * 1000,
           "<|endoftext|> in a text<|endoftext|>", "\n\nstarts late", "don't we'll  I'M", "😀 👩‍👩‍👧 é ẛ̣", "### $$$ ***"]
    return [*plain, *shared, *near, *odd]


def documents(spark: SparkSession, seed: int = 1, n: int = 60) -> DataFrame:
    """One row per text, in random order of ids over several partitions; some sources are null."""
    rows = [
        (i * 3 % 1009, t, "en", None if i % 11 == 0 else f"s{i % 4}", None if t is None else len(t))
        for i, t in enumerate(texts(seed, n))
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def odd_tables(spark: SparkSession) -> list:
    """An empty table; one with null and repeated ids and rows; one with columns whose names clash."""
    repeated = [(None, "same text here", None, None, None)] * 2 + [(7, "same text here", "en", "s", 3)] * 3
    repeated += [(7, "another", "en", "s", 3), (None, None, None, None, None)]
    clash = "doc_id long, text string, source string, value long, digest string, size long, shard int, n_tokens string"
    return [
        spark.createDataFrame([], SCHEMA),
        spark.createDataFrame(repeated, SCHEMA),
        spark.createDataFrame([(1, "a b c d e f", "s", 5, "d", 6, 7, "n"), (2, "a b c", None, 5, "d", 6, 7, "n")], clash),
    ]
