"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit
per failed rule; a policy is a named set of rules, applied later by a bitwise AND. Changing
a policy, or asking what a rule contributes, never reads the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.texts import text_udf, utf8

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
)

# A document fails a rule when its condition on the measurements holds. The position of a
# rule is its bit in stored ledgers: append new rules, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Policies by version; a published version is not changed.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "standard-1": tuple(RULES),
}


def _repeat_words(words: list[bytes]) -> int:
    """Words lying in a three-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_texts(texts: Iterable[bytes]) -> Iterator[tuple]:
    """The measurements of each text, in the order of ``MEASURES``."""
    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        yield (
            len(words),
            len(b"".join(words).decode("utf-8", "replace")),
            len(text) - len(text.translate(None, b"#*$%&|<>")),
            len(lines),
            len(lines) - len(set(lines)),
            _repeat_words(words),
        )


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in set(rules))


def rule_ledger(docs: DataFrame, text: str = "text", keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``keep``, the measurements and ``failed_rules``.

    A null or empty text has no words and fails ``few_words`` only. Repeated rows give
    repeated, equal ledger rows.
    """
    measured = docs.select(*[F.col(c) for c in keep], text_udf(MEASURES, measure_texts)(utf8(text)).alias("_measures"))
    measured = measured.select(*keep, "_measures.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """True for documents that fail none of the policy's rules."""
    return F.col(failed_rules).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def filter_documents(docs: DataFrame, policy: str = "standard-1", text: str = "text") -> DataFrame:
    """The documents that pass ``policy``, with all their columns."""
    packed = docs.select(F.struct("*").alias("_row"), utf8(text).alias("_text"))
    ledger = rule_ledger(packed, "_text", keep=["_row"])
    return ledger.filter(passes(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: str = "standard-1") -> DataFrame:
    """What each rule of a policy does: documents failing it, and failing nothing else.

    ``only_this`` counts the documents the policy would keep if the rule were dropped. The
    ledger shrinks to one row per pattern of failure bits before rules are compared.
    """
    bits = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(bits)).alias("pattern")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]]))
    return (
        patterns.select("pattern", "count", rules.alias("_r"))
        .groupBy("_r.rule")
        .agg(
            F.sum(F.when(F.col("pattern").bitwiseAND(F.col("_r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("pattern") == F.col("_r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
