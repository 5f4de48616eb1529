"""Fixed phrases (collocations): word sequences that occur more often than their parts suggest.

Documents are indexed shard by shard. A shard's index is an FM-index over word ids, in both
directions: a phrase is an interval in the order of all places by the words that follow, and
another one in the order by the words that precede. The words before an interval's places give
all phrases that are one word longer to the left, with their counts and intervals, and likewise
to the right. Counts are then summed over all shards.

A phrase can only be frequent if its parts are, so lengths are counted one after the other.
Shards learn which parts are frequent from bit sets of fixed size, which may let a few rare
ones pass but never lose a frequent one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.storage import stored
from visitflow.llm.texts import small_batches, utf8

SHARD = 8 << 20  # bytes of text indexed at once
BITS = 25  # the bit set has 2 ** BITS bits: 4 MB

# Lower case for A-Z, and one byte that UTF-8 never has for every mark that ends a piece.
_ENDS = b".,;:!?\n\v\f\r"
END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _ENDS, b"abcdefghijklmnopqrstuvwxyz" + END * len(_ENDS))


def words_of(texts: list[bytes]) -> list[bytes]:
    """All words in order, with ``END`` before, between and after pieces."""
    return END.join([b"", *texts, b""]).translate(_PLAIN).replace(END, b" \xff ").split()


class PhraseIndex:
    """Intervals of phrases among the places of ``words``, ordered by what follows and precedes.

    ``words`` holds ids, with 0 between pieces and at both ends. Phrases of up to ``longest``
    words can be found.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.words, self.longest, self.size = words, longest, int(words.max(initial=0)) + 1

    def _beside(self, step: int) -> np.ndarray:
        """The words on the other side of all places, sorted by the words in direction ``step``."""
        rank = self.words
        for n in range(1, self.longest - 1):
            _, rank = np.unique(rank * self.size + np.roll(self.words, -n * step), return_inverse=True)
        return np.roll(self.words, step)[np.argsort(rank, kind="stable")]

    @cached_property
    def before(self) -> np.ndarray:
        return self._beside(1)

    @cached_property
    def behind(self) -> np.ndarray:
        return self._beside(-1)

    def single(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words as phrases: one row of ids each, their intervals' starts in both orders, counts."""
        counts = np.bincount(self.words, minlength=self.size)
        start = np.cumsum(counts) - counts
        found = np.flatnonzero(counts[1:]) + 1
        return found[:, None], np.stack([start, start])[:, found], counts[found]

    def extended(
        self, phrases: np.ndarray, starts: np.ndarray, counts: np.ndarray, left: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that are one word longer on one side."""
        beside = self.before if left else self.behind
        own, other = starts if left else starts[::-1]
        begin = np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(len(owner)) + (own - begin)[owner]
        key = owner * self.size + beside[rows]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        found = np.diff(first, append=len(order))
        at = order[first]
        word, of = beside[rows[at]], owner[at]
        # In the other order a phrase's places are already sorted by the new word.
        others = other[of] + first - begin[of]
        if phrases.shape[1] + 1 < self.longest:
            # A place moves behind all with a smaller new word, and those before it with the same.
            moves = np.empty_like(beside)
            moves[np.argsort(beside, kind="stable")] = np.arange(len(beside))
            moved = moves[rows[at]]
        else:  # no phrase gets longer than these
            moved = others
        real = word > 0
        longer = [word[real, None], phrases[of[real]]]
        both = np.stack([moved, others] if left else [others, moved])
        return np.hstack(longer if left else longer[::-1]), both[:, real], found[real]


def _marked(bits: np.ndarray, lang: bytes, phrases: np.ndarray) -> np.ndarray:
    """Whether the bit set has each phrase."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in phrases), np.uint64, len(phrases))
    at = (hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def frequent_bits(phrases: DataFrame) -> np.ndarray:
    """The bit set of ``phrases`` (``lang``, ``phrase``), made by the tasks."""
    bit = F.xxhash64("lang", "phrase").bitwiseAND(F.lit((1 << BITS) - 1))
    parts = phrases.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("place"))
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("place")).collect():  # at most 1,024 rows
        bits[part << 12 : (part + 1) << 12] = np.frombuffer(found, np.uint8)
    return bits


def _joined(names: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    text = names[phrases[:, 0]]
    for column in phrases.T[1:]:
        text = text + b" " + names[column]
    return text


def _frequent_runs(ids: np.ndarray, names: np.ndarray, lang: bytes, length: int, bits: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` in which every ``length`` words are in the bit set, with 0 between them.

    Stretches of only ``length`` words hold no longer phrase and are left out.
    """
    if length == 1:
        good = np.append((_marked(bits, lang, names) & (names != END))[ids], False)
    else:
        size, windows = len(names), ids
        for n in range(1, length):
            windows = windows[:-1] * size + ids[n:]
            if n < length - 1:
                _, windows = np.unique(windows, return_inverse=True)
        real = np.lib.stride_tricks.sliding_window_view(ids > 0, length).all(axis=1).nonzero()[0]
        _, first, same = np.unique(windows[real], return_index=True, return_inverse=True)
        good = np.zeros(len(windows) + 1, bool)
        if len(real):
            parts = ids[real[first][:, None] + np.arange(length)]
            good[real] = _marked(bits, lang, _joined(names, parts))[same]
    edges = np.flatnonzero(np.diff(good, prepend=False))
    start, stop = edges[::2], edges[1::2]
    start, stop = start[stop - start > 1], stop[stop - start > 1]
    sizes = stop - start + length  # one more than the words, for the 0
    ends = np.cumsum(sizes)
    copied = ids[np.minimum(np.arange(sizes.sum()) + np.repeat(start - ends + sizes, sizes), len(ids) - 1)]
    copied[ends - 1] = 0
    return np.concatenate([[0], copied])


def shard_phrases(texts: list[bytes], lang: bytes, length: int, bits: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of ``length`` words in a shard all of whose parts are in the bit sets of their lengths."""
    ids, names = pd.factorize(np.array([END, *words_of(texts)], dtype=object))
    for n, marked in enumerate(bits, 1):
        if len(ids) < length:
            return np.zeros(0, object), np.zeros(0, np.int64)
        ids = _frequent_runs(ids, names, lang, n, marked)
    index = PhraseIndex(ids, length)
    phrases, starts, counts = index.single()
    for n in range(2, length + 1):
        phrases, starts, counts = index.extended(phrases, starts, counts, left=n % 2 == 0)
    return _joined(names, phrases), counts


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language each, ``SHARD`` bytes or little more at once.

    Longer texts are cut where a piece ends.
    """
    held: dict[str, list[bytes]] = {}
    sizes: Counter = Counter()
    ends = re.compile(b"[" + re.escape(_ENDS) + b"]")
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            at = 0
            while at < len(text):
                cut = ends.search(text, at + SHARD) if len(text) - at > SHARD else None
                stop = cut.end() if cut else len(text)
                held.setdefault(lang, []).append(text[at:stop])
                sizes[lang] += stop - at
                at = stop
                if sizes.total() >= SHARD:
                    lang_ = max(sizes, key=sizes.get)
                    yield lang_, held.pop(lang_)
                    del sizes[lang_]
    yield from held.items()


def _counted(length: int, bits: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, texts in _shards(batches):
            if length == 1:
                words = Counter(words_of(texts))
                del words[END]
                phrases, counts = list(words), list(words.values())
            else:
                phrases, counts = shard_phrases(texts, lang.encode(), length, bits)
            for at in range(0, len(phrases), 100_000):
                yield pd.DataFrame({"lang": lang, "phrase": phrases[at : at + 100_000], "n": counts[at : at + 100_000]})

    return count


def phrase_counts(texts: DataFrame, length: int, bits: list[np.ndarray] | None = None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in ``texts`` (``lang``, ``text`` as bytes)."""
    found = texts.mapInPandas(_counted(length, bits or []), "lang string, phrase binary, n long")
    return found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def phrase_scores(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with their lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``.

    ``counts`` has ``lang``, ``phrase`` and ``n``, and every part of its phrases. The score is
    a million times the phrase's count squared, over the product of the parts' counts, rounded
    down; of equal cuts the first counts.
    """
    words = F.split("phrase", " ")
    whole = counts.withColumn("_words", words).filter(F.size("_words") > 1)
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), "_words", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _part(F.col("_words"), 1, F.col("k")).alias("first"),
        _part(F.col("_words"), F.col("k") + 1, F.lit(longest)).alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals of 38 digits hold a million times the square of counts up to 10 ** 15.
    score = F.expr("(CAST(a AS DECIMAL(15, 0)) * a * 1000000BD) div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covered(counts: DataFrame) -> DataFrame:
    """The highest count, ``inside``, among longer phrases that hold each phrase of two words or more."""
    words = counts.select("lang", "n", F.split("phrase", " ").alias("_words")).filter(F.size("_words") > 2)
    size = F.size("_words")
    places = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: _part(F.col("_words"), at, length)),
    ))
    return words.select("lang", "n", F.explode(places).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("inside"))


def collocations(docs: DataFrame, text: str = "text", longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by score: ``rank``, ``phrase``, counts and ``score``.

    Phrases have 2 to ``longest`` words, lie within a piece of text between punctuation marks,
    and occur ``least`` times or more; ``n`` is the number of all words of the language. A phrase
    is left out if a longer one that holds it occurs at least ``inside`` percent as often.

    A-Z count as lower case. A null text is empty, a null language is ``und``. Repeated rows count
    each time. Ties go to the more frequent phrase, then to the first in byte order.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8(text).alias("text"))
    words = stored(phrase_counts(texts, 1), "phrase_words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels, bits = [words.filter(F.col("n") >= least)], []
    for length in range(2, longest + 1):
        bits.append(frequent_bits(levels[-1]))
        counts = phrase_counts(texts, length, bits).filter(F.col("n") >= least)
        levels.append(stored(counts, "phrase_counts"))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    scored = phrase_scores(counts, longest).join(covered(counts), ["lang", "phrase"], "left")
    kept = scored.filter(F.col("inside").isNull() | (100 * F.col("inside") < inside * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
