"""Token counts of whole texts by merging many pieces at once.

Pieces that were not seen before are laid end to end in one array of symbols. In each round
every piece finds its pair of neighbours with the lowest merge rank, and all pieces merge
theirs at the same time. What is left of a piece when no pair can merge is its token count.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.texts import Memory, text_udf, units, utf8

# The split that byte-level vocabularies use when their file names no pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Counter:
    """Counts tokens of texts by one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.width = max(vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.first = np.array([vocab[s] for s in byte_symbols()], np.int64)
        special = [t["content"].encode() for t in spec["added_tokens"]]
        self.special = regex.compile(b"|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(SPLIT).findall
        self.memory = Memory(self._count_units)

    def _ranks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The merge rank of each symbol with the next one of its piece."""
        pairs = symbols[:-1] * self.width + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        ranks = np.full(len(symbols), NO_MERGE)
        ranks[:-1] = np.where(self.pairs[at] == pairs, self.rank[at], NO_MERGE)
        ranks[ends - 1] = NO_MERGE
        return ranks

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Tokens of each piece; an empty piece has none."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        counts = lengths.copy()
        active = np.flatnonzero(lengths > 1)
        symbols = self.first[np.frombuffer(b"".join(pieces[i] for i in active), np.uint8)]
        lengths = lengths[active]
        while len(active):
            ends = np.cumsum(lengths)
            ranks = self._ranks(symbols, ends)
            lowest = np.minimum.reduceat(ranks, ends - lengths)
            merge = (ranks == np.repeat(lowest, lengths)) & (ranks < NO_MERGE)
            at = np.flatnonzero(merge)
            # Of overlapping pairs (as in "aaa") every second one merges, from the left.
            new = np.r_[True, np.diff(at) > 1] if len(at) else at.astype(bool)
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            lengths = np.add.reduceat(keep, ends - lengths, dtype=np.int64)
            going = (lowest < NO_MERGE) & (lengths > 1)
            counts[active] = lengths
            keep &= np.repeat(going, np.diff(ends, prepend=0))
            symbols, active, lengths = symbols[keep], active[going], lengths[going]
        return counts

    def _count_units(self, missing: list[bytes]) -> list[int]:
        pieces = [[p.encode() for p in self.pieces(unit.decode("utf-8", "replace"))] for unit in missing]
        counts = self.count_pieces([p for own in pieces for p in own])
        ends = np.cumsum([0, *map(len, pieces)])
        return np.diff(np.r_[0, np.cumsum(counts)][ends]).tolist()

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens of each text. A special token's string in a text is that one token."""
        lists = []
        for n, text in enumerate(texts):
            parts = self.special.split(text) if self.special else [text]
            lists.append((n, len(parts) - 1, []))
            lists += [(n, 0, own) for part in parts for own in units(part, self.pieces)]
        known = self.memory.of(unit for _, _, own in lists for unit in own)
        totals = [0] * len(texts)
        for n, special, own in lists:
            totals[n] += special + sum(map(known.__getitem__, own))
        return totals


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    """One counter per Python process and vocabulary file."""
    return Counter(path)


def _counts(path: str, batch_bytes: int = 4 << 20) -> Callable[[Iterable[bytes]], Iterator[tuple]]:
    def measure(texts: Iterable[bytes]) -> Iterator[tuple]:
        own, batch, size = counter(path), [], 0
        for text in texts:
            batch.append(text)
            size += len(text)
            if size >= batch_bytes:
                yield from zip(map(len, batch), own.count(batch))
                batch, size = [], 0
        yield from zip(map(len, batch), own.count(batch))

    return measure


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A null text is an empty one, with no tokens. Repeated rows give equal results.
    """
    run = text_udf("n_bytes long, n_tokens long", _counts(vocabulary))
    counted = docs.select("doc_id", run(utf8(text)).alias("_counts")).select("doc_id", "_counts.*")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
