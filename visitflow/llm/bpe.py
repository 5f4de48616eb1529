"""Byte-level BPE encoding by a transducer, and streaming decoding.

The merge ranks are compiled into a finite-state transducer that reads a piece byte by byte
and writes token ids. Its states are determinised only when a text first reaches them, and
each id is written as soon as no later byte can change it.

Two facts make this exact. The encoding of a prefix that ends at a token boundary is the
encoding's own beginning, and a sequence of tokens is an encoding exactly if each pair of
neighbours is one. So each prefix has one last token: the one that fits the last token of
the prefix before it.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.texts import Memory, small_batches, text_udf, units, utf8

# The split pattern that belongs to the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Lazily determinised transducer from bytes to token ids.

    A state holds the branches that later bytes may still continue: the bytes since the
    branch's last token boundary (as a node of the tokens' prefix tree), that last token, and
    the ids not yet written. Ids on which all branches agree are written on the way into the
    state. ``max_states`` bounds memory; beyond it the machine starts afresh between two pieces.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = 60_000):
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.edges = lru_cache(maxsize=1 << 15)(self._edges)
        self.children: dict[int, int] = {}  # by 256 * node + byte
        self.ends = [-1]  # the token that ends at each node, if any
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.ends))
                if node == len(self.ends):
                    self.ends.append(-1)
            self.ends[node] = rank
        self.inner = bytearray(len(self.ends))
        for key in self.children:
            self.inner[key >> 8] = 1
        self._reset()

    def _reset(self) -> None:
        self.states = [((0, -1, ()),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, tuple]] = {}  # by 256 * state + byte
        self.rests: list[tuple] = [()]

    def _merges(self, joined: bytes) -> Iterator[tuple[int, int, list[int]]]:
        """Merge pairs by rank: gives the rank and place of each merge, and the cuts before it."""
        rank, none = self.ranks.get, 1 << 60
        cuts = list(range(len(joined) + 1))
        pairs = [rank(joined[i : i + 2], none) for i in range(len(joined) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            yield lowest, i, cuts
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(joined[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(joined[cuts[i - 1] : cuts[i + 1]], none)

    def _edges(self, token: int) -> tuple[list, list] | None:
        """The symbols at the first and last place of a token while it is merged from bytes.

        Each comes with the rank of the merge that ends it. None if the ranks do not make
        this token of its bytes, or not in rising order.
        """
        joined, first, last, before = self.tokens[token], [], [], -1
        left = len(joined)
        for rank, i, cuts in self._merges(joined):
            if rank < before:
                return None
            if i == 0:
                first.append((joined[: cuts[1]], rank))
            if i == len(cuts) - 3:
                last.append((joined[cuts[-2] :], rank))
            before, left = rank, left - 1
        whole = joined, 1 << 60
        return ([*first, whole], [*last, whole]) if left == 1 else None

    def fits(self, left: int, right: int) -> bool:
        """Do the merge ranks encode the bytes of two tokens as these two? (-1: no left one)

        They do unless the symbols on both sides of the boundary merge before others end them.
        """
        own, other = self.edges(right), left < 0 or self.edges(left)
        if own is None or other is None:
            start = self.tokens.get(left, b"")
            joined = start + self.tokens[right]
            merged = [cuts[i + 1] for _, i, cuts in self._merges(joined)]
            return len(start) not in merged and len(merged) == len(joined) - 1 - bool(start)
        if left < 0:
            return True
        before, after, rank = iter(other[1]), iter(own[0]), self.ranks.get
        (a, a_ends), (b, b_ends) = next(before), next(after)
        while True:
            joined = rank(a + b)
            if joined is not None and joined < a_ends and joined <= b_ends:
                return False
            if a_ends <= b_ends:
                if a_ends == 1 << 60:
                    return True
                a, a_ends = next(before)
            else:
                b, b_ends = next(after)

    def _step(self, number: int, byte: int) -> tuple[int, tuple]:
        """Determinise the state that follows ``number`` on ``byte``.

        Branches stand in order of age. The first whose bytes end a fitting token is the
        only one, and begins the youngest branch.
        """
        branches, ended = [], None
        for node, last, ids in self.states[number]:
            node = self.children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.ends[node]
            if ended is None and token >= 0 and self.fits(last, token):
                ended = 0, token, (*ids, token)
            if self.inner[node]:
                branches.append((node, last, ids))
        branches.append(ended)
        sure = 0
        for agreed in zip(*[ids for _, _, ids in branches]):
            if len(set(agreed)) > 1:
                break
            sure += 1
        written = ended[2][:sure]
        state = tuple([(node, last, ids[sure:]) for node, last, ids in branches]) if sure else tuple(branches)
        after = self.numbers.setdefault(state, len(self.states))
        if after == len(self.states):
            self.states.append(state)
            self.rests.append(state[-1][2])
        self.steps[number << 8 | byte] = found = after, written
        return found

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The token ids of one piece of the split pattern."""
        if len(self.states) > self.max_states:
            self._reset()
        steps, state, ids = self.steps, 0, []
        for byte in piece:
            state, sure = steps.get(state << 8 | byte) or self._step(state, byte)
            if sure:
                ids += sure
        return (*ids, *self.rests[state])


class Codec:
    """Encoding and decoding of whole texts with one rank file."""

    def __init__(self, path: str, split: str = SPLIT, max_states: int = 60_000):
        self.transducer = Transducer(read_ranks(path), max_states)
        self.tokens = self.transducer.tokens
        self.pieces = regex.compile(split).findall
        self.memory = Memory(self._encode_units, limit=60_000)

    def close(self) -> None:
        """Drop what refers back to the codec and its transducer, so that their room is free at once."""
        self.memory = self.transducer.edges = None

    def _encode_units(self, missing: list[bytes]) -> Iterator[bytes]:
        encode = self.transducer.encode
        for unit in missing:
            ids = [i for piece in self.pieces(unit.decode("utf-8", "replace")) for i in encode(piece.encode())]
            yield struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self.memory.of(part).__getitem__, part)) for part in units(text, self.pieces))

    def decode(self, ids: bytes, chunk: int = 1 << 16) -> Iterator[str]:
        """The text of ``ids`` in parts; characters split over tokens or parts stay whole.

        A UTF-8 state machine carries unfinished characters from part to part. Bytes that
        are no UTF-8 come out as the replacement character.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), 4 * chunk):
            part = memoryview(ids)[at : at + 4 * chunk].cast("I")
            yield machine.decode(b"".join(map(self.tokens.__getitem__, part)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(path: str, max_states: int = 60_000) -> Codec:
    """One codec per Python process and rank file."""
    return Codec(path, max_states=max_states)


def _digests(path: str, max_states: int) -> Callable[[Iterable[bytes]], Iterator[tuple]]:
    def measure(texts: Iterable[bytes]) -> Iterator[tuple]:
        own = codec(path, max_states)
        for text in texts:
            ids = own.encode(text)
            decoded = hashlib.sha256()
            for part in own.decode(ids):
                decoded.update(part.encode())
            yield len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()

    return measure


def round_trip(docs: DataFrame, ranks_path: str, text: str = "text", max_states: int = 300_000) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them.

    A null text is an empty one, with no tokens. Repeated rows give equal results. More
    transducer states (``max_states``) take more memory and less time.
    """
    run = text_udf("n_tokens long, ids_sha256 string, decoded_sha256 string", _digests(ranks_path, max_states))
    return docs.select("doc_id", run(utf8(text)).alias("_codes")).select("doc_id", "_codes.*")


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, and the text's tokens.

    ``token_ids`` holds little-endian unsigned 32-bit ids, ``n_tokens`` their number, and
    ``decodes_back`` whether they decode to the text. Columns of these names are replaced.
    """
    small_batches(docs.sparkSession)
    names = ("n_tokens", "token_ids", "decodes_back")

    @F.pandas_udf("n_tokens long, token_ids binary, decodes_back boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Codec(ranks_path)
        try:
            for texts in batches:
                ids = [own.encode(t) for t in texts]
                same = [b"".join(part.encode() for part in own.decode(i)) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame(dict(zip(names, ([len(i) // 4 for i in ids], ids, same))))
        finally:
            own.close()  # the process may go on to tasks that need the room

    coded = docs.select(F.struct("*").alias("row"), run(utf8(text)).alias("codes"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text, *names)]
    return coded.select(*others, "codes.*")
