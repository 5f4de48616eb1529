"""Removing long byte strings that occur more than once, found by sorting suffixes.

A byte goes if some string of ``LENGTH`` bytes that covers it starts anywhere else as well.

Every such string (a window) has an anchor: the place in it where a hash of ``GRAM`` bytes is
smallest. Equal windows have equal anchors at equal places, so only windows whose anchor
hash occurs twice can repeat, and windows with different anchors never need to meet. Tasks
get groups of equal anchors, each with the text around it, and sort them:

* the suffixes that start at anchors are sorted by mergesort. Two suffixes are compared by
  their common extension, which binary search finds with prefix hashes in a few steps;
* the order of the suffixes that start one byte earlier follows from one stable sort by that
  byte, and so on down to the first byte of the windows;
* equal windows are then neighbours. Their bytes are compared, so equal hashes of different
  strings do no harm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import stored
from visitflow.llm.texts import small_batches, utf8
from visitflow.llm.tiles import meeting_groups

LENGTH = 400
GRAM = 64
SEGMENT = 1 << 19  # bytes hashed at once
PLACE_BITS = 24  # enough for the places in two segments
TILE = 4096  # contexts of one anchor hash compared at once
SEEN_BITS = 26  # the set of repeated anchors has 2 ** SEEN_BITS bits: 8 MB

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of any substring of ``text`` in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        self.text = text
        n = len(text) + 1
        if len(PrefixHashes._powers) < n:
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                factors = np.full(n + n // 4, base, np.uint64)
                factors[0] = 1
                setattr(PrefixHashes, name, np.multiply.accumulate(factors))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[text] * self._powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self._inverses[start]

    def all(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length``."""
        return (self.sums[length:] - self.sums[:-length]) * self._inverses[: len(self.sums) - length]


def anchors(text: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The anchors of all windows inside the texts that lie end to end in ``text``.

    ``starts`` holds where each text begins, and the end. Gives, per anchor: number of its
    text, hash, place, and first and last start of its windows, counted from the text's begin.
    """
    empty = np.zeros(0, np.int64)
    if len(text) < length:
        return empty, empty, empty, empty, empty
    hashes = PrefixHashes(text).all(gram)
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The place goes into the low bits: the minimum then names the first smallest hash. Equal
    # windows must find equal minima in any batch, so the hashes always keep the same bits.
    bits = np.uint64(PLACE_BITS)
    lowest = (mixed >> bits << bits) | np.arange(len(mixed), dtype=np.uint64)
    reach, width = length - gram + 1, 1
    while 2 * width <= reach:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if reach > width:
        lowest = np.minimum(lowest[: width - reach], lowest[reach - width :])
    place = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(place)]
    inside = np.arange(len(place)) + length <= starts[owner + 1]
    place[~inside] = -1
    changes = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(owner) != 0)])
    last = np.r_[changes[1:], len(place)] - 1
    real = place[changes] >= 0
    first, last = changes[real], last[real]
    own = owner[first]
    at = place[first]
    return own, hashes[at].view(np.int64), at - starts[own], first - starts[own], last - starts[own]


Part = tuple[bytes, int, int, bytes]  # digest and id of a text, and a part of it with its place


def _segments(batches: Iterator[pd.DataFrame], length: int) -> Iterator[list[Part]]:
    """Parts of whole texts, ``SEGMENT`` bytes or little more at once. Longer texts are cut into
    parts that overlap by a window."""
    parts, size = [], 0
    for batch in batches:
        for id_, text in zip(batch["id"].tolist(), batch["text"]):
            digest = hashlib.md5(text).digest()
            for begin in range(0, max(len(text) - length + 1, 0), SEGMENT):
                part = text[begin : begin + SEGMENT + length - 1]
                parts.append((digest, id_, begin, part))
                size += len(part)
                if size >= SEGMENT:
                    yield parts
                    parts, size = [], 0
    if parts:
        yield parts


def _anchor_hashes(length: int, gram: int):
    """The hashes of all anchors."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts in _segments(batches, length):
            starts = np.cumsum([0, *(len(part) for _, _, _, part in parts)])
            text = np.frombuffer(b"".join(part for _, _, _, part in parts), np.uint8)
            yield pd.DataFrame({"anchor": anchors(text, starts, length, gram)[1]})

    return find


def _anchor_rows(length: int, gram: int, repeated: np.ndarray):
    """The anchors that the bit set ``repeated`` has, with the place and a digest of what is around them."""

    def frame(parts: list[Part]) -> pd.DataFrame:
        starts = np.cumsum([0, *(len(part) for _, _, _, part in parts)])
        joined = b"".join(part for _, _, _, part in parts)
        found = anchors(np.frombuffer(joined, np.uint8), starts, length, gram)
        bit = found[1] & ((1 << SEEN_BITS) - 1)
        live = (repeated[bit >> 3] >> (bit & 7) & 1).astype(bool)
        own, hashes, place, first, last = (values[live] for values in found)
        digests = np.array([d for d, _, _, _ in parts], object)
        ids = np.array([i for _, i, _, _ in parts], np.int64)
        begins = np.array([b for _, _, b, _ in parts], np.int64)[own]
        spans = zip((starts[own] + first).tolist(), (starts[own] + last + length).tolist())
        around = [hashlib.blake2b(joined[a:b], digest_size=16).digest() for a, b in spans]
        rows = {"digest": digests[own], "id": ids[own], "anchor": hashes, "around": around}
        return pd.DataFrame(rows | {"place": place + begins, "first": first + begins, "last": last + begins})

    return lambda batches: map(frame, _segments(batches, length))


def repeated_anchors(hashes: DataFrame) -> np.ndarray:
    """A bit set, made by the tasks, of the anchors that occur more than once.

    Its size is fixed: on very large inputs it also lets single anchors pass, which only take
    room until they are grouped. It never lacks a repeated one.
    """
    repeated = hashes.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1")
    bit = F.col("anchor").bitwiseAND(F.lit((1 << SEEN_BITS) - 1))
    parts = repeated.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("place"))
    bits = np.zeros(1 << (SEEN_BITS - 3), np.uint8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("place")).toLocalIterator():  # at most 2,048 rows
        bits[part << 12 : (part + 1) << 12] = np.frombuffer(found, np.uint8)
    return bits


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of the suffixes ``text[start:end]`` of a hashed text, group by group, by mergesort.

    All pairs of sorted runs of one length are merged together: each suffix finds its place in
    the neighbouring run by binary search.
    """
    text = hashes.text
    pad = np.append(text, 0)

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Is suffix a smaller than b? Equal ones give ``ties``."""
        result = np.where(group[a] == group[b], ties, group[a] < group[b])
        same = np.flatnonzero(group[a] == group[b])
        a, b = a[same], b[same]
        room = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
        low, high = np.zeros(len(a), np.int64), room.copy()  # the common extension lies between
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            equal = hashes.of(starts[a], middle) == hashes.of(starts[b], middle)
            low, high = np.where(open_ & equal, middle, low), np.where(open_ & ~equal, middle - 1, high)
        inner = low < room
        x, y = pad[np.where(inner, starts[a] + low, len(text))], pad[np.where(inner, starts[b] + low, len(text))]
        shorter, longer = ends[a] - starts[a], ends[b] - starts[b]
        result[same] = np.where(inner, x < y, np.where(shorter != longer, shorter < longer, ties[same]))
        return result

    n = len(starts)
    order = np.argsort(group, kind="stable")
    width = 1
    while width < n:
        at = np.arange(n)
        run = at // width
        other = (run ^ 1) * width
        low, end = np.minimum(other, n), np.minimum(other + width, n)
        begin = low.copy()
        left = run % 2 == 0  # of equal suffixes the left run's come first
        while (open_ := np.flatnonzero(low < end)).size:
            middle = (low[open_] + end[open_]) // 2
            smaller = before(order[middle], order[open_], ~left[open_])
            low[open_] = np.where(smaller, middle + 1, low[open_])
            end[open_] = np.where(smaller, end[open_], middle)
        target = np.minimum(run // 2 * 2 * width, n) + (at - run * width) + (low - begin)
        merged = np.empty_like(order)
        merged[target] = order
        order = merged
        width *= 2
    return order


def repeated_windows(
    text: np.ndarray, begins: np.ndarray, places: np.ndarray, ends: np.ndarray, lasts: np.ndarray, group: np.ndarray, length: int = LENGTH
) -> np.ndarray:
    """Which windows occur at least twice, as a flag for each start in ``text``.

    Contexts lie end to end in ``text``, from ``begins`` to ``ends``; ``places`` holds their
    anchors and ``lasts`` the last starts of their windows. Only windows of one ``group`` are
    compared.
    """
    found = np.zeros(len(text) + 1, bool)
    if len(begins) < 2:
        return found
    hashes = PrefixHashes(text)
    order = sort_suffixes(hashes, places, ends, group)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    partner = np.full(len(begins), -1)  # whose bytes are known to equal, from the step before
    for back in range(int((places - begins).max()) + 1):
        if back:
            order = order[places[order] - back >= begins[order]]
            order = order[np.argsort(text[places[order] - back], kind="stable")]
        own = order[places[order] - back <= lasts[order]]
        starts = places[own] - back
        values = hashes.of(starts, length)
        equal = np.flatnonzero((values[1:] == values[:-1]) & (group[own[1:]] == group[own[:-1]]))
        a, b = own[equal], own[equal + 1]
        x, y = starts[equal], starts[equal + 1]
        sure = text[x] == text[y]
        new = np.flatnonzero(partner[a] != b)
        for at in range(0, len(new), 1 << 14):
            some = new[at : at + (1 << 14)]
            sure[some] = (windows[x[some]] == windows[y[some]]).all(axis=1)
        partner[own] = -1
        partner[a[sure]] = b[sure]
        found[x[sure]] = found[y[sure]] = True
    return found


def _spans(length: int, batch_bytes: int = 1 << 20):
    """Repeated spans among contexts that arrive sorted by group."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["context"].str.len().to_numpy()
        text = np.frombuffer(b"".join(rows["context"]), np.uint8)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        first = rows["first"].to_numpy()
        places = begins + rows["place"].to_numpy() - first
        _, group = np.unique(rows["home"].to_numpy(), return_inverse=True)
        found = repeated_windows(text, begins, places, ends, ends - length, group, length)
        edges = np.flatnonzero(np.diff(found, prepend=False))
        start, stop = edges[::2], edges[1::2]
        own = np.searchsorted(ends, start, side="right")
        shift = first[own] - begins[own]
        return pd.DataFrame({"digest": rows["digest"].to_numpy()[own], "start": start + shift, "stop": stop + shift + length - 1})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                held.append(part)
                size += int(part["context"].str.len().sum())
                if size >= batch_bytes:
                    rows = pd.concat(held, ignore_index=True)
                    done = int(np.searchsorted(rows["home"].to_numpy(), rows["home"].iloc[-1]))
                    if done:
                        yield spans(rows.iloc[:done])
                    held = [rows.iloc[done:]]
                    size = int(held[0]["context"].str.len().sum())
        if held:
            yield spans(pd.concat(held, ignore_index=True))

    return find


def _contexts(length: int):
    """The text around each anchor: all its windows."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 50):
                rows = []
                for digest, text, found in batch.iloc[at : at + 50][["digest", "text", "found"]].itertuples(index=False):
                    rows += [
                        (a["home"], digest, a["place"], a["first"], text[a["first"] : a["last"] + length])
                        for a in found
                    ]
                yield pd.DataFrame(rows, columns=["home", "digest", "place", "first", "context"])

    return cut


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The spans of bytes to remove from each distinct text that has any.

    ``docs`` has ``doc_id``, ``digest`` (the text's MD5) and ``text`` as bytes. Gives
    ``digest`` and ``spans``, which may overlap.

    Anchors whose whole context occurs more than once are settled before any text moves, by a
    count: all their windows repeat. Contexts count as equal if a cryptographic digest of 128
    bits is, for which no collisions are known. One of them stands for all
    when different contexts of an anchor are sorted. So a group of copies, however large,
    sends little text to one task.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "text")
    columns = "digest binary, id long, anchor long, around binary, place long, first long, last long"
    repeated = repeated_anchors(rows.mapInPandas(_anchor_hashes(length, gram), "anchor long"))
    live = stored(rows.mapInPandas(_anchor_rows(length, gram, repeated), columns), "repeated_anchors")
    one = F.min(F.struct("id", "digest", "place", "first", "last")).alias("one")
    contexts = live.groupBy("anchor", "around").agg(F.count("*").alias("copies"), one)
    copied = live.join(contexts.filter("copies > 1").select("anchor", "around"), ["anchor", "around"])
    copied = copied.select("digest", F.col("first").alias("start"), (F.col("last") + length).alias("stop")).distinct()
    several = contexts.groupBy("anchor").agg(F.count("*").alias("times")).filter("times > 1")
    rivals = contexts.join(several, "anchor").select("anchor", "around", "times", "one.*")
    met = meeting_groups(rivals, ["anchor"], "times", TILE, F.xxhash64("around"), "home")
    by_text = met.groupBy("digest", "id").agg(
        F.collect_list(F.struct("home", "place", "first", "last")).alias("found")
    )
    # The id is no join key: texts are dealt by digest alone, here as in the last join.
    # Ids are compared bit by bit, since the difference of two longs can overflow.
    unlike = F.coalesce(docs["doc_id"], F.lit(-(2**63))).bitwiseXOR(by_text["id"])
    same = (docs["digest"] == by_text["digest"]) & (unlike == 0)
    texts = docs.join(by_text, same).select(docs["digest"], "text", "found")
    around = texts.mapInPandas(
        _contexts(length), "home long, digest binary, place long, first long, context binary"
    )
    dealt = around.repartition("home").sortWithinPartitions("home")
    spans = dealt.mapInPandas(_spans(length), "digest binary, start long, stop long")
    return spans.unionByName(copied).groupBy("digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without ``spans``, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
        at = max(at, stop)
    return b"".join([*kept, text[at:]]), runs


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    cut = [
        cut_spans(text, [(s["start"], s["stop"]) for s in own]) if own is not None else (text, 0)
        for text, own in zip(texts, spans)
    ]
    return pd.DataFrame(cut, columns=["kept", "n_spans"])


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and ``kept``, the bytes that stay.

    Null and empty texts have no bytes. Repeated rows are copies of each other, so of texts of
    ``length`` bytes or more nothing stays. Other columns of ``docs`` are in ``row``.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", utf8(text).alias("text"))
    # Never null, and so without a null filter: both joins can then share one shuffle of the texts.
    rows = rows.withColumn("digest", F.coalesce(F.unhex(F.md5("text")), F.lit("").cast("binary")))
    spans = repeated_spans(rows.select("doc_id", "digest", "text"), length)
    cut_udf = F.pandas_udf(_cut, "kept binary, n_spans long")
    cut = rows.join(spans, "digest", "left").select(
        "row", "doc_id", F.length("text").alias("n_bytes"), cut_udf("text", "spans").alias("_cut")
    )
    return cut.select(
        "row", "doc_id", F.col("n_bytes").cast("long"), (F.col("n_bytes") - F.length("_cut.kept")).cast("long").alias("n_removed"), "_cut.n_spans", "_cut.kept"
    )


def _readable(kept: pd.Series) -> pd.Series:
    return pd.Series([text.decode("utf-8", "ignore") for text in kept])


def deduplicated(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without repeated passages, with all their columns.

    What a cut leaves of a character goes with it. Null texts become empty, and so do texts of
    which nothing stays. ``n_chars``, if there, is set anew.
    """
    readable = F.pandas_udf(_readable, "string")
    cut = remove_repeats(docs, text, length).select("row", readable("kept").alias("_text"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text: F.col("_text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return cut.select(*[value.alias(name) for name, value in columns.items()])
