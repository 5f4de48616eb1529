"""Token ids in binary files, packed by Simple-8b.

A file holds the documents of one range of ids, in order, as one stream of token ids cut
into blocks. Each 64-bit word starts with a 4-bit selector, which says how many ids share
the other 60 bits. An id too large for 60 bits is an escape: its word points to the full
value behind the block's words. The end of the file lists where each block starts, so blocks
decode on their own, and which documents the stream holds.

    words of block 0, its escapes, words of block 1, ...        uint64
    per block: first word, packed words, ids                    3 x int64
    per document: doc_id, ids                                   2 x int64
    blocks, documents, magic number                             3 x int64

All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.texts import Memory, small_batches, utf8

# Ids per word by selector, and the bits each of them gets. Selector 15 is an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
ESCAPE = 15
BLOCK_IDS = 8192
MAGIC = 0x3830303053444954
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block of uint64 ids, and the values of its escapes."""
    n = len(ids)
    width = np.zeros(n + 60, np.int8)
    for bit in range(64):
        reach = ids >= np.uint64(1 << bit)
        if not reach.any():
            break
        width[:n] += reach
    # The most ids that fit one word from each position: widen the window until none fits.
    selector, widest = np.full(n, ESCAPE, np.int8), width[:n].copy()
    for count in range(1, 61):
        widest = np.maximum(widest, width[count - 1 : count - 1 + n])
        own = np.flatnonzero(count <= COUNTS)[-1]  # the narrowest word with room for them
        fits = widest <= BITS[own]
        if not fits.any():
            break
        if COUNTS[own] == count:
            selector[fits] = own
    step = np.append(COUNTS, [0, 1])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for own in np.unique(chosen[chosen != ESCAPE]):
        at = np.flatnonzero(chosen == own)
        shifts = (np.arange(COUNTS[own]) * BITS[own]).astype(np.uint64)
        values = padded[starts[at, None] + np.arange(COUNTS[own])] << shifts
        words[at] |= np.bitwise_or.reduce(values, axis=1)
    escapes = np.flatnonzero(chosen == ESCAPE)
    words[escapes] |= np.arange(len(escapes)).astype(np.uint64)
    return words, ids[starts[escapes]]


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[chosen]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for own in np.unique(chosen):
        at = np.flatnonzero(chosen == own)
        if own == ESCAPE:
            ids[starts[at]] = escapes[(words[at] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        shifts = (np.arange(COUNTS[own]) * BITS[own]).astype(np.uint64)
        values = (words[at, None] >> shifts) & np.uint64((1 << int(BITS[own])) - 1)
        ids[starts[at, None] + np.arange(COUNTS[own])] = values
    return ids[:n]


def write_file(out, documents: Iterable[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs to the open file ``out``; returns documents and ids."""
    doc_rows, blocks, waiting, held, position = [], [], [], 0, 0

    def flush(everything: bool) -> None:
        nonlocal waiting, held, position
        stream = np.concatenate(waiting) if waiting else np.zeros(0, np.uint64)
        end = len(stream) if everything else len(stream) // BLOCK_IDS * BLOCK_IDS
        for at in range(0, end, BLOCK_IDS):
            ids = stream[at : min(at + BLOCK_IDS, end)]
            words, escapes = pack(ids)
            out.write(words.astype("<u8").tobytes() + escapes.astype("<u8").tobytes())
            blocks.append((position, len(words), len(ids)))
            position += len(words) + len(escapes)
        waiting, held = [stream[end:]], len(stream) - end

    for doc_id, ids in documents:
        doc_rows.append((doc_id, len(ids)))
        waiting.append(ids.astype(np.uint64))
        held += len(ids)
        if held >= 32 * BLOCK_IDS:
            flush(everything=False)
    flush(everything=True)
    out.write(np.array(blocks, "<i8").tobytes() + np.array(doc_rows, "<i8").tobytes())
    out.write(np.array([len(blocks), len(doc_rows), MAGIC], "<i8").tobytes())
    return len(doc_rows), sum(n for _, n in doc_rows)


def read_file(file) -> Iterator[tuple[int, np.ndarray]]:
    """The (doc_id, ids) pairs of an open file, block by block."""
    size = file.size()
    file.seek(size - 24)
    n_blocks, n_docs, magic = np.frombuffer(file.read(24), "<i8").tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    file.seek(size - 24 - 16 * n_docs - 24 * n_blocks)
    blocks = np.frombuffer(file.read(24 * n_blocks), "<i8").reshape(-1, 3)
    documents = np.frombuffer(file.read(16 * n_docs), "<i8").reshape(-1, 2)
    ends = np.append(blocks[1:, 0], (size - 24 - 16 * n_docs - 24 * n_blocks) // 8)
    parts, held, block = [], 0, 0
    for doc_id, length in documents.tolist():
        while held < length:
            start, packed, n = blocks[block].tolist()
            file.seek(8 * start)
            raw = np.frombuffer(file.read(8 * (int(ends[block]) - start)), "<u8")
            parts.append(unpack(raw[:packed], raw[packed:], n))
            held, block = held + n, block + 1
        stream = parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint64), *parts])
        yield doc_id, stream[:length]
        parts, held = [stream[length:]], held - length


# The place between a letter or digit and a mark that is always a token of its own there.
_BEFORE_MARK = re.compile(rb"(?<=[A-Za-z0-9])(?=[.,;:!?*$%&#])")
# Lower-case Latin letters only: the vocabulary's normaliser and split leave such a word as it is.
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def _words(text: bytes) -> list[bytes]:
    """The words and marks of a text, in lower case; words with ``<`` stay as they are."""
    if b"<" not in text:
        return _BEFORE_MARK.sub(b" ", text.lower()).split()
    return [part for word in text.split() for part in ([word] if b"<" in word else _words(word))]


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, each new word once.

    Words go to the library in lower case and apart from marks behind them, as the
    vocabulary's own normaliser and split would have them; words with ``<``, which may hold
    special tokens, go as they are. Plain words go many at a time, past the normaliser and the split: the
    suffix of each word's last token tells them apart again. Where a vocabulary gives words in
    lower case other ids than it gives the text, whole texts go to the library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one thread per task
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        spaces, symbols = pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([spaces, symbols])
        suffix = self.tokenizer.model.end_of_word_suffix
        vocab = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closes = np.zeros(max(vocab.values()) + 1, bool)
        self.closes[[i for token, i in vocab.items() if suffix and token.endswith(suffix)]] = True
        self.memory = Memory(self._encode)
        sample = b"The first word, AND the Last."
        self.by_word = self._whole(sample).tobytes() == b"".join(self._encode(_words(sample)))

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")

    def _encode(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode("utf-8", "replace") for word in words]
        found: list[bytes | None] = [None] * len(texts)
        plain = [n for n, text in enumerate(texts) if _PLAIN.fullmatch(text)]
        for at in range(0, len(plain), 2000):
            some = plain[at : at + 2000]
            encoded = self.plain.encode_batch_fast([" ".join([texts[n] for n in some])], add_special_tokens=False)
            ids = np.array(encoded[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
            if len(ends) == len(some):  # else the vocabulary marks no word ends
                raw = ids.tobytes()
                for n, start, end in zip(some, [0, *ends], ends):
                    found[n] = raw[start:end]
        others = [n for n, ids in enumerate(found) if ids is None]
        for n, own in zip(others, self.tokenizer.encode_batch_fast([texts[n] for n in others], add_special_tokens=False)):
            found[n] = np.array(own.ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from map(self._whole, texts)
            return
        words = [_words(text) for text in texts]
        known = self.memory.of(chain.from_iterable(words))
        for own in words:
            yield np.frombuffer(b"".join(map(known.__getitem__, own)), "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python process and vocabulary file."""
    return WordEncoder(path)


def _file_writer(folder: str, vocabulary: str, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
        own = encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                for doc_id, ids in zip(part["id"].tolist(), own.encode(part["text"].tolist())):
                    yield doc_id, np.append(ids, end_id)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{base}/{name}") as out:
            n_docs, n_ids = write_file(out, documents(chain([first], batches)))
        part = TaskContext.get().partitionId()
        yield pd.DataFrame({"part": [part], "file": [f"{folder}/{name}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    return write


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, text: str = "text"
) -> DataFrame:
    """Encode all documents and write their ids to files under ``folder``, in ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id only. Null ids
    come first; rows with equal ids are ordered by their text's hash. Returns the list of
    files, which is stored as Parquet in ``folder/files``. Only listed files count: a task
    that runs again after a lost executor writes a new file, and its first one stays unlisted.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = docs.select(
        F.coalesce("doc_id", F.lit(int(NO_ID))).alias("id"), utf8(text).alias("text"), F.xxhash64(text).alias("tie")
    )
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    write = _file_writer(f"{folder}/ids", vocabulary, end_id)
    listed = ordered.mapInPandas(write, "part long, file string, n_docs long, n_ids long")
    listed.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, start in zip(batch["file"], batch["start"].tolist()):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_file(name) as file:
                for doc_id, ids in read_file(file):
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, size = start + len(ids), size + len(ids)
                    if size > 1 << 20:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the token files of ``folder``: place in the whole stream and ids.

    ``ids`` holds little-endian unsigned 32-bit integers. The list of files has one row per
    written partition, so adding up their lengths is a small job.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInPandas(_read_files, "doc_id long, start long, n_tokens long, ids binary")
