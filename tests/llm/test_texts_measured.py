"""Per-document operators against plain versions of the same computation."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.made_up import odd_tables, texts
from visitflow.llm import bpe, quality_model, quality_rules, queries, token_counts, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")


def random_texts(n: int = 3000) -> list[str]:
    """Characters of many kinds in random order."""
    rng = random.Random(2)
    pool = [chr(c) for c in range(1, 0x250)] + list(" \n\t    　\x85\x1c\x1f") * 20
    pool += list("'stremaeio 0123.,!") * 30 + ["́", "😀", "中", "İ", "ſ", "Σ", "<|endoftext|>", "<|endoftext|>"]
    return ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(n)] + ["a" * 3000, "ab" * 900, " " * 2000 + "x"]


def test_rule_ledger_equals_plain_counts(docs):
    def plain(text):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        seen, dup = set(), 0
        for line in (text or "").split("\n"):
            if line.encode().split():
                dup += line in seen
                seen.add(line)
        return len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), dup, len(covered)

    ledger = {r["doc_id"]: r for r in quality_rules.rule_ledger(docs).collect()}
    for row in docs.collect():
        got = ledger[row["doc_id"]]
        found = got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]
        assert found == plain(row["text"]), row["text"]
        assert bool(got["failed_rules"] & 1) == (got["n_words"] < 50)


def test_ablation_counts_what_only_one_rule_rejects(docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    bits = [r["failed_rules"] for r in ledger.collect()]
    found = {r["rule"]: (r["failing"], r["only_this"]) for r in quality_rules.ablation(ledger).collect()}
    for n, rule in enumerate(quality_rules.RULES):
        assert found[rule] == (sum(b >> n & 1 for b in bits), sum(b == 1 << n for b in bits))


def test_transducer_encodes_as_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    own = bpe.Codec(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for text in random_texts() + [t for t in texts() if t]:
        ids = own.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
        assert "".join(own.decode(ids, chunk=3)) == text


def test_transducer_starts_afresh_when_full():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    small, large = bpe.Transducer(ranks, max_states=10), bpe.Transducer(ranks)
    for word in b"transducers remember nothing between pieces of text".split():
        assert small.encode(word) == large.encode(word)


def test_neighbouring_tokens_fit_as_a_full_merge_says(monkeypatch):
    quick = bpe.Transducer(bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    full = bpe.Transducer(quick.ranks)
    monkeypatch.setattr(full, "edges", lambda token: None)
    rng, tokens = random.Random(4), list(quick.ranks)
    halves = [(t[:n], t[n:]) for t in rng.sample(tokens, 4000) if len(t) > 1 for n in [rng.randrange(1, len(t))]]
    pairs = [(quick.ranks[a], quick.ranks[b]) for a, b in halves if a in quick.ranks and b in quick.ranks]
    pairs += [(rng.randrange(-1, 50000), rng.randrange(50000)) for _ in range(4000)]
    found = [quick.fits(*pair) for pair in pairs]
    assert found == [full.fits(*pair) for pair in pairs] and {True, False} == set(found)


def test_round_trip_digests(docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    found = {r["doc_id"]: r for r in bpe.round_trip(docs, path).collect()}
    for row in docs.collect():
        ids = np.array(library.encode_ordinary(row["text"] or ""), "<u4")
        got = found[row["doc_id"]]
        assert (got["n_tokens"], got["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_token_counts_equal_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    every = random_texts() + [t or "" for t in texts()]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(every, add_special_tokens=False)]
    assert token_counts.Counter(path).count([t.encode() for t in every]) == expected


def test_word_encoder_equals_the_library():
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    every = random_texts() + [t or "" for t in texts()]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(every, add_special_tokens=False)]
    assert [ids.tolist() for ids in token_files.WordEncoder(path).encode([t.encode() for t in every])] == expected


def test_word_encoder_keeps_case_where_the_vocabulary_does():
    path = f"{FOLDER}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    texts = ["The Quick brown FOX, twice.", "the quick brown fox , twice .", "", "  Two  spaces\n"]
    found = [ids.tolist() for ids in token_files.WordEncoder(path).encode([t.encode() for t in texts])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_ids_come_back_with_escapes():
    rng = np.random.default_rng(4)
    streams = [rng.integers(0, 2 ** rng.integers(1, 64, dtype=np.int64), n, np.uint64) for n in (0, 1, 59, 60, 61, 9000, 20000)]
    streams += [np.array([2**64 - 1, 2**60, 2**60 - 1, 0, 1], np.uint64), np.zeros(500, np.uint64), np.zeros(0, np.uint64)]
    out = io.BytesIO()
    assert token_files.write_file(out, enumerate(streams)) == (len(streams), sum(map(len, streams)))
    back = list(token_files.read_file(pa.BufferReader(out.getvalue())))
    assert [d for d, _ in back] == list(range(len(streams)))
    assert all((a == b).all() and len(a) == len(b) for a, (_, b) in zip(streams, back))


def test_token_files_hold_documents_in_order(spark, docs, scratch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    files = token_files.write_token_files(docs, scratch + "/out", path, end_id=2)
    assert files.agg(F.sum("n_docs")).first()[0] == docs.count()
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, scratch + "/out").collect()}
    library, start = Tokenizer.from_file(path), 0
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        got = found[row["doc_id"]]
        assert (got["start"], got["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(bytes(got["ids"])) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pair_sum_identity():
    rng = np.random.default_rng(1)
    size = quality_model.BUCKETS + quality_model.structure([b""]).shape[1]
    factors, x = rng.normal(size=(size, 3)), np.zeros((1, size))
    x[0, [1, 5, 9, size - 1]] = [0.5, -1, 2, 3]
    model = quality_model.FactorisationMachine(None, None, 0.25, rng.normal(size=size), factors)
    at = np.flatnonzero(x[0])
    pairs = sum(factors[i] @ factors[j] * x[0, i] * x[0, j] for i in at for j in at if i < j)
    assert model.margin(x)[0] == pytest.approx(0.25 + x[0] @ model.weights + pairs)


def test_classifier_on_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality_model.train(docs, labels)
    scored = quality_model.score_documents(docs, model).join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = scored[scored.quality == 1], scored[scored.quality == 0]
    assert len(bad) and (scored.predicted == scored.quality).mean() > 0.95
    assert np.mean([[g > b for b in bad.score] for g in good.score]) > 0.9


def test_odd_tables(spark, scratch):
    json, ranks = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for n, table in enumerate(odd_tables(spark)):
        rows = table.count()
        model = quality_model.train(table, labels)
        assert {r["score"] for r in quality_model.score_documents(table, model).collect()} <= {0.5}
        assert quality_rules.rule_ledger(table).count() == rows
        assert quality_rules.filter_documents(table).columns == table.columns
        assert token_counts.count_tokens(table, json).count() == rows
        assert bpe.round_trip(table, ranks).count() == rows
        assert all(r["decodes_back"] for r in bpe.encode_documents(table, ranks).collect())
        token_files.write_token_files(table, f"{scratch}/{n}", os.path.join(FOLDER, "word_bpe_49k.json"), end_id=2)
        back = token_files.read_token_files(spark, f"{scratch}/{n}").collect()
        assert sorted(str(r["doc_id"]) for r in back) == sorted(str(r["doc_id"]) for r in table.collect())


def test_verdicts_follow_from_the_measurements(spark, small_dir):
    rows = queries.quality_ledger(spark, small_dir).collect()
    assert any(r["base_failed"] for r in rows) and any(r["kept"] for r in rows)
    for r in rows:
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        symbols = 10 * r["n_symbols"] > r["n_words"]
        lines = r["n_lines"] >= 4 and 2 * r["n_dup_lines"] > r["n_lines"]
        length = not 2 * r["n_words"] <= r["word_chars"] <= 20 * r["n_words"]
        assert (r["base_failed"], r["kept"]) == (failed, not (failed or symbols or lines or length)), r
