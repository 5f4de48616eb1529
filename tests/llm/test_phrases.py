"""Collocations against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import odd_tables, sentence
from visitflow.llm import phrases
from visitflow.llm.phrases import PhraseIndex, collocations, shard_phrases


def plain_collocations(rows, longest, least, top, inside=50):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        scored = []
        for p, a in frequent.items():
            if not longer[p] or 100 * longer[p] < inside * a:
                score, k = min((1_000_000 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


def corpus():
    """Random sentences of few words, in three languages and none."""
    rng = random.Random(9)
    words = [w for w in sentence(rng, 25).replace(",", " ").replace(".", " ").split()] + ["New", "York", "city"]
    rows = []
    for n in range(400):
        text = " ".join(rng.choice(words) + rng.choice(["", "", "", "", ".", "!\t", "\n"]) for _ in range(rng.choice([2, 20, 60])))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + rng.choice(["", " New York city", " a a a a"])))
    return [*rows, *rows[:20], ("en", None), (None, ""), ("fr", " .,\t; "), ("en", "no\0thing \r\x0b x")]


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (4, 5, 40), (2, 3, 7)])
def test_collocations_equal_counts_of_every_phrase(spark, monkeypatch, longest, least, top):
    rows = corpus()
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = [tuple(r) for r in collocations(table, longest=longest, least=least, top=top).collect()]
    assert set(found) == plain_collocations(rows, longest, least, top)
    assert len(found) == len(set(found))


def test_long_texts_are_cut_into_shards_where_pieces_end(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(phrases, "SHARD", 50)
    text = "one two three. four five six seven eight nine ten eleven twelve thirteen fourteen, " * 5
    batch = pd.DataFrame({"lang": ["a", "b", "a"], "text": [text.encode(), b"x y. z", b""]})
    shards = list(phrases._shards(iter([batch])))
    assert len(shards) > 5
    words = Counter(w for lang, texts in shards if lang == "a" for w in phrases.words_of(texts) if w != phrases.END)
    assert words == Counter(phrases.words_of([text.encode()])) - Counter({phrases.END: 10**6})


def test_intervals_of_an_index_hold_all_places_of_their_phrases():
    rng = np.random.default_rng(2)
    words = np.concatenate([[0], rng.integers(0, 4, 500), [0]])
    index = PhraseIndex(words, 4)
    found = index.single()
    for length, left in ((2, False), (3, True), (4, True)):
        found = index.extended(*found, left=left)
        expected = Counter(tuple(words[i : i + length].tolist()) for i in range(len(words) - length + 1))
        assert {tuple(p): n for p, n in zip(found[0].tolist(), found[2].tolist())} == {p: n for p, n in expected.items() if 0 not in p}


def test_a_shard_without_frequent_words_has_no_phrases():
    none = np.zeros(1 << (phrases.BITS - 3), np.uint8)
    assert not len(shard_phrases([b"a b c", b""], b"en", 2, [none])[0])
    assert not len(shard_phrases([], b"en", 3, [~none, ~none])[0])


def test_odd_tables(spark):
    for table in odd_tables(spark):
        if "lang" in table.columns:
            assert collocations(table, least=2).count() == (2 if table.count() else 0)  # one phrase in each of two languages
