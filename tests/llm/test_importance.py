"""Importance resampling against a plain version, and its hash table."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gaugeflow.llm import importance
from gaugeflow.llm.ngram_table import ByteStrings, intern


def _plain(docs, target, longest, n_buckets, least_words, percent):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    runs = lambda w: [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    bucket = lambda f: zlib.crc32(f.encode()) % n_buckets
    s = Counter(bucket(f) for _, t in docs for f in runs(words(t)))
    t = Counter(bucket(f) for text in target for f in runs(words(text)))
    total_s, total_t = sum(s.values()) + n_buckets, sum(t.values()) + n_buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    out = {}
    for key, text in docs:
        found = runs(words(text))
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))]
    fit = sorted((-row[3], key) for key, row in out.items() if row[0] >= least_words)
    ranks = {key: i + 1 for i, (_, key) in enumerate(fit[: percent * len(fit) // 100])}
    return {key: (*row, ranks.get(key)) for key, row in out.items()}


def _texts(rng, n):
    vocabulary = ["The", "of", "Ünder", "42", "x-y", "don't", "ÀB", "a" * 30, "tail\x00end", "{b}", "東京", "Éa"]
    return [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 19, 20, 21, 60, 400]))) for _ in range(n)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_match_a_plain_version(spark, longest):
    docs = [*enumerate(_texts(random.Random(2), 300)), (300, None), (301, ""), (302, "- . -")]
    target = ["of the of", "東京 42", None, "x y"]
    got = importance.draw_by_importance(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"),
        longest=longest, n_buckets=50, percent=30,
    )
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _plain(docs, target, longest, 50, 20, 30)


@pytest.mark.parametrize("longest", [1, 2, 5])
def test_features_do_not_depend_on_batches(monkeypatch, longest):
    texts = [t.encode() for t in _texts(random.Random(6), 60)]

    def counts():
        found = Counter()
        for owners, slots, samples, strings in importance._features(texts, longest):
            runs = [strings.data[strings.starts[i] : strings.ends[i]] for i in samples]
            found.update((int(owner), runs[slot]) for owner, slot in zip(owners, slots))
        return found

    at_once = counts()
    for size in (1, 50, 3000):
        monkeypatch.setattr(importance, "BATCH_BYTES", size)
        assert counts() == at_once


def test_equal_scores_go_to_the_smaller_id(spark):
    rows = [(i, 25 if i != 3 else 19, i % 2 * 7) for i in range(20)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    ranked = {r.doc_id: r["rank"] for r in importance.rank_highest(scored, 65, 20).collect()}
    fit = sorted((-score, i) for i, n, score in rows if n >= 20)
    assert len(ranked) == 20 and {i: r for i, r in ranked.items() if r} == {i: k + 1 for k, (_, i) in enumerate(fit[:12])}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_by_importance(none, none).collect() == []
    one = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert [r.rank for r in importance.draw_by_importance(one, none).collect()] == [None, None]


def test_table_tells_strings_with_one_hash_apart():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"ab", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 40]))) for _ in range(3000)]
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    strings = ByteStrings(data, ends - [len(w) for w in words], ends)
    for hashes in (None, np.zeros(len(words), np.uint64), np.array([len(w) for w in words], np.uint64)):
        slots, samples = intern(strings, hashes)
        assert len(samples) == len(set(words))
        assert all(words[samples[slot]] == word for slot, word in zip(slots, words))
