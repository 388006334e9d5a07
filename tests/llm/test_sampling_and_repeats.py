"""Importance resampling, periodic runs and MinHash near-duplicates against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadforge.llm import importance_sampling, minhash_dedup, periodic_runs

ODD = [None, "", " \n\t ", "one", "one two", "one two", "A  B\nC", "a b c", "é " * 70, "x" * 5000 + " y", "🙂 ok", "a-b c"]
SCHEMA = "doc_id bigint, text string, member string, id int, runs int"      # the last three clash with names used inside


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 7, 8) for i, t in zip(ids, texts)], SCHEMA)


def prose(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(n)]


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(w), [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def test_resampling_matches_its_definition(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(prose(rng, rng.randint(1, 60))) for _ in range(300)]
    target = [None, "", " ".join(prose(random.Random(5), 50))]
    s, t = (Counter(b for x in side for b in features(x)[1]) for side in (texts, target))
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1.0) * (s.total() + 10_000) / ((s[b] + 1.0) * (t.total() + 10_000))))
    want = {}
    for i, text in enumerate(texts):
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), None]
    drawn = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(drawn[:5 * len(drawn) // 100], 1):
        want[i][4] = rank
    got = importance_sampling.resampled(table(spark, texts), table(spark, target)).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want and len(drawn) > 100


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert importance_sampling.resampled(none, none).collect() == []
    (row,) = importance_sampling.resampled(table(spark, ["a b"], [None]), none).collect()
    assert row.n_features == 3 and row["rank"] is None


def runs_of(w):
    found = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return {(s, n, q) for (s, n), q in found.items()}


@pytest.fixture(scope="module")
def periodic():
    rng, texts = random.Random(3), list(ODD)
    for _ in range(60):
        w = []
        while len(w) < rng.choice([5, 12, 40, 200]):
            unit = prose(rng, rng.randint(1, 40))
            w += (unit * 5)[:rng.randint(1, 4 * len(unit) + 14)]
        texts.append("  ".join(w))
    return texts


@pytest.mark.parametrize("spread", [0, periodic_runs.SPREAD])
def test_runs_match_brute_force(spark, periodic, spread):
    got = periodic_runs.runs(table(spark, periodic), spread=spread).collect()
    want = {(i, *r) for i, t in enumerate(periodic) for r in runs_of([w.decode() for w in (t or "").encode().split()])}
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50 and (8, 0, 70, 1) in want


@pytest.mark.parametrize("tile", [12, 50])
def test_intervals_of_small_tiles_are_stitched(periodic, tile, monkeypatch):
    """Fragments of one run overlap by its period or more, those of two runs by less."""
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    for i, text in enumerate(periodic[len(ODD):]):
        batch = pa.record_batch({"id": pa.array([i]), "content": pa.array([0]), "text": pa.array([text])})
        parts = sorted((r["period"], r["start"], r["until"]) for out in periodic_runs._solve(periodic_runs._cut(iter([batch])))
                       for r in out.to_pylist())
        joined = []
        for q, a, b in parts:
            if joined and joined[-1][0] == q and a <= joined[-1][2] - q:
                joined[-1][2] = max(joined[-1][2], b)
            else:
                joined.append([q, a, b])
        assert {(a, b - a, q) for q, a, b in joined} == runs_of(text.split())


def test_collapsed_texts_keep_one_period(spark):
    texts = ["x " + "a b c " * 6 + "y", None, "plain  text", "x " + "a b c " * 6 + "y"]
    got = periodic_runs.collapsed(table(spark, texts, [1, 2, 3, 1])).collect()
    assert sorted((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in got) == [
        (1, "x a b c y", [(1, 3, 18)]), (1, "x a b c y", [(1, 3, 18)]), (2, "", []), (3, "plain text", [])]
    assert periodic_runs.collapsed(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(9), list(ODD)
    for size in (7, 40, 150):
        base = prose(rng, size)
        for _ in range(40):
            w = list(base)
            for _ in range(rng.randint(0, max(1, size // 30))):
                w[rng.randrange(size)] = "changed"
            texts.append(" ".join(w))
    passage = prose(rng, 100)                    # texts that share much, but not enough
    texts += [" ".join(passage + prose(rng, 20)) for _ in range(40)]
    sets = []
    for t in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    linked = [(a, b) for a in root for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    got = minhash_dedup.near_duplicates(table(spark, texts), num=85, den=100).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = " ".join(prose(random.Random(2), 50))
    got = minhash_dedup.near_duplicates(table(spark, [text, text + " end", text, None], [None, None, 5, 5])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got) == [(0, 46, 5), (0, 47, 5), (5, 0, 5), (5, 46, 5)]
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    for n in (3, 40, 2000):
        a = rng.integers(0, 1 << 63, (200, n), dtype=np.uint64)
        b = a.copy()
        b[:, :n // 3] = rng.integers(0, 1 << 63, (200, n // 3), dtype=np.uint64)
        first = np.arange(201) * n
        same = minhash_dedup.sketches(a.ravel(), first) == minhash_dedup.sketches(b.ravel(), first)
        assert abs(same.mean() - (n - n // 3) / (n + n // 3)) < 0.03
