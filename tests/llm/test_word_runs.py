"""Runs of words against a search over all stretches and periods. All texts are made up here."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import word_runs


def runs_by_search(words):
    """Every maximal stretch of at least 6 words and 4 periods, with its smallest period."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(q, n + 1):
            if i == n or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return [w for i, w in enumerate(words) if i not in gone]


PERIODIC = st.builds(lambda head, part, times, cut, tail: head + (part * times)[:len(part) * times - cut] + tail,
                     *[st.lists(st.integers(0, 3), max_size=12)] * 2, st.integers(1, 12), st.integers(0, 3),
                     st.lists(st.integers(0, 3), max_size=12))


@settings(max_examples=600, deadline=None, database=None)
@given(st.one_of(st.lists(st.integers(0, 1), max_size=60), PERIODIC, st.builds(lambda a, b: a + b, PERIODIC, PERIODIC)))
def test_runs_match_a_full_search(words):
    assert word_runs.find_runs(np.array(words, np.int64)).tolist() == [list(r) for r in runs_by_search(words)]


def test_common_words_match_direct_comparison():
    rng = np.random.default_rng(3)
    words = np.tile(rng.integers(0, 2, 40), 30)
    words[rng.integers(0, len(words), 12)] = 7
    common, n = word_runs.CommonWords(words), len(words)
    a, b = rng.integers(0, n + 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    want = [next((k for k in range(n) if max(x, y) + k >= n or words[x + k] != words[y + k]), 0) for x, y in zip(a, b)]
    assert common(a, b).tolist() == want


def test_points_looked_at_in_blocks(monkeypatch):
    words = np.array([1, 2, 3] * 40 + [5] * 50 + list(range(9, 40)) + [1, 2] * 30)
    whole = word_runs.find_runs(words).tolist()
    monkeypatch.setattr(word_runs, "BLOCK_POINTS", 10)
    assert word_runs.find_runs(words).tolist() == whole == [list(r) for r in runs_by_search(words.tolist())]


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "only a few words", "No no no no no no", "a b " * 5, "x " * 5, "é é " * 7 + "end",
             "buy now\tbuy now\nbuy now buy now buy", " ".join(rng.choices("ab", k=3000)), "spam ham " * 40_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[4], "kept"), (4, texts[4], "kept")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, runs STRING")
    got = word_runs.with_word_runs(docs).collect()
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = runs_by_search(words) if len(words) < 5000 else [(0, 80_000, 2)]
        want.append((str(doc_id), runs, b" ".join(collapse(words, runs)).decode()))
    assert sorted((str(r[0]), [tuple(x) for x in r[1]], r[2]) for r in got) == sorted(want)
    assert word_runs.with_word_runs(docs.limit(0)).count() == 0
