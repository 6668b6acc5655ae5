"""Repeating stretches against a search of every period in plain Python."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm import periodic_runs


def plain_runs(words, least=12):
    """Every maximal stretch with its smallest period, from comparing words at each distance."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        at = 0
        while at + period < n:
            begin = at
            while at + period < n and words[at] == words[at + period]:
                at += 1
            if at + period - begin >= max(least, 2 * period):
                found.setdefault((begin, at + period - begin), period)
            at = max(at, begin + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_cover_reaches_every_distance():
    cover = periodic_runs.COVER
    assert {(a - b) % periodic_runs.MODULUS for a in cover for b in cover} == set(range(periodic_runs.MODULUS))


repeated = st.builds(lambda head, body, times, tail: head + body * times + tail, *[st.lists(st.integers(1, 3), max_size=n) for n in (20, 15)],
                     st.integers(0, 12), st.lists(st.integers(1, 3), max_size=20))


@settings(max_examples=300, deadline=None)
@given(st.lists(repeated, max_size=5))
def test_runs_equal_plain_search(texts):
    got = periodic_runs.find_runs([np.array(x, np.int64) for x in texts])
    assert [[tuple(r) for r in runs.tolist()] for runs in got] == [plain_runs(x) for x in texts]


def test_common_prefixes():
    symbols = np.array([9, *np.random.default_rng(1).integers(1, 3, 400), 8, *[1] * 300, 7])
    prefixes = periodic_runs.CommonPrefixes(symbols)
    a, b = np.random.default_rng(2).integers(0, len(symbols), (2, 3000))
    a, b = a[a != b], b[a != b]
    for i, j, length in zip(a, b, prefixes(a, b)):
        assert symbols[i:i + length].tolist() == symbols[j:j + length].tolist()
        assert symbols[i:i + length + 1].tolist() != symbols[j:j + length + 1].tolist()


def test_documents(spark):
    # made up for the test: a line pasted many times, one word over and over, and texts without words
    pasted = "Read\tmore " + "buy one get one free today " * 9 + "end"
    rows = [(1, pasted, "x"), (2, None, "x"), (3, " \n", "x"), (None, "a " * 40_000, "x"), (1, pasted, "x"), (5, "É a b " * 5, "x"), (6, "A a " * 3, None)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, runs STRING")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_repetitions(docs).collect())
    first = (1, [(2, 54, 6)], "Read more buy one get one free today end")
    assert got == [(0, [(0, 40_000, 1)], "a"), first, first, (2, [], ""), (3, [], ""), (5, [(0, 15, 3)], "É a b"), (6, [], "A a A a A a")]
    digests = {r.doc_id: r for r in periodic_runs.describe_repetitions(docs).collect()}
    assert tuple(digests[1])[1:6] == (1, 2, 54, 6, 9000)
    assert digests[1].runs_sha256 == hashlib.sha256(b"2,54,6\n").hexdigest()
    assert tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.find_repetitions(docs.limit(0)).count() == 0
