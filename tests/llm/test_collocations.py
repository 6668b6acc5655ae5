"""Collocations against counts of every phrase in plain Python."""

import os
import re
from collections import Counter

import duckdb

from staylens.llm import collocations

SCHEMA = "text STRING, lang STRING, phrase INT"


def plain_collocations(rows, least, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) from a counter of all phrases."""
    counts, words = {}, Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            w = [x for x in re.split(r"[ \t]+", piece) if x]
            words[lang or "und"] += len(w)
            for k in range(1, 5):
                own.update(zip(*[w[i:] for i in range(k)]))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            q[i:i + m] for q, b in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
            if 100 * b >= 80 * f[q[i:i + m]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def found(spark, rows, **settings):
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in collocations.find_collocations(docs, **settings).collect())


def test_small_rows(spark):
    rows = [("New York, new york. NEW\tYORK City", "en"), ("a b c d e", None), ("a b c d e\nb c", None), ("", "en"), (None, None),
            ("x" * 70_000 + " y " + "É é É é" * 300, "fr"), ("a b", "und"), ("; , .", "xx"), ("a b", "en")] + [("the the the the the", "en")] * 9
    for least in (1, 2, 3):
        assert found(spark, rows, least=least) == plain_collocations(rows, least)
    assert found(spark, rows, least=1, top=2) == plain_collocations(rows, 1, 2)
    assert found(spark, []) == []


def test_parts_that_cut_frequent_words(spark, monkeypatch, odd):
    """With parts of a few thousand leaves even the words after one frequent word are cut in several parts."""
    monkeypatch.setattr(collocations, "PART_LEAVES", 3000)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 100_000)
    rows = duckdb.sql(f"SELECT text, lang FROM '{os.path.join(odd, 'documents.parquet')}'").fetchall()
    assert found(spark, rows, least=5) == plain_collocations(rows, 5)
