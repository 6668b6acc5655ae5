"""Runs of repeating words in texts: all maximal stretches that repeat with some period.

A stretch with period p and at least two rounds covers a multiple of p, at which it goes on for p words or more, left
and right together.  So for every p only the positions 0, p, 2p, ... are looked at (n log n in all), and those where
the words p apart agree are extended both ways.

How far two positions agree is answered without walking along them.  Of all suffixes only those at the positions of a
difference cover are sorted: whatever two positions are asked for, a few words further on both are in the cover.  The
few words are compared one by one, and the rest is the smallest common prefix between the two sorted suffixes, read
from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every distance modulo MODULUS lies between two members of COVER.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
#: Words of documents that are searched together, and pairs of positions looked at in one step.
CHUNK_WORDS, STEP = 1 << 17, 1 << 20
LEAST_LENGTH = 12


def _synchronise() -> np.ndarray:
    """For each distance d modulo MODULUS a member a of COVER for which a + d is one as well."""
    out = np.zeros(MODULUS, np.int64)
    for a in COVER:
        out[(COVER - a) % MODULUS] = a
    return out


SYNCHRONISE = _synchronise()


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the columns of ``keys`` (first row counts most) and the rank of each, from 1; equal columns share it."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), np.int64)
    new[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


class CommonPrefixes:
    """Length of the common prefix of any two suffixes of ``symbols``, whose separators occur once each."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.symbols = np.concatenate((symbols, np.zeros(MODULUS, symbols.dtype)))
        place = np.flatnonzero(np.isin(np.arange(size) % MODULUS, COVER))
        order, rank = _ranks(np.stack([self.symbols[place + t] for t in range(MODULUS)]))
        levels, step = [], MODULUS
        while True:
            at = np.zeros(size + step + 1, np.int64)
            at[place] = rank
            levels.append((step, at))
            if rank.max(initial=0) == len(place):
                break
            order, rank = _ranks(np.stack((rank, at[place + step])))
            step *= 2
        self.rank = levels[-1][1]
        a, b = place[order[:-1]], place[order[1:]]
        common = np.zeros(len(a), np.int64)
        for step, at in reversed(levels[:-1]):
            common += step * (at[np.minimum(a + common, size)] == at[np.minimum(b + common, size)])
        self.table = [self._compare(a, b, common, np.full(len(a), MODULUS))]
        while 2 << len(self.table) - 1 <= len(a):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, common: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Extend ``common`` word by word, by at most ``most`` words."""
        going = np.ones(len(a), bool)
        end = len(self.symbols) - 1
        for t in range(int(most.max(initial=0))):
            going &= (t < most) & (self.symbols[np.minimum(a + common, end)] == self.symbols[np.minimum(b + common, end)])
            common = common + going
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ahead = (SYNCHRONISE[(b - a) % MODULUS] - a) % MODULUS
        common = self._compare(a, b, np.zeros(len(a), np.int64), ahead)
        far = np.flatnonzero(common == ahead)
        x, y = self.rank[a[far] + ahead[far]] - 1, self.rank[b[far] + ahead[far]] - 1
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            some = level == k
            common[far[some]] += np.minimum(self.table[k][low[some]], self.table[k][high[some] - (1 << int(k))])
        return common


def _grid(size: int, longest: int, done: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods: for every period up to ``longest`` its multiples, in steps of bounded size."""
    period = np.arange(1, longest + 1)
    count = np.maximum((size - 1) // period, 0)
    total = np.cumsum(count)
    while done < longest:
        last = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + STEP, "right")))
        p = np.repeat(period[done:last], count[done:last])
        begin = np.repeat(total[done:last] - count[done:last], count[done:last])
        yield (np.arange(len(p)) + (total[done - 1] if done else 0) - begin) * p, p
        done = last


def _agreeing(symbols: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid positions at which a run may lie: a few words around them agree with those a period further on."""
    some = symbols[at] == symbols[at + period]
    at, period = at[some], period[some]
    last = len(symbols) - 1

    def same(t: int) -> np.ndarray:
        return symbols[np.clip(at + t, 0, last)] == symbols[np.clip(at + period + t, 0, last)]

    # a run agrees in 6 places or more around the position: in the next 2, or in the 2 before
    near = same(1) & same(2) | same(-1) & same(-2)
    return at[near], period[near]


def find_runs(texts: list[np.ndarray], least: int = LEAST_LENGTH) -> list[np.ndarray]:
    """For each text, given as word numbers from 1 on, its runs as rows (start, length, period), by start, then period.

    A run has its smallest period p, at least ``max(least, 2 p)`` words, and no neighbouring word that continues it.
    """
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
    chunk: list[int] = []
    held = 0
    for k in [*order, None]:
        if chunk and (k is None or held + len(texts[k]) > CHUNK_WORDS):
            where = _runs_side_by_side([texts[i] for i in chunk], least, check=True)
            for i, runs in zip(chunk, where):
                out[i] = runs
            chunk, held = [], 0
        if k is not None and len(texts[k]) >= least:
            chunk.append(k)
            held += len(texts[k])
    return out


def _runs_side_by_side(texts: list[np.ndarray], least: int, check: bool) -> list[np.ndarray]:
    """``find_runs`` over texts laid behind each other; with ``check``, texts without an agreeing place are left out first."""
    size = np.array([len(x) for x in texts])
    begin = np.cumsum(size + 1) - size
    mark = max(int(x.max()) for x in texts)
    symbols = np.zeros(int(begin[-1] + size[-1] + 1), np.int64)
    symbols[np.concatenate(([0], begin + size))] = mark + 1 + np.arange(len(texts) + 1)  # separators, each once
    for x, b in zip(texts, begin):
        symbols[b:b + len(x)] = x
    if check:
        some = np.zeros(len(texts), bool)
        for at, period in _grid(len(symbols), int(size.max()) // 2):
            some[np.searchsorted(begin, _agreeing(symbols, at, period)[0], "right") - 1] = True
        empty = [np.zeros((0, 3), np.int64)] * len(texts)
        if some.any():
            for k, runs in zip(np.flatnonzero(some), _runs_side_by_side([texts[k] for k in np.flatnonzero(some)], least, False)):
                empty[k] = runs
        return empty
    right, left = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1].copy())
    found = np.zeros((0, 3), np.int64)
    for at, period in _grid(len(symbols), int(size.max()) // 2):
        at, period = _agreeing(symbols, at, period)
        if not len(at):
            continue
        end = at + period + right(at, at + period)
        start = at - left(len(symbols) - at, len(symbols) - at - period)
        runs = np.stack((start, end - start, period), 1)[(end - start >= 2 * period) & (end - start >= least)]
        # of the periods of one stretch the smallest counts; periods grow from step to step
        found = np.concatenate((found, runs))
        found = found[np.lexsort(found.T[[2, 1, 0]])]
        first = np.ones(len(found), bool)
        first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
        found = found[first]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    cuts = np.searchsorted(found[:, 0], begin)
    return [found[a:b] - [c, 0, 0] for a, b, c in zip(cuts, [*cuts[1:], len(found)], begin)]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """``words`` joined by single spaces, without those that only repeat the first round of a run."""
    if not len(runs):
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0))


def find_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """Repeating stretches of every text: ``id_col``, ``runs`` and ``collapsed``.

    ``runs`` are structs (start, length, period) in words, by start, then period.  Words are separated by ASCII white
    space and compared exactly.  ``collapsed`` is the text with one round of each run.  A null or blank text has no
    runs and collapses to an empty one.  Repeated rows are read each; other columns are ignored.  A text is searched
    whole inside one task, which needs memory in proportion to it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number: dict[bytes, int] = {}
            words = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            texts = [np.array([number.setdefault(w, len(number) + 1) for w in x], np.int64) for x in words]
            runs = find_runs(texts, least)
            rows = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            spans = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            texts = pa.array([collapse(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, spans), texts], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(id_col, text_col).mapInArrow(read, schema).withColumnRenamed("id", id_col)


def describe_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = find_repetitions(docs, id_col, text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
