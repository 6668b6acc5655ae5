"""Benchmark decontamination: find the benchmark items that documents contain, up to a few edits.

An item of m characters that occurs with at most k edits shares at least m + 1 - q * (k + 1) of its q-grams with
the text, all of them within k + 1 neighbouring diagonals (text position less item position).  So q-grams found in
both are counted in overlapping bands of diagonals; bands that reach the count go through a banded alignment,
which decides.  Letter case, punctuation and white space do not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.symbols import alphanumeric, fold
from staylens.llm.words import mix, row_ranges, text_buffer
from staylens.sources.tables import read_table

Q = 8
#: One edit is allowed for this many characters of an item.
CHARS_PER_EDIT = 12
#: Characters of benchmark items that are searched in one pass over the documents.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
#: Regions aligned side by side.
ALIGNED = 256


class Items(NamedTuple):
    """Benchmark items as symbols, their distinct q-grams in hash order, and for each where it occurs."""

    symbols: list[np.ndarray]
    gram: np.ndarray
    begin: np.ndarray
    count: np.ndarray
    item: np.ndarray
    at: np.ndarray
    known: np.ndarray


def _grams(symbols: np.ndarray) -> np.ndarray:
    """Hash of the q-gram that begins at each symbol (fewer at the end)."""
    base, out, size = 0x9E3779B97F4A7C15, symbols.astype(np.uint64), 1
    while size < Q:
        out = out[:-size] * np.uint64(pow(base, size, 1 << 64)) + out[size:] if len(out) > size else out[:0]
        size *= 2
    return mix(out)


def index_items(texts: list[str]) -> Items:
    """Index the texts of some benchmark items."""
    symbols = []
    for text in texts:
        data, offsets = text_buffer(pa.array([text], pa.string()))
        found = fold(data, offsets, alphanumeric())[0]
        symbols.append(np.trim_zeros(found))
    grams = [_grams(s) for s in symbols]
    gram = np.concatenate([np.zeros(0, np.uint64), *grams])
    order = np.argsort(gram, kind="stable")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[gram >> np.uint64(64 - FILTER_BITS)] = True
    item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    gram, begin, count = np.unique(gram[order], return_index=True, return_counts=True)
    return Items(symbols, gram, begin, count, item[order], at[order], known)


def align(items: list[np.ndarray], texts: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Start, end and edits of the best occurrence of each item in its text; edits above ``most`` mean none.

    After i symbols of an item, lane d holds the cheapest alignment that ends at text position i + d - ``most``, so
    only a band of diagonals is computed.  All pairs go side by side.
    """
    size, length, most = np.array([len(x) for x in items]), np.array([len(x) for x in texts])[:, None], most[:, None]
    width = length - size[:, None] + 2 * most + 1
    lane = np.arange(max(1, int(width.max())))
    far = 4 * int(size.max() + length.max() + 1)
    item, text = np.zeros((len(items), size.max()), np.uint32), np.zeros((len(items), length.max() + 1), np.uint32)
    for k, (x, y) in enumerate(zip(items, texts)):
        item[k, :len(x)], text[k, :len(y)] = x, y
    begin = lane - most
    cost = np.where((begin >= 0) & (begin <= length) & (lane < width), 0, far)
    edge = np.full((len(items), 1), far)
    out = np.zeros((len(items), 3), np.int64)
    for i in range(int(size.max())):
        place = i + lane - most
        inside = (place >= 0) & (place < length)
        same = np.take_along_axis(text, np.where(inside, place, 0), 1) == item[:, i, None]
        change = cost + np.where(inside, np.where(same, 0, 1), far)
        skip = np.hstack((cost[:, 1:], edge)) + 1
        begin = np.where(skip < change, np.hstack((begin[:, 1:], edge)), begin)
        cost = np.minimum(skip, change) - lane
        least = np.minimum.accumulate(cost, 1)
        source = np.maximum.accumulate(np.where(cost == least, lane, 0), 1)
        cost, begin = least + lane, np.take_along_axis(begin, source, 1)
        done = np.flatnonzero(size == i + 1)
        if len(done):
            end = i + 1 + lane - most[done]
            total = np.where((end >= 0) & (end <= length[done]), cost[done], far)
            best = total.argmin(1)
            row = np.arange(len(done))
            out[done] = np.stack((begin[done, best], end[row, best], total[row, best]), 1)
    return out


def search(symbols: np.ndarray, bounds: np.ndarray, items: Items) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start, end, edits) of every item that consecutive rows contain."""
    size = np.array([len(s) for s in items.symbols])
    edits = np.maximum(np.minimum(size // CHARS_PER_EDIT, size // Q - 1), 0)  # a q-gram must survive all edits
    least = np.maximum(size + 1 - Q * (edits + 1), 1)
    grams = _grams(symbols)
    place = np.flatnonzero(items.known[grams >> np.uint64(64 - FILTER_BITS)])
    entry = np.minimum(np.searchsorted(items.gram, grams[place]), len(items.gram) - 1) if len(items.gram) else place[:0]
    same = items.gram[entry] == grams[place[:len(entry)]]
    place, entry = place[:len(entry)][same], entry[same]
    low, count = items.begin[entry], items.count[entry]
    hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(place, bounds)))
    place, row, item = np.repeat(place, count), np.repeat(row, count), items.item[hit]
    pair = row * len(size) + item
    _, which, total = np.unique(pair, return_inverse=True, return_counts=True)
    some = total[which] >= least[item]
    place, row, item, pair, hit = place[some], row[some], item[some], pair[some], hit[some]
    diagonal = place - items.at[hit]
    band = edits[item] + 1
    regions = []
    for grid in (0, 1):
        lane = (diagonal + grid * band) // (2 * band) + 1
        key = pair * (len(symbols) + Q + 2) + lane
        _, first, which, total = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
        nearest = np.full(len(first), np.iinfo(np.int64).max)
        furthest = np.full(len(first), np.iinfo(np.int64).min)
        np.minimum.at(nearest, which, diagonal)
        np.maximum.at(furthest, which, diagonal)
        for k in np.flatnonzero(total >= least[item[first]]):
            regions.append((int(row[first[k]]), int(item[first[k]]), int(nearest[k]), int(furthest[k])))
    found, unsure = [], []
    for r, i, nearest, furthest in sorted(set(regions)):
        begin = max(int(bounds[r]), nearest - int(edits[i]))
        end = min(int(bounds[r + 1]), furthest + int(size[i] + edits[i]))
        text, item = symbols[begin:end], items.symbols[i]
        exact = np.flatnonzero(text[:max(0, len(text) - len(item) + 1)] == item[0])
        exact = [k for k in exact if np.array_equal(text[k:k + len(item)], item)]
        if exact:
            found += [(r, i, begin + k, begin + k + len(item), 0) for k in exact]
        elif len(text) + edits[i] >= len(item):
            unsure.append((r, i, begin, text))
    for k in range(0, len(unsure), ALIGNED):
        part = unsure[k:k + ALIGNED]
        best = align([items.symbols[i] for _, i, _, _ in part], [text for *_, text in part], np.array([edits[i] for _, i, _, _ in part]))
        found += [(r, i, begin + int(a), begin + int(b), int(n)) for (r, i, begin, _), (a, b, n) in zip(part, best) if n <= edits[i]]
    out: list[tuple[int, int, int, int, int]] = []
    for r, i, start, end, n in sorted(set(found), key=lambda x: (x[0], x[1], x[4], x[2])):  # fewest edits first
        if not any(r == x[0] and i == x[1] and start < x[3] and x[2] < end for x in out[-8:]):
            out.append((r, i, start, end, n))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every occurrence of a benchmark item in a document: ``id_col``, ``item_id``, ``start``, ``end``, ``edits``.

    ``start`` and ``end`` are character positions in the text.  At most one edit for every CHARS_PER_EDIT characters
    of the item is allowed, and none in items of fewer than 2 Q.  Null and empty texts, and items of fewer than Q letters and digits, match nothing.
    Repeated documents and items are reported each.  The benchmark is read in blocks of bounded size, with one pass
    over the documents for each.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits long"
    spark, block, held, passes = docs.sparkSession, [], 0, []

    def one_pass(ids: list, texts: list[str]) -> DataFrame:
        sent = spark.sparkContext.broadcast((pa.array(ids), index_items(texts)))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, items = sent.value
            for batch in batches:
                data, offsets = text_buffer(batch.column(1))
                for first, last in row_ranges(offsets):
                    symbols, bounds, position = fold(data, offsets[first:last + 1], alphanumeric())
                    found = search(symbols, bounds, items)
                    lead = np.concatenate(([0], np.cumsum((data[offsets[first]:offsets[last]] & 0xC0) != 0x80)))
                    begin = lead[offsets[first:last] - offsets[first]]
                    row, item, start, end, edits = (np.array([x[k] for x in found], np.int64) for k in range(5))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row + first)), names.take(pa.array(item)).cast(pa_kind),
                        pa.array(position[start] - begin[row]), pa.array(position[end - 1] + 1 - begin[row]), pa.array(edits),
                    ], ["id", "item_id", "start", "end", "edits"])

        return docs.select(id_col, text_col).mapInArrow(find, schema)

    pa_kind = pa.string() if kinds[1] == "string" else {"int": pa.int32()}.get(kinds[1], pa.int64())
    for item, text in benchmark.filter(F.col(item_text_col).isNotNull()).select(item_col, item_text_col).toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held > BLOCK_CHARS:
            passes.append(one_pass(*map(list, zip(*block))))
            block, held = [], 0
    if block:
        passes.append(one_pass(*map(list, zip(*block))))
    found = reduce(DataFrame.unionAll, passes) if passes else spark.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of the stored benchmark items in all stored documents."""
    return find_benchmark_text(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    found = find_benchmark_text(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
