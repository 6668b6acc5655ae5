"""Collocations: phrases of a few words that stand together more often than their parts suggest.

Every phrase is the beginning of the words that follow some place, cut after ``DEPTH`` words.  All such beginnings of a
language form a tree, and a phrase occurs as often as its subtree has leaves.  The tree of a large corpus fits nowhere,
so it is cut by word prefixes into parts that fit in memory:

1. A sample of places gives the bounds of parts of like size.  A part holds many rare first words, or one frequent
   word, or only some of the words that follow it.
2. Each task sends every part its leaves: the distinct beginnings with their counts, as numbers into a list of words.
3. Each part sorts its leaves, which is its subtree, and adds up the totals of every node.
4. A node that a bound cuts in two is added up from the parts that share it.

The sample decides only where the work is done; all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.words import row_ranges, text_buffer
from staylens.operators.ranking import top_k_per_group
from staylens.session import materialize
from staylens.sources.tables import read_table

DEPTH = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one around it that has this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
UNKNOWN = "und"
#: Leaves of one part (about 40 bytes of memory each), and places sampled for each part.
PART_LEAVES, SAMPLED = 1_000_000, 16
#: Bytes of text whose leaves are counted together before they are sent.
CHUNK_BYTES = 4 << 20
BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\v\f\r")] = True
SPACE = BREAK.copy()
SPACE[list(b" \t")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of consecutive rows, and which of them begin a piece (a row, or what follows a punctuation mark)."""
    part = data[offsets[0]:offsets[-1]]
    inner = ~SPACE[part]
    rows = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    first[rows] = inner[rows]
    begin = np.flatnonzero(first)
    opened = BREAK[part].astype(np.int32)
    opened[rows] += 1
    piece = np.cumsum(opened)[begin]
    kept = np.concatenate(([0], np.cumsum(inner)))
    bounds = np.append(kept[begin], kept[-1])
    text = np.ascontiguousarray(LOWER[part[inner]])
    words = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
    return words.dictionary_encode(), np.diff(piece, prepend=-1) != 0


def _beginnings(word: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """DEPTH x places: the number of each following word, from 1; 0 after the end of a piece."""
    out = np.zeros((DEPTH, len(word)), np.int32)
    out[0] = word + 1
    within = np.ones(len(word), bool)
    for d in range(1, min(DEPTH, len(word))):
        within = within[:-1] & ~opens[d:]
        out[d, :len(within)] = np.where(within, out[0, d:], 0)
    return out


def _keys(words: list[bytes], leaves: np.ndarray, lang: str) -> np.ndarray:
    """One number per leaf, 16 bits for each word, so that leaves with a common beginning have a common range."""
    salt = crc32(lang.encode())
    of_word = np.array([0, *(crc32(w, salt) & 0xFFFF for w in words)], np.uint64)
    key = np.zeros(leaves.shape[1], np.uint64)
    for column in leaves:
        key = key << np.uint64(16) | of_word[column]
    return key


def _distinct(leaves: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``leaves`` and how often each occurs; pairs of words are numbered first, then pairs of pairs."""
    pairs = leaves[::2].astype(np.int64) * (words + 1) + leaves[1::2]
    found, number = np.unique(pairs, return_inverse=True)
    number = number.reshape(pairs.shape)
    _, first, count = np.unique(number[0] * len(found) + number[1], return_index=True, return_counts=True)
    return leaves[:, first], count


def part_bounds(docs: DataFrame, parts: int) -> np.ndarray:
    """Bounds that cut the tree into about ``parts`` parts of like size, from the words at some places of the texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rate = SAMPLED * parts / max(1, total)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            langs, keys = batch.column(0), []
            size = int(offsets[-1] - offsets[0])
            chance = np.random.default_rng(crc32(data[offsets[0]:offsets[0] + 4096].tobytes()) + size)
            for at in offsets[0] + np.sort(chance.integers(0, max(1, size), chance.poisson(size * rate))):
                row = int(np.searchsorted(offsets, at, "right")) - 1
                near = data[at:min(int(offsets[row + 1]), int(at) + 400)]
                gap = int(np.argmax(SPACE[near])) if at > offsets[row] else 0  # a place inside a word moves to the next one
                words, opens = _split(near, np.array([gap, len(near)]))
                if len(words):
                    leaves = _beginnings(words.indices.to_numpy(), opens)[:, :1]
                    keys.append(_keys(words.dictionary.to_pylist(), leaves, langs[row].as_py())[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64))], ["key"])

    sample = np.sort(np.array([r[0] for r in docs.select("lang", "text").mapInArrow(pick, "key long").toLocalIterator()], np.int64).view(np.uint64))
    return np.unique(sample[SAMPLED - 1::SAMPLED])


def _leaves_by_part(bounds):
    """Send every part its leaves: rows (lang, part, words, leaves, counts)."""

    def send(lang: str, texts: list[pa.Array]) -> Iterator[tuple]:
        data, offsets = text_buffer(pa.chunked_array(texts).combine_chunks())
        if offsets[-1] == offsets[0]:
            return
        words, opens = _split(data, offsets)
        names = words.dictionary.to_pylist()
        if not names:
            return
        leaves, count = _distinct(_beginnings(words.indices.to_numpy(), opens), len(names))
        part = np.searchsorted(bounds.value, _keys(names, leaves, lang), "right")
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        for first, last in zip(cuts, [*cuts[1:], len(order)]):
            mine = leaves[:, order[first:last]]
            used = np.zeros(len(names) + 1, bool)
            used[mine] = True
            used[0] = False
            number = np.cumsum(used) * used
            text = b" ".join(names[k - 1] for k in np.flatnonzero(used))
            yield lang, int(part[order[first]]), text, number[mine].astype(np.int32).tobytes(), count[order[first:last]].tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("lang", pa.string()), ("part", pa.int64()), ("words", pa.binary()), ("leaves", pa.binary()), ("counts", pa.binary())]
        held: dict[str, list[pa.Array]] = {}
        size: dict[str, int] = {}

        def rows(lang: str) -> Iterator[pa.RecordBatch]:
            size.pop(lang)
            for row in send(lang, held.pop(lang)):
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, (_, t) in zip(row, kinds)], [n for n, _ in kinds])
            pa.default_memory_pool().release_unused()

        for batch in batches:
            offsets = text_buffer(batch.column(1))[1]
            for first, last in row_ranges(offsets):  # a batch may be larger than a chunk
                langs, texts = (c.slice(first, last - first) for c in batch.columns)
                for lang in langs.unique().to_pylist():
                    own = texts.filter(pc.equal(langs, lang))
                    held.setdefault(lang, []).append(own)
                    size[lang] = size.get(lang, 0) + own.nbytes
                if sum(size.values()) > CHUNK_BYTES:  # the largest language goes first
                    yield from rows(max(size, key=size.get))
        for lang in list(held):
            yield from rows(lang)

    return run


def _count_part(bounds, least: int):
    """Add up the subtree of one part: rows (lang, phrase, n), where no phrase stands for all words of the part."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        lang, part = key[0].as_py(), key[1].as_py()
        number: dict[bytes, int] = {}
        leaves, counts = [], []
        for words, packed, count in zip(table["words"], table["leaves"], table["counts"]):
            own = np.array([0, *(number.setdefault(w, len(number) + 1) for w in words.as_py().split(b" "))], np.int32)
            leaves.append(own[np.frombuffer(packed.as_buffer(), np.int32).reshape(DEPTH, -1)])
            counts.append(np.frombuffer(count.as_buffer(), np.int64))
        leaf, count = np.concatenate(leaves, 1), np.concatenate(counts)
        order = np.lexsort(leaf[::-1])
        leaf, count = leaf[:, order], count[order]
        names = list(number)
        limits = bounds.value
        edges = [limits[k] for k in (part - 1, part) if 0 <= k < len(limits)]
        phrases, totals = [None], [int(count.sum())]
        new = np.zeros(len(count), bool)
        new[:1] = True
        for d in range(DEPTH):
            new[1:] |= leaf[d, 1:] != leaf[d, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(count, first)
            whole = leaf[d, first] > 0
            first, total = first[whole], total[whole]
            shift = np.uint64(16 * (DEPTH - 1 - d))
            own = _keys(names, leaf[:d + 1, first], lang)
            cut = np.isin(own, [edge >> shift for edge in edges])  # other parts may have more of these
            for k in np.flatnonzero((total >= least) | cut):
                phrases.append(b" ".join(names[w - 1] for w in leaf[:d + 1, first[k]]))
                totals.append(int(total[k]))
        return pa.table({"lang": pa.array([lang] * len(phrases)), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": pa.array(totals, pa.int64())})

    return run


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of up to DEPTH words with ``least`` occurrences or more in the rows (lang, text): (lang, phrase, n).

    The row of a language without a phrase counts all its words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // 6 // PART_LEAVES)
    bounds = spark.sparkContext.broadcast(part_bounds(docs, parts))
    sent = docs.select("lang", "text").mapInArrow(_leaves_by_part(bounds), "lang string, part long, words binary, leaves binary, counts binary")
    nodes = sent.groupBy("lang", "part").applyInArrow(_count_part(bounds, least), "lang string, phrase string, n long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | F.col("phrase").isNull())


def score_phrases(counts: DataFrame, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """Collocations among ``counts`` (lang, phrase, n): (lang, phrase, a, l, r, n, score).

    ``a`` counts the phrase.  It is cut in two where that gives the lowest score, 2,000,000 a / (l + r); ``l`` and ``r``
    count the two parts.  Phrases that mostly occur inside a longer one are left out.
    """
    known = counts.filter("phrase is not null")
    words = F.split("phrase", " ")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).filter(F.size("w") > 1)

    def part(first, size):
        return F.array_join(F.slice("w", first, size), " ")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # decimals: 2,000,000 a may pass 64 bits
    cuts = cuts.withColumn("score", F.expr("(2000000 * cast(a as decimal(20))) div (cast(l as decimal(20)) + r)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> array_join(slice(w, i, m), ' '))))")
    around = phrases.filter(F.size("w") > 2).select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(f"longer is null or 100 * cast(longer as decimal(20)) < {absorbed} * cast(a as decimal(20))")
    total = counts.filter("phrase is null").select("lang", "n")
    return kept.join(total, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Letters A-Z count as a-z.  A phrase lies between punctuation marks and line ends.  A null language counts as
    ``und``; null and empty texts have no words.  Repeated rows count each; other columns are ignored.  An empty table,
    or one without frequent phrases, gives no rows.  Ties go to the more frequent phrase, then to the first in order.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    scored = score_phrases(materialize(count_phrases(rows, least)))
    best = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of every language in the stored documents."""
    return find_collocations(read_table(spark, root, "documents", ["lang", "text"]))
