"""Language identification by cross-parsing.

Some labelled text of each language becomes a suffix automaton, which accepts exactly the pieces of that text.  A
text is then cut into the longest pieces that occur in a language's text; the language that needs the fewest
pieces for its characters wins.  All languages and many texts are parsed side by side, one character at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.symbols import alphanumeric, fold
from staylens.llm.words import row_ranges, text_buffer
from staylens.operators.ranking import top_k_per_group
from staylens.sources.tables import read_table

#: Labelled texts per language, and characters of them, that the automata hold.
REFERENCE_TEXTS = 64
REFERENCE_CHARS = 30_000
#: The most characters taken from one of them.
PASSAGE_CHARS = 7_500
#: Tasks that share the hashes of one language.
SPREAD = 64
#: Letters with a symbol of their own, and symbols that rarer letters share by their code points.
OWN_SYMBOLS, SHARED_SYMBOLS = 190, 60
#: Characters parsed in one go; a longer text is parsed in pieces, which adds at most one phrase for each.
PIECE = 512
UNKNOWN = "und"
#: Mean phrase length, in characters, under which a text is in none of the learned languages.
LEAST_PHRASE = 2.5


def references(labelled: DataFrame) -> dict[str, str]:
    """Per language some of the labelled texts, of at most REFERENCE_CHARS characters together.

    Texts are chosen by their hash, copies once.  Of a long one a passage somewhere inside is taken.
    """
    hashed = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    # only hashes are dealt out, those of one language to several tasks first
    spread = hashed.select("lang", "hash", F.pmod("hash", F.lit(SPREAD)).alias("part")).distinct()
    least = top_k_per_group(spread, ["lang", "part"], [F.col("hash")], REFERENCE_TEXTS).drop("rank")
    least = top_k_per_group(least, ["lang"], [F.col("hash")], REFERENCE_TEXTS).drop("part")
    begin = F.expr(f"1 + pmod(hash, greatest(1, char_length(text) - {PASSAGE_CHARS} + 1))").cast("int")
    passage = F.substring("text", begin, F.lit(PASSAGE_CHARS)).alias("text")
    some = hashed.join(F.broadcast(least), ["lang", "hash"]).select("lang", passage, "rank").distinct()
    out: dict[str, str] = {}
    for lang, text, _ in some.orderBy("lang", "rank", "text").toLocalIterator():
        if text not in out.get(lang, "") and len(out.get(lang, "")) + len(text) < REFERENCE_CHARS:
            out[lang] = out.get(lang, "") + " " + text
    return out


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Table state x symbol -> next state (0: none) that accepts every piece of ``symbols``; state 0 starts."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols.tolist():
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] > length[p] + 1:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    table = np.zeros((len(step), width), np.int32)
    for state, steps in enumerate(step):
        for c, to in steps.items():
            table[state, c] = to
    return table


class _Languages:
    """Reference texts, sent to every worker.  It builds their automata once and drops them together with the texts, so
    that they take no memory from what the same workers do later."""

    def __init__(self, texts: tuple[str, ...]):
        self.texts = texts

    @cached_property
    def automata(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _automata(self.texts)


def _automata(texts: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol of each code point, all languages' tables below each other, and where each begins."""
    lower = alphanumeric()
    letter, count = np.unique(lower[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)], return_counts=True)
    letters = [c for c in letter[np.argsort(-count, kind="stable")].tolist() if c and chr(c).isalpha()][:OWN_SYMBOLS]
    symbol = np.zeros(0x110000, np.uint8)
    others = np.array([c for c in np.flatnonzero(lower) if chr(c).isalpha()])
    symbol[others] = len(letters) + 1 + lower[others] % SHARED_SYMBOLS
    for k, x in enumerate(letters):
        symbol[lower == x] = k + 1
    tables = []
    for text in texts:
        data, offsets = text_buffer(pa.array([text]))
        tables.append(suffix_automaton(fold(data, offsets, symbol)[0], int(symbol.max()) + 1))
    begin = np.cumsum([0, *map(len, tables)])[:-1]
    for table, first in zip(tables, begin):
        np.add(table, np.int32(first), out=table, where=table > 0)
    return symbol, np.concatenate(tables).ravel(), begin


def count_phrases(symbols: np.ndarray, bounds: np.ndarray, tables: np.ndarray, begin: np.ndarray, width: int) -> np.ndarray:
    """Phrases that each row needs in each language: rows x languages."""
    size = np.diff(bounds)
    pieces = -(-size // PIECE)
    row = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    left = np.minimum(PIECE, size[row] - nth * PIECE)
    order = np.argsort(-left, kind="stable")
    at, left = (bounds[row] + nth * PIECE)[order], left[order]
    root = begin[:, None] * width
    phrases = np.ones((len(begin), len(at)), np.int64)
    state = np.repeat(root, len(at), 1)
    for t, n in enumerate(np.searchsorted(-left, -np.arange(left[0] if len(left) else 0), "left")):
        c = symbols[at[:n] + t]
        to = tables[state[:, :n] + c]
        ended = to == 0
        phrases[:, :n] += ended
        again = tables[root + c]
        state[:, :n] = np.where(ended, np.where(again == 0, begin[:, None], again), to) * np.int64(width)
    return np.stack([np.bincount(row[order], p, minlength=len(size)) for p in phrases], 1)


def identify(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Language of every text: ``id_col``, ``lang_pred``, ``score``, ``phrase_length``, ``phrases``.

    Learns from rows for which ``learn`` holds and whose text and language are not null; predictions use the text
    alone.  ``score`` is the share of phrases that the best language saves against the next (0 to 1; 1 if there is
    only one).  A null text, a text without letters, or one met before any language is learned is ``und`` with
    score 0.  Ties go to the language first in order.  Repeated rows are judged one by one.
    """
    found = references(docs.filter(learn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))
    langs, texts = sorted(found), tuple(found[x] for x in sorted(found))
    sent = docs.sparkSession.sparkContext.broadcast(_Languages(texts))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, tables, begin = sent.value.automata if langs else (None, None, None)
        width = int(symbol.max()) + 1 if langs else 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for first, last in row_ranges(offsets):
                count = last - first
                best, score, length, fewest = np.full(count, len(langs)), np.zeros(count), np.zeros(count), np.zeros(count, np.int64)
                if langs:
                    symbols, bounds, _ = fold(data, offsets[first:last + 1], symbol)
                    phrases = count_phrases(symbols, bounds, tables, begin, width)
                    letters = np.diff(np.concatenate(([0], np.cumsum(symbols > 0)))[bounds])
                    some = letters > 0
                    ranked = np.sort(phrases, 1)
                    saved = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if len(langs) > 1 else np.ones(count)
                    best = np.where(some, phrases.argmin(1), len(langs))
                    score, length = np.where(some, saved, 0), np.where(some, np.diff(bounds) / np.maximum(ranked[:, 0], 1), 0)
                    fewest = ranked[:, 0].astype(np.int64)
                names = pa.array([*langs, UNKNOWN]).take(pa.array(best))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, count), names, pa.array(score), pa.array(length), pa.array(fewest)],
                                                 ["id", "lang_pred", "score", "phrase_length", "phrases"])

    kind = docs.schema[id_col].dataType.simpleString()
    judged = docs.select(id_col, text_col).mapInArrow(judge, f"id {kind}, lang_pred string, score double, phrase_length double, phrases long")
    return judged.withColumnRenamed("id", id_col)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document; a third of them, by a checksum of the id, is never learned from."""
    judged = identify(read_table(spark, root, "documents", ["doc_id", "text", "lang"]), ~_held_out())
    return judged.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "phrase_length")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those whose text has no letters or is in none of the languages of the collection.

    A text that occurs whole in a language's text is kept however short it is.  Rows without an id all stay.
    """
    judged = identify(docs, F.lit(True))
    foreign = (F.col("phrase_length") < LEAST_PHRASE) & (F.col("phrases") > 1)
    out = judged.filter((F.col("lang_pred") == UNKNOWN) | foreign).select("doc_id")
    return docs.join(out, "doc_id", "left_anti").select(docs.columns)
