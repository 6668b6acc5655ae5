"""Pack tokenized documents into training sequences of one length with next to no padding.

A document fills whole windows on its own; what is left over is shorter than a window.  The leftovers of a block of
documents form a histogram of lengths.  All combinations of two or three lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to repeat each so that together they use up the histogram,
and the counts are rounded.  What rounding leaves is packed greedily, largest first, and cut where nothing fits.
Each task packs its own documents, so no token crosses the network.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from staylens.sources.tables import read_table

WINDOW = 1024
#: Documents whose leftovers are packed together; bounds a task's memory.
BLOCK_DOCS = 1 << 14
ROUNDS = 40
#: Token that ends every document.
END = b"\0\0\0\0"
#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space with the word behind it: a piece that is tokenized alike in every text.
WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
HELD_WORDS = 400_000
#: Control token of the vocabulary; its id follows the last rank.
CONTROL = "<|endoftext|>"


class Tokenizer:
    """Token ids, as little-endian 32-bit numbers, from a file of BPE ranks; remembers words it has met."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.control = np.array([len(ranks)], "<u4").tobytes()
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if CONTROL in text:
            return self.control.join(map(self.encode, text.split(CONTROL)))
        if not text.isascii() and OTHER_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        words = WORD.findall(text)
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > HELD_WORDS:
                self.words.clear()
            for word in words:
                if word not in self.words:
                    self.words[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
            return b"".join(map(self.words.__getitem__, words))


@lru_cache(1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def combinations(present: np.ndarray, window: int) -> np.ndarray:
    """All ways to fill ``window`` with two or three of the ``present`` lengths; rows a <= b <= c, a may be 0."""
    there = np.zeros(window + 1, bool)
    there[present] = there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    c = window - a - b
    good = (a <= b) & (b <= c) & (b > 0)
    a, b, c = a[good], b[good], c[good]
    return np.stack((a, b, c), 1)[there[c]]


def repeat_counts(histogram: np.ndarray, ways: np.ndarray) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram of lengths."""
    use = np.where(ways > 0, 1.0, 0.0)
    wanted = (histogram[ways] * use).sum(1)
    x = wanted / np.maximum(np.bincount(ways.ravel(), use.ravel(), len(histogram))[ways].max(1), 1)
    for _ in range(ROUNDS):
        made = np.bincount(ways.ravel(), (x[:, None] * use).ravel(), len(histogram))
        x *= wanted / np.maximum((made[ways] * use).sum(1), 1e-9)
    return x


def plan_windows(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Split pieces of less than ``window`` over windows: lists of (piece, start in it, length)."""
    left: list[list[int]] = [[] for _ in range(window)]
    for piece in np.argsort(lengths, kind="stable")[::-1].tolist():
        left[lengths[piece]].append(piece)
    histogram = np.bincount(lengths, minlength=window)
    histogram[0] = 0
    ways = combinations(np.flatnonzero(histogram), window)
    out = []
    if len(ways):
        times = repeat_counts(histogram.astype(float), ways)
        for k in np.argsort(-times, kind="stable")[:int((times >= 0.5).sum())]:
            way = [int(n) for n in ways[k] if n]
            for _ in range(round(times[k])):
                if any(len(left[n]) < way.count(n) for n in way):
                    break
                out.append([(left[n].pop(), 0, n) for n in way])
    rest = sorted(((n, piece, 0) for n in range(1, window) for piece in left[n]))
    now: list[tuple[int, int, int]] = []
    space = window
    while rest:
        fit = bisect_left(rest, (space + 1,)) - 1
        n, piece, start = rest.pop(max(fit, 0))
        if n > space:
            rest.append((n - space, piece, start + space))
            rest.sort()
            n = space
        now.append((piece, start, n))
        space -= n
        if not space:
            out.append(now)
            now, space = [], window
    return out + [now] if now else out


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``window`` tokens.

    Returns ``id_col``, ``start`` (tokens of the document before the piece), ``length``, ``ids_crc32`` (checksum of
    the ids as little-endian 32-bit numbers), ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` and,
    if ``with_ids``, the token ``ids``.  Every document ends with token 0; a null text counts as empty and is that
    token alone.  Repeated rows are packed each.  ``tokenizer`` is a file of BPE ranks that every executor can read.
    """
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 40
        rest: list[tuple[object, int, int, bytes]] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*((i, s, len(x) // 4, zlib.crc32(x), n, q, o) for i, s, x, n, q, o in found))) or [()] * 7
            arrays = [pa.array(columns[0], id_kind), *(pa.array(c, pa.int64()) for c in columns[1:])]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.cumsum([0, *columns[2]])
                ids = np.frombuffer(b"".join(x[2] for x in found), "<i4")
                arrays.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        def leftovers() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            found = []
            for pieces in plan_windows(np.array([len(x[3]) // 4 for x in rest]), window):
                at = 0
                for piece, start, n in pieces:
                    name, before, total, ids = rest[piece]
                    found.append((name, before + start, ids[4 * start:4 * (start + n)], total, sequence, at))
                    at += n
                sequence += 1
            rest.clear()
            for k in range(0, len(found), 4096):
                yield rows(found[k:k + 4096])

        for batch in batches:
            id_kind = batch.column(0).type
            found, held = [], 0
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = encode(text.as_py() or "") + END
                total = len(ids) // 4
                whole = total // window * window
                for start in range(0, whole, window):
                    found.append((name.as_py(), start, ids[4 * start:4 * (start + window)], total, sequence, 0))
                    sequence += 1
                held += whole
                if whole < total:
                    rest.append((name.as_py(), whole, total, ids[4 * whole:]))
                if held > 1 << 20:
                    yield rows(found)
                    found, held = [], 0
                if len(rest) >= BLOCK_DOCS:
                    yield from leftovers()
            yield rows(found)
        if rest:
            yield from leftovers()

    packed = docs.select(id_col, text_col).mapInArrow(pack, schema + ", ids array<int>" * with_ids)
    return packed.withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every stored document goes."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), default_tokenizer(), with_ids=False)


def pack_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` as packed training sequences, with their token ids."""
    return pack_documents(docs, default_tokenizer())
