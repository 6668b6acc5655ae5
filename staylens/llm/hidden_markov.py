"""Text scores from a hidden Markov language model over the words of a corpus.

Hidden states emit word classes, and each word belongs to one class: a frequent word is a class of its own, the
others share a class with the words that have the same last two bytes.  So

    P(text) = P(class sequence)  *  product over tokens of P(word | class)

The first factor is the likelihood of a hidden Markov model, computed exactly by the scaled forward recursion.
Its parameters come from Baum-Welch: every partition adds up the expected counts of its texts, Spark sums them
over partitions, and the sums (states times classes, a fixed number) give the next parameters.  Every round reads
all texts, as stored classes, and rounds go on until the likelihood settles.  The second factor
comes from the counts of all words of the corpus, smoothed by one; all unseen words of a class count as one word
of it.  The word table grows with the corpus and stays in Spark: the most frequent words go to every task, the
others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.frequent import most_frequent
from staylens.llm.words import hash_words_and_endings, row_ranges, text_buffer
from staylens.session import materialize
from staylens.sources.tables import read_table

STATES = 8
#: Words with a class of their own, and classes for the other words.
OWN_CLASS = 4096
SHARED_CLASSES = 2048
CLASSES = 1 + OWN_CLASS + SHARED_CLASSES
#: Most frequent words whose counts every task gets (12 bytes each); the other words are joined.
LISTED_WORDS = 1 << 18
#: Bits per token that a training round has to gain for another one to follow.
LEAST_GAIN = 1e-4
#: Tokens that are trained on side by side (about 80 bytes each), or those of one longer text.
SIDE_BY_SIDE = 1 << 20
#: Tokens that a task holds (2 bytes each) to put texts of like length together.
HELD_TOKENS = 1 << 23
#: Distinct words that a task holds before it passes its counts on.
HELD_WORDS = 1 << 20
#: The end of a text, a word that no text can hold.
END = np.uint64(0xE4D0F7E87)


class Words(NamedTuple):
    """The most frequent words in hash order with their counts and classes (-1: shared)."""

    word: np.ndarray
    count: np.ndarray
    own: np.ndarray


class Model(NamedTuple):
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _tokens(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of rows: first and last row, token hashes, endings, and tokens per row; each row ends with END."""
    data, offsets = text_buffer(batch.column(column))
    for first, last in row_ranges(offsets):
        words, counts, endings = hash_words_and_endings(data, offsets[first:last + 1])
        ends = np.cumsum(counts)
        yield first, last, np.insert(words, ends, END), np.insert(endings, ends, END), counts + 1


def _shared_class(endings: np.ndarray) -> np.ndarray:
    return (endings % np.uint64(SHARED_CLASSES)).astype(np.int32) + 1 + OWN_CLASS


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``shared`` (its shared class) and ``n`` over all rows of ``texts`` (one text column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged():
            word, shared, n = (np.concatenate(x) for x in zip(*held))
            value, first, where = np.unique(word, return_index=True, return_inverse=True)
            return value, shared[first], np.bincount(where, n).astype(np.int64)

        def passed(word, shared, n):
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(shared), pa.array(n)], ["word", "shared", "n"])

        for batch in batches:
            for _, _, words, endings, _ in _tokens(batch, 0):
                value, first, n = np.unique(words, return_index=True, return_counts=True)
                held.append((value, _shared_class(endings[first]), n))
                if sum(len(x[0]) for x in held) > 2 * HELD_WORDS:
                    held = [merged()]
                    if len(held[0][0]) > HELD_WORDS:
                        yield passed(*held.pop())
        if held:
            yield passed(*merged())

    return texts.mapInArrow(count, "word long, shared int, n long").groupBy("word").agg(F.max("shared").alias("shared"), F.sum("n").alias("n"))


def _classes(words: np.ndarray, endings: np.ndarray, listed: Words) -> tuple[np.ndarray, np.ndarray]:
    """Class and listed count (0: not listed) of each token."""
    if not len(listed.word):
        return np.where(words == END, 0, _shared_class(endings)), np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(listed.word, words), len(listed.word) - 1)
    found = listed.word[at] == words
    own = np.where(found, listed.own[at], -1)
    kind = np.where(own >= 0, own, _shared_class(endings))
    kind[words == END] = 0
    return kind, np.where(found, listed.count[at], 0)


def _side_by_side(kinds: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of texts of like length: classes of all first tokens, then of all second ones and so on, and how many
    there are of each."""
    order = np.argsort(-counts, kind="stable")
    begin, size = (np.cumsum(counts) - counts)[order], counts[order]
    group = (np.cumsum(size) - 1) // SIDE_BY_SIDE
    cuts = np.flatnonzero(np.diff(group)) + 1
    for begin, size in zip(np.split(begin, cuts), np.split(size, cuts)):
        active = np.searchsorted(-size, -np.arange(int(size[0])), "left")
        yield np.concatenate([kinds[begin[:n] + t] for t, n in enumerate(active)]), active


def class_sequences(texts: DataFrame, listed: Words) -> DataFrame:
    """The classes of all rows of ``texts`` (one text column) as _side_by_side has them: ``kinds``, ``active``."""
    sent = texts.sparkSession.sparkContext.broadcast(listed)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def passed():
            for kinds, active in _side_by_side(*(np.concatenate(x) for x in zip(*held))):
                yield pa.RecordBatch.from_arrays([pa.array([kinds.tobytes()]), pa.array([active.astype(np.int32).tobytes()])], ["kinds", "active"])

        for batch in batches:
            for _, _, words, endings, counts in _tokens(batch, 0):
                if held and sum(len(x[0]) for x in held) + len(words) > HELD_TOKENS:
                    yield from passed()
                    held = []
                held.append((_classes(words, endings, sent.value)[0].astype(np.int16), counts))
        if held:
            yield from passed()

    return texts.mapInArrow(classify, "kinds binary, active binary")


def _expected(kinds: np.ndarray, active: np.ndarray, model: Model, usual: np.ndarray) -> np.ndarray:
    """Likelihood in bits, and expected starts, moves and emissions, as one vector, by the forward-backward recursion.

    Emissions are taken relative to ``usual``, which keeps them near 1; so is the likelihood.
    """
    states = len(model.start)
    move, ones = model.move.astype(np.float32), np.ones((states, states), np.float32)
    seen = np.take(np.ascontiguousarray((model.emit / usual).T, np.float32), kinds, axis=0)
    share, scale = np.empty_like(seen), np.empty(len(kinds), np.float32)
    ends = np.cumsum(active).tolist()
    steps = list(zip([0, *ends], ends))
    before = None
    for first, last in steps:
        now = share[first:last]
        if before is None:
            now[:] = model.start
        else:
            np.matmul(before[:last - first], move, out=now)
        now *= seen[first:last]
        total = now @ ones  # the sum of each row, in every column
        scale[first:last] = total[:, 0]
        now /= total
        seen[first:last] /= total
        before = now
    moves, back, ahead = np.zeros((states, states)), np.ones((active[0], states), np.float32), seen[:0]
    for k, (first, last) in enumerate(reversed(steps)):
        now = share[first:last]
        moves += now[:len(ahead)].T @ ahead
        np.matmul(ahead, move.T, out=back[:len(ahead)])
        if k % 64 == 0:  # rounding errors would add up over a long text
            back[:last - first] /= (now * back[:last - first]) @ ones
        ahead = back[:last - first] * seen[first:last]
        now *= back[:last - first]
    emitted = [np.bincount(kinds, share[:, s], minlength=len(usual)) for s in range(states)]
    return np.concatenate(([np.log2(scale).sum(dtype=float)], share[:active[0]].sum(0, dtype=float), (model.move * moves).ravel(), *emitted))


def _estimate(expected: np.ndarray, usual: np.ndarray, states: int) -> Model:
    """Parameters from expected counts; ``usual`` (class shares of the corpus) smooths the emissions."""
    starts, moves, emitted = np.split(expected, [states, states + states * states])
    starts, moves, emitted = starts + 1, moves.reshape(states, states) + 1, emitted.reshape(states, -1) + 20 * usual
    return Model(starts / starts.sum(), moves / moves.sum(1, keepdims=True), emitted / emitted.sum(1, keepdims=True))


def train(texts: DataFrame, listed: Words, usual: np.ndarray, states: int = STATES) -> Model:
    """Baum-Welch over all rows of ``texts`` (one text column), from random parameters until the likelihood settles."""
    sequences = materialize(class_sequences(texts, listed))
    random = np.random.default_rng(1)
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                  usual * random.uniform(0.5, 1.5, (states, len(usual))))
    likelihood, gain, least = -np.inf, np.inf, 0.0
    while gain > least:

        def expect(batches: Iterator[pa.RecordBatch], now: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + states + states * states + states * CLASSES)
            for batch in batches:
                for kinds, active in zip(*batch.columns):
                    total += _expected(np.frombuffer(kinds.as_buffer(), np.int16), np.frombuffer(active.as_buffer(), np.int32), now, usual)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "n"])

        total = np.zeros(1 + states + states * states + states * CLASSES)
        for at, n in sequences.mapInArrow(expect, "at long, n double").groupBy("at").agg(F.sum("n")).collect():
            total[at] = n
        model = _estimate(total[1:], usual, states)
        gain, likelihood = total[0] - likelihood, total[0]
        least = LEAST_GAIN * total[1 + states + states * states:].sum()
    return model


def _log_likelihood(kinds: np.ndarray, counts: np.ndarray, model: Model) -> np.ndarray:
    """log10 P(class sequence) of each text by the scaled forward recursion over its whole length."""
    order = np.argsort(-counts, kind="stable")
    begin, size = (np.cumsum(counts) - counts)[order], counts[order]
    out, emit = np.zeros(len(counts)), model.emit.T
    active = np.searchsorted(-size, -np.arange(int(size[0]) if len(size) else 0), "left")
    now = np.zeros((0, len(model.start)))
    for t, n in enumerate(active):
        now = emit[kinds[begin[:n] + t]] * (model.start if t == 0 else now[:n] @ model.move)
        scale = now.sum(1)
        now /= scale[:, None]
        out[:n] += np.log10(scale)
    back = np.empty(len(counts))
    back[order] = out
    return back


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", states: int = STATES) -> DataFrame:
    """Score every text by a model of the texts for which ``held_out`` is false.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigrams with add-one smoothing) and ``score``, both as log10 of the text's
    probability.  A null text counts as empty and has only its end.  Repeated rows are scored one by one, and a
    null id or a null ``held_out`` takes part (null: not held out).  Without training texts every token is unseen.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = docs.filter("not held_out").select("text")
    vocabulary = materialize(count_words(texts))
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(vocabulary, LISTED_WORDS, "word").toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    end = np.array([END]).view(np.int64)[0]
    own = np.where(np.arange(len(top)) < OWN_CLASS, np.arange(1, len(top) + 1), -1)
    own[top["word"].to_numpy() == end] = 0
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    listed = Words(word[order], top["n"].to_numpy(np.int64)[order], own[order])
    # tokens and words of each class
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for kind, n, words in vocabulary.groupBy("shared").agg(F.sum("n"), F.count("*")).collect():
        tokens[kind], kinds[kind] = n, words
    single = own >= 0
    np.subtract.at(tokens, top["shared"].to_numpy(np.int64)[single], top["n"].to_numpy()[single])
    np.subtract.at(kinds, top["shared"].to_numpy(np.int64)[single], 1)
    tokens[own[single]] = top["n"].to_numpy()[single]
    usual = (tokens + 1) / (tokens + 1).sum()
    size = np.log10(tokens + kinds + 1)
    size[:1 + OWN_CLASS] = 0
    model = train(texts, listed, usual, states)
    sent = docs.sparkSession.sparkContext.broadcast((listed, model, size))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, model, size = sent.value
        for batch in batches:
            kinds, counts, known, base, inner, rest, rests = [], [], [], [], [], [], []
            for _, _, words, endings, n in _tokens(batch, 2):
                kind, count = _classes(words, endings, listed)
                begin = np.cumsum(n) - n
                logs = np.log10(count + 1)
                kinds.append(kind.astype(np.int16))
                counts.append(n)
                known.append(np.add.reduceat((count > 0).astype(np.int64), begin))
                base.append(np.add.reduceat(logs, begin))
                inner.append(np.add.reduceat(np.where(kind > OWN_CLASS, logs, 0) - size[kind], begin))
                rest.append(words[count == 0])
                rests.append(np.add.reduceat((count == 0).astype(np.int64), begin))
            if not counts:
                continue
            counts = np.concatenate(counts)
            ends = np.concatenate(([0], np.cumsum(np.concatenate(rests))))
            likely = _log_likelihood(np.concatenate(kinds), counts, model)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(counts), pa.array(np.concatenate(known)),
                pa.array(np.concatenate(base)), pa.array(likely + np.concatenate(inner)),
                pa.LargeListArray.from_arrays(ends, np.concatenate(rest).view(np.int64)).cast(pa.list_(pa.int64())),
            ], ["id", "held_out", "n_tokens", "known", "base", "score", "rest"])

    kind = docs.schema["id"].dataType.simpleString()
    scored = materialize(docs.select("id", "held_out", "text").mapInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, known long, base double, score double, rest array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    rest = (
        scored.select("row", F.explode("rest").alias("word")).join(vocabulary.select("word", "n"), "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )


def run_hidden_markov_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document; a seventh of them, chosen by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents", ["doc_id", "text"]), held_out)
