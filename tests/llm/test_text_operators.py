"""Text operators on small tables; all texts are made up for these tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import decontaminate, hidden_markov, language_id, packing, quality
from staylens.llm.frequent import most_frequent
from staylens.llm.symbols import alphanumeric, fold
from staylens.llm.words import text_buffer
from staylens.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " \n\t", "a", "A", "a b c d e f", "word " * 3000, "x" * 70_000, "\x1f é", "a b c d e f"]


def _docs(spark, texts, lang="en"):
    rows = [(k, t, lang if k % 3 else None, f"s{k % 2}" if k % 5 else None, 0) for k, t in enumerate(texts)]
    # columns with names that the operators use themselves
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("x")).withColumn("node", F.lit(1)).withColumn("row", F.lit(2))


def _sentences(count, words, seed=1):
    random.seed(seed)
    return [" ".join(random.choice(words) for _ in range(random.randint(6, 60))) for _ in range(count)]


def test_benchmark_items_are_found_with_edits_and_only_those(spark):
    item = "Where does the river that crosses the old town of Lindau reach the northern sea, and who mapped it first?"
    changed = item.replace("river", "rivers").replace("mapped", "maped").upper()
    clean = "A river crosses the town, and nobody has mapped the sea that it reaches in the north of the country."
    texts = [f"Before. {item} After.", f"é é {changed}!", clean, item[:50], f"{item}\n{item}", *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "ab")], "item_id long, text string")
    found = decontaminate.find_benchmark_text(_docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 7, 0), (1, 7, 2), (4, 7, 0), (4, 7, 0)]
    spans = {r.doc_id: texts[r.doc_id][r.start:r.end] for r in found}
    assert spans[0] == item[:-1] and spans[1] == changed[:-1]
    assert decontaminate.find_benchmark_text(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_alignment_finds_the_edit_distance():
    def distance(a, b):
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            now = [i]
            for j, y in enumerate(b, 1):
                now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (x != y)))
            row = now
        return min(row)

    random.seed(2)
    items = [np.array([random.randint(1, 4) for _ in range(random.randint(5, 30))], np.uint32) for _ in range(80)]
    texts = []
    for item in items:
        text = [9] * random.randint(0, 4) + item.tolist() + [9] * random.randint(0, 4)
        for _ in range(random.randint(0, 4)):
            k = random.randrange(len(text))
            text[k:k + 1] = random.choice([[8], [], [text[k], 7]])
        texts.append(np.array(text, np.uint32))
    found = decontaminate.align(items, texts, np.full(80, 4))
    for item, text, (start, end, edits) in zip(items, texts, found):
        want = distance(item, text)
        assert edits == want == distance(item, text[start:end]) if want <= 4 else edits > 4


def test_languages_are_told_apart(spark):
    english = _sentences(30, "the of and which with would through their being from water house".split(), 3)
    german = _sentences(30, "der die das und nicht durch würde welche wasser haus über straße".split(), 4)
    rows = [(k, t, lang) for lang, texts in (("en", english), ("de", german)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(90, "12 !?", "en"), (91, None, "de"), (92, "", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, F.col("doc_id") < 15).join(docs.select("doc_id", "lang", "text"), "doc_id").filter("doc_id between 15 and 29")
    judged = language_id.identify(docs, F.col("doc_id") < 15).collect()
    assert [r.lang_pred for r in judged[15:30] + judged[45:60]] == ["en"] * 15 + ["de"] * 15
    assert [(r.lang_pred, r.score) for r in judged[60:]] == [("und", 0)] * 3
    assert found.filter("score < 0 or score > 1").count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_copies_take_no_place_among_the_reference_texts(spark):
    texts = [f"text {chr(97 + k)}" for k in range(20)]
    rows = [("en", t) for t in texts for _ in range(language_id.REFERENCE_TEXTS)]
    found = language_id.references(spark.createDataFrame(rows, "lang string, text string"))
    assert all(t in found["en"] for t in texts)


def test_scores_are_probabilities_and_beat_single_words(spark):
    texts = _sentences(60, "red green blue one two".split(), 5) + _sentences(60, "rot grün blau eins zwei".split(), 6)
    docs = _docs(spark, texts + ODD)
    found = hidden_markov.score_texts(docs, F.col("doc_id") % 7 == 2).collect()
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in found)
    empty = next(r for r in found if r.doc_id == 120)
    assert (empty.n_tokens, empty.n_known) == (1, 1)
    assert hidden_markov.score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert {r.n_known for r in hidden_markov.score_texts(docs, F.lit(True)).collect()} == {0}


def test_scores_do_not_depend_on_the_order_of_the_texts(spark):
    texts = _sentences(1600, "red green blue one two".split(), 5) + _sentences(1600, "rot grün blau eins zwei".split(), 6)
    rows = list(enumerate(texts))
    first, second = (
        {r.doc_id: r.score for r in hidden_markov.score_texts(spark.createDataFrame(x, "doc_id long, text string"), F.lit(False)).collect()}
        for x in (rows, rows[::-1]))
    assert np.allclose([first[k] for k, _ in rows], [second[k] for k, _ in rows], rtol=1e-3)


def test_training_counts_one_start_for_each_text_and_every_move(spark):
    texts = spark.createDataFrame([("first " + "next " * 999,)], "text string")
    nothing = hidden_markov.Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    usual = np.full(hidden_markov.CLASSES, 1 / hidden_markov.CLASSES)
    model = hidden_markov.Model(np.full(2, 0.5), np.full((2, 2), 0.5), np.stack([usual, usual]))
    row = hidden_markov.class_sequences(texts, nothing).first()
    found = hidden_markov._expected(np.frombuffer(row.kinds, np.int16), np.frombuffer(row.active, np.int32), model, usual)
    assert np.isclose(found[1:3].sum(), 1) and np.isclose(found[3:7].sum(), 1000)


def test_forward_recursion_sums_over_all_paths():
    random_values = np.random.default_rng(1)
    start, move, emit = (random_values.dirichlet(np.ones(n), size) for n, size in ((2, None), (2, 2), (3, 2)))
    kinds, total = np.array([0, 2, 1]), 0
    for a in range(2):
        for b in range(2):
            for c in range(2):
                total += start[a] * emit[a, 0] * move[a, b] * emit[b, 2] * move[b, c] * emit[c, 1]
    model = hidden_markov.Model(start, move, emit)
    assert np.isclose(hidden_markov._log_likelihood(kinds, np.array([3]), model)[0], np.log10(total))


def test_packed_pieces_give_every_document_back(spark):
    from tokenizers import Tokenizer

    texts = _sentences(300, "to be or not , 'tis it's 123 über \n\n  two".split(" "), 7) + ODD + ["ab  cd\n\n\n ef  ", "nb  sp   x", "<|endoftext|>"]
    rows = packing.pack_documents(_docs(spark, texts), packing.default_tokenizer(), window=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for key, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in pieces for x in r.ids] == want
        assert all(r.doc_tokens == len(want) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sum(n < 64 for n in filled.values()) <= spark.sparkContext.defaultParallelism


def test_quality_learns_from_texts_and_sites(spark):
    good = _sentences(200, "the old house stands near a quiet river and its garden".split(), 8)
    bad = [" ".join(f"{w}!!!" for w in t.split()) for t in good[:100]]
    rows = [(k, t, "en", "good" if k < 200 else "bad", 0) for k, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows + [(900 + k, t, None, None, 0) for k, t in enumerate(ODD)], SCHEMA)
    labelled = docs.filter("doc_id % 2 = 0 and doc_id < 300").select("text", (F.col("doc_id") < 200).alias("good"))
    judged = {r.doc_id: r for r in quality.judge(docs, labelled).collect()}
    assert len(judged) == 300 + len(ODD)
    assert all(judged[k].keep == (k < 200) for k in range(300))
    assert judged[1].site_rate > judged[201].site_rate
    assert all(r.keep for r in quality.judge(docs, labelled.limit(0)).collect())


def test_benchmark_items_of_every_length_are_found_with_their_edits():
    """Every edit that an item's length allows is found wherever it falls."""
    rng = np.random.default_rng(4)
    for size in range(decontaminate.Q, 40):
        allowed = max(min(size // decontaminate.CHARS_PER_EDIT, size // decontaminate.Q - 1), 0)
        for _ in range(20):
            item = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), size))
            changed = list(item)
            for at in rng.choice(size, allowed, replace=False):
                changed[at] = "7"
            text = "1234567890 " + "".join(changed) + " 0987654321"
            data, offsets = text_buffer(pa.array([text]))
            symbols, bounds, _ = fold(data, offsets, alphanumeric())
            assert decontaminate.search(symbols, bounds, decontaminate.index_items([item])), (item, text)


def test_languages_with_only_long_texts_and_rare_letters(spark):
    # made-up texts: words drawn from two ranges of Chinese and Korean letters, each text longer than a passage
    rng = np.random.default_rng(6)
    rows = []
    for lang, first in (("zh", 0x4E00), ("ko", 0xAC00)):
        words = ["".join(chr(first + c) for c in rng.integers(0, 900, 2)) for _ in range(1500)]
        rows += [(len(rows) + k, " ".join(rng.choice(words, 4000)), lang, "s", 0) for k in range(8)]
        rows += [(len(rows) + k, " ".join(rng.choice(words, 12)), lang, "s", 0) for k in range(8)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, F.length("text") > 7500).collect()}
    assert found == {r[0]: r[2] for r in rows}


def test_phrases_are_counted_like_by_a_plain_parser():
    reference, texts = "abracadabra bananas and cabs", ["abra and bananas", "zebra", "", "abracadabra bananas", "cab " * 400]
    data, offsets = text_buffer(pa.array([reference, *texts]))
    letters = np.where(alphanumeric() > 0, alphanumeric() % 97 + 2, 0)
    symbols, bounds, _ = fold(data, offsets, letters)
    rows = ["".join(map(chr, symbols[a:b])) for a, b in zip(bounds, bounds[1:])]
    table = language_id.suffix_automaton(symbols[:bounds[1]], int(letters.max()) + 1)
    got = language_id.count_phrases(symbols[bounds[1]:], bounds[1:] - bounds[1], table.ravel(), np.array([0]), table.shape[1])[:, 0]
    want = []
    for text in rows[1:]:
        phrases = 0
        for begin in range(0, len(text), language_id.PIECE):
            piece, at = text[begin:begin + language_id.PIECE], 0
            while at < len(piece):
                size = next((n for n in range(len(piece) - at, 0, -1) if piece[at:at + n] in rows[0]), 1)
                at, phrases = at + size, phrases + 1
        want.append(phrases)
    assert got.tolist() == want


def test_short_known_texts_stay(spark):
    texts = _sentences(80, "the old house of a friend stands no more than it is".split(), 9)
    docs = _docs(spark, [*texts, "of", "no", "Q7x", "??"])
    kept = {r.doc_id for r in language_id.keep_known_languages(spark, docs, "").collect()}
    assert kept >= set(range(82)) and 83 not in kept


def test_counts_within_the_bound(spark):
    counts = spark.createDataFrame([(k, 1 + 1000 // (k + 1)) for k in range(5000)], "word LONG, n LONG")
    counts = materialize(counts)
    found = {r.word for r in most_frequent(counts, 600, "word").collect()}
    assert 500 < len(found) < 720 and found >= set(range(300))
    assert most_frequent(counts, 5000, "word").count() == 5000
    assert most_frequent(counts.limit(0), 5, "word").count() == 0
