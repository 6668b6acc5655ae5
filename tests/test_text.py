"""Word splitting, stop words and Snowball stems against a plain Python version, plus search behaviour."""

import os

import pytest
from pyspark.sql import functions as F

from plain_text import split_words, stem
from staylens.functions.text import RUSSIAN_STOP_WORDS, add_russian_stem
from staylens.operators.text_index import analyze, query_terms, tokenize
from staylens.plans import search
from staylens.plans.collections import read_current_rooms, read_current_stays


def test_known_stems(spark):
    pairs = {
        "кровать": "крова", "кровати": "кроват", "люкс": "люкс", "люксы": "люкс", "люксов": "люкс",
        "полулюкс": "полулюкс", "общность": "общност", "ёлка": "елк", "wifi": "wifi", "42": "42",
        "красивейший": "красив", "читающий": "чита", "бегавшись": "бега", "номера": "номер",
    }
    df = spark.createDataFrame([(w,) for w in pairs], "w STRING")
    got = {r.w: r.s for r in add_russian_stem(df, "w", "s").collect()}
    assert got == pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_words_and_stems_match_plain_version(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rooms = read_current_rooms(spark, root, ["description"])
    stays = read_current_stays(spark, root, ["card"])
    texts = [r.t for r in rooms.select(F.col("description").alias("t")).filter("t is not null").collect()]
    texts += [r.t for r in stays.select(F.col("card").alias("t")).filter("t is not null").limit(2000).collect()]
    corpus = spark.createDataFrame(list(enumerate(texts)), "k INT, t STRING")
    got = {}
    for r in tokenize(corpus, "k", "t").collect():
        got.setdefault(r.k, []).append((r.pos, r.token))
    for k, text in enumerate(texts):
        expected = list(enumerate(split_words(text)))
        assert sorted(got.get(k, [])) == expected, text[:200]
    vocab = sorted({w for t in texts for w in split_words(t)})
    stems = add_russian_stem(spark.createDataFrame([(w,) for w in vocab], "w STRING"), "w", "s").collect()
    bad = [(r.w, r.s, stem(r.w)) for r in stems if r.s != stem(r.w)]
    assert not bad, bad[:20]


def test_analysis_drops_stop_words_and_keeps_repeats(spark):
    # Invented description text for the test.
    df = spark.createDataFrame([(1, "Люкс и ЛЮКС, люксы; всё для отдыха. Wi-Fi и WiFi, 3.5 м², кровать/кровати")],
                               "k INT, t STRING")
    rows = analyze(df, "k", "t").orderBy("pos").collect()
    tokens = [r.token for r in rows]
    assert "и" not in tokens and "для" not in tokens and "всё" not in tokens
    assert [r.term for r in rows if r.token in ("люкс", "люксы")] == ["люкс", "люкс", "люкс"]
    assert "3.5" in tokens and "wi" in tokens and "fi" in tokens and "wifi" in tokens
    assert {r.term for r in rows if r.token.startswith("кроват")} == {"крова", "кроват"}


def test_query_of_stop_words_matches_nothing(spark, sf001):
    assert query_terms(spark, "и в на").count() == 0
    rooms = read_current_rooms(spark, sf001, ["description", "day_price"])
    assert search.count_matching_rooms(rooms, "и в на").first()[0] == 0
    assert search.search_rooms(rooms, "и в на").count() == 0


def test_inflected_query_matches_like_base_word(spark, sf001):
    rooms = read_current_rooms(spark, sf001, ["description", "day_price"])
    a = {r.doc_id for r in search.search_rooms(rooms, "люкс").collect()}
    b = {r.doc_id for r in search.search_rooms(rooms, "ЛЮКСЫ!").collect()}
    assert a == b and a
    polu = {r.doc_id for r in search.search_rooms(rooms, "полулюкс").collect()}
    assert polu != a


def test_postings_agree_with_direct_match(spark, sf001):
    rooms = read_current_rooms(spark, sf001, ["description", "day_price"])
    from staylens.operators.text_index import build_postings, lookup_postings, match_terms

    postings = build_postings(rooms, "doc_id", "description")
    terms = query_terms(spark, "люкс кровать балкон")
    direct = {tuple(r) for r in match_terms(analyze(rooms, "doc_id", "description"), terms, "doc_id").collect()}
    via = {tuple(r) for r in lookup_postings(postings, terms, "doc_id").collect()}
    assert direct == via and direct
    # df is the number of rooms holding the term, tf the occurrences in one room.
    p = {(r.term, r.doc_id): (r.tf, r.df) for r in postings.collect()}
    per_term = {}
    for (t, d), _ in p.items():
        per_term[t] = per_term.get(t, 0) + 1
    assert all(v[1] == per_term[t] for (t, _), v in p.items())


def test_stop_list_is_the_snowball_list():
    assert len(RUSSIAN_STOP_WORDS) == 159 and len(set(RUSSIAN_STOP_WORDS)) == 159
    assert {"человек", "жизнь", "сказал", "сегодня"} <= set(RUSSIAN_STOP_WORDS)


def test_similar_by_text_brute_force(spark, sf001):
    stays = read_current_stays(spark, sf001, ["card"])
    rows = stays.filter("card is not null").select("doc_id", "card").collect()
    probe = min(r.doc_id for r in rows)
    got = search.similar_guests_by_text(stays, probe, 5).collect()
    sets = {r.doc_id: {stem(w) for w in split_words(r.card) if w.replace("ё", "е") not in RUSSIAN_STOP_WORDS}
            for r in rows}
    a = sets[probe]
    scored = sorted(
        ((-(len(a & b) / len(a | b) if a | b else 0.0), d) for d, b in sets.items() if d != probe)
    )[:5]
    assert [r.doc_id for r in got] == [d for _, d in scored]
    assert [round(r.score, 9) for r in got] == [round(-s, 9) for s, _ in scored]
    assert search.similar_guests_by_text(stays, -1, 5).count() == 0


def test_stems_match_plain_version_on_generated_words(spark):
    import random

    from staylens.functions import text as T

    # Generated words: short stems with every ending group of the algorithm appended, plus reflexive,
    # superlative and derivational tails, so rare combinations are covered as well as common ones.
    rng = random.Random(11)
    letters = "абвгдежзийклмнопрстуфхцчшщъыьэюяё"
    endings = (T.PERFECTIVE_GERUND_1 + T.PERFECTIVE_GERUND_2 + T.ADJECTIVE + T.PARTICIPLE_1 + T.PARTICIPLE_2
               + T.REFLEXIVE + T.VERB_1 + T.VERB_2 + T.NOUN + T.SUPERLATIVE + T.DERIVATIONAL + ("нн", "ь", "и", ""))
    words = set()
    while len(words) < 4000:
        base = "".join(rng.choice(letters) for _ in range(rng.randint(1, 6)))
        tail = rng.choice(endings) + (rng.choice(("", "ся", "сь", "ь", "и")) if rng.random() < 0.3 else "")
        words.add(base + tail)
    df = spark.createDataFrame([(w,) for w in sorted(words)], "w STRING")
    bad = [(r.w, r.s, stem_of) for r in add_russian_stem(df, "w", "s").collect() if r.s != (stem_of := stem(r.w))]
    assert not bad, bad[:20]


def test_words_match_plain_version_on_generated_text(spark):
    import random

    # Generated strings mixing letters, digits, underscore, a combining mark and the separators whose
    # meaning depends on their neighbours.
    rng = random.Random(5)
    alphabet = list("абвЁёЖzqZ0179_") + [".", ",", ":", "'", "’", "-", "/", " ", ";", "́", "!", "\n"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(texts)), "k INT, t STRING")
    got = {}
    for r in tokenize(df, "k", "t").collect():
        got.setdefault(r.k, []).append((r.pos, r.token))
    bad = [(t, sorted(got.get(k, [])), list(enumerate(split_words(t))))
           for k, t in enumerate(texts) if sorted(got.get(k, [])) != list(enumerate(split_words(t)))]
    assert not bad, bad[:5]
