"""Text analysis over corpus tables, term postings and term matching.

A corpus is a DataFrame with a key column and text columns.  Analysis turns it into one row per word
occurrence, then per (key, term) with its frequency.  Postings are the inverted index as a plain table,
stored partitioned and sorted by term so a lookup of a few terms reads few row groups.  A free-text
query goes through the very same analysis as a one-row DataFrame; its few terms are broadcast to the
matching join (their number is bounded by the query's length, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.text import RUSSIAN_STOP_WORDS, add_russian_stem, is_stop_word, words
from staylens.operators.skew import frequent_keys, salted_join
from staylens.session import materialize


def tokenize(df: DataFrame, key: str, field: str, carry: list[str] | None = None) -> DataFrame:
    """(key, pos, token): every lower-cased word occurrence of ``field``, 0-based position, repeats kept.

    ``carry`` names columns copied onto every word row (to avoid joining them back later).
    """
    return df.select(key, *(carry or []), F.posexplode(words(field)).alias("pos", "token"))


def remove_stop_words(tokens: DataFrame, stop_words=RUSSIAN_STOP_WORDS, fold: bool = False) -> DataFrame:
    """Drop the words on the list; positions keep their value from before removal.

    With ``fold``, as for searching, «ё» counts as «е», so «всё» goes with «все».
    """
    return tokens.filter(~is_stop_word(F.col("token"), stop_words, fold))


def stem_tokens(tokens: DataFrame) -> DataFrame:
    """Add ``term``: the Snowball Russian stem of each token."""
    return add_russian_stem(tokens, "token", "term")


def analyze(df: DataFrame, key: str, field: str, stop_words=RUSSIAN_STOP_WORDS, carry: list[str] | None = None) -> DataFrame:
    """(key, pos, token, term) for the non-stop words of ``field`` (plus ``carry`` columns)."""
    return stem_tokens(remove_stop_words(tokenize(df, key, field, carry), stop_words, fold=True))


def term_frequencies(analyzed: DataFrame, key: str) -> DataFrame:
    """(key, term, tf): occurrences of each term per key."""
    return analyzed.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def analyze_fields(df: DataFrame, key: str, fields: dict[str, str | F.Column], stop_words=RUSSIAN_STOP_WORDS) -> DataFrame:
    """(key, field, term, tf) for several text fields, from one pass over ``df``; array fields should be joined to text first."""
    texts = [F.struct(F.lit(name).alias("field"), (F.col(text) if isinstance(text, str) else text).alias("_text")) for name, text in fields.items()]
    rows = df.select(key, F.explode(F.array(*texts)).alias("_field")).select(key, "_field.*")
    found = analyze(rows, key, "_text", stop_words, ["field"]).groupBy(key, "field", "term").agg(F.count(F.lit(1)).alias("tf"))
    return found.select(key, "field", "term", "tf")


def build_postings(df: DataFrame, key: str, field: str, stop_words=RUSSIAN_STOP_WORDS) -> DataFrame:
    """(term, key, tf, df): each term's documents with in-document and document frequencies.

    Term frequencies are computed once; document frequency is a per-term aggregate joined back, with
    terms held by a large share of the rows spread over several tasks.
    """
    tf = materialize(term_frequencies(analyze(df, key, field, stop_words), key))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).withColumnRenamed("term", "_df_term")
    hot = frequent_keys(tf, "term")
    joined = salted_join(tf, dfreq, "term", "_df_term", "inner", hot, [key])
    return joined.select("term", key, "tf", "df")


def write_postings(postings: DataFrame, path: str, split_rows: int = 1_000_000) -> str:
    """Store postings sorted by term, a term's rows together unless it has more than ``split_rows``.

    Row-group statistics then let a lookup of a few terms skip almost every row group, without the
    sampling pass a global sort would need.  The document frequency tells how many tasks share a frequent term.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("df") / split_rows))
    postings.repartition("term", F.pmod(F.xxhash64(*postings.columns), parts)).sortWithinPartitions("term").write.mode("overwrite").parquet(path)
    return path


def query_terms(spark: SparkSession, query: str, stop_words=RUSSIAN_STOP_WORDS) -> DataFrame:
    """Distinct terms of a free-text query under the same analysis as the documents."""
    one = spark.createDataFrame([(0, query)], "qid INT, text STRING")
    return analyze(one, "qid", "text", stop_words).select("term").distinct()


def match_terms(doc_terms: DataFrame, terms: DataFrame, key: str, carry: list[str] | None = None) -> DataFrame:
    """(key, matched): documents sharing at least one of ``terms``, with the number of distinct shared terms.

    The query terms are few (bounded by the query's length), so they are broadcast.
    """
    carry = carry or []
    shared = doc_terms.select(key, *carry, "term").join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
    return shared.groupBy(key, *carry).agg(F.countDistinct("term").alias("matched"))


def lookup_postings(postings: DataFrame, terms: DataFrame, key: str) -> DataFrame:
    """The same match served from stored postings: (key, matched)."""
    return match_terms(postings, terms, key)


def match_text(df: DataFrame, key: str, field: str, query: str, stop_words=RUSSIAN_STOP_WORDS,
               postings: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``field`` shares an analysed term with ``query``, with ``matched`` terms.

    With stored ``postings`` (term, key, ...) the match is a lookup in them instead of a fresh analysis.
    A query without terms (only stop words or punctuation) matches nothing.
    """
    terms = query_terms(df.sparkSession, query, stop_words)
    doc_terms = postings if postings is not None else analyze(df, key, field, stop_words)
    return df.join(match_terms(doc_terms, terms, key), key, "inner")
