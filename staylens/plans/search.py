"""Text search over the collections: words, stop words, stems, postings and matching queries.

Room descriptions, guest cards and booked services are analysed with the Russian chain of
``functions.text``; queries go through the same chain, so case, punctuation and inflection of a query
do not matter.  The default query «люкс» (suite) finds suites but not «полулюкс» (junior suite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.buckets import bucket_range
from staylens.operators.relational import top_k
from staylens.operators.search_index import SearchIndex, build_index, open_index
from staylens.operators.skew import frequent_keys, salted_join
from staylens.operators.text_index import (
    analyze,
    analyze_fields,
    build_postings,
    match_terms,
    query_terms,
    remove_stop_words,
    term_frequencies,
    tokenize,
    write_postings,
)
from staylens.plans.collections import read_current_rooms, read_current_stays
from staylens.session import materialize, new_run_folder, work_root
from staylens.sources.tables import read_table, table_version

DEFAULT_ROOM_QUERY = "люкс"
DEFAULT_SERVICE_QUERY = "spa"
#: Stored rows per task that analyses texts: the terms of so many are counted in memory.
ROWS_PER_TASK = 50_000


def description_words(rooms: DataFrame) -> DataFrame:
    return tokenize(rooms, "doc_id", "description")


def description_terms(rooms: DataFrame) -> DataFrame:
    """(doc_id, pos, token, term) of every non-stop word of the room descriptions."""
    return analyze(rooms, "doc_id", "description")


def matching(docs: DataFrame, field: str, query: str, index: SearchIndex | None = None) -> DataFrame:
    """(doc_id, matched): documents whose ``field`` shares an analysed term with ``query``, and how many terms.

    With an ``index`` of the field only the query is analysed, and its terms are looked up.
    """
    if index is not None:
        return index.search(query).withColumnRenamed("key", "doc_id")
    return match_terms(analyze(docs, "doc_id", field), query_terms(docs.sparkSession, query), "doc_id")


def search_rooms(rooms: DataFrame, query: str = DEFAULT_ROOM_QUERY, index: SearchIndex | None = None) -> DataFrame:
    """Rooms sharing at least one analysed term with ``query``: (doc_id, day_price, matched)."""
    hits = matching(rooms, "description", query, index)
    return rooms.select("doc_id", "day_price").join(hits, "doc_id").select("doc_id", "day_price", "matched")


def count_matching_rooms(rooms: DataFrame, query: str = DEFAULT_ROOM_QUERY, index: SearchIndex | None = None) -> DataFrame:
    """One row: the number of rooms whose description matches ``query``."""
    return matching(rooms, "description", query, index).agg(F.count(F.lit(1)).cast("bigint").alias("total_lux_rooms"))


def search_stays_by_service(stays: DataFrame, query: str = DEFAULT_SERVICE_QUERY, index: SearchIndex | None = None) -> DataFrame:
    """One row: current stays whose booked services match ``query`` after analysis."""
    text = stays.select("doc_id", F.array_join("services", " ").alias("services"))
    return matching(text, "services", query, index).agg(F.count(F.lit(1)).cast("bigint").alias("hits"))


def matching_room_arrivals_by_year(stays: DataFrame, rooms: DataFrame, query: str = DEFAULT_ROOM_QUERY,
                                   hot: DataFrame | None = None, index: SearchIndex | None = None) -> DataFrame:
    """Stays and nights per arrival year in rooms matching ``query``, empty years between as 0.

    ``hot`` lists rooms holding a large share of the stays, whose stays are matched over several tasks.
    """
    hits = matching(rooms, "description", query, index).select(F.col("doc_id").alias("_rid"))
    counted = salted_join(stays.filter(F.col("arriving_date").isNotNull()), hits, "room_id", "_rid",
                          "left_semi", hot, ["doc_id"])
    per_year = counted.groupBy(F.trunc("arriving_date", "year").alias("b")).agg(
        F.count(F.lit(1)).alias("stays"), F.coalesce(F.sum("staying_period"), F.lit(0)).alias("nights")
    )
    years = bucket_range(per_year, "b", "year")
    return years.join(F.broadcast(per_year), "b", "left").select(
        F.year("b").alias("year"), F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        F.coalesce("nights", F.lit(0)).cast("bigint").alias("nights"),
    )


def top_description_terms(rooms: DataFrame, size: int = 20) -> DataFrame:
    """Terms held by most rooms: (rank, term, df, total), ties by term in code-point order."""
    tf = term_frequencies(description_terms(rooms), "doc_id")
    per_term = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("total"))
    best = top_k(per_term, [F.col("df").desc(), F.col("term").asc()], size)
    return best.select(F.col("rank").cast("int"), "term", "df", "total")


def similar_guests_by_text(stays: DataFrame, probe_id: int, k: int = 5, index: SearchIndex | None = None) -> DataFrame:
    """The ``k`` other stays whose card term sets have the highest Jaccard similarity with the probe's.

    The probe's card is analysed and its terms are looked up in the ``index`` of the cards (made for this search if none
    is given), which also knows how many terms each card has.  An unknown probe, or one without a card, gives no rows.
    """
    spark = stays.sparkSession
    card = stays.filter((F.col("doc_id") == F.lit(probe_id)) & F.col("card").isNotNull()).select("card").first()
    if card is None:
        return spark.createDataFrame([], "doc_id BIGINT, card STRING, score DOUBLE, rank INT")
    index = index or build_index(field_texts(stays, "card"), new_run_folder(spark, "card-index"))
    terms = [row.term for row in query_terms(spark, card[0]).collect()]
    shared = index.postings(terms).groupBy("key").agg(F.count(F.lit(1)).alias("shared"))
    others = index.entries().filter(F.col("digest").isNotNull() & (F.col("key") != F.lit(probe_id))).join(shared, "key", "left")
    common = F.coalesce("shared", F.lit(0))
    union = len(terms) + F.col("terms") - common
    scored = others.select(F.col("key").alias("doc_id"), F.when(union > 0, common / union).otherwise(0.0).alias("score"))
    best = materialize(top_k(scored, [F.col("score").desc(), F.col("doc_id").asc()], k))
    found = stays.filter(F.col("doc_id").isin([row.doc_id for row in best.collect()])).select("doc_id", "card")
    return found.join(best, "doc_id").select("doc_id", "card", "score", F.col("rank").cast("int")).orderBy("rank")


# ---- stored indexes -----------------------------------------------------------------------------


def field_texts(docs: DataFrame, field: str) -> DataFrame:
    """(key, text) of one text field; booked services are joined by spaces."""
    text = F.array_join(field, " ") if field == "services" else F.col(field)
    return docs.select(F.col("doc_id").alias("key"), text.alias("text"))


def table_index(spark: SparkSession, root: str, field: str) -> SearchIndex:
    """The index of one text field of the current rooms or stays, kept in the work folder.

    It is built when first asked for and serves every later search, until the files of the table change.
    """
    table, read = ("room_docs", read_current_rooms) if field == "description" else ("stay_docs", read_current_stays)
    folder = f"{work_root(spark)}/search/{field}-{table_version(spark, root, table)}"
    return open_index(spark, folder) or build_index(field_texts(read(spark, root, [field]), field), folder)


# ---- jobs over stored tables ------------------------------------------------------------------


def run_tokenize_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return description_words(read_current_rooms(spark, root, ["description"]))


def run_remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return remove_stop_words(description_words(read_current_rooms(spark, root, ["description"])))


def run_stem_description_terms(spark: SparkSession, root: str) -> DataFrame:
    return description_terms(read_current_rooms(spark, root, ["description"])).select("doc_id", "pos", "token", "term")


def run_analyze_stay_text(spark: SparkSession, root: str) -> DataFrame:
    # many times as large as the texts, the terms would not fit into tasks that are cut by the size of their input
    tasks = max(spark.sparkContext.defaultParallelism, -(-read_table(spark, root, "stay_docs").count() // ROWS_PER_TASK))
    stays = read_current_stays(spark, root, ["card", "services"]).select("doc_id", "card", "services").repartition(tasks, "doc_id")
    return analyze_fields(stays, "doc_id", {"card": "card", "services": F.array_join("services", " ")})


def run_build_postings(spark: SparkSession, root: str) -> DataFrame:
    postings = build_postings(read_current_rooms(spark, root, ["description"]), "doc_id", "description")
    path = write_postings(postings, f"{new_run_folder(spark, 'postings')}/description")
    return spark.read.parquet(path)


def run_search_rooms(spark: SparkSession, root: str) -> DataFrame:
    return search_rooms(read_current_rooms(spark, root, ["day_price"]), index=table_index(spark, root, "description"))


def run_count_matching_rooms(spark: SparkSession, root: str) -> DataFrame:
    return count_matching_rooms(read_current_rooms(spark, root, []), index=table_index(spark, root, "description"))


def run_search_stays_by_service(spark: SparkSession, root: str) -> DataFrame:
    return search_stays_by_service(read_current_stays(spark, root, ["services"]), index=table_index(spark, root, "services"))


def run_matching_room_arrivals_by_year(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["arriving_date", "staying_period", "room_id"])
    hot = frequent_keys(read_table(spark, root, "stay_docs", ["room_id"]), "room_id")
    index = table_index(spark, root, "description")
    return matching_room_arrivals_by_year(stays, read_current_rooms(spark, root, []), hot=hot, index=index)


def run_top_description_terms(spark: SparkSession, root: str) -> DataFrame:
    return top_description_terms(read_current_rooms(spark, root, ["description"]))


def run_similar_guests_by_text(spark: SparkSession, root: str, probe_id: int | None = None, k: int = 5) -> DataFrame:
    """Without ``probe_id`` the probe is the smallest stored stay id with a card."""
    stays = read_current_stays(spark, root, ["card"])
    if probe_id is None:
        probe_id = stays.filter(F.col("card").isNotNull()).agg(F.min("doc_id")).first()[0]
    return similar_guests_by_text(stays, probe_id, k, table_index(spark, root, "card"))
