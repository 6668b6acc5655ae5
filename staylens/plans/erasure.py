"""Erase one person from every store that is made from the stay collection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.components import connected_components
from staylens.operators.skew import frequent_keys
from staylens.plans.collections import current_stays, read_current_rooms
from staylens.plans.graph import build_stay_graph, lived_edges
from staylens.plans.guests import passport_number
from staylens.plans.star import export_star_schema, star_tables
from staylens.session import materialize, new_run_folder
from staylens.sources import collections as store
from staylens.sources.tables import read_table


def person_keys(rows: DataFrame, client_id: int | None) -> tuple[DataFrame, DataFrame]:
    """Guest ids and passports of the person with one guest id, found through any chain of ``rows``.

    ``rows`` has ``client_id`` and ``passport``.  Each passport links its guest ids to the smallest of them, so only
    guests registered more than once give edges.
    """
    pairs = materialize(rows.select("client_id", "passport").distinct())
    linked = pairs.dropna()
    least = linked.groupBy("passport").agg(F.min("client_id").alias("b"))
    roots = connected_components(linked.join(least, "passport").select(F.col("client_id").alias("a"), "b"))
    above = roots.filter(F.col("node") == F.lit(client_id)).first()
    root = F.lit(above.root if above else client_id).cast("bigint")
    guests = roots.filter(F.col("root") == root).select(F.col("node").alias("client_id")) \
        .unionAll(rows.sparkSession.range(1).select(root.alias("client_id")))
    guests = materialize(guests)
    passports = pairs.join(guests, "client_id", "left_semi").select("passport").dropna().distinct()
    return guests, materialize(passports)


def erase_guest(versions: DataFrame, rooms: DataFrame, vectors: DataFrame, client_id: int | None, out: str) -> DataFrame:
    """Write documents, star schema, graph and vector table under ``out`` without the person who has ``client_id``.

    ``versions`` are all stored versions of the stays, ``rooms`` the current rooms.  A stay goes with all its versions
    if any of them names one of the person's guest ids or passports; a vector row goes with its stay or its passport.
    Returns ``store``, ``name``, and the rows ``erased`` and ``kept``.  An unknown or null guest id erases nothing.
    """
    spark = versions.sparkSession
    rows = materialize(versions.select("doc_id", "client_id", passport_number("card").alias("passport")))
    guests, passports = person_keys(rows, client_id)
    named = rows.join(guests, "client_id", "left_semi").select("doc_id") \
        .unionAll(rows.join(passports, "passport", "left_semi").select("doc_id"))
    erased = materialize(named.distinct())

    store.recreate_collection(versions.join(erased, "doc_id", "left_anti"), f"{out}/documents", "clients")
    documents = store.scan_collection(spark, f"{out}/documents", "clients")
    others = vectors.withColumn("passport", passport_number("card")).join(erased, "doc_id", "left_anti")
    store.recreate_collection(others.join(passports, "passport", "left_anti").select(vectors.columns), f"{out}/vectors", "clients")
    left = materialize(current_stays(documents))
    rooms = materialize(rooms)
    star = export_star_schema(left, rooms, f"{out}/star")
    graph = build_stay_graph(left, rooms, f"{out}/graph", frequent_keys(left, "room_id"))

    gone_versions = versions.join(erased, "doc_id", "left_semi")
    gone = materialize(current_stays(gone_versions))
    gone_star = star_tables(gone, rooms)
    kept_vectors = store.scan_collection(spark, f"{out}/vectors", "clients")
    counts = [
        ("documents", "clients", gone_versions.count(), documents),
        ("star", "client", gone_star["client"].count(), star["client"]),
        ("star", "living", gone_star["living"].count(), star["living"]),
        ("graph", "Client", gone.count(), graph["vertices"].filter("label = 'Client'")),
        ("graph", "Lived", lived_edges(gone, rooms).count(), graph["edges"].filter("type = 'Lived'")),
        ("vectors", "clients", vectors.count() - kept_vectors.count(), kept_vectors),
    ]
    return reduce(DataFrame.unionAll, [
        kept.agg(F.count(F.lit(1)).alias("kept")).select(
            F.lit(kind).alias("store"), F.lit(name).alias("name"), F.lit(number).cast("bigint").alias("erased"), "kept")
        for kind, name, number, kept in counts
    ])


def run_erase_guest(spark: SparkSession, root: str, client_id: int | None = None) -> DataFrame:
    """Without ``client_id`` the guest with the smallest id is erased; the given tables stay as they are."""
    versions = read_table(spark, root, "stay_docs")
    if client_id is None:
        client_id = versions.agg(F.min("client_id")).first()[0]
    return erase_guest(versions, read_current_rooms(spark, root), read_table(spark, root, "stay_vectors"), client_id,
                       new_run_folder(spark, "erase"))
