"""Star schema over the current collections: room and client dimensions, the living fact, popularity.

Room popularity counts stays per room before joining, so the join sees one row per room and a room
holding a large share of the stays costs nothing extra.  Ranks over whole results use the distributed
numbering in ``operators.ranking``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.scalar import flatten_newlines, stay_cost, stringify_array
from staylens.operators.ranking import number_rows
from staylens.operators.relational import grouped_count, join_dimension, sql_over_views
from staylens.operators.skew import frequent_keys, salted_join
from staylens.operators.validation import raise_if_any
from staylens.plans.collections import CURRENT_CTES, read_current_rooms, read_current_stays
from staylens.session import materialize, new_run_folder
from staylens.sources import csv as csv_io
from staylens.sources.tables import read_table

ROOM_DIM_FIELDS = ["description", "day_price"]
FACT_FIELDS = ["client_id", "card", "arriving_date", "staying_period", "services", "room_id"]

ROOM_SCHEMA_DDL = "Id BIGINT, Description STRING, Day_price INT"
CLIENT_SCHEMA_DDL = "Id BIGINT, Card STRING"
LIVING_SCHEMA_DDL = (
    "Id BIGINT, Client_id BIGINT, Room_id BIGINT, Arriving_date DATE, Staying_period INT, Services STRING"
)


def _all_present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _null_fields(docs: DataFrame, collection: str, fields: list[str]) -> DataFrame:
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]))
    return docs.select(F.lit(collection).alias("collection"), "doc_id", F.explode(missing).alias("field"))


def room_rejects(rooms: DataFrame) -> DataFrame:
    """(collection, doc_id, field): every null that keeps a current room out of the star schema."""
    return _null_fields(rooms, "room", ROOM_DIM_FIELDS)


def stay_rejects(stays: DataFrame) -> DataFrame:
    """(collection, doc_id, field): every null that keeps a current stay out of the star schema."""
    return _null_fields(stays, "clients", FACT_FIELDS)


def room_dimension(rooms: DataFrame) -> DataFrame:
    """(Id, one-line Description, Day_price) per current room with both fields present."""
    return rooms.filter(_all_present(ROOM_DIM_FIELDS)).select(
        F.col("doc_id").alias("Id"), flatten_newlines("description").alias("Description"),
        F.col("day_price").alias("Day_price"),
    )


def room_history(versions: DataFrame) -> DataFrame:
    """Room dimension with history: one row per period in which a room kept its description and price.

    ``versions`` are all stored versions of the rooms.  Periods of a room are numbered from 1 and follow each other
    without gaps; the current one has no ``valid_to``.  Nulls are kept.  Versions stored at the same time are ordered
    by their values, as for the current rooms.
    """
    room = Window.partitionBy("doc_id").orderBy("loaded_at", *ROOM_DIM_FIELDS)
    kept = F.lit(True)
    for name in ROOM_DIM_FIELDS:
        kept = kept & F.col(name).eqNullSafe(F.lag(name).over(room))
    distinct = versions.select("doc_id", *ROOM_DIM_FIELDS, "loaded_at").distinct()
    starts = distinct.withColumn("_same", kept & (F.row_number().over(room) > 1)).filter("not _same")
    return starts.select(
        F.col("doc_id").alias("Id"), F.row_number().over(room).alias("version"), flatten_newlines("description").alias("Description"),
        F.col("day_price").alias("Day_price"), F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(room).alias("valid_to"),
    )


def client_dimension(stays: DataFrame) -> DataFrame:
    """(stay_id, Id = guest, one-line Card) per current stay; a returning guest appears once per stay."""
    return stays.filter(_all_present(["client_id", "card"])).select(
        F.col("doc_id").alias("stay_id"), F.col("client_id").alias("Id"), flatten_newlines("card").alias("Card")
    )


def client_dimension_distinct(stays: DataFrame) -> DataFrame:
    """Distinct (guest, one-line card) pairs with the number of current stays giving each."""
    dim = client_dimension(stays)
    return dim.groupBy("Id", "Card").agg(F.count(F.lit(1)).alias("stays"))


def _fact_columns() -> list[F.Column]:
    return [
        F.col("doc_id").alias("Id"), F.col("client_id").alias("Client_id"), F.col("room_id").alias("Room_id"),
        F.col("arriving_date").alias("Arriving_date"), F.col("staying_period").alias("Staying_period"),
        stringify_array("services").alias("Services"),
    ]


def stay_fact(stays: DataFrame) -> DataFrame:
    """Living fact: one row per current stay with every field present; services written as ``[a, b]``."""
    return stays.filter(_all_present(FACT_FIELDS)).select(*_fact_columns())


def write_stay_fact(stays: DataFrame, out: str) -> DataFrame:
    """Store the fact rows under ``out`` and the nulls of all other stays as ``out/rejects``; returns the stored facts.

    Both come from one pass over ``stays``: every stay is written once, apart by whether it is complete.  Cards are
    checked but not stored.
    """
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FACT_FIELDS]))
    rows = stays.select(*_fact_columns(), missing.alias("missing")).withColumn("complete", F.size("missing") == 0)
    rows.write.partitionBy("complete").parquet(f"{out}/checked")
    stored = stays.sparkSession.read.schema(rows.schema).parquet(f"{out}/checked")
    rejects = stored.filter("not complete").select(F.lit("clients").alias("collection"), F.col("Id").alias("doc_id"), F.explode("missing").alias("field"))
    rejects.write.parquet(f"{out}/rejects")
    return stored.filter("complete").drop("missing", "complete")


def room_popularity(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stays per existing room with description and price, ranked by stays then room id."""
    per_room = grouped_count(stays.filter(F.col("room_id").isNotNull()), ["room_id"], name="total_stays")
    joined = join_dimension(per_room, rooms, "room_id", "doc_id")
    shaped = joined.select(
        F.col("room_id").alias("Room_id"), flatten_newlines("description").alias("Description"),
        F.col("day_price").alias("Day_price"), "total_stays",
    )
    return number_rows(shaped, [F.col("total_stays").desc(), F.col("Room_id").asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


def room_popularity_by_year(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Stays per (arrival year, existing room), ranked within each year by stays then room id."""
    per = grouped_count(
        stays.filter(F.col("arriving_date").isNotNull() & F.col("room_id").isNotNull())
        .select(F.year("arriving_date").alias("year"), "room_id"),
        ["year", "room_id"], name="total_stays",
    )
    joined = join_dimension(per, rooms, "room_id", "doc_id")
    shaped = joined.select(
        "year", F.col("room_id").alias("Room_id"), flatten_newlines("description").alias("Description"),
        F.col("day_price").alias("Day_price"), "total_stays",
    )
    ranked = number_rows(shaped, [F.col("total_stays").desc(), F.col("Room_id").asc()], group=["year"])
    return ranked.select("year", "Room_id", "Description", "Day_price", "total_stays", F.col("rank").cast("int"))


def stays_with_rooms(stays: DataFrame, rooms: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each current stay whose room exists, with the room's price and the stay's cost.

    ``hot`` (rooms holding a large share of the stays) spreads those rooms' stays over several tasks.
    """
    joined = salted_join(stays, rooms.select("doc_id", "day_price"), "room_id", "doc_id", "inner", hot, ["doc_id"])
    return joined.select(
        F.col("doc_id").alias("stay_id"), "client_id", "room_id", "arriving_date", "staying_period", "day_price",
        stay_cost("staying_period", "day_price").alias("cost"),
    )


def room_class(description) -> F.Column:
    """First word of the description's first line, trimmed and lower-cased."""
    first_line = F.split(description, "\n", 2).getItem(0)
    trimmed = F.regexp_replace(first_line, r"^\s+", "")
    word = F.regexp_extract(trimmed, r"^(\S+)", 1)
    return F.when(description.isNotNull(), F.lower(word))


def room_class_popularity(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Rooms, stays and nights per room class (first word of the description)."""
    per_room = stays.filter(F.col("room_id").isNotNull()).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("_stays"), F.sum("staying_period").alias("_nights")
    )
    classes = rooms.select("doc_id", room_class(F.col("description")).alias("room_class"))
    joined = join_dimension(per_room, classes, "room_id", "doc_id")
    return joined.groupBy("room_class").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.sum("_stays").cast("bigint").alias("stays"),
        F.coalesce(F.sum("_nights"), F.lit(0)).cast("bigint").alias("nights"),
    )


def guest_spend(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Spend per guest over stays whose room exists: nights times day price, summed, ranked by spend.

    Nights are summed per (guest, room) before the join, so the join sees one row per pair and a room or
    guest holding a large share of the stays stays cheap.
    """
    per_pair = stays.filter(F.col("client_id").isNotNull() & F.col("staying_period").isNotNull()).groupBy(
        "client_id", "room_id"
    ).agg(F.count(F.lit(1)).alias("_stays"), F.sum("staying_period").alias("_nights"))
    priced = join_dimension(per_pair, rooms.filter(F.col("day_price").isNotNull()).select("doc_id", "day_price"),
                            "room_id", "doc_id")
    per_guest = priced.groupBy("client_id").agg(
        F.sum("_stays").cast("bigint").alias("stays"), F.sum("_nights").cast("bigint").alias("nights"),
        F.sum(stay_cost("_nights", "day_price")).cast("bigint").alias("spend"),
    )
    ranked = number_rows(per_guest, [F.col("spend").desc(), F.col("client_id").asc()])
    return ranked.select("client_id", "stays", "nights", "spend", F.col("rank").cast("int"))


def room_occupancy_by_month(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Nights booked per existing room and calendar month, against the days of the month.

    A stay is split over the months its nights fall in (night d is the night starting on day d), so a
    stay from 30 January for 3 nights gives 2 nights to January and 1 to February.
    """
    dated = stays.filter(F.col("arriving_date").isNotNull() & (F.col("staying_period") > 0) & F.col("room_id").isNotNull())
    last_night = F.date_add("arriving_date", F.col("staying_period") - 1)
    months = dated.select(
        "room_id", "arriving_date", last_night.alias("_last"),
        F.explode(F.sequence(F.trunc("arriving_date", "month"), F.trunc(last_night, "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("month"),
    )
    month_end = F.last_day("month")
    nights = F.datediff(F.least("_last", month_end), F.greatest("arriving_date", "month")) + 1
    per = months.groupBy("room_id", "month").agg(F.sum(nights).cast("bigint").alias("nights"))
    existing = rooms.select(F.col("doc_id").alias("room_id"))
    kept = per.join(existing, "room_id", "left_semi")
    days = F.dayofmonth(F.last_day("month"))
    return kept.select(
        "room_id", "month", "nights", days.alias("days"), (F.col("nights") / days).cast("double").alias("occupancy")
    )


def room_class_occupancy_by_month(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Occupancy per room class and calendar month: nights booked over (current rooms of the class x days).

    Every current room of a class counts toward its capacity, booked or not; nights come from
    ``room_occupancy_by_month`` (stays split over the months their nights fall in).
    """
    classes = rooms.select("doc_id", room_class(F.col("description")).alias("room_class"))
    per_room = room_occupancy_by_month(stays, rooms.select("doc_id")).select("room_id", "month", "nights", "days")
    booked = per_room.join(classes, per_room["room_id"] == classes["doc_id"], "inner").groupBy("room_class", "month").agg(
        F.sum("nights").cast("bigint").alias("nights"), F.first("days").alias("days")
    )
    sizes = classes.groupBy("room_class").agg(F.count(F.lit(1)).alias("rooms"))
    return booked.join(sizes, booked["room_class"].eqNullSafe(sizes["room_class"]), "inner").select(
        booked["room_class"], "month", F.col("rooms").cast("bigint").alias("rooms"), "nights", "days",
        (F.col("nights") / (F.col("rooms") * F.col("days"))).cast("double").alias("occupancy"),
    )


ROOM_POPULARITY_SQL = """
SELECT booked.Room_id, rooms.Description, rooms.Day_price, booked.total_stays
FROM (SELECT Room_id, count(*) AS total_stays FROM living GROUP BY Room_id) AS booked
JOIN rooms ON booked.Room_id = rooms.Id
"""


def star_tables(stays: DataFrame, rooms: DataFrame) -> dict[str, DataFrame]:
    """The rows of the room, client and living tables."""
    client = stays.filter(_all_present(FACT_FIELDS)).select(
        F.col("client_id").alias("Id"), flatten_newlines("card").alias("Card")
    )
    return {"room": room_dimension(rooms), "client": client, "living": stay_fact(stays)}


def write_star_schema(tables: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write each table as CSV with a header under ``out`` (overwriting); returns their paths."""
    return {name: csv_io.write_csv(table, f"{out.rstrip('/')}/{name}") for name, table in tables.items()}


def fingerprint(rows: DataFrame) -> tuple[int, int]:
    """Number of rows and sum of their hashes: equal for equal rows in any order, computed without a shuffle of rows."""
    values = [F.col(c) for c in rows.columns]
    hashed = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0))).first()
    return count, int(total)


def _match_rows(source: DataFrame, read: DataFrame) -> DataFrame:
    """How many rows each side holds and how many have no partner on the other, matched one to one."""
    both = source.withColumns({"_source": F.lit(1), "_read": F.lit(0)}).unionByName(read.withColumns({"_source": F.lit(0), "_read": F.lit(1)}))
    rows = both.groupBy(*source.columns).agg(F.sum("_source").alias("s"), F.sum("_read").alias("r"))
    totals = {"source_rows": F.col("s"), "read_rows": F.col("r"), "missing": F.greatest(F.col("s") - F.col("r"), F.lit(0)),
              "extra": F.greatest(F.col("r") - F.col("s"), F.lit(0))}
    return rows.agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(c) for c, x in totals.items()])


def compare_export(tables: dict[str, DataFrame], paths: dict[str, str]) -> DataFrame:
    """Read the written tables back as text and compare them with the rows meant to be written.

    Returns ``table_name``, ``source_rows``, ``read_rows``, ``missing`` and ``extra``, one row per table.  Tables with
    equal fingerprints are sound; only for others are the rows matched one to one.
    """
    reports = []
    for name, table in tables.items():
        source = table.select(*[F.col(c).cast("string") for c in table.columns])
        read = csv_io.read_csv(table.sparkSession, paths[name], ", ".join(f"{c} STRING" for c in table.columns))
        found = fingerprint(source)
        if found == fingerprint(read):
            size, none = F.lit(found[0]).cast("bigint"), F.lit(0).cast("bigint")
            report = table.sparkSession.range(1).select(
                size.alias("source_rows"), size.alias("read_rows"), none.alias("missing"), none.alias("extra"))
        else:
            report = _match_rows(source, read)
        reports.append(report.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, reports)


def export_star_schema(stays: DataFrame, rooms: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write room, client and living as CSV, and the nulls that kept documents out as ``rejects``, under ``out``.

    The written tables are compared with their source; a difference is an error.  Returns them read back typed.
    Both inputs are read several times, so they should be stored tables or checkpoints.
    """
    tables = star_tables(stays, rooms)
    paths = write_star_schema(tables, out)
    room_rejects(rooms).unionAll(stay_rejects(stays)).write.mode("overwrite").parquet(f"{out.rstrip('/')}/rejects")
    raise_if_any(compare_export(tables, paths).filter("missing > 0 or extra > 0"), "star schema export")
    schemas = {"room": ROOM_SCHEMA_DDL, "client": CLIENT_SCHEMA_DDL, "living": LIVING_SCHEMA_DDL}
    return {name: csv_io.read_csv(stays.sparkSession, paths[name], ddl) for name, ddl in schemas.items()}


def sql_room_popularity(spark: SparkSession, living_path: str, room_path: str) -> DataFrame:
    """Room popularity through SQL over the exported CSV tables read back with inferred types."""
    living = csv_io.read_csv(spark, living_path)
    rooms = csv_io.read_csv(spark, room_path)
    counted = sql_over_views(spark, ROOM_POPULARITY_SQL, living=living, rooms=rooms)
    shaped = counted.select(
        F.col("Room_id").cast("bigint").alias("Room_id"), F.col("Description").cast("string").alias("Description"),
        F.col("Day_price").cast("int").alias("Day_price"), F.col("total_stays").cast("bigint").alias("total_stays"),
    )
    return number_rows(shaped, [F.col("total_stays").desc(), F.col("Room_id").asc()]).withColumn(
        "rank", F.col("rank").cast("int")
    )


# ---- jobs over stored tables ------------------------------------------------------------------


def run_room_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The room dimension; the rooms left out are reported in a ``rejects`` table of the run's folder."""
    rooms = read_current_rooms(spark, root)
    room_rejects(rooms).write.parquet(f"{new_run_folder(spark, 'room-dimension')}/rejects")
    return room_dimension(rooms)


def run_room_history(spark: SparkSession, root: str) -> DataFrame:
    return room_history(read_table(spark, root, "room_docs"))


def run_client_dimension(spark: SparkSession, root: str) -> DataFrame:
    return client_dimension(read_current_stays(spark, root, ["client_id", "card"]))


def run_client_dimension_distinct(spark: SparkSession, root: str) -> DataFrame:
    return client_dimension_distinct(read_current_stays(spark, root, ["client_id", "card"]))


def run_stay_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as stored in the run's folder; the stays left out are reported in a ``rejects`` table beside it."""
    return write_stay_fact(read_current_stays(spark, root), new_run_folder(spark, "stay-fact"))


def run_star_schema_rejects(spark: SparkSession, root: str) -> DataFrame:
    return room_rejects(read_current_rooms(spark, root)).unionAll(stay_rejects(read_current_stays(spark, root)))


def run_room_popularity(spark: SparkSession, root: str) -> DataFrame:
    return room_popularity(read_current_stays(spark, root, ["room_id"]), read_current_rooms(spark, root))


def run_room_popularity_by_year(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["arriving_date", "room_id"])
    return room_popularity_by_year(stays, read_current_rooms(spark, root))


def run_stays_with_rooms(spark: SparkSession, root: str) -> DataFrame:
    cols = ["client_id", "arriving_date", "staying_period", "room_id"]
    hot = frequent_keys(read_table(spark, root, "stay_docs", ["room_id"]), "room_id")
    return stays_with_rooms(read_current_stays(spark, root, cols), read_current_rooms(spark, root, ["day_price"]), hot)


def run_room_class_popularity(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["staying_period", "room_id"])
    return room_class_popularity(stays, read_current_rooms(spark, root, ["description"]))


def run_guest_spend(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["client_id", "staying_period", "room_id"])
    return guest_spend(stays, read_current_rooms(spark, root, ["day_price"]))


def run_room_occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["arriving_date", "staying_period", "room_id"])
    return room_occupancy_by_month(stays, read_current_rooms(spark, root, ["doc_id"]))


def run_room_class_occupancy_by_month(spark: SparkSession, root: str) -> DataFrame:
    stays = read_current_stays(spark, root, ["arriving_date", "staying_period", "room_id"])
    return room_class_occupancy_by_month(stays, read_current_rooms(spark, root, ["description"]))


def run_export_star_schema(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "star")
    tables = export_star_schema(materialize(read_current_stays(spark, root)), materialize(read_current_rooms(spark, root)), out)
    return tables["living"]


def run_verify_star_export(spark: SparkSession, root: str) -> DataFrame:
    tables = star_tables(materialize(read_current_stays(spark, root)), materialize(read_current_rooms(spark, root)))
    return compare_export(tables, write_star_schema(tables, new_run_folder(spark, "star-check")))


def run_raw_csv_readback(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_folder(spark, "star-room")
    path = f"{out}/room"
    csv_io.write_csv(room_dimension(read_current_rooms(spark, root)), path)
    return csv_io.read_csv_raw(spark, path)


def run_star_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Client rows (cards with their newlines) written as CSV and read back with an explicit schema."""
    stays = read_current_stays(spark, root, ["client_id", "card"])
    source = stays.filter(_all_present(["client_id", "card"])).select(
        F.col("client_id").alias("Id"), F.col("card").alias("Card")
    )
    path = f"{new_run_folder(spark, 'star-client')}/client"
    csv_io.write_csv(source, path)
    return csv_io.read_csv(spark, path, CLIENT_SCHEMA_DDL)


def run_sql_room_popularity(spark: SparkSession, root: str) -> DataFrame:
    tables = star_tables(read_current_stays(spark, root), read_current_rooms(spark, root))
    paths = write_star_schema({name: tables[name] for name in ("room", "living")}, new_run_folder(spark, "star-sql"))
    return sql_room_popularity(spark, paths["living"], paths["room"])


# ---- SQL stating the same results (DuckDB dialect), used as an independent check ----------------

ROOM_DIMENSION_SQL = f"""
WITH {CURRENT_CTES}
SELECT doc_id AS Id, replace(description, chr(10), ' ') AS Description, day_price AS Day_price
FROM cr WHERE description IS NOT NULL AND day_price IS NOT NULL
"""

ROOM_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT doc_id, description, day_price, loaded_at FROM room_docs),
g AS (SELECT *, lag(doc_id) OVER w IS NULL OR description IS DISTINCT FROM lag(description) OVER w
                OR day_price IS DISTINCT FROM lag(day_price) OVER w AS begins
      FROM v WINDOW w AS (PARTITION BY doc_id ORDER BY loaded_at, description NULLS FIRST, day_price NULLS FIRST))
SELECT doc_id AS Id, (row_number() OVER w)::INT AS version, replace(description, chr(10), ' ') AS Description,
       day_price AS Day_price, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM g WHERE begins WINDOW w AS (PARTITION BY doc_id ORDER BY loaded_at, description NULLS FIRST, day_price NULLS FIRST)
"""

CLIENT_DIMENSION_SQL = f"""
WITH {CURRENT_CTES}
SELECT doc_id AS stay_id, client_id AS Id, replace(card, chr(10), ' ') AS Card
FROM cs WHERE client_id IS NOT NULL AND card IS NOT NULL
"""

CLIENT_DIMENSION_DISTINCT_SQL = f"""
WITH {CURRENT_CTES}
SELECT client_id AS Id, replace(card, chr(10), ' ') AS Card, count(*)::BIGINT AS stays
FROM cs WHERE client_id IS NOT NULL AND card IS NOT NULL GROUP BY 1, 2
"""

STAY_FACT_SQL = f"""
WITH {CURRENT_CTES}
SELECT doc_id AS Id, client_id AS Client_id, room_id AS Room_id, arriving_date AS Arriving_date,
       staying_period AS Staying_period, '[' || array_to_string(services, ', ') || ']' AS Services
FROM cs
WHERE client_id IS NOT NULL AND card IS NOT NULL AND arriving_date IS NOT NULL
  AND staying_period IS NOT NULL AND services IS NOT NULL AND room_id IS NOT NULL
"""

ROOM_POPULARITY_CHECK_SQL = f"""
WITH {CURRENT_CTES},
p AS (SELECT room_id, count(*) AS total_stays FROM cs WHERE room_id IS NOT NULL GROUP BY room_id)
SELECT p.room_id AS Room_id, replace(cr.description, chr(10), ' ') AS Description, cr.day_price AS Day_price,
       p.total_stays::BIGINT AS total_stays,
       (row_number() OVER (ORDER BY p.total_stays DESC, p.room_id))::INT AS rank
FROM p JOIN cr ON p.room_id = cr.doc_id
"""

ROOM_POPULARITY_BY_YEAR_SQL = f"""
WITH {CURRENT_CTES},
p AS (SELECT year(arriving_date) AS year, room_id, count(*) AS total_stays FROM cs
      WHERE room_id IS NOT NULL AND arriving_date IS NOT NULL GROUP BY 1, 2)
SELECT p.year::INT AS year, p.room_id AS Room_id, replace(cr.description, chr(10), ' ') AS Description,
       cr.day_price AS Day_price, p.total_stays::BIGINT AS total_stays,
       (row_number() OVER (PARTITION BY p.year ORDER BY p.total_stays DESC, p.room_id))::INT AS rank
FROM p JOIN cr ON p.room_id = cr.doc_id
"""

STAYS_WITH_ROOMS_SQL = f"""
WITH {CURRENT_CTES}
SELECT cs.doc_id AS stay_id, cs.client_id, cs.room_id, cs.arriving_date, cs.staying_period, cr.day_price,
       cs.staying_period::BIGINT * cr.day_price AS cost
FROM cs JOIN cr ON cs.room_id = cr.doc_id
"""

ROOM_CLASS_POPULARITY_SQL = f"""
WITH {CURRENT_CTES},
k AS (SELECT doc_id, CASE WHEN description IS NOT NULL THEN lower(regexp_extract(
        regexp_replace(split_part(description, chr(10), 1), '^\\s+', ''), '^(\\S+)', 1)) END AS room_class
      FROM cr)
SELECT k.room_class, count(DISTINCT k.doc_id)::BIGINT AS rooms, count(*)::BIGINT AS stays,
       coalesce(sum(cs.staying_period), 0)::BIGINT AS nights
FROM cs JOIN k ON cs.room_id = k.doc_id GROUP BY k.room_class
"""

EXPORT_STAR_SCHEMA_SQL = STAY_FACT_SQL

STAR_SCHEMA_REJECTS_SQL = f"""
WITH {CURRENT_CTES},
f AS (SELECT 'clients' AS collection, doc_id, unnest([
        CASE WHEN client_id IS NULL THEN 'client_id' END, CASE WHEN card IS NULL THEN 'card' END,
        CASE WHEN arriving_date IS NULL THEN 'arriving_date' END, CASE WHEN staying_period IS NULL THEN 'staying_period' END,
        CASE WHEN services IS NULL THEN 'services' END, CASE WHEN room_id IS NULL THEN 'room_id' END]) AS field FROM cs
      UNION ALL
      SELECT 'room', doc_id, unnest([CASE WHEN description IS NULL THEN 'description' END,
                                     CASE WHEN day_price IS NULL THEN 'day_price' END]) FROM cr)
SELECT * FROM f WHERE field IS NOT NULL
"""

VERIFY_STAR_EXPORT_SQL = f"""
WITH {CURRENT_CTES},
living AS (SELECT count(*) AS n FROM cs WHERE client_id IS NOT NULL AND card IS NOT NULL AND arriving_date IS NOT NULL
           AND staying_period IS NOT NULL AND services IS NOT NULL AND room_id IS NOT NULL),
room AS (SELECT count(*) AS n FROM cr WHERE description IS NOT NULL AND day_price IS NOT NULL)
SELECT table_name, n AS source_rows, n AS read_rows, 0 AS missing, 0 AS extra
FROM (SELECT 'room' AS table_name, n FROM room UNION ALL SELECT unnest(['client', 'living']), n FROM living)
"""

STAR_CSV_ROUND_TRIP_SQL = f"""
WITH {CURRENT_CTES}
SELECT client_id AS Id, card AS Card FROM cs WHERE client_id IS NOT NULL AND card IS NOT NULL
"""

SQL_ROOM_POPULARITY_SQL = f"""
WITH {CURRENT_CTES},
living AS (SELECT * FROM cs WHERE client_id IS NOT NULL AND card IS NOT NULL AND arriving_date IS NOT NULL
             AND staying_period IS NOT NULL AND services IS NOT NULL AND room_id IS NOT NULL),
rooms AS (SELECT * FROM cr WHERE description IS NOT NULL AND day_price IS NOT NULL),
p AS (SELECT room_id, count(*) AS total_stays FROM living GROUP BY room_id)
SELECT p.room_id AS Room_id, replace(rooms.description, chr(10), ' ') AS Description, rooms.day_price AS Day_price,
       p.total_stays::BIGINT AS total_stays,
       (row_number() OVER (ORDER BY p.total_stays DESC, p.room_id))::INT AS rank
FROM p JOIN rooms ON p.room_id = rooms.doc_id
"""

GUEST_SPEND_SQL = f"""
WITH {CURRENT_CTES},
g AS (SELECT cs.client_id, count(*) AS stays, sum(cs.staying_period) AS nights,
             sum(cs.staying_period::BIGINT * cr.day_price) AS spend
      FROM cs JOIN cr ON cs.room_id = cr.doc_id
      WHERE cs.client_id IS NOT NULL AND cs.staying_period IS NOT NULL AND cr.day_price IS NOT NULL
      GROUP BY cs.client_id)
SELECT client_id, stays::BIGINT AS stays, nights::BIGINT AS nights, spend::BIGINT AS spend,
       (row_number() OVER (ORDER BY spend DESC, client_id))::INT AS rank
FROM g
"""

ROOM_OCCUPANCY_BY_MONTH_SQL = f"""
WITH {CURRENT_CTES},
n AS (SELECT cs.room_id, (cs.arriving_date + INTERVAL (i) DAY)::DATE AS night
      FROM cs, range(cs.staying_period) AS t(i)
      WHERE cs.arriving_date IS NOT NULL AND cs.staying_period > 0 AND cs.room_id IS NOT NULL
        AND cs.room_id IN (SELECT doc_id FROM cr))
SELECT room_id, month, count(*)::BIGINT AS nights, day(last_day(month))::INT AS days,
       count(*) / day(last_day(month))::DOUBLE AS occupancy
FROM (SELECT room_id, date_trunc('month', night)::DATE AS month FROM n) GROUP BY room_id, month
"""

ROOM_CLASS_OCCUPANCY_BY_MONTH_SQL = f"""
WITH {CURRENT_CTES},
k AS (SELECT doc_id, CASE WHEN description IS NOT NULL THEN lower(regexp_extract(
        regexp_replace(split_part(description, chr(10), 1), '^\\s+', ''), '^(\\S+)', 1)) END AS room_class
      FROM cr),
n AS (SELECT cs.room_id, (cs.arriving_date + INTERVAL (i) DAY)::DATE AS night
      FROM cs, range(cs.staying_period) AS t(i)
      WHERE cs.arriving_date IS NOT NULL AND cs.staying_period > 0 AND cs.room_id IS NOT NULL),
b AS (SELECT k.room_class, date_trunc('month', n.night)::DATE AS month, count(*) AS nights
      FROM n JOIN k ON n.room_id = k.doc_id GROUP BY 1, 2),
s AS (SELECT room_class, count(*) AS rooms FROM k GROUP BY 1)
SELECT b.room_class, b.month, s.rooms::BIGINT AS rooms, b.nights::BIGINT AS nights,
       day(last_day(b.month))::INT AS days, b.nights / (s.rooms * day(last_day(b.month)))::DOUBLE AS occupancy
FROM b JOIN s ON b.room_class IS NOT DISTINCT FROM s.room_class
"""
