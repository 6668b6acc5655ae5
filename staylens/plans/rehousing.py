"""New rooms for stays that were booked into a room already taken.

Who booked first keeps the room.  Stays of one room with the same arrival and length exclude each other, so only the
first booked of them can keep it; what remains per room is bounded by the calendar, however many stays it has.

Displaced stays are counted by room class, arrival day and length, and these counts are offered to blocks of rooms in
rounds.  After a round each block states how long its rooms stay free from each arrival day on.  The next round offers
what is left only to blocks where it fits, so every round places stays, and the last one proves that nothing more fits.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.skew import frequent_keys, salted_join
from staylens.plans.collections import current_rooms
from staylens.plans.star import room_class
from staylens.session import materialize
from staylens.sources.tables import read_table

ROOMS_PER_BLOCK = 500
DAY_GROUPS = 32
NO_END = 2**31
KIND = ["room_class", "day", "nights"]


def _keep_first_booked(block: pd.DataFrame) -> pd.DataFrame:
    """The stays of a block of rooms that share no night with an earlier booked stay that keeps the same room."""
    kept, held = [], defaultdict(list)
    block = block.sort_values(["booked", "doc_id"])
    for place, room, day, nights in zip(range(len(block)), block["room_id"], block["day"], block["nights"]):
        spans = held[room]
        at = bisect_right(spans, (day, NO_END * 2))
        if (at == 0 or spans[at - 1][1] <= day) and (at == len(spans) or day + nights <= spans[at][0]):
            spans.insert(at, (day, day + nights))
            kept.append(place)
    return block.iloc[kept][["doc_id", "room_id", "day", "nights"]]


def _fill_block(held: pd.DataFrame, wanted: pd.DataFrame, days: np.ndarray) -> Iterator[tuple]:
    """Places wanted stays in the free rooms of a block, then states its longest free stretch from each of ``days`` on.

    Yields (room_id, day, nights) per placed stay, and the same with a null room_id per free stretch.
    """
    rooms, row = np.unique(held["room_id"].to_numpy(), return_inverse=True)
    spans = held.assign(row=row).dropna(subset=["day"]).astype({"day": "int64", "nights": "int64"})
    edges = np.unique(np.concatenate([days] + [x for t in (spans, wanted) for x in (t["day"], t["day"] + t["nights"])])).astype("int64")
    taken = np.zeros((len(rooms), len(edges)), dtype=bool)
    for at, first, end in zip(spans["row"], np.searchsorted(edges, spans["day"]), np.searchsorted(edges, spans["day"] + spans["nights"])):
        taken[at, first:end] = True
    for day, nights, stays in wanted.sort_values(["day", "nights"])[["day", "nights", "stays"]].itertuples(index=False):
        first, end = np.searchsorted(edges, [day, day + nights])
        free = np.flatnonzero(~taken[:, first:end].any(axis=1))[:stays]
        taken[free, first:end] = True
        yield from ((room, day, nights) for room in rooms[free])
    next_taken = np.where(taken, np.arange(len(edges)), len(edges))
    until = np.minimum.accumulate(next_taken[:, ::-1], axis=1)[:, ::-1].max(axis=0)
    ends = np.append(edges, NO_END)[until]
    yield from ((None, day, end - day) for day, end in zip(days, ends[np.searchsorted(edges, days)]) if end > day)


def _offer(held: DataFrame, shares: DataFrame, days: np.ndarray) -> DataFrame:
    """Fills every block of rooms with its share of the wanted stays (see ``_fill_block``)."""

    def fill(key, held_rows, wanted_rows):
        if held_rows.empty:
            return pd.DataFrame({"room_class": [], "block": [], "room_id": [], "day": [], "nights": []})
        rows = pd.DataFrame(list(_fill_block(held_rows, wanted_rows, days)), columns=["room_id", "day", "nights"])
        rows["room_id"] = rows["room_id"].astype("Int64")
        return rows.assign(room_class=key[0], block=key[1])[["room_class", "block", "room_id", "day", "nights"]]

    schema = "room_class string, block bigint, room_id bigint, day bigint, nights bigint"
    offered = shares.select(*[F.col(c).alias(c) for c in shares.columns])  # columns of its own, as both sides stem from the rooms
    return materialize(held.groupBy("room_class", "block").cogroup(offered.groupBy("room_class", "block")).applyInPandas(fill, schema))


def _deal_days(wanted: pd.DataFrame, free: pd.DataFrame) -> pd.DataFrame:
    """Deals the stays wanted for some arrival days in one room class to blocks with a room free for as long.

    ``free`` has a row per day and block.  Stays of one day and length are spread evenly, each kind beginning at another block.
    """
    free = free.sort_values(["day", "free_nights", "block"])
    day, nights, stays = (wanted[c].to_numpy(dtype="int64") for c in ("day", "nights", "stays"))
    lengths = free["day"].to_numpy(dtype="int64") * 2 * NO_END + free["free_nights"].to_numpy(dtype="int64")
    first = np.searchsorted(lengths, day * 2 * NO_END + nights)
    blocks = np.searchsorted(lengths, (day + 1) * 2 * NO_END) - first
    chosen = np.minimum(stays, blocks)
    kind = np.repeat(np.arange(len(wanted)), chosen)
    place = np.arange(len(kind)) - np.repeat(np.cumsum(chosen) - chosen, chosen)
    begin = (day * 7919 + nights * 104729)[kind]
    share = stays[kind] // blocks[kind] + (place < stays[kind] % blocks[kind])
    block = free["block"].to_numpy()[first[kind] + (begin + place) % blocks[kind]]
    return pd.DataFrame({"room_class": wanted["room_class"].to_numpy()[kind], "day": day[kind], "nights": nights[kind], "block": block, "stays": share})


def _deal(left: DataFrame, free: DataFrame) -> DataFrame:
    """Shares of the stays in ``left`` for blocks that have a room free for them: never more rows than stays."""
    schema = "room_class string, day bigint, nights bigint, block bigint, stays bigint"
    free = free.select(*[F.col(c).alias("free_nights" if c == "nights" else c) for c in free.columns])  # columns of its own
    days = F.pmod("day", F.lit(DAY_GROUPS))
    return left.groupBy("room_class", days).cogroup(free.groupBy("room_class", days)).applyInPandas(_deal_days, schema)


def _shares(wanted: DataFrame, placed: list[DataFrame], free: DataFrame) -> DataFrame:
    """What is still wanted, spread evenly over the blocks that have a room free for it."""
    left = reduce(DataFrame.unionByName, [wanted] + [p.select(*KIND, F.lit(-1).cast("bigint").alias("stays")) for p in placed])
    left = left.groupBy(*KIND).agg(F.sum("stays").alias("stays")).filter("stays > 0")
    return materialize(_deal(left, free))


def rehouse_double_booked_stays(stay_versions: DataFrame, room_versions: DataFrame, rooms_per_block: int = ROOMS_PER_BLOCK) -> DataFrame:
    """One row per stay that finds its room taken: doc_id, room_id and a free room of the same class, or null.

    Both tables hold all stored versions.  Stays book at their first version and count with their latest.  Stays
    without an arrival, a night or a current room take no part; rooms without a class take in nobody.  A null stands
    only where no room of the class is free on all nights of the stay.
    """
    rooms = current_rooms(room_versions, ["description"]).filter("doc_id is not null")
    rooms = materialize(rooms.select(F.col("doc_id").alias("room_id"), F.nullif(room_class(F.col("description")), F.lit("")).alias("room_class")))
    blocks = max(1, -(-rooms.count() // rooms_per_block))
    rooms = rooms.withColumn("block", F.pmod(F.xxhash64("room_id"), F.lit(blocks)))
    latest = F.max(F.struct("loaded_at", "arriving_date", "staying_period", "room_id")).alias("v")
    stays = stay_versions.groupBy("doc_id").agg(latest, F.min("loaded_at").alias("booked")).select(
        "doc_id", "booked", "v.room_id", F.unix_date("v.arriving_date").cast("bigint").alias("day"), F.col("v.staying_period").cast("bigint").alias("nights"))
    stays = stays.filter("room_id is not null and day is not null and nights >= 1")
    hot = frequent_keys(stay_versions, "room_id")
    stays = materialize(salted_join(stays, rooms, "room_id", "room_id", hot=hot, salt_by=["doc_id"]))

    first = stays.groupBy("block", "room_id", "day", "nights").agg(F.min(F.struct("booked", "doc_id")).alias("first"))
    kept = materialize(first.select("block", "room_id", "day", "nights", "first.*").groupBy("block").applyInPandas(
        _keep_first_booked, "doc_id bigint, room_id bigint, day bigint, nights bigint"))
    displaced = materialize(stays.join(kept, "doc_id", "left_anti"))

    wanted = displaced.filter("room_class is not null").groupBy(*KIND).agg(F.count(F.lit(1)).alias("stays"))
    days = np.array(sorted(r.day for r in wanted.select("day").distinct().collect()), dtype="int64")  # at most one per calendar day
    held = rooms.filter("room_class is not null").join(kept.drop("doc_id"), "room_id", "left")
    placed = []
    shares = wanted.select(*KIND, F.lit(0).cast("bigint").alias("block"), "stays").limit(0)
    while True:
        outcome = _offer(reduce(DataFrame.unionByName, [held, *placed]), shares, days)
        placed.append(outcome.filter("room_id is not null"))
        shares = _shares(wanted, placed, outcome.filter("room_id is null").drop("room_id"))
        if shares.isEmpty():
            break

    kind = Window.partitionBy(*KIND)
    moves = reduce(DataFrame.unionByName, placed).select(
        *KIND, F.col("room_id").alias("new_room_id"), F.row_number().over(kind.orderBy("room_id")).alias("place"))
    waiting = displaced.withColumn("place", F.row_number().over(kind.orderBy("booked", "doc_id")))
    return waiting.join(moves, [*KIND, "place"], "left").select("doc_id", "room_id", "new_room_id")


def run_rehouse_double_booked_stays(spark: SparkSession, root: str) -> DataFrame:
    stays = read_table(spark, root, "stay_docs", ["doc_id", "arriving_date", "staying_period", "room_id", "loaded_at"])
    return rehouse_double_booked_stays(stays, read_table(spark, root, "room_docs", ["doc_id", "description", "loaded_at"]))
