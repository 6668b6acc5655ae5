"""Room moves for double bookings against a plain night-by-night calendar."""

import datetime as dt
from collections import defaultdict

import pytest

from staylens.plans.rehousing import _deal, rehouse_double_booked_stays
from staylens.sources.tables import read_table

STAYS = "doc_id BIGINT, arriving_date DATE, staying_period INT, room_id BIGINT, loaded_at TIMESTAMP"
ROOMS = "doc_id BIGINT, description STRING, loaded_at TIMESTAMP"


def version_order(row):
    """Later versions win; of versions stored at the same time the one with the greatest values, nulls last."""
    return [(True, v) if v is not None else (False,) for v in row[1:]]


def check_moves(stay_versions, room_versions, **options):
    """Checks who must move, that no room ends up with two stays on a night, and that nobody was turned away wrongly."""
    got = rehouse_double_booked_stays(stay_versions, room_versions, **options).collect()
    latest, booked, rooms = {}, {}, {}
    for r in stay_versions.select("doc_id", "loaded_at", "arriving_date", "staying_period", "room_id").collect():
        latest[r.doc_id] = max(latest.get(r.doc_id, r), r, key=version_order)
        booked[r.doc_id] = min(booked.get(r.doc_id, r.loaded_at), r.loaded_at)
    for r in room_versions.select("doc_id", "loaded_at", "description").collect():
        rooms[r.doc_id] = max(rooms.get(r.doc_id, r), r, key=version_order)
    kinds = {i: next(iter((r.description or "").split("\n")[0].lower().split()), None) for i, r in rooms.items()}
    nights, taken, moved = {}, defaultdict(set), {}
    for doc_id in sorted(latest, key=lambda i: (booked[i], i)):
        s = latest[doc_id]
        if s.room_id not in rooms or s.arriving_date is None or (s.staying_period or 0) < 1:
            continue
        nights[doc_id] = {s.arriving_date.toordinal() + n for n in range(s.staying_period)}
        if taken[s.room_id] & nights[doc_id]:
            moved[doc_id] = s.room_id
        else:
            taken[s.room_id] |= nights[doc_id]
    assert {r.doc_id: r.room_id for r in got} == moved and len(got) == len(moved)
    for r in got:
        if r.new_room_id is not None:
            assert kinds[r.new_room_id] == kinds[r.room_id] is not None
            assert not taken[r.new_room_id] & nights[r.doc_id]
            taken[r.new_room_id] |= nights[r.doc_id]
    for r in got:
        if r.new_room_id is None and kinds[r.room_id] is not None:
            assert all(taken[i] & nights[r.doc_id] for i, kind in kinds.items() if kind == kinds[r.room_id])
    return got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_stays(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert check_moves(read_table(spark, root, "stay_docs"), read_table(spark, root, "room_docs"))


def test_crowded_classes_fill_every_block_of_rooms(spark):
    """One room takes most bookings, and its class has too few rooms for all of them."""
    t, day = dt.datetime(2024, 1, 1), dt.date(2024, 5, 1)
    rooms = [(i, "Люкс" if i < 12 else " КОМФОРТ с видом\nлюкс" if i < 15 else None, t) for i in range(17)]
    stays = [(i, day + dt.timedelta(i * 7 % 11), 1 + i % 5, 0 if i % 3 else i % 17, t + dt.timedelta(hours=i * 31 % 97)) for i in range(160)]
    stays += [(3, day, 2, 1, t + dt.timedelta(days=90)), (900, None, 2, 0, t), (901, day, 0, 0, t), (902, day, 2, 99, t), (903, day, 2, None, t)]
    stays += [(904, dt.date(9999, 12, 1), 30, 0, t), (905, dt.date(9999, 12, 2), 2, 0, t), stays[5]]
    got = check_moves(spark.createDataFrame(stays, STAYS), spark.createDataFrame(rooms, ROOMS), rooms_per_block=3)
    assert {r.new_room_id is None for r in got} == {True, False}


def test_nothing_to_move(spark):
    rooms = spark.createDataFrame([(1, "Люкс", dt.datetime(2024, 1, 1))], ROOMS)
    assert rehouse_double_booked_stays(spark.createDataFrame([], STAYS), rooms).count() == 0
    assert rehouse_double_booked_stays(spark.createDataFrame([], STAYS), rooms.limit(0)).count() == 0


def test_stays_are_dealt_without_pairing_every_length_with_every_block(spark):
    left = spark.createDataFrame([("a", 1, 2, 3), ("a", 1, 9, 5), ("a", 1, 30, 4), ("a", 2, 1, 7), ("b", 1, 1, 1)], "room_class STRING, day BIGINT, nights BIGINT, stays BIGINT")
    free = spark.createDataFrame([("a", b, 1, 10 if b < 2 else 5) for b in range(50)] + [("c", 0, 1, 9)], "room_class STRING, block BIGINT, day BIGINT, nights BIGINT")
    dealt = _deal(left, free)
    assert "Join" not in dealt._jdf.queryExecution().executedPlan().toString()
    rows = dealt.collect()
    short, long = ([r for r in rows if r.nights == n] for n in (2, 9))
    assert len(rows) == 5 and [r.stays for r in short] == [1, 1, 1] and len({r.block for r in short}) == 3
    assert {r.block for r in long} == {0, 1} and sorted(r.stays for r in long) == [2, 3]
