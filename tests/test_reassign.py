"""Reassigned rooms: no clash is left, and nobody moves or loses a room without need."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from staylake import jobs
from staylake.operators import kpis, reassign

DAY = dt.date(2024, 1, 1)
SCHEMA = "booking_id string, room_id string, status string, checkin_date date, checkout_date date"


def shares_night(a, b):
    return a["checkin_date"] < b["checkout_date"] and b["checkin_date"] < a["checkout_date"]


def assert_resolved(stays, rooms, result):
    """``stays`` and ``rooms`` by id; ``result`` maps clashing bookings to their new room."""
    in_room, after = defaultdict(list), defaultdict(list)
    for b, s in stays.items():
        in_room[s["room_id"]].append(b)
    clashing = {a for own in in_room.values() for a in own for b in own if a != b and shares_night(stays[a], stays[b])}
    assert set(result) == clashing
    for b, s in stays.items():
        after[result.get(b, s["room_id"])].append(b)
    pools = defaultdict(list)
    for room, pool in rooms.items():
        pools[pool].append(room)
    for room, own in after.items():
        assert room is None or not any(a != b and shares_night(stays[a], stays[b]) for a in own for b in own)
    for b, room in result.items():
        booked = stays[b]["room_id"]
        assert room is None or rooms[room] == rooms[booked]
        if room != booked:
            assert any(shares_night(stays[b], stays[o]) for o in after[booked])
        if room is None:
            assert all(any(shares_night(stays[b], stays[o]) for o in after[r]) for r in pools[rooms[booked]])


@pytest.mark.parametrize("rooms_at_once", [5000, 2])
def test_random_stays(spark, monkeypatch, rooms_at_once):
    monkeypatch.setattr(reassign, "ROOMS_AT_ONCE", rooms_at_once)
    rng = random.Random(6)
    rooms = {f"r{i}": (f"h{i % 2}", "STD" if i % 5 else "DLX") for i in range(24)}
    bookings = []
    for i in range(400):
        start = DAY + dt.timedelta(rng.randrange(90))
        bookings.append((f"b{i:03d}", f"r{rng.randrange(26)}", rng.choice(["confirmed"] * 5 + ["cancelled", None]), start, start + dt.timedelta(rng.choice([0, 1, 2, 3, 10]))))
    bookings += [("c1", None, "confirmed", DAY, DAY), ("c2", "r1", "confirmed", None, DAY)]
    known = spark.createDataFrame([(r, *pool) for r, pool in rooms.items()], "room_id string, hotel_id string, room_type_code string")
    found = reassign.reassign_rooms(reassign.room_stays(spark.createDataFrame(bookings, SCHEMA), known), known).collect()
    stays = {b: dict(room_id=r, checkin_date=i, checkout_date=o) for b, r, status, i, o in bookings if status == "confirmed" and r in rooms and i and i < o}
    result = {r["booking_id"]: r["new_room_id"] for r in found}
    assert len(result) == len(found) and None in result.values() and any(r["new_room_id"] not in (None, r["room_id"]) for r in found)
    assert_resolved(stays, rooms, result)


def test_whole_tables(spark, odd):
    rooms = jobs.silver_rooms(spark, odd)
    stays = {r["booking_id"]: r.asDict() for r in reassign.room_stays(jobs.latest_bookings(spark, odd), rooms).collect()}
    found = jobs.room_reassignment(spark, odd).collect()
    assert_resolved(stays, {r["room_id"]: (r["hotel_id"], r["room_type_code"]) for r in rooms.collect()}, {r["booking_id"]: r["new_room_id"] for r in found})


def test_no_clash_gives_no_rows(spark):
    known = spark.createDataFrame([("r", "h", "STD")], "room_id string, hotel_id string, room_type_code string")
    one = spark.createDataFrame([("b", "r", "confirmed", DAY, DAY + dt.timedelta(2))], SCHEMA)
    assert reassign.reassign_rooms(reassign.room_stays(one, known), known).count() == 0


def test_revenue_of_century_long_stays_sums_up(spark):
    rows = [("confirmed", dt.date(1900, 1, 1), dt.date(2024, 3, 1), "100.00"), ("confirmed", dt.date(2024, 2, 29), None, "7.00"), ("confirmed", dt.date(2024, 2, 28), dt.date(2024, 3, 2), None)]
    bookings = spark.createDataFrame(rows, "status string, checkin_date date, checkout_date date, total_amount string").selectExpr("* except (total_amount)", "cast(total_amount as decimal(12,2)) total_amount")
    found = {r["date"]: (r["gross_revenue"], r["bookings_count"]) for r in kpis.revenue_by_stay_night(bookings).collect()}
    assert sum(v for v, _ in found.values()) == pytest.approx(107) and len(found) == (dt.date(2024, 3, 2) - dt.date(1900, 1, 1)).days
    assert found[dt.date(2024, 3, 1)] == (0, 1) and found[dt.date(2024, 2, 29)][1] == 3
