"""Resolving overbookings: which of a room's clashing stays keep it, and which free rooms take the others.

Stays are half-open intervals of nights [check-in, check-out). In each room the stays that end first are kept, which keeps as many
as possible. Every other one then gets a free room of the same hotel and type, if there is any for all of its nights.

Both steps read sorted rows once and hold little: of a room, when its last kept stay ends; of a hotel's rooms of one type, the
gaps that are open on the day reached. If there are very many such rooms, they are searched in parts, side by side.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.schemas import STATUS_CONFIRMED

ROOMS_AT_ONCE = 5_000
POOL = ["hotel_id", "room_type_code", "part"]
# Days before and after all dates.
EVER, NEVER = -(2 ** 40), 2 ** 40


def room_stays(current_bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Confirmed stays of at least a night in known rooms: one row per booking, with day numbers and the room's hotel and type."""
    return (current_bookings.filter((F.col("status") == STATUS_CONFIRMED) & (F.col("checkin_date") < F.col("checkout_date")))
            .select("booking_id", "room_id", "checkin_date", "checkout_date")
            .join(rooms.select("room_id", "hotel_id", "room_type_code"), "room_id")
            .withColumns({"first": F.unix_date("checkin_date").cast("long"), "end": F.unix_date("checkout_date").cast("long")}))


def with_clashes(stays: DataFrame) -> DataFrame:
    """Adds ``clashes``: whether another stay takes the same room on one of the nights."""
    by_room = Window.partitionBy("room_id").orderBy("first", "end", "booking_id")
    taken_until = F.max("end").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("first").over(by_room)
    return stays.withColumn("clashes", F.coalesce(taken_until > F.col("first"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False)))


def _keep_first_to_end(batches):
    """Of stays sorted by room and end, keeps each that starts after the last kept one of its room."""
    room, free_from = None, EVER
    for batch in batches:
        kept = []
        for own, first, end in zip(*(batch.column(c).to_pylist() for c in ("room_id", "first", "end"))):
            if own != room:
                room, free_from = own, EVER
            kept.append(first >= free_from)
            if kept[-1]:
                free_from = end
        yield pa.RecordBatch.from_pydict({"booking_id": batch.column("booking_id"), "kept": pa.array(kept, pa.bool_())})


def _fill_gaps(batches):
    """Reads gaps (with a room) and stays without a room (with a booking), sorted by pool and first day; gives stays the tightest gap."""
    pool, gaps, in_use = None, [], []
    for batch in batches:
        bookings, found = [], []
        for *own, first, end, room, booking in zip(*(batch.column(c).to_pylist() for c in [*POOL, "first", "end", "room_id", "booking_id"])):
            if own != pool:
                pool, gaps, in_use = own, [], []
            if booking is None:
                insort(gaps, (end, room))
                continue
            while in_use and in_use[0][0] <= first:
                insort(gaps, heappop(in_use)[1:])
            del gaps[:bisect_left(gaps, (first + 1,))]  # over before this stay and all later ones
            at = bisect_left(gaps, (end,))
            bookings.append(booking)
            found.append(None)
            if at < len(gaps):
                until, found[-1] = gaps.pop(at)
                if end < until:
                    heappush(in_use, (end, until, found[-1]))
        yield pa.RecordBatch.from_pydict({"booking_id": pa.array(bookings, pa.string()), "new_room_id": pa.array(found, pa.string())})


def _gaps(taken: DataFrame, rooms: DataFrame) -> DataFrame:
    """The free times of every room: before, between and after its stays."""
    following = F.coalesce(F.lead("first").over(Window.partitionBy("room_id").orderBy("first")), F.lit(NEVER))
    after = taken.select("room_id", F.col("end").alias("first"), following.alias("end"))
    before = rooms.select("room_id").join(taken.groupBy("room_id").agg(F.min("first").alias("end")), "room_id", "left").select(
        "room_id", F.lit(EVER).alias("first"), F.coalesce("end", F.lit(NEVER)).alias("end"))
    return rooms.join(after.unionByName(before).filter("first < end"), "room_id")


def reassign_rooms(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """One row per stay that clashes as booked: booking_id, room_id (as booked), checkin_date, checkout_date, new_room_id.

    ``stays`` come from ``room_stays``, ``rooms`` has one row per room_id. new_room_id is the booked room for stays that keep it, and
    null if every room of that hotel and type is taken on one of the stay's nights. Stays that clash with none keep their room.
    """
    stays = materialize(with_clashes(stays))
    clashing = stays.filter("clashes")
    kept = clashing.select("room_id", "end", "first", "booking_id").repartition("room_id").sortWithinPartitions("room_id", "end", "first", "booking_id").mapInArrow(
        _keep_first_to_end, "booking_id string, kept boolean")
    clashing = materialize(clashing.join(kept, "booking_id"))
    sizes = rooms.groupBy("hotel_id", "room_type_code").agg(F.ceil(F.count(F.lit(1)) / ROOMS_AT_ONCE).alias("parts"))
    moving = clashing.filter("not kept").select("booking_id", "hotel_id", "room_type_code", "first", "end").join(sizes, ["hotel_id", "room_type_code"])
    own_part = lambda key, shift=0: F.pmod(F.xxhash64(key) + shift, F.col("parts")).alias("part")
    pool_rooms = rooms.join(sizes, ["hotel_id", "room_type_code"]).join(moving, ["hotel_id", "room_type_code"], "left_semi").select(
        "room_id", "hotel_id", "room_type_code", own_part("room_id"))
    taken = stays.filter("not clashes").select("room_id", "first", "end").unionByName(clashing.filter("kept").select("room_id", "first", "end"))
    placed = clashing.filter("kept").select("booking_id", F.col("room_id").alias("new_room_id"))
    # Each stay visits the parts of its pool one after the other; rooms only fill up, so what was full stays full.
    for shift in range(int(moving.agg(F.max("parts")).first()[0] or 0)):
        events = _gaps(taken, pool_rooms).select(*POOL, "first", "end", "room_id", F.lit(None).cast("string").alias("booking_id")).unionByName(
            moving.filter(F.col("parts") > shift).select("hotel_id", "room_type_code", own_part("booking_id", shift), "first", "end",
                                                         F.lit(None).cast("string").alias("room_id"), "booking_id"))
        found = materialize(events.repartition(*POOL).sortWithinPartitions(*POOL, "first", F.col("booking_id").asc_nulls_first(), "end", "room_id").mapInArrow(
            _fill_gaps, "booking_id string, new_room_id string").filter("new_room_id is not null"))
        placed = placed.unionByName(found)
        taken = taken.unionByName(moving.join(found, "booking_id").select(F.col("new_room_id").alias("room_id"), "first", "end"))
        moving = moving.join(found, "booking_id", "left_anti")
    return clashing.join(placed, "booking_id", "left").select("booking_id", "room_id", "checkin_date", "checkout_date", "new_room_id")
