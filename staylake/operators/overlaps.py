"""Overlapping stays in the same room (overbooking) and their conflict groups.

Stays are half-open intervals [check-in, check-out). Two stays overlap when
each starts before the other ends, so stays that merely touch do not, and a
zero-night stay strictly inside another does.

The pair search is output-sensitive instead of comparing every two stays of a
room: in any overlapping pair, the later check-in falls on a night of the
earlier stay. Time is cut into buckets of 8 days, and into larger ones for very
long stays, so that a stay lies in a few buckets, be it a night or a century. It
is joined on (room, bucket) with the stays that check in there. No room is ever held in one task as a whole. Exact copies of a stay
are collapsed with a count before the join and the count is expanded after it,
so a stay repeated a million times costs one row in the join rather than a
million squared pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.config import materialize
from staylake.operators.graph import connected_components

PAIR_COLUMNS = ["room_id", "booking_id_1", "booking_id_2", "overlap_start", "overlap_end"]


def collapse_stays(bookings: DataFrame, room: str = "room_id", key: str = "booking_id",
                   start: str = "checkin_date", end: str = "checkout_date") -> DataFrame:
    """Distinct (room, id, start, end) stays with all four known, and how many rows repeat each."""
    return (bookings
            .filter(F.col(room).isNotNull() & F.col(key).isNotNull()
                    & F.col(start).isNotNull() & F.col(end).isNotNull())
            .groupBy(F.col(room).alias("room_id"), F.col(key).alias("booking_id"),
                     F.col(start).alias("checkin_date"), F.col(end).alias("checkout_date"))
            .agg(F.count(F.lit(1)).alias("copies")))


# Lengths of the time buckets in days. A stay takes the shortest of which 64 are enough for it; the last one does for any two dates.
BUCKET_DAYS = [8, 512, 32_768, 2_097_152]


def _buckets(stays: DataFrame, prefix: str) -> DataFrame:
    """The buckets that each stay lies in, keyed by (room, size, bucket)."""
    first, last = F.unix_date("checkin_date"), F.unix_date("checkout_date") - 1
    size = F.lit(BUCKET_DAYS[-1])
    for days, longer in reversed(list(zip(BUCKET_DAYS, BUCKET_DAYS[1:]))):
        size = F.when(last - first < longer, F.lit(days)).otherwise(size)
    return (stays.filter(F.col("checkout_date") > F.col("checkin_date")).withColumn("size", size)
            .select("room_id", "size", *_renamed(prefix),
                    F.explode(F.sequence(F.floor(first / F.col("size")), F.floor(last / F.col("size")))).alias("bucket")))


def _arrivals(stays: DataFrame, prefix: str, longest: int) -> DataFrame:
    """Each stay keyed by (room, size, bucket of its check-in), for every bucket size that stays of up to ``longest`` nights take."""
    sizes = [days for days in BUCKET_DAYS if days == BUCKET_DAYS[0] or longest > days]
    return (stays.select("room_id", *_renamed(prefix), F.explode(F.array(*[F.lit(days) for days in sizes])).alias("size"))
            .withColumn("bucket", F.floor(F.unix_date(f"{prefix}_in") / F.col("size"))))


def _renamed(prefix: str) -> list[Column]:
    return [F.col("booking_id").alias(f"{prefix}_id"), F.col("checkin_date").alias(f"{prefix}_in"),
            F.col("checkout_date").alias(f"{prefix}_out"), F.col("copies").alias(f"{prefix}_copies")]


def longest_stay(stays: DataFrame) -> int:
    """Nights of the longest stay; 0 if there is none."""
    return stays.agg(F.max(F.datediff("checkout_date", "checkin_date"))).first()[0] or 0


def stay_pairs(covering: DataFrame, arriving: DataFrame) -> DataFrame:
    """Overlapping pairs between collapsed stays: ``covering`` stays (in their time buckets)
    against ``arriving`` stays (keyed by check-in). Returns each unordered pair of
    distinct booking ids once, with both copy counts, before expansion.

    A pair whose two stays start the same day is found in both directions; only
    the direction whose covering id is the smaller one is kept.
    """
    a = _buckets(covering, "a")
    b = _arrivals(arriving, "b", longest_stay(covering))
    return (a.join(b, ["room_id", "size", "bucket"])
            .filter((F.col("a_id") != F.col("b_id")) & (F.col("b_in") >= F.col("a_in"))
                    & (F.col("b_in") < F.col("a_out"))
                    & (F.col("a_in") < F.col("b_out")) & (F.col("a_out") > F.col("b_in"))
                    & ((F.col("a_in") < F.col("b_in")) | (F.col("a_id") < F.col("b_id"))))
            .select("room_id",
                    F.least("a_id", "b_id").alias("booking_id_1"),
                    F.greatest("a_id", "b_id").alias("booking_id_2"),
                    F.greatest("a_in", "b_in").alias("overlap_start"),
                    F.least("a_out", "b_out").alias("overlap_end"),
                    "a_copies", "b_copies"))


def expand_copies(pairs: DataFrame) -> DataFrame:
    """One output row per pair of input rows: a pair of stays repeated m and n times gives m*n rows."""
    # One side after the other, so that no row ever holds a list of m*n numbers.
    for copies in ("a_copies", "b_copies"):
        pairs = pairs.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies))))
    return pairs.select(*PAIR_COLUMNS)


def overbooking_alerts(bookings: DataFrame) -> DataFrame:
    """Every pair of booking rows in the same room whose stays overlap, with the shared interval.

    booking_id_1 < booking_id_2 in text order; all four dates must be known; a
    booking repeated in the input yields its pairs once per repeated row.
    """
    stays = materialize(collapse_stays(bookings))
    return expand_copies(stay_pairs(stays, stays))


def conflict_groups(alerts: DataFrame) -> DataFrame:
    """Connected groups of overlapping stays per room.

    Nodes are (room, booking) pairs named by an alert and alerts link them, so
    chains join: A-B and B-C form one group even where A and C do not overlap.
    Each group is named by its smallest booking id and reports how many distinct
    bookings and alert pairs it holds and the span its alerts cover.
    """
    alerts = materialize(alerts.select(*PAIR_COLUMNS).distinct())
    edges = (alerts.select("room_id", "booking_id_1", "booking_id_2").distinct()
             .select(F.struct("room_id", F.col("booking_id_1").alias("booking_id")).alias("src"),
                     F.struct("room_id", F.col("booking_id_2").alias("booking_id")).alias("dst")))
    labels = connected_components(edges, "src", "dst")
    by_booking = labels.select(F.col("node.room_id").alias("room_id"),
                               F.col("node.booking_id").alias("booking_id_1"),
                               F.col("component.booking_id").alias("group_id"))
    members = labels.groupBy(F.col("component.room_id").alias("room_id"),
                             F.col("component.booking_id").alias("group_id")) \
        .agg(F.count(F.lit(1)).alias("bookings"))
    spans = (alerts.join(by_booking, ["room_id", "booking_id_1"])
             .groupBy("room_id", "group_id")
             .agg(F.count_distinct("booking_id_1", "booking_id_2").alias("alerts"),
                  F.min("overlap_start").alias("span_start"),
                  F.max("overlap_end").alias("span_end")))
    return (members.join(spans, ["room_id", "group_id"])
            .select("room_id", "group_id", "bookings", "alerts", "span_start", "span_end"))
