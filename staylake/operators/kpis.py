"""Gold KPIs over Silver bookings, payments and customers.

Each KPI is a grouped aggregate, planned by Spark as a partial aggregate in
every map task followed by a final aggregate after the shuffle, so hot keys
(the flagship hotel, company accounts) are combined before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import columns as C
from staylake.operators.cleaning import first_rows
from staylake.schemas import STATUS_CANCELLED, STATUS_CONFIRMED

KPI_NAMES = (
    "daily_revenue",
    "cancellation_rate_by_source",
    "collection_rate_by_hotel",
    "overbooking_alerts",
    "customer_value",
)


def _sum_or_zero(c: str):
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)"))


def daily_revenue(bookings: DataFrame, status: str = STATUS_CONFIRMED) -> DataFrame:
    """Confirmed bookings per check-in date: gross revenue and booking count, by date.

    The whole stay counts on its check-in day. Null amounts are ignored in the
    sum (0 when all are null) and still counted; rows without a date are left out.
    """
    return (bookings
            .filter((F.col("status") == F.lit(status)) & F.col("checkin_date").isNotNull())
            .groupBy(F.col("checkin_date").alias("date"))
            .agg(_sum_or_zero("total_amount").alias("gross_revenue"),
                 F.count("booking_id").alias("bookings_count"))
            .orderBy("date"))


def cancellation_rate_by_source(bookings: DataFrame) -> DataFrame:
    """Per booking channel: bookings, cancellations and the rate in percent (half-to-even, 2 digits)."""
    agg = (bookings
           .filter(F.col("source").isNotNull())
           .groupBy("source")
           .agg(F.count("booking_id").alias("total_bookings"),
                F.count_if(F.col("status") == F.lit(STATUS_CANCELLED)).alias("cancelled")))
    rate = F.when(F.col("total_bookings") > 0,
                  C.round_half_even(F.col("cancelled").cast("double") / F.col("total_bookings") * F.lit(100.0)))
    return agg.withColumn("cancellation_rate_pct", rate.otherwise(F.lit(0.0))).orderBy("source")


def booking_hotels(bookings: DataFrame) -> DataFrame:
    """booking_id -> hotel_id of its first landed row."""
    return first_rows(bookings, "booking_id", ["hotel_id"])


def collection_rate_by_hotel(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per hotel: value booked, money paid and their ratio (may exceed 1).

    Booked value is summed over the hotel's booking rows. Paid money is first
    summed per booking_id (one row per booking crosses the join), then assigned
    to the hotel of the booking's first landed row, then summed per hotel.
    Payments of unknown bookings count nowhere.
    """
    booked = (bookings.filter(F.col("hotel_id").isNotNull())
              .groupBy("hotel_id")
              .agg(_sum_or_zero("total_amount").alias("total_bookings_value")))
    paid_by_booking = (payments.filter(F.col("booking_id").isNotNull())
                       .groupBy("booking_id")
                       .agg(F.sum("amount").alias("_paid")))
    paid = (paid_by_booking.join(booking_hotels(bookings), "booking_id")
            .filter(F.col("hotel_id").isNotNull())
            .groupBy("hotel_id")
            .agg(F.sum("_paid").alias("_paid")))
    return (booked.join(paid, "hotel_id", "left")
            .select("hotel_id", "total_bookings_value",
                    F.coalesce(F.col("_paid").cast("decimal(22,2)"),
                               F.lit(0).cast("decimal(22,2)")).alias("total_payments_value"))
            .withColumn("collection_rate", C.ratio_or_zero("total_payments_value", "total_bookings_value"))
            .orderBy("hotel_id"))


def customer_value(bookings: DataFrame, customers: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Per customer with bookings: count, revenue and average ticket, by revenue descending.

    Bookings are aggregated per customer_id before the join (customers has one
    row per id after cleaning), so the join moves one row per customer.
    avg_ticket divides by every counted booking, null amounts included. A
    customer with a null name or email is dropped unless ``keep_null_keys``.
    """
    per_customer = (bookings.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count("booking_id").alias("bookings_count"),
                         _sum_or_zero("total_amount").alias("revenue_sum")))
    people = customers.select("customer_id", "first_name", "last_name", "email")
    out = per_customer.join(people, "customer_id")
    if not keep_null_keys:
        out = out.filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
                         & F.col("email").isNotNull())
    return (out.select("customer_id", "first_name", "last_name", "email", "bookings_count", "revenue_sum",
                       C.ratio_or_zero("revenue_sum", "bookings_count").alias("avg_ticket"))
            .orderBy(F.col("revenue_sum").desc(), F.col("customer_id")))


def kpi_summary(kpis: dict[str, DataFrame]) -> DataFrame:
    """One row per KPI: its row count and a headline number.

    Totals for revenue KPIs, the plain (unweighted) mean of the per-group rate
    for the two rate KPIs, and the row count for the alerts.
    """
    headline = {
        "daily_revenue": F.coalesce(F.sum("gross_revenue").cast("double"), F.lit(0.0)),
        "cancellation_rate_by_source": F.avg("cancellation_rate_pct"),
        "collection_rate_by_hotel": F.avg("collection_rate"),
        "overbooking_alerts": F.count(F.lit(1)).cast("double"),
        "customer_value": F.coalesce(F.sum("revenue_sum").cast("double"), F.lit(0.0)),
    }
    parts = [kpis[name].agg(F.lit(name).alias("kpi"),
                            F.count(F.lit(1)).alias("rows"),
                            headline[name].cast("double").alias("headline"))
             for name in KPI_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_reconciliation_by_booking(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per distinct booking: its first row's hotel, status and total against all payments recorded for it.

    ``payments`` are Silver payments (with ``dq_over_amount``). Payments are
    aggregated per booking_id first, then joined to the one-row-per-booking
    description; bookings without payments show count 0.
    """
    described = first_rows(bookings, "booking_id", ["hotel_id", "status", "total_amount"])
    paid = (payments.filter(F.col("booking_id").isNotNull())
            .groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("payments_count"),
                 F.sum("amount").alias("_paid"),
                 F.count_if(F.col("dq_over_amount")).alias("over_flags")))
    out = described.join(paid, "booking_id", "left")
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
    return out.select(
        "booking_id", "hotel_id", "status", "total_amount",
        F.coalesce(F.col("payments_count"), F.lit(0)).alias("payments_count"),
        paid_amount.alias("paid_amount"),
        (F.col("total_amount") - paid_amount).cast("decimal(23,2)").alias("open_amount"),
        F.coalesce(F.col("over_flags"), F.lit(0)).alias("over_flags"),
    )


def hotel_occupancy_by_night(bookings: DataFrame, rooms: DataFrame, status: str = STATUS_CONFIRMED) -> DataFrame:
    """Rooms occupied per hotel and night, against the rooms the hotel owns.

    A stay with the given status occupies its room on every night from check-in
    to the night before check-out. The hotel is the room's owner (Silver rooms),
    so occupied rooms never exceed the rooms counted; a room booked twice on a
    night counts once. Only nights with an occupied room appear.

    Stays join their room first (one row per booking row), then expand into
    nights; distinct (hotel, night, room) triples are combined in every map
    task before the shuffle, so a hotel's many nights spread over tasks.
    """
    owned = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("rooms"))
    stays = (bookings.filter((F.col("status") == F.lit(status)) & F.col("room_id").isNotNull()
                             & (F.col("checkout_date") > F.col("checkin_date")))
             .select("room_id", "checkin_date", "checkout_date")
             .join(rooms.select("room_id", "hotel_id"), "room_id"))
    nights = stays.select("hotel_id", "room_id",
                          F.explode(F.sequence(F.col("checkin_date"),
                                               F.date_sub(F.col("checkout_date"), 1))).alias("night"))
    occupied = (nights.distinct()
                .groupBy("hotel_id", "night").agg(F.count(F.lit(1)).alias("occupied_rooms")))
    return (occupied.join(owned, "hotel_id")
            .select("hotel_id", "night", "occupied_rooms", "rooms",
                    (F.col("occupied_rooms").cast("double") * F.lit(100.0) / F.col("rooms")).alias("occupancy_pct"))
            .orderBy("hotel_id", "night"))


def revenue_by_stay_night(bookings: DataFrame, status: str = STATUS_CONFIRMED) -> DataFrame:
    """Revenue and bookings per night, with each amount in equal shares over the nights of its stay.

    A stay without a known night counts whole on its check-in date. Each stay, however long, adds two rows: what starts to count on its
    first night, and the same taken off on its check-out date. Running sums over the dates then give every night's value.
    The shares are exact decimals, so that what is taken off leaves nothing behind.
    """
    nights = F.greatest(F.coalesce(F.datediff("checkout_date", "checkin_date"), F.lit(1)), F.lit(1))
    stays = bookings.filter((F.col("status") == F.lit(status)) & F.col("checkin_date").isNotNull()).select(
        "checkin_date", nights.alias("nights"), (F.coalesce("total_amount", F.lit(0)) / nights.cast("decimal(10,0)")).cast("decimal(30,16)").alias("share"))
    begins = stays.select(F.col("checkin_date").alias("date"), "share", F.lit(1).alias("bookings"))
    ends = stays.select(F.date_add("checkin_date", F.col("nights")).alias("date"), -F.col("share"), F.lit(-1))
    changes = begins.union(ends).groupBy("date").agg(F.sum("share").alias("share"), F.sum("bookings").alias("bookings"))
    # One row per date at most is left here, whatever the number of bookings.
    by_date = Window.orderBy("date")
    running = changes.select("date", F.sum("share").over(by_date).cast("double").alias("gross_revenue"),
                             F.sum("bookings").over(by_date).alias("bookings_count"), F.lead("date").over(by_date).alias("next"))
    return (running.filter("bookings_count > 0")
            .select(F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"), "gross_revenue", "bookings_count").orderBy("date"))


def room_nights_by_month(bookings: DataFrame, status: str = STATUS_CONFIRMED) -> DataFrame:
    """One row per stay and calendar month that it touches: the booking's columns, ``month`` (its first day) and ``month_nights``.

    Stays have the given status, a hotel and at least one night; they run from check-in to the night before check-out.
    """
    stays = bookings.filter((F.col("status") == F.lit(status)) & F.col("hotel_id").isNotNull() & (F.col("checkin_date") < F.col("checkout_date")))
    months = F.sequence(F.trunc("checkin_date", "month"), F.date_sub("checkout_date", 1), F.expr("interval 1 month"))
    return stays.withColumn("month", F.explode(months)).withColumn("month_nights", F.datediff(
        F.least("checkout_date", F.add_months("month", 1)), F.greatest("checkin_date", "month")).cast("long"))


def revpar_by_hotel_month(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per hotel and month: revenue, room-nights sold and available, average daily rate and revenue per available room.

    ``bookings`` has one current row per booking. Amounts are spread evenly over a stay's nights. The hotel is the booking's own.
    """
    nights = F.datediff("checkout_date", "checkin_date")
    revenue = F.coalesce(F.col("total_amount").cast("double"), F.lit(0.0)) * F.col("month_nights") / nights
    sold = room_nights_by_month(bookings).groupBy("hotel_id", "month").agg(F.sum(revenue).alias("revenue"), F.sum("month_nights").alias("room_nights_sold"))
    owned = rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("_rooms"))
    days = F.dayofmonth(F.last_day("month"))
    return (sold.join(owned, "hotel_id", "left")
            .withColumn("room_nights_available", F.coalesce(F.col("_rooms") * days, F.lit(0)).cast("long"))
            .select("hotel_id", "month", "revenue", "room_nights_sold", "room_nights_available",
                    (F.col("revenue") / F.col("room_nights_sold")).alias("adr"), C.ratio_or_zero("revenue", "room_nights_available").alias("revpar"))
            .orderBy("hotel_id", "month"))


def customer_repeat_rate(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Per check-in year and country: customers with a booking that isn't cancelled, those with more than one, and their share.

    ``bookings`` has one current row per booking, ``customers`` one per customer. Bookings are counted per customer before the join.
    """
    valid = F.coalesce(F.col("status") != F.lit(STATUS_CANCELLED), F.lit(True)) & F.col("checkin_date").isNotNull() & F.col("customer_id").isNotNull()
    counted = bookings.filter(valid).groupBy("customer_id", F.year("checkin_date").alias("year")).agg(F.count(F.lit(1)).alias("_bookings"))
    return (counted.join(customers.select("customer_id", "country").filter("country is not null"), "customer_id")
            .groupBy("year", "country").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_bookings") > 1).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")).orderBy("year", "country"))
