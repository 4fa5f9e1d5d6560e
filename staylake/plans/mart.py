"""The booking mart and the price-model rows derived from it.

``booking_mart`` joins Silver bookings with their room, hotel and customer;
``booking_features`` derives stay, calendar, season, lead-time and per-night
price features; ``training_rows`` and ``iqr_filter`` keep the rows fit to train
a price model on.

The joins are plain equi-joins: Spark broadcasts a dimension only when its
measured size is under the broadcast threshold (and AQE re-checks that at run
time), and otherwise sort-merge joins it, splitting skewed partitions such as
the flagship hotel's. Inner joins drop null keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import columns as C
from staylake.operators import stats

MART_COLUMNS = [
    "booking_id", "customer_id", "hotel_id", "room_id", "created_at", "checkin_date", "checkout_date", "nights",
    "currency", "total_amount", "status", "source", "room_type_code", "room_type_desc", "max_occupancy",
    "hotel_name", "stars", "hotel_country", "first_name", "last_name", "email", "customer_country", "gdpr_optin",
]

FEATURE_COLUMNS = [
    "booking_id", "customer_id", "hotel_id", "room_id", "status", "nights", "total_amount", "room_type_desc",
    "max_occupancy", "stars", "hotel_country", "duration_of_stay", "booking_month", "booking_quarter",
    "day_of_week_checkin", "is_weekend", "season", "days_in_advance", "price_per_night",
]

# Inputs of the price model: standardized numbers, then one-hot categories.
NUMERIC_INPUTS = ["duration_of_stay", "max_occupancy", "booking_month", "stars", "days_in_advance"]
CATEGORICAL_INPUTS = ["room_type_desc", "hotel_country", "season", "is_weekend"]
TARGET = "total_amount"


def booking_mart(bookings: DataFrame, rooms: DataFrame, hotels: DataFrame, customers: DataFrame) -> DataFrame:
    """One wide row per booking row that finds its room, its own hotel_id's hotel and its customer.

    Hotel and customer ``country`` are renamed ``hotel_country`` and
    ``customer_country`` so neither is lost to a name clash.
    """
    b = bookings.select(*MART_COLUMNS[:12])
    r = rooms.select("room_id", "room_type_code", "room_type_desc", "max_occupancy")
    h = hotels.select("hotel_id", "hotel_name", "stars", F.col("country").alias("hotel_country"))
    c = customers.select("customer_id", "first_name", "last_name", "email",
                         F.col("country").alias("customer_country"), "gdpr_optin")
    return b.join(r, "room_id").join(h, "hotel_id").join(c, "customer_id").select(*MART_COLUMNS)


def calendar_features(checkin: Column) -> list[Column]:
    """The inputs of the price model that follow from the check-in date alone."""
    month = F.month(checkin)
    return [month.alias("booking_month"), F.when(C.weekday_monday0(checkin) >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
            C.season_of_month(month).alias("season")]


def booking_features(mart: DataFrame) -> DataFrame:
    """Stay, calendar, season, lead-time and per-night price features of every mart row."""
    cin, cout = F.col("checkin_date"), F.col("checkout_date")
    duration = F.datediff(cout, cin)
    month, weekend, season = calendar_features(cin)
    return mart.select(
        "booking_id", "customer_id", "hotel_id", "room_id", "status", "nights", "total_amount", "room_type_desc",
        "max_occupancy", "stars", "hotel_country",
        duration.alias("duration_of_stay"),
        month,
        F.quarter(cin).alias("booking_quarter"),
        C.weekday_monday0(cin).alias("day_of_week_checkin"),
        weekend,
        season,
        F.datediff(cin, F.col("created_at")).alias("days_in_advance"),
        F.when(duration != 0, F.col("total_amount").cast("double") / duration.cast("double"))
        .alias("price_per_night"),
    )


def training_rows(features: DataFrame) -> DataFrame:
    """Rows with a known positive price, a positive stay, known occupancy and a non-negative lead time."""
    return features.filter(
        F.col("total_amount").isNotNull() & F.col("duration_of_stay").isNotNull()
        & F.col("max_occupancy").isNotNull()
        & (F.col("duration_of_stay") > 0) & (F.col("total_amount") > 0)
        & (F.col("days_in_advance") >= 0))


def iqr_filter(rows: DataFrame, column: str = TARGET, k: float = 1.5, exact: bool = True) -> DataFrame:
    """Keeps rows inside [Q1 - k*IQR, Q3 + k*IQR], fences included.

    Quartiles are exact (linear interpolation) by default, or approximate with a
    rank error under 0.1% when ``exact`` is False, for inputs whose distinct
    values are too many for an exact quantile. The fences are one scalar
    subquery, computed once and applied as constants in the filter.
    """
    q = stats.quantiles(rows, column, [0.25, 0.75], exact=exact)
    fences = q.select(F.struct(
        (F.col("q")[0] - F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
        (F.col("q")[1] + F.lit(k) * (F.col("q")[1] - F.col("q")[0])).alias("hi"))).scalar()
    v = F.col(column).cast("double")
    return rows.filter((v >= fences.getField("lo")) & (v <= fences.getField("hi")))
