"""Table names, typed Silver schemas and the fixed value lists of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import types as T

# The five landing tables, in the order the stages process them.
TABLES = ("hotels", "rooms", "customers", "bookings", "payments")

# Primary key of each table (its first column).
PRIMARY_KEYS = {
    "hotels": "hotel_id",
    "rooms": "room_id",
    "customers": "customer_id",
    "bookings": "booking_id",
    "payments": "payment_id",
}

# Declared foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("rooms", "hotel_id", "hotels", "hotel_id"),
    ("bookings", "hotel_id", "hotels", "hotel_id"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("bookings", "room_id", "rooms", "room_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
)

# Currencies the cleaning keeps; anything else (case and spaces matter) becomes null.
VALID_CURRENCIES = ("EUR", "USD", "GBP")

# Country code that marks an invalid hotel row.
INVALID_COUNTRY = "XX"

# Booking status values the KPIs name.
STATUS_CONFIRMED = "confirmed"
STATUS_CANCELLED = "cancelled"

# Columns that record where a row landed: file path and row position in that file.
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
LANDING_ORDER = (SOURCE_FILE, SOURCE_ROW)

# Stamp added to every Bronze table.
INGESTION_DATE = "ingestion_date"

SILVER_SCHEMAS = {
    "hotels": T.StructType([
        T.StructField("hotel_id", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("country", T.StringType()),
    ]),
    "rooms": T.StructType([
        T.StructField("room_id", T.StringType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("room_type_code", T.StringType()),
        T.StructField("room_type_desc", T.StringType()),
        T.StructField("max_occupancy", T.IntegerType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gdpr_optin", T.ByteType()),
    ]),
    "bookings": T.StructType([
        T.StructField("booking_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("hotel_id", T.StringType()),
        T.StructField("room_id", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("checkout_date", T.DateType()),
        T.StructField("nights", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.StringType()),
        T.StructField("booking_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("dq_orphan", T.BooleanType()),
        T.StructField("dq_over_amount", T.BooleanType()),
    ]),
}

# Raw columns of each landing table (the Silver columns minus the payment flags).
RAW_COLUMNS = {
    name: [f.name for f in schema.fields if f.name not in ("dq_orphan", "dq_over_amount")]
    for name, schema in SILVER_SCHEMAS.items()
}


def silver_columns(name: str) -> list[str]:
    return [f.name for f in SILVER_SCHEMAS[name].fields]
