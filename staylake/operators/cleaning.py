"""Cleaning rules (Bronze to Silver).

Generic rules take column names; ``clean_*`` combine them per table. Rules that
depend on landing order read the ``_source_file`` / ``_source_row`` columns that
the readers attach, and keep them, so cleaning its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import columns as C
from staylake.schemas import INVALID_COUNTRY, LANDING_ORDER, SILVER_SCHEMAS, VALID_CURRENCIES


def drop_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    """Removes rows whose value equals ``value`` exactly; nulls stay."""
    return df.filter(C.null_safe_differs(column, value))


def dedup_keep_first(df: DataFrame, keys: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """One row per key: the first in ``order``. Null keys count as equal.

    Planned as an aggregate of ``min(struct(order..., rest...))``: the partial
    aggregate keeps one row per key in every map task before the shuffle, so a
    key with millions of copies never reaches one task as millions of rows.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_first.{c}").alias(c) for c in (*rest, *order)]) \
        .select(*df.columns)


def keep_last(df: DataFrame, keys: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """One row per key: the last in ``order``, whole, also where it has nulls. Planned like ``dedup_keep_first``."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_last")
    return df.groupBy(*keys).agg(last).select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in df.columns])


def first_rows(df: DataFrame, key: str, values: list[str], order: tuple[str, ...] = LANDING_ORDER) -> DataFrame:
    """``key`` plus ``values`` from the first landed row of each non-null key."""
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_first")
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in values]))


def typed(df: DataFrame, name: str) -> DataFrame:
    """Casts the table's columns to their Silver types once; text dates follow ``parse_iso_date``.

    Raw Parquet columns that already have the type pass through unchanged.
    Columns not in the schema (landing order, ingestion time) are kept. Dates are
    parsed by a generator of one row: a later filter on them then reads the parsed
    dates, where Spark would otherwise parse anew for every mention of a date in it.
    """
    schema = SILVER_SCHEMAS[name]
    types = {f.name: f.dataType for f in schema.fields}
    current = dict(df.dtypes)
    exprs, dates = [], []
    for c in df.columns:
        target = types.get(c)
        if target is None or current[c] == target.simpleString():
            exprs.append(F.col(c))
        elif target.typeName() == "date":
            dates.append(C.parse_iso_date(c).alias(c))
        else:
            exprs.append(F.col(c).try_cast(target).alias(c))
    parsed = [F.inline(F.array(F.struct(*dates)))] if dates else []
    return df.select(*exprs, *parsed).select(*df.columns)


def swap_inverted(df: DataFrame, start: str, end: str) -> DataFrame:
    """Swaps the two dates where both are known and start is after end; otherwise nothing changes."""
    inverted = F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) > F.col(end))
    return df.withColumns({
        start: F.when(inverted, F.col(end)).otherwise(F.col(start)),
        end: F.when(inverted, F.col(start)).otherwise(F.col(end)),
    })


def clean_hotels(hotels: DataFrame) -> DataFrame:
    """Drops hotels whose country is exactly 'XX'; a null or differently written country stays."""
    return drop_sentinel(typed(hotels, "hotels"), "country", INVALID_COUNTRY)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Blank emails become null, then the first landed row per customer_id is kept."""
    df = typed(customers, "customers").withColumn("email", C.blank_to_null("email"))
    return dedup_keep_first(df, ["customer_id"])


def clean_rooms(rooms: DataFrame) -> DataFrame:
    """Keeps the first landed row per room_id; values are unchanged."""
    return dedup_keep_first(typed(rooms, "rooms"), ["room_id"])


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Parses and repairs dates, nulls negative amounts and invalid currencies. Keeps every row.

    One projection: the date parse, the swap of inverted stays, the amount and
    currency rules all fuse into a single code-generated stage with the scan.
    """
    df = typed(bookings, "bookings")
    df = swap_inverted(df, "checkin_date", "checkout_date")
    return df.withColumns({
        "total_amount": C.negative_to_null("total_amount"),
        "currency": C.allowlist_or_null("currency", VALID_CURRENCIES),
    })


def booking_totals(bookings_clean: DataFrame) -> DataFrame:
    """booking_id -> total_amount of the first landed clean row with that id."""
    return first_rows(bookings_clean, "booking_id", ["total_amount"])


def lookup_join(left: DataFrame, lookup: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Left join to a lookup that has one row per non-null ``key``.

    Left rows with a null key cannot match; they join on a key made from their
    own ``spread_by`` column instead, so they scatter over all partitions rather
    than piling into the one partition that null hashes to.
    """
    lk = "_lookup_key"
    lnull = "_lookup_null"
    left_k = left.withColumns({
        lk: F.coalesce(F.col(key), F.col(spread_by).cast("string")),
        lnull: F.col(key).isNull(),
    })
    right_k = lookup.withColumnsRenamed({key: lk}).withColumn(lnull, F.lit(False))
    return left_k.join(right_k, [lk, lnull], "left").drop(lk, lnull)


def clean_payments(payments: DataFrame, bookings_clean: DataFrame) -> DataFrame:
    """Flags payments against Silver bookings and nulls invalid currencies. Keeps every row.

    ``dq_orphan``: the first clean booking row with the payment's booking_id has
    no total (unknown booking, null id, or a null or nulled total).
    ``dq_over_amount``: the amount exceeds that total; false when either is null.
    """
    return flag_payments(typed(payments, "payments"), booking_totals(bookings_clean))


def flag_payments(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """The payment rules against a booking_id -> total_amount lookup (one row per booking).

    Works on batch and streaming payments alike; the lookup is the static side.
    """
    lookup = totals.withColumnRenamed("total_amount", "_booking_total")
    return (lookup_join(payments, lookup, "booking_id", "payment_id")
            .withColumns({
                "currency": C.allowlist_or_null("currency", VALID_CURRENCIES),
                "dq_orphan": F.col("_booking_total").isNull(),
                "dq_over_amount": F.coalesce(F.col("amount") > F.col("_booking_total"), F.lit(False)),
            })
            .drop("_booking_total"))


def silver_projection(df: DataFrame, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The Silver columns of a table in declared order, plus any columns named in ``keep``."""
    cols = [f.name for f in SILVER_SCHEMAS[name].fields]
    return df.select(*cols, *[c for c in keep if c in df.columns])


def select_available(df: DataFrame, columns: list[str]) -> DataFrame:
    """Projects the requested columns that exist, in the requested order, and ignores the rest."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])
