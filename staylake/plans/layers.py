"""The batch stages: landing -> Bronze -> Silver -> Gold.

Each stage reads only what the previous one wrote, overwrites its tables
whole, and returns a small report frame. Row counts come from ``observe`` on
the writes, so reporting costs no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import cleaning, kpis, overlaps
from staylake.operators.quality import column_audit, data_columns
from staylake.schemas import INGESTION_DATE, TABLES, silver_columns
from staylake.sources.lake import read_layer, write_if_nonempty, write_layer
from staylake.sources.landing import discover_tables, read_table, with_landing_order

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def run_bronze(spark: SparkSession, landing_dir: str, root: str, fmt: str = "parquet",
               ingested_at: dt.datetime | None = None) -> DataFrame:
    """Lands every raw table found in ``landing_dir`` in Bronze, unchanged.

    Adds ``ingestion_date``, one timestamp taken once for the run and shared by
    all tables, and the landing order columns. Stops at the first table that
    fails, after logging which one. Finding no table is a successful no-op.
    Returns (table_name, rows, columns) with the raw column count.
    """
    found = discover_tables(spark, landing_dir)
    if not found:
        log.warning("no landing tables in %s", landing_dir)
    stamp = ingested_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    report = []
    for name, (path, src_fmt) in found.items():
        try:
            raw = with_landing_order(read_table(spark, path, src_fmt), src_fmt)
            ncols = len(data_columns(raw))
            rows = write_layer(raw.withColumn(INGESTION_DATE, F.lit(stamp).cast("timestamp")),
                               root, BRONZE, name, fmt)
        except Exception:
            log.exception("bronze ingestion failed at table %s", name)
            raise
        report.append((name, rows, ncols))
    return _report(spark, report, "table_name string, rows bigint, columns int")


def read_silver(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A Silver table with its declared types, also where the layer is kept as text."""
    return cleaning.typed(read_layer(spark, root, SILVER, name, fmt), name)


def run_silver(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Cleans the five Bronze tables into typed Silver tables; bookings are written before payments,
    and payments are judged against the written Silver bookings.

    Returns (table_name, rows_in, rows_out).
    """
    bronze = {n: read_layer(spark, root, BRONZE, n, fmt) for n in TABLES}
    cleaners = {
        "hotels": cleaning.clean_hotels,
        "customers": cleaning.clean_customers,
        "rooms": cleaning.clean_rooms,
        "bookings": cleaning.clean_bookings,
    }
    report = []
    for name in ("hotels", "customers", "rooms", "bookings"):
        rows_in = bronze[name].count()
        rows_out = write_layer(cleaners[name](bronze[name]), root, SILVER, name, fmt)
        report.append((name, rows_in, rows_out))
    silver_bookings = read_silver(spark, root, "bookings", fmt)
    rows_in = bronze["payments"].count()
    rows_out = write_layer(cleaning.clean_payments(bronze["payments"], silver_bookings), root, SILVER,
                           "payments", fmt)
    report.append(("payments", rows_in, rows_out))
    order = {n: i for i, n in enumerate(TABLES)}
    report.sort(key=lambda r: order[r[0]])
    return _report(spark, report, "table_name string, rows_in bigint, rows_out bigint")


def gold_plans(bookings: DataFrame, payments: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_revenue": kpis.daily_revenue(bookings),
        "cancellation_rate_by_source": kpis.cancellation_rate_by_source(bookings),
        "collection_rate_by_hotel": kpis.collection_rate_by_hotel(bookings, payments),
        "overbooking_alerts": overlaps.overbooking_alerts(bookings),
        "customer_value": kpis.customer_value(bookings, customers),
    }


def run_gold(spark: SparkSession, root: str, fmt: str = "parquet", skip_empty: bool = True) -> DataFrame:
    """Computes the five KPIs from Silver bookings, payments and customers and writes the non-empty ones.

    An empty KPI is skipped (its previous table survives) unless ``skip_empty``
    is False. Returns (kpi, rows, written).
    """
    bookings, payments, customers = (read_silver(spark, root, n, fmt) for n in ("bookings", "payments", "customers"))
    report = []
    for name, plan in gold_plans(bookings, payments, customers).items():
        rows, written = write_if_nonempty(plan, root, GOLD, name, fmt, skip_empty)
        if not written:
            log.warning("gold table %s is empty and was not written", name)
        report.append((name, rows, written))
    return _report(spark, report, "kpi string, rows bigint, written boolean")


def run_refresh(spark: SparkSession, landing_dir: str, root: str, fmt: str = "parquet") -> DataFrame:
    """Landing to Bronze to Silver to Gold in one job; returns (layer, table_name, rows)."""
    bronze = run_bronze(spark, landing_dir, root, fmt).collect()
    silver = run_silver(spark, root, fmt).collect()
    gold = run_gold(spark, root, fmt).collect()
    rows = ([(BRONZE, r.table_name, r.rows) for r in bronze]
            + [(SILVER, r.table_name, r.rows_out) for r in silver]
            + [(GOLD, r.kpi, r.rows) for r in gold])
    return _report(spark, rows, "layer string, table_name string, rows bigint")


def refresh_and_audit(spark: SparkSession, landing_dir: str, root: str, fmt: str = "csv") -> DataFrame:
    """Refreshes all three layers, kept as ``fmt``, and counts the rows and nulls of every column that they hold afterwards.

    Comparing a column's nulls between layers shows where values were lost. The tables are read back from their files. An empty KPI
    isn't written; its columns are listed with no rows. Columns that the stages add (landing order, ingestion time) are left out.
    Returns (layer, table_name, column_name, rows, nulls).
    """
    tables = run_bronze(spark, landing_dir, root, fmt).collect()
    run_silver(spark, root, fmt)
    written = {r["kpi"]: r["written"] for r in run_gold(spark, root, fmt).collect()}
    audits = []
    for name in (r["table_name"] for r in tables):
        bronze = read_layer(spark, root, BRONZE, name, fmt)
        audits.append(column_audit(bronze, BRONZE, name, data_columns(bronze)))
        audits.append(column_audit(read_layer(spark, root, SILVER, name, fmt), SILVER, name, silver_columns(name)))
    plans = gold_plans(*(read_silver(spark, root, n, fmt) for n in ("bookings", "payments", "customers")))
    for name, plan in plans.items():
        table = read_layer(spark, root, GOLD, name, fmt) if written[name] else spark.createDataFrame([], plan.schema)
        audits.append(column_audit(table, GOLD, name, plan.columns))
    report = audits[0]
    for audit in audits[1:]:
        report = report.unionByName(audit)
    return report
