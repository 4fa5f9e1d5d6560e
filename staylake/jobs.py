"""Runnable jobs: each takes a SparkSession and the folder of raw landing tables
(``hotels``, ``rooms``, ``customers``, ``bookings``, ``payments``, one Parquet
file or folder each) and returns a DataFrame.

Jobs that store something (layers, quarantine, models) write under the lake
root of ``staylake.config`` in a folder of their own for that input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.config import dataset_root, is_stored, materialize, release
from staylake.operators import cleaning, kpis, overlaps, quality, reassign, stats
from staylake.plans import layers, mart
from staylake.schemas import TABLES, silver_columns
from staylake.sources.lake import write_layer, read_layer
from staylake.sources.landing import input_fingerprint, read_raw
from staylake.streaming import incremental


# ---------------------------------------------------------------- inputs

def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table with its landing order attached."""
    return read_raw(spark, tables_dir, name)


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: raw(spark, tables_dir, n) for n in TABLES}


def silver_hotels(spark, tables_dir):
    return cleaning.clean_hotels(raw(spark, tables_dir, "hotels"))


def silver_rooms(spark, tables_dir):
    return cleaning.clean_rooms(raw(spark, tables_dir, "rooms"))


def silver_customers(spark, tables_dir):
    return cleaning.clean_customers(raw(spark, tables_dir, "customers"))


def silver_bookings(spark, tables_dir):
    return cleaning.clean_bookings(raw(spark, tables_dir, "bookings"))


def silver_payments(spark, tables_dir):
    return cleaning.clean_payments(raw(spark, tables_dir, "payments"), silver_bookings(spark, tables_dir))


def _project(df: DataFrame, name: str) -> DataFrame:
    return df.select(*silver_columns(name))


# ---------------------------------------------------------------- cleaning

def clean_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver hotels: rows with country exactly 'XX' dropped, everything else unchanged."""
    return _project(silver_hotels(spark, tables_dir), "hotels")


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers: blank emails nulled, first landed row per customer_id."""
    return _project(silver_customers(spark, tables_dir), "customers")


def clean_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rooms: first landed row per room_id."""
    return _project(silver_rooms(spark, tables_dir), "rooms")


def clean_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bookings: dates parsed and repaired, negative amounts and invalid currencies nulled."""
    return _project(silver_bookings(spark, tables_dir), "bookings")


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver payments: orphan and over-amount flags against Silver bookings, invalid currencies nulled."""
    return _project(silver_payments(spark, tables_dir), "payments")


# ---------------------------------------------------------------- gold KPIs

def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed bookings per check-in date with gross revenue and count."""
    return kpis.daily_revenue(silver_bookings(spark, tables_dir))


def cancellation_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation rate per booking channel."""
    return kpis.cancellation_rate_by_source(silver_bookings(spark, tables_dir))


def collection_rate_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money paid against value booked, per hotel."""
    return kpis.collection_rate_by_hotel(silver_bookings(spark, tables_dir), silver_payments(spark, tables_dir))


def overbooking_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every overlapping pair of stays in the same room, with the shared interval."""
    return overlaps.overbooking_alerts(silver_bookings(spark, tables_dir))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, revenue and average ticket per customer who has bookings."""
    return kpis.customer_value(silver_bookings(spark, tables_dir), silver_customers(spark, tables_dir))


def gold_kpis(spark: SparkSession, bookings: DataFrame, payments: DataFrame,
              customers: DataFrame) -> dict[str, DataFrame]:
    """The five Gold KPI plans over Silver tables."""
    return {
        "daily_revenue": kpis.daily_revenue(bookings),
        "cancellation_rate_by_source": kpis.cancellation_rate_by_source(bookings),
        "collection_rate_by_hotel": kpis.collection_rate_by_hotel(bookings, payments),
        "overbooking_alerts": overlaps.overbooking_alerts(bookings),
        "customer_value": kpis.customer_value(bookings, customers),
    }


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One headline number and the row count for each Gold KPI."""
    return kpis.kpi_summary(gold_kpis(spark, silver_bookings(spark, tables_dir),
                                      silver_payments(spark, tables_dir), silver_customers(spark, tables_dir)))


def payment_reconciliation_by_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking: Silver total against all payments recorded for it."""
    return kpis.payment_reconciliation_by_booking(silver_bookings(spark, tables_dir),
                                                  silver_payments(spark, tables_dir))


def hotel_occupancy_by_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms occupied by confirmed stays per hotel and night, and the occupancy rate."""
    return kpis.hotel_occupancy_by_night(silver_bookings(spark, tables_dir), silver_rooms(spark, tables_dir))


def overbooking_conflict_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of a room's overlapping stays."""
    return overlaps.conflict_groups(overbooking_alerts(spark, tables_dir))


def latest_bookings(spark, tables_dir):
    """One Silver row per booking id: the one that landed last."""
    return cleaning.keep_last(silver_bookings(spark, tables_dir), ["booking_id"])


def room_reassignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A free room of the same hotel and type for every clashing stay that can't keep its own."""
    rooms = silver_rooms(spark, tables_dir)
    return reassign.reassign_rooms(reassign.room_stays(latest_bookings(spark, tables_dir), rooms), rooms)


def revenue_by_stay_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue spread evenly over the nights of each stay."""
    return kpis.revenue_by_stay_night(silver_bookings(spark, tables_dir))


def revpar_by_hotel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per available room and average daily rate per hotel and month."""
    return kpis.revpar_by_hotel_month(latest_bookings(spark, tables_dir), silver_rooms(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers with more than one non-cancelled booking per year and country."""
    return kpis.customer_repeat_rate(latest_bookings(spark, tables_dir), silver_customers(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def table_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return quality.table_metrics(raw_tables(spark, tables_dir))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared primary and foreign keys in the raw tables."""
    return quality.constraint_violations(raw_tables(spark, tables_dir))


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows changed, dropped or flagged by each cleaning rule."""
    return quality.dq_report(raw_tables(spark, tables_dir))


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payments of unknown bookings; writes them to the quarantine table (overwriting) and returns it."""
    orphans = quality.orphan_payments(raw(spark, tables_dir, "payments"), raw(spark, tables_dir, "bookings")) \
        .select("payment_id", "booking_id", "status", "amount")
    root = dataset_root(spark, tables_dir)
    write_layer(orphans, root, "quarantine", "orphan_payments")
    return read_layer(spark, root, "quarantine", "orphan_payments")



# ---------------------------------------------------------------- booking mart and price-model rows

def mart_rows(spark, tables_dir):
    return mart.booking_mart(silver_bookings(spark, tables_dir), silver_rooms(spark, tables_dir),
                             silver_hotels(spark, tables_dir), silver_customers(spark, tables_dir))


def training_rows_of(spark, tables_dir):
    return mart.training_rows(mart.booking_features(mart_rows(spark, tables_dir)))


# Training rows written in this process, by session, folder and state of its files.
_TRAINING_ROWS: dict[tuple[str, str, str], DataFrame] = {}


def stored_training_rows(spark, tables_dir) -> DataFrame:
    """The training rows as a table, written once for every state of the input files and shared by all jobs of this process.

    Dates are parsed and the four tables joined for the first job only. Changed files give a new table, and the old one is deleted.
    """
    key = (spark.sparkContext.applicationId, tables_dir, input_fingerprint(spark, tables_dir))
    if key not in _TRAINING_ROWS or not is_stored(_TRAINING_ROWS[key]):
        for old in [k for k in _TRAINING_ROWS if k[:2] == key[:2]]:
            release(_TRAINING_ROWS.pop(old))
        _TRAINING_ROWS[key] = materialize(training_rows_of(spark, tables_dir))
    return _TRAINING_ROWS[key]


def filtered_rows(spark, tables_dir, exact: bool = True):
    """IQR-filtered training rows. The quartiles, the filter and every later pass of a job read the stored training rows."""
    return mart.iqr_filter(stored_training_rows(spark, tables_dir), exact=exact)


def booking_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bookings joined with their room, hotel and customer."""
    return mart_rows(spark, tables_dir)


def booking_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay, calendar, season, lead-time and per-night price features of every mart row."""
    return mart.booking_features(mart_rows(spark, tables_dir))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows fit for price training."""
    return training_rows_of(spark, tables_dir)


def iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without price outliers (1.5 IQR rule, exact quartiles)."""
    return filtered_rows(spark, tables_dir)


def iqr_filter_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows without price outliers, with approximate quartiles for very large inputs."""
    return filtered_rows(spark, tables_dir, exact=False)


PREVIEW_COLUMNS = ["booking_id", "customer_id", "hotel_id", "room_id", "checkin_date", "checkout_date",
                   "total_amount", "status", "room_type_desc", "hotel_name", "first_name"]


def mart_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The mart rows with the smallest booking ids (a top-n, planned as a per-task top-n and a merge)."""
    return mart_rows(spark, tables_dir).orderBy("booking_id").limit(n).select(*PREVIEW_COLUMNS)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of n Silver booking rows for trial runs."""
    return stats.sample_rows(clean_bookings(spark, tables_dir), n, seed)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per model input over the filtered rows, inputs with gaps only."""
    return stats.null_counts(filtered_rows(spark, tables_dir), [*mart.NUMERIC_INPUTS, *mart.CATEGORICAL_INPUTS])


def describe_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, median, min, max and std of the filtered price."""
    return stats.describe(filtered_rows(spark, tables_dir), mart.TARGET)


def describe_target_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_target with an approximate median."""
    return stats.describe(filtered_rows(spark, tables_dir), mart.TARGET, exact=False)


CORRELATED = ["duration_of_stay", "max_occupancy", "stars", "nights", "days_in_advance"]


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the filtered price with each numeric attribute."""
    return stats.correlations(filtered_rows(spark, tables_dir), mart.TARGET, CORRELATED)


def price_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the filtered price."""
    return stats.histogram(filtered_rows(spark, tables_dir), mart.TARGET, bins)


def price_density(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the filtered price."""
    return stats.kernel_density(filtered_rows(spark, tables_dir), mart.TARGET, points)


def price_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the filtered price."""
    return stats.box_stats(filtered_rows(spark, tables_dir), mart.TARGET)


def price_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the filtered price with approximate quartiles."""
    return stats.box_stats(filtered_rows(spark, tables_dir), mart.TARGET, exact=False)


BOX_CATEGORIES = ["room_type_desc", "hotel_country", "season", "status"]


def price_box_stats_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the filtered price per level of room type, hotel country, season and status."""
    return stats.box_stats_by_category(filtered_rows(spark, tables_dir), mart.TARGET, BOX_CATEGORIES) \
        .orderBy("category", "level")


TEST_FRACTION = 0.2
SPLIT_SEED = 42


def split_rows(spark, tables_dir):
    return stats.hash_split(filtered_rows(spark, tables_dir), "booking_id", TEST_FRACTION, SPLIT_SEED)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filtered row assigned to train or test by a seeded hash of its booking id."""
    return split_rows(spark, tables_dir).select("booking_id", "split")


# ---------------------------------------------------------------- layer stages

def _layer_exists(spark: SparkSession, root: str, layer: str, names) -> bool:
    try:
        for n in names:
            read_layer(spark, root, layer, n).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


def bronze_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the raw tables of ``tables_dir`` in Bronze; one row per table with rows and columns."""
    return layers.run_bronze(spark, tables_dir, dataset_root(spark, tables_dir))


def silver_transformation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleans Bronze into Silver (landing Bronze first if it is not there); rows in and out per table."""
    root = dataset_root(spark, tables_dir)
    if not _layer_exists(spark, root, layers.BRONZE, TABLES):
        layers.run_bronze(spark, tables_dir, root)
    return layers.run_silver(spark, root)


def gold_kpi_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes and writes the Gold KPIs from Silver (building earlier layers first if missing)."""
    root = dataset_root(spark, tables_dir)
    if not _layer_exists(spark, root, layers.SILVER, ("bookings", "payments", "customers")):
        if not _layer_exists(spark, root, layers.BRONZE, TABLES):
            layers.run_bronze(spark, tables_dir, root)
        layers.run_silver(spark, root)
    return layers.run_gold(spark, root)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing to Bronze to Silver to Gold as one job; rows per layer and table."""
    return layers.run_refresh(spark, tables_dir, dataset_root(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def bronze_incremental_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests landing files into Bronze as they arrive, each exactly once."""
    return incremental.ingest_bronze_incremental(spark, tables_dir, dataset_root(spark, tables_dir))


def daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily revenue kept current from a stream of bookings."""
    return incremental.daily_revenue_stream(spark, tables_dir, dataset_root(spark, tables_dir))


def payment_flags_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments flagged against Silver bookings as they arrive, appended to Silver payments."""
    return incremental.payment_flags_stream(spark, tables_dir, dataset_root(spark, tables_dir),
                                            silver_bookings(spark, tables_dir)) \
        .select(*silver_columns("payments"))


def overbooking_alerts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overbooking alerts raised as bookings arrive, against every earlier stay of the room."""
    return incremental.overbooking_alerts_stream(spark, tables_dir, dataset_root(spark, tables_dir))


def booking_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per booking, kept up to date from a stream of bookings."""
    return _project(incremental.booking_current_state_stream(spark, tables_dir, dataset_root(spark, tables_dir)), "bookings")
