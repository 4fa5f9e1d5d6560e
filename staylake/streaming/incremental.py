"""Structured Streaming versions of the ingestion, revenue, payment and overbooking jobs.

Landing files of a table are picked up as they arrive (file names
``<table>.parquet``, ``<table>_*.parquet`` or ``<table>-*.parquet`` in the
landing folder). Every query keeps its progress in a checkpoint under the
lake root, so a restart resumes after the last committed micro-batch:

* Bronze and Silver payments are appended through the file sink, whose commit
  log makes each file's rows visible exactly once.
* Daily revenue is a running aggregate without a watermark (late rows for old
  days still count); its state is one row per day, and each batch overwrites
  the Gold table with the complete result.
* Overbooking alerts keep every room's earlier stays in a table partitioned
  by batch; each batch's alerts and stays are written to partitions of that
  batch id, so replaying a batch after a failure rewrites, never duplicates.
* The current state of bookings is a table in versions. Each batch leaves its
  latest row per booking; what is new is then merged into the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import cleaning, overlaps
from staylake.schemas import INGESTION_DATE, SOURCE_FILE, SOURCE_ROW, TABLES
from staylake.sources.versions import new_version, publish, published


# By default the file source ignores files a week older than the newest one it has seen; backfills are older.
MAX_FILE_AGE = "36500d"


def landing_glob(name: str) -> str:
    return f"{{{name}.parquet,{name}_*.parquet,{name}-*.parquet}}"


def landing_path(landing_dir: str, name: str) -> str:
    """A pattern for a table's landing files, which may also be folders of part files."""
    return f"{landing_dir.rstrip('/')}/{landing_glob(name)}"


def landing_schema(spark: SparkSession, landing_dir: str, name: str):
    return spark.read.parquet(landing_path(landing_dir, name)).schema


def landing_stream(spark: SparkSession, landing_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landing files of one table as a stream, with landing order attached."""
    reader = (spark.readStream.format("parquet")
              .schema(landing_schema(spark, landing_dir, name))
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    df = reader.load(landing_path(landing_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias(SOURCE_FILE),
                     F.col("_metadata.row_index").cast("long").alias(SOURCE_ROW))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _has_files(spark: SparkSession, landing_dir: str, name: str) -> bool:
    try:
        landing_schema(spark, landing_dir, name)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def ingest_bronze_incremental(spark: SparkSession, landing_dir: str, root: str,
                              max_files: int | None = None) -> DataFrame:
    """Appends each new landing file to its Bronze table once; returns (table_name, rows, files)."""
    report = []
    for name in TABLES:
        if not _has_files(spark, landing_dir, name):
            continue
        out = f"{root}/bronze_incremental/{name}"
        stream = landing_stream(spark, landing_dir, name, max_files).withColumn(INGESTION_DATE, F.current_timestamp())
        _run(stream.writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/_streams/bronze/{name}")
             .outputMode("append").trigger(availableNow=True).start(out))
        stats = spark.read.parquet(out).agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct(SOURCE_FILE).alias("files")).first()
        report.append((name, stats["rows"], stats["files"]))
    return spark.createDataFrame(report, "table_name string, rows bigint, files bigint")


def daily_revenue_stream(spark: SparkSession, landing_dir: str, root: str,
                         max_files: int | None = None) -> DataFrame:
    """Maintains Gold daily revenue while bookings arrive; returns the maintained table by date."""
    out = f"{root}/gold_stream/daily_revenue"
    bookings = cleaning.clean_bookings(landing_stream(spark, landing_dir, "bookings", max_files))
    revenue = (bookings.filter((F.col("status") == "confirmed") & F.col("checkin_date").isNotNull())
               .groupBy(F.col("checkin_date").alias("date"))
               .agg(F.sum("total_amount").alias("_sum"), F.count("booking_id").alias("bookings_count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select("date",
                     F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
                     .alias("gross_revenue"),
                     "bookings_count").write.mode("overwrite").parquet(out)

    _run(revenue.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{root}/_streams/daily_revenue")
         .trigger(availableNow=True).start())
    return spark.read.parquet(out).orderBy("date")


def payment_flags_stream(spark: SparkSession, landing_dir: str, root: str, silver_bookings: DataFrame,
                         max_files: int | None = None) -> DataFrame:
    """Flags arriving payments against Silver bookings and appends them to a Silver payments table.

    The booking totals (first landed row per booking id) are written once as a
    lookup table before the stream starts; each micro-batch joins to it.
    """
    lookup_path = f"{root}/silver_stream/_booking_totals"
    cleaning.booking_totals(silver_bookings).write.mode("overwrite").parquet(lookup_path)
    payments = cleaning.typed(landing_stream(spark, landing_dir, "payments", max_files), "payments")
    flagged = cleaning.flag_payments(payments, spark.read.parquet(lookup_path))
    out = f"{root}/silver_stream/payments"
    _run(flagged.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/_streams/payment_flags")
         .trigger(availableNow=True).start(out))
    return spark.read.parquet(out)


def overbooking_alerts_stream(spark: SparkSession, landing_dir: str, root: str,
                              max_files: int | None = None) -> DataFrame:
    """Emits the overlap pairs each arriving booking row completes with every earlier row of its room."""
    stays_path = f"{root}/gold_stream/_stays"
    alerts_path = f"{root}/gold_stream/overbooking_alerts"
    bookings = cleaning.clean_bookings(landing_stream(spark, landing_dir, "bookings", max_files))

    def emit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = overlaps.collapse_stays(batch).persist()
        try:
            earlier = (session.read.parquet(stays_path).filter(F.col("batch_id") < batch_id).drop("batch_id"))
            earlier = earlier.join(new.select("room_id").distinct(), "room_id", "left_semi")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            earlier = None
        pairs = overlaps.stay_pairs(new, new)
        if earlier is not None:
            pairs = pairs.unionByName(overlaps.stay_pairs(new, earlier)) \
                .unionByName(overlaps.stay_pairs(earlier, new))
        (overlaps.expand_copies(pairs).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(alerts_path))
        (new.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(stays_path))
        new.unpersist()

    _run(bookings.writeStream.foreachBatch(emit)
         .option("checkpointLocation", f"{root}/_streams/overbooking_alerts")
         .trigger(availableNow=True).start())
    try:
        return spark.read.parquet(alerts_path).select(*overlaps.PAIR_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], "room_id string, booking_id_1 string, booking_id_2 string, "
                                         "overlap_start date, overlap_end date")


def booking_current_state_stream(spark: SparkSession, landing_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Keeps one row per booking while bookings arrive: the cleaned row that landed last, whatever the order of arrival.

    A batch is first reduced to its latest row per booking, which goes to a folder of the batch's own. Merging keeps the
    row that landed last, so it gives the same table in any order and any number of times: a batch repeated after a stop changes
    nothing, nor do copies. The changes since the last published table are merged into a new version of it when the stream
    has caught up. Until then, and after a stop, readers find the version before.
    """
    table, changes = f"{root}/silver_stream/current_bookings", f"{root}/silver_stream/booking_changes"
    bookings = cleaning.clean_bookings(landing_stream(spark, landing_dir, "bookings", max_files))

    def collect_changes(batch: DataFrame, batch_id: int) -> None:
        (cleaning.keep_last(batch, ["booking_id"]).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))

    _run(bookings.writeStream.foreachBatch(collect_changes)
         .option("checkpointLocation", f"{root}/_streams/booking_current_state")
         .trigger(availableNow=True).start())
    current = published(spark, table)
    merged_up_to = -1
    if current:
        merged_up_to = int(spark.read.text(f"{current}/merged_up_to").first()[0])
    new = spark.read.parquet(changes).filter(F.col("batch_id") > merged_up_to)
    last_batch = new.agg(F.max("batch_id")).first()[0]
    if last_batch is not None:
        rows = new.drop("batch_id")
        if current:
            rows = rows.unionByName(spark.read.parquet(f"{current}/rows"))
        version = new_version(table)
        cleaning.keep_last(rows, ["booking_id"]).write.parquet(f"{version}/rows")
        spark.createDataFrame([(str(last_batch),)], "batch string").coalesce(1).write.text(f"{version}/merged_up_to")
        publish(spark, version)
        current = version
    return spark.read.parquet(f"{current}/rows")
