"""Streaming jobs agree with their batch counterparts; layers round-trip and rerun cleanly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylake import jobs
from staylake.operators import cleaning, kpis, overlaps
from staylake.plans import layers
from staylake.schemas import SOURCE_FILE, SOURCE_ROW
from staylake.sources.landing import read_raw
from staylake.streaming import incremental
from tests.compare import normalised


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


def split_landing(spark, src_dir: str, out_dir: str, name: str, parts: int) -> list[str]:
    """Writes a table as ``parts`` landing files in landing order: name_0.parquet, name_1.parquet, ..."""
    df = jobs.raw(spark, src_dir, name)
    n = df.count()
    size = -(-n // parts)
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy("_source_file", "_source_row")) - 1)
    paths = []
    for i in range(parts):
        part = ordered.filter((F.col("_i") >= i * size) & (F.col("_i") < (i + 1) * size)) \
            .drop("_i", "_source_file", "_source_row")
        tmp = os.path.join(out_dir, f"_staging_{name}_{i}")
        part.coalesce(1).write.mode("overwrite").parquet(tmp)
        file = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        target = os.path.join(out_dir, f"{name}_{i}.parquet")
        os.link(os.path.join(tmp, file), target)
        paths.append(target)
    return paths


@pytest.fixture(scope="module")
def staged(spark, sf0001, tmp_path_factory):
    """sf0.001 bookings and payments split into three landing files each, in a staging folder."""
    staging = str(tmp_path_factory.mktemp("staging"))
    files = {n: split_landing(spark, sf0001, staging, n, 3) for n in ("bookings", "payments")}
    return staging, files


def land(files, names, landing):
    for name in names:
        for f in files[name]:
            target = os.path.join(landing, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)


def test_streams_equal_batch_after_restart(spark, sf0001, staged, tmp_path):
    staging, files = staged
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "lake")
    os.makedirs(landing)
    # First run sees two of three files per table, one micro-batch per file.
    for name in ("bookings", "payments"):
        for f in files[name][:2]:
            os.link(f, os.path.join(landing, os.path.basename(f)))
    silver_b = cleaning.clean_bookings(jobs.raw(spark, sf0001, "bookings"))
    incremental.daily_revenue_stream(spark, landing, root, max_files=1)
    incremental.overbooking_alerts_stream(spark, landing, root, max_files=1)
    incremental.payment_flags_stream(spark, landing, root, silver_b, max_files=1)
    incremental.ingest_bronze_incremental(spark, landing, root, max_files=1)
    # The last file arrives; the restarted queries resume after their committed batches.
    land(files, ("bookings", "payments"), landing)
    revenue = incremental.daily_revenue_stream(spark, landing, root, max_files=1)
    alerts = incremental.overbooking_alerts_stream(spark, landing, root, max_files=1)
    flagged = incremental.payment_flags_stream(spark, landing, root, silver_b, max_files=1)
    bronze = {r.table_name: (r.rows, r.files) for r in
              incremental.ingest_bronze_incremental(spark, landing, root, max_files=1).collect()}

    assert rows(revenue) == rows(jobs.daily_revenue(spark, sf0001))
    assert rows(alerts) == rows(jobs.overbooking_alerts(spark, sf0001))
    assert rows(flagged.select(*jobs.clean_payments(spark, sf0001).columns)) == \
        rows(jobs.clean_payments(spark, sf0001))
    raw_counts = {n: jobs.raw(spark, sf0001, n).count() for n in ("bookings", "payments")}
    assert bronze["bookings"] == (raw_counts["bookings"], 3)
    assert bronze["payments"] == (raw_counts["payments"], 3)


def test_layers_round_trip_and_rerun(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    first = rows(layers.run_refresh(spark, sf0001, root))
    second = rows(layers.run_refresh(spark, sf0001, root))
    assert first == second
    silver_bookings = spark.read.parquet(f"{root}/silver/bookings")
    assert silver_bookings.count() == jobs.raw(spark, sf0001, "bookings").count()
    gold = spark.read.parquet(f"{root}/gold/customer_value")
    assert rows(gold) == rows(jobs.customer_value(spark, sf0001))
    alerts = spark.read.parquet(f"{root}/gold/overbooking_alerts")
    assert rows(alerts) == rows(jobs.overbooking_alerts(spark, sf0001))
    bronze = spark.read.parquet(f"{root}/bronze/bookings")
    assert bronze.select("ingestion_date").distinct().count() == 1
    assert dict(bronze.dtypes)["checkin_date"] == "string"


def test_bronze_on_empty_landing_is_a_no_op(spark, tmp_path):
    empty = tmp_path / "empty"
    empty.mkdir()
    assert layers.run_bronze(spark, str(empty), str(tmp_path / "lake")).count() == 0


def test_csv_landing_keeps_raw_text(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up rows: a country code 'NA' and a zero-padded id must survive as text.
    (landing / "hotels.csv").write_text("hotel_id,hotel_name,stars,country\n007,Inn,3,NA\nH2,Lodge,,XX\n")
    report = layers.run_bronze(spark, str(landing), str(tmp_path / "lake")).collect()
    assert [(r.table_name, r.rows, r.columns) for r in report] == [("hotels", 2, 4)]
    bronze = spark.read.parquet(str(tmp_path / "lake" / "bronze" / "hotels")).orderBy("_source_row").collect()
    assert (bronze[0].hotel_id, bronze[0].country, bronze[1].stars) == ("007", "NA", None)
    assert [r.hotel_id for r in cleaning.clean_hotels(spark.read.parquet(
        str(tmp_path / "lake" / "bronze" / "hotels"))).collect()] == ["007"]


def test_empty_kpi_is_not_written(spark, tmp_path):
    from staylake.sources.lake import write_if_nonempty
    root = str(tmp_path / "lake")
    full = spark.createDataFrame([(1,)], "x int")
    write_if_nonempty(full, root, "gold", "t")
    rows_written, written = write_if_nonempty(full.filter("x > 5"), root, "gold", "t")
    assert (rows_written, written) == (0, False)
    assert spark.read.parquet(f"{root}/gold/t").count() == 1


def test_kpis_survive_repartitioning(spark, sf0001):
    bookings = jobs.silver_bookings(spark, sf0001)
    a = rows(overlaps.overbooking_alerts(bookings))
    b = rows(overlaps.overbooking_alerts(bookings.repartition(7, "status")))
    assert a == b
    assert rows(kpis.daily_revenue(bookings)) == rows(kpis.daily_revenue(bookings.repartition(3)))


def test_csv_landing_order_survives_many_splits(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up customers, written in a known order and read back in many small splits.
    lines = ["customer_id,first_name,last_name,email,country,gdpr_optin"]
    lines += [f"C{i % 700:05d},N{i},L{i},e{i}@example.com,IT,1" for i in range(3000)]
    (landing / "customers.csv").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_raw(spark, str(landing), "customers", fmt="csv", multi_line=False)
        assert df.rdd.getNumPartitions() > 5
        ordered = [r.first_name for r in df.orderBy(SOURCE_FILE, SOURCE_ROW).collect()]
        kept = {r.customer_id: r.first_name for r in cleaning.clean_customers(df).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ordered == [f"N{i}" for i in range(3000)]
    assert kept == {f"C{k:05d}": f"N{k}" for k in range(700)}
