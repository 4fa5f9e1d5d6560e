"""Landing files in every layout, late files in streams, CSV layers, and statistics of odd inputs."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from staylake.functions.columns import parse_iso_date
from staylake.operators import cleaning
from staylake.operators.stats import box_stats, kernel_density
from staylake.plans.layers import run_bronze, run_silver
from staylake.sources.lake import read_layer, write_if_nonempty
from staylake.sources.landing import discover_tables, input_fingerprint
from staylake.streaming.incremental import ingest_bronze_incremental


@pytest.fixture()
def hotels(spark):
    return spark.createDataFrame([("H1", "A", 3, "IT"), ("H2", "B", 4, "XX")], "hotel_id string, hotel_name string, stars int, country string")


@pytest.mark.parametrize("place", ["hotels.parquet", "hotels", "deep/down/hotels.parquet"])
def test_tables_may_be_folders_anywhere_below(spark, hotels, scratch_dir, place):
    hotels.repartition(2).write.parquet(f"{scratch_dir}/in/{place}")
    assert run_bronze(spark, f"{scratch_dir}/in", f"{scratch_dir}/lake").first()["rows"] == 2


def test_single_files_below_a_folder(spark, hotels, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/sub")
    hotels.toPandas().to_csv(f"{scratch_dir}/in/sub/hotels.csv", index=False)
    path, fmt = discover_tables(spark, f"{scratch_dir}/in")["hotels"]
    assert path.endswith("/in/sub/hotels.csv") and fmt == "csv"


def test_csv_layers_keep_their_header(spark, sf0001, scratch_dir):
    run_bronze(spark, sf0001, scratch_dir, fmt="csv")
    run_silver(spark, scratch_dir, fmt="csv")
    assert "country" in read_layer(spark, scratch_dir, "silver", "hotels", "csv").columns


def test_stream_takes_files_older_than_those_seen(spark, hotels, scratch_dir):
    landing = f"{scratch_dir}/in"
    os.makedirs(landing)
    for i, age in enumerate((0, 10 * 86400)):
        hotels.toPandas().to_parquet(f"{landing}/hotels-{i}.parquet", index=False)
        os.utime(f"{landing}/hotels-{i}.parquet", (time.time() - age,) * 2)
        report = ingest_bronze_incremental(spark, landing, f"{scratch_dir}/lake").first()
        assert (report["rows"], report["files"]) == (2 * (i + 1), i + 1)


def test_stream_reads_folder_tables(spark, hotels, scratch_dir):
    hotels.write.parquet(f"{scratch_dir}/in/hotels.parquet")
    assert ingest_bronze_incremental(spark, f"{scratch_dir}/in", f"{scratch_dir}/lake").first()["rows"] == 2


def test_empty_result_leaves_the_old_table(spark, hotels, scratch_dir):
    assert write_if_nonempty(hotels, scratch_dir, "gold", "t") == (2, True)
    assert write_if_nonempty(hotels.filter("false"), scratch_dir, "gold", "t") == (0, False)
    assert read_layer(spark, scratch_dir, "gold", "t").count() == 2


def test_density_of_equal_values_is_null(spark):
    rows = kernel_density(spark.createDataFrame([(5.0,)] * 3, "x double"), "x", points=4).collect()
    assert len(rows) == 4 and all(r["density"] is None for r in rows)


def test_box_of_no_rows_is_one_row(spark):
    (row,) = box_stats(spark.createDataFrame([], "x double"), "x").collect()
    assert row["n"] == 0 and row["median"] is None


def test_fingerprint_follows_the_files(spark, sf0001, scratch_dir):
    tables = shutil.copytree(sf0001, f"{scratch_dir}/t")
    before = input_fingerprint(spark, tables)
    assert before == input_fingerprint(spark, tables)
    os.chmod(tables, 0o755)
    os.utime(f"{tables}/bookings.parquet", (1, 1))
    assert before != input_fingerprint(spark, tables)


def test_text_dates_are_parsed_once_however_often_a_filter_names_them(spark, capsys):
    landed = spark.range(5).selectExpr("id", "concat('2024-01-0', id div 9 + 1) AS created_at", "concat('2024-02-0', id + 1) AS checkin_date",
                                       "concat('2024-02-0', id div 9 + 3) AS checkout_date")
    stays = cleaning.swap_inverted(cleaning.typed(landed, "bookings"), "checkin_date", "checkout_date")
    known = stays.filter("datediff(checkout_date, checkin_date) > 0 AND datediff(checkin_date, created_at) >= 32")
    known.explain()
    assert capsys.readouterr().out.count("RLIKE") == 3
    assert [(r.id, str(r.checkin_date), str(r.checkout_date)) for r in known.orderBy("id").collect()] == [
        (1, "2024-02-02", "2024-02-03"), (3, "2024-02-03", "2024-02-04"), (4, "2024-02-03", "2024-02-05")]


def test_only_plain_dates_are_parsed(spark):
    texts = {"2024-02-29": "2024-02-29", "0000-01-01": "0000-01-01", "2024-02-30": None, "2024-02-01\n": None, " 2024-02-01": None, "2024-2-1": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.day for r in rows.select("text", parse_iso_date("text").cast("string").alias("day")).collect()} == texts
