"""CSV landing files and layers keep every value, and give the same tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from staylake.plans.layers import gold_plans, read_silver, refresh_and_audit, run_refresh
from staylake.schemas import LANDING_ORDER, RAW_COLUMNS, TABLES, silver_columns
from staylake.sources.lake import read_layer, write_layer
from staylake.sources.landing import CSV_OPTIONS, read_raw
from tests.compare import normalised

# Awkward values made up for the test.
VALUES = [" a ", '"quoted"', "a,b", "two\nlines", "two\r\nlines", "NA", "", None, "\\", 'a\\"b\nc', '""', "\t", "  ", "#", "null", "é ", "'", "\n"]


def test_values_survive_writing_and_reading(spark, scratch_dir):
    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(VALUES)], "id int, first string, last string")
    assert write_layer(df, scratch_dir, "bronze", "odd", "csv") == len(VALUES)
    found = {int(r["id"]): (r["first"], r["last"]) for r in read_layer(spark, scratch_dir, "bronze", "odd", "csv").collect()}
    assert found == {i: (v or None, v or None) for i, v in enumerate(VALUES)}


def test_repeated_paths_take_little_room(spark, scratch_dir):
    path = "file:/landing/" + "reservations/" * 12 + "bookings.csv"
    rows = spark.range(20_000).select(F.lit(path).alias("_source_file"), F.col("id").alias("_source_row"))
    write_layer(rows, scratch_dir, "bronze", "bookings", "csv")
    files = [os.path.join(folder, f) for folder, _, names in os.walk(scratch_dir) for f in names]
    assert sum(map(os.path.getsize, files)) < 20_000 * len(path) / 10
    assert [tuple(r) for r in read_layer(spark, scratch_dir, "bronze", "bookings", "csv").orderBy("_source_row").collect()] == [(path, i) for i in range(20_000)]


def land_as_csv(spark, source, target):
    """The tables as CSV with a line break and outer blanks in every hotel name; bookings lie in a subfolder."""
    for name in TABLES:
        table = read_raw(spark, source, name).orderBy(*LANDING_ORDER)
        if name == "hotels":
            table = table.withColumn("hotel_name", F.concat(F.lit(" "), "hotel_name", F.lit('\n"annex", ')))
        folder = f"{target}/deep/er" if name == "bookings" else target
        table.select([F.col(c).cast("string") for c in RAW_COLUMNS[name]]).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def test_csv_layers_equal_parquet_layers(spark, sf0001, scratch_dir):
    land_as_csv(spark, sf0001, f"{scratch_dir}/landing")
    audit = {tuple(r)[:3]: tuple(r)[3:] for r in refresh_and_audit(spark, f"{scratch_dir}/landing", f"{scratch_dir}/csv").collect()}
    run_refresh(spark, sf0001, f"{scratch_dir}/parquet")
    for name in TABLES:
        columns = [c for c in silver_columns(name) if c != "hotel_name"]
        csv, parquet = (read_silver(spark, f"{scratch_dir}/{fmt}", name, fmt).select(columns) for fmt in ("csv", "parquet"))
        blank = [F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in parquet.dtypes]
        assert csv.dtypes == parquet.dtypes and normalised(csv.collect()) == normalised(parquet.select(blank).collect())
        for column in columns:
            assert audit["silver", name, column] == (csv.count(), csv.filter(F.col(column).isNull()).count())
    names = [r[0] for r in read_layer(spark, f"{scratch_dir}/csv", "silver", "hotels", "csv").select("hotel_name").collect()]
    assert names and all(n.startswith(" ") and n.endswith('\n"annex", ') for n in names)
    gold = gold_plans(*(read_silver(spark, f"{scratch_dir}/parquet", n) for n in ("bookings", "payments", "customers")))
    assert {k for k in audit if k[0] == "gold"} == {("gold", name, c) for name, plan in gold.items() for c in plan.columns}
    assert os.path.isdir(f"{scratch_dir}/csv/gold/daily_revenue")


def test_an_empty_kpi_is_listed_but_not_written(spark, sf0001, scratch_dir):
    for name in TABLES:
        rows = read_raw(spark, sf0001, name, landing_order=False)
        rows.filter("status = 'none'" if name == "bookings" else "true").write.parquet(f"{scratch_dir}/landing/{name}.parquet")
    audit = refresh_and_audit(spark, f"{scratch_dir}/landing", f"{scratch_dir}/lake").filter("layer = 'gold'").collect()
    assert audit and all((r["rows"], r["nulls"]) == (0, 0) for r in audit) and not os.path.exists(f"{scratch_dir}/lake/gold")
