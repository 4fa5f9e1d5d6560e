"""The current state of bookings under any division into batches, after restarts and with late files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylake.operators.cleaning import clean_bookings
from staylake.schemas import LANDING_ORDER, silver_columns
from staylake.sources.landing import read_raw
from staylake.sources.versions import new_version, publish, published, published_versions
from staylake.streaming.incremental import booking_current_state_stream

COLUMNS = silver_columns("bookings")


def land(rows, folder, name):
    rows.drop(*LANDING_ORDER).coalesce(1).write.parquet(f"{folder}/bookings_{name}.parquet")


def state(spark, folder, root, **options):
    return sorted(map(str, booking_current_state_stream(spark, folder, root, **options).select(COLUMNS).collect()))


def plain_state(spark, folder):
    """The last landed row per id, from all rows in landing order."""
    rows = clean_bookings(spark.read.parquet(f"{folder}/bookings_*.parquet").select(
        "*", F.col("_metadata.file_path").alias(LANDING_ORDER[0]), F.col("_metadata.row_index").alias(LANDING_ORDER[1])))
    last = {}
    for r in sorted(rows.collect(), key=lambda r: (r[LANDING_ORDER[0]], r[LANDING_ORDER[1]])):
        last[r["booking_id"]] = str(tuple(r[c] for c in COLUMNS))
    return last


@pytest.mark.parametrize("one_by_one", [True, False])
def test_any_batches_restarts_and_late_files_give_the_last_landed_rows(spark, sf0001, scratch_dir, one_by_one):
    folder, root = f"{scratch_dir}/landing", f"{scratch_dir}/lake"
    rows = read_raw(spark, sf0001, "bookings").limit(600)
    part = lambda i: rows.filter(F.pmod(F.xxhash64("booking_id", LANDING_ORDER[1]), F.lit(4)) == i)
    options = {"max_files": 1} if one_by_one else {}
    land(part(1), folder, "b")
    land(part(2).withColumn("status", F.lit(None).cast("string")), folder, "c")
    state(spark, folder, root, **options)
    land(part(3).unionByName(part(1).withColumn("status", F.lit("cancelled"))), folder, "d")
    land(part(1).withColumn("status", F.lit("older")), folder, "a")  # arrives late but comes first in landing order
    found = booking_current_state_stream(spark, folder, root, **options).collect()
    expected = plain_state(spark, folder)
    assert len(found) == len(expected) and {r["booking_id"]: str(tuple(r[c] for c in COLUMNS)) for r in found} == expected
    assert not any(r["status"] == "older" for r in found) and any(r["status"] is None for r in found)
    assert state(spark, folder, root) == state(spark, folder, root)


def test_a_stop_before_publishing_leaves_the_old_version(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert published(spark, path) is None
    first, second = new_version(path), new_version(path)
    spark.range(3).write.parquet(first)
    publish(spark, first)
    spark.range(5).write.parquet(second)
    assert spark.read.parquet(published(spark, path)).count() == 3
    publish(spark, second)
    assert spark.read.parquet(published(spark, path)).count() == 5 and published_versions(spark, path) == [first, second]
