"""Plan shapes of the jobs, and properties of the overlap search on generated stays."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylake import jobs
from staylake.operators import cleaning, overlaps

PLAN_JOBS = ["clean_customers", "clean_payments", "daily_revenue", "collection_rate_by_hotel", "overbooking_alerts",
             "customer_value", "payment_reconciliation_by_booking", "constraint_violations", "dq_report",
             "booking_features", "hotel_occupancy_by_night", "orphan_payments", "sample_rows"]

BAD_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_or_cartesian_nodes(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in BAD_NODES if n in plan]
    # Any window must be partitioned: an unpartitioned one moves all rows into one task.
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), plan


def test_scans_read_only_needed_columns(spark, sf0001):
    df = jobs.daily_revenue(spark, sf0001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)[0]
    assert "source" not in schema and "customer_id" not in schema


BOOKING = ("booking_id string, customer_id string, hotel_id string, room_id string, created_at string, "
           "checkin_date string, checkout_date string, nights int, currency string, total_amount decimal(12,2), "
           "status string, source string")

stay = st.tuples(st.sampled_from(["B1", "B2", "B3", "B4", "B5"]), st.sampled_from(["R1", "R2"]),
                 st.integers(0, 12), st.integers(0, 4))


def brute_pairs(rows):
    out = []
    for a in rows:
        for b in rows:
            if a[3] == b[3] and a[0] < b[0] and a[5] < b[6] and a[6] > b[5]:
                out.append((a[3], a[0], b[0], max(a[5], b[5]), min(a[6], b[6])))
    return sorted(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=0, max_size=12))
def test_overlaps_equal_brute_force(spark, stays):
    base = dt.date(2025, 1, 1)
    rows = [(bid, "U", "H", room, "2024-12-01", str(base + dt.timedelta(days=start)),
             str(base + dt.timedelta(days=start + length)), length, "EUR", None, "confirmed", "web")
            for bid, room, start, length in stays]
    df = cleaning.clean_bookings(spark.createDataFrame(rows, BOOKING))
    got = sorted(tuple(r) for r in overlaps.overbooking_alerts(df).collect())
    typed = [(r[0], r[1], r[2], r[3], r[4], dt.date.fromisoformat(r[5]), dt.date.fromisoformat(r[6])) for r in rows]
    assert got == brute_pairs(typed)


def test_cleaning_keeps_row_counts(spark, odd):
    raw_b = jobs.raw(spark, odd, "bookings")
    raw_p = jobs.raw(spark, odd, "payments")
    cb = cleaning.clean_bookings(raw_b)
    assert cb.count() == raw_b.count()
    assert cleaning.clean_payments(raw_p, cb).count() == raw_p.count()
