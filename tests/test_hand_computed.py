"""Small hand-computed cases for the cleaning rules and the Gold KPIs.

Rows are built here; names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylake.operators import cleaning, kpis, overlaps
from staylake.schemas import SOURCE_FILE, SOURCE_ROW

D = Decimal


def frame(spark, rows, schema):
    """A raw table in landing order: the row position is the list index."""
    df = spark.createDataFrame(rows, schema)
    return df.select("*", F.lit("mem://landing").alias(SOURCE_FILE),
                     F.monotonically_increasing_id().alias(SOURCE_ROW)).coalesce(1)


HOTELS = "hotel_id string, hotel_name string, stars int, country string"
CUSTOMERS = "customer_id string, first_name string, last_name string, email string, country string, gdpr_optin tinyint"
BOOKINGS = ("booking_id string, customer_id string, hotel_id string, room_id string, created_at string, "
            "checkin_date string, checkout_date string, nights int, currency string, total_amount decimal(12,2), "
            "status string, source string")
PAYMENTS = ("payment_id string, booking_id string, provider string, status string, amount decimal(12,2), "
            "currency string, transaction_date string")


def booking(bid, cust, hotel, room, cin, cout, cur, amount, status, source):
    return (bid, cust, hotel, room, "2025-01-01", cin, cout, 1, cur, amount, status, source)


@pytest.fixture(scope="module")
def case(spark):
    hotels = frame(spark, [("H1", "a", 3, "XX"), ("H2", "b", 4, None), ("H3", "c", 5, "IT")], HOTELS)
    customers = frame(spark, [("U1", "Ann", "Lee", "a@example.com", "IT", 1),
                              ("U2", "Bob", "Ray", "  ", "IT", 1),
                              ("U3", "Cy", "Poe", "c@example.com", "IT", 0),
                              ("U1", "Ann", "Lee", "z@example.com", "IT", 1)], CUSTOMERS)
    bookings = frame(spark, [
        booking("B1", "U1", "H1", "R1", "2025-03-01", "2025-03-05", "EUR", D("400"), "confirmed", "web"),
        booking("B2", "U1", "H1", "R1", "2025-03-06", "2025-03-04", "USD", D("200"), "cancelled", "web"),
        booking("B3", "U2", "H1", "R1", "2025-03-06", "2025-03-08", "XXX", D("-50"), "confirmed", "app"),
        booking("B4", "U3", "H2", "R2", "bad", "2025-03-09", "GBP", D("100"), "confirmed", None),
        booking("B5", "U1", "H3", "R3", "2025-03-10", "2025-03-11", "EUR", D("-10"), "pending", "web"),
    ], BOOKINGS)
    payments = frame(spark, [("P1", "B1", "card", "captured", D("400"), "EUR", "2025-03-01"),
                             ("P2", "B2", "card", "captured", D("250"), "ZZZ", "2025-03-01"),
                             ("P3", "B3", "card", "captured", D("50"), "EUR", "2025-03-01"),
                             ("P4", "B9", "card", "captured", D("70"), "EUR", "2025-03-01")], PAYMENTS)
    cb = cleaning.clean_bookings(bookings)
    return {"hotels": hotels, "customers": customers, "bookings": bookings, "payments": payments,
            "cb": cb, "cp": cleaning.clean_payments(payments, cb),
            "cc": cleaning.clean_customers(customers)}


def test_clean_hotels_keeps_null_country(case):
    assert sorted(r.hotel_id for r in cleaning.clean_hotels(case["hotels"]).collect()) == ["H2", "H3"]


def test_clean_customers_keeps_first_and_nulls_blank(case):
    got = {r.customer_id: r.email for r in case["cc"].collect()}
    assert got == {"U1": "a@example.com", "U2": None, "U3": "c@example.com"}


def test_clean_customers_is_idempotent(case):
    once = case["cc"]
    twice = cleaning.clean_customers(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_clean_bookings_repairs(case):
    got = {r.booking_id: r for r in case["cb"].collect()}
    assert (got["B2"].checkin_date, got["B2"].checkout_date) == (dt.date(2025, 3, 4), dt.date(2025, 3, 6))
    assert got["B4"].checkin_date is None and got["B4"].checkout_date == dt.date(2025, 3, 9)
    assert got["B3"].total_amount is None and got["B5"].total_amount is None
    assert got["B3"].currency is None and got["B1"].currency == "EUR"
    assert len(got) == 5


def test_clean_payments_flags(case):
    got = {r.payment_id: (r.dq_orphan, r.dq_over_amount, r.currency) for r in case["cp"].collect()}
    assert got == {"P1": (False, False, "EUR"), "P2": (False, True, None),
                   "P3": (True, False, "EUR"), "P4": (True, False, "EUR")}


def test_daily_revenue(case):
    got = [tuple(r) for r in kpis.daily_revenue(case["cb"]).collect()]
    assert got == [(dt.date(2025, 3, 1), D("400.00"), 1), (dt.date(2025, 3, 6), D("0.00"), 1)]


def test_cancellation_rate(case):
    got = [tuple(r) for r in kpis.cancellation_rate_by_source(case["cb"]).collect()]
    assert got == [("app", 1, 0, 0.0), ("web", 3, 1, 33.33)]


def test_collection_rate(case):
    got = {r.hotel_id: (r.total_bookings_value, r.total_payments_value, r.collection_rate)
           for r in kpis.collection_rate_by_hotel(case["cb"], case["cp"]).collect()}
    assert got["H1"][:2] == (D("600.00"), D("700.00")) and got["H1"][2] == pytest.approx(7 / 6)
    assert got["H2"] == (D("100.00"), D("0.00"), 0.0)
    assert got["H3"] == (D("0.00"), D("0.00"), 0.0)


def test_overbooking_alerts(case):
    got = [tuple(r) for r in overlaps.overbooking_alerts(case["cb"]).collect()]
    assert got == [("R1", "B1", "B2", dt.date(2025, 3, 4), dt.date(2025, 3, 5))]


def test_customer_value(case):
    got = {r.customer_id: (r.bookings_count, r.revenue_sum, r.avg_ticket)
           for r in kpis.customer_value(case["cb"], case["cc"]).collect()}
    assert got == {"U1": (3, D("600.00"), 200.0), "U3": (1, D("100.00"), 100.0)}


def test_rate_rounds_half_to_even(spark):
    rows = [booking(f"B{i}", "U1", "H1", "R1", "2025-03-01", "2025-03-02", "EUR", D("1"),
                    "cancelled" if i == 0 else "confirmed", "web") for i in range(32)]
    got = kpis.cancellation_rate_by_source(cleaning.clean_bookings(frame(spark, rows, BOOKINGS))).first()
    assert got.cancellation_rate_pct == 3.12


def test_tab_email_is_blank(spark):
    df = frame(spark, [("U1", "A", "B", "\t", "IT", 1), ("U2", "A", "B", " x ", "IT", 1)], CUSTOMERS)
    got = {r.customer_id: r.email for r in cleaning.clean_customers(df).collect()}
    assert got == {"U1": None, "U2": " x "}


def test_payment_flag_uses_first_booking_row(spark):
    bookings = frame(spark, [
        booking("B1", "U1", "H1", "R1", "2025-03-01", "2025-03-02", "EUR", D("100"), "confirmed", "web"),
        booking("B1", "U1", "H1", "R1", "2025-03-01", "2025-03-02", "EUR", D("500"), "confirmed", "web"),
    ], BOOKINGS)
    payments = frame(spark, [("P1", "B1", "card", "captured", D("300"), "EUR", "2025-03-01"),
                             ("P2", None, "card", "captured", D("1"), "EUR", "2025-03-01")], PAYMENTS)
    got = {r.payment_id: (r.dq_orphan, r.dq_over_amount)
           for r in cleaning.clean_payments(payments, cleaning.clean_bookings(bookings)).collect()}
    assert got == {"P1": (False, True), "P2": (True, False)}


def test_zero_night_inside_and_three_way_overlap(spark):
    rows = [
        booking("A", "U", "H", "R1", "2025-01-01", "2025-01-10", "EUR", D("1"), "confirmed", "web"),
        booking("Z", "U", "H", "R1", "2025-01-05", "2025-01-05", "EUR", D("1"), "confirmed", "web"),
        booking("E", "U", "H", "R1", "2025-01-01", "2025-01-01", "EUR", D("1"), "confirmed", "web"),
        booking("B", "U", "H", "R2", "2025-02-01", "2025-02-05", "EUR", D("1"), "confirmed", "web"),
        booking("C", "U", "H", "R2", "2025-02-02", "2025-02-06", "EUR", D("1"), "confirmed", "web"),
        booking("D", "U", "H", "R2", "2025-02-03", "2025-02-04", "EUR", D("1"), "confirmed", "web"),
    ]
    cb = cleaning.clean_bookings(frame(spark, rows, BOOKINGS))
    got = sorted((r.room_id, r.booking_id_1, r.booking_id_2) for r in overlaps.overbooking_alerts(cb).collect())
    # Z (zero nights) lies strictly inside A; E starts with A and has no night, so it overlaps nothing.
    assert got == [("R1", "A", "Z"), ("R2", "B", "C"), ("R2", "B", "D"), ("R2", "C", "D")]


def test_repeated_rows_multiply_pairs(spark):
    a = booking("A", "U", "H", "R1", "2025-01-01", "2025-01-05", "EUR", D("1"), "confirmed", "web")
    b = booking("B", "U", "H", "R1", "2025-01-03", "2025-01-07", "EUR", D("1"), "confirmed", "web")
    cb = cleaning.clean_bookings(frame(spark, [a, a, a, b, b], BOOKINGS))
    assert overlaps.overbooking_alerts(cb).count() == 6


def test_conflict_groups_chain(spark):
    rows = [
        booking("A", "U", "H", "R1", "2025-01-01", "2025-01-04", "EUR", D("1"), "confirmed", "web"),
        booking("B", "U", "H", "R1", "2025-01-03", "2025-01-06", "EUR", D("1"), "confirmed", "web"),
        booking("C", "U", "H", "R1", "2025-01-05", "2025-01-08", "EUR", D("1"), "confirmed", "web"),
        booking("D", "U", "H", "R1", "2025-02-01", "2025-02-03", "EUR", D("1"), "confirmed", "web"),
        booking("E", "U", "H", "R1", "2025-02-02", "2025-02-04", "EUR", D("1"), "confirmed", "web"),
    ]
    cb = cleaning.clean_bookings(frame(spark, rows, BOOKINGS))
    got = sorted(tuple(r) for r in overlaps.conflict_groups(overlaps.overbooking_alerts(cb)).collect())
    assert got == [("R1", "A", 3, 2, dt.date(2025, 1, 3), dt.date(2025, 1, 6)),
                   ("R1", "D", 2, 1, dt.date(2025, 2, 2), dt.date(2025, 2, 3))]


def test_empty_kpi_summary_means_are_null(spark):
    cb = cleaning.clean_bookings(frame(spark, [], BOOKINGS))
    cp = cleaning.clean_payments(frame(spark, [], PAYMENTS), cb)
    cc = cleaning.clean_customers(frame(spark, [], CUSTOMERS))
    plans = {"daily_revenue": kpis.daily_revenue(cb),
             "cancellation_rate_by_source": kpis.cancellation_rate_by_source(cb),
             "collection_rate_by_hotel": kpis.collection_rate_by_hotel(cb, cp),
             "overbooking_alerts": overlaps.overbooking_alerts(cb),
             "customer_value": kpis.customer_value(cb, cc)}
    got = {r.kpi: (r.rows, r.headline) for r in kpis.kpi_summary(plans).collect()}
    assert got["daily_revenue"] == (0, 0.0)
    assert got["cancellation_rate_by_source"] == (0, None)
    assert got["overbooking_alerts"] == (0, 0.0)
