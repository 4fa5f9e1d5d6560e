"""Conflict groups against a plain union-find over the alert pairs of whole tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from staylake import jobs
from staylake.operators import overlaps


def brute_groups(alerts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in alerts:
        ra, rb = find((a.room_id, a.booking_id_1)), find((a.room_id, a.booking_id_2))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(set)
    pairs = defaultdict(set)
    span = {}
    for node in list(parent):
        members[find(node)].add(node[1])
    for a in alerts:
        root = find((a.room_id, a.booking_id_1))
        pairs[root].add((a.booking_id_1, a.booking_id_2))
        lo, hi = span.get(root, (a.overlap_start, a.overlap_end))
        span[root] = (min(lo, a.overlap_start), max(hi, a.overlap_end))
    return sorted((root[0], min(members[root]), len(members[root]), len(pairs[root]), *span[root])
                  for root in members)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conflict_groups_match_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    alerts = jobs.overbooking_alerts(spark, tables).persist()
    got = sorted(tuple(r) for r in overlaps.conflict_groups(alerts).collect())
    assert got == brute_groups(alerts.collect())
    assert all(g[2] >= 2 for g in got)


def test_overlaps_of_stays_of_any_length(spark):
    """Made-up stays of one night to 9,999 years, some repeated, some without a night."""
    rng = random.Random(4)
    day = lambda n: dt.date.fromordinal(min(max(n, 1), dt.date.max.toordinal()))
    rows = [("r", f"always{i}", dt.date.min, dt.date.max) for i in range(3)]
    for i in range(250):
        start = rng.choice([738_000, 738_000, 719_000, 1]) + rng.randint(0, 400)
        rows.append((f"room{i % 3}", f"b{i % 230}", day(start), day(start + rng.choice([0, 1, 1, 2, 7, 8, 9, 63, 64, 65, 900, 36_500, 3_000_000]))))
    rows += [rows[0], ("room1", "x", None, dt.date(2024, 1, 1)), (None, "y", dt.date(2024, 1, 1), dt.date(2024, 1, 3))]
    expected = []
    for i, (room, a, a_in, a_out) in enumerate(rows):
        for other, b, b_in, b_out in rows[i + 1:]:
            if None not in (room, a_in) and room == other and a != b and None not in (b_in, b_out) and a_in < b_out and b_in < a_out:
                expected.append((room, min(a, b), max(a, b), max(a_in, b_in), min(a_out, b_out)))
    stays = spark.createDataFrame(rows, "room_id string, booking_id string, checkin_date date, checkout_date date")
    assert sorted(map(tuple, overlaps.overbooking_alerts(stays).collect())) == sorted(expected)
