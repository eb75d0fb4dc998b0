"""Warehouse against source: made-up copies, and daily loads with overlapping windows against plain counting."""

import datetime as dt
from collections import Counter

from basketflow.plans import reconcile as rc
from basketflow.plans import reports as rp


def test_copies_are_counted_and_written_out(spark):
    schema = "last_updated string, a string, b double"
    day = "2024-03-05 10:00:00.000000"
    rows = {(day, "x", 1.0): (3, 1), (day, "x", None): (1, 3), (day, None, 1.0): (2, 2), ("2024-03-06 00:00:00.000000", "", None): (0, 1)}
    source, stored = (spark.createDataFrame([row for row, n in rows.items() for _ in range(n[side])], schema) for side in (0, 1))
    compared = rc.compare_rows(source, stored)
    assert [tuple(r) for r in rc.missing_rows(compared).collect()] == [(day, "x", 1.0)] * 2
    assert sorted((r.a, r.surplus) for r in rc.surplus_rows(compared).collect()) == [("", 1), ("x", 2)]
    assert sorted(map(tuple, rc.differences_by_day(compared).collect())) == [("2024-03-05", 6, 6, 2, 2), ("2024-03-06", 0, 1, 0, 1)]


def test_overlapping_loads_equal_plain_counting(spark, sf0001):
    start = dt.datetime(2024, 2, 20)
    rows = [tuple(r) for r in rp.warehouse_transactions(rp.raw_transactions(spark, sf0001)).collect()]
    at = rp.warehouse_transactions(rp.raw_transactions(spark, sf0001)).columns.index("last_updated")
    source = Counter(r for r in rows if start <= r[at] < dt.datetime(2024, 3, 11))
    stored = Counter()
    for day in range(4, 11):
        end = dt.datetime(2024, 3, day) + dt.timedelta(days=1)
        stored.update(r for r in rows if end - dt.timedelta(days=7) <= r[at] < end)
    want = {}
    for row in source | stored:
        n, m = source[row], stored[row]
        sums = want.setdefault(row[at].date().isoformat(), [0, 0, 0, 0])
        want[row[at].date().isoformat()] = [a + b for a, b in zip(sums, (n, m, max(n - m, 0), max(m - n, 0)), strict=True)]
    got = {r.stamp: list(r)[1:] for r in rc.reconcile_warehouse_job(spark, sf0001).collect()}
    assert got == want and sum(sums[2] for sums in want.values()) > 0
