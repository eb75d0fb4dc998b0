"""A hot account holding a third of all events, with many repeated user rows."""

import itertools

from pyspark.sql import functions as F

from basketflow.operators import activity, latest
from basketflow.plans import reports as rp

from .test_plans import _plan


def _events(spark, n=30000):
    # Made-up events: every third row belongs to the hot account 'hot'.
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{i % 997}"
        action = "purchase" if i % 101 == 0 else "view"
        rows.append((user, f"s{i % 4001}", f"v{i % 3001}", f"2024-03-{1 + i % 9:02d}", action))
    return spark.createDataFrame(rows, "user_id string, short_term string, long_term string, access_day string, "
                                       "action string")


def _users(spark):
    rows = [("hot", "China")] * 500 + [("hot", "Korea")] * 7 + [(f"u{i}", "Vietnam" if i % 2 else None)
                                                                  for i in range(0, 997, 3)]
    return spark.createDataFrame(rows, "user_id string, country string")


def test_hot_account_conversion_equals_brute_force(spark):
    events, users = _events(spark), _users(spark)
    got = {r["country"]: (r["total_access_cnts"], r["total_purchase"])
           for r in rp.conversion_stats(events, users).collect()}
    flags = {}
    for r in events.collect():
        flags[r["user_id"]] = max(flags.get(r["user_id"], 0), 1 if r["action"] == "purchase" else 0)
    by_user = {}
    for r in users.collect():
        by_user.setdefault(r["user_id"], []).append(r["country"])
    expected = {}
    for user, flag in flags.items():
        for country in by_user.get(user, [None]):
            a, p = expected.get(country, (0, 0))
            expected[country] = (a + 1, p + flag)
    assert got == expected


def test_hot_groups_are_pre_aggregated(spark):
    events, users = _events(spark), _users(spark)
    plan = _plan(rp.conversion_stats(events, users))
    assert plan.count("partial_max") >= 1 and plan.count("partial_count") >= 1
    picked = latest.latest_per_key(events.withColumn("t", F.col("short_term")), "user_id", ["t"], ["action"])
    assert "partial" in _plan(picked).lower() or "SortAggregate" in _plan(picked)


def test_hot_account_traffic_is_exact(spark):
    events = _events(spark)
    got = {r["access_day"]: (r["access_cnts"], r["access_users"], r["page_views"])
           for r in activity.traffic_metrics(events, ["access_day"]).collect()}
    rows = events.collect()
    for day, group in itertools.groupby(sorted(rows, key=lambda r: r["access_day"]), key=lambda r: r["access_day"]):
        group = list(group)
        assert got[day] == (len({r["short_term"] for r in group}), len({r["long_term"] for r in group}), len(group))
