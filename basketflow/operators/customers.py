"""Accounts as customers: what they bought, how they rank, and what they did up to a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeutil

#: Days of activity that count as recent, and actions that are counted by themselves.
RECENT_DAYS = (7, 30)
ACTIONS = ("purchase", "add_to_cart", "view", "wishlist")


def purchase_totals(purchases: DataFrame, as_of: dt.date) -> DataFrame:
    """Per account, up to ``as_of``: days since the last purchase, purchases and revenue in cents.

    Rows whose access_day is not a date written 'yyyy-MM-dd' are left out. Revenue is
    special_price * quantity where both are known.
    """
    day = timeutil.calendar_day(F.col("access_day"))
    return purchases.where(day <= F.lit(as_of)).groupBy("user_id").agg(
        F.date_diff(F.lit(as_of), F.max(day)).alias("recency_days"),
        F.count(F.lit(1)).alias("purchases"),
        F.round(F.coalesce(F.sum(F.col("special_price") * F.col("quantity")), F.lit(0.0)), 2).alias("revenue"),
    )


def score_in_fifths(rows: DataFrame, value: Column, parts: int = 100) -> Column:
    """A score from 1 to 5 for each row: 1 + floor(5 * rows with a lesser value / all rows).

    Only the four least values that reach a higher score are looked for. Equal values are
    counted together first. The different values are then cut into ``parts`` ranges, each
    sorted by itself, so no task sees all of them; where the cuts lie changes nothing.
    ``rows`` is read several times: store it first if it is costly.
    """
    counts = rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranges = [i / parts for i in range(1, parts)]
    bounds, total = counts.agg(F.percentile_approx("value", ranges), F.sum("n")).first()
    part = F.size(F.filter(F.lit(bounds or []), lambda bound: bound < F.col("value")))
    counts = counts.withColumn("part", part)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = counts.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lesser = counts.join(starts, "part").select("value", (F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("lesser"))
    least = lesser.agg(*[F.min(F.when(5 * F.col("lesser") >= k * (total or 0), F.col("value"))) for k in range(1, 5)]).first()
    return sum((F.when(value >= F.lit(v), 1).otherwise(0) for v in least if v is not None), F.lit(1)).cast("int")


def with_value_scores(totals: DataFrame) -> DataFrame:
    """``purchase_totals`` with a score from 1 (worst) to 5 for recency, frequency and revenue."""
    return totals.withColumns({
        "recency_score": score_in_fifths(totals, -F.col("recency_days")),
        "frequency_score": score_in_fifths(totals, F.col("purchases")),
        "monetary_score": score_in_fifths(totals, F.col("revenue")),
    })


def activity_before(transactions: DataFrame, day: dt.date) -> DataFrame:
    """Per account with events before ``day``: numbers that describe its activity until then.

    Events are counted per account and day first, so days need no distinct count and a
    busy account is summed up in every task.
    """
    at = timeutil.calendar_day(F.col("access_day"))
    counts = {"events": F.lit(True)} | {action: F.col("action") == action for action in ACTIONS}
    daily = transactions.where(at < F.lit(day)).groupBy("user_id", F.date_diff(F.lit(day), at).alias("ago")).agg(
        *[F.count_if(test).alias(name) for name, test in counts.items()])
    sums = [F.log1p(F.sum(name)).alias(name) for name in counts]
    for days in RECENT_DAYS:
        recent = F.col("ago") <= days
        sums += [F.log1p(F.sum(F.when(recent, F.col(name)).otherwise(0))).alias(f"{name}_{days}") for name in counts]
        sums.append(F.log1p(F.count_if(recent)).alias(f"days_{days}"))
    return daily.groupBy("user_id").agg(
        *sums, F.log1p(F.min("ago")).alias("last_seen"), F.log1p(F.max("ago")).alias("first_seen"), F.log1p(F.count("ago")).alias("days"))


def purchased_within(transactions: DataFrame, day: dt.date, days: int) -> DataFrame:
    """The accounts that purchase within ``days`` days from ``day`` on, once each."""
    at = timeutil.calendar_day(F.col("access_day"))
    inside = (at >= F.lit(day)) & (at < F.lit(day + dt.timedelta(days=days)))
    return transactions.where(inside & (F.col("action") == "purchase")).select("user_id").distinct()
