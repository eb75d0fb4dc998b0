"""Visits and paths to a purchase over timed site events (user_id, ts, event_type).

Rows without user or time are left out; times are clock times, whatever the
session's time zone. A user may have most of all events, so no step holds a user's
whole history: visits are cut from one row per user and half hour, paths are followed
within one day and the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A pause of this length ends a visit; a path to a purchase lasts that long.
IDLE, PATH = "30 minutes", "24 hours"


def event_sessions(events: DataFrame) -> DataFrame:
    """Visits per user: a new one starts after 30 idle minutes or more.

    Events of one half hour always belong together, so they are merged first, map-side.
    """
    timed = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    merged = timed.groupBy("user_id", F.window("ts", IDLE)).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    user = Window.partitionBy("user_id").orderBy("first")
    idle = F.col("first") >= F.lag("last").over(user) + F.expr(f"INTERVAL {IDLE}")
    starts = merged.withColumn("start", F.when(F.coalesce(idle, F.lit(True)), F.col("first")))
    sessions = starts.withColumn("session_start", F.last("start", ignorenulls=True).over(user))
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, then clicked, then purchased, each strictly later and all within 24 hours of the view.

    A path counts on the day of its view. A day's views meet the clicks and purchases of that day
    and the next: going back in time, each row knows the earliest click, and the earliest purchase
    after a click, that come later.
    """
    steps = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('view', 'click', 'purchase')")
    steps = steps.select("user_id", "ts", "event_type", F.to_date("ts").alias("date")).distinct()
    days = F.when(F.col("event_type") == "view", F.array("date")).otherwise(F.array("date", F.date_sub("date", 1)))
    steps = steps.withColumn("day", F.explode(days))

    later = "OVER (PARTITION BY user_id, day ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    steps = steps.selectExpr("*", f"min(IF(event_type = 'click', ts, NULL)) {later} AS click",
                             f"min(IF(event_type = 'purchase', ts, NULL)) {later} AS purchase")
    steps = steps.selectExpr("*", f"min(IF(event_type = 'click', purchase, NULL)) {later} AS purchase_after")
    until = f"ts + INTERVAL {PATH}"
    users = steps.where("event_type = 'view'").groupBy("day", "user_id").agg(
        F.expr(f"max(coalesce(click < {until}, false))").alias("clicked"),
        F.expr(f"max(coalesce(purchase_after < {until}, false))").alias("purchased"))
    return users.groupBy(F.col("day").cast("string").alias("stamp")).agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if("clicked").alias("clicked"), F.count_if("purchased").alias("purchased"))
