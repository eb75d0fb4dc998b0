"""Per-account activity and traffic metrics.

All aggregations here are decomposable (max, sum, count, exact distinct via
Spark's two-phase plan), so map-side partial aggregation absorbs hot keys such
as a single account holding a large share of all events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import crawlers, timeutil


def user_activity(transactions: DataFrame) -> DataFrame:
    """One row per user_id: access_cnts 1 (0 for the NULL id), is_purchase 1 if any
    action is exactly 'purchase'."""
    purchased = F.when(F.col("action") == "purchase", F.lit(1)).otherwise(F.lit(0))
    return (
        transactions.groupBy("user_id")
        .agg(F.max(purchased).cast("long").alias("is_purchase"))
        .select(
            "user_id",
            F.col("user_id").isNotNull().cast("long").alias("access_cnts"),
            "is_purchase",
        )
    )


def join_user_country(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Left join of activity rows to user rows on user_id; repeated user rows multiply.

    The join is left to the planner: it broadcasts the user side only when its
    measured size is under the broadcast threshold and otherwise sort-merges.
    """
    right = users.select("user_id", "country")
    return activity.join(right, on="user_id", how="left").select(
        "user_id", "country", "access_cnts", "is_purchase"
    )


def country_conversion(joined: DataFrame) -> DataFrame:
    """Sum of active and purchasing accounts per country; NULL country is its own group."""
    return joined.groupBy("country").agg(
        F.sum("access_cnts").cast("long").alias("total_access_cnts"),
        F.sum("is_purchase").cast("long").alias("total_purchase"),
    )


def traffic_metrics(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Exact distinct sessions, distinct visitors and rows per key combination."""
    return transactions.groupBy(*keys).agg(
        F.count_distinct("short_term").alias("access_cnts"),
        F.count_distinct("long_term").alias("access_users"),
        F.count(F.lit(1)).alias("page_views"),
    )


# log2 of the number of HLL buckets: relative standard error about 1.04 / sqrt(2 ** 14) = 0.8%.
SKETCH_LG_K = 14


def traffic_sketches(transactions: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per key combination: mergeable HLL sketches of sessions and visitors, and exact rows.

    Sketches of disjoint slices (days, batches) merge with ``merge_traffic_sketches``,
    so a long history can be rolled up without rereading its events.
    """
    return transactions.groupBy(*keys).agg(
        F.hll_sketch_agg("short_term", lg_k).alias("sessions_sketch"),
        F.hll_sketch_agg("long_term", lg_k).alias("visitors_sketch"),
        F.count(F.lit(1)).alias("page_views"),
    )


def merge_traffic_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union sketches of the same key combination."""
    return sketches.groupBy(*keys).agg(
        F.hll_union_agg("sessions_sketch", True).alias("sessions_sketch"),
        F.hll_union_agg("visitors_sketch", True).alias("visitors_sketch"),
        F.sum("page_views").cast("long").alias("page_views"),
    )


def estimate_traffic(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct-count estimates and page views from sketch columns."""
    return sketches.select(
        *keys,
        F.hll_sketch_estimate("sessions_sketch").alias("access_cnts"),
        F.hll_sketch_estimate("visitors_sketch").alias("access_users"),
        "page_views",
    )


def approx_traffic_metrics(transactions: DataFrame, keys: list[str], lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Like ``traffic_metrics`` with HyperLogLog estimates for the two distinct counts.

    The sketches (Apache DataSketches HLL) merge map-side, so the plan needs no
    per-session shuffle; small sets are counted almost exactly.
    """
    return estimate_traffic(traffic_sketches(transactions, keys, lg_k), keys)


def with_views_per_user(metrics: DataFrame) -> DataFrame:
    """pv_per_user = page_views / access_users as a double; NULL when there are no visitors."""
    return metrics.withColumn("pv_per_user", F.try_divide(F.col("page_views"), F.col("access_users")).cast("double"))


# Funnel steps: output column and the exact action that marks it.
FUNNEL_STEPS: list[tuple[str, str]] = [("viewers", "view"), ("cart_adders", "add_to_cart"), ("purchasers", "purchase")]


def action_funnel(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination: accounts that viewed, added to cart and purchased, and accounts
    that did all three.

    Flags are first reduced to one row per (keys, account), an aggregation that
    merges map-side, so a hot account costs one row per task; the second
    aggregation then only sums flags.
    """
    flags = [F.max(F.when(F.col("action") == action, F.lit(1)).otherwise(F.lit(0))).alias(name)
             for name, action in FUNNEL_STEPS]
    per_account = transactions.where(F.col("user_id").isNotNull()).groupBy(*keys, "user_id").agg(*flags)
    all_steps = reduce(lambda a, b: a * b, [F.col(name) for name, _ in FUNNEL_STEPS])
    return (
        per_account.groupBy(*keys)
        .agg(*[F.sum(name).cast("long").alias(name) for name, _ in FUNNEL_STEPS],
             F.sum(all_steps).cast("long").alias("full_funnel"))
        .withColumn("purchase_rate", F.try_divide(F.col("purchasers"), F.col("viewers")).cast("double"))
    )


def conversion_by_country(activity: DataFrame, users: DataFrame) -> DataFrame:
    """``country_conversion(join_user_country(activity, users))`` without materialising the pairs.

    User rows are first counted per (user_id, country), an aggregation that
    merges map-side, so an account with very many user rows becomes one row
    with a copy count before any join shuffle; each activity row then weighs
    its flags by that count. Unmatched activity (and the NULL account) keeps
    weight 1 and a NULL country.
    """
    copies = users.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("copies"))
    joined = activity.join(copies, on="user_id", how="left")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    return joined.groupBy("country").agg(
        F.sum(F.col("access_cnts") * weight).cast("long").alias("total_access_cnts"),
        F.sum(F.col("is_purchase") * weight).cast("long").alias("total_purchase"),
    )


def product_price_drift(transactions: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product seen in events: event special prices against the catalogue's special price.

    ``catalogue`` holds one row per product_id with a ``catalogue_special`` double.
    Events are first counted per (product, special price), an aggregation that
    merges map-side, so a hot product joins as one row per distinct price.
    Columns: product_id, events, priced_events, min_special, max_special,
    catalogue_special, mismatched_events (priced events whose price differs from
    a known catalogue price).
    """
    per_price = (transactions.groupBy("product_id", "special_price").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.when(F.col("n") > 0, F.col("product_id").isNotNull())))
    joined = per_price.join(catalogue.select("product_id", "catalogue_special"), on="product_id", how="left")
    price, listed = F.col("special_price"), F.col("catalogue_special")
    differs = price.isNotNull() & listed.isNotNull() & (price != listed)
    return joined.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("events"),
        F.coalesce(F.sum(F.when(price.isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("priced_events"),
        F.min(price).alias("min_special"),
        F.max(price).alias("max_special"),
        F.max(listed).alias("catalogue_special"),
        F.coalesce(F.sum(F.when(differs, F.col("n"))), F.lit(0)).cast("long").alias("mismatched_events"),
    )


def accounts_by(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination: distinct accounts, and those with a purchase there."""
    flags = transactions.groupBy(*keys, "user_id").agg(F.max((F.col("action") == "purchase").cast("int")).alias("bought"))
    return flags.groupBy(*keys).agg(
        F.count("user_id").alias("total_access_cnts"),
        F.count(F.when(F.col("bought") == 1, F.col("user_id"))).alias("total_purchase"),
    )


def crawler_share(transactions: DataFrame) -> DataFrame:
    """Per access_day: events and sessions, in all and flagged by the literal and by the contains test.

    Events are first counted per (day, session), which merges map-side and needs
    one pass for all counts.
    """
    tests = {"literal": crawlers.agent_inside_token, "contains": crawlers.token_inside_agent}
    flagged = {name: F.coalesce(test(F.col("user_agent"), None), F.lit(False)).cast("long") for name, test in tests.items()}
    sessions = transactions.groupBy("access_day", "short_term").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(flag).alias(name) for name, flag in flagged.items()])
    days = sessions.groupBy("access_day").agg(
        F.sum("n").alias("page_views"), F.count("short_term").alias("access_cnts"),
        *[total for name in tests for total in (
            F.sum(name).alias(f"{name}_views"),
            F.count(F.when(F.col(name) > 0, F.col("short_term"))).alias(f"{name}_sessions"))])
    shares = {name: (F.col(f"{name}_views") / F.col("page_views")).alias(f"{name}_share") for name in tests}
    return days.select("access_day", "page_views", "access_cnts", "literal_views", "literal_sessions", shares["literal"],
                       "contains_views", "contains_sessions", shares["contains"])


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Per month in which accounts were first active, and months later: how many of them are active then.

    Days that are no calendar date written 'yyyy-MM-dd' are left out. An account is
    reduced to its set of months before anything is joined or shuffled twice.
    """
    day = timeutil.calendar_day(F.col("access_day"))
    months = transactions.select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).where("month IS NOT NULL")
    accounts = months.groupBy("user_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    active = (accounts.select("first", F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("accounts")))
    everyone = F.max("accounts").over(Window.partitionBy("first"))
    cohort = F.concat(F.lpad(F.floor(F.col("first") / 12).cast("string"), 4, "0"), F.lit("-"),
                      F.lpad((F.col("first") % 12 + 1).cast("string"), 2, "0"))
    return active.select(cohort.alias("cohort"), "months_later", "accounts", everyone.alias("cohort_accounts"),
                         (F.col("accounts") / everyone).alias("retention"))


def session_stats(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination: sessions, single-event (bounced) sessions, bounce rate and events per session.

    Events are first counted per (keys, session), an aggregation that merges
    map-side; rows without a session are left out.
    """
    per_session = (transactions.where(F.col("short_term").isNotNull())
                   .groupBy(*keys, "short_term").agg(F.count(F.lit(1)).alias("n")))
    return (
        per_session.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.sum(F.when(F.col("n") == 1, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("bounced_sessions"),
             F.sum("n").cast("long").alias("events"))
        .withColumn("bounce_rate", F.try_divide(F.col("bounced_sessions"), F.col("sessions")).cast("double"))
        .withColumn("events_per_session", F.try_divide(F.col("events"), F.col("sessions")).cast("double"))
    )


def repeat_purchasers(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Per country: purchasing accounts and those that purchased on at least two distinct days.

    Purchase days are counted per account with Spark's two-phase distinct
    aggregation (keyed by account and day, so a hot account is spread out);
    user rows then weigh each account as in ``conversion_by_country``.
    """
    days = (transactions.where((F.col("action") == "purchase") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count_distinct("access_day").alias("purchase_days")))
    copies = users.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("copies"))
    joined = days.join(copies, on="user_id", how="left")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    repeat = F.when(F.col("purchase_days") >= 2, weight).otherwise(F.lit(0))
    return (
        joined.groupBy("country")
        .agg(F.sum(weight).cast("long").alias("purchasers"), F.sum(repeat).cast("long").alias("repeat_purchasers"))
        .withColumn("repeat_rate", F.try_divide(F.col("repeat_purchasers"), F.col("purchasers")).cast("double"))
    )


def source_attribution(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination (such as source and device): sessions, purchasing accounts,
    purchase events and purchases per session.

    Both distinct counts use Spark's two-phase distinct aggregation, keyed by
    (group, session) and (group, account), so a hot channel is spread out.
    """
    purchase = F.col("action") == "purchase"
    return (
        transactions.groupBy(*keys)
        .agg(F.count_distinct("short_term").alias("sessions"),
             F.count_distinct(F.when(purchase, F.col("user_id"))).alias("purchasing_accounts"),
             F.count(F.when(purchase, F.lit(1))).alias("purchases"))
        .withColumn("purchases_per_session", F.try_divide(F.col("purchases"), F.col("sessions")).cast("double"))
    )


def sales_stats(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key combination: purchases, distinct buyers, units sold and revenue.

    Only the exact action 'purchase' counts. Revenue is special_price * quantity where
    both are known; units and revenue are 0 where nothing is. Buyers use Spark's
    two-phase distinct aggregation, so a best-selling product is spread out.
    """
    return transactions.where(F.col("action") == "purchase").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(F.col("special_price") * F.col("quantity")), F.lit(0.0)).alias("revenue"),
    )


def hierarchy_rollup(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions, visitors and page views at every level of a hierarchy, from all rows (level 0) to all ``keys``.

    Rows without the first key are left out. A NULL in the data is a node of its own and has the
    level of its key. Events are first counted per session and visitor, so that few rows are
    repeated for the levels; that test is tied to the count for the reason given in ``product_stats``.
    """
    visits = transactions.groupBy(*keys, "short_term", "long_term").agg(F.count(F.lit(1)).alias("n"))
    visits = visits.where(F.when(F.col("n") > 0, F.col(keys[0]).isNotNull()))
    level = F.lit(len(keys)) - F.bit_count(F.grouping_id())
    return visits.rollup(*keys).agg(
        level.cast("int").alias("level"), F.count_distinct("short_term").alias("access_cnts"),
        F.count_distinct("long_term").alias("access_users"), F.sum("n").alias("page_views"),
    ).select("level", *keys, "access_cnts", "access_users", "page_views")


def price_sketches(transactions: DataFrame, keys: list[str], size: int = 1024) -> DataFrame:
    """Per key combination: the number of special prices and a KLL sketch of their spread.

    Stored sketches merge into longer periods or larger groups (``price_quantiles``). The rank
    error of a sketch of this ``size`` is about 0.3%.
    """
    return transactions.where("special_price IS NOT NULL").groupBy(*keys).agg(
        F.count("special_price").alias("prices"), F.kll_sketch_agg_double("special_price", F.lit(size)).alias("sketch"))


def price_quantiles(sketches: DataFrame, keys: list[str], quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """Per key combination: prices, and approximate quantiles as p10, p50 and so on, from ``price_sketches`` rows."""
    merged = sketches.groupBy(*keys).agg(F.sum("prices").alias("prices"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*keys, "prices", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(q * 100)}") for q in quantiles])


def visitor_sketches(transactions: DataFrame, log_size: int = 16) -> DataFrame:
    """Per calendar day: a Theta sketch of its visitors, exact up to 2 ** ``log_size`` of them.

    Days not written 'yyyy-MM-dd' are left out. Stored sketches answer for any pair of days (``shared_visitors``).
    """
    dated = transactions.where(timeutil.calendar_day(F.col("access_day")).isNotNull())
    return dated.groupBy("access_day").agg(F.theta_sketch_agg("long_term", log_size).alias("visitors"))


def shared_visitors(sketches: DataFrame) -> DataFrame:
    """Per pair of days: the visitors of each and those present on both, from ``visitor_sketches`` rows.

    Pairs are made of days, not of visitors: a year has 66,430 of them, however many events.
    """
    def day(side: str) -> DataFrame:
        return sketches.select(F.col("access_day").alias(f"day_{side}"), F.col("visitors").alias(f"sketch_{side}"),
                               F.theta_sketch_estimate("visitors").alias(f"visitors_{side}"))

    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared")
    return day("a").join(day("b"), F.col("day_a") < F.col("day_b")).select("day_a", "day_b", "visitors_a", "visitors_b", shared)
