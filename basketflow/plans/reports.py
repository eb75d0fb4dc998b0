"""The three traffic reports and their variants, over warehouse tables.

* conversion_stats: active and purchasing accounts per country. Activity is
  aggregated per account before the join (partial aggregation absorbs a hot
  account), then joined to user rows and summed per country.
* product_stats: exact distinct sessions and visitors and page views per
  product hierarchy node, stamped with the run month.
* view_stats: the same metrics per day, ascending by day.

Distinct counts cannot be summed across days or products, so every report
recomputes from events; Spark plans each exact distinct count as a two-phase
aggregation keyed by (group, session), which spreads even a hot group over
many tasks. The ``_approx`` variants use mergeable HyperLogLog sketches (Apache DataSketches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from ..functions import prices, timeutil
from ..operators import activity, cleaning, contracts, latest, visits
from ..schemas import TRANSACTION_CONTRACT, USER_COLUMNS, USER_CONTRACT
from ..sources.documents import scan_documents, table_path
from ..workdirs import new_run_dir
from . import DEFAULT_AS_OF
from . import reference_sql as rs
from .load import new_warehouse

PRODUCT_KEYS = ["main", "category", "product_type"]

VIEW_SKETCH_SCHEMA = StructType([
    StructField("access_day", StringType()),
    StructField("sessions_sketch", BinaryType()),
    StructField("visitors_sketch", BinaryType()),
    StructField("page_views", LongType()),
    StructField("batch_date", StringType()),
])
PRICE_SKETCH_SCHEMA = StructType([
    StructField("main", StringType()),
    StructField("prices", LongType()),
    StructField("sketch", BinaryType()),
    StructField("access_day", StringType()),
])
VISITOR_SKETCH_SCHEMA = StructType([StructField("visitors", BinaryType()), StructField("access_day", StringType())])
METRICS = ["access_cnts", "access_users", "page_views", "pv_per_user"]


# ---------------------------------------------------------------- warehouse views

def warehouse_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Cleaned events that satisfy the default transaction contract."""
    return contracts.enforce_contract(cleaning.clean_transactions(raw_transactions), TRANSACTION_CONTRACT)


def warehouse_users(raw_users: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned user rows that satisfy the user contract."""
    return contracts.enforce_contract(cleaning.clean_users(raw_users, keep), USER_CONTRACT)


# ---------------------------------------------------------------- reports

def conversion_stats(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Per country: accounts with events and accounts that purchased.

    Each account pairs with every user row of equal user_id, so repeated user
    rows count repeatedly; see ``activity.conversion_by_country``.
    """
    return activity.conversion_by_country(activity.user_activity(transactions), users)


def latest_users(users_with_id: DataFrame) -> DataFrame:
    """One user row per account: greatest last_updated, ties to the greatest document _id."""
    values = [c for c in USER_COLUMNS if c not in ("user_id", "last_updated")]
    picked = latest.latest_per_key(users_with_id, "user_id", ["last_updated", "_id"], values)
    return picked.select(*USER_COLUMNS)


def product_stats(transactions: DataFrame, as_of=None, approx: bool = False) -> DataFrame:
    """Traffic per (main, category, product_type) over events with a main group.

    Groups with a NULL main are dropped after the aggregation, which gives the
    same rows as filtering events first. A plain filter on ``main`` would be
    pushed below the projection that extracts it from ``details``, so every
    document would be parsed twice; tying the test to an aggregate keeps it
    above the aggregation.
    """
    metrics = activity.approx_traffic_metrics if approx else activity.traffic_metrics
    has_main = F.when(F.col("page_views") > 0, F.col("main").isNotNull())
    return (
        metrics(transactions, PRODUCT_KEYS)
        .where(has_main)
        .transform(activity.with_views_per_user)
        .withColumn("stamp", F.lit(timeutil.month_stamp(as_of)))
        .select(*PRODUCT_KEYS, *METRICS, "stamp")
    )


def view_stats(transactions: DataFrame, approx: bool = False) -> DataFrame:
    """Traffic per access_day, named stamp, ascending with NULL first.

    The sort runs on the aggregated rows (one per day), never on events.
    """
    metrics = activity.approx_traffic_metrics if approx else activity.traffic_metrics
    return (
        metrics(transactions, ["access_day"])
        .transform(activity.with_views_per_user)
        .withColumnRenamed("access_day", "stamp")
        .select("stamp", *METRICS)
        .orderBy(F.asc_nulls_first("stamp"))
    )


def view_sketches(transactions: DataFrame, batch_column: str = "batch_date") -> DataFrame:
    """Per (batch, access_day): HLL sketches of sessions and visitors and exact page views.

    Batches are disjoint slices of events (such as load days), so stored
    sketches of past batches never need their events again.
    """
    return activity.traffic_sketches(transactions, [batch_column, "access_day"])


def view_stats_from_sketches(sketches: DataFrame) -> DataFrame:
    """Daily traffic estimated from stored batch sketches, ascending with NULL first."""
    merged = activity.merge_traffic_sketches(sketches, ["access_day"])
    return (
        activity.estimate_traffic(merged, ["access_day"])
        .transform(activity.with_views_per_user)
        .withColumnRenamed("access_day", "stamp")
        .select("stamp", *METRICS)
        .orderBy(F.asc_nulls_first("stamp"))
    )


# ---------------------------------------------------------------- jobs over raw exports

def raw_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event documents of an export folder."""
    return scan_documents(spark, tables_dir, "transaction")


def raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user documents of an export folder."""
    return scan_documents(spark, tables_dir, "user")


def conversion_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per country over the whole warehouse history."""
    return conversion_stats(warehouse_transactions(raw_transactions(spark, tables_dir)),
                            warehouse_users(raw_users(spark, tables_dir)))


def conversion_stats_for_window_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Conversion per country for one extraction window of events, against every cleaned user row."""
    events = cleaning.clean_transactions(cleaning.window_filter(raw_transactions(spark, tables_dir), as_of))
    users = cleaning.clean_users(raw_users(spark, tables_dir))
    return conversion_stats(events, users)


def conversion_stats_latest_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per country joining only each account's latest user row."""
    users = latest_users(warehouse_users(raw_users(spark, tables_dir), keep=("_id",)))
    return conversion_stats(warehouse_transactions(raw_transactions(spark, tables_dir)), users)


def product_stats_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Product hierarchy traffic over the whole warehouse history, stamped with as_of's month."""
    return product_stats(warehouse_transactions(raw_transactions(spark, tables_dir)), as_of)


def product_stats_approx_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``product_stats_job`` with sketch estimates for sessions and visitors."""
    return product_stats(warehouse_transactions(raw_transactions(spark, tables_dir)), as_of, approx=True)


def view_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic over the whole warehouse history."""
    return view_stats(warehouse_transactions(raw_transactions(spark, tables_dir)))


def view_stats_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``view_stats_job`` with sketch estimates for sessions and visitors."""
    return view_stats(warehouse_transactions(raw_transactions(spark, tables_dir)), approx=True)


def view_stats_from_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic from per-load-day sketches stored in a warehouse table, then merged.

    Each event belongs to the batch of the day after its last_updated date (the
    daily load that picks it up); the sketches of every batch are written once
    to a sketch table partitioned by batch_date, and the report merges them.
    """
    transactions = warehouse_transactions(raw_transactions(spark, tables_dir)).withColumn(
        "batch_date", timeutil.next_day(F.col("last_updated")))
    warehouse = new_warehouse(spark, new_run_dir(spark, "view-sketches"))
    # One row per (batch, day): clustering the few sketch rows by batch writes one file per batch.
    sketches = view_sketches(transactions).repartition("batch_date")
    warehouse.append("view_sketches", sketches.select(
        "access_day", "sessions_sketch", "visitors_sketch", "page_views", "batch_date"),
        VIEW_SKETCH_SCHEMA, "batch_date")
    return view_stats_from_sketches(warehouse.table("view_sketches"))


def view_stats_excluding_crawlers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic without events whose agent contains a crawler token."""
    return view_stats(cleaning.drop_crawlers(warehouse_transactions(raw_transactions(spark, tables_dir))))


def action_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily funnel over warehouse events: viewers, cart adders, purchasers, all three."""
    funnel = activity.action_funnel(warehouse_transactions(raw_transactions(spark, tables_dir)), ["access_day"])
    return funnel.withColumnRenamed("access_day", "stamp").orderBy(F.asc_nulls_first("stamp"))


def session_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions, bounced sessions and events per session over warehouse events."""
    stats = activity.session_stats(warehouse_transactions(raw_transactions(spark, tables_dir)), ["access_day"])
    return stats.withColumnRenamed("access_day", "stamp").orderBy(F.asc_nulls_first("stamp"))


def device_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active and purchasing accounts per device class over the warehouse history."""
    return activity.accounts_by(warehouse_transactions(raw_transactions(spark, tables_dir)), ["device"])


def crawler_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the events and sessions that each crawler test flags, and their share of all events."""
    share = activity.crawler_share(warehouse_transactions(raw_transactions(spark, tables_dir)))
    return share.withColumnRenamed("access_day", "stamp").orderBy(F.asc_nulls_first("stamp"))


def cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts first active in a month, how many come back in each later month."""
    return activity.cohort_retention(warehouse_transactions(raw_transactions(spark, tables_dir)))


def distinct_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted purchase events; a document delivered twice counts once.

    Purchases are picked before copies are removed, so only they are shuffled whole.
    """
    return warehouse_transactions(raw_transactions(spark, tables_dir).where(F.col("action") == "purchase").dropDuplicates(["_id"]))


def sales_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per product hierarchy node; a document delivered twice counts once."""
    events = distinct_purchases(spark, tables_dir).withColumnRenamed("access_day", "stamp")
    return activity.sales_stats(events, ["stamp", *PRODUCT_KEYS])


def user_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of country and membership per account, to match events with the profile of their time."""
    return latest.profile_periods(warehouse_users(raw_users(spark, tables_dir), keep=("_id",)))


def conversion_at_event_time(transactions: DataFrame, periods: DataFrame) -> DataFrame:
    """Active and purchasing accounts per country, each event in the country its account had then.

    Late documents are written days after the event, so an event's time is the end of its
    access_day where that is earlier than last_updated.
    """
    day_end = timeutil.calendar_day(F.col("access_day")).cast("timestamp_ntz") + F.expr("INTERVAL '0 23:59:59.999999' DAY TO SECOND")
    timed = transactions.select("user_id", "action", F.least("last_updated", day_end).alias("time"))
    return activity.accounts_by(latest.at_event_time(timed, periods, "time"), ["country"])


def conversion_at_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per country over the warehouse history, with the profiles of each event's time."""
    return conversion_at_event_time(warehouse_transactions(raw_transactions(spark, tables_dir)), user_history_job(spark, tables_dir))


def event_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user, cut where a user was idle for 30 minutes."""
    return visits.event_sessions(spark.read.parquet(table_path(tables_dir, "events")))


def ordered_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, users who viewed, then clicked, then purchased within 24 hours."""
    return visits.ordered_funnel(spark.read.parquet(table_path(tables_dir, "events")))


def catalogue_changes_job(spark: SparkSession, tables_dir: str, first: str = "2023-09-01", second: str = "2024-03-01") -> DataFrame:
    """Products added, changed or removed between two dates, to bring a copy of the catalogue up to date."""
    return latest.catalogue_changes(scan_documents(spark, tables_dir, "product"), first, second)


def product_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic at every level of the product hierarchy over the warehouse history."""
    return activity.hierarchy_rollup(warehouse_transactions(raw_transactions(spark, tables_dir)), PRODUCT_KEYS)


def price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of the special prices that shoppers saw, per day and top-level group.

    The daily sketches are stored in a warehouse table, from which longer periods can be
    merged without rereading events; the report reads them back.
    """
    warehouse = new_warehouse(spark, new_run_dir(spark, "price-sketches"))
    sketches = activity.price_sketches(warehouse_transactions(raw_transactions(spark, tables_dir)), ["access_day", "main"])
    warehouse.append("price_sketches", sketches.repartition("access_day"), PRICE_SKETCH_SCHEMA, "access_day")
    return activity.price_quantiles(warehouse.table("price_sketches"), ["access_day", "main"]).withColumnRenamed("access_day", "stamp")


def returning_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors any two days share, from daily sketches that are stored in a warehouse table first."""
    warehouse = new_warehouse(spark, new_run_dir(spark, "visitor-sketches"))
    sketches = activity.visitor_sketches(warehouse_transactions(raw_transactions(spark, tables_dir)))
    warehouse.append("visitor_sketches", sketches, VISITOR_SKETCH_SCHEMA, "access_day")
    return activity.shared_visitors(warehouse.table("visitor_sketches"))


def repeat_purchasers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchasing and repeat-purchasing accounts per country over the warehouse history."""
    return activity.repeat_purchasers(warehouse_transactions(raw_transactions(spark, tables_dir)),
                                      warehouse_users(raw_users(spark, tables_dir)))


def source_attribution_job(spark: SparkSession, tables_dir: str,
                           keys: tuple[str, ...] = ("source", "device")) -> DataFrame:
    """Sessions and purchases per traffic source and device over warehouse events."""
    return activity.source_attribution(warehouse_transactions(raw_transactions(spark, tables_dir)), list(keys))


def catalogue_price_history(products: DataFrame) -> DataFrame:
    """Per product: each distinct (original, special) price pair of its catalogue documents,
    parsed from money text, with the first and last time it was listed and how many
    documents list it.

    An aggregation by (product, prices) rather than a window over each product's
    versions, so a product with very many versions never lands whole in one task.
    """
    priced = products.where(F.col("product_id").isNotNull()).select(
        "product_id",
        prices.money_to_double(F.col("original_price")).alias("original_price"),
        prices.money_to_double(F.col("special_price")).alias("special_price"),
        "last_updated",
    )
    return priced.groupBy("product_id", "original_price", "special_price").agg(
        F.min("last_updated").alias("first_listed"),
        F.max("last_updated").alias("last_listed"),
        F.count(F.lit(1)).alias("documents"),
    )


def catalogue_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct catalogue prices per product with their listing times."""
    return catalogue_price_history(scan_documents(spark, tables_dir, "product"))


def price_repair_audit(raw_transactions_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product: event rows whose original price the repair divided by 100, with the range
    of prices before and after, against the latest catalogue record's original price.

    Rows are cleaned as for the warehouse (blocked addresses out, contract
    applied), keeping the parsed price from before the repair. Events are counted
    per (product, parsed price) before the join, so a hot product joins as one row
    per distinct price.
    """
    flat = cleaning.parse_prices(cleaning.flatten_details(cleaning.filter_blocked_ips(
        cleaning.null_empty_details(raw_transactions_df))))
    checked = contracts.enforce_contract(flat, TRANSACTION_CONTRACT)
    repaired = cleaning.repair_prices(checked.withColumn("parsed_original", F.col("original_price")))
    per_price = repaired.groupBy("product_id", "parsed_original", "original_price").agg(F.count(F.lit(1)).alias("n"))
    changed = F.col("product_id").isNotNull() & ~F.col("original_price").eqNullSafe(F.col("parsed_original"))
    # Tied to the count, the test stays above the aggregation, and documents are parsed once (see product_stats).
    per_price = per_price.where(F.when(F.col("n") > 0, changed))
    listed = catalogue.select("product_id", prices.money_to_double(F.col("original_price")).alias("catalogue_original"))
    joined = per_price.join(listed, on="product_id", how="left")
    agrees = F.col("original_price") == F.col("catalogue_original")
    return joined.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("repaired_events"),
        F.min("parsed_original").alias("min_before"),
        F.max("parsed_original").alias("max_before"),
        F.min("original_price").alias("min_after"),
        F.max("original_price").alias("max_after"),
        F.max("catalogue_original").alias("catalogue_original"),
        F.coalesce(F.sum(F.when(agrees, F.col("n"))), F.lit(0)).cast("long").alias("matching_catalogue"),
    )


def price_repair_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired event prices per product against the latest catalogue original price."""
    catalogue = latest_catalogue(scan_documents(spark, tables_dir, "product"))
    return price_repair_audit(raw_transactions(spark, tables_dir), catalogue)


def latest_catalogue(products: DataFrame) -> DataFrame:
    """One catalogue row per product: greatest last_updated, then _id, then the other columns,
    with its special price parsed from money text."""
    picked = latest.latest_per_key(products, "product_id", ["last_updated", "_id"],
                                   ["product_name", "original_price", "special_price"])
    return picked.withColumn("catalogue_special", prices.money_to_double(F.col("special_price")))


def product_price_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event special prices per product against the latest catalogue record's special price."""
    catalogue = latest_catalogue(scan_documents(spark, tables_dir, "product"))
    return activity.product_price_drift(warehouse_transactions(raw_transactions(spark, tables_dir)), catalogue)


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account of the cleaned events: access_cnts and is_purchase."""
    return activity.user_activity(cleaning.clean_transactions(raw_transactions(spark, tables_dir)))


def join_user_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account activity paired with every cleaned user row of the account."""
    left = activity.user_activity(cleaning.clean_transactions(raw_transactions(spark, tables_dir)))
    return activity.join_user_country(left, cleaning.clean_users(raw_users(spark, tables_dir)))


def traffic_metrics_job(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ("device", "source")) -> DataFrame:
    """Traffic per key combination (default device and source) over warehouse events."""
    return activity.traffic_metrics(warehouse_transactions(raw_transactions(spark, tables_dir)), list(keys))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WINDOW_START, _WINDOW_END = (t.isoformat(sep=" ") for t in timeutil.extraction_window(DEFAULT_AS_OF))

PRODUCT_STATS_SQL = f"""
SELECT *, '{timeutil.month_stamp(DEFAULT_AS_OF)}' AS stamp
FROM ({rs.traffic(f"SELECT * FROM ({rs.WAREHOUSE_TRANSACTIONS}) WHERE main IS NOT NULL", PRODUCT_KEYS)})
"""

VIEW_STATS_SQL = f"""
SELECT access_day AS stamp, access_cnts, access_users, page_views, pv_per_user
FROM ({rs.traffic(rs.WAREHOUSE_TRANSACTIONS, ['access_day'])})
ORDER BY stamp NULLS FIRST
"""

VIEW_STATS_EXCLUDING_CRAWLERS_SQL = f"""
SELECT access_day AS stamp, access_cnts, access_users, page_views, pv_per_user
FROM ({rs.traffic(f"SELECT * FROM ({rs.WAREHOUSE_TRANSACTIONS}) WHERE NOT {rs.token_inside('user_agent')}",
                  ['access_day'])})
ORDER BY stamp NULLS FIRST
"""

ACTION_FUNNEL_SQL = f"""
WITH per_account AS (
    SELECT access_day, user_id,
           max(CASE WHEN action = 'view' THEN 1 ELSE 0 END) AS v,
           max(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS c,
           max(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS p
    FROM ({rs.WAREHOUSE_TRANSACTIONS}) WHERE user_id IS NOT NULL GROUP BY access_day, user_id
)
SELECT access_day AS stamp, CAST(sum(v) AS BIGINT) AS viewers, CAST(sum(c) AS BIGINT) AS cart_adders,
       CAST(sum(p) AS BIGINT) AS purchasers, CAST(sum(v * c * p) AS BIGINT) AS full_funnel,
       CAST(sum(p) AS DOUBLE) / NULLIF(sum(v), 0) AS purchase_rate
FROM per_account GROUP BY access_day ORDER BY stamp NULLS FIRST
"""

REPEAT_PURCHASERS_SQL = f"""
WITH days AS (
    SELECT user_id, count(DISTINCT access_day) AS purchase_days FROM ({rs.WAREHOUSE_TRANSACTIONS})
    WHERE action = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT u.country, CAST(count(*) AS BIGINT) AS purchasers,
       CAST(count(*) FILTER (WHERE d.purchase_days >= 2) AS BIGINT) AS repeat_purchasers,
       CAST(count(*) FILTER (WHERE d.purchase_days >= 2) AS DOUBLE) / NULLIF(count(*), 0) AS repeat_rate
FROM days d LEFT JOIN ({rs.WAREHOUSE_USERS}) u ON d.user_id = u.user_id
GROUP BY u.country
"""

SOURCE_ATTRIBUTION_SQL = f"""
SELECT source, device, CAST(count(DISTINCT short_term) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN action = 'purchase' THEN user_id END) AS BIGINT) AS purchasing_accounts,
       CAST(count(*) FILTER (WHERE action = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE action = 'purchase') AS DOUBLE) / NULLIF(count(DISTINCT short_term), 0)
           AS purchases_per_session
FROM ({rs.WAREHOUSE_TRANSACTIONS}) GROUP BY source, device
"""

CATALOGUE_PRICE_HISTORY_SQL = f"""
SELECT product_id, op AS original_price, sp AS special_price, min(last_updated) AS first_listed,
       max(last_updated) AS last_listed, CAST(count(*) AS BIGINT) AS documents
FROM (SELECT product_id, {rs.money('original_price')} AS op, {rs.money('special_price')} AS sp, last_updated
      FROM product_docs WHERE product_id IS NOT NULL)
GROUP BY product_id, op, sp
"""

PRICE_REPAIR_AUDIT_SQL = f"""
WITH catalogue AS (
    SELECT product_id, {rs.money('original_price')} AS catalogue_original FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST,
               _id DESC, product_name DESC NULLS LAST, original_price DESC NULLS LAST,
               special_price DESC NULLS LAST) AS rn
        FROM product_docs WHERE product_id IS NOT NULL
    ) WHERE rn = 1
), kept AS (
    SELECT * EXCLUDE (details), {rs.NULLED_DETAILS} AS d FROM transaction_docs
    WHERE (ip IS NULL OR ip NOT IN ({rs.BLOCKLIST})) AND {rs.TRANSACTION_ACCEPTED}
), priced AS (
    SELECT product_id, {rs.money('original_price')} AS op, {rs.money('special_price')} AS sp
    FROM (SELECT {rs.FLATTENED} FROM (SELECT CASE WHEN {rs.is_object('d')} THEN d::JSON END AS j FROM kept))
), changed AS (
    SELECT product_id, op AS before, op / 100 AS after FROM priced
    WHERE product_id IS NOT NULL AND op IS NOT NULL AND sp IS NOT NULL AND op <> 0 AND sp / op < 0.1
)
SELECT c.product_id, CAST(count(*) AS BIGINT) AS repaired_events, min(before) AS min_before,
       max(before) AS max_before, min(after) AS min_after, max(after) AS max_after,
       max(k.catalogue_original) AS catalogue_original,
       CAST(count(*) FILTER (WHERE after = k.catalogue_original) AS BIGINT) AS matching_catalogue
FROM changed c LEFT JOIN catalogue k ON c.product_id = k.product_id
GROUP BY c.product_id
"""

SESSION_STATS_SQL = f"""
WITH per_session AS (
    SELECT access_day, short_term, count(*) AS n FROM ({rs.WAREHOUSE_TRANSACTIONS})
    WHERE short_term IS NOT NULL GROUP BY access_day, short_term
)
SELECT access_day AS stamp, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bounced_sessions,
       CAST(sum(n) AS BIGINT) AS events,
       CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0) AS bounce_rate,
       CAST(sum(n) AS DOUBLE) / NULLIF(count(*), 0) AS events_per_session
FROM per_session GROUP BY access_day ORDER BY stamp NULLS FIRST
"""

PRODUCT_PRICE_DRIFT_SQL = f"""
WITH catalogue AS (
    SELECT product_id, {rs.money('special_price')} AS catalogue_special FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST,
               _id DESC, product_name DESC NULLS LAST, original_price DESC NULLS LAST,
               special_price DESC NULLS LAST) AS rn
        FROM product_docs WHERE product_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT t.product_id, CAST(count(*) AS BIGINT) AS events, CAST(count(t.special_price) AS BIGINT) AS priced_events,
       min(t.special_price) AS min_special, max(t.special_price) AS max_special,
       max(c.catalogue_special) AS catalogue_special,
       CAST(count(*) FILTER (WHERE t.special_price IS NOT NULL AND c.catalogue_special IS NOT NULL
                             AND t.special_price <> c.catalogue_special) AS BIGINT) AS mismatched_events
FROM ({rs.WAREHOUSE_TRANSACTIONS}) t LEFT JOIN catalogue c ON t.product_id = c.product_id
WHERE t.product_id IS NOT NULL
GROUP BY t.product_id
"""

TRAFFIC_METRICS_SQL = f"""
SELECT device, source, access_cnts, access_users, page_views
FROM ({rs.traffic(rs.WAREHOUSE_TRANSACTIONS, ['device', 'source'])})
"""
