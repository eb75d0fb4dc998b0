"""Reports kept current while event documents stream in.

Exact distinct counts are not supported on streaming aggregations, so the
daily report deduplicates (day, session) and (day, visitor) pairs in the state
store and counts the survivors: the state is keyed by pair and spread over all
shuffle partitions, never gathered per day. The conversion report lets each
account through once when first seen and once when it first purchases, and keeps
totals per country. Both write a complete, small result per micro-batch, so a
replay after a restart rewrites the same rows.

Hourly event counts need no state at all: each micro-batch adds its own counts to a
warehouse table, once, and reading sums them up. An event so counts in its own hour
however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators import activity, cleaning, contracts
from ..schemas import (
    CONVERSION_STATS_SCHEMA,
    EVENT_COUNT_SCHEMA,
    EVENT_SCHEMA,
    TRANSACTION_CONTRACT,
    TRANSACTION_DOC_SCHEMA,
    VIEW_STATS_SCHEMA,
)
from ..sources.documents import scan_documents, table_path
from ..sources.warehouse import Warehouse
from ..workdirs import new_run_dir
from ..plans import reports as rp
from ..plans.load import new_warehouse
from .incremental import file_stream_path, read_file_stream


def checked_events(stream: DataFrame) -> DataFrame:
    """Cleaned events that satisfy the default transaction contract."""
    return contracts.enforce_contract(cleaning.clean_transactions(stream), TRANSACTION_CONTRACT)


def daily_counts(events: DataFrame) -> DataFrame:
    """Streaming (day, kind, count) rows: kind 's' distinct sessions, 'v' distinct visitors, 'p' rows."""
    day = F.col("access_day")
    sessions = (events.where(F.col("short_term").isNotNull())
                .select(day, F.lit("s").alias("kind"), F.col("short_term").alias("member"))
                .dropDuplicates(["access_day", "kind", "member"]))
    visitors = (events.where(F.col("long_term").isNotNull())
                .select(day, F.lit("v").alias("kind"), F.col("long_term").alias("member"))
                .dropDuplicates(["access_day", "kind", "member"]))
    views = events.select(day, F.lit("p").alias("kind"), F.lit(None).cast("string").alias("member"))
    return sessions.unionByName(visitors).unionByName(views).groupBy("access_day", "kind").count()


def view_stats_from_counts(counts: DataFrame) -> DataFrame:
    """The daily report from (day, kind, count) rows."""
    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("count"))), F.lit(0)).cast("long")

    return (counts.groupBy("access_day")
            .agg(total("s").alias("access_cnts"), total("v").alias("access_users"), total("p").alias("page_views"))
            .transform(activity.with_views_per_user)
            .select(F.col("access_day").alias("stamp"), "access_cnts", "access_users", "page_views", "pv_per_user"))


def start_view_stats(events: DataFrame, report_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming daily report; each micro-batch rewrites the report at ``report_path``."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        view_stats_from_counts(batch).write.mode("overwrite").parquet(report_path)

    writer = (daily_counts(events).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def country_totals(events: DataFrame, copies: DataFrame) -> DataFrame:
    """Streaming counts of active and purchasing accounts per country: one row per (country, kind).

    ``copies`` has one row per (user_id, country) with the number of user rows. Each
    account is let through once per kind, so only the deduplication state grows with
    the accounts; what a micro-batch puts out does not.
    """
    active = events.select("user_id", F.lit("active").alias("kind"))
    purchasing = events.where(F.col("action") == "purchase").select("user_id", F.lit("purchase").alias("kind"))
    accounts = active.unionByName(purchasing).dropDuplicates(["user_id", "kind"])
    return (accounts.join(copies, "user_id", "left").groupBy("country", "kind")
            .agg(F.sum(F.coalesce("copies", F.lit(1))).alias("accounts")))


def conversion_from_totals(totals: DataFrame) -> DataFrame:
    """The conversion report from (country, kind, accounts) rows."""
    def total(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("accounts"))), F.lit(0)).cast("long")

    return totals.groupBy("country").agg(total("active").alias("total_access_cnts"), total("purchase").alias("total_purchase"))


def start_conversion_stats(events: DataFrame, users: DataFrame, report_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the streaming conversion report against a static user table, which is counted once, at the start."""
    counted = f"{new_run_dir(users.sparkSession, 'user-copies')}"
    users.groupBy("user_id", "country").agg(F.count(F.lit(1)).alias("copies")).write.parquet(counted)
    copies = users.sparkSession.read.parquet(counted)

    def write(batch: DataFrame, _batch_id: int) -> None:
        conversion_from_totals(batch).write.mode("overwrite").parquet(report_path)

    writer = (country_totals(events, copies).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_event_counts(events: DataFrame, warehouse: Warehouse, checkpoint: str, name: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start adding each micro-batch's events (ts, event_type) per hour and type to the warehouse.

    ``name`` belongs to the checkpoint: a stream that starts anew needs a new one.
    """
    def add(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy(F.window("ts", "1 hour").start.alias("hour"), "event_type").agg(F.count(F.lit(1)).alias("events"))
        counts = counts.withColumn("day", F.to_date("hour").cast("string"))
        warehouse.load(f"{name}-{number}", {"event_counts": (counts, EVENT_COUNT_SCHEMA)}, "day")

    warehouse.ensure_loaded_table("event_counts", EVENT_COUNT_SCHEMA, "day")
    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def event_counts(warehouse: Warehouse) -> DataFrame:
    """Events per hour and type over all that has arrived; those without a time are left out."""
    return warehouse.table("event_counts").groupBy("hour", "event_type").agg(F.sum("events").alias("events"))


# ---------------------------------------------------------------- jobs over raw exports

def _event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = file_stream_path(table_path(tables_dir, "transaction_docs"))
    return checked_events(read_file_stream(spark, path, TRANSACTION_DOC_SCHEMA))


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """The report a streaming query last wrote; empty and typed when no micro-batch has run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def streaming_view_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event documents into the daily report; returns the report."""
    run = new_run_dir(spark, "stream-view-stats")
    start_view_stats(_event_stream(spark, tables_dir), f"{run}/report", f"{run}/checkpoint").awaitTermination()
    return read_report(spark, f"{run}/report", VIEW_STATS_SCHEMA).orderBy(F.asc_nulls_first("stamp"))


def streaming_conversion_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event documents into the conversion report; returns the report."""
    run = new_run_dir(spark, "stream-conversion")
    users = rp.warehouse_users(scan_documents(spark, tables_dir, "user"))
    start_conversion_stats(_event_stream(spark, tables_dir), users, f"{run}/report",
                           f"{run}/checkpoint").awaitTermination()
    return read_report(spark, f"{run}/report", CONVERSION_STATS_SCHEMA)


def streaming_event_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the site events into hourly counts per type; returns the counts."""
    run = new_run_dir(spark, "stream-event-counts")
    warehouse = new_warehouse(spark, run)
    events = read_file_stream(spark, file_stream_path(table_path(tables_dir, "events")), EVENT_SCHEMA)
    start_event_counts(events, warehouse, f"{run}/checkpoint", run).awaitTermination()
    return event_counts(warehouse)
