"""Compare warehouse tables with their source: rows that never arrived, and rows stored too often."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeutil
from ..schemas import BATCH_COLUMN, TRANSACTION_COLUMNS, TRANSACTION_CONTRACT
from ..sources.staging import as_stored_text
from ..workdirs import new_run_dir
from . import reports as rp
from . import run_concurrently
from .load import ingest_and_load, new_warehouse, table_schema


def compare_rows(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Every distinct row of either table, with its copies in each as source_rows and warehouse_rows.

    All columns of ``source`` count, and NULL equals NULL. Copies are added up map-side, so a row
    that is repeated very often does no harm.
    """
    sides = source.withColumn("side", F.lit(1)).unionByName(stored.select(source.columns).withColumn("side", F.lit(0)))
    return sides.groupBy(source.columns).agg(F.sum("side").alias("source_rows"), F.sum(1 - F.col("side")).alias("warehouse_rows"))


def missing_rows(compared: DataFrame) -> DataFrame:
    """The rows that the warehouse lacks, as often as it lacks them: ready to be loaded."""
    lacking = compared.where("source_rows > warehouse_rows")
    return lacking.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("source_rows") - F.col("warehouse_rows")))).drop(
        "copy", "source_rows", "warehouse_rows")


def surplus_rows(compared: DataFrame) -> DataFrame:
    """The rows that the warehouse has too often, once each, with the number of surplus copies."""
    return compared.where("warehouse_rows > source_rows").withColumn(
        "surplus", F.col("warehouse_rows") - F.col("source_rows")).drop("source_rows", "warehouse_rows")


def differences_by_day(compared: DataFrame) -> DataFrame:
    """Per date of last_updated: rows on both sides, and missing and surplus copies."""
    lack = F.col("source_rows") - F.col("warehouse_rows")
    return compared.groupBy(F.substring("last_updated", 1, 10).alias("stamp")).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("warehouse_rows").alias("warehouse_rows"),
        F.sum(F.greatest(lack, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-lack, F.lit(0))).alias("surplus_rows"))


def reconcile_warehouse_job(spark: SparkSession, tables_dir: str, first_run: str = "2024-03-04", last_run: str = "2024-03-10",
                            since: str = "2024-02-20") -> DataFrame:
    """Load daily, overlapping windows into a new warehouse and compare it with the documents since ``since``.

    Missing and surplus rows are written next to the warehouse, in the folders missing and surplus.
    """
    run = new_run_dir(spark, "reconcile")
    warehouse = new_warehouse(spark, run)
    warehouse.ensure_loaded_table("transaction", table_schema(TRANSACTION_CONTRACT), BATCH_COLUMN)
    first, last = timeutil.to_datetime(first_run), timeutil.to_datetime(last_run)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day in days:  # staged as Parquet, which tells empty text from NULL
        ingest_and_load(spark, tables_dir, run, warehouse, "transaction", day, fmt="parquet")

    recent = rp.raw_transactions(spark, tables_dir).where(
        timeutil.in_window(F.col("last_updated"), timeutil.to_datetime(since), last + dt.timedelta(days=1)))
    source = as_stored_text(rp.warehouse_transactions(recent)).select(TRANSACTION_COLUMNS)
    compare_rows(source, warehouse.table("transaction")).write.parquet(f"{run}/compared")
    compared = spark.read.parquet(f"{run}/compared")
    run_concurrently({
        "missing": lambda: missing_rows(compared).write.parquet(f"{run}/missing"),
        "surplus": lambda: surplus_rows(compared).write.parquet(f"{run}/surplus"),
    })
    return differences_by_day(compared)
