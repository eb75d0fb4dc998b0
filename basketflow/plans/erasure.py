"""Erase accounts from the warehouse, as privacy requests demand."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BATCH_COLUMN, TRANSACTION_CONTRACT
from ..sources.warehouse import Warehouse, in_batches
from ..streaming.incremental import stream_into_new_warehouse
from ..workdirs import new_run_dir
from .load import CONTRACTS, rejects_schema, table_schema


def erase_accounts(warehouse: Warehouse, accounts: list[str], report: str) -> DataFrame:
    """Remove every row of the accounts (exact user_id) from the loaded tables and their rejects.

    Only batches that hold such rows are written again, without them. The new ones replace
    the old in all tables at the same moment, so an erasure that was stopped has changed
    nothing and is simply run again. Rows that arrive meanwhile stay, and need an erasure of
    their own.

    Returns table, user_id and removed rows, also written to the new folder ``report``.

    The old files stay on disk, out of sight of readers: ``Warehouse.replaced_rows`` shows
    them. The request is met in full only once their partitions are deleted, which is left to
    whoever owns the storage.
    """
    chosen = warehouse.spark.createDataFrame([(account,) for account in set(accounts)], "user_id string")
    schemas = {name: schema for contract in CONTRACTS.values() for name, schema in (
        (contract.name, table_schema(contract)), (f"{contract.name}_rejects", rejects_schema(contract))) if warehouse.exists(name)}
    seen = warehouse.finished_loads()
    tables = {name: warehouse.table(name, seen) for name in schemas}

    keys = ["table", "user_id", BATCH_COLUMN]
    none = warehouse.spark.createDataFrame([], f"table string, user_id string, {BATCH_COLUMN} string")
    found = reduce(DataFrame.union, (rows.join(chosen, "user_id", "left_semi").withColumn("table", F.lit(name)).select(keys)
                                     for name, rows in tables.items()), none)
    found.groupBy(keys).agg(F.count(F.lit(1)).alias("rows")).write.parquet(report)
    removed = warehouse.spark.read.parquet(report)
    batches = [row[0] for row in removed.select(BATCH_COLUMN).distinct().collect()]
    if batches:
        kept = {name: (rows.where(in_batches(BATCH_COLUMN, batches)).join(chosen, "user_id", "left_anti").hint("rebalance", BATCH_COLUMN),
                       schemas[name]) for name, rows in tables.items()}
        warehouse.load(f"erasure-{uuid.uuid4().hex}", kept, BATCH_COLUMN, batches, seen)
    return removed.groupBy("table", "user_id").agg(F.sum("rows").alias("rows"))


def erase_accounts_job(spark: SparkSession, tables_dir: str, accounts: tuple[str, ...] = ("u9000000001", "u0000000001")) -> DataFrame:
    """Load all event and user documents into a new warehouse and erase accounts; returns its transaction table."""
    run = new_run_dir(spark, "erase-accounts")
    warehouse = stream_into_new_warehouse(spark, tables_dir, run)
    erase_accounts(warehouse, list(accounts), f"{run}/erased")
    return warehouse.table(TRANSACTION_CONTRACT.name)
