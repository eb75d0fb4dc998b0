"""Load: staged batches into warehouse tables, with contract checks and rejects.

A load reads the staged CSV with the stored types (timestamps as text),
splits it by the table contract and puts the accepted rows under their batch_date
in the table and the rejected rows, with their reasons, in its rejects table. Both
appear at the same moment, and a load that is tried again under its name repeats
nothing. Both outputs are filters over a narrow scan of the staged files, written
by two concurrent jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions import timeutil
from ..operators import cleaning, contracts
from ..schemas import BATCH_COLUMN, TRANSACTION_CONTRACT, USER_CONTRACT, TableContract
from ..sources import staging
from ..sources.documents import scan_documents
from ..sources.warehouse import Warehouse
from ..workdirs import new_run_dir
from . import DEFAULT_AS_OF
from . import reference_sql as rs
from .ingest import ingest_source

CONTRACTS = {"user": USER_CONTRACT, "transaction": TRANSACTION_CONTRACT}


def table_schema(contract: TableContract) -> StructType:
    """Stored schema of a warehouse table: contract columns (timestamps as text) plus batch_date."""
    return StructType(contract.stored_schema().fields + [StructField(BATCH_COLUMN, StringType())])


def rejects_schema(contract: TableContract) -> StructType:
    """Stored schema of a rejects table: contract columns, reasons, batch_date."""
    fields = contract.stored_schema().fields + [StructField(contracts.REASONS, ArrayType(StringType()))]
    return StructType(fields + [StructField(BATCH_COLUMN, StringType())])


def load_batch(warehouse: Warehouse, batch: DataFrame, contract: TableContract, batch_date: str,
               replace: bool = False, name: str | None = None) -> tuple[int, int]:
    """Check a batch (stored types) and load it; returns (accepted, rejected) row counts.

    Give the load a ``name`` to make a retry safe: what was loaded under it stays as it is.
    """
    return load_rows(warehouse, batch.withColumn(BATCH_COLUMN, F.lit(batch_date)), contract,
                     name or uuid.uuid4().hex, [batch_date] if replace else None)


def load_rows(warehouse: Warehouse, rows: DataFrame, contract: TableContract, name: str,
              replaces: list[str] | None = None) -> tuple[int, int]:
    """Load rows (stored types and batch_date) into the contract's table and its rejects table, as one step."""
    accepted, rejected = contracts.split_by_contract(rows, contract)
    outputs = {contract.name: (accepted, table_schema(contract)),
               f"{contract.name}_rejects": (rejected, rejects_schema(contract))}
    done = warehouse.load(name, outputs, BATCH_COLUMN, replaces)
    return tuple(done[table] for table in outputs)


def load_staged(spark: SparkSession, warehouse: Warehouse, staging_root: str, source: str, batch_date: str,
                replace: bool = False, fmt: str = "csv") -> tuple[int, int]:
    """Read a staged batch with its stored types and load it; returns (accepted, rejected)."""
    contract = CONTRACTS[source]
    batch = staging.read_staged(spark, staging_root, source, batch_date, contract.stored_schema(), fmt)
    return load_batch(warehouse, batch, contract, batch_date, replace)


def new_warehouse(spark: SparkSession, run_dir: str) -> Warehouse:
    """A warehouse database of its own, stored under <run_dir>/warehouse."""
    return Warehouse(spark, f"wh_{uuid.uuid4().hex[:16]}", f"{run_dir}/warehouse")


def ingest_and_load(spark: SparkSession, tables_dir: str, run_dir: str, warehouse: Warehouse, source: str,
                    as_of, replace: bool = False, fmt: str = "csv") -> tuple[int, int]:
    """Ingest one window of ``source`` to staging, then load the staged batch."""
    staging_root = f"{run_dir}/staging"
    ingest_source(spark, tables_dir, staging_root, source, as_of, fmt)
    return load_staged(spark, warehouse, staging_root, source, timeutil.batch_date(as_of), replace, fmt)


def backfill(spark: SparkSession, tables_dir: str, warehouse: Warehouse, first_day, last_day,
             staging_root: str) -> tuple[int, int]:
    """Rebuild the transaction table from the daily windows [d, d + 1 day), first_day <= d <= last_day.

    All windows run as one job: each event's batch is the day after its
    last_updated date. The cleaned windows are staged once as Parquet,
    partitioned by batch, and the accepted rows and the rejects are loaded from
    that staged copy, so cleaning runs once. All batches of the range are replaced,
    also those that have no rows any more, and no others. Windows do not overlap,
    so no event is loaded twice. Rows are brought together by batch before each
    write, which gives a few files per day; Spark still splits a large day.
    """
    start = timeutil.to_datetime(first_day)
    end = timeutil.to_datetime(last_day) + dt.timedelta(days=1)
    raw = scan_documents(spark, tables_dir, "transaction").where(
        timeutil.in_window(F.col("last_updated"), start, end))
    cleaned = cleaning.clean_transactions(raw).withColumn(BATCH_COLUMN, timeutil.next_day(F.col("last_updated")))
    staged_path = f"{staging_root.rstrip('/')}/transaction_daily-{uuid.uuid4().hex[:12]}"
    staging.as_stored_text(cleaned).hint("rebalance", BATCH_COLUMN).write.partitionBy(BATCH_COLUMN).parquet(staged_path)
    staged = spark.read.schema(table_schema(TRANSACTION_CONTRACT)).parquet(staged_path)
    days = (end.date() - start.date()).days
    batches = [(start.date() + dt.timedelta(days=i + 1)).isoformat() for i in range(days)]
    return load_rows(warehouse, staged.hint("rebalance", BATCH_COLUMN), TRANSACTION_CONTRACT, uuid.uuid4().hex, batches)


# ---------------------------------------------------------------- jobs over raw exports

def load_users_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest and load one user window into a new warehouse; returns the user table."""
    run = new_run_dir(spark, "load-users")
    warehouse = new_warehouse(spark, run)
    ingest_and_load(spark, tables_dir, run, warehouse, "user", as_of)
    return warehouse.table("user")


def load_transactions_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ingest and load one event window into a new warehouse; returns the transaction table."""
    run = new_run_dir(spark, "load-transactions")
    warehouse = new_warehouse(spark, run)
    ingest_and_load(spark, tables_dir, run, warehouse, "transaction", as_of)
    return warehouse.table("transaction")


def append_table_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the checked batches of two consecutive, overlapping windows to a new table."""
    run = new_run_dir(spark, "append-table")
    warehouse = new_warehouse(spark, run)
    first = timeutil.to_datetime(as_of)
    for day in (first, first + dt.timedelta(days=1)):
        ingest_and_load(spark, tables_dir, run, warehouse, "transaction", day)
    return warehouse.table("transaction")


def replace_batch_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load one batch twice and the next once, each replacing its own batch_date."""
    run = new_run_dir(spark, "replace-batch")
    warehouse = new_warehouse(spark, run)
    first = timeutil.to_datetime(as_of)
    for day in (first, first, first + dt.timedelta(days=1)):
        ingest_and_load(spark, tables_dir, run, warehouse, "transaction", day, replace=True)
    return warehouse.table("transaction")


def backfill_adjacent_windows_job(spark: SparkSession, tables_dir: str, first_day="2024-01-01",
                                  last_day="2024-04-10") -> DataFrame:
    """Backfill daily windows into a new warehouse; returns the transaction table."""
    run = new_run_dir(spark, "backfill")
    warehouse = new_warehouse(spark, run)
    backfill(spark, tables_dir, warehouse, first_day, last_day, f"{run}/staging")
    return warehouse.table("transaction")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _stored_transactions(source_sql: str, batch: str, through_csv: bool = True) -> str:
    cols = []
    for c in TRANSACTION_CONTRACT.names:
        if c == "last_updated":
            cols.append(f"{rs.ts_text(c)} AS {c}")
        elif c in ("original_price", "special_price", "quantity") or not through_csv:
            cols.append(c)
        else:
            cols.append(f"NULLIF({c}, '') AS {c}")
    return f"SELECT {', '.join(cols)}, {batch} AS batch_date FROM ({source_sql})"


def _window_sql(as_of) -> str:
    start, end = (t.isoformat(sep=" ") for t in timeutil.extraction_window(as_of))
    return (f"SELECT * FROM ({rs.WAREHOUSE_TRANSACTIONS}) "
            f"WHERE {rs.window('last_updated', start, end)}")


LOAD_TRANSACTIONS_SQL = _stored_transactions(_window_sql(DEFAULT_AS_OF), f"'{timeutil.batch_date(DEFAULT_AS_OF)}'")

_NEXT = timeutil.to_datetime(DEFAULT_AS_OF) + dt.timedelta(days=1)

APPEND_TABLE_SQL = (LOAD_TRANSACTIONS_SQL + " UNION ALL "
                    + _stored_transactions(_window_sql(_NEXT), f"'{timeutil.batch_date(_NEXT)}'"))

REPLACE_BATCH_SQL = APPEND_TABLE_SQL

BACKFILL_ADJACENT_WINDOWS_SQL = _stored_transactions(
    f"SELECT * FROM ({rs.WAREHOUSE_TRANSACTIONS}) "
    f"WHERE {rs.window('last_updated', '2024-01-01 00:00:00', '2024-04-11 00:00:00')}",
    "strftime(CAST(last_updated AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')",
    through_csv=False,
)

LOAD_USERS_SQL = f"""
SELECT NULLIF(user_id, '') AS user_id, NULLIF(email, '') AS email, NULLIF(gender, '') AS gender, age,
       NULLIF(country, '') AS country, credit_card, membership,
       {rs.ts_text('register_date')} AS register_date, {rs.ts_text('last_updated')} AS last_updated,
       '{timeutil.batch_date(DEFAULT_AS_OF)}' AS batch_date
FROM ({rs.WAREHOUSE_USERS})
WHERE {rs.window('last_updated', *(t.isoformat(sep=' ') for t in timeutil.extraction_window(DEFAULT_AS_OF)))}
"""
