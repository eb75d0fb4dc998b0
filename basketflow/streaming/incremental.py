"""Incremental ingest: clean documents as their files arrive and append them once,
to a folder or to the checked warehouse tables that the reports read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions import timeutil
from ..operators import cleaning
from ..plans import run_concurrently
from ..plans.load import load_rows, new_warehouse, table_schema
from ..schemas import BATCH_COLUMN, TRANSACTION_CONTRACT, TRANSACTION_DOC_SCHEMA, USER_CONTRACT, USER_DOC_SCHEMA, TableContract
from ..sources.documents import table_path
from ..sources.staging import as_stored_text
from ..sources.warehouse import Warehouse
from ..workdirs import new_run_dir


def file_stream_path(path: str) -> str:
    """A path the file stream source can list: directories as they are; a single
    file (or a dataset directory) through a one-name glob, since the source only
    accepts directories and globs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files under ``path``, each read once."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def start_ingest(stream: DataFrame, cleaner: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Clean a document stream into a Parquet file sink with a checkpoint.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running. Restarting with the same checkpoint resumes
    after the last committed batch: no file is lost or read twice.
    """
    writer = (cleaner(stream).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_ingest(spark: SparkSession, source_path: str, schema: StructType,
                       cleaner: Callable[[DataFrame], DataFrame], run_dir: str,
                       max_files_per_trigger: int | None = None) -> str:
    """Run the ingest over every file now present; returns the sink path."""
    stream = read_file_stream(spark, source_path, schema, max_files_per_trigger=max_files_per_trigger)
    query = start_ingest(stream, cleaner, f"{run_dir}/sink", f"{run_dir}/checkpoint")
    query.awaitTermination()
    return f"{run_dir}/sink"


def start_warehouse_load(stream: DataFrame, cleaner: Callable[[DataFrame], DataFrame], contract: TableContract,
                         warehouse: Warehouse, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Clean a document stream into its warehouse table; rows that break the contract go to its rejects.

    Each micro-batch is one load, named after the stream and the batch's number, so both
    tables get it together, and a batch that is run again after a stop adds nothing twice.
    ``name`` belongs to the checkpoint: a stream that starts anew needs a new one. A row's
    batch_date is the day after its last_updated date, whenever it arrives.
    """
    def write(documents: DataFrame, batch: int) -> None:
        cleaned = cleaner(documents).withColumn(BATCH_COLUMN, timeutil.next_day(F.col("last_updated")))
        rows = as_stored_text(cleaned).persist()  # both tables are written from it
        try:
            load_rows(warehouse, rows, contract, f"{name}-{batch}")
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_warehouse_load(spark: SparkSession, event_path: str, user_path: str, warehouse: Warehouse, run_dir: str,
                               max_files_per_trigger: int | None = None) -> None:
    """Load every event and user file that has arrived since the last run with ``run_dir``."""
    def load(source: str, path: str, schema: StructType, cleaner, contract: TableContract) -> None:
        stream = read_file_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
        start_warehouse_load(stream, cleaner, contract, warehouse, f"{run_dir}/{source}-checkpoint", f"{run_dir}/{source}").awaitTermination()

    run_concurrently({
        "transaction": lambda: load("transaction", event_path, TRANSACTION_DOC_SCHEMA, cleaning.clean_transactions, TRANSACTION_CONTRACT),
        "user": lambda: load("user", user_path, USER_DOC_SCHEMA, cleaning.clean_users, USER_CONTRACT),
    })


# ---------------------------------------------------------------- jobs over raw exports

def incremental_ingest_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the event documents through cleaning into a new sink; returns the sink."""
    run = new_run_dir(spark, "stream-transactions")
    sink = incremental_ingest(spark, file_stream_path(table_path(tables_dir, "transaction_docs")),
                              TRANSACTION_DOC_SCHEMA, cleaning.clean_transactions, run)
    return spark.read.schema(TRANSACTION_CONTRACT.schema()).parquet(sink)


def incremental_ingest_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the user documents through cleaning into a new sink; returns the sink."""
    run = new_run_dir(spark, "stream-users")
    sink = incremental_ingest(spark, file_stream_path(table_path(tables_dir, "user_docs")),
                              USER_DOC_SCHEMA, cleaning.clean_users, run)
    return spark.read.schema(USER_CONTRACT.schema()).parquet(sink)


def stream_into_new_warehouse(spark: SparkSession, tables_dir: str, run_dir: str) -> Warehouse:
    """A new warehouse with all event and user documents, and their rejects, loaded as streams."""
    warehouse = new_warehouse(spark, run_dir)
    for contract in (TRANSACTION_CONTRACT, USER_CONTRACT):
        warehouse.ensure_loaded_table(contract.name, table_schema(contract), BATCH_COLUMN)
    paths = [file_stream_path(table_path(tables_dir, table)) for table in ("transaction_docs", "user_docs")]
    incremental_warehouse_load(spark, *paths, warehouse, run_dir)
    return warehouse


def incremental_warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all event and user documents into a new warehouse; returns its transaction table."""
    return stream_into_new_warehouse(spark, tables_dir, new_run_dir(spark, "stream-warehouse")).table(TRANSACTION_CONTRACT.name)
