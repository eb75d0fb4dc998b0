"""Report materialisation and the end-to-end run from raw documents to report tables.

One call with ``as_of`` drives every step: the registry's sources are
ingested and staged, users and transactions are loaded into warehouse tables
(rejects to their rejects tables), and the three reports are computed from the
loaded rows and appended to report tables partitioned by run_date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import timeutil
from ..schemas import BATCH_COLUMN, REPORT_SCHEMAS, RUN_COLUMN
from ..sources.warehouse import Warehouse
from ..workdirs import new_run_dir
from . import DEFAULT_AS_OF, run_concurrently
from . import reports as rp
from .ingest import ingest_sources
from .load import CONTRACTS, load_staged, new_warehouse, table_schema

REPORT_RESULT_SCHEMA = StructType([
    StructField("report", StringType()),
    StructField("run_date", StringType()),
    StructField("rows", LongType()),
])


def build_reports(transactions: DataFrame, users: DataFrame, as_of) -> dict[str, DataFrame]:
    """The three reports over warehouse rows."""
    return {
        "conversion_stats": rp.conversion_stats(transactions, users),
        "product_stats": rp.product_stats(transactions, as_of),
        "view_stats": rp.view_stats(transactions),
    }


def report_table_schema(name: str) -> StructType:
    """Stored schema of a report table: the report's columns plus run_date."""
    return StructType(REPORT_SCHEMAS[name].fields + [StructField(RUN_COLUMN, StringType())])


def materialize_report(warehouse: Warehouse, name: str, report: DataFrame, run_date: str) -> int:
    """Append a report's rows, stamped with run_date, to its table (created when absent)."""
    observed = warehouse.append(name, report.withColumn(RUN_COLUMN, F.lit(run_date)),
                                report_table_schema(name), RUN_COLUMN)
    return int(observed.get["rows"])


def materialize_reports(spark: SparkSession, warehouse: Warehouse, transactions: DataFrame, users: DataFrame,
                        as_of) -> DataFrame:
    """Append all three reports; one row per report: report, run_date, rows appended.

    Tables are created first, then the three independent report jobs run concurrently.
    """
    run = timeutil.run_date(as_of)
    reports = build_reports(transactions, users, as_of)
    for name in reports:
        warehouse.ensure_table(name, report_table_schema(name), RUN_COLUMN)
    rows = run_concurrently({
        name: (lambda n=name, df=df: materialize_report(warehouse, n, df, run)) for name, df in reports.items()
    })
    return spark.createDataFrame([(name, run, rows[name]) for name in reports], REPORT_RESULT_SCHEMA)


def end_to_end_reports(spark: SparkSession, tables_dir: str, run_dir: str, as_of) -> tuple[DataFrame, Warehouse]:
    """Raw documents to the three report tables for one as_of."""
    staging_root = f"{run_dir}/staging"
    warehouse = new_warehouse(spark, run_dir)
    staged = {row["source"]: row["batch_date"] for row in
              ingest_sources(spark, tables_dir, staging_root, as_of).collect()}
    run_concurrently({
        source: (lambda s=source: load_staged(spark, warehouse, staging_root, s, staged[s]))
        for source in ("user", "transaction") if source in staged
    })
    for name in ("user", "transaction"):
        warehouse.ensure_loaded_table(name, table_schema(CONTRACTS[name]), BATCH_COLUMN)
    result = materialize_reports(spark, warehouse, warehouse.table("transaction"), warehouse.table("user"), as_of)
    return result, warehouse


# ---------------------------------------------------------------- jobs over raw exports

def materialize_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """conversion_stats appended once, with its run date, to a new report table."""
    warehouse = new_warehouse(spark, new_run_dir(spark, "materialize-report"))
    report = rp.conversion_stats_job(spark, tables_dir)
    materialize_report(warehouse, "conversion_stats", report, timeutil.run_date(as_of))
    return warehouse.table("conversion_stats")


def materialize_reports_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append the three reports over the whole history to new report tables."""
    warehouse = new_warehouse(spark, new_run_dir(spark, "materialize-reports"))
    transactions = rp.warehouse_transactions(rp.raw_transactions(spark, tables_dir))
    users = rp.warehouse_users(rp.raw_users(spark, tables_dir))
    return materialize_reports(spark, warehouse, transactions, users, as_of)


def end_to_end_reports_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the whole pipeline for ``as_of`` in a new run folder; one row per report."""
    result, _ = end_to_end_reports(spark, tables_dir, new_run_dir(spark, "end-to-end"), as_of)
    return result
