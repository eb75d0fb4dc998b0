"""Ingest: extract one window of a source, clean it (or pass it through) and stage it.

One plan per source: scan with the window pushed to the files, narrow
cleaning, CSV write. There is no shuffle. The registry decides which sources
run; sources without a table are reported with zero rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions import timeutil
from ..operators import cleaning, latest
from ..schemas import DOCUMENT_SOURCES, PRODUCT_DOC_SCHEMA, TRANSACTION_CONTRACT, USER_CONTRACT
from ..sources import staging
from ..sources.documents import scan_documents, table_path
from ..workdirs import new_run_dir
from . import DEFAULT_AS_OF, run_concurrently
from . import reference_sql as rs

# Source name -> cleaner. Sources without a cleaner are staged unchanged.
CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user": cleaning.clean_users,
    "transaction": cleaning.clean_transactions,
}

# Source name -> schema of the staged rows (timestamps typed).
STAGED_SCHEMAS: dict[str, StructType] = {
    "user": USER_CONTRACT.schema(),
    "transaction": TRANSACTION_CONTRACT.schema(),
    "product": PRODUCT_DOC_SCHEMA,
}

INGEST_RESULT_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("batch_date", StringType()),
    StructField("rows", LongType()),
])


@dataclass(frozen=True)
class PassThrough:
    """A source without a cleaner: its table and the column that places a row in a window."""
    table: str
    window_column: str = "last_updated"


def ingest_unchanged(spark: SparkSession, tables_dir: str, staging_root: str, name: str, source: PassThrough,
                     as_of) -> tuple[str, int]:
    """Stage one window of a source as it is, as Parquet, which keeps every type; returns (path, rows).

    A rerun replaces the batch.
    """
    rows = spark.read.parquet(table_path(tables_dir, source.table)).where(
        timeutil.in_window(F.col(source.window_column), *timeutil.extraction_window(as_of)))
    path, observed = staging.batch_path(staging_root, name, timeutil.batch_date(as_of)), Observation(f"stage_{name}")
    rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return path, int(observed.get["rows"])


def extract(spark: SparkSession, tables_dir: str, source: str, as_of) -> DataFrame:
    """One window of a source, cleaned when the source has a cleaner."""
    window = cleaning.window_filter(scan_documents(spark, tables_dir, source), as_of)
    cleaner = CLEANERS.get(source)
    return cleaner(window) if cleaner else window


def ingest_source(spark: SparkSession, tables_dir: str, staging_root: str, source: str, as_of,
                  fmt: str = "csv") -> tuple[str, int]:
    """Stage one window of ``source`` under <staging_root>/<source>/<batch_date>; returns (path, rows)."""
    batch = timeutil.batch_date(as_of)
    path, observed = staging.stage_batch(extract(spark, tables_dir, source, as_of), staging_root, source, batch,
                                         fmt)
    return path, int(observed.get["rows"])


def staged_batch(spark: SparkSession, staging_root: str, source: str, as_of, fmt: str = "csv") -> DataFrame:
    """A staged batch read back with its typed schema."""
    return staging.read_staged(spark, staging_root, source, timeutil.batch_date(as_of), STAGED_SCHEMAS[source],
                               fmt)


def registry_sources(spark: SparkSession, tables_dir: str, name: str = "sources") -> list[str]:
    """Distinct source names of the registry's current list, in list order.

    The list is a handful of names; only it reaches the driver, to decide
    which jobs to run.
    """
    listed = latest.current_list(scan_documents(spark, tables_dir, "source_config"), name)
    seen: list[str] = []
    for row in listed.orderBy("position").collect():
        if row["source"] is not None and row["source"] not in seen:
            seen.append(row["source"])
    return seen


def ingest_sources(spark: SparkSession, tables_dir: str, staging_root: str, as_of,
                   registry_name: str = "sources", added: dict[str, PassThrough] | None = None) -> DataFrame:
    """Ingest each distinct listed source once; one row per source: source, batch_date, rows.

    ``added`` names further sources, staged unchanged; a listed source that is in
    neither has no table and counts 0 rows. The sources are independent jobs and run
    concurrently.
    """
    added = added or {}
    batch = timeutil.batch_date(as_of)
    sources = registry_sources(spark, tables_dir, registry_name)
    staged = run_concurrently({
        source: (lambda s=source: ingest_source(spark, tables_dir, staging_root, s, as_of)[1])
        for source in sources if source in DOCUMENT_SOURCES and source in STAGED_SCHEMAS and source not in added
    } | {
        source: (lambda s=source: ingest_unchanged(spark, tables_dir, staging_root, s, added[s], as_of)[1])
        for source in sources if source in added
    })
    results = [(source, batch, staged.get(source, 0)) for source in sources]
    return spark.createDataFrame(results, INGEST_RESULT_SCHEMA)


# ---------------------------------------------------------------- jobs over raw exports

def _ingest_job(spark: SparkSession, tables_dir: str, source: str, as_of) -> DataFrame:
    """Stage one window and return the staged batch, as Parquet, which keeps empty text apart from NULL."""
    root = new_run_dir(spark, f"ingest-{source}")
    ingest_source(spark, tables_dir, root, source, as_of, "parquet")
    return staged_batch(spark, root, source, as_of, "parquet")


def ingest_users_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage one window of user documents, cleaned; returns the batch."""
    return _ingest_job(spark, tables_dir, "user", as_of)


def ingest_transactions_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage one window of event documents, cleaned; returns the batch."""
    return _ingest_job(spark, tables_dir, "transaction", as_of)


def ingest_products_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage one window of catalogue documents unchanged; returns the batch."""
    return _ingest_job(spark, tables_dir, "product", as_of)


def ingest_new_source_job(spark: SparkSession, tables_dir: str, as_of="2024-01-15") -> DataFrame:
    """Add the web site's event log as a source and stage one window of it unchanged; returns the batch."""
    website = PassThrough("events", "ts")
    path, _ = ingest_unchanged(spark, tables_dir, new_run_dir(spark, "ingest-website"), "website", website, as_of)
    return spark.read.parquet(path)


def ingest_sources_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage every source the registry lists; one row per source with its row count."""
    return ingest_sources(spark, tables_dir, new_run_dir(spark, "ingest-sources"), as_of)


def stage_csv_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stage a user window as CSV twice (the rerun replaces it) and read the files back."""
    root = new_run_dir(spark, "stage-csv")
    batch = timeutil.batch_date(as_of)
    users = extract(spark, tables_dir, "user", as_of)
    staging.stage_csv(users, root, "user", batch)
    path, _ = staging.stage_csv(users, root, "user", batch)
    return staging.load_csv(spark, path, USER_CONTRACT.stored_schema())


def load_csv_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed, positional read of a staged user batch."""
    root = new_run_dir(spark, "load-csv")
    path, _ = staging.stage_csv(extract(spark, tables_dir, "user", as_of), root, "user",
                                timeutil.batch_date(as_of))
    return staging.load_csv(spark, path, USER_CONTRACT.stored_schema())


def publish_zone_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the user and transaction windows twice to the processed zone; read transactions back."""
    zone = new_run_dir(spark, "zone")
    batch = timeutil.batch_date(as_of)
    for _ in range(2):
        for source in ("user", "transaction"):
            staging.publish_zone(extract(spark, tables_dir, source, as_of), zone, source, batch)
    schema = StructType(TRANSACTION_CONTRACT.stored_schema().fields + [StructField("batch_date", StringType())])
    return spark.read.schema(schema).parquet(f"{zone}/transaction")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_START, _END = (t.isoformat(sep=" ") for t in timeutil.extraction_window(DEFAULT_AS_OF))
_BATCH = timeutil.batch_date(DEFAULT_AS_OF)

INGEST_USERS_SQL = f"SELECT * FROM ({rs.CLEAN_USERS}) WHERE {rs.window('last_updated', _START, _END)}"

INGEST_TRANSACTIONS_SQL = (f"SELECT * FROM ({rs.CLEAN_TRANSACTIONS}) "
                           f"WHERE {rs.window('last_updated', _START, _END)}")

INGEST_PRODUCTS_SQL = f"SELECT * FROM product_docs WHERE {rs.window('last_updated', _START, _END)}"


STAGE_CSV_SQL = f"""
SELECT NULLIF(user_id, '') AS user_id, NULLIF(email, '') AS email, NULLIF(gender, '') AS gender, age,
       NULLIF(country, '') AS country, credit_card, membership,
       {rs.ts_text('register_date')} AS register_date, {rs.ts_text('last_updated')} AS last_updated
FROM ({INGEST_USERS_SQL})
"""

LOAD_CSV_SQL = STAGE_CSV_SQL

_TX_STORED = ", ".join(rs.ts_text(c) + f" AS {c}" if c == "last_updated" else c for c in TRANSACTION_CONTRACT.names)

PUBLISH_ZONE_SQL = f"SELECT {_TX_STORED}, '{_BATCH}' AS batch_date FROM ({INGEST_TRANSACTIONS_SQL})"

INGEST_SOURCES_SQL = f"""
SELECT source, '{_BATCH}' AS batch_date,
       CAST(CASE source
            WHEN 'user' THEN (SELECT count(*) FROM ({INGEST_USERS_SQL}))
            WHEN 'transaction' THEN (SELECT count(*) FROM ({INGEST_TRANSACTIONS_SQL}))
            WHEN 'product' THEN (SELECT count(*) FROM ({INGEST_PRODUCTS_SQL}))
            ELSE 0 END AS BIGINT) AS rows
FROM (SELECT DISTINCT unnest(sources) AS source FROM (
        SELECT sources FROM source_configs WHERE name = 'sources' ORDER BY seq DESC, _id DESC LIMIT 1))
"""
