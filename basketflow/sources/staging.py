"""Staged batches: headed CSV per source and batch date, and the processed zone.

CSV follows RFC 4180: quotes are doubled, values with commas, quotes or
newlines are quoted, and surrounding spaces are kept. The staged files are
many (one per task), because a multi-line CSV file cannot be split on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ..functions.timeutil import text_timestamp, timestamp_text

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE"}


def batch_path(root: str, source: str, batch_date: str) -> str:
    """Folder of one staged batch: <root>/<source>/<batch_date>."""
    return f"{root.rstrip('/')}/{source}/{batch_date}"


def as_stored_text(df: DataFrame) -> DataFrame:
    """Timestamps become fixed-format text; other columns are unchanged."""
    return df.select(*[
        timestamp_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])


def stage_csv(df: DataFrame, root: str, source: str, batch_date: str) -> tuple[str, Observation]:
    """Write one batch as headed CSV under <root>/<source>/<batch_date>; a rerun replaces it.

    Returns the batch path and an Observation holding the number of rows written,
    counted during the write itself.
    """
    return stage_batch(df, root, source, batch_date, "csv")


def stage_batch(df: DataFrame, root: str, source: str, batch_date: str,
                fmt: str = "csv") -> tuple[str, Observation]:
    """Write one batch under <root>/<source>/<batch_date> as ``fmt`` ('csv' or 'parquet').

    CSV is the interchange format; Parquet suits very large batches, because
    its files split on read and keep their types. Timestamps are stored as
    fixed-format text in both, as in the warehouse.
    """
    path = batch_path(root, source, batch_date)
    observed = Observation(f"stage_{source}")
    stored = as_stored_text(df).observe(observed, F.count(F.lit(1)).alias("rows"))
    writer = stored.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported staging format: {fmt!r}")
    return path, observed


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed read of a staged batch: header skipped, quoted newlines allowed, columns
    bound by position; a cell that does not parse as its type becomes NULL and the
    row is kept; empty text reads back NULL."""
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = spark.read.schema(text_schema).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[_typed(F.col(f.name), f).alias(f.name) for f in schema.fields])


def _typed(column, field: StructField):
    text = F.when(column != "", column)
    if isinstance(field.dataType, StringType):
        return text
    if isinstance(field.dataType, TimestampNTZType):
        return text_timestamp(text)
    return text.try_cast(field.dataType)


def read_staged(spark: SparkSession, root: str, source: str, batch_date: str, schema: StructType,
                fmt: str = "csv") -> DataFrame:
    """A staged batch read back with ``schema`` (timestamps parsed from their text form)."""
    path = batch_path(root, source, batch_date)
    if fmt == "csv":
        return load_csv(spark, path, schema)
    stored = StructType([StructField(f.name, StringType() if isinstance(f.dataType, TimestampNTZType)
                                     else f.dataType) for f in schema.fields])
    raw = spark.read.schema(stored).parquet(path)
    return raw.select(*[text_timestamp(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampNTZType)
                        else F.col(f.name) for f in schema.fields])


def publish_zone(df: DataFrame, root: str, source: str, batch_date: str,
                 partition_column: str = "batch_date") -> str:
    """Publish a batch to <root>/<source>/<partition_column>=<batch_date> as Parquet.

    Only the batch's own partition is overwritten, also by a rerun without rows;
    every other batch stays in place.
    """
    path = f"{root.rstrip('/')}/{source}"
    as_stored_text(df).write.mode("overwrite").parquet(f"{path}/{partition_column}={batch_date}")
    return path
