"""Scans of raw document exports with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import DOCUMENT_SOURCES


def table_path(root: str, table: str) -> str:
    """Path of a stored table under an export folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_documents(spark: SparkSession, root: str, source: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Read the named source ('user', 'transaction', 'product', 'source_config').

    The declared schema is applied, so fields absent from a document read as
    NULL and column pruning and filter pushdown reach the files. Any Spark file
    format or connector is just another ``fmt``.
    """
    table, schema = DOCUMENT_SOURCES[source]
    reader = spark.read.schema(schema).format(fmt).options(**(options or {}))
    path = table_path(root, table) if fmt == "parquet" else f"{root.rstrip('/')}/{table}"
    return reader.load(path)
