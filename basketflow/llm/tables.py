"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from basketflow.workdirs import new_run_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This computes it once, cuts its lineage, survives lost executors, and tells
    the planner its real size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_hash(df: DataFrame, key: str, about: int) -> DataFrame:
    """About ``about`` rows of ``df``, all if it has fewer: those whose ``key`` has a small hash."""
    share = about / max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(key), F.lit(2**30)) < min(share, 1.0) * 2**30)


def row_key(df: DataFrame) -> Column:
    """A 128-bit hash over all columns of ``df``: equal only for rows that are equal throughout.

    Hash functions skip nulls, so each column goes in with whether it is null, and nested
    values as JSON, which shows theirs.
    """
    columns = []
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType, VariantType))
        columns += [F.isnull(column), F.to_json(F.struct(column), {"ignoreNullFields": "false"}) if nested else column]
    return F.concat(F.hex(F.xxhash64(*columns)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *columns)))


def keep_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``row_key`` is in ``keys`` (row_key), equal rows once."""
    keyed = df.select(F.struct("*").alias("row"), row_key(df).alias("row_key"))
    return keyed.join(keys, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
