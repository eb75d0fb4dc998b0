"""Warehouse tables: created from their declared schema when absent, appended or
replaced one batch at a time.

Tables are Parquet catalog tables partitioned by their batch or run column and
stored under the warehouse location. Appends select the table's columns by
name before inserting, so a batch whose columns come in another order cannot
be bound to the wrong column.

A load writes to several tables, such as accepted rows and rejects, as one step.
Its files lie in partitions of their own and count only once the load has an entry
in the list of loads, which is written last. So readers see all of a load or nothing,
whatever stopped it, and a load that is tried again under its name adds nothing twice.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..plans import run_concurrently

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

#: Partition column of loaded tables, and the list of finished loads.
LOAD_COLUMN = "load_id"
LOADS = "name string, load_id string, finished long, replaces array<string>, rows map<string, long>"


def in_batches(batch_column: str, batches: list[str | None]) -> Column:
    """Whether a row belongs to one of the batches; None stands for rows without one."""
    named = F.coalesce(F.col(batch_column).isin([batch for batch in batches if batch is not None]), F.lit(False))
    return named | F.isnull(batch_column) if None in batches else named


class Warehouse:
    """A database of partitioned Parquet tables at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        if not _NAME.match(database):
            raise ValueError(f"invalid database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name: {table!r}")
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def ensure_table(self, table: str, schema: StructType, *partition_by: str) -> bool:
        """Create the table from its declared schema when absent; True when it was created."""
        if self.exists(table):
            return False
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{self.location}/{table}'"
        )
        return True

    def ensure_loaded_table(self, table: str, schema: StructType, batch_column: str) -> bool:
        """Create a table for ``load`` when absent."""
        return self.ensure_table(table, StructType(schema.fields + [StructField(LOAD_COLUMN, StringType())]), batch_column, LOAD_COLUMN)

    def table(self, table: str, finished: list | None = None) -> DataFrame:
        """The rows of a table; of a loaded one, those of finished loads that no later load replaced.

        Which loads count is known before the scan, so only their partitions are read. Give the
        ``finished`` loads to see several tables at the same moment.
        """
        rows = self.spark.table(self.qualified(table))
        if LOAD_COLUMN not in rows.columns:
            return rows
        batch_column = rows.columns[-2]
        return rows.where(self._visible(table, batch_column, self.finished_loads() if finished is None else finished)).drop(LOAD_COLUMN)

    def replaced_rows(self, table: str) -> DataFrame:
        """Rows of finished loads that later loads replaced, with their load_id; they are still on disk."""
        rows, loads = self.spark.table(self.qualified(table)), self.finished_loads()
        ended = F.col(LOAD_COLUMN).isin([load.load_id for load in loads])
        return rows.where(ended & ~self._visible(table, rows.columns[-2], loads))

    @staticmethod
    def _visible(table: str, batch_column: str, finished: list) -> Column:
        loads = [load for load in finished if table in load.rows]
        visible = F.col(LOAD_COLUMN).isin([load.load_id for load in loads])
        replaced = {batch: load for load in loads for batch in load.replaces}
        for last in {load.load_id: load for load in replaced.values()}.values():
            older = [load.load_id for load in loads[:loads.index(last)]]
            batches = [batch for batch, load in replaced.items() if load is last]
            if older:
                visible &= ~(F.col(LOAD_COLUMN).isin(older) & in_batches(batch_column, batches))
        return visible

    def finished_loads(self) -> list:
        """The list of loads, from the first to finish to the last: one small row per load."""
        path = f"{self.location}/finished-loads"
        self.spark.createDataFrame([], LOADS).write.mode("ignore").parquet(f"{path}/none")
        rows = self.spark.read.schema(LOADS).option("recursiveFileLookup", True).parquet(path).collect()
        return sorted(rows, key=lambda load: (load.finished, load.load_id))

    def load(self, name: str, outputs: dict[str, tuple[DataFrame, StructType]], batch_column: str,
             replaces: list[str | None] | None = None, seen: list | None = None) -> dict[str, int]:
        """Write rows to several tables so that they appear together; returns each table's row count.

        ``outputs`` maps a table to its rows and schema. A finished load of this ``name`` is
        left as it is. ``replaces`` lists batches whose older rows disappear at the same moment,
        also where there are no new ones; their files stay until someone removes them. None stands
        for rows without a batch. If the new rows were made from the older ones, give the finished
        loads ``seen`` at that time: later loads are then kept, even if they end before this one.
        """
        done = next((load for load in self.finished_loads() if load.name == name), None)
        if done:
            return dict(done.rows)
        load_id = uuid.uuid4().hex

        def write(table: str, rows: DataFrame, schema: StructType) -> int:
            self.ensure_loaded_table(table, schema, batch_column)
            observed = Observation(f"load_{table}")
            rows = self._by_name(table, rows.withColumn(LOAD_COLUMN, F.lit(load_id))).observe(
                observed, F.count(F.lit(1)).alias("rows"), F.collect_set(batch_column).alias("batches"),
                F.count_if(F.isnull(batch_column)).alias("without"))
            # A dynamic overwrite has a working folder of its own, so loads at the same time don't disturb each other.
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(batch_column, LOAD_COLUMN).parquet(f"{self.location}/{table}"))
            found = observed.get
            batches = [f"'{batch}'" for batch in found["batches"]] + ["NULL"] * (found["without"] > 0)
            if batches:
                parts = " ".join(f"PARTITION (`{batch_column}` = {batch}, {LOAD_COLUMN} = '{load_id}')" for batch in batches)
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {parts}")
            return int(found["rows"])

        counts = run_concurrently({table: (lambda t=table, out=out: write(t, *out)) for table, out in outputs.items()})
        entry = [(name, load_id, seen[-1].finished + 1 if seen else time.time_ns(), replaces or [], counts)]
        self.spark.createDataFrame(entry, LOADS).coalesce(1).write.parquet(f"{self.location}/finished-loads/{load_id}")
        return counts

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        target = self.spark.table(self.qualified(table)).schema
        missing = [f.name for f in target.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"batch for {table} lacks columns {missing}")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])

    def append(self, table: str, df: DataFrame, schema: StructType, partition_by: str) -> Observation:
        """Create if absent, then append ``df`` bound by column name. Returns the row count observation."""
        self.ensure_table(table, schema, partition_by)
        observed = Observation(f"append_{table}")
        self._by_name(table, df).observe(observed, F.count(F.lit(1)).alias("rows")).write.insertInto(
            self.qualified(table))
        return observed
