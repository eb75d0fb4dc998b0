"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. All its documents then have the same
expected number of copies; these are summed along the source, one random offset
is added, and a document is taken once for each whole number its stretch crosses.
Documents are lined up by size, and of a few random offsets the one that comes
nearest to the target is kept, so a source with one very long document fits too.

A source may hold most of the corpus: its documents are numbered by range
partition, with the counts of earlier partitions added, never in one task.

Null or empty texts have size 0. A null source is a source of its own. Repeated
rows are lined up side by side and drawn like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Random offsets tried per source.
OFFSETS = 16


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds each source's ``target`` to ``sources`` (source, source_size; one row each).

    The targets sum to ``share`` of all sizes and follow ``weights``, dealt to the
    sources in order and repeated. None exceeds ``most`` times its source's size:
    what is over goes to the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sources.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap"))

    # Raise one level per unit of weight for all sources; each stops at its cap, the lowest first.
    line = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    rows = rows.select(
        "*",
        (F.sum("source_size").over(everything) * share).alias("total"),
        F.coalesce(F.sum("cap").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("stopped"),
        F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing)).alias("rising"),
    )
    full = F.col("stopped") + F.col("cap") / F.col("weight") * F.col("rising") <= F.col("total")
    level = F.max(F.when(~full, (F.col("total") - F.col("stopped")) / F.col("rising"))).over(everything)
    return rows.select("source", "source_size", F.when(full, F.col("cap")).otherwise(F.col("weight") * level).alias("target"))


def draw_copies(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text).

    Returns doc_id, source, size, source_size, target, copies, taken (words taken)
    and row_key, one row per row of ``docs``. The same seed gives the same mix.
    """
    line = ["source", "size", "doc_id", "row_key"]
    rows = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       row_key(docs).alias("row_key"))
    rows = stored(rows.repartitionByRange(*line).withColumn("part", F.spark_partition_id()), "mixing")

    parts = rows.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"),
                          F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")

    place = F.col("before") + F.row_number().over(Window.partitionBy("part", "source").orderBy("size", "doc_id", "row_key"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    line_up = (
        rows.join(starts, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "source", "size", "source_size", "target", "row_key", rate.alias("rate"), place.alias("place"))
    )

    tries = [(F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(65536)) + 0.5) / 65536 for i in range(OFFSETS)]
    misses = [F.abs(F.sum(F.col("size") * _crossed(offset)) - F.first("target")) for offset in tries]
    nearest = line_up.groupBy("source").agg(F.array(*misses).alias("misses")).select(
        F.col("source").alias("of_source"),
        F.element_at(F.array(*tries), F.array_position("misses", F.array_min("misses")).cast("int")).alias("offset"),
    )
    return (
        line_up.join(nearest, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", _crossed(F.col("offset")))
        .select("doc_id", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"), "row_key")
    )


def _crossed(offset: Column) -> Column:
    """Whole numbers crossed by a document's stretch of the summed expected copies."""
    return F.floor(offset + F.col("rate") * F.col("place")) - F.floor(offset + F.col("rate") * (F.col("place") - 1))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as ``draw_copies`` takes it."""
    picks = draw_copies(docs, **options).where("copies > 0").groupBy("row_key").agg(F.sum("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row_key"))
    return (keyed.dropDuplicates(["row_key"]).join(picks, "row_key")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def mix_sources_job(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix takes each document."""
    return draw_copies(read_table(spark, tables, "documents")).drop("row_key")
