"""Exact copies of whole texts.

Texts are equal when they differ in white space only. Of equal texts the row with the
smallest id stays.

Texts are read once, for their digests. A Misra-Gries summary over these finds every
digest that holds more than a small share of all rows. The rows that stay for such
digests are looked up exactly and broadcast, so the rest of their copies, however many,
are recognised where they lie. Only the other digests are shuffled, and none of their
groups can be large.

Null texts count as empty, and empty texts are copies of each other. Rows without id
stay only where no copy has one. Should rows repeat with text and id, one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table, stored


def text_digest(text: str) -> Column:
    """SHA-256 of a text column with each run of white space as one space."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced, 256)


def mark_copies(docs: DataFrame, tracked: int = 10_000) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) stay when each text is kept once.

    Returns doc_id, keep_id (the id that stays), group_size, kept and text_sha256, one
    row per row of ``docs``. The summary keeps ``tracked`` digests, which bounds what is
    broadcast. A digest that it misses has fewer than 7 in ``tracked`` of the rows.
    """
    rows = stored(docs.select("doc_id", text_digest("text").alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row")), "copies")
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row"))
    size = F.count(F.lit(1))

    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {tracked}, {tracked})").alias("top"))
    frequent = frequent.select(F.inline("top")).where("count > 1").select(F.col("item").alias("text_sha256"))
    winners = (rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
               .agg(first.alias("first"), size.alias("group_size")))
    looked_up = rows.join(F.broadcast(winners), "text_sha256", "left")

    group = Window.partitionBy("text_sha256")
    others = looked_up.where("first IS NULL").withColumns({"first": first.over(group), "group_size": size.over(group)})
    return looked_up.where("first IS NOT NULL").unionByName(others).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, tracked: int = 10_000) -> DataFrame:
    """``docs`` with each text once, and all columns as they were."""
    kept = mark_copies(docs, tracked).where("kept").select("doc_id", F.col("text_sha256").alias("kept_sha256"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_digest("text").alias("digest"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("kept_sha256"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["digest"]).select("doc.*")


def mark_copies_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents stay when each text is kept once."""
    return mark_copies(read_table(spark, tables, "documents"))
