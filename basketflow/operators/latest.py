"""Latest row per key.

The pick is a ``max`` over a struct whose leading fields are the ordering
columns: an aggregate that merges map-side, so a key with very many rows never
lands whole in one task (unlike a window with ``row_number``). In struct order
NULL ranks below any value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``order`` tuple.

    Rows tying on ``order`` are decided by the value columns, compared in turn
    (NULL lowest), so the pick is deterministic. Output columns: key, then the
    order columns, then the value columns.
    """
    picked = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_latest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked)
        .select(key, *[F.col(f"_latest.{c}").alias(c) for c in order + values])
    )


def current_list(configs: DataFrame, name: str, list_column: str = "sources",
                 order: tuple[str, ...] = ("seq", "_id"), element: str = "source") -> DataFrame:
    """Elements of the list of the latest document named ``name`` (exact match).

    One row per element, in list order: position (0-based) and the element. A
    NULL or empty list, or no such document, gives no rows.
    """
    latest = (
        configs.where(F.col("name") == name)
        .agg(F.max(F.struct(*[F.col(c) for c in order], F.col(list_column))).alias("_latest"))
    )
    return latest.select(F.posexplode(F.col(f"_latest.{list_column}")).alias("position", element))


def profile_periods(users: DataFrame) -> DataFrame:
    """Each account's country and membership as dated periods without gaps or overlaps.

    ``users`` has _id, user_id, country, membership and last_updated. Of rows with one
    account and time the one with the greatest _id counts, then country, then
    membership. A period starts where either value changes, so a value that returns
    starts a new one; ``valid_to`` is NULL for the last. Repeated rows are reduced
    before the window, which then holds one row per account and time.
    """
    pick = F.max(F.struct("_id", "country", "membership")).alias("row")
    versions = users.groupBy("user_id", "last_updated").agg(pick).select(
        "user_id", F.struct("row.country", "row.membership").alias("profile"), F.col("last_updated").alias("valid_from"))
    line = Window.partitionBy("user_id").orderBy("valid_from")
    starts = versions.withColumn("before", F.lag("profile").over(line)).where(~F.col("profile").eqNullSafe(F.col("before")))
    return starts.select("user_id", "profile.country", "profile.membership", "valid_from",
                         F.lead("valid_from").over(line).alias("valid_to"))


def at_event_time(events: DataFrame, periods: DataFrame, time: str, salts: int = 64) -> DataFrame:
    """``events`` (user_id) with the country of the account's period that holds the column ``time``.

    Without such a period the country is NULL; periods don't overlap, so no event repeats.
    One account may have very many events: the 1,000 busiest ones are dealt out over
    ``salts`` parts, each with a copy of the account's periods.
    """
    busy = events.agg(F.expr("approx_top_k(user_id, 1000, 10000)").alias("top")).select(
        F.inline("top")).select(F.col("item").alias("user_id"), F.lit(True).alias("busy"))
    part = F.when(F.col("busy"), F.pmod(F.xxhash64(time), F.lit(salts))).otherwise(0)
    parts = F.when(F.col("busy"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    dealt = events.join(F.broadcast(busy), "user_id", "left").withColumn("part", part.cast("int")).drop("busy")
    copies = periods.join(F.broadcast(busy), "user_id", "left").select(
        F.col("user_id").alias("account"), F.explode(parts).alias("copy"), "country", "valid_from", "valid_to")
    during = (F.col(time) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    same = (F.col("user_id") == F.col("account")) & (F.col("part") == F.col("copy")) & during
    return dealt.join(copies, same, "left").drop("part", "account", "copy", "valid_from", "valid_to")


CONTENT = ["product_name", "main", "category", "product_type", "original_price", "special_price"]


def catalogue_changes(products: DataFrame, first: str, second: str) -> DataFrame:
    """Products added, changed or removed between the catalogues of two dates.

    A catalogue holds each product's latest document from before the date's midnight; ties go to
    the greatest _id, then to the greatest content. Both are picked in one pass. The content
    columns are those of the second catalogue.
    """
    version = F.struct("last_updated", "_id", F.struct(*CONTENT).alias("content"))

    def at(date: str) -> Column:
        return F.max(F.when(F.col("last_updated") < F.lit(date).cast("timestamp_ntz"), version)).getField("content")

    both = products.where("product_id IS NOT NULL").groupBy("product_id").agg(at(first).alias("old"), at(second).alias("new"))
    change = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("product_id", change.alias("change"), "new.*")
