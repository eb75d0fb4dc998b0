"""Cleaning of raw user and event documents.

Each function is a narrow ``DataFrame -> DataFrame`` step that keeps the other
columns, so they chain with ``DataFrame.transform`` into a single stage with no
exchange, on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import crawlers, details as jd, labels, network, prices, timeutil
from ..schemas import TRANSACTION_COLUMNS, USER_COLUMNS


def window_filter(df: DataFrame, as_of=None, column: str = "last_updated",
                  days: int = timeutil.WINDOW_DAYS) -> DataFrame:
    """Keep rows with start <= column < end for the extraction window of ``as_of``.

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    start, end = timeutil.extraction_window(as_of, days)
    return df.where(timeutil.in_window(F.col(column), start, end))


def project_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Select the user contract columns by name and in contract order."""
    return df.select(*(USER_COLUMNS if columns is None else columns))


def normalize_gender(df: DataFrame, column: str = "gender") -> DataFrame:
    """Replace the gender column with 'F', 'M' or NULL (see ``labels.gender_label``)."""
    return df.withColumn(column, labels.gender_label(F.col(column)))


def normalize_country(df: DataFrame, column: str = "country", mapping: dict[str, str] | None = None) -> DataFrame:
    """Relabel the country column with the exact mapping (see ``labels.country_label``)."""
    return df.withColumn(column, labels.country_label(F.col(column), mapping))


def clean_users(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise gender and country, then project to the user contract (plus ``keep``)."""
    return (
        df.transform(normalize_gender)
        .transform(normalize_country)
        .select(*USER_COLUMNS, *keep)
    )


def null_empty_details(df: DataFrame) -> DataFrame:
    """Set ``details`` to NULL on 'view' events whose details is an empty JSON object.

    Every row is kept; other actions keep their '{}'.
    """
    empty_view = (F.col("action") == "view") & jd.is_empty_object(F.col("details"))
    return df.withColumn("details", F.when(empty_view, F.lit(None).cast("string")).otherwise(F.col("details")))


def filter_blocked_ips(df: DataFrame, blocklist: list[str] | None = None) -> DataFrame:
    """Drop rows whose ip text equals a blocklist entry; NULL ip is kept."""
    return df.where(~network.is_blocked_text(F.col("ip"), blocklist))


def filter_private_networks(df: DataFrame, networks: list[str] | None = None) -> DataFrame:
    """Drop rows whose ip is an IPv4 address inside one of the networks; non-addresses stay."""
    return df.where(~network.in_networks(F.col("ip"), networks))


def flatten_details(df: DataFrame) -> DataFrame:
    """Replace ``details`` with the eight product columns, placed after the other columns.

    String fields keep JSON strings only; quantity keeps JSON integers and
    integer text. Missing keys, JSON nulls and non-object text give NULL. The
    text is parsed once per row, in its own projection.
    """
    others = [c for c in df.columns if c != "details"]
    parsed_name = "__details_variant"
    with_variant = df.select(*others, jd.parse_fields(F.col("details")).alias(parsed_name))
    parsed = F.col(parsed_name)
    product = [jd.text_field(parsed, k).alias(k) for k in jd.PRODUCT_TEXT_FIELDS]
    quantity = jd.integer_field(parsed, "quantity").alias("quantity")
    return with_variant.select(*others, *product, quantity)


def parse_prices(df: DataFrame) -> DataFrame:
    """Turn both price text columns into doubles with the truncating money pattern."""
    return df.withColumns({
        "original_price": prices.money_to_double(F.col("original_price")),
        "special_price": prices.money_to_double(F.col("special_price")),
    })


def repair_prices(df: DataFrame, ratio: float = prices.REPAIR_RATIO) -> DataFrame:
    """Divide original_price by 100 where special / original is below ``ratio``."""
    return df.withColumn(
        "original_price",
        prices.repaired_original_price(F.col("original_price"), F.col("special_price"), ratio),
    )


def flag_crawlers(df: DataFrame, column: str = "user_agent", contains: bool = False,
                  tokens: list[str] | None = None, output: str = "is_crawler") -> DataFrame:
    """Add a crawler flag. ``contains=False`` is the shop's historical, reversed test
    (agent inside a token); ``contains=True`` tests for a token inside the agent."""
    test = crawlers.token_inside_agent if contains else crawlers.agent_inside_token
    return df.withColumn(output, test(F.col(column), tokens))


def drop_crawlers(df: DataFrame, column: str = "user_agent", tokens: list[str] | None = None) -> DataFrame:
    """Drop rows whose agent contains a crawler token; NULL agents stay."""
    return df.where(~crawlers.token_inside_agent(F.col(column), tokens))


def clean_transactions(df: DataFrame, blocklist: list[str] | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Empty view details to NULL, blocked addresses out, details flattened,
    prices parsed and repaired; output in transaction contract order (plus ``keep``).

    Crawlers are not removed here; see ``drop_crawlers``.
    """
    return (
        df.transform(null_empty_details)
        .transform(lambda d: filter_blocked_ips(d, blocklist))
        .transform(flatten_details)
        .transform(parse_prices)
        .transform(repair_prices)
        .select(*TRANSACTION_COLUMNS, *keep)
    )
