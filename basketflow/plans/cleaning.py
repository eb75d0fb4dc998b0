"""Job functions for single cleaning, checking and lookup steps over raw exports.

Each job reads a raw export with its declared schema, applies one operator and
projects the columns that show its effect. All of them are narrow (no shuffle)
except the latest-row picks, which aggregate per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, contracts, latest
from ..schemas import STRICT_TRANSACTION_CONTRACT, TRANSACTION_CONTRACT
from ..sources.documents import scan_documents
from ..functions import timeutil
from ..functions.details import PRODUCT_TEXT_FIELDS
from . import DEFAULT_AS_OF
from . import reference_sql as rs

PRODUCT_COLUMNS = PRODUCT_TEXT_FIELDS + ["quantity"]


def _tx(spark, tables_dir):
    return scan_documents(spark, tables_dir, "transaction")


def _users(spark, tables_dir):
    return scan_documents(spark, tables_dir, "user")


def scan_documents_job(spark: SparkSession, tables_dir: str, source: str = "transaction") -> DataFrame:
    """Every stored document of a source, typed by its declared schema."""
    return scan_documents(spark, tables_dir, source)


def window_filter_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """_id and last_updated of the event documents in the window of ``as_of``."""
    return cleaning.window_filter(_tx(spark, tables_dir), as_of).select("_id", "last_updated")


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User documents projected to the nine user contract columns."""
    return cleaning.project_columns(_users(spark, tables_dir))


def normalize_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, user_id and normalised gender of every user document."""
    return cleaning.normalize_gender(_users(spark, tables_dir)).select("_id", "user_id", "gender")


def normalize_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, user_id and relabelled country of every user document."""
    return cleaning.normalize_country(_users(spark, tables_dir)).select("_id", "user_id", "country")


def clean_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user document, cleaned and projected to the user contract."""
    return cleaning.clean_users(_users(spark, tables_dir))


def null_empty_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, action and details with empty view details set to NULL."""
    return cleaning.null_empty_details(_tx(spark, tables_dir)).select("_id", "action", "details")


def filter_blocked_ips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id and ip of events whose address text is not on the blocklist."""
    return cleaning.filter_blocked_ips(_tx(spark, tables_dir)).select("_id", "ip")


def filter_private_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id and ip of events outside the blocklist's IPv4 ranges."""
    return cleaning.filter_private_networks(_tx(spark, tables_dir)).select("_id", "ip")


def flatten_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id and the eight product columns read from details."""
    return cleaning.flatten_details(_tx(spark, tables_dir)).select("_id", *PRODUCT_COLUMNS)


def parse_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id and both prices parsed from their money text."""
    flat = cleaning.flatten_details(_tx(spark, tables_dir))
    return cleaning.parse_prices(flat).select("_id", "original_price", "special_price")


def repair_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id and both prices after the lost-decimal-point repair."""
    flat = cleaning.flatten_details(_tx(spark, tables_dir))
    return cleaning.repair_prices(cleaning.parse_prices(flat)).select("_id", "original_price", "special_price")


def clean_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event document outside the blocklist, cleaned to the transaction contract."""
    return cleaning.clean_transactions(_tx(spark, tables_dir))


def flag_crawlers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, user_agent and the literal crawler flag (agent inside a token)."""
    return cleaning.flag_crawlers(_tx(spark, tables_dir)).select("_id", "user_agent", "is_crawler")


def flag_crawlers_contains_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """_id, user_agent and the crawler flag (a token inside the agent)."""
    return cleaning.flag_crawlers(_tx(spark, tables_dir), contains=True).select("_id", "user_agent", "is_crawler")


def enforce_contract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events that satisfy the default transaction contract."""
    return contracts.enforce_contract(cleaning.clean_transactions(_tx(spark, tables_dir)), TRANSACTION_CONTRACT)


def contract_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events that break the default transaction contract, with reasons."""
    return contracts.contract_rejects(cleaning.clean_transactions(_tx(spark, tables_dir)), TRANSACTION_CONTRACT)


def enforce_contract_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events under the strict load contract: the first bad row fails the job."""
    return contracts.require_contract(cleaning.clean_transactions(_tx(spark, tables_dir)),
                                      STRICT_TRANSACTION_CONTRACT)


def current_sources_job(spark: SparkSession, tables_dir: str, name: str = "sources") -> DataFrame:
    """Position and name of each source in the registry's current list."""
    return latest.current_list(scan_documents(spark, tables_dir, "source_config"), name)


def latest_user_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest user document per account: _id, last_updated, country, membership."""
    picked = latest.latest_per_key(_users(spark, tables_dir), "user_id", ["last_updated", "_id"],
                                   ["country", "membership"])
    return picked.select("user_id", "_id", "last_updated", "country", "membership")


def latest_product_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest catalogue document per product, with its name and price text."""
    picked = latest.latest_per_key(scan_documents(spark, tables_dir, "product"), "product_id",
                                   ["last_updated", "_id"], ["product_name", "original_price", "special_price"])
    return picked.select("product_id", "_id", "last_updated", "product_name", "original_price", "special_price")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_START, _END = (t.isoformat(sep=" ") for t in timeutil.extraction_window(DEFAULT_AS_OF))

SCAN_DOCUMENTS_SQL = "SELECT * FROM transaction_docs"

WINDOW_FILTER_SQL = f"SELECT _id, last_updated FROM transaction_docs WHERE {rs.window('last_updated', _START, _END)}"

PROJECT_COLUMNS_SQL = ("SELECT user_id, email, gender, age, country, credit_card, membership, register_date, "
                       "last_updated FROM user_docs")

NORMALIZE_GENDER_SQL = f"SELECT _id, user_id, {rs.GENDER} AS gender FROM user_docs"

NORMALIZE_COUNTRY_SQL = f"SELECT _id, user_id, {rs.COUNTRY} AS country FROM user_docs"

CLEAN_USERS_SQL = rs.CLEAN_USERS

NULL_EMPTY_DETAILS_SQL = f"SELECT _id, action, {rs.NULLED_DETAILS} AS details FROM transaction_docs"

FILTER_BLOCKED_IPS_SQL = f"SELECT _id, ip FROM transaction_docs WHERE ip IS NULL OR ip NOT IN ({rs.BLOCKLIST})"

_OCTETS = "regexp_extract(ip, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$', ['a', 'b', 'c', 'd'])"
FILTER_PRIVATE_NETWORKS_SQL = f"""
WITH addr AS (
    SELECT _id, ip, CASE WHEN regexp_full_match(ip, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
                         THEN {_OCTETS} END AS o
    FROM transaction_docs
), num AS (
    SELECT _id, ip,
           CASE WHEN o IS NOT NULL AND CAST(o.a AS BIGINT) <= 255 AND CAST(o.b AS BIGINT) <= 255
                     AND CAST(o.c AS BIGINT) <= 255 AND CAST(o.d AS BIGINT) <= 255
                THEN CAST(o.a AS BIGINT) * 16777216 + CAST(o.b AS BIGINT) * 65536
                     + CAST(o.c AS BIGINT) * 256 + CAST(o.d AS BIGINT) END AS n
    FROM addr
)
SELECT _id, ip FROM num
WHERE n IS NULL OR NOT (n = 2130706433 OR n BETWEEN 167772160 AND 184549375
                        OR n BETWEEN 2886729728 AND 2887778303 OR n BETWEEN 3204448256 AND 3204448511)
"""

FLATTEN_DETAILS_SQL = f"""
SELECT _id, {rs.FLATTENED}
FROM (SELECT _id, CASE WHEN {rs.is_object('details')} THEN details::JSON END AS j FROM transaction_docs)
"""

PARSE_PRICES_SQL = f"""
SELECT _id, {rs.money('original_price')} AS original_price, {rs.money('special_price')} AS special_price
FROM ({FLATTEN_DETAILS_SQL})
"""

REPAIR_PRICES_SQL = f"""
SELECT _id,
       CASE WHEN original_price IS NOT NULL AND special_price IS NOT NULL AND original_price <> 0
                 AND special_price / original_price < 0.1 THEN original_price / 100 ELSE original_price END
           AS original_price,
       special_price
FROM ({PARSE_PRICES_SQL})
"""

CLEAN_TRANSACTIONS_SQL = rs.CLEAN_TRANSACTIONS

FLAG_CRAWLERS_SQL = f"SELECT _id, user_agent, {rs.agent_inside('user_agent')} AS is_crawler FROM transaction_docs"

FLAG_CRAWLERS_CONTAINS_SQL = (f"SELECT _id, user_agent, {rs.token_inside('user_agent')} AS is_crawler "
                              f"FROM transaction_docs")

ENFORCE_CONTRACT_SQL = rs.WAREHOUSE_TRANSACTIONS

_REASON_PARTS = ", ".join(
    [f"CASE WHEN NOT {rs.filled(c)} THEN '{c}' END" for c in ["user_id", "short_term", "long_term", "access_day"]]
    + ["CASE WHEN last_updated IS NULL THEN 'last_updated' END"]
)
CONTRACT_REJECTS_SQL = f"""
SELECT *, list_filter([{_REASON_PARTS}], lambda x: x IS NOT NULL) AS reasons
FROM ({rs.CLEAN_TRANSACTIONS}) WHERE NOT ({rs.TRANSACTION_ACCEPTED})
"""

CURRENT_SOURCES_SQL = """
WITH pick AS (
    SELECT sources FROM source_configs WHERE name = 'sources' ORDER BY seq DESC, _id DESC LIMIT 1
)
SELECT CAST(i - 1 AS INTEGER) AS position, sources[i] AS source
FROM pick, range(1, len(sources) + 1) r(i)
"""

LATEST_USER_PROFILE_SQL = """
SELECT user_id, _id, last_updated, country, membership FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC NULLS LAST, _id DESC,
                                 country DESC NULLS LAST, membership DESC NULLS LAST) AS rn
    FROM user_docs WHERE user_id IS NOT NULL
) WHERE rn = 1
"""

LATEST_PRODUCT_RECORD_SQL = """
SELECT product_id, _id, last_updated, product_name, original_price, special_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST, _id DESC,
                                 product_name DESC NULLS LAST, original_price DESC NULLS LAST,
                                 special_price DESC NULLS LAST) AS rn
    FROM product_docs WHERE product_id IS NOT NULL
) WHERE rn = 1
"""
