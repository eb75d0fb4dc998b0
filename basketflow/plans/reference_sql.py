"""Building blocks of the DuckDB reference SQL that tests compare the Spark plans with.

The reference SQL is written independently of the Spark code, over the raw
export tables registered as views under their names. It restates the same
rules (money pattern, blocklist, contracts) in DuckDB's dialect.
"""

from __future__ import annotations

from ..functions.crawlers import CRAWLER_TOKENS
from ..functions.network import BLOCKED_ADDRESSES

_MONEY = r"[$]([0-9]{0,4}[^\n][0-9]{0,2})"
_SHAPE = r"[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][0-9]+)?"


def money(x: str) -> str:
    """DuckDB expression: money text to double with the truncating pattern."""
    plain = f"replace({x}, ',', '')"
    cap = f"trim(regexp_extract({plain}, '{_MONEY}', 1))"
    return (f"(CASE WHEN regexp_matches({plain}, '{_MONEY}') AND regexp_full_match({cap}, '{_SHAPE}') "
            f"THEN TRY_CAST({cap} AS DOUBLE) END)")


def json_text(j: str, key: str) -> str:
    """DuckDB expression: the key's value when it is a JSON string."""
    return f"(CASE WHEN json_type({j}, '$.{key}') = 'VARCHAR' THEN json_extract_string({j}, '$.{key}') END)"


def json_text_fallback(j: str, key: str, fallback: str) -> str:
    """DuckDB expression: ``json_text`` of key, or of fallback when key is absent."""
    return (f"(CASE WHEN json_type({j}, '$.{key}') IS NOT NULL THEN {json_text(j, key)} "
            f"ELSE {json_text(j, fallback)} END)")


def json_int(j: str, key: str) -> str:
    """DuckDB expression: the key's value when it is a JSON integer or integer text."""
    t = f"json_type({j}, '$.{key}')"
    s = f"json_extract_string({j}, '$.{key}')"
    return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[-+]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)")


def json_int_fallback(j: str, key: str, fallback: str) -> str:
    """DuckDB expression: ``json_int`` of key, or of fallback when key is absent."""
    return (f"(CASE WHEN json_type({j}, '$.{key}') IS NOT NULL THEN {json_int(j, key)} "
            f"ELSE {json_int(j, fallback)} END)")


def is_object(d: str) -> str:
    """DuckDB predicate: the text is a JSON object."""
    return f"(json_valid({d}) AND json_type({d}) = 'OBJECT')"


BLOCKLIST = ", ".join(f"'{a}'" for a in BLOCKED_ADDRESSES)

NULLED_DETAILS = (
    f"CASE WHEN action = 'view' AND {is_object('details')} AND len(json_keys(details)) = 0 "
    f"THEN NULL ELSE details END"
)

FLATTENED = f"""
    {json_text('j', 'product_id')} AS product_id,
    {json_text('j', 'product_name')} AS product_name,
    {json_text('j', 'main')} AS main,
    {json_text('j', 'category')} AS category,
    {json_text('j', 'product_type')} AS product_type,
    {json_text('j', 'original_price')} AS original_price,
    {json_text_fallback('j', 'special_price', 'speical_price')} AS special_price,
    {json_int_fallback('j', 'quantity', 'qunatity')} AS quantity"""

CLEAN_TRANSACTIONS = f"""
WITH kept AS (
    SELECT * EXCLUDE (details), {NULLED_DETAILS} AS d
    FROM transaction_docs
    WHERE ip IS NULL OR ip NOT IN ({BLOCKLIST})
), parsed AS (
    SELECT *, CASE WHEN {is_object('d')} THEN d::JSON END AS j FROM kept
), flat AS (
    SELECT user_id, short_term, long_term, access_day, action, device, user_agent, source, ip,
           last_updated, {FLATTENED}
    FROM parsed
), priced AS (
    SELECT * EXCLUDE (original_price, special_price),
           {money('original_price')} AS op, {money('special_price')} AS sp
    FROM flat
)
SELECT user_id, short_term, long_term, access_day, action, device, user_agent, source, ip,
       last_updated, product_id, product_name, main, category, product_type,
       CASE WHEN op IS NOT NULL AND sp IS NOT NULL AND op <> 0 AND sp / op < 0.1 THEN op / 100 ELSE op END
           AS original_price,
       sp AS special_price, quantity
FROM priced
"""


def filled(c: str) -> str:
    """DuckDB predicate: the text column is neither NULL nor empty."""
    return f"({c} IS NOT NULL AND {c} <> '')"


TRANSACTION_ACCEPTED = " AND ".join(
    [filled("user_id"), filled("short_term"), filled("long_term"), filled("access_day"),
     "last_updated IS NOT NULL"])

WAREHOUSE_TRANSACTIONS = f"SELECT * FROM ({CLEAN_TRANSACTIONS}) WHERE {TRANSACTION_ACCEPTED}"

GENDER = ("CASE WHEN gender IS NULL OR gender = '' THEN NULL "
          "WHEN substr(gender, 1, 1) IN ('f', 'F') THEN 'F' ELSE 'M' END")
COUNTRY = ("CASE WHEN country = 'china' THEN 'China' WHEN country = 'vn' THEN 'Vietnam' "
           "WHEN country = 'Arabia' THEN 'Saudi' WHEN country IN ('america', 'America') THEN 'U.S.A' "
           "ELSE country END")

CLEAN_USERS = f"""
SELECT user_id, email, {GENDER} AS gender, age, {COUNTRY} AS country, credit_card, membership,
       register_date, last_updated
FROM user_docs
"""

USER_ACCEPTED = " AND ".join(
    [filled("user_id"), "age IS NOT NULL", filled("country"), "membership IS NOT NULL",
     "register_date IS NOT NULL", "last_updated IS NOT NULL"])

WAREHOUSE_USERS = f"SELECT * FROM ({CLEAN_USERS}) WHERE {USER_ACCEPTED}"

CRAWLER_LIST = ", ".join(f"'{t}'" for t in CRAWLER_TOKENS)


def token_inside(agent: str) -> str:
    """DuckDB predicate: some crawler token occurs in the lower-cased agent."""
    return f"coalesce(list_bool_or([contains(lower({agent}), t) for t in [{CRAWLER_LIST}]]), false)"


def agent_inside(agent: str) -> str:
    """DuckDB predicate: the lower-cased agent occurs in some crawler token."""
    return f"coalesce(list_bool_or([contains(t, lower({agent})) for t in [{CRAWLER_LIST}]]), false)"


def window(column: str, start: str, end: str) -> str:
    """DuckDB predicate: start <= column < end."""
    return f"({column} >= TIMESTAMP '{start}' AND {column} < TIMESTAMP '{end}')"


def ts_text(column: str) -> str:
    """DuckDB expression: the fixed text form of a timestamp."""
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S.%f')"


def traffic(transactions: str, keys: list[str], approx: bool = False) -> str:
    """DuckDB query: sessions, visitors, page views and views per visitor per key."""
    k = ", ".join(keys)
    return f"""
SELECT {k}, CAST(count(DISTINCT short_term) AS BIGINT) AS access_cnts,
       CAST(count(DISTINCT long_term) AS BIGINT) AS access_users,
       CAST(count(*) AS BIGINT) AS page_views,
       CAST(count(*) AS DOUBLE) / NULLIF(count(DISTINCT long_term), 0) AS pv_per_user
FROM ({transactions}) GROUP BY {k}
"""
