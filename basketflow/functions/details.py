"""Typed access to the JSON ``details`` object of an event document.

The text is parsed once into a struct of VARIANT values, one per key that the
cleaning reads. A VARIANT keeps the JSON type of its value, so a string price
can be told apart from a JSON number and an integer quantity from a
fractional one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product columns carried in ``details``, in table order.
PRODUCT_TEXT_FIELDS: list[str] = [
    "product_id", "product_name", "main", "category", "product_type",
    "original_price", "special_price",
]

# Misspelt keys some producers write; read only when the proper key is absent.
KEY_FALLBACKS: dict[str, str] = {"special_price": "speical_price", "quantity": "qunatity"}

INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
INTEGER_TEXT = r"^[-+]?[0-9]+\z"


# Keys read from ``details``: the product columns, quantity and their misspelt aliases.
DETAIL_KEYS: list[str] = PRODUCT_TEXT_FIELDS + ["quantity"] + list(KEY_FALLBACKS.values())


def parse_fields(details: Column, keys: list[str] | None = None) -> Column:
    """A struct with one VARIANT per key, parsed from the details text in one pass.

    Only the listed keys are materialised. An absent key is SQL NULL, a JSON null
    is a null variant, and text that is not one JSON object gives a NULL struct.
    The parser ignores what follows a whole document, so the text is parsed as the
    first item of a list whose last one holds the text's own hash: text that ends
    the list early or adds items can't bring that along.
    """
    keys = DETAIL_KEYS if keys is None else keys
    fields = ", ".join(f"`{k}`: variant" for k in keys)
    seal = F.xxhash64(details)
    sealed = F.concat(F.lit("["), details, F.lit(',{"|seal":'), seal.cast("string"), F.lit("}]"))
    items = F.from_json(sealed, f"array<struct<{fields}, `|seal`: bigint>>", {"allowSingleQuotes": "false"})
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1)).getField("|seal") == seal)
    return F.when(whole, F.get(items, F.lit(0)))


def _lookup(parsed: Column, key: str) -> Column:
    """The variant under ``key`` of a struct from ``parse_fields``."""
    return parsed.getField(key)


def _kind(parsed: Column, key: str) -> Column:
    return F.schema_of_variant(_lookup(parsed, key))


def _as(parsed: Column, key: str, dtype: str) -> Column:
    return F.try_variant_get(_lookup(parsed, key), "$", dtype)


def _with_fallback(parsed: Column, key: str, read) -> Column:
    """``read(key)``, or ``read(fallback)`` when ``key`` is absent (a JSON null is not absent)."""
    fallback = KEY_FALLBACKS.get(key)
    if fallback is None:
        return read(key)
    return F.when(_lookup(parsed, key).isNotNull(), read(key)).otherwise(read(fallback))


def text_field(parsed: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON string, else NULL."""
    def read(k):
        return F.when(_kind(parsed, k) == "STRING", _as(parsed, k, "string"))
    return _with_fallback(parsed, key, read)


def integer_field(parsed: Column, key: str) -> Column:
    """The value under ``key`` when it is a JSON integer or a string of a signed integer."""
    def read(k):
        kind = _kind(parsed, k)
        text = _as(parsed, k, "string")
        return (F.when(kind.isin(*INTEGER_VARIANT_TYPES), _as(parsed, k, "bigint"))
                .when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")))
    return _with_fallback(parsed, key, read)


# A JSON object with no keys is '{' and '}' with only JSON whitespace around and between.
EMPTY_OBJECT = r"^[ \t\n\r]*\{[ \t\n\r]*\}[ \t\n\r]*\z"


def is_empty_object(details: Column) -> Column:
    """True when the text is a JSON object with no keys, such as '{}'; exact, without parsing."""
    return F.coalesce(details.rlike(EMPTY_OBJECT), F.lit(False))
