"""Label normalisation for free-text profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, case-sensitive country relabelling used by the shop's reports.
COUNTRY_LABELS: dict[str, str] = {
    "china": "China",
    "vn": "Vietnam",
    "Arabia": "Saudi",
    "america": "U.S.A",
    "America": "U.S.A",
}


def gender_label(gender: Column) -> Column:
    """'F' when the first character is 'f' or 'F', NULL for NULL or empty text, else 'M'.

    There is no trimming, so ' female' maps to 'M'.
    """
    first = F.substring(gender, 1, 1)
    return (
        F.when(gender.isNull() | (gender == ""), F.lit(None).cast("string"))
        .when(first.isin("f", "F"), F.lit("F"))
        .otherwise(F.lit("M"))
    )


def country_label(country: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace whole labels that equal a mapping key exactly; keep every other value."""
    mapping = COUNTRY_LABELS if mapping is None else mapping
    expr = None
    for source, target in mapping.items():
        expr = (F.when(country == source, F.lit(target)) if expr is None
                else expr.when(country == source, F.lit(target)))
    return country if expr is None else expr.otherwise(country)
