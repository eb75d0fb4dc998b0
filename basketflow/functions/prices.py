"""Money text parsing and price repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '$', up to four digits, any one character but a newline, up to two digits.
# Greedy, leftmost match; the capture is the text after '$'. It truncates, so
# '$12345.67' gives 12345, as the shop's historical reports do.
MONEY_PATTERN = r"[$]([0-9]{0,4}[^\n][0-9]{0,2})"

# What a capture must look like before it is cast: optional sign, digits with an
# optional point and digits, or a point and digits, then an optional exponent.
NUMBER_SHAPE = r"^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][0-9]+)?\z"

# Below this special/original ratio the original price is taken to have lost its
# decimal point and is divided by 100.
REPAIR_RATIO = 0.1


def money_to_double(text: Column) -> Column:
    """Parse money text such as '$1,234.56' into a double; NULL when it does not parse."""
    plain = F.replace(text, F.lit(","), F.lit(""))
    # No match extracts '', which fails the number shape like any other non-number.
    capture = F.trim(F.regexp_extract(plain, MONEY_PATTERN, 1))
    return F.when(capture.rlike(NUMBER_SHAPE), capture.try_cast("double"))


def repaired_original_price(original: Column, special: Column, ratio: float = REPAIR_RATIO) -> Column:
    """Divide the original price by 100, once, where special / original is below ``ratio``."""
    broken = (
        original.isNotNull()
        & special.isNotNull()
        & (original != 0)
        & (F.try_divide(special, original) < F.lit(ratio))
    )
    return F.when(broken, original / 100).otherwise(original)
