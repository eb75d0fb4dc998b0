"""Texts as UTF-8 bytes, and functions applied to them one by one."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and nothing else.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Keeps letters, in lower case, digits and bytes beyond ASCII; all else parts words.
PLAIN = bytes(LOWER[b] if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def utf8(text: str | Column) -> Column:
    """A text column as bytes; null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def lower_words(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return text.translate(LOWER).split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(PLAIN).split()


def of_each(text: Column, function: Callable[[bytes], tuple], fields: str) -> Column:
    """``function`` of each text's bytes, as a struct of ``fields`` ("name type, ...")."""
    names = [field.split()[0] for field in fields.split(",")]

    @F.pandas_udf(fields)
    def rows(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(t) for t in texts], columns=names, dtype=object)

    return rows(utf8(text))
