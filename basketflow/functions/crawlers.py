"""Crawler detection on user-agent text."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case crawler tokens, spelled as the shop's filter lists them (typos included).
CRAWLER_TOKENS: list[str] = [
    "boto", "spider", "googlebot", "baidspider", "yeti", "yahoo", "tumbir",
    "mj12bot", "yadex", "bot", "semrushbot", "adsbot", "facebot", "robots",
]


def agent_inside_token(agent: Column, tokens: list[str] | None = None) -> Column:
    """Literal test: the lower-cased agent is a substring of some token. NULL gives False.

    Empty text is inside every token, so it is flagged.
    """
    tokens = CRAWLER_TOKENS if tokens is None else tokens
    low = F.lower(agent)
    return F.coalesce(reduce(or_, [F.lit(t).contains(low) for t in tokens]), F.lit(False))


def token_inside_agent(agent: Column, tokens: list[str] | None = None) -> Column:
    """Intended test: some token occurs inside the lower-cased agent. NULL gives False."""
    tokens = CRAWLER_TOKENS if tokens is None else tokens
    low = F.lower(agent)
    return F.coalesce(reduce(or_, [low.contains(t) for t in tokens]), F.lit(False))
