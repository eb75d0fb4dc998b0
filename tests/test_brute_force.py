"""Column functions against plain-Python statements of the same rules, on random batches."""

import ipaddress
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketflow.functions import crawlers, details as jd, labels, network, prices
from basketflow.operators import cleaning

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

MONEY_CHARS = st.sampled_from(list("$0123456789.,- eE+fUS$$\n_x"))
money_text = st.one_of(st.none(), st.text(MONEY_CHARS, max_size=14),
                       st.builds(lambda a, b: f"${a:,}.{b:02d}", st.integers(0, 10 ** 7), st.integers(0, 99)))


def money_rule(text):
    if text is None:
        return None
    found = re.search(r"\$([0-9]{0,4}.[0-9]{0,2})", text.replace(",", ""))
    if not found:
        return None
    capture = found.group(1).strip(" ")
    if not re.fullmatch(r"[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][0-9]+)?", capture):
        return None
    return float(capture)


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


@SETTINGS
@given(st.lists(money_text, min_size=50, max_size=300))
def test_money_matches_rule(spark, values):
    got = [r[0] for r in _column(spark, values).select(prices.money_to_double(F.col("x"))).collect()]
    assert got == [money_rule(v) for v in values]


ADDRESS_PART = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["010", "0", "1000", "", "a", " 1"]))
address = st.one_of(st.none(), st.builds(lambda p: ".".join(p), st.lists(ADDRESS_PART, min_size=3, max_size=5)),
                    st.sampled_from(["::1", "10.0.0.0/8", "2001:db8::1"]))


def private_rule(ip):
    if ip is None:
        return False
    parts = ip.split(".")
    if len(parts) != 4 or not all(re.fullmatch(r"[0-9]{1,3}", p) for p in parts):
        return False
    if any(int(p) > 255 for p in parts):
        return False
    addr = ipaddress.ip_address(".".join(str(int(p)) for p in parts))
    return any(addr in ipaddress.ip_network(n, strict=False) for n in network.BLOCKED_ADDRESSES)


@SETTINGS
@given(st.lists(address, min_size=50, max_size=300))
def test_private_networks_match_rule(spark, values):
    got = [r[0] for r in _column(spark, values).select(network.in_networks(F.col("x"))).collect()]
    assert got == [private_rule(v) for v in values]


AGENT_CHARS = st.sampled_from(list("botspidergoogleyahBOTSPIDER /.;()0123456789-") + ["MJ12bot", "SemrushBot"])
agent = st.one_of(st.none(), st.lists(AGENT_CHARS, max_size=12).map("".join))


@SETTINGS
@given(st.lists(agent, min_size=50, max_size=300))
def test_crawler_flags_match_rule(spark, values):
    df = _column(spark, values)
    inside = [r[0] for r in df.select(crawlers.agent_inside_token(F.col("x"))).collect()]
    contains = [r[0] for r in df.select(crawlers.token_inside_agent(F.col("x"))).collect()]
    tokens = crawlers.CRAWLER_TOKENS
    assert inside == [v is not None and any(v.lower() in t for t in tokens) for v in values]
    assert contains == [v is not None and any(t in v.lower() for t in tokens) for v in values]


label = st.one_of(st.none(), st.sampled_from(["", "f", "F", " f", "female", "Male", "m", "china", "vn", "VN",
                                              "Arabia", "america", "America", "China ", "x"]))


@SETTINGS
@given(st.lists(label, min_size=20, max_size=100))
def test_labels_match_rule(spark, values):
    df = _column(spark, values)
    gender = [r[0] for r in df.select(labels.gender_label(F.col("x"))).collect()]
    country = [r[0] for r in df.select(labels.country_label(F.col("x"))).collect()]
    assert gender == [None if not v else ("F" if v[0] in "fF" else "M") for v in values]
    assert country == [labels.COUNTRY_LABELS.get(v, v) if v is not None else None for v in values]


json_value = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 20, 10 ** 20), st.floats(allow_nan=False,
                       allow_infinity=False), st.text(max_size=6), st.sampled_from(["12", "-3", "+4", " 5", "$1.00"]),
                       st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=2), st.integers(), max_size=2))
detail_keys = st.sampled_from(jd.DETAIL_KEYS + ["_v", "attrs", "keyword"])
details_doc = st.one_of(st.none(), st.sampled_from(["not json", "[1, 2]", '"text"', "{}"]),
                        st.dictionaries(detail_keys, json_value, max_size=6).map(json.dumps))


def _text(obj, key):
    value = obj.get(key)
    return value if isinstance(value, str) else None


def _integer(obj, key):
    value = obj.get(key)
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if -2 ** 63 <= value < 2 ** 63 else None
    if isinstance(value, str) and re.fullmatch(r"[-+]?[0-9]+", value):
        number = int(value)
        return number if -2 ** 63 <= number < 2 ** 63 else None
    return None


def flatten_rule(text):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 8
    out = [_text(obj, k) for k in jd.PRODUCT_TEXT_FIELDS[:6]]
    out.append(_text(obj, "special_price") if "special_price" in obj else _text(obj, "speical_price"))
    out.append(_integer(obj, "quantity") if "quantity" in obj else _integer(obj, "qunatity"))
    return tuple(out)


@SETTINGS
@given(st.lists(details_doc, min_size=30, max_size=200))
def test_flatten_matches_rule(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "_id string, details string")
    got = {r["_id"]: tuple(r)[1:] for r in cleaning.flatten_details(df).collect()}
    for i, v in enumerate(values):
        assert got[str(i)] == flatten_rule(v), v
