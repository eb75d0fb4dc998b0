"""Edge cases of the column functions and single-step operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.functions import crawlers, details as jd, labels, network, prices, timeutil
from basketflow.operators import cleaning


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def _apply(spark, values, fn, dtype="string"):
    df = _one_column(spark, values, dtype)
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_gender_labels(spark):
    inputs = ["F", "female", "Female", "M", "male", "woman", "unknown", " female", "Femme", "f", "", None]
    expected = ["F", "F", "F", "M", "M", "M", "M", "M", "F", "F", None, None]
    assert _apply(spark, inputs, labels.gender_label) == expected


def test_country_labels(spark):
    inputs = ["china", "vn", "Arabia", "america", "America", "CHINA", "VN", "arabia", "HongKong/HK",
              "China ", "Việt Nam", None]
    expected = ["China", "Vietnam", "Saudi", "U.S.A", "U.S.A", "CHINA", "VN", "arabia", "HongKong/HK",
                "China ", "Việt Nam", None]
    assert _apply(spark, inputs, labels.country_label) == expected


def test_blocked_text_and_networks(spark):
    rows = ["127.0.0.1", "10.0.0.0/8", "10.1.2.3", "172.16.0.9", "172.31.255.255", "191.0.0.7",
            "127.0.0.2", "172.32.0.9", "191.0.1.0", "192.168.1.1", "10.1.2.999", "::1", None,
            " 127.0.0.1", "010.1.2.3", "10.1.2.3\n"]
    text = _apply(spark, rows, network.is_blocked_text)
    ranges = _apply(spark, rows, network.in_networks)
    assert text == [True, True] + [False] * 14
    assert ranges == [True, False, True, True, True, True, False, False, False, False, False, False,
                      False, False, True, False]


@pytest.mark.parametrize("text,value", [
    ("$12.50", 12.5), ("$1,234.56", 1234.56), ("$12", 12.0), ("$12 USD", 12.0), ("$ 12.50", 12.0),
    ("$5", 5.0), ("$.99", 0.99), ("US$12.999", 12.99), ("$12345.67", 12345.0), ("$123456789", 1234567.0),
    ("$-5.00", -5.0), ("$1e10", 1e10), ("$2500", 2500.0), ("$12-15", None), ("$12-17", None), ("$12f", None),
    ("12.50", None), ("", None), (None, None), ("$1_00", None), ("$", None),
])
def test_money_text(spark, text, value):
    got = _apply(spark, [text], prices.money_to_double)[0]
    if value is None:
        assert got is None
    else:
        assert got == pytest.approx(value)


@pytest.mark.parametrize("original,special,after", [
    (2500.0, 20.0, 25.0), (100.0, 10.0, 100.0), (100.0, 9.99, 1.0), (100.0, 0.0, 1.0),
    (250000.0, 20.0, 2500.0), (0.0, 5.0, 0.0), (100.0, None, 100.0), (None, 5.0, None),
])
def test_price_repair(spark, original, special, after):
    df = spark.createDataFrame([(original, special)], "o double, s double")
    got = df.select(prices.repaired_original_price(F.col("o"), F.col("s"))).first()[0]
    assert got == after


def test_crawler_tests(spark):
    agents = ["Googlebot", "Mozilla/5.0 (compatible; Googlebot/2.1)", "google", "", "Mozilla/5.0", None,
              "SemrushBot/7", "BOT"]
    assert _apply(spark, agents, crawlers.agent_inside_token) == [True, False, True, True, False, False,
                                                                  False, True]
    assert _apply(spark, agents, crawlers.token_inside_agent) == [True, True, False, False, False, False,
                                                                  True, True]


def test_flatten_details_types(spark):
    # Invented event details covering every JSON shape the exports contain.
    rows = [
        ("a", '{"product_id": "p1", "main": null, "original_price": 16.16, "special_price": "$1.00", "quantity": 2}'),
        ("b", '{"speical_price": "$2.00", "qunatity": "3", "attrs": {"main": "x"}}'),
        ("c", '{"special_price": null, "speical_price": "$9.00", "quantity": 2.0}'),
        ("d", '{"quantity": "+7", "product_name": "Ünï  code "}'),
        ("e", '{"quantity": " 7"}'),
        ("f", "[1, 2]"),
        ("g", "not json"),
        ("h", None),
        ("i", "{}"),
        ("j", '{"quantity": 99999999999999999999}'),
    ]
    df = spark.createDataFrame(rows, "_id string, details string")
    out = {r["_id"]: r for r in cleaning.flatten_details(df).collect()}
    assert out["a"]["product_id"] == "p1" and out["a"]["main"] is None
    assert out["a"]["original_price"] is None and out["a"]["special_price"] == "$1.00"
    assert out["a"]["quantity"] == 2
    assert out["b"]["special_price"] == "$2.00" and out["b"]["quantity"] == 3 and out["b"]["main"] is None
    assert out["c"]["special_price"] is None and out["c"]["quantity"] is None
    assert out["d"]["quantity"] == 7 and out["d"]["product_name"] == "Ünï  code "
    for key in "efghij":
        assert out[key]["quantity"] is None
    assert all(out[k]["product_id"] is None for k in "fghi")
    assert cleaning.flatten_details(df).columns == ["_id", *jd.PRODUCT_TEXT_FIELDS, "quantity"]


def test_null_empty_details_keeps_rows(spark):
    rows = [("view", "{}"), ("purchase", "{}"), ("view", '{"main": null}'), ("view ", "{}"),
            ("View", "{}"), ("view", None), ("view", " { } ")]
    df = spark.createDataFrame(rows, "action string, details string")
    got = [r["details"] for r in cleaning.null_empty_details(df).collect()]
    assert got == [None, "{}", '{"main": null}', "{}", "{}", None, None]


def test_window_bounds(spark):
    start, end = timeutil.extraction_window("2024-01-14")
    assert (start, end) == (dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15))
    assert timeutil.batch_date("2024-03-10") == "2024-03-11"
    rows = [(dt.datetime(2024, 1, 8),), (dt.datetime(2024, 1, 15),), (dt.datetime(2024, 1, 14, 23, 59, 59),),
            (None,), (dt.datetime(2024, 1, 7, 23, 59, 59, 999999),)]
    df = spark.createDataFrame(rows, "last_updated timestamp_ntz")
    kept = [r[0] for r in cleaning.window_filter(df, "2024-01-14").collect()]
    assert kept == [dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 14, 23, 59, 59)]


def test_window_keeps_time_of_day(spark):
    start, end = timeutil.extraction_window("2024-03-10 06:30:00")
    assert start == dt.datetime(2024, 3, 4, 6, 30) and end == dt.datetime(2024, 3, 11, 6, 30)


def test_timestamp_text_round_trip(spark):
    values = [dt.datetime(2024, 3, 4, 5, 6, 7, 890123), dt.datetime(2024, 3, 4), None]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    back = df.select(timeutil.text_timestamp(timeutil.timestamp_text(F.col("t")))).collect()
    assert [r[0] for r in back] == values
