"""Hand-computed report example: an unknown user, a repeated user row and NULL groups."""

from basketflow.plans import reports as rp

USERS = [("a", "China", "2024-01-01 00:00:00", "x1"), ("b", "China", "2024-01-01 00:00:00", "x2"),
         ("c", "Vietnam", "2024-01-01 00:00:00", "x3"), ("c", "Vietnam", "2024-01-02 00:00:00", "x4"),
         ("d", "Saudi", "2024-01-01 00:00:00", "x5")]

EVENTS = [
    ("a", "s1", "v1", "2024-01-08", "view", "skin", "face", "cream"),
    ("a", "s1", "v1", "2024-01-08", "purchase", "skin", "face", "cream"),
    ("a", "s2", "v1", "2024-01-09", "purchase", "skin", "face", "cream"),
    ("b", "s3", "v2", "2024-01-08", "view", None, None, None),
    ("c", "s4", "v3", "2024-01-09", "purchase", "skin", "face", "cream"),
    ("x", "s5", "v4", "2024-01-09", None, "hair", None, None),
]


def _frames(spark):
    events = spark.createDataFrame(
        EVENTS, "user_id string, short_term string, long_term string, access_day string, action string, "
                "main string, category string, product_type string")
    users = spark.createDataFrame(USERS, "user_id string, country string, last_updated string, _id string")
    return events, users


def test_conversion_stats(spark):
    events, users = _frames(spark)
    got = {tuple(r) for r in rp.conversion_stats(events, users).collect()}
    assert got == {("China", 2, 1), ("Vietnam", 2, 2), (None, 1, 0)}


def test_conversion_latest_user(spark):
    events, users = _frames(spark)
    latest = users.groupBy("user_id").agg({"last_updated": "max"})
    one_per_user = users.join(latest.withColumnRenamed("max(last_updated)", "last_updated"),
                              ["user_id", "last_updated"])
    got = {tuple(r) for r in rp.conversion_stats(events, one_per_user).collect()}
    assert ("Vietnam", 1, 1) in got and ("China", 2, 1) in got


def test_product_stats(spark):
    events, _ = _frames(spark)
    got = {tuple(r) for r in rp.product_stats(events, "2024-01-20").collect()}
    assert got == {("skin", "face", "cream", 3, 2, 4, 2.0, "2024-01"),
                   ("hair", None, None, 1, 1, 1, 1.0, "2024-01")}


def test_view_stats_order_and_values(spark):
    events, _ = _frames(spark)
    got = [tuple(r) for r in rp.view_stats(events).collect()]
    assert got == [("2024-01-08", 2, 2, 3, 1.5), ("2024-01-09", 3, 3, 3, 1.0)]


def test_view_stats_null_day_first(spark):
    events, _ = _frames(spark)
    extra = spark.createDataFrame([("z", None, None, None, "view", None, None, None)], events.schema)
    got = [tuple(r) for r in rp.view_stats(events.unionByName(extra)).collect()]
    assert got[0] == (None, 0, 0, 1, None)


def test_user_activity_and_country(spark):
    from basketflow.operators import activity
    events, users = _frames(spark)
    active = activity.user_activity(events)
    assert {tuple(r) for r in active.select("user_id", "access_cnts", "is_purchase").collect()} == {
        ("a", 1, 1), ("b", 1, 0), ("c", 1, 1), ("x", 1, 0)}
    joined = activity.join_user_country(active, users).select("user_id", "country", "access_cnts", "is_purchase")
    assert sorted(map(tuple, joined.collect()), key=str) == [
        ("a", "China", 1, 1), ("b", "China", 1, 0), ("c", "Vietnam", 1, 1), ("c", "Vietnam", 1, 1), ("x", None, 1, 0)]


#: Made-up events: account, session, day, action, device, agent.
VISITS = [
    ("a", "s1", "2024-01-31", "view", "mobile", "Mozilla/5.0"), ("a", "s1", "2024-01-31", "purchase", "mobile", "Mozilla/5.0"),
    ("a", "s2", "2024-03-01", "view", "desktop", "GOOGLEBOT/2.1"), ("b", "s3", "2024-01-31", "Purchase", "mobile", "bot"),
    ("b", "s3", "2024-01-31", "view", "mobile", None), ("c", "s4", "2024-02-30", "view", None, "x bot x"), ("c", "s4", "2024-03-01", "purchase", None, "ok"),
]


def _visits(spark):
    return spark.createDataFrame(VISITS, "user_id string, short_term string, access_day string, action string, device string, user_agent string")


def test_accounts_by_device(spark):
    from basketflow.operators import activity
    assert {tuple(r) for r in activity.accounts_by(_visits(spark), ["device"]).collect()} == {("mobile", 2, 1), ("desktop", 1, 0), (None, 1, 1)}


def test_crawler_share(spark):
    from basketflow.operators import activity
    got = {r["access_day"]: tuple(r)[1:] for r in activity.crawler_share(_visits(spark)).collect()}
    assert got == {"2024-01-31": (4, 2, 1, 1, 0.25, 1, 1, 0.25), "2024-03-01": (2, 2, 0, 0, 0.0, 1, 1, 0.5), "2024-02-30": (1, 1, 0, 0, 0.0, 1, 1, 1.0)}


def test_cohort_retention(spark):
    from basketflow.operators import activity
    assert {tuple(r) for r in activity.cohort_retention(_visits(spark)).collect()} == {
        ("2024-01", 0, 2, 2, 1.0), ("2024-01", 2, 1, 2, 0.5), ("2024-03", 0, 1, 1, 1.0)}


def test_sales_stats(spark):
    from basketflow.operators import activity
    # Made-up events: day, main, account, action, special price, quantity.
    events = spark.createDataFrame([
        ("d1", "skin", "a", "purchase", 2.5, 2), ("d1", "skin", "a", "purchase", None, 3), ("d1", "skin", "b", "purchase", 4.0, None),
        ("d1", "skin", "c", "Purchase", 9.0, 9), ("d1", "skin", "c", "view", 9.0, 9), ("d1", None, "a", "purchase", None, None),
    ], "access_day string, main string, user_id string, action string, special_price double, quantity long")
    got = activity.sales_stats(events, ["access_day", "main"])
    assert {tuple(r) for r in got.collect()} == {("d1", "skin", 3, 2, 5, 5.0), ("d1", None, 1, 1, 0, 0.0)}
    assert activity.sales_stats(events.where("false"), ["access_day", "main"]).count() == 0


def test_sales_count_a_document_once(spark, sf0001):
    bought = rp.sales_stats_job(spark, sf0001)
    raw = rp.raw_transactions(spark, sf0001).where("action = 'purchase'")
    once = rp.warehouse_transactions(raw.dropDuplicates()).count()
    assert bought.groupBy().sum("purchases").first()[0] == once < rp.warehouse_transactions(raw).count()


def test_profile_periods(spark):
    from basketflow.operators import latest
    # Made-up profiles: document, account, country, member, time. The value "x" returns on day 4.
    rows = [("1", "a", "x", True, 1), ("1", "a", "x", True, 1), ("1", "a", "x", True, 2), ("1", "a", "y", True, 3), ("1", "a", "x", True, 4),
            ("1", "a", "x", False, 5), ("2", "b", "x", False, 1), ("3", "b", "w", False, 1), ("3", "b", "w", True, 1)]
    users = spark.createDataFrame(rows, "_id string, user_id string, country string, membership boolean, last_updated int")
    assert sorted(map(tuple, latest.profile_periods(users).collect())) == [
        ("a", "x", False, 5, None), ("a", "x", True, 1, 3), ("a", "x", True, 4, 5), ("a", "y", True, 3, 4), ("b", "w", True, 1, None)]
