"""Laws the queries must keep, checked on the sf0.01 exports."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators import cleaning, contracts
from basketflow.plans import cleaning as cl
from basketflow.plans import reports as rp
from basketflow.schemas import TRANSACTION_CONTRACT
from basketflow.sources.documents import scan_documents

from .sqlcheck import rows_of


def test_user_cleaning_is_idempotent(spark, sf001):
    once = cleaning.clean_users(scan_documents(spark, sf001, "user"))
    assert rows_of(cleaning.clean_users(once)) == rows_of(once)


def test_gender_values(spark, sf001):
    values = {r[0] for r in cl.normalize_gender_job(spark, sf001).select("gender").distinct().collect()}
    assert values <= {"F", "M", None}


def test_accepted_plus_rejected_is_input(spark, sf001):
    cleaned = cleaning.clean_transactions(scan_documents(spark, sf001, "transaction"))
    accepted, rejected = contracts.split_by_contract(cleaned, TRANSACTION_CONTRACT)
    assert accepted.count() + rejected.count() == cleaned.count()
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_clean_keeps_blocked_filter_count(spark, sf001):
    assert cl.clean_transactions_job(spark, sf001).count() == cl.filter_blocked_ips_job(spark, sf001).count()


def test_purchasers_never_exceed_active(spark, sf001):
    for job in (rp.conversion_stats_job, rp.conversion_stats_latest_user_job, rp.conversion_stats_for_window_job):
        assert job(spark, sf001).where("total_purchase > total_access_cnts").count() == 0


def test_latest_user_sums_to_distinct_accounts(spark, sf001):
    total = rp.conversion_stats_latest_user_job(spark, sf001).agg(F.sum("total_access_cnts")).first()[0]
    accounts = rp.warehouse_transactions(scan_documents(spark, sf001, "transaction")) \
        .where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert total == accounts


def test_page_views_sum_to_warehouse_rows(spark, sf001):
    rows = rp.warehouse_transactions(scan_documents(spark, sf001, "transaction")).count()
    assert rp.view_stats_job(spark, sf001).agg(F.sum("page_views")).first()[0] == rows
    assert rp.traffic_metrics_job(spark, sf001).agg(F.sum("page_views")).first()[0] == rows


def test_crawler_free_days_are_never_larger(spark, sf001):
    full = {r["stamp"]: r["page_views"] for r in rp.view_stats_job(spark, sf001).collect()}
    for r in rp.view_stats_excluding_crawlers_job(spark, sf001).collect():
        assert r["page_views"] <= full[r["stamp"]]


def test_weekly_windows_share_no_row(spark, sf001):
    a = cl.window_filter_job(spark, sf001, dt.datetime(2024, 3, 10)).select("_id", "last_updated")
    b = cl.window_filter_job(spark, sf001, dt.datetime(2024, 3, 17)).select("_id", "last_updated")
    assert a.intersect(b).count() == 0


def test_crawler_flag_ignores_case(spark, sf001):
    df = scan_documents(spark, sf001, "transaction").select("user_agent")
    lower = cleaning.flag_crawlers(df.withColumn("user_agent", F.lower("user_agent")), contains=True)
    upper = cleaning.flag_crawlers(df.withColumn("user_agent", F.upper("user_agent")), contains=True)
    assert lower.where("is_crawler").count() == upper.where("is_crawler").count()


def test_latest_record_is_the_newest(spark, sf001):
    users = scan_documents(spark, sf001, "user").where(F.col("user_id").isNotNull())
    newest = users.groupBy("user_id").agg(F.max("last_updated").alias("m"))
    picked = cl.latest_user_profile_job(spark, sf001)
    joined = picked.join(newest, "user_id")
    assert joined.where(~F.col("last_updated").eqNullSafe(F.col("m"))).count() == 0
    assert picked.count() == newest.count()


def test_merged_batch_sketches_equal_one_sketch(spark, sf001):
    direct = rows_of(rp.view_stats_approx_job(spark, sf001))
    assert rows_of(rp.view_stats_from_sketches_job(spark, sf001)) == direct


def test_full_funnel_is_within_every_step(spark, sf001):
    bad = rp.action_funnel_job(spark, sf001).where(
        "full_funnel > viewers OR full_funnel > cart_adders OR full_funnel > purchasers")
    assert bad.count() == 0


def test_details_steps_keep_every_row(spark, sf001):
    raw = scan_documents(spark, sf001, "transaction")
    n = raw.count()
    assert cleaning.null_empty_details(raw).count() == n
    assert cleaning.flatten_details(raw).count() == n
    assert cl.parse_prices_job(spark, sf001).count() == n


def test_weighted_conversion_equals_pairwise_join(spark, sf001):
    from basketflow.operators import activity
    events = cleaning.clean_transactions(scan_documents(spark, sf001, "transaction"))
    users = cleaning.clean_users(scan_documents(spark, sf001, "user"))
    act = activity.user_activity(events)
    pairwise = activity.country_conversion(activity.join_user_country(act, users))
    assert rows_of(activity.conversion_by_country(act, users)) == rows_of(pairwise)


def test_session_stats_agree_with_view_stats(spark, sf001):
    views = {r["stamp"]: r for r in rp.view_stats_job(spark, sf001).collect()}
    for r in rp.session_stats_job(spark, sf001).collect():
        assert r["sessions"] == views[r["stamp"]]["access_cnts"]
        assert r["bounced_sessions"] <= r["sessions"] and r["events"] <= views[r["stamp"]]["page_views"]


def test_purchasers_match_conversion(spark, sf001):
    conversion = {r["country"]: r["total_purchase"] for r in rp.conversion_stats_job(spark, sf001).collect()}
    for r in rp.repeat_purchasers_job(spark, sf001).collect():
        assert r["purchasers"] == conversion[r["country"]] and r["repeat_purchasers"] <= r["purchasers"]


def test_attribution_sessions_match_traffic(spark, sf001):
    traffic = {(r["device"], r["source"]): r["access_cnts"] for r in rp.traffic_metrics_job(spark, sf001).collect()}
    for r in rp.source_attribution_job(spark, sf001).collect():
        assert r["sessions"] == traffic[(r["device"], r["source"])]


def test_price_history_counts_every_document(spark, sf001):
    documents = scan_documents(spark, sf001, "product").where("product_id is not null").count()
    assert rp.catalogue_price_history_job(spark, sf001).agg(F.sum("documents")).first()[0] == documents
