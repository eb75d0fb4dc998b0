"""Plan checks: window pushdown, narrow cleaning, no Python in any plan."""

import contextlib
import io

import pytest

from basketflow.operators import cleaning
from basketflow.plans import cleaning as cl
from basketflow.plans import reports as rp
from basketflow.sources.documents import scan_documents


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_window_reaches_the_scan(spark, sf001):
    plan = _plan(cl.window_filter_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(last_updated), GreaterThanOrEqual(last_updated" in plan


def test_cleaning_has_no_exchange(spark, sf001):
    tx = cleaning.clean_transactions(scan_documents(spark, sf001, "transaction"))
    users = cleaning.clean_users(scan_documents(spark, sf001, "user"))
    for df in (tx, users):
        assert "Exchange" not in _plan(df)


def test_cleaning_prunes_columns(spark, sf001):
    df = cleaning.clean_transactions(scan_documents(spark, sf001, "transaction")).select("user_id", "action")
    plan = _plan(df)
    assert "ReadSchema: struct<user_id:string,action:string,ip:string>" in plan


@pytest.mark.parametrize("job", [
    cl.clean_transactions_job, cl.flag_crawlers_job, cl.filter_private_networks_job, rp.conversion_stats_job,
    rp.product_stats_job, rp.view_stats_job, rp.view_stats_approx_job, rp.conversion_stats_latest_user_job,
    rp.action_funnel_job, rp.session_stats_job, rp.repeat_purchasers_job, rp.source_attribution_job,
    rp.catalogue_price_history_job, rp.price_repair_audit_job, rp.product_price_drift_job,
])
def test_no_python_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_activity_aggregates_before_join(spark, sf001):
    plan = _plan(rp.conversion_stats_job(spark, sf001))
    join = plan.index("Join")
    assert "HashAggregate(keys=[user_id" in plan[join:]


def test_conversion_without_broadcast_sort_merges(spark, sf001):
    from .sqlcheck import rows_of
    expected = rows_of(rp.conversion_stats_job(spark, sf001))
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        df = rp.conversion_stats_job(spark, sf001)
        plan = _plan(df)
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
        assert rows_of(df) == expected
    finally:
        spark.conf.set(key, previous)


def test_no_forced_broadcast_hints(spark, sf001):
    for job in (rp.conversion_stats_job, rp.join_user_country_job, rp.conversion_stats_latest_user_job):
        logical = _plan(job(spark, sf001), "extended").split("== Optimized Logical Plan ==")[0]
        assert "broadcast" not in logical.lower()
