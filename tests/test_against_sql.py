"""Every job at sf0.01 against its DuckDB reference SQL (multiset equality)."""

import os

import pytest

from basketflow.plans import cleaning as cl
from basketflow.plans import ingest as ing
from basketflow.plans import load as ld
from basketflow.plans import reports as rp
from basketflow.streaming import incremental as inc
from basketflow.streaming import reports as sr

from .sqlcheck import duck, rows_of, sql_rows

CASES = {
    "window_filter": (cl.window_filter_job, cl.WINDOW_FILTER_SQL, None),
    "project_columns": (cl.project_columns_job, cl.PROJECT_COLUMNS_SQL, None),
    "normalize_gender": (cl.normalize_gender_job, cl.NORMALIZE_GENDER_SQL, None),
    "normalize_country": (cl.normalize_country_job, cl.NORMALIZE_COUNTRY_SQL, None),
    "clean_users": (cl.clean_users_job, cl.CLEAN_USERS_SQL, None),
    "null_empty_details": (cl.null_empty_details_job, cl.NULL_EMPTY_DETAILS_SQL, None),
    "filter_blocked_ips": (cl.filter_blocked_ips_job, cl.FILTER_BLOCKED_IPS_SQL, None),
    "filter_private_networks": (cl.filter_private_networks_job, cl.FILTER_PRIVATE_NETWORKS_SQL, None),
    "flatten_details": (cl.flatten_details_job, cl.FLATTEN_DETAILS_SQL, None),
    "parse_prices": (cl.parse_prices_job, cl.PARSE_PRICES_SQL, None),
    "repair_prices": (cl.repair_prices_job, cl.REPAIR_PRICES_SQL, None),
    "clean_transactions": (cl.clean_transactions_job, cl.CLEAN_TRANSACTIONS_SQL, None),
    "flag_crawlers": (cl.flag_crawlers_job, cl.FLAG_CRAWLERS_SQL, None),
    "flag_crawlers_contains": (cl.flag_crawlers_contains_job, cl.FLAG_CRAWLERS_CONTAINS_SQL, None),
    "scan_documents": (cl.scan_documents_job, cl.SCAN_DOCUMENTS_SQL, None),
    "enforce_contract": (cl.enforce_contract_job, cl.ENFORCE_CONTRACT_SQL, None),
    "contract_rejects": (cl.contract_rejects_job, cl.CONTRACT_REJECTS_SQL, None),
    "current_sources": (cl.current_sources_job, cl.CURRENT_SOURCES_SQL, None),
    "latest_user_profile": (cl.latest_user_profile_job, cl.LATEST_USER_PROFILE_SQL, None),
    "latest_product_record": (cl.latest_product_record_job, cl.LATEST_PRODUCT_RECORD_SQL, None),
    "action_funnel": (rp.action_funnel_job, rp.ACTION_FUNNEL_SQL, None),
    "session_stats": (rp.session_stats_job, rp.SESSION_STATS_SQL, None),
    "repeat_purchasers": (rp.repeat_purchasers_job, rp.REPEAT_PURCHASERS_SQL, None),
    "source_attribution": (rp.source_attribution_job, rp.SOURCE_ATTRIBUTION_SQL, None),
    "catalogue_price_history": (rp.catalogue_price_history_job, rp.CATALOGUE_PRICE_HISTORY_SQL, None),
    "price_repair_audit": (rp.price_repair_audit_job, rp.PRICE_REPAIR_AUDIT_SQL, None),
    "product_price_drift": (rp.product_price_drift_job, rp.PRODUCT_PRICE_DRIFT_SQL, None),
    "traffic_metrics": (rp.traffic_metrics_job, rp.TRAFFIC_METRICS_SQL, None),
    "product_stats": (rp.product_stats_job, rp.PRODUCT_STATS_SQL, None),
    "view_stats": (rp.view_stats_job, rp.VIEW_STATS_SQL, None),
    "view_stats_excluding_crawlers": (rp.view_stats_excluding_crawlers_job, rp.VIEW_STATS_EXCLUDING_CRAWLERS_SQL,
                                      None),
    "ingest_users": (ing.ingest_users_job, ing.INGEST_USERS_SQL, None),
    "ingest_transactions": (ing.ingest_transactions_job, ing.INGEST_TRANSACTIONS_SQL, None),
    "ingest_products": (ing.ingest_products_job, ing.INGEST_PRODUCTS_SQL, None),
    "ingest_sources": (ing.ingest_sources_job, ing.INGEST_SOURCES_SQL, None),
    "stage_csv": (ing.stage_csv_job, ing.STAGE_CSV_SQL, None),
    "load_csv": (ing.load_csv_job, ing.LOAD_CSV_SQL, None),
    "publish_zone": (ing.publish_zone_job, ing.PUBLISH_ZONE_SQL, None),
    "load_users": (ld.load_users_job, ld.LOAD_USERS_SQL, None),
    "load_transactions": (ld.load_transactions_job, ld.LOAD_TRANSACTIONS_SQL, None),
    "append_table": (ld.append_table_job, ld.APPEND_TABLE_SQL, None),
    "replace_batch": (ld.replace_batch_job, ld.REPLACE_BATCH_SQL, None),
    "backfill_adjacent_windows": (ld.backfill_adjacent_windows_job, ld.BACKFILL_ADJACENT_WINDOWS_SQL, None),
    "incremental_ingest_transactions": (inc.incremental_ingest_transactions_job, cl.CLEAN_TRANSACTIONS_SQL, None),
    "incremental_ingest_users": (inc.incremental_ingest_users_job, cl.CLEAN_USERS_SQL, None),
    "streaming_view_stats": (sr.streaming_view_stats_job, rp.VIEW_STATS_SQL, None),
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    job, sql, columns = CASES[name]
    got = rows_of(job(spark, sf001), columns)
    assert got == sql_rows(con, sql, columns)


@pytest.mark.parametrize("approx_job,exact_sql,keys", [
    (rp.view_stats_approx_job, rp.VIEW_STATS_SQL, ["stamp"]),
    (rp.view_stats_from_sketches_job, rp.VIEW_STATS_SQL, ["stamp"]),
    (rp.product_stats_approx_job, rp.PRODUCT_STATS_SQL, ["main", "category", "product_type"]),
])
def test_approx_reports_within_five_percent(spark, sf001, con, approx_job, exact_sql, keys):
    got = {tuple(r[k] for k in keys): r for r in approx_job(spark, sf001).collect()}
    rel = con.sql(exact_sql)
    exact = {tuple(r[rel.columns.index(k)] for k in keys): dict(zip(rel.columns, r)) for r in rel.fetchall()}
    assert got.keys() == exact.keys()
    for key, row in got.items():
        want = exact[key]
        assert row["page_views"] == want["page_views"]
        for metric in ("access_cnts", "access_users"):
            assert abs(row[metric] - want[metric]) <= 0.05 * want[metric]
        if row["access_users"]:
            assert row["pv_per_user"] == pytest.approx(row["page_views"] / row["access_users"])


READ_ONLY = [name for name in sorted(CASES) if CASES[name][0].__module__.endswith(("plans.cleaning", "plans.reports"))
             and name not in ("view_stats_from_sketches",)]


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.mark.parametrize("name", READ_ONLY)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql, columns = CASES[name]
    assert rows_of(job(spark, odd_dir), columns) == sql_rows(duck(odd_dir), sql, columns)
