"""Streaming jobs: files arrive in several deliveries; restarts lose and repeat nothing; results equal batch."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from basketflow.operators import cleaning
from basketflow.plans import reports as rp
from basketflow.schemas import TRANSACTION_DOC_SCHEMA, USER_CONTRACT
from basketflow.sources.documents import scan_documents
from basketflow.streaming import incremental as inc
from basketflow.streaming import reports as sr

from .sqlcheck import rows_of


def _land(spark, df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` inside the landing folder."""
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, name + ".parquet"))
    shutil.rmtree(tmp)


def _split(df, parts):
    bucket = F.abs(F.xxhash64("_id")) % parts
    return [df.where(bucket == i) for i in range(parts)]


def test_incremental_ingest_survives_restarts(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    raw = scan_documents(spark, sf001, "transaction")
    pieces = _split(raw, 3)
    run = str(tmp_path / "run")
    _land(spark, pieces[0], landing, "a")
    inc.incremental_ingest(spark, landing, TRANSACTION_DOC_SCHEMA, cleaning.clean_transactions, run)
    _land(spark, pieces[1], landing, "b")
    _land(spark, pieces[2], landing, "c")
    inc.incremental_ingest(spark, landing, TRANSACTION_DOC_SCHEMA, cleaning.clean_transactions, run,
                           max_files_per_trigger=1)
    inc.incremental_ingest(spark, landing, TRANSACTION_DOC_SCHEMA, cleaning.clean_transactions, run)
    sink = spark.read.parquet(f"{run}/sink")
    assert rows_of(sink) == rows_of(cleaning.clean_transactions(raw))


def test_incremental_users_equal_batch(spark, sf001):
    got = inc.incremental_ingest_users_job(spark, sf001)
    assert got.columns == USER_CONTRACT.names
    assert rows_of(got) == rows_of(cleaning.clean_users(scan_documents(spark, sf001, "user")))


def test_streaming_reports_equal_batch_after_restarts(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    raw = scan_documents(spark, sf001, "transaction")
    users = rp.warehouse_users(scan_documents(spark, sf001, "user"))
    pieces = _split(raw, 2)
    run = str(tmp_path / "run")

    def run_once():
        events = sr.checked_events(inc.read_file_stream(spark, landing, TRANSACTION_DOC_SCHEMA))
        sr.start_view_stats(events, f"{run}/views", f"{run}/views_ck").awaitTermination()
        events = sr.checked_events(inc.read_file_stream(spark, landing, TRANSACTION_DOC_SCHEMA))
        sr.start_conversion_stats(events, users, f"{run}/conv", f"{run}/conv_ck").awaitTermination()

    _land(spark, pieces[0], landing, "a")
    run_once()
    _land(spark, pieces[1], landing, "b")
    run_once()
    run_once()
    batch_tx = rp.warehouse_transactions(raw)
    assert rows_of(spark.read.parquet(f"{run}/views")) == rows_of(rp.view_stats(batch_tx))
    assert rows_of(spark.read.parquet(f"{run}/conv")) == rows_of(rp.conversion_stats(batch_tx, users))


def test_streaming_report_without_files_is_empty_and_typed(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    run = str(tmp_path / "run")
    events = sr.checked_events(inc.read_file_stream(spark, landing, TRANSACTION_DOC_SCHEMA))
    sr.start_view_stats(events, f"{run}/views", f"{run}/views_ck").awaitTermination()
    report = sr.read_report(spark, f"{run}/views", sr.VIEW_STATS_SCHEMA)
    assert report.count() == 0 and report.columns == ["stamp", "access_cnts", "access_users", "page_views",
                                                      "pv_per_user"]
