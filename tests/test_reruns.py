"""Reruns leave no old row; strict loads can't be bypassed; stored times don't depend on the session."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketflow.functions import details, timeutil
from basketflow.operators import contracts
from basketflow.plans import ingest
from basketflow.plans.load import backfill, load_batch, new_warehouse
from basketflow.schemas import STRICT_TRANSACTION_CONTRACT, TRANSACTION_DOC_SCHEMA, USER_CONTRACT
from basketflow.sources import staging


def _users(spark, ids):
    rows = [(i, 30, True, True, "China", "f", "e", "2024-01-01 00:00:00.000000", "2024-01-01 00:00:00.000000") for i in ids]
    names = "user_id string, age long, credit_card boolean, membership boolean, country string, gender string, email string, register_date string, last_updated string"
    return spark.createDataFrame(rows, names).select([f.name for f in USER_CONTRACT.stored_schema().fields])


@pytest.mark.parametrize("again", [["good2"], [None], []])
def test_a_rerun_leaves_no_old_row(spark, scratch, again):
    warehouse = new_warehouse(spark, os.path.join(scratch, "run-rerun"))
    for day in ("2024-03-11", "2024-03-12"):
        load_batch(warehouse, _users(spark, ["good1", None]), USER_CONTRACT, day, replace=True)
    load_batch(warehouse, _users(spark, again), USER_CONTRACT, "2024-03-12", replace=True)
    for table, want in (("user", [i for i in again if i]), ("user_rejects", [i for i in again if not i])):
        rows = warehouse.table(table)
        assert [r["user_id"] for r in rows.where("batch_date = '2024-03-12'").collect()] == want
        assert rows.where("batch_date = '2024-03-11'").count() == 1


def test_an_empty_zone_rerun_clears_its_batch_only(spark, scratch):
    for day, ids in (("2024-03-11", ["a"]), ("2024-03-12", ["b"]), ("2024-03-12", [])):
        path = staging.publish_zone(_users(spark, ids), scratch, "user", day)
    assert [(r["user_id"], str(r["batch_date"])) for r in spark.read.parquet(path).collect()] == [("a", "2024-03-11")]


def test_backfill_replaces_days_without_rows(spark, scratch):
    def events(days):
        names = [f.name for f in TRANSACTION_DOC_SCHEMA.fields]
        rows = [{n: "x" for n in names} | {"last_updated": dt.datetime(2024, 3, d, 23, 59), "details": None} for d in days]
        folder = os.path.join(scratch, f"export-{len(days)}")
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TRANSACTION_DOC_SCHEMA).write.parquet(f"{folder}/transaction_docs.parquet")
        return folder

    warehouse = new_warehouse(spark, os.path.join(scratch, "run-backfill"))
    backfill(spark, events([1, 2, 3]), warehouse, "2024-03-01", "2024-03-03", scratch)
    backfill(spark, events([1]), warehouse, "2024-03-01", "2024-03-02", scratch)
    assert sorted(r["batch_date"] for r in warehouse.table("transaction").collect()) == ["2024-03-02", "2024-03-04"]


def test_strict_contract_holds_under_later_steps(spark, scratch):
    names = [f.name for f in STRICT_TRANSACTION_CONTRACT.stored_schema().fields]
    good = {f.name: "m" if f.dataType.simpleString() == "string" else 1 for f in STRICT_TRANSACTION_CONTRACT.stored_schema().fields}
    rows = [good, good | {"main": None}]
    path = os.path.join(scratch, "strict")
    spark.createDataFrame([tuple(r[n] if "price" not in n else 1.0 for n in names) for r in rows], STRICT_TRANSACTION_CONTRACT.stored_schema()).write.parquet(path)
    guarded = contracts.require_contract(spark.read.parquet(path), STRICT_TRANSACTION_CONTRACT)
    other = spark.createDataFrame([("m",)], "main string")
    for later in (guarded.where("main IS NOT NULL"), guarded.where("main = 'm'"), guarded.join(other, "main"), guarded.groupBy().count()):
        with pytest.raises(Exception, match="contract violation"):
            later.collect()


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Paris", "UTC"])
def test_stored_times_keep_their_instant_in_any_zone(spark, zone):
    # Clocks went forward on 10 March 2024 in New York and on 31 March in Paris.
    times = [dt.datetime(2024, 3, 10, 2, 30, 0, 5), dt.datetime(2024, 3, 31, 2, 30), dt.datetime(2024, 3, 31, 23, 59, 59, 120000)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        text = timeutil.timestamp_text(F.col("t"))
        rows = df.select("t", text.alias("text"), timeutil.text_timestamp(text).alias("back"), timeutil.next_day(F.col("t")).alias("day")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["text"] for r in rows] == [t.strftime("%Y-%m-%d %H:%M:%S.%f") for t in times]
    assert all(r["back"] == r["t"] for r in rows) and [r["day"] for r in rows] == ["2024-03-11", "2024-04-01", "2024-04-01"]


def test_text_that_is_no_json_object_gives_null(spark):
    texts = ['{"product_id":"p1"}', " {\"product_id\" : \"p1\"}\n", "{'product_id':'p1'}", '{"product_id":"p1"} junk', '{"product_id":"p1"} {}', "[]", "", "1", None, '{"product_id":',
             '{"product_id":"p1"}} junk', '{"product_id":"p1"}, "x":1', '{"product_id":"p1"}, {}', '{"product_id":"p1"}] junk', '{"product_id":"p1"},{"|seal":1}] junk',
             '{"product_id":"p1"},', '[{"product_id":"p1"}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, details string")
    got = df.select("i", details.text_field(details.parse_fields(F.col("details")), "product_id").alias("p")).orderBy("i").collect()
    assert [r["p"] for r in got] == ["p1", "p1"] + [None] * (len(texts) - 2)


def test_price_reports_parse_each_document_once(spark, sf0001):
    from basketflow.plans import reports as rp
    for job in (rp.price_repair_audit_job, rp.product_price_drift_job):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.split("\n") if "Filter" in line and "from_json" in line]


def test_added_sources_are_staged_unchanged(spark, scratch):
    rows = [(1, dt.datetime(2024, 1, 9), ""), (2, dt.datetime(2024, 1, 16), "x"), (3, None, "x"), (1, dt.datetime(2024, 1, 15, 23, 59), None)]
    spark.createDataFrame(rows, "id int, ts timestamp_ntz, props string").write.parquet(f"{scratch}/visits.parquet")
    spark.createDataFrame([("1", "sources", ["website", "absent"], 1)], "_id string, name string, sources array<string>, seq long").write.parquet(
        f"{scratch}/source_configs.parquet")
    added = {"website": ingest.PassThrough("visits", "ts")}
    for _ in range(2):
        report = ingest.ingest_sources(spark, scratch, f"{scratch}/staging", "2024-01-15", added=added)
        assert sorted(map(tuple, report.collect())) == [("absent", "2024-01-16", 0), ("website", "2024-01-16", 2)]
    staged = spark.read.parquet(f"{scratch}/staging/website/2024-01-16")
    assert sorted(map(tuple, staged.collect()), key=str) == sorted((rows[0], rows[3]), key=str)
