"""Staging, loading and warehouse behaviour on rows built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketflow.operators import contracts
from basketflow.plans.load import load_batch, new_warehouse, table_schema
from basketflow.schemas import STRICT_TRANSACTION_CONTRACT, USER_CONTRACT, TableContract
from basketflow.sources import staging
from basketflow.sources.warehouse import Warehouse

# Invented profile rows with awkward text: a quoted newline, a doubled quote, a comma,
# surrounding spaces, a CRLF, empty text and NULLs.
ODD_USERS = [
    ("u1", 'a "quoted" name', "F", 30, "China, mainland", True, False,
     dt.datetime(2020, 1, 1, 1, 2, 3, 456789), dt.datetime(2024, 3, 5)),
    ("u2", "line one\nline two", "M", 41, "  spaced  ", False, True,
     dt.datetime(2021, 5, 6), dt.datetime(2024, 3, 6, 12, 0, 0, 1)),
    ("u3", "", None, None, "", None, None, None, None),
    ("u4", "crlf\r\nend", "M", 0, "Việt Nam", True, True, dt.datetime(2019, 1, 1), dt.datetime(2024, 3, 7)),
]


def _users(spark):
    return spark.createDataFrame(ODD_USERS, USER_CONTRACT.schema())


def test_csv_round_trip_keeps_text(spark, scratch):
    path, observed = staging.stage_csv(_users(spark), scratch, "user", "2024-03-11")
    assert observed.get["rows"] == 4
    back = {r["user_id"]: r for r in staging.load_csv(spark, path, USER_CONTRACT.schema()).collect()}
    for row in ODD_USERS:
        got = back[row[0]]
        for name, value in zip(USER_CONTRACT.names, row):
            expected = None if value == "" else value
            assert got[name] == expected, name


def test_csv_rerun_replaces_batch(spark, scratch):
    staging.stage_csv(_users(spark), scratch, "user", "2024-03-11")
    path, _ = staging.stage_csv(_users(spark).limit(1), scratch, "user", "2024-03-11")
    assert staging.load_csv(spark, path, USER_CONTRACT.schema()).count() == 1


def test_header_only_batch_reads_typed_and_empty(spark, scratch):
    path, _ = staging.stage_csv(_users(spark).where("false"), scratch, "user", "2024-03-11")
    back = staging.load_csv(spark, path, USER_CONTRACT.stored_schema())
    assert back.count() == 0 and back.schema == USER_CONTRACT.stored_schema()


def test_unparseable_cells_become_null(spark, scratch):
    folder = os.path.join(scratch, "user", "2024-03-11")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("user_id,email,gender,age,country,credit_card,membership,register_date,last_updated\n")
        f.write("u1,e,F,forty,China,TRUE,False,2020-01-01 00:00:00.000000,2024-03-05 00:00:00.000000\n")
        f.write("u2,e,M,42.0,China,yes?,true,2020-01-01 00:00:00.000000,2024-03-05 00:00:00.000000\n")
    rows = {r["user_id"]: r for r in staging.load_csv(spark, folder, USER_CONTRACT.stored_schema()).collect()}
    assert rows["u1"]["age"] is None and rows["u1"]["credit_card"] is True and rows["u1"]["membership"] is False
    assert rows["u2"]["age"] is None and rows["u2"]["credit_card"] is None


def test_load_appends_by_name_with_rejects(spark, scratch):
    warehouse = new_warehouse(spark, os.path.join(scratch, "run-x1"))
    batch = staging.as_stored_text(_users(spark))
    shuffled = batch.select(*reversed(batch.columns))
    accepted, rejected = load_batch(warehouse, shuffled, USER_CONTRACT, "2024-03-11")
    assert (accepted, rejected) == (3, 1)
    table = warehouse.table("user")
    assert table.columns == [f.name for f in table_schema(USER_CONTRACT).fields]
    assert {r["country"] for r in table.collect()} == {"China, mainland", "  spaced  ", "Việt Nam"}
    rejects = warehouse.table("user_rejects").collect()
    assert [r["reasons"] for r in rejects] == [["age", "country", "membership", "register_date", "last_updated"]]
    load_batch(warehouse, batch, USER_CONTRACT, "2024-03-11")
    assert warehouse.table("user").count() == 6


def test_replace_batches_touches_only_its_batch(spark, scratch):
    warehouse = new_warehouse(spark, os.path.join(scratch, "run-x2"))
    batch = staging.as_stored_text(_users(spark))
    load_batch(warehouse, batch, USER_CONTRACT, "2024-03-11", replace=True)
    load_batch(warehouse, batch, USER_CONTRACT, "2024-03-12", replace=True)
    load_batch(warehouse, batch, USER_CONTRACT, "2024-03-11", replace=True)
    counts = {r[0]: r[1] for r in warehouse.table("user").groupBy("batch_date").count().collect()}
    assert counts == {"2024-03-11": 3, "2024-03-12": 3}


def test_strict_contract_fails_and_writes_nothing(spark, scratch):
    rows = [("u1", "s", "l", "2024-03-01", "p1", "n", "m", "c", "t"),
            ("u2", "s", "l", "2024-03-01", "p2", "n", None, "c", "t")]
    df = spark.createDataFrame(rows, "user_id string, short_term string, long_term string, access_day string, "
                                     "product_id string, product_name string, main string, category string, "
                                     "product_type string").withColumn("last_updated", F.current_timestamp())
    out = os.path.join(scratch, "strict")
    guarded = contracts.require_contract(df, STRICT_TRANSACTION_CONTRACT)
    with pytest.raises(Exception, match="main"):
        guarded.write.parquet(out)
    assert not os.path.exists(out) or not [f for f in os.listdir(out) if f.endswith(".parquet")]
    ok = contracts.require_contract(df.where("main is not null"), STRICT_TRANSACTION_CONTRACT)
    assert ok.count() == 1


def test_warehouse_rejects_bad_names(spark, scratch):
    with pytest.raises(ValueError):
        Warehouse(spark, "bad name", scratch)
    warehouse = new_warehouse(spark, os.path.join(scratch, "run-x3"))
    with pytest.raises(ValueError):
        warehouse.qualified("x; drop")
    with pytest.raises(AnalysisException):
        warehouse.table("absent").count()


def test_parquet_staging_round_trip(spark, scratch):
    path, observed = staging.stage_batch(_users(spark), scratch, "user", "2024-03-11", "parquet")
    assert observed.get["rows"] == 4
    back = staging.read_staged(spark, scratch, "user", "2024-03-11", USER_CONTRACT.schema(), "parquet")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_USERS, key=str)


def test_parquet_and_csv_loads_agree(spark, sf001, scratch):
    from basketflow.plans.load import ingest_and_load
    counts = {}
    for fmt in ("csv", "parquet"):
        run = os.path.join(scratch, f"run-{fmt}")
        warehouse = new_warehouse(spark, run)
        counts[fmt] = ingest_and_load(spark, sf001, run, warehouse, "transaction", "2024-03-10", fmt=fmt)
    assert counts["csv"] == counts["parquet"]


def test_ingest_stages_the_cleaned_window(spark, sf001, scratch):
    from basketflow.plans.ingest import extract, ingest_source, staged_batch
    path, rows = ingest_source(spark, sf001, scratch, "transaction", "2024-03-10")
    assert path.endswith("/transaction/2024-03-11")
    cleaned = extract(spark, sf001, "transaction", "2024-03-10")
    text = [f.name for f in cleaned.schema.fields if f.dataType.simpleString() == "string"]
    no_empty = cleaned.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in text else F.col(c)
                                for c in cleaned.columns])
    back = staged_batch(spark, scratch, "transaction", "2024-03-10")
    assert rows == cleaned.count()
    assert back.exceptAll(no_empty).count() == 0 and no_empty.exceptAll(back).count() == 0


def test_concurrent_batch_replacements_keep_other_batches(spark, scratch):
    from basketflow.plans import run_concurrently
    warehouse = new_warehouse(spark, os.path.join(scratch, "run-x4"))
    batch = staging.as_stored_text(_users(spark))
    for day in ("2024-03-11", "2024-03-12"):
        load_batch(warehouse, batch, USER_CONTRACT, day, replace=True)
    second = TableContract("user_copy", USER_CONTRACT.columns)
    for day in ("2024-03-11", "2024-03-12"):
        load_batch(warehouse, batch, second, day, replace=True)
    run_concurrently({
        name: (lambda c=contract: load_batch(warehouse, batch.limit(2), c, "2024-03-12", replace=True))
        for name, contract in (("a", USER_CONTRACT), ("b", second))
    })
    for table in ("user", "user_copy"):
        counts = {r[0]: r[1] for r in warehouse.table(table).groupBy("batch_date").count().collect()}
        assert counts["2024-03-11"] == 3 and counts["2024-03-12"] <= 2
