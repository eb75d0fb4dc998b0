"""Customer scores, purchase forecasts and erased accounts."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from basketflow.operators import customers
from basketflow.plans import customers as cu
from basketflow.plans import erasure
from basketflow.plans import reports as rp
from basketflow.plans.load import load_rows, new_warehouse, table_schema
from basketflow.schemas import TRANSACTION_CONTRACT, USER_CONTRACT

from .sqlcheck import rows_of


@pytest.mark.parametrize("n", [0, 1, 4, 400])
def test_scores_equal_counting_lesser_values(spark, n):
    rng = random.Random(n)
    values = [rng.choice([0.0, 0.0, -3.5, round(rng.expovariate(0.01), 2)]) for _ in range(n)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for parts in (2, 100):
        got = rows.select("v", customers.score_in_fifths(rows, F.col("v"), parts)).collect()
        assert Counter(map(tuple, got)) == Counter((v, 1 + 5 * sum(w < v for w in values) // n) for v in values)


def test_value_scores_of_the_exports(spark, sf0001):
    bought = {}
    for r in rp.distinct_purchases(spark, sf0001).collect():
        if r.access_day <= "2024-03-31":
            bought.setdefault(r.user_id, []).append((r.access_day, (r.special_price or 0) * (r.quantity or 0)))
    want = {user: ((dt.date(2024, 3, 31) - dt.date.fromisoformat(max(rows)[0])).days, len(rows)) for user, rows in bought.items()}
    got = cu.customer_value_scores_job(spark, sf0001).collect()
    assert {r.user_id: (r.recency_days, r.purchases) for r in got} == want and len(got) == len(want)
    assert all(r.revenue == pytest.approx(sum(paid for _, paid in bought[r.user_id]), abs=0.006) for r in got)
    assert all(r.recency_score == 1 + 5 * sum(o.recency_days > r.recency_days for o in got) // len(got) for r in got)


def test_forecast_learns_from_history_alone(spark):
    """Made-up events: some accounts purchase every week, the others only look."""
    rows = [(f"u{i}", str(dt.date(2024, 1, 1) + dt.timedelta(days=7 * week + i % 7)), "purchase" if i % 3 == 0 else "view")
            for i in range(60) for week in range(12)]
    events = spark.createDataFrame([*rows, ("late", "2024-03-05", "purchase"), ("bad", "2024-1-5", "view")], "user_id string, access_day string, action string")
    events.observe(Observation("events"), F.count("user_id").alias("rows")).collect()  # training must work in such a session too
    day = dt.date(2024, 3, 1)
    scored = {r.user_id: (r.score, r.purchased) for r in cu.score_accounts(cu.train_propensity(events, day), cu.with_outcome(events, day)).collect()}
    assert set(scored) == {f"u{i}" for i in range(60)}
    assert min(s for s, bought in scored.values() if bought) > max(s for s, bought in scored.values() if not bought)
    past = events.where("access_day < '2024-03-01'")
    again = cu.score_accounts(cu.train_propensity(past, day), cu.with_outcome(past, day)).collect()
    assert {r.user_id: r.score for r in again} == {user: score for user, (score, _) in scored.items()}


def test_forecast_beats_chance(spark, sf001):
    rows = cu.purchase_propensity_job(spark, sf001).collect()
    bought, others = ([r.score for r in rows if r.purchased == side] for side in (True, False))
    assert bought and others and all(0 <= r.score <= 1 for r in rows)
    wins = sum((a > b) + (a == b) / 2 for a in bought for b in others)
    assert wins > 0.53 * len(bought) * len(others)


@pytest.fixture()
def warehouse(spark, scratch):
    """Made-up rows in four tables: awkward ids, repeated rows, rejected ones, and some without a batch."""
    warehouse = new_warehouse(spark, os.path.join(scratch, "run"))
    users = ["a", "A", "a ", "b", None, "", "c"]
    for contract in (TRANSACTION_CONTRACT, USER_CONTRACT):
        given = {"age": 30, "membership": True, "country": "x", "register_date": "2024-01-01 00:00:00.000000", "short_term": "x", "long_term": "x", "access_day": "x"}
        blank = {name: given.get(name) for name in table_schema(contract).names}
        for load in range(2):
            rows = [blank | {"user_id": user, "last_updated": "2024-03-01 00:00:00.000000" if i % 3 else None,
                             "batch_date": None if i % 4 == 0 else f"2024-03-0{i % 4}"} for i in range(12) for user in users]
            load_rows(warehouse, spark.createDataFrame(rows, table_schema(contract)), contract, f"{contract.name}-{load}")
    return warehouse


def _tables(warehouse):
    return {t: rows_of(warehouse.table(t)) for t in ("transaction", "transaction_rejects", "user", "user_rejects")}


def test_erased_accounts_are_gone_and_all_else_stays(spark, scratch, warehouse, monkeypatch):
    before, number = _tables(warehouse), iter(range(9))
    assert all(before.values())
    at = {t: warehouse.table(t).columns.index("user_id") for t in before}
    want = {t: [r for r in rows if r[at[t]] not in ("a", "b")] for t, rows in before.items()}

    def erase(*accounts):
        return {(r.table, r.user_id): r.rows for r in erasure.erase_accounts(warehouse, list(accounts), f"{scratch}/report-{next(number)}").collect()}

    with monkeypatch.context() as patch:
        patch.setattr("basketflow.sources.warehouse.run_concurrently", lambda tasks: [list(tasks.values())[0](), 1 / 0])
        with pytest.raises(ZeroDivisionError):
            erase("a")
    assert _tables(warehouse) == before
    removed = erase("a", "nobody") | erase("b")
    assert _tables(warehouse) == want
    assert removed == Counter((t, r[at[t]]) for t, rows in before.items() for r in rows if r[at[t]] in ("a", "b"))
    assert erase("a", "b") == {} and _tables(warehouse) == want
    assert warehouse.replaced_rows("user").where("user_id = 'a'").count() > 0


def test_rows_that_arrive_during_an_erasure_stay(spark, scratch, warehouse, monkeypatch):
    late = warehouse.table("user").where("user_id = 'c'").limit(1).collect()
    load, before = warehouse.load, warehouse.table("user").where("user_id = 'c'").count()

    def load_after_another(*args):
        monkeypatch.setattr(warehouse, "load", load)
        load_rows(warehouse, spark.createDataFrame(late, table_schema(USER_CONTRACT)), USER_CONTRACT, "late")
        return load(*args)

    monkeypatch.setattr(warehouse, "load", load_after_another)
    erasure.erase_accounts(warehouse, ["a"], f"{scratch}/report")
    assert warehouse.table("user").where("user_id = 'c'").count() == before + 1


def test_erasure_job_keeps_all_other_events(spark, sf0001):
    kept = erasure.erase_accounts_job(spark, sf0001)
    want = rp.warehouse_transactions(rp.raw_transactions(spark, sf0001)).where("user_id NOT IN ('u9000000001', 'u0000000001')")
    assert rows_of(kept, ["user_id", "short_term", "ip", "special_price"]) == rows_of(want, ["user_id", "short_term", "ip", "special_price"])
