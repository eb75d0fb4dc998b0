import random
from itertools import combinations

import pytest

from basketflow.llm import decontamination as dc


def test_two_replaced_words_of_13_leave_a_seed():
    for gone in combinations(range(dc.STRETCH), 2):
        assert any(not {at + i for i, c in enumerate(mask) if c == "1"} & set(gone)
                   for mask in dc.MASKS for at in range(dc.STRETCH - len(mask) + 1))


@pytest.mark.parametrize("n", range(1, dc.STRETCH + 1))
def test_every_allowed_replacement_is_found(n):
    words = [f"term{i}" for i in range(n)]
    index = dc.SeedIndex([" ".join(words).encode()])
    allowed = n // 5
    for gone in combinations(range(n), allowed):
        text = " ".join(["before", *("new" if i in gone else w for i, w in enumerate(words)), "after"])
        assert index.leaks(text.encode()) == [(0, 1, n - allowed)], gone


@pytest.fixture()
def benchmark(spark):
    rng = random.Random(1)
    items = [" ".join(f"term{rng.randrange(500)}" for _ in range(n)) for n in (40, 25, 13, 7, 5, 3)]
    return spark.createDataFrame([*enumerate(items), (None, None), (8, ""), (0, items[0])], "item_id long, text string")


def test_planted_items_are_found(spark, benchmark, odd_docs):
    items = [r["text"] for r in benchmark.limit(6).collect()]
    words = items[0].split()
    swapped = " ".join("new" if i % 9 == 4 else w for i, w in enumerate(words))
    half = " ".join("new" if i % 2 else w for i, w in enumerate(words))
    docs = [(1000 + i, f"Before it, {t.upper()}! And after.") for i, t in enumerate([*items, swapped, " ".join(words[5:20]), half, " ".join(words[:9])])]
    docs = spark.createDataFrame(docs, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    found = {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark).collect()}
    assert found == {(1000 + i, i) for i in range(6)} | {(1006, 0), (1007, 0)}
    assert docs.count() - dc.drop_leaked(docs, benchmark).count() == 8


def test_blocks_change_nothing(odd_docs, benchmark, monkeypatch):
    docs = odd_docs.select("doc_id", "text").union(benchmark)
    whole = sorted(map(str, dc.find_leaks(docs, benchmark).collect()))
    monkeypatch.setattr(dc, "BLOCK_WORDS", 20)
    assert sorted(map(str, dc.find_leaks(docs, benchmark).collect())) == whole


def test_empty_tables(odd_docs, no_docs, benchmark):
    assert dc.find_leaks(no_docs, benchmark).count() == dc.find_leaks(odd_docs, benchmark.where("false")).count() == 0
    assert dc.drop_leaked(odd_docs, benchmark.where("false")).count() == odd_docs.count()
