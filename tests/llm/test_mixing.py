import pytest

from basketflow.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Deals the total by weight, caps, and deals the excess again until no source is above its cap."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, done = sum(sizes.values()) * share, {}
    while True:
        open_ = [s for s in sizes if s not in done]
        level = left / max(1, sum(weight[s] for s in open_))
        over = [s for s in open_ if weight[s] * level > sizes[s] * most]
        if not over:
            return done | {s: weight[s] * level for s in open_}
        done |= {s: sizes[s] * most for s in over}
        left -= sum(sizes[s] * most for s in over)


def test_targets_match_dealing_by_hand(spark):
    sizes = {"a": 10, "b": 1000, "c": 300, "d": 0, "é": 70, None: 500}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix_follows_targets(spark):
    rows = [(i, f"s{min(i % 7, 3)}", "w " * (i * 37 % 211)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    drawn = mixing.draw_copies(docs).toPandas()
    assert len(drawn) == 3000 and (drawn["copies"] <= 2).all() and (drawn["taken"] == drawn["copies"] * drawn["size"]).all()
    sums = drawn.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (sums["taken"] / sums["target"]).between(0.98, 1.02).all()
    again = mixing.draw_copies(docs.repartition(5)).toPandas()
    assert dict(zip(drawn["doc_id"], drawn["copies"], strict=True)) == dict(zip(again["doc_id"], again["copies"], strict=True))


def test_odd_rows(odd_docs, no_docs):
    drawn = mixing.draw_copies(odd_docs)
    mixed = mixing.mix_sources(odd_docs)
    assert drawn.count() == odd_docs.count() and mixed.columns == odd_docs.columns
    assert mixed.count() == drawn.groupBy().sum("copies").first()[0]
    assert mixing.draw_copies(no_docs).count() == mixing.mix_sources(no_docs).count() == 0


def test_rows_that_differ_in_their_nulls_only(spark):
    """Every document taken twice: neither of two rows with swapped nulls stands in for the other."""
    rows = [(1, "one two", "s", None, "x", {"k": None}), (1, "one two", "s", "x", None, {"k": None}), (1, "one two", "s", "x", None, {"j": None})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, a string, b string, tags map<string, string>")
    mixed = [str(r) for r in mixing.mix_sources(docs, share=2.0).collect()]
    assert sorted(mixed) == sorted(2 * [str(r) for r in docs.collect()])
