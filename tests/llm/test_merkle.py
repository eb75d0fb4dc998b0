import hashlib
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from basketflow.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fanout):
    """All levels, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i:i + fanout])) for i in range(0, len(below), fanout)])
    return levels


def plain_siblings(levels, i, fanout):
    found = ""
    for level in levels[:-1]:
        start = i - i % fanout
        found += "".join(node for j, node in enumerate(level[start:start + fanout], start) if j != i)
        i //= fanout
    return found


def leaves_of(spark, sizes):
    rows = [(lang, i, sha(f"{lang} {i}"), "x") for lang, size in sizes.items() for i in range(size)]
    return spark.createDataFrame(rows[::-1], "lang string, id long, leaf string, proof string")


@pytest.mark.parametrize("fanout, sizes", [(2, {None: 5, "": 1, "de": 70, "é": 2}), (3, {"en": 7, "a": 30}), (2, {None: 1})])
def test_equals_plain_trees(spark, monkeypatch, fanout, sizes):
    """Windows of at most 27 rows, so that large groups take several tables."""
    monkeypatch.setattr(merkle, "LEVELS", 3)
    proven = merkle.prove(leaves_of(spark, sizes), "lang", "id", fanout)
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([sha(f"{lang} {i}") for i in range(sizes[lang])], fanout) for lang in langs}
    crown = plain_tree([trees[lang][-1][0] for lang in langs], fanout)
    rows = proven.select("*", merkle.fold("leaf", "proof").alias("folded"), merkle.siblings("proof").alias("siblings")).collect()
    assert len(rows) == sum(sizes.values())
    for r in rows:
        assert r.root == r.folded == crown[-1][0] and r.subroot == trees[r.lang][-1][0]
        assert r.siblings == plain_siblings(trees[r.lang], r.id, fanout) + plain_siblings(crown, langs.index(r.lang), fanout)


def test_changed_rows_do_not_fold_to_the_root(spark):
    proven = merkle.prove(leaves_of(spark, {"en": 5, "de": 3}), "lang", "id")
    changed = F.sha2(F.concat("leaf", F.lit("!")), 256)
    assert proven.where(merkle.fold(changed, "proof") == F.col("root")).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("é", ""), ("", "é")], "a string, b string")
    got = [r[0] for r in rows.select(merkle.row_digest("a", "b")).collect()]
    assert got == [sha(t) for t in ("1:a2:bc", "2:ab1:c", "-1:-", "1:--", "2:é0:", "0:2:é")] and len(set(got)) == 6


def test_odd_rows_and_none(odd_docs, no_docs):
    """Null and repeated ids are leaves like any other; equal rows may stand in either order."""
    def proven(docs):
        return merkle.prove(docs.select("doc_id", "source", merkle.row_digest(*docs.columns).alias("leaf")), "source", "doc_id")
    rows = proven(odd_docs).withColumn("folded", merkle.fold("leaf", "proof")).collect()
    assert len(rows) == odd_docs.count() and all(r.folded == r.root for r in rows)
    again = proven(odd_docs.repartition(3)).first().root
    assert all(a.root == b.root == again for a, b in pairwise(rows)) and proven(no_docs).count() == 0
