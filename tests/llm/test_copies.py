import hashlib
import re
from collections import defaultdict

from basketflow.llm import copies


def plainly(rows):
    """(doc_id, keep_id, group_size, text_sha256) per row, by comparing with all others."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(((i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids), key=str)


def found(marked):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked.collect()), key=str)


def test_equals_plain_grouping(odd_docs):
    marked = copies.mark_copies(odd_docs)
    assert found(marked) == plainly([(r.doc_id, r.text) for r in odd_docs.collect()])
    kept = marked.where("kept")
    assert kept.count() == kept.select("text_sha256").distinct().count() == marked.select("text_sha256").distinct().count()
    assert marked.where("kept AND NOT doc_id <=> keep_id").count() == 0


def test_hot_text_and_many_pairs(spark):
    """With a summary of 16 digests, most groups go the other way and all come out alike."""
    rows = [(i, "the  same" if i % 3 == 0 else f"text {i // 2}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert found(copies.mark_copies(docs, tracked=16)) == plainly(rows)


def test_white_space_inside_words_and_around(spark):
    rows = [(1, " a\tb"), (2, " a  b"), (3, "a b"), (4, "a b"), (5, "\x0ba\r\nb"), (6, "A b")]
    keep = {r.doc_id: r.keep_id for r in copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert keep == {1: 1, 2: 1, 3: 3, 4: 4, 5: 1, 6: 6}


def test_drops_all_but_one_with_all_columns(odd_docs, no_docs):
    kept = copies.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 4, 6, 7, 8, 9]
    assert copies.drop_copies(no_docs).count() == 0


def test_whole_table(spark, sf0001):
    marked = copies.mark_copies_job(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found(marked) == plainly([(r.doc_id, r.text) for r in docs.collect()])
    assert "Python" not in marked._jdf.queryExecution().toString()
