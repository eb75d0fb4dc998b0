import random

import numpy as np

from pyspark.sql import functions as F

from basketflow.llm import toxicity


def test_held_out_documents_and_sentences(spark, odd_docs, no_docs):
    # Made-up sentences; a document is toxic if one sentence has a bad word.
    rng, bad, rows = random.Random(5), ["vilethingy", "nastyword"], []
    for i in range(900):
        doc = [[f"common{rng.randrange(40)}" for _ in range(8)] for _ in range(6)]
        toxic = i % 5 == 0
        if toxic:
            doc[i // 5 % 6][3] = rng.choice(bad)
        rows.append((i, ". ".join(" ".join(s) for s in doc), int(toxic), i // 5 % 6))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, place int")
    scored = toxicity.score_toxicity(docs.where("doc_id >= 600"), docs.where("doc_id < 600")).join(docs, "doc_id").collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.98 * len(scored)
    assert all(r["offending"] == [r["place"]] for r in scored if r["toxic"] and r["predicted"])

    odd = toxicity.score_toxicity(odd_docs, docs)
    assert odd.count() == odd_docs.count() and odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert toxicity.score_toxicity(odd_docs, docs.where("false")).count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, docs).count() == 0


def test_length_alone_is_not_toxic(spark):
    # Made-up sentences; a document is toxic if it has the bad word, but for a few whose label nothing explains.
    rng = random.Random(6)

    def plain(n):
        return [" ".join(f"common{rng.randrange(40)}" for _ in range(8)) for _ in range(n)]

    rows = [(i, ". ".join(plain(6) + ["what a vilethingy"] * (i % 5 == 0)), int(i % 5 == 0 or i % 50 == 1)) for i in range(600)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    long = [plain(n) for n in (1_000, 10_000, 100_000)]
    texts = [". ".join(s) for s in long] + [". ".join([*s[:700], "what a vilethingy", *s[700:]]) for s in long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = sorted(toxicity.score_toxicity(docs, labelled).collect())
    assert [(r["predicted"], r["offending"]) for r in scored] == [(0, [])] * 3 + [(1, [700])] * 3


def test_worst_passage_equals_trying_all():
    rng = np.random.default_rng(3)
    for sizes in ([1, 29, 30, 31, 90], [200], [5, 0, 64]):
        doc_of = np.repeat(np.arange(len(sizes)), sizes)
        p = rng.random(len(doc_of)) ** 6 * 0.9
        clean, inside = toxicity.worst_passages(p, doc_of)
        for doc, size in enumerate(sizes):
            own = p[doc_of == doc]
            tried = [np.prod(1 - own[i:i + toxicity.PASSAGE]) for i in range(max(1, size - toxicity.PASSAGE + 1))]
            assert size == 0 or np.allclose(clean[doc_of == doc], min(tried))
            assert inside[doc_of == doc].sum() == min(size, toxicity.PASSAGE)


def test_held_out_labels_change_no_score(spark, sf0001, scratch):
    """Labels of the held-out quarter are turned round: no score moves."""
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels")}
    held_out = "crc32(CAST(doc_id AS string)) % 4 = 2"
    turned = tables["labels"].withColumn("toxic", F.expr(f"IF({held_out}, 1 - toxic, toxic)"))
    tables["documents"].write.parquet(f"{scratch}/documents.parquet")
    turned.write.parquet(f"{scratch}/labels.parquet")
    plain, changed = (sorted(toxicity.score_toxicity_job(spark, folder).collect()) for folder in (sf0001, scratch))
    assert plain == changed and len(plain) == tables["documents"].count()
    assert {r.doc_id for r in plain if r.held_out} == {r.doc_id for r in tables["documents"].where(held_out).collect()}
