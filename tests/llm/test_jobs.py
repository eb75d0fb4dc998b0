"""Jobs over whole tables, and the pipeline from raw documents to a training mix."""

import pytest

import corpus_pipeline
from basketflow.llm import decontamination, licenses, mixing, quality, repeats, simhash


@pytest.mark.parametrize("job", [
    simhash.near_duplicates_job, repeats.remove_repeats_job, mixing.mix_sources_job, quality.score_quality_job, licenses.scan_licenses_job])
def test_one_row_per_document(spark, sf0001, job):
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, sf0001).select("doc_id").collect()) == ids


def test_pipeline_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    mix = corpus_pipeline.run(spark, sf0001)
    assert set(docs.columns) <= set(mix.columns)
    assert 0 < mix.select("doc_id").distinct().count() < docs.count()
    assert mix.join(docs, "doc_id", "left_anti").count() == 0
    assert decontamination.find_leaks(mix, spark.read.parquet(f"{sf0001}/benchmark.parquet")).count() == 0


def test_pipeline_stages_on_odd_rows(spark, odd_docs, no_docs, sf0001):
    """Null texts, repeated rows and extra columns pass through every stage; no rows stay no rows."""
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, sf0001)
            assert kept.columns == docs.columns and kept.count() <= 2 * docs.count()
