import base64
import hashlib
import random

import pytest

from basketflow.llm import warc
from basketflow.workdirs import new_run_dir

PAGES = "page_id long, url string, html string, digest string"


@pytest.fixture()
def pages(spark):
    htmls = ["<p>one</p>", "<p>one</p>", "", None, "line\r\n\r\nWARC/1.1\r\n\r\nline", "größe " * 5000, "<p>one</p>", "z"]
    urls = ["http://www.b.example/x", "https://a.example/y?q=1", None, "http://a.example:80/\r\nx", "", "http://b.example/x", "mailto:x", "//c.example"]
    rows = [(i, u, h, None) for i, (u, h) in enumerate(zip(urls, htmls, strict=True))] + [(None, None, "<p>one</p>", None), (0, urls[0], htmls[0], None)]
    return spark.createDataFrame(rows, PAGES)


def test_round_trip(spark, pages):
    path = new_run_dir(spark, "warc-test")
    warc.write_archives(pages.repartition(3), path)
    got = warc.capture_histories(warc.read_archives(spark, path)).collect()
    firsts, want = {}, []
    for r in pages.collect():
        if r["page_id"] is not None:
            firsts[r["html"] or ""] = min(r["page_id"], firsts.get(r["html"] or "", 99))
    for r in pages.collect():
        data, first = (r["html"] or "").encode(), firsts[r["html"] or ""]
        own = r["page_id"] == first
        want.append((str(r["page_id"]), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if own else "revisit", str(None if own else first)))
    assert sorted((str(r["record_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], str(r["refers_to"])) for r in got) == sorted(want)
    keys = [(r["url_key"] or "", r["captured_at"], r["record_id"] or "") for r in got]
    assert keys == sorted(keys)


def test_no_pages(spark, pages):
    path = new_run_dir(spark, "warc-test")
    warc.write_archives(pages.where("false"), path)
    assert warc.capture_histories(warc.read_archives(spark, path)).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for n in range(12):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(9))) for _ in range(n)]
        assert list(warc.LoserTree([iter(run) for run in runs])) == sorted(sum(runs, []))
