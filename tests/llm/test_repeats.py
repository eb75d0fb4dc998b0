import hashlib

import numpy as np
import pyarrow as pa
import pytest

from basketflow.llm import repeats

LAST = 2**63


def plain_removal(docs):
    """For each (id, text): which bytes lie in a 50-byte string that starts in a smaller document too."""
    first = {}
    for i, text in docs:
        for a in range(len(text) - 49):
            first[text[a : a + 50]] = min(first.get(text[a : a + 50], LAST), i)
    for i, text in docs:
        gone = bytearray(len(text))
        for a in range(len(text) - 49):
            if first[text[a : a + 50]] < i:
                gone[a : a + 50] = b"\1" * 50
        yield bytes(c for c, g in zip(text, gone, strict=True) if not g), len([s for s in bytes(gone).split(b"\0") if s])


@pytest.mark.parametrize("wide", [repeats.WIDE, 1])
def test_removal_matches_brute_force(spark, odd_docs, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    shared = "a passage that several documents have, long enough to be found by its windows, and then some"
    # Edges around one passage, byte-shifted copies, text that repeats itself, and 49 and 50 shared bytes.
    texts = [f"{'x' * i}{i} {shared[i:]} {i}" for i in range(12)] + ["ab" * 200, "ba" * 150, shared[:49], shared[:50], "é" * 60]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = [(LAST - 1 if r["doc_id"] is None else r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    want = [(i, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest())
            for (i, t), (kept, spans) in zip(rows, plain_removal(rows), strict=True)]
    got = [(LAST - 1 if r["row"]["doc_id"] is None else r["row"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], r["kept"])
           for r in repeats.remove_repeats(docs, keep_text=False).collect()]
    assert sorted(got) == sorted(want)


def test_equal_windows_have_equal_classes():
    texts = [b"abcdefgh" * 10, b"", b"x" * 49, b"__" + b"abcdefgh" * 7, b"\0" * 60]
    text, at, group = repeats.equal_windows(texts)
    seen = {}
    for t, a, g in zip(text, at, group, strict=True):
        assert seen.setdefault(int(g), texts[t][a : a + 50]) == texts[t][a : a + 50]
    assert len(seen) == len({t[a : a + 50] for t in texts for a in range(len(t) - 49)})


def test_texts_are_replaced_in_place(odd_docs, no_docs):
    left = repeats.drop_repeats(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    assert repeats.drop_repeats(no_docs).count() == 0


def test_rows_without_id_get_their_own_marks_only(spark, monkeypatch):
    def counting(keep_text):
        def count(batches):
            for batch in batches:
                n = pa.array([len(marks or []) for marks in batch["marks"].to_pylist()], pa.int64())
                yield pa.record_batch([batch["row"], n, n, n, pa.nulls(len(n), pa.string())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

        return count

    texts = [" ".join(f"word{i * j}" for j in range(1, 30)) for i in range(40)]
    rows = [*enumerate(texts), *((None, text) for text in texts + texts[:1] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r["kept"] == "" for r in repeats.remove_repeats(docs).collect() if r["row"]["doc_id"] is None)
    monkeypatch.setattr(repeats, "_apply", counting)
    counts = [r["n_removed"] for r in repeats.remove_repeats(docs).collect() if r["row"]["doc_id"] is None]
    assert 0 < min(counts) and max(counts) < max(map(len, texts))


def test_more_text_makes_more_groups_not_larger_ones(spark, monkeypatch):
    dealt, cut = [], repeats._cut
    monkeypatch.setattr(repeats, "_cut", lambda parts: dealt.append(parts) or cut(parts))
    monkeypatch.setattr(repeats, "GROUP", 1000, raising=False)
    texts = [" ".join(f"word{i * j}" for j in range(1, 30)) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts + texts)], "doc_id long, text string")
    left = {r["row"]["doc_id"]: r["kept"] for r in repeats.remove_repeats(docs).collect()}
    assert all(left[i + len(texts)] == "" for i in range(len(texts)))
    assert dealt[0] >= 2 * sum(map(len, texts)) // 1000 > 8


def test_window_classes_take_few_passes(monkeypatch):
    passes, cumsum = [], np.cumsum
    monkeypatch.setattr(np, "cumsum", lambda *args, **kwargs: passes.append(1) or cumsum(*args, **kwargs))
    shared = bytes(range(65, 115))
    _, _, group = repeats.equal_windows([shared, b"_" + shared, shared[:49] + b"_", b"_" + shared[1:]])
    assert [int((group == g).sum()) for g in group] == [2, 1, 2, 1, 1]
    assert len(passes) < 20
