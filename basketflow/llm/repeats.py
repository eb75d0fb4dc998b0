"""Passages that repeat across documents, found exactly and removed.

A byte is removed if it lies in a 50-byte string that also starts in a document
with a smaller id. Strings are judged on the texts as given.

1. In every 50-byte window the 20-byte string with the smallest hash is its anchor;
   neighbouring windows with one anchor form a segment. Equal windows have equal
   anchors, so only segments with the same anchor need to meet: hashes are shuffled,
   no text. Segments equal throughout are settled there by document id.
2. What is left are segments that agree around the anchor but not throughout: the
   edges of repeated passages. Their text (at most 80 bytes each) is put into suffix
   order. Breadth-first backward extension on the Burrows-Wheeler transform splits the
   suffixes by common prefixes of 1, 2, 3... bytes and stops at 50: suffixes still
   together start with the same window. Each step takes as many bytes at once as the
   prefixes have already, so six steps do.

Each task settles equal segments among its own texts before the shuffle, so a passage
that stands everywhere sends one row per task. Anchors with very many different
segments are dealt out by window. Null texts count as empty and null ids as the
largest; a hash of the text tells rows without id apart, so their removals never pile
up in one group. Every removal carries a hash of the bytes it is for, so rows that
share an id don't mix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table, stored
from basketflow.llm.words import utf8

WINDOW, ANCHOR, SIDE = 50, 20, 15
#: Windows hashed, bytes settled before the shuffle, and bytes put into suffix order at a time.
CHUNK, BATCH, SORTED = 1 << 20, 1 << 23, 1 << 18
#: Places and ranks below this fit into one number together with others.
PLACES = 1 << 21
#: Bytes of text, on average, whose segments meet in one group. A group is held in memory whole.
GROUP = 1 << 22
#: Texts whose marks are unpacked at a time: a text that repeats throughout has a mark for every 15 bytes or so.
TEXTS = 500
#: Different segments of one anchor beyond which they are dealt out by window.
WIDE = 8000
LAST_ID = 2**63 - 1
ODD = [np.uint64(xxhash.xxh64_intdigest(str(i)) | 1) for i in range(5)]
#: A segment: ``text`` is a hash of the whole text if it has no id, else 0; ``left`` and ``right`` are hashes of the bytes around the anchor, 0 if no window needs them.
SEGMENT = np.dtype([("anchor", "u8"), ("body", "u8"), ("left", "u2"), ("right", "u2"), ("doc", "i8"), ("text", "i8"), ("start", "u4"), ("windows", "u1"), ("settled", "u1")])
MARK = "doc long, text_hash long, start long, length int, body long, anchor long, wide boolean"


def _numbers(text: bytes) -> np.ndarray:
    """The eight bytes from every place of ``text`` as a number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def body_hash(part: bytes) -> int:
    """48 bits of a hash."""
    return xxhash.xxh64_intdigest(part) >> 16


def segments(text: bytes, doc: int, first: int = 0) -> list[np.ndarray]:
    """The segments of a text."""
    if len(text) < WINDOW:
        return []
    eight = _numbers(text)
    n = len(text) - ANCHOR + 1
    hashes = eight[:n] * ODD[0]
    for i, at in enumerate((8, 12), 1):
        hashes ^= hashes >> np.uint64(32)
        hashes += eight[at : at + n]
        hashes *= ODD[i]
    hashes ^= hashes >> np.uint64(29)

    # The smallest hash in ever wider windows. Its last bits give way to its place, so the leftmost of equal ones is taken.
    low = np.uint64(PLACES - 1)
    least, wide = hashes & ~low | np.arange(n, dtype=np.uint64), 1
    while wide < WINDOW - ANCHOR + 1:
        step = min(wide, WINDOW - ANCHOR + 1 - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    edges = np.flatnonzero(least[1:] != least[:-1]) + 1
    start, end = np.append(0, edges), np.append(edges, len(least))
    at = (least[start] & low).astype(np.int64)

    found = np.zeros(len(at), SEGMENT)
    found["anchor"], found["doc"], found["start"], found["windows"] = hashes[at], doc, start + first, end - start
    bodies = [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(start.tolist(), (end + WINDOW - 1).tolist(), strict=True)]
    found["body"] = np.array(bodies, np.uint64) >> np.uint64(16)
    for side, has, where in (("left", start <= at - SIDE, at - SIDE), ("right", end > at - SIDE + 1, at + ANCHOR)):
        where = where[has]
        found[side][has] = ((eight[where] * ODD[3] ^ eight[where + SIDE - 8] * ODD[4]) >> np.uint64(48)) | np.uint64(1)
    return [found]


def _settle(rows: np.ndarray) -> np.ndarray:
    """Brings equal segments together, and settles those that also stand in a smaller document."""
    rows = rows[np.argsort(rows["anchor"] + rows["body"] * ODD[0])]
    new = np.flatnonzero(np.append(True, (rows["body"][1:] != rows["body"][:-1]) | (rows["anchor"][1:] != rows["anchor"][:-1]))[: len(rows)])
    if len(rows):
        least = np.minimum.reduceat(rows["doc"], new)
        rows["settled"] = rows["doc"] > np.repeat(least, np.diff(np.append(new, len(rows))))
    return rows


def _pack(rows: np.ndarray) -> bytes:
    """Segments byte plane by byte plane, which compresses well, after their number."""
    planes = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1).T)
    return len(rows).to_bytes(4, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:4], "little") * SEGMENT.itemsize
    planes = np.frombuffer(pa.decompress(data[4:], size, "zstd"), np.uint8).reshape(SEGMENT.itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(SEGMENT)


def _cut(parts: int) -> Callable:
    """Texts to packed segments, one row for each of ``parts`` and batch of texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            rows = _settle(np.concatenate(held))
            # What is settled only passes through: it may go anywhere.
            part = np.where(rows["settled"] == 1, rows["body"], rows["anchor"]) % np.uint64(parts)
            for field in ("anchor", "left", "right"):
                rows[field][rows["settled"] == 1] = 0
            # In the order of the texts, documents and places compress well.
            order = np.lexsort((rows["start"], rows["doc"], part))
            rows, part = rows[order], part[order]
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            return pa.record_batch({"part": pa.array(part[edges].astype(np.int32)), "segments": pa.array(
                [_pack(rows[a:b]) for a, b in zip(edges, [*edges[1:], len(rows)], strict=True)], pa.binary())})

        for batch in batches:
            for doc, text_hash, text in zip(batch["doc"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                for at in range(0, len(text), CHUNK):
                    for found in segments(text[at : at + CHUNK + WINDOW - 1], doc, at):
                        found["text"] = text_hash
                        held.append(found)
                    size += min(CHUNK, len(text) - at)
                    if size >= BATCH and held:
                        yield sent()
                        held, size = [], 0
        if held:
            yield sent()

    return cut


def _spread(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many rows have its key, and whether they come from several documents."""
    order = np.argsort(key)
    new = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])[: len(key)])
    size, count, several = np.diff(np.append(new, len(key))), np.zeros(len(key), np.int64), np.zeros(len(key), bool)
    if len(key):
        doc = doc[order]
        count[order] = np.repeat(size, size)
        several[order] = np.repeat(np.minimum.reduceat(doc, new) < np.maximum.reduceat(doc, new), size)
    return count, several


def _meet(part: pa.Table) -> pa.Table:
    """Settles the segments of one part; those that may share single windows are left with their anchor."""
    rows = np.concatenate([_unpack(data.as_py()) for data in part["segments"]])
    settled, rows = rows[rows["settled"] == 1], _settle(rows[rows["settled"] == 0])
    settled, rows = np.concatenate([settled, rows[rows["settled"] == 1]]), rows[rows["settled"] == 0]
    rows = rows[_spread(rows["anchor"], rows["doc"])[1]]
    near = [(rows[side] > 0) & _spread(rows["anchor"] + rows[side] * ODD[0], rows["doc"])[1] for side in ("left", "right")]
    rows = rows[near[0] | near[1]]
    wide = _spread(rows["anchor"], rows["doc"])[0] > WIDE
    both = np.concatenate([settled, rows])
    return pa.table({
        "doc": both["doc"], "text_hash": both["text"], "start": both["start"].astype(np.int64), "length": both["windows"].astype(np.int32) + WINDOW - 1,
        "body": both["body"].astype(np.int64),
        "anchor": pa.array(both["anchor"].view(np.int64), mask=np.arange(len(both)) < len(settled)),
        "wide": np.append(np.zeros(len(settled), bool), wide),
    })


def equal_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each 50-byte window of ``texts`` (under 2 MB in all): text, place in it, and a class that equal windows share."""
    sizes = np.array([len(t) for t in texts])
    # No UTF-8 text holds the byte that parts them, so no window across two texts equals one inside a text.
    data = b"\xff".join(texts) + b"\xff" * 2 * WINDOW
    n = int(sizes.sum()) + len(texts)
    if n >= PLACES:
        raise ValueError(f"{n} bytes are too many to be put into suffix order at once")

    # Suffixes in the order of their first 72 bytes: by 8 bytes, then by the ranks of three parts.
    keys = _numbers(data)[:n].byteswap()
    for reach in (8, 24, 72):
        order = np.argsort(keys)
        if reach < 72:
            keys = keys[order]
            rank = np.zeros(n + 2 * reach, np.uint64)
            rank[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
            keys = (rank[:n] * np.uint64(PLACES) + rank[reach : n + reach]) * np.uint64(PLACES) + rank[2 * reach :]

    # Backward extension: bytes put before the suffixes of an interval lead to an interval of
    # suffixes longer by as many. The transform gives these steps; all intervals take one at a time.
    place = np.empty(n + 1, np.int32)
    place[order], place[n] = np.arange(n, dtype=np.int32), n
    first = np.frombuffer(data, np.uint8)[order]
    edge = np.append(True, first[1:] != first[:-1])
    follower = np.append(place[order + 1], np.int32(n))  # where the suffix without its first byte stands

    def extended(before: np.ndarray, apart: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Where intervals begin, if prefixes parted by ``before`` go on with those parted by ``apart`` at ``after``."""
        interval = np.append(np.cumsum(apart, dtype=np.int32), np.int32(0))[after[:n]]
        return before | np.append(True, interval[1:] != interval[:-1])

    # Prefixes of 1, 3, 6, 12, 25 and 50 bytes: doubled, and one byte more for each 1 in the binary WINDOW.
    apart, after = edge, follower
    for bit in f"{WINDOW:b}"[1:]:
        apart, after = extended(apart, apart, after), after[after]
        if bit == "1":
            apart, after = extended(edge, apart, follower), after[follower]
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(apart)

    text = np.repeat(np.arange(len(texts)), sizes + 1)
    at = np.arange(n) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    whole = at + WINDOW <= sizes[text]
    return text[whole], at[whole], group[whole]


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks windows that stand in a smaller document, among excerpts sorted by anchor and document."""
    held: list[tuple[int, int, int, bytes, int, bool]] = []

    def marked() -> pa.RecordBatch:
        text, at, group = equal_windows([row[3] for row in held])
        doc = np.array([row[1] for row in held])
        least = np.full(group.max(initial=0) + 1, LAST_ID)
        np.minimum.at(least, group, doc[text])
        again = doc[text] > least[group]
        text, at = text[again], at[again]
        run = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1))[: len(text)])
        rows = []
        for a, b in zip(run, [*run[1:], len(text)], strict=True):
            _, doc_id, start, excerpt, text_hash, new = held[text[a]]
            if new:
                low, high = int(at[a]), int(at[b - 1]) + WINDOW
                rows.append((doc_id, text_hash, start + low, high - low, body_hash(excerpt[low:high]), None, False))
        names = [field.split()[0] for field in MARK.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    size = 0
    for batch in batches:
        for anchor, doc, start, excerpt, text_hash in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if size >= SORTED:
                yield marked()
                # An anchor may go on: its first rows with each text still count for those to come.
                firsts: dict[bytes, tuple] = {}
                for row in held:
                    if row[0] == anchor:
                        firsts.setdefault(row[3], (*row[:5], False))
                held, size = list(firsts.values()), 0
            held.append((anchor, doc, start, excerpt, text_hash, True))
            size += len(excerpt)
    if held:
        yield marked()


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def _marks_of(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[tuple]]]:
    """Each row's text and those of its marks (start, end, body, anchor, wide) that are for this text."""
    marks = batch["marks"]
    sizes = marks.value_lengths().fill_null(0).to_pylist()
    start, length, body, anchor, wide = (column.to_pylist() for column in marks.flatten().flatten())
    at = 0
    for text, size in zip(batch["text"], sizes, strict=True):
        text = text.as_py()
        own = slice(at, at := at + size)
        yield text, [(a, a + n, *more) for a, n, *more in zip(start[own], length[own], body[own], anchor[own], wide[own], strict=True)
                     if xxhash.xxh64_intdigest(text[a : a + n]) >> 16 == more[0]]


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of open segments, under their anchor, or window by window under its hash."""
    for batch in _few(batches):
        rows = []
        for doc, text_hash, (text, marks) in zip(batch["doc"].to_pylist(), batch["text_hash"].to_pylist(), _marks_of(batch), strict=True):
            for start, end, _, anchor, wide in marks:
                if wide:
                    windows = [(i, text[i : i + WINDOW]) for i in range(start, end - WINDOW + 1)]
                    rows += [(body_hash(window), doc, i, window, text_hash) for i, window in windows]
                else:
                    rows.append((anchor, doc, start, text[start:end], text_hash))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["anchor", "doc", "start", "excerpt", "text_hash"])


def _removed(marks: list[tuple]) -> list[int]:
    """Edges of the removed stretches of a text: start, end, start, end... in order."""
    edges: list[int] = []
    for start, end, *_ in sorted(marks):
        if edges and start <= edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    return edges


def _apply(keep_text: bool) -> Callable:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            rows = []
            for text, marks in _marks_of(batch):
                edges = _removed(marks)
                cuts = [0, *edges, len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))
                rows.append((len(text), len(text) - len(kept), len(edges) // 2,
                             kept.decode("utf-8", "ignore") if keep_text else hashlib.sha256(kept).hexdigest()))
            found = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64(), pa.int64(), pa.int64(), pa.string()])]
            yield pa.record_batch([batch["row"], *found], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return apply


def _groups(rows: DataFrame) -> int:
    """Into how many groups the segments of ``rows`` (text) are dealt: more texts make more groups, not larger ones."""
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP + 1)


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Removes repeated passages from every row of ``docs`` (doc_id, text).

    Returns the row as struct ``row`` (without its text), n_bytes, n_removed, n_spans
    (removed stretches) and kept: the text that is left, or its SHA-256 if not
    ``keep_text``. Characters cut in two are dropped from the text, not from the hash.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.lit(0)).alias("text_hash")
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), text_hash, utf8("text").alias("text"), F.struct(*others).alias("row"))

    packed = rows.select("doc", "text_hash", "text").mapInArrow(_cut(_groups(rows)), "part int, segments binary")
    marks = stored(packed.groupBy("part").applyInArrow(_meet, MARK), "repeats")

    def with_marks(marks: DataFrame, how: str) -> DataFrame:
        mark = F.struct("start", "length", "body", "anchor", "wide")
        # A set, as copies of a text without id have the same marks.
        of_doc = marks.groupBy("doc", "text_hash").agg(F.collect_set(mark).alias("marks"))
        return rows.join(of_doc, ["doc", "text_hash"], how)

    # With all columns of ``rows`` in both joins, the texts are shuffled once for the two.
    excerpts = with_marks(marks.where("anchor IS NOT NULL"), "inner").mapInArrow(
        _excerpts, "anchor long, doc long, start long, excerpt binary, text_hash long")
    edges = excerpts.repartition("anchor").sortWithinPartitions("anchor", "doc").mapInArrow(_extend, MARK)
    final = with_marks(marks.where("anchor IS NULL").union(edges), "left")
    kind = final.schema["row"].dataType.simpleString()
    return final.mapInArrow(_apply(keep_text), f"row {kind}, n_bytes long, n_removed long, n_spans long, kept string")


def remove_repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is removed from every document, and the hash of what is left."""
    found = remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"), keep_text=False)
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the texts that ``remove_repeats`` leaves, and n_chars, if there, to match."""
    left = remove_repeats(docs).select("row.*", F.col("kept").alias("text"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select([f"`{c}`" for c in docs.columns])
