"""Near duplicates by SimHash.

A document's fingerprint has 64 bits, each set if it is set in over half of the
hashes of the document's word shingles. Documents whose fingerprints differ in at
most ``radius`` bits are linked; linked documents form a group.

Fingerprints are compared within buckets that agree in all but ``radius`` of the
eight bytes: any two within the radius share such a bucket, and no bucket can hold
more than 256 ** radius different fingerprints, whatever the corpus holds. Inside
a bucket the fingerprints are stored as bit planes, 64 to a machine word: one step
compares one bit with 64 others, carry-save counters add up the distances, and a
block is given up once all its 64 distances exceed the radius. Exact copies have
one fingerprint and are compared once.

A text without words has fingerprint 0 and is linked like any other. Rows are
compared by text alone: repeated rows and repeated ids simply fall in one group
or not. Ids may be null; a group's id is its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.tables import keep_rows, read_table, row_key, stored
from basketflow.llm.words import lower_words, of_each

ALL = np.uint64(2**64 - 1)
#: Shingles hashed at a time, so that a very long text takes little memory.
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text, as a signed 64-bit number."""
    words = lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42)
                           for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK], strict=True)], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view(np.int64)[0])


def _near(planes: np.ndarray, block: np.ndarray, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Compares each query with the 64 fingerprints of its block, all at once.

    ``planes[p, block]`` holds bit p of 64 fingerprints. Returns the places of the
    queries that have matches, and for each the matches as 64 bits.
    """
    # Each counter starts so high that it overflows just when the distance exceeds the radius.
    width = radius.bit_length()
    start = 2**width - 1 - radius
    counters = [np.full(len(query), ALL if start >> b & 1 else 0, np.uint64) for b in range(width)]
    beyond, live = np.zeros(len(query), np.uint64), np.arange(len(query))
    for p in range(64):
        carry = planes[p][block] ^ (np.uint64(0) - (query >> np.uint64(p) & np.uint64(1)))
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        beyond |= carry
        if p % 8 == 7:
            keep = beyond != ALL
            live, block, query, beyond = live[keep], block[keep], query[keep], beyond[keep]
            counters = [c[keep] for c in counters]
    return live, ~beyond


def close_pairs(bucket: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places i < j with one bucket and at most ``radius`` different bits.

    ``bucket`` is sorted.
    """
    n, blocks = len(prints), -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[:n] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(blocks, 64, 64)
    planes = np.packbits(np.ascontiguousarray(bits.transpose(2, 0, 1)), axis=2, bitorder="little").view(np.uint64).reshape(64, blocks)

    left, right = [], []
    query, block = np.arange(n), np.arange(n) // 64
    while len(query):
        found, lanes = _near(planes, block, prints[query], radius)
        row, lane = np.nonzero(np.unpackbits(lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = query[found[row]], block[found[row]] * 64 + lane
        keep = (i < j) & (j < n)
        keep[keep] = bucket[i[keep]] == bucket[j[keep]]
        left.append(i[keep])
        right.append(j[keep])
        # A bucket that goes on in the next block is compared with that one too.
        more = block + 1 < blocks
        more[more] = bucket[(block[more] + 1) * 64] == bucket[query[more]]
        query, block = query[more], block[more] + 1
    return np.concatenate(left or [query]), np.concatenate(right or [query])


def _stars(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n places, the smallest place it is linked with through (a, b)."""
    root = np.arange(n)
    while len(a):
        low, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _bucket_links(radius: int):
    """Links in sorted (band, rest, print) rows: one per fingerprint that has a near one before it."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, np.array([batch.column(c).to_numpy() for c in range(3)])], axis=1)
            # The last bucket may go on in the next batch.
            edge = np.ones(held.shape[1], bool)
            edge[1:] = (held[:2, 1:] != held[:2, :-1]).any(axis=0)
            bucket = np.cumsum(edge)
            whole = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            bucket, prints, held = bucket[:whole], held[2, :whole].view(np.uint64), held[:, whole:]
            shared = np.zeros(whole, bool)
            shared[1:] = bucket[1:] == bucket[:-1]
            shared[:-1] |= shared[1:]
            bucket, prints = bucket[shared], prints[shared]
            root = _stars(len(prints), *close_pairs(bucket, prints, radius))
            own = root != np.arange(len(prints))
            yield pa.record_batch({"a": prints[own].view(np.int64), "b": prints[root[own]].view(np.int64)})

    return links


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hex digits), component_id (the group's smallest
    doc_id), group (a number of its own even where ids repeat or are null) and row_key.
    """
    simhash = of_each(F.col("text"), lambda text: (fingerprint(text, shingle),), "print long")
    prints = stored(docs.select("doc_id", simhash["print"].alias("print"), row_key(docs).alias("row_key")), "simhash")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")

    masks = [sum(255 << 8 * byte for byte in range(8) if byte not in out) for out in combinations(range(8), radius)]
    masks = [m - 2**64 if m >= 2**63 else m for m in masks]
    rest = F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])
    links = (
        classes.select("print", F.posexplode(rest).alias("band", "rest"))
        .select(F.col("band").cast("long").alias("band"), "rest", "print")
        .repartition("band", "rest").sortWithinPartitions("band", "rest", "print")
        .mapInArrow(_bucket_links(radius), "a long, b long")
    )
    roots = connected_components(links)
    classes = classes.join(roots, classes["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("print", "root", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
        F.col("root").alias("group"), "row_key")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group: one that has the group's smallest doc_id."""
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row_key")).alias("first")
    groups = near_duplicates(docs, shingle, radius).groupBy("group").agg(first)
    return keep_rows(docs, groups.select("first.row_key"))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents")).drop("group", "row_key")
