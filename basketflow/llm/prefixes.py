"""A trie of the turns that conversations begin with.

Conversations that start with the same turns share nodes, from the root, which has no turn,
to the last turn that they have in common. The trie shows where prompts repeat and how much
text a prefix cache saves: every conversation after the first that comes through a node.

Each prefix has a digest, made from that of the prefix before it. A count-min sketch of all
digests screens them: an estimate of one proves that a prefix, and so all that follow it,
occur once. Such tails become nodes where they lie. Only prefixes that may be shared are
shuffled, as digests without text, and counted exactly; a sketch too narrow for the corpus
so costs time but no correctness.

What a node passes up to those above it (its leaves and savings) travels along one of its
conversations, so the trie is summed in one step however deep it is. Nodes with very many
conversations are broadcast when names of parents are looked up.

Null roles and texts count as empty, a null list of turns as no turns. A conversation
without id counts, but is not listed among those that end at a node; it is taken for the
smallest. Rows with the same id are counted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored

#: Bytes of a prefix digest; cells of the sketch that travel together; rows of the sketch.
DIGEST, CHUNK, HASHES = 16, 2**16, 3
#: The digest of the first ``depth`` turns, cut from those of all prefixes.
NODE = f"substring(path, {DIGEST} * %s - {DIGEST - 1}, IF(%s = 0, 0, {DIGEST}))"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation: the digests of all its prefixes in one value, and the length of each text."""
    for batch in batches:
        paths, chars = [], []
        for turns in batch.column("turns").to_pylist():
            digests, lengths = [b""], []
            for turn in turns or ():
                role, text = ((turn[name] or "").encode() for name in ("role", "text"))
                parts = b"%d:%b%b" % (len(role), role, text)
                digests.append(hashlib.blake2b(digests[-1] + parts, digest_size=DIGEST).digest())
                lengths.append(len(turn["text"] or ""))
            paths.append(b"".join(digests))
            chars.append(lengths)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("conv_id"), pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int32()))],
            ["row", "conv_id", "path", "chars"])


def _cells(paths: bytes, width: int) -> np.ndarray:
    """For each digest its cell in every row of the sketch."""
    halves = np.frombuffer(paths, np.uint64).reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(i) * halves[:, 1]) % np.uint64(width) for i in range(HASHES)])


def repeated_cells(paths: DataFrame, width: int) -> np.ndarray:
    """The cells of a count-min sketch over all digests in ``path`` that count two or more.

    Only one and more need telling apart, so counters stop at two. Each task fills its own
    sketch; these are added up by chunks of cells, spread over the cluster.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((HASHES, width), np.uint8)
        for batch in batches:
            for row, cells in zip(counts, _cells(b"".join(batch.column("path").to_pylist()), width), strict=True):
                found, times = np.unique(cells, return_counts=True)
                row[found] = np.minimum(row[found] + times, 2)
        chunks = counts.reshape(-1, CHUNK)
        filled = np.flatnonzero(chunks.any(axis=1))
        for at in filled:
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([at], pa.int64()), "counts": [chunks[at].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for at, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = np.frombuffer(counts, np.uint8)
                sums[at] = np.minimum(sums[at] + counts, 2) if at in sums else counts
        for at, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([at], pa.int64()), "counts": [np.packbits(counts > 1).tobytes()]})

    kinds = "chunk long, counts binary"
    repeated = np.zeros((HASHES * width // CHUNK, CHUNK // 8), np.uint8)
    for at, bits in paths.select("path").mapInArrow(fill, kinds).repartition("chunk").mapInArrow(add, kinds).collect():
        repeated[at] = np.frombuffer(bits, np.uint8)
    return repeated.reshape(HASHES, -1)


def _screened(paths: DataFrame, width: int) -> DataFrame:
    """Adds ``shared``: after how many turns the sketch proves a conversation to be the only one."""
    sketch = paths.sparkSession.sparkContext.broadcast(repeated_cells(paths, width))

    @F.pandas_udf("int")
    def shared(path: pd.Series) -> pd.Series:
        cells = _cells(b"".join(path), width)
        more = np.all([row[at // 8] >> (7 - at % 8).astype(np.uint8) & 1 for row, at in zip(sketch.value, cells.astype(np.int64), strict=True)], axis=0)
        ends = np.cumsum([len(p) // DIGEST for p in path])
        alone = np.append(np.flatnonzero(~more), len(more))
        starts = np.append(0, ends)[:-1]
        return pd.Series(np.minimum(alone[np.searchsorted(alone, starts)], ends) - starts)

    return paths.withColumn("shared", shared("path"))


def _passed_up(depths: str, leaves: str, saved: str) -> Column:
    """For each depth from the root to the deepest of ``depths``, the sums of both values from there on."""
    @F.pandas_udf("array<struct<leaves: long, saved: long>>")
    def sums(depths: pd.Series, leaves: pd.Series, saved: pd.Series) -> pd.Series:
        lists = []
        for depth, *values in zip(depths, leaves, saved, strict=True):
            totals = np.zeros((2, max(depth) + 1), np.int64)
            totals[:, depth] = values
            lists.append([{"leaves": a, "saved": b} for a, b in totals[:, ::-1].cumsum(axis=1)[:, ::-1].T.tolist()])
        return pd.Series(lists)
    return sums(depths, leaves, saved)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its conversations' ids; they come in order, a stretch per row."""
    node, digest = None, None
    def done():
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for of, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if of != node:
                if digest:
                    yield done()
                node, digest = of, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        yield done()


def ends_by_node(ends: DataFrame, stretch: int = 4096) -> DataFrame:
    """Per node of ``ends`` (node, conv_id): the SHA-256 of its ids, ascending and comma-joined."""
    ids = "array_join(transform(sort_array(collect_list(conv_id)), id -> CAST(id AS string)), ',')"
    stretches = ends.where("conv_id IS NOT NULL").groupBy("node", F.expr(f"floor(conv_id / {stretch})").alias("at")).agg(F.expr(ids).alias("ids"))
    lined_up = stretches.repartition("node").sortWithinPartitions("node", "at").select("node", "ids")
    return lined_up.mapInArrow(_hash_ends, "node binary, ends_sha256 string")


def _name_parents(rows: DataFrame, nodes: DataFrame, most: int = 10_000) -> DataFrame:
    """Adds the conversation that names each row's ``parent`` node.

    A parent may have very many children. Those that hold over one in ``most`` of all
    prefixes are broadcast; there can't be more than ``most`` of them.
    """
    names = nodes.selectExpr("node AS parent", "first.conv_id AS parent_conv_id", "n_convs")
    total = nodes.agg(F.sum("n_convs")).first()[0] or 0
    large = names.where(F.col("n_convs") > total / most).select("parent", "parent_conv_id", F.lit(True).alias("large"))
    looked_up = rows.join(F.broadcast(large), "parent", "left")
    others = looked_up.where("large IS NULL").drop("parent_conv_id").join(names.drop("n_convs"), "parent", "left")
    return looked_up.where("large").unionByName(others).drop("large")


def prefix_trie(chats: DataFrame, width: int = 2**23) -> DataFrame:
    """The nodes that the conversations in ``chats`` (conv_id, turns: array of role and text) run through.

    Returns per node: conv_id (the smallest that runs through it, which names it together with
    depth), depth, parent_conv_id, n_convs, n_children, n_leaves (in its subtree), saved_tokens
    (characters of repeated texts in its subtree) and ends_sha256 (over the ids of those
    that end there). ``width`` is the number of counters in each row of the sketch.
    """
    rows = chats.select(F.monotonically_increasing_id().alias("row"), "conv_id", "turns")
    paths = stored(rows.mapInArrow(_chain, "row long, conv_id long, path binary, chars array<int>"), "prefixes")
    paths = stored(_screened(paths, width).withColumn("n_turns", F.size("chars")), "prefixes")

    prefixes = paths.selectExpr("*", "explode(sequence(0, shared)) AS depth", "shared < n_turns AS alone")
    nodes = prefixes.groupBy(F.expr(NODE % ("depth", "depth")).alias("node"), "depth").agg(
        F.min(F.struct("conv_id", "row")).alias("first"),
        F.max(F.expr("IF(depth > 0, " + NODE % ("(depth - 1)", "(depth - 1)") + ", NULL)")).alias("parent"),
        F.max(F.expr("IF(depth > 0, chars[depth - 1], 0)")).alias("chars"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if(F.expr("alone AND depth = shared")).alias("tails"),
        F.count_if("alone").alias("tail_leaves"),
    )
    nodes = stored(nodes, "prefixes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.expr("tails + coalesce(children, 0)"))

    gifts = counted.selectExpr("first.row", "struct(depth, IF(n_children = 0, 1L, 0L) AS leaves, (n_convs - 1) * chars AS saved) AS gift")
    gifts = gifts.where("gift.leaves + gift.saved > 0").groupBy("row").agg(F.collect_list("gift").alias("gifts"))
    passed = paths.join(gifts, "row").select("path", F.posexplode(_passed_up("gifts.depth", "gifts.leaves", "gifts.saved")).alias("depth", "sum"))
    passed = passed.groupBy(F.expr(NODE % ("depth", "depth")).alias("node")).agg(
        F.sum("sum.leaves").alias("leaves"), F.sum("sum.saved").alias("saved"))

    ends = ends_by_node(paths.where("shared = n_turns").selectExpr(NODE % ("n_turns", "n_turns") + " AS node", "conv_id"))
    upper = _name_parents(counted.join(passed, "node", "left").join(ends, "node", "left"), nodes).selectExpr(
        "first.conv_id", "CAST(depth AS long) AS depth", "parent_conv_id", "n_convs", "n_children",
        "tail_leaves + coalesce(leaves, 0) AS n_leaves", "coalesce(saved, 0) AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256")

    tails = paths.where("shared < n_turns").selectExpr("conv_id", "shared", "n_turns", NODE % ("shared", "shared") + " AS parent")
    tails = _name_parents(tails, nodes).selectExpr("*", "explode(sequence(shared + 1, n_turns)) AS depth").selectExpr(
        "conv_id", "CAST(depth AS long) AS depth", "IF(depth = shared + 1, parent_conv_id, conv_id) AS parent_conv_id", "1L AS n_convs",
        "IF(depth < n_turns, 1L, 0L) AS n_children", "1L AS n_leaves", "0L AS saved_tokens",
        "sha2(IF(depth < n_turns, '', coalesce(CAST(conv_id AS string), '')), 256) AS ends_sha256")
    return upper.unionByName(tails)
