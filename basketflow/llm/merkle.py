"""A manifest of a dataset as a Merkle tree, with a proof for every row.

Each row's digest is a leaf. Within a group, such as a language, leaves are lined up and
every ``fanout`` neighbours hashed to one node, level by level, until one is left. These
subroots, in group order, make the upper tree in the same way. Whoever knows the root can
check a single row with its proof: the siblings on its way up.

A level is made with lag and lead columns of fixed offsets: a node stands at the first of
its leaves, so its siblings stand whole multiples of its width away, masked by its place
in the run and the run's length. The first child hashes the parent; on the way back down,
the other children take over its proof. Windows hold ``fanout ** LEVELS`` rows of a group,
and what is left of these makes the next table. A group with most of all rows is so
numbered and hashed by many tasks.

A null group is a group of its own and comes first. Null ids come first within a group,
and repeated ids are ordered by leaf. Any column may be null: that has a mark of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored

#: Levels that are made before what is left is stored as a smaller table.
LEVELS = 8
LINE = "OVER (PARTITION BY tree, block ORDER BY place)"
NO_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over values as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings of ``proof``."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, side: F.sha2(F.concat(side.before, node, side.after), 256))


def siblings(proof: str | Column) -> Column:
    """All siblings of a proof in one text, from the leaf's to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda side: F.concat(side.before, side.after)), "")


def prove(leaves: DataFrame, group: str, order: str, fanout: int = 2) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to ``leaves`` (leaf, group, order and any others).

    A proof has one entry per level, with the siblings before and after. Columns of these
    names are replaced.
    """
    others = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    marked = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*[f"`{c}`" for c in others]).alias("row"), marked.alias("tree"),
                         F.col(order).alias("rank"), F.col("leaf").alias("node"))
    trees = _climb(_numbered(rows), fanout)
    crown = _climb(_numbered(trees[-1].selectExpr("'' AS tree", "tree AS rank", "node")), fanout)
    subroots = _descend(crown, crown[-1].selectExpr("tree", "node AS root", f"{NO_PROOF} AS proof"), fanout)
    tops = subroots.selectExpr("rank AS tree", "struct(node AS subroot, root) AS root", "proof")
    return _descend(trees, tops, fanout).select("row.*", "root.*", "proof")


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, rank, node) with their place in the tree, from 0, and its number of rows.

    Rows are sorted by ranges; a range's places follow from the sizes of those before it.
    """
    line = ["tree", "rank", "node", "tie"]
    rows = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*line).sortWithinPartitions(*line)
    # The id holds the partition in its upper bits and the row's place there in the lower 33.
    rows = stored(rows.drop("tie").withColumn("at", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("at", 33).alias("part")
    parts = rows.groupBy("tree", part).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size"))
    parts = parts.selectExpr(
        "tree", "part", "sum(size) OVER (PARTITION BY tree ORDER BY part) - size - start AS shift", "sum(size) OVER (PARTITION BY tree) AS n")
    return rows.select("*", part).join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))


def _climb(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """``nodes`` and the ever smaller tables above them; the last has one node per tree."""
    tables, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(tables) == 1 or most > 1:
        span = fanout**LEVELS
        above = _levels(tables[-1], fanout).where(f"place % {span} = 0").selectExpr(
            "tree", "block AS place", f"(n + {span - 1}) div {span} AS n", "node")
        tables.append(stored(above, "merkle"))
        most = -(-most // span)
    return tables


def _levels(nodes: DataFrame, fanout: int) -> DataFrame:
    """``LEVELS`` levels above ``nodes``: node is then the uppermost, side0 and on its siblings at each level."""
    nodes = nodes.selectExpr("*", f"place div {fanout**LEVELS} AS block")
    for level in range(LEVELS):
        width = fanout**level
        before = [f"IF({_slot(level, fanout)} >= {i}, lag(node, {i * width}) {LINE}, NULL)" for i in range(fanout - 1, 0, -1)]
        after = [f"IF({_slot(level, fanout)} < {fanout - i}, lead(node, {i * width}) {LINE}, NULL)" for i in range(1, fanout)]
        sides = f"struct(concat_ws('', {', '.join(before)}) AS before, concat_ws('', {', '.join(after)}) AS after)"
        nodes = nodes.selectExpr("*", f"IF(place % {width} = 0 AND n > {width}, {sides}, NULL) AS side{level}")
        parent = f"IF(place % {width * fanout} = 0, sha2(concat(node, side{level}.after), 256), NULL)"
        nodes = nodes.withColumn("node", F.expr(f"IF(n > {width}, {parent}, node)"))
    return nodes


def _slot(level: int, fanout: int) -> str:
    """A node's place among the children of its parent."""
    return f"place div {fanout**level} % {fanout}"


def _descend(tables: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The first of ``tables`` with each node's proof and root; ``tops`` (tree, root, proof) has those above it."""
    above = tops.selectExpr("*", "0L AS block")
    for nodes in reversed(tables[:-1]):
        rows = _levels(nodes.selectExpr("*", "node AS own"), fanout).selectExpr("*", f"{NO_PROOF} AS way")
        for level in reversed(range(LEVELS)):
            first = [f"WHEN {i} THEN lag(way, {i * fanout**level}) {LINE}" for i in range(1, fanout)]
            way = f"CASE {_slot(level, fanout)} {' '.join(first)} ELSE way END"
            rows = rows.withColumn("way", F.expr(f"IF(side{level} IS NULL, way, concat(array(side{level}), {way}))"))
        rows = rows.join(above.select("tree", "block", "root", "proof"), ["tree", "block"])
        kept = [c for c in ("row", "rank") if c in rows.columns]
        above = rows.selectExpr(*kept, "tree", "own AS node", "place AS block", "root", "concat(way, proof) AS proof")
    return above
