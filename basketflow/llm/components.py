"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Maps each node in ``links`` (a, b: long) to one node of its component: (node, root).

    In every round each node moves to whichever of itself and its neighbours has
    the smallest hash, which shrinks any graph, long chains too, by a constant
    factor. The hash changes with the round. The driver only asks whether links
    are left; a node with very many neighbours is reduced before each shuffle.
    """
    links = stored(links.where("a != b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        rank = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("rank"), F.col("b").alias("to"))
        moves.append(stored(both.groupBy("a").agg(F.min(rank).alias("m")).select(F.col("a").alias("node"), "m.to"), "moves"))
        links = stored(_moved(_moved(links, "a", moves[-1]), "b", moves[-1]).where("a != b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return reduce(lambda nodes, move: _moved(nodes, "root", move), moves[1:], moves[0].withColumnRenamed("to", "root"))


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by where they moved."""
    moves = moves.select(F.col("node").alias("_node"), F.col("to").alias("_to"))
    return (rows.join(moves, rows[column] == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_node", "_to"))
