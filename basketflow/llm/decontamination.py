"""Benchmark texts that leaked into training documents.

A leak is a stretch of 13 words (or a whole shorter item) of which at least 80%
stand in a document at the same places: single words may have been replaced.
Such stretches are found by spaced seeds. A seed mask picks some words of a short
window and ignores the others; the masks used for an item are such that whatever
words may be replaced, the rest still agrees in one of them. Hashes of masked windows
of the documents are looked up in those of the benchmark, and every hit is verified
word by word along the whole item.

The benchmark is indexed in blocks of bounded size, each sent to all tasks in turn;
documents are never shuffled. Case and punctuation don't matter. Null texts have no
words. Items of fewer than five words are found where they stand word for word.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table
from basketflow.llm.words import of_each, plain_words, utf8

#: 1: the word counts, 0: any word may stand there.
MASKS = ("11101011", "110100111")
#: Further masks for items of 9 to 12 words, where two replaced words leave less room.
TIGHT = ("110111", "1110011")
STRETCH, AGREE = 13, 0.8
#: Words of the benchmark in one block, about 50 MB of index.
BLOCK_WORDS = 1_000_000
#: Odd factors that tell the places of a mask apart.
FACTORS = [xxhash.xxh64_intdigest(str(i)) | 1 for i in range(16)]


def masks_for(n: int) -> tuple[str, ...]:
    """The masks for an item of ``n`` words; from 5 to 8 words, each ignores one word of the item."""
    if AGREE * n > n - 1:
        return ("1" * n,) if n else ()
    if n < max(map(len, MASKS)):
        return tuple("1" * i + "0" + "1" * (n - 1 - i) for i in range(n))
    return MASKS if n >= STRETCH else MASKS + TIGHT


def _masked(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words that ``mask`` picks, from every place."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.zeros(n, np.uint64)
    for at in (i for i, picked in enumerate(mask) if picked == "1"):
        total += words[at : at + n] * np.uint64(FACTORS[at])
    return total * np.uint64(FACTORS[-1])


class _Numbers(dict):
    """A number for each word of the benchmark, 0 for any other."""

    def __missing__(self, word: bytes) -> int:
        return 0


class SeedIndex:
    """The masked windows of some benchmark items."""

    def __init__(self, items: list[bytes]):
        texts = [plain_words(item) for item in items]
        self.numbers = _Numbers((w, xxhash.xxh64_intdigest(w) | 1) for words in texts for w in words)
        self.ends = np.cumsum([len(words) for words in texts])
        self.words = np.array([self.numbers[w] for words in texts for w in words], np.uint64)
        self.seeds = []
        fits: dict[str, list[tuple[int, int]]] = {}
        for a, b in pairwise([0, *self.ends.tolist()]):
            for mask in masks_for(b - a):
                fits.setdefault(mask, []).append((a, b))
        for mask, bounds in fits.items():
            places = np.concatenate([np.arange(a, b - len(mask) + 1) for a, b in bounds])
            hashes = np.concatenate([_masked(self.words[a:b], mask) for a, b in bounds])
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << 20, bool)
            known[hashes >> np.uint64(44)] = True
            self.seeds.append((mask, hashes[order], places[order], known))

    def leaks(self, text: bytes) -> list[tuple[int, int, int]]:
        """(item, first word in the text, words that agree) of each item's best stretch."""
        words = np.fromiter(map(self.numbers.__getitem__, plain_words(text)), np.uint64)
        lines = set()
        for mask, hashes, places, known in self.seeds:
            masked = _masked(words, mask)
            at = np.flatnonzero(known[masked >> np.uint64(44)])
            low, high = (np.searchsorted(hashes, masked[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[high > low], low[high > low], high[high > low], strict=True):
                lines.update((int(item), int(place) - int(i)) for place, item in
                             zip(places[a:b], np.searchsorted(self.ends, places[a:b], "right"), strict=True))
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in sorted(lines):
            first, last = (int(self.ends[item - 1]) if item else 0), int(self.ends[item])
            width = min(STRETCH, last - first)
            a, b = max(first, shift), min(last, shift + len(words))
            same = np.concatenate(([0], np.cumsum(self.words[a:b] == words[a - shift : b - shift])))
            if b - a >= width:
                agree = same[width:] - same[:-width]
                if agree.max() >= AGREE * width and int(same[-1]) > best.get(item, (0, 0, 0))[2]:
                    best[item] = (item, a - shift + int(agree.argmax()), int(same[-1]))
        return list(best.values())


def _blocks(benchmark: DataFrame) -> list[tuple[list, SeedIndex]]:
    """The benchmark's ids and index, by block."""
    words = benchmark.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0] or 0
    n = -(-words // BLOCK_WORDS)
    block = F.pmod(F.xxhash64("text"), F.lit(n))
    for i in range(n):
        rows = benchmark.where(block == i).select("item_id", utf8("text").alias("text")).collect()
        yield [r["item_id"] for r in rows], SeedIndex([bytes(r["text"]) for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) and leaked item of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word (where the best stretch starts, in words from
    0) and n_agree (words of the item that stand at their places). Documents without
    leaks have no row.
    """
    spark, kind = docs.sparkSession, benchmark.schema["item_id"].dataType
    found = docs.select("doc_id", F.lit(None).cast(kind).alias("item_id"), F.lit(0).alias("first_word"), F.lit(0).alias("n_agree")).where("false")
    for ids, index in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(index)
        leaks = of_each(F.col("text"), lambda text, sent=sent: tuple(zip(*sent.value.leaks(text), strict=True)) or ([], [], []),
                        "item array<int>, first_word array<int>, n_agree array<int>")
        items = spark.createDataFrame(list(enumerate(ids)), f"number int, item_id {kind.simpleString()}")
        rows = docs.select("doc_id", leaks.alias("l")).select("doc_id", F.explode(F.arrays_zip("l.item", "l.first_word", "l.n_agree")).alias("l"))
        found = found.union(rows.join(items, F.col("l.item") == F.col("number")).select("doc_id", "item_id", "l.first_word", "l.n_agree"))
    return found


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text) that hold no item of ``benchmark``."""
    def clean(rows: DataFrame, block: tuple[list, SeedIndex]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block[1])
        leaked = of_each(F.col("text"), lambda text: (bool(sent.value.leaks(text)),), "leaked boolean")
        return rows.where(~leaked["leaked"])

    return reduce(clean, _blocks(benchmark), docs)


def find_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
