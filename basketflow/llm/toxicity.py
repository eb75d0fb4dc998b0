"""Toxicity learnt from document labels by multiple-instance learning.

A document is toxic if one of its sentences is. Each sentence gets a probability
from the words in it, and a noisy-or combines them: a document is clean only if
all its sentences are. Training sees labels of whole documents alone and finds out
which sentences, and so which words, explain them. The sentence probabilities then
show where the offending sentences stand.

No sentence is quite free of suspicion, and over thousands of ordinary ones that would
add up. So a document is judged by its worst passage, in training as in scoring.

The model is fitted on about ``sample`` labelled documents of up to ``longest`` bytes,
chosen by a hash of their id; every document is scored whole. A text without
sentences, or null, scores 0.
"""

from __future__ import annotations

from array import array
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table, sample_by_hash
from basketflow.llm.words import PLAIN, of_each, utf8

#: Labelled documents to train on, and the most bytes that one of them may have: both bound what the driver holds.
SAMPLE, LONGEST = 4000, 1_000_000
#: Sentences in a passage, about as many as an ordinary document has.
PASSAGE = 30
#: Steps that fit the base weight alone.
WARM_UP = 30
#: As PLAIN, with the ends of sentences as line ends.
SENTENCES = bytes(10 if chr(b) in ".!?\n" else PLAIN[b] for b in range(256))


def sentences(text: bytes) -> list[set[bytes]]:
    """The words of each sentence and their first six bytes; sentences end at . ! ? or a line's end."""
    plain = text.decode("utf-8", "replace").lower().encode().translate(SENTENCES)
    return [{*words, *(w[:6] + b"*" for w in words if len(w) >= 6)} for s in plain.split(b"\n") if (words := s.split())]


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 120, strict: float = 2.5) -> tuple[dict[bytes, float], float]:
    """Word weights and the base weight of a sentence.

    Words start without weight, and get one only if it raises the likelihood by
    ``strict`` times what chance would do for a word as frequent.
    """
    common = Counter(w for text in texts for w in set().union(*sentences(text)))
    number = {w: i for i, w in enumerate(sorted(w for w, n in common.items() if n >= 3))}
    sentence, word, doc_of = array("q"), array("q"), array("q")
    for i, text in enumerate(texts):
        for s in sentences(text):
            known = [number[w] for w in s if w in number]
            word.extend(known)
            sentence.extend([len(doc_of)] * len(known))
            doc_of.append(i)
    sentence, word, doc_of = (np.array(a, np.int64) for a in (sentence, word, doc_of))
    many = max(toxic.sum(), 1)

    weights, base = np.zeros(len(number)), -5.0
    for step in range(steps if len(doc_of) else 0):
        p = _probability(base + np.bincount(sentence, weights[word], len(doc_of)))
        clean, counts = worst_passages(p, doc_of)
        # A sentence's weight should rise by its share in making its passage toxic, or fall by p in a clean document.
        slope = p * counts * np.where(toxic[doc_of], clean / np.maximum(1 - clean, 1e-9), -1.0)
        base += 0.5 * np.clip(slope.sum() / many, -1, 1)
        if step == WARM_UP:
            rate = 0.5 / (np.bincount(word, np.abs(slope[sentence]), len(number)) + 0.2)
            chance = strict * np.sqrt(np.bincount(word, slope[sentence] ** 2, len(number))) + 0.05
        if step >= WARM_UP:
            weights += rate * np.bincount(word, slope[sentence], len(number))
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * chance, 0)
    return {w: float(weights[i]) for w, i in number.items() if weights[i]}, float(base)


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 15)))


def worst_passages(p: np.ndarray, doc_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sentence, how likely its document's worst passage is clean, and whether the sentence is in it.

    ``p`` has the probability of each sentence to be toxic, ``doc_of`` its document, in order.
    """
    total, place = np.append(0, np.cumsum(np.log1p(-p))), np.arange(len(p))
    starts = np.searchsorted(doc_of, doc_of)
    ends = np.minimum(place + PASSAGE, np.searchsorted(doc_of, doc_of, "right"))
    sums = total[ends] - total[:-1]
    order = np.lexsort((place, sums, doc_of))
    worst = order[starts]  # each document's sentences keep their stretch of the order, the lowest sum first
    return np.exp(sums[worst]), (place >= worst) & (place < ends[worst])


def score_toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3, sample: int = SAMPLE,
                   longest: int = LONGEST) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) with a model learnt from ``labelled`` (doc_id, text, toxic).

    Returns doc_id, score (0 to 1), predicted (1 from ``threshold``) and offending,
    the places of sentences that are toxic by themselves (from 0).
    """
    usable = labelled.where(F.col("toxic").isNotNull() & (F.octet_length("text") <= longest))
    # In a fixed order, so that reruns agree to the last digit.
    rows = sorted(sample_by_hash(usable, "doc_id", sample).select(utf8("text").alias("text"), "toxic").collect())
    weights, base = fit([bytes(r["text"]) for r in rows], np.array([r["toxic"] == 1 for r in rows], bool))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(text: bytes) -> tuple[float, list[int]]:
        known = sent.value
        p = _probability(np.array([base + sum(known.get(w, 0.0) for w in s) for s in sentences(text)]))
        clean, _ = worst_passages(p, np.zeros(len(p), int))
        return 1 - float(clean[0]) if len(p) else 0.0, np.flatnonzero(p >= threshold).tolist()

    scored = docs.select("doc_id", of_each(F.col("text"), score, "score double, offending array<int>").alias("s"))
    return scored.select("doc_id", "s.score", (F.col("s.score") >= threshold).cast("int").alias("predicted"), "s.offending")


def score_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    labelled = docs.select("doc_id", "text").join(labels.where(~held_out).select("doc_id", "toxic"), "doc_id")
    return score_toxicity(docs, labelled).withColumn("held_out", held_out)
