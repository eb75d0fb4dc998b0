"""Document quality by weak supervision.

Simple rules look at a text and vote that it is good or bad, or abstain. No rule
is trusted outright: expectation-maximisation estimates from the votes of the
whole corpus how often each rule is right about good and about bad documents,
and gives each document the probability that it is good. Only the number of
documents per combination of votes reaches the driver: at most 3 ** rules rows.

A null text counts as empty: no words, every rule abstains.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.tables import read_table
from basketflow.llm.words import of_each

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?()'\"\u2019\u201c\u201d\u00ab\u00bb"


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_shouted long, n_plain long"


def measure(raw: bytes) -> tuple[int, ...]:
    """Counts over one text: words, their characters, symbols, repeated lines, words in
    repeated three-word windows, lines with words, words without lower-case letters, and
    words of letters only but for punctuation around them."""
    text, words = raw.decode("utf-8", "replace"), raw.split()
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated, covered = 0, 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), sum(map(bytes.isupper, words)),
            sum(word.strip(PUNCTUATION).isalpha() for word in text.split()))


def _share(part: Column, whole: Column) -> Column:
    """``part / whole``, null for an empty whole."""
    return F.try_divide(part.cast("double"), whole)


def _rule(value: Column, good: float, bad: float) -> Column:
    """1 (good) up to ``good``, 0 (bad) from ``bad``, else null (abstains)."""
    return F.when(value <= good, 1).when(value >= bad, 0)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a document with the measures ``m``: 1 good, 0 bad, null abstains."""
    length = _share(m["word_chars"], m["n_words"])
    return {
        "word_length": F.when(length.between(3, 9), 1).when((length < 2) | (length > 14), 0),
        "symbols": _rule(_share(m["n_symbols"], m["n_words"]), 0.02, 0.2),
        "repeated_lines": F.when(m["n_lines"] > 4, _rule(_share(m["n_dup_lines"], m["n_lines"]), 0.1, 0.4)),
        "repeated_words": _rule(_share(m["n_repeat_words"], m["n_words"]), 0.1, 0.3),
        "plain_words": _rule(1 - _share(m["n_plain"], m["n_words"]), 0.2, 0.35),
        "shouting": _rule(_share(m["n_shouted"], m["n_words"]), 0.1, 0.4),
        "length": F.when(m["n_words"].between(50, 100_000), 1).when(m["n_words"] < 10, 0),
    }


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a document is good, for each row of votes (1, 0, nan).

    Every rule has two rates: how often it votes good on good documents, and how
    often it votes bad on bad ones. The second may be low, as a rule sees one kind
    of fault only; but a bad vote always speaks for a bad document, which keeps the
    meaning of the two classes fixed.
    """
    good, bad = patterns == 1, patterns == 0
    right, prior = np.tile([[0.97], [0.4]], patterns.shape[1]), 0.8
    posterior = np.zeros(len(patterns))
    for _ in range(rounds if len(patterns) else 0):
        odds = np.log(prior / (1 - prior)) + good @ np.log(right[0] / (1 - right[1])) + bad @ np.log((1 - right[0]) / right[1])
        posterior = 1 / (1 + np.exp(-odds))
        is_good, is_bad = counts * posterior, counts * (1 - posterior)
        prior = np.clip(is_good.sum() / counts.sum(), 0.05, 0.95)
        right[0] = np.clip((is_good @ good + 1) / (is_good @ (good | bad) + 1), 0.9, 0.999)
        right[1] = np.clip((is_bad @ bad + 1) / (is_bad @ (good | bad) + 2), 0.2, 0.999)
    return posterior


def score_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (text), with all its columns in the struct ``doc``.

    Adds the measures, ``p_good`` and ``kept``. A document of under 50 words, or with
    more than half of its words in repeated windows, is never kept (``base_failed``).
    """
    scored = docs.select(F.struct("*").alias("doc"), of_each(F.col("text"), measure, MEASURES).alias("m"))
    rules = votes(F.col("m"))
    scored = scored.select("*", *[vote.alias(name) for name, vote in rules.items()])
    rows = scored.groupBy(*rules).count().toPandas()
    patterns = rows[list(rules)].to_numpy(dtype=float, na_value=np.nan)
    chance = fit_rules(patterns, rows["count"].to_numpy(dtype=float))

    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return scored.select(
        "doc", "m.*", _lookup(list(rules), patterns, chance).alias("p_good"), failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))


def _lookup(names: Iterable[str], patterns: np.ndarray, chance: np.ndarray) -> Column:
    """The probability that belongs to a row's votes."""
    told = ["".join("-" if np.isnan(v) else str(int(v)) for v in row) for row in patterns]
    key = F.concat(*[F.coalesce(F.col(n).cast("string"), F.lit("-")) for n in names])
    pairs = [F.lit(x) for pair in zip(told, chance.tolist(), strict=True) for x in pair]
    return F.element_at(F.create_map(*pairs), key) if pairs else F.lit(0.0)


def keep_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps."""
    return score_quality(docs, threshold).where("kept").select("doc.*")


def score_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    scored = score_quality(read_table(spark, tables, "documents").select("doc_id", "text"))
    return scored.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "p_good", "kept")
