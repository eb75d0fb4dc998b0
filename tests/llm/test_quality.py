import re
from collections import Counter

from basketflow.llm import quality


def plain_measures(text):
    """The same counts, by definition."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_definition(odd_docs):
    texts = [r["text"] or "" for r in odd_docs.collect()] + ["a b c a b c d\na b c a b c d\n", "# $ x\x0by z\x1cq", "a a a a"]
    for text in texts:
        assert quality.measure(text.encode())[:5] == plain_measures(text)


def test_bad_documents_go_and_clean_ones_stay(spark):
    # Made-up prose; the bad half is full of symbols or shouted and repeated.
    clean = [" ".join(f"w{chr(97 + (i * k) % 26)}rd{chr(97 + k % 26)}{'x' * (i % 3)}{chr(97 + i // 26 % 26)}{chr(97 + k // 26)}" for k in range(80)) for i in range(1, 200)]
    symbols = [text.replace(" ", "### ") for text in clean[:30]]
    shouted = [" ".join((text.upper().split()[:25] + text.upper().split()[30:55]) + text.upper().split()[:12]) for text in clean[30:60]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean + symbols + shouted)], "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_quality(docs).collect()}
    assert kept == set(range(len(clean)))


def test_odd_rows(odd_docs, no_docs):
    scored = quality.score_quality(odd_docs)
    assert scored.count() == odd_docs.count() and scored.where("kept IS NULL OR p_good IS NULL").count() == 0
    assert quality.keep_quality(odd_docs).columns == odd_docs.columns
    assert quality.keep_quality(no_docs).count() == 0
