import random

import numpy as np
import xxhash

from basketflow.llm import simhash
from basketflow.llm.components import connected_components


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """The smallest id within reach, by comparing all pairs until nothing changes."""
    low = [i for i, _ in rows]
    known = [x for x in low if x is not None]
    low = [max(known) + 1 if x is None else x for x in low]
    changed = True
    while changed:
        changed = False
        for a, (_, p) in enumerate(rows):
            for b, (_, q) in enumerate(rows):
                if (p ^ q).bit_count() <= 2 and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_match_all_pairs(odd_docs):
    rows = odd_docs.collect()
    found = {r["row_key"]: r for r in simhash.near_duplicates(odd_docs).collect()}
    prints = [(r["doc_id"], plain_fingerprint(r["text"])) for r in rows]
    want = sorted((str(i), f"{p:016x}", low) for (i, p), low in zip(prints, plain_groups(prints), strict=True))
    got = simhash.near_duplicates(odd_docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in got) == want
    assert len(found) == len(set(rows))


def test_one_row_stays_per_group(odd_docs, no_docs):
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == simhash.near_duplicates(odd_docs).select("group").distinct().count()
    assert simhash.drop_near_duplicates(no_docs).count() == 0


def test_close_pairs_match_all_pairs():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = np.array([centre ^ (1 << rng.randrange(12)) ^ (1 << rng.randrange(12)) ^ (rng.random() < 0.3) << 40 for _ in range(300)], np.uint64)
    bucket = np.sort(np.array([rng.randrange(4) for _ in prints]))
    for radius in (0, 1, 2, 3):
        want = {(i, j) for i in range(300) for j in range(i + 1, 300)
                if bucket[i] == bucket[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
        assert set(zip(*map(np.ndarray.tolist, simhash.close_pairs(bucket, prints, radius)), strict=True)) == want


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1040)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in rows}
    assert len(roots) == len(rows) == 101
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(1000, 1040)}) == 1
    assert roots[0] != roots[1000]


def test_many_near_copies_form_one_group(spark):
    # Made-up text with one word changed in each of 3,000 copies.
    words = [f"w{i * i % 997}" for i in range(400)]
    rows = [(i, " ".join([*words[: i % 400], f"new{i}", *words[i % 400 + 1 :]])) for i in range(3000)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8)).toPandas()
    prints = found["fingerprint"].map(lambda p: int(p, 16)).to_numpy(np.uint64)
    a, b = simhash.close_pairs(np.zeros(len(prints), int), prints, 2)
    group = found["component_id"].to_numpy()
    assert (group[a] == group[b]).all() and len(set(group)) < 0.5 * len(set(prints))
