import hashlib
from collections import defaultdict

import pytest

from basketflow.llm import prefixes

CHATS = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plainly(chats):
    """Every node by its full list of turns, summed from the deepest up."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in chats:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    below, nodes = {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = (max(sum(below[c][0] for c in children[node]), 1), own + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(conv) for conv, last in sorted(members[node]) if last)
        parent = min(members[node[:-1]])[0] if node else None
        nodes.append((min(members[node])[0], len(node), parent, len(members[node]), len(children[node]), *below[node],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


#: Made-up conversations: a hot first turn, whole copies, prefixes of others, one without turns, odd texts.
HI = ("user", "hi")
MADE_UP = (
    [(i, [HI, ("assistant", f"reply {i}"), ("user", "größe 漢字")], i) for i in range(40)]
    + [(100 + i, [HI, ("assistant", "same"), ("user", "bye")], None) for i in range(30)]
    + [(200, [HI], 1), (201, [HI, ("assistant", "same")], 1), (202, [], 1), (203, None, 1), (9000, [("", "")], 1), (9001, [(None, None)], 1),
       (204, [("user", "hiassistant"), ("", "")], 1), (205, [("userhi", "assistant"), ("", "")], 1), (206, [HI] * 500, 1), (207, [HI] * 400 + [("", "x" * 9999)], 1)]
)


@pytest.mark.parametrize("width", [2**16, 2**20])
def test_equals_plain_trie(spark, width):
    got = prefixes.prefix_trie(spark.createDataFrame(MADE_UP, CHATS).repartition(5), width)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plainly([row[:2] for row in MADE_UP])


def test_sketch_that_is_full_costs_no_correctness(spark, monkeypatch):
    """With every cell taken for repeated, all prefixes are counted the exact way."""
    monkeypatch.setattr(prefixes, "repeated_cells", lambda paths, width: prefixes.np.full((prefixes.HASHES, width // 8), 255, "uint8"))
    got = prefixes.prefix_trie(spark.createDataFrame(MADE_UP[30:], CHATS), 2**16)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plainly([row[:2] for row in MADE_UP[30:]])


def test_ids_missing_or_repeated(spark):
    rows = [(None, [HI], 1), (1, [HI], 1), (1, [HI], 1), (None, [("user", "alone")], 1)]
    got = {(r.depth, r.conv_id): r for r in prefixes.prefix_trie(spark.createDataFrame(rows, CHATS), 2**16).collect() if r.n_convs != 1}
    assert got[0, None].n_convs == 4 and got[1, None].n_convs == 3
    assert got[1, None].ends_sha256 == hashlib.sha256(b"1,1").hexdigest()
    assert prefixes.prefix_trie(spark.createDataFrame([], CHATS), 2**16).count() == 0
