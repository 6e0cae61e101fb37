"""The trie's rows against a dictionary of all beginnings."""

import hashlib
from collections import Counter, defaultdict

from revbuzz.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows, ids=()):
    said = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            said[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(said):
        turns = tuple(t[1:] for t in sorted(said[conv_id]))
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    digest = {node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() for node in members}
    return sorted((inside[0], len(node), members[node[:-1]][0] if node else -1, len(inside), children[node], leaves[node], saved[node], digest[node])
                  for node, inside in members.items())


def found(trie):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in trie.collect())


def test_trie_of_odd_conversations(spark, rows):
    # Made-up chat turns: copies, a branch, turns in another order, equal turn numbers, nulls, and one long conversation.
    talk = [(c, t, "user" if t % 2 == 0 else "assistant", f"line {t}", "x", 9) for c in (*range(300, 900), 5) for t in range(2)]
    talk += [(7, 0, "user", "line 0", "x", 9), (7, 1, "assistant", "other é🙂", "x", 9), (8, 1, "user", "line 0", None, None), (8, 0, "assistant", "line 1", None, None)]
    talk += [(9, 0, None, None, "x", 9), (9, None, "user", "line 0", "x", 9), (9, None, "user", "line 0", "x", 9), (None, 0, "user", "line 0", "x", 9)]
    talk += [(11, t, "user", f"line {t}" if t < 40 else "again", "x", 9) for t in range(60)]
    ids = rows("conv_id long", (2,), (7,), (None,))
    talks = rows(TURNS, *talk)
    assert found(prefix_trie(talks)) == expected(talk)
    assert found(prefix_trie(talks, talks.select("conv_id").union(ids))) == expected(talk, ids=[2])


def test_trie_without_turns(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
