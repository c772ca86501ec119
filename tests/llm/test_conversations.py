"""The prefix trie against one built turn by turn."""

import random

from guestlapse.llm import conversations


def grown(turns, members):
    """Nodes and ends of the trie over {conv_id: [(role, text), ...]}."""
    said = {c: tuple((r or "", t or "") for r, t in turns.get(c, [])) for c in members}
    nodes = {}
    for c in sorted(said):
        for d in range(len(said[c]) + 1):
            nodes.setdefault(said[c][:d], []).append(c)
    rows = {}
    for opening, convs in nodes.items():
        below = [n for n in nodes if n[: len(opening)] == opening]
        children = [n for n in below if len(n) == len(opening) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = nodes[opening[:-1]][0] if opening else None
        rows[convs[0], len(opening)] = (parent, len(convs), len(children), len(leaves), saved)
    return rows, {c: (len(s), nodes[s][0]) for c, s in said.items()}


def test_trie(spark):
    draw = random.Random(1)
    said = {c: [(draw.choice(["user", "bot"]), "a" * draw.randint(0, 2)) for _ in range(draw.choice([1, 2, 3, 5, 17]))] for c in range(60)}
    long = [("user", str(i % 7)) for i in range(70)]  # made-up turns, over several parts
    said |= {100: long, 101: long[:40] + [("bot", "é")], 102: long, 103: long[:16], 90: [(None, None), ("", "")], 91: [("", ""), ("", None)]}
    rows = [(c, i or None, r, t, 0) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", 0)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, part int")
    members = spark.createDataFrame([(c,) for c in [*said, 200, 201, 201, None]], "conv_id long")
    nodes, ends = conversations.prefix_trie(table, members)
    want_nodes, want_ends = grown(said, [*said, 200, 201])
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()} == want_nodes
    assert {r.conv_id: (r.depth, r.node) for r in ends.collect()} == want_ends
    assert nodes.count() == len(want_nodes)


def test_no_conversations(spark):
    nodes, ends = conversations.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0
