"""Shared beginnings of rebuilt conversations, against rebuilding every one of them."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from crease.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, print long"


def plain_tree(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [(role, text) for _, _, role, text in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        whole = own.get(c - c % 20, [])[:h] + own[c][h:]
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append((c, len(whole)))
    out = []
    for node, inside in members.items():
        subtree = [x for x in members if x[:len(node)] == node]
        out.append((
            inside[0][0], len(node), members[node[:-1]][0][0] if node else None, len(inside),
            sum(len(x) == len(node) + 1 for x in subtree),
            sum(not any(len(y) == len(x) + 1 and y[:len(x)] == x for y in subtree) for x in subtree),
            sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in subtree if x),
            hashlib.sha256(",".join(str(c) for c, n in inside if n == len(node)).encode()).hexdigest()))
    return sorted(out, key=lambda x: (x[1], x[0]))


def made_up_conversations():
    """Made-up chats with few different turns, so that many begin alike."""
    rng = random.Random(11)
    rows = []
    for conv in [*range(0, 70), *range(105, 118)]:
        for turn in range(rng.choice([1, 1, 2, 3, 5, 8])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hi there", "yes\tno  maybe", "", None, "é 漢字 x"]), "a", 1))
    rows += [(200, 0, "user", "same start here"), (200, 1, "assistant", "end")]
    rows += [(c, t, "user", f"part {t}") for c in range(220, 236) for t in range(6)]
    rows = [(*r, "a", 1)[:6] for r in rows]
    return rows + [rows[3], (5, None, "user", "before all", "a", 1), (5, 0, None, None, None, None)]


def test_tree_equals_rebuilt_conversations(spark, monkeypatch):
    rows = made_up_conversations()
    table = spark.createDataFrame(rows + [(None, 0, "user", "nobody's", "a", 1)], SCHEMA).repartition(5)
    monkeypatch.setattr(prefix_tree, "ID_RANGE", 7)
    found = sorted(map(tuple, prefix_tree.rebuilt_prefixes(table).collect()), key=lambda x: (x[1], x[0]))
    assert found == plain_tree(rows)


def test_no_conversations(spark):
    assert prefix_tree.rebuilt_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
