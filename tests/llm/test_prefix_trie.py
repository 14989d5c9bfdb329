from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickpulse.llm.prefix_trie import SlotTable, prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth int, task string"


def test_slots_are_gapless_and_verified():
    digests = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    table = SlotTable(np.concatenate([digests, digests[:100]]))
    assert sorted(table.slots(digests).tolist()) == list(range(5000)) and len(table) == 5000
    assert (table.slots(digests + np.uint64(1)) == -1).all()


def trie(conversations):
    """The nodes by plain dictionaries; conversations are lists of (role, text)."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[c] for c in children[node])
    return Counter((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(n)).encode()).hexdigest())
                   for n, m in members.items())


@pytest.mark.parametrize("shard_depths", [3, 1 << 16])
def test_trie_matches_plain_dictionaries(spark, shard_depths):
    draw = random.Random(4)  # the turns are made up for the test
    conversations = {}
    for conv in range(400):
        known = conversations[draw.randrange(conv)] if conv and draw.random() < 0.8 else []
        conversations[conv] = known[:draw.randrange(len(known) + 1)] + [
            (draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "a b", "b a c"])) for _ in range(draw.randrange(6))]
    conversations[-7] = [("user", "again and again")] * 300
    conversations |= {conv: conversations[5] for conv in range(1000, 1200)}
    rows = [(conv, k or None, role or None, text or None, 9, "t") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id bigint")
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0, "")], SCHEMA).repartition(5)
    assert Counter(tuple(r) for r in prefix_trie(turns, members, shard_depths).collect()) == trie(conversations)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
