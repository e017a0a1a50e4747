"""The prefix trie against one built from all beginnings, on made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from connlens.llm import conversations
from connlens.llm.session import prepare_text_session

TURNS = "conv_id long, turn long, role string, text string, path string, depth int"


def made_turns():
    """Invented chats that branch from common first turns; odd rows too."""
    rng = random.Random(3)
    rows = []
    for conv in range(-5, 300):
        texts = ["Be brief." if conv % 3 else "Answer\tin  verse."]
        for _ in range(rng.randrange(6)):
            texts.append(f"say {rng.randrange(3)} " + "word " * rng.randrange(2))
        rows += [(conv, k, "user" if k % 2 else "system", text) for k, text in enumerate(texts)]
    for conv in range(100_000, 100_400):  # many copies of one chat, over several pieces of ids
        rows += [(conv * 700, 1, "user", "Hi there"), (conv * 700, None, "system", "Be brief.")]
    rows += [(900, k, "user", f"turn {k}") for k in range(120)] + [(901, k, "user", f"turn {k}") for k in range(119)]
    rows += [(902, 1, None, "x"), (903, 1, "", "x"), (904, 1, "x", None), (905, None, None, None), (906, 1, "x", ""),
             (907, 1, "a", "b c"), (908, 1, "ab", " c"), (909, 1, "u", "漢 字\x00 \x0b é"), (909, 1, "u", "漢 字\x00 \x0b é"),
             (910, 1, "u", "long " * 200_000), (None, 1, "u", "lost")]
    return [row + ("p", 1) for row in rows]


def brute_force(rows, turnless=()):
    chats = defaultdict(list, {conv: [] for conv in turnless})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {conv: tuple(t[2:] for t in sorted(turns)) for conv, turns in chats.items()}
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(node))))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def turns(spark):
    prepare_text_session(spark)
    return spark.createDataFrame(made_turns(), TURNS).repartition(4).cache()


@pytest.mark.parametrize("container_size", [conversations.CONTAINER_SIZE, 7])
def test_trie_equals_brute_force(turns, container_size):
    got = conversations.prefix_trie(conversations.conversation_paths(turns), container_size)
    found = sorted(map(tuple, got.collect()))
    assert found == sorted(brute_force(made_turns()))


def test_conversations_without_turns(spark):
    prepare_text_session(spark)
    paths = spark.createDataFrame([(7, b""), (3, None), (None, b"")], "conv_id long, path binary")
    assert list(map(tuple, conversations.prefix_trie(paths).collect())) == brute_force([], [3, 7])
    assert conversations.prefix_trie(paths.limit(0)).count() == 0
