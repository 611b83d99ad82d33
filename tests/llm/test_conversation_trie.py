"""The conversation trie. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from skyledger.llm.conversation_trie import conversation_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows, silent=()):
    """Every opening of every conversation, with sums over all openings that start with it."""
    talks = {c: [] for c in silent}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children),
                                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def found(trie):
    rows = [tuple(r) for r in trie.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: r[2:] for r in rows}


@pytest.mark.parametrize("height,longest", [(2, 12), (3, 7)])
def test_matches_every_opening_compared(spark, height, longest):
    pick = random.Random(height)
    rows = [(conv - 5, turn if pick.random() < 0.9 else None, pick.choice(["user", None]),
             pick.choice(["hi", "hi", "hi", "é", None]), "x")
            for conv in range(25) for turn in range(pick.randint(0, longest))]
    rows += rows[:3]
    silent = [100, -5]
    trie = conversation_trie(spark.createDataFrame(rows, COLUMNS),
                             spark.createDataFrame([(c,) for c in silent], "conv_id long"), height)
    assert found(trie) == brute_force(rows, silent)


def test_one_long_conversation_and_its_copies(spark):
    rows = [(conv, turn, "user", f"turn {turn}", "") for conv in range(3) for turn in range(150)]
    trie = found(conversation_trie(spark.createDataFrame(rows, COLUMNS), band_height=4))
    assert len(trie) == 151 and trie[0, 0][3:5] == (1, 2 * sum(len(r[3]) for r in rows[:150]))
    assert trie[0, 149][1:5] == (3, 1, 1, 2 * len("turn 148turn 149"))


def test_no_conversations(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert conversation_trie(empty).count() == 0
    assert found(conversation_trie(empty, spark.createDataFrame([(4,)], "conv_id long"))) == brute_force([], [4])
    assert conversation_trie(spark.createDataFrame([(None, 1, "user", "hi", "")], COLUMNS)).count() == 0
