"""Conversation repair and prefix trie against plain searches, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

from reelsight.llm.conversation_repair import repair_conversations, repair_report
from reelsight.llm.conversation_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, cost string, words int"
BLANK = "[^\x20\x09-\x0d]"


def plain_repair(rows):
    """Uniform-cost search over (rows read, state) with the smallest (cost, audit) first."""
    seen, faults = set(), []
    for _, role, text in rows:
        full = re.sub("[\x20\x09-\x0d]+$", "", text)
        faults.append("blank" if not full else "duplicate" if (role, text) in seen else "truncated" if full[-1] not in ".!?" else None)
        seen.add((role, text))
    moves = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "done", ("done", "u"): "user"}
    heap, best = [(0, "", 0, "start", ())], {}
    while heap:
        cost, audit, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("start", "done"):
            return faults, cost, audit, lines
        if (at, state) in best:
            continue
        best[at, state] = True
        for symbol, role in (("u", "user"), ("a", "assistant")):
            if (state, symbol) in moves:
                heapq.heappush(heap, (cost + 2, audit + "I", at, moves[state, symbol], (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, lines))
            if faults[at] in (None, "truncated"):
                extra = int(faults[at] == "truncated")
                if (state, role[:1]) in moves:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, moves[state, role[:1]], (*lines, f"{role}:{text}")))
                for symbol, new in (("u", "user"), ("a", "assistant")):
                    if (state, symbol) in moves:
                        heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, moves[state, symbol], (*lines, f"{new}:{text}")))


def test_repairs_equal_an_exhaustive_search(spark):
    draw = random.Random(3)
    roles, texts = ["user", "assistant", "system", "user", "assistant", None, "", "tool"], ["Yes.", "No!", "cut", None, "", "a b?\n", "ä.", "x. y"]
    table = {conv: [(turn, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"T{turn}.")
                    for turn in sorted(draw.sample(range(20), draw.randint(1, 12)))] for conv in range(300)}
    table[300] = [(turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(30_000)]
    table[301] = [(None, "assistant", "First."), (4, "user", "Second.")]
    rows = [(conv, *turn, "x", 1) for conv, turns in table.items() for turn in turns]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, TURNS)
    found = {row.conv_id: row for row in repair_report(repair_conversations(frame)).collect()}
    assert len(found) == len(table)
    for conv, turns in table.items():
        turns = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
        faults, cost, audit, lines = plain_repair(turns)
        row = found[conv]
        assert (row.cost, row.audit) == (cost, audit), (conv, turns)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
        known = [turn for turn, _, _ in turns if turn is not None]
        assert row.gaps == max(known) - min(known) + 1 - len(set(known))
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
    assert repair_report(repair_conversations(frame.limit(0))).count() == 0


def plain_trie(table):
    members, ends = {}, {}
    for conv, turns in table.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    nodes = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(len(longer) == len(other) + 1 and longer[:-1] == other for longer in below)]
        saved = sum((len(members[other]) - 1) * len(re.findall(BLANK + "+", other[-1][1])) for other in below if other)
        joined = ",".join(map(str, sorted(ends.get(node, []))))
        nodes.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                      hashlib.sha256(joined.encode()).hexdigest()))
    return sorted(nodes, key=str)


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(4)
    table = {conv: [(draw.choice(["user", "assistant"]), draw.choice(["Yes  no", "", "a\nb c"])) for _ in range(draw.choice((0, 2, 5, 6)))]
             for conv in range(120)}
    table |= {conv: [("system", "Same text")] + [("user", f"{conv} own")] * 3 for conv in range(200, 240)}
    table |= {conv: list(table[200]) for conv in range(300, 340)}
    rows = [(conv, turn or None, role or None, text or None, "x", 1) for conv, turns in table.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in table for _ in range(2)], "conv_id bigint")
    frame = spark.createDataFrame(rows, TURNS)
    assert sorted(map(tuple, prefix_trie(frame, ids).collect()), key=str) == plain_trie(table)
    assert prefix_trie(frame.limit(0)).count() == 0
    only = prefix_trie(frame.limit(0), ids.limit(1)).collect()
    assert len(only) == 1 and only[0].n_convs == 1 and only[0].n_leaves == 1
