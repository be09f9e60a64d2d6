"""Repair of conversations against a search over all edits. All chat turns are made up."""

import hashlib
import heapq
import random

import pytest

from mulescope.llm import conversations as c

TURNS = "conv_id bigint, turn bigint, role string, text string, source string"


def brute_force(turns):
    """Cheapest edits of ``turns`` (role, fault), by trying edits in order of cost and letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        tail = "" if not roles else roles[-1]
        if (at, tail) in seen:
            continue
        seen.add((at, tail))
        if at == len(turns) and tail in ("", "a"):
            return cost, audit
        ways = [(2, "I", r, at) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            ways.append((3, "D", "", at + 1))
            if fault in ("none", "truncated"):
                extra = fault == "truncated"
                ways += [(extra, "K", role, at + 1)] + [(2 + extra, "R", r, at + 1) for r in "ua"]
        for more, letter, r, after in ways:
            if r == "" or r in {"": "su", "s": "u", "u": "a", "a": "u"}[tail]:
                heapq.heappush(queue, (cost + more, audit + letter, after, r or tail))


def test_edits_equal_brute_force():
    random.seed(3)
    cases = [[(random.choice("suax"), random.choice(c.FAULTS)) for _ in range(random.randint(1, 9))] for _ in range(400)]
    transfer = c.Transfer()
    strings = ["".join(c.turn_symbol("suax".index(r), c.FAULTS.index(f)) for r, f in case) for case in cases]
    for case, matrix in zip(cases, transfer(strings), strict=True):
        whole = c.product(matrix, c.insertions())
        assert brute_force(case) == min((cost, str(edits)) for (i, j), (cost, edits) in whole.items() if i == 0 and j in (0, 3))


def test_rules_spell_the_strings():
    random.seed(4)
    strings = ["".join(random.choice("ABC") for _ in range(random.randint(1, 40))) for _ in range(50)] + ["A" * 99]
    short, rules = c.compressed(strings)
    spell = lambda s: s if s not in rules else spell(rules[s][0]) + spell(rules[s][1])
    assert ["".join(map(spell, s)) for s in short] == strings
    assert sum(map(len, short)) < sum(map(len, strings))


@pytest.fixture(scope="module")
def chats(spark):
    rows = [(1, 0, "user", "Hi.", "a"), (1, 1, "assistant", "Hello.", "a"), (1, 1, "assistant", "Hello.", "a"),
            (1, 5, "user", "More?", "a"), (2, None, None, None, None), (3, 0, "system", "Be kind.", "b"),
            (3, 1, "assistant", "cut off", "b"), (None, 4, "user", "No number.", "b")]
    return spark.createDataFrame(rows, TURNS)


def test_report_and_turns(spark, chats):
    edits = c.cheapest_edits(chats)
    assert set(edits.columns) == {"conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"}
    found = {row.conv_id: row for row in edits.collect()}
    assert found[1][1:] == (3, 0, 1, 0, 1, 5, "KKDKI")
    assert found[2][1:] == (0, 1, 0, 0, 0, 3, "D")
    assert found[3][1:] == (0, 0, 0, 1, 1, 3, "KIK")
    assert found[None].audit == "KI"
    turns = {}
    for row in c.repaired_turns(chats, edits).orderBy("position").collect():
        turns.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert turns[1] == ["user:Hi.", "assistant:Hello.", "user:More?", "assistant:"]
    assert turns[3] == ["system:Be kind.", "user:", "assistant:cut off"] and 2 not in turns
    asked = spark.createDataFrame([(1,), (2,), (3,), (9,), (None,)], "conv_id bigint")
    report = {row.conv_id: row.repaired_sha256 for row in c.repair_report(chats, asked).collect()}
    assert report == {k: hashlib.sha256("\n".join(turns.get(k, [])).encode()).hexdigest() for k in (1, 2, 3, 9, None)}


def test_long_conversation_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_TURNS", 16)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(400) if i != 200]
    df = spark.createDataFrame(rows, TURNS)
    row = c.cheapest_edits(df.repartition(5)).first()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (1, 1, 2, "K" * 200 + "I" + "K" * 199)
    assert c.repair_report(df.limit(0), df.limit(0)).count() == 0
