"""Repair of conversations whose turns are missing, repeated, empty, cut off or mislabelled.

A repaired conversation is empty or has an optional system turn followed by pairs of a user and an
assistant turn. The cheapest edits that lead there are found for many conversations at once:

1. Every turn becomes one symbol for its role and fault, so a conversation is a short string.
2. Re-Pair replaces symbol pairs that are frequent over all strings by rules, again and again.
3. Each symbol has a min-plus transfer matrix: for every state before and after it (nothing yet,
   after a system, user or assistant turn), the least cost and the edits with that cost. A rule's
   matrix is the product of those of its two symbols, computed once for all conversations that
   share the rule. The edits are ropes: a product only links the edits of its factors.

A conversation is cut into blocks of at most ``BLOCK_TURNS`` turns whose matrices are multiplied in
order, so a very long one is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.session import store

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
FAULTS = ("none", "truncated", "blank", "duplicate")
ROLES = "sua"  # initials of system, user and assistant; any other role has to change
START, AFTER_USER, AFTER_ASSISTANT = 0, 2, 3  # state 1 is after a system turn
BLOCK_TURNS = 4096
MEMO_UNITS = 100_000
BLANK = r"\x20\x09-\x0D"


class Rope:
    """A string made of two others, put together only when it is read."""

    __slots__ = ("parts", "joined")

    def __init__(self, *parts: "Rope | str"):
        self.parts, self.joined = parts, None

    def __str__(self) -> str:
        if self.joined is None:
            found, stack = [], [self]
            while stack:
                top = stack.pop()
                if isinstance(top, str):
                    found.append(top)
                elif top.joined is not None:
                    found.append(top.joined)
                else:
                    stack.extend(reversed(top.parts))
            self.joined = "".join(found)
        return self.joined


# A matrix maps (state before, state after) to (cost, edits); absent pairs can't be reached.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest way through both matrices; of equal costs, the edits that come first in ASCII.

    Edits of one cost over the same turns never continue each other (more insertions cost more),
    so the smaller of two stays the smaller whatever follows.
    """
    out: Matrix = {}
    for (i, k), (cost_a, edits_a) in first.items():
        for (same, j), (cost_b, edits_b) in second.items():
            if same != k:
                continue
            cost, edits, best = cost_a + cost_b, Rope(edits_a, edits_b), out.get((i, j))
            if best is None or cost < best[0] or cost == best[0] and str(edits) < str(best[1]):
                out[i, j] = cost, edits
    return out


def after_turn(state: int, role: str) -> int | None:
    """The state that a turn with this role's initial leads to; None where it isn't allowed."""
    allowed = {"s": (START,), "u": (START, 1, AFTER_ASSISTANT), "a": (AFTER_USER,)}
    return ROLES.index(role) + 1 if state in allowed.get(role, ()) else None


def insertions() -> Matrix:
    """Any number of inserted user and assistant turns."""
    single = {(i, i): (0, Rope("")) for i in range(4)}
    single |= {(i, after): (INSERT_COST, Rope(INSERT)) for i in range(4) for role in "ua"
               if (after := after_turn(i, role)) is not None}
    return product(single, single)


def turn_symbol(role: int, fault: int) -> str:
    """The symbol of a turn: ``role`` indexes ROLES (3 for others), ``fault`` indexes FAULTS."""
    return chr(ord("A") + 4 * fault + role)


def turn_matrix(role: int, fault: int) -> Matrix:
    """Insertions, then one edit of a turn."""
    edits: Matrix = {(i, i): (DELETE_COST, Rope(DELETE)) for i in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
        ways = [(REROLE, REROLE_COST, r) for r in "ua"] + [(KEEP, 0, r) for r in ROLES[role:role + 1]]
        edits |= {(i, after): (cost + extra, Rope(edit)) for edit, cost, r in ways for i in range(4)
                  if (after := after_turn(i, r)) is not None}
    return product(insertions(), edits)


def compressed(strings: list[str]) -> tuple[list[str], dict[str, str]]:
    """``strings`` written with rules, and the pair of symbols each rule stands for, parts first.

    Each pass replaces the most frequent pairs, as long as a pair occurs twice. Pairs of one pass
    share no symbol, so replacing one doesn't change how often another occurs.
    """
    text, rules = "\n".join(strings), {}
    while True:
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        inside = (codes[1:] != 10) & (codes[:-1] != 10)
        pairs, counts = np.unique((codes[:-1] << 32 | codes[1:])[inside], return_counts=True)
        used: set[int] = set()
        for at in np.argsort(-counts, kind="stable").tolist():
            if counts[at] < 2:
                break
            pair = {int(pairs[at] >> 32), int(pairs[at] & 0xFFFFFFFF)}
            if used & pair:
                continue
            used |= pair
            rule = chr(0xE000 + len(rules))  # private use, then beyond; never a surrogate
            rules[rule] = chr(pairs[at] >> 32) + chr(pairs[at] & 0xFFFFFFFF)
            text = text.replace(rules[rule], rule)
        if not used:
            return text.split("\n"), rules


class Transfer:
    """Matrices of symbol strings; remembers those of strings it has seen."""

    def __init__(self) -> None:
        self.turns = {turn_symbol(role, fault): turn_matrix(role, fault) for role in range(4) for fault in range(4)}
        self.memo: dict[str, Matrix] = {}

    def __call__(self, strings: list[str]) -> list[Matrix]:
        if len(self.memo) > MEMO_UNITS:
            self.memo.clear()
        new = list({string for string in strings if string not in self.memo})
        if new:
            short, rules = compressed(new)
            matrix = dict(self.turns)
            for rule, (left, right) in rules.items():
                matrix[rule] = product(matrix[left], matrix[right])
            for string, symbols in zip(new, short, strict=True):
                whole = matrix[symbols[0]]
                for symbol in symbols[1:]:
                    whole = product(whole, matrix[symbol])
                self.memo[string] = whole
        return [self.memo[string] for string in strings]


def _block_matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    transfer = Transfer()
    for batch in batches:
        found = [sorted(matrix.items()) for matrix in transfer(list(batch["symbols"]))]
        yield batch.assign(ways=[[4 * i + j for (i, j), _ in ways] for ways in found],
                           costs=[[cost for _, (cost, _) in ways] for ways in found],
                           edits=[[str(edits) for _, (_, edits) in ways] for ways in found])


def _cheapest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its blocks, which follow each other in order."""
    legal, end = {(0, 1), (1, 2), (2, 1)}, insertions()
    conversation, state, counts, last = None, {}, [], None

    def result() -> list[tuple]:
        if not state:
            return []
        done = [way for (_, after), way in product(state, end).items() if after in (START, AFTER_ASSISTANT)]
        cost, audit = min((cost, str(edits)) for cost, edits in done)
        return [(conversation, *counts, cost, audit)]

    for batch in batches:
        rows = []
        for key, symbols, ways, costs, edits in zip(*(batch[c] for c in ("conv", "symbols", "ways", "costs", "edits"))):
            if key != conversation:
                rows += result()
                conversation, state, counts, last = key, {(START, START): (0, Rope(""))}, [0] * 4, None
            state = product(state, {divmod(way, 4): (cost, Rope(edit))
                                    for way, cost, edit in zip(ways.tolist(), costs.tolist(), edits)})
            marks = [divmod(ord(symbol) - ord("A"), 4) for symbol in symbols]
            roles = [role for _, role in marks]
            for i, fault in enumerate((2, 3, 1)):
                counts[i] += sum(found == fault for found, _ in marks)
            counts[3] += sum(pair not in legal for pair in zip(roles, roles[1:]))
            counts[3] += last is not None and (last, roles[0]) not in legal
            last = roles[-1]
        yield pd.DataFrame(rows, columns=SUMMARY)
    yield pd.DataFrame(result(), columns=SUMMARY)


SUMMARY = ["conv", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _rows(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts as empty strings, and a digest of both."""
    filled = turns.select(F.struct("conv_id").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    return filled.withColumn("conv", F.to_json("key")).withColumn(
        "digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))))


def _ordered(rows: DataFrame) -> list:
    return [rows["conv"], rows["turn"].asc_nulls_first(), rows["role"], rows["digest"]]


def cheapest_edits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and edits.

    ``gaps`` are turn numbers missing between the smallest and the largest. A turn's first fault
    counts: ``blank`` (no visible character), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (the last visible character ends no sentence). ``illegal`` counts
    neighbours that no repaired conversation has. ``audit`` has one letter per edit: K keep,
    R change the role, D delete, I insert an empty turn. ``cost`` is the least possible.

    Turns are taken by number, null first, and those with one number by role and digest. Null roles
    and texts count as empty. Rows without conv_id form one conversation. Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = _rows(turns)
    visible = F.expr(r"trim(TRAILING ' \t\n\u000B\u000C\r' FROM text)")
    fault = (F.when(visible == "", 2).when(~F.substring(visible, -1, 1).isin(".", "!", "?"), 1).otherwise(0))
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int"),
                               F.lit(0)) - 1, F.lit(len(ROLES)))
    marks = rows.select("key", "conv", "turn", "role", "digest", fault.alias("fault"), role.alias("initial"))
    # Sorted partitions in key order: the row number grows along every conversation.
    placed = store(marks.repartitionByRange(*_ordered(marks)).sortWithinPartitions(*_ordered(marks))
                   .select("*", F.monotonically_increasing_id().alias("place")), "turns")
    repeated = (placed.groupBy("conv", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    symbol = F.char(F.lit(ord("A")) + F.col("initial") + 4 * F.when(
        (F.col("fault") < 2) & (F.col("place") > F.col("first")), 3).otherwise(F.col("fault")))
    marked = placed.join(repeated, ["conv", "digest"], "left").select(
        "conv", "place", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), symbol.alias("symbol"))
    blocks = marked.groupBy("conv", "block").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("place", "symbol"))), lambda x: x["symbol"]), "").alias("symbols"))
    matrices = blocks.mapInPandas(_block_matrices, "conv string, block bigint, symbols string, ways array<int>, "
                                                   "costs array<bigint>, edits array<string>")
    summary = matrices.repartition("conv").sortWithinPartitions("conv", "block").mapInPandas(
        _cheapest, "conv string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")
    gaps = placed.groupBy("conv").agg(F.first("key").alias("key"), F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return gaps.join(summary, "conv").select("key.conv_id", "gaps", *SUMMARY[1:])


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns of each conversation after its edits; its audit comes before its turns."""
    conversation, edits, role, position = None, iter(""), "", 0
    for batch in batches:
        rows = []

        def add(edit: str, kept_role: str, text: str) -> None:
            nonlocal role, position
            role = kept_role if edit == KEEP else "assistant" if role[:1] == "u" else "user"
            rows.append((conversation, position, role, text, edit))
            position += 1

        for key, audit, turn_role, text in zip(batch["conv"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                for _ in edits:
                    add(INSERT, "", "")
                conversation, edits, role, position = key, iter(audit), "", 0
                continue
            while (edit := next(edits)) == INSERT:
                add(INSERT, "", "")
            if edit != DELETE:
                add(edit, turn_role, text)
        yield pd.DataFrame(rows, columns=REPAIRED)
    rows = []
    for _ in edits:
        role = "assistant" if role[:1] == "u" else "user"
        rows.append((conversation, position, role, "", INSERT))
        position += 1
    yield pd.DataFrame(rows, columns=REPAIRED)


REPAIRED = ["conv", "position", "role", "text", "edit"]


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, digest = None, None
    for batch in _repaired(batches):
        done = []
        for key, role, text in zip(batch["conv"], batch["role"], batch["text"]):
            if key != conversation:
                done += [(conversation, digest.hexdigest())] if digest else []
                conversation, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    yield pd.DataFrame([(conversation, digest.hexdigest())] if digest else [], columns=["conv", "repaired_sha256"])


def _edited(turns: DataFrame, edits: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Stream each conversation's audit and then its turns in order through ``function``."""
    rows = _rows(turns).select("conv", F.lit(1).alias("kind"), "turn", "role", "digest", "text",
                               F.lit(None).cast("string").alias("audit"))
    audits = edits.select(F.to_json(F.struct("conv_id")).alias("conv"), F.lit(0).alias("kind"), "audit")
    rows = rows.unionByName(audits, allowMissingColumns=True).repartition("conv")
    order = _ordered(rows)
    return (rows.sortWithinPartitions(order[0], "kind", *order[1:])
            .select("conv", "audit", "role", "text").mapInPandas(function, schema))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``turns`` after the ``edits`` found by :func:`cheapest_edits`.

    One row ``conv_id, position, role, text, edit`` per turn; positions count from 0.
    """
    out = _edited(turns, edits, _repaired, "conv string, position bigint, role string, text string, edit string")
    conv_id = turns.select(F.struct("conv_id").alias("x")).schema["x"].dataType
    return out.select(F.from_json("conv", conv_id)["conv_id"].alias("conv_id"), *REPAIRED[1:])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The result of :func:`cheapest_edits` with a digest of each repaired conversation.

    ``repaired_sha256`` is over ``role:text`` of all turns, joined by newlines. Conversations
    (conv_id) without turns have zeros, no edits and the digest of the empty string.
    """
    edits = store(cheapest_edits(turns), "edits")
    digests = _edited(turns, edits, _digests, "conv string, repaired_sha256 string")
    found = edits.withColumn("conv", F.to_json(F.struct("conv_id"))).drop("conv_id").join(digests, "conv", "left")
    every = conversations.select("conv_id").distinct().withColumn("conv", F.to_json(F.struct("conv_id")))
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(found, "conv", "left").select(
        "conv_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
