"""Repair of chat conversations: the cheapest edits that give well-formed turns.

A well-formed conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns may be kept, given another role, deleted or inserted.
Every way to do so is a path through a lattice whose nodes are a number of turns read
and the last role written.  A cheapest path is found by Dijkstra's algorithm from
both ends: the searches take turns until no unfinished node can be on a path as
cheap as the best crossing, so that all equally cheap crossings are known, and the
least text of edits among them is taken.

A conversation is one sorted stream of turns, read in blocks.  For each last role a
task keeps only the cheapest edits so far and a running digest of the repaired
turns, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 256
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: What was written last: nothing, a system, a user or an assistant turn.  A conversation may end after the first or last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The role that may follow each state, besides a system turn at the start; and the states before each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
BEFORE = {START: (), SYSTEM: (), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: A turn as the search sees it: the state of its role (None for other roles), whether it must go, the cost of leaving it.
Turn = tuple[int | None, bool, int]
Path = tuple[int, str]


def _onward(turns: list[Turn], i: int, state: int) -> Iterator[tuple[int, int, str, int]]:
    """Edits possible after ``i`` turns in ``state``, as (turns read, new state, edit, cost)."""
    yield i, NEXT[state], "I", INSERT
    if i < len(turns):
        role, doomed, extra = turns[i]
        yield i + 1, state, "D", DELETE
        if not doomed:
            yield (i + 1, NEXT[state], "K", extra) if role == NEXT[state] else (i + 1, NEXT[state], "R", REROLE + extra)
            if state == START and role == SYSTEM:
                yield i + 1, SYSTEM, "K", extra


def _backward(turns: list[Turn], i: int, state: int) -> Iterator[tuple[int, int, str, int]]:
    """Edits that lead to ``state`` after ``i`` turns, as (turns read before, state before, edit, cost)."""
    for before in BEFORE[state]:
        yield i, before, "I", INSERT
    if i:
        role, doomed, extra = turns[i - 1]
        yield i - 1, state, "D", DELETE
        if not doomed:
            for before in BEFORE[state]:
                yield (i - 1, before, "K", extra) if role == state else (i - 1, before, "R", REROLE + extra)
            if state == SYSTEM and role == SYSTEM:
                yield i - 1, START, "K", extra


def cheapest(turns: list[Turn], start: int, ends: tuple[int, ...]) -> Path | None:
    """Cost and edits of the cheapest path from ``start`` to one of ``ends``; of equal ones the least text of edits.

    ``None`` if there is no path.  At equal cost each search finishes nodes in the
    order of turns, so a node's edits are final when it leaves the heap.
    """
    n = len(turns)
    ahead: dict[tuple[int, int], Path] = {(0, start): (0, "")}
    behind: dict[tuple[int, int], Path] = {(n, end): (0, "") for end in ends}
    ahead_heap, behind_heap = [(0, 0, start)], [(0, -n, end) for end in ends]
    done_ahead, done_behind = set(), set()
    best = None
    while ahead_heap and behind_heap and (best is None or ahead_heap[0][0] + behind_heap[0][0] <= best):
        forward = ahead_heap[0][0] <= behind_heap[0][0]
        heap, done, found, other = (ahead_heap, done_ahead, ahead, behind) if forward else (
            behind_heap, done_behind, behind, ahead)
        cost, i, state = heappop(heap)
        i = abs(i)
        if (i, state) in done:
            continue
        done.add((i, state))
        edits = found[i, state][1]
        for j, to, edit, price in (_onward if forward else _backward)(turns, i, state):
            path = (cost + price, edits + edit if forward else edit + edits)
            if (j, to) not in found or path < found[j, to]:
                found[j, to] = path
                heappush(heap, (path[0], j if forward else -j, to))
        if (i, state) in other:
            met = cost + other[i, state][0]
            best = met if best is None else min(best, met)
    crossings = ahead.keys() & behind.keys()
    return min(((ahead[x][0] + behind[x][0], ahead[x][1] + behind[x][1]) for x in crossings), default=None)


def repaired(rows: list[tuple[str | None, str | None]], edits: str, state: int) -> Iterator[tuple[str, str]]:
    """Role and text of every turn that ``edits`` make of ``rows`` (role, text), after a turn of ``state``."""
    turns = iter(rows)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and state == START and role[:1] == "s" else NEXT[state]
        yield (role if edit == "K" else ROLE_NAMES[state]), text


class _Repair:
    """The cheapest repair of the turns read so far, for each state that it may end in."""

    def __init__(self) -> None:
        self.paths = {START: (0, "", hashlib.sha256(), False)}

    def add(self, rows: list[tuple[str | None, str | None, Turn]], last: bool) -> None:
        turns, texts = [r[2] for r in rows], [r[:2] for r in rows]
        longer = {}
        for ends in (ENDS,) if last else [(s,) for s in NEXT]:
            options = []
            for state, (cost, edits, _, _) in self.paths.items():
                if path := cheapest(turns, state, ends):
                    options.append((cost + path[0], edits + path[1], state, len(edits)))
            if options:
                cost, edits, state, old = min(options)
                digest, begun = self.paths[state][2].copy(), self.paths[state][3]
                for role, text in repaired(texts, edits[old:], state):
                    digest.update(f"{'\n' if begun else ''}{role}:{text}".encode())
                    begun = True
                longer[ends[0]] = cost, edits, digest, begun
        self.paths = longer


def _fault(text: Column) -> Column:
    """``blank`` or ``truncated`` for texts without a word or without a closing mark at their end, else null."""
    end = F.substring(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    return F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of ``turn`` (nulls first), then role and text.  Returns
    ``conv_id``; ``gaps``, missing numbers between the least and greatest ``turn``;
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns, each
    counted for its first fault; ``illegal``, neighbours whose roles may not follow each
    other; ``cost`` and ``audit`` of the repair, one letter for each edit: K keep, R give
    another role, D delete, I insert an empty turn; and ``repaired_sha256``, the digest
    of its ``role:text`` lines.

    A row with neither role nor text is no turn; it only keeps its conversation in the
    result, with zeros and an empty audit if there are no turns.  A null text is blank, a
    null role is none of the three.  A null conv_id is a conversation of its own.  Fully
    repeated rows are duplicates.  Other columns are ignored.
    """
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    # Partitioned by conversation, the rows of equal turns are in one place: numbering them needs no other exchange.
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).select(
        "conv_id", "turn", "role", "text", F.when(_fault(F.col("text")) == "blank", "blank").when(
            F.col("copy") > 1, "duplicate").otherwise(_fault(F.col("text"))).alias("fault"))
    rows = rows.sortWithinPartitions(*(F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")))
    kind = turns.schema["conv_id"].dataType
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for some in batched((_report(conv, rows) for conv, rows in groupby(stream(), lambda r: r[0])), 1000):
            yield pa.RecordBatch.from_pylist([dict(zip(["conv_id", *names, "audit", "repaired_sha256"], r, strict=True)) for r in some])

    longs = ", ".join(f"{n} long" for n in names)
    return rows.mapInArrow(reports, f"conv_id {kind.simpleString()}, {longs}, audit string, repaired_sha256 string")


def _report(conv: object, rows: Iterator[tuple]) -> tuple:
    """One result row from the ordered rows (conv_id, turn, role, text, fault) of a conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    numbers, first, number, illegal, before = 0, None, None, 0, None
    repair = _Repair()
    blocks = batched((r for r in rows if r[2] is not None or r[3] is not None), BLOCK_TURNS)
    block = next(blocks, ())
    while True:
        seen = []
        for _, turn, role, text, fault in block:
            if turn is not None and turn != number:
                first, number, numbers = turn if first is None else first, turn, numbers + 1
            if fault:
                faults[fault] += 1
            initial = (role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            seen.append((role, text, (INITIALS.get(initial), fault in ("blank", "duplicate"), TRUNCATED * (fault == "truncated"))))
        following = next(blocks, None)
        repair.add(seen, last=following is None)
        if following is None:
            break
        block = following
    cost, audit, digest, _ = repair.paths[ENDS[0]]
    gaps = number - first + 1 - numbers if numbers else 0
    return conv, gaps, *faults.values(), illegal, cost, audit, digest.hexdigest()
