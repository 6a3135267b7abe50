"""Chat turns from plain transcripts, by a hidden Markov model over lines.

Each line of a transcript starts or continues a turn of the system, the user or the
assistant: six hidden states.  What a line shows is a symbol made of its speaker
marker, its length, a final question mark, whether it is indented or a list item, and
whether an empty line stands before it.  Which markers count is decided once for a
transcript; then a line with a role's marker can only start a turn of that role, a line
with a name does not start a system turn, and lines without a marker continue the turn.  Probabilities are counted over labelled
transcripts; Viterbi finds the most likely of the states that are left, so turns are
recovered also where markers are names, or missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
STATES = [f"{role}{part}" for role in ROLES for part in ("", "+")]  # a plus marks a line that continues the turn

#: Speaker names that tell a role.
SPEAKERS = {"system": "system", "instructions": "system",
            "user": "user", "human": "user", "customer": "user", "prompter": "user",
            "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant"}
#: Names that tell a role only where both of a pair occur, since texts begin lines with them too.
PAIRS = {"q": "a", "question": "answer"}
_MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|<\|?|\[)?([^\W\d_][\w .-]{0,29}?)(?:\*\*|\|?>|\])?\s*:\s*(?:\*\*\s*)?")
_LISTED = re.compile(r"\s|[-*+\u2022]\s|\d+[.)]\s")
#: Kind of a marker with a name that tells no role.
OTHER_NAME = 1 + len(ROLES)
SYMBOLS = 5 * 2 * 2 * 2 * 2


def _name(line: str) -> str:
    """The name before the colon that a line begins with, if any."""
    m = _MARKER.match(line)
    return m[1].strip() if m else ""


def speakers(lines: list[str]) -> dict[str, int]:
    """The names that mark speakers in a transcript of these non-empty lines, with the kind of each.

    Kinds are 1 to 3 for a role and ``OTHER_NAME``.  Names that tell a role count wherever
    they stand.  If none tells the user or the assistant, others count in a transcript
    that begins with one of them or with a system marker: first a question and an answer
    mark, then names of up to two capitalised words.  Both need two lines that begin so,
    but after a system marker one question or answer mark is enough.
    """
    names = [_name(line) for line in lines]
    begin = names[0] if names else ""
    roles = {n: 1 + ROLES.index(SPEAKERS[n.lower()]) for n in names if n.lower() in SPEAKERS}
    if set(roles.values()) - {1}:
        return roles
    for asks, answers in PAIRS.items():
        found = {n: 2 + (n.lower() == answers) for n in names if n.lower() in (asks, answers)}
        if found and (begin in roles or begin in found and len(set(found.values())) == 2):
            return roles | found
    others = {n: OTHER_NAME for n in names if n and n not in roles and len(n.split()) <= 2 and n[0].isupper()}
    speaking = sum(n in others for n in names)
    return roles | others if speaking > 1 and (begin in roles or begin in others and len(others) > 1) else roles


def symbols(text: str) -> list[tuple[int, int]]:
    """``(kind of marker, symbol)`` of each non-empty line."""
    lines, out, gap = text.split("\n"), [], 1
    known = speakers([line for line in lines if line.strip()])
    for line in lines:
        if line.strip():
            kind = known.get(_name(line), 0)
            rest = line[_MARKER.match(line).end():] if kind else line
            shape = (len(rest) > 80, rest.rstrip().endswith("?"), bool(not kind and _LISTED.match(line)), gap)
            symbol = kind
            for bit in shape:
                symbol = 2 * symbol + bit
            out.append((kind, symbol))
            gap = 0
        else:
            gap = 1
    return out


def possible(kinds: list[int]) -> np.ndarray:
    """Which states each line can have, by the kinds of markers of all lines."""
    allowed = np.ones((len(kinds), len(STATES)), bool)
    for i, kind in enumerate(kinds):
        if kind == OTHER_NAME:
            allowed[i, 0] = False
        elif kind:
            allowed[i] = [s == ROLES[kind - 1] for s in STATES]
        elif i and set(kinds) - {0, 1}:
            allowed[i] = [s.endswith("+") for s in STATES]
    if len(kinds):
        allowed[0] &= [not s.endswith("+") for s in STATES]
    return allowed


def fit(labelled: DataFrame) -> np.ndarray:
    """Log probabilities (one row per state: start, next states, symbols) from labelled transcripts.

    ``labelled`` has ``transcript`` and ``states``, the state of each non-empty line.
    Counts cover all rows; every event gets one count more.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((len(STATES), 1 + len(STATES) + SYMBOLS), np.int64)
        for batch in batches:
            for text, states in zip(batch.column("transcript").to_pylist(), batch.column("states").to_pylist(), strict=True):
                seen = [symbol for _, symbol in symbols(text or "")]
                if not seen or len(seen) != len(states or []):
                    continue
                at = [STATES.index(s) for s in states]
                n[at[0], 0] += 1
                np.add.at(n, (at[:-1], [1 + s for s in at[1:]]), 1)
                np.add.at(n, (at, [1 + len(STATES) + s for s in seen]), 1)
        row, column = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(n[row, column])], ["row", "column", "n"])

    counts = np.ones((len(STATES), 1 + len(STATES) + SYMBOLS))
    for r in labelled.select("transcript", "states").mapInArrow(of, "row long, column long, n long").groupBy(
            "row", "column").agg(F.sum("n").alias("n")).collect():
        counts[r.row, r.column] += r.n
    start, moves, shown = np.split(counts, [1, 1 + len(STATES)], axis=1)
    return np.log(np.hstack([start / start.sum(), moves / moves.sum(1, keepdims=True), shown / shown.sum(1, keepdims=True)]))


#: A line can continue only a turn of its own role.
FOLLOWS = np.array([[not to.endswith("+") or state.removesuffix("+") == to[:-1] for to in STATES] for state in STATES])


def decode(model: np.ndarray, seen: list[int], allowed: np.ndarray) -> list[str]:
    """The most likely states of a row of symbols (Viterbi) among those ``allowed`` for each."""
    start, moves, shown = model[:, 0], np.where(FOLLOWS, model[:, 1:1 + len(STATES)], -np.inf), model[:, 1 + len(STATES):]
    best, back = np.where(allowed[0], start + shown[:, seen[0]], -np.inf), []
    for s, states in zip(seen[1:], allowed[1:], strict=True):
        reach = best[:, None] + moves
        back.append(reach.argmax(0))
        best = np.where(states, reach.max(0) + shown[:, s], -np.inf)
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return [STATES[s] for s in reversed(path)]


def turns(model: np.ndarray, transcript: str | None) -> list[tuple[str, str]]:
    """``(role, text)`` of the turns of a transcript, without the markers that count.

    Empty lines and indentation inside a turn stay; empty lines around it go.
    """
    text = transcript or ""
    seen = symbols(text)
    if not seen:
        return []
    states = iter(zip(decode(model, [s for _, s in seen], possible([k for k, _ in seen])), (k for k, _ in seen), strict=True))
    found: list[tuple[str, list[str]]] = []
    for line in text.split("\n"):
        state, kind = next(states) if line.strip() else ("+", 0)
        if not state.endswith("+"):
            found.append((state, [line[_MARKER.match(line).end():] if kind else line]))
        elif found:
            found[-1][1].append(line)
    return [(role, re.sub(r"\A(?:[^\S\n]*\n)+|\s+\Z", "", "\n".join(lines))) for role, lines in found]


def chat_turns(transcripts: DataFrame, model: np.ndarray) -> DataFrame:
    """The turns of every row of ``transcripts`` (conv_id, transcript).

    Returns ``conv_id``, ``turn`` (from 0), ``role``, ``text`` and ``rendered``: the turn in
    canonical form, its role between ``<|`` and ``|>`` on a line above its text.  A null or
    empty transcript has no turns; repeated rows are parsed one by one; other
    columns are ignored.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"role": r, "text": t} for r, t in turns(shared.value, x)] for x in batch.column("transcript").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(
                found, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))], ["conv_id", "turns"])

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    parsed = transcripts.select("conv_id", "transcript").mapInArrow(of, f"conv_id {kind}, turns array<struct<role:string,text:string>>")
    return parsed.select("conv_id", F.posexplode("turns").alias("turn", "t")).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "t.role", "t.text",
        F.concat(F.lit("<|"), F.col("t.role"), F.lit("|>\n"), F.col("t.text"), F.lit("\n")).alias("rendered"))
