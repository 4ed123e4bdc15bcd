"""Chat formatting with the cheapest repair of each conversation's roles.

A legal conversation has at most one system turn, at its start, then user and assistant turns in
alternation, and ends with the assistant. Dynamic programming over this automaton finds the
cheapest repair: turns may merge with the turn before, take another role, or get an empty turn
put before them. The repaired turns are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``.

The result has one row per input turn; a conversation is the ``rendered`` parts of its turns in
order. Conversations may be longer than any task can hold: rows are dealt out by range, so that a
long one spans tasks, and each task reports for the conversations at its edges only what every
pair of automaton states costs. The states at the edges follow from those few numbers.

Turns go by turn number (nulls first), then role and text. Null ids form one conversation. Roles
are read without case and surrounding space; unknown or null ones are relabelled cheaply. Null
texts are empty. Marker strings inside texts give way to a space, so that what is left of them
cannot join into another marker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import record_batches

START = "start"
CLOSE = "<|im_end|>\n"
FOLLOWERS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(FOLLOWERS)
ROLES = STATES[1:]
MERGE, RELABEL, LABEL_UNKNOWN, INSERT = 1, 2, 1, 3
IMPOSSIBLE = 1 << 40


def _step(state: str, role: str | None, label: str) -> tuple[int, str | None]:
    """Cost of appending a turn of this role under a label, and the empty turn needed before it."""
    named = 0 if role == label else RELABEL if role in ROLES else LABEL_UNKNOWN
    if label in FOLLOWERS[state]:
        return named, None
    if label == state:
        return named + MERGE, None
    for between in FOLLOWERS[state]:
        if label in FOLLOWERS[between]:
            return named + INSERT, between
    return IMPOSSIBLE, None


STEPS = {role: {(s, label): _step(s, role, label) for s in STATES for label in ROLES} for role in (*ROLES, None)}
# What an ending costs in each state: an empty assistant turn closes an open exchange.
ENDINGS = {START: 0, "assistant": 0, "user": INSERT, "system": 2 * INSERT}


def _forward(roles: list[str | None], costs: dict[str, int]) -> tuple[dict[str, int], list[dict[str, str]]]:
    """Least cost of each state after the turns, and for each turn the best state before it."""
    back = []
    for role in roles:
        steps, best, came = STEPS[role], {}, {}
        for label in ROLES:
            cost, before = min((costs.get(s, IMPOSSIBLE) + steps[s, label][0], STATES.index(s)) for s in STATES)
            if cost < IMPOSSIBLE:
                best[label], came[label] = cost, STATES[before]
        costs = best
        back.append(came)
    return costs, back


def repair(roles: list[str | None], entry: str = START, leave: str | None = None) -> list[tuple[str, str]]:
    """For each turn the state before it and its label, at least total cost.

    ``entry`` is the state before the first turn, ``leave`` the state to end in if more turns follow.
    """
    costs, back = _forward(roles, {entry: 0})
    state = leave or min(costs, key=lambda s: (costs[s] + ENDINGS[s], STATES.index(s)))
    path = []
    for came in reversed(back):
        path.append((came[state], state))
        state = came[state]
    return path[::-1]


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _known(role: str | None) -> str | None:
    return role if role in ROLES else None


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per turn: conv_id, position (from 1), turn, role, repaired role, action, its cost and the rendered part.

    Needs the session's checkpoint folder, where the dealt-out turns are kept while both passes read them.
    """
    rows = turns.select(
        F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).cast("long").alias("turn"),
        F.lower(F.trim(F.col(role_column).cast("string"))).alias("role"),
        F.regexp_replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), r"<\|im_(start|end)\|>", " ").alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and last conversation of a task, with its turns there and the cost between every two states."""
        found = []
        for conv, own in groupby(_turns(batches), key=lambda row: row[0]):
            costs, turns_here = {s: {s: 0} for s in STATES}, 0
            for row in own:
                turns_here += 1
                costs = {s: _forward([_known(row[1])], c)[0] for s, c in costs.items()}
            found = [*found[:1], (conv, turns_here, str([[costs[s].get(t, IMPOSSIBLE) for t in STATES] for s in STATES]))]
        part = TaskContext.get().partitionId()
        yield from record_batches(((part, n, *run) for n, run in enumerate(found)), pa.schema(
            [("part", pa.int64()), ("place", pa.int64()), ("conv_id", pa.int64()), ("turns", pa.int64()),
             ("costs", pa.string())]))

    # At most two small rows a task.
    found = dealt.select("conv_id", "role").mapInArrow(
        edges, "part long, place long, conv_id long, turns long, costs string")
    entries, leaves, earlier = _edge_states(sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()

        def parts():
            for conv, own in groupby(_turns(batches), key=lambda row: row[0]):
                own = list(own)
                leave = leaves.get((part, conv))
                path = repair([_known(row[2]) for row in own], entries.get((part, conv), START), leave)
                for n, ((_, turn, role, text), (before, label)) in enumerate(zip(own, path), 1):
                    ends = leave is None and n == len(own)
                    yield conv, earlier.get((part, conv), 0) + n, turn, role, label, *_rendered(text, _known(role), before, label, ends)

        yield from record_batches(parts(), pa.schema(
            [("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("repaired_role", pa.string()),
             ("action", pa.string()), ("cost", pa.int64()), ("rendered", pa.string())]))

    return dealt.mapInArrow(render, "conv_id long, position long, turn long, role string, repaired_role string, "
                                    "action string, cost long, rendered string")


def _edge_states(runs: list[tuple]) -> tuple[dict, dict, dict]:
    """For each conversation that spans tasks: the best states before and after its part in each, and the turns before it."""
    entries, leaves, earlier = {}, {}, {}
    for conv, chain in groupby(runs, key=lambda run: run[2]):
        chain = list(chain)
        if len(chain) == 1:
            continue
        costs, back = [0, *[IMPOSSIBLE] * (len(STATES) - 1)], []
        passed = 0
        for part, _, _, turns, text in chain:
            earlier[part, conv] = passed
            passed += turns
            table = json.loads(text)
            best = [min((costs[s] + table[s][t], s) for s in range(len(STATES))) for t in range(len(STATES))]
            costs = [cost for cost, _ in best]
            back.append([s for _, s in best])
        state = min(range(len(STATES)), key=lambda s: (costs[s] + ENDINGS[STATES[s]], s))
        for at in range(len(chain) - 1, -1, -1):
            if at + 1 < len(chain):
                leaves[chain[at][0], conv] = STATES[state]
            state = back[at][state]
            entries[chain[at][0], conv] = STATES[state]
    return entries, leaves, earlier


def _rendered(text: str, role: str | None, before: str, label: str, ends: bool) -> tuple[str, int, str]:
    """Action, cost and text of one turn. A message is closed by the turn after it, or at the end."""
    cost, inserted = _step(before, role, label)
    merges = before == label
    actions = [name for name, done in (("insert", inserted), ("merge", merges), ("relabel", role != label)) if done]
    if merges:
        part = f"\n{text}"
    else:
        part = CLOSE if before != START else ""
        part += f"<|im_start|>{inserted}\n{CLOSE}" if inserted else ""
        part += f"<|im_start|>{label}\n{text}"
    if ends:
        part += CLOSE
        cost += ENDINGS[label]
        missing = {"user": ("assistant",), "system": ("user", "assistant")}.get(label, ())
        part += "".join(f"<|im_start|>{name}\n{CLOSE}" for name in missing)
        actions += ["close"] * bool(missing)
    return "+".join(actions) or "keep", cost, part
