"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A turn's role and first fault make one letter of its conversation's signature.
The least edits that turn a conversation into one of the wanted form depend on
its signature alone, and those from some turn on only on the rest of it. So the
signatures are read from the end, as an automaton in which equal endings are one
node. For each node and each state of the wanted form, the cost to go and the
first edit of the best rest are found once, from those of the node behind it.

Conversations are range-partitioned and sorted by their reversed signatures.
Neighbours then share the nodes of their common ending, and a task holds only
the nodes of the conversation at hand. Very common signatures are spread by id.

The wanted form is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Keeping a turn (K) costs 0, giving it the role
that is due (R) 2, deleting it (D) 3, and inserting an empty turn (I) 2; a cut-off
turn that stays adds 1. Blank and repeated turns must go. Of equally cheap repairs
the one whose letters sort first wins.

Defined results: null roles and texts count as one space; turns are ordered by
number, null ones first, then by role and text; equal rows are repeats; a
conversation without turns needs no repair. A conversation is the unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where roles lead from each state: at the start, after the system, after a user, after an assistant.
_MOVES = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DUE = ("user", "user", "assistant", "user")
#: By state, behind the last turn: cost to go, edits, the state they lead to, and the place of the edits in sorted order.
_END = ((0, "", 0, 0), (4, "II", 3, 2), (2, "I", 3, 1), (0, "", 3, 0))

_TURNS = "array<struct<role:string,text:string>>"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _letter(role: str, text: str, seen: set) -> tuple[str, str]:
    """A turn's letter, and its first fault: x for one that must go, else the role's initial, upper-case if cut off."""
    bare = text.strip(" \t\n\v\f\r")
    fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
    seen.add((role, text))
    role = role[:1] if role[:1] in tuple("sua") else "o"
    return ("x" if fault in ("blank", "duplicate") else role.upper() if fault else role), fault


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part, rows = batch.slice(start, 1000), []
            for own in part.column(1):
                turns, seen = own.as_py(), set()
                letters = [_letter(turn["role"], turn["text"], seen) for turn in turns]
                numbers = {turn["turn"] for turn in turns} - {None}
                faults = [fault for _, fault in letters]
                pairs = zip(turns, turns[1:])
                rows.append({
                    "ending": "".join(letter for letter, _ in reversed(letters)),
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{name: faults.count(name) for name in _COUNTS[1:4]},
                    "illegal": sum(a["role"][:1] + b["role"][:1] not in ("su", "ua", "au") for a, b in pairs)})
            found = pa.Table.from_pylist(rows, pa.schema([("ending", pa.string()), *((name, pa.int64()) for name in _COUNTS)]))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(column.combine_chunks() for column in found.columns)],
                                             ["id", "turns", "ending", *_COUNTS])


def node_before(letter: str, behind: tuple) -> tuple:
    """The node of an ending with one more turn in front, by state as in ``_END``."""
    best = []
    for state in range(4):
        options, cost, edits, at = [], 0, "", state
        for _ in range(3):  # more than two inserted turns lead back to a state passed before
            options.append((cost + 3 + behind[at][0], edits + "D", behind[at][3], at))
            if letter != "x":
                late = cost + letter.isupper()
                due = _MOVES[at][_DUE[at][0]]
                options.append((late + 2 + behind[due][0], edits + "R", behind[due][3], due))
                if (kept := _MOVES[at].get(letter.lower())) is not None:
                    options.append((late + behind[kept][0], edits + "K", behind[kept][3], kept))
            cost, edits, at = cost + 2, edits + "I", _MOVES[at][_DUE[at][0]]
        best.append(min(options))
    order = sorted({(edits, rest) for _, edits, rest, _ in best})
    return tuple((cost, edits, to, order.index((edits, rest))) for cost, edits, rest, to in best)


def _apply(turns: list[dict], nodes: list[tuple]) -> tuple[str, list[dict]]:
    """The letters of the best edits and the repaired turns."""
    audit, found, state = [], [], 0
    for turn, node in zip([*turns, None], reversed(nodes)):
        _, edits, to, _ = node[state]
        for edit in edits:
            audit.append(edit)
            if edit == "K":
                found.append({"role": turn["role"], "text": turn["text"]})
            elif edit != "D":
                found.append({"role": _DUE[state], "text": "" if edit == "I" else turn["text"]})
                state = _MOVES[state][_DUE[state][0]]
        state = to
    return "".join(audit), found


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nodes, last = [_END], ""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part, costs, audits, repaired = batch.slice(start, 1000), [], [], []
            for turns, ending in zip(part.column("turns"), part.column("ending").to_pylist()):
                shared = next((k for k, (a, b) in enumerate(zip(last, ending)) if a != b), min(len(last), len(ending)))
                del nodes[shared + 1:]
                for letter in ending[shared:]:
                    nodes.append(node_before(letter, nodes[-1]))
                last = ending
                audit, found = _apply(turns.as_py(), nodes)
                costs.append(nodes[-1][0][0])
                audits.append(audit)
                repaired.append(found)
            yield pa.RecordBatch.from_arrays(
                [part.column(name) for name in ("id", *_COUNTS)] + [
                    pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                    pa.array(repaired, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
                ["id", *_COUNTS, "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its faults by kind, ``cost`` and ``audit`` of the repair, and the ``repaired`` turns.

    ``gaps`` counts missing turn numbers between the least and the greatest,
    ``illegal`` neighbouring turns whose roles cannot follow each other.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col(conversation).alias("id"), F.struct(
        F.col(turn).cast("bigint").alias("turn"), blank(role).alias("role"), blank(text).alias("text")).alias("row"))
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    signed = grouped.mapInArrow(_signatures, "id {}, turns array<struct<turn:bigint,role:string,text:string>>, ending string, {}"
                                .format(rows.schema["id"].dataType.simpleString(), counts))
    ordered = signed.repartitionByRange("ending", "id").sortWithinPartitions("ending", "id")
    return ordered.mapInArrow(_repairs, f"id {rows.schema['id'].dataType.simpleString()}, {counts}, cost bigint, audit string, "
                                        f"repaired {_TURNS}").withColumnRenamed("id", conversation)
