"""Repairs against a search through all edits."""

from __future__ import annotations

import heapq
import random
import re

from pizarra.llm.conversations import repair_conversations


def _search(rows):
    """Cheapest edits, letters sorting first, by trying them all in order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = re.sub(r"[ \t-\r]+$", "", text)
        faults.append("gone" if not re.sub(r"[ \t-\r]", "", text) or (role, text) in seen else bare[-1] not in ".!?")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, [tuple(turn) for turn in out]
        if (at, roles[-2:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-2:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role[0], (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, out))
            if faults[at] != "gone":
                heapq.heappush(queue, (cost + faults[at], audit + "K", at + 1, roles + role[:1], (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + faults[at] + 2, audit + "R", at + 1, roles + other[0], (*out, (other, text))))


def test_repairs_equal_a_search_through_all_edits(spark):
    # Made-up turns: few short texts, so that many are blank, repeated or cut off.
    draw, rows = random.Random(2), {}
    for conversation in range(500):
        rows[conversation] = [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                               draw.choice(["a.", "b!", "c", "d?\n", " \t", "", None, "é.", "x y.", f"{k}."])) for k in range(draw.randrange(1, 9))]
    table = [(conversation, *turn, "extra") for conversation, turns in rows.items() for turn in turns]
    docs = spark.createDataFrame(table, "id long, turn long, role string, text string, turns string").repartition(5)
    for row in repair_conversations(docs, "id", "turn", "role", "text").collect():
        turns = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows[row.id]]
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1].encode(), turn[2].encode()))
        assert (row.cost, row.audit, [tuple(turn) for turn in row.repaired]) == _search(turns)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "id long, turn long, role string, text string")
    assert repair_conversations(none, "id", "turn", "role", "text").count() == 0
