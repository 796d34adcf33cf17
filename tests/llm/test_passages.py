"""Removal of repeated passages against a comparison of every window."""

from __future__ import annotations

import random

from pizarra.llm.passages import remove_repeated_passages


def _window_by_window(rows, window):
    first: dict[tuple, float] = {}
    order = [float("inf") if id_ is None else id_ for id_, _ in rows]
    texts = [text.encode().split() if text else [] for _, text in rows]
    for id_, words in zip(order, texts):
        for k in range(len(words) - window + 1):
            run = tuple(words[k:k + window])
            first[run] = min(first.get(run, id_), id_)
    found = []
    for (name, _), id_, words in zip(rows, order, texts):
        covered = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < id_:
                covered.update(range(k, k + window))
        found.append((name, len(words), len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered).decode()))
    return found


def test_removed_words_equal_a_comparison_of_every_window(spark):
    draw = random.Random(8)
    new = lambda size: [f"w{draw.randrange(4000)}" for _ in range(size)]
    shared = [new(size) for size in (49, 50, 51, 80, 300)]
    rows = []
    for k in range(60):
        words = new(draw.randrange(90))
        for passage in draw.sample(shared, draw.randrange(4)):
            cut = draw.choice([0, 0, draw.randrange(len(passage))])
            words += passage[cut:] + new(draw.randrange(3))
        rows.append((k * 7 % 60, draw.choice([" ", "\n", " \t"]).join(words)))
    rows += [(70, "a b " * 90), (71, "b a " * 60), (72, None), (73, ""), (74, " \n"), (None, rows[3][1]), (3, rows[5][1]), (3, rows[9][1]),
             (75, "é\xa0ü " * 70), (76, "x é\xa0ü " + "é\xa0ü " * 60), (70, "a b " * 90)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, source string, start int").repartition(6)
    for window in (50, 12):
        found = remove_repeated_passages(docs, "doc_id", "text", window).collect()
        assert sorted(map(tuple, found), key=str) == sorted(_window_by_window(rows, window), key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0
