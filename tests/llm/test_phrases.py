"""Collocations against counts made one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pizarra.llm import phrases


def _one_by_one(rows, least, most):
    counts, sizes = defaultdict(Counter), Counter()
    for text, language in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            sizes[language or "und"] += len(words)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    counts[language or "und"][tuple(words[k:k + size])] += 1
    found = []
    for language, own in counts.items():
        rows = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < least:
                continue
            score, k = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            held = [n for other, n in own.items() if len(phrase) == 2 and len(other) == 3 and n >= least and phrase in (other[:2], other[1:])]
            if 2 * max(held, default=0) < a:
                rows.append((-score, -a, " ".join(phrase), own[phrase[:k]], own[phrase[k:]]))
        found += [(language, rank, phrase, -a, l, r, sizes[language], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows, key=lambda row: (*row[:2], row[2].encode()))[:most], 1)]
    return sorted(found)


def test_collocations_equal_counts_one_by_one(spark, monkeypatch):
    draw, words = random.Random(4), ["de", "la", "Casa", "ñu", "x\xa0y", "rey", "sol", "mar", "luz", "pan"]
    rows = [(" ".join(draw.choices(words, range(10, 0, -1), k=draw.randrange(30))).replace("sol", "sol,\t") + draw.choice([" de la casa", "", "."]),
             draw.choice(["es", "pt", None])) for _ in range(400)] + [(None, "es"), ("", "en"), (" \t.!", "es"), ("mar luz " * 900, "es")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(5)
    for frequent, group in ((1 / 2000, 1 << 20), (0.2, 500), (0.05, 100)):  # with frequent words spread over groups or not
        monkeypatch.setattr(phrases, "_FREQUENT", frequent)
        monkeypatch.setattr(phrases, "_GROUP_WORDS", group)
        found = phrases.collocations(docs, "text", "lang", least=10, most=40)
        assert sorted(map(tuple, found.collect())) == _one_by_one(rows, 10, 40)


def test_no_phrases_in_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string"), "text", "lang").count() == 0
