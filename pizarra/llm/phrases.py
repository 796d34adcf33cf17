"""Phrase collocations: short phrases whose words keep together, mined from a weighted de Bruijn graph.

The graph's nodes are pairs of neighbouring words and its edges the runs of
three, which lead from their first pair to their last. Each place in a text adds
to one edge; near the end of a piece the missing words are marked, so the edge
records where pieces end. Tasks add up their edges before anything is shuffled.

Edges are dealt out by their first word. So the shorter counts follow where the
edges meet: a pair occurs as often as the edges that leave it, with those that
end there, and a word as often as its pairs. A node whose whole flow goes on
along one edge lies on a path without branches: it is merged into the edge, as
the longer phrase stands for it. Edges from very frequent words are spread by
their further words, and the partial counts of such words and pairs are added.

Defined results: a null or empty text has no words; a null language is ``und``;
rows that repeat count as often as they occur; equal scores go by count, then by
the phrase's bytes; no language has more than ``most`` phrases in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pizarra.llm.ragged import number_words
from pizarra.sources.tables import cut_lineage

#: Lower-cases A-Z and turns the marks that end pieces into a byte that UTF-8 texts never have.
_BREAK = b"\xff"
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10)
_SLICE_WORDS = 1 << 20
#: Words to a group of edges; a group is held in one task's memory.
_GROUP_WORDS = 1 << 20
#: A word is very frequent when it makes up more than this share of all words.
_FREQUENT = 1 / 2000
_EDGES = "language string, part int, words array<string>, edges array<int>, counts array<bigint>"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str], np.ndarray]]:
    """Texts of one language at a time: distinct words, and all words as their numbers, with 0 after each piece."""
    held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    size = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = text.as_py().translate(_PIECES).replace(_BREAK, b" " + _BREAK + b" ").split()
            numbers, parts = held.setdefault(language, ({_BREAK: 0}, []))
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            parts += np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)
            size += len(words) + 1
            if size >= _SLICE_WORDS:
                yield from _joined(held)
                held, size = {}, 0
    yield from _joined(held)


def _joined(held: dict) -> Iterator[tuple[str, list[str], np.ndarray]]:
    for language, (numbers, parts) in held.items():
        yield language, ["", *(word.decode() for word in numbers if word != _BREAK)], np.concatenate(parts)


def _frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words each language has, under a null word, and those that are frequent in a slice."""
    for language, names, index in _slices(batches):
        counts = np.bincount(index, minlength=len(names))
        counts[0] = 0
        some = np.flatnonzero(counts > counts.sum() * _FREQUENT / 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * (len(some) + 1)), pa.array([None, *(names[k] for k in some)], pa.string()),
             pa.array(np.append(counts.sum(), counts[some]))], ["language", "word", "n"])


def _distinct(rows: np.ndarray, numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of word numbers first stands, and which of them each row is."""
    if numbers ** rows.shape[1] < 2**63:
        rows = rows @ np.array([numbers ** k for k in range(rows.shape[1])][::-1], np.int64)
    _, first, place = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    return first, place.ravel()


def _deal_edges(groups: int, frequent: set[str]):
    """Rows of edges by group: all edges of a first word meet in one, those of frequent words are spread."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, names, index in _slices(batches):
            first, second, third = index, np.append(index[1:], 0), np.append(index[2:], [0, 0])[:len(index)]
            # An edge is three word numbers, 0 behind a piece's end.
            edges = np.column_stack([first, second, np.where(second > 0, third, 0)])[first > 0]
            at, place = _distinct(edges, len(names))
            edges, counts = edges[at], np.bincount(place, minlength=len(at))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
            common = np.fromiter((name in frequent for name in names), bool, len(names))
            spread = common[edges[:, 0]]
            mixed = hashes[edges[:, 0]] + np.where(spread, hashes[edges[:, 1]] * np.uint64(3), np.uint64(0))
            mixed += np.where(spread & common[edges[:, 1]], hashes[edges[:, 2]] * np.uint64(5), np.uint64(0))
            part = (mixed >> np.uint64(16)) % np.uint64(groups)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(groups)))
            for start, end in zip(cuts, np.append(cuts[1:], len(order))):
                own = order[start:end]
                used, numbers = np.unique(np.append(0, edges[own]), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language]), pa.array([int(part[own[0]])], pa.int32()),
                     pa.array([[names[k] for k in used[1:]]], pa.list_(pa.string())),
                     pa.array([numbers[1:].astype(np.int32)], pa.list_(pa.int32())), pa.array([counts[own]], pa.list_(pa.int64()))],
                    ["language", "part", "words", "edges", "counts"])

    return deal


def _count_phrases(least: int, frequent: set[str]):
    """Counts of runs of one to three words from the edges of one group.

    Counts of frequent words and pairs may be partial, so they are kept
    however small.
    """

    def count(rows: pa.Table) -> pa.Table:
        lists = rows.column("words").combine_chunks()
        distinct, index, offsets = number_words(lists)
        names = ["", *distinct.to_pylist()]
        edges = rows.column("edges").combine_chunks()
        numbers = edges.flatten().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(rows)), np.diff(edges.offsets.to_numpy()))
        edges = np.where(numbers > 0, np.append(index, 0)[offsets[row] + numbers - 1] + 1, 0).reshape(-1, 3)
        counts = rows.column("counts").combine_chunks().flatten().to_numpy()
        common = np.array([name in frequent for name in names])
        phrases, sizes, found, inner = [], [], [], []
        for size in (3, 2, 1):
            first, place = _distinct(edges[:, :size], len(names))
            total = np.zeros(len(first), np.int64)
            np.add.at(total, place, counts)
            own = edges[first]
            whole = own[:, size - 1] > 0
            partial = common[own[:, :size]].all(axis=1) if size < 3 else np.zeros(len(own), bool)
            some = np.flatnonzero(whole & ((total >= least) | partial))
            # The heaviest single edge on from a pair: all of its flow where the path has no branch.
            onward = np.zeros(len(first), np.int64)
            np.maximum.at(onward, place[edges[:, 2] > 0], counts[edges[:, 2] > 0])
            phrases += [" ".join(names[k] for k in own[at, :size]) for at in some]
            sizes.append(np.full(len(some), size, np.int32))
            found.append(total[some])
            inner.append((onward[some] == total[some]) & ~partial[some] if size == 2 else np.zeros(len(some), bool))
            if size == 3:  # go on with added edges
                edges, counts = own, total
        return pa.table({"language": [rows.column("language")[0].as_py()] * len(phrases), "phrase": pa.array(phrases, pa.string()),
                         "words": np.concatenate(sizes), "n": np.concatenate(found), "inner": np.concatenate(inner)})

    return count


def phrase_counts(docs: DataFrame, text: str, language: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Words per language (``language``, ``n``), and all phrases of one to three words that occur ``least`` times.

    The phrases have columns ``language``, ``phrase``, ``words``, ``n`` and
    ``inner``, which marks pairs inside a path without branches.
    """
    rows = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("language"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    seen = cut_lineage(rows.mapInArrow(_frequent_words, "language string, word string, n bigint")
                       .groupBy("language", "word").agg(F.sum("n").alias("n")))
    sizes = seen.where("word is null").select("language", "n")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # At most as many words as the share allows for each language.
    common = (seen.where("word is not null").join(sizes.withColumnRenamed("n", "all"), "language")
              .where((F.col("n") > F.col("all") * _FREQUENT) & (F.col("n") > total * _FREQUENT)))
    frequent = {row.word for row in common.select("word").distinct().collect()}
    edges = rows.mapInArrow(_deal_edges(max(1, total // _GROUP_WORDS), frequent), _EDGES)
    found = edges.groupBy("language", "part").applyInArrow(
        _count_phrases(least, frequent), "language string, phrase string, words int, n bigint, inner boolean")
    return sizes, cut_lineage(found.groupBy("language", "phrase", "words").agg(F.sum("n").alias("n"), F.max("inner").alias("inner"))
                              .where(F.col("n") >= least))


def collocations(docs: DataFrame, text: str, language: str, least: int = 10, covered_percent: int = 50,
                 most: int = 2000) -> DataFrame:
    """Each language's phrases of two or three words that keep together best.

    A phrase is cut where its parts are bound least: ``score`` is the least of
    1,000,000 * a * a / (l * r), where ``a`` counts the phrase and ``l`` and
    ``r`` its parts. A phrase goes when a longer one holds it in at least
    ``covered_percent`` of its occurrences.
    """
    sizes, counts = phrase_counts(docs, text, language, least)
    part = counts.select("language", "phrase", "n")
    cuts = (counts.where((F.col("words") > 1) & ~F.col("inner"))
            .select("language", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("left", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k")))
            .withColumn("right", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("words"))))
    cuts = (cuts.join(part.select("language", F.col("phrase").alias("left"), F.col("n").alias("l")), ["language", "left"])
            .join(part.select("language", F.col("phrase").alias("right"), F.col("n").alias("r")), ["language", "right"]))
    wide = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}  # their products pass 64 bits
    score = F.call_function("div", wide["a"] * wide["a"] * F.lit(1_000_000).cast("decimal(7,0)"), wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score.cast("bigint")).groupBy("language", "phrase", "words", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = counts.where("words = 3").select("language", F.col("n").alias("longest"), F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    open_ = (scored.join(longer.groupBy("language", "phrase").agg(F.max("longest").alias("longest")), ["language", "phrase"], "left")
             .where((F.col("words") == 3) | F.col("longest").isNull() | (100 * F.col("longest") < covered_percent * F.col("a"))))
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (open_.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(sizes, "language")
            .select("language", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
