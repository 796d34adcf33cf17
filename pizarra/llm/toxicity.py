"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples, and
word beginnings, which stand for inflected forms. A term also weighs by how
clearly its share of toxic examples differs from its share of clean ones, so a
few insults count in a long text; a word that no example has tells nothing and
weighs nothing. A term that every document has stands for ordinary text. The
examples lie in an inverted index in blocks with the greatest weight of each
frequent term, which bounds a block's cosines: blocks that cannot hold a nearer
example are skipped, and the result is exact. The neighbours vote by distance,
and a logistic curve, fitted on votes about the examples themselves, turns votes
into chances.

The index holds a sample of at most ``sample_rows`` examples for each label.
Document frequencies count all documents.

Defined results: a null or empty text has only the term of ordinary text;
without labelled examples the score is 0 and there is no evidence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pizarra.llm.ragged import gather, number_words, positions, row_slices
from pizarra.sources.tables import cut_lineage

_BEGINNINGS = (4, 5)
_BLOCK = 256
#: Queries whose cosines with all examples are held at a time.
_QUERIES = 128
_NEIGHBOURS = 15
_ROUNDING = 1e-5  # of cosines in single precision


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")


def _terms(word: str) -> tuple[str, ...]:
    return (word, *(word[:size] + "*" for size in _BEGINNINGS if len(word) >= size))


def term_counts(words: pa.ListArray, number: dict[str, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch of word lists: number of lists, then list, term number and count of each known term, by list."""
    distinct, index, offsets = number_words(words)
    known = [[number[term] for term in _terms(word) if term in number] for word in distinct.to_pylist()]
    starts = np.concatenate([[0], np.cumsum([len(terms) for terms in known], dtype=np.int64)])
    values = np.array([term for terms in known for term in terms], np.int64)
    for first, last in row_slices(offsets):
        terms, lengths = gather(values, starts, index[offsets[first]:offsets[last]])
        rows = np.repeat(np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1])), lengths)
        pairs, counts = np.unique(rows * max(len(number), 1) + terms, return_counts=True)
        yield last - first, pairs // max(len(number), 1), pairs % max(len(number), 1), counts


class BlockMaxIndex:
    """Exact nearest neighbours by cosine among sparse unit vectors.

    Terms that few vectors have are added up from their postings. Frequent terms
    are dense, and are added only in blocks that can still hold a near vector.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        rows = np.repeat(np.arange(len(vectors)), [len(at) for at, _ in vectors])
        columns, weights = (np.concatenate([vector[k] for vector in vectors]) for k in (0, 1))
        self.blocks = (len(vectors) + _BLOCK - 1) // _BLOCK
        frequent = np.flatnonzero(np.bincount(columns, minlength=terms) > len(vectors) / 16)
        self.place = np.full(terms, -1)
        self.place[frequent] = np.arange(len(frequent))
        dense = self.place[columns] >= 0
        self.dense = np.zeros((len(frequent), self.blocks * _BLOCK), np.float32)
        self.dense[self.place[columns[dense]], rows[dense]] = weights[dense]
        self.most = self.dense.reshape(len(frequent), self.blocks, _BLOCK).max(axis=2)
        order = np.flatnonzero(~dense)[np.argsort(columns[~dense], kind="stable")]
        self.rows, self.weights = rows[order].astype(np.int32), weights[order].astype(np.float32)
        self.starts = np.searchsorted(columns[order], np.arange(terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest vectors; equal cosines go by position."""
        return next(self.nearest_each(np.array([0, len(terms)]), terms, weights, count))

    def nearest_each(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray,
                     count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nearest vectors of each query; a query's terms lie between two neighbouring starts."""
        for first in range(0, len(starts) - 1, _QUERIES):
            own = starts[first:first + _QUERIES + 1]
            part = slice(own[0], own[-1])
            for sums, least in zip(*self._cosines(np.repeat(np.arange(len(own) - 1), np.diff(own)), terms[part], weights[part],
                                                  len(own) - 1, count)):
                found = np.flatnonzero(sums >= max(least - _ROUNDING, 1e-12))
                found = found[np.lexsort((found, -np.round(sums[found], 6)))[:count]]
                yield found, sums[found]

    def _cosines(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, queries: int,
                 count: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of each query with all vectors, where those that cannot be among the nearest may be too small, and a
        cosine that so many vectors reach."""
        dense, width = self.place[terms] >= 0, self.blocks * _BLOCK
        at, lengths = positions(self.starts, terms[~dense])
        added = self.weights[at] * np.repeat(weights[~dense], lengths)
        sums = np.bincount(np.repeat(query[~dense] * width, lengths) + self.rows[at], added, queries * width)
        sums = sums.astype(np.float32).reshape(queries, width)
        frequent = np.zeros((queries, len(self.dense)), np.float32)
        frequent[query[dense], self.place[terms[dense]]] = weights[dense]
        bounds = frequent @ self.most + sums.reshape(queries, self.blocks, _BLOCK).max(axis=2)
        least = np.partition(sums, -count, axis=1)[:, -count]
        for block in np.argsort(-bounds.sum(axis=0), kind="stable"):
            some, part = np.flatnonzero(bounds[:, block] >= least - _ROUNDING), slice(block * _BLOCK, (block + 1) * _BLOCK)
            sums[some, part] += frequent[some] @ self.dense[:, part]
            least[some] = np.maximum(least[some], np.partition(sums[some, part], -count, axis=1)[:, -count])
        return sums, least


@dataclass(frozen=True)
class ToxicityModel:
    """Numbered terms, their weights, and the indexed examples."""

    number: dict[str, int]
    scale: np.ndarray
    index: BlockMaxIndex
    examples: np.ndarray  # the least id among the examples of each vector
    toxic: np.ndarray
    count: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def votes(self, found: np.ndarray, cosines: np.ndarray, own: tuple[int, int] | None = None) -> float:
        """The neighbours' share of toxic votes; ``own`` (position, label) is left out."""
        toxic, count = self.toxic[found].astype(float), self.count[found].astype(float)
        if own:
            toxic -= (found == own[0]) * own[1]
            count -= found == own[0]
        weight = np.where(count > 0, cosines ** 2 / (1.01 - cosines), 0)
        return float(weight @ (toxic / np.maximum(count, 1)) / max(weight.sum(), 1e-12))

    def chance(self, share: float) -> float:
        return float(1 / (1 + np.exp(-(self.curve[0] * share + self.curve[1]))))


def _units(size: int, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray,
           scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors of so many rows, with the term of ordinary text, the last one, added: starts, terms and weights."""
    rows = np.concatenate([rows, np.arange(size)])
    order = np.argsort(rows, kind="stable")
    rows, terms = rows[order], np.concatenate([terms, np.full(size, len(scale) - 1)])[order]
    weights = np.concatenate([1 + np.log(counts), np.ones(size)])[order] * scale[terms]
    return (np.searchsorted(rows, np.arange(size + 1)), terms,
            weights / np.sqrt(np.bincount(rows, weights ** 2, size))[rows])


def _contrast(toxic: np.ndarray, clean: np.ndarray, toxic_size: int, clean_size: int) -> np.ndarray:
    """How many standard errors apart the shares of toxic and of clean examples with a term are."""
    share = (toxic + clean + 1) / (toxic_size + clean_size + 2)
    return np.abs(toxic / toxic_size - clean / clean_size) / np.sqrt(share * (1 - share) * (1 / toxic_size + 1 / clean_size))


def _fit_curve(shares: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance by share of votes, by Newton steps; ``rows`` weighs the examples."""
    features, solution = np.column_stack([shares, np.ones(len(shares))]), np.zeros(2)
    for _ in range(50):
        chances = 1 / (1 + np.exp(-features @ solution))
        slope = features.T @ (rows * (chances - labels)) + 0.1 * solution
        bend = (features * (rows * chances * (1 - chances))[:, None]).T @ features + 0.1 * np.eye(2)
        solution = solution - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(solution[0]), float(solution[1])


def train(docs: DataFrame, labels: DataFrame, id_column: str, text: str, label: str,
          sample_rows: int = 3000) -> ToxicityModel | None:
    """A model from the labelled rows of ``labels`` (id, label 0 or 1); None when either label is missing."""
    given = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {row[0]: row[1] for row in given.groupBy("label").count().collect()}
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (given.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows)
              .select("id", "label").distinct())
    sample = cut_lineage(docs.select(F.col(id_column).alias("id"), words_of(F.col(text)).alias("words"))
                         .join(F.broadcast(chosen), "id"))
    found = sample.select(F.explode("words").alias("word")).where("word != ''").distinct().toArrow()["word"]
    number: dict[str, int] = {}  # bounded by sample_rows, like all that follows
    for word in sorted(found.to_pylist()):
        for term in _terms(word):
            number.setdefault(term, len(number))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for size, rows, terms, counts in term_counts(batch.column(2), number):
                starts = pa.array(np.searchsorted(rows, np.arange(size + 1)), pa.int32())
                own = batch.slice(first, size)
                first += size
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), *(pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32)))
                                                     for x in (terms, counts))], ["id", "label", "terms", "counts"])

    examples = sample.select("id", "label", "words").mapInArrow(
        tally, "id bigint, label int, terms array<int>, counts array<int>").toArrow().sort_by("id").combine_chunks()
    toxic = examples["label"].to_numpy().astype(np.int64)
    if len(np.unique(toxic)) < 2:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(number) + 1, np.int64)
        for batch in batches:
            for size, _, terms, _ in term_counts(batch.column(0), number):
                held += np.bincount(terms, minlength=len(held))
                held[-1] += size
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "documents"])

    frequency = np.zeros(len(number) + 1)
    counted = (docs.select(words_of(F.col(text)).alias("words")).mapInArrow(count, "term bigint, documents bigint")
               .groupBy("term").agg(F.sum("documents").alias("documents"))).toArrow()  # as many rows as the examples have terms
    frequency[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    scale = np.log((1 + frequency[-1]) / (1 + frequency)) + 1

    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    starts, terms, counts = terms.offsets.to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy()
    marks = np.repeat(toxic == 1, np.diff(starts))
    marked, clean = (np.bincount(terms[marks == k], minlength=len(number)) for k in (True, False))
    scale[:-1] *= _contrast(marked, clean, int(toxic.sum()), int((1 - toxic).sum()))
    vectors, groups = [], {}
    for k, (a, b) in enumerate(zip(starts, starts[1:])):
        _, at, own = _units(1, np.zeros(b - a, np.int64), terms[a:b], counts[a:b], scale)
        vectors.append((at.astype(np.int32), own.astype(np.float32)))
        groups.setdefault(hashlib.sha256(vectors[-1][0].tobytes() + vectors[-1][1].tobytes()).digest(), []).append(k)
    starts = np.cumsum([0, *(len(at) for at, _ in vectors)])
    # Similar vectors lie in the same blocks when sorted by their heaviest term.
    members = sorted(groups.values(), key=lambda own: (int(vectors[own[0]][0][vectors[own[0]][1].argmax()]), own[0]))
    ids = np.array(examples["id"].to_pylist())
    model = ToxicityModel(number, scale, BlockMaxIndex([vectors[own[0]] for own in members], len(scale)),
                          np.array([ids[own].min() for own in members]), np.array([toxic[own].sum() for own in members]),
                          np.array([len(own) for own in members]))
    shares, share_labels = np.empty(len(toxic)), toxic
    nearest = list(model.index.nearest_each(starts, *(np.concatenate([vector[k] for vector in vectors]) for k in (0, 1)),
                                            _NEIGHBOURS))
    for place, own in enumerate(members):
        for value in (0, 1):
            same = [k for k in own if toxic[k] == value]
            if same:
                shares[same] = model.votes(*nearest[own[0]], (place, value))
    weights = np.where(toxic == 1, sizes[1] / toxic.sum(), sizes[0] / (1 - toxic).sum())
    return ToxicityModel(number, scale, model.index, model.examples, model.toxic, model.count,
                         _fit_curve(shares, share_labels, weights * len(toxic) / (sizes[0] + sizes[1])))


def score(docs: DataFrame, text: str, model: ToxicityModel | None) -> DataFrame:
    """Add ``score``, the chance that a text is toxic, and ``evidence``, the ids of the nearest examples."""

    @F.arrow_udf("score double, evidence array<bigint>")
    def judge(words: pa.Array) -> pa.Array:
        kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
        if model is None:
            return pa.array([{"score": 0.0, "evidence": []}] * len(words), kind)

        found = []
        for size, rows, terms, counts in term_counts(words, model.number):
            for near, cosines in model.index.nearest_each(*_units(size, rows, terms, counts, model.scale), _NEIGHBOURS):
                found.append({"score": model.chance(model.votes(near, cosines)), "evidence": model.examples[near[:3]].tolist()})
        return pa.array(found, kind)

    told = docs.withColumn("_told", judge(words_of(F.col(text))))
    return told.withColumns({"score": F.col("_told.score"), "evidence": F.col("_told.evidence")}).drop("_told")
