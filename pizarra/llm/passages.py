"""Removing long passages that an earlier document already has.

Every run of ``window`` words is an edge of a de Bruijn graph, from the run
without its last word to the run without its first. An edge that also starts in
a document with a smaller id is repeated, and its words go.

Edges are not compared one by one. Each has an anchor, the least hash among its
short runs of words, and neighbouring edges mostly share it. Such a path is one
row. Where all paths with an anchor have the same words, the path does not
branch and is compared as a whole; only the edges of branching paths become
rows of their own. A bitmap of fixed size tells tasks which anchors branch; an
anchor that shares its bit with one of these costs rows, but changes no result.
Joins with the first place of each path or edge give the source of every
repeated edge, and edges that follow each other in both documents compact to
one span. A span counts only when the SHA-256 digests of
its words agree at both places.

Defined results: null and empty texts have no words; documents shorter than a
window lose nothing; a null id comes after all others; of documents with equal
ids none is earlier than the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pizarra.llm.ragged import positions
from pizarra.sources.tables import cut_lineage, run_dir

_SHORT = 17  # words of the runs that anchors are chosen from
_BASE = 0x9E3779B97F4A7C15
_MOST_HASHES = 1 << 19
_BATCH_ROWS = 1 << 16
_LAST = 2**63 - 1
_BITS = 1 << 26  # of the bitmap of branching anchors
_PLACE = "id bigint, print bigint, start int, size int"
_DOC = ["id", "print"]  # tells a document, with equal ids by its text


class _Texts:
    """Words and word hashes of texts; hashes are kept for a task."""

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.powers = self.inverse = np.ones(1, np.uint64)

    def hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > _MOST_HASHES:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Running sums from which the hash of any run of words follows."""
        if len(words) >= len(self.powers):
            size = 2 * len(words) + 2
            self.powers, self.inverse = (np.cumprod(np.append(np.uint64(1), np.full(size, factor, np.uint64)))
                                         for factor in (_BASE, pow(_BASE, -1, 2**64)))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes(words) * self.powers[:len(words)])])

    def runs(self, sums: np.ndarray, start: np.ndarray, size) -> np.ndarray:
        """Hashes of the runs of ``size`` words at these places, the same wherever a run stands."""
        found = (sums[start + size] - sums[start]) * self.inverse[start]
        found = (found ^ found >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def _rows(found: Iterator[tuple], schema: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size from tuples of arrays."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), kind) for column, (_, kind) in zip(zip(*held), schema)],
                                          [name for name, _ in schema])

    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size >= _BATCH_ROWS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _places(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Per text with an edge: its id and print, running sums of its words, and the anchors and places of its paths."""
    texts, short = _Texts(), min(_SHORT, window)
    for batch in batches:
        for id_, print_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = text.as_py().split()
            if len(words) >= window:
                sums = texts.sums(words)
                least = _sliding_least(texts.runs(sums, np.arange(len(words) - short + 1), short), window - short + 1)
                start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                yield texts, id_, print_, sums, least[start], start, np.diff(np.append(start, len(least)))


def _paths(window: int):
    """Paths of edges with one anchor: its hash, a hash of the path's words, and the path's place."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for texts, id_, print_, sums, anchors, start, size in _places(batches, window):
            content = texts.runs(sums, start, size + window - 1) + size.astype(np.uint64)
            yield (anchors.view(np.int64), content.view(np.int64), np.full(len(start), id_), np.full(len(start), print_), start, size)

    names = [("anchor", pa.int64()), ("content", pa.int64()), ("id", pa.int64()), ("print", pa.int64()), ("start", pa.int32()),
             ("size", pa.int32())]
    return lambda batches: _rows(find(batches), names)


def _edges(window: int, branching: np.ndarray):
    """The edges of paths whose anchor has its bit in the bitmap."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for texts, id_, print_, sums, anchors, start, size in _places(batches, window):
            bit = (anchors & np.uint64(_BITS - 1)).astype(np.int64)
            some = np.flatnonzero(branching[bit >> 3] >> (bit & 7) & 1)
            if len(some):
                at, _ = positions(np.append(start, start[-1] + size[-1]), some)  # edges are numbered like the paths' places
                yield texts.runs(sums, at, window).view(np.int64), np.full(len(at), id_), np.full(len(at), print_), at

    names = [("edge", pa.int64()), ("id", pa.int64()), ("print", pa.int64()), ("start", pa.int32())]
    return lambda batches: _rows(find(batches), names)


def _bitmap(anchors: DataFrame) -> np.ndarray:
    """A bit for each anchor's lowest bits, as bytes; as large for any number of anchors."""
    bit = F.col("anchor").bitwiseAND(_BITS - 1)
    held = (anchors.select(F.shiftright(bit, 15).alias("part"), F.bitmap_bit_position(bit.bitwiseAND((1 << 15) - 1) + 1).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    found = np.zeros(_BITS // 8, np.uint8)
    for part, bits in held.collect():
        found[part << 12:(part + 1) << 12] = np.frombuffer(bits, np.uint8)
    return found


def _digests(window: int):
    """SHA-256 of the words of each listed span."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, print_, text, spans in zip(*(batch.column(k) for k in range(4))):
                words, own = text.as_py().split(), spans.as_py()
                digests = [hashlib.sha256(b" ".join(words[span["start"]:span["start"] + span["size"] + window - 1])).digest()
                           for span in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([id_.as_py()] * len(own), pa.int64()), pa.array([print_.as_py()] * len(own), pa.int64()),
                     pa.array([span["start"] for span in own], pa.int32()), pa.array([span["size"] for span in own], pa.int32()),
                     pa.array(digests, pa.binary())], ["id", "print", "start", "size", "digest"])

    return find


def _without(window: int):
    """The words outside the listed spans, joined by single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                kept = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    kept[span["start"]:span["start"] + span["size"] + window - 1] = False
                sizes.append(len(words))
                removed.append(int(len(words) - kept.sum()))
                texts.append(b" ".join([words[k] for k in np.flatnonzero(kept)] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary())], ["name", "n_words", "n_removed", "kept"])

    return cut


def _compact(edges: DataFrame) -> DataFrame:
    """Join edges and paths that follow each other both in a document and in their source."""
    line = [*_DOC, "source.id", "source.print", F.col("source.start") - F.col("start")]
    order = Window.partitionBy(*line).orderBy("start", "size")
    end = F.max(F.col("start") + F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = edges.withColumn("new", F.when(F.col("start") <= end, 0).otherwise(1)).withColumn(
        "span", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (marked.groupBy(*_DOC, F.col("source.id").alias("source_id"), F.col("source.print").alias("source_print"),
                           (F.col("source.start") - F.col("start")).alias("shift"), "span")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"))
            .select(*_DOC, "start", (F.col("end") - F.col("start")).alias("size"), "source_id", "source_print",
                    (F.col("start") + F.col("shift")).alias("source_start")))


def remove_repeated_passages(docs: DataFrame, id_column: str, text: str, window: int = 50) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and the other words, joined by spaces, as ``kept_text``."""
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    given = docs.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(_LAST)).alias("id"), F.xxhash64(body).alias("print"),
                        body.alias("text"), F.col(id_column).alias("name"))
    listed = F.collect_list(F.struct("start", "size")).alias("spans")
    source = F.min(F.struct(*_DOC, "start")).alias("source")
    earlier = F.col("source.id") < F.col("id")

    stored, spark = run_dir(docs.sparkSession, "passages"), docs.sparkSession
    texts = given.select(*_DOC, "text")
    texts.mapInArrow(_paths(window), f"anchor bigint, content bigint, {_PLACE}").write.parquet(f"{stored}/paths")
    paths = spark.read.parquet(f"{stored}/paths")
    anchors = cut_lineage(paths.groupBy("anchor").agg(source, F.max("id").alias("id"), (F.min("content") == F.max("content")).alias("whole"))
                          .where(earlier).drop("id"))
    texts.mapInArrow(_edges(window, _bitmap(anchors.where(~F.col("whole")))),
                     "edge bigint, id bigint, print bigint, start int").write.parquet(f"{stored}/edges")
    edges = spark.read.parquet(f"{stored}/edges")
    first = cut_lineage(edges.groupBy("edge").agg(source, F.max("id").alias("id")).where(earlier).drop("id"))
    # Both joins have a stored side of distinct keys, so that the rows of a frequent key can be dealt to several tasks.
    columns = [*_DOC, "start", "size", "source"]
    spans = cut_lineage(_compact(paths.join(anchors.where("whole"), "anchor").where(earlier).select(columns).unionByName(
        edges.withColumn("size", F.lit(1)).join(first, "edge").where(earlier).select(columns))))

    there = spans.select(F.col("source_id").alias("id"), F.col("source_print").alias("print"),
                         F.col("source_start").alias("start"), "size")
    asked = spans.select(*_DOC, "start", "size").unionByName(there).distinct().groupBy(*_DOC).agg(listed)
    # All columns are asked for in both joins with the texts, which then share one shuffle.
    digests = given.join(asked, _DOC).select(*_DOC, "text", "spans", "name").mapInArrow(
        _digests(window), "id bigint, print bigint, start int, size int, digest binary").distinct()
    at_source = digests.select(*(F.col(name).alias(f"source_{name}") for name in (*_DOC, "start", "digest")), "size")
    equal = (spans.join(digests, [*_DOC, "start", "size"]).join(at_source, ["source_id", "source_print", "source_start", "size"])
             .where(F.col("digest") == F.col("source_digest")).groupBy(*_DOC).agg(listed))
    found = given.join(equal, _DOC, "left").select("name", "text", "spans", *_DOC).mapInArrow(
        _without(window), "name bigint, n_words bigint, n_removed bigint, kept binary")
    return found.select(F.col("name").alias(id_column), "n_words", "n_removed", F.decode("kept", "UTF-8").alias("kept_text"))
