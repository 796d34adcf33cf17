"""Near-duplicate vectors: exact cosine links within groups, found by int8 products.

Vectors of a group are compared tile by tile. A tile holds each unit vector as
8-bit integers and a scale, with the length of what the rounding left out.
These lengths bound the error of an integer product, so most pairs are decided
by it. Only pairs whose bounds enclose the threshold are computed again in
double precision. Equal vectors are compared once.

Defined results: a vector that is null, empty, zero or holds a null or
non-finite component links with nothing, and so does one whose group is null;
vectors of different lengths never link. Null ids are never a group's least one,
so ``component_id`` is null only where no linked vector has an id; rows with
equal ids stay apart rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pizarra.llm.links import join_roots, pair_tiles
from pizarra.operators.graph import connected_components
from pizarra.sources.tables import cut_lineage

_TILE_ROWS = 4096
_STRIP = 256
_PRODUCT = "node bigint, links bigint, root bigint"


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as integers up to 127 (held as floats for fast products), scales, and lengths of the errors."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None])
    error = np.linalg.norm(units - whole * scale[:, None], axis=1)
    # Sums of products stay exact in single precision while they are below 2**24.
    return whole.astype(np.float32 if units.shape[1] <= 1040 else np.float64), scale, error


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Positions of the pairs of unit vectors whose cosine reaches the threshold, strip by strip."""
    (a, scale_a, error_a), (b, scale_b, error_b) = quantise(left), quantise(right)
    for start in range(0, len(left), _STRIP):
        strip = slice(start, start + _STRIP)
        about = (a[strip] @ b.T).astype(np.float64) * scale_a[strip, None] * scale_b
        bound = error_a[strip, None] * (1 + error_b) + error_b + 1e-12
        linked = about - bound >= threshold
        row, column = np.nonzero((about + bound >= threshold) & ~linked)
        for part in range(0, len(row), 1 << 16):
            i, j = row[part:part + (1 << 16)], column[part:part + (1 << 16)]
            linked[i, j] = np.einsum("ij,ij->i", left[strip][i], right[j]) >= threshold
        row, column = np.nonzero(linked)
        yield row + start, column


def _tile_links(threshold: float):
    def link(rows: pa.Table) -> pa.Table:
        node, copies, tile = (rows.column(name).to_numpy() for name in ("node", "copies", "tile"))
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(node), -1)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of huge and tiny components finite
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        same = rows.column("first")[0] == rows.column("second")[0]
        first, second = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        root, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        if same or tile.min() != tile.max():
            for i, j in linked_pairs(units[first], units[second], threshold):
                i, j = first[i], second[j]
                i, j = i[i != j], j[i != j]
                links += np.bincount(i, copies[j], len(node)).astype(np.int64)
                if not same:
                    links += np.bincount(j, copies[i], len(node)).astype(np.int64)
                root = join_roots(root, i, j)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    return link


def near_vectors(rows: DataFrame, id_column: str, vector: str, group: str, threshold: float) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` (the least id it reaches) and ``kept``."""
    given = rows.select(F.col(id_column).alias("id"), F.col(group).alias("group"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("group").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    given = given.withColumn("vector", F.when(usable, F.col("vector")))
    # Distinct vectors have numbers of their own, as ids can be null or repeat; the checkpoint makes them final.
    nodes = cut_lineage(given.where(F.col("vector").isNotNull()).groupBy("group", "vector")
                        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
                        .withColumn("node", F.monotonically_increasing_id()))
    tiles = pair_tiles(nodes.drop("least").withColumn("group", F.struct("group", F.size("vector").alias("length"))),
                       "group", "node", _TILE_ROWS)
    found = cut_lineage(tiles.groupBy("group", "first", "second").applyInArrow(_tile_links(threshold), _PRODUCT))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(nodes.select("node"), found.select(F.col("node").alias("src"), F.col("root").alias("dst")),
                                 "node").join(nodes.select("node", "least"), "node")
    names = parts.groupBy("component").agg(F.min("least").alias("component_id"))
    known = nodes.join(links, "node", "left").join(parts.join(names, "component").select("node", "component_id"), "node")
    return (given.join(known, ["group", "vector"], "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))
