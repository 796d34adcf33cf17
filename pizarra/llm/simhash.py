"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Fingerprints are compared bit-sliced: the bits of many fingerprints are stored
as vertical planes, so that one machine word holds the same bit of 64 of them.
Carry-save counters add up the differing bits of 64 pairs at once, and a block
is given up when all of its distances exceed the radius.

Which fingerprints meet follows from the pigeonhole principle: cut into
``radius + k`` segments, two fingerprints within the radius agree on k whole
segments. Every choice of k segments is a table whose rows are grouped by those
bits. k grows with the number of fingerprints, so groups keep their size. No
pair within the radius is missed.

Defined results: a null, empty or blank text has fingerprint zero and links
like any other; repeated rows share a fingerprint and a component; the
component of a fingerprint without any non-null id is null.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pizarra.llm.links import join_roots, pair_tiles
from pizarra.operators.graph import connected_components
from pizarra.sources.tables import cut_lineage

_GROUP_ROWS = 2048
_TILE_ROWS = 8192
_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = ([b" ".join(words)] if len(words) <= shingle_words else
                map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(shingle_words)))))
    hashes = (xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles)
    counts, total = np.zeros(64, np.int64), 0
    while len(part := np.fromiter(itertools.islice(hashes, _CHUNK), "<u8")):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """SimHash fingerprints as signed 64-bit integers with the same bits."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(value.as_py() or b"", shingle_words) for value in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text.cast("binary"))


def _tables(radius: int, groups: int) -> list[int]:
    """Bit masks of all choices of enough segments to tell so many groups apart."""
    for segments in range(radius + 1, 65):
        cuts = [64 * k // segments for k in range(segments + 1)]
        masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
        agree = segments - radius
        if agree * (64 // segments) >= np.log2(groups) or segments == 64:
            return [sum(chosen) for chosen in itertools.combinations(masks, agree)]
    return [0]


def _planes(values: np.ndarray) -> np.ndarray:
    """64 rows of machine words: bit i of word w in plane b is bit b of value 64 w + i."""
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % 64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits, axis=0, bitorder="little").T).view("<u8")


def within_radius(queries: np.ndarray, values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (query, value) of all pairs that differ in at most ``radius`` bits."""
    planes, full = _planes(values), np.uint64(2**64 - 1)
    width = max(int(radius).bit_length(), 1)
    spare = (1 << width) - 1 - radius  # counters start here, so that one more than the radius overflows
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        query, word = (x.ravel() for x in np.indices((len(part), planes.shape[1]), np.int32))
        counter = [np.full(len(query), full if spare >> k & 1 else 0, np.uint64) for k in range(width)]
        over = np.zeros(len(query), np.uint64)
        flips = np.where(part[None, :] >> np.arange(64, dtype=np.uint64)[:, None] & np.uint64(1), full, np.uint64(0))

        def add(carry: np.ndarray, level: int) -> None:
            for k in range(level, width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            np.bitwise_or(over, carry, out=over)

        for bit in range(0, 63, 3):
            if bit >= 15 and bit % 6 == 3:
                alive = over != full
                query, word, over = query[alive], word[alive], over[alive]
                counter = [x[alive] for x in counter]
                if not len(query):
                    break
            a, b, c = (planes[k][word] ^ flips[k][query] for k in range(bit, bit + 3))
            add(a ^ b ^ c, 0)
            add(a & b | c & (a ^ b), 1)
        else:
            add(planes[63][word] ^ flips[63][query], 0)
            some = over != full
            near = np.unpackbits((~over[some]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(near)
            value = word[some][row].astype(np.int64) * 64 + lane
            real = value < len(values)
            yield query[some][row][real].astype(np.int64) + start, value[real]


def _linked(radius: int):
    """Fold the links within one pair of tiles into edges (src, dst)."""

    def link(rows: pa.Table) -> pa.Table:
        values, tile = (rows.column(name).to_numpy() for name in ("fingerprint", "tile"))
        bits = values.view(np.uint64)
        first = np.flatnonzero(tile == tile.min())
        second = np.flatnonzero(tile == tile.max())
        root = np.arange(len(values))
        if rows.column("first")[0] == rows.column("second")[0] or len(np.unique(tile)) == 2:
            for query, value in within_radius(bits[first], bits[second], radius):
                root = join_roots(root, first[query], second[value])
        moved = root != np.arange(len(root))
        return pa.table({"src": values[moved], "dst": values[root[moved]]})

    return link


def near_duplicates(docs: DataFrame, id_column: str, text: str, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the least id it reaches by links."""
    marked = cut_lineage(docs.select(F.col(id_column).alias("id"),
                                     fingerprints(F.col(text), shingle_words).alias("fingerprint")))
    nodes = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = max(1, nodes.count() // _GROUP_ROWS)
    keys = F.array(*(F.struct(F.lit(k).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))
                              .alias("bits")) for k, mask in enumerate(_tables(radius, groups))))
    rows = (nodes.select("fingerprint", F.explode(keys).alias("key"))
            .select("fingerprint", (F.col("key.t") * F.lit(groups).cast("bigint")
                                    + F.pmod(F.xxhash64("key.bits"), F.lit(groups))).alias("group")))
    edges = (pair_tiles(rows, "group", "fingerprint", _TILE_ROWS).groupBy("group", "first", "second")
             .applyInArrow(_linked(radius), "src bigint, dst bigint"))
    least = F.min("least").alias("component_id")
    labels = cut_lineage(connected_components(nodes.select("fingerprint"), edges, "fingerprint"))
    found = labels.join(nodes, "fingerprint").groupBy("component").agg(least).join(labels, "component")
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
