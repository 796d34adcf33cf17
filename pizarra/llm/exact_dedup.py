"""Exact duplicates among documents, found with counting quotient filters.

A document's 64-bit fingerprint splits into a quotient, its high bits, and a
remainder. Each partition builds a filter: per quotient the sorted remainders
with their counts. Filters merge without loss by merging the sorted remainders
of equal quotients. A fingerprint counted once proves its document unique. Only
documents with a fingerprint counted more often go on to verification, where
the SHA-256 digest and length of all their bytes decide.

Texts are compared without ASCII white space. Defined results: null counts as
empty text, and all empty texts are equal; of equal texts the row with the most
characters stays, then the one with the least id; rows that repeat both text
and id all name that id as kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pizarra.sources.tables import cut_lineage

_WHITE_SPACE = " \t\n\v\f\r"
_RUN_ROWS = 8192
_FILTER_ROWS = 1 << 22
_RUNS = "quotient bigint, remainders array<bigint>, counts array<bigint>"


def _runs(values: np.ndarray, counts: np.ndarray, remainder_bits: int) -> pa.RecordBatch:
    """Sorted distinct fingerprints as one row per quotient."""
    quotients = (values >> np.uint64(remainder_bits)).astype(np.int64)
    found, starts = np.unique(quotients, return_index=True)
    offsets = pa.array(np.append(starts, len(values)), pa.int32())
    remainders = (values & np.uint64((1 << remainder_bits) - 1)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(found), pa.ListArray.from_arrays(offsets, pa.array(remainders)),
         pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64)))],
        ["quotient", "remainders", "counts"])


def _partition_filters(remainder_bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= _FILTER_ROWS:
                yield _runs(*np.unique(np.concatenate(held), return_counts=True), remainder_bits)
                held = []
        if held:
            yield _runs(*np.unique(np.concatenate(held), return_counts=True), remainder_bits)

    return build


def _repeated(remainder_bits: int):
    def merge(runs: pa.Table) -> pa.Table:
        remainders, counts = (runs.column(name).combine_chunks().flatten().to_numpy() for name in ("remainders", "counts"))
        order = np.argsort(remainders, kind="stable")  # merges runs that are sorted already
        found, starts = np.unique(remainders[order], return_index=True)
        more = found[np.add.reduceat(counts[order], starts) > 1].view(np.uint64)
        quotient = np.uint64(runs.column("quotient")[0].as_py())
        return pa.table({"fingerprint": (more | quotient << np.uint64(remainder_bits)).view(np.int64)})

    return merge


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The distinct values of a bigint column ``fingerprint`` of so many rows that occur more than once."""
    quotient_bits = max(1, (rows // _RUN_ROWS).bit_length())
    filters = fingerprints.select("fingerprint").mapInArrow(_partition_filters(64 - quotient_bits), _RUNS)
    return filters.groupBy("quotient").applyInArrow(_repeated(64 - quotient_bits), "fingerprint bigint")


def bare_text(text: Column) -> Column:
    """The text without ASCII white space, by which copies are told."""
    return F.translate(F.coalesce(text, F.lit("")), _WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = cut_lineage(docs.select(
        F.col(id_column).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("size"), bare_text(F.col(text)).alias("bare"))
        .select("id", "size", F.xxhash64("bare").alias("fingerprint"), F.octet_length("bare").alias("bytes"),
                F.sha2("bare", 256).alias("text_sha256")))
    again = rows.join(repeated_fingerprints(rows, rows.count()), "fingerprint", "left_semi")
    groups = (again.groupBy("text_sha256", "bytes")
              .agg(F.max(F.struct("size", (-F.col("id")).alias("id"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select("text_sha256", "bytes", (-F.col("best.id")).alias("keep_id"), "group_size"))
    return (rows.join(groups, ["text_sha256", "bytes"], "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))
