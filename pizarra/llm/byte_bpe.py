"""Byte-level BPE encoding and decoding with Spark higher-order functions.

A text is split into words by the tokenizer's pattern. A task encodes each of
its distinct words about once: a fold over the word's bytes merges the adjacent
pair of lowest rank until no pair has a rank, looking ranks up in a literal map.
Documents then take their ids from the words' ids. Nothing is shuffled, and the
largest unit held in memory is a block of about a quarter of a million words, or
one longer document. Spark gets a block in small parts, its new words first, so
that no row of Spark's is large unless a single document is.

Bytes are held as ISO-8859-1 text, one character per byte, because Spark's
maps and array functions compare text faster than binary values.

Defined results: a null or empty text has no ids; rows with a null id column
and repeated rows are encoded like any other, one result row per input row.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pizarra.llm.ragged import SeenWords, gather, number_words, released, row_slices

#: The split pattern published with the rank files; (?U) gives \\s and \\S their Unicode meaning in Java.
SPLIT_PATTERN = (r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_PLACES = 512
_EDGE = "\u0100"  # stands before and after a word; no byte, so no token holds it
_REST = 1 << 30
_BUCKETS = 1 << 15
_BYTES = "ISO-8859-1"
_BATCH_BYTES = 2 << 20
_PART_WORDS = 1 << 13  # distinct words that are encoded in one row
_PART_PLACES = 1 << 15  # words of documents, as numbers, in one row


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """A literal map from byte text to rank, in buckets by hash so that a lookup compares few keys."""
    tokens = pa.table({"token": [token.decode(_BYTES) for token in ranks], "rank": list(ranks.values())})
    hashed = SparkSession.active().createDataFrame(tokens).select("token", "rank", _bucket(F.col("token")).alias("bucket"))
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank, bucket in hashed.collect():  # as many rows as the vocabulary has tokens
        buckets[bucket][token] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _bucket(piece: Column) -> Column:
    return F.hash(piece).bitwiseAND(_BUCKETS - 1)


def _rank(table: Column, piece: Column) -> Column:
    return F.element_at(F.get(table, _bucket(piece)), piece)


def encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each word of an array of byte texts, as an array of arrays.

    For most words, the fold's state is the array of positions where the word's
    pieces start, closed by the position after its end. Merging two pieces
    removes the second one's start, and all pairs are looked up again. A long
    word keeps its pieces and the ranks of their pairs, so that a merge looks up
    two pairs only, whatever the word's length.
    """

    def encode(word: Column, table: Column) -> Column:
        def joined(starts: Column, pieces: int) -> Column:
            """The text of each run of so many adjacent pieces."""
            return F.transform(F.slice(starts, 1, F.size(starts) - pieces),
                               lambda start, i: F.substring(word, start, F.get(starts, i + pieces) - start))

        def step(starts: Column, _: Column) -> Column:
            # One number per pair of pieces, ordered by rank and then by place, that ends in the second one's start.
            pairs = F.transform(joined(starts, 2), lambda piece, i: _rank(table, piece) * _PLACES + F.get(starts, i + 1))
            return F.when(F.size(starts) > 2, F.coalesce(
                F.array_remove(starts, F.array_min(pairs).bitwiseAND(_PLACES - 1)), starts)).otherwise(starts)

        folded = F.aggregate(F.sequence(F.lit(2), F.length(word)), F.sequence(F.lit(1), F.length(word) + 1), step,
                             lambda starts: F.transform(joined(starts, 1), lambda piece: _rank(table, piece)))
        whole = _rank(table, word)
        return (F.when(whole.isNotNull(), F.array(whole)).when(F.length(word) < _PLACES - 1, folded)
                .otherwise(_fold_long(word, table)))

    return _let(_rank_map(ranks), lambda table: F.transform(words, lambda word: encode(word, table)))


def _fold_long(word: Column, table: Column) -> Column:
    """Token ids of a word, from a fold over its pieces and the ranks of neighbouring ones."""

    def step(state: Column, _: Column) -> Column:
        pieces, ranks = state["pieces"], state["ranks"]

        def merge(at: Column) -> Column:
            return _let(F.concat(F.get(pieces, at - 1), F.get(pieces, at)), lambda joined: F.struct(
                F.concat(F.slice(pieces, 1, at - 1), F.array(joined), F.slice(pieces, at + 2, _REST)).alias("pieces"),
                F.concat(F.slice(ranks, 1, at - 2),
                         F.array(_rank(table, F.concat(F.get(pieces, at - 2), joined)),
                                 _rank(table, F.concat(joined, F.get(pieces, at + 1)))),
                         F.slice(ranks, at + 2, _REST)).alias("ranks")))

        return _let(F.array_position(ranks, F.array_min(ranks)).cast("int"),
                    lambda at: F.when(at.isNull(), state).otherwise(merge(at)))

    pieces = F.concat(F.array(F.lit(_EDGE)), F.split(word, ""), F.array(F.lit(_EDGE)))
    start = _let(pieces, lambda own: F.struct(own.alias("pieces"), F.transform(
        F.slice(own, 2, _REST), lambda piece, i: _rank(table, F.concat(F.get(own, i), piece))).alias("ranks")))
    return F.aggregate(F.sequence(F.lit(2), F.length(word)), start, step, lambda state: F.transform(
        F.slice(state["pieces"], 2, F.size(state["pieces"]) - 2), lambda piece: _rank(table, piece)))


def encode_documents(docs: DataFrame, text: str, ranks: dict[bytes, int], name: str = "token_ids",
                     packed: str = "packed_ids") -> DataFrame:
    """Replace the text column by its token ids: an integer array, and the same as little-endian 32-bit numbers.

    All other columns stay, except those that already have the new names. A batch
    of words is held several times, in the JVM and in Python, so the session's
    limit of bytes in an Arrow batch is set to 2 MB.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    kept = [field for field in docs.schema if field.name not in (text, name, packed)]
    row = T.StructType([*kept, T.StructField(name, T.ArrayType(T.IntegerType()))])
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    blocks = docs.select(*(F.col(f"`{field.name}`") for field in kept), words.alias(name)).mapInArrow(
        _number_blocks, T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("first", T.LongType()),
                                      T.StructField("words", T.ArrayType(T.StringType()))]))
    as_bytes = F.transform("words", lambda word: F.decode(F.encode(word, "UTF-8"), _BYTES))
    encoded = blocks.select("rows", "first", encode_words(as_bytes, ranks).alias("ids"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenWords()
        for batch in released(batches):
            for at in range(batch.num_rows):
                ids = batch.column(2).slice(at, 1).flatten()
                seen.add(batch.column(1)[at].as_py(), ids.flatten().to_numpy().astype(np.uint32),
                         np.diff(ids.offsets.to_numpy()))
                yield _block_rows(batch.column(0).slice(at, 1).flatten(), seen, packed)
                del ids
            del batch

    return encoded.mapInArrow(look_up, T.StructType([*row.fields, T.StructField(packed, T.BinaryType())]))


def _number_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with their words as numbers, each block of them after the words not seen in the task before."""
    seen = SeenWords()
    for batch in released(batches):
        texts = batch.column(batch.num_columns - 1)
        for start, end in row_slices(texts.offsets.to_numpy()):
            distinct, index, offsets = number_words(texts.slice(start, end - start))
            seen.start_block()
            places, first, new = seen.number(distinct)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(places[index], pa.int32()))
            rows = pa.StructArray.from_arrays([*batch.slice(start, end - start).columns[:-1], lists], batch.schema.names)
            for at in range(0, len(new), _PART_WORDS):
                yield _part(rows[:0], first + at, new[at:at + _PART_WORDS])
            for at, to in row_slices(offsets, _PART_PLACES):
                yield _part(rows[at:to], first + len(new), new[:0])
            del rows, lists, distinct, index, offsets, places, new
        del batch, texts


def _part(rows: pa.StructArray, first: int, words: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([_as_one(rows), pa.array([first]), _as_one(words)], ["rows", "first", "words"])


def _as_one(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _block_rows(rows: pa.StructArray, seen: SeenWords, packed: str) -> pa.RecordBatch:
    """The block's documents with the ids of their words joined."""
    *kept, lists = rows.flatten()
    index, offsets = lists.flatten().to_numpy(), lists.offsets.to_numpy()
    tokens, lengths = gather(seen.values, seen.offsets, index)
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets - offsets[0]]
    return pa.RecordBatch.from_arrays(
        [*kept, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.astype(np.int32))),
         pa.BinaryArray.from_buffers(pa.binary(), len(rows), [
             None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))])],
        [*(field.name for field in rows.type), packed])


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for: the tokens' bytes, concatenated."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.decode(_BYTES)
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda token: F.get(table, token)), ""), _BYTES)
