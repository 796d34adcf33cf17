"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

Documents are range-partitioned by id. Each partition writes three flat
little-endian files: ``.bin`` has the token ids, ``.idx`` the position where
each document starts and, last, the number of ids, and ``.doc`` the document
ids. Ids take 16 bits where the vocabulary allows, else 32. Prefix sums over
the partitions' sizes give the position of each file in the whole sequence.

Defined results: a null or empty text has only the end id; documents with equal
ids stay apart in any order; null ids are stored as the least 64-bit integer.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from pizarra.llm.files import mapped, task_file, writing
from pizarra.llm.ragged import SeenWords, gather, number_words, released, row_slices
from pizarra.sources.tables import cut_lineage

_FILES = "part int, path string, documents bigint, tokens bigint"
_TOGETHER = 256  # words encoded in one call
_NULL_ID = -(2**63)
#: White space, and the place between a letter and a punctuation mark other than those of contractions and marked tokens.
_BETWEEN_WORDS = r"[ \n]+|(?=[!-&(-/:-@\[-`{}~])(?<=\p{L})"
_NONE = np.empty(0, np.uint32)


class WordEncoder:
    """Encodes words apart from each other, as their tokenizer would in a text.

    Lower-case words of composed letters need no normalising or cutting. Many
    of them are encoded in one go, as a token that ends a word says so.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.whole, self.plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = json.loads(tokenizer)["model"]["end_of_word_suffix"]
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.seen = SeenWords()
        self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of the words seen so far, joined, with their offsets, and the place of each given word in these."""
        self.seen.start_block()
        places, first, new = self.seen.number(words)
        # Only letters up to this one have lower cases alike everywhere; tokens like <|endoftext|> stand for themselves in one case.
        new = [word.lower() if word.isalpha() and max(word) < "\u0130" else word for word in new.to_pylist()]
        plain = np.fromiter((word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)
                             for word in new), bool, len(new))
        order, values, lengths = [np.flatnonzero(plain), np.flatnonzero(~plain)], [_NONE], [np.zeros(1, np.int64)]
        for own, encode in zip(order, (self._plain, self._whole)):
            for start in range(0, len(own), _TOGETHER):
                found, sizes = encode([new[k] for k in own[start:start + _TOGETHER]])
                values.append(found)
                lengths.append(sizes)
        at = np.empty(len(new), np.int64)
        at[np.concatenate(order)] = np.arange(len(new))
        self.seen.add(first, *gather(np.concatenate(values), np.cumsum(np.concatenate(lengths)), at))
        return self.seen.values, self.seen.offsets, places

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)

    def _whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [one.ids for one in self.whole.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))


def write_tokens(docs: DataFrame, id_column: str, text: str, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the token files in ascending order of id and return a row per file with its ``base``.

    ``tokenizer`` is the JSON text of a tokenizer that lower-cases texts, drops white space and separates words there
    and between a letter and a punctuation mark, and marks the ends of words. Each word is encoded about once in a task.
    """
    kind = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = WordEncoder(tokenizer), task_file(folder, f".{kind[1:]}")
        documents = tokens = 0
        with writing(f"{path}.bin") as bin_, writing(f"{path}.idx") as idx, writing(f"{path}.doc") as doc:
            for batch in released(batches):
                doc.write(batch.column(0).fill_null(_NULL_ID).to_numpy().astype("<i8").tobytes())
                texts = batch.column(1)
                # A batch is worked on in slices of bounded text, so memory does not depend on how long texts are.
                for first, last in row_slices(texts.offsets.to_numpy()):
                    words, index, part = number_words(texts.slice(first, last - first))
                    values, starts, places = encoder.encode(words)
                    ids, lengths = gather(values, starts, places[index])
                    ends = np.concatenate([[0], np.cumsum(lengths)])[part]
                    ids = np.insert(ids, ends[1:], end_id).astype(kind)
                    idx.write((tokens + ends[:-1] + np.arange(last - first)).astype("<i8").tobytes())
                    bin_.write(ids.tobytes())
                    tokens += len(ids)
                    del words, index
                documents += batch.num_rows
                del batch, texts
            idx.write(np.array([tokens], "<i8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]),
                                          pa.array([documents]), pa.array([tokens])],
                                         ["part", "path", "documents", "tokens"])

    words = F.split(F.coalesce(F.col("text"), F.lit("")), _BETWEEN_WORDS)
    ordered = (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = cut_lineage(ordered.select("id", words.alias("words")).mapInArrow(write, _FILES))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(files: DataFrame, packed: bool = False) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` in the whole sequence, and their ids in ``tokens``.

    ``packed`` ids come as the bytes of little-endian unsigned 32-bit numbers instead of an array.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                kind = "<" + file["path"].rpartition(".")[2]
                tokens, offsets = mapped(file["path"] + ".bin", kind), mapped(file["path"] + ".idx", "<i8")
                ids = mapped(file["path"] + ".doc", "<i8")
                for first, last in row_slices(offsets):
                    part, own = offsets[first:last + 1], ids[first:last]
                    ends, values = (part - part[0]).astype(np.int32), tokens[part[0]:part[-1]].astype("<u4")
                    lists = (pa.BinaryArray.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(4 * ends), pa.py_buffer(values)])
                             if packed else pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int32))))
                    yield pa.RecordBatch.from_arrays([pa.array(own, mask=own == _NULL_ID),
                                                      pa.array(part[:-1] + file["base"]), lists],
                                                     ["doc_id", "start", "tokens"])

    # One file to a task: files are as large as the partitions that wrote them.
    spread = files.repartition(max(files.count(), 1), "part")
    return spread.mapInArrow(read, f"doc_id bigint, start bigint, tokens {'binary' if packed else 'array<int>'}")
