"""Numpy helpers for lists of different lengths held as flat values and offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; memory that they no longer need goes back to the system after each one.

    Python workers stay alive between tasks, several to a core where a stage has
    several Python steps, and would otherwise keep the memory of their largest
    batch. A caller that deletes its own names of a batch has all of it freed.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def number_words(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a batch, each row's words as indices into them, and the rows' offsets."""
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0]


def positions(offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values of the lists at ``index`` lie, one list after the other, and the length of each."""
    lengths = (offsets[index + 1] - offsets[index]).astype(np.int64)
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(offsets[index] - (ends - lengths), lengths), lengths


def gather(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at ``index`` joined into one array, and the length of each."""
    at, lengths = positions(offsets, index)
    return values[at], lengths


def row_slices(offsets: np.ndarray, most: int = 1 << 18) -> list[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` values each; a longer row stands alone."""
    slices, start = [], 0
    while start < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1, start + 1)
        slices.append((start, end))
        start = end
    return slices


class SeenWords:
    """Numbers a task's distinct words in the order they come, and holds a list of values for each.

    When the words take too much memory, all are forgotten and numbering starts anew.
    """

    def __init__(self, most_bytes: int = 1 << 24):
        self.most, self.words = most_bytes, pa.array([], pa.string())
        self.forget()

    def forget(self) -> None:
        self.values, self.offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def start_block(self) -> int:
        """Forget all words if they take too much memory, and return the next number."""
        if self.words.nbytes > self.most:
            self.words = pa.array([], pa.string())
        return len(self.words)

    def number(self, words: pa.Array) -> tuple[np.ndarray, int, pa.Array]:
        """The numbers of distinct words, the first number given out just now, and the words that are new."""
        first = len(self.words)
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        fresh = places < 0
        new = words.filter(pa.array(fresh))
        places[fresh] = first + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        return places, first, new

    def add(self, first: int, values: np.ndarray, lengths: np.ndarray) -> None:
        """Lists of the words numbered from ``first`` on, joined; number 0 comes first after words were forgotten."""
        if not first:
            self.forget()
        self.values = np.concatenate([self.values, values])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
