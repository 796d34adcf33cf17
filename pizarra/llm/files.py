"""Binary files that tasks write to and read from a folder shared by the cluster."""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
from pyarrow import fs
from pyspark import TaskContext


def task_file(folder: str, suffix: str) -> str:
    """A name in the folder that no other attempt of the task uses; readers know only the files of finished tasks."""
    context = TaskContext.get()
    return f"{folder}/part-{context.partitionId():05d}-{context.taskAttemptId()}{suffix}"


@contextmanager
def writing(path: str):
    """An output stream to a new file, whose folder is made if missing."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name, compression=None) as stream:
        yield stream


def reading(path: str):
    """A seekable input file."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def mapped(path: str, kind: str) -> np.ndarray:
    """A flat file of numbers: memory-mapped on a mounted file system, read elsewhere."""
    system, name = fs.FileSystem.from_uri(path)
    if not system.get_file_info(name).size:
        return np.empty(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with system.open_input_file(name) as file:
        return np.frombuffer(file.read(), kind)
