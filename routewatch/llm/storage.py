"""Files that tasks write to and read from the folder the cluster shares."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder given as a path or URI."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def write_file(path: str, content: bytes) -> None:
    """Write one file whole; callers give each attempt a name of its own."""
    system, inner = located(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    with system.open_output_stream(inner) as out:
        out.write(content)


def mapped(path: str) -> np.ndarray:
    """The bytes of a file, memory-mapped.

    A file in a remote store is first copied to a local file without a name,
    whose space is freed when the mapping goes.
    """
    system, inner = located(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(inner, np.uint8, "r")
    with tempfile.TemporaryFile() as local, system.open_input_stream(inner) as source:
        while part := source.read(16 << 20):
            local.write(part)
        local.flush()
        return np.frombuffer(mmap.mmap(local.fileno(), 0, access=mmap.ACCESS_READ), np.uint8)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back: a lineage cut that outlives executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """A key of a document by id and content.

    It is never null and tells rows with one id but different texts apart;
    rows that repeat both share it.
    """
    return F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("\x00")), F.col(text))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
