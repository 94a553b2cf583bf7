"""Loose yearly ``;``-separated files, read with the parser of the archive members.

Spark lists the files; executors open them, read every header in one job, and
stream the files into pieces cut between records.  No file is held whole, so its
size does not matter.  Columns are aligned by name, quoted fields may hold line
breaks, and a row with more fields than its header is an error.
Each row carries its file's path relative to the root (``historique/1995.csv``).
"""

from __future__ import annotations

import io
import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.sources.archives import CHUNK_BYTES, CHUNK_SCHEMA, DATA_SUFFIX, columns_of, member_pieces, parse_pieces, read_header

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _relative(path_col, root: str):
    plain = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    return F.regexp_replace(path_col, r"^.*?\Q/" + plain.strip("/") + r"\E/", "")


def yearly_files(spark: SparkSession, root: str) -> DataFrame:
    """Path and relative path of the data files under ``root`` (names ending in ``.csv``, case-sensitive)."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    return found.where(F.endswith("path", F.lit(DATA_SUFFIX))).select("path", _relative(F.col("path"), root).alias("source_file"))


def _opened(path: str):
    """A file as a buffered stream, from the local or mounted disk or from a store that Arrow knows by its address."""
    from pyarrow import fs

    if path.startswith("file:"):
        system, inner = fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    else:
        system, inner = fs.FileSystem.from_uri(path)
    return io.BufferedReader(system.open_input_stream(inner, compression=None), 1 << 20)


def _headers(batches):
    import pyarrow as pa

    for batch in batches:
        heads = []
        for path in batch.column("path").to_pylist():
            with _opened(path) as fh:
                heads.append(read_header(fh))
        yield pa.RecordBatch.from_arrays([pa.array(heads, pa.list_(pa.string()))], ["columns"])


def _pieces(batches):
    for batch in batches:
        for path, name in zip(batch.column("path").to_pylist(), batch.column("source_file").to_pylist()):
            with _opened(path) as fh:
                yield from member_pieces("", name, fh, CHUNK_BYTES)


def read_yearly_files(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of every yearly file under ``root`` as text, aligned by header name.

    ``columns`` fixes the output columns (default: required ones, then the
    other header names sorted).  Empty fields and missing-value tokens are
    NULL.  Without a file that has the required columns the read fails.
    """
    files = yearly_files(spark, root)
    columns = list(columns or columns_of(files.mapInArrow(_headers, "columns array<string>")))
    return parse_pieces(files.mapInArrow(_pieces, CHUNK_SCHEMA), columns).drop("archive_path")
