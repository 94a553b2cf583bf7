"""ZIP archives of yearly ``;``-separated CSV members, opened on executors.

The archive table (``path``, ``content``; a Parquet listing or a
``binaryFile`` read) is opened where it is read: archive bytes are not
shuffled.  Each task opens its archives with ``zipfile`` and cuts every data
member, as it decompresses, into pieces of bounded size that end between
records.  The pieces are shuffled and parsed by pyarrow's CSV
reader in separate tasks; members are aligned by header name, not
position.  Mapping the missing-value tokens to NULL happens afterwards in
the JVM.

A first, cheap pass reads only the header line of each member.  It gives
the union schema (declared before the data pass), the required-column
check, and the header inventory.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from routewatch import config as C
from routewatch.functions import null_if_missing

# The functions below run in executor Python workers.  Pickling this module
# by value ships them with each task, so executors need not have the package
# installed (no --py-files or addPyFile step).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA_SUFFIX = ".csv"
CHUNK_BYTES = 8 << 20
BOM = "\ufeff"


def is_data_member(name: str) -> bool:
    """Yearly data files: names ending in ``.csv`` exactly (case matters), any folder."""
    return name.endswith(DATA_SUFFIX) and not name.endswith("/")


def header_fields(line: bytes) -> list[str]:
    """Column names of a member's first line, without byte-order mark or line end."""
    text = line.decode("utf-8")
    if text.startswith(BOM):
        text = text[len(BOM):]
    text = text.rstrip("\r\n")
    if not text:
        return []
    return next(csv.reader([text], delimiter=";", quotechar='"'))


def read_header(fh) -> list[str]:
    """Column names of the first line that is not blank; the file is left behind that line."""
    for line in iter(fh.readline, b""):
        if cols := header_fields(line):
            return cols
    return []


def _data_members(archive: zipfile.ZipFile, path: str) -> list[str]:
    names = sorted(n for n in archive.namelist() if is_data_member(n))
    if not names:
        raise ValueError(f"archive {path} holds no .csv member")
    return names


def _list_headers(batches):
    import pyarrow as pa

    for batch in batches:
        paths = batch.column("archive_path").to_pylist()
        blobs = batch.column("content")
        out_path, out_member, out_cols = [], [], []
        for i, path in enumerate(paths):
            with zipfile.ZipFile(io.BytesIO(blobs[i].as_py())) as archive:
                for name in _data_members(archive, path):
                    with archive.open(name) as fh:
                        cols = read_header(fh)
                    out_path.append(path)
                    out_member.append(name)
                    out_cols.append(cols)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out_path, pa.string()), pa.array(out_member, pa.string()),
             pa.array(out_cols, pa.list_(pa.string()))],
            names=["archive_path", "source_file", "columns"])


# A field in quotes opens only at a field's start; a quote elsewhere is plain text.
_QUOTED = re.compile(rb'(?:(?<=[;\n\r])|\A)"(?:[^"]|"")*+(?:"|\Z)')


def _record_cut(buf: bytes) -> int:
    """End (exclusive) of the last complete record in ``buf``, or 0.

    A record ends at a line feed outside a quoted field.  ``buf`` starts with
    a record.
    """
    gaps, start = [], 0
    for quoted in _QUOTED.finditer(buf):
        gaps.append((start, quoted.start()))
        start = quoted.end()
    gaps.append((start, len(buf)))
    for first, last in reversed(gaps):
        if (cut := buf.rfind(b"\n", first, last)) >= 0:
            return cut + 1
    return 0


def _member_chunks(fh, chunk_bytes: int) -> Iterator[bytes]:
    """The member body in pieces of about ``chunk_bytes``, cut between records."""
    rest = b""
    while True:
        block = fh.read(chunk_bytes)
        if not block:
            break
        buf = rest + block
        cut = _record_cut(buf)
        if cut == 0:
            rest = buf
            continue
        yield buf[:cut]
        rest = buf[cut:]
    if rest.strip():
        yield rest


CHUNK_SCHEMA = "archive_path string, source_file string, chunk long, columns array<string>, body binary"


def member_pieces(path: str, member: str, fh, chunk_bytes: int) -> Iterator:
    """The records of one delimited file as rows of ``CHUNK_SCHEMA``, or nothing if it is blank."""
    import pyarrow as pa

    cols = read_header(fh)
    for k, body in enumerate(_member_chunks(fh, chunk_bytes) if cols else ()):
        yield pa.RecordBatch.from_arrays(
            [pa.array([path]), pa.array([member]), pa.array([k], pa.int64()),
             pa.array([cols], pa.list_(pa.string())), pa.array([body], pa.binary())],
            ["archive_path", "source_file", "chunk", "columns", "body"])


def _split_archives(chunk_bytes: int):
    def run(batches):
        for batch in batches:
            for path, blob in zip(batch.column("archive_path").to_pylist(), batch.column("content")):
                with zipfile.ZipFile(io.BytesIO(blob.as_py())) as archive:
                    for member in _data_members(archive, path):
                        with archive.open(member) as fh:
                            yield from member_pieces(path, member, fh, chunk_bytes)
    return run


def _ragged_chunk(body: bytes, cols: list[str], where: str):
    """Parse a piece whose rows do not all have the header's field count.

    Short rows are padded with missing values; a row with more fields than
    the header is an error, as no column can be assigned to the extras.
    """
    import pyarrow as pa

    records = [r for r in csv.reader(io.StringIO(body.decode("utf-8"), newline=""), delimiter=";", quotechar='"')
               if r]
    for r in records:
        if len(r) > len(cols):
            raise ValueError(f"{where}: a line has {len(r)} fields but the header names {len(cols)}")
    columns = [[r[j] if j < len(r) else None for r in records] for j in range(len(cols))]
    return pa.table([pa.array(c, pa.string()) for c in columns], names=cols)


def _parse_chunks(columns: Sequence[str]):
    import pyarrow as pa
    from pyarrow import csv as pacsv

    names = ["archive_path", "source_file", *columns]
    schema = pa.schema([(n, pa.string()) for n in names])
    parse = pacsv.ParseOptions(delimiter=";", quote_char='"', double_quote=True, escape_char=False,
                               newlines_in_values=True, ignore_empty_lines=True)

    def run(batches):
        for batch in batches:
            paths = batch.column("archive_path").to_pylist()
            members = batch.column("source_file").to_pylist()
            headers = batch.column("columns").to_pylist()
            bodies = batch.column("body")
            for i, path in enumerate(paths):
                cols = headers[i]
                body = bodies[i].as_py()
                try:
                    table = pacsv.read_csv(
                        io.BytesIO(body),
                        read_options=pacsv.ReadOptions(column_names=cols, use_threads=False),
                        parse_options=parse,
                        convert_options=pacsv.ConvertOptions(column_types={c: pa.string() for c in cols},
                                                             strings_can_be_null=False,
                                                             quoted_strings_can_be_null=False))
                except pa.ArrowInvalid:
                    table = _ragged_chunk(body, cols, f"{path}!{members[i]}")
                n = table.num_rows
                if n == 0:
                    continue
                present = dict(zip(table.column_names, table.columns))
                arrays = [pa.array([path] * n, pa.string()), pa.array([members[i]] * n, pa.string())]
                arrays += [present[c].combine_chunks() if c in present else pa.nulls(n, pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)
    return run


def _opened(archives: DataFrame) -> DataFrame:
    """Archives as (archive_path, content); they are opened where they are read."""
    return archives.select(F.col("path").alias("archive_path"), "content")


def parse_pieces(pieces: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Spread pieces of delimited files over tasks and parse them to text columns.

    Adaptive execution sizes the partitions from the shuffled bytes and splits
    large ones.  Streams, which it does not serve, are spread by key.
    """
    schema = ", ".join(f"`{c}` string" for c in ["archive_path", "source_file", *columns])
    spread = (pieces.repartition("archive_path", "source_file", "chunk") if pieces.isStreaming
              else pieces.hint("rebalance"))
    parsed = spread.mapInArrow(_parse_chunks(columns), schema)
    return parsed.select("archive_path", "source_file", *[null_if_missing(c).alias(c) for c in columns])


def member_headers(archives: DataFrame) -> DataFrame:
    """One row per data member: archive path, member name and its header columns."""
    return _opened(archives).mapInArrow(
        _list_headers, "archive_path string, source_file string, columns array<string>")


def header_schema(archives: DataFrame) -> DataFrame:
    """Each header column over all data members: members and archives holding it, required flag."""
    per_col = member_headers(archives).select("archive_path", "source_file",
                                              F.explode(F.array_distinct("columns")).alias("column_name"))
    return (per_col.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("members"), F.count_distinct("archive_path").alias("archives"))
            .withColumn("required", F.col("column_name").isin(*C.REQUIRED_COLUMNS)))


def union_columns(archives: DataFrame, required: Sequence[str] = C.REQUIRED_COLUMNS) -> list[str]:
    """Union of member header names: required ones in their order, then the rest sorted.

    Fails when a required column is absent from every member.  Only the
    distinct header names reach the driver.
    """
    return columns_of(member_headers(archives), required)


def columns_of(headers: DataFrame, required: Sequence[str] = C.REQUIRED_COLUMNS) -> list[str]:
    """Union of the names in the array column ``columns``, checked and ordered as above."""
    found = {r[0] for r in headers.select(F.explode("columns").alias("c")).distinct().collect()}
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"no data file provides required columns: {', '.join(missing)}")
    return [*required, *sorted(found - set(required))]


def scan_archives(archives: DataFrame, columns: Sequence[str] | None = None,
                  chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows of every data member of every archive, as text, tagged with member and archive.

    ``columns`` fixes the output columns; by default they are the union of
    all member headers.  Empty fields and missing-value tokens become NULL.
    Each member is decompressed once and cut between records into pieces
    of about ``chunk_bytes``; only the pieces are shuffled, and parsed by
    separate tasks, so one large archive or member is spread over many tasks.
    """
    cols = list(columns) if columns is not None else union_columns(archives)
    return parse_pieces(_opened(archives).mapInArrow(_split_archives(chunk_bytes), CHUNK_SCHEMA), cols)
