"""Token ids in binary files: patched frame-of-reference blocks behind an index.

Documents lie in ascending order of id.  A file cuts its ids into blocks of
``BLOCK_IDS``.  A block keeps its minimum, the differences packed at the width
that ``PACKED_SHARE`` of them fit, and the rest as a list of exceptions; the
index has each block's start.  Which files belong to a dataset, and in which
order, is known from what finished tasks returned, so a file of a lost task is
never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch.llm.bits import U, bundle, pack, unbundle, unpack
from routewatch.llm.bytetext import SPACE, Memo, blocks, shared, sums, text_bytes
from routewatch.llm.storage import mapped, write_file

BLOCK_IDS = 8192
PACKED_SHARE = 0.95
FILE_IDS = 4_000_000
MEMO_PARTS = 1_500_000
END_ID = 2
# White space other than ASCII's that splits no word here: parts may only end behind a byte that cannot belong to it.
WIDE_SPACE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
LETTER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
MARKS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Code ids as patched frame-of-reference blocks."""
    lows, widths, starts, words, places, outliers = [], [], [0], [], [], []
    for first in range(0, len(ids), BLOCK_IDS):
        block = ids[first:first + BLOCK_IDS].astype(np.int64)
        low = int(block.min())
        above = (block - low).astype(U)
        fitting = int((len(above) - 1) * PACKED_SHARE)
        width = int(np.partition(above, fitting)[fitting]).bit_length()
        large = np.flatnonzero(above >> U(width))
        packed = pack(above & U((1 << width) - 1), width)
        lows.append(low)
        widths.append(width)
        words.append(packed)
        starts.append(starts[-1] + len(packed))
        places.append(large + first)
        outliers.append(block[large])
    joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return {"low": np.array(lows, np.uint32), "width": np.array(widths, np.uint8), "start": np.array(starts, np.int64),
            "packed": joined(words, U), "exception_at": joined(places, np.int64), "exception": joined(outliers, np.uint32)}


def unpack_ids(code: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
    """The ids from position ``first`` up to ``last``; only their blocks are read."""
    parts = [np.zeros(0, np.uint32)]
    for block in range(first // BLOCK_IDS, -(-last // BLOCK_IDS)):
        a, b = max(first, block * BLOCK_IDS), min(last, (block + 1) * BLOCK_IDS)
        packed = code["packed"][code["start"][block]:code["start"][block + 1]]
        at = np.arange(a - block * BLOCK_IDS, b - block * BLOCK_IDS)
        parts.append((unpack(packed, int(code["width"][block]), at) + U(code["low"][block])).astype(np.uint32))
    ids = np.concatenate(parts)
    a, b = np.searchsorted(code["exception_at"], [first, last])
    ids[code["exception_at"][a:b] - first] = code["exception"][a:b]
    return ids


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of parts that a byte-level tokenizer treats alone.

    A part begins at white space behind a word, or at a mark behind a letter.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = SPACE[data]
    start = space.copy()
    start[1:] &= ~space[:-1]
    start[2:] &= ~WIDE_SPACE_LEADS[data[:-2]]
    start[3:] &= ~WIDE_SPACE_LEADS[data[:-3]]
    start[1:] |= MARKS[data[1:]] & LETTER[data[:-1]]
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data))


def encoder(tokenizer: str):
    """A function from parts of texts to their ids, for a byte-level tokenizer.

    Parts are encoded many at a time with a zero byte between them, which such a
    tokenizer never joins to its neighbours.  Parts that their surroundings
    could change (white space at the end, a leading apostrophe, a zero byte) are
    encoded one by one.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    one = lambda text: model.encode(text, add_special_tokens=False).ids
    gap = one("\0")

    def encode(parts: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in parts]
        plain = [n for n, p in enumerate(parts) if p[:1] != b"'" and b"\0" not in p and not p.decode()[-1].isspace()]
        for n in set(range(len(parts))).difference(plain):
            out[n] = one(parts[n].decode())
        for first in range(0, len(plain), 1000):
            group = plain[first:first + 1000]
            ids = one(b"\0".join(parts[n] for n in group).decode())
            at = 0
            for n in group:
                end = ids.index(gap[0], at) if n != group[-1] else len(ids)
                out[n], at = ids[at:end], end + 1
        return out
    return encode


def _written(tokenizer: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hashlib.sha256(tokenizer.encode()).hexdigest()
        memo = shared(name, lambda: Memo(encoder(tokenizer), MEMO_PARTS))
        part, number = TaskContext.get().partitionId(), 0
        ids, length, docs, held = [], [], [], 0

        def finish():
            name = f"{folder}/part-{part:06}-{number:04}-{uuid.uuid4().hex}.ids"
            known = pa.chunked_array(docs)
            write_file(name, bundle({"ids": held}, pack_ids(np.concatenate(ids)) | {
                "length": np.concatenate(length), "doc_id": np.asarray(known.fill_null(0)),
                "no_doc_id": np.asarray(known.is_null())}))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [name], "ids": [held]})

        for batch in blocks(batches, "text", 4 << 20):
            data, offsets = text_bytes(batch["text"])
            starts, ends = _parts(data, offsets)
            found, size = memo(data, starts, ends)
            count = sums(size, np.searchsorted(starts, offsets))
            ids.append(np.insert(found, np.cumsum(count), end_id))
            length.append(count + 1)
            docs.append(batch["doc_id"])
            held += len(ids[-1])
            if held >= FILE_IDS:
                yield finish()
                ids, length, docs, held, number = [], [], [], 0, number + 1
        if held:
            yield finish()
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> list[tuple[str, int]]:
    """Encode every whole text and write its ids; returns file names in order with their first id's position.

    Each document ends with ``end_id``.  Documents are ordered by ``doc_id``
    (those without one first), then by a hash of the text.  A null text counts
    as empty.  An empty table gives no file.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer = source.read()
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(count, "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    files = ordered.mapInArrow(_written(tokenizer, folder, end_id), "part long, number long, file string, ids long").collect()
    start, out = 0, []
    for row in sorted(files, key=lambda r: (r.part, r.number)):
        out.append((row.file, start))
        start += row.ids
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            _, code = unbundle(mapped(name))
            bounds = np.concatenate([[0], np.cumsum(code["length"])])
            first = 0
            while first < len(bounds) - 1:
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 1_000_000, "right")) - 1)
                ids = unpack_ids(code, int(bounds[first]), int(bounds[last]))
                cuts = ((bounds[first:last + 1] - bounds[first]) * 4).astype(np.int32)
                raw = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code["doc_id"][first:last], mask=np.array(code["no_doc_id"][first:last])),
                     pa.array(before + bounds[first:last]), pa.array(code["length"][first:last]), raw],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = last


def read_tokens(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """One row per document of the files: id, position of its first id, number of ids, and the ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
