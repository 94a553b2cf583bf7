"""SimHash near-duplicates through an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits share at
least ``8 - max_bits`` bytes in place.  A posting list for one byte would hold
1/256 of all fingerprints, so the index lists fingerprints by three bytes at
once.  With four shared bytes, 20 choices of three positions are enough for
every pair to meet.  Inside a list the shared bytes of each pair are tallied;
pairs that reach the guaranteed number are verified by their differing bits.

A list gives each fingerprint one link to the smallest of its connected
fingerprints, never all its pairs.  Lists longer than ``LIST_ROWS`` are cut
into parts, and every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from routewatch.llm.bytetext import blocks
from routewatch.llm.graph import components
from routewatch.llm.storage import free_name, row_key, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LIST_ROWS = 4096
FLUSH_ROWS = 200_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is 1 if more than half of the shingle hashes set it."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    last = ends[size - 1:] or ends[-1:]
    digests = [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)]
    bits = np.unpackbits(np.array(digests, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = 2 * bits.sum(axis=0, dtype=np.int64) > len(digests)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def _fingerprinted(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            codes = np.fromiter((fingerprint(t, size) for t in batch["text"].to_pylist()), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(codes.view(np.int64))],
                                             ["doc_id", "key", "fp"])
    return run


def byte_places(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions of which every pair within ``max_bits`` shares at least one whole.

    With four shared bytes, three groups of positions give the sets: three from
    one group, or two from a group and one from the next.
    """
    shared = 8 - max_bits
    if not 1 <= shared <= 8:
        raise ValueError("max_bits must lie between 0 and 7")
    if shared < 4:
        return list(combinations(range(8), shared))
    ring = lambda places: sorted(p % 3 for p in places)
    return [p for p in combinations(range(8), 3) if ring(p) in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])]


def _merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each linked pair; a group is named by its smallest index."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]


def linked(cell: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by cell, the index of the first row that each is connected to within its cell."""
    root, at, step = np.arange(len(fp)), np.arange(len(fp) - 1), 1
    while len(at):
        at = at[at + step < len(fp)]
        at = at[cell[at] == cell[at + step]]
        differing = fp[at] ^ fp[at + step]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        candidate = np.flatnonzero(shared >= 8 - max_bits)
        close = at[candidate[np.bitwise_count(differing[candidate].view(np.uint64)) <= max_bits]]
        root = _merged(root, close, close + step)
        step += 1
    return root


def _links(max_bits: int):
    def solve(cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((fp, cell))
        cell, fp = cell[order], fp[order]
        root = linked(cell, fp, max_bits)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_pydict({"a": fp[moved], "b": fp[root[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cell, fp = np.concatenate([cell, batch["cell"]]), np.concatenate([fp, batch["fp"]])
            if len(cell) > FLUSH_ROWS:
                whole = int(np.searchsorted(cell, cell[-1], "left"))
                yield solve(cell[:whole], fp[:whole])
                cell, fp = cell[whole:], fp[whole:]
        if len(cell):
            yield solve(cell, fp)
    return run


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    places = byte_places(max_bits)
    byte = lambda p: F.shiftrightunsigned("fp", 8 * p).bitwiseAND(F.lit(255))
    keys = []
    for number, chosen in enumerate(places):
        key = F.lit(number).cast("long")
        for p in chosen:
            key = F.shiftleft(key, 8).bitwiseOR(byte(p))
        keys.append(key)
    postings = fps.select("fp", F.explode(F.array(*keys)).alias("key"))
    lists = postings.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / LIST_ROWS)
    own = F.pmod(F.xxhash64("fp"), parts)
    cells = F.when(parts == 1, F.array(F.xxhash64("key"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: other != own),
        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other))))
    return (postings.join(lists, "key").select("fp", F.explode(cells).alias("cell"))
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_links(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns one row per input row: ``doc_id``, its row ``key`` (see
    ``row_key``), ``fingerprint`` in hexadecimal and ``component_id``, the
    smallest id among all documents reachable over links of at most
    ``max_bits`` differing bits.  A null text counts as empty; texts without a
    word have fingerprint zero and are linked like any other.  Rows without an
    id are grouped too; a group without any id has a null ``component_id``.
    ``group_key`` names the group even then.  Intermediate tables go to ``folder``.
    """
    rows = docs.select("doc_id", row_key().alias("key"), "text").mapInArrow(
        _fingerprinted(shingle_words), "doc_id long, key long, fp long")
    rows = stored(rows, f"{folder}/fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    groups = components(fingerprint_links(distinct, max_bits), folder)
    named = (distinct.join(groups, distinct.fp == groups.a, "left")
             .select("fp", "first", F.coalesce("b", "fp").alias("group_key")))
    ids = named.groupBy("group_key").agg(F.min("first").alias("component_id"))
    named = named.select("fp", "group_key").join(ids, "group_key")
    return rows.join(named, "fp").select(
        "doc_id", "key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_key")


def one_per_group(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, with only the one of smallest id kept from each near-duplicate group.

    Rows without an id are kept only where their group has none with an id;
    of rows that repeat id and text one stays.  Columns stay as they are.
    """
    found, key = near_duplicates(docs, folder, shingle_words, max_bits), free_name(docs, "key")
    first = (found.groupBy("group_key")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
             .select(F.col("first.key").alias(key)))
    return (docs.withColumn(key, row_key()).join(first, key, "left_semi")
            .dropDuplicates([key]).select(*(f"`{c}`" for c in docs.columns)))
