"""Removal of passages that repeat across documents, by windows of three lines.

A line is a row of the text, or one clause where a row holds several, so a
passage is found even where its rows were broken elsewhere or its first and
last sentences are incomplete.  Long clauses are cut further, at places that the
next word alone decides, so copies are cut alike wherever they begin.  Every three
consecutive lines are hashed, and so are every three consecutive whole rows.  A
window found more than once stays where it occurs first, by document id and
position.

Later occurrences of whole rows (menus, footers, licence blocks) are removed at
any length.  The positions that all later occurrences cover also merge into
passages; short ones inside rows are turns of phrase that documents may share,
and stay.  Both bounds on length are parameters, and 0 turns them off.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from operator import methodcaller

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from routewatch.llm.bytetext import blocks, mixed
from routewatch.llm.storage import free_name, row_key, stored

WINDOW_LINES = 3
MIN_WINDOW_CHARS = 30
MIN_PASSAGE_CHARS = 150
LONG_CLAUSE = 80
HOT_SHARE = 1000
HOT_PARTS = 64
LOW = 0xFFFFFFFF
LINE = re.compile(r"[^\n.!?,;:]*+(?:[.!?,;:](?! )[^\n.!?,;:]*+)*+(?:\n|[.!?,;:] |$)")
# A long clause is cut before each word whose first character has a code divisible by 7, in English about one in six.
CUT = re.compile(" [" + re.escape("".join(map(chr, range(42, 0xD800, 7)))) + "]")


def lines(text: str) -> list[str]:
    """The lines of a text with the characters that end them; joined they are the text."""
    found = []
    for clause in LINE.findall(text):
        if len(clause) > LONG_CLAUSE:
            start = 0
            for cut in CUT.finditer(clause):
                found.append(clause[start:cut.start() + 1])
                start = cut.start() + 1
            clause = clause[start:]
        found.append(clause)
    return found


def windows(texts: list[str | None], min_chars: int = MIN_WINDOW_CHARS) -> tuple[np.ndarray, ...]:
    """Every window of all texts: its text's number, hash, first and last line, and whether it is one of whole rows.

    White space around lines does not count, and blank lines are passed over.
    Windows of whole rows have any length and hashes of their own; the others
    have at least ``min_chars`` characters.
    """
    parts = [lines(t) if t else [] for t in texts]
    count = np.fromiter(map(len, parts), np.int64, len(parts))
    owner = np.repeat(np.arange(len(parts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    full = list(chain.from_iterable(parts))
    bare = list(map(str.strip, full))
    length = np.fromiter(map(len, bare), np.int64, len(bare))
    code = np.fromiter(map(xxh64_intdigest, bare), np.uint64, len(bare))
    row_end = np.fromiter(map(methodcaller("endswith", "\n"), full), bool, len(bare))
    row_start = np.append(True, row_end[:-1])[:len(bare)] | (number == 0)

    solid = np.flatnonzero(length)
    found = [_runs_of_three(owner[solid], code[solid], length[solid], number[solid], number[solid], min_chars)]
    row = (np.cumsum(row_start) - 1)[solid]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    place = np.arange(len(solid)) - np.repeat(first, np.diff(np.append(first, len(solid))))
    powers = np.cumprod(np.full(place.max(initial=0) + 1, 0x9E3779B97F4A7C15, np.uint64))
    whole = mixed(np.add.reduceat(code[solid] * powers[place], first)) if len(first) else np.zeros(0, np.uint64)
    rows_from, rows_to = np.flatnonzero(row_start), np.append(np.flatnonzero(row_start)[1:], len(bare)) - 1
    of = row[first]
    found.append(_runs_of_three(owner[solid][first], whole, np.zeros(len(first), np.int64), number[rows_from][of], number[rows_to][of], 0))
    kinds = np.repeat([False, True], [len(found[0][0]), len(found[1][0])])
    return *(np.concatenate(both) for both in zip(*found)), kinds


def _runs_of_three(owner, code, length, first, last, min_chars: int) -> tuple[np.ndarray, ...]:
    """Owner, joint hash, first and last line of each three neighbouring units of one owner."""
    chars = length[:-2] + length[1:-1] + length[2:] + 2
    at = np.flatnonzero((owner[2:] == owner[:-2]) & (chars >= min_chars))
    joint = mixed(mixed(code[at] * np.uint64(3) + code[at + 1]) * np.uint64(5) + code[at + 2])
    return owner[at], joint.view(np.int64), first[at], last[at + 2]


def _window_hashes(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            distinct, times = np.unique(windows(batch["text"].to_pylist(), min_chars)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"window": distinct, "n": times})
    return run


def _window_places(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            owner, window, first, last, whole = windows(batch["text"].to_pylist(), min_chars)
            span = first << 32 | last << 1 | whole  # one number, which sorts like the three
            yield pa.RecordBatch.from_arrays(
                [pa.array(window), batch["doc_id"].take(pa.array(owner)), batch["key"].take(pa.array(owner)), pa.array(span)],
                ["window", "doc_id", "key", "span"])
    return run


def passages(parts: list[str], covered: list[tuple[int, int, bool]], min_chars: int) -> Iterator[tuple[int, int]]:
    """First and last line of each range to remove: merged ranges that are long enough, else the whole rows in them."""
    merged: list[tuple[int, int, list[tuple[int, int]]]] = []
    for first, last, whole in sorted(covered):
        start, end, inside = merged.pop() if merged and first <= merged[-1][1] + 1 else (first, last, [])
        merged.append((start, max(end, last), inside))
        if whole:
            inside.append((first, last))
    for first, last, inside in merged:
        if sum(map(len, parts[first:last + 1])) >= min_chars:
            yield first, last
        else:
            yield from inside


def _without(text: str, covered: str, min_chars: int) -> Column:
    """The texts without the passages in their covered ranges."""
    def kept(whole, spans):
        if spans is None:
            return whole
        parts = lines(whole)
        for first, last in passages(parts, [(s >> 32, (s & LOW) >> 1, bool(s & 1)) for s in map(int, spans)], min_chars):
            parts[first:last + 1] = [""] * (last + 1 - first)
        return "".join(parts)

    @F.pandas_udf(StringType())
    def shortened(texts: pd.Series, covers: pd.Series) -> pd.Series:
        return pd.Series([kept(t, r) for t, r in zip(texts, covers)], dtype=object)
    return shortened(text, covered)


def dedup_lines(docs: DataFrame, folder: str, min_window_chars: int = MIN_WINDOW_CHARS,
                min_passage_chars: int = MIN_PASSAGE_CHARS) -> DataFrame:
    """The documents without passages that occur earlier in the corpus.

    Every input row gives one row with its columns; ``text`` is shortened and
    may become empty (a later copy of a whole document does).  Null texts stay
    null.  Texts of fewer than three lines have no window and stay as they are.
    Rows that repeat both id and text count as one document: they are treated
    alike.  Intermediate tables go to ``folder``.

    Windows inside rows count from ``min_window_chars`` characters on, and
    passages made of them go from ``min_passage_chars`` on; 0 removes every
    repeated window.
    """
    keyed = docs.select("doc_id", row_key().alias("key"), "text")
    counts = keyed.select("text").mapInArrow(_window_hashes(min_window_chars), "window long, n long")
    repeated = stored(counts.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1"), f"{folder}/repeated")
    # No more than HOT_SHARE windows can make up so large a share, so their table is small whatever the corpus.
    hot = F.broadcast(repeated.where(F.col("n") * HOT_SHARE > repeated.agg(F.sum("n")).scalar()).select("window", F.lit(HOT_PARTS).alias("parts")))

    def spread(one_per_window: DataFrame) -> DataFrame:
        """A row for each part that the places of its window are dealt to."""
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        return one_per_window.join(hot, "window", "left").select(*one_per_window.columns, parts)

    places = keyed.mapInArrow(_window_places(min_window_chars), "window long, doc_id long, key long, span long")
    dealt = places.join(hot, "window", "left").withColumn("part", F.pmod("key", F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")
    places = stored(dealt.join(spread(repeated.select("window")), ["window", "part"], "left_semi"), f"{folder}/places")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "key", "span")
    first = places.groupBy("window").agg(F.min(place).alias("kept"))
    kept_last = F.shiftright(F.col("kept.span").bitwiseAND(LOW), 1)
    later = (F.col("key") != F.col("kept.key")) | (F.shiftright("span", 32) > kept_last)  # an overlap would cut the first
    key, covers = free_name(docs, "key"), free_name(docs, "covered")
    covered = (places.join(spread(first), ["window", "part"]).where(later)
               .groupBy(F.col("key").alias(key)).agg(F.collect_set("span").alias(covers)))
    columns = [F.col(f"`{c}`") if c != "text" else _without("text", covers, min_passage_chars).alias("text") for c in docs.columns]
    return docs.withColumn(key, row_key()).join(covered, key, "left").select(*columns)
