"""Benchmark decontamination: finds test items in documents, small edits included.

Texts are compared as lower-case words with single spaces.  An item of m
characters may differ in ``m // CHARS_PER_ERROR`` edits.  It is split into one
piece more than that, so every match within the budget holds at least one
piece unchanged.  An exact match begins and ends at word borders; inside longer
words it counts as one edit, so a short item without a budget does not match
there.  An Aho-Corasick automaton finds the pieces in whole texts,
and Myers' bit-parallel edit distance verifies the text around each hit.

Items are searched in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routewatch.llm.bytetext import blocks

CHARS_PER_ERROR = 16
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"\w+")

Item = tuple[int, str]


def plain(text: str | None) -> str:
    return " ".join(WORD.findall((text or "").lower()))


def pieces(item: str) -> list[tuple[int, str]]:
    """Offset and text of the pieces, one more than the item's error budget."""
    count = len(item) // CHARS_PER_ERROR + 1
    cuts = [len(item) * k // count for k in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def distance(item: str, text: str) -> int:
    """Smallest edit distance between the item and any part of the text (Myers, one bit per character)."""
    masks: dict[str, int] = {}
    for at, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << at
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score, best = full, 0, len(item), len(item)
    for char in text:
        same = masks.get(char, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
        best = min(best, score)
    return best


class Finder:
    """Search of one block of items in texts."""

    def __init__(self, items: list[Item]):
        self.items = [(item_id, text) for item_id, raw in items if (text := plain(raw))]
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            for offset, piece in pieces(text):
                found.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> dict[int, int]:
        """Edit distance by number of every item found within its budget."""
        best: dict[int, int] = {}
        seen = set()
        if not self.items:
            return best
        text = f" {plain(text)} "
        for end, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                start = end + 1 - size - offset
                if best.get(number) == 0 or (number, start) in seen:
                    continue
                seen.add((number, start))
                item = self.items[number][1]
                budget = len(item) // CHARS_PER_ERROR
                part = text[max(0, start - budget):start + len(item) + budget]
                exact = text.startswith(f" {item} ", max(start - 1, 0))
                edits = 0 if exact else max(1, distance(item, part))
                if edits <= budget:
                    best[number] = min(edits, best.get(number, edits))
        return best


def item_blocks(items: DataFrame) -> Iterator[list[Item]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, one at a time on the driver."""
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-size // BLOCK_CHARS)
    for number in range(count):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        yield [(r.item_id, r.text) for r in chosen.select("item_id", "text").distinct().collect()]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document row and test item found in it: ``doc_id``, ``item_id`` and the edits between them.

    Null and empty texts match nothing.  Repeated document rows give repeated
    rows.  Texts are searched whole.
    """
    def searched(block: list[Item]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(block)
            for batch in blocks(batches, "text"):
                rows = [(doc, finder.items[n][0], edits)
                        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                        for n, edits in finder.matches(text).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["doc_id", "item_id", "edits"])
        return run

    schema = "doc_id long, item_id long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        found = found.union(docs.select("doc_id", "text").mapInArrow(searched(block), schema))
    return found


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    def filtered(block: list[Item]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(block)
            for batch in blocks(batches, "text"):
                yield batch.filter(pa.array([not finder.matches(t) for t in batch["text"].to_pylist()], pa.bool_()))
        return run

    for block in item_blocks(items):
        docs = docs.mapInArrow(filtered(block), docs.schema)
    return docs
