"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The segmentation is the most probable one, found by a streaming Viterbi
search: only boundaries within the longest piece's reach stay open, and ids
are committed as soon as the back pointers of all open boundaries meet.  No
piece holds a space after another character, so all paths meet where a word
begins; equal words are solved once.  A vocabulary made by merges stores merge ranks
instead of probabilities; a piece of rank r then counts as having a
probability proportional to 1 / r, as words of natural text do.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routewatch.llm.bytetext import Memo, blocks, ranges, sums, text_bytes

MARK = "▁"
BYTE_COST = -40.0


@dataclass
class Vocabulary:
    """Bytes and log probability of each piece by id (None: not for text), and the ids of the 256 bytes."""

    pieces: list[bytes | None]
    scores: list[float]
    byte_ids: list[int]


def load(model_file: str) -> Vocabulary:
    """Read the pieces of a model file; the text rules are this module's own."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(count)]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(count)]
    scores = [model.get_score(i) for i in range(count)]
    if all(s == int(s) for s, p in zip(scores, plain) if p):
        first = plain.index(True)
        scores = [-math.log(i - first + 2) if p else 0.0 for i, p in enumerate(plain)]
    at = {name: i for i, name in enumerate(names)}
    return Vocabulary([n.replace(MARK, " ").encode() if p else None for n, p in zip(names, plain)], scores,
                      [at[f"<0x{b:02X}>"] for b in range(256)])


class Segmenter:
    """Viterbi search over the pieces that an Aho-Corasick automaton finds."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        self.automaton = ahocorasick.Automaton()
        self.longest = 1
        for number, piece in enumerate(vocabulary.pieces):
            if piece:
                text = piece.decode()
                self.longest = max(self.longest, len(text))
                self.automaton.add_word(text, (len(text), vocabulary.scores[number], number))
        self.automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Ids of the most probable pieces; a character without a piece becomes its bytes."""
        ids: list[int] = []
        base, score, back = 0, [0.0], [(0, -1)]
        found = self.automaton.iter(text)
        end, piece = next(found, (-1, None))
        for at in range(len(text)):
            best, link = score[at - base] + BYTE_COST, (at, -1)
            while end == at:
                size, chance, number = piece
                start = at + 1 - size
                if start >= base and (total := score[start - base] + chance) > best:
                    best, link = total, (start, number)
                end, piece = next(found, (-1, None))
            score.append(best)
            back.append(link)
            if len(score) > 4 * self.longest:
                base = self._commit(text, ids, base, score, back, self.longest)
        self._commit(text, ids, base, score, back, 1)
        return ids

    def _commit(self, text: str, ids: list[int], base: int, score: list[float], back: list, width: int) -> int:
        """Write the ids up to the boundary where the paths of the last ``width`` boundaries meet."""
        last = base + len(score) - 1
        open_ = set(range(max(base, last + 1 - width), last + 1))
        while len(open_) > 1:
            latest = max(open_)
            open_.remove(latest)
            open_.add(back[latest - base][0])
        at = meeting = open_.pop()
        path = []
        while at > base:
            start, number = back[at - base]
            path.append([number] if number >= 0 else [self.byte_ids[b] for b in text[start:at].encode()])
            at = start
        for part in reversed(path):
            ids.extend(part)
        del score[:meeting - base], back[:meeting - base]
        return meeting


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the parts that begin at a text's start or at a space after another character."""
    start = data == 0x20
    start[1:] &= data[:-1] != 0x20
    start[offsets[:-1]] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(data))


def _encoded(vocabulary: Vocabulary, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocabulary)
        memo = Memo(lambda parts: [segmenter.encode(p.decode()) for p in parts])
        for batch in blocks(batches, "text", 4 << 20):
            spaced = pc.binary_join_element_wise("", batch["text"].fill_null(""), " ")
            data, offsets = text_bytes(spaced)
            starts, ends = _words(data, offsets)
            ids, length = memo(data, starts, ends)
            bounds = np.concatenate([[0], np.cumsum(sums(length, np.searchsorted(starts, offsets)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))], [*carry, "ids"])
    return run


def encode(docs: DataFrame, vocabulary: Vocabulary, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The piece ids of every whole text, as an array ``ids`` beside the carried columns.

    As the vocabulary expects, one space is put before each text.  A null text
    counts as empty.
    """
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(_encoded(vocabulary, list(carry)), f"{types}, ids array<int>")


def _decoded(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [p or b"" for p in vocabulary.pieces]
        for byte, number in enumerate(vocabulary.byte_ids):
            pieces[number] = bytes([byte])
        size = np.array([len(p) for p in pieces])
        at, flat = np.cumsum(size) - size, np.frombuffer(b"".join(pieces), np.uint8)
        for whole in batches:
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                column = batch["ids"]
                ids = np.asarray(column.flatten())
                length = np.asarray(pc.list_value_length(column).fill_null(0))
                data = flat[ranges(at[ids], size[ids])].tobytes()
                ends = np.cumsum(sums(size[ids], np.concatenate([[0], np.cumsum(length)]))).tolist()
                texts = [data[a + 1:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
                kept = batch.schema.names
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])
    return run


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``text`` that the array ``ids`` stands for, without the space put before it."""
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_decoded(vocabulary), f"{types}, text string")
