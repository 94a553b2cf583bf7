"""N-gram language model in a trie of Elias-Fano levels, built and queried by Spark tasks.

Level 1 holds the hashes of the training words.  A longer n-gram is the rank
of its context in the level above, joined with the id of its last word.  Rank
and word form one ascending sequence per level, so its Elias-Fano upper bits
are the monotone pointers from each context to its followers, and a follower
is found by successor search inside its context.  Every level is cut into
shards of equal load, each one file in the shared folder, which the scoring
tasks map into memory.

The probability of a word after a context seen c times is
``count / (c + K) + K / (c + K) * p(word | shorter context)`` with K =
``PRIOR``; words alone have add-one probabilities.  The first term is
stored as a 16-bit logarithm.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routewatch.llm.bits import U, bundle, elias_fano, successor, unbundle
from routewatch.llm.bytetext import LOWER, blocks, hashes, narrow, sums, text_bytes, words
from routewatch.llm.storage import mapped, write_file

PRIOR = 4.0
END = U(0)
STEP = 2048  # stored logarithms are multiples of 1 / STEP, from 0 down to -32
PENDING = 2_000_000
SHARD_BYTES = 32 << 20  # of training text per shard


SHARES = 10.0 ** (np.arange(1 << 16) / -STEP)


def _sorted(shard: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions by shard, then key, both in that order, and where each distinct pair begins."""
    span = int(key.max(initial=0)) + 1
    if (int(shard.max(initial=0)) + 1) * span < 1 << 64:  # a pair fits one number, so one sort is enough
        pair = shard.astype(U) * U(span) + key
        order = np.argsort(pair)
        pair = pair[order]
        shard = pair // U(span)
        key = pair - shard * U(span)
        shard = shard.astype(np.int64)
    else:
        order = np.argsort(key)
        order = order[np.argsort(narrow(shard)[order], kind="stable")]
        shard, key = shard[order], key[order]
    return order, shard, key, np.flatnonzero((np.diff(shard, prepend=-1) != 0) | (np.diff(key, prepend=key[:1]) != 0))


@dataclass
class NgramModel:
    """Files of every level with the keys they hold, and the number of training tokens."""

    shards: int
    tokens: int = 0
    files: list[list[str]] = field(default_factory=list)
    sizes: list[list[int]] = field(default_factory=list)

    @property
    def vocabulary(self) -> int:
        return sum(self.sizes[0]) if self.sizes else 0


class Levels:
    """The model's levels as one task sees them: mapped on first use."""

    def __init__(self, model: NgramModel):
        self.model, self.open = model, {}
        self.first = [np.concatenate([[0], np.cumsum(s)]) for s in model.sizes]
        self.width = -(-max(model.vocabulary, 1) // model.shards)

    def part(self, level: int, shard: int) -> dict[str, np.ndarray]:
        if (level, shard) not in self.open:
            self.open[level, shard] = unbundle(np.asarray(mapped(self.model.files[level][shard])))[1]
        return self.open[level, shard]

    def address(self, level: int, context: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard and key of n-grams: by word hash on level 0, else by context rank and word id."""
        shards = U(self.model.shards)
        if not level:
            return (last % shards).astype(np.int64), last // shards
        return ((context + last) % self.model.shards,
                context.astype(U) * U(self.width) + last.astype(U) // shards)

    def find(self, level: int, context: np.ndarray, last: np.ndarray, stored: tuple[str, ...] = ()) -> list[np.ndarray]:
        """Rank in the level (-1: absent) of each n-gram, and the named values stored with it (0 if absent)."""
        order, shard, key, new = _sorted(*self.address(level, context, last))
        key, cuts = key[new], np.searchsorted(shard[new], np.arange(self.model.shards + 1))
        found = [np.full(len(new), -1, np.int64), *(np.zeros(len(new), np.int64) for _ in stored)]
        for s in np.flatnonzero(np.diff(cuts)):
            part = self.part(level, int(s))
            at, equal = successor(part, key[cuts[s]:cuts[s + 1]])
            equal = np.flatnonzero(equal)
            at, rows = at[equal], equal + cuts[s]
            found[0][rows] = self.first[level][s] + at
            for values, name in zip(found[1:], stored):
                values[rows] = part[name][at]
        back = np.empty(len(order), np.int64)
        back[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        return [values[back] for values in found]

    def counts(self, level: int, rank: np.ndarray) -> np.ndarray:
        """Exact training counts of the n-grams with the given ranks."""
        out = np.zeros(len(rank), np.int64)
        shard = np.searchsorted(self.first[level], rank, "right") - 1
        order = np.argsort(narrow(shard), kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.model.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[s]:cuts[s + 1]]
            out[rows] = self.part(level, int(s))["count"][rank[rows] - self.first[level][s]]
        return out


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text with its end mark, and the bounds of the texts."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends = words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    bounds = bounds + np.arange(len(bounds))
    out = np.full(int(bounds[-1]), END, U)
    out[np.arange(len(starts)) + text] = hashes(data, starts, ends) | U(1)
    return out, bounds


def ranks(levels: Levels, found: np.ndarray, bounds: np.ndarray, depth: int, scores: bool = False) -> Iterator[tuple]:
    """Per level: contexts and ranks of the n-grams that end at each token (-1: none).

    With ``scores`` also their counts, except on the model's last level, and
    their stored shares, except for single words.
    """
    def stored(level: int) -> tuple[str, ...]:
        last = level and level == len(levels.model.files) - 1
        return (("count",) * (not last) + ("share",) * (level > 0)) if scores else ()

    first = np.zeros(len(found), bool)
    first[bounds[:-1]] = True
    distinct, inverse = np.unique(found, return_inverse=True)
    ids, *values = (x[inverse] for x in levels.find(0, distinct, distinct, stored(0)))
    yield None, ids, dict(zip(stored(0), values))
    above = ids
    for level in range(1, depth):
        context = np.where(first, -1, np.concatenate([[-1], above[:-1]]))
        known = np.flatnonzero((context >= 0) & (ids >= 0))
        rank, *values = (np.zeros(len(found), np.int64) for _ in ("rank", *stored(level)))
        rank -= 1
        for out, got in zip((rank, *values), levels.find(level, context[known], ids[known], stored(level))):
            out[known] = got
        yield context, rank, dict(zip(stored(level), values))
        above = rank


def _gathered(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts of equal (shard, key) pairs."""
    shard, key, count = (np.concatenate(x) for x in zip(*parts))
    order, shard, key, new = _sorted(shard, key)
    return shard[new], key[new], np.add.reduceat(count[order], new, dtype=np.int64)


def _counted(model: NgramModel, level: int) -> Callable:
    """Count the n-grams of a level in each task's texts before they are shuffled.

    A row holds all n-grams of one shard: the steps between their ascending keys, and their counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, pending, size = Levels(model), [], 0

        def emit():
            shard, key, count = _gathered(pending)
            found, first = np.unique(shard, return_index=True)
            parts = [bundle({}, {"step": narrow(np.diff(key[a:b], prepend=U(0))), "count": narrow(count[a:b])})
                     for a, b in zip(first, [*first[1:], len(shard)])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], ["shard", "part"])

        for batch in blocks(batches, "text"):
            found, bounds = tokens(batch["text"])
            if level:
                steps = [rank for _, rank, _ in ranks(levels, found, bounds, level)]
                ids, above = steps[0], steps[-1]
                first = np.zeros(len(found), bool)
                first[bounds[:-1]] = True
                context = np.where(first, -1, np.concatenate([[-1], above[:-1]]))
                use = (context >= 0) & (ids >= 0)
                address = levels.address(level, context[use], ids[use])
            else:
                address = levels.address(0, found, found)
            if len(address[0]):
                pending.append(_gathered([(*address, np.ones(len(address[0]), np.int64))]))
                size += len(pending[-1][0])
            if size > PENDING:
                yield from emit()
                pending, size = [], 0
        if pending:
            yield from emit()
    return run


def _built(model: NgramModel, level: int, folder: str, last: bool) -> Callable:
    """Write each shard of a level as one file and return its name and size.

    Counts are stored where a longer n-gram needs those of its context.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for s, part in zip(batch["shard"].to_pylist(), batch["part"]):
                arrays = unbundle(np.frombuffer(part.as_buffer(), np.uint8))[1]
                parts.append((np.full(len(arrays["step"]), s, np.int32), np.cumsum(arrays["step"], dtype=U), arrays["count"]))
        if not parts:
            return
        levels = Levels(model)
        shard, key, count = _gathered(parts)
        del parts
        for s in np.unique(shard):
            keys, counts = key[shard == s], count[shard == s]
            share = np.zeros(len(keys), np.uint16)
            if level:
                seen = levels.counts(level - 1, (keys // U(levels.width)).astype(np.int64))
                share = np.rint(-STEP * np.log10(counts / (seen + PRIOR))).clip(0, 65535).astype(np.uint16)
            name = f"{folder}/level-{level}/shard-{s}-{uuid.uuid4().hex}"
            exact = {} if last and level else {"count": narrow(counts)}
            write_file(name, bundle({}, elias_fano(keys) | {"share": share} | exact))
            yield pa.RecordBatch.from_pydict({"shard": [int(s)], "file": [name], "size": [len(keys)], "total": [int(counts.sum())]})
    return run


def train(docs: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Count all n-grams up to ``order`` words of every text and write the model to ``folder``.

    No n-gram is pruned.  The number of shards follows the size of the texts,
    so a task's share of a level does not grow with the corpus.  Only the names and sizes of the shards reach the
    driver.  A shard written by a task that was lost stays unused, because
    only the names that finished tasks return enter the model.  A null text
    counts as empty; an empty table gives a model that knows no word.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = NgramModel(max(2, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES)))
    for level in range(order):
        counted = docs.select("text").mapInArrow(_counted(model, level), "shard int, part binary")
        rows = (counted.repartitionById(model.shards, F.col("shard"))
                .mapInArrow(_built(model, level, folder, level == order - 1), "shard long, file string, size long, total long").collect())
        by_shard = {r.shard: r for r in rows}
        empty = f"{folder}/level-{level}/empty"
        if len(by_shard) < model.shards:
            write_file(empty, bundle({}, elias_fano(np.zeros(0, U)) | {"share": np.zeros(0, np.uint16), "count": np.zeros(0, np.int64)}))
        model.files.append([by_shard[s].file if s in by_shard else empty for s in range(model.shards)])
        model.sizes.append([by_shard[s].size if s in by_shard else 0 for s in range(model.shards)])
        if not level:
            model.tokens = sum(r.total for r in rows)
    return model


def _scored(model: NgramModel, carry: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = Levels(model)
        for batch in blocks(batches, "text"):
            found, bounds = tokens(batch["text"])
            steps = ranks(levels, found, bounds, len(model.files), scores=True)
            count = above = next(steps)[2]["count"]
            chance = (count + 1) / (model.tokens + model.vocabulary + 1)
            base = np.log10(chance)
            for context, rank, values in steps:
                inside = np.flatnonzero(context >= 0)
                share = np.where(rank[inside] >= 0, SHARES[values["share"][inside]], 0)
                chance[inside] = share + PRIOR / (above[inside - 1] + PRIOR) * chance[inside]
                above = values.get("count")
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), pa.array(np.diff(bounds)), pa.array(sums(count > 0, bounds)),
                 pa.array(np.add.reduceat(base, bounds[:-1])), pa.array(np.add.reduceat(np.log10(chance), bounds[:-1]))],
                [*carry, "n_tokens", "n_known", "base_score", "score"])
    return run


def score(docs: DataFrame, model: NgramModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Log10 probability of every whole text: by single words (``base_score``) and by the model.

    A text's tokens are its words and one end mark, so a null or empty text
    scores its end mark alone.  Every input row gives one row.
    """
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(
        _scored(model, list(carry)), f"{types}, n_tokens long, n_known long, base_score double, score double")
