"""Quality scores by a Gaussian kernel over document statistics.

Every text becomes some twenty statistics: lengths, shares of letter classes
and of odd words, repetition, and how even its bytes are spread.  Random
Fourier features turn the kernel into a linear model, so its ridge regression
needs one matrix of sums, which every partition adds up for its own rows.
Isotonic regression on labelled rows that the ridge fit has not seen turns the
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routewatch.llm.bytetext import SPACE, blocks, hashes, mixed, sums, text_bytes, words

FEATURES = 384
RIDGE = 1e-3
WIDTH = 0.15
CALIBRATION_PART = 4
BINS = 2000
SUM_TASKS = 16


def _among(*codes: int) -> np.ndarray:
    return np.isin(np.arange(256), codes)


LOWER, UPPER, DIGIT = _among(*range(97, 123)), _among(*range(65, 91)), _among(*range(48, 58))
WIDE = _among(*range(128, 256))
CLASSES = [UPPER, DIGIT, WIDE, SPACE, _among(10), _among(*b".,;:"), _among(*b"!?"), _among(*b"#*$%&|<>"), _among(*b"()[]{}\"'`/\\=_~^@+-")]
LETTER = LOWER | UPPER | WIDE


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text; none depends on the other texts, and those of an empty text are zero."""
    texts = len(offsets) - 1
    starts, ends = words(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    count, size = np.diff(bounds), np.diff(offsets)
    per_word, per_byte = np.maximum(count, 1), np.maximum(size, 1)
    owner = np.repeat(np.arange(texts), count)
    length = ends - starts

    def words_with(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[ends] > total[starts]

    letters, shouted = words_with(LETTER), words_with(UPPER) & ~words_with(LOWER) & (length > 1)
    odd_end = ~LETTER[data[ends - 1]] & ~_among(*b".,;:!?")[data[ends - 1]]
    word = hashes(data, starts, ends)
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])

    def repeated(grams: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text the share of grams seen before in it, and the share of its commonest gram."""
        _, first, times = np.unique(mixed(grams ^ mixed(of.astype(np.uint64))), return_index=True, return_counts=True)
        most, all_of = np.zeros(texts), np.bincount(of, minlength=texts)
        np.maximum.at(most, of[first], times)
        return 1 - np.bincount(of[first], minlength=texts) / np.maximum(all_of, 1), most / np.maximum(all_of, 1)

    whole = owner[2:] == owner[:-2]
    triple = (mixed(word[:-2] * np.uint64(3) + word[1:-1]) * np.uint64(5) + word[2:])[whole]
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][size > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.concatenate([line_starts[1:], [len(data)]])[:len(line_starts)]
    line_of = np.searchsorted(offsets, line_starts, "right") - 1
    cell = np.repeat(np.arange(texts), size) * 256 + data
    share = np.bincount(cell, minlength=texts * 256).reshape(texts, 256) / per_byte[:, None]
    repeated_words, commonest = repeated(word, owner)
    found = [
        np.log1p(count), np.log1p(size), sums(length, bounds) / per_word,
        np.sqrt(np.maximum(sums(length * length, bounds) / per_word - (sums(length, bounds) / per_word) ** 2, 0)),
        *(share[:, kind].sum(axis=1) for kind in CLASSES),
        *(sums(kind, bounds) / per_word for kind in (~letters, shouted, odd_end, same)),
        repeated_words, commonest, repeated(triple, owner[2:][whole])[0],
        repeated(hashes(data, line_starts, line_ends), line_of)[0],
        -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1),
    ]
    return np.where(size[:, None] > 0, np.stack(found, axis=1), 0).astype(np.float32)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(statistics(*text_bytes(batch["text"])))], ["doc_id", "statistics"])


def _lists(rows: np.ndarray) -> pa.Array:
    bounds = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(rows.ravel()))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row; a null text counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_measured, f"doc_id {kind}, statistics array<float>")


def summed(rows: DataFrame, terms) -> np.ndarray | None:
    """The sum over all rows of the matrices that ``terms`` gives for an Arrow batch; None without rows.

    Each partition sums its own rows, and ``SUM_TASKS`` tasks add up what the partitions found, so
    the size of what reaches the driver does not depend on the number of rows or partitions.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(batch) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), _lists(total)], ["at", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            at, part = np.asarray(batch["at"]), _matrix(batch["sums"]) if len(batch) else None
            if part is not None:
                total = np.zeros((0, part.shape[1])) if total is None else total
                total = np.pad(total, ((0, max(0, at.max() + 1 - len(total))), (0, 0)))
                np.add.at(total, at, part)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), _lists(total)], ["at", "sums"])

    schema = "at long, sums array<double>"
    parts = list(added(rows.mapInArrow(partial, schema).repartition(SUM_TASKS).mapInArrow(added, schema).toArrow().to_batches()))
    return _matrix(parts[0]["sums"]) if parts else None


@dataclass
class KernelModel:
    """Scaling of the statistics, random features, their weights, and the calibration curve."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features whose products approximate the kernel, and a constant."""
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(scaled), 1))], axis=1)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.score(statistics), self.raw, self.chance)


def train(measured: DataFrame, labels: DataFrame) -> KernelModel | None:
    """Fit on the measured documents that ``labels`` marks with ``quality`` 0 or 1.

    A quarter of them, by the hash of their id, serves the calibration alone.
    Returns None unless both classes occur in both parts.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("y")).distinct()
    rows = measured.join(known, "doc_id").withColumn("late", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PART)) == 0)
    fit, late = rows.where("not late").select("statistics", "y"), rows.where("late").select("statistics", "y")

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch["statistics"])
        return np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x * x).sum(axis=0)])

    found = summed(fit, moments)
    if found is None:
        return None
    centre = found[1] / found[0]
    spread = np.sqrt(np.maximum(found[2] / found[0] - centre ** 2, 0)) + 1e-6
    random = np.random.default_rng(7)
    model = KernelModel(centre, spread, random.normal(0, WIDTH * np.sqrt(2), (len(centre), FEATURES)),
                        random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        z = model.features(_matrix(batch["statistics"]))
        return z.T @ np.concatenate([z, np.asarray(batch["y"])[:, None]], axis=1)

    found = summed(fit, normal_equations)
    rows_in, good = found[-1, -2], found[-1, -1]
    if not 0 < good < rows_in:
        return None
    penalty = RIDGE * rows_in / FEATURES * np.append(np.ones(FEATURES), 0)
    model.weights = np.linalg.solve(found[:, :-1] + np.diag(penalty), found[:, -1])

    def binned(batch: pa.RecordBatch) -> np.ndarray:
        raw, y = model.score(_matrix(batch["statistics"])), np.asarray(batch["y"])
        bin_of = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)
        return np.stack([np.bincount(bin_of, w, BINS) for w in (np.ones(len(y)), raw, y)], axis=1)

    found = summed(late, binned)
    if found is None or not 0 < found[:, 2].sum() < found[:, 0].sum():
        return None
    model.raw, model.chance = isotonic(*found[found[:, 0] > 0].T)
    return model


def isotonic(count: np.ndarray, raw: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising curve of the share of good rows over the score, from rows binned by rising score.

    Neighbouring bins whose shares fall are pooled.  Each pool counts one more
    row of the overall share, so that no score is certain, and the curve runs
    on to 0 and 1 outside the scores seen, so that it rises everywhere.
    """
    prior = good.sum() / count.sum()
    pools: list[np.ndarray] = []
    for bin_sums in np.stack([count, raw, good], axis=1):
        pools.append(bin_sums)
        while len(pools) > 1 and pools[-2][2] / pools[-2][0] >= pools[-1][2] / pools[-1][0]:
            last = pools.pop()
            pools[-1] = pools[-1] + last
    n, total, hits = np.array(pools).T
    chance = np.maximum.accumulate((hits + prior) / (n + 1))
    at = total / n
    return np.concatenate([[at[0] - 2], at, [at[-1] + 2]]), np.concatenate([[0], chance, [1]])


def quality_scores(measured: DataFrame, model: KernelModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every measured row; 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.probability(_matrix(batch["statistics"])) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], ["doc_id", "score"])
    return measured.mapInArrow(run, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")
