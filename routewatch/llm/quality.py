"""Quality rules: text measures and a calibrated classifier of labelled quality rows.

The classifier is a logistic regression on hashed n-grams: words and word
pairs, and runs of three and four bytes of the lower-cased text.  A feature's
value is its share of the text's n-grams, so texts of every length compare.
It is fitted by gradient descent on a bounded sample of labelled documents;
a second fit on rows held out from the first (Platt scaling) turns its scores
into probabilities.  Executors score Arrow batches of whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routewatch.llm.bytetext import LOWER, SPACE, blocks, hashes, mixed, sums, text_bytes, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BUCKET_BITS = 16
FAMILIES = 4
TRAINING_ROWS = 1500
# N-gram arrays take about sixty times the bytes of the texts they are made of.
NGRAM_BLOCK_BYTES = 1 << 20

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass
class QualityModel:
    """Weights per hashed n-gram, the intercept, and the calibration of the score."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram family: the bucket of every n-gram, and the bounds of each text's n-grams.

    Every word and every byte of a text ends one n-gram per family; those at the
    start of a text are shorter, as no n-gram reaches into the text before it.
    """
    low = LOWER[data]
    starts, ends = words(low, offsets)
    one = hashes(low, starts, ends)
    bounds = np.searchsorted(starts, offsets)
    pair = np.concatenate([one[:1], mixed(one[:-1] * np.uint64(3) + one[1:])])
    first = bounds[:-1][np.diff(bounds) > 0]
    pair[first] = one[first]
    shift = np.uint64(64 - BUCKET_BITS)
    for family, grams in enumerate((one, pair)):
        yield (grams >> shift).astype(np.int64) + (family << BUCKET_BITS), bounds
    packed = low.astype(np.uint32)
    for family, n in ((2, 3), (3, 4)):
        runs = packed.copy()
        for k in range(1, n):
            runs[k:] |= packed[:-k] << np.uint32(8 * k)
            for place in range(k):  # bytes of the text before
                at = offsets[:-1][np.diff(offsets) > place] + place
                runs[at] &= ~np.uint32(0xFF << 8 * k)
        mixed_runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        yield mixed_runs.astype(np.int64) + (family << BUCKET_BITS), offsets


def scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each text's sum over families of the mean weight of its n-grams."""
    total = np.zeros(len(offsets) - 1)
    for buckets, bounds in ngram_buckets(data, offsets):
        total += sums(weights[buckets], bounds) / np.maximum(np.diff(bounds), 1)
    return total


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-gram buckets of each labelled text with their shares."""
    for batch in blocks(batches, "text", NGRAM_BLOCK_BYTES):
        data, offsets = text_bytes(batch["text"])
        size = FAMILIES << BUCKET_BITS
        found = []
        for buckets, bounds in ngram_buckets(data, offsets):
            count = np.diff(bounds)
            row = np.repeat(np.arange(len(count)), count)
            cells, times = np.unique(row * size + buckets, return_counts=True)
            found.append((cells, times / count[cells // size]))
        cells = np.concatenate([c for c, _ in found])
        shares = np.concatenate([s for _, s in found]).astype(np.float32)
        order = np.argsort(cells)
        row = cells[order] // size
        bounds = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x)) for x in
                 ((cells[order] % size).astype(np.int32), shares[order])]
        yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), *lists], ["quality", "buckets", "shares"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier on at most ``rows`` labelled documents, chosen by the hash of their id.

    The bound holds for the fit alone.  Labels other than 0 and 1, null texts
    and labels without a document are left out.  Returns None when fewer than
    two classes have labelled texts.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    rows_in = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    table = rows_in.select("text", "quality").mapInArrow(
        _features, "quality int, buckets array<int>, shares array<float>").toArrow()
    y = np.asarray(table["quality"], np.float64)
    if len(np.unique(y)) < 2:
        return None
    column = table["buckets"].combine_chunks()
    bounds = np.asarray(column.offsets, np.int64)
    buckets, shares = np.asarray(column.flatten()), np.asarray(table["shares"].combine_chunks().flatten())
    order = np.lexsort((np.diff(bounds), shares[np.minimum(bounds[:-1], len(shares) - 1)], y))
    held = np.zeros(len(y), bool)
    held[order[::4]] = True
    fitted = _fit(buckets, shares, bounds, y, ~held)
    raw = _scores(fitted.weights, buckets, shares, bounds) + fitted.bias
    fitted.slope, fitted.shift = _calibration(raw[held], y[held])
    fitted.shift += fitted.slope * fitted.bias
    return fitted


def _scores(weights: np.ndarray, buckets: np.ndarray, shares: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return sums(weights[buckets] * shares, bounds)


def _fit(buckets, shares, bounds, y, used, steps: int = 80, rate: float = 1.0, decay: float = 1e-6) -> QualityModel:
    """Full-batch logistic regression with Adam steps; both classes weigh the same."""
    weights, bias = np.zeros(FAMILIES << BUCKET_BITS), 0.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    share_of = np.where(y == 1, 0.5 / max(1, (y[used] == 1).sum()), 0.5 / max(1, (y[used] == 0).sum())) * used
    count = np.diff(bounds)
    for step in range(1, steps + 1):
        score = _scores(weights, buckets, shares, bounds) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) * share_of
        slope = np.bincount(buckets, np.repeat(error, count) * shares, len(weights)) + decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
        bias -= rate * error.sum()
    return QualityModel(weights, bias)


def _calibration(score: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Platt scaling by Newton steps, with smoothed targets so that separable rows stay finite."""
    good, bad = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([score, np.ones_like(score)])
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-6)) @ x.T + 1e-6 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, x @ (p - target)), -2, 2)
    return (float(at[0]), float(at[1])) if at[0] > 0 else (1.0, 0.0)


def repeated_window_words(found: list[str]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    windows = list(zip(found, found[1:], found[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered, upto = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    return covered


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip("\t\n\x0b\x0c\r ")]
    return len(lines) - len(set(lines))


def _measured(model: QualityModel | None, carry: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", NGRAM_BLOCK_BYTES):
            data, offsets = text_bytes(batch["text"])
            starts, _ = words(data, offsets)
            texts = [t or "" for t in batch["text"].to_pylist()]
            measures = [
                np.diff(np.searchsorted(starts, offsets)),
                sums(~SPACE[data] & (data & 0xC0 != 0x80), offsets),
                sums(SYMBOLS[data], offsets),
                [repeated_lines(t) for t in texts],
                [repeated_window_words(WORD.findall(t)) for t in texts],
            ]
            chance = model.probability(scores(data, offsets, model.weights)) if model else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), *(pa.array(m, pa.int64()) for m in measures), pa.array(chance, pa.float64())],
                [*carry, *(m.split()[0] for m in MEASURES.split(", ")), "quality_probability"])
    return run


def quality_rules(docs: DataFrame, model: QualityModel | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measures, calibrated probability and verdict of every document.

    ``base_failed`` holds for texts under 50 words and for those with more
    than half their words in repeated three-word windows.  ``kept`` needs a
    text that passes and a probability of good quality of at least 0.5;
    without a model the measures alone decide.  A null text counts as empty
    (and fails); every input row gives one row, repeated rows too.  ``carry``
    names the columns passed on beside the results.
    """
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    rows = docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(_measured(model, list(carry)), f"{types}, {MEASURES}, quality_probability double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= MIN_PROBABILITY)))


def good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that the rules keep, with their columns, whatever these are called."""
    plain = docs.toDF(*(c if c == "text" else f"column {n}" for n, c in enumerate(docs.columns)))
    return quality_rules(plain, model, tuple(plain.columns)).where("kept").select(*(f"`{c}`" for c in plain.columns)).toDF(*docs.columns)
