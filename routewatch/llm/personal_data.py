"""Personal data in texts: fixed patterns, and a skip-chain conditional random field around them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
The random field labels the tokens that hold a digit or an ``@`` (no other
token can be part of such data).  Neighbouring tokens share a potential, and
so do distant tokens of one document that repeat each other or end in the
same digits, which is how a number written in full once lets its shorter
forms be found.  Each occurrence is linked to the one before and to the first,
so that distance does not grow with repeats.  Loopy belief propagation gives each token's label
probabilities; sure labels outside the pattern spans become further spans.

The field is fitted by pseudo-likelihood on a bounded sample of documents,
with the pattern spans as labels.  Tokens outside the spans that repeat a
number inside one take its label; shorter repeats are left out of the fit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from routewatch.llm.bytetext import blocks

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
EDGE = ".,;:!?\"'|*&%$#<>[]{}="
TRAINING_DOCS = 2000
TRAINING_CHARS = 20_000
MIN_PROBABILITY = 0.9
ROUNDS = 12

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, from the left, without overlaps."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of all data the fixed patterns find, by kind and position."""
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


def tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of each token with a digit or ``@``, without punctuation around it."""
    out = []
    for word in CANDIDATE.finditer(text):
        bare = word[0].strip(EDGE)
        if bare:
            start = word.start() + len(word[0]) - len(word[0].lstrip(EDGE))
            out.append((start, start + len(bare)))
    return out


def features(token: str) -> list[int]:
    """Numbers of the token's features: its length in digits, its other characters, and its form."""
    digits = [c for c in token if c in "0123456789"]
    others = len(token) - len(digits)
    flags = ("@" in token, "." in token, token.count(".") == 3, "-" in token, token[0] == "+", token[0] == "(",
             any(c.isalpha() for c in token), others == 0, token.count(".") > 3, "/" in token or "_" in token)
    return [min(len(digits), 20), 21 + min(others, 9), *(31 + k for k, on in enumerate(flags) if on)]


FEATURES = 41
LABELS = len(KINDS) + 1  # 0: no personal data
CERTAIN = 1000.0


@dataclass
class Graph:
    """Candidate tokens of many texts with the links between them."""

    text: np.ndarray
    span: np.ndarray
    features: np.ndarray
    near: np.ndarray
    far: np.ndarray


def graph(texts: list[str]) -> Graph:
    text, span, hot, near, far = [], [], [], [], []
    for number, whole in enumerate(texts):
        first: dict[str, int] = {}
        last: dict[str, int] = {}
        for start, end in tokens(whole):
            at, token = len(span), whole[start:end]
            if text and text[-1] == number and start - span[-1][1] <= 2:
                near.append((at - 1, at))
            digits = "".join(c for c in token if c in "0123456789")
            for key in {f"t{token.lower()}", f"d{digits[-7:]}" if len(digits) >= 7 else f"t{token.lower()}"}:
                if key in last:
                    far += [(other, at) for other in {first[key], last[key]}]
                first.setdefault(key, at)
                last[key] = at
            text.append(number)
            span.append((start, end))
            row = np.zeros(FEATURES, np.float32)
            row[features(token)] = 1
            hot.append(row)
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Graph(np.array(text, np.int64), pairs(span), np.array(hot, np.float32).reshape(-1, FEATURES), pairs(near), pairs(far))


@dataclass
class Field:
    """Potentials: token features by label, labels of neighbours in order, labels of distant tokens."""

    token: np.ndarray
    near: np.ndarray
    far: np.ndarray


def repeated_labels(g: Graph, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Labels that also hold for repeats of labelled tokens, and which of them are known.

    A repeat of seven digits or more is the same number.  Shorter repeats, such as an area code, may be anything.
    """
    carried = label.copy()
    for _ in range(2):  # to the first occurrence, and from there to all
        for source, target in (g.far.T, g.far.T[::-1]):
            np.maximum.at(carried, target, carried[source])
    carried = np.where(label > 0, label, carried)
    return carried, (carried == label) | (g.features[:, :7].sum(axis=1) == 0)


def fit(g: Graph, label: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Maximise each token's probability given the known labels around it (Adam steps)."""
    values = [np.zeros((FEATURES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    label, known = repeated_labels(g, label)
    known = known[:, None]
    truth = np.eye(LABELS)[label] * known
    before, after = np.zeros_like(truth), np.zeros_like(truth)
    before[g.near[:, 1]], after[g.near[:, 0]] = truth[g.near[:, 0]], truth[g.near[:, 1]]
    around = np.zeros_like(truth)
    np.add.at(around, g.far[:, 0], truth[g.far[:, 1]])
    np.add.at(around, g.far[:, 1], truth[g.far[:, 0]])
    for step in range(1, steps + 1):
        token, near, far = values
        score = g.features @ token + before @ near + after @ near.T + around @ far
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) * known / len(truth)
        slopes = [g.features.T @ error, before.T @ error + error.T @ after, around.T @ error]
        slopes[2] = (slopes[2] + slopes[2].T) / 2
        for value, (first, second), slope in zip(values, moments, slopes):
            slope = slope + decay * value / np.sqrt(len(truth))
            first *= 0.9
            first += 0.1 * slope
            second *= 0.99
            second += 0.01 * slope * slope
            value -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return Field(*values)


def marginals(g: Graph, field: Field, label: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every token by loopy belief propagation with damped messages.

    Tokens with a label in ``label`` keep it, as in the fit.
    """
    own = g.features @ field.token
    if label is not None:
        own = np.where((label > 0)[:, None], CERTAIN * np.eye(LABELS)[label], own)
    ends = np.concatenate([g.near, g.near[:, ::-1], g.far, g.far[:, ::-1]])
    tables = [np.broadcast_to(t, (len(e), LABELS, LABELS)) for t, e in
              ((field.near, g.near), (field.near.T, g.near), (field.far, g.far), (field.far.T, g.far))]
    pair = np.concatenate(tables)
    back = np.concatenate([np.arange(len(g.near)) + len(g.near), np.arange(len(g.near)),
                           np.arange(len(g.far)) + 2 * len(g.near) + len(g.far), np.arange(len(g.far)) + 2 * len(g.near)]).astype(np.int64)
    message = np.zeros((len(ends), LABELS))
    for _ in range(ROUNDS if len(ends) else 0):
        belief = own.copy()
        np.add.at(belief, ends[:, 1], message)
        sent = (belief[ends[:, 0]] - message[back])[:, :, None] + pair
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        message = 0.5 * message + 0.5 * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, ends[:, 1], message)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def token_labels(g: Graph, spans: list[list[Span]]) -> np.ndarray:
    """Label of each token by the pattern span that covers its start or lies inside it."""
    label = np.zeros(len(g.text), np.int64)
    bounds = np.searchsorted(g.text, np.arange(len(spans) + 1))
    for number, found in enumerate(spans):
        part = g.span[bounds[number]:bounds[number + 1]]
        for kind, start, end in found:
            first = np.searchsorted(part[:, 1], start, "right")
            last = np.searchsorted(part[:, 0], end, "left")
            label[bounds[number] + first:bounds[number] + last] = kind + 1
    return label


def train(docs: DataFrame, sample: int = TRAINING_DOCS) -> Field | None:
    """Fit the field on at most ``sample`` distinct texts with a digit or ``@``, chosen by hash.

    Texts over ``TRAINING_CHARS`` characters are left out of the sample, which
    so has a fixed size bound.  Returns None when nothing can be sampled.
    """
    hashed = (docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARS))
              .select("text", F.xxhash64("text").alias("hash")))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(sample)
    rows = hashed.join(F.broadcast(chosen), "hash", "left_semi").dropDuplicates(["hash"]).orderBy("hash")
    texts = [r.text for r in rows.select("text", "hash").collect()]
    g = graph(texts)
    return fit(g, token_labels(g, [pattern_spans(t) for t in texts])) if len(g.text) else None


def further_spans(texts: list[str], spans: list[list[Span]], field: Field) -> list[list[Span]]:
    """Surely labelled tokens outside the pattern spans; neighbours with one label form one span."""
    out: list[list[Span]] = [[] for _ in texts]
    g = graph(texts)
    if not len(g.text):
        return out
    given = token_labels(g, spans)
    chance = marginals(g, field, given)
    label = chance.argmax(axis=1)
    covered = given > 0
    sure = np.flatnonzero((label > 0) & (chance.max(axis=1) >= MIN_PROBABILITY) & ~covered)
    before = -2
    for at in sure.tolist():
        kind, number, (start, end) = int(label[at]) - 1, int(g.text[at]), g.span[at].tolist()
        joined = out[number]
        if at == before + 1 and joined and joined[-1][0] == kind and start - joined[-1][2] == 1:
            joined[-1] = (kind, joined[-1][1], end)
        else:
            joined.append((kind, start, end))
        before = at
    return out


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by kind and position, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find(docs: DataFrame, field: Field | None, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Personal data in every whole text.

    Returns the number of pattern spans of each kind, the list ``pattern_spans``
    and the list ``spans``, which also has what the field adds (nothing without a
    field).  Positions count code points, the end is exclusive.  A null text
    counts as empty; every input row gives one row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            base = [pattern_spans(t) for t in texts]
            more = further_spans(texts, base, field) if field else [[] for _ in texts]
            counts = [pa.array([sum(s[0] == kind for s in found) for found in base], pa.int64()) for kind in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in carry), *counts, pa.array([written(b) for b in base], pa.string()),
                 pa.array([written(b + m) for b, m in zip(base, more)], pa.string())],
                [*carry, *(f"n_{k}" for k in KINDS), "pattern_spans", "spans"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(*dict.fromkeys([*carry, "text"])).mapInArrow(run, f"{types}, {counts}, pattern_spans string, spans string")
