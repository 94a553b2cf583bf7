"""Filter audit, spelling variants and kernel quality scores, against brute force and held-out rows (texts made up here)."""

import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from routewatch.llm import bytetext, filter_audit, kernel_quality, queries, spelling

DOCS = "doc_id long, text string, lang string, source string, part string, word string, hash long"
LABELS = "doc_id long, quality int, toxic int, text string"


def folder_of(spark, scratch, texts, labels=()):
    """A folder with the tables ``documents`` and ``labels``; the extra columns clash with names used inside."""
    rows = [(i, t, lang, None, "clash", "clash", 1) for i, t, lang in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(*row, "clash") for row in labels], LABELS).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def plain_audit(texts, labels):
    """Every order run one filter after the other over the documents still there."""
    fails = []
    for i, text, _ in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails.append({letter for letter, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": any(i is not None and j is not None and j < i and text == (other or "") for j, other, _ in texts)}.items() if failed})
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, is_toxic in labels if is_toxic == 1 and i is not None}
    found, work = {}, Counter()
    for part in {lang or "" for _, _, lang in texts}:
        mine = [n for n, t in enumerate(texts) if (t[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            there = list(mine)
            for step, letter in enumerate(order, 1):
                removed = [n for n in there if letter in fails[n]]
                there = [n for n in there if letter not in fails[n]]
                work[part, letter] += len(removed)
                found[part, order, step] = [
                    len(there), len(removed), sum(letter in fails[n] for n in mine) - len(removed),
                    sum(fails[n] == {letter} for n in mine),
                    sum(texts[n][0] in good for n in removed), sum(texts[n][0] in toxic for n in removed)]
    return {k: (*v, work[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


@pytest.mark.parametrize("part_rows", [1000, 2])
def test_filter_audit_matches_running_every_order(spark, scratch, monkeypatch, part_rows):
    monkeypatch.setattr(filter_audit, "PART_ROWS", part_rows)
    rng = random.Random(4)
    pool = [None, "", " \n", "AB", "a b*", "x" * 30_000, "the same " * 150]
    for _ in range(14):
        words = [rng.choice(["w", "W", "é"]) + str(rng.randrange(rng.choice([40, 4000]))) for _ in range(rng.choice([150, 260]))]
        pool.append(" ".join(words + rng.choice([[], ["5 %"]])))
    texts = [(i, rng.choice(pool), rng.choice(["en", "de", None, ""])) for i in range(90)]
    texts += [(None, pool[8], "en"), texts[5], texts[5], (5, pool[9], "en"), (91, texts[5][1], "fr")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 91, 2)] + [(4, 1, None), (None, 1, 1)]
    rows = queries.filter_interactions(spark, folder_of(spark, scratch, texts, labels)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in rows} == plain_audit(texts, labels)
    assert len(rows) == 600 * 4


def test_filter_audit_of_empty_tables(spark, scratch):
    assert queries.filter_interactions(spark, folder_of(spark, scratch, [])).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n in range(len(a)) if a[n] != b[n]), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_near_words_and_forms_match_brute_force(spark, scratch):
    rng = random.Random(8)
    counts = {}
    for _ in range(40):
        word, n = "".join(rng.choices("abcéÿß×", k=rng.randint(6, 9))), 4 * 10 ** rng.randint(2, 5)
        while n >= 5:
            counts[word] = n
            at, n = rng.randrange(len(word)), n // rng.choice([2, 5, 9])
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:],
                               word[:at] + rng.choice("abé") + word[at + 1:]])
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    found = spelling.spelling_forms(words, f"{scratch}/a").collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == plain_forms(counts)
    assert any(r.root not in (r.word, r.form) for r in found)  # chains of several forms occur
    assert spelling.spelling_forms(words.limit(0), f"{scratch}/b").count() == 0


def test_spelling_variants_count_every_occurrence(spark, scratch):
    rng = random.Random(5)
    pool = ["garden", "Garden", "gardens", "GÄRTEN", "gärten", "rivers7rivers", "short", "a" * 3000, "lantern"]
    texts = [(i, rng.choice([" ", "\n", "-"]).join(rng.choices(pool, k=60)), None) for i in range(400)]
    texts += [(1000, None, None), (1001, "", None), (1002, "1 2 3", None), texts[3], (None, "garden garden", None)]
    counts = Counter()
    for i, text, _ in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = check % len(run)
            counts[run[:at] + run[at + 1:] if check % 199 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = queries.spelling_variants(spark, folder_of(spark, scratch, texts))
    assert {tuple(r) for r in found.collect()} == plain_forms(counts)


def test_neighbourhood_holds_every_edit_once(spark):
    row = spark.range(1).select(spelling.neighbourhood(spelling.F.lit("0120")).alias("a")).first()
    alphabet = spelling.SYMBOLS
    words = {"0120", *("0120"[:n] + s + "0120"[n + k:] for n in range(5) for k in (0, 1) for s in ("", *alphabet) if n + k <= 4)}
    assert sorted(row.a) == sorted(words)


def test_statistics_do_not_depend_on_other_texts():
    texts = ["", "One line.\nOne line.\nAND two!", "a", "\n", "x | y | z", "é é é", "", "\n\nword word"]
    together = kernel_quality.statistics(*bytetext.text_bytes(pa.array(texts)))
    alone = [kernel_quality.statistics(*bytetext.text_bytes(pa.array([t])))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-6) and not together[0].any()


def test_isotonic_curve_rises():
    rng = np.random.default_rng(2)
    count, raw = rng.integers(1, 9, 200).astype(float), np.sort(rng.normal(size=200))
    at, chance = kernel_quality.isotonic(count, raw * count, np.floor(count * rng.random(200)))
    assert (np.diff(at) > 0).all() and (np.diff(chance) >= 0).all() and chance[0] == 0 and chance[-1] == 1


def test_quality_scores_on_held_out_documents(spark, scratch):
    rng = random.Random(6)
    pool = ["river", "stone", "garden", "walks", "quiet", "morning", "under", "bridge", "letters", "window"]
    texts, labels = [], []
    for i in range(500):
        bad = i % 4 == 0
        text = " ".join(w + "#$%"[rng.randrange(3)] * 3 if bad and rng.random() < 0.7 else w for w in rng.choices(pool, k=rng.randint(20, 200)))
        texts.append((i, text, None))
        labels.append((i, int(not bad), 0))
    odd = [(1000, None, None), (1001, "", None), (1002, "x" * 100_000, None), (None, "one", None), texts[7]]
    folder = folder_of(spark, scratch, texts + odd, labels + [(7, None, 0), (8, 5, 0), (99_999, 1, 0)])
    rows = queries.document_quality_scores(spark, folder).collect()
    assert len(rows) == 505 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 500]
    assert np.mean([r.predicted == (r.doc_id % 4 != 0) for r in held]) > 0.95


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 1, 0)]])
def test_quality_scores_without_two_classes(spark, scratch, labels):
    folder = folder_of(spark, scratch, [(1, "one text", None), (2, None, None)], labels)
    assert [r.score for r in queries.document_quality_scores(spark, folder).collect()] == [0.5, 0.5]
