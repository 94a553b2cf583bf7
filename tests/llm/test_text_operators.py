"""Operators on single texts, against brute force, exact round trips and held-out rows (texts made up here)."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from routewatch.llm import bits, bytetext, ngram_model, personal_data, pieces, quality, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "a b\tc\x0bd", "é è ü x", "same same same same", "x" * 5000, "Ä. B!\nÄ. B!\n", "▁ ▁▁", "\x00 \x1c "]
DOCS = "doc_id long, text string, lang string, __key string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(n if n != 3 else None, t, None, "clash") for n, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[4], rows[4]], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def good_and_bad(count):
    rng = random.Random(3)
    words = ["river", "stone", "garden", "walks", "quiet", "morning", "under", "bridge", "letters", "window"]
    text = lambda bad: " ".join(w + rng.choice("#$%") * 3 if bad else w for w in rng.choices(words, k=70))
    return [(n, text(n % 3 == 0), int(n % 3 != 0)) for n in range(count)]


def test_words_and_hashes_match_the_pattern():
    texts = [t for t in ODD if t is not None]
    data, offsets = bytetext.text_bytes(pa.array([*texts, None]))
    starts, ends = bytetext.words(data, offsets)
    found = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert found == [w for t in texts for w in WORD.findall(t)]
    assert len(np.unique(bytetext.hashes(data, starts, ends))) == len(set(found))


@pytest.mark.parametrize("width", [1, 7, 16, 33, 63, 64])
def test_packing_round_trip(width):
    values = np.random.default_rng(width).integers(0, 2 ** width - 1, 1000, np.uint64, endpoint=True)
    assert (bits.unpack(bits.pack(values, width), width, np.arange(1000)) == values).all()


@pytest.mark.parametrize("count, top", [(0, 1), (1, 9), (900, 1000), (4000, 2 ** 61)])
def test_successor_search(count, top):
    rng = np.random.default_rng(count)
    keys = np.unique(rng.integers(0, top, count, np.uint64))
    asked = np.concatenate([keys, rng.integers(0, top, 300, np.uint64)])
    at, equal = bits.successor(bits.elias_fano(keys), asked)
    assert (at == np.searchsorted(keys, asked)).all()
    assert (equal == np.isin(asked, keys)).all()


def test_successor_search_in_crowded_ranges():
    keys = np.concatenate([np.arange(5, 900), np.arange(2 ** 40, 2 ** 40 + 300), [2 ** 50]]).astype(np.uint64)
    asked = np.concatenate([keys, keys + np.uint64(1), [0, 2 ** 30, 2 ** 45]]).astype(np.uint64)
    at, equal = bits.successor(bits.elias_fano(keys), asked)
    assert (at == np.searchsorted(keys, asked)).all() and (equal == np.isin(asked, keys)).all()


def test_quality_features_do_not_depend_on_the_batch():
    weights = np.random.default_rng(1).normal(size=quality.FAMILIES << quality.BUCKET_BITS)
    score = lambda texts: quality.scores(*bytetext.text_bytes(pa.array(texts)), weights)
    texts = [t for t in ODD if t is not None] + ["ab", "a", "", "Some words here", "a"]
    alone = [score([t])[0] for t in texts]
    assert np.allclose(score(texts), alone) and np.allclose(score(texts[::-1])[::-1], alone)


def test_good_documents_keep_columns_of_any_name(spark):
    text = " ".join(f"word{n}" for n in range(80))
    columns = "n_words string, kept boolean, text string, quality_probability long, __key string, `a b` int"
    rows = [("x", False, text, 7, "k", 1), ("y", None, "short", None, None, None), ("x", False, text, 7, "k", 1)]
    found = quality.good_documents(spark.createDataFrame(rows, columns), None)
    assert [tuple(r) for r in found.collect()] == [rows[0]] * 2
    assert found.columns == ["n_words", "kept", "text", "quality_probability", "__key", "a b"]


def test_quality_classifier_on_held_out_rows(spark):
    rows = good_and_bad(300)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(n, q) for n, _, q in rows if n < 200], "doc_id long, quality int")
    judged = {r.doc_id: r.kept for r in quality.quality_rules(docs, quality.train(docs, labels)).collect()}
    right = [judged[n] == bool(q) for n, _, q in rows if n >= 200]
    assert sum(right) >= 0.95 * len(right)


def test_quality_measures(spark, odd_docs, no_docs):
    rows = quality.quality_rules(odd_docs, None).collect()
    assert len(rows) == len(ODD) + 2 and all(r.base_failed and not r.kept for r in rows)
    by = {r.doc_id: r for r in rows}
    assert (by[6].n_words, by[6].n_repeat_words, by[6].word_chars) == (4, 4, 16)
    assert (by[8].n_dup_lines, by[0].n_words) == (1, 0)
    assert quality.quality_rules(no_docs, None).count() == 0
    assert quality.train(no_docs, spark.createDataFrame([], "doc_id long, quality int")) is None


def test_repeated_windows_match_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        found = rng.choices("abc", k=rng.randint(0, 14))
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_window_words(found) == len(covered)


@pytest.mark.parametrize("order", [2, 3])
def test_model_scores_match_brute_force(spark, scratch, odd_docs, order):
    model = ngram_model.train(odd_docs, scratch, order)
    tokens = lambda t: [*(w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")), None]
    texts = [r.text for r in odd_docs.collect()]
    counts = [Counter(g for t in texts for g in zip(*[tokens(t)[k:] for k in range(n + 1)])) for n in range(order)]
    total, kinds = sum(counts[0].values()), len(counts[0])
    assert (model.tokens, model.vocabulary) == (total, kinds)
    probe = spark.createDataFrame([(1, "same same one", None, ""), (2, "never seen", None, ""), (3, None, None, "")], DOCS)
    for row in ngram_model.score(odd_docs.union(probe), model, ("doc_id", "text")).collect():
        want = base = 0
        found = tokens(row.text)
        for at, word in enumerate(found):
            chance = (counts[0][(word,)] + 1) / (total + kinds + 1)
            base += math.log10(chance)
            for n in range(1, min(order, at + 1)):
                seen = counts[n - 1][tuple(found[at - n:at])]
                if not seen:
                    break
                chance = (counts[n][tuple(found[at - n:at + 1])] + ngram_model.PRIOR * chance) / (seen + ngram_model.PRIOR)
            want += math.log10(chance)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(want, rel=2e-3)


def test_scoring_searches_each_level_once(spark, odd_docs, scratch, monkeypatch):
    model, searches = ngram_model.train(odd_docs, scratch), []
    search = ngram_model.Levels.find
    monkeypatch.setattr(ngram_model.Levels, "find", lambda self, level, *rest: searches.append(level) or search(self, level, *rest))
    monkeypatch.setattr(ngram_model.Levels, "counts", lambda self, level, rank: searches.append(level))
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a b c a b", None]})
    list(ngram_model._scored(model, ["doc_id"])(iter([texts])))
    assert searches == [0, 1, 2]


def test_model_of_an_empty_table(spark, scratch, no_docs, odd_docs):
    model = ngram_model.train(no_docs, scratch)
    assert {r.n_known for r in ngram_model.score(odd_docs, model).collect()} == {0}


def test_pieces_round_trip_and_best_path(spark, odd_docs, no_docs):
    vocabulary = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = pieces.decode(pieces.encode(odd_docs, vocabulary, ("doc_id", "text", "__key")).withColumnRenamed("text", "was"), vocabulary).collect()
    assert len(rows) == len(ODD) + 2 and all(r.text == (r.was or "") for r in rows)
    assert pieces.encode(no_docs, vocabulary).count() == 0
    segmenter = pieces.Segmenter(vocabulary)
    chance = {p.decode(): s for p, s in zip(vocabulary.pieces, vocabulary.scores) if p}
    text = " thestatementofinternationalcooperationandunderstandingbetweencountries" * 3
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max(best[a] + chance.get(text[a:end], -1e9) for a in range(max(0, end - 16), end)))
    assert sum(vocabulary.scores[i] for i in segmenter.encode(text)) == pytest.approx(best[-1])


def test_token_files_round_trip(spark, scratch, odd_docs, no_docs):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(name)
    rows = token_files.read_tokens(spark, token_files.write_tokens(odd_docs, scratch, name)).orderBy("start").collect()
    want = Counter((r.doc_id, (*model.encode(r.text or "", add_special_tokens=False).ids, 2)) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4"))) for r in rows) == want
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:n]) for n in range(len(rows))]
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert token_files.read_tokens(spark, token_files.write_tokens(no_docs, scratch, name)).count() == 0


def test_packed_ids_with_outliers():
    ids = np.random.default_rng(1).integers(5, 90, 30_000).astype(np.int32)
    ids[::1000] = 50_000
    code = token_files.pack_ids(ids)
    assert max(code["width"]) <= 7 and len(code["exception"]) >= 30
    assert (token_files.unpack_ids(code, 8000, 20_011) == ids[8000:20_011]).all()


def plain_spans(text):
    """The patterns as written down, without care for speed."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in reversed(re.sub("[ -]", "", m[0]))]
        if 16 <= len(digits) <= 19 and sum(d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(digits)) % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_their_plain_form():
    rng = random.Random(1)
    parts = ["a", "1", "2", ".", ".", "@", "-", " ", "+", "12", "%", "(", "4111 1111 1111 1111", "é", "1.1"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_personal_data_repeated_without_its_form(spark, odd_docs, no_docs):
    # Numbers made up for the test; the second mention lacks the form that the patterns need.
    texts = [f"call +1 (20{n % 10}) 555-01{n:02} or write to user{n}@mail.test, room {n}" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = personal_data.train(docs)
    rows = personal_data.find(docs.union(spark.createDataFrame([(99, "just 12 words and 7 more")], "doc_id long, text string")), field).collect()
    assert all((r.n_email, r.n_phone) == (1, 1) for r in rows if r.doc_id != 99)
    assert [r.spans for r in rows if r.doc_id == 99] == [""]
    assert personal_data.find(odd_docs, field).count() == len(ODD) + 2
    assert personal_data.train(no_docs) is None and personal_data.find(no_docs, None).count() == 0


def test_bare_mentions_of_a_full_number_are_found(spark):
    # Phone and part numbers made up for the test.
    full, bare, part = (lambda n: f"+1 (201) 555-{n:04}"), (lambda n: f"555-{n:04}"), (lambda n: f"731-{n:04}")
    texts = [text for n in range(100, 160) for text in (
        f"call {full(n)} today or {full(n)} later", f"call {full(n + 200)} today, {bare(n + 200)} for short",
        f"order part {part(n)} today, {part(n)} fits")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find(docs, personal_data.train(docs), ("doc_id", "text")).collect():
        start = row.text.find(", 555-") + 2
        added = f",phone:{start}:{start + 8}" if start > 1 else ""
        assert row.spans == row.pattern_spans + added


def test_far_repeats_hear_from_the_full_form():
    # A number made up for the test.
    g = personal_data.graph(["+12015550123 " + "or 5550123 " * 40])
    field = personal_data.Field(np.zeros((personal_data.FEATURES, personal_data.LABELS)), np.zeros((5, 5)), np.eye(5))
    field.token[35, 4] = 3.0
    assert personal_data.marginals(g, field)[-1, 4] > 0.25


def test_distant_tokens_agree():
    texts = ["4111111111111111 is a card", "4111111111111111 far away"]
    both = personal_data.graph([" ".join(texts)])
    field = personal_data.Field(np.zeros((personal_data.FEATURES, personal_data.LABELS)),
                                np.zeros((5, 5)), 3.0 * np.eye(5))
    field.token[16, 3] = 1.0
    alone = personal_data.marginals(personal_data.graph(texts[:1]), field)
    assert personal_data.marginals(both, field)[0, 3] > alone[0, 3]


def test_parts_encode_as_in_their_text():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        text = source.read()
    model, encode = Tokenizer.from_str(text), token_files.encoder(text)
    rng = random.Random(9)
    signs = ["the", "it", "'s", "'", " ", " ", "  ", "\n", "\t", ".", "!!", "é", "…", " ", "　", "\x1c", "\0", "12", "***", "ll", "▁"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 14))) for _ in range(20_000)]
    data, offsets = bytetext.text_bytes(pa.array(texts))
    starts, ends = token_files._parts(data, offsets)
    ids, length = bytetext.Memo(encode)(data, starts, ends)
    found = np.split(ids, np.cumsum(bytetext.sums(length, np.searchsorted(starts, offsets)))[:-1])
    wanted = model.encode_batch(texts, add_special_tokens=False)
    assert [f.tolist() for f in found] == [w.ids for w in wanted]


def test_quality_measures_hold_little_beside_a_large_batch():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(800)), "text": ["long" * 50 + " " + "word" * 2500] * 800})
    model = quality.QualityModel(np.ones(quality.FAMILIES << quality.BUCKET_BITS), 0.0)
    tracemalloc.start()
    rows = sum(len(found) for found in quality._measured(model, ["doc_id"])([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 800 and peak < 20 * batch.nbytes
