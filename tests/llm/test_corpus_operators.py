"""Operators that compare documents, pages and addresses, against brute force (rows made up here)."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from routewatch.llm import decontaminate, line_dedup, simhash, url_filter, warc

DOCS = "doc_id long, text string, lang string, key string"


def sentence(rng, words=9):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)).capitalize() + "."


def test_every_close_pair_shares_an_indexed_byte_set():
    for max_bits in (3, 4, 5):
        sets = simhash.byte_places(max_bits)
        assert all(any(set(p) <= set(same) for p in sets) for same in combinations(range(8), 8 - max_bits))


def groups(codes, max_bits=4):
    parent = list(range(len(codes)))

    def top(at):
        while parent[at] != at:
            at = parent[at]
        return at
    for a, b in combinations(range(len(codes)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= max_bits:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    return [top(a) for a in range(len(codes))]


def test_near_duplicate_groups_match_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_ROWS", 8)  # so that long posting lists are cut into parts
    rng = random.Random(2)
    texts = [None, "", "one word", "one word"]
    for _ in range(12):
        base = sentence(rng, 120).split()
        for _ in range(rng.randint(1, 20)):
            base[rng.randrange(120)] = "changed"
            texts.append(" ".join(base))
    rows = [(n, t, None, "clash") for n, t in enumerate(texts)] + [(None, texts[5], None, "clash"), (3, texts[3], None, "clash")]
    docs = spark.createDataFrame(rows, DOCS)
    found = simhash.near_duplicates(docs, f"{scratch}/a").collect()
    assert len(found) == len(rows)
    want = groups([simhash.fingerprint(t) for t in texts])
    by = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    assert [by[n] for n in range(len(texts))] == want
    kept = simhash.one_per_group(docs, f"{scratch}/b")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert simhash.near_duplicates(docs.limit(0), f"{scratch}/c").count() == 0


def test_long_chains_form_one_group():
    fp = np.array([(1 << n) - 1 for n in range(0, 60, 3)], np.int64)
    assert set(simhash.linked(np.zeros(len(fp), np.int64), fp, 4).tolist()) == {0}


def test_repeated_passages_stay_once(spark, scratch):
    rng = random.Random(4)
    shared = [sentence(rng) for _ in range(5)]
    own = [[sentence(rng) for _ in range(4)] for _ in range(3)]
    texts = ["\n".join([*own[0], *shared]), " ".join([own[1][0], own[1][1], *shared, own[1][2]]), "\n".join(own[2]), None, "", "Short. One."]
    rows = [(n, t, None, "clash") for n, t in enumerate(texts)] + [(0, texts[0], None, "clash"), (None, texts[2], None, "clash")]
    docs = spark.createDataFrame(rows, DOCS)
    found = line_dedup.dedup_lines(docs, scratch)
    assert found.columns == docs.columns
    by = {}
    for r in found.collect():
        by.setdefault(r.doc_id, []).append(r.text)
    assert by[0] == [texts[0]] * 2
    assert by[1] == [" ".join([own[1][0], own[1][1], own[1][2]])]
    assert by[2] == [texts[2]] and by[None] == [""]
    assert (by[3], by[4], by[5]) == ([None], [""], ["Short. One."])
    assert line_dedup.dedup_lines(docs.limit(0), f"{scratch}/none").count() == 0


def test_passages_are_found_inside_cut_sentences_and_short_phrases_stay(spark, scratch):
    rng = random.Random(16)
    clauses = lambda n: [sentence(rng, 6).rstrip(".") for _ in range(n)]
    shared, phrase = ", ".join(clauses(8)), "Once more, as ever, we thank all our readers."
    texts = [f"{a}, {shared}, {b}. {phrase}" for a, b in (clauses(2), clauses(2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, scratch).collect()}
    assert found == {0: texts[0], 1: texts[1].replace(f"{shared}, ", "")}


def test_short_whole_rows_stay_once(spark, scratch):
    menu, footer = "Home\nNews, sport\nLog in\n", "\nTerms\nHelp\n(c) Us"
    texts = [f"{menu}The first text.{footer}", f"{menu}Another one.{footer}", "a\nb\nc", "a\nb\nc", "0\n" * 5, "x\n0\n0\ny", "Home\nNews, sport\nmore"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in line_dedup.dedup_lines(docs, scratch).orderBy("doc_id").collect()]
    assert found == [texts[0], "Another one.\n", texts[2], "", *texts[4:]]


def plain_dedup(texts):
    """Every later occurrence of three equal lines or rows removed, found by comparing the strings themselves."""
    first, covered = {}, [set() for _ in texts]
    for n, text in enumerate(texts):
        parts, row, rows = line_dedup.lines(text), [], []
        for at, line in enumerate(parts):
            row.append(at)
            if line.endswith("\n") or at == len(parts) - 1:
                rows.append(row)
                row = []
        solid = [[at] for at, line in enumerate(parts) if line.strip()]
        rows = [r for r in rows if any(parts[at].strip() for at in r)]
        for units in (solid, rows):
            for run in zip(units, units[1:], units[2:]):
                name = (units is rows, *(tuple(parts[at].strip() for at in unit if parts[at].strip()) for unit in run))
                places = set(range(run[0][0], run[-1][-1] + 1))
                kept = first.setdefault(name, (n, places))
                if kept[0] != n or min(places) > max(kept[1]):
                    covered[n] |= places
    return ["".join(line for at, line in enumerate(line_dedup.lines(t)) if at not in covered[n]) for n, t in enumerate(texts)]


@pytest.mark.parametrize("hot_share", [1000, 10**9])  # with the second, every window's places are dealt to several tasks
def test_line_dedup_matches_brute_force(spark, scratch, monkeypatch, hot_share):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    rng = random.Random(7)
    pool = ["a, ", "b. ", "b.\n", "c\n", "\n", " ", "long words without any mark " * 4, "d\n", "é: ", "no end"]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 14))) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = line_dedup.dedup_lines(docs, scratch, min_window_chars=0, min_passage_chars=0).orderBy("doc_id").collect()
    assert [r.text for r in found] == plain_dedup(texts)
    assert sum(r.text != t for r, t in zip(found, texts)) > 50


def test_lines_join_to_the_text():
    rng = random.Random(6)
    for _ in range(2000):
        text = "".join(rng.choices("ab.!, ;?\n", k=rng.randint(0, 30)))
        assert "".join(line_dedup.lines(text)) == text


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for a, char in enumerate(item, 1):
        new = [a]
        for b, other in enumerate(text, 1):
            new.append(min(row[b] + 1, new[-1] + 1, row[b - 1] + (char != other)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(7)
    for _ in range(500):
        item, text = ("".join(rng.choices("abc", k=rng.randint(least, 90))) for least in (1, 0))
        assert decontaminate.distance(item, text) == min(len(item), plain_distance(item, text))


def test_items_are_found_within_their_budget(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)  # several blocks
    rng = random.Random(8)
    items = [sentence(rng, 20) for _ in range(4)]
    edited = items[1].replace(items[1].split()[7], "x" + items[1].split()[7][1:], 1)
    texts = [sentence(rng, 50) + " " + items[0].upper(), sentence(rng) + edited, sentence(rng, 300), None, "", items[2][:60]]
    docs = spark.createDataFrame([(n, t, None, "") for n, t in enumerate(texts)], DOCS)
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (0, items[0])], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.contaminated(docs, table).collect()) == [(0, 0, 0), (1, 1, 1)]
    assert sorted(r.doc_id for r in decontaminate.without_items(docs, table).collect()) == [2, 3, 4, 5]
    assert decontaminate.contaminated(docs, table.limit(0)).count() == 0


def test_exact_matches_end_at_word_borders():
    finder = decontaminate.Finder([(1, "Yes"), (2, "the art of war and peace")])
    found = [finder.matches(t) for t in ("Blue eyes", "eyes, yes!", "yes", "yesterday", "Bathe art of war and peaceful", "The art of war and peace.")]
    assert found == [{}, {0: 0}, {0: 0}, {}, {1: 1}, {1: 0}]


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "payload " * 20
    html = [page, page, "short", "short", None, "", f"{page}\r\n\r\nWARC/1.1\r\n\r\n", "é" * 60 + "\r\n", page, "z" * 300_000]
    rows = [(n + 1, f"http://a.test/{n}\nx", h) for n, h in enumerate(html)] + [(None, None, page), (1, "http://a.test/0\nx", page)]
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    records = warc.read_records(spark, f"{scratch}/a")
    captures = warc.captures(records)
    found = sorted(map(tuple, warc.page_payloads(captures).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)
    want = []
    for page_id, _, body in rows:
        raw = (body or "").encode()
        again = body == page and page_id not in (None, 1)
        want.append((page_id, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 1 if again else None))
    assert found == sorted(want, key=str)
    whole = {r.metadata.page_id: r for r in captures.collect()}
    assert whole[7].response.payload.decode() == html[6] and whole[7].request.type == "request"


def test_archive_that_breaks_off_is_an_error():
    with pytest.raises(ValueError, match="breaks off|ends inside"):
        list(warc.records(iter([b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50", b"too short"])))


def test_address_rules_and_classifier(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "good.net", "/en/")]
    urls = {"http://A.Good.NET/en/x?y": ("a.good.net", "/en/x", "good.net/en/", "allow"), "https://good.net/de/": ("good.net", "/de/", "net/", "block"),
            "http://notgood.net": ("notgood.net", "", None, None), "nothing": ("", "", None, None), None: ("", "", None, None),
            "http://casino-bets.test/en/5": ("casino-bets.test", "/en/5", None, "block"),
            "http://www.history-museum.test/en/5#net/": ("www.history-museum.test", "/en/5", None, "allow")}
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge(pages, rules, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(rows, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert verdict in (None, row.verdict)


def test_classifier_learns_from_a_given_table(spark):
    """Sites are known again under other subdomains and endings (addresses made up for this test)."""
    sites = [("kestrel", 1), ("falcon-nest", 1), ("buzzard", 1), ("teapot", 0), ("sugar-bowl", 0), ("saucer", 0)]
    labelled = spark.createDataFrame([*((f"http://{s}.com/a/{n}", bad) for s, bad in sites for n in range(3)),
                                      ("http://unlabelled.com/", None), (None, 0)], "url string, unwanted int")
    pages = spark.createDataFrame([(n, f"https://www.{s}.test.org/b") for n, (s, _) in enumerate(sites)], "page_id long, url string")
    rows = url_filter.judge(pages, [], url_filter.train(labelled)).orderBy("page_id").collect()
    assert [r.verdict for r in rows] == ["block" if bad else "allow" for _, bad in sites]
