"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from dataclasses import replace
from itertools import product
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pytest

from tidemark.llm import languages, licenses, near_copies, packing, personal_data, phrases, quality_rules, quality_score, tokens, url_lists
from tidemark.llm.components import components

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# The last columns have names that the operators use themselves.
DOCUMENTS = "doc_id LONG, text STRING, lang STRING, row STRING, spans INT, node INT, bands STRING"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "r", 1, 2, None) for k, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with near copies, repeats, odd white space, and null, empty and long texts."""
    draw = random.Random(4)
    words = [draw.choice("abcdefgh") * draw.randint(1, 3) + draw.choice(["", "é", "Z", "1"]) for _ in range(60)]
    out = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    for k in range(60):
        own = out[k].split(" ")
        own[draw.randrange(len(own))] = "changed"
        out.append(draw.choice([" ", "\n", "\t "]).join(own))
    return [*out, *out[:5], None, "", " \n", "one", "one", "ONE two", " ".join(draw.choices(words, k=30_000))]


def test_near_copies_equal_the_groups_of_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_copies.near_copies(documents(spark, texts), size=3).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == group
    assert [found[k]["n_shingles"] for k in range(len(texts))] == list(map(len, sets))
    assert all(r["kept"] == (r["component_id"] == k) for k, r in found.items())


def test_families_cut_into_blocks_give_the_same_groups(spark, texts, monkeypatch):
    whole = sorted(near_copies.near_copies(documents(spark, texts), size=3).collect())
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 2)
    assert sorted(near_copies.near_copies(documents(spark, texts), size=3).collect()) == whole


def test_texts_that_hang_together_loosely_are_not_all_compared(spark):
    """Two chains of made-up texts: in one, neighbours share 60 % of their words, in the other 90 %."""
    word = lambda chain, k: f"{chain}{k * 7919 % 100_003}"
    texts = [" ".join(word(chain, k * step + j) for j in range(100)) for chain, step in (("loose", 25), ("close", 5)) for k in range(300)]
    docs = documents(spark, texts)
    bands = near_copies.signed_sets(docs, 1).selectExpr("explode(bands) AS band", "row.doc_id AS node")
    groups = near_copies.candidate_groups(bands)
    assert groups.filter("node < 300").groupBy("first").count().agg({"count": "max"}).first()[0] < 20
    assert groups.count() < 15 * len(texts)
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs, size=1).collect()}
    assert found == {k: min(k, 300) for k in range(600)}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (131, 130)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 130)}, 130: 130, 131: 130}


@pytest.mark.parametrize("block_bytes", [4 << 20, 1_500])
def test_phrases_equal_a_scan_of_every_window(spark, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "PLACES", 50)
    items = [("a", texts[0]), ("b", "one"), ("c", None), ("d", "..."), ("e", texts[7] + " x"), ("f", "ONE-two"), ("f", "never seen"), ("g", texts[-1][:3000])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {}
    for name, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 4) if w else 0):
            windows.setdefault(tuple(w[k : k + 5]), set()).add(name)
    index = phrases.build_index(documents(spark, texts))
    found = phrases.exact_hits(phrases.find_phrases(index, spark.createDataFrame(items, "item_id STRING, text STRING"), window=5, slack=1))
    found = {r["row"]["doc_id"]: r for r in found.collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(w[at : at + size])]
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(w), len(hit), sorted(names))


def test_proximity_finds_moved_words(spark):
    index = phrases.build_index(documents(spark, ["x one two filler three four", "one four two three"]))
    found = phrases.find_phrases(index, spark.createDataFrame([("i", "one two three four")], "item_id STRING, text STRING"), slack=1).collect()
    assert {r["row"]["doc_id"]: [m["exact"] for m in r["matches"]] for r in found} == {0: [False], 1: []}


def test_moved_words_count_beside_exact_phrases(spark):
    """Two exact phrases that one proximity match spans must not hide another match further on."""
    text = "one two three four one two three four x y z w one two filler three four"
    found = phrases.find_phrases(phrases.build_index(documents(spark, [text])), spark.createDataFrame([("i", "one two three four")], "item_id STRING, text STRING"), slack=1)
    assert sorted((m["start"], m["length"], m["exact"]) for m in found.first()["matches"]) == [(0, 8, True), (12, 5, False)]


# Made-up addresses and numbers; the card numbers only pass the check digit.
PRIVATE = [
    "a@b.c@d.ef x..y@-.-. @a.b q@w", "1.2.3.4.5.6.7.8.9 256.1.1.1 001.02.3.4 1.2.3", "4111 1111-1111 1111 4111111111111111",
    "4111111111111111, 4111 1111 1111 1112", "+1 (555) 123-4567. +12 +1234567890123456 +49 30 1234567", "é 4111111111111111 é@x.y ü+1 555 123 4567", None, "", "no data",
    "1" * 5000 + "." + "2" * 5000, "+" * 3000 + "@" * 3000,
]


def plain_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for order, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_keeps_every_pattern_span_and_adds_repeats(spark):
    docs = documents(spark, PRIVATE + ["call +1 (555) 123-4567 now", "pay 4111111111111111 now"] * 20)
    model = personal_data.fit_field(docs)
    found = {r["row"]["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, model).collect()}
    for k, text in enumerate(PRIVATE):
        assert [(s["kind"], s["start"], s["end"]) for s in found[k] if s["by_pattern"]] == plain_spans(text)
    # Two card numbers in a row are too long for the pattern; the field tells them apart.
    assert [s["kind"] for s in found[2]] == ["card"] * len(found[2]) and found[2]
    clean = {r["doc_id"]: r for r in personal_data.redacted(docs, model).collect()}
    assert clean[5]["text"] == "é [CARD] é@x.y ü[PHONE]"
    assert clean[6]["text"] is None and clean[7]["text"] == "" and clean[8]["text"] == "no data" and clean[8]["row"] == "r"


def test_bare_repeats_of_a_found_number_outweigh_ordinary_numbers(spark):
    # Made-up numbers.
    repeats = ["call +15551234567 or later 15551234567 again", "call +1 (555) 123-4567, that is 15551234567 or 1 555 123 4567 here"]
    ordinary = [" ".join(f"order {20_000_000_000 + 7 * (100 * k + j)} of 1 555 203 {1000 + j} parts" for j in range(100)) for k in range(50)]
    docs = documents(spark, [*repeats, *ordinary, "order 15551234567 parts"])
    model = personal_data.fit_field(docs)
    found = {r["row"]["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, model).collect()}
    spans = lambda k: [repeats[k][s["start"] : s["end"]] for s in found[k] if s["kind"] == "phone"]
    assert spans(0) == ["+15551234567", "15551234567"]
    assert spans(1) == ["+1 (555) 123-4567", "15551234567", "1 555 123 4567"]
    assert not any(found[k] for k in range(2, len(found)))
    assert personal_data.redacted(docs, model).filter("doc_id = 0").first()["text"] == "call [PHONE] or later [PHONE] again"
    # Only the edges between repeats carry what a found number says about the others.
    apart = replace(model, repeats=0 * model.repeats, skips=0 * model.skips)
    found = {r["row"]["doc_id"]: r["spans"] for r in personal_data.find_personal_data(docs, apart).collect()}
    assert spans(0) == ["+15551234567"] and spans(1) == ["+1 (555) 123-4567"]


def test_messages_give_exact_shares_on_a_graph_without_loops():
    """Five tokens: 0-1-2 in a row, 1 repeated by 3, and 3, whose label is fixed, repeated by 4."""
    draw = np.random.default_rng(1)
    n = len(personal_data.LABELS)
    pair = lambda: (lambda p: p + p.T)(draw.normal(size=(n, n)))
    model = personal_data.FieldModel(draw.normal(size=(5, n)), pair(), pair(), pair())
    edges = {"chain": [(0, 1), (1, 2)], "skips": [(1, 3)], "repeats": [(3, 4)]}
    graph = SimpleNamespace(shapes=np.arange(5), labels=np.array([0, 0, 0, 4, 0]), **{k: np.array(e) for k, e in edges.items()})
    shares = np.zeros((5, n))
    for labels in product(range(n), repeat=5):
        if labels[3] == 4:
            total = sum(model.shapes[k, label] for k, label in enumerate(labels) if k != 3)
            total += sum(getattr(model, kind)[labels[a], labels[b]] for kind, own in edges.items() for a, b in own)
            shares[range(5), labels] += np.exp(total)
    assert np.abs(model.shares(graph) - shares / shares.sum(axis=1, keepdims=True)).max() < 0.02


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ö"], "cc": ["que", "oi", "x"]}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=4)) for _ in range(20))
    rows = [(k, make(lang), lang) for k, lang in enumerate(list(parts) * 20)]
    rows += [(100, None, "aa"), (101, "", "bb"), (102, "kalo", None)]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING"))
    new = [(k, make(lang), lang) for k, lang in enumerate(list(parts) * 10)] + [(90, None, "und"), (91, "", "und"), (92, "12 – !?", "und")]
    found = languages.detect_language(spark.createDataFrame(new, "doc_id LONG, text STRING, lang STRING"), model).collect()
    assert {r["row"]["doc_id"]: r["lang_pred"] for r in found} == {k: lang for k, _, lang in new}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert languages.codewords(9).shape[0] == 9 and len({tuple(c) for c in languages.codewords(9)}) == 9


def test_quality_score_learns_and_rules_count(spark):
    draw = random.Random(3)
    good = [" ".join(draw.choice(["the", "river", "runs", "past", "old", "mills"]) + draw.choice(["", "s", "."]) for _ in range(50)) for _ in range(60)]
    bad = [" ".join(draw.choice(["BUY", "NOW"]) + "!!$$" for _ in range(50)) for _ in range(60)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(120) if k % 3], "doc_id LONG, quality INT")
    statistics = quality_score.text_statistics(docs).select("row.doc_id", "statistics")
    scores = {r["doc_id"]: r for r in quality_score.score_texts(statistics, quality_score.fit_quality(statistics, labels)).collect()}
    assert all(scores[k]["predicted"] == int(k < 60) for k in range(0, 120, 3))
    assert len(scores) == 122 and all(0 <= r["score"] <= 1 for r in scores.values())

    text = "a b c d e x a b c d e\nsame line\nsame line\n# é"
    found = quality_rules.score_quality(documents(spark, [text, None]), quality_rules.fit_ratio(docs, labels.filter("quality = 1"))).orderBy("row.doc_id").collect()
    assert [found[0][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")] == [17, 29, 1, 1, 10, True]
    assert found[1]["n_words"] == 0 and not found[1]["kept"]


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_100).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    # With all documents trusted, the two sides are equal; one left out would show.
    assert not quality_rules.fit_ratio(docs, docs).ratios.any()


def test_a_sample_of_trusted_documents_stands_for_all(spark):
    """Two thirds are made-up English from one source; 40 German documents are few, but count in full."""
    draw = random.Random(6)
    words = {"en": ["the ", "river ", "runs ", "mills "], "de": ["der ", "fluss ", "zwischen ", "muehlen "]}
    rows = [(k, "".join(draw.choices(words["de" if k < 40 else "en"], k=30)), "de" if k < 40 else "en", "web" if k % 3 else "book") for k in range(6000)]
    docs = spark.createDataFrame([*rows, *rows[:9], (None, "x", None, None)], "doc_id LONG, text STRING, lang STRING, source STRING")
    few = quality_rules.fit_ratio(docs, docs, most=800)
    kept = quality_rules._drawn(docs, docs, 800).join(docs.distinct(), "doc_id").groupBy("lang").agg({"weight": "sum", "doc_id": "count"}).collect()
    drawn = {r["lang"]: (r["count(doc_id)"], r["sum(weight)"]) for r in kept}
    assert drawn["de"] == (40, 40) and 300 < drawn["en"][0] < 500 and abs(drawn["en"][1] - 5960) < 600
    scores = quality_rules.score_quality(docs, few).select("row.doc_id", "score").na.drop().collect()
    assert all(abs(r["score"]) < 0.15 for r in scores)


def test_tokens_and_packs_hold_every_id_once(spark, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    odd = [*texts, "a <|endoftext|> b", "日本語 テキスト", "x" * 120_000, "a  b c d " * 9000]
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in odd]
    counts = {r["doc_id"]: r for r in tokens.token_counts(documents(spark, odd), TOKENIZER).collect()}
    assert [counts[k]["n_tokens"] for k in range(len(odd))] == list(map(len, ids))
    assert [counts[k]["n_bytes"] for k in range(len(odd))] == [len((t or "").encode()) for t in odd]

    packs, pieces = {}, packing.pack(documents(spark, odd), TOKENIZER, max_tokens=256).collect()
    seen = {}
    for r in pieces:
        own = [*ids[r["doc_id"]], 1]
        part = own[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == crc32(b"".join(i.to_bytes(4, "little") for i in part)) and r["doc_tokens"] == len(own)
        seen.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        packs.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for k, own in enumerate(ids):
        assert sum(n for _, n in seen[k]) == len(own) + 1
    for parts in packs.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 256
    assert len(packs) <= sum(len(i) + 1 for i in ids) / 256 * 1.05 + 2


def test_licenses_come_from_the_notice_or_the_nearest_folder(spark):
    files = [
        ("r/LICENSE", "Released under the MIT License."), ("r/a.py", "x = 1"), ("r/sub/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("r/sub/deep/b.py", None), ("r/sub/c.py", "code\n# Licensed under CC BY-NC 4.0.\nmore"), ("other/d.py", ""), (None, "x"), ("r/a.py", "x = 1"), ("rest/e.py", "y"), ("r/f.py", "licensed somehow else entirely by nobody"),
    ]
    frame = spark.createDataFrame([(k, *f, "mine") for k, f in enumerate(files)], "id INT, path STRING, text STRING, license STRING")
    found = {r["row"]["id"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(frame, licenses.known_notices(spark), keep=("id", "license")).collect()}
    mit = ("MIT", "r")
    assert found == {0: ("MIT", None), 1: mit, 2: ("Apache-2.0", None), 3: ("Apache-2.0", "r/sub"), 4: ("CC-BY-NC-4.0", None), 5: (None, None), 6: (None, None), 7: mit, 8: (None, None), 9: mit}


def license_text(name):
    with open(os.path.join(os.path.dirname(licenses.__file__), "license_texts", f"{name}.txt")) as file:
        return file.read()


def test_full_license_texts_and_headers_are_recognised(spark):
    # The owner is made up.
    mit = license_text("MIT").replace("<year> <copyright holders>", "2019 Ada Example and others")
    commented = lambda name: "# Copyright 2019 Ada Example\n#\n" + re.sub("(?m)^", "# ", license_text(name)) + "\nimport os\n\nprint(os.name)\n"
    own = {
        "m/LICENSE": (mit, "MIT"), "a/LICENSE.txt": (license_text("Apache-2.0"), "Apache-2.0"), "g/COPYING": (license_text("GPL-3.0"), "GPL-3.0"),
        "m/unwrapped/LICENSE": (re.sub(r"(?<!\n)\n(?!\n)", " ", mit), "MIT"), "x/LICENSE": ("All rights reserved. Ask Ada Example before any use of these files.", None),
        "x/a.py": (commented("Apache-2.0.header"), "Apache-2.0"), "x/g.py": (commented("GPL-3.0.header"), "GPL-3.0"), "x/g2.py": (commented("GPL-2.0.header"), "GPL-2.0"),
        "x/b.py": (commented("BSD-3-Clause").replace("# 3.", "#\n# 3.").replace("# THIS", "#\n# THIS"), "BSD-3-Clause"),
        "x/two.py": ("# Copyright 2019 Ada Example, Bo Sample, Cy Specimen and the Example Company\n# Released under the MIT License.\nx = 1", "MIT"),
    }
    heirs = {"m/src/a.c": "MIT", "a/b/c/d.java": "Apache-2.0", "g/main.c": "GPL-3.0", "x/none.c": None}
    frame = spark.createDataFrame([*((p, t) for p, (t, _) in own.items()), *((p, "int x;") for p in heirs)], "path STRING, text STRING")
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(frame, licenses.known_notices(spark)).collect()}
    assert found == {p: name for p, (_, name) in own.items()} | heirs


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = [
        ("l", "bad.example", "block", "add", day(5)), ("l", "bad.example", "block", "add", day(6)), ("l", "bad.example", "block", "remove", day(10)),
        ("l", "bad.example", "block", "add", day(20)), ("ok", "bad.example/fine", "allow", "add", day(1)), ("l", None, "block", "add", day(1)),
        ("l", "brief.example", "block", "add", day(3)), ("l", "brief.example", "block", "remove", day(3)),
    ]
    intervals = url_lists.validity(spark.createDataFrame(changes, "list STRING, pattern STRING, effect STRING, action STRING, changed_at TIMESTAMP"))
    assert intervals.count() == 3
    url = "https://www.Bad.example:8080/x?y"
    asked = [(url, 4), (url, 5), (url, 9), (url, 10), (url, 25), ("http://sub.bad.example", 7), ("http://bad.example/fine/z", 7), ("http://bad.example/finer", 7), ("http://notbad.example/", 7), ("no url", 7), (None, 7), ("http://brief.example", 3), (url, 5)]
    frame = spark.createDataFrame([(k, u, day(d), "x") for k, (u, d) in enumerate(asked)], "page_id INT, url STRING, fetched_at TIMESTAMP, blocked STRING")
    found = {r["row"]["page_id"]: r["blocked"] for r in url_lists.judge_captures(frame, intervals).collect()}
    assert [k for k in sorted(found) if found[k]] == [1, 2, 4, 5, 7, 12] and len(found) == len(asked)


def test_a_hot_domain_is_judged_like_any_other(spark):
    """Pages of one domain, with a list entry for its top level, and no broadcast of the lists."""
    day = lambda n: dt.datetime(2024, 1, n)
    intervals = url_lists.validity(spark.createDataFrame([("a", "com", "block", "add", day(5))], "list STRING, pattern STRING, effect STRING, action STRING, changed_at TIMESTAMP"))
    frame = spark.range(400).selectExpr("id AS page_id", "concat('http://big.com/', id) AS url", "timestamp '2024-01-01' + make_dt_interval(int(id % 10)) AS fetched_at")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = {r["row"]["page_id"]: (r["blocked"], r["decided_by"]) for r in url_lists.judge_captures(frame, intervals).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {k: (True, "com") if k % 10 >= 4 else (False, None) for k in range(400)}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id LONG, quality INT")
    statistics = quality_score.text_statistics(docs).select("row.doc_id", "statistics")
    results = [
        near_copies.near_copies(docs),
        phrases.find_phrases(phrases.build_index(docs), spark.createDataFrame([], "item_id STRING, text STRING")),
        personal_data.redacted(docs, personal_data.fit_field(docs)),
        languages.detect_language(docs, languages.fit_languages(docs)),
        quality_score.score_texts(statistics, quality_score.fit_quality(statistics, labels)),
        quality_rules.score_quality(docs, quality_rules.fit_ratio(docs, labels)),
        tokens.token_counts(docs, TOKENIZER),
        packing.pack(docs, TOKENIZER),
        licenses.scan_licenses(docs.selectExpr("'p' AS path", "text"), licenses.known_notices(spark)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_each_stage_drops_what_it_should(spark, tmp_path):
    """Made-up documents: clean ones, and one or two for every stage, odd rows included."""
    import corpus_pipeline

    draw = random.Random(9)
    words = ["river", "stone", "market", "window", "paper", "garden", "winter", "letter", "silver", "morning", "harbour", "candle"]
    prose = lambda n: " ".join(draw.choice(words) + str(draw.randint(1, 99)) for _ in range(n)) + "."
    passage = prose(14)
    texts = {k: prose(60) for k in range(30)}
    texts |= {40: "too short", 41: None, 42: "", 43: "same words again and " * 30}
    texts |= {50: texts[3], 51: texts[4] + " end"}
    texts |= {60: prose(30) + " " + passage + " " + prose(30)}
    texts |= {70: prose(40) + " write to ann@example.com today", 71: prose(20_000)}
    rows = [(k, t, "en", "web", None if t is None else len(t)) for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG")
    spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id LONG, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id STRING, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")

    dropped = [{40, 41, 42, 43}, {50, 51}, {60}, set()]
    left = set(texts)
    for (name, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left -= gone
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} == left, name
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert docs.count() == len(left)  # the repeated row went with the copies
    found = {r["doc_id"]: r for r in docs.collect()}
    assert found[70]["text"] == texts[70].replace("ann@example.com", "[EMAIL]") and found[70]["n_chars"] == len(found[70]["text"])
    assert all(found[k]["text"] == texts[k] for k in left - {70})
    bare = docs.drop("n_chars")
    assert corpus_pipeline.hide_personal_data(spark, bare, str(tmp_path)).columns == bare.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left

    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_pipeline_drops_copies_and_benchmark_texts(spark, small):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{small}/documents.parquet").count()
