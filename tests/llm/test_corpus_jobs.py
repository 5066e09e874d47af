"""The corpus jobs over whole tables with nulls and repeated texts, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from test_text_operators import TOKENIZER, lower, plain_spans

from tidemark.llm import jobs
from tidemark.llm.tables import corpus_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in corpus_table(spark, folder, "documents").collect()}


def by_doc(frame, docs):
    rows = frame.collect()
    assert len(rows) == len(docs) and {r["doc_id"] for r in rows} == set(docs)
    return {r["doc_id"]: r for r in rows}


def runs(words, n):
    return [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]


def test_quality_counts(spark, folder, docs):
    found = by_doc(jobs.quality_verdicts(spark, folder), docs)
    for k, doc in docs.items():
        text = doc["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        times, repeated = Counter(runs(words, 5)), set()
        for at, run in enumerate(runs(words, 5)):
            if times[run] > 1:
                repeated.update(range(at, at + 5))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated), failed)
        assert tuple(found[k][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == counts
        assert not (failed and found[k]["kept"])


def test_good_documents_are_kept(spark, folder, docs):
    good = {r["doc_id"] for r in corpus_table(spark, folder, "labels").filter("quality = 1").collect()}
    found = by_doc(jobs.quality_verdicts(spark, folder), docs)
    sound = [k for k in good & set(docs) if not found[k]["base_failed"]]
    assert sum(found[k]["kept"] for k in sound) > 0.95 * len(sound) > 0


def test_benchmark_overlaps(spark, folder, docs):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = defaultdict(set)
    for item in corpus_table(spark, folder, "benchmark").collect():
        words = split(item["text"])
        for run in runs(words, min(10, len(words))) if words else ():
            windows[run].add(item["item_id"])
    sizes = {len(w) for w in windows}
    found = by_doc(jobs.benchmark_overlaps(spark, folder), docs)
    for k, doc in docs.items():
        words, hit, items = split(doc["text"]), set(), set()
        for size in sizes:
            for at, run in enumerate(runs(words, size)):
                if run in windows:
                    hit.update(range(at, at + size))
                    items |= windows[run]
        listed = sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        assert tuple(found[k])[1:6] == (len(words), len(hit), len(items), listed, bool(hit))
    assert any(r["contaminated"] for r in found.values())


def test_personal_data(spark, folder, docs):
    found = by_doc(jobs.personal_data_spans(spark, folder), docs)
    for k, doc in docs.items():
        spans = plain_spans(doc["text"])
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert tuple(found[k])[1:5] == tuple(counts[kind] for kind in ("email", "ip", "card", "phone"))
        assert found[k]["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[k]["spans"].split(","))
    assert any(r["spans"] for r in found.values())


def test_document_groups(spark, folder, docs):
    sets, holders = {}, defaultdict(list)
    for k, doc in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(doc["text"]))
        sets[k] = set(runs(words, min(4, len(words)))) if words else set()
        for run in sets[k]:
            holders[run].append(k)
    group = {k: k for k in docs}

    def first(k):
        while group[k] != k:
            k = group[k]
        return k

    for k, own in sets.items():
        shared = Counter(other for run in own for other in holders[run] if other < k)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(own) + len(sets[other]) - n):
                low, high = sorted((first(k), first(other)))
                group[high] = low
    found = by_doc(jobs.document_groups(spark, folder), docs)
    assert {k: tuple(r)[1:] for k, r in found.items()} == {k: (len(sets[k]), first(k), first(k) == k) for k in docs}
    assert sum(r["kept"] for r in found.values()) < len(docs)


def test_tokens_and_packs(spark, folder, docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    ids = {k: plain.encode(doc["text"] or "", add_special_tokens=False).ids for k, doc in docs.items()}
    found = by_doc(jobs.document_tokens(spark, folder), docs)
    assert {k: tuple(r)[1:] for k, r in found.items()} == {k: (len((docs[k]["text"] or "").encode()), len(own), len(own) > 512) for k, own in ids.items()}

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_documents(spark, folder).collect():
        own = [*ids[r["doc_id"]], 1]
        part = own[r["start"] : r["start"] + r["length"]]
        assert r["doc_tokens"] == len(own) and r["ids_crc32"] == crc32(b"".join(i.to_bytes(4, "little") for i in part))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    gapless = lambda parts: [at for at, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
    assert all(gapless(pieces[k]) and sum(n for _, n in pieces[k]) == len(own) + 1 for k, own in ids.items())
    assert all(gapless(parts) and sum(n for _, n in parts) <= 2048 for parts in sequences.values())
    assert len(sequences) <= sum(len(own) + 1 for own in ids.values()) / 2048 * 1.02 + 1


def test_languages_of_unseen_documents(spark, folder, docs):
    found = by_doc(jobs.document_languages(spark, folder), docs)
    assert all(r["held_out"] == (crc32(str(k).encode()) % 3 == 1) and 0 <= r["score"] <= 1 for k, r in found.items())
    lettered = {k for k, doc in docs.items() if any(map(str.isalpha, doc["text"] or ""))}
    assert {k for k, r in found.items() if r["lang_pred"] != "und"} == lettered
    asked = [k for k in lettered if found[k]["held_out"] and docs[k]["lang"]]
    assert sum(found[k]["lang_pred"] == docs[k]["lang"] for k in asked) > 0.97 * len(asked) > 0


def test_quality_of_unseen_documents(spark, folder, docs):
    found = by_doc(jobs.quality_scores(spark, folder), docs)
    assert all(r["held_out"] == (crc32(str(k).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for k, r in found.items())
    assert all(r["predicted"] == int(r["score"] >= 0.7) for r in found.values())
    labels = [r for r in corpus_table(spark, folder, "labels").na.drop(subset=["quality"]).collect() if r["doc_id"] in docs and found[r["doc_id"]]["held_out"]]
    assert sum(found[r["doc_id"]]["predicted"] == r["quality"] for r in labels) > 0.9 * len(labels) > 0
