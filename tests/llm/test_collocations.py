"""Frequent phrases and their scores against a plain count of every phrase."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations, jobs
from tidemark.llm.tables import corpus_table

COLUMNS = "doc_id LONG, text STRING, lang STRING, phrase STRING, n INT"


def counted(rows):
    """Occurrences of all phrases of one to five words by language; "" counts all words."""
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"][""] += len(words)
            for n in range(1, 6):
                for k in range(len(words) - n + 1):
                    found[lang or "und"][" ".join(words[k : k + n])] += 1
    return found


def ranked(rows, at_least, top):
    out = []
    for lang, counts in counted(rows).items():
        phrases = {p: a for p, a in counts.items() if " " in p and a >= at_least}
        kept = []
        for phrase, a in phrases.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in phrases.items() if longer != phrase):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((1000 * a * counts[""] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            kept.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, counts[""], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up text of few words, with odd separators, set phrases, and null, empty and long texts."""
    draw = random.Random(5)
    words = ["a", "b", "Ç", "dé", "E", "f g", "it's", "#1", "x", "y"]
    out = []
    for k in range(300):
        text = "".join(draw.choices(words, range(10, 0, -1))[0] + draw.choice([" "] * 9 + ["\t", "  ", ". ", "\n", "!"]) for _ in range(draw.randint(1, 40)))
        out.append((text + draw.choice(["", " New York city", "? a b a b a b", " q r s t u v"]), draw.choice(["en", "de", None])))
    return [*out, *out[:9], (None, "en"), ("", None), (" ,\n", "de"), ("only once here", "fr"), (" ".join(draw.choices(words, k=20_000)), "en")]


def frame(spark, rows):
    return spark.createDataFrame([(k, t, lang, "p", 1) for k, (t, lang) in enumerate(rows)], COLUMNS)


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_frequent_phrases_equal_a_full_count(spark, rows, sample):
    """Whatever the sample proposes, also nothing at all, the result is the same."""
    found = collocations.frequent_phrases(frame(spark, rows), at_least=12, sample=sample)
    expected = {(lang, p, n) for lang, counts in counted(rows).items() for p, n in counts.items() if n >= 12 or not p}
    assert Counter((r["lang"], r["phrase"], r["n"]) for r in found.collect()) == Counter(expected)


def test_scores_equal_brute_force(spark, rows):
    found = sorted(map(tuple, collocations.collocations(frame(spark, rows), at_least=12, top=15, sample=0.3).collect()))
    assert found == ranked(rows, 12, 15)
    assert len(found) > 20


def test_a_full_bitmap_changes_nothing(spark, rows):
    few, many = (collocations.frequent_phrases(frame(spark, rows), at_least=12, sample=0.3, bits=bits) for bits in (64, 1 << 20))
    assert sorted(few.collect()) == sorted(many.collect())


def test_large_counts_do_not_overflow(spark, monkeypatch):
    many = 4_000_000_000_000
    table = [("en", "", 0, 9 * many), ("en", "a", 1, many), ("en", "b", 1, many + 7), ("en", "a b", 2, many - 3)]
    monkeypatch.setattr(collocations, "frequent_phrases", lambda docs, *_: spark.createDataFrame(table, "lang STRING, phrase STRING, n_words INT, n LONG"))
    row = collocations.collocations(None).first()
    assert row["score"] == 1000 * (many - 3) * 9 * many // (many * (many + 7))


def test_no_rows(spark):
    assert collocations.collocations(frame(spark, [])).count() == 0


def test_job_ranks_the_phrases_of_a_corpus(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [(r["text"], r["lang"]) for r in corpus_table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, jobs.phrase_collocations(spark, folder).collect())) == ranked(rows, 100, 2000)
