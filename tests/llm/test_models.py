"""The learned models' parts against their definitions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import languages, quality_score


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_levels_are_the_best_rising_ones(seed):
    draw = np.random.default_rng(seed)
    n = draw.integers(0, 6, 40).astype(float)
    good = np.floor(n * draw.random(40))
    levels = quality_score.isotonic(good, n)
    assert (np.diff(levels) >= -1e-12).all()
    mean = lambda i, j: good[i : j + 1].sum() / n[i : j + 1].sum()
    full = np.flatnonzero(n)
    for k in full:
        best = max(min(mean(i, j) for j in full[full >= k]) for i in full[full <= k])
        assert levels[k] == pytest.approx(best)


def test_ridge_weights_solve_the_normal_equations(spark):
    """Sums taken by many tasks give the same fit as all labelled rows at once."""
    draw = np.random.default_rng(1)
    x = draw.random((300, quality_score.STATISTICS))
    y = (x[:, 0] > x[:, 1]).astype(int)
    statistics = spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "doc_id LONG, statistics ARRAY<DOUBLE>").repartition(7)
    labels = spark.createDataFrame([(k, int(v)) for k, v in enumerate(y)], "doc_id LONG, quality INT")
    model = quality_score.fit_quality(statistics, labels)
    fitted = [r["doc_id"] for r in labels.filter(f"pmod(xxhash64(doc_id), {quality_score.CALIBRATION}) <> 0").collect()]
    z = model.features(pa.array(x[fitted].tolist()))
    penalty = np.sqrt(quality_score.RIDGE) * np.eye(z.shape[1])
    expected, *_ = np.linalg.lstsq(np.vstack([z, penalty]), np.append(y[fitted], np.zeros(z.shape[1])), rcond=None)
    assert np.abs(model.weights - expected).max() < 1e-6


def test_nine_languages_are_told_apart(spark):
    """More languages than get every possible classifier; the words are made up."""
    draw = random.Random(8)
    parts = {f"l{k}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for k in range(9)}
    make = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(25))
    rows = lambda n: [(k, make(lang), lang) for k, lang in enumerate(list(parts) * n)]
    model = languages.fit_languages(spark.createDataFrame(rows(20), "doc_id LONG, text STRING, lang STRING"))
    new = rows(20)
    found = {r["row"]["doc_id"]: r["lang_pred"] for r in languages.detect_language(spark.createDataFrame(new, "doc_id LONG, text STRING, lang STRING"), model).collect()}
    assert sum(found[k] == lang for k, _, lang in new) >= 0.98 * len(new)


def test_decoding_takes_the_codeword_with_the_least_weighted_loss():
    codes = languages.codewords(4)
    draw = np.random.default_rng(2)
    trust = draw.random(codes.shape)
    margins = draw.normal(size=(50, codes.shape[1]))
    model = languages.LanguageModel(list("abcd"), codes, np.zeros((1, 1)), trust)
    best, score, _ = model.decode(margins)
    for row, margin in enumerate(margins):
        losses = [sum(t * np.log1p(np.exp(-languages.STEEPNESS * m * c)) for t, m, c in zip(trust[k], margin, codes[k])) for k in range(4)]
        assert best[row] == int(np.argmin(losses)) and 0.25 <= score[row] <= 1
