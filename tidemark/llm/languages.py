"""The language of a text, by error-correcting output codes.

Every language gets a codeword of signs. For each place of the codewords, a binary
classifier over letter trigrams tells which sign a text has. Decoding then takes the
language whose codeword loses least against these answers, each weighted by how well
its classifier knows that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import annotated, texts_of
from tidemark.llm.text import Texts, sliced

#: Classes of bytes: 0 for what is no letter, 26 letters, 13 for bytes of other characters.
_KINDS = 40
BUCKETS = _KINDS**3
#: Count added to every trigram of a language.
PRIOR = 0.5
#: Up to so many languages get every possible classifier; more get random codewords.
EXHAUSTIVE = 6
#: Steepness of the loss, and the distance of the two best languages below which a text is ambiguous.
STEEPNESS = 4.0
AMBIGUOUS = 0.1

_BYTES = np.arange(256)
_LETTER = (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 65) & (_BYTES <= 90)
_KIND = np.where(_LETTER, (_BYTES & 31), np.where(_BYTES >= 128, 27 + _BYTES % 13, 0)).astype(np.int32)


def _trigrams(texts: Texts) -> np.ndarray:
    """The trigram that starts at each byte; 0 where it would leave its row."""
    kind = _KIND[texts.data]
    codes = np.zeros(len(kind), np.int32)
    codes[:-2] = (kind[:-2] * _KINDS + kind[1:-1]) * _KINDS + kind[2:]
    ends = texts.bounds[1:]
    for back in (1, 2):
        codes[np.maximum(ends - back, 0)[ends >= back]] = 0
    return codes


def codewords(languages: int) -> np.ndarray:
    """One row of signs per language; each column splits the languages in two."""
    if languages <= EXHAUSTIVE:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(languages - 1, 0)) if -1 in rest]
    else:
        draw, columns = np.random.default_rng(5), set()
        while len(columns) < 10 * languages.bit_length():
            column = draw.choice([1, -1], languages)
            if abs(column.sum()) < languages:
                columns.add(tuple(int(x * column[0]) for x in column))
        columns = sorted(columns)
    return np.array(columns, np.float64).reshape(len(columns), languages).T


@dataclass
class LanguageModel:
    """Languages, codewords, classifier weights per trigram, and the decoding weights."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its score, and whether the second best is close, for each row of margins."""
        agree = margins[:, None, :] * self.codes
        losses = (self.trust * np.log1p(np.exp(-STEEPNESS * np.clip(agree, -20, 20)))).sum(axis=2)
        order = np.argsort(losses, axis=1, kind="stable")
        shares = np.exp(-STEEPNESS * (losses - losses.min(axis=1, keepdims=True)))
        second = order[:, min(1, order.shape[1] - 1)]
        rows = np.arange(len(losses))
        close = (losses[rows, second] - losses[rows, order[:, 0]] < AMBIGUOUS) & (len(self.languages) > 1)
        return order[:, 0], 1 / shares.sum(axis=1), close


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every language over all rows of ``docs`` (``text``, ``lang``).

    Rows without a language or text are passed over. Each task counts its own
    rows first, so what is shuffled has a fixed size per task and language.
    """
    rows = texts_of(docs, F.col("lang").cast("string").alias("lang")).na.drop()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in sliced(batches, "text"):
            texts = Texts(batch.column("text"))
            codes = _trigrams(texts)
            found = pc.dictionary_encode(batch.column("lang"))
            of = np.repeat(found.indices.to_numpy().astype(np.int64), np.diff(texts.bounds))
            names = found.dictionary.to_pylist()
            for k, name in enumerate(names):
                own = codes[of == k] if len(names) > 1 else codes
                counts[name] = counts.get(name, 0) + np.bincount(own, minlength=BUCKETS).astype(np.int32)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used], pa.int64())], ["lang", "bucket", "n"])

    sums = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    counts = np.zeros((len(languages), BUCKETS))
    counts[pc.index_in(sums["lang"], pa.array(languages, pa.string())).to_numpy(), sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    counts[:, 0] = 0
    shares = (counts + PRIOR) / (counts + PRIOR).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]))
    for bit, signs in enumerate(codes.T):
        weights[:, bit] = np.log(shares[signs > 0].mean(axis=0) / shares[signs < 0].mean(axis=0))
    # How far a typical text of each language lies on its own side of each classifier.
    typical = np.maximum(codes * (shares @ weights), 1e-6)
    weights /= typical.mean(axis=0) if len(typical) else 1
    weights[0] = 0
    trust = typical / typical.sum(axis=1, keepdims=True) if codes.size else typical
    return LanguageModel(languages, codes, weights.astype(np.float32), trust)


def detect_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``row`` (the ``keep`` columns), ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous`` (another language fits nearly as well). A text that is null or has no
    letter gets ``und`` with score 0, as does every text if no language was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = sent.value
        texts = Texts(column)
        lettered = texts.count(_LETTER[texts.data]) > 0
        for row in np.flatnonzero(~lettered & (np.diff(texts.bounds) > 0)):
            lettered[row] = any(map(str.isalpha, column[int(row)].as_py()))
        known = lettered & (len(model.languages) > 0)
        margins = np.zeros((texts.rows, model.codes.shape[1]))
        codes = _trigrams(texts)
        full = np.flatnonzero(np.diff(texts.bounds))
        if len(full) and margins.size:
            n = np.maximum(np.add.reduceat(codes > 0, texts.bounds[full], dtype=np.int64), 1)
            margins[full] = np.add.reduceat(model.weights[codes], texts.bounds[full], axis=0) / n[:, None]
        if not len(model.languages):
            return [pa.array(["und"] * texts.rows), pa.array(np.zeros(texts.rows)), pa.array(np.zeros(texts.rows, bool))]
        best, score, close = model.decode(margins)
        names = np.where(known, np.array(model.languages, object)[best], "und")
        return [pa.array(names.tolist(), pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(known & close)]

    return annotated(docs, compute, "lang_pred string, score double, ambiguous boolean", keep)
