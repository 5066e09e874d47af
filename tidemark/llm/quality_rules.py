"""Quality rules: is a text closer to trusted documents than to the raw corpus?

Runs of four bytes are hashed into a fixed number of buckets. Two multinomials over
the buckets are counted, one over trusted documents and one over the whole corpus.
The score of a text is the log-likelihood ratio of the two, divided by its number
of runs, so that long and short texts compare. Runs of bytes rather than words keep
a text with rare words, but ordinary writing, close to 0. A text is kept when its
score reaches a fixed threshold and plain rules on its length and repetition don't
reject it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import annotated, stored, texts_of
from tidemark.llm.text import SPACED, Texts, Words, repeated, sliced

#: Buckets for the hashes of byte runs.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Weight of the corpus in the trusted multinomial, in runs; it steadies rare buckets.
PRIOR = 0.5
#: Trusted documents that are counted, at most.
TRUSTED = 200_000
#: Score from which a text is kept.
THRESHOLD = -0.4

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _buckets(texts: Texts) -> np.ndarray:
    """Bucket of the four bytes from each place on; the last three of a row have none (-1)."""
    data = texts.data.astype(np.uint32)
    out = np.full(len(data), -1, np.int32)
    if len(data) > 3:
        runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        out[:-3] = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        for back in (1, 2, 3):
            out[np.maximum(texts.bounds[1:] - back, 0)[texts.bounds[1:] >= back]] = -1
    return out


@dataclass
class RatioModel:
    """Log of trusted over corpus probability, for each bucket."""

    ratios: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Mean log ratio of each text; 0 for a text of fewer than four bytes."""
        total, full = np.zeros(texts.rows), np.flatnonzero(np.diff(texts.bounds))
        if len(full):
            # A last 0 stands for the places without a bucket.
            total[full] = np.add.reduceat(np.append(self.ratios, 0.0)[_buckets(texts)], texts.bounds[full])
        return total / np.maximum(np.diff(texts.bounds) - 3, 1)


def _drawn(docs: DataFrame, trusted: DataFrame, most: int) -> DataFrame:
    """About ``most`` trusted documents at most, and how many each stands for.

    Every language and source gets an equal part of the places. Those with fewer documents
    keep all of theirs, and of the others some are drawn by a hash of their ids.
    """
    strata = [c for c in ("lang", "source") if c in docs.columns]
    ids = trusted.select("doc_id").na.drop().distinct()
    known = docs.select("doc_id", F.xxhash64(F.lit(0), *strata).alias("stratum")).join(ids, "doc_id", "left_semi")
    known = stored(known.groupBy("doc_id").agg(F.min("stratum").alias("stratum")), "trusted")
    sizes = known.groupBy("stratum").count()
    share = F.least(F.lit(1.0), most / max(1, sizes.count()) / F.col("count"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("trusted")), F.lit(1 << 30)) / (1 << 30)
    return known.join(sizes, "stratum").filter(place < share).select("doc_id", (1 / share).alias("weight"))


def fit_ratio(docs: DataFrame, trusted: DataFrame, most: int = TRUSTED) -> RatioModel:
    """Count both multinomials in one pass over all of ``docs``.

    ``trusted`` has the ``doc_id`` of trusted documents. Beyond ``most`` of them, a sample stands
    for all: languages and sources keep their weight, and rare ones all their documents. So the
    ids that tasks need have a bounded size, and no text is moved. Every task adds up its own
    buckets first; what is shuffled and sent to the driver is bounded too.
    """
    marked = texts_of(docs, "doc_id").join(F.broadcast(_drawn(docs, trusted, most)), "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS)
        for batch in sliced(batches, "text"):
            texts = Texts(batch.column("text"))
            buckets = _buckets(texts)
            weights = np.repeat(batch.column("weight").fill_null(0.0).to_numpy(zero_copy_only=False), np.diff(texts.bounds))
            good = weights > 0
            counts += np.bincount(buckets + 1, minlength=BUCKETS + 1)[1:]
            trusted += np.bincount(buckets[good] + 1, weights[good], minlength=BUCKETS + 1)[1:]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(trusted[used])], ["bucket", "n", "n_trusted"])

    tasks = marked.select("text", "weight").mapInArrow(count, "bucket long, n long, n_trusted double")
    total = tasks.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted")).toArrow()
    corpus, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    corpus[total["bucket"]], good[total["bucket"]] = total["n"], total["n_trusted"]
    if not good.any():
        return RatioModel(np.zeros(BUCKETS))
    # A bucket keeps its corpus share as far as the trusted texts say nothing about it.
    share = good.sum() / corpus.sum()
    return RatioModel(np.log((good + PRIOR) / (corpus * share + PRIOR)))


def score_quality(docs: DataFrame, model: RatioModel, threshold: float = THRESHOLD, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Apply the rules to every text.

    Returns ``row`` (the ``keep`` columns) and, for each row of ``docs``:
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in five-word runs that occur twice or more),
    ``base_failed`` (under 10 words, or over a fifth of them repeated), ``score``
    and ``kept``. A null or empty text has no words and isn't kept. Repeated rows
    get equal results.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(model.ratios)

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        words = Words(texts, SPACED)
        n, data = texts.rows, texts.data
        in_words = texts.count(words.inside & (data & 0xC0 != 0x80))

        starts, ends = texts.runs(data != 10)
        with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[with_word], ends[with_word]
        rows = np.searchsorted(texts.bounds, starts, side="right") - 1
        _, earlier = repeated(rows, texts.hashes(data, starts, ends))
        dup_lines = np.bincount(rows[earlier], minlength=n)

        runs, at = words.runs(5)
        again, _ = repeated(words.rows[at], runs)
        covered = np.zeros(len(words.hashes), bool)
        for k in range(5):
            covered[at[again] + k] = True
        repeats = np.bincount(words.rows[covered], minlength=n)

        failed = (words.counts < 10) | (100 * repeats > 20 * words.counts)
        scores = RatioModel(ratios.value).scores(texts)
        longs = (words.counts, in_words, texts.count(_SYMBOLS[data]), dup_lines, repeats)
        return [*(pa.array(x, pa.int64()) for x in longs), pa.array(failed), pa.array(scores), pa.array(~failed & (scores >= threshold))]

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, score double, kept boolean"
    return annotated(docs, compute, schema, keep)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents that ``labels`` marks as good."""
    return labels.filter("quality = 1").select("doc_id")
