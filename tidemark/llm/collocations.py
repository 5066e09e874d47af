"""Phrases whose words occur together more often than by chance.

Frequent phrases are found by sampling, and then made exact. A sample of the texts
proposes phrases with a lowered threshold. One pass over all texts counts them and their
negative border: every phrase that is not proposed itself, but whose parts are. A phrase
can only be frequent if its parts are, so the result is complete unless a border phrase
turns out to be frequent. A further pass then counts the longer phrases around such ones,
of all lengths at once: where a part was never counted, it is taken to be frequent.

Tasks know the proposed phrases by a bitmap of fixed size. A phrase that only seems to be
proposed is counted too, so the bitmap can cost time but never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, texts_of
from tidemark.llm.text import Texts, Words, mixed, sliced

#: Words of a phrase at most.
LONGEST = 5
#: Share of texts in the sample, and the share of the expected count that a phrase needs there.
SAMPLE, LOWERED = 0.05, 0.6
#: Bits of the bitmap of proposed phrases (16 MB), and of a block of it.
BITS, BLOCK_BITS = 1 << 27, 1 << 16

_BYTES = np.arange(256, dtype=np.uint8)
#: Ends of pieces: ``. , ; : ! ?`` and U+000A to U+000D.
_ENDS = np.isin(_BYTES, [*b".,;:!?", 10, 11, 12, 13])
#: A-Z in lower case; 32 for all that separates words.
_RULE = np.where(_ENDS | (_BYTES == 9), 32, np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)).astype(np.uint8)

_COUNTS = "lang string, phrase string, n_words int, n long"


class Phrases:
    """All runs of up to ``LONGEST`` words inside the pieces of a text column."""

    def __init__(self, column: pa.Array, groups: np.ndarray) -> None:
        texts = Texts(column)
        self.words = words = Words(texts, _RULE)
        self.groups = groups[words.rows]
        pieces = np.cumsum(_ENDS[texts.data])[words.starts] + words.rows if len(words.starts) else words.rows
        self.runs = []  # by length: a hash of group and words, and the index of the first word
        for n in range(1, LONGEST + 1):
            hashes, at = words.runs(n)
            whole = pieces[at] == pieces[at + n - 1]
            at = at[whole]
            self.runs.append((mixed(hashes[whole] ^ self.groups[at]), at))
        self._data = _RULE[texts.data]

    def texts(self, at: np.ndarray, n: int) -> pa.Array:
        """The runs of ``n`` words from the given words on, joined by single spaces."""
        words = (at[:, None] + np.arange(n)).ravel()
        sizes = self.words.ends[words] - self.words.starts[words]
        followed = np.arange(len(words)) % n < n - 1
        sizes += followed
        ends = np.cumsum(sizes)
        data = self._data[np.repeat(self.words.starts[words] - ends + sizes, sizes) + np.arange(int(np.sum(sizes)))]
        data[ends[followed] - 1] = 32
        offsets = np.concatenate([[0], ends[n - 1 :: n]]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _seeds(langs: pa.Array) -> np.ndarray:
    """A hash of each language, to keep equal phrases of two languages apart."""
    texts = Texts(langs)
    return texts.hashes(texts.data, texts.bounds[:-1], texts.bounds[1:]) if len(texts.data) else np.zeros(len(langs), np.uint64)


def _set_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % np.uint64(8 * len(bitmap))
    return bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1


def _by_word(phrases: Phrases, n: int, flags: np.ndarray) -> np.ndarray:
    """Flags of the runs of ``n`` words, set at their first words."""
    out = np.zeros(len(phrases.words.hashes) + 1, bool)
    out[phrases.runs[n - 1][1]] = flags
    return out


def _border(phrases: Phrases, proposed: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, flags of the runs whose first and last words but one are proposed; all single words."""
    yield np.ones(len(phrases.runs[0][1]), bool)
    for n in range(2, LONGEST + 1):
        known, at = _by_word(phrases, n - 1, _set_in(proposed, phrases.runs[n - 2][0])), phrases.runs[n - 1][1]
        yield known[at] & known[at + 1]


def _beyond(phrases: Phrases, proposed: np.ndarray, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, flags of the runs outside the border whose parts are frequent, or flagged themselves."""
    alive = np.zeros(0, bool)
    for n, counted in enumerate(_border(phrases, proposed), 1):
        hashes, at = phrases.runs[n - 1]
        flags = np.zeros(len(at), bool) if n == 1 else alive[at] & alive[at + 1] & ~counted
        alive = _by_word(phrases, n, flags | _set_in(frequent, hashes))
        yield flags


def _counted(docs: DataFrame, wanted: Callable[[Phrases], Iterable[np.ndarray]] | None = None) -> DataFrame:
    """Occurrences by language of the phrases that ``wanted`` flags for each length, or of all; row 0 of ``n_words`` counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n_words", "n"]
        for batch in sliced(batches, "text"):
            langs = batch.column("lang")
            phrases = Phrases(batch.column("text"), _seeds(langs))
            for n, flags in enumerate(wanted(phrases) if wanted else [slice(None)] * LONGEST, 1):
                hashes, at = (column[flags] for column in phrases.runs[n - 1])
                _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                at = at[first]
                columns = [langs.take(pa.array(phrases.words.rows[at])), phrases.texts(at, n), pa.array(np.full(len(at), n, np.int32)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names)
            counts = [pa.array([""] * len(langs)), pa.array(np.zeros(len(langs), np.int32)), pa.array(phrases.words.counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([langs, *counts], names)

    found = texts_of(docs, F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).mapInArrow(run, _COUNTS)
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits of a table of phrases; what reaches the driver is never larger."""
    width = min(BLOCK_BITS, size)

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(batch.column("phrase"), _seeds(batch.column("lang")))
            last = found.words.first[1:] - 1
            for n in range(1, LONGEST + 1):
                hashes, at = found.runs[n - 1]
                # A phrase is one piece, so its own run starts at the first word of its row and ends at the last.
                whole = (at == found.words.first[found.words.rows[at]]) & (at + n - 1 == last[found.words.rows[at]])
                bits = (hashes[whole] % np.uint64(size)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bits // width), pa.array(bits % width)], ["block", "bit"])

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(width, np.uint8)
        bits[rows["bit"].to_numpy()] = 1
        return pd.DataFrame({"block": rows["block"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bits = phrases.select("lang", "phrase").mapInArrow(positions, "block long, bit long").distinct()
    out = np.zeros(size // 8, np.uint8)
    for row in bits.groupBy("block").applyInPandas(block, "block long, bits binary").collect():
        start = row["block"] * width // 8
        out[start : start + width // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def frequent_phrases(docs: DataFrame, at_least: int = 100, sample: float = SAMPLE, bits: int = BITS) -> DataFrame:
    """Every phrase of one to five words with ``at_least`` occurrences in a language, counted exactly.

    ``docs`` needs ``text`` and ``lang``; a null language is ``und``, a null text is empty.
    Returns ``lang, phrase, n_words, n`` and, with ``n_words`` 0, one row a language with the
    number of all its words. The sample and the ``bits`` of the bitmap (a multiple of 65536, or
    a small power of two) decide how long it takes, never the result.
    """
    context = docs.sparkSession.sparkContext
    needed = max(2.0, at_least * sample * LOWERED)
    bitmap = lambda found, most: _bitmap(found.filter(F.col("n_words").between(1, most)), bits)
    drawn = bitmap(_counted(docs.sample(sample, seed=0)).filter(F.col("n") >= needed), LONGEST)
    proposed = context.broadcast(drawn)
    kept = (F.col("n_words") == 0) | (F.col("n") >= at_least)
    found = stored(_counted(docs, lambda phrases: _border(phrases, proposed.value)).filter(kept), "phrases")
    exact = bitmap(found, LONGEST - 1)
    if not np.any(exact & ~drawn):
        return found
    frequent = context.broadcast(exact)
    missed = _counted(docs, lambda phrases: _beyond(phrases, proposed.value, frequent.value))
    return found.union(stored(missed.filter((F.col("n_words") > 0) & kept), "phrases"))


def _joined(first: int | Column, count: int | Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, at_least: int = 100, top: int = 2000, covered: int = 100, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of two to five words of each language that stand together most.

    A phrase that occurs ``a`` times is cut into two parts with ``l`` and ``r`` occurrences;
    its score is ``1000 * a * n / (l * r)``, rounded down, where ``n`` is the number of words
    of the language. The cut with the lowest score counts, the first of equal ones. A phrase
    is left out if it lies inside a longer frequent one with at least ``covered`` percent of
    its occurrences. Ties are ordered by ``a``, then by the phrase's bytes.

    Returns ``lang, rank, phrase, a, l, r, n, score``. See :func:`frequent_phrases` for
    nulls; texts without words and empty tables add nothing, repeated rows count each time,
    and other columns of ``docs`` are ignored.
    """
    found = frequent_phrases(docs, at_least, sample)
    counts = found.filter("n_words > 0").select("lang", "phrase", "n")
    phrases = found.filter("n_words > 1").select("lang", "phrase", F.col("n").alias("a"), "n_words", F.split("phrase", " ").alias("words"))

    # Languages are few and uneven, so each is joined in 64 parts.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(64))
    length = F.col("n_words")
    inner = F.explode(
        F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda n: F.transform(F.sequence(F.lit(1), length - n + 1), lambda k: _joined(k, n))))
    )
    longer = phrases.filter("n_words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    cuts = phrases.select("lang", "phrase", "a", "n_words", "words", spread.alias("part"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("lang", "part", "phrase", "a", "k", _joined(1, F.col("k")).alias("left"), _joined(F.col("k") + 1, length - F.col("k")).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    words = found.filter("n_words = 0").select("lang", "n", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))).alias("part"))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(words, ["lang", "part"])
    scored = scored.withColumns({"over": exact("a") * exact("n") * F.lit(1000).cast("decimal(4,0)"), "under": exact("l") * exact("r")})
    least = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r", "n")).alias("cut")
    best = scored.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.*")

    kept = best.join(longer, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each of many parts of a language first keeps its own best, so that no task ranks them all.
    some = F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order))
    ranked = kept.withColumn("place", some).filter(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
