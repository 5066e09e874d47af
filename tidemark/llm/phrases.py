"""A positional inverted index of texts, and the test phrases that occur in them.

The index is a stored table. Each of its rows is a shard: the postings of a few
MB of text, with every term's positions in order. A shard is searched on its
own, so postings are never shuffled, however often a term occurs. Test items
are searched in blocks of bounded size. For each window of item words, the
positions of its rarest term in the shard are moved back by the term's offset and
intersected with those of the next rarest one, until the window's whole places
remain.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, texts_of
from tidemark.llm.text import PLAIN, Texts, Words, sliced

#: Bytes of text in a shard.
SHARD_BYTES = 2 << 20
#: Bytes of item texts searched for in one pass over the index, about. Their windows take some 15 times as much.
BLOCK_BYTES = 4 << 20
#: Places of windows that are intersected at once.
PLACES = 1 << 20

_SHARD = "shard long, docs array<{row}>, first array<int>, terms binary, counts binary, positions binary"
_MATCHES = "array<struct<item_id:string, start:int, length:int, exact:boolean>>"


def build_index(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Store the postings of every word of ``docs.text`` in the shared folder.

    Words are runs of ASCII letters (in lower case), digits and non-ASCII
    characters. ``keep`` names the columns that stand for a document in results. A
    null or empty text has no postings but is listed in its shard.
    """
    rows = texts_of(docs, F.struct(*keep).alias("row"))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in sliced(batches, "text", SHARD_BYTES):
            words = Words(Texts(batch.column("text")), PLAIN)
            order = np.argsort(words.hashes, kind="stable").astype(np.int32)
            found = words.hashes[order]
            begins = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[: len(found)])
            counts = np.diff(np.append(begins, len(found))).astype(np.int32)
            docs_of = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
            columns = [pa.array([number], pa.int64()), docs_of, pa.array([words.first.astype(np.int32)], pa.list_(pa.int32()))]
            columns += [pa.array([x.tobytes()], pa.binary()) for x in (found[begins], counts, order)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "docs", "first", "terms", "counts", "positions"])
            number += 1

    return stored(rows.mapInArrow(shards, _SHARD.format(row=rows.schema["row"].dataType.simpleString())), "phrase_index")


@dataclass
class Windows:
    """Windows of item words: term hashes (0 after the end), lengths, and whose they are."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def item_windows(item_ids: list[str | None], texts: pa.Array, size: int) -> Windows:
    """Every run of ``size`` words of each item; a shorter item is one window, one without words none."""
    words = Words(Texts(texts), PLAIN)
    n = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    items = np.repeat(np.arange(len(n)), n)
    starts = np.arange(len(items)) - np.repeat(np.cumsum(n) - n, n) + words.first[items]
    lengths = np.minimum(words.counts[items], size)
    offsets = np.arange(size)
    inside = offsets < lengths[:, None]
    terms = np.where(inside, words.hashes[np.where(inside, starts[:, None] + offsets, 0)], 0) if len(items) else np.zeros((0, size), np.uint64)
    return Windows(terms, lengths, items, item_ids)


class Shard:
    """The postings of one row of the index."""

    def __init__(self, first: np.ndarray, terms: bytes, counts: bytes, positions: bytes) -> None:
        self.first = first
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.int32).astype(np.int64)
        self.begins = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(positions, np.int32)

    def find(self, windows: Windows, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the window, and its place, for each match in the shard.

        With ``slack``, each term may stand up to so many words from its place.
        """
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.terms) or not len(windows.terms):
            return none
        at = np.minimum(np.searchsorted(self.terms, windows.terms), len(self.terms) - 1)
        inside = np.arange(at.shape[1]) < windows.lengths[:, None]
        alive = np.flatnonzero(((self.terms[at] == windows.terms) | ~inside).all(axis=1))
        if not len(alive):
            return none
        at, lengths = at[alive], windows.lengths[alive]
        order = np.argsort(np.where(inside[alive], self.counts[at], len(self.positions) + 1), axis=1, kind="stable")
        # One sorted key per posting: the term, then the position.
        keys = (np.repeat(np.arange(len(self.terms)), self.counts) << 32) + self.positions
        rarest = self.counts[at[np.arange(len(at)), order[:, 0]]]
        groups = np.cumsum(rarest) // PLACES
        found = [self._intersect(np.flatnonzero(groups == g), at, order, lengths, keys, slack) for g in np.unique(groups)]
        return alive[np.concatenate([w for w, _ in found])], np.concatenate([s for _, s in found])

    def _intersect(self, chosen, at, order, lengths, keys, slack) -> tuple[np.ndarray, np.ndarray]:
        terms = at[chosen, order[chosen, 0]]
        n = self.counts[terms]
        window = np.repeat(chosen, n)
        starts = self.positions[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begins[terms], n)].astype(np.int64)
        starts -= order[window, 0]
        if slack:
            moves = np.arange(-slack, slack + 1)
            window, starts = np.repeat(window, len(moves)), (starts[:, None] + moves).ravel()
        # A window stands in one document.
        doc = np.searchsorted(self.first, starts, side="right") - 1
        whole = (starts >= 0) & (starts + lengths[window] <= self.first[np.minimum(doc + 1, len(self.first) - 1)])
        window, starts = window[whole], starts[whole]
        for k in range(1, at.shape[1]):
            open_ = k < lengths[window]
            offset = order[window, k]
            low = (at[window, offset] << 32) + np.maximum(starts + offset - slack, 0)
            next_ = keys[np.minimum(np.searchsorted(keys, low), len(keys) - 1)]
            good = ~open_ | (next_ >= low) & (next_ <= (at[window, offset] << 32) + starts + offset + slack)
            window, starts = window[good], starts[good]
        return window, starts


def _stretches(shard: Shard, windows: Windows, slack: int) -> list[tuple[int, int, int, int]]:
    """Document, item, start and end of the places of each item's windows, those that touch joined, in order."""
    window, starts = shard.find(windows, slack)
    items, ends = windows.items[window], starts + windows.lengths[window]
    docs = np.searchsorted(shard.first, starts, side="right") - 1
    order = np.lexsort([starts, items, docs])
    out: list[tuple[int, int, int, int]] = []
    for doc, item, start, end in zip(*(x[order].tolist() for x in (docs, items, starts, ends))):
        if out and out[-1][:2] == (doc, item) and start <= out[-1][3]:
            out[-1] = (doc, item, out[-1][2], max(end, out[-1][3]))
        else:
            out.append((doc, item, start, end))
    return out


def _runs(shard: Shard, windows: Windows, slack: int) -> dict[int, list[tuple]]:
    """Matches by document: exact stretches, and with ``slack`` the others that hold none of them."""
    exact = _stretches(shard, windows, 0)
    found = [(*stretch, True) for stretch in exact]
    for doc, item, start, end in _stretches(shard, windows, slack) if slack else ():
        at = bisect_left(exact, (doc, item, start))
        if at == len(exact) or exact[at][:3] >= (doc, item, end):
            found.append((doc, item, start, end, False))
    out: dict[int, list[tuple]] = {}
    for doc, item, start, end, is_exact in found:
        out.setdefault(doc, []).append((windows.item_ids[item], start - int(shard.first[doc]), end - start, is_exact))
    return out


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Find each run of ``window`` words of ``items`` in the indexed texts.

    ``items`` needs ``item_id`` and ``text``. An item of fewer words is one window; a
    null or empty one has none. Returns for every indexed document ``row`` (its
    kept columns), ``n_words``, and ``matches``: item, first word, number of words
    and whether the phrase is exact. With ``slack``, stretches in which every term
    stands within so many words of its place are listed too, as not exact (a proximity
    match), unless they hold an exact phrase of the same item. Documents that occur twice
    are listed twice.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    row = index.schema["docs"].dataType.elementType.simpleString()

    def searched(windows: Windows) -> DataFrame:
        sent = index.sparkSession.sparkContext.broadcast(windows)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("exact", pa.bool_())]))
            for batch in batches:
                for k in range(batch.num_rows):
                    docs, first = batch.column("docs")[k].values, batch.column("first")[k].values.to_numpy()
                    found = _runs(Shard(first, *(batch.column(c)[k].as_buffer() for c in ("terms", "counts", "positions"))), sent.value, slack)
                    matches = [[dict(zip(("item_id", "start", "length", "exact"), m)) for m in found.get(d, ())] for d in range(len(docs))]
                    place = [pa.array(np.full(len(docs), batch.column("shard")[k].as_py())), pa.array(np.arange(len(docs)))]
                    yield pa.RecordBatch.from_arrays([*place, docs, pa.array(np.diff(first).astype(np.int64)), pa.array(matches, kind)], ["shard", "place", "row", "n_words", "matches"])

        return index.mapInArrow(search, f"shard long, place long, row {row}, n_words long, matches {_MATCHES}")

    passes = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        passes.append(searched(item_windows(own["item_id"].to_pylist(), own["text"].combine_chunks(), window)))
    if blocks == 1:
        return passes[0].drop("shard", "place")
    both = passes[0]
    for more in passes[1:]:
        both = both.unionByName(more)
    merged = both.groupBy("shard", "place").agg(
        F.first("row").alias("row"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )
    return merged.drop("shard", "place")


def exact_hits(found: DataFrame) -> DataFrame:
    """Sum up the exact matches of ``find_phrases`` for each document.

    Adds ``n_hit`` (words inside any match; overlapping ones count once) and
    ``items`` (the items that match, in order, each once).
    """
    exact = F.array_sort(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    covered = F.aggregate(
        exact,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda seen, m: F.struct(
            (seen["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(m["start"], seen["upto"]))).cast("long").alias("n"),
            F.greatest(seen["upto"], m["end"]).alias("upto"),
        ),
        lambda seen: seen["n"],
    )
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["item_id"])))
    return found.withColumns({"n_hit": covered, "items": items})
