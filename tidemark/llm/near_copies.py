"""Groups of texts that share most of their word shingles.

Min-max hashing: each hash function gives a text two values of its signature, the
least and the greatest hash of its shingles, so half as many functions are needed.
Texts that agree in a whole band of values are candidates. Bands whose first text is the
same make up one candidate group, and within each group the similarity of all texts is
computed from their full sets. A text is in few groups, as bands of a family mostly
share their first text; texts that hang together only through others never meet. Large
groups are cut into blocks, and every pair of blocks is a task of its own; only the links
that hold a group together leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import annotated, stored, texts_of
from tidemark.llm.text import LOWERED, Texts, Words, mixed, shingles, sliced

#: Values in a band. Two texts of similarity s agree in one with probability s ** BAND_VALUES.
BAND_VALUES = 6
#: Bands of least and as many of greatest hashes. At similarity 0.8, one pair in 60,000 agrees in none of the 36.
BAND_PAIRS = 18
#: Shingles and texts in a block of a large candidate group, about.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 1_500


def _sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(Words(Texts(column), LOWERED), size)


def signed_sets(docs: DataFrame, size: int) -> DataFrame:
    """``n_shingles``, a 128-bit fingerprint and the band keys of each text's shingle set."""
    draw = np.random.default_rng(11)
    factors = draw.integers(1 << 31, 1 << 32, (BAND_PAIRS, BAND_VALUES), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, factors.shape, dtype=np.uint64).astype(np.uint32)

    def compute(column: pa.Array) -> list[pa.Array]:
        rows, hashes = _sets(column, size)
        counts = np.bincount(rows, minlength=len(column))
        full = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[full]
        prints = np.zeros((2, len(column)), np.int64)
        bands = np.zeros((len(full), 2 * BAND_PAIRS), np.uint64)
        if len(full):
            for k in range(2):
                prints[k, full] = np.add.reduceat(mixed(hashes, 3 + k), starts).view(np.int64)
            values = hashes.astype(np.uint32)
            for pair in range(BAND_PAIRS):
                for factor, shift in zip(factors[pair], shifts[pair]):
                    hashed = values * factor + shift
                    for k, edge in enumerate((np.minimum, np.maximum)):
                        bands[:, 2 * pair + k] = mixed(bands[:, 2 * pair + k] ^ edge.reduceat(hashed, starts))
            bands = mixed(bands ^ np.arange(bands.shape[1], dtype=np.uint64))
        ends = np.concatenate([[0], np.cumsum(counts > 0)]) * bands.shape[1]
        keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.ravel().view(np.int64)))
        return [pa.array(counts, pa.int64()), *(pa.array(p, mask=counts == 0) for p in prints), keys]

    return annotated(docs, compute, "n_shingles long, print_a long, print_b long, bands array<long>")


def linked(member: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, the first set of the block that a chain of links leads to.

    ``member`` and ``hashes`` list the elements of all sets. Sets are linked if their
    intersection is at least ``percent`` % of their union.
    """
    n = len(sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, member = hashes[order], member[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    held = np.diff(np.append(starts, len(hashes)))
    many = np.repeat(held > 8, held)
    # Elements of few sets: count each pair. Elements of many: multiply matrices of zeros and ones.
    shared = np.zeros(n * n, np.int64)
    rare, of = hashes[~many], member[~many]
    for gap in range(1, min(8, len(rare))):
        same = rare[gap:] == rare[:-gap]
        if not same.any():
            break
        shared += np.bincount(of[:-gap][same] * n + of[gap:][same], minlength=n * n)
    shared = shared.reshape(n, n)
    shared = (shared + shared.T).astype(np.float32)
    column, of = np.repeat(np.arange((held > 8).sum()), held[held > 8]), member[many]
    for first in range(0, column[-1] + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [first, first + 4096])
        holds = np.zeros((n, 4096), np.float32)
        holds[of[low:high], column[low:high] - first] = 1
        shared += holds @ holds.T
    links = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(links, True)
    least = np.arange(n)
    while True:
        next_ = np.where(links, least, n).min(axis=1)
        if (next_ == least).all():
            return least
        least = next_


def _links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each block, from rows (block, node, text) in the order of blocks."""
    rest: tuple | None = None
    for batch in batches:
        for part in sliced([batch], "text"):
            rows, hashes = _sets(part.column("text"), size)
            new = (part.column("block").to_numpy(), part.column("node").to_numpy(), np.bincount(rows, minlength=part.num_rows), hashes)
            rest = tuple(map(np.concatenate, zip(rest, new))) if rest else new
            # The last block may go on in the next rows.
            done = int(np.searchsorted(rest[0], rest[0][-1]))
            if done:
                elements = int(rest[2][:done].sum())
                yield _block_links(*(x[:done] for x in rest[:3]), rest[3][:elements], percent)
                rest = *(x[done:] for x in rest[:3]), rest[3][elements:]
    if rest:
        yield _block_links(*rest, percent)


def _block_links(blocks, nodes, sizes, hashes, percent) -> pa.RecordBatch:
    found: list[np.ndarray] = []
    ends = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.append(np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]])), len(blocks))
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = sizes[low:high]
        if high - low == 2:
            shared = len(np.intersect1d(hashes[ends[low] : ends[low + 1]], hashes[ends[low + 1] : ends[high]], assume_unique=True))
            root = np.array([0, 0 if 100 * shared >= percent * (own.sum() - shared) else 1])
        else:
            root = linked(np.repeat(np.arange(high - low), own), hashes[ends[low] : ends[high]], own, percent)
        moved = root != np.arange(high - low)
        found.append(np.stack([nodes[low:high][moved], nodes[low:high][root[moved]]]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Groups (``first``, ``node``) in which every two nodes with a common ``band`` meet.

    ``keys`` has a row for each ``node`` and band key. Groups take the name of their first node.
    """
    firsts = keys.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    return keys.join(firsts, "band").select("first", "node").distinct()


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. A text's
    set has its distinct runs of ``size`` words in lower case (A-Z); a shorter text is
    one run. Documents are linked when intersection over union reaches the bound,
    and grouped when a chain of links connects them. Returns for every row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the group)
    and ``kept`` (``doc_id`` is that one). A null or empty text, or one without words, is
    linked with nothing. Rows that share a ``doc_id`` count as one document. The bands are
    tuned for 80 %; a lower bound needs shorter ones.
    """
    docs = texts_of(docs, F.col("doc_id").cast("long").alias("doc_id"))
    sets = stored(signed_sets(docs, size).select("row.doc_id", "n_shingles", "print_a", "print_b", "bands"), "shingle_sets")

    # Equal sets are one node, named after their first document.
    prints = ["print_a", "print_b"]
    nodes = sets.filter("n_shingles > 0").groupBy(prints).agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n"))
    nodes = stored(nodes, "set_nodes")
    keys = sets.join(nodes.select(*prints, F.col("node").alias("doc_id")), [*prints, "doc_id"], "left_semi")
    groups = stored(candidate_groups(keys.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))), "candidates")

    members = groups.join(nodes.select("node", "n"), "node")
    totals = members.groupBy("first").agg(F.sum("n").alias("elements"), F.count("*").alias("texts"))
    blocks = F.ceil(F.greatest(F.col("elements") / BLOCK_SHINGLES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    members = members.join(totals.select("first", blocks.alias("blocks")), "first")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Where two blocks meet, the texts of each are compared with one another too.
    members = members.select("node", "first", "blocks", own.alias("own"), other.alias("other")).filter("blocks = 1 OR own <> other").distinct()
    block = F.xxhash64("first", F.least("own", "other"), F.greatest("own", "other"))
    texts = docs.withColumnRenamed("doc_id", "node").join(members.select("node", block.alias("block")), "node")
    ordered = texts.select("block", "node", "text").repartition("block").sortWithinPartitions("block")
    links = ordered.mapInArrow(lambda batches: _links(batches, size, percent), "a long, b long")

    classes = nodes.join(components(links), "node", "left").select(*prints, F.coalesce("component", "node").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", *prints).join(classes, prints, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
