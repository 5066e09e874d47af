"""Packing documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of lengths: lengths are placed from the
longest to the shortest, each into the emptiest packs that still have room, and
packs with the same filling are kept as one pattern with a count. The packer
thus handles at most ``max_tokens`` lengths, however many documents there are.
The patterns are then dealt back to the documents by rank within each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored, texts_of
from tidemark.llm.text import sliced
from tidemark.llm.tokens import encoder

#: Pieces ranked together by one task, about.
RANK_GROUP = 50_000


def pack_lengths(histogram: dict[int, int], max_tokens: int) -> pd.DataFrame:
    """Place every length of a histogram.

    Returns runs of equal placement: the pieces of ``length`` with ranks from
    ``first_rank`` on (up to the next run of that length) go, in order, to the
    sequences from ``first_sequence`` on, at position ``offset`` of each.
    Sequence numbers count from 0 without gaps.
    """
    # A pack group: total filling -> [(first sequence, number of sequences), ...]
    packs: dict[int, list[tuple[int, int]]] = {}
    runs: list[tuple[int, int, int, int]] = []
    sequences = 0
    for length in sorted((n for n, count in histogram.items() if count), reverse=True):
        left, rank = histogram[length], 0
        while left:
            filled = min((total for total in packs if total + length <= max_tokens), default=None)
            if filled is None:
                # No pack has room: open as many as these pieces fill when packed together.
                opened = -(-left // (max_tokens // length))
                packs[0] = [(sequences, opened)]
                sequences += opened
                continue
            start, count = packs[filled].pop()
            if not packs[filled]:
                del packs[filled]
            used = min(left, count)
            runs.append((length, rank, start, filled))
            packs.setdefault(filled + length, []).append((start, used))
            if used < count:
                packs.setdefault(filled, []).append((start + used, count - used))
            rank, left = rank + used, left - used
    return pd.DataFrame(runs, columns=["length", "first_rank", "first_sequence", "offset"]).astype("int64")


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, with_ids: bool = False) -> DataFrame:
    """Encode documents and cut them into pieces of at most ``max_tokens`` ids.

    Every document ends with ``end_id``, so a null or empty text has one id.
    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and,
    on request, the piece's ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_path)
        for batch in sliced(batches, "text"):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.ids(text).astype("<u4", copy=False).tobytes() + end
                for at in range(0, len(ids), 4 * max_tokens):
                    piece = ids[at : at + 4 * max_tokens]
                    row = (doc_id, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4)
                    rows.append((*row, np.frombuffer(piece, "<u4").astype("int32")) if with_ids else row)
            kinds = [*[pa.int64()] * 5, *[pa.list_(pa.int32())] * with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return texts_of(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_path: str, max_tokens: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``max_tokens`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document longer than a sequence is cut into full pieces and a rest. Returns
    the rows of ``token_pieces`` with ``sequence_id`` and ``offset``, the place
    of the piece in its sequence; the pieces of a sequence follow each other
    from 0 without gaps. Null and empty texts are packed as their end id,
    repeated rows as often as they occur, and an empty table gives no row.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, max_tokens, with_ids), "pieces")
    # Ranks: pieces of one length are ranked in groups of bounded size, so a
    # length that a third of all documents share is still split over tasks.
    groups = max(1, pieces.count() // RANK_GROUP)
    pieces = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    counts = pieces.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "rank_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")
    ranked = (
        pieces.withColumn("rank_within", F.row_number().over(within) - 1)
        .join(firsts, ["length", "rank_group"])
        .withColumn("rank", F.col("ranked_before") + F.col("rank_within"))
    )

    runs = pack_lengths(histogram, max_tokens).sort_values(["length", "first_rank"])
    # One sorted key per run: length first, then rank.
    keys = np.array([(n << 48) + r for n, r in zip(runs["length"], runs["first_rank"])], np.int64)
    first_rank, first_sequence, offset = (runs[c].to_numpy() for c in ("first_rank", "first_sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": first_sequence[run] + rank.to_numpy() - first_rank[run], "offset": offset[run]})

    kept = [c for c in pieces.columns if c != "rank_group"]
    return ranked.withColumn("place", placed("length", "rank")).select(*kept, "place.sequence_id", "place.offset")
