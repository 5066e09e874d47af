"""A uniform shuffle of all rows into shards whose row counts differ by one at most.

How many rows of each partition go to each shard is drawn first, as a small matrix whose
columns add up to the shards' exact sizes. Each partition is then put in random order and
cut by its row of that matrix, the parts are exchanged, and each shard is put in random
order again. Every assignment of rows to places is equally likely, and no task ever
sorts more than one partition or one cell of a shard.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Rows of a shard that are ordered together, about.
CELL_ROWS = 200_000
#: Spark numbers the rows of a partition in the low 33 bits of its row ids.
_PLACE = (1 << 33) - 1


def communication_matrix(sizes: Sequence[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows of each partition go to each shard, drawn as by a uniform shuffle.

    ``sizes`` are the partitions' rows. Row ``p`` of the result adds up to ``sizes[p]``;
    the columns differ by one at most, earlier shards taking the extra rows. The counts
    follow the multivariate hypergeometric law: rows choose shards independently, and
    then rows of overfull shards, picked evenly among all of theirs, move to shards with
    room. No row is treated unlike another, so with column sums fixed, all assignments
    are equally likely. About the square root of the number of rows has to move.
    """
    draw = random.Random(seed)
    matrix = []
    for size in sizes:
        row, left = [], size
        for k in range(shards, 1, -1):
            row.append(draw.binomialvariate(left, 1 / k))
            left -= row[-1]
        matrix.append([*row, left])
    total = sum(sizes)
    excess = [sum(row[k] for row in matrix) - (total + shards - 1 - k) // shards for k in range(shards)]
    room = [k for k in range(shards) for _ in range(-excess[k])]
    draw.shuffle(room)
    for k in range(shards):
        if excess[k] > 0:
            ends = list(accumulate(row[k] for row in matrix))
            # All picks come from the counts before any of them moves.
            for pick in draw.sample(range(ends[-1]), excess[k]):
                p = bisect_right(ends, pick)
                matrix[p][k] -= 1
                matrix[p][room.pop()] += 1
    return matrix


def shuffled(rows: DataFrame, shards: int, seed: int = 0, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Deal all rows to ``shards`` shards in uniformly random order.

    Returns ``row`` (a struct with all columns of ``rows``, so that names can't clash),
    ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0. Shards
    differ by one row at most; with fewer rows than shards the last ones are empty. Null
    values, long texts and repeated rows are dealt like any other row, and an empty table
    gives an empty result. The driver holds one count for each partition and shard.
    """
    ordered = rows.select(F.struct(*rows.columns).alias("row"), F.rand(seed).alias("key"), F.rand(seed + 1).alias("again"))
    ordered = ordered.sortWithinPartitions("key")
    place = F.monotonically_increasing_id()
    dealt = stored(
        ordered.select("row", "again", F.shiftright(place, 33).alias("part"), place.bitwiseAND(F.lit(_PLACE)).alias("place")),
        "shuffle",
    )
    sizes = {r["part"]: r["count"] for r in dealt.groupBy("part").count().collect()}
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], shards, seed)
    cuts = [(part, list(accumulate(row))) for part, row in zip(parts, matrix)]
    cuts = rows.sparkSession.createDataFrame(cuts, "part LONG, ends ARRAY<LONG>")

    cells = -(-sum(sizes.values()) // (shards * cell_rows)) or 1
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    placed = dealt.join(cuts, "part").select(
        "row", "again", "part", "place", shard.alias("shard"), F.floor(F.col("again") * cells).alias("cell")
    )
    counts = placed.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("again", "part", "place"))
    return (
        placed.withColumn("inside", inside)
        .join(offsets, ["shard", "cell"])
        .select("row", "shard", (F.col("offset") + F.col("inside") - 1).alias("slot"))
    )
