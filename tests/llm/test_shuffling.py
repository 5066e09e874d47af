"""The uniform shuffle: exact sizes, every row once, and the law of the drawn matrix."""

from __future__ import annotations

import os
from collections import Counter
from math import comb
from zlib import crc32

import pytest

from tidemark.llm import jobs
from tidemark.llm.shuffling import communication_matrix, shuffled
from tidemark.llm.tables import corpus_table


@pytest.mark.parametrize("sizes,shards", [([5, 0, 7, 1], 4), ([1], 8), ([], 3), ([40_000, 3], 3), ([9] * 50, 1)])
def test_matrix_has_exact_sums(sizes, shards):
    for seed in range(20):
        matrix = communication_matrix(sizes, shards, seed)
        assert [sum(row) for row in matrix] == sizes and all(n >= 0 for row in matrix for n in row)
        columns = [sum(row[k] for row in matrix) for k in range(shards)]
        assert sum(columns) == sum(sizes) and max(columns) - min(columns) <= 1


def test_matrix_follows_the_hypergeometric_law():
    """Of 5 + 7 rows, shard 0 of two takes 6; how many of them come from the first partition?"""
    draws = 6000
    found = Counter(communication_matrix([5, 7], 2, seed)[0][0] for seed in range(draws))
    expected = {n: draws * comb(5, n) * comb(7, 6 - n) / comb(12, 6) for n in range(6)}
    chi_square = sum((found[n] - e) ** 2 / e for n, e in expected.items())
    assert chi_square < 20.5  # 5 degrees of freedom, one chance in a thousand


def rows_of(frame):
    return [(r["row"]["id"], r["shard"], r["slot"]) for r in frame.collect()]


@pytest.mark.parametrize("count,cell_rows", [(1003, 20), (1003, 10_000), (5, 20), (0, 20)])
def test_every_row_gets_one_place(spark, count, cell_rows):
    rows = spark.range(0, count, numPartitions=7).selectExpr("id", "CAST(NULL AS STRING) AS shard", "'x' AS slot")
    found = rows_of(shuffled(rows, 8, seed=3, cell_rows=cell_rows))
    assert sorted(k for k, _, _ in found) == list(range(count))
    sizes = Counter(shard for _, shard, _ in found)
    assert [sizes[k] for k in range(8)] == [(count + 7 - k) // 8 for k in range(8)]
    assert sorted((shard, slot) for _, shard, slot in found) == [(k, i) for k in range(8) for i in range(sizes[k])]


def test_neighbours_are_spread_and_repeats_kept(spark):
    found = rows_of(shuffled(spark.range(0, 4000, numPartitions=4).selectExpr("id DIV 2 AS id"), 4, cell_rows=300))
    assert Counter(k for k, _, _ in found) == {k: 2 for k in range(2000)}
    order = [k for _, _, k in sorted((shard, slot, k) for k, shard, slot in found)]
    # In a uniform order about half of the steps go up, from any cell to the next as well.
    assert 1800 < sum(a < b for a, b in zip(order, order[1:])) < 2200
    assert all(350 < sum(k < 1000 for k, shard, _ in found if shard == s) < 650 for s in range(4))


def test_job_gives_size_and_checksum_of_every_document(spark, data_root):
    folder = os.path.join(data_root, "odd")
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in corpus_table(spark, folder, "documents").collect()]
    found = jobs.sharded_documents(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((k, len(t) + 1, crc32(t)) for k, t in texts)
    assert {(r["law"], r["grown_shard"]) for r in found} == {("rows", None)}
    assert max(Counter(r["shard"] for r in found).values()) - len(texts) // 8 <= 1
