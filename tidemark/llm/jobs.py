"""Jobs that apply the corpus operators to a folder of corpus tables.

Each job takes the session and the folder, reads whole tables, and returns one
row per document (or piece, capture or file) with the operator's findings.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    collocations,
    languages,
    near_copies,
    packing,
    personal_data,
    phrases,
    quality_rules,
    quality_score,
    shuffling,
    tokens,
)
from tidemark.llm.tables import corpus_table, stored


def tokenizer_file() -> str:
    """The byte-level tokenizer, in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(count: int) -> Column:
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = corpus_table(spark, folder, "documents")
    model = quality_rules.fit_ratio(docs, quality_rules.trusted_documents(corpus_table(spark, folder, "labels")))
    found = quality_rules.score_quality(docs, model)
    return found.select("row.doc_id", *(c for c in found.columns if c != "row"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten or more in a row.

    ``n_near`` counts the stretches without such words in which every word of an item's
    window stands within one word of its place.
    """
    index = phrases.build_index(corpus_table(spark, folder, "documents"))
    found = phrases.exact_hits(phrases.find_phrases(index, corpus_table(spark, folder, "benchmark"), slack=1))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size(F.filter("matches", lambda m: ~m["exact"])).alias("n_near"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the plain patterns, and all spans."""
    docs = corpus_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    plain = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.LABELS[1:]),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = corpus_table(spark, folder, "documents")
    model = languages.fit_languages(docs.filter(fold(3) != 1))
    found = languages.detect_language(docs, model).select("row.doc_id", "lang_pred", "score", "ambiguous")
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents, by their runs of four words."""
    return near_copies.near_copies(corpus_table(spark, folder, "documents"), size=4)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document, from three quarters of the labels."""
    docs = corpus_table(spark, folder, "documents")
    statistics = stored(quality_score.text_statistics(docs).select("row.doc_id", "statistics"), "statistics")
    model = quality_score.fit_quality(statistics, corpus_table(spark, folder, "labels").filter(fold(4) != 2))
    return quality_score.score_texts(statistics, model).select("doc_id", (fold(4) == 2).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.token_counts(corpus_table(spark, folder, "documents"), tokenizer_file())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(corpus_table(spark, folder, "documents"), tokenizer_file())


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most, by their exact counts."""
    return collocations.collocations(corpus_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and place after a uniform shuffle; shards hold equally many documents.

    Texts are reduced to their size and checksum before they are exchanged.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = corpus_table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shuffling.shuffled(docs, shards).select("row.*", law, "shard", "slot", grown)
