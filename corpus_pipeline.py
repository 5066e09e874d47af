"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents with
the same columns; the last returns the pieces of the packed sequences. A stage's
result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import near_copies, packing, personal_data, phrases, quality_rules
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.tables import corpus_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.fit_ratio(docs, quality_rules.trusted_documents(corpus_table(spark, sf_dir, "labels")))
    return quality_rules.score_quality(docs, model, keep=tuple(docs.columns)).filter("kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, by runs of five words.

    Rows that repeat an id and its text are reduced to one; rows without an id stay.
    """
    copies = near_copies.near_copies(docs, size=5).filter("NOT kept").select("doc_id").distinct()
    first = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return first.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).union(first.filter("doc_id IS NULL"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item, or a whole shorter item.

    Rows that share an id go together, and rows without an id stay, as hits are known by their ids.
    """
    found = phrases.exact_hits(phrases.find_phrases(phrases.build_index(docs), corpus_table(spark, sf_dir, "benchmark")))
    # Stored first, so that Spark knows how few they are when it plans the join.
    hit = stored(found.filter("n_hit > 0").select("row.doc_id").distinct(), "benchmark_hits")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars``, where the documents have it, follows the new text."""
    clean = personal_data.redacted(docs, personal_data.fit_field(docs))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
