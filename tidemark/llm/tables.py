"""Reading corpus tables, adding columns computed from texts, and keeping tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.llm.text import SLICE_BYTES, sliced
from tidemark.session import new_run_dir

#: Bytes in an Arrow batch of texts. Spark's own limit allows for less than it takes with long texts.
BATCH_BYTES = 4 << 20


def texts_of(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns of ``docs`` for an Arrow function, and ``text`` as a string unless they hold it.

    Arrow batches of the session are limited to ``BATCH_BYTES`` from here on.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.select(*columns, F.col("text").cast("string").alias("text"))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and return it as read from there.

    Later steps then neither repeat the work nor depend on executors that hold
    a cached copy.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def annotated(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compute columns from whole texts, in Arrow slices of bounded size.

    ``compute`` gets a text column and returns the columns that ``schema`` names,
    row by row. The result has those and ``row``, a struct with the ``keep``
    columns of ``docs``, so that names can't clash.
    """
    columns = texts_of(docs, F.struct(*keep).alias("row"))
    if "text" in keep and isinstance(docs.schema["text"].dataType, StringType):
        columns = columns.drop("text")  # it is in the row already
    names = ["row", *StructType.fromDDL(schema).fieldNames()]

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        if "text" in batch.schema.names:
            return batch
        return pa.RecordBatch.from_arrays([batch.column("row"), pc.struct_field(batch.column("row"), "text")], ["row", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(map(with_text, batches), "text", slice_bytes):
            yield pa.RecordBatch.from_arrays([batch.column("row"), *compute(batch.column("text"))], names)

    return columns.mapInArrow(run, f"row {columns.schema['row'].dataType.simpleString()}, {schema}")
