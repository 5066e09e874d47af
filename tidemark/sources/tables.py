"""Reading and writing tables by location.

A table is a folder of builds. Each full build writes a fresh subfolder of Parquet files,
and the last complete one (Spark marks it with ``_SUCCESS``) is the table. Rows that are
being read are therefore never overwritten, and a run that stops early leaves the table as
it was. Older builds stay on disk until the owner of the table deletes them.

A table may be partitioned by a hash of its keys. Changes then replace only the partitions
that hold their keys, by Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Change column of sources that declare no load time.
CHANGE_COL = "updated_at"


@dataclass(frozen=True)
class Declaration:
    """What a warehouse knows about a raw source before it reads it.

    ``name`` is how jobs call it, ``identifier`` its physical name where that differs, and
    ``loaded_at`` the column that says when a row was loaded.
    """

    name: str
    identifier: str | None = None
    loaded_at: str | None = None

    @property
    def table(self) -> str:
        """The physical name, under which the ledger records the source's marks."""
        return self.identifier or self.name

    def change_column(self, change_col: str | None = None, use_loaded_at: bool = True) -> str:
        """The column whose maximum is the source's mark.

        That is the declared load time, if there is one and ``use_loaded_at`` is set; else
        ``change_col``, or ``updated_at`` if none is given.
        """
        return (self.loaded_at if use_loaded_at else None) or change_col or CHANGE_COL

    def source(self, frame: DataFrame, change_col: str | None = None, use_loaded_at: bool = True) -> Source:
        """This source as read for one run."""
        return Source(self.table, frame, self.change_column(change_col, use_loaded_at))


@dataclass(frozen=True)
class Source:
    """An upstream of a target.

    ``name`` is the physical name recorded in the watermark ledger, ``frame``
    the rows as read for this run and ``change_col`` the column whose maximum
    is the source's mark.  ``key_col`` names the column holding the target's
    key in this source, for transforms that need it.
    """

    name: str
    frame: DataFrame
    change_col: str = CHANGE_COL
    key_col: str | None = None


def read_source(spark: SparkSession, folder: str, table: str | Declaration) -> DataFrame:
    """Scan a raw table kept as ``<folder>/<physical name>.parquet``."""
    name = table.table if isinstance(table, Declaration) else table
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Partition column of a table stored by key: a hash of its key columns.
BUCKET_COL = "key_bucket"


def key_bucket(keys: list[str], buckets: int) -> Column:
    """The bucket of a row's key: ``pmod(xxhash64(keys), buckets)``; null keys hash too."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _builds(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """Number, key buckets (0: none) and folder of each build at ``path``, oldest first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    found = [re.fullmatch(r"build-(\d+)(?:-by-(\d+))?", name) for name in names]
    return sorted((int(m[1]), int(m[2] or 0), f"{path}/{m[0]}") for m in found if m)


def _current(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Key buckets and folder of the last complete build.

    A build by key without any bucket never had rows. It has no schema either, so it doesn't count.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for _, buckets, folder in reversed(_builds(spark, path)):
        done = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        files = done.getFileSystem(conf)
        if files.exists(done) and (not buckets or any(s.isDirectory() for s in files.listStatus(done.getParent()))):
            return buckets, folder
    return None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table was stored at ``path`` (it may have no rows)."""
    return _current(spark, path) is not None


def table_buckets(spark: SparkSession, path: str) -> int:
    """Number of key buckets of the table at ``path``; 0 if it is not stored by key."""
    return (_current(spark, path) or (0, ""))[0]


def read_table(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The rows of a stored table, or of some of its key buckets only."""
    current = _current(spark, path)
    if current is None:
        raise ValueError(f"no table at {path}")
    rows = spark.read.parquet(current[1])
    if buckets is not None:
        rows = rows.where(F.col(BUCKET_COL).isin(buckets))
    return rows.drop(BUCKET_COL)


def _by_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``df`` with its bucket; Spark evens out the tasks that write large and small ones.

    It can't do so without adaptive execution, as in a stream's batches. Each bucket is then
    written by one task, where every task would else add a small file to every bucket.
    """
    placed = df.withColumn(BUCKET_COL, key_bucket(keys, buckets))
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return placed.hint("rebalance", BUCKET_COL) if adaptive else placed.repartition(buckets, BUCKET_COL)


def replace_table(df: DataFrame, path: str, keys: list[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    ``df`` may read the table that it replaces. With ``buckets``, rows are stored by a
    hash of ``keys``, so that :func:`replace_buckets` can renew some of them. Choose a
    number that leaves a few million rows in each; the next full build can change it. Rows
    that carry their bucket already are written as they are partitioned.
    """
    spark = df.sparkSession
    number = max((n for n, _, _ in _builds(spark, path)), default=0) + 1
    if buckets:
        folder = f"{path}/build-{number:06d}-by-{buckets}"
        placed = df if BUCKET_COL in df.columns else _by_bucket(df, keys, buckets)
        placed.write.partitionBy(BUCKET_COL).parquet(folder)
        if _current(spark, path) == (buckets, folder):
            return read_table(spark, path)
        # It had no rows, which shows only now without computing them twice: it is stored plainly.
        number, df = number + 1, spark.createDataFrame([], df.schema)
    df.drop(BUCKET_COL).write.parquet(f"{path}/build-{number:06d}")
    return read_table(spark, path)


def append_rows(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the table at ``path``, which is not stored by key; create it if it is missing."""
    current = _current(df.sparkSession, path)
    if current is None:
        replace_table(df, path)
    else:
        df.write.mode("append").parquet(current[1])


def replace_buckets(df: DataFrame, path: str, keys: list[str], touched: list[int]) -> None:
    """Renew only the ``touched`` buckets of a table stored by key with ``df``.

    ``df`` holds the complete new contents of those buckets, and may be made from the old
    ones; it is checkpointed before they are replaced. A bucket without rows becomes empty.
    """
    write_buckets(_by_bucket(df.checkpoint(eager=True), keys, table_buckets(df.sparkSession, path)), path, touched)


def write_buckets(placed: DataFrame, path: str, touched: list[int]) -> None:
    """Renew the ``touched`` buckets of a table with rows that carry their bucket and don't depend on the table's files."""
    spark = placed.sparkSession
    _, folder = _current(spark, path)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COL).parquet(folder)
    emptied = sorted(set(touched) - {r[0] for r in placed.select(BUCKET_COL).distinct().collect()})
    data = [f for f in placed.schema.fields if f.name != BUCKET_COL]
    clear_partitions(spark, folder, StructType([*data, StructField(BUCKET_COL, IntegerType())]), BUCKET_COL, emptied)


def touched_buckets(rows: DataFrame, keys: list[str], buckets: int) -> list[int]:
    """The key buckets that the keys of ``rows`` fall into; one small value for each reaches the driver."""
    return sorted(r[0] for r in rows.select(key_bucket(keys, buckets)).distinct().collect())


def renew_keys(
    path: str, scope: DataFrame, keys: list[str], combine: Callable[[DataFrame], DataFrame], buckets: int | None = None
) -> None:
    """Replace what a table holds for the keys of ``scope``.

    ``combine`` gets the stored rows of the buckets that these keys fall into, and returns
    their new contents. A table that is not stored by key is rewritten whole, once with
    ``buckets`` if that is given.
    """
    spark = scope.sparkSession
    stored = table_buckets(spark, path)
    if not stored:
        replace_table(combine(read_table(spark, path)), path, keys, buckets)
    elif touched := touched_buckets(scope, keys, stored):
        replace_buckets(combine(read_table(spark, path, touched)), path, keys, touched)


def create_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Create an empty table at ``path``, where none may be yet, and return it."""
    if table_exists(spark, path):
        raise ValueError(f"{path} holds a table already")
    return replace_table(spark.createDataFrame([], schema), path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view, evaluated anew on each read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: list[int] | list[str]
) -> None:
    """Empty the given partitions of a Parquet table partitioned by ``column``.

    A dynamic partition overwrite only replaces partitions that receive
    rows, and an empty one replaces none, so each partition is cleared by a
    static partition overwrite with no rows, through a catalog table over
    ``path``.  ``schema`` lists the table's columns, the partition column
    included; its type decides how the values are written.
    """
    if not values:
        return
    name = "tidemark_table_" + hashlib.sha1(path.encode()).hexdigest()[:16]
    part = next(f for f in schema.fields if f.name == column)
    data = [f for f in schema.fields if f.name != column]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `{column}` {part.dataType.simpleString()}) USING parquet "
        f"PARTITIONED BY (`{column}`) LOCATION {_sql_text(path)}"
    )
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data)
    for v in values:
        literal = _sql_text(v) if isinstance(v, str) else str(int(v))
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) SELECT {nulls} WHERE false")
    spark.catalog.refreshByPath(path)
