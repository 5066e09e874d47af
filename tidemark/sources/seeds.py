"""Typed loading of CSV seed files kept as text lines.

A seed arrives as rows ``(file, line_no, line)``; line 1 is the header.  The
header is matched to the expected columns ignoring case, each data line is
split with a quote-aware pattern and every field is converted by its column's
strict parser.  Lines whose field count or values do not fit go to a rejects
output instead of the table.  Everything runs as column expressions, so the
lines of a large file are parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import csv_fields, csv_line_is_wellformed, iso_date, iso_t_timestamp_ntz

Parser = Callable[[Column], Column]


def _text(c: Column) -> Column:
    return c


def _whole_number(c: Column) -> Column:
    return F.when(c.rlike(r"^-?\d{1,19}\z"), c.try_cast("bigint"))


def _rate(c: Column) -> Column:
    return F.when(c.rlike(r"^-?\d{1,2}(\.\d{1,4})?\z"), c.try_cast("decimal(6,4)"))


def _flag(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


@dataclass(frozen=True)
class SeedSpec:
    """A seed file and its typed columns, in output order."""

    file: str
    columns: tuple[tuple[str, str, Parser], ...]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype, _ in self.columns)


# The three seed files of the supply-chain warehouse and their column types.
PRODUCTS = SeedSpec(
    "products.csv",
    (
        ("sku", "STRING", _text),
        ("name", "STRING", _text),
        ("type", "STRING", _text),
        ("price", "BIGINT", _whole_number),
        ("description", "STRING", _text),
        ("load_dts", "DATE", iso_date),
    ),
)
STORES = SeedSpec(
    "stores.csv",
    (
        ("id", "STRING", _text),
        ("name", "STRING", _text),
        ("opened_at", "TIMESTAMP_NTZ", iso_t_timestamp_ntz),
        ("tax_rate", "DECIMAL(6,4)", _rate),
        ("load_dts", "DATE", iso_date),
    ),
)
SUPPLIES = SeedSpec(
    "supplies.csv",
    (
        ("id", "STRING", _text),
        ("name", "STRING", _text),
        ("cost", "BIGINT", _whole_number),
        ("perishable", "BOOLEAN", _flag),
        ("sku", "STRING", _text),
        ("load_dts", "DATE", iso_date),
    ),
)


def _header_names(lines: DataFrame, spec: SeedSpec) -> list[str]:
    """Lower-cased column names of the file's header line (line 1)."""
    header = lines.where((F.col("file") == spec.file) & (F.col("line_no") == 1)).select("line").first()
    if header is None:
        raise ValueError(f"{spec.file}: no header line")
    return [h.strip().strip('"').lower() for h in header["line"].split(",")]


def parse_seed(lines: DataFrame, spec: SeedSpec) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of one seed file.

    Returns ``(rows, rejects)``: ``rows`` has the spec's columns, one row per
    accepted data line (repeated lines included); ``rejects`` has
    ``file, line_no, line, reason`` for lines that do not fit.
    """
    names = _header_names(lines, spec)
    missing = [name for name, _, _ in spec.columns if name.lower() not in names]
    if missing:
        raise ValueError(f"{spec.file}: header lacks {missing}")
    positions = [names.index(name.lower()) for name, _, _ in spec.columns]
    width = len(names)
    data = lines.where((F.col("file") == spec.file) & (F.col("line_no") > 1))
    fields = F.col("_fields")
    parsed = data.withColumn("_ok_shape", csv_line_is_wellformed("line")).withColumn(
        "_fields", F.when(F.col("_ok_shape"), csv_fields("line"))
    )
    typed = [parser(fields[pos]).alias(name) for (name, _, parser), pos in zip(spec.columns, positions)]
    # A field that is present but does not convert makes the line a reject.
    bad_value = F.lit(False)
    for (name, _, parser), pos in zip(spec.columns, positions):
        bad_value = bad_value | (fields[pos].isNotNull() & parser(fields[pos]).isNull())
    reason = (
        F.when(~F.col("_ok_shape"), F.lit("malformed quoting"))
        .when(F.size(fields) != width, F.lit("field count"))
        .when(bad_value, F.lit("value type"))
    )
    checked = parsed.withColumn("_reason", reason)
    rows = checked.where(F.col("_reason").isNull()).select(*typed)
    rejects = checked.where(F.col("_reason").isNotNull()).select(
        "file", "line_no", "line", F.col("_reason").alias("reason")
    )
    return rows, rejects


def load_seed(lines: DataFrame, spec: SeedSpec, table_path: str, rejects_path: str) -> DataFrame:
    """Write the typed seed table and its rejects; return the stored table."""
    from tidemark.sources.tables import replace_table

    rows, rejects = parse_seed(lines, spec)
    replace_table(rejects, rejects_path)
    return replace_table(rows, table_path)


def read_seed_csv(spark: SparkSession, path: str, spec: SeedSpec) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejects of a seed kept as CSV files at ``path``.

    The files are read by Spark's CSV reader (header line, ``"`` quotes and
    escapes, every field as text), the header is matched to the spec
    ignoring case, and each field goes through the same strict parser as
    :func:`parse_seed`.  Rows with a field that does not convert, or with a
    malformed line, are returned as rejects (``line`` holds the raw record
    when the reader could not split it).
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt")
    )
    header = reader.csv(path).columns
    by_name = {h.strip().lower(): h for h in header}
    missing = [name for name, _, _ in spec.columns if name.lower() not in by_name]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    schema = ", ".join(f"`{h}` STRING" for h in header) + ", _corrupt STRING"
    text = reader.schema(schema).csv(path)
    fields = [(name, parser, F.col(f"`{by_name[name.lower()]}`")) for name, _, parser in spec.columns]
    bad = F.col("_corrupt").isNotNull()
    for _, parser, c in fields:
        bad = bad | (c.isNotNull() & parser(c).isNull())
    checked = text.withColumn("_bad", bad)
    rows = checked.where(~F.col("_bad")).select(*[parser(c).alias(name) for name, parser, c in fields])
    rejects = checked.where(F.col("_bad")).select(
        F.lit(spec.file).alias("file"),
        F.coalesce(F.col("_corrupt"), F.concat_ws(",", *[c for _, _, c in fields])).alias("line"),
    )
    return rows, rejects
