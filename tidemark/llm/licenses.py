"""The licence of every file of a source tree, with built-in DataFrame functions only.

The passages of a file that speak of a licence, and licence files as a whole, are compared
with known notices, standard headers and full licence texts by the cosine of their TF-IDF
vectors. Files without a notice of their own take the licence of the nearest
directory above them that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Known short notices by SPDX identifier. Full texts and standard headers are in ``license_texts``.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]
#: What marks a line or paragraph as part of a notice, and a file as a licence file.
NOTICE_LINE = r"(?i)licen[sc]e|copyright|\bspdx\b|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-][a-z0-9.-]+)?$"
#: How a comment line starts.
COMMENT = r"[ \t]*(?:#+|//+|/?\*+|--+|;+|%+|<!--)"
#: Cosine from which a notice counts as a known one.
SIMILAR = 0.6


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices above, the standard headers and the full licence texts (``license``, ``text``)."""
    texts = [f for f in package_files("tidemark.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    full = [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in texts]
    return spark.createDataFrame(NOTICES + sorted(full), "license string, text string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda t: t != "")


def _passages(text: Column, is_license: Column) -> Column:
    """What may be a notice in ``text``: lines, paragraphs, all these paragraphs together, and a whole licence file.

    Where comments and other lines meet, a paragraph ends, and so it does at a comment
    line without words. A paragraph between two that speak of a licence belongs to them.
    """
    speaks = lambda part: part.rlike(NOTICE_LINE)
    apart = F.regexp_replace(text, rf"(?m)^({COMMENT}.*)\n(?!{COMMENT})", "$1\n\n")
    apart = F.regexp_replace(apart, rf"(?m)^(?!{COMMENT})(.*)\n(?={COMMENT})", "$1\n\n")
    paragraphs = F.split(F.regexp_replace(apart, f"(?m)^{COMMENT}", ""), r"\n\s*\n")
    near = F.filter(paragraphs, lambda p, k: speaks(p) | speaks(F.get(paragraphs, k - 1)) & speaks(F.get(paragraphs, k + 1)))
    whole = F.when(is_license, F.array(text)).otherwise(F.array().cast("array<string>"))
    found = F.concat(F.filter(F.split(text, "\n"), speaks), F.filter(paragraphs, speaks), F.array(F.array_join(near, "\n\n")), whole)
    return F.when(speaks(text) | is_license & (text != ""), F.array_distinct(F.filter(found, lambda p: p != "")))


def match_notices(notices: DataFrame, known: DataFrame, least: float = SIMILAR) -> DataFrame:
    """The known notice that each passage is most like.

    ``notices`` has one row per distinct passage: ``notice``, a key for it, its ``text``, and
    ``files``, the number of files with it; terms are weighted by how few passages use
    them. Returns ``notice``, ``license`` and ``cosine``; equal cosines go to the first
    licence by name, and passages below ``least`` are left out.
    """
    texts = stored(known.select("license", F.md5("text").alias("model"), F.explode(_terms(F.col("text"))).alias("term")).groupBy("license", "model", "term").agg(F.count("*").alias("n")), "known_terms")
    terms = notices.select("notice", "files", F.explode(_terms(F.col("text"))).alias("term"))
    counted = stored(terms.groupBy("notice", "term").agg(F.count("*").alias("n"), F.first("files").alias("files")), "notice_terms")
    # A term of a known notice that no file uses still needs a weight.
    total = notices.agg((F.coalesce(F.sum("files"), F.lit(0)) + known.count()).alias("total"))
    used = counted.select("term", "files").union(texts.select("term", F.lit(1).cast("long"))).groupBy("term").agg(F.sum("files").alias("used"))
    rarity = F.log(F.lit(1.0) + total.first()["total"] / F.col("used"))
    weights = used.select("term", rarity.alias("rarity"))

    weighed = counted.join(weights, "term").select("notice", "term", (F.col("n") * F.col("rarity")).alias("w"))
    models = texts.join(weights, "term").select("license", "model", "term", (F.col("n") * F.col("rarity")).alias("v"))
    lengths = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("w_length"))
    sizes = models.groupBy("license", "model").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("v_length"))
    products = weighed.join(models, "term").groupBy("notice", "license", "model").agg(F.sum(F.col("w") * F.col("v")).alias("product"))
    cosine = F.round(F.col("product") / (F.col("w_length") * F.col("v_length")), 9)
    scored = products.join(sizes, ["license", "model"]).join(lengths, "notice").select("notice", "license", cosine.alias("cosine"))
    best = scored.groupBy("notice").agg(F.min(F.struct((-F.col("cosine")).alias("below"), "license")).alias("best"))
    return best.select("notice", "best.license", (-F.col("best.below")).alias("cosine")).filter(F.col("cosine") >= least)


def scan_licenses(files: DataFrame, known: DataFrame, keep: tuple[str, ...] = (), least: float = SIMILAR) -> DataFrame:
    """Find the licence of every file.

    ``files`` needs ``path`` (parts separated by ``/``) and ``text``. A file's licence is that of
    its passage closest to a known notice: a line or paragraph that speaks of a licence, all
    such paragraphs together, or the whole text of a licence file (named LICENSE, COPYING or
    NOTICE). Returns for every row ``row`` (the ``keep`` columns),
    ``path``, ``own_license`` and its ``cosine``, ``license`` and ``inherited_from``: the
    directory whose licence file decided, or null. A file with a null path inherits
    nothing, and null or empty texts have no notice. If a directory has several licence
    files, the closest match counts, then the first licence by name.
    """
    path, text = F.col("path").cast("string"), F.col("text").cast("string")
    name, directory = F.element_at(F.split(path, "/"), -1), F.regexp_replace(path, "/?[^/]*$", "")
    is_license = F.coalesce(name.rlike(LICENSE_FILE), F.lit(False))
    read = files.select(
        F.struct(*keep, F.lit(1).alias("_")).alias("row"), path.alias("path"), directory.alias("directory"), is_license.alias("is_license"),
        F.monotonically_increasing_id().alias("file"), _passages(text, is_license).alias("passages"),
    )
    read = stored(read, "notices")

    closest = F.min(F.struct((-F.col("cosine")).alias("below"), "license"))
    passages = read.select("file", F.explode("passages").alias("text")).withColumn("notice", F.md5("text"))
    distinct = passages.groupBy("notice").agg(F.first("text").alias("text"), F.count("*").alias("files"))
    known_ones = stored(match_notices(distinct, known, least), "known_passages")
    own = passages.select("file", "notice").join(known_ones, "notice").groupBy("file").agg(closest.alias("best"))
    own = own.select("file", "best.license", (-F.col("best.below")).alias("cosine"))
    # Most files have no notice and skip the join.
    noticed = read.filter("passages IS NOT NULL").drop("passages").join(own, "file", "left")
    matched = noticed.unionByName(read.filter("passages IS NULL").drop("passages"), allowMissingColumns=True)

    # Licences of directories, and for each directory with files the nearest one above it.
    holders = matched.filter("is_license AND license IS NOT NULL").groupBy("directory").agg(closest["license"].alias("found"))
    holders = holders.withColumnRenamed("directory", "above")
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = read.select("directory").na.drop().distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(holders, "above").groupBy("directory").agg(F.max_by(F.struct("above", "found"), F.length("above")).alias("nearest"))

    found = matched.join(nearest, "directory", "left")
    inherits = F.col("license").isNull()
    return found.select(
        F.col("row").dropFields("_").alias("row") if keep else F.lit(None).alias("row"),
        "path",
        F.col("license").alias("own_license"),
        "cosine",
        F.coalesce("license", "nearest.found").alias("license"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"),
    )
