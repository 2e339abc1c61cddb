"""Licences of files, from their own notices or from the directories above them.

A notice is a line (or the text between two tags) that uses licence language,
or the whole text of a file named like a licence file.  Notices and the
``TEMPLATES`` are compared as sparse TF-IDF vectors by cosine.  Licence files
are first compared with the full texts in ``license_texts``: a long text quotes
other licences, so its single lines count only if it is none of these.  A file without
a notice of its own inherits the licence of the nearest directory above it
that declares one: through a licence file, or because all notices of the files
directly in it agree.

Everything is DataFrame expressions.  Equal notices are compared once, and
ancestors are looked up per directory, not per file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

#: Licence ids with the lines that usually announce them in a header, or open their full text.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0 Creative Commons Attribution",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike",
                     "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or"],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
                "License, v. 2.0. If a copy of the MPL was not distributed with this"],
}
#: Least cosine of a licence file with a full text; related licences are up to 0.8 alike.
SAME_TEXT = 0.9
LANGUAGE = r"(?i)licen[cs]e|SPDX|redistribution and use|permission is hereby granted|public domain"
#: The end of a line that names a public licence whose version stands in the next line.
WRAPPED = r"(?i)(public licen[cs]e[^\n<>0-9]*)\n(?=[^\n<>]*version)"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"


def url_path(url: Column) -> Column:
    """Host and path of a URL, without scheme, query, fragment and final slash."""
    return F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", ""), "/+$", "")


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def _vectors(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors of ``(key, text)`` rows as ``(key, token, weight)``."""
    counts = (texts.select(key, F.explode(_tokens(F.col("text"))).alias("token"))
              .groupBy(key, "token").agg(F.count(F.lit(1)).alias("tf")))
    weighed = counts.join(idf, "token").select(key, "token", (F.col("tf") * F.col("idf")).alias("w"))
    norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighed.join(norms, key).select(key, "token", (F.col("w") / F.col("norm")).alias("weight"))


def full_texts() -> dict[str, list[str]]:
    """Licence ids with their full text."""
    folder = resources("tessera.llm") / "license_texts"
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}


def match_notices(spark: SparkSession, notices: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """``(note, license, score)`` of the ``notices`` whose nearest template has cosine ``least`` or more.

    ``notices`` are distinct ``(note, text)`` rows.  The short ``note`` stands
    for the text from there on, which may be long and hold many tokens.
    """
    known = spark.createDataFrame([(f"{name} {k}", name, text) for name, texts in sorted(templates.items())
                                   for k, text in enumerate(texts)], "template string, license string, text string")
    every = notices.select("text").unionByName(known.select("text"))
    total = every.agg(F.count(F.lit(1)).alias("total"))
    seen = (every.select(F.explode(F.array_distinct(_tokens(F.col("text")))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("df")))
    idf = seen.crossJoin(F.broadcast(total)).select("token", (F.log((F.col("total") + 1) / F.col("df")) + 0.2).alias("idf"))
    wanted = (_vectors(known, "template", idf).withColumnRenamed("weight", "other")
              .join(F.broadcast(known.select("template", "license")), "template"))
    cosine = (_vectors(notices, "note", idf).join(F.broadcast(wanted), "token")
              .groupBy("note", "template", "license").agg(F.sum(F.col("weight") * F.col("other")).alias("score")))
    best = cosine.groupBy("note").agg(F.max(F.struct(F.round("score", 9).alias("score"), "license")).alias("b"))
    return best.select("note", "b.license", "b.score").where(F.col("score") >= least)


def _distinct_texts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a digest ``note`` in place of ``text``, and the distinct ``(note, text)``, written once."""
    marked = rows.withColumn("note", F.md5("text"))
    return marked.drop("text"), cut_lineage(marked.select("note", "text").dropDuplicates(["note"]))


def scan_licenses(files: DataFrame, path: Column, text: Column, *, id_col: str, templates: dict[str, list[str]] | None = None,
                  least: float = 0.5) -> DataFrame:
    """``(id_col, path, license, score, found)``, one row per row of ``files``.

    ``found`` says where the licence comes from: ``notice``, ``inherited`` or
    null if there is none.  Of several notices in a file, the one closest to a
    template counts, the larger licence id on ties; a licence file that holds a
    known full text has that licence.  Null and empty texts have
    no notice; a row with a null path inherits nothing.
    """
    spark = files.sparkSession
    rows = files.select(F.col(id_col).alias("id"), path.alias("path"), text.alias("text"))
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    is_file = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    lines = F.transform(F.split(F.regexp_replace("text", WRAPPED, "$1 "), r"[<>\n]"), F.trim)
    notices = F.filter(lines, lambda x: x.rlike(LANGUAGE))
    noted = (rows.where(F.col("text").rlike(LANGUAGE))
             .select("id", "path", folder.alias("folder"), is_file.alias("is_file"),
                     F.explode(F.when(is_file, F.array_union(F.array("text"), notices)).otherwise(notices)).alias("text")))
    noted, texts = _distinct_texts(noted)
    matched = match_notices(spark, texts, templates or TEMPLATES, least)
    whole = (rows.where(is_file & F.col("text").rlike(LANGUAGE))
             .select("id", "path", folder.alias("folder"), is_file.alias("is_file"),
                     F.regexp_replace("text", r"<[^>\n]*>", " ").alias("text")))
    whole, texts = _distinct_texts(whole)
    same = match_notices(spark, texts, full_texts(), SAME_TEXT)
    own = cut_lineage(noted.join(matched, "note").withColumn("full", F.lit(False))
                      .unionByName(whole.join(same, "note").withColumn("full", F.lit(True))))
    best = F.max(F.struct("full", "score", "license"))
    per_file = own.groupBy("id", "path").agg(best.alias("own"))

    from_file = F.max(F.when(F.col("is_file"), F.struct("full", "score", "license")))
    agreed = F.when(F.min("license") == F.max("license"), best)
    declared = (own.where("path is not null").groupBy("folder").agg(F.coalesce(from_file, agreed).alias("above"))
                .where("above is not null"))
    parts = F.split("folder", "/")
    ancestors = (rows.where("path is not null").select(folder.alias("folder")).distinct()
                 .select("folder", F.explode(F.sequence(F.lit(1), F.size(parts))).alias("depth"))
                 .select("folder", "depth", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/").alias("up")))
    nearest = (ancestors.join(declared.withColumnRenamed("folder", "up"), "up")
               .groupBy("folder").agg(F.max_by("above", "depth").alias("above")))
    files_ = rows.select("id", "path", folder.alias("folder"))
    chosen = F.coalesce("own", "above")
    return (files_.join(per_file.select(F.col("id").alias("i"), F.col("path").alias("p"), "own"),
                        F.col("id").eqNullSafe(F.col("i")) & F.col("path").eqNullSafe(F.col("p")), "left")
            .join(nearest, "folder", "left")
            .select(F.col("id").alias(id_col), "path", chosen["license"].alias("license"), chosen["score"].alias("score"),
                    F.when(F.col("own").isNotNull(), "notice").when(F.col("above").isNotNull(), "inherited").alias("found")))
