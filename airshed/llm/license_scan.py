"""Find the licence of each file of a source tree.

A file's own licence comes from its text, by the cosine of TF-IDF vectors:
comments and whole licence files are compared with full licence texts, and the
lines from each one that speaks of licences with short notices, however they
are wrapped. A file without a licence inherits from the nearest directory above
it that has a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import ensure_checkpoint_dir

GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) "
              "any later version.")
CC_NAMES = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Notices that name a licence: (licence, notice).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("GPL-2.0", GNU_NOTICE.format("program", "General Public License", "2")),
    ("GPL-3.0", GNU_NOTICE.format("program", "General Public License", "3")),
    ("LGPL-2.1", GNU_NOTICE.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_NOTICE.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero General Public License", "3")),
    *[(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in CC_NAMES],
    *[(f"CC-{kind}-4.0", f"Creative Commons {name} 4.0 International Public License")
      for kind, name in CC_NAMES.items()],
]

# Lines and texts without any of these words cannot resemble a template.
HINT = r"(?i)licen[cs]e|permission|redistribut|spdx|copyright|source code form"
# Comments: between marks, or lines that each begin with one.
COMMENT = (r"(?s)/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}"
           r"|(?m:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++")
# Lines over which a notice may be wrapped. Templates of more words than a
# notice has are full texts.
NOTICE_LINES, NOTICE_WORDS = 10, 100
# Names of files whose licence holds for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"
LEAST_COSINE = 0.7
# Full texts share many common words with any long text.
LEAST_FULL_COSINE = 0.9


def known_templates() -> list[tuple[str, str]]:
    """Notices, SPDX tags and full texts: (licence, text)."""
    folder = resources.files("airshed.llm") / "licences"  # also when the package runs from a ZIP file
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in sorted(folder.iterdir(), key=lambda file: file.name) if file.name.endswith(".txt")}
    # The Affero licence is version 3 of the GPL under its own name, but for one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL")
    names = sorted({licence for licence, _ in NOTICES} | set(texts))
    tags = [(name, f"SPDX-License-Identifier: {name}{suffix}") for name in names
            for suffix in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    return NOTICES + tags + list(texts.items())


def terms(text: str | Column) -> Column:
    """Lower-case words and version numbers; 2.0 is 2, a final dot is punctuation."""
    short = F.regexp_replace(F.lower(text), r"(?<=[0-9])(?:\.0)+(?!\.?[0-9])", "")
    return F.regexp_extract_all(short, F.lit(r"[a-z]+|[0-9]+(?:\.[0-9]+)*"), F.lit(0))


def passages(files: DataFrame) -> DataFrame:
    """(path, whole, terms) of what may state a licence in ``files`` (path, text).

    Whole passages are comments and licence files. The others are the first 1,
    2, ... lines from each line with a hint.
    """
    hinted = files.where(F.col("text").rlike(HINT))
    name = F.substring_index("path", "/", -1)
    itself = F.when(name.rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    comments = F.filter(F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0)), lambda c: c.rlike(HINT))
    whole = hinted.select("path", F.lit(True).alias("whole"), F.explode(F.concat(itself, comments)).alias("passage"))
    lines = hinted.select("path", F.filter(F.split("text", "\n"), lambda line: line.rlike("[A-Za-z0-9]")).alias("lines"))
    starts = lines.select("path", "lines", F.posexplode(F.transform(
        "lines", lambda line, i: F.when(line.rlike(HINT), F.slice("lines", i + 1, NOTICE_LINES)))).alias("at", "near"))
    notices = starts.where("near is not null").select(
        "path", F.explode(F.transform("near", lambda _, i: F.struct(
            i.alias("more"), F.array_join(F.slice("near", 1, i + 1), " ").alias("passage")))).alias("n"))
    notices = notices.select("path", F.lit(False).alias("whole"), terms("n.passage").alias("terms"), "n.more")
    return (whole.select("path", "whole", terms("passage").alias("terms")).unionByName(
        notices.where((F.col("more") == 0) | (F.size("terms") <= NOTICE_WORDS)).drop("more")))


def _counted(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))


def _weighed(counts: DataFrame, rarity: DataFrame, *keys: str) -> DataFrame:
    """TF-IDF weights, scaled so that each vector has length one."""
    weighed = counts.join(rarity, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weighed.join(norms, list(keys)).select(*keys, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def own_licences(files: DataFrame, templates: DataFrame, least: float = LEAST_COSINE,
                 least_full: float = LEAST_FULL_COSINE) -> DataFrame:
    """(path, licence, cosine) of files with a passage that resembles a template.

    ``files`` has (path, text), ``templates`` (licence, notice). Every distinct
    passage is compared once, whatever the number of files that hold it. What a
    template holds of its licence's name and version must stand in the passage
    too. The rarity of terms counts distinct passages and templates. Full texts
    go before notices, then the best match, then the alphabetically first
    licence.
    """
    ensure_checkpoint_dir(files.sparkSession)
    # Few texts speak of licences: keep their passages and read the texts once.
    found = passages(files).withColumn(
        "key", F.sha2(F.concat_ws(" ", F.col("whole").cast("string"), "terms"), 256)).checkpoint()
    distinct = found.groupBy("key", "whole").agg(F.first("terms").alias("terms"))
    models = templates.select("licence", terms("notice").alias("terms")).select(
        "licence", "terms", (F.size("terms") > NOTICE_WORDS).alias("whole"),
        F.sha2(F.array_join("terms", " "), 256).alias("template"),
        F.array_intersect(terms("licence"), "terms").alias("names"))
    passage_terms = _counted(distinct, "key", "whole")
    model_terms = _counted(models, "licence", "template", "whole", "names")
    total = distinct.select("key").unionByName(models.select(F.col("template").alias("key"))).select(
        F.count("*").alias("passages"))
    rarity = (passage_terms.select("term").unionByName(model_terms.select("term"))
              .groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(total))  # one row
              .select("term", (F.log((F.col("passages") + 1) / F.col("df")) + 1).alias("idf")))
    a = _weighed(passage_terms, rarity, "key", "whole")
    b = _weighed(model_terms, rarity, "licence", "template", "whole", "names").select(
        "licence", "template", "whole", "term", F.col("weight").alias("other"), F.size("names").alias("n_names"),
        F.array_contains("names", F.col("term")).cast("int").alias("named"))
    alike = (a.join(b, ["whole", "term"]).groupBy("key", "whole", "licence", "template", "n_names")
             .agg(F.round(F.sum(F.col("weight") * F.col("other")), 6).alias("cosine"), F.sum("named").alias("named"))
             .where((F.col("named") == F.col("n_names"))
                    & (F.col("cosine") >= F.when(F.col("whole"), least_full).otherwise(least))))
    best = F.min_by(F.struct("whole", "licence", "cosine"),
                    F.struct(~F.col("whole"), -F.col("cosine"), F.col("licence"))).alias("best")
    matched = alike.groupBy("key").agg(best).select("key", "best.*")
    return (found.select("path", "key").distinct().join(matched, "key").groupBy("path").agg(best)
            .select("path", "best.licence", "best.cosine").checkpoint())


def ancestors(path: str | Column) -> Column:
    """The directories above a path, nearest first; the last is the root ''."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0)),
                       lambda n: F.when(n == 0, "").otherwise(F.array_join(F.slice(parts, 1, n), "/")))


def scan_licences(files: DataFrame, templates: DataFrame | None = None,
                  path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of each file: (path, licence, cosine, from_path, depth).

    ``from_path`` is the file that states the licence: the file itself, or the
    licence file of the nearest directory above. ``depth`` says how many
    directories up that is, 0 for the file's own text and 1 for its directory.
    Files without either have NULLs. Of several licence files in a directory
    the best match counts, then the first path.

    A NULL path has no directory; a NULL text states nothing. Rows that repeat
    a path count as one file with all their lines, and each row comes back.
    """
    spark = files.sparkSession
    templates = templates or spark.createDataFrame(known_templates(), "licence string, notice string")
    files = files.select(F.col(path_col).alias("path"), F.col(text_col).cast("string").alias("text"))
    own = own_licences(files.where("path is not null"), templates)
    paths = files.select("path")
    name = F.substring_index("path", "/", -1)
    stated = (own.where(name.rlike(LICENCE_FILE)).withColumn("directory", ancestors("path")[0])
              .groupBy("directory").agg(F.min_by(
                  F.struct("licence", "cosine", F.col("path").alias("from_path")),
                  F.struct(-F.col("cosine"), F.col("path"))).alias("stated")))
    # One row for each distinct directory of files, not for each file.
    directories = paths.where("path is not null").select(ancestors("path")[0].alias("home")).distinct()
    above = F.when(F.col("home") == "", F.array(F.lit(""))).otherwise(
        F.concat(F.array("home"), ancestors("home")))
    inherited = (directories.select("home", F.posexplode(above).alias("up", "directory")).join(stated, "directory")
                 .groupBy("home").agg(F.min_by(F.struct("stated", (F.col("up") + 1).alias("depth")), "up").alias("near")))
    found = (paths.withColumn("home", ancestors("path")[0])
             .join(own.select(F.col("path").alias("own_path"), "licence", "cosine"), F.col("path") == F.col("own_path"), "left")
             .join(inherited, "home", "left"))
    mine, near = F.col("licence").isNotNull(), F.col("near.stated")
    return found.select(
        F.col("path").alias(path_col), F.coalesce("licence", near["licence"]).alias("licence"),
        F.coalesce("cosine", near["cosine"]).alias("cosine"),
        F.when(mine, F.col("path")).otherwise(near["from_path"]).alias("from_path"),
        F.when(mine, 0).otherwise(F.col("near.depth")).alias("depth"))
