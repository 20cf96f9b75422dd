"""License of every file: from its own notices, or from the nearest licence file above it.

Sentences and lines that speak of a licence are compared with ``TEMPLATES`` by TF-IDF cosine.  How
rare a word is comes from the share of all texts that have it, so the answer does not depend on the
size of the corpus.  A file without a licence of its own takes that of the licence file (LICENSE,
LICENCE, COPYING) in the nearest directory at or above its own.

Everything is plain DataFrame expressions.  Each different notice is scored once, however many files
carry it, and only directories and licence files are joined, never texts.  A word counts once per
notice.  A text that matches several licences alike gets the first by name.  Null or empty texts
have no notice; files with a null path inherit nothing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverflow.llm.shared import stored

MIN_SIMILARITY = 0.6
# Added to the share of texts that have a word, so that names and typing errors don't outweigh a whole notice.
RARE = 0.01
HINTS = ("licen", "copying permission", "permission is hereby granted", "permission to use, copy", "spdx",
         "redistribution and use", "neither the name", "public domain", "all rights reserved")
# A line break inside a paragraph, with the comment marks of the next line.
LINE_JOIN = r"\r?\n[ \t]*+[#*/;%-]*+[ \t]*+(?=[^\s])"
SENTENCE_END = r"\n|(?<=[.!?])\s+"
# An SPDX tag and its identifier count as one word.
SPDX_TAG = r"spdx-license-identifier:\s*\(?([a-z0-9.-]+?)(?:-only|-or-later|\+)?(?![a-z0-9.+-])"
TERM = r"spdx:[a-z0-9.-]+|[a-z]+|[0-9]+(?:\.[0-9]+)*"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"

# SPDX names and the sentences that announce each licence in file headers and licence files.
TEMPLATES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3",
                 "GNU Affero General Public License Version 3, 19 November 2007",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "Simplified BSD License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "New BSD License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "GNU General Public License Version 2, June 1991",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License Version 3, 29 June 2007",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version"],
    "ISC": ["Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["MIT License", "Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
                "Mozilla Public License Version 2.0"],
    "Proprietary": ["All rights reserved"],
}
# Their sentences also stand in the texts of other licences; they count only where none before them is found.
LAST = ("BSD-2-Clause", "Proprietary")


def terms(notice: Column) -> Column:
    """Distinct words and numbers of a notice, in lower case."""
    tagged = F.regexp_replace(F.lower(notice), SPDX_TAG, "spdx:$1")
    return F.array_distinct(F.regexp_extract_all(tagged, F.lit(TERM), 0))


def notices(text: Column) -> Column:
    """Sentences and lines of a text that speak of a licence, each as its sorted words; null if it has none."""
    def speaks(part: Column) -> Column:
        part = F.lower(part)
        return reduce(lambda a, b: a | b, [part.contains(hint) for hint in HINTS])
    parts = F.concat(F.split(F.regexp_replace(text, LINE_JOIN, " "), SENTENCE_END), F.split(text, SENTENCE_END))
    words = F.transform(F.filter(parts, speaks), lambda part: F.array_join(F.array_sort(terms(part)), " "))
    return F.when(speaks(text), F.array_distinct(words))


def rarity(files: DataFrame) -> DataFrame:
    """``(word, weight)`` of every word of the texts and templates, from the share of them that has the word."""
    known = files.sparkSession.createDataFrame([(t,) for _, t in _templates()], "text string")
    texts = files.select("text").where("text is not null").unionByName(known)
    # The empty word stands for the text itself.
    counts = stored(texts.select(F.explode(F.concat(F.array(F.lit("")), terms(F.col("text")))).alias("word"))
                    .groupBy("word").count(), "license-words")
    total = counts.where("word = ''").first()["count"]
    return counts.select("word", F.log1p(1 / (F.col("count") / total + RARE)).alias("weight"))


def _templates() -> list[tuple[str, str]]:
    return [(name, t) for name, parts in TEMPLATES.items() for t in (*parts, f"SPDX-License-Identifier: {name}")]


def granted_by(said: DataFrame, weights: DataFrame) -> DataFrame:
    """``(notice, rank, similarity, license)`` of the different notices that reach ``MIN_SIMILARITY``."""
    found = said.sparkSession.createDataFrame(_templates(), "license string, t string") \
        .select("license", terms(F.col("t")).alias("words")).collect()
    vocabulary = sorted({w for r in found for w in r["words"]})
    weight = {r["word"]: r["weight"] for r in weights.where(F.col("word").isin(vocabulary)).collect()}
    squares = F.create_map(*[F.lit(x) for w in vocabulary for x in (w, weight[w] ** 2)])

    def similarity(words: list[str]) -> Column:
        shared = F.array_intersect(F.split("notice", " "), F.array(*[F.lit(w) for w in words]))
        dot = F.aggregate(shared, F.lit(0.0), lambda acc, w: acc + squares[w])
        return F.round(dot / (F.col("norm") * math.sqrt(sum(weight[w] ** 2 for w in words))), 9)

    order = F.array_min(F.filter(F.array(*[
        F.struct(F.lit(LAST.index(r["license"]) + 1 if r["license"] in LAST else 0).alias("rank"),
                 (-similarity(r["words"])).alias("order"), F.lit(r["license"]).alias("license")) for r in found]),
        lambda c: c["order"] <= -MIN_SIMILARITY))
    return said.distinct().select("notice", F.explode(F.split("notice", " ")).alias("word")).join(weights, "word") \
        .groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")) \
        .select("notice", order.alias("o")).where("o is not null") \
        .select("notice", "o.rank", (-F.col("o.order")).alias("similarity"), "o.license")


def directory(path: Column) -> Column:
    """Directory of a path; the empty string is the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, key: str) -> DataFrame:
    """``(key, path, license, similarity, license_path)`` for every row ``(key, path, text)`` of ``files``.

    ``license_path`` names the licence file where the licence is inherited, else the file itself.
    """
    # The stored row number ties each row to its notices, also where rows repeat.
    rows = stored(files.select(key, "path", directory(F.col("path")).alias("dir"), notices(F.col("text")).alias("said"),
                               F.monotonically_increasing_id().alias("row")), "license-notices")
    said = rows.select("row", F.explode("said").alias("notice"))
    known = stored(granted_by(said.select("notice"), rarity(files)), "known-notices")
    best = said.join(known, "notice").groupBy("row") \
        .agg(F.min(F.struct("rank", (-F.col("similarity")).alias("order"), "license")).alias("b"))
    own = stored(rows.join(best, "row", "left").select(
        key, "path", "dir", "b.license", (-F.col("b.order")).alias("similarity")), "own-licenses")
    granted = own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)) \
        .groupBy("dir").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("g"))
    without = own.where("license is null and dir is not null").select("dir").distinct()
    parts = F.filter(F.split("dir", "/"), lambda p: p != "")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = without.select("dir", F.explode(above).alias("a")).select("dir", "a.*") \
        .join(granted.select(F.col("dir").alias("above"), "g"), "above") \
        .groupBy("dir").agg(F.max_by("g", "depth").alias("g"))
    return own.join(nearest, "dir", "left").select(
        key, "path", F.coalesce("license", "g.license").alias("license"),
        F.coalesce("similarity", -F.col("g.order")).alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("g.path")).alias("license_path"))
