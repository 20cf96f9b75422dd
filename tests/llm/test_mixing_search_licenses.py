"""Mixing, vector search and licences on small tables that the tests build."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverflow.llm import licenses, mixing, top_k


def test_every_prefix_keeps_the_given_weights(spark):
    small = {f"small{i:02}": 0.025 for i in range(20)}
    uneven = {f"s{i:02}": w for i, w in enumerate((31, 17, 13, 11, 7, 5, 5, 3, 2, 1, 1))}
    for weights in ({"big": 0.5, **small}, {"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}, {"a": 5, "b": 3, "c": 0.001, "d": 1.7}, uneven):
        names, n = sorted(weights), 100_000
        share = np.array([weights[s] for s in names]) / sum(weights.values())
        # A few rows more than its share for each source, so that none runs out before the end.
        owner = np.repeat(np.arange(len(names)), np.ceil(share * n).astype(int) + 4)
        source = F.array(*[F.lit(s) for s in names])[F.col("owner")]
        docs = spark.createDataFrame(pd.DataFrame({"doc_id": np.arange(len(owner)), "owner": owner})) \
            .select("doc_id", "owner", source.alias("source"))
        found = mixing.mix(docs, weights).select("owner", "mix_position").toPandas().sort_values("mix_position")[:n]
        assert (found["mix_position"] == np.arange(n)).all()
        served = np.cumsum(found["owner"].to_numpy()[:, None] == np.arange(len(names)), axis=0)
        assert np.abs(served - np.arange(1, n + 1)[:, None] * share).max() < 1


def test_blocks_of_a_source_stay_together(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    found = mixing.mix(docs, {"a": 1, "b": 2}, block_rows=10).orderBy("mix_position").collect()
    assert [r["mix_position"] for r in found] == list(range(3000))
    blocks = [{r["source"] for r in found[i:i + 10]} for i in range(0, 3000, 10)]
    assert all(len(b) == 1 for b in blocks)
    assert all({"a"} in blocks[i:i + 3] for i in range(0, 300, 3))
    with pytest.raises(ValueError, match="rounder"):
        mixing.whole_parts({"a": 0.123457, "b": 0.98765433, "c": 3.1415927})


def test_mixture_keeps_every_row_and_the_weights(spark):
    rows = [(i, "big" if i % 4 else "small", 0) for i in range(8000)] + [(7, None, 1), (7, None, 1), (None, "big", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_position int")
    found = mixing.mix(docs, {"big": 1, "small": 1, "": 0.01}).orderBy("mix_position").collect()
    assert len(found) == len(rows) == len({r["mix_position"] for r in found})
    first = [r["source"] for r in found[:2000]]
    assert abs(first.count("big") - first.count("small")) <= 8
    assert mixing.mix(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_places(spark):
    rows = [(7, "a", f"text {i}", {"n": i % 2}) for i in range(60)]
    schema = "doc_id long, source string, text string, extra map<string, int>"
    found = [{r["text"]: r["mix_position"] for r in mixing.mix(spark.createDataFrame(part, schema)).collect()}
             for part in (rows, rows[::-1])]
    assert found[0] == found[1] and len(set(found[0].values())) == 60


def test_nearest_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = np.concatenate([draw.normal(c, 1, (700, 6)) for c in (-4, 0, 5)]).round()
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 6), (9004, []), (9005, [2.0, 3.0]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    data = top_k.whole_vectors(table, F.col("embedding"))
    found = top_k.nearest(data.where("vec_id % 100 = 0 or vec_id > 9000"), data).collect()
    expected = []
    for q in range(0, len(rows), 100):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), float(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected
    assert top_k.nearest(data.limit(0), data).count() == 0


def test_equal_negative_scores_go_to_the_smaller_id():
    query = top_k.CoverTree(np.array([100]), np.array([[-1e5, 0.0]]))
    best = top_k.Best(query.ids, 1)
    for vec_id in (9, 3):
        top_k.search(query, top_k.CoverTree(np.array([vec_id]), np.array([[1e5, 0.0]])), best)
    assert best.ids.tolist() == [[3]]


def test_repeated_and_missing_ids_are_one_candidate_or_none(spark):
    copies = [(7, [3.0, 0.0])] * 5000 + [(7, [9.0, 0.0]), (None, [99.0, 0.0])]
    rows = copies + [(i, [float(i), 0.0]) for i in range(1, 6)] + [(0, [1.0, 0.0]), (0, [2.0, 0.0])]
    data = top_k.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("embedding"))
    found = top_k.nearest(data.where("vec_id = 0"), data.repartition(3), 4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 7, 9.0), (0, 2, 5, 5.0), (0, 3, 4, 4.0), (0, 4, 3, 3.0)]


def test_licenses_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        ("a", "LICENSE", "Released under the MIT License."), ("b", "src/x.py", "code"),
        ("c", "src/lib/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("d", "src/lib/deep/er/y.py", None), ("e", "src/lib/z.py", "text\nLicensed under CC BY-NC 4.0.\nmore"),
        ("f", None, ""), ("g", "top.txt", "a driver's license is not a grant of rights to anyone"),
        ("h", "LICENSE", "Released under the MIT License.")], "id string, path string, text string")
    found = {r["id"]: (r["license"], r["license_path"]) for r in licenses.scan_licenses(files, "id").collect()}
    assert found == {
        "a": ("MIT", "LICENSE"), "b": ("MIT", "LICENSE"), "c": ("GPL-3.0", "src/lib/COPYING"),
        "d": ("GPL-3.0", "src/lib/COPYING"), "e": ("CC-BY-NC-4.0", "src/lib/z.py"), "f": (None, None),
        "g": ("MIT", "LICENSE"), "h": ("MIT", "LICENSE")}
    assert licenses.scan_licenses(files.limit(0), "id").count() == 0


# Headers as they stand in source files and licence files, line breaks and comment marks included.
HEADERS = [
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("GPL-3.0", "/* SPDX-License-Identifier: GPL-3.0-or-later */"),
    (None, "# SPDX-License-Identifier: Zlib"),
    ("MIT", "This file is released under the MIT license"),
    ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2019 Someone\n"),
    ("GPL-3.0", "# This file is part of gauge.\n#\n# gauge is free software: you can redistribute it and/or modify\n"
                "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, "
                "either version 3 of the License, or\n# (at your option) any later version.\n#\n# It is distributed in the hope"),
    ("GPL-2.0", " * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
                "General Public License\n * as published by the Free Software Foundation; either version 2\n * of the License, "
                "or (at your option) any later version.\n"),
    ("GPL-3.0", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Preamble"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License version 3"),
    ("Apache-2.0", "Copyright 2020 Someone\n\nLicensed under the Apache License, Version 2.0 (the \"License\");\nyou may not "
                   "use this file except in compliance with the License.\nYou may obtain a copy of the License at"),
    ("Apache-2.0", "    Apache License\n    Version 2.0, January 2004\n    http://www.apache.org/licenses/\n"),
    ("BSD-3-Clause", "Copyright (c) 2011, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with "
                     "or without\nmodification, are permitted provided that the following conditions are met:\n\n3. Neither the name "
                     "of Someone nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis "
                     "software without specific prior written permission.\n"),
    ("BSD-2-Clause", "Copyright (c) 2011, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with "
                     "or without\nmodification, are permitted provided that the following conditions are met:\n"),
    ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
                "was not distributed */"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, "
            "provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Proprietary", "Copyright 2020 Someone. All rights reserved."),
    (None, "students of the university need a license to drive, said the mayor"),
    (None, ""),
]


@pytest.mark.parametrize("others", [0, 3000])
def test_usual_headers_are_known_in_corpora_of_any_size(spark, others):
    schema = "id long, path string, text string"
    filler = spark.range(others).select(F.col("id") + 100, F.concat(F.lit("o/"), "id"), F.concat(
        F.lit("this is the file of water level number "), "id",
        F.when(F.col("id") % 3 == 0, ". Released under the MIT License.").otherwise("")))
    files = spark.createDataFrame([(i, f"{i}/x.c", text) for i, (_, text) in enumerate(HEADERS)], schema).union(filler)
    found = {r["id"]: r["license"] for r in licenses.scan_licenses(files, "id").where("id < 100").collect()}
    assert found == {i: name for i, (name, _) in enumerate(HEADERS)}


def test_pipeline_takes_odd_rows_and_extra_columns(spark, tmp_path):
    import corpus_pipeline

    draw = random.Random(7)
    text = lambda: " ".join(draw.choice("river water level gauge flow rain snow melt station".split()) for _ in range(80))
    rows = [(i, text(), "en", "s1", 1, "x") for i in range(40)] + \
        [(100, None, None, None, None, None), (101, "", "en", "s2", 0, "y"), (102, "mail me: a@b.cd " + text(), "en", "s2", 9, "z")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, rows[5][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 100, 102} - {5}
    assert "<EMAIL>" in found[102]["text"] and found[102]["n_chars"] == len(found[102]["text"])
    assert found[102]["score"] == "z" and len({r["mix_position"] for r in found.values()}) == len(found)

    nothing = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, str(tmp_path))
    assert nothing.count() == 0
