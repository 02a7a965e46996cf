"""License notices inside documents.

Texts are compared by their word shingles. Overlapping windows, twice as long as
a notice and a notice apart, hold any notice as a whole. A window and a notice
that agree on one MinHash value are a candidate pair; each band is a single
value, so that a notice that fills a fifth of its window is still met with a
probability above 0.9999. A candidate counts when the window holds enough of
the notice's shingles.

A document without any shingle of any notice cannot agree on a MinHash value,
so only the others are cut into windows.

A notice too short for a shingle is looked up as a run of whole words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.expressions import let
from mobiflow.llm.tables import stored

SHINGLE_WORDS = 5
BANDS = 48

# Short notices and opening passages of common licenses.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("All rights reserved", "All rights reserved."),
)


def _words(text: Column) -> Column:
    """Words in lower case; punctuation does not count."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[^a-z0-9]+"), "")


def _spaced(words: Column) -> Column:
    """Words with a blank on either side, so that a run of them is found by its text."""
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _shingles(text: Column) -> Column:
    """Hashes of each run of ``SHINGLE_WORDS`` words."""
    return let(
        _words(text),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]),
        ),
    )


def _bands(shingles: str) -> Column:
    def smallest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(band))))

    return F.posexplode(F.array(*map(smallest, range(BANDS))))


def _short_notices(docs: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """Documents that hold a notice of fewer than ``SHINGLE_WORDS`` words, word for word."""
    short = (
        docs.sparkSession.createDataFrame(list(notices), "license string, text string")
        .select("license", _words(F.col("text")).alias("words"))
        .where(F.size("words").between(1, SHINGLE_WORDS - 1))
        .select("license", _spaced(F.col("words")).alias("run"))
        .collect()
    )

    def held(text: Column) -> Column:
        def place(run: str) -> Column:
            return F.size(F.split(F.substring_index(text, run, 1), " ")) - 1

        found = [F.when(text.contains(n.run), F.struct(F.lit(n.license).alias("license"), place(n.run).alias("at"))) for n in short]
        return F.array_compact(F.array(*found).cast("array<struct<license:string,at:int>>"))

    return docs.select("doc_id", F.explode(let(_spaced(_words(F.col("text"))), held)).alias("n")).select(
        "doc_id", "n.license", F.lit(1.0).alias("containment"), F.col("n.at").alias("first_word")
    )


def _long_notices(docs: DataFrame, notices: Sequence[tuple[str, str]], containment: float) -> DataFrame:
    """Windows that hold enough of a notice's shingles."""
    spark = docs.sparkSession
    templates = stored(
        spark.createDataFrame(list(notices), "license string, text string")
        .select("license", F.array_distinct(_shingles(F.col("text"))).alias("notice"))
        .where(F.size("notice") > 0)
        .withColumn("width", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice").cast("double")))).cast("int"))
        .withColumn("template", F.monotonically_increasing_id()),
        "notices",
    )
    rows = templates.select("notice", "width").collect()
    known = F.lit(sorted({x for r in rows for x in r["notice"]})).cast("array<long>")
    # Without any notice of this length no window is kept, whatever its width.
    widths = sorted({r["width"] for r in rows}) or [1]

    def cut(s: Column, width: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(s) - 1, F.lit(width)),
            lambda at: F.struct(F.lit(width).alias("width"), at.alias("at"), F.slice(s, at + 1, 2 * width).alias("shingles")),
        )

    def windows(s: Column) -> Column:
        some = F.filter(F.concat(*[cut(s, width) for width in widths]), lambda x: F.arrays_overlap(x["shingles"], known))
        return F.when(F.arrays_overlap(s, known), some)

    found = stored(docs.select("doc_id", F.explode(let(_shingles(F.col("text")), windows)).alias("w")).select("doc_id", "w.*"), "windows")
    numbered = stored(found.withColumn("window", F.monotonically_increasing_id()), "numbered")
    signed = numbered.select("window", "width", _bands("shingles").alias("band", "value"))
    signs = templates.select("template", "width", _bands("notice").alias("band", "value"))
    pairs = signed.join(F.broadcast(signs), ["width", "band", "value"]).select("window", "template").distinct()
    share = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
    return (
        pairs.join(numbered.drop("width"), "window").join(F.broadcast(templates.drop("width")), "template")
        .select("doc_id", "license", share.alias("containment"), F.col("at").alias("first_word"))
        .where(F.col("containment") >= containment)
    )


def find_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = 0.75) -> DataFrame:
    """License notices that documents hold, whole or nearly so.

    ``notices`` are pairs of a license name and a text; they are part of the
    query plan, so keep them to a few hundred. One of fewer than five words
    counts only where its words stand in a row. Takes
    ``doc_id`` and ``text`` and ignores other columns. Returns one row per
    document and license found: ``doc_id``, ``license``, ``containment`` (share
    of the notice's shingles found, at its best place) and ``first_word`` (the
    number of words before the first window that holds it, or before a short
    notice itself).

    Null and empty texts hold no license. Rows that repeat a doc_id, or that
    have none, are reported together.
    """
    found = _short_notices(docs, notices).union(_long_notices(docs, notices, containment))
    return found.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("first_word").alias("first_word")
    )
