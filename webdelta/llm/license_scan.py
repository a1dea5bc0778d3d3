"""License notices in documents, by MinHash over text windows.

Templates and documents are cut into shingles of five words, letters and
digits only.  A document is read in overlapping windows sized to the template,
so that a notice lies whole in one window and makes up at least a quarter of
its shingles.  A window whose MinHash equals a template's in any of ``BANDS``
bands is a candidate: for a notice holding ``CONTAINMENT`` of the template
that fails with probability 0.75 ** 32, about one in ten thousand.  Candidates
are verified by the share of the template's shingles that the window holds.

A window can share a band with a template only if it holds the very shingle
that gave the template its minimum.  So windows are cut only around such
shingles; all others would compute signatures that match nothing.

Licenses of one family differ in a few words, such as the version.  So a notice
must also hold something of what sets its template apart from each similar one;
a text under another version, known or not, is not taken for it.

Only DataFrame functions are used.  Null and empty texts match nothing,
repeated rows give repeated matches only once per id, and templates under five
words are refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webdelta.llm.storage import written

SHINGLE_WORDS = 5
BANDS = 32
CONTAINMENT = 0.8

GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
)

# Notices by which texts state their license, under the license's usual short name.
NOTICES = {
    "MIT-line": "Released under the MIT License.",
    "Apache-2.0-line": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-line": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0-line": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version."),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means."),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions"),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work"),
    "CC0-1.0-line": "Licensed under CC0 1.0 Universal.",
} | {
    f"{name}-or-later": (
        f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {title} "
        f"as published by the Free Software Foundation; either version {version} of the License, or (at your option) "
        "any later version.")
    for name, title, version in GNU_LICENSES if name != "GPL-3.0"
} | {
    f"{name}-only": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        f"{title} version {version} as published by the Free Software Foundation.")
    for name, title, version in GNU_LICENSES
} | {
    f"{name}-line": f"This work is licensed under the GNU {title}, version {version}."
    for name, title, version in GNU_LICENSES if name != "GPL-3.0"
} | {
    f"CC-{terms}-4.0-line": f"Licensed under CC {terms} 4.0."
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND")
} | {
    f"CC-{terms}-4.0": f"This work is licensed under a Creative Commons {title} 4.0 International License."
    for terms, title in (
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}


def _with_shingles(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``shingles``, the hashes of each run of five words; none in a text with fewer."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    hashed = df.withColumn("words", F.transform(words, lambda w: F.xxhash64(w))).drop(text)
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0)))
    return hashed.withColumn("shingles", F.transform(
        starts, lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)]))).drop("words")


def _minimum(shingles: Column, band: int) -> Column:
    """The band's least (hash, shingle) over a set of shingles."""
    return F.array_min(F.transform(shingles, lambda s: F.struct(F.xxhash64(s, F.lit(band)).alias("least"), s.alias("shingle"))))


def notice_templates(spark: SparkSession, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Templates as (license, size, n, shingles, minima, apart).

    ``size`` is the power of two not below ``n``.  ``apart`` has, for each
    template that shares more than half of the shingles, those it lacks.
    """
    rows = written(reduce(DataFrame.unionAll, [
        spark.range(1).select(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, text in notices.items()]).coalesce(1), "license-notices")
    shingled = _with_shingles(rows, "text").withColumn("shingles", F.array_distinct("shingles"))
    templates = written(shingled.select(
        "license", F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int").alias("size"),
        F.size("shingles").alias("n"), "shingles",
        F.array(*[_minimum(F.col("shingles"), band) for band in range(BANDS)]).alias("minima")), "license-templates")
    apart = F.array_except("shingles", "other")
    pairs = templates.select("license", "n", "shingles").crossJoin(templates.select(F.col("shingles").alias("other")))
    similar = pairs.select("license", "n", apart.alias("apart")).where("size(apart) > 0 and 2 * size(apart) < n")
    return written(
        templates.join(similar.groupBy("license").agg(F.collect_set("apart").alias("apart")), "license", "left")
        .withColumn("apart", F.coalesce("apart", F.array().cast("array<array<bigint>>"))).coalesce(1), "license-differences")


def _windows(size: int, pivots: list[int]) -> Column:
    """Windows for templates of up to ``size`` shingles that hold one of the ``pivots``."""
    step = max(1, size // 2)
    length = size + step - 1
    wanted = F.array(*[F.lit(p) for p in pivots])
    # The few pivots that the text holds are found once, as the only element of an array.
    places = F.flatten(F.transform(F.array(F.array_intersect("shingles", wanted)), lambda held: F.filter(
        F.transform("shingles", lambda s, i: F.when(F.array_contains(held, s), i)), lambda i: i.isNotNull())))
    first = lambda i: F.greatest(F.lit(0), F.floor((i - length) / step) + 1).cast("int")
    numbers = F.array_distinct(F.flatten(F.transform(
        places, lambda i: F.sequence(first(i), F.floor(i / step).cast("int")))))
    return F.transform(numbers, lambda j: F.struct(
        F.lit(size).alias("size"), (j * step).alias("first_word"),
        F.slice("shingles", j * step + 1, F.lit(length)).alias("shingles")))


def license_matches(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and license found: doc_id, license, containment and first_word.

    ``first_word`` is the place, counted in words, of the window with the best
    match.  The templates are a parameter, small enough to go into the plan.
    """
    templates = notice_templates(docs.sparkSession, notices)
    known = templates.select("license", "size", F.col("minima.shingle").alias("pivots")).collect()
    if any(not row["pivots"][0] for row in known):
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    pivots: dict[int, set[int]] = {}
    for row in known:
        pivots.setdefault(row["size"], set()).update(row["pivots"])
    every = F.array(*[F.lit(p) for p in sorted(set().union(*pivots.values()))])
    cut = F.concat(*[_windows(size, sorted(own)) for size, own in sorted(pivots.items())])
    windows = _with_shingles(docs.select("doc_id", "text"), "text").select(
        "doc_id", F.explode(F.when(F.arrays_overlap("shingles", every), cut)).alias("window")).select("doc_id", "window.*")
    banded = windows.select("*", F.posexplode(F.array(
        *[_minimum(F.col("shingles"), band)["least"] for band in range(BANDS)])).alias("band", "least"))
    template_bands = templates.select(
        "license", "size", "n", "apart", F.col("shingles").alias("template"), F.posexplode("minima.least").alias("band", "least"))
    held = F.size(F.array_intersect("shingles", "template")) / F.col("n")
    best = F.max(F.struct(F.col("containment"), (-F.col("first_word")).alias("back")))
    return (banded.join(template_bands, ["size", "band", "least"]).withColumn("containment", held)
            .where((F.col("containment") >= containment)
                   & F.forall("apart", lambda own: F.arrays_overlap("shingles", own)))
            .groupBy("doc_id", "license").agg(best.alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word")))
