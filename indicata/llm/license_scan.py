"""Find licence notices in documents.

Overlapping windows of words meet the notices through MinHash: under each of
``ORDERS`` random orders, a window and a notice with half their word sequences in
common have the same minimum every second time, so that one of the orders brings
them together in all but one of 65,000 cases; at the lowest share that still
counts, a window misses its notice once in some 7,700 cases. Whether the notice is
really there is then decided by the exact share of its word sequences that the
window holds, among them those that name the version. SPDX tags hold the licence's
identifier itself and are read as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
ORDERS = 16
MIN_CONTAINMENT = 0.75


def _gnu_header(name: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"
    )


def _gnu_notices(name: str, version: str, issued: str) -> tuple[str, ...]:
    return (
        f"{name} Version {version}, {issued}",
        f"licensed under the {name}, version {version}",
        f"licensed under the {name} v{version}",
        f"under the terms of the {name} version {version} as published by the Free Software Foundation",
        _gnu_header(name, version),
        _gnu_header(name, version, "library"),
    )


def _creative_commons(short: str, full: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {short} 4.0",
        f"licensed under a Creative Commons {full} 4.0 International License",
        f"licensed under the Creative Commons {full} 4.0 International License",
    )


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""

# Customary notices, titles, file headers and grants by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu_notices("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (
        "licensed under the BSD 2-Clause License",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "licensed under the BSD 3-Clause License",
        _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. " + _BSD_DISCLAIMER,
    ),
    "BSL-1.0": (
        "Boost Software License - Version 1.0 - August 17th, 2003",
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to",
        "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law",
        "dedicated to the public domain under CC0 1.0",
    ),
    "GPL-2.0": _gnu_notices("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu_notices("GNU General Public License", "3", "29 June 2007"),
    "ISC": (
        "licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_notices("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu_notices("GNU Lesser General Public License", "3", "29 June 2007"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0 1. Definitions",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a "
        "compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
}
# A version number among words: v3, 2.0 or version 3, but not the number of a clause.
_VERSION = r"(^| )(v[0-9]|[0-9]+[.][0-9]|(version|v) [0-9])"
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]+)"
_MARKS = "\"'()[]{}<>*#/;:,"


def _words(text: Column) -> Column:
    """Words without quotes, brackets and the marks of comments and lists."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), _MARKS, " " * len(_MARKS))
    return F.array_remove(F.split(F.regexp_replace(plain, r"\.(?=\s|$)", ""), r"\s+"), "")


def _shingles(words: Column) -> Column:
    def of(w: Column) -> Column:
        last = F.greatest(F.size(w) - (SHINGLE - 1), F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))

    return F.flatten(F.transform(F.array(words), of))


def _version_shingles(words: Column) -> Column:
    """Those of a notice's sequences that name the licence's version."""
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1))), lambda i: F.slice(words, i, SHINGLE))
    return F.transform(F.filter(parts, lambda part: F.concat_ws(" ", part).rlike(_VERSION)), lambda part: F.xxhash64(part))


def _minima(shingles: str) -> Column:
    def lowest(order: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(order))))

    return F.array(*map(lowest, range(ORDERS)))


def _with_rivals(listed: list) -> list[tuple]:
    """(notice, license, expected, size, own, wider) for each notice. ``own``
    holds what names its version and what sets it apart from each similar notice
    of another licence, ``wider`` the notices of other licences that hold all of it."""
    out = []
    for k, row in enumerate(listed):
        expected, own, wider = set(row["expected"]), [row["versions"]] if row["versions"] else [], []
        for n, other in enumerate(listed):
            rest = expected - set(other["expected"])
            if other["license"] == row["license"] or 2 * len(rest) > len(expected):
                continue
            if rest:
                own.append(sorted(rest))
            else:
                wider.append(n)
        out.append((k, row["license"], row["expected"], len(row["expected"]), own, wider))
    return out


def find_notices(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: dict[str, str | tuple[str, ...]] | None = None,
) -> DataFrame:
    """(doc_id, license, n_places, containment) for each licence with a notice in
    a document; of several notices of a licence, the figures are the highest.
    Null and empty texts hold none; rows with the same id are one document.

    A notice must also hold half of what names its version, and of what sets it
    apart from similar ones of other licences. An SPDX tag counts as a notice held in
    full, also one of a licence that ``notices`` lacks; "-only" and "-or-later" are
    left off its identifier. One that is wholly part of another licence's counts only in
    documents without that other."""
    spark = documents.sparkSession
    pairs = [(name, text) for name, texts in (notices or NOTICES).items() for text in ([texts] if isinstance(texts, str) else texts)]
    given = spark.createDataFrame(pairs, "license string, notice string")
    words = given.select("license", _words(F.col("notice")).alias("words"))
    listed = words.select("license", _shingles(F.col("words")).alias("expected"), _version_shingles(F.col("words")).alias("versions")).collect()
    kind = "notice int, license string, expected array<bigint>, size int, own array<array<bigint>>, wider array<int>"
    known = spark.createDataFrame(_with_rivals(listed), kind).checkpoint()
    every = F.array(*[F.lit(s) for s in sorted({s for row in listed for s in row["expected"]})])
    rows = documents.select(
        documents[f"`{id_col}`"].alias("doc_id"), _shingles(_words(documents[f"`{text_col}`"])).alias("shingles")
    )
    # A document can only hold a notice if it has enough of its sequences anywhere.
    some = rows.where(F.arrays_overlap("shingles", every)).withColumn("shared", F.array_intersect("shingles", every))
    share = F.size(F.array_intersect("shared", "expected")) / F.size(F.array_distinct("expected"))
    near = (
        some.checkpoint()
        .join(F.broadcast(known.select("expected", "size")), share >= MIN_CONTAINMENT)
        .select("doc_id", "shingles", "shared", "size")
        .distinct()
    )
    starts = F.sequence(F.lit(1), F.size("shingles"), F.greatest(F.floor(F.col("size") / 2), F.lit(1)).cast("int"))
    windows = near.select("doc_id", "shingles", "shared", "size", F.explode(starts).alias("at"))
    part = F.slice("shingles", F.col("at"), F.ceil(F.col("size") * 1.5).cast("int"))
    windows = windows.select("doc_id", "shared", "size", "at", part.alias("window")).where(F.arrays_overlap("window", "shared"))
    windows = windows.select("doc_id", "size", "at", "window", F.posexplode(_minima("window")).alias("order", "minimum"))
    bands = known.select("*", F.posexplode(_minima("expected")).alias("order", "minimum"))
    share = F.size(F.array_intersect("window", "expected")) / F.size(F.array_distinct("expected"))
    apart = F.forall("own", lambda rest: F.size(F.array_intersect("window", rest)) * 2 >= F.size(rest))
    found = (
        windows.join(F.broadcast(bands), ["size", "order", "minimum"])
        .withColumn("containment", share)
        .where((F.col("containment") >= MIN_CONTAINMENT) & apart)
        .groupBy("doc_id", "license", "notice", "wider")
        .agg(F.count_distinct("at").alias("n_places"), F.max("containment").alias("containment"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", "notice", "wider", "n_places", "containment")).alias("all"))
        .select("doc_id", F.explode("all").alias("one"), F.col("all.notice").alias("present"))
        .where(~F.arrays_overlap("one.wider", "present"))
        .groupBy("doc_id", F.col("one.license").alias("license"))
        .agg(F.max("one.n_places").alias("n_places"), F.max("one.containment").alias("containment"))
    )
    tagged = _tagged(documents.select(documents[f"`{id_col}`"].alias("doc_id"), documents[f"`{text_col}`"].alias("text")))
    return (
        found.unionByName(tagged)
        .groupBy("doc_id", "license")
        .agg(F.max("n_places").alias("n_places"), F.max("containment").alias("containment"))
    )


def _tagged(rows: DataFrame) -> DataFrame:
    """The licences that SPDX tags name, each once for every tag."""
    tags = rows.where(F.col("text").contains("SPDX-License-Identifier")).select(
        "doc_id", F.explode(F.regexp_extract_all("text", F.lit(_TAG), 1)).alias("tag")
    )
    # An exception follows WITH; what comes after the expression is no part of it.
    plain = F.regexp_replace("tag", r" WITH [^ ()]+", "")
    expression = F.regexp_extract(plain, r"^[( ]*[A-Za-z0-9.+-]+[) ]*(?:(?:AND|OR)[( ]+[A-Za-z0-9.+-]+[) ]*)*", 0)
    names = F.array_distinct(F.regexp_extract_all(expression, F.lit(r"([A-Za-z0-9.+-]+)"), 1))
    name = F.regexp_replace("name", r"(-only|-or-later|\+|[.])$", "")
    named = tags.select("doc_id", F.explode(names).alias("name")).where("name NOT IN ('AND', 'OR')")
    return named.groupBy("doc_id", name.alias("license")).agg(F.count(F.lit(1)).alias("n_places"), F.lit(1.0).alias("containment"))
