"""Find licence notices in texts.

Texts and templates are cut into overlapping windows of word shingles. The
MinHash bands of each window are looked up among those of the templates, and
every template found is verified by the share of its shingles that stand
close to the window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Public licence notices, by SPDX identifier. Words in braces name the licence
#: or its version, and have to stand in the text exactly.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the {MIT License}.",
        "Licensed under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the {distribution. THIS SOFTWARE} IS PROVIDED BY",
        "Licensed under the {BSD 2-Clause} License.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission",
        "Licensed under the {BSD 3-Clause} License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above {copyright notice and this permission notice appear} in all copies.",
        "Licensed under the {ISC License}.", "Released under the {ISC License}.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
                "under the {Mozilla Public License, version 2.0}"],
    "EPL-1.0": ["under the terms of the {Eclipse Public License v1.0}", "under the {Eclipse Public License, version 1.0}"],
    "EPL-2.0": ["under the terms of the {Eclipse Public License 2.0}", "under the terms of the {Eclipse Public License v2.0}",
                "under the {Eclipse Public License, version 2.0}"],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}."],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
             "to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["under the {CC0 1.0} Universal", "{Creative Commons CC0 1.0} Universal",
                "has waived all copyright and related or neighboring rights to", "{Creative Commons Zero v1.0} Universal"],
}
for _id, _name, _versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
                              ("AGPL", "Affero General", ("3",))):
    for _version in _versions:
        NOTICES[f"{_id}-{_version if '.' in _version else _version + '.0'}"] = [
            f"Licensed under the {{GNU {_name} Public License}}, {{version {_version}}}.",
            f"under the {{GNU {_name} Public License v{_version}}}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_name} "
            f"Public License}} as published by the Free Software Foundation, either {{version {_version}}} of the License, or "
            "(at your option) any later version.",
        ]
for _id, _name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", "-NoDerivatives"),
                   ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES[f"CC-{_id}-{_version}"] = [f"Licensed under {{CC {_id} {_version}}}.",
                                           f"under a {{Creative Commons Attribution{_name} {_version}}}"]
#: A tag line names its licences itself, by any SPDX identifier.
TAG = r"(?i)(?<![\p{L}\p{N}_])SPDX-License-Identifier:"
TAGGED = r"^[^:]*:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
SHINGLE = 5
# Shingles in a window. Templates with fewer are looked up shingle by shingle.
WINDOW = 4
# One permutation of the hashes per band, each band one row: windows that
# share 4 of 5 shingles agree in some band with probability 1 - 0.2 ** 3.
PERMUTATIONS = (0, 0x3C6EF372FE94F82B, 0x510E527FADE682D1)


def _runs(values: Column, length: int) -> Column:
    """The run of ``length`` values at each position, null beyond the end."""
    return F.arrays_zip(*[F.slice(values, n + 1, F.greatest(F.size(values) - n, F.lit(0))).alias(f"v{n}")
                          for n in range(length)])


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))


def _tagged(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment, word) of the licences in SPDX tag lines."""
    # The space keeps a piece before a tag that begins the text.
    pieces = F.split(F.concat(F.lit(" "), "text"), f"(?={TAG})")
    length = lambda piece: F.size(F.filter(F.split(_plain(piece), " "), lambda word: word != ""))
    tags = (docs.where(F.col("text").rlike(TAG))
            .select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(F.transform(pieces, lambda piece: F.struct(
                F.regexp_extract(piece, TAGGED, 1).alias("named"), length(piece).alias("words")))).alias("n", "piece"))
            .select("doc_id", "body", "n", "piece.*").dropDuplicates(["doc_id", "body", "n"]))
    before = Window.partitionBy("doc_id", "body").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    placed = tags.withColumn("word", F.sum("words").over(before).cast("int")).where("n > 0")
    named = F.regexp_replace("named", r"[ \t]WITH[ \t]+[^ \t]+|[()]", " ")
    name = F.regexp_replace("name", r"(-only|-or-later|\+)?\.?$", "")
    return (placed.select("doc_id", "word", F.explode(F.split(named, r"[ \t]+(?:(?:AND|OR)[ \t]+)?")).alias("name"))
            .select("doc_id", name.alias("license"), F.lit(1.0).alias("containment"), "word")
            .where(~F.col("license").isin("", "NONE", "NOASSERTION")))


def _shingled(rows: DataFrame, text: str) -> DataFrame:
    """Adds shingles: hashes of five words each, in order. Words are letters
    and digits, in small letters; texts with fewer words have one shingle."""
    hashes = F.transform(_runs(F.col("words"), SHINGLE), lambda run: F.xxhash64(*[run[f"v{n}"] for n in range(SHINGLE)]))
    return (rows.withColumn("words", F.split(_plain(F.col(text)), " "))
            .withColumn("shingles", F.slice(hashes, F.lit(1), F.greatest(F.size("words") - SHINGLE + 1, F.lit(1)))))


def _bands(shingles: Column, permutation: int) -> Column:
    """The lowest permuted hash of the window at each position."""
    return F.transform(_runs(shingles, WINDOW), lambda run: F.least(
        *[run[f"v{n}"].bitwiseXOR(F.lit(permutation)) for n in range(WINDOW)]))


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, *, doc_id: str = "doc_id",
                  text: str = "text", containment: float = 0.8) -> DataFrame:
    """Licences that each text refers to.

    Returns per row of ``docs``: doc_id and licenses, an array of (license,
    containment, word) sorted by name: the best share of a notice's shingles
    found, and the word at which the window that found it begins. Notices
    below ``containment`` are left out, and so are those whose words in braces are
    missing; where several notices match, the one with most shingles counts.
    SPDX tag lines count as whole notices. Null and empty texts have none. Rows
    that share an id each get the licences of all of them. The notices are a
    small library that every task holds.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame([(name, n, body) for name, bodies in notices.items() for n, body in enumerate(bodies)],
                                   "license string, number int, notice string")
    templates = _shingled(listed, "notice").select("license", "shingles", F.transform(
        F.regexp_extract_all("notice", F.lit(r"\{([^}]*)\}"), F.lit(1)),
        lambda name: F.concat(F.lit(" "), _plain(name), F.lit(" "))).alias("names")).collect()
    wanted = spark.createDataFrame([(n, *found) for n, found in enumerate(templates)],
                                   "template int, license string, notice array<bigint>, names array<string>")
    short, long_ = wanted.where(F.size("notice") < WINDOW), wanted.where(F.size("notice") >= WINDOW)
    whole = F.slice("keys", 1, F.size("notice") - WINDOW + 1)
    keys = short.select("template", F.lit(-1).alias("band"), F.explode("notice").alias("value"))
    for band, permutation in enumerate(PERMUTATIONS):
        keys = keys.unionByName(long_.withColumn("keys", _bands(F.col("notice"), permutation))
                                .select("template", F.lit(band).alias("band"), F.explode(whole).alias("value")))
    known: dict[int, list[int]] = {}
    for row in keys.select("band", "value").distinct().collect():
        known.setdefault(row["band"], []).append(row["value"])

    values = {band: F.col("shingles") if band < 0 else _bands(F.col("shingles"), PERMUTATIONS[band]) for band in known}
    met = F.lit(False)
    for band, found in sorted(known.items()):
        met |= F.arrays_overlap(values[band], F.lit(sorted(found)))
    # Unlike a filter, explode_outer leaves the shingles to the step below,
    # which works them out once.
    rows = _shingled(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    suspects = (rows.select("doc_id", F.explode_outer(F.when(met, F.array(F.struct("shingles", "words")))).alias("found"))
                .where("found is not null").select("doc_id", "found.*"))
    windows = suspects.select("doc_id", "shingles", "words", F.explode(F.array(*[
        F.struct(F.lit(band).alias("band"), values[band].alias("values")) for band in sorted(known)])).alias("in"))
    placed = windows.select("doc_id", "shingles", "words", "in.band", F.posexplode("in.values").alias("word", "value"))
    length = F.size("notice")
    first = F.greatest(F.col("word") - length + 2, F.lit(1))
    near = F.slice("shingles", first, 2 * length + WINDOW)
    shared = F.size(F.array_intersect("notice", near))
    around = F.concat(F.lit(" "), F.array_join(F.slice("words", first, 2 * length + WINDOW + SHINGLE - 1), " "), F.lit(" "))
    share = shared / F.size(F.array_distinct("notice"))
    matches = (placed.join(F.broadcast(keys), ["band", "value"]).join(F.broadcast(wanted), "template")
               .where((share >= containment) & F.forall("names", lambda name: F.contains(around, name)))
               .groupBy("doc_id", F.xxhash64("shingles").alias("body"), "word")
               .agg(F.max(F.struct(shared.alias("shared"), share.alias("containment"), "license")).alias("most"))
               .select("doc_id", "most.license", "most.containment", "word")
               .unionByName(_tagged(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))))
               .groupBy("doc_id", "license").agg(F.max(F.struct("containment", -F.col("word"))).alias("best"))
               .groupBy(F.col("doc_id").alias("of")).agg(F.array_sort(F.collect_list(F.struct(
                   "license", "best.containment", (-F.col("best.col2")).alias("word")))).alias("licenses")))
    none = F.array().cast("array<struct<license:string,containment:double,word:int>>")
    return (docs.select(F.col(doc_id).alias("doc_id")).join(matches, F.col("doc_id") == F.col("of"), "left")
            .select("doc_id", F.coalesce("licenses", none).alias("licenses")))
