"""Licences of files, from their own text or from the nearest licence file above them.

Sentences that speak of licensing are compared with known notices as sparse
TF-IDF vectors; the notice with the highest cosine names the licence.  A file
without a notice of its own inherits from the licence file in its directory
or in the nearest directory above.

Everything is a DataFrame operation.  Notices repeat from file to file, so
each distinct sentence is compared once, and each distinct directory looks
for its licence once.  Only the notices below, a fixed small table, are
joined to everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.mixing import beside
from wattgrid.session import materialize

# Notices by SPDX licence identifier: the usual short statements and the opening of the grants.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0."),
    ("EPL-2.0", "SPDX-License-Identifier: EPL-2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # The titles of whole licence files.
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this "
                "work and dedicated it to the public domain."),
)
# A sentence is worth comparing if it has one of these.
CUES = ("licen", "spdx-", "permission", "redistribut", "free software", "public domain")
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying)([._-][^/]*)?$"
MIN_COSINE = 0.6
# A sentence that says which licence does not hold.
DENIAL = r"\b(?:not|never|no\W+longer)\W+(?:\w+\W+)?(?:released|licen[sc]ed|distributed|available|covered)\b"
BSD_OPENING = r"redistribution\W+and\W+use"
BSD_THIRD_CLAUSE = r"endorse\W+or\W+promote"
# Older GNU notices have a semicolon before their version, which belongs to the same sentence.
_SENTENCE_END = r"(?<=[.!?:;])[\s*#/%&$]*\s+(?![\s*#/%&$]*either\s+version)|\n\s*\n"
_TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def _has_cue(text: Column) -> Column:
    found = F.lit(False)
    for cue in CUES:
        found = found | F.contains(text, F.lit(cue))
    return found


def notices_of(files: DataFrame) -> DataFrame:
    """(file, sentence) of each distinct sentence or line of a file that may be a notice, in lower case."""
    parts = F.concat(F.split("text", _SENTENCE_END), F.split("text", "\n"))
    sentences = F.filter(parts, lambda s: _has_cue(F.lower(s)) & ~F.lower(s).rlike(DENIAL))
    return (files.where(_has_cue(F.lower("text")))
            .select("file", F.explode(F.array_distinct(F.transform(sentences, lambda s: F.lower(F.trim(s))))))
            .withColumnRenamed("col", "sentence"))


def weighted_terms(texts: DataFrame) -> DataFrame:
    """(key, term, weight, norm): TF-IDF weights of each text, and the length of its vector."""
    terms = (texts.select("key", F.explode(F.regexp_extract_all("sentence", F.lit(_TERM), F.lit(0))).alias("term"))
             .groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf")))
    total = texts.count()
    rarity = terms.groupBy("term").agg((F.log(F.lit(total + 1.0) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    weights = terms.join(rarity, "term").select("key", "term", (F.col("tf") * F.col("idf")).alias("weight"))
    norms = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weights.join(norms, "key")


def exact_license(license: Column, sentence: Column) -> Column:
    """The GNU or Creative Commons licence that the sentence itself names, since their notices are nearly alike.

    They differ in name, version and "or later", and in the conditions.
    """
    family = (F.when(F.contains(sentence, F.lit("affero")) | F.contains(sentence, F.lit("agpl")), "AGPL")
              .when(sentence.rlike(r"lesser|lgpl|library\W+general"), "LGPL").otherwise("GPL"))
    version = F.regexp_extract(sentence, r"(?:version|gpl|\bv)\W*([0-9]+(?:\.[0-9]+)?)", 1)
    full = F.when(F.contains(version, F.lit(".")), version).otherwise(F.concat(version, F.lit(".0")))
    later = F.when(sentence.rlike(r"any\W+later|or[\s-]+(?:later|newer)"), "-or-later").otherwise("-only")
    named = F.concat(family, F.when(version != "", F.concat(F.lit("-"), full, later)).otherwise(
        F.regexp_replace(license, "^[A-Z]+", "")))
    conditions = [F.when(sentence.rlike(pattern), F.lit(mark)).otherwise(F.lit("")) for mark, pattern in (
        ("-NC", r"non-?commercial|\bnc\b"), ("-SA", r"share-?alike|\bsa\b"), ("-ND", r"no-?deriv|\bnd\b"))]
    edition = F.regexp_extract(sentence, r"\b([1-4]\.[05])\b", 1)
    commons = F.concat(F.lit("CC-BY"), *conditions, F.lit("-"), F.when(edition != "", edition).otherwise(F.lit("4.0")))
    return F.when(license.rlike("^[AL]?GPL-"), named).when(license.startswith("CC-BY"), commons).otherwise(license)


def match_notices(sentences: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(sentence, license, cosine) of each distinct sentence that resembles a known notice."""
    spark = sentences.sparkSession
    known = spark.createDataFrame([(f"notice {k}", name, text.lower()) for k, (name, text) in enumerate(NOTICES)],
                                  "key string, license string, sentence string")
    own = sentences.select(F.concat(F.lit("text "), "sentence").alias("key"), "sentence")
    weights = materialize(weighted_terms(own.unionByName(known.select("key", "sentence"))))
    is_notice = F.col("key").startswith("notice ")
    notices = weights.where(is_notice).join(known.select("key", "license"), "key").select(
        F.col("key").alias("notice"), "license", "term", F.col("weight").alias("w"), F.col("norm").alias("n"))
    cosine = F.sum(F.col("weight") * F.col("w")) / (F.max("norm") * F.max("n"))
    return (weights.where(~is_notice).join(F.broadcast(notices), "term")
            .groupBy("key", "notice", "license").agg(cosine.alias("cosine"))
            .where(F.col("cosine") >= min_cosine)
            .groupBy(F.expr("substring(key, 6)").alias("sentence"))
            .agg(F.max(F.struct("cosine", "license")).alias("best"))
            .select("sentence", exact_license(F.col("best.license"), F.col("sentence")).alias("license"), "best.cosine"))


def directory(path: Column) -> Column:
    """The part before the last slash; the root is empty."""
    return F.regexp_replace(path, r"(^|/)[^/]*$", "")


def inherited(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """(dir, inherited, license_dir) for each distinct ``dir`` from the nearest of the ``licensed`` ones above it."""
    parts = F.split("dir", "/")
    above = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    steps = directories.distinct().select("dir", F.explode(F.array_distinct(above)).alias("license_dir"))
    nearest = F.max(F.struct(F.length("license_dir").alias("depth"), "license_dir", "license"))
    return (steps.join(licensed, "license_dir").groupBy("dir").agg(nearest.alias("near"))
            .select("dir", F.col("near.license").alias("inherited"), "near.license_dir"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """``files`` (path, text and further columns) with ``license``, ``cosine`` and ``license_dir``.

    ``license`` is null if neither the file nor a directory above it has one;
    ``cosine`` is null for inherited licences and ``license_dir`` for own
    ones.  If a file has several notices, or a directory several licence
    files, the closest match counts, then the last name in order.  A null text
    has no notice, a null path no directory; repeated rows are kept; an empty
    table gives an empty result.
    """
    files = files.drop("license", "cosine", "license_dir")
    keyed = files.select(F.struct("*").alias("row"), F.xxhash64("path", "text").alias("file"),
                         directory(F.col("path")).alias("dir"))
    found = materialize(notices_of(keyed.select("file", "row.text")).distinct())
    matches = match_notices(found.select("sentence").distinct())
    best = found.join(matches, "sentence").groupBy("file").agg(
        F.max(F.struct("cosine", "license", F.col("sentence").rlike(BSD_OPENING).alias("opening"))).alias("best"))
    # Both BSD licences open alike; the one of three clauses also forbids to advertise with the authors' names.
    third = found.where(F.col("sentence").rlike(BSD_THIRD_CLAUSE)).select("file", F.lit(True).alias("third")).distinct()
    own = materialize(best.join(third, "file", "left").select(
        "file", F.when(F.col("best.opening") & F.col("third") & (F.col("best.license") == "BSD-2-Clause"), "BSD-3-Clause")
        .otherwise(F.col("best.license")).alias("license"), "best.cosine"))
    narrow = materialize(keyed.select("file", "row.path", "dir"))
    named = beside(narrow.where(F.col("path").rlike(LICENSE_FILE)), own, ["file"]).where(F.col("license").isNotNull())
    licensed = named.groupBy(F.col("dir").alias("license_dir")).agg(
        F.max(F.struct("cosine", "license"))["license"].alias("license"))
    above = materialize(inherited(narrow.where(F.col("dir").isNotNull()).select("dir"), licensed))
    both = beside(beside(keyed, own, ["file"]), above, ["dir"])
    has_own = F.col("license").isNotNull()
    return both.select(
        "row.*", F.coalesce("license", "inherited").alias("license"), "cosine",
        F.when(~has_own, F.col("license_dir")).alias("license_dir"))
