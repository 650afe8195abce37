"""Licence notices in texts: MinHash bands over overlapping windows, then exact containment.

A window covers 16 positions and begins every 8; each of 24 bands is the smallest hash of the
window's shingles under one seed. Shingles that are in no notice are left out from the start:
they cannot match, and without them a window resembles its notice more. A notice with a
quarter of a window's shingles is found with a probability of 0.999, one with half of them
misses once in ten million times. All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docrecon.llm.storage import saved

SHINGLE_WORDS = 3
STRIDE = 8
BANDS = 24
CONTAINMENT = 0.8

FREE = "is free software: you can redistribute it and/or modify it under the terms of the"
PUBLISHED = "as published by the Free Software Foundation"

# Public licence notices, as authors put them into their works, in one or more wordings. A short wording
# has so few words that another version misses it; long ones of related licences begin alike.
NOTICES = {
    "MIT": ["Released under the MIT License.", "under the MIT License", "terms of the MIT License"],
    "MIT text": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files, to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "under the Apache License 2.0",
                   "under the Apache 2.0 License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "GNU General Public License version 2", "GNU General Public License v2", "GNU GPL v2", "under the GPLv2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "GNU General Public License version 3", "GNU General Public License v3", "GNU GPL v3", "under the GPLv3"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "Lesser General Public License version 2.1", "GNU LGPL v2.1", "under the LGPLv2.1"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "Lesser General Public License version 3", "GNU LGPL v3", "under the LGPLv3"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "Affero General Public License version 3", "GNU AGPL v3", "under the AGPLv3"],
    "GPL text": [f"This program {FREE} GNU General Public License {PUBLISHED}"],
    "LGPL text": [f"This program {FREE} GNU Lesser General Public License {PUBLISHED}"],
    "AGPL text": [f"This program {FREE} GNU Affero General Public License {PUBLISHED}"],
    "BSD text": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met"],
    "BSD-2-Clause": ["under the BSD 2-Clause License", "under the 2-Clause BSD License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License", "under the 3-Clause BSD License"],
    "ISC": ["under the ISC License", "terms of the ISC License"],
    "ISC text": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License 2.0", "Mozilla Public License version 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v 2.0", "Eclipse Public License version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
} | {
    f"CC-{short}-4.0": [f"Licensed under CC {short} 4.0.", f"under CC {short} 4.0",
                        f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
}
for _license, _wordings in NOTICES.items():
    if not _license.endswith("text"):
        _wordings.append(f"SPDX-License-Identifier: {_license}")


def shingles(text: Column) -> Column:
    """``at`` and ``gram`` (a hash) of every run of three words; a word is a run of letters a to z
    and digits, in lower case. Null for a null text."""

    def hashed(words: Column) -> Column:
        return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
            lambda i: F.struct(i.alias("at"), F.xxhash64(*(words[i + k] for k in range(SHINGLE_WORDS))).alias("gram"))))

    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")
    # Inside the outer transform the words are a variable, split once per text.
    return F.transform(F.array(words), hashed)[0]


def window_bands(hits: DataFrame, *keys: str) -> DataFrame:
    """The smallest hash in each ``band`` for every ``window`` that has a shingle."""
    last = F.floor(F.col("at") / STRIDE)
    windows = (hits.select(*keys, "gram", F.explode(F.array(last - 1, last)).alias("window"))
               .groupBy(*keys, "window").agg(F.collect_set("gram").alias("grams")))
    bands = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.array_min(
        F.transform("grams", lambda gram: F.xxhash64(gram, band))))
    return windows.select(*keys, "window", F.posexplode(bands).alias("band", "smallest"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  notices: Mapping[str, Sequence[str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and licence whose notice is in it: the key, ``license``, ``containment`` (share of
    the notice's shingles found in one place, at least ``containment``) and ``position`` (number
    of words before the first such place). Of notices that begin at the same word, such as those of
    two versions, only the best fit counts.

    Documents without a notice, null and very short texts give no row; rows that repeat a key
    count as one document. Notices need three words or more. Other columns are not read.
    """
    templates = (docs.sparkSession.createDataFrame(
        [(i, *named) for i, named in enumerate((name, text) for name, texts in notices.items() for text in texts)],
        "notice int, license string, wording string").select("notice", "license", F.inline(shingles(F.col("wording")))))
    known = sorted({r.gram for r in templates.collect()})
    found = F.filter(shingles(F.col(text)), lambda s: s["gram"].isin(known))
    hits = saved(docs.select(F.col(key).alias("id"), F.inline(found)), "notice_shingles")

    # The notices are a fixed list, so their bands and shingles fit in every task.
    wanted = window_bands(templates, "notice").select("notice", "band", "smallest").distinct()
    matches = (window_bands(hits, "id").join(F.broadcast(wanted), ["band", "smallest"])
               .select("id", "notice", "window").distinct())

    sizes = templates.groupBy("notice").agg(F.first("license").alias("license"), F.count_distinct("gram").alias("size"))
    reach = F.ceil(F.col("size") / STRIDE)
    around = (matches.join(F.broadcast(sizes), "notice")
              .select("*", F.explode(F.sequence(F.col("window") - reach, F.col("window") + 1 + reach)).alias("part")))
    near = hits.select("id", "at", "gram", F.floor(F.col("at") / STRIDE).alias("part"))
    return (around.join(near, ["id", "part"])
            .join(F.broadcast(templates.select("notice", "gram").distinct()), ["notice", "gram"])
            .groupBy("id", "notice", "license", "window", "size")
            .agg(F.count_distinct("gram").alias("shared"), F.min("at").alias("at"))
            .withColumn("share", F.col("shared") / F.col("size")).where(F.col("share") >= containment)
            .withColumn("best", F.max("share").over(Window.partitionBy("id", "at"))).where("share = best")
            .groupBy("id", "license").agg(F.max("share").alias("containment"), F.min("at").alias("position"))
            .select(F.col("id").alias(key), "license", "containment", "position"))
