"""License notices in documents.

Notices are found by five-word shingles of their letters and digits, so case, punctuation and
line breaks do not matter. A notice counts as present where at least ``CONTAINED`` of its
shingles occur close together.

1. Every document's shingles are joined with those of the templates; others cannot contribute.
2. They are put into overlapping windows, twice as long as the longest template of a size
   class and stepping by half, so that some window holds each whole notice.
3. A window and a template are compared where one of ``BANDS`` MinHash values agrees. A window
   has at most four times the shingles of the smallest template of its class, so a contained
   notice has a Jaccard similarity of at least 0.18 and is missed once in 14,000 cases at worst.
4. The shingles themselves then decide whether the window holds the notice.
5. A document's shingles of such a template are split into places: a new one begins where the
   template starts over, or after a gap as long as a window. Where templates claim the same
   words, as the headers of the GNU licenses do, the one that accounts for most of them holds.

The join of step 1 loses nothing that the bands could retrieve: a MinHash value of a template can
only agree with that of a window through a shingle that both have.

A missing or short text holds no notice. Repeated rows share their findings. Templates of fewer
than five words are ignored. Empty tables give an empty result. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.llm.columns import stored

BANDS = 48
CONTAINED = 0.75
# Words of a document within which places are compared.
BLOCK = 256

# How both BSD licenses begin, and the two conditions that they share.
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_CONDITIONS = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")

#: Customary wording of short notices, by SPDX expression.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

_GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} Public License "
        "as published by the Free Software Foundation, either version {3} of the License, or (at your option) any later version.")

#: License texts, file headers and further short forms, by SPDX identifier.
TEXTS = [
    ("BSD-2-Clause", _BSD + _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD + _BSD_CONDITIONS +
     " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
     "derived from this software without specific prior written permission."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0-or-later", _GNU.format("program", ";", "General", "2")),
    ("GPL-3.0-or-later", _GNU.format("program", ":", "General", "3")),
    ("LGPL-2.1-or-later", _GNU.format("library", ";", "Lesser General", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("library", ":", "Lesser General", "3")),
    ("AGPL-3.0-or-later", _GNU.format("program", ":", "Affero General", "3")),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def notices(spark: SparkSession) -> DataFrame:
    """The notices and texts of this module as templates."""
    return spark.createDataFrame(NOTICES + TEXTS, "license string, text string")


def _shingles(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the array ``shingles`` in place of ``text``."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    starts = F.when(F.size("words") >= 5, F.sequence(F.lit(0), F.size("words") - 5))
    # Five lookups by position: slice() would copy the whole array each time.
    return (df.withColumn("words", words)
            .withColumn("shingles", F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(5)))))
            .drop("words", text))


def _signature(shingles: str) -> F.Column:
    """MinHash values, one for each band."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)),
                       lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(band, s))))


def find_notices(docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, license, contained, first_word``: every place where a document holds a notice."""
    known = (stored(_shingles(templates.select("license", "text").withColumn("template", F.xxhash64("license", "text")), "text"),
                    "license-shingles").where("shingles IS NOT NULL").dropDuplicates(["template"])
             .withColumn("in_order", F.col("shingles")).withColumn("shingles", F.array_distinct("shingles"))
             .withColumn("class", F.floor(F.log2(F.size("shingles"))).cast("int")))
    known = stored(known.withColumn("signature", _signature("shingles")), "license-templates")

    # Rows with equal id and text hold the same notices.
    own = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("document"), F.col(text).alias("text"))
    vocabulary = known.select("class", F.explode("shingles").alias("shingle")).distinct()
    # The outer form keeps Spark from testing for empty arrays first, which would compute them again and again.
    matched = (_shingles(own, "text").select("document", F.posexplode_outer("shingles").alias("position", "shingle"))
               .join(vocabulary, "shingle"))
    matched = stored(matched, "license-words")
    step = F.expr("shiftleft(2, class)")
    at = F.floor(F.col("position") / step)
    windows = (matched.withColumn("window", F.explode(F.array(at - 1, at)))
               .groupBy("document", "class", "window")
               .agg(F.collect_set("shingle").alias("found"), F.min("position").alias("first_word")))
    windows = stored(windows, "license-windows")

    def bands(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode("signature").alias("band", "value")).drop("signature")

    retrieved = (bands(windows.withColumn("signature", _signature("found")))
                 .join(bands(known), ["class", "band", "value"])
                 .where(F.size(F.array_intersect("found", "shingles")) >= CONTAINED * F.size("shingles"))
                 .select("document", "template").distinct())
    return _places(matched, retrieved, known)


def _places(matched: DataFrame, retrieved: DataFrame, known: DataFrame) -> DataFrame:
    """Every place of the retrieved templates in their documents."""
    offsets = (known.select("license", "template", "class", F.size("shingles").alias("size"), F.posexplode("in_order").alias("offset", "shingle"))
               .groupBy("license", "template", "class", "size", "shingle")
               # A shingle that a template repeats does not tell where in it a word stands.
               .agg(F.when(F.count("*") == 1, F.min("offset")).alias("offset")))
    hits = matched.join(retrieved, "document").join(offsets, ["template", "class", "shingle"])
    order = Window.partitionBy("document", "template").orderBy("position")
    before = F.last("offset", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # Of two places with CONTAINED of the shingles each, one ends and the next begins at least this far apart.
    starts_over = before - F.col("offset") >= F.greatest((2 * CONTAINED - 1) * F.col("size") - 1, F.lit(0))
    far = F.col("position") - F.lag("position").over(order) > F.expr("shiftleft(4, class)")
    places = (hits.withColumn("begins", F.coalesce(starts_over, F.lit(False)) | F.coalesce(far, F.lit(False)))
              .withColumn("place", F.sum(F.col("begins").cast("int")).over(order))
              .groupBy("document", "license", "template", "size", "place")
              .agg(F.count_distinct("shingle").alias("found"), F.min("position").alias("first_word"),
                   F.collect_set("position").alias("words"))
              .withColumn("contained", F.col("found") / F.col("size")).where(F.col("contained") >= CONTAINED))
    places = stored(places, "license-places")
    # Places that overlap have words in the same block.
    blocks = places.withColumn("block", F.explode(F.array_distinct(F.transform("words", lambda w: F.floor(w / BLOCK)))))
    a, b = blocks.alias("a"), blocks.alias("b")
    better = F.expr("""a.document = b.document AND a.block = b.block AND a.template <> b.template
        AND 2 * size(array_intersect(a.words, b.words)) > size(a.words)
        AND (b.found > a.found OR b.found = a.found
             AND (b.size < a.size OR b.size = a.size AND a.license = b.license AND b.template < a.template))""")
    worse = a.join(b, better).select("a.document", "a.template", "a.place").distinct()
    return (places.join(worse, ["document", "template", "place"], "left_anti")
            .select(F.col("document.id").alias("doc_id"), "license", "contained", "first_word"))
