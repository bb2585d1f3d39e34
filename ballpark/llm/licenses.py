"""Licence notices in documents, found paragraph by paragraph.

A logistic regression on hashed word n-grams names the licence family of a paragraph. It also knows a
class for everything else, and a family counts only above a probability that ordinary paragraphs of the corpus
practically never reach. A prediction stands only if the paragraph holds most pairs of neighbouring words of a
template of that family. Paragraphs are read line by line and as a whole, as notices may be wrapped, and long ones in
overlapping windows of words.
"""

from __future__ import annotations

import re
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import written

#: Usual notices and names of each licence family. Versions do not matter: see :data:`SPELLINGS`.
TEMPLATES = {
    "Apache": ["Licensed under the Apache License, Version 2.0.", "you may not use this file except in compliance with the License", "Apache License", "Apache-2.0 license", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "MIT License", "MIT licensed", "SPDX-License-Identifier: MIT"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Use of this source code is governed by a BSD-style license", "BSD 3-Clause License", "3-Clause BSD License", "BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "ISC License", "SPDX-License-Identifier: ISC"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "GNU General Public License", "GNU GPL v2", "GPL", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["licensed under the GNU Lesser General Public License", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "Lesser General Public License", "GNU LGPL v2.1", "LGPL", "SPDX-License-Identifier: LGPL-2.1-only"],
    "AGPL": ["licensed under the GNU Affero General Public License", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License", "Affero General Public License", "GNU AGPL v3", "AGPL", "SPDX-License-Identifier: AGPL-3.0-only"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License", "Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
    "EPL": ["made available under the terms of the Eclipse Public License", "Eclipse Public License", "SPDX-License-Identifier: EPL-2.0"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution", "CC BY"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike License", "Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "CC-BY-ND": ["Licensed under CC BY-ND 4.0.", "licensed under a Creative Commons Attribution-NoDerivatives License", "Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial License", "Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "CC-BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License", "Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA"],
    "CC-BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0.", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License", "Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND"],
    "public domain": ["This work is dedicated to the public domain", "To the extent possible under law, the author has waived all copyright", "This is free and unencumbered software released into the public domain", "released under the Unlicense", "Unlicense", "CC0"],
    "all rights reserved": ["All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher"],
}
FAMILIES = list(TEMPLATES)
#: Sentences near the subject that are no licence notices.
OTHERS = ["He lost his driving licence in May.", "She is a licensed plumber.", "The general public was pleased.", "The version was released under pressure.", "All rooms are reserved.",
          "The work of the author was permitted.", "Licensed under the new law, all rights were reserved for the crown.", "Please read the terms of the contract.", "Open source software is used in many offices.", "The common law and the creative arts."]
UNKNOWN = float(len(FAMILIES))
BUCKETS = 1 << 14
#: Documents among which the text around the templates is looked for, at most about.
ORDINARY = 1_000
#: What an ordinary window weighs in training, where a notice weighs 1, and what all of them may weigh together.
ORDINARY_WEIGHT, ORDINARY_TOTAL = 0.05, 500.0
#: Share of the word pairs of a template that a paragraph must hold.
CONFIRMED = 0.8
#: Words of templates that ordinary text is full of. They tell little about where a notice may be.
FREQUENT = ["under", "this", "work", "with", "without", "by", "source", "author", "available", "possible", "subject", "general", "except"]
#: Patterns and what replaces them in lower-case text, so that each licence has one spelling: the parts of a Creative Commons
#: name become one word, and version numbers go.
SPELLINGS = [
    (r"non[\s-]?commercial", "nc"), (r"share[\s-]?alike", "sa"), (r"no[\s-]?deriv(?:ative)?s?(?:\s+works)?", "nd"),
    (r"\b(by|attribution|nc)[\s-]+(?=(?:nc|sa|nd)\b)", "$1"),
    (r"(?:\bv|(?<=gpl)v?|\b)[0-9]+(?:\.[0-9]+)*(?:-or-later|-only)?(?![a-z0-9])", " "),
]
#: Words that are classified together, and how many of them the next window repeats: short notices would drown in long windows.
SHORT, LONG = (12, 8), (26, 18)
#: Number that stands for all lines of a paragraph together.
JOINED = (1 << 31) - 1
#: Ordinary windows that each template is set into for training.
SETTINGS = 12


class LicenceModel(NamedTuple):
    """The fitted classifier and the least probability at which it is believed."""

    classifier: PipelineModel
    cutoff: float


def words(text: Column) -> Column:
    """Lower-case words of a paragraph, licence names in one spelling."""
    text = F.lower(text)
    for pattern, plain in SPELLINGS:
        text = F.regexp_replace(text, pattern, plain)
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != "")


def terms(tokens: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(tokens, F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, pairs)


def template_words(template: str) -> list[str]:
    """Words of a template, as :func:`words` gives them."""
    text = template.lower()
    for pattern, plain in SPELLINGS:
        text = re.sub(pattern, plain.replace("$", "\\"), text)
    return re.findall(r"[^\W_]+", text)


def template_terms(template: str) -> list[str]:
    """Distinct pairs of neighbouring words of a template; the word itself if it is a single one."""
    own = template_words(template)
    return sorted({f"{a} {b}" for a, b in pairwise(own)}) or own


def markers() -> list[str]:
    """Words of which every text that holds enough of a template has at least one.

    Each missing word costs at least one pair, so one word more than the pairs that may be missing is enough. Words that
    :data:`SPELLINGS` puts together are no use, since texts are searched as they are.
    """
    found = set()
    for template in sum(TEMPLATES.values(), []):
        needed = template_terms(template)
        spare = len(needed) - ceil(CONFIRMED * len(needed))
        usable = [word for word in set(template_words(template)) if word in template.lower()]
        found.update(sorted(usable, key=lambda word: (word in FREQUENT, -len(word), word))[:spare + 1])
    return sorted(found)


def windows(docs: DataFrame, marked: bool = False) -> DataFrame:
    """Windows of words (``words``) of each line and each paragraph of several lines, with their places.

    With ``marked``, only those that can hold a notice; a document without any has one empty window.
    """
    known = markers()
    may_hold = (lambda text: F.lower(text).rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(known) + ")")) if marked else (lambda text: F.lit(True))

    def parts(paragraph: Column, number: Column) -> Column:
        lines = F.split(paragraph, "\n")
        part = lambda text, line: F.struct(number.alias("paragraph"), line.cast("int").alias("line"), text.alias("text"))
        whole = F.filter(F.array(part(paragraph, F.lit(JOINED))), lambda _: F.size(lines) > 1)
        return F.concat(F.transform(lines, part), whole)

    text = F.coalesce("text", F.lit(""))
    split = F.when(may_hold(text), F.split(text, r"\n(?:[^\S\n]*\n)+"))
    each = docs.select("doc_id", F.explode_outer(F.filter(F.flatten(F.transform(split, parts)), lambda part: may_hold(part["text"]))).alias("part"))
    tokens = each.select("doc_id", "part.paragraph", "part.line", words(F.coalesce("part.text", F.lit(""))).alias("words"))

    def stretches(size: int, repeated: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - repeated - 1, F.lit(0)), F.lit(size - repeated))
        return F.transform(starts, lambda at: F.struct(at.alias("start"), (at + size).alias("stop"), F.slice("words", at + 1, size).alias("words")))

    cut = F.when(F.size("words") > SHORT[0], F.concat(stretches(*SHORT), stretches(*LONG))).otherwise(stretches(*SHORT))
    if marked:
        cut = F.filter(cut, lambda window: F.arrays_overlap(window["words"], F.array(*map(F.lit, known))))
    found = tokens.select("doc_id", "paragraph", "line", F.explode_outer(cut).alias("cut"))
    return found.select("doc_id", "paragraph", "line", "cut.start", "cut.stop", F.coalesce("cut.words", F.array().cast("array<string>")).alias("words"))


def drawn(docs: DataFrame, share: float) -> DataFrame:
    """About this share of the documents, however small, chosen by a hash of ``doc_id``."""
    return docs.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63) < share)


def examples(docs: DataFrame) -> DataFrame:
    """Labelled windows: notices by themselves and amid ordinary text, and ordinary text.

    Ordinary text is every window of ``docs`` that the model will have to judge, except those in paragraphs with a notice.
    """
    rows = [(text, float(n)) for n, family in enumerate(FAMILIES) for text in TEMPLATES[family]]
    rows += [(" ".join(["Copyright 2020 by the authors.", text, "See the file for details."]), label) for text, label in rows]
    rows += [(text, UNKNOWN) for text in OTHERS]
    notices = docs.sparkSession.createDataFrame(rows, "line string, label double").select("label", words(F.col("line")).alias("words"))
    share = min(1.0, ORDINARY / max(docs.count(), 1))
    chosen = drawn(docs, share)
    known = F.array(*[F.lit(w) for w in ("license", "licensed", "licence", "copyright", "reserved", "spdx")])
    long = F.col("stop") - F.col("start") == LONG[0]
    apart = windows(chosen).where(F.col("start") % F.when(long, 3 * (LONG[0] - LONG[1])).otherwise(SHORT[0] * 4) == 0)  # the others mostly repeat these words
    judged = written(windows(docs, marked=True).where(F.size("words") > 0).withColumn("holds", F.array_max(likeness(F.col("words"))) >= CONFIRMED), "licence_windows")
    noticed = judged.where("holds").select("doc_id", "paragraph").distinct()

    def unnoticed(rows: DataFrame) -> DataFrame:
        return rows.where(~F.arrays_overlap("words", known)).join(noticed, ["doc_id", "paragraph"], "left_anti").select("words")

    around = unnoticed(apart).where(F.size("words") == LONG[0]).orderBy(F.xxhash64("words"), "words").limit(SETTINGS).select(F.col("words").alias("around"))
    before = F.greatest(F.when(F.size("words") <= SHORT[1], SHORT[0]).otherwise(LONG[0]) - F.size("words"), F.lit(0)) / 2
    amid = notices.where(F.col("label") < UNKNOWN).crossJoin(around).select("label", F.concat(
        F.slice("around", F.lit(1), before.cast("int")), "words", F.slice("around", before.cast("int") + 1, before.cast("int"))).alias("words"))
    ordinary = unnoticed(judged).select(F.lit(UNKNOWN).alias("label"), "words")
    return notices.unionByName(amid).withColumn("ordinary", F.lit(False)).unionByName(ordinary.withColumn("ordinary", F.lit(True)))


def fit_licence_model(docs: DataFrame) -> LicenceModel:
    """Fit on the templates and on the ordinary paragraphs of all documents.

    Half of the ordinary paragraphs are held back to set the cutoff: one in a thousand of them may pass it.
    """
    table = written(examples(docs).withColumn("held", F.col("ordinary") & (F.pmod(F.xxhash64("words"), F.lit(2)) == 0)), "licence_examples")
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True)
    rows = hashing.transform(table.withColumn("terms", terms(F.col("words"))))
    ordinary = table.where("ordinary and not held").count()
    weight = F.when(F.col("ordinary"), min(ORDINARY_WEIGHT, ORDINARY_TOTAL / max(ordinary, 1))).otherwise(1.0)
    learner = LogisticRegression(regParam=0.001, maxIter=40, family="multinomial", weightCol="weight")
    fitted = learner.fit(rows.where("not held").withColumn("weight", weight))
    classifier = PipelineModel([hashing, fitted])
    reached = named(table.where("held"), classifier).where(F.col("family") < UNKNOWN)
    held = table.where("held").count()
    top = reached.orderBy(F.desc("probability")).limit(held // 1000 + 1).agg(F.min("probability")).first()[0]
    return LicenceModel(classifier, max(0.5, top or 0.0))


def named(rows: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Rows with the most likely class of their words (``family``, a number) and its probability."""
    scored = classifier.transform(rows.withColumn("terms", terms(F.col("words"))))
    return scored.select(*rows.columns, F.col("prediction").alias("family"), F.array_max(vector_to_array("probability")).alias("probability"))


def likeness(tokens: Column) -> Column:
    """For each family, the largest share of the word pairs of one of its templates that ``tokens`` hold."""
    held = terms(tokens)

    def share(template: str) -> Column:
        needed = template_terms(template)
        return F.size(F.array_intersect(held, F.array(*map(F.lit, needed)))) / len(needed)

    return F.array(*[F.greatest(*map(share, TEMPLATES[family])) for family in FAMILIES])


def separate(hits: Column) -> Column:
    """Those of the sorted ``hits`` that begin a notice: overlapping windows share one, and so do a line and its paragraph."""

    def begins(hit: Column, n: Column) -> Column:
        last = F.get(hits, n - 1)
        same = (last["paragraph"] == hit["paragraph"]) & (last["notice"] == hit["notice"])
        overlap = (last["line"] == hit["line"]) & (hit["start"] < last["stop"])
        return ~F.coalesce(same & ((hit["line"] == JOINED) | overlap), F.lit(False))

    return F.filter(hits, begins)


def licence_report(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """One row per ``doc_id``: number of ``notices``, and the ``licences`` found, comma-joined in order of name.

    Documents without a notice, null and empty texts have 0 and an empty string. Rows with the same id are
    reported together. An empty table gives an empty result. Notices of one family count once for each line that holds
    them; if they are wrapped over lines, once for each paragraph.
    """
    model = model or fit_licence_model(docs)
    found = named(windows(docs, marked=True), model.classifier)
    sure = (F.col("family") < UNKNOWN) & (F.col("probability") >= model.cutoff)
    name = F.get(F.array(*map(F.lit, FAMILIES)), F.col("family").cast("int"))
    confirmed = F.get(likeness(F.col("words")), F.col("family").cast("int")) >= CONFIRMED
    notice = F.when(sure, F.when(confirmed, name))
    hit = F.when(notice.isNotNull(), F.struct("paragraph", notice.alias("notice"), "line", "start", "stop"))
    hits = found.select("doc_id", hit.alias("hit")).groupBy("doc_id").agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    return hits.select("doc_id", F.size(separate(F.col("hits"))).cast("long").alias("notices"),
                       F.array_join(F.array_sort(F.array_distinct(F.col("hits.notice"))), ",").alias("licences"))
