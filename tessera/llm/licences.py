"""Licence notices in texts, found by a trained paragraph classifier.

A logistic regression over hashed one- and two-word n-grams tells licence families and
an ``unknown`` class apart. It learns from the notice templates below, from sentences
that use the same words otherwise, and from the whole corpus: from every paragraph that
has such words but resembles no template, and from how often each n-gram occurs in all
other paragraphs. The probability a family needs is calibrated on a quarter of the former,
which is not used for fitting, so that at most one in a hundred of them passes. A predicted
family counts only if the paragraph also shares most words with one of the family's templates.

A paragraph is a sentence of a line, together with the next ones where a line break splits a
template's wording, such as "Creative / Commons". A notice speaks of a licence or
permission, or it names one (``MARKS``), so only such paragraphs are scored. All steps
are DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, OneHotEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import let, materialize, table

#: Usual wording of the notices of each licence family.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.", "Licensed under the MIT license.", "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0", "Distributed under the Apache License, Version 2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later.",
        "This program is free software under the terms of the GNU General Public License", "SPDX-License-Identifier: GPL-3.0",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.", "Released under the BSD license.", "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.", "SPDX-License-Identifier: MPL-2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}
#: Names that stand for a licence by themselves, in any language.
NAMES = {
    "mit": ("MIT", "MIT License", "MIT-Lizenz", "Licence MIT", "Licencia MIT"),
    "apache": ("Apache-2.0", "Apache License", "Apache-Lizenz", "Licence Apache", "Licencia Apache"),
    "gpl": ("GPL", "GPLv2", "GPLv3", "LGPL", "AGPL", "GNU General Public License", "GPL-3.0-or-later", "GPL-2.0-only"),
    "bsd": ("BSD-3-Clause", "BSD-2-Clause", "BSD License", "BSD-Lizenz", "Licence BSD", "Licencia BSD"),
    "mpl": ("MPL", "MPL-2.0", "Mozilla Public License"),
    "cc-by": ("CC BY", "CC BY 4.0", "CC BY-SA 4.0", "Creative Commons Attribution"),
    "cc-by-nc": ("CC BY-NC", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial"),
}
#: Words around a name, for training.
AROUND = ("{}", "Copyright 2020 A. Author, {}", "Lizenziert unter der {}.", "Publié sous {}.", "Publicado bajo la {}.")
#: Sentences with words of notices that are none.
OTHER_USES = (
    "He lost his driver license last year.", "A fishing license costs ten dollars.", "All rights reserved.",
    "The city licensed three new taxis.", "You need permission to enter the building.", "Copyright law is complex.",
    "The warranty covers two years of free service.", "Please read the license agreement before you install the program.",
    "They ask for a public license for the radio station.", "The license plate was found in the version we saw.",
)
MARKS = (r"(?i)licen[cs]|lizen[sz]|permission|redistribut|\b[al]?gpl|\bmpl\b|\bbsd\b|\bcc[\W_]+by\b|creative\W+commons"
         r"|\bapache\W+(?:v|version\W+)?[12]\b|(?:copyright|©|\(c\)).*\b(?-i:MIT)\b")
UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
BUCKETS = 1 << 14

#: Unknown paragraphs and n-grams of the corpus weigh at most this much in all, however many there are.
CORPUS_WEIGHT = 2000
#: Rows of the training table in one task.
TASK_ROWS = 50_000
MIN_SHARED_WORDS = 0.6


def notice_words(paragraph: Column) -> Column:
    """Lower-case words; the name MIT is kept apart from the German word "mit"."""
    named = F.regexp_replace(paragraph, r"(?=[Mm])(?:\bMIT\b|(?i)\bmit\b(?:(?=\W{1,4}licen[cs]e\b)|(?<=\blicen[cs]e\W{1,4}mit)))", "mitlicence")
    return F.array_remove(F.split(F.lower(named), r"[^\p{L}\p{N}]+"), "")


def _ngrams(paragraph: Column) -> Column:
    return let(notice_words(paragraph), lambda w: F.concat(
        w, F.transform(w, lambda word, i: F.concat(word, F.lit(" "), F.coalesce(F.get(w, i + 1), F.lit("."))))))


def _features(rows: DataFrame) -> DataFrame:
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_ngrams", outputCol="_features")
    return hashed.transform(rows.withColumn("_ngrams", _ngrams(F.col("paragraph"))))


def _neighbours() -> list[str]:
    """Each two words that follow one another in a template."""
    found = set()
    for text in (text for texts in (*TEMPLATES.values(), *NAMES.values()) for text in texts):
        w = re.findall(r"[^\W_]+", text.lower())
        found.update(map(" ".join, zip(w, w[1:])))
    return sorted(found)


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, line, paragraph) of every text; ``line`` is the first line of the paragraph, from 0.

    A line goes on in the next one if the words around the break are neighbours in a
    template and no sentence ends there. Comment signs around the words do not matter.
    Each sentence is a paragraph of its own, so one notice hides no other.
    """
    pairs = _neighbours()

    def goes_on(line: Column, after: Column) -> Column:
        last = F.regexp_extract(line, r"(?<![\p{L}\p{N}])([\p{L}\p{N}]++)[^\p{L}\p{N}.!?]*+$", 1)
        first = F.regexp_extract(after, r"^[^\p{L}\p{N}]*([\p{L}\p{N}]+)", 1)
        return F.coalesce(F.lower(F.concat(last, F.lit(" "), first)).isin(pairs), F.lit(False))

    def joined(lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: ~goes_on(F.get(lines, i - 1), F.get(lines, i)))
        return let(starts, lambda at: F.transform(at, lambda i, n: F.struct(
            i.alias("line"),
            F.array_join(F.slice(lines, i + 1, F.coalesce(F.get(at, n + 1), F.size(lines)) - i), "\n").alias("paragraph"))))

    found = docs.where(F.col("text").isNotNull()).select("doc_id", F.inline(let(F.split("text", "\n"), joined)))
    # An initial before a name ends no sentence.
    sentences = F.split("paragraph", r"(?=[ \t])(?<=[\p{L}\p{N}.)]{2}[.!?])[ \t]+(?=\p{Lu})")
    return found.select("doc_id", "line", F.explode(sentences).alias("paragraph"))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts] + [(UNKNOWN, text) for text in OTHER_USES]
    rows += [(family, around.format(name)) for family, names in NAMES.items() for name in names for around in AROUND]
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(family).alias("family"), F.lit(text).alias("paragraph")) for family, text in rows])))


def _likeness(w: Column, family: str) -> Column:
    """The largest share of a template's words found in ``w``; a name counts only as a whole."""
    def shared(text: str) -> Column:
        t = notice_words(F.lit(text))
        return F.size(F.array_intersect(w, t)) / F.size(F.array_distinct(t))

    named = F.greatest(*[F.floor(shared(name)).cast("double") for name in NAMES[family]])
    return F.greatest(named, *map(shared, TEMPLATES[family]))


def ngram_counts(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """(bucket, n): in how many paragraphs of ``docs`` that are not in ``marked`` each hashed n-gram occurs."""
    both = paragraphs(docs).select("paragraph", F.lit(1).alias("sign")).unionByName(marked.select("paragraph", F.lit(-1).alias("sign")))
    found = _features(both).groupBy("sign").agg(Summarizer.numNonZeros(F.col("_features")).alias("n"))
    each = found.select("sign", F.posexplode(vector_to_array("n")).alias("bucket", "n"))
    return each.groupBy("bucket").agg(F.sum(F.col("sign") * F.col("n")).cast("long").alias("n")).where("n > 0")


def train(docs: DataFrame, marked: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier and the probability from which a family is believed; ``marked`` are the paragraphs to judge."""
    spark = docs.sparkSession
    words = notice_words(F.col("paragraph"))
    unlike = F.greatest(*[_likeness(words, family) for family in TEMPLATES]) < MIN_SHARED_WORDS
    others = marked.where(unlike).select(F.lit(UNKNOWN).alias("family"), "paragraph").distinct().persist()
    counts = ngram_counts(docs, marked).persist()
    held = F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(4)) == 0
    known = _templates(spark)
    # Each notice also within other text, so that surrounding words do not matter.
    inside = known.crossJoin(spark.range(1).select(F.explode(F.array(F.lit("This file is part of the project. "), F.lit("Notice: "))).alias("before"))).select(
        "family", F.concat("before", "paragraph").alias("paragraph"))
    numbers = F.create_map(*[F.lit(x) for i, family in enumerate(FAMILIES) for x in (family, float(i))])
    n_others, n_ngrams = others.count(), counts.agg(F.sum("n")).first()[0] or 0

    def of_corpus(n: int) -> float:
        return min(1.0, CORPUS_WEIGHT / max(n, 1))

    examples = known.unionByName(inside).withColumn("weight", F.when(F.col("family") == UNKNOWN, 1.0).otherwise(20.0)).unionByName(
        others.where(~held).withColumn("weight", F.lit(of_corpus(n_others))))
    # An n-gram of the other paragraphs is an unknown paragraph of its own, as heavy as it is frequent.
    single = OneHotEncoder(inputCol="bucket", outputCol="_features", dropLast=False).fit(spark.range(BUCKETS).select(F.col("id").alias("bucket")))
    rows = _features(examples).select("_features", numbers[F.col("family")].alias("label"), "weight").unionByName(
        single.transform(counts).select("_features", F.lit(0.0).alias("label"), (F.col("n") * of_corpus(n_ngrams)).alias("weight")))
    fitted = LogisticRegression(
        featuresCol="_features", labelCol="label", weightCol="weight", family="multinomial", maxIter=40, regParam=1e-3,
        elasticNetParam=0.5, standardization=False).fit(rows.coalesce(1 + n_others // TASK_ROWS))
    passed = fitted.transform(_features(others.where(held))).select(
        F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES))).alias("p")).agg(F.percentile_approx("p", 0.99)).first()[0]
    others.unpersist()
    counts.unpersist()
    return fitted, max(0.5, passed or 0.0)


def find_licences(docs: DataFrame) -> DataFrame:
    """(doc_id, line, family, probability, similarity) of each paragraph that speaks of a licence.

    ``family`` is ``unknown`` where the classifier is not sure enough or no template of
    the family confirms it. Texts without such paragraphs, NULL and empty ones give no row;
    repeated rows and NULL ids give their own.
    """
    marked = materialize(paragraphs(docs.where(F.col("text").rlike(f"(?s){MARKS}"))).where(F.col("paragraph").rlike(f"(?s){MARKS}")), "licence-paragraphs")
    model, least = train(docs, marked)
    scored = model.transform(_features(marked)).select(
        "doc_id", "line", notice_words(F.col("paragraph")).alias("w"),
        F.array(*map(F.lit, FAMILIES))[F.col("prediction").cast("int")].alias("guess"),
        F.array_max(vector_to_array("probability")).alias("probability"))
    similarity = F.coalesce(*[F.when(F.col("guess") == family, _likeness(F.col("w"), family)) for family in TEMPLATES], F.lit(0.0))
    judged = scored.withColumn("similarity", similarity)
    sure = (F.col("probability") >= least) & (F.col("similarity") >= MIN_SHARED_WORDS)
    return judged.select("doc_id", "line", F.when(sure, F.col("guess")).otherwise(UNKNOWN).alias("family"), "probability", "similarity")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licences(table(spark, tables_dir, "documents"))
