"""Find licence notices in texts and tell their family, with DataFrame functions only.

A multinomial logistic regression over the words and word pairs of known notices judges every
paragraph. It is trained on licence names in the phrases that usually surround them, on the
opening sentences of well-known licences, and on ordinary paragraphs of the corpus. A
paragraph that passes the cut, which is set on all paragraphs that resemble no known notice, has the
family that was recognised if it also holds a known name or most of a known sentence of it;
otherwise its licence is "unknown".
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from shoplake.llm.ranks import kth_largest
from shoplake.session import new_run_dir

#: Names that each licence family goes by, in full and in short.
NAMES = {
    "mit": ["MIT License", "MIT licensed", "identifier MIT", "MIT licence", "Expat License"],
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache-2.0", "Apache 2.0", "Apache Software License"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv3", "GPLv2", "GPL v3", "GPL-3.0-or-later", "GPL-2.0-only"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3", "LGPLv2", "LGPL-2.1", "LGPL-3.0-or-later"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0", "AGPL-3.0-or-later"],
    "bsd": ["BSD License", "BSD-3-Clause", "BSD-2-Clause", "3-Clause BSD License", "BSD licensed", "BSD-style license"],
    "mozilla": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0", "MPLv2"],
    "cc": ["CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC-BY-ND-4.0", "CC0", "Creative Commons",
           "Creative Commons Attribution 4.0 International License"],
    "reserved": ["All rights reserved"],
}
#: Sentences by which well-known licences are recognised without a name.
SENTENCES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "apache": ["you may not use this file except in compliance with the License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "reserved": ["No part of this publication may be reproduced without permission"],
}
#: Phrases around a name ({}).
PHRASES = ["{}", "Released under the {}.", "Licensed under {}.", "This work is licensed under the {}, version 3.",
           "SPDX-License-Identifier: {}", "Available under the terms of the {} or later.", "Copyright (c) 2020. {}."]
#: Sentences that speak of licences, rights or the like without giving a licence.
ORDINARY = ["She lost her driving license on the way home.", "The bar waited months for its liquor license.",
            "They marched for equal rights and fair pay.", "The new law on copyright was debated for years.",
            "A license plate was found near the bridge.", "The general public may visit the version on display.",
            "Human rights groups asked for the release of the report.", "A fishing license is needed on this lake.",
            "MIT researchers released a report.", "The Apache people lived in the south.", "All seats are reserved."]
#: Share of a known name or sentence that confirms a family.
AGREEMENT = 0.75
OTHER = "unknown"
FAMILIES = ["", *NAMES]   # the first: not about a licence
#: A line end parts paragraphs where a sentence ends before it or an empty line follows; others are wrapped lines.
PARAGRAPH_END = r"(?<=[.!?:;][ \r]{0,3})\n|\n[ \t\r]*\n"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def pairs(of: Column) -> Column:
    """Neighbouring words, joined by a space; one word alone has none."""
    return F.transform(F.slice(of, 2, F.greatest(F.size(of), F.lit(0))),
                       lambda w, i: F.concat_ws(" ", F.get(of, i), w))


def paragraphs(df: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number, from 0) and ``terms``, its words and word pairs."""
    split = df.select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"))
    return with_terms(split).drop("text")


def with_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("words", words(F.col("text"))).withColumn("terms", F.concat("words", pairs(F.col("words")))).drop("words")


def table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


class Notices:
    """The known notices, as terms to compare with and as examples to learn from."""

    def __init__(self, spark: SparkSession) -> None:
        known = [{"family": f, "text": t} for part in (NAMES, SENTENCES) for f, texts in part.items() for t in texts]
        rows = with_terms(table(spark, known, "family: string, text: string")).collect()
        # A name of one word is compared by that word, anything longer by its pairs.
        self.known = {f: [r.terms if len(r.terms) == 1 else [t for t in r.terms if " " in t] for r in rows if r.family == f]
                      for f in NAMES}
        examples = [{"label": FAMILIES.index(f), "text": p.format(t)} for f, texts in NAMES.items() for t in texts for p in PHRASES]
        examples += [{"label": FAMILIES.index(f), "text": t} for f, texts in SENTENCES.items() for t in texts]
        examples += [{"label": 0, "text": t} for t in ORDINARY]
        self.examples = with_terms(table(spark, examples, "label: double, text: string")).select("label", "terms")
        self.vocabulary = sorted({t for r in self.examples.collect() for t in r.terms})

    def agreement(self, family: str, terms: Column) -> Column:
        """Largest share of a known name or sentence of the family that the paragraph holds."""
        return F.greatest(*(F.size(F.array_intersect(F.array(*map(F.lit, sorted(set(k)))), terms)) / len(set(k))
                            for k in self.known[family]), F.lit(0.0))

    def counted(self, df: DataFrame) -> DataFrame:
        """Add ``features``: which terms of known notices a paragraph holds. All other terms weigh nothing."""
        return CountVectorizerModel.from_vocabulary(self.vocabulary, "terms", "features").setBinary(True).transform(df)


def train(docs: DataFrame, notices: Notices, folder: str, most: int = 500) -> LogisticRegressionModel:
    """The classifier, fitted on the known notices and on the ordinary paragraphs of ``most`` documents.

    These are chosen by a hash, repeated rows once; paragraphs that hold a known notice are left out.
    """
    marked = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    last = marked.select("mark").distinct().orderBy("mark").limit(most).agg(F.max("mark")).first()[0]
    some = marked.where(F.col("mark") <= F.lit(last)).dropDuplicates(["mark"])
    # Written first: the comparisons below would otherwise split the text again for each known notice.
    paragraphs(some).select("terms").write.parquet(f"{folder}/ordinary")
    own = docs.sparkSession.read.parquet(f"{folder}/ordinary").withColumn("label", F.lit(0.0))
    for family in NAMES:
        own = own.where(notices.agreement(family, F.col("terms")) < AGREEMENT)
    notices.counted(notices.examples.unionByName(own)).select("label", "features").write.parquet(f"{folder}/examples")
    rows = docs.sparkSession.read.parquet(f"{folder}/examples").coalesce(2)
    return LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60).fit(rows)


def find_notices(df: DataFrame, most_wrong: float = 0.001) -> DataFrame:
    """Paragraphs that give a licence: ``doc_id``, ``paragraph``, ``family``, ``probability`` and ``agreement``.

    Every paragraph is judged. The cut lies so high that at most ``most_wrong`` of all paragraphs
    that hold no known notice pass, and not below a probability of one half. Null and empty
    texts give no row; rows that share an id are judged one by one, and each gives its own.
    """
    spark, folder = df.sparkSession, new_run_dir(df.sparkSession, "licences")
    notices = Notices(spark)
    judged = train(df, notices, folder).transform(notices.counted(paragraphs(df)))
    probability = vector_to_array("probability")
    best = F.array_max(F.slice(probability, 2, len(NAMES)))
    judged = judged.select("doc_id", "paragraph", "terms", best.alias("probability"),
                           (F.array_position(F.slice(probability, 2, len(NAMES)), best)).cast("int").alias("guess"))
    agreement = F.lit(0.0)
    for family in NAMES:
        agreement = F.when(F.col("guess") == FAMILIES.index(family), notices.agreement(family, F.col("terms"))).otherwise(agreement)
    # Only those that may pass are kept; the others are counted.
    counted = Observation()
    (judged.observe(counted, F.count(F.lit(1)).alias("n")).where(F.col("probability") >= 0.5)
     .select("doc_id", "paragraph", "guess", "probability", agreement.alias("agreement")).write.parquet(f"{folder}/likely"))
    likely = spark.read.parquet(f"{folder}/likely")
    known = F.col("agreement") >= AGREEMENT
    ordinary = counted.get["n"] - likely.where(known).count()
    cut = kth_largest(likely.where(~known), "probability", int(ordinary * most_wrong) + 1)
    name = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("guess") + 1)
    return likely.where(known | (F.col("probability") > cut)).select(
        "doc_id", "paragraph", F.when(known, name).otherwise(OTHER).alias("family"), "probability", "agreement")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document names, with the number of paragraphs that give a licence."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_notices(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("family") != OTHER, F.col("family")))).alias("families"),
        F.count("*").alias("n_paragraphs"), F.max("probability").alias("probability")).withColumnRenamed("doc_id", "of")
    return docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"), "probability")
