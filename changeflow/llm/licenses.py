"""License phrases and notices in documents, by diagonal voting; SQL expressions only.

Every run of two consecutive words of a document is hashed and joined with the positions of the
same runs in a fixed set of templates.  A hit votes for a diagonal: document position minus template
position.  A template that stands in the text unbroken puts all its votes on one diagonal; inserted
or missing words spread them over neighbouring ones, which are merged around the strongest.  A span is
accepted if enough of the template stands in it in the template's order.  Short phrases must match
completely, each place for itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

#: Phrases that name a license, and its label; each exact place counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening words of common license notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
COVERED = 0.6  # of a notice's word pairs, in order
DRIFT = 8  # words inserted or missing in a whole notice
SHIFT = 4  # words inserted or missing between two parts of a notice

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _word_pairs(text: Column) -> Column:
    """Each word with the next one.  No template word holds a letter that only a non-ASCII capital lowers to."""
    words = F.split(F.regexp_replace(F.lower(text), f"^{_NOT_WORD}", ""), _NOT_WORD)
    return F.arrays_zip(words.alias("one"), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))).alias("two"))


def _templates(spark: SparkSession) -> DataFrame:
    rows = []
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            words = re.findall(r"\w+", text)
            rows += [(text, label, exact, len(words) - 1, i, *pair) for i, pair in enumerate(zip(words, words[1:]))]
    return (spark.createDataFrame(rows, "template string, label string, exact boolean, pairs int, place int, "
                                        "one string, two string")
            .select("template", "label", "exact", "pairs", "place", F.xxhash64("one", "two").alias("hash")))


def _in_order(places: Column) -> Column:
    """The length of the longest rising selection of ``places``."""
    def step(ends: Column, place: Column) -> Column:  # the lowest end of a selection of each length
        lower = F.filter(ends, lambda end: end < place)
        return F.concat(lower, F.array(place), F.slice(ends, F.size(lower) + 2, F.size(ends)))

    return F.size(F.aggregate(places, F.array().cast("array<int>"), step))


def license_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, template, label, exact, start, end, score``: accepted spans of ``docs`` (``doc_id``, ``text``).

    Positions count words from 0, ``end`` exclusive.  ``digest`` is the text's hash, which tells rows
    with the same id apart; a repeated row's spans are returned once.
    """
    runs = docs.where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("digest"), F.posexplode(_word_pairs(F.col("text"))).alias("at", "run"))
    templates = F.broadcast(_templates(docs.sparkSession))  # the constants above, some hundred rows
    votes = (runs.withColumn("hash", F.xxhash64("run.one", "run.two")).join(templates, "hash")
             .groupBy("doc_id", "digest", "template", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    votes = written(votes, "votes")  # read twice below
    exact = votes.where("exact and size(places) = pairs").select(
        "doc_id", "digest", "template", "label", "exact", F.col("diagonal").cast("long").alias("start"),
        (F.col("diagonal") + F.col("pairs") + 1).cast("long").alias("end"), F.lit(1.0).alias("score"))
    near = Window.partitionBy("doc_id", "digest", "template").orderBy("diagonal")
    first = F.when(F.col("diagonal") - F.lag("diagonal").over(near) <= SHIFT, 0).otherwise(1)
    merged = (votes.where("not exact").withColumn("first", first).withColumn("span", F.sum("first").over(near))
              .groupBy("doc_id", "digest", "template", "label", "exact", "pairs", "span")
              .agg(F.max(F.struct(F.size("places").alias("n"), "diagonal")).alias("main"),
                   F.collect_list(F.struct("diagonal", "places")).alias("lines"))
              .where(F.aggregate("lines", F.lit(0), lambda n, line: n + F.size(line["places"])) >= COVERED * F.col("pairs")))
    close = F.filter("lines", lambda line: F.abs(line["diagonal"] - F.col("main.diagonal")) <= DRIFT)
    hits = F.array_sort(F.flatten(F.transform(close, lambda line: F.transform(line["places"], lambda place: F.struct(
        (line["diagonal"] + place).alias("at"), place.alias("place"))))))
    merged = (merged.withColumn("hits", hits).withColumn("score", _in_order(F.col("hits.place")) / F.col("pairs"))
              .where(F.col("score") >= COVERED)
              .select("doc_id", "digest", "template", "label", "exact", F.col("hits")[0]["at"].cast("long").alias("start"),
                      (F.element_at("hits", -1)["at"] + 2).cast("long").alias("end"), "score"))
    return exact.unionByName(merged)


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its words, exact phrase places, labels and best score (0 where nothing is found).

    NULL text counts as empty.  ``first_word`` and ``last_word`` are NULL without phrase places.
    """
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    base = F.when(F.col("exact"), F.col("start"))
    found = (license_spans(docs).groupBy("doc_id", "digest")
             .agg(F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
                  labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels("label").alias("labels"),
                  F.max("score").alias("score"))
             .withColumnRenamed("doc_id", "_id").withColumnRenamed("digest", "_digest"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"),
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long").alias("n_words"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
                    "first_word", "last_word", *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return license_report(read_table(spark, data_dir, "documents"))
