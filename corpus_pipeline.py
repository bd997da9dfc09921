"""From raw documents to packed training sequences.

``run`` applies the stages in order; each works on what the one before it kept.  All but the last
return the columns of ``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.decontamination import without_benchmark_passages
from changeflow.llm.language import identify_languages, learn_languages
from changeflow.llm.minhash import near_duplicates
from changeflow.llm.packing import assign_sequences, packed_sequences, tokenized_pieces
from changeflow.llm.secret_scan import find_secrets, redacted
from changeflow.llm.shared import written
from changeflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that ``lang`` names; empty and letterless texts go too."""
    models = learn_languages(docs.select("doc_id", "text", "lang"))
    return identify_languages(docs, models, keep_text=True).where("not rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id; of repeated rows, one."""
    kept = written(near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct(), "kept")
    one = (docs.join(kept, "doc_id", "left_semi").withColumn("_digest", F.xxhash64("text"))
           .dropDuplicates(["doc_id", "_digest"]).select(*docs.columns))
    return one.unionByName(docs.where("doc_id is null"))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark items."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark in their texts."""
    text = redacted(F.col("text"), F.col("findings"))
    return (find_secrets(docs).withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: their token ids (two bytes each, which the vocabulary of 49,000 entries fits),
    and the pieces of documents that these come from."""
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), id_bytes=2)
    return packed_sequences(assign_sequences(pieces))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_text),
    ("secret redaction", no_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
