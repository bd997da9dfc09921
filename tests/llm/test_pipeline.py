"""The corpus pipeline over small tables: every stage acts, and hands on whole rows."""

import os
from collections import Counter

import corpus_pipeline
from changeflow.llm.packing import tokenized_pieces
from changeflow.sources.tables import read_table


def test_stages(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        docs = read_table(spark, data_dir, "documents")
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, data_dir).cache()
            assert kept.columns == columns and 0.8 * docs.count() < kept.count() <= docs.count()
            docs = kept
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        assert packed.selectExpr("explode(doc_ids)").distinct().count() == docs.select("doc_id").distinct().count()
        found = Counter()
        for r in packed.collect():
            at = 0
            for doc, start, length in zip(r.doc_ids, r.starts, r.lengths):
                found[doc, start, bytes(r.token_ids[2 * at: 2 * (at + length)])] += 1
                at += length
            assert len(r.token_ids) == 2 * at <= 2 * 4096
        pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), id_bytes=2)
        assert found == Counter((r.doc_id, r.start, bytes(r.token_ids)) for r in pieces.collect())
