"""Language and quality models: accuracy on documents they were not fitted on, and odd texts."""

import numpy as np

from changeflow.llm.language import document_languages, identify_languages, learn_languages
from changeflow.llm.quality import document_quality, learn_quality, score_quality
from changeflow.sources.tables import read_table


def test_held_out_languages(spark, sf_dir):
    truth = read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_foreign_languages(spark, sf_dir):
    models = learn_languages(read_table(spark, sf_dir, "documents"))
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 +"), (4, "Привет мир, как твои дела сегодня"),
                                  (5, "the and of with that " * 100_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(rows, models).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [got[i].rejected for i in range(1, 6)] == [True] * 4 + [False] and got[5].lang_pred == "en"
    assert learn_languages(rows.selectExpr("text", "cast(null as string) as lang")) is None
    assert {r.lang_pred for r in identify_languages(rows, None).collect()} == {"und"}


def test_held_out_quality(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    rows = (document_quality(spark, sf_dir).where("held_out")
            .join(read_table(spark, sf_dir, "labels").where("quality is not null"), "doc_id").collect())
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int"))
    assert model is None and {r.score for r in score_quality(docs, model).collect()} == {0.5}
