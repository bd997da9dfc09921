"""Text quality by compression: is a text closer to good or to bad examples?

Two zstandard dictionaries are built from samples of good and of bad labelled texts.  A text is cut
into short pieces, each compressed with either dictionary; the difference of the two sizes per byte
of text says which examples it resembles.  A logistic curve, fitted on further labelled texts, turns
the difference into the probability of the good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.language import held_out
from changeflow.sources.tables import read_table

SAMPLE = 500  # documents of each label that a dictionary is built from, about
CALIBRATION = 3500  # documents of each label that calibrate the score, about
PART = 1000  # characters of the passages that whole documents are cut into for a dictionary
DICTIONARY = 32 * 1024
PIECE = 500  # bytes compressed at once


@dataclass(frozen=True)
class QualityModel:
    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0

    def differences(self, texts: list[bytes | None]) -> np.ndarray:
        """How much smaller each text gets with the good dictionary, per byte; 0 for an empty text."""
        bad, good = _compressor(self.bad), _compressor(self.good)
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            pieces = [text[k: k + PIECE] for k in range(0, len(text), PIECE)] if text else []
            out[i] = sum(len(bad(p)) - len(good(p)) for p in pieces) / max(1, len(text or b""))
        return out

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return _logistic(self.slope * self.differences(texts) + self.offset)


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(level=1, dict_data=data, write_content_size=False, write_dict_id=False).compress


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fitted(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak pull towards 0."""
    scale = x.std() or 1.0
    a = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = _logistic(a @ w)
        slope = a.T @ (weight * (y - p)) - 1e-3 * w
        w += np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return float(w[0] / scale), float(w[1])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, calibration: int = CALIBRATION) -> QualityModel | None:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``quality``) calls 1 or 0.

    About ``sample`` documents of each label make its dictionary, and ``calibration`` more fit the curve.
    NULL ids, labels and texts are left out.  Without texts of both labels there is no model.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return None
    rows = F.when(F.col("quality") == 1, sizes[1]).otherwise(sizes[0])
    at = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * F.greatest(rows, F.lit(2 * sample))
    # Few labels are halved instead.
    picked = labels.select("doc_id", "quality", at.alias("at")).where(F.col("at") < sample + calibration)
    texts = docs.join(F.broadcast(picked), "doc_id").where("text <> ''")  # about 2 * (sample + calibration) ids
    parts = texts.where(F.col("at") < sample).select("quality", F.transform(
        F.sequence(F.lit(1), F.length("text"), F.lit(PART)), lambda i: F.substring("text", i, F.lit(PART))).alias("parts"))
    passages = {0: [], 1: []}
    for row in parts.collect():
        passages[row["quality"]] += [p.encode() for p in row["parts"]]
    if not passages[0] or not passages[1]:
        return None
    model = QualityModel(*(_dictionary(passages[k]) for k in (0, 1)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.differences(batch.column(1).to_pylist()))],
                                             names=["quality", "x"])

    held = (texts.where(F.col("at") >= sample).select("quality", F.col("text").cast("binary"))
            .mapInArrow(measured, "quality int, x double").toArrow())
    y, x = held["quality"].to_numpy(), held["x"].to_numpy()
    share = np.array([sizes[k] / max(1, (y == k).sum()) for k in (0, 1)])  # the labels' own proportions
    weight = share[y] / share[y].mean() if len(y) else np.ones(0)
    return QualityModel(model.bad, model.good, *_fitted(x, y, weight)) if len(y) else model


def _dictionary(passages: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, passages).as_bytes()
    except zstandard.ZstdError:  # too few examples to train on: they are the dictionary themselves
        return b"".join(passages)[-DICTIONARY:]


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The columns of ``docs`` (among them ``text``) but ``text``, and ``score`` from 0 (bad) to 1 (good).

    NULL counts as empty; an empty text gets what a difference of 0 means.  Without a model all get 0.5.
    A ``score`` that is there already is replaced.
    """
    keep = [c for c in docs.columns if c not in ("text", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            scores = model.scores(texts) if model else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[*keep, "score"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").cast("binary").alias("text")).mapInArrow(score, f"{schema}score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a third of the labels is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels").where(~held_out(3, 1)))
    return (score_quality(docs.select("doc_id", held_out(3, 1).alias("held_out"), "text"), model)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
