"""Boilerplate lines by their frequency across the documents of a host, and rules on single texts.

1. Each text is measured once: words, symbols, repeated lines and passages, and one hash per distinct
   normalised line (white space collapsed, ASCII letters lower case, digits alike).
2. A line found in more than ``MOST_DOCUMENTS`` documents of one host is boilerplate there.  Lines are
   counted by hash with partial sums, so neither a huge host nor a line of all its pages gathers in a task.
3. Boilerplate is removed, and a document left with too few of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

MOST_DOCUMENTS = 20  # documents of a host that may share a line
LEAST_LEFT = 50  # percent of its words that a document must keep
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words that may lie in repeated passages
PASSAGE = 5  # words

_CONTINUATION = bytes(range(0x80, 0xC0))
_NORMAL = bytes.maketrans(b"123456789", b"0" * 9)
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_hash(words: list[bytes]) -> int:
    """A signed 64-bit hash of a line's normalised words."""
    value = xxh3_64_intdigest(b" ".join(words).lower().translate(_NORMAL))
    return value - (1 << 64) if value >> 63 else value


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of ``PASSAGE`` words found at least twice, the first time included."""
    n = len(words) - PASSAGE + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    run = word[:n]
    for i in range(1, PASSAGE):  # numbers stay below the text's length, so products fit
        run = np.unique(run, return_inverse=True)[1] * len(numbers) + word[i: i + n]
    _, which, times = np.unique(run, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, int)
    edges[starts] += 1
    edges[starts + PASSAGE] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        measures, ends, hashes, sizes = [], [0], [], []
        for value in batch.column("text"):
            text = value.as_py() or b""
            words, seen, repeated, lines = [], set(), 0, {}
            for line in text.split(b"\n"):
                own = line.split()
                if own:
                    repeated += line in seen
                    seen.add(line)
                    words += own
                    key = line_hash(own)
                    lines[key] = lines.get(key, 0) + len(own)
            measures.append((len(words), len(text.translate(None, _CONTINUATION + b" \t\n\v\f\r")),
                             len(text) - len(text.translate(None, b"#*$%&|<>")), repeated, repeated_words(words)))
            hashes += lines.keys()
            sizes += lines.values()
            ends.append(len(hashes))
        lines = pa.StructArray.from_arrays([pa.array(hashes, pa.int64()), pa.array(sizes, pa.int64())], ["line", "words"])
        measures = zip(*measures) if measures else [()] * len(_MEASURES)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(m, pa.int64()) for m in measures),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
            names=[*batch.schema.names, *_MEASURES, "lines"])


def _without_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for value, common in zip(batch.column("text"), batch.column("common_lines")):
            text, common = value.as_py(), set(common.as_py())
            if common:
                lines = ((line, line.split()) for line in text.split(b"\n"))
                text = b"\n".join(line for line, words in lines if not words or line_hash(words) not in common)
            texts.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def rate_documents(docs: DataFrame, host: str = "source", keep_text: bool = False,
                   most_documents: int = MOST_DOCUMENTS, least_left: int = LEAST_LEFT) -> DataFrame:
    """Measures and verdict of every row of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    Returns ``doc_id``; the measures ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one) and ``n_repeat_words`` (see ``repeated_words``);
    ``common_lines``, the hashes of the lines found in more than ``most_documents`` documents of the
    host, and ``common_words``, the words in them; ``base_failed`` (too few words, or too many in repeated
    passages); and ``kept``: not failed, and ``least_left`` percent of the words and ``LEAST_WORDS`` of
    them remain without the common lines.  With ``keep_text`` there is also ``text``, without these lines.

    A NULL text has no words and stays NULL.  Rows without host form one host.  Every row counts as a
    document, also if its ``doc_id`` is NULL or repeated.  Other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(host, F.lit("")).alias("host"),
                       F.col("text").cast("binary").alias("text"))
    schema = ", ".join(f"{name} long" for name in _MEASURES)
    columns = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, text binary, {schema}"
    measured = rows.mapInArrow(_measured, f"{columns}, lines array<struct<line: long, words: long>>")
    measured = written(measured if keep_text else measured.drop("text"), "line-measures")

    lines = measured.select("row", "host", F.inline("lines"))
    common = written(lines.groupBy("host", "line").count().where(F.col("count") > most_documents).select("host", "line"),
                     "common-lines")
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(
        F.collect_list("line").alias("common_lines"), F.sum("words").alias("common_words"))
    left = F.col("n_words") - F.col("common_words")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rated = (measured.join(removed, "row", "left")
             .withColumns({"common_lines": F.coalesce("common_lines", F.array().cast("array<long>")),
                           "common_words": F.coalesce("common_words", F.lit(0)), "base_failed": failed})
             .withColumn("kept", ~failed & (left >= LEAST_WORDS) & (100 * left >= least_left * F.col("n_words")))
             .drop("row", "host", "lines"))
    if keep_text:
        rated = rated.mapInArrow(_without_common, rated.schema).withColumn("text", F.col("text").cast("string"))
    return rated


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of all documents; each source is a host."""
    return rate_documents(read_table(spark, data_dir, "documents")).drop("common_lines")
