"""Benchmark passages in documents, by a prefix-filtered containment join.

An item is contained where one of its windows (``window`` consecutive words) stands in a document.
Full containment needs every word of the window, so its rarest word alone is a sufficient prefix:

1. the words of all items are counted over all documents, one count per document;
2. each window is indexed under its rarest word; windows with a word that no document has are gone;
3. a document looks its words up in that index; a hit fixes where the window would start, which
   must lie inside the document (length and position bounds);
4. the window's words are compared one by one with the document's.

Items are the query set: they are taken in blocks of a fixed number of windows, so a task holds one
block's index whatever the benchmark's size, and each block is matched against all documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

WINDOW = 10
BLOCK = 50_000  # items matched in one pass over the documents
#: Words are runs of digits, ASCII letters (lower-cased) and anything beyond ASCII.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


def windows_of(words: list[bytes], window: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``window`` words; a shorter item is one run, an empty one has none."""
    return {tuple(words[i: i + window]) for i in range(max(1, len(words) - window + 1))} if words else set()


def _counted(vocabulary: frozenset[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])

    return count


def _index(items: list[tuple[int, set]], frequency: dict[bytes, int]) -> dict[bytes, list]:
    """Rarest word -> (its place in the window, the window, the items that have it)."""
    owners = defaultdict(set)
    for item, windows in items:
        for window in windows:
            if all(word in frequency for word in window):
                owners[window].add(item)
    index = defaultdict(list)
    for window, own in owners.items():
        at = min(range(len(window)), key=lambda i: (frequency[window[i]], window[i], i))
        index[window[at]].append((at, list(window), sorted(own)))
    return dict(index)


def _hits(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[int]]:
    """Word ranges of window occurrences, and the items that own the windows."""
    spans, items = [], set()
    if not index.keys().isdisjoint(words):
        for i in [i for i, word in enumerate(words) if word in index]:
            for at, window, ids in index[words[i]]:
                if 0 <= (start := i - at) <= len(words) - len(window) and words[start: start + len(window)] == window:
                    spans.append((start, start + len(window)))
                    items.update(ids)
    return spans, items


def _matched(index: dict[bytes, list], last: bool):
    """Adds this block's hits to those of earlier blocks; the last block puts the word count in the text's place."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, items = [], [], []
            for text, old_spans, old_items in zip(*batch.columns[1:]):
                words = words_of(text.as_py())
                hits, own = _hits(words, index)
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in
                              merged(hits + [(s["start"], s["end"]) for s in old_spans.as_py()])])
                items.append(sorted(own.union(old_items.as_py())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()) if last else batch.column(1),
                 pa.array(spans, spans_type), pa.array(items, pa.list_(pa.int64()))],
                names=["doc_id", "n_words" if last else "text", "spans", "items"])

    return match


def _unmatched(index: dict[bytes, list], column: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_buffer() for text in batch.column(column))
            yield batch.filter(pa.array([not (t and _hits(words_of(t.to_pybytes()), index)[0]) for t in texts], pa.bool_()))

    return match


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same words, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _indexes(docs: DataFrame, items: DataFrame, window: int, block: int) -> Iterator[tuple[dict, bool]]:
    """The window index of each block of items, and whether it is the last."""
    texts = docs.select(F.col("text").cast("binary"))
    queries = items.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = max(1, -(-queries.count() // block))
    for i in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()  # one block of items
        own = [(r["item_id"], windows_of(words_of(r["text"]), window)) for r in rows]
        vocabulary = frozenset(word for _, windows in own for run in windows for word in run)
        counts = texts.mapInArrow(_counted(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        frequency = {bytes(r["word"]): r["n"] for r in counts.collect()}  # the block's own words at most
        yield _index(own, frequency), i == blocks - 1


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_words, spans, items`` for every row of ``docs`` (``doc_id``, ``text``).

    ``items`` has ``item_id`` and ``text``.  ``spans`` are the disjoint word ranges (end exclusive)
    inside occurrences of item windows, ``items`` the ids of items with such windows.  NULL and
    wordless texts have no words and are found nowhere; an item without id is left out.  Rows with
    the same ``item_id`` count as one item.
    """
    kinds = {"spans": "array<struct<start: bigint, end: bigint>>", "items": "array<bigint>"}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        *(F.array().cast(kind).alias(name) for name, kind in kinds.items()))
    for index, last in _indexes(docs, items, window, block):
        found = found.mapInArrow(_matched(index, last), f"doc_id long, {'n_words long' if last else 'text binary'}, {schema}")
        found = found if last else written(found, "passages")
    return found


def without_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """The rows of ``docs`` in which no window of any item stands."""
    clean = docs
    for index, last in _indexes(docs, items, window, block):
        clean = clean.mapInArrow(_unmatched(index, docs.columns.index("text")), docs.schema)
        clean = clean if last else written(clean, "clean")
    return clean


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
