"""Packing token sequences into fixed-length training sequences with little padding.

The plan needs only how many pieces there are of each length, a table with at most ``capacity``
rows however large the corpus is.  It is filled in two steps:

1. exact complements: for each length, longest first, the gap it leaves is looked up among the
   sums of one, two and three available lengths, and the combination is used as often as the
   counts allow;
2. best fit: what is left goes, longest first, into the fullest sequence that still holds it.

A plan entry covers a run of equally long pieces.  Each piece finds its place from its rank among
the pieces of its length; ranks are counted in parallel within hash buckets, so one very common
length is no hot spot.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
_REMEMBERED = 1_000_000  # tokenized words kept by a Python worker, about 200 MB
_MARKS = ".,;:!?#$%&*|+=()[]{}/-_~^"  # a run of these after a word is a token of its own


class _Words:
    """Token ids (little-endian 32-bit) of the parts of a text between spaces, remembered by part.

    The tokenizer drops white space and never joins what stands on both sides of it, so a text's
    ids are those of its parts.  A plain word skips normalisation and goes to the model itself.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(256) if chr(i).isalpha()]
        self.bytes = {ord(c): split.pre_tokenize_str(c)[0][0] for c in letters}
        self.parts: dict[str, bytes] = {"": b""}
        self.words: dict[str, bytes] = {}

    def _whole(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        word = part.rstrip(_MARKS)
        if not word.isalpha() or max(word) > "\xff":
            ids = self.parts[part] = self._whole(part)
            return ids
        tail = part[len(word):]
        ids, word = self.parts.get(tail), word.lower()
        if ids is None:
            ids = self.parts[tail] = self._whole(tail)
        if (core := self.words.get(word)) is None:
            core = self.words[word] = array(
                "I", [t.id for t in self.model.tokenize(word.translate(self.bytes))]).tobytes()
            return core + ids
        ids = self.parts[part] = core + ids  # the word has come before, so the part may come again
        return ids

    def ids(self, text: str) -> bytes:
        parts = text.replace("\n", " ").split(" ")
        found = list(map(self.parts.get, parts))
        if None in found:
            if len(self.parts) + len(self.words) > _REMEMBERED:
                self.parts, self.words = {"": b""}, {}
            found = [self.parts.get(part) or self._part(part) if ids is None else ids
                     for part, ids in zip(parts, found)]
        return b"".join(found)


@lru_cache(maxsize=2)
def _words(definition: str) -> _Words:
    """One per Python worker, which outlives its tasks."""
    return _Words(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     id_bytes: int = 4) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` of every row of ``docs`` (``doc_id``, ``text``).

    A document is its text's ids and then ``end_id``; NULL text counts as empty.  Only documents
    longer than ``capacity`` are cut, each piece but the last to exactly that length.  ``start``
    is the number of the document's ids before the piece; ``token_ids`` holds little-endian
    unsigned numbers of ``id_bytes`` bytes: 4, or 2 for a vocabulary of at most 65,536 entries.  The tokenizer must drop white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file
        if id_bytes == 2 and Tokenizer.from_str(definition.value).get_vocab_size() > 1 << 16:
            raise ValueError("ids of this vocabulary don't fit in 2 bytes")
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, piece, start, ids = [], [], [], []
                for i, text in enumerate(part.column(1)):
                    whole = words.ids(text.as_py() or "") + end
                    for k, first in enumerate(range(0, len(whole), width)):
                        rows.append(i)
                        piece.append(k)
                        start.append(first // 4)
                        own = whole[first: first + width]
                        ids.append(own if id_bytes == 4 else np.frombuffer(own, "<u4").astype(f"<u{id_bytes}").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // id_bytes for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, token_ids binary")


class _Lengths:
    """Available pieces by length, with an index of the sums that two of them make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.count = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.count[length] = n
        self.pairs = np.zeros(2 * capacity + 1, np.int64)
        there = self.count > 0
        for x in np.flatnonzero(there):
            self.pairs[x + np.flatnonzero(there[:x])] += 1
            self.pairs[2 * x] += self.count[x] > 1

    def take(self, used: Counter, times: int) -> None:
        for x, k in used.items():
            before = self.count[x]
            self.count[x] -= k * times
            if self.count[x] < 2 <= before:
                self.pairs[2 * x] -= 1
            if self.count[x] == 0:
                others = np.flatnonzero(self.count > 0)
                self.pairs[x + others] -= 1

    def times(self, used: Counter) -> int:
        return int(min(self.count[x] // k for x, k in used.items()))

    def two(self, total: int) -> Iterator[int]:
        """The larger length of each available pair with this sum, largest first."""
        low = (total + 1) // 2
        x = np.arange(low, total)
        x = x[x < len(self.count)]
        yield from x[(self.count[x] > 0) & (self.count[total - x] > 0)][::-1].tolist()

    def complements(self, gap: int) -> Iterator[list[int]]:
        if self.count[gap]:
            yield [gap]
        if self.pairs[gap]:
            yield from ([x, gap - x] for x in self.two(gap))
        x = np.arange(1, gap - 1)
        for a in x[(self.count[x] > 0) & (self.pairs[gap - x] > 0)][::-1].tolist():
            yield from ([a, b, gap - a - b] for b in self.two(gap - a))


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """``([(length, pieces of it in a sequence), ...], number of such sequences)`` for all pieces."""
    left, plan = _Lengths(counts, capacity), []
    for length in range(capacity, 0, -1):
        while left.count[length]:
            if length == capacity:
                fills = iter([[]])
            else:
                fills = left.complements(capacity - length)
            best = next((used for fill in fills if left.times(used := Counter([length, *fill]))), None)
            if best is None:
                break
            n = left.times(best)
            left.take(best, n)
            plan.append((sorted(best.items(), reverse=True), n))
    open_: dict[int, list] = defaultdict(list)  # by free room
    room = np.zeros(capacity + 1, bool)

    def put(free: int, pattern: list, n: int) -> None:
        if n:
            open_[free].append((pattern, n))
            room[free] = True

    for length in range(capacity, 0, -1):
        n = int(left.count[length])
        while n:
            fits = np.flatnonzero(room[length:])
            if len(fits):
                free = length + int(fits[0])
                pattern, bins = open_[free].pop()
                room[free] = bool(open_[free])
            else:
                free, pattern, bins = capacity, [], -(-n // (capacity // length))
            each = min(free // length, n)
            filled = min(bins, n // each)
            put(free - each * length, [*pattern, (length, each)], filled)
            if pattern or filled < bins:
                put(free, pattern, bins - filled) if pattern else None
            n -= filled * each
    return plan + [(pattern, n) for same in open_.values() for pattern, n in same]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (any columns, among them ``length``, 1 to ``capacity``).

    The pieces of a sequence follow each other without gaps from offset 0.  No pieces, no rows.
    Columns of these names that are there already are replaced.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    columns = pieces.columns
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row per length
    starts, first, place, used, sequence = [], [], [], Counter(), 0
    for pattern, n in packing_plan(counts, capacity):
        offset = 0
        for length, times in pattern:
            for _ in range(times):
                starts.append((length << 44) + used[length])
                first.append(sequence)
                place.append(offset)
                used[length] += n
                offset += length
        sequence += n
    order = np.argsort(np.array(starts, np.int64))
    starts, first, place = (np.array(x, np.int64)[order] for x in (starts, first, place))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64)
        at = np.searchsorted(starts, key, "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + key - starts[at], "offset": place[at]})

    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    before = (dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
              .select("length", "_bucket", (F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket"))
                                            - F.col("_n")).alias("_before")))
    ranked = dealt.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_bucket").orderBy(*(c for c in columns if c != "length"))) - 1)
    return (ranked.join(before, ["length", "_bucket"])
            .withColumn("_at", placed("length", F.col("_before") + F.col("_rank")))
            .select(*columns, "_at.sequence_id", "_at.offset"))


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, token_ids, doc_ids, starts, lengths``: the training sequences of placed pieces with ``token_ids``.

    The arrays have an entry for each piece, in the order of the tokens: its document, how many of
    the document's ids stand before it, and how many it holds.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids")))
    return (pieces.groupBy("sequence_id").agg(parts.alias("p"))
            .select("sequence_id", F.aggregate("p.token_ids", F.lit(b""), lambda x, y: F.concat(x, y)).alias("token_ids"),
                    F.col("p.doc_id").alias("doc_ids"), F.col("p.start").alias("starts"),
                    F.col("p.length").alias("lengths")))


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where every piece of every document goes, with the checksum of its ids in place of the ids."""
    pieces = tokenized_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return assign_sequences(pieces)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
