"""Collocations: phrases of two to four words that occur together far more often than apart.

1. Texts are cut into pieces at punctuation and line ends.  Every word starts one window: itself and up
   to three words after it, padded at the end of its piece.  Only these longest windows are counted.
2. Each occurrence of a shorter phrase begins exactly one window, so a ROLLUP over the window's columns
   adds up the counts of all words and phrases; no n-grams of other lengths are made.
3. A phrase can only reach the minimum count if every shorter phrase in it does.  Words, pairs and triples are
   therefore counted first, by hash, and a window is padded from its first rare phrase on, which lets most
   windows fall together before the shuffle.  What is frequent is marked in a bitmap of fixed size: a fuller
   one lets more windows through and changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

LONGEST = 4  # words of a window
LEAST_COUNT = 30
INSIDE = 80  # a phrase is part of a longer one that has this percentage of its occurrences
BITMAP_BITS = 27  # the bitmap of frequent phrases has 2**27 bits, 16 MB
_BITMAP = 1 << 15  # bits of each partial bitmap that Spark builds
_CUTS = b".,;:!?\n\v\f\r"
_PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _CUTS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_CUTS))
_TOGETHER = 1 << 22  # bytes of text whose windows are counted together
_HASHES = 1 << 22  # hashes of phrases that are counted together
_REST = 24  # hashes have 40 bits: 16 name the bucket they are counted in, the rest is stored in 3 bytes
_MOST = 255  # counts of hashes stop here
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class _Tokens:
    """The words of a slice of texts as numbers, 0 at each end of a piece, and hashes to count them by."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pa.array([b"%s \n" % (t.as_py() or b"").translate(_PREPARED).replace(b"\n", b" \n ")
                          for t in batch.column("text")], pa.large_binary())
        split = pc.split_pattern(texts, b" ")
        part = batch.column("part").dictionary_encode()
        group = np.repeat(part.indices.to_numpy(), pc.list_value_length(split).to_numpy())
        found = split.flatten().dictionary_encode()
        codes, words = found.indices.to_numpy(), found.dictionary
        blank, end = (words.index(pa.scalar(w, words.type)).as_py() for w in (b"", b"\n"))
        real = codes != blank
        self.words, self.parts = words, part.dictionary
        self.part, self.codes = group[real], codes[real] + 1
        self.codes[self.codes == end + 1] = 0
        of_words = np.append(np.uint64(0), pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False))
        of_parts = pd.util.hash_array(self.parts.to_numpy(zero_copy_only=False), categorize=False)
        after = np.append(of_words[self.codes[1:]], np.uint64(0))
        word = _mixed((of_words[self.codes] ^ of_parts[self.part]) * _FACTOR)
        pair = _mixed((word + after) * _FACTOR)
        triple = _mixed((pair + np.append(after[1:], np.uint64(0))) * _FACTOR)
        #: For each word, hashes of the phrases of one, two and three words that it starts.
        self.hashes = [h >> np.uint64(64 - 16 - _REST) for h in (word, pair, triple)]

    def has_next(self) -> np.ndarray:
        return (self.codes > 0) & (np.append(self.codes[1:], 0) > 0)


class _Bitmap:
    """The hashes of frequent phrases; a few others may be in it."""

    def __init__(self, bits: int):
        self.bits, self.bytes = bits, np.zeros(max(2**bits, 2 * _BITMAP) // 8, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(2**self.bits - 1)
        return (self.bytes[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def pairs(self, tokens: _Tokens) -> np.ndarray:
        """The words that start a frequent pair."""
        return _where(tokens.has_next(), lambda on: self.has(tokens.hashes[1][on]))

    def add(self, counts: DataFrame, least: int) -> None:
        """Mark what occurs ``least`` times; Spark builds the parts of the bitmap that come to the driver."""
        frequent = (counts.repartition("bucket").sortWithinPartitions("bucket")
                    .mapInArrow(_frequent_hashes(min(least, _MOST)), "hash long"))
        place = F.col("hash").bitwiseAND(F.lit(2**self.bits - 1)) + 1  # Spark counts bits from 1
        marked = (frequent.groupBy(F.bitmap_bucket_number(place).alias("part"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
        for row in marked.toLocalIterator():
            start = (row.part - 1) * _BITMAP // 8
            self.bytes[start: start + _BITMAP // 8] |= np.frombuffer(row.bits, np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    return x ^ (x >> np.uint64(32))


def _where(on: np.ndarray, check: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``on`` where ``check`` holds too."""
    on = on.copy()
    on[on] = check(on)
    return on


def _both(on: np.ndarray) -> np.ndarray:
    """Where ``on`` holds for a word and the next one."""
    return on & np.append(on[1:], False)


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``_TOGETHER`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        places = np.cumsum(sizes) // _TOGETHER
        starts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(sizes)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _words_and_pairs(tokens: _Tokens) -> np.ndarray:
    return np.concatenate([tokens.hashes[0][tokens.codes > 0], tokens.hashes[1][tokens.has_next()]])


def _triples(frequent: _Bitmap) -> Callable[[_Tokens], np.ndarray]:
    return lambda tokens: tokens.hashes[2][_both(frequent.pairs(tokens))]


def _hash_counts(hashes: Callable[[_Tokens], np.ndarray]) -> Callable:
    """Counts of the phrases that ``hashes`` picks, packed by bucket: 3 bytes a hash and one for its count."""

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(found), return_counts=True)
        buckets, starts = np.unique(found >> np.uint64(_REST), return_index=True)
        ends = np.append(starts, len(found)).astype(np.int32)
        rest = np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_REST // 8])
        n = np.minimum(n, _MOST).astype(np.uint8)
        columns = [pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(e), pa.py_buffer(data)])
                   for e, data in ((ends * np.int32(_REST // 8), rest), (ends, n))]
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), *columns], names=["bucket", "rest", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in _together(batches):
            found.append(hashes(_Tokens(batch)))
            if sum(map(len, found)) >= _HASHES:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    return count


def _frequent_hashes(least: int) -> Callable:
    """Hashes counted ``least`` times in rows sorted by bucket; one bucket is held at a time."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, lengths = batch.column("bucket").to_numpy().astype(np.int64), pc.binary_length(batch.column("n")).to_numpy()
            rest = np.frombuffer(b"".join(batch.column("rest").to_pylist()), np.uint8).reshape(-1, _REST // 8).astype(np.int64)
            rest = rest @ (1 << 8 * np.arange(_REST // 8))
            hashes, same = np.unique(np.append(hashes, np.repeat(bucket << _REST, lengths) | rest), return_inverse=True)
            n = np.bincount(same, np.append(n, np.frombuffer(b"".join(batch.column("n").to_pylist()), np.uint8))).astype(np.int64)
            done = np.searchsorted(hashes, bucket[-1] << _REST)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[:done][n[:done] >= least])], names=["hash"])
            hashes, n = hashes[done:], n[done:]
        yield pa.RecordBatch.from_arrays([pa.array(hashes[n >= least])], names=["hash"])

    return select


def _window_counts(frequent: _Bitmap) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            tokens = _Tokens(batch)
            pairs = frequent.pairs(tokens)
            triples = _where(_both(pairs), lambda on: frequent.has(tokens.hashes[2][on]))
            alone = np.flatnonzero((tokens.codes > 0) & ~pairs)
            yield window(tokens, alone, [np.where(frequent.has(tokens.hashes[0][alone]), tokens.codes[alone], 0)])
            at = np.flatnonzero(pairs)
            columns = [tokens.codes[at], tokens.codes[at + 1]]
            for i, on in ((2, triples[at]), (3, _both(triples)[at])):
                columns.append(np.where(on, tokens.codes[np.where(on, at + i, 0)], 0))
            yield window(tokens, at, columns)

    def window(tokens: _Tokens, at: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        same = tokens.part[at].astype(np.int64)
        for c in columns:
            same = np.unique(same, return_inverse=True)[1] * (len(tokens.words) + 1) + c
        _, one, n = np.unique(same, return_index=True, return_counts=True)
        taken = [pc.take(tokens.words, pa.array(c[one] - 1, mask=c[one] == 0)).cast(pa.binary()) for c in columns]
        padding = [pa.nulls(len(one), pa.binary())] * (LONGEST - len(columns))
        return pa.RecordBatch.from_arrays([pc.take(tokens.parts, pa.array(tokens.part[at][one])), *taken, *padding, pa.array(n)],
                                          names=["part", *WORDS, "n"])

    return count


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """``part, phrase, words, n``: the count of each word and phrase that occurs ``least`` times in its part.

    ``texts`` has ``part`` and ``text``.  ``words`` is the phrase's length; the row with length 0 and a NULL
    phrase holds the number of all words.  ASCII letters count as lower case.
    """
    texts = texts.select("part", F.col("text").cast("binary").alias("text"))
    frequent, packed = _Bitmap(bitmap_bits), "bucket int, rest binary, n binary"
    frequent.add(texts.mapInArrow(_hash_counts(_words_and_pairs), packed), least)
    frequent.add(texts.mapInArrow(_hash_counts(_triples(frequent)), packed), least)
    windows = texts.mapInArrow(_window_counts(frequent), f"part string, {', '.join(f'{w} binary' for w in WORDS)}, n long")
    level = sum(((F.grouping(w) == 0).cast("int") for w in WORDS), F.lit(0))
    sums = windows.rollup("part", *WORDS).agg(F.sum("n").alias("n"), level.alias("words"), F.grouping("part").alias("_all"))
    # A padded column ends the phrase, whose count the shorter level holds.
    real = F.element_at(F.array(F.lit(b""), *WORDS), F.col("words") + 1).isNotNull()
    phrase = F.when(F.col("words") > 0, F.concat_ws(" ", *(F.col(w).cast("string") for w in WORDS)))
    return sums.where((F.col("_all") == 0) & real & ((F.col("n") >= least) | (F.col("words") == 0))).select(
        "part", phrase.alias("phrase"), "words", "n")


def _highest(rows: DataFrame, group: str, order: list, most: int, name: str) -> DataFrame:
    """The first ``most`` rows of each group, ranked in shares first so that no task sorts a whole group."""
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    rank = F.row_number().over(Window.partitionBy(group, share).orderBy(*order))
    few = rows.withColumn(name, rank).where(F.col(name) <= most)
    return few.withColumn(name, F.row_number().over(Window.partitionBy(group).orderBy(*order))).where(F.col(name) <= most)


def collocations(docs: DataFrame, part: str = "lang", least: int = LEAST_COUNT, most: int = 2000,
                 bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """The ``most`` best collocations of each part of ``docs`` (``text`` and the ``part`` column).

    A phrase that occurs ``a`` times is cut in two where its parts, found ``l`` and ``r`` times, hold together
    least: ``score`` = 2,000,000 * a / (l + r), rounded down.  Phrases that mostly occur inside a longer one are
    left out.  Returns ``part``, ``rank`` (by score, count, then phrase), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (words of the part) and ``score``.  A NULL part is ``und``; NULL and empty texts have no words.
    """
    texts = docs.select(F.coalesce(part, F.lit("und")).alias("part"), "text")
    counts = written(phrase_counts(texts, least, bitmap_bits), "phrase-counts")
    phrases = counts.where("words > 1").select("part", "phrase", "words", F.col("n").alias("a"))

    def piece(start: str, length: str):
        return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumns({"first": piece("1", "k"), "rest": piece("k + 1", "words - k")})
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("words between 1 and 3").select("part", F.col("phrase").alias(side), F.col("n").alias(name)),
                         ["part", side])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("part", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = (phrases.where("words > 2").withColumn("length", F.explode(F.expr("sequence(2, words - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, words - length + 1)")))
              .select("part", piece("start", "length").alias("phrase"), F.col("a").alias("around"))
              .groupBy("part", "phrase").agg(F.max("around").alias("around")))
    own = scored.join(longer, ["part", "phrase"], "left").where(
        F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {INSIDE}"))
    best = _highest(own.select("part", "phrase", "a", "cut.l", "cut.r", "cut.score"), "part",
                    [F.desc("score"), F.desc("a"), F.asc("phrase")], most, "rank")
    totals = counts.where("words = 0").select("part", "n")
    return best.join(totals, "part").select("part", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents by language."""
    return collocations(read_table(spark, data_dir, "documents")).withColumnRenamed("part", "lang")
