"""Near-duplicate documents by b-bit MinHash.

1. Every text becomes its set of word shingles (64-bit hashes).  Equal sets form one class, so
   copies are never compared with each other.
2. A class keeps the minimum of its set under ``BANDS * ROWS`` hash functions: whole minima are
   combined into one key per band, and the low two bits of each are packed into a signature.
3. Classes that share a band key are candidates.  Within a key, every member is first compared
   with its centre (a star: links grow with members, not with pairs); only members that
   stay outside the key's largest component are then compared with the members of the others.
   Pairs inside one component can add nothing, so no connection is lost.  These members visit the
   others block by block, so no task holds a large key and only links leave the tasks.
4. A candidate pair passes if its signature's collision-corrected similarity is within the
   estimate's error of the threshold, and becomes a link if the full sets confirm it.

With 24 bands of 4 rows a pair at similarity 0.8 shares no key with probability 3e-6.  All joins merge
sorted sides: many small broadcasts in a row would fill the driver's memory with threads and tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.shared import written
from changeflow.sources.tables import read_table

BANDS, ROWS = 24, 4
BITS = 2  # low bits kept of each minimum
LANES = 64 // BITS  # minima in one packed word of the signature
SIGNATURE = tuple(f"bits{i}" for i in range(BANDS * ROWS // LANES))
BLOCK = 400_000  # shingles of a key's members that other members visit at once
#: The estimate's standard error is at most 0.06 here; five of them are allowed.
SLACK = 0.3

_RANDOM = np.random.default_rng(20240303)
_SYMBOLS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_SYMBOLS[65:91] = _SYMBOLS[97:123]  # A-Z count as a-z
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = 0x9E3779B97F4A7C15
_FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 20  # bytes of text hashed at once, up to the next white space
_SPACE = re.compile(rb"[ \t\n\v\f\r]")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = {}


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 ``text``, in order; ASCII letters in either case agree."""
    parts, start = [], 0
    while len(text) - start > _PIECE:
        space = _SPACE.search(text, start + _PIECE)
        end = space.start() if space else len(text)
        parts.append(_hashes(text[start:end]))
        start = end
    return np.concatenate([*parts, _hashes(text[start:])])


def _hashes(text: bytes) -> np.ndarray:
    symbols = np.frombuffer(text, np.uint8)
    n = len(symbols)
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 16)
        _POWERS.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 2**64), size))
    edges = np.flatnonzero(np.diff(_IS_WORD[symbols], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_SYMBOLS[symbols] * _POWERS["up"][:n], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _POWERS["down"][starts])


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one shingle."""
    h = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(h):
        return h
    width = min(words, len(h))
    run = h[: len(h) - width + 1]
    for i in range(1, width):
        run = _mixed(run * np.uint64(_BASE) + h[i: len(h) - width + 1 + i])
    return np.unique(run)


def _minima(shingles: np.ndarray) -> np.ndarray:
    return reduce(np.minimum, ((shingles[i: i + 4096] * _FACTORS[:, None]).min(axis=1)
                               for i in range(0, len(shingles), 4096)))


def _sketches(words: int):
    lanes = np.arange(LANES, dtype=np.uint64) * np.uint64(BITS)
    salt = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, packed = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    keys.append(None)
                    packed.append([None] * len(SIGNATURE))
                    continue
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                low = _minima(shingles)
                keys.append(_mixed((low.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
                                   + salt).view(np.int64))
                low = (_mixed(low) & np.uint64(2**BITS - 1)).reshape(-1, LANES)
                packed.append(np.bitwise_or.reduce(low << lanes, axis=1).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), *(pa.array(c, pa.int64()) for c in zip(*packed))]
                if sizes else [pa.array([], t) for t in (batch.column(0).type, pa.int64(), pa.binary(),
                                                         pa.list_(pa.int64()), *[pa.int64()] * len(SIGNATURE))],
                names=["doc_id", "n_shingles", "digest", "keys", *SIGNATURE])

    return sketch


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([shingle_set(t.as_py(), words).tobytes() for t in part.column(1)],
                                              pa.binary())], names=["node", "shingles"])

    return sets


def _confirmed(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


_MEETING = "key long, p int, q int, guest boolean, node long, component long, in_main boolean"


def _pairs_to_check(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each guest of a block with the members at home there that it isn't connected with."""
    guest, node, component, main = (rows[c].to_numpy() for c in ("guest", "node", "component", "in_main"))
    for i in np.flatnonzero(guest):  # two guests of each other meet once
        yield i, ~guest & (component != component[i]) & (main | (node > node[i]))


def _promising(percent: int):
    """The rows of a block that have a partner there by size and signature."""

    def choose(rows: pa.Table) -> pa.Table:
        n, bits = rows["n"].to_numpy(), np.stack([rows[c].to_numpy().view(np.uint64) for c in SIGNATURE])
        each, chance, chosen = np.uint64(int("01" * LANES, 2)), 1 / 2**BITS, np.zeros(len(n), bool)
        for i, open_to in _pairs_to_check(rows):
            differ = bits ^ bits[:, i: i + 1]
            differ = np.bitwise_count((differ | differ >> np.uint64(1)) & each).sum(axis=0, dtype=np.int64)
            similarity = (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)
            found = open_to & (np.minimum(n, n[i]) * 100 >= np.maximum(n, n[i]) * percent) & (similarity >= percent / 100 - SLACK)
            chosen |= found
            chosen[i] |= found.any()
        return rows.select(_MEETING.replace(",", "").split()[::2]).filter(pa.array(chosen))

    return choose


def _compared(percent: int):
    """One link of each guest to every other component that it has links to."""

    def compare(rows: pa.Table) -> pa.Table:
        node, component = rows["node"].to_numpy(), rows["component"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        marked, a, b = np.zeros(ids.max() + 1, np.int32), [], []
        for i, open_to in _pairs_to_check(rows):
            own = ids[starts[i]: starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[ids], starts)
            marked[own] = 0
            linked = np.flatnonzero(open_to & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            a += [node[i]] * len(linked)
            b += node[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _similarity(x: str, y: str) -> Column:
    """Collision-corrected similarity of two packed signatures."""
    each = int("01" * LANES, 2)
    differ = sum((F.bit_count((F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}")).bitwiseOR(
        F.shiftrightunsigned(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}")), 1))).bitwiseAND(F.lit(each)))
        for c in SIGNATURE), F.lit(0))
    chance = 1 / 2**BITS
    return (1 - differ / (BANDS * ROWS) - chance) / (1 - chance)


def _plausible(x: str, y: str, percent: int) -> Column:
    few, many = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    return (few * 100 >= many * percent) & (_similarity(x, y) >= percent / 100 - SLACK)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``min_percent``
    hundredths; ``component_id`` is the smallest ``doc_id`` reachable by links and ``kept`` marks
    it.  Words end at ASCII white space and ASCII letters count as lower case.  A text with fewer
    than ``shingle_words`` words is one shingle; NULL, empty and blank texts have none and link
    with nothing.  Rows with the same ``doc_id`` count as one document.  A row without ``doc_id``
    takes part in no link and is kept.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = ("doc_id long, n_shingles long, digest binary, keys array<long>, "
              + ", ".join(f"{c} long" for c in SIGNATURE))
    sketches = written(texts.mapInArrow(_sketches(shingle_words), schema), "sketches")

    # One row stands for each class of equal sets: that of its smallest id.
    found = sketches.where("digest is not null and doc_id is not null")
    classes = written(found.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), *SIGNATURE, "keys")).alias("x")),
        "classes")
    placed_keys = classes.select("x.node", F.explode("x.keys").alias("key"))
    shared = placed_keys.groupBy("key").count().where("count > 1").select("key")
    signed = classes.select("x.node", F.struct("x.node", "x.n", *(f"x.{c}" for c in SIGNATURE)).alias("x"))
    members = placed_keys.join(shared.hint("merge"), "key", "left_semi").join(signed.hint("merge"), "node").select("key", "x")
    members = written(members, "members")
    # The centre of a key is the member with the largest keys: an original rather than a changed copy.
    sizes = members.groupBy("key").count()
    weights = members.join(sizes.hint("merge"), "key").groupBy("x.node").agg(F.sum("count").alias("weight"))
    centre = F.max(F.struct("weight", -F.col("node"), "x"))
    centres = (members.select("key", "x", "x.node").join(weights.hint("merge"), "node").groupBy("key").agg(centre.alias("c"))
               .select("key", F.col("c.x").alias("y")))
    members = members.join(centres.hint("merge"), "key")

    wanted = members.select(F.col("x.node").alias("doc_id")).distinct()
    sets = written(texts.join(wanted.hint("merge"), "doc_id", "left_semi").mapInArrow(_sets(shingle_words),
                                                                        "node long, shingles binary"), "sets")

    stars = (members.where("x.node <> y.node").where(_plausible("x", "y", min_percent))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    for end in ("a", "b"):
        stars = stars.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}")).hint("merge"), end)
    stars = written(stars.select("a", "b", "of_a", "of_b").mapInArrow(_confirmed(min_percent), "a long, b long"), "links")
    placed = connected_components(stars)

    # What the stars left apart: members outside their key's largest component visit the others.
    at = (members.select("key", "x.*").join(placed.hint("merge"), "node", "left")
          .withColumn("component", F.coalesce("component", "node")))
    sizes = at.groupBy("key", "component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    main = sizes.groupBy("key").agg(F.max(F.struct("size", "component", "shingles")).alias("main"), F.sum("shingles").alias("all")) \
        .where("all > main.shingles")
    at = (at.join(main.hint("merge"), "key").withColumn("in_main", F.col("component") == F.col("main.component"))
          .withColumns({"homes": F.ceil(F.col("all") / BLOCK), "visits": F.ceil((F.col("all") - F.col("main.shingles")) / BLOCK)}))
    meetings = F.expr("""concat(
        transform(sequence(0, visits - 1), p -> struct(int(p) as p, int(pmod(xxhash64(node), homes)) as q, false as guest)),
        if(in_main, array(), transform(sequence(0, homes - 1), q -> struct(int(pmod(hash(node), visits)) as p, int(q) as q, true as guest))))""")
    dealt = at.select("key", "node", "component", "in_main", "n", *SIGNATURE, F.inline(meetings))
    promising = dealt.groupBy("key", "p", "q").applyInArrow(_promising(min_percent), _MEETING)
    rest = (promising.join(sets.hint("merge"), "node").groupBy("key", "p", "q")
            .applyInArrow(_compared(min_percent), "a long, b long"))
    links = stars.unionByName(written(rest, "links"))
    same_set = (found.join(classes.select("digest", "x.node").hint("merge"), "digest")
                .select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    final = connected_components(links.unionByName(same_set))
    component = F.coalesce("component", "doc_id")
    return (sketches.select("doc_id", "n_shingles").join(final.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)
