r"""Chat conversations as prefix trees: shared opening turns are tokenized and emitted once.

A turn is written ``### role:``, new line, text, ``</turn>``, new line.  Inside roles and texts a
backslash goes before every backslash and every control string, so reading is exact.

A node stands for a turn together with all turns before it.  Conversations with the same opening
turns share those nodes.  Within a tree (one first turn) nodes are laid out depth-first:

* ``offset``: where the node's tokens stand in the tree's sequence;
* ``position``: the position id of its first token, counted along its own conversation;
* ``attends``: the ranges of the sequence that hold its ancestors; besides these a token attends to
  the earlier tokens of its own node;
* ``loss_from``, ``loss_to``: which of its tokens are learned (an assistant's text, nothing else).

Nodes that only one conversation has follow each other without a gap, so their ancestors are the
shared ones and one further range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changeflow.llm.shared import written
from changeflow.operators.ordered import running_sum

HEAD, MARK, END = "### ", ":\n", "</turn>\n"
LEARNED = "assistant"
_CONTROL = re.compile(r"\\|###|</turn>")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*):\n(.*)</turn>\n", re.DOTALL)


def escaped(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _definition(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file


def _tokenized(definition):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                roles, texts = part.column(1).to_pylist(), part.column(2).to_pylist()
                strings = [s for role, text in zip(roles, texts)
                           for s in (HEAD + escaped(role, _ROLE_CONTROL) + MARK, escaped(text), END)]
                ids = [e.ids for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
                heads, bodies, ends = ids[::3], ids[1::3], ids[2::3]
                first = [len(h) for h in heads]
                last = [len(h) + len(b) * (role == LEARNED) for h, b, role in zip(heads, bodies, roles)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([h + b + e for h, b, e in zip(heads, bodies, ends)], pa.list_(pa.int32())),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    names=["node", "token_ids", "loss_from", "loss_to"])

    return tokenize


def prefix_paths(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with ``place``, ``node``, ``parent``, ``tree`` and ``leaf``.

    Turns go by ``turn``, equal ones by role and content; repeated rows stay repeated turns.  NULL
    roles and texts count as empty; rows without ``conv_id`` form one conversation.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("_own", F.xxhash64("text"))
    own = Window.partitionBy("conv_id").orderBy("turn", "role", "_own")
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The combined hashes of all turns up to this one, each with its place, name the prefix.
    names = [F.lpad(F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far)), 16, "0")
             for salt in (1, 2)]
    return (turns.withColumn("place", F.row_number().over(own)).withColumn("node", F.concat(*names))
            .withColumns({"parent": F.lag("node").over(Window.partitionBy("conv_id").orderBy("place")),
                          "tree": F.first("node").over(whole), "leaf": F.last("node").over(whole)})
            .drop("_own", "turn"))


def format_conversations(turns: DataFrame, tokenizer_file: str) -> tuple[DataFrame, DataFrame]:
    """The prefix trees' nodes (see above), and ``conv_id, place, node``: each conversation's way through them.

    The tokenizer must be byte-level, so that its ids decode to the exact text.
    """
    steps = written(prefix_paths(turns), "turns")
    texts = steps.select("node", "role", "text").dropDuplicates(["node"])
    tokens = written(texts.mapInArrow(_tokenized(_definition(turns, tokenizer_file)),
                                      "node string, token_ids array<int>, loss_from int, loss_to int"), "tokens")
    # One conversation stands for all with the same turns.
    first = steps.groupBy("leaf").agg(F.min(F.struct("conv_id")).alias("first")).select("leaf", "first.conv_id")
    own = steps.alias("s").join(first.alias("f"), (F.col("s.leaf") == F.col("f.leaf"))
                                & F.col("s.conv_id").eqNullSafe(F.col("f.conv_id")), "left_semi").drop("role", "text")
    shared = own.groupBy("node").agg((F.count("*") > 1).alias("shared"))
    so_far = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = own.join(tokens.select("node", F.size("token_ids").cast("long").alias("n")), "node").join(shared, "node")
    common = F.collect_list(F.when(F.col("shared"), F.col("node"))).over(so_far)
    laid = sized.withColumns({
        "common": common, "position": F.sum("n").over(so_far) - F.col("n"),
        "alone": F.coalesce(F.sum(F.when(~F.col("shared"), F.col("n"))).over(so_far), F.lit(0)) - F.when(
            F.col("shared"), 0).otherwise(F.col("n"))})
    path = F.when(F.col("shared"), F.col("common")).otherwise(F.concat("common", F.array("leaf")))
    branch = F.conv(F.substring(F.get(path, F.lit(1)), 1, 15), 16, 10).cast("double")  # deals out a large tree
    laid = written(laid.dropDuplicates(["node"]).withColumns({"path": path, "branch": branch}), "nodes")
    placed = written(running_sum(laid, ["tree"], ["branch", "path", "place"], "n", "end")
                     .withColumn("offset", F.col("end") - F.col("n")), "layout")
    above = (placed.select("node", F.explode("common").alias("up")).where("node <> up")
             .join(placed.select(F.col("node").alias("up"), "offset", "end"), "up")
             .groupBy("node").agg(F.sort_array(F.collect_list(F.struct(F.col("offset").alias("start"), "end"))).alias("above")))
    alone = F.array(F.struct((F.col("offset") - F.col("alone")).alias("start"), F.col("offset").alias("end")))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    attends = F.concat(F.coalesce("above", none), F.when(F.col("alone") > 0, alone).otherwise(none))
    nodes = (placed.join(above, "node", "left").join(tokens, "node")
             .select("tree", "node", "parent", "offset", "position", attends.alias("attends"),
                     "token_ids", "loss_from", "loss_to"))
    return nodes, steps.select("conv_id", "place", "node")


def read_conversations(nodes: DataFrame, paths: DataFrame, tokenizer_file: str) -> DataFrame:
    """``conv_id, turns``: every conversation decoded from its nodes' tokens, turns in order.

    A turn has ``role``, ``text``, ``learned`` (the text under the loss) and ``chars``, its formatted length.
    """
    definition = _definition(nodes, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            ids, first, last = (batch.column(i).to_pylist() for i in (1, 2, 3))
            whole = tokenizer.decode_batch(ids, skip_special_tokens=False)
            learned = tokenizer.decode_batch([x[a:b] for x, a, b in zip(ids, first, last)], skip_special_tokens=False)
            turns = [_TURN.fullmatch(text).groups() for text in whole]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([unescaped(r) for r, _ in turns], pa.string()),
                 pa.array([unescaped(t) for _, t in turns], pa.string()),
                 pa.array([unescaped(t) for t in learned], pa.string()), pa.array([len(t) for t in whole], pa.int64())],
                names=["node", "role", "text", "learned", "chars"])

    decoded = (nodes.select("node", "token_ids", "loss_from", "loss_to")
               .mapInArrow(decode, "node string, role string, text string, learned string, chars long"))
    turn = F.struct("place", "role", "text", "learned", "chars")
    return (paths.join(decoded, "node").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
