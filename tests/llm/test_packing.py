"""Tokenized pieces against the tokenizer itself, and packed sequences against their bounds."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm.packing import assign_sequences, packed_sequences, packing_plan, tokenized_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with unusual characters.
TEXTS = [None, "", "Hello, world. Don't stop", "a.'s b,'t <|endoftext|>. ſtraße İ ́x µ", "x\x85y\x1fz w\tv\n\n", "word " * 300]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    tokenizer, ids = Tokenizer.from_file(FILE), defaultdict(list)
    rows = assign_sequences(tokenized_pieces(docs, FILE, capacity=64), capacity=64)
    for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length <= 64
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert dict(ids) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    for r in packed_sequences(rows).collect():
        assert len(r.token_ids) == 4 * sum(r.lengths) <= 4 * 64


def test_no_pieces(spark):
    assert assign_sequences(spark.createDataFrame([], "doc_id long, length long")).count() == 0


def test_one_common_length_fills_sequences(spark):
    rows = assign_sequences(spark.range(1000).selectExpr("id as doc_id", "cast(16 as long) as length"), capacity=64).collect()
    assert Counter(Counter(r.sequence_id for r in rows).values()) == {4: 250}
    assert {r.offset for r in rows} == {0, 16, 32, 48}


@pytest.mark.parametrize("capacity", [1, 20])
@settings(max_examples=60, deadline=None)
@given(data=st.data())
def test_plan_places_every_piece_once(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 50)))
    plan, placed = packing_plan(counts, capacity), Counter()
    for pattern, n in plan:
        assert n > 0 and sum(length * k for length, k in pattern) <= capacity
        for length, k in pattern:
            placed[length] += k * n
    assert placed == Counter(counts)
    total = sum(length * n for length, n in counts.items())
    assert sum(n for _, n in plan) <= 2 * -(-total // capacity)
