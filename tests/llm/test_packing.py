"""Packing is a round trip, and the curve visits every cell once, step by step."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchlab.llm.packing import default_ranks, hilbert_keys, pack_documents
from pitchlab.llm.tokens import tokenizer


@pytest.mark.parametrize(("axes", "depth"), [(2, 3), (3, 2), (3, 3)])
def test_neighbours_on_the_curve_touch(axes, depth):
    points = np.array(list(product(range(1 << depth), repeat=axes)))
    keys = hilbert_keys(points, depth)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


TEXTS = [None, "", " ", "one", " two  three\n four", "it's a\n\nday \t", "été <|endoftext|> 123,5", "a<|endoftext|>\n<|endoftext|>b  <|endoftext|>", "tail ", " x   y"] + [
    f"Word{i} " * (i * 7 % 90) for i in range(60)
]


def test_ids_equal_the_published_tokenizer(spark):
    reference = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    words = tokenizer(default_ranks())
    for text in TEXTS[1:]:
        assert words.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(TEXTS)], "doc_id long, text string, place int")
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, default_ranks(), length=64).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, ids, row.doc_tokens))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert int(ends[-1]).bit_count() == 1 and ends[-1] <= 64
    words = tokenizer(default_ranks())
    for i, text in enumerate(TEXTS):
        ids = [token for _, part, _ in sorted(documents[i]) for token in part]
        assert ids == [*words.ids(text or "").tolist(), 1] and documents[i][0][2] == len(ids)
    assert pack_documents(docs.limit(0), default_ranks()).count() == 0
