"""Aligned tokens against both tokenizers run over whole texts and cut directly."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from pitchlab.llm.alignment import aligned, default_model, group_ends, with_link_counts
from pitchlab.llm.packing import default_ranks

WORDS = ["alignment", "naïve", "Straße,", "it's", "12,345", "the", "<|endoftext|>", "<s>", "<0x41>", "漢字かな", " ", "a\tb", "é", "😀!", "x" * 70]
GAPS = [" ", " ", " ", " ", "\n", "\n\n", "  ", " \n", "\t", "\r\n", "　"]


def texts() -> list[str | None]:
    draw = random.Random(4)
    made = ["".join(draw.choice(WORDS) + draw.choice(GAPS) for _ in range(draw.randrange(1, 40))) for _ in range(300)]
    return [None, "", " ", "\n", "\na", " a", "a\n", "▁x", "fine words", "fine words", "a\x00b", "漢" * 20_000, *made]


def direct(text: str | None, one: Tokenizer, other: sentencepiece.SentencePieceProcessor):
    """Groups and links by walking through every byte position."""
    if not text:
        return "", []
    body = (" " + text).encode()
    a, b = one.encode(" " + text, add_special_tokens=False), other.encode(text, num_threads=1)
    alphabet = {char: byte for byte, char in byte_characters().items()}
    ids = a.ids  # Each access copies the list.
    parts_a = [bytes(alphabet[char] for char in token) for token in a.tokens]
    parts_b = [bytes([int(p[3:-1], 16)]) if other.IsByte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(other.IdToPiece, b))]
    if b"".join(parts_a) != body or b"".join(parts_b) != body:
        return "", []
    owner_a = [at for at, part in enumerate(parts_a) for _ in part]
    owner_b = [at for at, part in enumerate(parts_b) for _ in part]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, part_a, part_b = [], [], []
    for at, (x, y) in enumerate(zip(owner_a, owner_b)):
        part_a += [x] if x not in part_a[-1:] else []
        part_b += [y] if y not in part_b[-1:] else []
        last = at + 1 == len(body)
        if last or (owner_a[at + 1] != x and owner_b[at + 1] != y):
            groups.append(",".join(str(ids[i]) for i in part_a) + "|" + ",".join(str(b[i]) for i in part_b))
            part_a, part_b = [], []
    return ";".join(groups), [(ids[x], b[y]) for x, y in links]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {byte: chr(byte) for byte in shown} | {byte: chr(256 + at) for at, byte in enumerate(hidden)}


def test_equals_a_direct_walk_over_the_bytes(spark):
    folder = Path(os.environ["TOKENIZER_DIR"])
    one = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    docs = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts())], "doc_id long, text string, links string").repartition(5)
    found = {row.doc_id: row for row in with_link_counts(aligned(docs, default_ranks(), default_model())).collect()}
    expected = [direct(text, one, other) for text in texts()]
    counts = Counter(link for _, links in expected for link in links)
    most: Counter = Counter()
    for (_, b), count in counts.items():
        most[b] = max(most[b], count)
    assert len(found) == len(expected)
    for at, (groups, links) in enumerate(expected):
        row = found[at]
        assert row.groups == groups, texts()[at]
        sides = [side.count(",") + 1 for group in groups.split(";") if group for side in group.split("|")]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(sides[::2]), sum(sides[1::2]), len(sides) // 2)
        assert (row.n_links, row.count_sum) == (len(links), sum(counts[link] for link in links))
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)
    assert aligned(docs.limit(0), default_ranks(), default_model()).isEmpty()


def test_cuts_lie_where_both_sides_end():
    draw = random.Random(6)
    for _ in range(500):
        length = draw.randrange(1, 60)
        a, b = (np.array(sorted({length, *draw.choices(range(1, length + 1), k=draw.randrange(1, 40))})) for _ in range(2))
        found = group_ends(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[found].tolist() == sorted(set(a) & set(b))
