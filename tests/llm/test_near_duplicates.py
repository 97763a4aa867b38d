"""SimHash fingerprints, groups and components, against direct computation."""

from __future__ import annotations

import random

import xxhash

from pitchlab.operators.components import connected_components
from pitchlab.llm.simhash import block_choices, close_pairs, drop_near_duplicates, fingerprint, near_duplicate_groups


def reached(nodes: list[int], linked) -> dict[int, int]:
    """The smallest node that each node reaches, by a plain search."""
    least: dict[int, int] = {}
    for node in sorted(nodes):
        todo = [] if node in least else [node]
        while todo:
            one = todo.pop()
            least[one] = node
            todo += [other for other in nodes if other not in least and other not in todo and linked(one, other)]
    return least


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(each.encode(), 42) for each in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [(None, 1), (7, 7)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    pairs = {(a, b) for a, b in links if a is not None and a != b}
    nodes = sorted({node for pair in pairs for node in pair})
    assert found == reached(nodes, lambda a, b: (a, b) in pairs or (b, a) in pairs)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_agree_under_some_mask():
    rng = random.Random(4)
    for fingerprints in (10, 1 << 20, 1 << 30):
        masks = block_choices(4, fingerprints)
        for _ in range(200):
            flips = sum(1 << bit for bit in rng.sample(range(64), 4))
            assert any(not flips & mask for mask in masks)


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(6):
        prints |= {value ^ 1 << rng.randrange(64) for value in list(prints)[:60] for _ in range(2)}
    alone = rng.getrandbits(63)
    prints |= {alone, alone ^ (1 << 63 | 1)}
    prints = {value - (value >> 63 << 64) for value in prints}
    links = close_pairs(spark.createDataFrame([(value,) for value in prints], "fingerprint long"), 4)
    found = {row.node: row.component for row in connected_components(links).collect()}
    expected = reached(list(prints), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert {value: found.get(value, value) for value in prints} == expected


def test_groups_of_documents(spark):
    rng = random.Random(8)
    base = [" ".join(rng.choice("Alpha beta GAMMA delta eps zeta été".split()) for _ in range(n)) for n in (90, 60, 3, 1)]
    texts = [None, "", "\n", *base, base[0] + " tail", base[0], base[1].upper(), "x " + base[1]]
    rows = [(i + 5, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = {row.doc_id: row for row in near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(text, 4) for i, text, _ in rows}
    assert {i: row.fingerprint % 2**64 for i, row in found.items()} == prints
    assert prints[5] == fingerprint(b"", 4) == 0
    expected = reached(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: row.component_id for i, row in found.items()} == expected
    assert {row.doc_id for row in drop_near_duplicates(docs).collect()} == set(expected.values())
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, "only one of its kind"), (7, "copied text here"), (7, "copied text here"), (None, "copied text here"), (None, "no id twice"), (None, "no id twice")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)
