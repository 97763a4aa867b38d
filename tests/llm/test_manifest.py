"""The manifest against a tree built directly, and witnesses that only the right rows pass."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pitchlab.llm.manifest import folded, manifest, row_digest


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def direct(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some leaves and each leaf's siblings on the way there."""
    proofs: list[list[str]] = [[] for _ in leaves]
    below, nodes = [[at] for at in range(len(leaves))], leaves
    while len(nodes) > 1:
        for at in range(len(nodes)):
            run = range(at // 8 * 8, min(at // 8 * 8 + 8, len(nodes)))
            for leaf in below[at]:
                proofs[leaf] += [nodes[other] for other in run if other != at]
        below = [sum(below[at : at + 8], []) for at in range(0, len(nodes), 8)]
        nodes = [digest(nodes[at : at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [4, 1])
def test_equals_a_tree_built_directly(spark, levels):
    sizes = {None: 1, "": 8, "a": 9, "b": 64, "ä": 65, "z": 200, "Z": 2}
    rows = [(at, lang, None if at % 7 == 0 else f"text é {at}" * (at % 5), "x") for at, lang in enumerate(l for l, n in sizes.items() for _ in range(n))]
    rows += [(5, "z", "again", "x"), (5, "z", "again", "x"), (None, "z", None, None)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, root string").withColumn("leaf", row_digest(*map(F.col, ("id", "lang", "text"))))
    found = manifest(docs, "lang", "id", levels=levels).withColumn("again", folded(F.col("leaf"), F.col("witness"))).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"id", "lang", "text", "leaf", "subroot", "root", "witness", "again"}

    def written(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for at, lang, text, _ in rows:
        leaf = digest([written(at), written(lang), written(text)])
        groups[lang].append((at is not None, at or 0, leaf))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: direct([leaf for *_, leaf in sorted(groups[lang])]) for lang in order}
    root, tops = direct([trees[lang][0] for lang in order])
    expected = sorted(
        (leaf, trees[lang][0], "".join(proof + top))
        for lang, top in zip(order, tops, strict=True)
        for (*_, leaf), proof in zip(sorted(groups[lang]), trees[lang][1], strict=True)
    )
    assert sorted((row.leaf, row.subroot, "".join(s.left + s.right for s in row.witness)) for row in found) == expected
    assert all(row.root == row.again == root for row in found)


def test_changed_rows_fail_and_an_empty_table_stays_empty(spark):
    docs = spark.range(30).select("id", F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    changed = folded(F.sha2(F.lit("other"), 256), F.col("witness"))
    assert manifest(docs, "lang", "id").where(changed == F.col("root")).isEmpty()
    assert manifest(docs.limit(0), "lang", "id").isEmpty()
    alone = manifest(docs.limit(1), "lang", "id").first()
    assert alone.root == alone.subroot == alone.leaf and alone.witness == []
