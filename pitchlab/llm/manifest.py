"""A Merkle tree over a table: one digest for all rows, and for each row a witness that it is among them."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlab.operators.ordering import number_rows
from pitchlab.operators.sizing import small_side
from pitchlab.plans.workspace import checkpoint

BRANCHES = 8
#: Levels of the trees that tasks grow on their own, each over 8**4 nodes; their roots are nodes further up.
LEVELS = 4
WITNESS = "array<struct<left:string,right:string>>"


class Subtree:
    """A finished node with its partial witness: the siblings that came before and after it so far."""

    __slots__ = ("digest", "left", "parent", "right")

    def __init__(self, digest: str, left: str) -> None:
        self.digest, self.left, self.right = digest, left, ""
        self.parent: Subtree | None = None


class GrowingTree:
    """A tree that grows by appends. Each open subtree carries its witness, and every later sibling extends it."""

    def __init__(self) -> None:
        self.open: list[list[Subtree]] = []

    def append(self, digest: str, level: int = 0) -> Subtree:
        if level == len(self.open):
            self.open.append([])
        siblings = self.open[level]
        node = Subtree(digest, "".join(one.digest for one in siblings))
        for one in siblings:
            one.right += digest
        siblings.append(node)
        if len(siblings) == BRANCHES:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        parent = self.append(sha256("".join(one.digest for one in siblings).encode()).hexdigest(), level + 1)
        for one in siblings:
            one.parent = parent

    def finish(self, height: int) -> str:
        """Close what is open below ``height`` and return the root there."""
        for level in range(height):
            if self.open[level]:
                self._close(level)
        return self.open[height][0].digest


def height_of(nodes: int, levels: int) -> int:
    """Levels above the leaves of a tree, or of one block of it."""
    height = 0
    while height < levels and BRANCHES**height < nodes:
        height += 1
    return height


def block_root(levels: int) -> Callable[[pa.Table], pa.Table]:
    """Grows one block of a tree; its root is a node further up, at the block's place."""
    def grow(block: pa.Table) -> pa.Table:
        size, tree = block["size"][0].as_py(), GrowingTree()
        for digest in block.sort_by("place")["digest"].to_pylist():
            tree.append(digest)
        root, first = tree.finish(height_of(size, levels)), block.slice(0, 1)
        above = pa.array([-(-size // BRANCHES**levels)], pa.int64())
        return pa.table({"tree": first["tree"], "place": first["block"], "size": above, "digest": [root]})

    return grow


def block_witnesses(levels: int) -> Callable[[pa.Table], pa.Table]:
    """Grows one block of a tree and gives its nodes their witnesses up to the block's root."""
    def grow(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("place"), GrowingTree()
        nodes = [tree.append(digest) for digest in block["digest"].to_pylist()]
        tree.finish(height_of(block["size"][0].as_py(), levels))
        left, right, ends = [], [], [0]
        for node in nodes:
            while node.parent is not None:
                left.append(node.left)
                right.append(node.right)
                node = node.parent
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        return block.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    return grow


def layers_of(nodes: DataFrame, largest: int, levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of blocks of those, and so on up to one node per tree.

    A node has its ``tree``, its ``place`` there from 0, the tree's ``size`` in nodes and a
    ``digest``; the largest tree has ``largest`` nodes. Each task appends one aligned block.
    """
    layers, most = [], BRANCHES**levels
    while True:
        layers.append(nodes.withColumn("block", F.floor(F.col("place") / most).cast("long")))
        blocks = layers[-1].select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
        nodes = checkpoint(blocks.applyInArrow(block_root(levels), "tree long, place long, size long, digest string"))
        if largest <= most:
            return [*layers, nodes]
        largest = -(-largest // most)


def with_witnesses(layers: list[DataFrame], levels: int) -> DataFrame:
    """The nodes of the lowest layer with their ``witness`` up to the root of their tree."""
    above = None
    for layer in reversed(layers[:-1]):
        schema = StructType([*layer.schema, *StructType.fromDDL(f"witness {WITNESS}")])
        inside = layer.groupBy("tree", "block").applyInArrow(block_witnesses(levels), schema)
        if above is not None:
            upper = checkpoint(above.select("tree", F.col("place").alias("block"), F.col("witness").alias("above")))
            inside = inside.join(small_side(upper), ["tree", "block"]).withColumn("witness", F.concat("witness", "above")).drop("above")
        above = inside.drop("block")
    return above


def row_digest(*values: Column) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and its text, or ``-`` for a null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``witness``; columns with these names are replaced.

    The column ``leaf`` holds each row's digest (see :func:`row_digest`). The rows of one
    ``group`` form a tree by ascending ``order``: runs of eight nodes, the last one with
    fewer, become one node each, until one is left, the subroot. Subroots, by ascending
    group, form the tree of the root in the same way. Digests are SHA-256 of the joined
    hexadecimal digests below. ``witness`` lists per level the siblings left and right of
    the way to the root; :func:`folded` computes the root from it.

    Null groups and order values come first. Rows with equal order values go by their
    digest, so repeated rows are leaves of their own and the root doesn't depend on how the
    table is stored. An empty table gives no rows. Keep ``rows`` narrow: they are shuffled.
    """
    names = [name for name in rows.columns if name not in ("subroot", "root", "witness")]
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*names).alias("row"))
    numbered = number_rows(leaves, [F.asc_nulls_first("group"), F.asc_nulls_first("order"), F.asc("digest")], checkpoint)
    trees = checkpoint(numbered.groupBy(F.col("group").alias("of")).agg(F.min("seq").alias("tree"), F.count("*").alias("size")))
    largest, count = trees.agg(F.max("size"), F.count("*")).first()
    nodes = numbered.join(small_side(trees), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("seq") - F.col("tree")).alias("place"), "size", "digest", "row"
    )
    layers = layers_of(nodes, largest or 0, levels)
    # A tree is named after its first row, so the order of the names is that of the groups.
    subroots = number_rows(layers[-1].select(F.col("tree").alias("of"), "digest"), [F.col("of")], checkpoint).select(
        F.lit(0).cast("long").alias("tree"), (F.col("seq") - 1).alias("place"), F.lit(count).cast("long").alias("size"), "digest", "of"
    )
    upper = layers_of(subroots, count, levels)
    root = upper[-1].first()
    above = checkpoint(with_witnesses(upper, levels).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), F.col("witness").alias("above")))
    return with_witnesses(layers, levels).join(small_side(above), "tree").select(
        *[F.col("row")[name].alias(name) for name in names], "subroot",
        F.lit(root and root["digest"]).alias("root"), F.concat("witness", "above").alias("witness"),
    )


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness give; it equals the table's root only for the leaf as it was."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness, joined from the leaf up, left to right."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), "")
