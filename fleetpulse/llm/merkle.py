"""Merkle manifest of a table: digests that prove which rows it holds, and a witness for every row.

Rows become leaves, each group of rows a tree, and the roots of the groups one more tree.
A tree grows by appending. It keeps a list of open subtrees, each with the partial
witnesses of its leaves; whenever two open subtrees of one size meet, both get the other's
digest as the next step of their witnesses. Large trees are cut into aligned blocks that
grow in separate tasks; the roots of the blocks are then appended to a tree of their own.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetpulse.llm.frames import stored

BLOCK_LEVELS = 12       # 4,096 leaves grow in one task
LEFT, RIGHT = "<", ">"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class GrowingTree:
    """A binary Merkle tree over hexadecimal digests that knows the witness of every leaf so far.

    A step of a witness is the sibling's digest behind a mark for its side, or empty where a
    subtree has no sibling and is hashed alone.
    """

    def __init__(self):
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, int, str]] = []      # level, first leaf and digest, largest subtree first

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._attach(0, len(self.witnesses) - 1, digest)

    def _attach(self, level: int, first: int, digest: str) -> None:
        while self.open and self.open[-1][0] == level:
            _, start, left = self.open.pop()
            for witness in self.witnesses[start:first]:
                witness.append(RIGHT + digest)
            for witness in self.witnesses[first:]:
                witness.append(LEFT + left)
            level, first, digest = level + 1, start, _digest(left + digest)
        self.open.append((level, first, digest))

    def close(self, level: int = 0) -> str:
        """Join what is open and return the root, which is at least ``level`` steps above the leaves."""
        while len(self.open) > 1 or self.open[0][0] < level:
            at, first, digest = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append("")
            self._attach(at + 1, first, _digest(digest))
        return self.open[0][2]


def row_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_index``, the place of each row in its ``_group`` from 0, and ``_total``, the group's size.

    Rows are dealt out by ranges, so that a large group spreads over many tasks; only the
    row counts of the ranges meet in a window.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("_group", *order, "_tie")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                    .drop("_tie", *order).withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33)
    whole = Window.partitionBy("_of")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(part.alias("_part"), F.col("_group").alias("_of")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_part", "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("_total"))
    return placed.join(runs, (part == F.col("_part")) & F.col("_group").eqNullSafe(F.col("_of"))).withColumn(
        "_index", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_of", "_shift")


def _blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Grow every aligned block of nodes; adds ``witness``, and ``_top``, the block's root, to its first node."""

    def grown(block: pa.Table) -> pa.Table:
        block, tree = block.sort_by("_index"), GrowingTree()
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        top = tree.close(levels if block.column("_total")[0].as_py() > 1 << levels else 0)
        return block.append_column("witness", pa.array(tree.witnesses, pa.list_(pa.string()))).append_column(
            "_top", pa.array([top] + [None] * (block.num_rows - 1), pa.string()))

    schema = StructType([*nodes.schema, StructField("witness", ArrayType(StringType())), StructField("_top", StringType())])
    return stored(nodes.groupBy("_group", F.shiftright("_index", levels)).applyInArrow(grown, schema), "blocks")


def _witnessed(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Whole witnesses of numbered nodes, and the root of each group as ``_group, root``."""
    most = nodes.agg(F.max("_total")).first()[0] or 0
    layers = [_blocks(nodes, levels)]
    while most > 1 << levels:
        most = -(-most >> levels)
        roots = layers[-1].filter("_top is not null").select(
            "_group", F.col("_top").alias("digest"), F.shiftright("_index", levels).alias("_index"), (-F.shiftright(-F.col("_total"), levels)).alias("_total"))
        layers.append(_blocks(roots, levels))
    tops = layers[-1].filter("_top is not null and _index = 0").select("_group", F.col("_top").alias("root"))
    above = layers.pop()
    while layers:
        upper = above.select(F.col("_group").alias("_of"), F.col("_index").alias("_block"), F.col("witness").alias("_rest"))
        below = layers.pop()
        above = below.join(upper, below["_group"].eqNullSafe(upper["_of"]) & (F.shiftright("_index", levels) == F.col("_block"))).withColumn(
            "witness", F.concat("witness", "_rest")).drop("_of", "_block", "_rest")
    return above.drop("_index", "_total", "_top"), tops


def merkle_manifest(rows: DataFrame, fields: tuple[str, ...], order_column: str = "doc_id", group_column: str = "lang",
                    keep: tuple[str, ...] = ("doc_id",), levels: int = BLOCK_LEVELS) -> DataFrame:
    """Return the ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``witness`` of every row.

    ``leaf`` is the ``row_digest`` of the fields. In each group the leaves ascend by the order
    column, null first; neighbours are hashed in pairs, a last one without a neighbour alone,
    until one is left, the ``subroot``. The subroots, by group with null first, make the
    ``root`` in the same way. A group of one row has its leaf as subroot.

    Repeated rows are leaves of their own; rows that share an order value are ordered by their
    leaves. An empty table has no rows and no root. Only the named columns are read, however
    others are called. Texts may be of any length: just their digests leave the first scan.
    """
    named = rows.select(*keep, F.col(group_column).alias("_group"), F.col(order_column).alias("_order"),
                        row_digest(*map(F.col, fields)).alias("digest"))
    leaves, subroots = _witnessed(_numbered(named.withColumn("_leaf", F.col("digest")), ["_order", "_leaf"]), levels)
    heads, root = _witnessed(_numbered(subroots.select(
        F.lit(0).alias("_group"), F.col("_group").alias("_name"), F.col("_group").alias("_by"), F.col("root").alias("digest")), ["_by"]), levels)
    tops = heads.join(root, "_group").select("_name", F.col("digest").alias("subroot"), "root", F.col("witness").alias("_rest"))
    return leaves.join(tops, leaves["_group"].eqNullSafe(tops["_name"])).select(
        *keep, F.col("digest").alias("leaf"), "subroot", "root", F.concat("witness", "_rest").alias("witness"))


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it equals the manifest's root only for an unchanged row."""

    def up(digest: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit(LEFT)), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(witness, leaf, up)


def siblings(witness: Column) -> Column:
    """Digests of a witness from the leaf to the root, joined."""
    return F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), "")
