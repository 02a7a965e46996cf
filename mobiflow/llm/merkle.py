"""A Merkle manifest: one hash tree per group of rows, and one over the groups.

Every row is a leaf. Neighbouring nodes are hashed together in runs until one
node is left of each group, and the groups' nodes go on in the same way up to a
single root. With the siblings on its way to the root, a row can be checked on
its own.

Each level is a table. Columns at fixed offsets before and after a node, masked
by its slot and by the length of its run, supply its siblings; the first child
of a run hashes the parent, so that a level has a sixteenth of the rows of the
one below. The offsets look into blocks of consecutive nodes, so a group that
holds most rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored

FANOUT = 16
# Consecutive nodes that one window partition holds; a multiple of the run length.
BLOCK = FANOUT**3
PATH_TYPE = "array<struct<left:string,right:string>>"


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; a null is told apart from an empty text."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along its ``path`` of siblings."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``.

    Nodes are put in order over range partitions, which divide large trees too.
    Only the number of nodes per partition and tree is summed up across them.
    """
    # The row number lets the partitioning divide nodes that are alike in all else.
    rows = nodes.withColumn("row", F.monotonically_increasing_id())
    dealt = stored(rows.repartitionByRange("tree", *order, "row").withColumn("part", F.spark_partition_id()), "ordered")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("part", "tree").agg(F.count("*").alias("nodes")).select(
        "part", "tree", F.coalesce(F.sum("nodes").over(before), F.lit(0)).alias("before"), F.sum("nodes").over(tree).alias("size")
    )
    within = F.row_number().over(Window.partitionBy("part", "tree").orderBy(*order, "row"))
    return (
        dealt.withColumn("within", within).join(offsets, ["part", "tree"])
        .withColumn("place", F.col("before") + F.col("within") - 1)
        .drop("part", "row", "before", "within")
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``left`` and ``right`` of each node in its run."""
    block = f"OVER (PARTITION BY tree, place DIV {BLOCK} ORDER BY place)"
    placed = nodes.withColumn("slot", F.col("place") % FANOUT).withColumn(
        "run", F.least(F.lit(FANOUT), F.col("size") - F.col("place") + F.col("slot"))
    )
    left = ", ".join(f"IF(slot >= {k}, LAG(digest, {k}) {block}, '')" for k in range(FANOUT - 1, 0, -1))
    right = ", ".join(f"IF(slot + {k} < run, LEAD(digest, {k}) {block}, '')" for k in range(1, FANOUT))
    return placed.selectExpr(*nodes.columns, f"CONCAT({left}) AS left", f"CONCAT({right}) AS right")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """All levels of all trees, each stored; a tree ends on the level where its size is 1."""
    levels = [stored(_with_siblings(leaves), "level")]
    left = levels[0].agg(F.max("size")).first()[0] or 1
    while left > 1:
        parents = levels[-1].where((F.col("size") > 1) & (F.col("place") % FANOUT == 0)).select(
            "tree",
            F.floor(F.col("place") / FANOUT).alias("place"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        levels.append(stored(_with_siblings(parents), "level"))
        left = -(-left // FANOUT)
    return levels


def _descend(levels: list[DataFrame], ends: DataFrame | None) -> DataFrame:
    """The lowest level with ``top`` (its tree's last node), ``root`` and the ``path`` to it.

    ``ends`` says per tree how its last node goes on to the root; without it,
    that node is the root.
    """
    above = None
    for level in reversed(levels):
        last = level.where("size = 1").withColumn("top", F.col("digest"))
        if ends is None:
            found = last.withColumns({"root": F.col("digest"), "path": F.array().cast(PATH_TYPE)})
        else:
            found = last.join(ends, "tree")
        if above is not None:
            up = above.select("tree", F.col("place").alias("run"), "top", "root", F.col("path").alias("rest"))
            inner = level.where("size > 1").withColumn("run", F.floor(F.col("place") / FANOUT)).join(up, ["tree", "run"])
            path = F.concat(F.array(F.struct("left", "right")), "rest")
            found = found.unionByName(inner.withColumn("path", path).drop("run", "rest"))
        above = found
    return above


def merkle_manifest(rows: DataFrame, group: str, order: str, columns: list[str] | None = None, checked: Column | None = None) -> DataFrame:
    """Hash every row into a tree over its ``group`` and on to one root.

    ``columns`` (by default all) make up a row's leaf, in that order. Within a
    group leaves go by ``order``, and groups by name, both with null first.
    ``checked`` may give a digest, computed from the same row, that is to be
    checked against the manifest later; it is returned unchanged.

    Returns ``order``, ``group``, ``leaf``, ``checked``, ``subroot`` (the last node of the
    row's group), ``root`` and ``path``, the siblings left and right of the
    row and of the nodes above it (see ``fold_path``).

    - Nulls in any column are hashed as nulls; rows with a null group are a group.
    - Repeated rows are leaves of their own.
    - An empty table gives no rows and has no root.
    - Long texts are hashed whole, where they are read.
    """
    digest = record_digest([F.col(f"`{c}`") for c in columns or rows.columns])
    # Marked, so that the null group differs from one named by an empty text and sorts before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = rows.select(
        tree.alias("tree"), F.col(order).alias("key"), digest.alias("digest"), (digest if checked is None else checked).alias("checked")
    )
    levels = _climb(_numbered(stored(hashed, "leaves"), ["key", "digest"]))
    tops = [level.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest") for level in levels]
    groups = tops[0]
    for more in tops[1:]:
        groups = groups.union(more)
    ends = _descend(_climb(_numbered(stored(groups, "groups"), ["name"])), None)
    ends = stored(ends.select(F.col("name").alias("tree"), "root", "path"), "ends")
    return _descend(levels, ends).select(
        F.col("key").alias(order),
        F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias(group),
        F.col("digest").alias("leaf"),
        "checked",
        F.col("top").alias("subroot"),
        "root",
        "path",
    )
