"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves of one tree per group (such as a language), ordered by a key;
the groups' roots are the leaves of a tree above them.  Every node is the
digest of up to eight nodes below it.

Aligned blocks of leaves build their subtrees on their own.  A butterfly
exchange then joins them: in each round every block sends its subtree's root
to the blocks at the same place in the seven sibling subtrees, and all hash
the common parent.  After the last round each block holds the root and every
sibling above it, so no pass back down the tree is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import written
from riskwise.llm.ordering import numbered

FANOUT = 8
#: Levels that a block of leaves builds on its own.
LOCAL_LEVELS = 3
BLOCK = FANOUT ** LOCAL_LEVELS
_LEVEL = "struct<place:int,nodes:array<string>>"


def leaf_hash(values: Iterable[Column | str]) -> Column:
    """Digest of a row's values: each ``-`` if NULL, else its UTF-8 length, ``:`` and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, ""), 256)


def _parents(nodes: Column) -> Column:
    """The level above ``nodes``; a lone node stays as it is."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: _joined(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT))))


def _height(size: Column) -> Column:
    """Levels above ``size`` leaves."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(21)), F.struct(F.lit(0).alias("levels"), size.cast("long").alias("left")),
                       lambda a, _: F.struct((a["levels"] + (a["left"] > 1).cast("int")).alias("levels"),
                                             F.ceil(a["left"] / FANOUT).alias("left")), lambda a: a["levels"])


def exchanged(blocks: DataFrame) -> DataFrame:
    """Join the subtrees of each ``tree`` by butterfly exchange.

    ``blocks``: ``tree, block, n_blocks, node``, numbered from 0 in each tree;
    all subtrees of a tree have the same height.  Returns ``tree, block, root,
    above``; ``above`` lists the levels from the block's own up to the root, as
    the run of nodes that were hashed together and the block's place in it.
    """
    state = written(blocks.select("tree", "block", "n_blocks", "node", F.array().cast(f"array<{_LEVEL}>").alias("above")))
    most = state.agg(F.max("n_blocks")).first()[0] or 1
    width = 1
    while width < most:
        # the block at the end of a tree also serves places that its shorter subtree lacks
        group = F.floor(F.col("block") / (width * FANOUT)) * (width * FANOUT)
        place = F.pmod(F.col("block"), F.lit(width))
        last = F.when(F.col("block") == F.col("n_blocks") - 1, F.lit(width - 1)).otherwise(place)
        targets = F.flatten(F.transform(F.sequence(place, last), lambda p: F.transform(
            F.sequence(F.lit(0), F.lit(FANOUT - 1)), lambda i: group + i * width + p)))
        own = F.col("target") == F.col("block")
        met = (state.filter(F.col("n_blocks") > width)
               .withColumn("target", F.explode(F.filter(targets, lambda t: t < F.col("n_blocks"))))
               .groupBy("tree", "target").agg(
                   F.first("n_blocks").alias("n_blocks"), F.max(F.when(own, F.col("above"))).alias("above"),
                   F.array_sort(F.collect_set(F.struct(F.floor(F.col("block") / width).alias("subtree"), "node"))).alias("run")))
        at = F.pmod(F.floor(F.col("target") / width), F.lit(FANOUT)).cast("int")
        joined = met.select("tree", F.col("target").alias("block"), "n_blocks", _joined(F.col("run.node")).alias("node"),
                            F.concat("above", F.array(F.struct(at.alias("place"), F.col("run.node").alias("nodes")))).alias("above"))
        state = written(joined.unionByName(state.filter(F.col("n_blocks") <= width)))
        width *= FANOUT
    return state.select("tree", "block", F.col("node").alias("root"), "above")


def with_proofs(leaves: DataFrame, group: str, by: list[str]) -> DataFrame:
    """Add ``subroot, root, proof`` to rows with a ``leaf`` digest.

    Leaves of a ``group`` ascend by ``by``, groups ascend by name, NULL first.
    Rows with equal keys are all leaves; those equal in ``leaf`` too are
    interchangeable.  ``proof`` lists the levels from the leaf to the root, each
    as the nodes hashed together and the place of the row's own among them.
    Columns of these names are replaced.  An empty table has no root and no rows.
    """
    rows = leaves.select(F.col(group).alias("tree"), F.struct("*").alias("row"), F.col("leaf"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(by)])
    order = [f"_{i}" for i in range(len(by))] + ["leaf"]
    placed = numbered(rows, "tree", order).select(
        "tree", "size", "position", "row", F.floor(F.col("position") / BLOCK).alias("block"))
    blocks = (placed.groupBy("tree", "block").agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("position", "row"))).alias("rows"))
        .withColumn("level0", F.col("rows.row.leaf")))
    height = _height(F.col("size"))
    for level in range(LOCAL_LEVELS):
        blocks = blocks.withColumn(f"level{level + 1}", F.when(height > level, _parents(F.col(f"level{level}")))
                                   .otherwise(F.col(f"level{level}")))
    # NULL is a group of its own: trees are numbered, as a NULL would not join
    blocks = written(blocks.withColumn("height", F.least(height, F.lit(LOCAL_LEVELS))))
    names = written(numbered(blocks.filter("block = 0").select("tree").withColumn("all", F.lit(0)), "all", ["tree"])
                    .select("tree", F.col("position").alias("number"), F.col("size").alias("trees")))
    blocks = blocks.alias("b").join(names.alias("n"), F.col("b.tree").eqNullSafe(F.col("n.tree"))).select("b.*", "number", "trees")
    below = exchanged(blocks.select(F.col("number").alias("tree"), "block", F.ceil(F.col("size") / BLOCK).alias("n_blocks"),
                                    F.get(f"level{LOCAL_LEVELS}", F.lit(0)).alias("node")))
    tops = exchanged(below.filter("block = 0").withColumnRenamed("tree", "number").join(names.drop("tree"), "number").select(
        F.lit(0).alias("tree"), F.col("number").alias("block"), F.col("trees").alias("n_blocks"), F.col("root").alias("node")))
    upper = (below.select(F.col("tree").alias("number"), "block", F.col("root").alias("subroot"), "above")
             .join(tops.select(F.col("block").alias("number"), "root", F.col("above").alias("top")), "number"))

    def level_of(place: Column, level: int) -> Column:
        index = F.floor(place / FANOUT ** level)
        return F.struct(F.pmod(index, F.lit(FANOUT)).cast("int").alias("place"),
                        F.slice(F.col(f"level{level}"), (F.floor(index / FANOUT) * FANOUT + 1).cast("int"), F.lit(FANOUT)).alias("nodes"))

    def proof(row: Column) -> Column:
        place = F.pmod(row["position"], F.lit(BLOCK))
        local = F.slice(F.array(*[level_of(place, i) for i in range(LOCAL_LEVELS)]), F.lit(1), F.col("height"))
        return F.concat(local, "above", "top")

    found = blocks.join(upper, ["number", "block"]).select(
        "subroot", "root", F.explode(F.transform("rows", lambda r: F.struct(r["row"].alias("row"), proof(r).alias("proof")))).alias("r"))
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    return found.select(*[F.col("r.row")[c].alias(c) for c in kept], "subroot", "root", F.col("r.proof").alias("proof"))


def siblings(proof: Column) -> Column:
    """All digests that a proof needs beside the row's own, from the leaf up, left to right."""
    return F.flatten(F.transform(proof, lambda p: F.filter(p["nodes"], lambda _, i: i != p["place"])))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and its siblings; another than the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, p: F.sha2(F.concat(
        F.array_join(F.slice(p["nodes"], F.lit(1), p["place"]), ""), node,
        F.array_join(F.slice(p["nodes"], p["place"] + 2, F.lit(FANOUT)), "")), 256))
