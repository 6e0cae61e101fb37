"""Prefix trie of conversations: which beginnings are shared, and what sharing them saves.

Every distinct sequence of first turns (role and text) is a node; its members are
the conversations that start with it. Nodes are told apart by 128 bits of hashes over
turns and their places.

Sums over subtrees come from a centroid decomposition. Each round looks at all
components of the forest at once and picks in each the lightest node that still
carries half of its weight. The total of the component below that node is added
to every node on the path from there to the component's top. Then the node is taken out, which leaves
components of at most half the weight. So the rounds grow with the logarithm of
the corpus, even if one conversation is as long as all others together.
Rounds are stored, so a lost executor costs one at most.

A null role or text is empty. Turns are taken in order, null first, and those of
equal number by their hashes. Turns without a conversation are left out. An empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revbuzz.session import stored

# Ids 2**ID_BITS apart at most are joined into one text before they are digested.
ID_BITS = 8


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's way down the trie: conv_id, node, the nodes before and after, the last text's length, and nodes left to the end."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("level"), "turn", F.xxhash64(role, text).alias("a"),
                                                     F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    starts = conversations.where("conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("level"), F.lit(None).cast("long").alias("turn"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "chars")])
    order = Window.partitionBy("conv_id").orderBy("level", "turn", "a", "b")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(starts).withColumn("depth", F.row_number().over(order) - 1)
    prefix = [F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", c)).cast("long") for c in ("a", "b")]
    node = F.struct("depth", *[F.bit_xor(h).over(upto).alias(c) for h, c in zip(prefix, ("a", "b"))])
    ways = placed.select("conv_id", "level", "turn", "a", "b", "chars", node.alias("node"))
    return ways.select("conv_id", "node", F.lag("node").over(order).alias("parent"), F.lead("node").over(order).alias("next"), "chars",
                       (F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - F.col("node.depth")).alias("left"))


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Return (node, and each of `values` summed over the node's subtree).

    `nodes` holds node, conv_id (any member), weight (over the subtree, more than any child's) and the values;
    `paths` holds conv_id, node and next for every node that a conversation passes.
    """
    total = {v: f"{v}_total" for v in values}
    root = F.struct(F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b")])
    parts = nodes.select("node", "conv_id", "weight", *values, root.alias("top"), *[F.lit(0).cast("long").alias(t) for t in total.values()])
    passed = paths.select("conv_id", F.col("node.depth").alias("depth"), F.col("node").alias("passed"), F.col("next").alias("entered"))
    done = []
    while True:
        parts = stored(parts, "parts")
        if parts.isEmpty():
            break
        whole = parts.groupBy("top").agg(F.max("weight").alias("whole"))
        centres = (parts.join(whole, "top").where(2 * F.col("weight") >= F.col("whole")).groupBy("top")
                   .agg(F.min(F.struct("weight", "node", "conv_id")).alias("centre")))
        # A node lies below the centre if its conversation passes the centre on the way.
        split = (parts.join(centres, "top").withColumn("depth", F.col("centre.node.depth")).join(passed, ["conv_id", "depth"], "left")
                 .withColumn("below", (F.col("node.depth") >= F.col("depth")) & (F.col("passed") == F.col("centre.node"))))
        split = stored(split.drop("passed"), "split")
        below = stored(split.where("below").groupBy("top", "centre").agg(*[F.sum(v).alias(v) for v in values]), "below")
        is_centre = F.col("node") == F.col("centre.node")
        done.append(split.where(is_centre).select("node", *total.values())
                    .join(below.select(F.col("centre.node").alias("node"), *values), "node")
                    .select("node", *[(F.col(v) + F.col(t)).alias(v) for v, t in total.items()]))
        upward = (below.withColumn("conv_id", F.col("centre.conv_id")).join(passed, "conv_id")
                  .where((F.col("depth") < F.col("centre.node.depth")) & (F.col("depth") >= F.col("top.depth")))
                  .select(F.col("passed").alias("node"), F.col("centre.weight").alias("cut"), *[F.col(v).alias(f"{v}_added") for v in values]))
        parts = (split.where(~is_centre).join(upward, "node", "left")
                 .select("node", "conv_id", (F.col("weight") - F.coalesce("cut", F.lit(0))).alias("weight"), *values,
                         F.when(F.col("below"), F.col("entered")).otherwise(F.col("top")).alias("top"),
                         *[(F.col(t) + F.coalesce(f"{v}_added", F.lit(0))).alias(t) for v, t in total.items()]))
    sums = nodes.select("node", *values).limit(0)
    for piece in done:
        sums = sums.unionByName(piece)
    return sums


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the joined ids of each node; its rows follow each other, in order."""
    node, digest = None, None
    for batch in batches:
        finished = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if digest:
                    finished.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(finished)
    if digest:
        yield _digests([(node, digest.hexdigest())])


def _digests(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    node = pa.struct([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])
    return pa.record_batch([pa.array([r[0] for r in rows], node), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def digest_ends(paths: DataFrame) -> DataFrame:
    """Return (node, ends_sha256): SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node."""
    ends = paths.where("next is null").groupBy("node", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (ends.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
            .mapInArrow(_digest, "node struct<depth: int, a: bigint, b: bigint>, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations in `turns` (conv_id, turn, role, text), one row per node.

    Returns conv_id (the node's smallest member) and depth, which together name a node, parent_conv_id, n_convs (members),
    n_children, n_leaves (nodes without children in its subtree), saved_tokens (characters that need not be repeated
    in its subtree) and ends_sha256. `conversations` may name further ones that have no turns.
    """
    paths = stored(_paths(turns, turns if conversations is None else conversations), "paths")
    nodes = stored(paths.groupBy("node", "parent").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.sum("left").alias("weight"),
        F.when(F.count("next") == 0, 1).otherwise(0).cast("long").alias("n_leaves"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    sums = subtree_sums(nodes, paths, ["n_leaves", "saved_tokens"])
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(children, "node", "left").join(digest_ends(paths), "node", "left").join(above, "parent", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
