"""Merkle manifest of a dataset: one hash to keep, and a proof for every row.

The rows of each group (a language, say) form a binary hash tree in the order of
their ids. The tops of these trees, in the order of the groups, form one more
tree, whose top is the root. A run of two nodes becomes the hash of both, a last
node without a partner the hash of itself.

Levels are built `STRIDE` at a time, so a tree over any number of rows takes few
shuffles and no task holds more than 2**STRIDE nodes. Every built node is stored
as a row that leads to its parent: it holds the siblings met on the way there. A recursive query
then climbs from each leaf. It appends the siblings to the leaf's proof and folds
them into the hash that an audited copy has for the row. If the climb ends at the
root, the row is intact.

All leaves of a tree pass its upper nodes. These are stored once for every
2**(2 * STRIDE) leaves below them, so no join key collects a large share of the rows.

Nulls are values of their own. Rows with equal ids are ordered by their hashes,
and equal rows each keep a leaf. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.llm.running import with_running_totals
from revbuzz.session import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STRIDE = 8
PATH = "path array<struct<left: string, right: string>>"

# The levels above `hashes`, each half as long as the one before, as an array of arrays.
_LEVELS = """aggregate(slice(sequence(1, 64), 1, rise), array(hashes), (levels, i) -> concat(levels, array(transform(
    sequence(0, cast((size(element_at(levels, -1)) - 1) div 2 as int)),
    j -> sha2(concat(get(element_at(levels, -1), 2 * j), coalesce(get(element_at(levels, -1), 2 * j + 1), '')), 256)))))"""
# What stands beside the ancestors of node `at`, level by level; a missing sibling is empty.
_PATH = """transform(slice(sequence(0, 63), 1, rise), k -> if(shiftright(at, k) % 2 = 1,
    struct(get(get(levels, k), shiftright(at, k) - 1) as left, '' as right),
    struct('' as left, coalesce(get(get(levels, k), shiftright(at, k) + 1), '') as right)))"""
_FOLD = "aggregate({path}, {start}, (hash, beside) -> sha2(concat(beside.left, hash, beside.right), 256))"
_BESIDE = "unhex(array_join(transform({path}, beside -> concat(beside.left, beside.right)), ''))"


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, a null as `-`."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns or COLUMNS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(count: str) -> Column:
    """Levels above `count` nodes until one remains."""
    return F.length(F.regexp_replace(F.bin(F.col(count) - 1), "^0+", "")).cast("int")


def _strides(nodes: DataFrame, purpose: str) -> Iterator[tuple[int, DataFrame]]:
    """Build trees over `nodes` (tree, height, place, hash, and any others), STRIDE levels at a time.

    Yields the stride's number and its nodes with their `path` and the hash `above` that it leads to.
    """
    tallest = nodes.agg(F.max("height")).first()[0]
    for step in range(max(1, -(-(tallest or 0) // STRIDE))):
        others = [c for c in nodes.columns if c not in ("tree", "height")]
        rise = F.least(F.col("height") - step * STRIDE, F.lit(STRIDE)).alias("rise")
        runs = (nodes.groupBy("tree", "height", F.shiftright("place", STRIDE).alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct(*others))).alias("nodes"))
                .select("tree", "height", "run", rise, "nodes", F.col("nodes.hash").alias("hashes"))
                .withColumn("levels", F.expr(_LEVELS)))
        built = stored(runs.select("tree", "height", "run", F.element_at(F.element_at("levels", -1), 1).alias("above"), "rise", "levels",
                                   F.posexplode("nodes").alias("at", "node"))
                       .select("tree", "height", "run", "above", "node.*", F.expr(_PATH).alias("path")), purpose)
        yield step, built
        nodes = (built.where((F.col("height") > (step + 1) * STRIDE) & (F.col("place") % 2 ** STRIDE == 0))
                 .select("tree", "height", F.col("run").alias("place"), F.col("above").alias("hash")))


@contextmanager
def _unlimited_recursion(spark: SparkSession):
    """Let recursive queries return any number of rows."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def audit(leaves: DataFrame) -> DataFrame:
    """Prove every row of `leaves` against the root over all of them.

    `leaves` holds doc_id, the group `tree`, the row's hash `leaf`, and `found`, the hash of
    the same row in the copy under audit (null where it is missing). Returns doc_id, leaf, subroot, root,
    proof_sha256 (digest of all siblings from leaf to root), folded_root and verified.
    """
    spark = leaves.sparkSession
    leaves = stored(leaves.select("tree", "doc_id", "leaf", "found"), "leaves")
    numbered = stored(with_running_totals(leaves, ["tree", "doc_id", "leaf"], []), "numbered")
    trees = numbered.groupBy("tree").agg(F.min("row_no").alias("start"), F.count(F.lit(1)).alias("leaves"))
    # Groups are few; each gets its number from the order of their first rows.
    trees = stored(with_running_totals(trees, ["start"], []).withColumn("height", _height("leaves"))
                   .withColumn("steps", F.greatest(F.ceil(F.col("height") / STRIDE), F.lit(1)).cast("int")), "trees")
    placed = (numbered.join(trees.withColumnRenamed("tree", "name").withColumnRenamed("row_no", "no"), F.col("tree").eqNullSafe(F.col("name")))
              .select(F.col("no").alias("tree"), "height", (F.col("row_no") - F.col("start")).alias("place"), F.col("leaf").alias("hash"), "doc_id", "found"))

    steps = trees.select(F.col("row_no").alias("tree"), "steps", F.shiftright(F.col("leaves") - 1, 2 * STRIDE).alias("last_block"))
    links, bottom, tops = [], None, []
    for step, nodes in _strides(placed, "nodes"):
        bottom = nodes if step == 0 else bottom
        tops.append(nodes.where((F.col("height") <= (step + 1) * STRIDE) & (F.col("place") == 0)).select("tree", F.col("above").alias("subroot")))
        spread = STRIDE * max(step - 2, 0)
        first = F.shiftleft("place", spread)
        blocks = F.sequence(first, F.least(first + 2 ** spread - 1, F.col("last_block"))) if step > 2 else F.array("place")
        if step:
            links.append(nodes.join(steps, "tree").select("tree", F.lit(step).alias("step"), F.explode(blocks).alias("block"), "path"))
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.unionByName(more)
    subroots = stored(subroots, "subroots")
    count = subroots.count()
    upper = subroots.select(F.lit(0).alias("tree"), F.lit(max(count - 1, 0).bit_length()).alias("height"), F.col("tree").alias("place"), F.col("subroot").alias("hash"))
    root, above = None, 0
    for step, nodes in _strides(upper, "upper"):
        above = step + 1
        root = nodes.select("above").first()
        reached = steps.join(nodes.select("place", "path"), F.shiftright("tree", step * STRIDE) == F.col("place"))
        links.append(reached.select("tree", (F.col("steps") + step).alias("step"), F.explode(F.sequence(F.lit(0).cast("long"), "last_block")).alias("block"), "path"))
    way = links[0]
    for more in links[1:]:
        way = way.unionByName(more)

    start = bottom.join(steps, "tree").select("doc_id", "tree", "place", F.col("hash").alias("leaf"), "found", "path", (F.col("steps") + above - 1).alias("last"))
    with _unlimited_recursion(spark):
        climbed = stored(spark.sql(f"""
            WITH RECURSIVE climb AS (
              SELECT doc_id, tree, place, leaf, last, 0 AS step, {_FOLD.format(path="path", start="found")} AS folded, {_BESIDE.format(path="path")} AS proof
              FROM {{start}}
              UNION ALL
              SELECT c.doc_id, c.tree, c.place, c.leaf, c.last, c.step + 1, {_FOLD.format(path="w.path", start="c.folded")},
                concat(c.proof, {_BESIDE.format(path="w.path")})
              FROM climb c JOIN {{way}} w ON w.tree = c.tree AND w.step = c.step + 1
                AND w.block = shiftright(c.place, if(c.step = 0, {STRIDE}, {2 * STRIDE})))
            SELECT doc_id, tree, leaf, folded AS folded_root, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE step = last""",
            start=start, way=stored(way, "way")), "climbed")
    root = F.lit(root[0] if root else None).cast("string")
    return climbed.join(subroots, "tree").select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                                                 F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


def audit_copy(original: DataFrame, copy: DataFrame, group: str = "lang", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Prove every row of `original` with the hash that its row in `copy` has.

    Rows belong together by doc_id. Where an id is repeated, a row of `copy` with the same hash is preferred.
    """
    kept = original.select(F.col(group).alias("tree"), "doc_id", leaf_hash(*columns).alias("leaf"))
    seen = stored(copy.select(F.col("doc_id").alias("copy_id"), leaf_hash(*columns).alias("copy_leaf")).distinct(), "copy")
    other = seen.groupBy(F.col("copy_id").alias("other_id")).agg(F.min("copy_leaf").alias("other_leaf"))
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("leaf") == F.col("copy_leaf"))
    return audit(kept.join(seen, same, "left").join(other, F.col("doc_id").eqNullSafe(F.col("other_id")), "left")
                 .select("tree", "doc_id", "leaf", F.coalesce("copy_leaf", "other_leaf").alias("found")))
