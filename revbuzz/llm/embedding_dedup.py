"""Near-duplicate vectors within each label, by random hyperplanes and exact cosines.

The signs of a vector's products with random hyperplanes form one key per
table; vectors that share a key in any table are compared exactly in double
precision. With 16 planes and 16 tables, a pair at cosine 0.98 shares a key
with probability 0.999, and closer pairs more surely.

Equal vectors become one with a weight. Crowded keys are cut into blocks, and
every pair of blocks is compared, each in a task of bounded size. A pair that
meets in several tables counts in the first. What leaves a task are counts per
vector and a tree of links, never all pairs.

Vectors that are null, empty, zero or hold null or non-finite components, and
those without a label, link with nothing, and neither do vectors of different
length. Repeated ids are counted as the separate rows they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.batches import list_array
from revbuzz.llm.components import connected_components
from revbuzz.session import checkpoint_root

PLANES = 16
TABLES = 16
BLOCK_ROWS = 1024


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["unit"].to_pylist()
        keys = np.zeros((len(batch), TABLES), np.int32)
        lengths = np.array([len(v) // 8 for v in vectors])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            planes = np.random.default_rng(int(length)).standard_normal((length, TABLES * PLANES))
            x = np.frombuffer(b"".join(vectors[i] for i in rows)).reshape(-1, length)
            signs = (x @ planes > 0).reshape(-1, TABLES, PLANES)
            keys[rows] = signs @ (1 << np.arange(PLANES))
        yield pa.record_batch({**{name: batch[name] for name in ("vec_id", "label", "unit", "weight")},
                               "keys": list_array(keys.reshape(-1), np.arange(len(batch) + 1) * TABLES)})


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors at length one as bytes; null for those that link with nothing."""
    for batch in batches:
        units = []
        for values in batch["embedding"]:
            x = np.array(values.as_py() or [], dtype=float)
            largest = np.abs(x).max(initial=0)
            usable = len(x) and np.isfinite(largest) and largest > 0
            x = x / largest if usable else x
            units.append((x / np.sqrt(x @ x)).tobytes() if usable else None)
        yield pa.record_batch({"vec_id": batch["vec_id"], "label": batch["label"], "unit": pa.array(units, pa.binary())})


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """Links of one block, or between two blocks, of one table's key."""
    ids, weight = group["vec_id"].to_numpy(), group["weight"].to_numpy()
    x = np.frombuffer(b"".join(group["unit"].to_pylist())).reshape(len(ids), -1)
    near = x @ x.T >= cosine
    np.fill_diagonal(near, False)
    block = group["block"].to_numpy()
    if group["low"][0].as_py() != group["high"][0].as_py():
        near &= block[:, None] != block[None, :]
    keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    first = near.copy()
    for table in range(group["table"][0].as_py()):
        first &= keys[:, None, table] != keys[None, :, table]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(ids)).min(axis=1))
        if (least == root).all():
            break
        root = least
    return pa.table({"vec_id": ids, "links": first @ weight, "root": ids[root]})


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of `vectors`.

    n_links counts the other rows of the same label at this cosine or above;
    component_id is the smallest vec_id reachable over such links; kept marks the
    row that stands for its component.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    units = rows.mapInArrow(_units, "vec_id long, label string, unit binary").checkpoint()
    usable = units.where("unit is not null and label is not null and vec_id is not null")
    distinct = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"))
    hashed = distinct.mapInArrow(_hash, "vec_id long, label string, unit binary, weight long, keys array<int>").checkpoint()

    entries = hashed.select("vec_id", "label", F.octet_length("unit").alias("length"), F.posexplode("keys").alias("table", "key"))
    place = ["label", "length", "table", "key"]
    crowds = (entries.groupBy(*place).count().where("count > 1")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"))
    cut = (entries.join(crowds, place)
           .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("vec_id", "table", "key", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")))
    groups = cut.join(hashed, "vec_id").groupBy("label", F.octet_length("unit"), "table", "key", "low", "high")

    def compare(group: pa.Table) -> pa.Table:
        return _compare(group, cosine)

    found = groups.applyInArrow(compare, "vec_id long, links long, root long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = connected_components(found.where("vec_id != root"), "vec_id", "root").withColumnRenamed("node", "vec_id")
    classes = (distinct.join(links, "vec_id", "left").join(known, "vec_id", "left")
               .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return (units.join(classes, ["label", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
