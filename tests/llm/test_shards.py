"""Shards are contiguous, whole and near their target sizes."""

import os
from zlib import crc32

from pyspark.sql import functions as F

from revbuzz.llm.shards import OVERHEAD, assign_shards, write_shards

DOCS = "doc_id long, text string, size string, shard string, slot long, range_no string, row_no string"
EXTRA = ("a", "b", 1, "c", "d")


def test_shards_against_a_running_sum(rows):
    docs = [(i * 3 % 401, "é" * (i * i % 97), *EXTRA) for i in range(401)] + [(5, "twice", *EXTRA), (5, "twice", *EXTRA), (900, None, *EXTRA), (None, "", *EXTRA)]
    got = assign_shards(rows(DOCS, *docs), 7).collect()
    ordered = sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, crc32((d[1] or "").encode())))
    sizes = [len((d[1] or "").encode()) + OVERHEAD for d in ordered]
    want, before, slots = [], 0, [0] * 7
    for doc, size in zip(ordered, sizes):
        shard = int((before + size / 2) * 7 / sum(sizes))
        want.append((doc[0], size, crc32((doc[1] or "").encode()), shard, slots[shard]))
        slots[shard] += 1
        before += size
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    held = [sum(r.size for r in got if r.shard == shard) for shard in range(7)]
    assert max(held) - min(held) <= 2 * max(sizes)


def test_a_text_longer_than_all_others(spark, rows):
    got = assign_shards(rows(DOCS, (1, "a", *EXTRA), (2, "b" * 3_000_000, *EXTRA), (3, "c", *EXTRA)), 4).collect()
    assert {r.doc_id: (r.shard, r.slot) for r in got} == {1: (0, 0), 2: (2, 0), 3: (3, 0)}
    assert assign_shards(spark.createDataFrame([], DOCS), 4).count() == 0


def test_written_shards_hold_every_row(spark, rows, tmp_path):
    docs = rows(DOCS, *[(i, f"text {i}", *EXTRA) for i in range(50)], (None, None, *EXTRA))
    write_shards(docs, f"{tmp_path}/out", 5)
    assert sorted(f for f in os.listdir(f"{tmp_path}/out") if f.startswith("shard=")) == [f"shard={i}" for i in range(5)]
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.count() == 51
    edges = written.where("doc_id is not null").groupBy("shard").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("shard").collect()
    assert all(a.high < b.low for a, b in zip(edges, edges[1:]))
