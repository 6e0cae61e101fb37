"""Cutting a corpus into contiguous shards of nearly equal size in bytes.

Documents keep the order of their ids. Each one's place among all bytes comes
from prefix sums over per-range totals, and the byte line is cut at equal
targets. A document belongs to the shard that holds its middle byte, so a shard
misses its target by no more than half a document at either end.

A null text has no bytes. Every document also counts `OVERHEAD` bytes, so empty
ones spread as well. Rows without an id come first. Repeated ids are ordered by
their texts' checksums and all kept. A document longer than a shard's target may leave shards
empty. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.running import with_running_totals
from revbuzz.session import stored

# Bytes that a document takes beside its text, as for its length in a record file.
OVERHEAD = 8


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for every row of `docs`; slots count up from 0 within a shard."""
    sized = stored(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
                               F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "sizes")
    placed = with_running_totals(sized, ["doc_id", "text_crc32", "size"], ["size"])
    total = F.lit(sized.agg(F.sum("size")).first()[0] or 1)
    middle = F.col("size_before") + F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("row_no").alias("start"))
    return placed.join(starts, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row_no") - F.col("start")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write `docs` below `path` with a folder per shard and the documents of every file in the order of their ids.

    Rows that share an id go to the shard of the first of them. Several tasks write a large shard.
    """
    places = assign_shards(docs, shards).groupBy("doc_id").agg(F.min("shard").alias("shard"))
    joined = docs.join(places, docs["doc_id"].eqNullSafe(places["doc_id"])).select(*[docs[f"`{c}`"] for c in docs.columns if c != "shard"], places["shard"])
    joined.hint("rebalance", "shard").sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path)
