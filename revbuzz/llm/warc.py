"""Fixity of web archives: finding where two copies differ by comparing few hashes.

Every record is hashed, records are grouped by the range of the archive that their
offset lies in, and ranges are joined `FANOUT` at a time up to one root per archive.
Equal roots prove equal archives. Below roots that differ only the branches that
differ are followed, down to the records. A copy's records go to the ranges of the original by
their page ids, so damage that changes a length moves no other record.

A page with a null address or body has an empty one. Records are ordered by page id,
rows without an id first, and repeated rows are records of their own. An archive or
record found in one copy only is reported as missing from the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbuzz.session import checkpoint_root

PAGES_PER_ARCHIVE = 1000
RANGE_BYTES = 1 << 16
FANOUT = 16
# Levels of ranges above the records: enough for archives of 4 GB.
LEVELS = 5


def warc_record(url: Column, body: Column) -> Column:
    """A WARC/1.0 resource record as bytes."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def record_index(pages: DataFrame) -> DataFrame:
    """Return (archive, offset, length, digest, page_id): the records of archives of `PAGES_PER_ARCHIVE` page ids each.

    Only lengths and hashes are shuffled, never the records.
    """
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), warc_record(F.col("url"), F.col("html")).alias("record"))
    hashed = records.select("page_id", F.coalesce(F.floor(F.col("page_id") / PAGES_PER_ARCHIVE), F.lit(-1)).alias("archive"),
                            F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "digest", "page_id")


def range_starts(index: DataFrame) -> DataFrame:
    """Return (archive, starts): the first page id of every range of `RANGE_BYTES` in each archive, ascending."""
    ranges = index.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES)).agg(F.min("page_id").alias("start"))
    return ranges.groupBy("archive").agg(F.array_sort(F.collect_set("start")).alias("starts"))


def in_ranges(index: DataFrame, starts: DataFrame) -> DataFrame:
    """Add `node`, the range that each record belongs to by its page id; rows without one go by their digests."""
    before = F.size(F.filter("starts", lambda start: start <= F.col("page_id")))
    node = F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("digest"), F.lit(FANOUT ** 4))).otherwise(F.greatest(before - 1, F.lit(0)))
    return index.join(starts, "archive", "left").withColumn("node", node.cast("long")).drop("starts")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Hashes of the ranges in `records`, and of `FANOUT` nodes at a time above them; one (archive, node, digest) per level, roots last."""
    level = records.select("archive", "node", F.coalesce("page_id", F.lit(0)).alias("place"), "digest")
    tree = []
    for _ in range(LEVELS):
        parts = F.sort_array(F.collect_list(F.struct("place", "digest")))
        tree.append(level.groupBy("archive", "node").agg(F.sha2(F.to_json(parts), 256).alias("digest")).checkpoint())
        level = tree[-1].select("archive", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("place"), "digest")
    return tree


def _only_in(a: DataFrame, b: DataFrame) -> DataFrame:
    """The records of `a` that `b` lacks, numbered within their page id; equal records are matched one to one."""
    nth = F.row_number().over(Window.partitionBy("archive", "page_id", "digest").orderBy("offset"))
    a, b = a.withColumn("nth", nth), b.withColumn("nth", nth)
    same = [a[c].eqNullSafe(b[c]) for c in ("archive", "page_id", "digest", "nth")]
    return a.join(b, same[0] & same[1] & same[2] & same[3], "left_anti").select(
        "archive", "page_id", "offset", F.row_number().over(Window.partitionBy("archive", "page_id").orderBy("digest", "nth")).alias("nth"))


def fixity_audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return (archive, offset, page_id, fault) for every record in which two indexes differ.

    fault is `changed`, `missing` (only in the original) or `added` (only in the copy). The
    offset is that in the original, for an added record that in the copy.
    """
    checkpoint_root(original.sparkSession)
    starts = range_starts(original).checkpoint()
    sides = [in_ranges(index, starts).checkpoint() for index in (original, copy)]
    trees = [hash_tree(side) for side in sides]
    suspects = None
    for layers in reversed(list(zip(*trees))):
        if suspects is not None:
            layers = [layer.withColumn("above", F.floor(F.col("node") / FANOUT)).join(suspects, ["archive", "above"], "left_semi") for layer in layers]
        joined = layers[0].join(layers[1].withColumnRenamed("digest", "other_digest"), ["archive", "node"], "full")
        suspects = joined.where(~F.col("digest").eqNullSafe(F.col("other_digest"))).select("archive", F.col("node").alias("above")).checkpoint()
    a, b = (side.join(suspects.withColumnRenamed("above", "node"), ["archive", "node"], "left_semi") for side in sides)
    gone, new = _only_in(a, b), _only_in(b, a).select(F.col("archive").alias("new_archive"), F.col("page_id").alias("new_id"), F.col("offset").alias("new_offset"), F.col("nth").alias("new_nth"))
    same_place = (gone["archive"] == new["new_archive"]) & gone["page_id"].eqNullSafe(new["new_id"]) & (gone["nth"] == new["new_nth"])
    fault = F.when(F.col("new_archive").isNull(), "missing").when(F.col("archive").isNull(), "added").otherwise("changed")
    return gone.join(new, same_place, "full").select(F.coalesce("archive", "new_archive").alias("archive"), F.coalesce("offset", "new_offset").alias("offset"),
                                                     F.coalesce("page_id", "new_id").alias("page_id"), fault.alias("fault"))
