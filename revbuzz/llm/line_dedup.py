"""Removing lines that many sites share: menus, notices and other boilerplate.

A line is boilerplate when documents of at least `min_sites` sources hold it.
Lines are counted by hash first, since a line can't have more sites than
occurrences. For the rest, HyperLogLog sketches of their sites merge by
aggregation, in memory that does not depend on how often a line occurs. Only
lines whose estimate is near the threshold get an exact distinct count.

The first document (by id) that holds a boilerplate line keeps it, so no text
is lost from the corpus. Blank lines and lines inside a single site stay. A null
text stays null. A null source is no site. Rows without an id keep their text.
Repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
# A sketch of 2**12 cells is off by 1.6 % (one standard deviation); six of these decide what is near.
SKETCH_BITS = 12
NEAR = 0.1
LINE = ["line_a", "line_b"]


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, as two hashes, with its document, place and site."""
    lines = docs.select(F.col("doc_id").alias("holder"), F.xxhash64("text").alias("version"), F.xxhash64("source").alias("site"),
                        F.col("source").isNotNull().alias("has_site"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (lines.where("trim(line) != ''")
            .select("holder", "version", "place", F.when(F.col("has_site"), F.col("site")).alias("site"),
                    F.xxhash64("line").alias("line_a"), F.xxhash64(F.lit(1), F.col("line")).alias("line_b")))


def boilerplate_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Return (line_a, line_b, keeper): the hashes of each boilerplate line and the least doc_id that holds it."""
    lines = _lines(docs)
    frequent = (lines.groupBy(*LINE).agg(F.count("site").alias("n"), F.min("site").alias("s"), F.max("site").alias("t"), F.min("holder").alias("keeper"))
                .where((F.col("n") >= min_sites) & ((F.col("s") != F.col("t")) | (F.lit(min_sites) <= 1))).select(*LINE, "keeper"))
    # Repeats within a site go first, so that even a line found everywhere has no more rows than sites.
    candidates = lines.where("site is not null").select("site", *LINE).distinct().join(frequent, LINE)
    spread = (candidates.groupBy(*LINE, "keeper").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
              .select(*LINE, "keeper", F.hll_sketch_estimate("sites").alias("estimate")))
    low, high = min_sites * (1 - NEAR) - 1, min_sites * (1 + NEAR) + 1
    near = spread.where(F.col("estimate").between(low, high)).select(*LINE)
    exact = candidates.join(near, LINE, "left_semi").groupBy(*LINE, "keeper").count()
    return (spread.where(F.col("estimate") > high).select(*LINE, "keeper")
            .unionByName(exact.where(F.col("count") >= min_sites).select(*LINE, "keeper")))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Return `docs` with boilerplate lines taken out of `text`, and the number taken out as `lines_removed`."""
    docs = docs.drop("lines_removed")
    found = _lines(docs).join(boilerplate_lines(docs, min_sites), LINE).where("holder != keeper")
    taken = found.groupBy("holder", "version").agg(F.collect_set("place").alias("places"))
    joined = docs.join(taken, (docs["doc_id"] == taken["holder"]) & (F.xxhash64(docs["text"]) == taken["version"]), "left")
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line, i: ~F.array_contains(taken["places"], i)), "\n")
    text = F.when(taken["places"].isNull(), docs["text"]).otherwise(kept).alias("text")
    return joined.select(*[text if c == "text" else docs[f"`{c}`"] for c in docs.columns],
                         F.when(taken["places"].isNull(), 0).otherwise(F.size(taken["places"])).alias("lines_removed"))
