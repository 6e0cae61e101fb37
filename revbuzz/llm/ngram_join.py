"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when 100 * |A and B| >= percent * |A or B| for their shingle
sets. The result is every document's component over these links.

1. One pass counts shingles in a table of fixed size. It orders shingles from
   rare to common, so that a passage found in very many documents is looked at last.
2. Equal sets become one. Of each set only its rarest shingles are indexed:
   two linked sets must have at least `MATCHES` of these in common.
3. Index lists are cut by position and set size: an entry whose position leaves
   too few later shingles for a link is skipped without looking at the texts.
   Pairs form only where both positions leave room for all shingles that a link needs. So
   texts made from one template, which share nothing rarer, form no pairs.
4. Sets derive their answers from a highly similar one: every set is first
   compared with the leader of its lists, the set with the fewest rarer
   shingles. Members linked to it share its component, so no pair among them is
   looked at again. Only pairs between different components remain. Marks of
   fixed size, one per set, rule out most that differ too much, and all
   others that the lists allow are compared exactly.

A text that is null, empty or without words has no shingles and links with
nothing. Repeated rows get equal results; a null id never becomes a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.batches import binary_array, list_array, text_blocks
from revbuzz.llm.components import connected_components
from revbuzz.llm.shingles import mix, shingle_sets
from revbuzz.session import scratch_dir

# Shingle counts are kept in 2**COUNT_BITS cells, whatever the size of the input.
COUNT_BITS = 20
COUNT_SLICES = 64
# Cells of the filter that lets texts be read again only if they may be in a pair.
FILTER_CELLS = 1 << 22
# Common shingles that a candidate pair must have among its indexed ones.
MATCHES = 3
# Bits that each tell whether an odd number of a set's shingles fall into their cell.
MARKS = 256


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch, "text"):
            counts += np.bincount(_cell(shingle_sets(data, offsets, width)[0]), minlength=len(counts))
    yield pa.record_batch({"slice": pa.array(range(COUNT_SLICES), pa.int32()),
                           "counts": [part.astype(np.int32).tobytes() for part in np.split(counts, COUNT_SLICES)]})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
    yield pa.record_batch({"slice": pa.array(sums.keys(), pa.int32()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})


def shingle_rarity(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each cell are in column `text`, beside the average cell, on a scale of seven bits."""
    parts = texts.mapInArrow(partial(_count, width=width), "slice int, counts binary")
    rows = parts.repartition(COUNT_SLICES, "slice").mapInArrow(_add, "slice int, counts binary").collect()
    counts = np.zeros((COUNT_SLICES, (1 << COUNT_BITS) // COUNT_SLICES))
    for row in rows:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    ratio = np.maximum(counts.reshape(-1), 1) / max(counts.mean(), 1)
    return np.clip(np.round(32 + 16 * np.log2(ratio)), 0, 127).astype(np.uint8)


def _index(batches: Iterator[pa.RecordBatch], width: int, percent: int, rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, data, offsets in text_blocks(batch, "text"):
            shingles, ends = shingle_sets(data, offsets, width)
            sizes = np.diff(ends)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(k)))]) for k in (1, 2)]
            digests = np.stack([sizes.astype(np.uint64), *(s[ends[1:]] - s[ends[:-1]] for s in sums)], axis=1)
            tokens = ((rarity[_cell(shingles)].astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8))).astype(np.int64)
            kept = np.minimum(sizes, sizes + (-percent * sizes) // 100 + MATCHES)
            cells = np.repeat(np.arange(len(sizes)), sizes) * MARKS + (shingles % np.uint64(MARKS)).astype(np.int64)
            odd = np.bincount(cells, minlength=len(sizes) * MARKS) % 2 == 1
            rare = [np.sort(tokens[a:b])[:k] for a, b, k in zip(ends, ends[1:], kept)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(first, stop - first), "n_shingles": pa.array(sizes, pa.int64()),
                "set_id": binary_array(digests.view(np.uint8).reshape(-1), np.arange(stop - first + 1) * 24),
                "marks": list_array(np.packbits(odd).view(np.int64), np.arange(stop - first + 1) * (MARKS // 64)),
                "rare": list_array(np.concatenate(rare), np.concatenate([[0], np.cumsum(kept)]))})


def _id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A table of fixed size that marks the cells of all ids; other ids may share a marked cell."""
    cell = F.pmod(F.col(column), F.lit(FILTER_CELLS))
    words = (ids.select(F.floor(cell / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 64).cast("int")).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(FILTER_CELLS // 64, np.int64)
    table[words["word"]] = words["bits"]
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _sets(batches: Iterator[pa.RecordBatch], width: int, wanted: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
        batch = batch.filter(pa.array(wanted[ids % FILTER_CELLS]))
        for first, stop, data, offsets in text_blocks(batch, "text"):
            shingles, ends = shingle_sets(data, offsets, width)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, stop - first), list_array(shingles.view(np.int64), ends)],
                                             names=names)


def _stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet below the shared checkpoint folder and read again: computed once, compressed, and of known size for later joins."""
    folder = scratch_dir(df.sparkSession, "ngrams")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _common_needed(percent: int, size: Column, other: Column) -> Column:
    """The fewest common shingles of two linked sets of these sizes."""
    return F.ceil(percent * (size + other) / (100 + percent))


def _may_link(percent: int, before: int = MATCHES - 1) -> Column:
    """Whether entries x and y of one index list leave room for a link, by sizes and positions, after `before` earlier matches."""
    later = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos"))
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & (later + before >= _common_needed(percent, F.col("x.size"), F.col("y.size"))))


def _marks_allow(percent: int) -> Column:
    """Whether x and y differ in few enough marks for a link: every mark in which they differ takes a shingle that only one has."""
    differ = sum((F.bit_count(F.get("x.marks", F.lit(i)).bitwiseXOR(F.get("y.marks", F.lit(i)))) for i in range(MARKS // 64)), F.lit(0))
    return differ <= F.col("x.size") + F.col("y.size") - 2 * _common_needed(percent, F.col("x.size"), F.col("y.size"))


def _smaller_first(entries: DataFrame) -> DataFrame:
    """The pairs x, y with the smaller member as x, so that matches from all lists count together."""
    x, y, ordered = F.col("x"), F.col("y"), F.col("x.member") < F.col("y.member")
    return entries.select(F.when(ordered, x).otherwise(y).alias("x"), F.when(ordered, y).otherwise(x).alias("y"))


def _with_enough_matches(entries: DataFrame, percent: int) -> DataFrame:
    """The pairs x, y that meet in as many lists as two linked sets must, with their sizes."""
    return (entries.groupBy(F.col("x.member").alias("member"), F.col("y.member").alias("other"), F.col("x.size").alias("a"), F.col("y.size").alias("b"))
            .agg(F.count("*").alias("count")).where(F.col("count") >= F.least(F.lit(MATCHES), _common_needed(percent, F.col("a"), F.col("b")))))


def _enough_common(percent: int) -> Column:
    """Whether a pair's rarest shingles, in `common` and sorted like both sets, allow a link: at most those after the last common one can follow."""
    needed, last = _common_needed(percent, F.col("a"), F.col("b")), F.element_at("common", -1)
    later = F.least(F.col("a") - F.array_position("rare_a", last), F.col("b") - F.array_position("rare_b", last))
    return (F.size("common") >= F.least(F.lit(MATCHES), needed)) & (F.size("common") + later >= needed)


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (member, other) that link, by all of their shingles.

    Texts are not shuffled: their shingles are, and only those of texts that may be in a pair.
    """
    def sets(ids: str, name: str) -> DataFrame:
        return docs.mapInArrow(partial(_sets, width=width, wanted=_id_filter(pairs, ids), names=[ids, name]), f"{ids} long, {name} array<long>")

    common = F.size(F.array_intersect("a", "b"))
    return (pairs.select("member", "other").join(sets("member", "a"), "member").join(sets("other", "b"), "other")
            .where(100 * common >= percent * (F.size("a") + F.size("b") - common))
            .select("member", "other").transform(_stored))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of `docs`.

    `docs` needs an integer `doc_id` and a `text`; other columns are not read.
    component_id is the smallest doc_id reachable over links, the row's own included.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rarity = shingle_rarity(docs.select("text"), width)
    signed = docs.mapInArrow(partial(_index, width=width, percent=percent, rarity=rarity),
                             "doc_id long, n_shingles long, set_id binary, marks array<long>, rare array<long>").transform(_stored)
    sets = (signed.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("member"), F.first("n_shingles").alias("size"), F.first("rare").alias("rare"), F.first("marks").alias("marks"))
            .where("member is not null"))
    entries = sets.select("member", "size", F.posexplode("rare").alias("pos", "token"))
    lists = (entries.groupBy("token").agg(F.min("pos").alias("first_pos"), F.min("size").alias("least"), F.min("member").alias("a"), F.max("member").alias("b"))
             .where("a < b").drop("a", "b"))
    # An entry too far back for a link with even the smallest set that its list offers is skipped here.
    partner = F.greatest(F.col("least"), percent * F.col("size") / 100)
    shared = _stored(entries.join(lists, "token").where(F.col("size") - F.col("pos") + (MATCHES - 1) >= _common_needed(percent, F.col("size"), partner))
                     .drop("least"))

    leaders = (shared.where("pos = first_pos").groupBy("token").agg(F.min(F.struct("pos", "size", "member")).alias("y")))
    with_leader = (shared.join(leaders, "token").select("token", F.struct("member", "size", "pos").alias("x"), "y")
                   .where((F.col("x.member") != F.col("y.member")) & _may_link(percent)))
    nearest = (_with_enough_matches(with_leader, percent)
               .groupBy("member").agg(F.max(F.struct("count", -F.col("other"), "other")).alias("best"))
               .select("member", "best.other").transform(_stored))
    links = _linked(nearest, docs, width, percent)
    known = connected_components(links, "member", "other")

    # The first match of a linked pair stands early in both sets, whatever the partner's size.
    early = shared.where(F.col("size") - F.col("pos") >= F.ceil(percent * F.col("size") / 100))
    placed = (early.join(known.withColumnRenamed("node", "member"), "member", "left")
              .withColumn("component", F.coalesce("component", "member")))
    main = placed.groupBy("token").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
    open_lists = placed.join(main.drop("last"), "token").join(sets.select("member", "marks"), "member").select(
        "token", "main", F.struct("member", "size", "pos", "component", "marks").alias("entry")).transform(_stored)
    x = open_lists.where("entry.component != main").select("token", "main", F.col("entry").alias("x"))
    y = open_lists.select("token", F.col("entry").alias("y"))
    both = (F.col("x.component") != F.col("y.component")) & (
        (F.col("y.component") == F.col("main")) | (F.col("x.member") < F.col("y.member")))
    met = _smaller_first(x.join(y, (x["token"] == y["token"]) & both & _may_link(percent, before=0) & _marks_allow(percent)))
    formed = met.select(F.col("x.member").alias("member"), F.col("y.member").alias("other"), F.col("x.size").alias("a"), F.col("y.size").alias("b")).distinct()
    pairs = (formed.join(sets.select("member", F.col("rare").alias("rare_a")), "member")
             .join(sets.select(F.col("member").alias("other"), F.col("rare").alias("rare_b")), "other")
             .withColumn("common", F.array_intersect("rare_a", "rare_b")).where(_enough_common(percent))
             .select("member", "other").transform(_stored))
    if not pairs.isEmpty():
        more = _linked(pairs, docs, width, percent)
        known = connected_components(links.unionByName(more), "member", "other")

    members = sets.select("set_id", "member").join(known, F.col("member") == known["node"], "left")
    classes = members.select("set_id", F.coalesce("component", "member").alias("component_id"))
    return (signed.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
