"""Document fingerprints from closed syncmers.

A text is read as words: runs without white space, and single characters in scripts that put no spaces between words.
Of every run of five words the hashes of its four inner word pairs are
compared; the run is an anchor when the least of them lies at either edge. This
depends on the run alone, so an edit moves no anchor outside the words it
touches, and texts can be matched by anchors and their places. Any eight words
in a row hold an anchor; a text without one is its own single anchor.

A fingerprint holds the `SIZE` least distinct anchors. The share of the least
anchors of two texts that both have estimates the Jaccard similarity of all.
Their places tell a passage taken over whole from phrases that merely recur:
in a passage, all shared anchors are shifted by the same number of words.
A null text counts as empty, and all empty texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revbuzz.session import stored

# Thai, Lao, Tibetan, Burmese and Khmer; Japanese syllables; Chinese characters. Ranges match faster than names of scripts.
UNSPACED = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
WORD = rf"([^\s{UNSPACED}]++|[{UNSPACED}])"
SIZE = 64
# Documents whose ids fall into one slice are put in order by one task.
SLICE_IDS = 512


def add_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add array column `name` of (place, hash): the anchors of `text`, in text order."""
    words, pairs, runs = f"{name}_words", f"{name}_pairs", f"{name}_runs"
    df = df.withColumn(words, F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD)), lambda w: F.xxhash64(w)))
    df = df.withColumn(pairs, F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1))))

    def run(first: Column, i: Column) -> Column:
        last = F.get(pairs, i + 3)
        inner = F.least(F.get(pairs, i + 1), F.get(pairs, i + 2))
        closed = (i < F.size(pairs) - 4) & ((first <= F.least(inner, last)) | (last <= F.least(inner, first)))
        return F.when(closed, F.struct(i.alias("place"), F.xxhash64(first, F.get(pairs, i + 2), last).alias("hash")))

    whole = F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash")))
    df = df.withColumn(runs, F.filter(F.transform(pairs, run), lambda r: r.isNotNull()))
    return df.withColumn(name, F.when(F.size(runs) > 0, F.col(runs)).otherwise(whole)).drop(words, pairs, runs)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once; inside a lambda, Spark would compute it again for every element."""
    return F.transform(F.array(value), use)[0]


def add_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add array columns `name`, the least distinct anchor hashes of `text`, ascending, and `name`_places, where each stands first."""
    anchors = f"{name}_anchors"
    df = add_anchors(df, text, anchors)
    df = df.withColumn(name, F.slice(F.sort_array(F.array_distinct(F.col(f"{anchors}.hash"))), 1, SIZE))
    least = _once(F.element_at(name, -1), lambda last: F.filter(anchors, lambda a: a["hash"] <= last))
    ordered = F.sort_array(F.transform(least, lambda a: F.struct(a["hash"].alias("hash"), a["place"].alias("place"))))
    firsts = _once(ordered, lambda found: F.filter(found, lambda a, i: (i == 0) | (a["hash"] != F.get(found, i - 1)["hash"])))
    return df.withColumn(f"{name}_places", firsts["place"]).drop(anchors)


def fingerprint(sketch: str) -> Column:
    """A sketch as text: its hashes as hexadecimal numbers."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two texts' anchors, from their sketches."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    return F.size(F.array_intersect(F.array_intersect(a, b), least)) / F.size(least)


def in_step(a: str, b: str) -> Column:
    """Share of the anchors in both sketches that are shifted by the same number of words, the median shift; null if they share none."""
    def shifts(both: Column) -> Column:
        shift = F.transform(both["a"], lambda h, i: F.get(both["at"], i) - F.get(both["to"], (F.array_position(both["b"], h) - 1).cast("int")))
        return F.sort_array(F.filter(shift, lambda s: s.isNotNull()))

    def share(found: Column) -> Column:
        median = F.get(found, F.floor(F.size(found) / 2).cast("int"))
        return _once(median, lambda shift: F.size(F.filter(found, lambda s: s == shift)) / F.nullif(F.size(found), F.lit(0)))

    both = F.struct(F.col(a).alias("a"), F.col(f"{a}_places").alias("at"), F.col(b).alias("b"), F.col(f"{b}_places").alias("to"))
    return _once(_once(both, shifts), share)


def _next_keys(keys: DataFrame, levels: int) -> DataFrame:
    """(key, next_key) of distinct integer keys in ascending order; null after the last.

    Keys are put in order group by group, and the groups likewise, so that no task orders all keys.
    """
    if not levels:
        return keys.select("key", F.lead("key").over(Window.orderBy("key")).alias("next_key"))
    grouped = keys.withColumn("group", F.floor(F.col("key") / 4096))
    heads = grouped.groupBy("group").agg(F.min("key").alias("head"))
    order = _next_keys(heads.select(F.col("group").alias("key")), levels - 1)
    next_heads = order.join(heads.withColumnRenamed("group", "next_key"), "next_key").select(F.col("key").alias("group"), "head")
    within = F.lead("key").over(Window.partitionBy("group").orderBy("key"))
    return grouped.withColumn("next_key", within).join(next_heads, "group", "left").select("key", F.coalesce("next_key", "head").alias("next_key"))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, sketch, sketch_places, next_text, next_sketch): every document beside the next one by id.

    The first follows the last. Documents are ordered slice by slice of their
    ids; a slice also gets a copy of the document that follows it. Those without an
    id have no place in the order and are left out; rows with equal ids follow each other.
    """
    own = (docs.where("doc_id is not null")
           .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("slice", F.floor(F.col("doc_id") / SLICE_IDS)))
    firsts = own.groupBy("slice").agg(F.min("doc_id").alias("first"))
    order = _next_keys(firsts.select(F.col("slice").alias("key")), 1)
    start = firsts.agg(F.min("slice").alias("start"))
    # Once stored, the followers' size is known before the texts are joined: a small table spares a shuffle of all texts.
    followers = stored(order.join(F.broadcast(start)).select(F.col("key").alias("before"), F.coalesce("next_key", "start").alias("slice"))
                       .join(firsts, "slice").select("before", "first"), "followers")
    copies = own.join(followers, own["doc_id"] == followers["first"]).select("doc_id", "text", F.col("before").alias("slice"))
    rows = add_sketch(own.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True))), "text", "sketch")
    place = Window.partitionBy("slice").orderBy("copy", "doc_id", F.xxhash64("text"))
    return (rows.withColumn("next_text", F.lead("text").over(place)).withColumn("next_sketch", F.lead("sketch").over(place))
            .where("not copy").drop("slice", "copy"))
