"""Mixing a corpus to target shares of sources, languages and topics.

Tokens are summed per cell of source, language and topic. Iterative
proportional fitting then scales the cells until the mix has the wanted share
of every source, every language and every topic at once. A document is kept with
its cell's probability. The scarcest cell, beside what the mix wants of it, is kept
whole and sets the size of the sample, so that the shares are met.

Values without a target share what the targets leave, in proportion to what they
have; they form one row of cells, so the table of cells is no larger than the
product of the targets given. Null is such a value unless it has a target. Texts that are null or empty
have no tokens and follow their cell. Choices depend on the id alone, so repeated
rows stay or go together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.batches import text_blocks
from revbuzz.llm.shingles import word_hashes

TOPICS = 8
# A word this long says something about the subject; shorter ones are mostly grammar.
TOPIC_WORD_BYTES = 7
ROUNDS = 200


def _topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, data, offsets in text_blocks(batch, "text"):
            words, row, size = word_hashes(data, offsets)
            words, row = words[size >= TOPIC_WORD_BYTES], row[size >= TOPIC_WORD_BYTES]
            ends = np.searchsorted(row, np.arange(stop - first + 1))
            topics = []
            for a, b in zip(ends, ends[1:]):
                values, counts = np.unique(words[a:b], return_counts=True)
                topics.append(int(values[counts.argmax()] % np.uint64(TOPICS)) if b > a else None)
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, stop - first), "source": batch["source"].slice(first, stop - first),
                                   "lang": batch["lang"].slice(first, stop - first), "topic": pa.array(topics, pa.int32()),
                                   "tokens": pa.array(np.diff(offsets) / 4.0)})


def with_topics(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, topic, tokens) of every document.

    The topic is the group, one of `TOPICS`, of the document's most frequent long
    word; tokens are estimated at four bytes each.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                         F.col("lang").cast("string").alias("lang"), "text")
    return narrow.mapInArrow(_topics, "doc_id long, source string, lang string, topic int, tokens double")


def rake(tokens: np.ndarray, targets: list[np.ndarray]) -> np.ndarray:
    """Each cell's weight, such that the weighted sums of tokens along every axis have the target shares.

    An axis' last entry is for values without a target. Targets of values that have no tokens are left out.
    A weight is a product of one factor per axis, so cells without tokens have one too.
    """
    total = tokens.sum()
    weights = np.ones_like(tokens)
    for _ in range(ROUNDS if total else 0):
        for axis, wanted in enumerate(targets):
            others = tuple(k for k in range(tokens.ndim) if k != axis)
            has = (tokens / total * weights).sum(axis=others)
            goal = np.where(has > 0, wanted, 0)
            factor = np.divide(goal / max(goal.sum(), 1e-300), has, out=np.ones_like(has), where=has > 0)
            weights = np.minimum(weights * np.expand_dims(factor, others), 1e300)
    return weights


def chances(tokens: np.ndarray, weights: np.ndarray, keep: float | None) -> np.ndarray:
    """Each cell's probability, in proportion to its weight: as large as it can be without passing 1 where there are tokens.

    With `keep`, the sample has no more than this share of all tokens.
    """
    largest = weights[tokens > 0].max(initial=0)
    if not largest:
        return np.ones_like(tokens)
    chance = weights / largest
    if keep is not None:
        chance *= min(1, keep * tokens.sum() / (tokens * chance).sum())
    return np.minimum(1, chance)


def _shares(targets: list[float | None], present: np.ndarray) -> np.ndarray:
    """The wanted shares of an axis: present ones where the target is None, and for values without a target what is left."""
    fixed = np.append([share if wanted is None else 0.0 for wanted, share in zip(targets, present)], 0.0)
    given = np.array([wanted or 0.0 for wanted in targets])
    given = np.where(present > 0, np.append(given, max(0.0, 1 - given.sum())), 0)
    return fixed + given / max(given.sum(), 1e-300) * (1 - fixed.sum())


def calibrated(docs: DataFrame, targets: Mapping[str, Mapping[object, float | None]], keep: float | None = None) -> DataFrame:
    """Add `probability` to rows that have `tokens` and the columns named in `targets`.

    `targets` gives, per column, the wanted share of tokens of some or all of its values.
    A value with the target None keeps its present share, and the other targets divide what remains.
    The sample is as large as these shares allow, or has the share `keep` of all tokens if that is less.
    """
    columns = list(targets)

    def place(column: str) -> Column:
        values = list(targets[column])
        found = F.coalesce(*[F.when(F.col(column).eqNullSafe(v), i) for i, v in enumerate(values)], F.lit(len(values)))
        return found.alias(f"{column}_place")

    placed = docs.select("*", *map(place, columns))
    places = [f"{c}_place" for c in columns]
    cells = placed.groupBy(*places).agg(F.sum("tokens").alias("tokens")).collect()
    tokens = np.zeros([len(targets[c]) + 1 for c in columns])
    for cell in cells:
        tokens[tuple(cell[p] for p in places)] = cell["tokens"] or 0
    present = [tokens.sum(axis=tuple(k for k in range(tokens.ndim) if k != axis)) / max(tokens.sum(), 1e-300) for axis in range(tokens.ndim)]
    shares = [_shares(list(targets[c].values()), p) for c, p in zip(columns, present)]
    table = F.array(*[F.lit(float(p)) for p in chances(tokens, rake(tokens, shares), keep).reshape(-1)])
    index = F.lit(0)
    for name, size in zip(places, tokens.shape):
        index = index * size + F.col(name)
    return placed.withColumn("probability", F.get(table, index)).drop(*places)


def sampled() -> Column:
    """Whether a row with a `doc_id` and a `probability` is in the sample; always the same for an id."""
    return F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) < F.col("probability") * (1 << 30)
