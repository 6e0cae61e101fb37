"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins at quantiles. The model is one table of scores
per feature, plus one per pair of features that explains what these leave, so
a text's score is a sum of table look-ups, done for a whole batch at once. The
tables are learned by cyclic boosting: round after round each in turn takes a
small step along a shallow tree over its bins, fitted to the current errors.

Null and empty texts are scored like any other, from features that are all 0.
Without any labelled row every text scores 0.5. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.batches import list_array, text_blocks
from revbuzz.llm.shingles import word_hashes

# Labelled rows that the model is fitted on, at most.
TRAINING_ROWS = 20_000
BINS = 32
PAIRS = 4
ROUNDS = 150
STEP = 0.15

_BYTE = np.arange(256)
_CLASSES = np.stack([
    np.isin(_BYTE, list(b"#$%&*+<=>@\\^_`{|}~")),    # symbols rare in prose
    (_BYTE >= 65) & (_BYTE <= 90),                    # capitals
    (_BYTE >= 48) & (_BYTE <= 57),                    # digits
    np.isin(_BYTE, list(b"!?")),                      # exclamation and question marks
    np.isin(_BYTE, list(b".,;:")),                    # other punctuation
    _BYTE == 10,                                      # line ends
    np.isin(_BYTE, [9, 11, 12, 13, 32]),              # other white space
    _BYTE >= 128,                                     # parts of non-ASCII characters
]).astype(np.float64)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per text: its length, character shares, word length and repetition."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    owner = np.repeat(np.arange(rows), size)
    counts = np.bincount(owner * 256 + data, minlength=rows * 256).reshape(rows, 256)
    shares = counts @ _CLASSES.T / np.maximum(size, 1)[:, None]
    words, row, _ = word_hashes(data, offsets)
    n_words = np.bincount(row, minlength=rows)
    ends = np.concatenate([[0], np.cumsum(n_words)])
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(ends, ends[1:])], dtype=float)
    pairs = np.where(row[1:] == row[:-1], words[1:] == words[:-1], False)
    stutter = np.bincount(row[1:][pairs], minlength=rows)
    # A long text repeats its words more than a short one; a power of its length takes that out.
    return np.column_stack([np.log1p(size), shares, size / np.maximum(n_words, 1), distinct / np.maximum(n_words, 1) ** 0.85,
                            stutter / np.maximum(n_words, 1)])


class AdditiveModel(NamedTuple):
    cuts: list[np.ndarray]
    base: float
    singles: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], "right") for j, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.base + sum(table[b[:, j]] for j, table in enumerate(self.singles))
        total = total + sum(table[b[:, i], b[:, j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def _leaf(errors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return errors / (weights + 1.0)


def _split(errors: np.ndarray, weights: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut along the first axis."""
    left_e, left_w = np.cumsum(errors)[:-1], np.cumsum(weights)[:-1]
    gain = left_e * _leaf(left_e, left_w) + (errors.sum() - left_e) * _leaf(errors.sum() - left_e, weights.sum() - left_w)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(errors: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Scores of a shallow tree over the bins of one feature, or over the grid of two."""
    whole = np.full(errors.shape, _leaf(errors.sum(), weights.sum()))
    if not depth:
        return whole
    others = [tuple(k for k in range(errors.ndim) if k != axis) for axis in range(errors.ndim)]
    gain, cut, axis = max((*_split(errors.sum(axis=o), weights.sum(axis=o)), -axis) for axis, o in enumerate(others))
    if gain <= errors.sum() * _leaf(errors.sum(), weights.sum()) + 1e-9:
        return whole
    parts = zip(np.split(errors, [cut], axis=-axis), np.split(weights, [cut], axis=-axis))
    return np.concatenate([_tree(e, w, depth - 1) for e, w in parts], axis=-axis)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts], {})
    if not len(y):
        return model
    b = model.bins(x)
    total = np.full(len(y), model.base)

    def boost(places: np.ndarray, table: np.ndarray) -> None:
        p = 1 / (1 + np.exp(-total))
        errors = np.bincount(places, y - p, table.size).reshape(table.shape)
        weights = np.bincount(places, p * (1 - p), table.size).reshape(table.shape)
        step = STEP * _tree(errors, weights, 2)
        table += step
        total[:] += step.reshape(-1)[places]

    for _ in range(ROUNDS):
        for j, table in enumerate(model.singles):
            boost(b[:, j], table)
    left = y - 1 / (1 + np.exp(-total))
    gains = {}
    for i, j in combinations(range(len(cuts)), 2):
        places = b[:, i] * len(model.singles[j]) + b[:, j]
        errors, rows = np.bincount(places, left), np.bincount(places)
        gains[i, j] = (errors ** 2 / (rows + 1.0)).sum()
    for i, j in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[i, j] = np.zeros((len(model.singles[i]), len(model.singles[j])))
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            boost(b[:, i] * table.shape[1] + b[:, j], table)
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, data, offsets in text_blocks(batch, "text"):
            x = text_features(data, offsets)
            yield pa.record_batch({"quality": batch["quality"].slice(first, stop - first),
                                   "features": list_array(x.reshape(-1), np.arange(len(x) + 1) * x.shape[1])})


def _score(batches: Iterator[pa.RecordBatch], model: AdditiveModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, data, offsets in text_blocks(batch, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, stop - first),
                                   "score": model.score(text_features(data, offsets))})


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: one document in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on at most `training_rows` labelled documents, chosen by a hash of their ids.

    `labels` holds doc_id and quality (0 or 1; others are ignored). Held-out documents are never used.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    # The sample's bound makes it small enough to send to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(_features, "quality int, features array<double>").toPandas()
    x = np.stack(rows["features"]) if len(rows) else text_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[:0]
    return fit(x, rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return (doc_id, score) for every row of `docs`, score being the probability of good quality."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_score, model=model), "doc_id long, score double")
