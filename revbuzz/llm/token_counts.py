"""Token counts of whole texts under a unigram vocabulary.

The best segmentation of a pre-token maximises the summed log probability of
its tokens. Distinct pre-tokens go into a trie whose nodes hold the best score and
token count of the prefix that leads to them, so a prefix is scored once however
many pre-tokens share it, and a pre-token's count is read at its last node.

Null and empty texts count 0. Repeated rows count alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbuzz.llm.batches import text_blocks
from revbuzz.llm.pretokens import pretoken_starts

# Nodes that a task's trie may have before it starts anew.
TRIE_NODES = 1_500_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probability of each token, taking its frequency as inverse to its rank."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


class PrefixScores:
    """A trie of pre-tokens with the best segmentation of every prefix."""

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}
        self.best, self.tokens = [0.0], [0]

    def count(self, piece: bytes) -> int:
        """Tokens in the best segmentation; the fewest, if several are best."""
        if len(self.best) > TRIE_NODES:
            self.clear()
        path = [0]
        for depth, byte in enumerate(piece, 1):
            edge = path[-1] * 256 + byte
            node = self.children.get(edge)
            if node is None:
                best, tokens = -math.inf, 0
                for start in range(max(0, depth - self.longest), depth):
                    score = self.scores.get(piece[start:depth])
                    if score is not None:
                        before = path[start]
                        score += self.best[before]
                        if score > best or score == best and self.tokens[before] < tokens - 1:
                            best, tokens = score, self.tokens[before] + 1
                node = self.children[edge] = len(self.best)
                self.best.append(best)
                self.tokens.append(tokens)
            path.append(node)
        return self.tokens[path[-1]]


def _count(batches: Iterator[pa.RecordBatch], scores: dict[bytes, float]) -> Iterator[pa.RecordBatch]:
    trie = PrefixScores(scores)
    for batch in batches:
        for first, stop, data, offsets in text_blocks(batch, "text"):
            starts = pretoken_starts(data, offsets)
            raw, cuts = data.tobytes(), starts.tolist() + [len(data)]
            pieces = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
            counts = {piece: trie.count(piece) for piece in set(pieces)}
            sums = np.concatenate([[0], np.cumsum(np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces)))])
            yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, stop - first),
                                   "n_tokens": np.diff(sums[np.searchsorted(starts, offsets)])})


def count_tokens(docs: DataFrame, scores: dict[bytes, float]) -> DataFrame:
    """Return (doc_id, n_tokens) for every row of `docs`; `scores` must hold all single bytes."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(partial(_count, scores=scores), "doc_id long, n_tokens long")
