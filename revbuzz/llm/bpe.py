"""Byte-level BPE: whole texts to token ids and back.

Pre-tokens are found by `pretokens`, each is merged once and remembered, and
the byte at which every token ends is kept, so decoding places each token's
bytes without joining strings.

A null or empty text has no tokens. Columns other than the text pass through;
one that is named like a result column is replaced by it. Every row is encoded
on its own, so repeated rows give repeated results.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from revbuzz.llm.batches import binary_array, list_array, text_blocks
from revbuzz.llm.pretokens import pretoken_starts

# Merged pre-tokens that a task remembers.
CACHED_PRETOKENS = 200_000
TOKEN_COLUMNS = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                              T.StructField("token_ends", T.ArrayType(T.IntegerType()))])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank from a vocabulary file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Merged(dict):
    """Token ids by pre-token, merged at first use and forgotten when too many."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        # One match for all of a pre-token, so the library only merges its pairs.
        self.merge = tiktoken.Encoding("pretoken", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: bytes) -> list[int]:
        if len(self) >= CACHED_PRETOKENS:
            self.clear()
        ids = self.merge(piece.decode())
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def _vocabulary(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in order of id, and where each begins."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum(list(map(len, tokens)))])


def _encode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], text_column: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    merged = _Merged(ranks)
    _, token_starts = _vocabulary(ranks)
    sizes = np.diff(token_starts)
    for batch in batches:
        others = batch.select(names[:-2])
        for first, stop, data, offsets in text_blocks(batch, text_column):
            starts = pretoken_starts(data, offsets)
            raw, cuts = data.tobytes(), starts.tolist() + [len(data)]
            pieces = [merged[raw[a:b]] for a, b in zip(cuts, cuts[1:])]
            ids = np.fromiter(chain.from_iterable(pieces), np.int32)
            piece_ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])
            rows = piece_ends[np.searchsorted(starts, offsets)]
            ends = np.cumsum(sizes[ids]) - np.repeat(offsets[:-1], np.diff(rows))
            yield pa.RecordBatch.from_arrays([*others.slice(first, stop - first).columns, list_array(ids, rows),
                                              list_array(ends.astype(np.int32), rows)], names=names)


def encode(df: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Replace the text by `token_ids` and `token_ends`, the byte of the text after each token."""
    others = df.drop(*TOKEN_COLUMNS.names)
    schema = T.StructType([f for f in others.schema if f.name != text_column] + TOKEN_COLUMNS.fields)
    return others.mapInArrow(partial(_encode, ranks=ranks, text_column=text_column, names=schema.names), schema)


def _decode(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], names: list[str]) -> Iterator[pa.RecordBatch]:
    vocabulary, token_starts = _vocabulary(ranks)
    sizes = np.diff(token_starts)
    for whole in batches:
        first = 0
        counts = np.cumsum(whole["token_ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        while first < len(whole):
            stop = max(first + 1, int(np.searchsorted(counts, (counts[first - 1] if first else 0) + (1 << 18), "right")))
            batch = whole.slice(first, stop - first)
            first = stop
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            rows = np.concatenate([[0], np.cumsum(lengths)])
            ids = batch["token_ids"].flatten().to_numpy()
            ends = batch["token_ends"].flatten().to_numpy().astype(np.int64)
            totals = np.where(lengths > 0, ends[rows[1:] - 1] if len(ends) else 0, 0)
            texts = np.concatenate([[0], np.cumsum(totals)])
            places = ends - sizes[ids] + np.repeat(texts[:-1], lengths)
            source = np.repeat(token_starts[ids] - places, sizes[ids]) + np.arange(texts[-1])
            yield pa.RecordBatch.from_arrays([*batch.select(names[:-1]).columns, binary_array(vocabulary[source], texts)], names=names)


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add `decoded`, the UTF-8 bytes of `token_ids`; rows without tokens get no bytes."""
    df = df.drop("decoded")
    schema = T.StructType(df.schema.fields + [T.StructField("decoded", T.BinaryType())])
    return df.mapInArrow(partial(_decode, ranks=ranks, names=schema.names), schema)
