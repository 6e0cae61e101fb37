"""Token ids against the tokenizer library, and the way back to the text."""

import os
import random

import pytest
import tiktoken

from revbuzz.llm.bpe import decode, encode, read_ranks
from revbuzz.llm.token_counts import count_tokens, zipf_scores

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    rng = random.Random(1)
    letters = "abstdrvlem'''  \n\t é1٣!?　 \x1c😀中ſ"
    return [None, "", " ", "'re", "x" * 5000, " " * 300, "<|endoftext|>"] + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]


def test_ids_and_round_trip(spark, rows, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    docs = rows("id long, text string, token_ids string", *((i, t, "clash") for i, t in enumerate(texts)))
    got = decode(encode(docs, ranks), ranks).orderBy("id").collect()
    assert [r.token_ids for r in got] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded) for r in got] == [(t or "").encode() for t in texts]
    assert all((r.token_ends or [0])[-1] == len(r.decoded) for r in got)
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def fewest_tokens(piece, scores):
    best = [(0.0, 0)]
    for end in range(1, len(piece) + 1):
        best.append(max((best[a][0] + scores[piece[a:end]], best[a][1] - 1) for a in range(end) if piece[a:end] in scores))
    return -best[-1][1]


def test_unigram_counts(rows, ranks):
    scores = zipf_scores(ranks)
    texts = [None, "", "hello", "unbelievable", "straßenbahn", "hello hello unbelievably"]
    got = {r.doc_id: r.n_tokens for r in count_tokens(rows("doc_id long, text string", *enumerate(texts)), scores).collect()}
    pieces = [[], [], ["hello"], ["unbelievable"], ["straßenbahn"], ["hello", " hello", " unbelievably"]]
    assert got == {i: sum(fewest_tokens(p.encode(), scores) for p in parts) for i, parts in enumerate(pieces)}
