"""Every stage and operator on empty tables and on rows with nulls, repeats, a very long text and clashing columns."""

import os

import pytest

import corpus_pipeline
from revbuzz.llm import bpe, embedding_dedup, fingerprints, mixing, ngram_join, quality, queries, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, token string, component_id string, score string, probability string, slice int"
EXTRA = ("a", "b", "c", "d", 1)
LONG = "word after word " * 40_000


@pytest.fixture
def odd_docs(rows):
    """Made-up rows; the first two are equal."""
    texts = ["The same text, twice.", "The same text, twice.", None, "", " \n\t", LONG, "é 漢字 🙂 " * 9]
    ids = [1, 1, 2, 3, 4, 5, 6]
    return rows(DOCS, *((i, t, None if i == 4 else "en", None if i == 3 else "src0", None, *EXTRA) for i, t in zip(ids, texts)))


@pytest.fixture
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, odd_docs, small_data, name, stage):
    kept = stage(spark, odd_docs, small_data)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} <= {1, 2, 3, 4, 5, 6}
    assert stage(spark, spark.createDataFrame([], DOCS), small_data).count() == 0


def test_encoding_stage_takes_odd_rows(spark, odd_docs, small_data):
    tokens = corpus_pipeline.encode_texts(spark, odd_docs, small_data)
    text = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(tokens, queries.vocabulary()).collect()}
    assert text == {r.doc_id: r.text or "" for r in odd_docs.collect()}


def test_operators_give_one_row_per_row(spark, odd_docs, small_data):
    empty = spark.createDataFrame([], DOCS)
    model = quality.fit_quality(empty, spark.createDataFrame([], "doc_id long, quality int"))
    scores = token_counts.zipf_scores(queries.vocabulary())
    operators = [ngram_join.similar_documents, fingerprints.with_next, mixing.with_topics,
                 lambda d: quality.score_quality(d, model), lambda d: token_counts.count_tokens(d, scores),
                 lambda d: mixing.calibrated(mixing.with_topics(d), queries.MIX)]
    for operator in operators:
        assert operator(odd_docs).count() == 7
        assert operator(empty).count() == 0


def test_prefix_sharing_counts_like_separate_scoring():
    scores = {b"a": -2.0, b"b": -2.0, b"ab": -3.0, b"abb": -6.5, b"ba": -9.0}
    trie = token_counts.PrefixScores(scores)
    # ab+b scores -5, better than abb and than a+b+b.
    assert [trie.count(p) for p in (b"ab", b"abb", b"aba", b"ba", b"")] == [1, 2, 2, 2, 0]


def test_vectors_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label string, embedding array<double>")
    assert embedding_dedup.near_vectors(none).count() == 0
