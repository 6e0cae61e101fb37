"""The operators applied to the stored tables, each to every row and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.llm import bpe, embedding_dedup, fingerprints, html_text, line_dedup, mixing, ngram_join, quality, shards, token_counts
from revbuzz.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
GOOD = 0.3
SHARDS = 24
# Wanted shares of tokens; the sources, languages and topics not named share the rest.
# Texts without a long word have no topic, and keep the share they have.
MIX = {"source": {"src0": 0.25}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15},
       "topic": {None: None} | {topic: 1 / mixing.TOPICS for topic in range(mixing.TOPICS)}}


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks in the vocabulary folder, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    ranks = vocabulary()
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents", "doc_id", "text"), ranks), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents", "doc_id", "text"), width=3, percent=90)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of vectors with a cosine of 0.98 or more within their label."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.98)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under unigram scores for the vocabulary."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents", "doc_id", "text"), token_counts.zipf_scores(vocabulary()))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled to the wanted mix, with the probability that each had."""
    topics = mixing.with_topics(read_table(spark, data_dir, "documents", "doc_id", "text", "source", "lang"))
    return mixing.calibrated(topics, MIX).where(mixing.sampled())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model).select("doc_id", quality.held_out().alias("held_out"), "score",
                                                     (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited form whose later half is the next document's beginning."""
    pairs = fingerprints.with_next(read_table(spark, data_dir, "documents", "doc_id", "text")).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    done = fingerprints.add_sketch(pairs.select("doc_id", "n_chars", "sketch", "sketch_places", "next_sketch", edited.alias("edited")), "edited", "edited_sketch")
    return done.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.fingerprint("sketch").alias("fingerprint"),
                       fingerprints.fingerprint("edited_sketch").alias("edited_fingerprint"),
                       fingerprints.likeness("sketch", "edited_sketch").alias("near_edited"), fingerprints.likeness("sketch", "next_sketch").alias("near_next"),
                       fingerprints.in_step("sketch", "edited_sketch").alias("edited_in_step"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, the shards being of nearly equal size in bytes."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents", "doc_id", "text"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
