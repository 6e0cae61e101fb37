"""Cleaning a corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before kept, and returns those it keeps with the columns of `documents`; the last
returns their tokens. `run` stores every stage's result as Parquet before the next
one reads it, so a lost executor never reaches back over stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.llm import bpe, line_dedup, mixing, ngram_join, quality, queries
from revbuzz.session import scratch_dir
from revbuzz.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    rejected = quality.score_quality(docs, model).where(F.col("score") < queries.GOOD).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines shared by many sites; those of which nothing is left go."""
    cleaned = line_dedup.remove_boilerplate(docs).where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class that shares 80 % of its five-word shingles."""
    copies = ngram_join.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the wanted shares of sources, languages and topics."""
    chosen = mixing.calibrated(mixing.with_topics(docs), queries.MIX).where(mixing.sampled()).select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, queries.vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
