"""Calibrated sampling and the pipeline."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from revbuzz.llm.mixing import calibrated, with_topics
from revbuzz.llm.queries import MIX
from revbuzz.sources.tables import read_table


def test_expected_shares_meet_the_targets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
                                    F.when(F.col("id") % 4 == 0, "de").otherwise("en").alias("lang"), (F.col("id") % 50 + 1).cast("double").alias("tokens"))
    mixed = calibrated(docs, {"source": {"hot": 0.25}, "lang": {"en": 0.6}}, keep=0.4).withColumn("expected", F.expr("tokens * probability"))
    total = mixed.agg(F.sum("expected")).first()[0]
    assert abs(mixed.where("source = 'hot'").agg(F.sum("expected")).first()[0] / total - 0.25) < 0.01
    assert abs(mixed.where("lang = 'en'").agg(F.sum("expected")).first()[0] / total - 0.6) < 0.01
    assert abs(total / docs.agg(F.sum("tokens")).first()[0] - 0.4) < 0.01


def test_scarce_values_get_their_share(spark):
    # One document in 25 is from the source that should have a quarter of the tokens.
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 25 == 0, "src0").otherwise("src1").alias("source"),
                                    F.get(F.array(*map(F.lit, ["en", "en", "de", "fr", "es", "it", "en"])), (F.col("id") % 7).cast("int")).alias("lang"),
                                    (F.col("id") % 8).cast("int").alias("topic"), (F.col("id") % 50 + 1).cast("double").alias("tokens"))
    mixed = calibrated(docs, MIX).withColumn("expected", F.expr("tokens * probability")).toPandas()
    for column, shares in MIX.items():
        reached = mixed.groupby(column)["expected"].sum() / mixed["expected"].sum()
        assert all(abs(reached[value] - share) < 0.001 for value, share in shares.items() if share)
    assert mixed["probability"].max() == 1


def test_documents_without_a_topic_are_sampled_like_others(rows):
    texts = ["a few short words", "", None, *(f"{word} and so on" for word in ("wonderful", "forests", "mountain", "rivers flowing", "villages"))]
    docs = rows("doc_id long, text string, source string, lang string", *((i, texts[i % 8], f"src{i // 8 % 2}", "en") for i in range(160)))
    mixed = calibrated(with_topics(docs), MIX).toPandas()
    without = mixed["topic"].isna()
    assert without.sum() == 60 and (mixed["probability"] > 0).all()
    tokens, expected = mixed["tokens"], mixed["tokens"] * mixed["probability"]
    assert abs(expected[without].sum() / expected.sum() - tokens[without].sum() / tokens.sum()) < 0.001


def test_odd_rows(rows):
    docs = rows("doc_id long, text string, source string, lang string, topic string", (1, None, None, None, "x"), (None, "", "a", "en", "x"), (2, "wonderful words", "a", None, "x"))
    got = calibrated(with_topics(docs), {"source": {"a": 0.5}, "topic": {0: 0.1}})
    assert got.count() == 3 and got.where("probability between 0 and 1").count() == 3
    assert calibrated(with_topics(docs.limit(0)), {"source": {"a": 0.5}}).count() == 0


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    assert "token_ids" in corpus_pipeline.run(spark, folder).columns
