"""Learned labels: mention sentiment and review star rating.

Both train only on their training split (held-out rows: id mod 5 = 0) and
only on the allowed inputs, then score every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.operators import mentions as M
from revbuzz.operators import models as ML
from revbuzz.operators.reviews import current_reviews, is_rated
from revbuzz.session import checkpoint_root
from revbuzz.sources.tables import read_table

LABELS = ["positive", "neutral", "negative"]


def _held_out(id_col: str):
    return F.pmod(F.col(id_col), F.lit(5)) == 0


def mention_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn sentiment from labelled mentions (content, source, authority); label every mention."""
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "content", "source",
                   "authority", "sentiment")
    # Training and scoring read the deduplicated mentions several times; a
    # reliable checkpoint in the shared folder scans and shuffles them once.
    checkpoint_root(spark)
    m = M.distinct_mentions(m, "content", "source", "authority", "sentiment").checkpoint(eager=True)
    m = m.withColumn("tokens", ML.tokens(F.col("content"), ML.marker("source", F.col("source")),
                                         ML.marker("authority", F.col("authority"))))
    training = (m.where(F.col("sentiment").isin(LABELS) & ~_held_out("mention_id"))
                .select("tokens", F.col("sentiment").alias("label")))
    weights, log_prior = ML.fit_term_classifier(training, LABELS)
    return ML.predict_term_classifier(m.select("mention_id", "tokens"), "mention_id", weights, log_prior, LABELS)


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the star rating from review title and text; predict every current review."""
    checkpoint_root(spark)
    cur = current_reviews(read_table(spark, data_dir, "review_records", "Id", "LastModificationTime",
                                     "Title", "ReviewText", "Rating")).checkpoint(eager=True)
    text = F.concat_ws(" ", F.coalesce("Title", F.lit("")), F.coalesce("ReviewText", F.lit("")))
    cur = cur.select("Id", "Rating", ML.tokens(text).alias("tokens"))
    training = cur.where(is_rated() & ~_held_out("Id")).select(
        "Id", "tokens", F.col("Rating").cast("double").alias("label"))
    weights, _ = ML.fit_rating_model(training)
    edges, medians, overall = ML.fit_bucket_medians(ML.rating_scores(training, "Id", weights))
    scored = ML.rating_scores(cur.select("Id", "tokens"), "Id", weights)
    scored = scored.withColumn("bucket", ML.bucket_of(F.col("score"), edges)).join(medians, "bucket", "left")
    predicted = F.coalesce(F.col("median"), F.lit(overall))
    return scored.select("Id", F.least(F.greatest(F.round(predicted), F.lit(1)), F.lit(5)).cast("int").alias("predicted"))
