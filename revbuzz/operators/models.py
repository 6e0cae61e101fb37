"""Text models trained as Spark aggregations over term occurrences.

Both models learn per-term statistics with one explode + group-by over the
training rows, keep only well-supported, informative terms, and score rows by
joining their terms with that (small) weight table and summing. Training and
scoring grow linearly with the data; the only values brought to the Spark
driver are a handful of class totals, a mean and quantile edges.

- Sentiment: Naive Bayes over term presence (present-vs-absent log odds per
  class) restricted to terms whose class mix departs from the prior.
- Rating: each term's shift of the mean rating; the summed shift is cut into
  quantile buckets and each bucket predicts its training median, the value
  that minimises absolute error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revbuzz.functions.text import terms


def tokens(text: Column, *markers: Column) -> Column:
    """Distinct lower-cased terms of `text` plus marker tokens ('__source=BLOG')."""
    base = F.coalesce(terms(text), F.array().cast("array<string>"))
    if markers:
        base = F.concat(base, F.array_compact(F.array(*markers)))
    return F.array_distinct(base)


def marker(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"__{name}="), value.cast("string"))


def _term_rows(rows: DataFrame, key: str, *extra: str) -> DataFrame:
    return rows.select(key, *extra, F.explode("tokens").alias("term"))


def fit_term_classifier(training: DataFrame, classes: list[str], min_support: int = 20,
                        min_lift: float = 0.15) -> tuple[DataFrame, dict[str, float]]:
    """Per selected term, log-odds weights per class; plus log priors.

    `training` has columns tokens (distinct terms) and label (one of classes).
    """
    totals = {r["label"]: r["n"] for r in training.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_all = sum(totals.values())
    prior = {c: totals.get(c, 0) / n_all for c in classes}
    per_term = _term_rows(training, "label").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col("label") == c, 1)).alias(f"n_{i}")
                                        for i, c in enumerate(classes)])
    lift = F.greatest(*[F.abs(F.col(f"n_{i}") / F.col("n") - F.lit(prior[c])) for i, c in enumerate(classes)])
    kept = per_term.where((F.col("n") >= min_support) & (lift > min_lift))
    weights = [(F.log((F.col(f"n_{i}") + 1) / F.lit(totals.get(c, 0) + 2))
                - F.log((F.col("n") - F.col(f"n_{i}") + 1) / F.lit(n_all - totals.get(c, 0) + 2))).alias(f"w_{i}")
               for i, c in enumerate(classes)]
    log_prior = {c: math.log(max(prior[c], 1e-12)) for c in classes}
    return kept.select("term", *weights), log_prior


def predict_term_classifier(rows: DataFrame, key: str, weights: DataFrame, log_prior: dict[str, float],
                            classes: list[str]) -> DataFrame:
    """(key, predicted): the class with the greatest log prior + summed weights."""
    sums = (_term_rows(rows, key).join(weights, "term")
            .groupBy(key).agg(*[F.sum(f"w_{i}").alias(f"s_{i}") for i in range(len(classes))]))
    scored = rows.select(key).join(sums, key, "left")
    score = [F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) + F.lit(log_prior[c]) for i, c in enumerate(classes)]
    best = F.greatest(*score)
    pick = F.coalesce(*[F.when(s == best, F.lit(c)) for s, c in zip(score, classes)])
    return scored.select(key, pick.alias("predicted"))


def fit_rating_model(training: DataFrame, min_support: int = 30):
    """Term shifts of the mean rating, bucket edges and each bucket's median rating."""
    mean = training.agg(F.avg("label")).first()[0]
    weights = (_term_rows(training, "label").groupBy("term")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m"))
               .where(F.col("n") >= min_support).select("term", (F.col("m") - F.lit(mean)).alias("w")))
    return weights, mean


def rating_scores(rows: DataFrame, key: str, weights: DataFrame) -> DataFrame:
    sums = _term_rows(rows, key).join(weights, "term").groupBy(key).agg(F.sum("w").alias("__s"))
    return rows.join(sums, key, "left").withColumn("score", F.coalesce("__s", F.lit(0.0))).drop("__s")


def bucket_of(score: Column, edges: list[float]) -> Column:
    return sum((F.when(score > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))


def fit_bucket_medians(scored_training: DataFrame, buckets: int = 10) -> tuple[list[float], DataFrame, float]:
    qs = [i / buckets for i in range(1, buckets)]
    edges = scored_training.agg(F.percentile_approx("score", qs, 10_000)).first()[0]
    edges = sorted(set(float(e) for e in edges))
    medians = (scored_training.withColumn("bucket", bucket_of(F.col("score"), edges))
               .groupBy("bucket").agg(F.percentile_approx("label", 0.5, 10_000).alias("median")))
    overall = scored_training.agg(F.percentile_approx("label", 0.5, 10_000)).first()[0]
    return edges, medians, float(overall)
