"""Influence of accounts whose posts others spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revbuzz.operators import mentions as M
from revbuzz.session import stored
from revbuzz.sources.tables import read_table

ROUNDS = 3
REPOST = r"\ART @([\p{L}\p{N}_]+): "


def reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reposter, account, n): how often an account reposted another one, by the first handle that a repost names."""
    m = read_table(spark, data_dir, "mentions", "mention_id", "ingested_at", "username", "content")
    account = F.regexp_extract("content", REPOST, 1)
    named = M.first_deliveries_where(m.select("mention_id", "ingested_at", F.col("username").alias("reposter"), account.alias("account")),
                                     (F.col("account") != "") & (F.col("account") != F.col("reposter")), "reposter", "account")
    return named.groupBy("reposter", "account").agg(F.count(F.lit(1)).alias("n"))


def account_influence(spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Score of every account that reposts or is reposted; the scores add up to 1.

    A repost hands on a share of its author's own score, in proportion to that author's reposts. What
    accounts without reposts would hand on is spread evenly, so it scales all scores alike: the weights solve
    `weight = 1 + damping * (weights handed on)`, and are divided by their sum at the end.

    Only accounts that repost hand anything on, so the rounds run over these alone
    and the others are scored once afterwards. Rounds stop when no weight grows
    by more than `tolerance` of itself. Every `ROUNDS` rounds the weights are stored, so a lost executor repeats no more than these.
    """
    edges = stored(reposts(spark, data_dir), "reposts")
    totals = edges.groupBy("reposter").agg(F.sum("n").alias("total"))
    shares = stored(edges.join(totals, "reposter").select("reposter", "account", (damping * F.col("n") / F.col("total")).alias("share")), "shares")
    handed_on = stored(shares.join(totals.select(F.col("reposter").alias("account")), "account", "left_semi"), "handed-on")

    def received(links: DataFrame, weights: DataFrame) -> DataFrame:
        return links.join(weights, "reposter").groupBy("account").agg(F.sum(F.col("weight") * F.col("share")).alias("received"))

    weights, change = stored(totals.select("reposter", F.lit(1.0).alias("weight")), "weights"), 1.0
    while change > tolerance:
        grown = weights
        for _ in range(ROUNDS):
            grown = (grown.select("reposter", F.col("weight").alias("before"))
                     .join(received(handed_on, grown.select("reposter", "weight")).withColumnRenamed("account", "reposter"), "reposter", "left")
                     .select("reposter", "before", (1 + F.coalesce("received", F.lit(0.0))).alias("weight")))
        grown = stored(grown, "weights")
        change = grown.agg(F.max(F.col("weight") / F.col("before") - 1)).first()[0] or 0.0
        weights = grown.drop("before")

    spread = edges.groupBy("account").agg(F.sum("n").alias("reposts"), F.count(F.lit(1)).alias("reposters"))
    accounts = edges.select("account").union(edges.select("reposter")).distinct()
    scored = stored(accounts.join(received(shares, weights), "account", "left").join(spread, "account", "left")
                    .select(F.col("account").alias("username"), (1 + F.coalesce("received", F.lit(0.0))).alias("weight"),
                            F.coalesce("reposts", F.lit(0)).alias("reposts"), F.coalesce("reposters", F.lit(0)).alias("reposters")), "scored")
    total = scored.agg(F.sum("weight")).first()[0] or 1.0
    return scored.select("username", (F.col("weight") / total).alias("score"), "reposts", "reposters")
