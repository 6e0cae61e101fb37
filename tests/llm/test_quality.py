"""Quality scores by held-out accuracy, and on odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from revbuzz.llm.quality import fit, fit_quality, held_out, score_quality
from revbuzz.sources.tables import read_table


def test_interaction_is_learned():
    x = np.random.default_rng(1).uniform(-1, 1, (4000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.93


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_quality(docs, fit_quality(docs, labels))
    found = scores.join(labels, "doc_id").where(held_out()).select("score", "quality").toPandas()
    good = found["quality"] == 1
    assert (found["score"][good] >= 0.3).mean() > 0.99
    assert (found["score"][~good] < 0.3).mean() > 0.9


def test_odd_rows(spark, rows):
    docs = rows("doc_id long, text string, score string, quality int", (1, None, "x", 1), (2, "", "x", 1), (2, "", "x", 0), (None, "a b", "x", 0), (3, "long " * 400_000, "x", 0))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()] == [0.5] * 5
    labels = rows("doc_id long, quality int", (1, 1), (3, 0), (3, None), (None, 1), (2, 7))
    scores = score_quality(docs, fit_quality(docs, labels))
    assert scores.count() == 5 and scores.where(~F.col("score").between(0, 1)).isEmpty()
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0
