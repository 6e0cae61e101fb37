"""Influence, keyword index, account reach and widget history against plain Python, over split and repeated loads."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from compare import data_dir
from revbuzz.plans.influence import account_influence
from revbuzz.sources.tables import read_table

MENTION = "mention_id long, ts timestamp, ingested_at timestamp, source string, username string, content string"


def _first_copies(spark, scale):
    first = {}
    for r in read_table(spark, data_dir(scale), "mentions").collect():
        if r.mention_id not in first or r.ingested_at < first[r.mention_id].ingested_at:
            first[r.mention_id] = r
    return list(first.values())


def _mentions(spark, folder, *rows):
    """Store made-up mentions, given as id, day, user and text."""
    start = dt.datetime(2026, 1, 1)
    rows = [(i, start + dt.timedelta(days=day), start + dt.timedelta(days=day), "BLOG", user, text) for i, day, user, text in rows]
    spark.createDataFrame(rows, MENTION).write.parquet(f"{folder}/mentions.parquet")


def _dense_scores(spread):
    names = sorted({n for pair in spread for n in pair})
    place, links = {n: i for i, n in enumerate(names)}, np.zeros((len(names), len(names)))
    for (user, account), n in spread.items():
        links[place[account], place[user]] = n
    sums = links.sum(axis=0)
    links = np.where(sums > 0, links / np.where(sums > 0, sums, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * links, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores))


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_influence_equals_a_dense_solution(spark, scale):
    spread = defaultdict(int)
    for r in _first_copies(spark, scale):
        found = re.match(r"RT @(\w+): ", r.content)
        if found and r.username is not None and found[1] != r.username:
            spread[r.username, found[1]] += 1
    want, got = _dense_scores(spread), account_influence(spark, data_dir(scale)).collect()
    assert {r.username for r in got} == set(want) and len(got) == len(want)
    assert max(abs(r.score / want[r.username] - 1) for r in got) < 0.01
    assert all((r.reposts, r.reposters) == (sum(n for (_, a), n in spread.items() if a == r.username), sum(a == r.username for _, a in spread)) for r in got)


def test_influence_in_a_circle_and_without_reposts(spark, tmp_path):
    circle = [(i, 0, f"u{i % 20}", f"RT @u{(i + 1) % 20}: text") for i in range(20)] + [(90 + i, 0, f"fan{i}", "RT @u3: text") for i in range(30)]
    _mentions(spark, f"{tmp_path}/a", *circle, (200, 0, None, "RT @u1: text"), (201, 0, "u1", "RT @u1: own"), (202, 0, "x", "no repost"))
    want = _dense_scores({(user, text[4:text.index(":")]): 1 for _, _, user, text in circle})
    got = {r.username: r.score for r in account_influence(spark, f"{tmp_path}/a").collect()}
    assert set(got) == set(want) and max(abs(got[u] / want[u] - 1) for u in want) < 0.01
    _mentions(spark, f"{tmp_path}/b", (1, 0, "x", "no repost"))
    assert account_influence(spark, f"{tmp_path}/b").count() == 0
