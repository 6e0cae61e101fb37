"""Classes of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from revbuzz.llm.components import connected_components
from revbuzz.llm.ngram_join import COUNT_BITS, _index, similar_documents

SCHEMA = "doc_id long, text string, component_id string, size int"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    component = {i: i for i in texts}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[j]:
                low, high = sorted((root(i), root(j)))
                component[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def made_up_texts():
    rng = random.Random(7)
    words = ["w%d" % i for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = {}
    for group in range(12):
        base = rng.choices(words, k=rng.choice([4, 30, 120, 200]))
        if group % 3 == 0:
            base = passage + base
        for copy in range(25):
            edited = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts[len(texts) * 3 + 1] = (" " if copy % 2 else "\n").join(edited).replace("w1", "W1" if copy % 5 else "w1")
    odd = [None, "", " \t ", "one", "ONE", "one two", "é two", "one two three", "x " * 500, "x " * 400]
    return texts | {10_000 + i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_classes_equal_all_pairs(spark, rows, width, percent):
    texts = made_up_texts()
    docs = rows(SCHEMA, *((i, t, "extra", 1) for i, t in texts.items()))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert got == expected(texts, width, percent)


@pytest.mark.parametrize("width,percent,words", [(3, 90, 40), (5, 80, 22)])
def test_short_copies_that_quote_a_third_text(spark, rows, width, percent, words):
    rng = random.Random(3)
    texts = {}
    for group in range(100):
        # Made-up words. The quoted text has the smallest id; a longer text has the rest of the copy, so that no part is rarer.
        copy = [f"w{rng.randrange(10**9)}" for _ in range(words)]
        quoted, rest = copy[:words // 2], copy[words // 2 - width + 1:]
        longer = rest + [f"w{rng.randrange(10**9)}" for _ in range(100)]
        for k, text in enumerate([quoted, copy, [*copy[:-2], "changed", copy[-1]], longer]):
            texts[4 * group + k] = " ".join(text)
    docs = rows("doc_id long, text string", *texts.items())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert got == expected(texts, width, percent)


def test_texts_made_from_one_template(spark, rows):
    template = " ".join(f"t{i}" for i in range(19))
    texts = {i: f"{template} a{i} b{i} c{i}" for i in range(300)} | {1000 + i: f"{template} a{i} b{i} c{i} d" for i in range(0, 300, 7)}
    docs = rows("doc_id long, text string", *texts.items())
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, 3, 90).collect()}
    assert got == expected(texts, 3, 90)


def test_equal_sets_have_one_id_wherever_they_stand():
    texts = [t for i in range(50) for t in ("the same few words again", f"another text, number {i}")]
    batch = pa.record_batch({"doc_id": pa.array(range(100), pa.int64()), "text": texts})
    (found,) = _index(iter([batch]), 3, 90, np.zeros(1 << COUNT_BITS, np.uint8))
    assert len(set(found["set_id"].to_pylist()[::2])) == 1


def test_no_rows_and_repeated_rows(spark, rows):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = rows(SCHEMA, (5, "a b c d e f", None, None), (5, "a b c d e f", None, None), (None, "a b c d e f", None, None))
    assert sorted(r.component_id for r in similar_documents(docs).collect()) == [5, 5, 5]


def test_components_of_a_long_path(rows):
    links = rows("a long, b long", *((i, i + 1) for i in range(60)), (60, None), (100, 101), (101, 100), (7, 7))
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
