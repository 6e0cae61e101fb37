"""Fingerprints and the order of documents."""

import hashlib
import struct

import xxhash

from revbuzz.llm.fingerprints import SIZE, add_anchors, add_sketch, in_step, likeness, with_next
from revbuzz.llm.queries import document_fingerprints


def _hash(*values):
    """The engine's 64-bit hash of several values, each seeded by the one before."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<q", v), seed & (1 << 64) - 1)
        seed -= (seed >> 63) << 64
    return seed


def _anchors(text):
    """Every run of five words whose least word pair is its first or last, by plain search."""
    words = [_hash(w) for w in text.split()]
    pairs = [_hash(a, b) for a, b in zip(words, words[1:])]
    runs = [(i, pairs[i:i + 4]) for i in range(len(words) - 4)]
    return [(i, _hash(run[0], run[2], run[3])) for i, run in runs if min(run) in (run[0], run[3])] or [(0, _hash(text))]


def test_likeness_follows_the_shared_part(rows):
    words = [f"w{i * 7919 % 1000}" for i in range(400)]
    a = " ".join(words)
    texts = [(a, a, 1.0), (a, " ".join(words[:300]), 0.75), (a, "new words in front " + a, 0.97), (a, " ".join(words[::-1]), 0.0), ("", None, 1.0), ("one", "two", 0.0)]
    df = add_sketch(add_sketch(rows("a string, b string, expected double", *texts), "a", "x"), "b", "y")
    for r in df.select("expected", likeness("x", "y").alias("got")).collect():
        assert abs(r.got - r.expected) < 0.2 and (r.expected not in (0.0, 1.0) or r.got == r.expected)


def test_one_more_character_in_a_script_without_spaces(rows):
    # Made-up text of common characters; one more in front or in the middle moves no other anchor.
    text = "".join(chr(0x4E00 + i * i * 31 % 3000) for i in range(2000))
    df = add_sketch(add_sketch(rows("a string, b string", (text, "好" + text), (text, text[:900] + "好" + text[900:])), "a", "x"), "b", "y")
    assert all(r.got > 0.9 for r in df.select(likeness("x", "y").alias("got")).collect())


def test_a_passage_keeps_its_anchors_in_step(rows):
    words = [f"w{i * 7919 % 1000}" for i in range(300)]
    moved = [w for k in range(0, 300, 10) for w in [*words[k:k + 10], *(f"x{k}{j}" for j in range(k % 7))]]
    a = " ".join(words)
    texts = [(1, a, a), (2, a, "seven new words stand in front of " + a), (3, a, " ".join(moved)), (4, a, "other"), (5, "", None), (6, a + " " + a, a)]
    df = add_sketch(add_sketch(rows("id int, a string, b string", *texts), "a", "x"), "b", "y")
    got = {r.id: r.got for r in df.select("id", in_step("x", "y").alias("got")).collect()}
    assert (got[1], got[2], got[4], got[5], got[6]) == (1.0, 1.0, None, 1.0, 1.0) and got[3] < 0.5


def test_next_document(spark, rows):
    schema = "doc_id long, text string, slice int"
    ids = [-3, 0, 511, 512, 513, 5000, 4_000_000, 2**40]
    docs = rows(schema, *((i, f"text {i}", 0) for i in reversed(ids)), (None, "x", 0))
    got = {r.doc_id: r.next_text for r in with_next(docs).collect()}
    assert got == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert with_next(docs.limit(0)).count() == 0
    assert [r.next_text for r in with_next(rows(schema, (1, None, 0))).collect()] == [""]


def test_anchors_equal_a_plain_search(rows):
    texts = [" ".join(f"w{i * i * k % 97}" for i in range(n)) for k, n in ((7, 400), (3, 9), (5, 5), (1, 4), (1, 1), (1, 0))] + ["a a a a a a a"]
    got = add_anchors(rows("text string", *((t,) for t in texts)), "text", "anchors").collect()
    assert {r.text: [tuple(a) for a in r.anchors] for r in got} == {t: _anchors(t) for t in texts}


def test_report_on_edited_documents(rows, tmp_path):
    # Made-up texts; the fifth document has none.
    texts = {3: " ".join(f"w{i * 31 % 211}" for i in range(300)), 4: "Zoë 😀 odd", 9: "", 1000: " ".join(f"v{i}" for i in range(99)), 70000: None}
    rows("doc_id long, text string, lang string", *((i, t, None) for i, t in texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    ids = sorted(texts)

    def least(text):
        return sorted({h for _, h in _anchors(text)})[:SIZE]

    def near(a, b):
        both = sorted(set(a) | set(b))[:SIZE]
        return len(set(a) & set(b) & set(both)) / len(both)

    result = document_fingerprints(rows("x int").sparkSession, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in result) == ids
    for r in result:
        own, following = texts[r.doc_id] or "", texts[ids[(ids.index(r.doc_id) + 1) % len(ids)]] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == " ".join(f"{h & (1 << 64) - 1:x}" for h in least(own))
        first = [{h: place for place, h in reversed(_anchors(text))} for text in (own, edited)]
        shifts = sorted(first[0][h] - first[1][h] for h in set(least(own)) & set(least(edited)))
        assert r.edited_in_step == (shifts.count(shifts[len(shifts) // 2]) / len(shifts) if shifts else None)
        assert (r.near_edited, r.near_next) == (near(least(own), least(edited)), near(least(own), least(following)))
