"""Roots, proofs and audits against a plain hash tree."""

from collections import defaultdict
from hashlib import sha256

import pytest

from revbuzz.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(hashes):
    """The top of a binary tree, and for every leaf the (left, right) siblings on the way."""
    at, beside = list(range(len(hashes))), [[] for _ in hashes]
    while len(hashes) > 1:
        for i, place in enumerate(at):
            other = hashes[place ^ 1] if place ^ 1 < len(hashes) else ""
            beside[i].append((other, "") if place % 2 else ("", other))
        at = [place // 2 for place in at]
        hashes = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0], beside


def expected(rows, found):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), row[0]))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = [climb([r[2] for r in sorted(trees[name])]) for name in names]
    root, upper = climb([top for top, _ in built])
    out = []
    for name, (top, lower), above in zip(names, built, upper):
        for (*_, own, doc_id), beside in zip(sorted(trees[name]), lower):
            folded = found(doc_id, own)
            for left, right in beside + above:
                folded = folded and digest(left, folded, right)
            out.append((doc_id, own, top, root, digest(*[a + b for a, b in beside + above]), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("stride", [1, 2, 8])
def test_audit_finds_changed_and_missing_rows(rows, monkeypatch, stride):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    docs = [(i, "s", "en" if i % 5 else f"l{i % 7}", i, f"text {i} é", "x", 1) for i in range(70)]
    docs += [(100, None, None, None, None, None, None), (101, "s", None, 1, "", None, None), (102, "s", "zz", 1, "word " * 90_000, None, None)]
    docs += [(3, "s", "en", 3, "text 3 é", "x", 1), (3, "s", "en", 3, "another text of the same id", "x", 1), (None, "s", "en", 1, "no id", "x", 1)]
    changed = {i: (*row[:3], (row[3] or 0) + 1, *row[4:]) for i, row in enumerate(docs) if i in (8, 21, 70)}
    copy = [changed.get(i, row) for i, row in enumerate(docs) if i not in (30, 71)]

    def found(doc_id, own):
        return {8: leaf(changed[8]), 21: leaf(changed[21]), 100: leaf(changed[70]), 30: None, 101: None}.get(doc_id, own)
    got = manifest.audit_copy(rows(DOCS, *docs), rows(DOCS, *copy)).collect()
    assert sorted(map(tuple, got), key=repr) == expected(docs, found)
    assert sum(not r.verified for r in got) == 5


def test_one_row_and_no_rows(spark, rows):
    one = rows(DOCS, (1, "s", "en", 1, "t", None, None))
    row = manifest.audit_copy(one, one).first()
    assert row.verified and row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    none = spark.createDataFrame([], DOCS)
    assert manifest.audit_copy(none, none).count() == 0
    assert not manifest.audit_copy(one, none).first().verified
