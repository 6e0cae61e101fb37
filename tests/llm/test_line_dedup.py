"""Boilerplate removal against plain counts of sites per line."""

from collections import defaultdict

from revbuzz.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, line string, lines_removed string"


def test_equal_to_plain_counts(spark, rows):
    docs = [(i, "\n".join([f"own {i}", "menu", "", f"shared {i % 7}", "menu" if i % 2 else " ", f"pair {i // 2}"]), f"s{i % 23}" if i % 10 else None)
            for i in range(160)] + [(900, None, "s1"), (901, "", "s2"), (902, "menu", "s3"), (902, "menu", "s3"), (None, "menu", "s4")]
    sites, first = defaultdict(set), {}
    for i, text, source in docs:
        for line in (text or "").split("\n"):
            if line.strip():
                sites[line] |= {source} - {None}
                first[line] = min(first.get(line, 10**9), 10**9 if i is None else i)
    expected = [(i, None if text is None else "\n".join(x for x in text.split("\n") if i is None or len(sites[x]) < 10 or first[x] == i))
                for i, text, source in docs]
    got = remove_boilerplate(rows(SCHEMA, *((*d, "x", "y") for d in docs)))
    assert got.columns == ["doc_id", "text", "source", "line", "lines_removed"]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(repr, expected))
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
