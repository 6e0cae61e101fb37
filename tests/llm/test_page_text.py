"""Page text and archive fixity on small pages."""

import pytest

from revbuzz.llm.html_text import extract_text, page_text
from revbuzz.llm.warc import fixity_audit, record_index

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><h1>Big  news</h1><p>One <b>bold</b> word<br>next
<p>Two<div hidden>never</div><span style="display: none">no</span><ul><li>a<li>b<ol start=3><li>c</ol></ul>
<table><tr><th>Name<th>Size<tr><td>x &amp; y<td>10</table><script>var t = "</p>";</script><pre>a  b
 c</pre>end"""
TEXT = """Big news

One bold word
next

Two

- a
- b
  3. c

Name   Size
x & y  10

a  b
 c

end"""


def test_layout():
    assert page_text(PAGE) == TEXT


@pytest.mark.parametrize("html,text", [("", ""), ("plain", "plain"), ("<td>a<td>b", "a  b"), ("</div></p>x", "x"), ("a<!-- b -->c", "ac"),
                                       ("<div>" * 20_000 + "deep", "deep"), ("<p>a</p>" * 3, "a\n\na\n\na"), ("<b>unclosed", "unclosed"),
                                       ("<html><head><title>T</title><p>Hello", "Hello"), ("<head><meta charset=x>Hello", "Hello"),
                                       ("a<table>stray<tr>too<td>b<td>c</table>d", "a\n\nstraytoo\n\nb  c\n\nd"),
                                       ("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>d", "b\nd"),
                                       ("<div style='display:none'>a<b style='visibility:visible'>b</b></div>d", "d")])
def test_odd_pages(html, text):
    assert page_text(html) == text


def test_extract_text(spark, rows):
    schema = "page_id long, url string, html string, text string"
    got = extract_text(rows(schema, (1, None, None, "x"), (None, "u", "<p>a", "x"), (2, "u", "", "x"))).collect()
    assert [(r.page_id, r.text) for r in got] == [(1, None), (None, "a"), (2, "")]
    assert extract_text(spark.createDataFrame([], schema)).count() == 0


def test_audit_finds_damage(spark, rows):
    schema = "page_id long, url string, html string, digest string, node int"
    pages = [(i, f"u{i}", "body %d " % i * 900, "x", 1) for i in range(300)] + [(2000, None, None, "x", 1), (None, "u", "x", "x", 1), (3000, "u", "only here", "x", 1)]
    pages += [(50, "u50", "body 50 " * 900, "x", 1), (51, "u51", "a second text", "x", 1), (1500, "u", "long " * 400_000, "x", 1)]
    # Damage made up for the test: bodies changed, longer and shorter, pages missing and added, one archive missing.
    changed = {41: "body", 42: "body 42 " * 900 + "!", 43: "", 1500: "long " * 399_999}
    damaged = [(i, u, changed.get(i, h), d, n) for i, u, h, d, n in pages if i not in (3000, 60)] + [(350, "u", "new", "x", 1), (7000, "u", "new", "x", 1)]
    index = record_index(rows(schema, *pages))
    found = fixity_audit(index, record_index(rows(schema, *damaged))).collect()
    assert sorted((r.page_id, r.fault) for r in found) == [(41, "changed"), (42, "changed"), (43, "changed"), (60, "missing"), (350, "added"),
                                                           (1500, "changed"), (3000, "missing"), (7000, "added")]
    once = record_index(rows(schema, *(p for i, p in enumerate(pages) if i != 50)))
    assert [(r.page_id, r.fault) for r in fixity_audit(index, once).collect()] == [(50, "missing")]
    assert fixity_audit(index, index).count() == 0
    assert fixity_audit(index.limit(0), index.limit(0)).count() == 0
