"""HTML extraction on made-up pages with the awkward cases saved pages carry."""

import pytest

from revbuzz.functions.html import first_class_text, records
from revbuzz.plans.html import MENTION_FIELDS, RECORD_CLASS, RECORD_TAG
from revbuzz.sources.html_records import html_records

# A made-up mention list for the test.
PAGE = """<html><head><script>var t = '<div class="latestMention"><span class="username">x</span></div>';
if (a < b) { s = '</p>'; }</script><style>.latestMention{}</style></head><body>
<div class="card  latestMention
"><span class="timeline">5 min</span><a class="username link"> user1 </a><a class="username">second</a>
<p class="mentionContent">Fast &amp; <b>light</b> &#x1F4F6; caf&eacute;</p>
<span class="country">US</span><span class="authority">7</span><span class="time"> 09:15 </span>
<span class="date">2017-06-07</span></div>
<div class="latestMention"><span class="username">u2</span><p class="mentionContent">unclosed <b>bold
<span class="authority">3</span></div>
<span class="latestMention"><span class="username">not a div</span></span>
<div class="latestMentions-footer"><span class="username">footer</span></div>
</body></html>"""


def test_records_follow_the_rules():
    got = records(PAGE, RECORD_TAG, RECORD_CLASS, list(MENTION_FIELDS.values()))
    assert got[0] == ["user1", "Fast & light \U0001F4F6 café", "US", "7", "09:15", "2017-06-07"]
    assert got[1][0] == "u2"
    assert got[1][1] == "unclosed bold\n3"
    assert got[1][2] is None and got[1][3] == "3"
    assert len(got) == 2


def test_unclosed_p_ends_with_parent():
    doc = '<div><p class="a">one<div class="b">two</div></div><p class="c"> three </p>'
    assert first_class_text(doc, "a") == "one"
    assert first_class_text(doc, "b") == "two"
    assert first_class_text(doc, "c") == "three"
    assert first_class_text(doc, "zzz") is None
    assert first_class_text(None, "a") is None


def test_html_records_on_spark(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>nothing</p>")], "page_id bigint, html string")
    out = html_records(pages, "page_id", "html", RECORD_TAG, RECORD_CLASS, MENTION_FIELDS)
    rows = sorted(tuple(r) for r in out.collect())
    assert [(r[0], r[1]) for r in rows] == [(1, 0), (1, 1)]
    assert rows[0][2:] == ("user1", "Fast & light \U0001F4F6 café", "US", "7", "09:15", "2017-06-07")


@pytest.mark.parametrize("html,text", [
    ('<ul><li class="ad">a<ul><li>b</li></ul>c</li></ul>', "abc"),
    ('<dl><dt class="ad">a<dl><dt>b</dl>c</dl>', "abc"),
    ('<table><tr><td class="ad">one<td>two</table>', "one"),
    ('<select><option class="ad">one<option>two</select>', "one"),
    ('<span class="ad"/>bob</span>', "bob"),
    ('<title><div class="ad">x</div></title><p class="ad">y', "y"),
    ('<div class="ad">a<table><tr><td>b</div>c</td></tr></table>d</div>e', "abcd"),
    ('<span class="ad">a<div>b</span>c</div>d</span>e', "abcd"),
    ('<table><tr><td class="ad">a<table><tr><td>b</td></tr></table>c</td><td>d</table>', "abc"),
    ('<ul><li class="ad">a<ul>b</li>c</ul>d</li>e</ul>', "abcd"),
    ('<h2 class="ad">a</h3>b', "a"),
    ('<p class="ad">a<iframe><div>b</iframe>c', "a<div>bc"),
    ('<textarea><div class="ad">x</div></textarea><p class="ad">y', "y"),
])
def test_tree_follows_html_rules(html, text):
    assert first_class_text(html, "ad") == text
