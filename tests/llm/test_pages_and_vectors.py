"""Page text, web archives and vector search, against hand-worked cases and brute force.

All pages are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest

from plexus.llm import page_text, vector_search, web_archive
from plexus.session import work_path

SCHEMA = "page_id BIGINT, url STRING, html STRING"


def common_length(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(500):
        a, b = ([draw.choice("abcde") for _ in range(draw.randrange(14))] for _ in range(2))
        found = page_text.common_lines(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and len(found) == common_length(a, b) and all(a[i] in rest for i in found)


def test_text_lines():
    lines, places = page_text.text_lines(
        "<title>T</title><header>H</header><div class='cookie notice'>N</div><article><h1>A &amp; B</h1><p>c <b>d</b>e<br>f"
        "<p>g<div class=comments>R</div></article><script>var t='</p>';</script><span>i</span><footer>F")
    own = [line for line, place in zip(lines, places) if place == page_text.ARTICLE]
    assert own == ["A & B", "c de f", "g"]
    assert [line for line, place in zip(lines, places) if place == page_text.OPEN] == ["i"]


def test_shared_lines_of_neighbours_go(spark):
    page = "<div>Welcome to the site</div><p>{}</p><div>Read more below</div>".format
    stories = {i: f"A story of its own, number {i}, that is longer than the template around it" for i in range(60)}
    table = [(i, f"http://a.example/news/{i:03}", page(s)) for i, s in stories.items()]
    odd = [(100, None, None), (101, "http://b.example/x", ""), (102, "http://b.example/y", "<article>Same</article>"),
           (103, "http://b.example/z", "<article>Same</article>"), (103, "http://b.example/z", "<article>Same</article>")]
    found = page_text.extract_text(spark.createDataFrame(table + odd, SCHEMA)).collect()
    assert len(found) == 65
    texts = {r.page_id: r.text for r in found}
    assert {i: texts[i] for i in stories} == stories
    assert [texts[i] for i in range(100, 104)] == ["", "", "Same", "Same"]
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_named_wrappers_keep_their_article():
    def own(page, place=page_text.ARTICLE):
        return [line for line, at in zip(*page_text.text_lines(page)) if at == place]

    assert own("<div class='site has-sidebar'><article><h1>A</h1><p>b</p></article></div>") == ["A", "b"]
    assert own("<div id='sidebar-wrap'><article>b</article><p>c</p></div><div class='share-bar'>d</div>") == ["b"]
    assert own("<article><header class='entry-header'><h1>A</h1></header>b</article>") == ["A", "b"]
    assert own("<article>A<div id=comments><article class=comment-body>b</article></div></article>") == ["A"]
    assert own("<div class='page widget'><p>The only text of this page</p></div>", page_text.OPEN) == ["The only text of this page"]
    assert own("<div class='sidebar'>Few words</div><p>Many more words of the page itself", page_text.OPEN) == [
        "Many more words of the page itself"]


def test_template_is_what_two_other_pages_share(spark):
    menu = "".join(f"<div>Menu entry {i}</div>" for i in range(9))
    long = "<p>A sentence of more than ten words that two versions of the same page share, word for word</p>"
    pages = [(i, f"http://a.example/{i}", f"{menu}<p>Own line {i}</p>") for i in range(4)]
    pages += [(10 + i, "http://b.example/v", f"{menu}{long}<p>Version {i}</p>") for i in range(2)]
    pages += [(20 + i, "http://c.example/same", f"{menu}<p>Copy</p>") for i in range(5)] + [(29, "http://c.example/other", f"{menu}<p>Other</p>")]
    pages += [(30 + i, f"http://d.example/{i}", f"<article>Share this<p>Own {i}</p><p>Said twice</p></article>" if i == 1 else
               f"<div>Share this</div><article><p>Own {i}</p><p>Said twice</p></article>") for i in range(3)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert [texts[i] for i in range(4)] == [f"Own line {i}" for i in range(4)]
    sentence = long[3:-4]
    assert [texts[10], texts[11]] == [f"{sentence}\nVersion 0", f"{sentence}\nVersion 1"]
    assert {texts[20 + i] for i in range(5)} == {"Copy"}
    assert [texts[30 + i] for i in range(3)] == [f"Own {i}\nSaid twice" for i in range(3)]


def test_archived_captures_come_back_whole(spark):
    pages = [(1, "http://a.example/1", "<p>ü</p>\r\n\r\nWARC/1.1"), (2, "http://a.example/2", "copy"), (5, "http://a.example/\n5", "copy"),
             (3, None, None), (4, "http://a.example/4", ""), (None, "http://a.example/n", "copy"), (5, "http://a.example/5b", "copy")]
    folder = work_path(spark, "archive")
    web_archive.write_archive(spark.createDataFrame(pages, SCHEMA), folder, "2026-01-31T12:00:00Z")
    found = web_archive.captures(web_archive.read_records(spark, folder)).collect()
    assert len(found) == len(pages) and all(r.request for r in found)
    seen = sorted((str(r.metadata.fields.get("page-id")), r.response.kind, r.response.payload_bytes, r.response.payload_digest,
                   r.metadata.fields.get("refers-to-page-id")) for r in found)
    first = {"copy": 5, "": 4}
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = first.get(html or "")
        revisit = refers is not None and refers != page_id
        expected.append((str(page_id), "revisit" if revisit else "response", len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode(), str(refers) if revisit else None))
    assert seen == sorted(expected)
    assert [bytes(r.response.payload) for r in found if r.metadata.fields.get("page-id") == "1"] == [pages[0][2].encode()]


@pytest.mark.parametrize("spread", [3, 1000])
def test_top_k_is_exact(spark, spread, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 64)
    draw = np.random.default_rng(spread)
    values = draw.integers(-spread, spread + 1, (300, 40)) * np.linspace(2, 0, 40).round()
    table = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, [1.0]), (905, [])]
    vectors = spark.createDataFrame(table + odd, "vec_id BIGINT, vector ARRAY<DOUBLE>")
    found = [tuple(r) for r in vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors).collect()]
    expected = []
    for q in range(0, 300, 50):
        scores = values @ values[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert sorted(found) == expected
