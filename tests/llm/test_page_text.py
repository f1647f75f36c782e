"""Main text of small hand-written pages."""

import random
import tracemalloc

import pytest

from riskwise.llm import page_text
from riskwise.llm.page_text import extract_text, shared_lines, text_lines

ARTICLE = ("<html><head><title>T</title><style>p{}</style><script>var x='</p>';</script></head><body><nav><a>Home</a></nav>"
           "<div class='ad'>Buy</div><article><header><h1>Caf&eacute; &amp</h1></header><p><b>One<br>two\n  three<p>Four</p>"
           "<div class='comments'>First!</div></article><footer>&copy; me</footer></body></html>")


def longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


@pytest.mark.parametrize("bits", [1 << 27, 8])
def test_alignment_is_a_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(page_text, "ALIGNED_BITS", bits)
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        found = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == longest(a, b)


def test_pages(spark):
    plain = "<body><p>Site name</p><p>{}</p><p>All rights reserved</p></body>"
    rows = [(1, "http://a.example/x/1", ARTICLE), (2, "http://a.example/x/2", ARTICLE),
            (3, "http://b.example/n/1", plain.format("Story one")), (4, "http://b.example/n/2", plain.format("Story two")),
            (5, "http://c.example/", plain.format("Alone")), (6, None, None), (7, "", ""), (8, "no url", "text only"),
            (9, "http://d.example/", "<p>" + "word " * 50000), (None, "http://e.example/", "<p>x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'h' AS host", "1 AS text")
    got = {r.page_id: r for r in extract_text(pages.coalesce(1)).collect()}
    assert len(got) == len(rows)
    assert got[1].text == got[2].text == "Café &\nOne two three\nFour"
    assert got[5].text == "Site name\nAlone\nAll rights reserved"
    assert got[6].text == got[7].text == "" and got[8].text == "text only"
    assert got[9].n_chars == len(got[9].text) == 5 * 50000 - 1
    assert extract_text(pages.limit(0)).count() == 0


def test_neighbours_lose_their_template(spark):
    plain = "<body><p>Site name</p><p>Story {}</p><p>All rights reserved</p></body>"
    pages = spark.createDataFrame([(i, f"http://b.example/n/{i:03}", plain.format(i)) for i in range(100)],
                                  "page_id long, url string, html string")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert texts == {i: f"Story {i}" for i in range(100)}


def test_partners_come_from_the_whole_table(spark):
    plain = "<body><p>Site name</p><p>Story {}</p><p>All rights reserved</p></body>"
    pages = spark.createDataFrame([(i, f"http://b.example/n/{i // 4}", plain.format(i)) for i in range(24)],
                                  "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert texts == {i: f"Story {i}" for i in range(24)}


def test_the_difference_decides_whether_an_article_is_the_main_text(spark):
    page = ("<body><p>What this site is about, in more words than its stories have</p>"
            "<article><p>Story {}</p><p>Free to share</p></article></body>")
    pages = spark.createDataFrame([(i, f"http://b.example/n/{i}", page.format(i)) for i in range(6)],
                                  "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts == {i: f"Story {i}\nFree to share" for i in range(6)}


def test_copies_under_near_urls_keep_their_text(spark):
    plain = "<body><p>Site name</p><p>Story {}</p></body>"
    rows = [(1, "http://b.example/n/1", plain.format(1)), (2, "http://b.example/n/2?ref=1", plain.format(2)),
            (3, "http://b.example/n/2?ref=2", plain.format(2)), (4, "http://b.example/n/3", plain.format(3)),
            (5, "http://c.example/1", plain.format(5)), (6, "http://c.example/2", plain.format(5))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert texts == {1: "Story 1", 2: "Story 2", 3: "Story 2", 4: "Story 3", 5: "Site name\nStory 5", 6: "Site name\nStory 5"}


def test_unclosed_markup():
    assert text_lines("<p>a<b>b<p>c</i>d &lt;e <!-- x --> f") == [("ab", False), ("cd <e f", False)]


def test_left_out_end_tags_hide_no_text():
    def texts(html):
        return [x for x, _ in text_lines(html)]

    assert texts('<article><p class="ad">Buy<p>Real text<p>More</article>') == ["Real text", "More"]
    assert texts('<p class="ad">Buy<div>Real</div>text') == ["Real", "text"]
    assert texts('<ul><li class="ad">Buy<ul><li>now</ul><li>One<ul><li class="ad">Buy<li>Two</ul></ul>') == ["One", "Two"]
    assert texts('<dl><dt class="ad">Buy<dd>One<dd class="ad">Buy<dt>Two</dl>') == ["One", "Two"]
    assert texts('<table><tr class="ad"><td>Buy<tr><td class="ad">Buy<table><tr><td>now</table><td>One<tbody><tr><td>Two</table>') == ["One", "Two"]
    assert texts("<head><title>T</title><p>One") == texts("<head><meta><body>One") == texts("<head><title>T</title>One") == ["One"]
    assert texts("<noscript><p>Enable scripts</noscript><p>One") == ["One"]
    assert texts('<div class="ad"><p>Buy<p>now</div><p>One') == ["One"]


def test_names_mark_only_what_they_say_as_a_whole():
    def texts(html):
        return [x for x, inside in text_lines(html) if inside]

    assert texts('<article><div class="entry-header"><h1>Title</h1></div><p>Text</article>') == ["Title", "Text"]
    assert texts('<article><section id="search-algorithms"><p>Text</section></article>') == ["Text"]
    assert texts('<article><div class="header"><h1>Title</h1></div><p>Text<article class="comment">First!</article></article>') == ["Title", "Text"]
    assert texts('<article class="post comments-open"><p>Text<div class="cookie-banner box">OK?</div><ul class="comment-list"><li>Hi</ul>') == ["Text"]


def test_a_teaser_is_not_the_main_text():
    page = '<div class="site-header">Name</div><div id="content"><p>The long story of the day.</div><article><p>Read on</article>'
    assert text_lines(page) == [("The long story of the day.", False), ("Read on", False)]


def test_very_long_pages_are_aligned_in_bounded_memory():
    one = [f"a{i % 70000}" for i in range(100_000)]
    two = [f"a{i % 70000}" if i % 3 else f"b{i}" for i in range(100_000)]
    tracemalloc.start()
    assert len(shared_lines(one, two)) == sum(i % 3 > 0 for i in range(100_000))
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
