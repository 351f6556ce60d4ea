"""Web pages against texts known beforehand, and vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from fleetwatch.llm import neighbours, web_text


def test_main_text_of_a_page(spark):
    # A made-up page.
    long = "A paragraph with quite a few words in it, as main text has on most pages of the web. "
    page = (f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>{long}</div>"
            f"<article><h1>Big &amp; small</h1><p>{long}<a href=y>link</a>\n\n end.<script>if (a<b) {{}}</script><p>Short.</p>"
            f"<div id=comments><p>{long}</p></div></article><aside>{long}</aside><form>{long}</form><footer>&copy; {long}</footer>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("just words",)], "html string").select(
        web_text.extract("html").alias("text")).collect()
    assert rows[0].text == f"Big & small\n{long}link end.\nShort."
    assert [r.text for r in rows[1:3]] == ["", ""]


def test_elements_without_end_tags():
    # Made-up pages: only the first element of each is an advert.
    def kept(html):
        return [b.text for b in web_text.blocks(html) if b.place >= 0]

    assert kept("<article><p class=notice>Advert<p>One<div>Two</div><p>Three</article>") == ["One", "Two", "Three"]
    assert kept("<p class=ad>Advert<hr>One") == ["One"]
    assert kept("<ul><li class=ad>Advert<ul><li>of it</ul><li>One<li>Two</ul>") == ["One", "Two"]
    assert kept("<dl><dt class=ad>Advert<dd>One<dt>Two</dl>") == ["One", "Two"]
    assert kept("<table><tr><td class=ad>Advert<table><tr><td>of it</table><td>One<tr><td>Two</table>") == ["One", "Two"]
    assert kept("<table><tr class=ad><td>Advert<td>of it<tr><td>One</table>") == ["One"]
    assert kept("<ul class=ad><li>Advert<ul><li>of it</li></li></ul><li>more of it</ul><p>One") == ["One"]


def test_articles_in_unusual_places():
    # Made-up pages.
    long = "A paragraph with quite a few words in it, as main text has on most pages of the web."
    story = f"<h1>Title</h1><p>{long}</p><p>{long}</p>"
    expected = f"Title\n{long}\n{long}"
    text = web_text.main_text
    aside = "<nav><a href=x>Home</a></nav><div class=sidebar><p>Some other words</p></div>"
    for box in ("<form action=x>{}</form>", "<div class='right-sidebar'>{}</div>", "<div class='content-with-sidebar'>{}</div>"):
        assert text(f"<body>{aside}{box.format(f'<article>{story}</article>')}</body>") == expected
        assert text(f"<body>{aside}{box.format(story)}</body>") == expected
    assert text(f"<article>{story}</article><div class=sidebar><article>{long}</article></div>") == expected
    assert text(f"<article>{story}<div class=comments><article>{long}</article></div></article>") == expected
    short = ["One two three four five six seven eight nine ten eleven twelve.", "A line of words that is longer than the first, "
             "with nineteen words or so in it, all told here.", "And one more line of nine words, no more."]
    assert text("<body>" + "".join(f"<p>{line}</p>" for line in short)) == "\n".join(short)


def test_nothing_of_an_article_is_lost():
    # Made-up pages.
    long = "A paragraph with quite a few words in it, as main text has on most pages of the web."
    for inside, kept in (("<p><a href=x>The whole report can be read in this place</a></p>", "The whole report can be read in this place"),
                         ("<p class='share-price'>The price rose by two.</p>", "The price rose by two."),
                         ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds here.</p>", "So x=2 holds here."),
                         ("<p>Before it <button>Press</p><p>After it comes more.</p>", "Before it\nAfter it comes more."),
                         ("<p title=Don't>One odd mark.</p>", "One odd mark."), ('<p title="a > b">Two marks.</p>', "Two marks.")):
        assert web_text.main_text(f"<article><p>{long}</p>{inside}<p>{long}</p></article>") == f"{long}\n{kept}\n{long}"


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3000, 16)).astype(np.float32)
    x[500:1500] = x[500]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        scores = np.array([float(np.cumsum(x[q].astype(float) * v.astype(float))[-1]) for v in x])
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        hits += len(set(order) & set(got[q]))
    assert hits / (150 * 20) >= 0.9 and set(got) == set(range(0, 3000, 20))
    assert neighbours.search(table.where("vec_id < 3"), F.lit(True)).count() == 6
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0
