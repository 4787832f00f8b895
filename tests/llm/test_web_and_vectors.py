"""Page texts, URL verdicts and near vectors on small invented tables."""

import random
import time

import numpy as np
import pytest

from sightline.llm import embeddings, urls, webtext


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
        <body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
        <!-- <p>hidden</p> --><article><h1>A &amp; B</h1><p>one <b>t</b>wo
          three<br>four<p>five &lt;six&gt; <form><input>Name</form><ul><li>x<li>y</ul>
        <div class="comments"><p>First!</p></div></article><aside>More</aside><footer>&copy; me</footer>"""
    assert webtext.main_text(page) == "A & B\none two three four\nfive <six>\nx\ny"


@pytest.mark.parametrize("page", [
    '<body class="single no-sidebar"><article><p>story</p></article>',
    '<body class="sidebar"><p>story</p>',
    '<div class="content-with-sidebar"><article><p>story</p></article></div>',
    '<div class="widget"><article><p>story</p></article></div><div class="ad">Buy</div>',
    '<form id="search"><main><p>story</p><div class="share">Share</div></main></form>',
    '<article><p class="share-price">story</p><p class="share_2">Share</p></article>',
    '<article><div id="search-results">story</div></article>',
    '<article>story</article><div id="comments"><article>I</article></div>',
    '<div>story</div><div id="comments"><article>I</article></div>',
])
def test_names_around_the_article_or_part_of_other_names_do_not_drop_it(page):
    assert webtext.main_text(page) == "story"


@pytest.mark.parametrize("name", [
    "class=reader-comments", "id=comments-list", "class=ad-top", "class=cookie-notice-bar", "class=top-menu",
    "class='x sponsored_content'", "role=navigation", "id=comment-12", "class=post-navigation", "class=related-posts"])
def test_names_are_read_by_their_words(name):
    page = f"<div {name}><p>Aside</p></div><p>story</p>"
    assert webtext.main_text(page) == webtext.main_text(f"<article>{page}</article>") == "story"


@pytest.mark.parametrize("part", ["<b>x</i>", "<b><p>x", "<i><li>x</b>", "<td><b>x</tr>", "<div>x</p>"])
def test_time_grows_with_the_page_when_tags_do_not_match(part):
    start = time.process_time()
    assert webtext.main_text(part * (1_000_000 // len(part))).count("x") == 1_000_000 // len(part)
    assert time.process_time() - start < 30


def test_editions_of_one_page_keep_what_they_share(spark):
    shared = "<article><h1>Tide tables</h1><p>High water comes twice a day.</p><p>Boats leave an hour before.</p>"
    pages = [("a.example", f"{shared}<p>edition {i}</p></article>") for i in range(3)]
    pages += [("b.example", f"{shared}<p>edition {i}</p></article>") for i in range(20)]
    want = "Tide tables\nHigh water comes twice a day.\nBoats leave an hour before.\nedition {}"
    assert page_texts(spark, pages) == [want.format(i) for i in [*range(3), *range(20)]]


def test_pages_of_made_up_templates(spark):
    """Pages built from random templates give back the articles they were built with."""
    rng = random.Random(6)
    words = "tide boat lamp river stone bread glass cloud field horse".split()

    def sentence():
        return " ".join(rng.choices(words, k=rng.randrange(6, 25)))

    pages, want = [], []
    for host in range(6):
        box, notice, around = rng.choice(["div", "section"]), sentence(), rng.choice(["main", "article"])
        for i in range(12):
            body = [sentence() for _ in range(rng.randrange(3, 9))]
            marks = ["<p>{}", "<h2>{}</h2>", "<div><blockquote>{}</blockquote></div>"]
            parts = [rng.choice(marks).format(x) for x in body]
            parts.insert(rng.randrange(len(parts)), f"<{box} class=z{host}>{notice}</{box}>")
            comments = f"<{box} class=reader-comments>" + "<p>".join(sentence() for _ in range(i % 4)) + f"</{box}>"
            page = f"<nav>{notice}</nav><{around}>" + "".join(parts) + comments + f"</{around}>"
            pages.append((f"h{host}.example", page))
            want.append("\n".join(body))
    assert page_texts(spark, pages) == want
    assert webtext.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    pages = [(i, f"http://h.example.org/{i}", f"<div class=top>Welcome</div><div><p>story {i}</p>"
              + "<p>more</p>" * (i % 3) + f"<p>end {i}</p></div><div>Bye</div>") for i in range(6)]
    pages += [(7, None, None), (8, "x", ""), (9, "http://q.example/", "plain < text &amp; more")]
    got = dict(webtext.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
               .select("id", "text").collect())
    assert got[1] == "story 1\nmore\nend 1" and got[3] == "story 3\nend 3"
    assert got[7] == got[8] == "" and got[9] == "plain < text & more"


def page_texts(spark, pages):
    """Texts by page, for (host, html) pairs."""
    rows = [(i, f"http://{host}/{i}", html) for i, (host, html) in enumerate(pages)]
    found = webtext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("id").collect()]


def test_copies_of_a_page_are_no_template(spark):
    copy = "<script>id={}</script><h1>Title</h1><blockquote>Quote</blockquote>"
    pages = [("a.example", copy.format(i)) for i in range(5)] + [("b.example", copy.format(i)) for i in range(5)]
    pages += [("b.example", f"<div>Top</div><p>story {i}</p>") for i in range(20)] + [("c.example", "<p>one</p>")] * 4
    assert page_texts(spark, pages) == (["Title\nQuote"] * 10 + [f"story {i}" for i in range(20)] + ["one"] * 4)


def test_template_texts_inside_articles_are_left_out(spark):
    pages = [("a.example", f"<article><h1>title {i}</h1>" + f"<p>story {i}</p>" * (i % 3 + 1)
              + "<p>Buy our tea</p><div class=x1>Call us</div></article>") for i in range(6)]
    assert page_texts(spark, pages) == ["\n".join([f"title {i}"] + [f"story {i}"] * (i % 3 + 1)) for i in range(6)]


def test_blocks_pass_on_to_aliases_but_not_over_an_allow(spark):
    pages = spark.createDataFrame([
        (1, "http://a.example.org/x#f", '<link rel="canonical" href="http://b.example.net/x">'),
        (2, "http://c.example.org/q", '<meta http-equiv="refresh" content="0; url=http://a.example.org/x">'),
        (3, "http://d.example.org/fr/1", '<link href="http://b.example.net/x" rel=canonical>'),
        (4, "http://E.example.COM/de/?q", None), (5, None, None), (6, "no scheme", ""), (7, "http://net", ""),
        (8, "HTTP://G.Example.org/X", None), (9, "http://g.example.org/x", None),
        (10, "http://h.example.net/x", '<link rel="canonical" href="http://g.example.ORG/X">'),
        (11, "x#y://net/", None), (12, "http://i.example.org", '<link rel="canonical" href="away">'),
        (13, "http://j.example.net/x", '<link rel="canonical" href="http://i.example.org/away">'),
    ], "page_id long, url string, html string").selectExpr("*", "'x' action", "1 rule", "'y' alias", "'z' component")
    rules = spark.createDataFrame(list(urls.RULES), "action string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict)
           for r in urls.judge_urls(pages, rules, urls.alias_links(pages)).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: ("org/fr/", "allow"),
                   4: ("example.com/de/", "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
                   8: (None, "block"), 9: (None, "allow"), 10: ("net/", "block"), 11: ("net/", "block"),
                   12: (None, "block"), 13: ("net/", "block")}
    assert urls.judge_urls(pages.limit(0), rules, urls.alias_links(pages.limit(0))).count() == 0


@pytest.mark.parametrize("block_rows", [7, 2048])
def test_near_vectors_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    table = [(int(i), (centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.3, 1.0])).tolist())
             for i in rng.permutation(200)]
    table += [(200 + i, table[0][1]) for i in range(5)]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16),
           (305, [1e200] * 16), (306, [1e-200] * 16)]
    ids = [i for i, _ in table] + [305, 306]
    rows = np.array([v for _, v in table] + [[1.0] * 16] * 2)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.9
    label = np.array(ids)
    for _ in ids:
        label = np.where(near, label[None, :], 10 ** 6).min(axis=1)
    want = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
    want |= {i: (0, i) for i in range(300, 305)}
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    got = embeddings.near_vectors(frame, block_rows=block_rows).collect()
    assert {r.id: (r.n_links, r.component) for r in got} == want
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_distant_blocks_are_skipped_in_clustered_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 32))
    rows = centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 32)) * 0.1
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.9
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r.id: (r.n_links, r.component) for r in embeddings.near_vectors(frame, block_rows=1000).collect()}
    # Every cluster is tight enough for all its vectors to be linked.
    assert got == {i: (int(near[i].sum()) - 1, int(near[i].argmax())) for i in range(3000)}
    ordered = rows[np.argsort(near.argmax(axis=1), kind="stable")]
    assert embeddings.near_leaves(ordered, ordered, np.eye(32), 0.2 ** 0.5).mean() < 0.3
    packed = embeddings._packed(frame, "vec_id", "embedding", "<f8").selectExpr("id node", "1L copies", "data")
    axes = embeddings._principal_axes(packed, "<f8", 32, 8)
    blocks = embeddings._blocks(packed, "<f8", 32, axes, 0.2 ** 0.5, 64).orderBy("low", "first").collect()
    boxes = spark.createDataFrame([(i, b.low, b.high) for i, b in enumerate(blocks)],
                                  "at long, low array<double>, high array<double>")
    assert embeddings._near_blocks(boxes, 0.2 ** 0.5).count() < 0.5 * len(blocks) * (len(blocks) + 1) / 2


def test_shared_texts_that_change_places_are_content(spark):
    """A league table lists the same clubs on every page, but in another order."""
    rng = random.Random(8)
    clubs = "Avon Brook Cliff Dale Eden Fell Glen Heath Isle Knoll".split()
    tables = [rng.sample(clubs, len(clubs)) for _ in range(30)]
    pages = [("a.example", f"<article><p>Buy our tea</p><p>Report of round {i} with all results</p>"
              + "".join(f"<li>{club}</li>" for club in table) + "</article>") for i, table in enumerate(tables)]
    assert page_texts(spark, pages) == [
        "\n".join([f"Report of round {i} with all results", *table]) for i, table in enumerate(tables)]
