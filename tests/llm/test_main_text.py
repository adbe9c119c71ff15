"""Main text of pages that the test makes up from one template for each site."""

import random

from callfunnel.llm.main_text import low_branches, main_text
from small_corpus import sentence

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style></head><body>
<header><h1>Site {site}</h1></header><nav><ul><li><a href="/">Home</a></li><li>News</li></ul></nav>
<div class="ad">Buy {site} now</div>
<article><h2>{title}</h2><p>{first}</p><script>var x = "<p>no</p>";</script><p>{second}</p></article>
<div class="comments"><p>{comment}</p></div><aside>Related</aside><footer>Imprint</footer></body></html>"""


def test_articles_are_kept_whole(spark):
    rnd, rows, expected = random.Random(7), [], {}
    for n in range(40):
        title, first, second, comment = (sentence(rnd, k) for k in (4, 30, 25, 12))
        html = PAGE.format(site=n % 3, title=title, comment=comment,
                           first=f"A &amp; B\n   <b>{first}</b>", second=second)
        rows.append((n, f"https://site{n % 3}.example/{n}", html, "x"))
        expected[n] = f"{title}\nA & B {first}\n{second}"
    rows += [(100, None, None, "x"), (101, "no address", "", "x"), (102, None, "<p>open <b", "x"),
             (103, "https://site1.example/e", PAGE.split("<article>")[0], "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, site string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert {n: got[n] for n in expected} == expected
    assert len(got) == len(rows) and got[100] == got[101] == got[103] == ""
    assert main_text(pages.where("page_id > 1000")).count() == 0


def test_copies_of_a_page_count_once(spark):
    rnd = random.Random(8)
    title, first, second, comment = (sentence(rnd, k) for k in (4, 30, 25, 12))
    html = PAGE.format(site=0, title=title, comment=comment, first=first, second=second)
    plain = f"<html><body><nav>Home</nav><div><p>{first}</p></div></body></html>"
    rows = [(n, "https://copies.example/", html) for n in range(100)]
    rows += [(n, "https://plain.example/", plain) for n in range(100, 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got == {n: f"{title}\n{first}\n{second}" if n < 100 else first for n in range(200)}


def test_names_of_elements_do_not_settle_what_is_cut(spark):
    rnd, rows, expected = random.Random(9), [], {}
    wrappers = ["<div class='content has-sidebar'><article>{}</article></div>",
                "<div id='no-comments'><main>{}</main></div>",
                "<div class='content has-sidebar'>{}</div>",
                "<main><div class='tip'>Read with care</div>{}</main>"]
    for n in range(120):
        text, comment = sentence(rnd, 40), sentence(rnd, 8)
        body = wrappers[n % 4].format(f"<p>{text}</p>")
        tag = "article" if n % 4 == 3 else "p"
        html = (f"<html><body><nav>Home</nav>{body}<div class='comments'><{tag}>{comment}</{tag}>"
                "</div><footer>Imprint</footer></body></html>")
        rows.append((n, f"https://site{n % 4}.example/{n}", html))
        expected[n] = text
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got == expected


def test_deep_pages_keep_all_text(spark):
    rnd, pages, expected = random.Random(4), [], {}
    for n, tag in enumerate(["div", "article", "b", "section class='x'"]):
        words = [sentence(rnd, 3) for _ in range(20_000)]
        html = "<html><body>" + "".join(f"<{tag}>{w}\n" for w in words)
        pages.append((n, f"https://deep{n}.example/", html + "<footer>Imprint</footer>"))
        expected[n] = (" " if tag == "b" else "\n").join(words)
    got = main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == expected


def test_branches_of_a_site_do_not_grow_with_its_comments(spark):
    rnd, rows, expected = random.Random(5), [], {}
    for n in range(300):
        text, word = sentence(rnd, 40), "".join(rnd.choice("abcdefgh") for _ in range(9))
        comments = "".join(f"<div id='{word}' class='comment'><p class='{word}'>"
                           f"{sentence(rnd, 9)}</p></div>" for _ in range(3))
        rows.append((n, "https://talk.example/", f"<html><body><main><p>{text}</p></main>{comments}"
                     "</body></html>"))
        expected[n] = text
    pages = spark.createDataFrame(rows, "page_id long, site string, html string")
    low = low_branches(pages).collect()
    assert len(low) == 1 and len(low[0].low) < 10
    got = main_text(pages.withColumnRenamed("site", "url")).collect()
    assert {r.page_id: r.text for r in got} == expected
