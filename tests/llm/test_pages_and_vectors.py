import numpy as np

from riskloom.llm import main_text as mt
from riskloom.llm import url_filter as uf
from riskloom.llm import vector_copies as vc
from riskloom.llm.store import Scratch

PAGE = """<!DOCTYPE html><html><head><title>Title &amp; more</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body class="no-sidebar">
<header><a href="/">Home page</a></header><nav><ul><li><a href="/a">First link</a></li></ul></nav><div class="ad">Buy this now, it is very cheap today.</div>
<ARTICLE><h1>Big  news&nbsp;today</h1><p><b>Bold start.<br>Next line<p>Second &lt;b&gt; para&shy;graph &amp;amp; more.</p>
<aside>Related things to read</aside><form><label>Your name</label><input></form><ul><li>One</li><li>Two <i>it</i>ems</li></ul><!-- hidden > text -->
<div id="comments"><p>A reader says something long and winded here.</p></div><p>End.</p></ARTICLE><footer>&copy; Somebody with a long name and address</footer></body>"""
TEXT = "Big news today\nBold start. Next line\nSecond <b> para\xadgraph &amp; more.\nOne\nTwo items\nEnd."


def test_main_text_of_articles_and_odd_pages(spark):
    plain = PAGE.replace("<ARTICLE>", "<div>").replace("</ARTICLE>", "</div>")
    rows = [(i, "u", h, "x") for i, h in enumerate([PAGE, PAGE, None, "", "<", "just text", "<nav>a b</nav>", plain, "<p>a<p>b <", "<article></article>"])]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in mt.extract_main_text(df, mt.learn_weights(df)).collect()}
    assert [got[i]["text"] for i in range(7)] == [TEXT, TEXT, "", "", "<", "just text", ""]
    assert got[9]["text"] == "" and got[0]["n_chars"] == len(TEXT)
    assert mt.main_text(plain, {}) == TEXT
    assert mt.extract_main_text(df.limit(0), mt.learn_weights(df.limit(0))).count() == 0


def test_wrappers_named_after_what_stands_beside_the_article_are_kept():
    for article in ("article", "div"):
        page = (f'<body><div class="has-sidebar"><div id="content-sidebar-wrap"><{article}><p>One two three four five six.</p>'
                f'<div class="comments"><p>Well said.</p></div></{article}></div><div class="sidebar"><p>Other news.</p></div></div></body>')
        assert mt.main_text(page, {}) == "One two three four five six."
    long_talk = "<article><p>Short news.</p><div id=comments><p>A reader has much more to say about it.</p></div></article>"
    assert mt.main_text(long_talk, {}) == "Short news."


def test_text_of_an_article_stays_whatever_its_class_or_id():
    inside = ('<h1 id="notice-period">Notice period</h1><p class="social-policy">Policy for all of us.</p><h2 id="related-work">Related work</h2>'
              '<table class="menu"><tr><td>Soup of the day</td></tr></table><my-box><p>More.</p></my-box>')
    text = "Notice period\nPolicy for all of us.\nRelated work\nSoup of the day\nMore."
    assert mt.main_text(f'<body><p class="menu">Home</p><article>{inside}<div class="related">Read on</div></article></body>', {}) == text
    assert mt.main_text('<body><div><h2 id="related-work">Related work</h2><p>It is old.</p></div></body>', {}) == "Related work\nIt is old."


def test_relative_links_are_resolved(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [("http://a.org/x/1?q", link.format("/en/page")), ("https://a.org/x/2", link.format("//b.org/page")), ("http://a.org/x/3", link.format("../up")),
            ("http://a.org/x/4", '<base href="/other/">' + link.format("page")), ("http://a.org/x/5", link.format("/in?to=http://b.org/")),
            ("http://a.org/x/6", link.format("mailto:me")), ("http://a.org/x/7", link.format("http://c.org/./z")), ("http://a.org/x/8", "")]
    got = {r["source"][-3:]: r["target"] for r in uf.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {"1?q": "http://a.org/en/page", "x/2": "https://b.org/page", "x/3": "http://a.org/up", "x/4": "http://a.org/other/page",
                   "x/5": "http://a.org/in?to=http://b.org/", "x/7": "http://c.org/./z"}


def test_rules_and_aliases(spark):
    canonical = '<link href="https://bad.net/x" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url=http://a.org/fr/1">'
    rows = [(1, "http://A.Example.NET/en/x?q#f", ""), (2, "http://example.net/de", None), (3, "https://notnet/", ""), (4, None, ""), (5, "no scheme", ""),
            (6, "http://alias.org/1", canonical), (7, "http://alias.org/2", canonical.replace("bad.net/x", "alias.org/1")), (8, "http://x.net", ""),
            (9, "http://two.org/1", refresh), (10, "http://two.org/1#b", canonical.replace("bad", "worse")), (11, "http://a.org/fr/1", ""), (11, "http://a.org/fr/1", ""), (12, "http://y?u=http://b.net/", ""),
            (13, "http://forum.org/view?id=1", canonical), (14, "https://forum.org/view?id=1#top", ""), (15, "http://forum.org/view?id=2", ""), (16, "http://forum.org/view", "")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, rule int")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    got = {r[0]: tuple(r)[1:] for r in uf.judge_urls(pages, rules, uf.page_links(pages), Scratch(spark, "t")).collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de", "net/", "block"), 3: ("notnet", "/", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("alias.org", "/1", None, "block"), 7: ("alias.org", "/2", None, "block"),
        8: ("x.net", "", None, "allow"), 9: ("two.org", "/1", None, "allow"), 10: ("two.org", "/1", None, "allow"),
        11: ("a.org", "/fr/1", "org/fr/", "allow"), 12: ("y", "", None, "allow"),
        13: ("forum.org", "/view", None, "block"), 14: ("forum.org", "/view", None, "block"), 15: ("forum.org", "/view", None, "allow"), 16: ("forum.org", "/view", None, "allow")}


def test_vector_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vc, "BLOCK", 16)
    monkeypatch.setattr(vc, "WINDOW", 32)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 24))
    vectors = [c + rng.normal(0, 0.2, 24) for c, n in zip(centres, [90, 20, *[2] * 58]) for _ in range(n)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 24, 0), (902, [1.0, None], 0), (903, [float("nan")] * 24, 0), (904, [float("inf")] * 24, 0), (905, [], 0),
             (906, [1e300] * 24, 0), (907, [1e-300] * 24, 0), (907, [1e-300] * 24, 0)]
    got = vc.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, unit int").repartition(4), Scratch(spark, "t")).collect()
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    found = {r["vec_id"]: r for r in got}
    assert len(got) == len(rows)
    links = np.array([found[i]["n_links"] for i in range(len(x))])
    assert (links <= near.sum(axis=1) - 1).all() and links.sum() >= 0.95 * (near.sum() - len(x))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 906))
    assert found[907]["component_id"] == 906 and found[906]["n_links"] == 1
    for r in got:
        assert r["component_id"] <= r["vec_id"] and r["kept"] == (r["component_id"] == r["vec_id"])


def test_isolated_pairs_among_vectors_that_share_a_direction_are_all_found(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((6000, 64)) + 1.5 * rng.standard_normal(64)
    x[3000:] = x[:3000] + rng.normal(0, 0.4, (3000, 64))
    got = vc.near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), Scratch(spark, "t")).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    assert near.sum() > 6000 + 2 * 2000
    assert {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate(near.sum(axis=1) - 1))
