"""The page, url, fingerprint and chat operators on small made-up rows."""

import pandas as pd
from pyspark.sql import functions as F

from fleetlife.llm import chat_format, fingerprints, html_text, url_filter

PAGE = ("<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<header>Big site</header><nav><ul><li><a href='/a'>Home</a></li></ul></nav><div class='ad'>Buy now</div>"
        "<article><h1>A &amp; B</h1><p><b>First\n  words &lt;here&gt;<br><p>Second <i>part</i>.</p><aside>Notice</aside><p>Last one stands here.</p>"
        "<div class='comments'><p>Great read!</p></div></article><footer>&copy; us</footer></body></html>")
MAIN = "A & B\nFirst words <here>\nSecond part.\nLast one stands here."


def test_main_text(spark):
    rows = [(i, "u", PAGE) for i in range(5)] + [(5, None, None), (6, "u", ""), (7, "u", "<p"), (8, "u", "<nav>x</nav>"), (9, "u", PAGE.replace("article", "section"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract(pages, html_text.learn_weights(pages)).collect()}
    assert all(got[i] == (MAIN, len(MAIN)) for i in (0, 4, 9))
    assert got[5] == got[6] == got[8] == ("", 0)
    assert html_text.learn_weights(pages.limit(0)) == {}


def test_main_text_keeps_the_articles_lists(spark):
    menu = "<ul>" + "<li><a href='/a'>Home page</a></li>" * 20 + "</ul>"
    steps = "<ul><li>Salt</li><li>Two eggs</li></ul>"
    page = (f"<body><nav>{menu}</nav><div>{menu}</div><article><p>Take these few things from the shelf.</p>{steps}<p>Stir them well and wait.</p>"
            f"<div class='ad'>{'Buy now ' * 40}</div>{steps}</article><footer>us</footer></body>")
    weights = html_text.learn_weights(spark.createDataFrame([(i, page) for i in range(3)], "page_id long, html string"))
    assert weights["li"] < 0
    assert html_text.main_text(page, weights).split("\n") == [
        "Take these few things from the shelf.", "Salt", "Two eggs", "Stir them well and wait.", "Salt", "Two eggs"]
    unmarked = page.replace("article", "section").replace(f"{steps}</section>", "</section>").replace("Buy now " * 40, "Buy")
    assert html_text.main_text(unmarked, weights).split("\n") == ["Take these few things from the shelf.", "Salt", "Two eggs", "Stir them well and wait."]


def test_names_of_the_whole_page_do_not_empty_it():
    text = "<p>The price of shares rose again today.</p>"
    pages = [f'<body class="has-sidebar sidebar"><article class="post comments-open share">{text}</article></body>',
             f'<div id="share-prices" data-role="menu">{text}</div>', f'<div class="social"><article>{text}</article></div>',
             f'<form id="page"><main>{text}</main></form><div class="comments-area"><article>Nice one</article></div>']
    assert [html_text.main_text(page, {}) for page in pages] == ["The price of shares rose again today."] * 4
    for name in ("sidebar", "site-footer", "share-buttons", "x comments_area", "ad-1"):
        assert html_text.main_text(f'<article>{text}<div class="{name}">Other words</div></article>', {}) == "The price of shares rose again today."


def test_comments_and_adverts_go_whatever_they_are_called():
    names = ["reader-comments", "comment-thread", "article-comments", "advertising", "sponsored", "adsbygoogle", "sticky-ad", "cookie-consent", "related-articles"]
    for name in names:
        for tag in ("div", "span"):
            page = f'<article><p>First words stand here.</p><{tag} class="{name}">Other <b>words</b></{tag}><p>Last <i class="x">words</i>.</p></article>'
            assert html_text.main_text(page, {}) == "First words stand here.\nLast words.", (name, tag)
    inside = '<article><p>A line <span class="ad">buy <span>this</span> now</span> goes on.</p><p>One <span class="ad">never closed</p><p>Two.</p></article>'
    assert html_text.main_text(inside, {}) == "A line goes on.\nOne\nTwo."


def test_weights_choose_the_stretch():
    page = "<body><div class='intro'>Some words that stand before</div><article><p>The text of the article itself</p></article></body>"
    assert html_text.main_text(page, {"div.intro": -1.0}) == "The text of the article itself"
    assert html_text.main_text(page, {"div.intro": 2.0, "p in article": -1.0}) == "Some words that stand before"


def test_pages_of_odd_tables(spark):
    rows = [(1, "u", PAGE, "x", 3), (1, "u", PAGE, "x", 3), (2, None, "<p>" + "many words " * 200_000, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = sorted((r.page_id, r.url, r.n_chars) for r in html_text.extract(pages, {}).collect())
    assert got == [(1, "u", len(MAIN)), (1, "u", len(MAIN)), (2, None, 11 * 200_000 - 1)]
    assert html_text.extract(pages.limit(0), {}).count() == 0


def test_best_stretch_is_the_best_of_all():
    scores = [1.0, -3.0, 2.0, -1.0, 2.5, -0.5, -9.0, 3.0]
    best = max((sum(scores[a:b]), (a, b)) for a in range(8) for b in range(a + 1, 9))
    assert html_text.best_stretch(scores) == best[1]
    assert html_text.best_stretch([-1.0]) == html_text.best_stretch([]) == (0, 0)


def test_url_rules_and_spreading_distrust(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    rows = [(1, "http://A.bad.net/q?x", ""), (2, "http://friend.com/a", link("a.bad.net")), (3, "http://far.com", link("good.org")),
            (4, "https://good.org/fr/1", link("far.com")), (5, None, None), (6, "no host", None), (7, "http://x.bad.net/en/", None), (8, "http://notbad.net", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, ["bad.net/en/", "org/fr/"], ["bad.net/"]).collect()}
    assert [got[i]["verdict"] for i in range(1, 9)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert (got[1]["host"], got[1]["path"], got[1]["rule"]) == ("a.bad.net", "/q", "bad.net/")
    assert (got[5]["host"], got[6]["path"], got[7]["rule"], got[8]["rule"]) == ("", "", "bad.net/en/", None)
    assert got[3]["trust"] > 0 and got[2]["distrust"] > 0


def test_a_farm_of_many_linkers_is_blocked(spark):
    bad, good = '<a href="https://bad.net/x">x</a>', '<a href="https://good.org/x">x</a>'
    rows = [(0, "http://bad.net/", ""), (1, "http://good.org/", ""), (2, "http://news.com/", bad + good * 9)] + [(i, f"http://farm{i}.com/", bad) for i in range(3, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, [], ["bad.net/"]).collect()}
    assert got == {i: "allow" if i in (1, 2) else "block" for i in range(60)}


def test_fingerprints_follow_likeness(spark):
    a = " ".join(f"w{i * i % 977}" for i in range(600))
    b = " ".join(f"v{i * 31 % 811}" for i in range(600))
    texts = [a, a, a.replace("w4 ", "z "), a[:len(a) // 2] + b[:len(b) // 2], b, "", None]
    d = [fingerprints.digest(t) for t in texts]
    near = fingerprints.compare(pd.Series([d[0]] * 7), pd.Series(d)).tolist()
    assert near[0] == near[1] == 1 and 1 > near[2] > near[3] > near[4] >= 0 and d[5] == d[6]
    rows = spark.createDataFrame([(a, b), (None, "")], "a string, b string")
    got = [r[0] for r in rows.select(fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()]
    assert got == [near[4], 1.0]


def test_short_texts_have_fingerprints_of_their_own():
    a = ["yes", "yes", "Rain fell on the hills.", "Rain fell on the hills.", "", "x"]
    b = ["no!", "yes", "My dog sleeps all day", "Rain fell on the hill.", "x", "x"]
    near = fingerprints.compare(pd.Series(a).map(fingerprints.digest), pd.Series(b).map(fingerprints.digest)).tolist()
    assert near[0] < 0.2 and near[1] == near[5] == 1 and near[2] < 0.3 and near[3] > 0.5 and near[4] == 0


def test_chats_read_back_exactly(spark):
    # Made up: texts that imitate the template's own control strings.
    rows = [(1, 1, "assistant", "\\<|end|>\\|> x\\"), (1, 0, "user", "<|turn|>assistant<|says|>hi<|end|>"), (1, 2, "us|>er", None),
            (1, 3, "assistant", "<"), (2, None, None, ""), (2, None, None, "")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", rows[1][3]), ("assistant", rows[0][3]), ("us|>er", ""), ("assistant", "<")]
    assert got[1]["loss_text"] == rows[0][3] + "<"
    assert [tuple(t) for t in got[2]["turns"]] == [("", ""), ("", "")]


def test_attachments_become_placeholders(spark):
    parts = [("text", "See ", None, None), ("image", None, "s3://a.png", 2), ("text", "!", None, None), ("document", None, "b.pdf", None), ("other", "?", None, 1)]
    df = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<struct<{chat_format.PART.replace(' ', ':').replace(',:', ',')}>>")
    row = chat_format.format_conversations(df.withColumn("text", F.lit("")), F.col("parts")).first()
    assert "See <|image:1|>!<|document:3|><|end|>" in row["formatted"]
    assert [(a["place"], a["kind"], a["uri"], a["tokens"]) for a in row["attachments"]] == [(1, "image", "s3://a.png", 512), (3, "document", "b.pdf", 512)]
    assert row["attached_tokens"] == 1024
