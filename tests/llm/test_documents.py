"""Page texts, URL rules, fingerprints and quality counts. All pages and texts are made up."""

import random
import re

from pyspark.sql import functions as F

from pitwatch.llm import fingerprints, html_text, quality, url_rules

PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body class="with-sidebar">
<header>Site</header><nav><ul><li>Menu</ul></nav><div id="cookie-notice">We use <b>cookies</b></div>
<article><h1>A &amp; B</h1><p>One<b>two</b>  three<br>four<p>Caf&eacute;&nbsp;&#33;<script>var t="</p>";</script>
<div class="ad">Buy</div><form><p>Name<input></form><ul><li>x<li>y</ul></article>
<section class="user-comments"><p>First!</p></section><aside>More</aside><footer>&copy;</footer></body></html>"""


def test_page_text_has_the_article_only(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", PAGE), (2, None, None), (3, "", ""), (4, "u", "<p>a<p>b &lt")],
                                  "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.main_texts(pages).collect()}
    assert found == {1: ("A & B Onetwo three four Café ! x y", 34), 2: ("", 0), 3: ("", 0), 4: ("a b <", 5)}


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda i: f"<div>Our site</div><div>text {i}</div><div>more {i}</div><div>Call us</div>"
    rows = [(i, f"http://{'ab'[i % 2]}.org/d{i // 20}/{i:03}", page(i)) for i in range(60)]
    rows += [(100, "http://c.org/1", page(1)), (101, "http://d.org/1", page(7)), (102, "http://d.org/2", page(7))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    found = {r.page_id: r.text for r in html_text.main_texts(pages).collect()}
    assert all(found[i] == f"text {i} more {i}" for i in range(60))
    assert found[100] == "Our site text 1 more 1 Call us"  # nothing to compare with
    assert found[101] == found[102] == "Our site text 7 more 7 Call us"  # copies of each other


def test_copies_of_a_page_lose_the_lines_of_their_site(spark):
    page = lambda i: f"<div>Our site</div><div>text {i}</div><div>Call us</div>"
    rows = [(i, f"http://a.org/{i:02}", page(5 if 3 <= i <= 9 else i)) for i in range(14)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"text {5 if 3 <= i <= 9 else i}" for i in range(14)}
    assert html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").limit(0)).count() == 0


def test_marked_articles_lose_the_lines_of_their_site(spark):
    page = lambda i: (f"<div>Our site</div><article><h1>News</h1><div>Share this story</div><p>As ever.</p><p>Text {i}</p>"
                      f"<div>By author {i}</div><div>Read more</div></article><div>Call us</div>")
    rows = [(i, f"http://a.org/{i:02}", page(5 if 3 <= i <= 9 else i)) for i in range(14)]
    rows += [(50, "http://b.org/1", page(1)), (60, "http://c.org/1", page(1)), (61, "http://c.org/2", page(1) + "<div>Other advert</div>"),
             (62, "http://d.org/1", page(1)), (63, "http://d.org/2", "<div>Our site</div><div>Index</div><div>Call us</div>")]
    found = {r.page_id: r.text for r in html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)).collect()}
    for i in range(14):
        n = 5 if 3 <= i <= 9 else i
        assert found[i] == f"News As ever. Text {n} By author {n}"  # what the author wrote stays, though every page has it
    whole = "News Share this story As ever. Text 1 By author 1 Read more"
    assert found[50] == found[60] == found[61] == found[62] == whole  # no other page, the same article, nothing shared in the article
    assert found[63] == "Index"


def test_article_keeps_its_paragraphs_and_loses_reader_comments():
    page = """<main class="content"><article class="post-notice"><h1>Title</h1><p class="share-price">Up 3%</p><div class="related-work">Earlier</div>
        <p class="newsletterArchive">Kept</p><div class="ad-slot-top">Buy</div><div id="commentList">Me too</div>
        <article class="comment"><p>First!</p></article><section class="user-comments"><article><p>Second!</p></article></section><p class="with-sidebar">End</p></article>
        <article class="comment odd"><p>Third!</p></article></main>"""
    assert html_text.page_blocks(page) == (["Title", "Up 3%", "Earlier", "Kept", "End"], True)


def test_common_lines_are_longest():
    def length(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    rng = random.Random(1)
    for _ in range(2000):
        a, b = ([rng.randint(0, 3) for _ in range(rng.randint(0, 9))] for _ in range(2))
        found, rest = html_text.common_lines(a, b), iter(b)
        assert len(found) == length(a, b) and all(a[i] in rest for i in found)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("b.net", "/en", "allow"), ("b.net", "/en/x", "block"), ("b.net", "/en/x", "allow"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    urls = {"http://A.b.NET/en/1?q": ("b.net/en", "allow"), "x://b.net/en/xy": ("b.net/en/x", "block"), "http://ab.net/e": ("net/", "block"),
            "http://b.net": (None, "allow"), "http://net.org/": (None, "allow"), "b.net/en": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *urls])], "page_id long, url string").withColumn("rule", F.lit(1))
    found = url_rules.judge_urls(pages, rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == dict(enumerate([*urls.values(), *urls.values()]))
    assert {r.host for r in found if r.page_id == 0} == {"a.b.net"} and {r.path for r in found if r.page_id == 0} == {"/en/1"}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(found)


def test_prefix_hashes_answer_spans_and_extensions():
    rng = random.Random(3)
    text = "".join(rng.choices("ab", k=300)) * 2 + "é😀"
    hashes = fingerprints.PrefixHashes(text)
    for _ in range(500):
        i, j = rng.randrange(len(text)), rng.randrange(len(text))
        n = 0
        while max(i, j) + n < len(text) and text[i + n] == text[j + n]:
            n += 1
        assert fingerprints.common_extension(hashes, i, hashes, j) == n


def test_fingerprints_show_the_shared_share():
    rng = random.Random(4)
    words = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    a = words(4000)
    assert near(a, a) == 1 and near(None, "") == 1 and near(a, "") == 0 and near(a, words(4000)) < 0.01
    assert 0.69 < near(a, a[:3000] + words(1000)) <= 0.76
    assert 0.85 < near(a, a[:1000] + words(200) + a[1200:]) <= 0.96
    assert near(a, words(1) + a) > 0.9


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    places = {w: windows.count(w) for w in set(windows)}
    repeated = {j for i, w in enumerate(windows) if places[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_a_plain_version(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(["a", "bb", "é", " ", " ", "\n", "\t", "\x1c", "#", "a b a b a b a b a ", "😀", "\xa0"], k=rng.randint(0, 60)))
             for _ in range(300)] + [None, "", " ", "\n\n", "x y " * 3000]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality.judge(docs.withColumn("words", F.lit(1))).collect():
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == plain_counts(texts[r.doc_id]), repr(texts[r.doc_id])
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0]) and not (r.base_failed and r.kept)


def test_cutoffs_follow_each_group(spark):
    rng = random.Random(7)
    clean = lambda: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 8))) for _ in range(60))
    rows = [(i, clean(), "en", "s") for i in range(200)] + [(300, clean().replace(" ", "%%% "), "en", "s")]
    rows += [(400 + i, clean().replace(" ", " | "), None, "tables") for i in range(50)]  # usual in their own source
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {r[0] for r in rows} - {300}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_cutoffs_come_from_the_documents(spark):
    rng = random.Random(9)
    words = lambda n, longest: " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, longest))) for _ in range(n))
    rows = [(i, words(rng.randint(30, 90), 8), "en", "short") for i in range(100)] + [(i, words(rng.randint(300, 900), 12), "de", "long") for i in range(100, 200)]
    # A lone document of its source does not decide what is usual there; one stray symbol fails nobody.
    rows += [(200, words(60, 8).replace(" ", " #$% "), "en", "lone"), (201, words(60, 8), "en", "other"), (202, words(25, 5) + " &", "en", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    cutoffs = {r.source: r for r in quality.group_cutoffs(quality.text_counts(docs)).collect()}
    assert cutoffs["short"].max_symbol_share > 2 * cutoffs["long"].max_symbol_share > 0
    assert cutoffs["short"].max_chars_per_word != cutoffs["long"].max_chars_per_word
    assert {r.doc_id for r in quality.judge(docs).where("not kept").collect()} == {200}


def test_key_filter_keeps_every_listed_key(spark):
    from pitwatch.llm.common import KeyFilter

    rows = spark.range(5000).withColumns({"place": F.lit("x"), "key": F.xxhash64("id")})
    listed = KeyFilter(rows.where("id % 7 = 0"), F.col("key"))
    possible, others = (f(rows, rows["key"]) for f in (listed.possible, listed.unlisted))
    assert possible.columns == rows.columns
    assert possible.where("id % 7 = 0").count() == 715 and possible.count() < 740
    assert possible.count() + others.count() == 5000
    assert KeyFilter(rows.limit(0), F.col("key")).unlisted(rows, rows["key"]).count() == 5000
