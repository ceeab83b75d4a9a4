"""Page text, languages, secrets and address verdicts on rows made up for the tests."""

from __future__ import annotations

import base64
import gzip
import time
from urllib.parse import quote

import pytest

from corpus_pipeline import keep_known_languages
from farebox.llm.html_text import extract_main_text, main_text
from farebox.llm.language import fit_languages, identify_language
from farebox.llm.secret_scan import find_secrets, scan_secrets
from farebox.llm.url_filter import best_split, judge_urls, split_names

PAGE = """<html><head><title>T</title><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies here and there</div><div class="menu"><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></div>
<div id="content"><h2>Head &amp; line</h2><p>Short.<p>A long   paragraph with&nbsp;text and <i>more</i>.<p class="ad">Buy now</p><p>End.</p>
<div class="comments"><p>Great post, says a reader at some length</p></div></div><aside>Side</aside><form>Name <input></form><footer>foot</footer>"""


@pytest.mark.parametrize(("html", "text"), [
    (PAGE, "Head & line\n\nShort.\n\nA long paragraph with text and more.\n\nEnd."),
    ("<article><p>a b</p></article><section id=comments><article class=comment><p>very nice indeed</p></article></section>", "a b"),
    ("<p>Be.</p>", "Be."), ("no tags", "no tags"), ("", ""), (None, ""), ("<script>var x = '<p>no</p>'", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<article><h2 id="related-work">Related work</h2><p>a b</p><section id="social-policy"><p>c d</p></section></article>', "Related work\n\na b\n\nc d"),
    ('<div class="doc"><h2 id="related-work">Related work</h2><section id="social-policy"><p>c d</p></section></div>', "Related work\n\nc d"),
    ('<article class="post comments-open"><p>a b</p><div class="share">Tell all</div><div class="comment-body">Nice</div></article>', "a b"),
    ('<body><form id="aspnetForm"><div class="menu">Home</div><div><p>The whole page.</p></div></form>', "The whole page."),
    ("<form><article><p>a b</p></article></form><p>A much longer line below it</p>", "a b"),
    ("<form><p>Search here</p></form><div><p>A much longer line below it</p></div>", "A much longer line below it"),
])
def test_titles_and_outer_forms_do_not_hide_text(html, text):
    assert main_text(html) == text


LONG = "The council met on Tuesday to talk about the new bridge, planned for ten years. " * 3


@pytest.mark.parametrize("html", [
    f"""<body><div class="q1"><div><a href=/>Home</a></div><div>Search</div></div><div class="k7">We use small files.</div>
    <div class="z3"><h1>New bridge</h1><p>{LONG}</p><p>It rained.</p><div class="b5">Sign up for our letter</div><p>{LONG}</p></div>
    <div class="x9">Copyright 2024 Acme</div></body>""",
    f"""<div>Menu of the day</div><div class="w"><div><h1>New bridge</h1></div><div>{LONG}</div><div>It rained.</div><div>{LONG}</div></div><div>Copyright 2024 Acme</div>""",
], ids=["paragraphs", "only divs"])
def test_ratios_find_the_text_of_plain_pages(html):
    assert main_text(html) == "\n\n".join(["New bridge", LONG.strip(), "It rained.", LONG.strip()])


@pytest.mark.parametrize("end", ["<a", "</p", "<!-- x ", '<a b="', '<a "'])
def test_a_page_cut_off_within_markup_is_read_at_once(end):
    start = time.monotonic()
    assert main_text("<p>1 < 2" + end * 500_000) == "1 < 2"
    assert time.monotonic() - start < 5


def test_extraction_keeps_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, "old", "<p>x</p>"), (1, None, None)], "id int, text string, html string")
    assert sorted(map(tuple, extract_main_text(pages).select("id", "text").collect())) == [(1, ""), (1, "x")]


# The credentials below are made up for the test.
PLAIN = 'password = "hunter2hunter2"'


@pytest.mark.parametrize("hide", [
    lambda t: base64.b64encode(t.encode()).decode(),
    lambda t: base64.b64encode(base64.b64encode(t.encode())).decode(),
    lambda t: base64.b64encode(gzip.compress(t.encode())).decode(),
    lambda t: quote(quote(t, safe=""), safe=""),
    lambda t: "".join(f"\\u{ord(c):04x}" for c in t),
])
def test_hidden_secret_maps_to_its_place(hide):
    text = f"See {hide(PLAIN)} there"
    plain, everything = find_secrets(text)
    assert not plain and len(everything) == 1
    start, end, kind = everything[0]
    assert kind == "assign" and start == 4 and end >= len(text) - 6 - 9


def nested(raw, times):
    for _ in range(times):
        raw = gzip.compress(raw)
    return raw


@pytest.mark.parametrize("raw", [
    gzip.compress("é, ".encode() * 23_000_000 + PLAIN.encode(), 1),
    gzip.compress(b"first") + gzip.compress(PLAIN.encode()),
    gzip.compress(b"first") + nested(PLAIN.encode(), 2),
    nested(PLAIN.encode(), 40),
], ids=["long", "second member", "nested member", "deep"])
def test_compressed_data_is_read_to_its_end(raw):
    text = base64.b64encode(raw).decode()
    assert find_secrets(text) == ([], [(0, len(text), "assign")])


@pytest.mark.parametrize("inner", ["\ufeff" + PLAIN, f"Prix\xa0: 5\x0c{PLAIN}\u200b"])
def test_any_characters_may_stand_beside_a_secret(inner):
    assert len(find_secrets(base64.b64encode(inner.encode()).decode())[1]) == 1


@pytest.mark.parametrize("raw", [b"-" * 50 + PLAIN.encode() + b"." * 60, gzip.compress(bytes(range(33, 127)) + PLAIN.encode())], ids=["text", "gzip"])
@pytest.mark.parametrize("after", ["", "Regards", "\nRegards"])
def test_wrapped_base64_is_one_run(raw, after):
    lines = base64.encodebytes(raw).decode()
    assert find_secrets(f"Key:\n{lines}{after}")[1][0][:2] == (5, 4 + len(lines))


def test_plain_secrets(spark):
    assert find_secrets("secret: token = abcdefg") == ([], [])  # the first match is too short and uses the second name up
    assert find_secrets("paſſword=abcdef") == ([], [])  # a long s is no s
    assert find_secrets("AKIA" + "B" * 16)[0] == [(0, 20, "access")]
    docs = spark.createDataFrame([(1, PLAIN), (2, None), (3, "")], "id int, text string")
    got = {r["id"]: r["secrets"] for r in scan_secrets(docs).collect()}
    assert (got[1]["n_assign"], got[1]["spans"]) == (1, "assign:0:26")
    assert got[2]["spans"] == got[3]["spans"] == ""


def test_languages_on_held_out_rows(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    model = fit_languages(docs.where("doc_id % 4 != 0"))
    held_out = identify_language(docs.where("doc_id % 4 = 0"), model).select("lang", "language").collect()
    assert len(held_out) > 100
    assert sum(r["lang"] == r["language"]["lang"] for r in held_out) >= 0.97 * len(held_out)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("der die das", "de"), ("12 ?", None), (None, None), ("", "de")], "text string, lang string")
    got = [r["language"]["lang"] for r in identify_language(docs, fit_languages(docs)).collect()]
    assert got == ["de", "und", "und", "und"]
    assert fit_languages(docs.limit(0)) is None
    assert identify_language(docs, None).where("language.lang != 'und'").count() == 0


def test_languages_of_copied_texts_are_learned(spark):
    texts = {"de": ["der Hund und die Katze", "das Haus am See"], "fr": ["le chien et le chat"], "fi": ["koira ja kissa", "talo on suuri"]}
    rows = [(t, code) for code, own in texts.items() for t in own]
    docs = spark.createDataFrame(rows * 300, "text string, lang string")
    got = identify_language(spark.createDataFrame(rows, docs.schema), fit_languages(docs, sample_rows=6)).collect()
    assert [r["language"]["lang"] for r in got] == [code for _, code in rows]


def test_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "le chat", None), (2, "12 ?", None), (3, None, None)], "doc_id int, text string, lang string")
    assert [tuple(r) for r in keep_known_languages(spark, docs, "").collect()] == [(1, "le chat", None)]


def test_names_split_into_words_of_any_length(spark):
    long = "pneumonoultramicroscopicsilicovolcanoconiosis"
    words = spark.createDataFrame([(long, 3), ("blue", 9), ("x" * 300, 1)], "word string, n long")
    names = spark.createDataFrame([(f"blue{long}",), ("zq",), ("",), ("zq",)], "name string")
    got = {r["name"]: r["words"] for r in split_names(names, words).collect()}
    assert got == {f"blue{long}": ["blue", long], "zq": ["zq"]}
    assert split_names(names, words.limit(0)).count() == 2 and split_names(names.limit(0), words).count() == 0


def test_names_split_into_known_words():
    pieces = [(0, 4, 5.0), (4, 3, 4.0), (0, 2, 1.0)]
    assert best_split("blueskyx", pieces, 8.0) == ["blue", "sky", "x"]


def test_longest_rule_wins_and_the_rest_is_learned(spark):
    rules = [("com/", "allow"), ("a.com/en/", "block"), ("net/fr/", "block")]
    urls = ["http://X.a.com/en/1", "http://a.com/", "http://a.com", "http://b.net/fr/x?q", "http://c.net/fr", "http://bluesky.org/fr/", "no address", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    words = spark.createDataFrame([("blue", 9), ("sky", 8)], "word string, n long")
    got = {r["id"]: r["judged"] for r in judge_urls(pages, words, rules).collect()}
    assert [got[i]["rule"] for i in range(8)] == ["a.com/en/", "com/", None, "net/fr/", None, None, None, None]
    assert got[0]["verdict"] == "block" and got[0]["host"] == "x.a.com" and got[2]["path"] == ""
    assert got[5]["verdict"] == "block"  # "fr" stands only in blocked addresses
    assert got[7]["host"] == got[6]["host"] == ""
    assert {g["verdict"] for g in got.values()} <= {"allow", "block"}
