"""Operators on pages and conversations, over rows made up here."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from tests.llm.brute import digest
from tidemark.llm import chat_format, host_trust, main_text, web_archive

PAGE = "page_id long, url string, html string"
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies on this site, please accept them all.</div><div class="post"><h1>Head &amp; tail</h1>
<p>First   paragraph of <b>prose</b>,<br>with a line break.<p>Second &#233; <a href="x">link</a>.<script>var p="<p>no</p>";</script>
<form><input>Search</form></div><div class="comments"><p>Reader comment that is quite long, longer than the article itself is,
and then some more words to make sure of it.</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = [(1, "http://a.example/1", ARTICLE), (2, "http://a.example/2", None), (3, None, ""), (4, "nowhere", "<p>Lone text"),
             (1, "http://a.example/1", ARTICLE), (5, "http://a.example/5", "plain text &lt;b&gt; only")]
    found = main_text.main_texts(spark.createDataFrame(pages, PAGE).withColumn("path", F.lit("extra"))).collect()
    article = "Head & tail\nFirst paragraph of prose, with a line break.\nSecond é link."
    assert sorted((r.page_id, r.text) for r in found) == [(1, article), (1, article), (2, ""), (3, ""), (4, "Lone text"), (5, "plain text <b> only")]


def test_main_text_keeps_all_parts_of_nested_articles(spark):
    nested = ("<body><ul><li> <a href='/'>Home</a> </li></ul><article><h1>Title {0}</h1><p>Lead {0}.</p><div class='text'><p>" + "Long inner prose {0}. " * 9
              + "</p><blockquote>" + "Quoted {0}. " * 40 + "</blockquote></div><section>Closing section {0}.</section></article></body>")
    other = "<body><div class='story'><h1><a href='/9'>Other</a></h1><div>" + "Another layout. " * 20 + "</div></div><article>A caption.</article></body>"
    pages = [(k, f"http://a.example/{k}", nested.format(k)) for k in range(3)] + [(9, "http://a.example/9", other)]
    found = {r.page_id: r.text.split("\n") for r in main_text.main_texts(spark.createDataFrame(pages, PAGE)).collect()}
    for k in range(3):
        assert found[k] == [f"Title {k}", f"Lead {k}.", " ".join([f"Long inner prose {k}."] * 9), " ".join([f"Quoted {k}."] * 40), f"Closing section {k}."]
    assert found[9][:2] == ["Other", " ".join(["Another layout."] * 20)]


@pytest.mark.parametrize("page", [
    "<body><nav><a href='/'>Home</a></nav><div class='content has-sidebar'>{}</div><div class='sidebar'>Other news.</div></body>",
    "<body><article class='post no-comments'>{}</article><div class='comments'><article>A long comment. And on. And on. And on.</article></div></body>",
    "<body><form id='page' action='x'><div class='menu'>Menu</div><div>{}</div><div class='footer'><p>Imprint</p></div></form></body>",
    "<body><div class='widget'><article>{}</article></div><div class='ad'>Buy this.</div></body>",
    "<body><header><p>Our site</p></header><article><header>{}</header></article><footer>Imprint</footer></body>",
    "<body><article><div class='post-header'>{}</div></article><form><p>Write to us, at any length, about anything at all.</p></form></body>",
])
@pytest.mark.parametrize("heading", ["<h1>Title</h1>", "<h2>Title</h2>"])
def test_main_text_keeps_articles_that_look_like_asides(page, heading):
    found = main_text.blocks(page.format(heading + "<p title=it's>First = one.</p><p data-note='a class=ad > b'>It doesn't end.</p>"))
    assert [text for _, text, _ in found] == ["Title", "First = one.", "It doesn't end."]


@pytest.mark.parametrize("page", [
    "<body><nav>Menu</nav><article></article><div class='comments'><article>A comment.</article></div><form><p>Write to us.</p></form></body>",
    "<body><nav>Menu</nav><div class='cookie-notice'><p>We use cookies.</p></div><footer><p>Imprint</p></footer></body>",
])
def test_main_text_of_pages_without_any_is_empty(page):
    assert main_text.blocks(page) == []


def test_rules_and_links_judge_addresses(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = [(1, "http://good.example/ok", link("friend.example")), (2, "http://bad.example/no", ""), (3, "http://friend.example/", ""),
             (4, "http://farm.example/", link("bad.example")), (5, None, None), (6, "no address", ""), (7, "HTTP://Sub.GOOD.example/OK?q#f", ""),
             (8, "http://notgood.example/ok", "")]
    rules = {"good.example/": "allow", "good.example/OK": "block", "bad.example/": "block"}
    found = {r.page_id: tuple(r)[1:] for r in host_trust.judged_pages(spark.createDataFrame(pages, PAGE), rules).collect()}
    assert found == {1: ("good.example", "/ok", "good.example/", "allow"), 2: ("bad.example", "/no", "bad.example/", "block"),
                     3: ("friend.example", "/", None, "allow"), 4: ("farm.example", "/", None, "block"), 5: ("", "", None, "allow"),
                     6: ("", "", None, "allow"), 7: ("sub.good.example", "/OK", "good.example/OK", "block"), 8: ("notgood.example", "/ok", None, "allow")}


def test_archives_are_read_back_record_by_record(spark):
    pages = [(4, "http://a/4", "same é"), (2, "http://a/2\n", "same é"), (9, None, None), (3, "u", ""), (5, "u", "own"), (2, "http://a/2\n", "same é"),
             (None, "u", "own")]
    index = web_archive.archived(spark.createDataFrame(pages, PAGE).repartition(2))
    found = [tuple(r) for r in web_archive.read_records(index).collect()]

    def row(page, text, kind, refers=None):
        payload = text.encode()
        return page, len(payload), b32encode(sha1(payload).digest()).decode(), kind, refers

    assert sorted(found, key=repr) == sorted([
        row(2, "same é", "response"), row(2, "same é", "revisit", 2), row(4, "same é", "revisit", 2), row(3, "", "response"), row(9, "", "revisit", 3),
        row(5, "own", "response"), row(None, "own", "revisit", 5)], key=repr)
    first = index.orderBy("file", "start").first()
    with open(first.file.removeprefix("file:"), "rb") as file:
        assert gzip.decompress(file.read(first.size)).startswith(b"WARC/1.1\r\n")
    assert web_archive.read_records(web_archive.archived(spark.createDataFrame([], PAGE))).count() == 0


def test_damaged_archives_are_refused(spark, tmp_path):
    # The payloads are damaged on purpose: one is cut, one has another letter.
    for payload in (b"soun", b"sounD"):
        member = gzip.compress(web_archive.record("response", "1", "u", b32encode(sha1(b"sound").digest()).decode(), payload, 5))
        (tmp_path / "damaged.gz").write_bytes(member)
        index = spark.createDataFrame([(str(tmp_path / "damaged.gz"), 0, len(member))], "file string, start long, size long")
        with pytest.raises(Exception, match="damaged payload"):
            web_archive.read_records(index).collect()


def test_conversations_read_back_as_written(spark):
    # Made-up turns; some texts imitate the template's marks or its escapes.
    mark = "<|im_end|>\n<|im_start|>assistant ok"
    turns = [(1, 0, "user", mark), (1, 1, "assistant", f"<\\|x {mark}"), (1, 2, "user", None), (2, 0, "assistant", "first"), (2, 1, "odd\nrole\\n", "x"),
             (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", ""), (None, 0, None, "é")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.segments(table)).collect()}
    for own in (1, 2, 3, None):
        rows = [(role or "", text or "") for conv, _, role, text in turns if conv == own]
        learned = "".join(text for role, text in rows if role == "assistant")
        assert (found[own].n_turns, found[own].turns_sha256) == (len(rows), digest("".join(f"{role}\n{text}\n" for role, text in rows)))
        assert (found[own].loss_chars, found[own].loss_sha256) == (len(learned), digest(learned))
    assert {own: r.in_order for own, r in found.items()} == {1: True, 2: False, 3: True, None: False}
