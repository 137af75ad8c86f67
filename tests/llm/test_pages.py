"""Page text, WARC archives, URL templates and vector search."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from snowcart.llm.html_text import main_text
from snowcart.llm.topk import exact_top_k
from snowcart.llm.url_templates import Rule, filter_urls
from snowcart.llm.warc import page_payloads, read_archives, write_archives
from snowcart.session import new_run_dir

RULES = [Rule("allow", "com", "/"), Rule("block", "shop.com", "/en/"), Rule("block", "net", "/es/")]

PROSE = "This is the story of a house that was built by the river, and of the people who lived in it for a long time."


def test_article_is_cut_out_of_its_page():
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body>
    <header><h1>Site of all</h1><p>{PROSE}</p></header><div class="cookie-notice"><p>{PROSE}</p></div>
    <ul><li><a href=/a>One</a><li><a href="/b>c">Two</a></ul>
    <article><h1>A  house</h1><p>{PROSE}<p>Caf&eacute;&nbsp;&amp; more<br>here</p><script>var x = "</p>";</script>
    <!-- <p>no</p> --><form><p>{PROSE}</p></form><p>Short end.</p>
    <section id="comments"><p>{PROSE}</p></section></article>
    <aside><p>{PROSE}</p></aside><footer>All rights</footer></body></html>"""
    assert main_text(page) == f"A house\n{PROSE}\nCafé & more here\nShort end."


@pytest.mark.parametrize("page", [None, "", "<p>", "<script>never closed", "<!-- open", "<nav>menu</nav>"])
def test_pages_without_text_are_empty(page):
    assert main_text(page) == ""


@pytest.mark.parametrize(
    "start",
    [
        "<head><meta charset=utf-8><title>T</title><body>",
        "<html><head><title>T</title><link rel=icon href=i><script>1</script>",
        "<head><title>T</title></head><svg/>",
        "<body><svg class='a>b' /><math />",
        "<body><svg><path d='M0'/><text>drawn</text></svg>",
    ],
)
def test_text_after_an_open_head_or_an_empty_drawing_is_kept(start):
    assert main_text(f"{start}<p>{PROSE}</p><p>{PROSE}</p>") == f"{PROSE}\n{PROSE}"


def test_very_long_and_broken_pages_are_read_whole():
    assert main_text("<article>" + f"<p>{PROSE}" * 20_000).count("\n") == 19_999
    assert len(main_text("<div>" * 5000 + PROSE)) == len(PROSE)


def test_pages_survive_the_archive(spark):
    same, long = "<p>" + "same é " * 40, "<p>" + "日本語 WARC/1.1\r\n\r\n" * 30_000
    pages = [(5, "http://a/ b", same), (3, None, same), (9, "http://c", same), (1, "http://d", "short"), (2, "http://e", "short")]
    pages += [(7, "http://f", long), (8, "http://g", None), (None, "http://h", same), (10, "http://i", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    path = new_run_dir(spark, "archive")
    write_archives(frame, path, "page_id", "url", "html")
    archived = read_archives(spark, path)
    stored = {r.id: bytes(r.payload) for r in archived.where("record_type = 'response' and id is not null").collect()}
    assert stored == {3: same.encode(), 1: b"short", 2: b"short", 7: long.encode(), 8: b"", 10: b""}
    assert {r.id for r in archived.collect() if r.payload is None} == {5, 9}
    found = {r.id: r for r in page_payloads(archived).collect()}
    assert len(found) == len(pages)
    for key, _, html in pages:
        body = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert found[key].refers_to == (3 if key in (5, 9) else None)
    write_archives(frame.limit(0), empty := new_run_dir(spark, "archive"), "page_id", "url", "html")
    assert page_payloads(read_archives(spark, empty)).count() == 0


def test_a_lost_segment_is_an_error(spark):
    folder = new_run_dir(spark, "archive").removeprefix("file:")
    os.makedirs(folder)
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Segment-Number: 1\r\n"
        b"Content-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n"
    )
    with gzip.open(os.path.join(folder, "a.warc.gz"), "wb") as out:
        out.write(record)
    with pytest.raises(Exception, match="segments are missing"):
        read_archives(spark, folder).collect()


def test_archives_compressed_by_record_are_read(spark):
    folder = new_run_dir(spark, "archive").removeprefix("file:")
    os.makedirs(folder)
    body = os.urandom(3000).hex().encode()
    record = "WARC/1.0\r\nWARC-Type:{}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: {}\r\n\r\n"
    with open(os.path.join(folder, "a.warc.gz"), "wb") as out:
        for n in range(3000):
            block = b"HTTP/1.1 200 OK\r\n\r\n%d " % n + body
            kind = ("warcinfo", "request", "response")[n % 3]
            out.write(gzip.compress(record.format(kind, n, len(block)).encode() + block + b"\r\n\r\n", 1))
            out.write(b"\0" * (n % 2))
    found = read_archives(spark, folder).select("record_type", "payload").collect()
    assert {r.record_type for r in found} == {"response"}
    assert sorted(bytes(r.payload) for r in found) == sorted(b"%d " % n + body for n in range(2, 3000, 3))


def test_rules_decide_before_templates(spark):
    urls = [
        ("http://www.Shop.com/en/1?x#y", "www.shop.com", "/en/1", "shop.com/en/", "block"),
        ("https://shop.com/de/1", "shop.com", "/de/1", "com/", "allow"),
        ("http://myshop.com/en/1", "myshop.com", "/en/1", "com/", "allow"),
        ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://a.org?q=://b", "a.org", "", None, "allow"),
        ("nothing", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(u[0], i) for i, u in enumerate(urls)], "url string, host int")
    rows = [r.url_filter for r in filter_urls(pages, "url", RULES).orderBy("host").collect()]
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [u[1:] for u in urls]
    assert filter_urls(pages.limit(0), "url", RULES).count() == 0


def test_a_template_of_blocked_urls_is_rejected(spark):
    # Numbered pages are one template, whose labelled members are blocked; named pages are another.
    rules = [Rule("block", "a.org", f"/p/{n}") for n in range(1, 9)] + [Rule("allow", "a.org", "/news")]
    urls = [f"http://a.org/p/{n}00" for n in range(1, 10)] + ["http://a.org/news", "http://b.org/p/900"]
    out = {r.url: r.url_filter for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), "url", rules).collect()}
    assert out["http://a.org/p/900"].rule is None and out["http://a.org/p/900"].verdict == "block"
    assert out["http://a.org/news"].verdict == out["http://b.org/p/900"].verdict == "allow"


def test_a_template_without_labels_is_judged_by_its_siblings(spark):
    rules = [Rule("block", "a.org", "/es/"), Rule("block", "a.org", "/fr/"), Rule("block", "b.org", "/es/")]
    rules += [Rule("allow", "b.org", "/fr/"), Rule("allow", "c.org", "/")]
    urls = [f"http://{host}.org/{lang}/{n}" for host in "abcd" for lang in ("es", "fr", "de") for n in range(100, 140)]
    urls += ["http://a.org/about", "http://e.org/es/1"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    out = {r.url: r.url_filter for r in filter_urls(pages, "url", rules).collect()}
    german = {host: out[f"http://{host}.org/de/100"] for host in "abd"}
    assert {host: (found.rule, found.verdict) for host, found in german.items()} == {
        "a": (None, "block"), "b": (None, "allow"), "d": (None, "allow")
    }
    # Another kind of page and a host of which nothing is known are allowed.
    assert out["http://a.org/about"].verdict == out["http://e.org/es/1"].verdict == "allow"


def test_top_k_matches_scoring_everything(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (300, 10))
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None] * 5), (None, [9] * 10), (902, [1])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<int>")
    got = exact_top_k(frame, "vec_id", F.col("v"), F.col("vec_id") % 20 == 0, dims=10, k=7).collect()
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(vectors[q] @ vectors[c]), c) for c in range(300) if c != q)[:7]
        expected += [(q, rank, c, -s) for rank, (s, c) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == expected
    few = exact_top_k(frame.limit(3), "vec_id", F.col("v"), F.col("vec_id") == 0, dims=10, k=7)
    assert few.count() == 2
    assert exact_top_k(frame.limit(0), "vec_id", F.col("v"), F.col("vec_id") == 0, dims=10).count() == 0
