import gzip
import glob
import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from docpulse.llm.main_text import extract_main_text, parse, trained_extractor, training_page
from docpulse.llm.web_archive import archive_pages, export_warc, header_field, read_records, restore_records

PAGE = "page_id long, url string, html string"
# Made up for the test.
SITE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body>
<div id="header"><a href=/>Site</a></div><div class="menu"><ul><li><a href=a>A</a><li><a href=b>B</a></ul></div>
<div class="content"><h1>Fish &amp; chips</h1><p>First  part,<br>with some words and more words to read.<p>Second
<b>part</b>, also with <!-- no --> words to read.</p><div class="cookie-notice">We use cookies</div>
<script>var x = "</p>no";</script><form><p>Subscribe now</p><input></form></div>
<div class="sidebar"><p>Other stories you may like</p></div>
<div id="comments"><p>What a wonderful article, thanks for sharing it with all of us here.</p></div>
<div class=footer>&copy; 2020</div></body></html>"""


def test_main_text_leaves_out_what_is_around_the_article(spark):
    rows = [(1, "u", SITE), (2, None, None), (3, "u", ""), (1, "u", SITE), (4, "u", "<article><p>Cut off in the mid")]
    pages = spark.createDataFrame(rows, PAGE).selectExpr("*", "1 text")
    got = [tuple(r) for r in extract_main_text(pages).collect()]
    text = ("Fish & chips\n\nFirst part, with some words and more words to read.\n\n"
            "Second part, also with words to read.")
    assert got[0] == got[3] == (1, "u", text, len(text))
    assert got[1] == (2, None, "", 0) and got[2] == (3, "u", "", 0)
    assert got[4][2] == "Cut off in the mid"
    assert extract_main_text(pages.limit(0)).collect() == []


def test_a_missing_end_tag_does_not_end_the_text():
    whole = trained_extractor()([SITE])[0]
    for name in ("button", "select", "object", "svg", "canvas", "audio", "video", "noscript", "template"):
        # Without an end tag, with one, and with one that belongs to a later element.
        for extra, later in ((f"<{name}>No", ""), (f"<{name}><p>No</p></{name}>", ""), (f"<{name}>No", f"<{name}>No</{name}>")):
            page = SITE.replace("<p>First", f"{extra}<p>First").replace("<script>", f"{later}<script>")
            assert trained_extractor()([page])[0] == whole, (extra, later)
        texts = [text for _, text in parse(f"<div><center>a <{name}>No</center>b</div><p>c <{name}>No</{name}> d</p>")[1]]
        assert texts == ["a", "b", "c d"]
    assert parse("<p>a<script>No<p>No")[1] == [(1, "a")]


def test_formulas_are_text():
    formula = "<math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>20</mn></mfrac><annotation>x</annotation></math>"
    assert [text for _, text in parse(f"<p>So {formula}, and <math>y</math>.</p>")[1]] == ["So x=1 20 x , and y."]


# Made up for the test: what may stand between two paragraphs of an article, and what stands beside one.
BETWEEN = [
    "<ul><li><a href=a>First report on fish</a></li><li><a href=b>Second report</a></li><li><a href=c>Third one</a></li></ul>",
    "<ul><li><a href=a>The report</a>, published in May</li><li><a href=b>The other</a>, published in June</li></ul>",
    "<p><a href=a>Read the full report of the committee on fish</a></p>",
    "<table><tr><td><a href=a>One</a></td><td><a href=b>Two</a></td></tr><tr><td><a href=c>Three</a></td></tr></table>",
    '<div class="section-header"><h2>The second part</h2></div>',
    '<div class="message"><p>He wrote that all was well.</p></div>',
    '<aside class="infobox"><p>Born 1920 in Ulm</p><p>Died 1980</p></aside>',
]
BESIDE = [
    '<div class="seitenleiste"><h3>Mehr</h3><p>Andere Artikel, die Sie lesen können</p></div>',
    '<div id="kommentare"><p>Was für ein guter Artikel, vielen Dank.</p><p>Das finde ich auch.</p></div>',
    '<div id="zqxkommt"><p>What a wonderful article, thanks.</p><p>Yes.</p></div>',
    '<div class="related"><ul><li><a href=a>Other story of the day</a></li><li><a href=b>Another</a></li></ul></div>',
]


def test_linked_parts_of_an_article_stay_and_other_parts_go():
    first, second = (f"<p>{text * 3}</p>" for text in (
        "An ordinary paragraph of the article with enough words in it to be read, and a few more. ",
        "The second paragraph follows what stands between the two and says something else, too. "))
    for between, beside in [(x, "") for x in BETWEEN] + [("", x) for x in BESIDE]:
        article = f"<h1>Title of it</h1>{first}{between}{second}"
        page = (f"<html><body><nav><ul><li><a href=/>Home</a></li><li><a href=n>News</a></li></ul></nav>"
                f"<article>{article}</article>{beside}<footer>&copy; 2020 Me</footer></body></html>")
        assert trained_extractor()([page])[0] == "\n\n".join(text for _, text in parse(article)[1]), between + beside


def test_end_tags_without_a_start_and_deep_pages_take_linear_time():
    begin = time.process_time()
    assert parse("<div>" * 20_000 + "</x>" * 200_000 + "end")[1] == [(20_000, "end")]
    assert parse("<li><b>x" + "<x>" * 50_000 + "<li>" * 50_000)[1] == [(1, "x")]
    assert time.process_time() - begin < 20


def test_main_text_of_layouts_not_trained_on():
    random, right = np.random.default_rng(99), 0
    for _ in range(150):
        page = training_page(random)
        right += trained_extractor()([page])[0] == "\n\n".join(t for _, t in parse(page)[1] if t[0] == "+")
    assert right >= 140


def test_archive_restores_every_record_and_stores_payloads_once(spark, scratch):
    long, other = "ä" * 60, "x" * 100
    rows = [(5, "http://a/", long), (3, "http://b/ c", long), (4, None, other), (6, "u", "short"), (7, "u", "short"),
            (8, "u", None), (9, "u", "a\r\n\r\nb" * 20), (None, "u", long)]
    archive_pages(spark.createDataFrame(rows, PAGE).selectExpr("*", "1 digest"), scratch, "2024-01-01T00:00:00Z")
    assert spark.read.parquet(f"{scratch}/payloads").count() == 5
    records = restore_records(spark, scratch).select(
        "*", header_field("WARC-Type").alias("type"), header_field("WARC-Refers-To").alias("refers")).collect()
    assert {r.page_id: bytes(r.payload) for r in records} == {i: (h or "").encode() for i, _, h in rows}
    assert {r.page_id: r.refers for r in records if r.type == "revisit"} == {5: "<urn:page:3>", None: "<urn:page:3>"}
    only_revisits = F.expr("if(header like '%WARC-Type: revisit%', payload, null)")
    said = read_records(restore_records(spark, scratch).select("record", only_revisits.alias("payload"))).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in said} == {
        (i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in rows}
    assert {r.page_id: r.refers_to for r in said if r.record_type == "revisit"} == {5: 3, None: 3}

    export_warc(spark, scratch, f"{scratch}/warc")
    content, found = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*")), 0
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        payload = content[:size].split(b"\r\n\r\n", 1)[1]
        if fields[b"WARC-Type"] == b"response":
            assert b"sha256:" + hashlib.sha256(payload).hexdigest().encode() == fields[b"WARC-Payload-Digest"]
        assert content[size:size + 4] == b"\r\n\r\n"
        content, found = content[size + 4:], found + 1
    assert found == len(rows)
