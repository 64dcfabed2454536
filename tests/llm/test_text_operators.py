"""Operators on single texts: quality, language, byte-level BPE, piecewise hashing, pages and archives."""

from __future__ import annotations

import hashlib
import io
import itertools
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from nimbus.llm import bpe, html, jobs, language, piecewise, quality, warc


def test_quality_scores_held_out_documents(spark, sf001):
    scores = jobs.score_quality(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.9
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_quality_sees_every_part_of_a_long_text():
    good, bad = ["a quiet line of words " * 5] * 40, ["wor%%% lin*** qui### " * 5] * 40
    network = quality.train(good + bad, [1] * 40 + [0] * 40)
    filler = "a quiet line of words " * 60_000
    clean, early, late = network.score([filler, bad[0] + filler, filler + bad[0]])
    assert clean > 0.5 and early < clean and late < clean
    assert all(0 <= s <= 1 for s in network.score(["", None, "x"]))
    assert quality.train([], []).score(["x"])[0] == pytest.approx(0.5)


def test_best_path_is_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 6, 4)
        scores = rng.normal(0, 3, (lengths.sum(), 3))
        path, start = language.best_path(scores, np.repeat(np.arange(4), lengths), 2.0), 0
        for n in lengths:
            worth = lambda p: sum(scores[start + i, x] for i, x in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
            assert worth(path[start : start + n]) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=n))))
            start += n


def test_languages_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, sf001).where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_a_letter_that_grows_in_lower_case_leaves_the_others_lowered():
    capitals, small = (language.words_of([t]) for t in ("HELLO WORLD İ ÀB", "hello world İ àb"))
    assert capitals.trigrams.tolist() == small.trigrams.tolist() and capitals.first.tolist() == small.first.tolist()


def test_language_spans_and_texts_without_letters(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat sat on the mat with that hat", "en"), ("кот сидел на окне и смотрел", "ru"), ("le chat est sur la table avec une", "fr")] * 5)]
    model = language.fit(spark.createDataFrame(rows, "id long, text string, lang string"), "text", "lang", "id")
    mixed = "that cat sat on the mat, кот смотрел на окне"
    assert [s[2] for s in model.spans([mixed])[0]] == ["en", "ru"]
    assert [mixed[a:b] for a, b, _, _ in model.spans([mixed])[0]] == ["that cat sat on the mat", "кот смотрел на окне"]
    found = spark.createDataFrame([("12 !",), ("",), (None,)], "text string").select(language.language_column(model, "text").alias("x")).collect()
    assert [(r["x"]["lang"], r["x"]["score"], r["x"]["spans"]) for r in found] == [("und", 0.0, [])] * 3
    empty = language.fit(spark.createDataFrame([], "id long, text string, lang string"), "text", "lang", "id")
    assert empty.spans(["the cat"]) == [[]]


@pytest.fixture(scope="module")
def coders(spark):
    ranks = bpe.read_ranks(spark, jobs.default_vocabulary())
    return bpe.ByteBPE(ranks), tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bpe_ids_equal_those_of_the_ranks(coders):
    own, other = coders
    rng = random.Random(3)
    letters = "abethinr 's'll  \n\t\r\x85\xa0　é!?.,-0123日本\U0001f600́\x1c​"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    texts += ["a" * 300, " " * 300, "<|endoftext|>", "word " * 2000, "", *(f"a{chr(c)}b {chr(c)}1" for c in range(0x20, 0x3100))]
    assert [i.tolist() for i in own.encode(texts)] == [other.encode_ordinary(t) for t in texts]
    assert all(own.decode(i.tolist()) == t.encode() for i, t in zip(own.encode(texts), texts))


def test_bpe_offsets_and_split_characters(coders, spark):
    own = coders[0]
    text = "né 日本\U0001f600!"
    ids = own.encode([text])[0].tolist()
    spans = own.offsets(text, ids)
    assert spans[0][0] == 0 and spans[-1][1] == len(text) and all(a <= c for (a, _), (c, _) in zip(spans, spans[1:]))
    assert own.decode_text(ids) == text and "�" in own.decode_text(own.encode(["\U0001f600"])[0].tolist()[:1])
    rows = spark.createDataFrame([(None,), ("",), ("ab c",)], "text string").select(own.encode_column("text").alias("ids"))
    assert [bytes(r[0]) for r in rows.select(own.decode_column("ids")).collect()] == [b"", b"", b"ab c"]
    texts = spark.createDataFrame([(None,), ("",), (text,)], "text string").select(own.round_trip_column("text").alias("c"))
    assert [(r["ids"], bytes(r["decoded"])) for r in texts.select("c.*").collect()] == [([], b""), ([], b""), (ids, text.encode())]


def test_piecewise_likeness():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    text, other = " ".join(words[:1500]), " ".join(words[1500:])
    likeness = lambda a, b: piecewise.likeness(piecewise.fingerprint(a), piecewise.fingerprint(b))
    assert likeness(text, text) == 1 and likeness(text, other) < 0.2
    assert likeness(text, "new start " + text) > 0.9 and likeness(text, text[:3000] + "xx" + text[3000:]) > 0.9
    assert likeness("same " * 500, "same " * 400 + other[:500]) > 0.4
    assert piecewise.fingerprint(None) == piecewise.fingerprint("") == "0::" and likeness("", "a") == 0


def test_page_text_without_furniture():
    page = """<html><head><title>t</title></head><body><nav>menu</nav><div class="sidebar">side</div><article><h1>A &amp; B</h1>
    <p>one <b>two<br>three<p>four\n five<script>var a = "</p>";</script><form>send</form></p><div id='comments'>me too</div></article><footer>f</footer>"""
    assert html.main_text(html.parse(page)) == "A & B\n\none two three\n\nfour five"
    assert html.main_text(html.parse("<p>a<ul><li>b<li>c</ul>d")) == "a\n\nb\n\nc\n\nd"
    assert html.main_text(html.parse(None)) == html.main_text(html.parse("<!-- only")) == ""
    for broken in ('<a title="' * 50_000, "<" * 50_000, "<div>" * 50_000, "</b>" * 50_000, "<!-" * 50_000):
        html.main_text(html.parse(broken))


def test_head_without_end_tag_ends_where_the_content_begins():
    head = '<html><head><meta charset="utf-8"><title>t</title><link rel="icon" href="i"><script>var a;</script>\n'
    for content in ("<body><article><p>story</article>", "<body>story", "<article><p>story</article>", "<p>story", "story"):
        assert html.main_text(html.parse(head + content)) == "story"


def test_names_and_forms_do_not_remove_the_article():
    text = lambda page: html.main_text(html.parse(page))
    story = "<p>A story that is told at some length.</p>"
    said = "A story that is told at some length."
    for start, end in (
        ('<div class="content has-sidebar">', "</div>"),
        ('<article class="post comments-open">', "</article>"),
        ('<form id="page"><div class="menu">Home</div><div>', "</div></form>"),
        ('<form><div class="widget"><article>', "</article></div></form>"),
        ('<div class="social"><main>', "</main></div>"),
        ('<div data-id="ad" title="class=ad">', "</div>"),
    ):
        assert text(f"<body><nav>menu</nav>{start}{story}{end}<footer>foot</footer>") == said
    parts = '<h2 id="related-work">Related</h2><h2 id="search">Search</h2><section id="social">Social</section>'
    assert text(f"<article>{story}{parts}</article>") == f"{said}\n\nRelated\n\nSearch\n\nSocial"
    # A made-up comment, longer than the story.
    comments = f'<div id="comments"><article>{"I think so too. " * 9}</article><form>Reply</form></div>'
    assert text(f"<div>{story}</div>{comments}<form>Search</form>") == said


def test_site_template_is_removed_but_repeated_articles_stay(spark):
    made = lambda i, story: f"<div><span>Example Site</span> since 1999</div><div><p>{story}</p></div>"
    rows = [(i, "http://a.example/x", made(i, f"A story of its own, number {i}, told at some length.")) for i in range(6)]
    rows += [(10 + i, "http://b.example/x", made(i, "One story that this site has on every page it has.")) for i in range(6)]
    pages = spark.createDataFrame(rows + [(99, None, None)], "text_id long, url string, html string")
    text = {r["text_id"]: r["text"] for r in html.extract_main_text(pages, "url", "html").collect()}
    assert text[3] == "A story of its own, number 3, told at some length." and text[99] == ""
    assert text[12].endswith("One story that this site has on every page it has.")
    joined = {r["text_id"]: r["text"] for r in html.extract_main_text(pages, "url", "html", broadcast_rows=0).collect()}
    assert joined == text and html.extract_main_text(pages.limit(0), "url", "html").count() == 0


def test_site_parts_in_plain_elements_with_varying_entries_go(spark):
    """A site that names none of its parts: menus with other entries, sources and dates on each page."""
    links = lambda words: "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in words)

    def page(i):
        entries = [f"entry{i * j % 17}" for j in range(1, 5 + i % 3)]
        sub_menu = f"<li><a href='/s'>More</a><ul>{links(entries[:2])}</ul></li>" if i % 2 else ""
        sources = links([f"source{i}{c}" for c in "abcd"])
        return f"""<div class="q1"><span>Example Site</span> page {i}</div><div class="q2"><ul>{links(entries)}{sub_menu}</ul></div>
        <div class="q3"><h1><a href="/{i}">Title {i}</a></h1><p>A story of its own, number {i}, told at some length.</p><p>It ends here, after {i} days.</p><ul>{sources}</ul></div>
        <div class="q4">See also {"".join(f"<a href='/{e}'>the page on {e}</a> " for e in entries)}</div><div class="q5">&copy; {1990 + i} Example Site</div>"""

    pages = spark.createDataFrame([(i, "http://a.example/x", page(i)) for i in range(12)], "text_id long, url string, html string")
    for r in html.extract_main_text(pages, "url", "html").collect():
        i = r["text_id"]
        story = [f"Title {i}", f"A story of its own, number {i}, told at some length.", f"It ends here, after {i} days."]
        assert r["text"].split("\n\n") == story + [f"source{i}{c}" for c in "abcd"]


def test_headers_of_the_site_go_and_those_of_the_article_stay():
    text = lambda page: html.main_text(html.parse(page))
    story = "<p>A story that is told at some length.</p>"
    said = "A story that is told at some length."
    for part in ("<header>Site</header>", '<div class="site-header">Site</div>', '<div id="header">Site</div>', '<div class="alert">Site</div>', '<p class="site-footer__inner">Site</p>'):
        assert text(f"{part}<div>{story}</div>") == said
    for around in ("article", "section"):
        assert text(f'<{around}><header><h1>Title</h1></header><div class="header">By me</div>{story}</{around}>') == f"Title\n\nBy me\n\n{said}"


def test_marked_teasers_do_not_replace_the_story():
    teasers = "<article><h2>Next</h2></article><article><h2>More</h2></article>"
    story = "A story that is told at some length in a plain element."
    assert html.main_text(html.parse(f"<div>{story}</div>{teasers}<div>The end.</div>")) == f"{story}\n\nNext\n\nMore\n\nThe end."
    links = "<div>" + "<a href='/'>Another page</a> " * 9 + "</div>"
    assert html.main_text(html.parse(f"{links}<article>{story}</article><div>The end.</div>")) == story


def test_copies_of_an_article_with_changing_parts_are_one_article():
    page = lambda i, story: html.parse(
        f"""<div>Example Site</div><article><p>Day {i}</p><div class="ad">{"Buy this. " * i}</div><div class="body">{story}</div>
        <div id="comments"><p>{"I think so too. " * i}</p></div></article>"""
    )  # made-up adverts and comments
    for story in ("<p>One story for every page.</p>", "One story<br>for every page.", "<p>One</p><p>story</p><p>for every</p><p>page</p>"):
        assert len({html.main_content(page(i, story)) for i in range(9)}) == 1
    assert len({html.main_content(page(1, f"<p>Story {i}, told at some length.</p>")) for i in range(9)}) == 9


def test_archives_return_every_payload(spark, scratch):
    texts = ["", None, "x", "é" * 9000, "WARC/1.1\r\n\r\nnot a record\r\n\r\n", "x", "0\r\n\r\n" * 3000, "é" * 9000]
    pages = spark.createDataFrame(list(enumerate(texts)), "id long, html string")
    rows = warc.with_revisits(pages, "id", "html").select(F.col("id").cast("string").alias("record_id"), F.lit("http://a.example/b c").alias("url"), F.col("html").alias("payload"), F.col("refers_to").cast("string").alias("refers_to"))
    warc.write_archives(rows, f"{scratch}/archive", segment_bytes=1000, file_records=7)
    back = {int(r["record_id"]): r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert {i: r["refers_to"] for i, r in back.items() if r["type"] == "revisit"} == {1: "0", 5: "2", 7: "3"}
    assert all(r["payload_bytes"] == len((texts[i] or "").encode()) for i, r in back.items()) and len(back) == len(texts)
    assert all(bytes(r["payload"]).decode() == texts[i] for i, r in back.items() if r["type"] == "response")


def test_a_very_long_payload_and_plain_archives(spark, scratch):
    rows = spark.range(3).selectExpr("cast(id as string) as record_id", "'http://a.example/' as url", "repeat('0123456789', if(id = 1, 3000000, 1)) as payload", "cast(null as string) as refers_to")
    warc.write_archives(rows, f"{scratch}/plain", compression="none")
    found = warc.read_archives(spark, f"{scratch}/plain").selectExpr("record_id", "payload_bytes", "sha2(payload, 256) as sha").collect()
    assert {(r["record_id"], r["payload_bytes"], r["sha"]) for r in found} == {(str(i), 10 * n, hashlib.sha256(b"0123456789" * n).hexdigest()) for i, n in ((0, 1), (1, 3_000_000), (2, 1))}


def test_archives_are_read_record_by_record():
    whole = b"".join(r + warc.END.encode() for i in range(3) for r in warc.records(str(i), None, b"x" * 100, None, "2026-01-01T00:00:00Z"))
    archive = io.BytesIO(whole)
    records = warc.parse(archive)
    assert next(records)["record_id"] == "0" and archive.tell() < len(whole) / 2
    assert [r["record_id"] for r in records] == ["1", "2"]
    for cut in (len(whole) - 20, len(whole) - 200):
        with pytest.raises(ValueError, match="cut off"):
            list(warc.parse(io.BytesIO(whole[:cut])))
    with pytest.raises(ValueError, match="no record"):
        list(warc.parse(io.BytesIO(b"text")))


def test_chunked_framing_with_extensions_and_cut_offs():
    assert warc.unchunked(b"3;note=x\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab")
