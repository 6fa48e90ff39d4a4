"""Rules, classifiers and page extraction: definitions by brute force, and accuracy on documents held out."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm import extraction, language, quality_model, quality_rules, queries, toxicity


def test_text_statistics_by_their_definition(spark):
    def slow(text: str) -> tuple:
        words = text.encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) for k in range(8) if windows[tuple(words[i : i + 8])] > 1}
        lines = [x for x in text.split("\n") if x.encode().strip()]
        return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)

    texts = ["", " \n", "Ä é z #|<", "a\na\n\na \na", "a b c d e f g h i " * 3 + "end", "x " * 500, "1 2 3 4 5 6 7 8 0 1 2 3 4 5 6 7 8"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.text_statistics().alias("c")).collect()
    for r in rows:
        assert (r.c.n_words, r.c.word_chars, r.c.n_symbols, r.c.n_dup_lines, r.c.n_repeat_words) == slow(r.text), r.text


def test_rules_on_odd_documents(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(30, None)], "doc_id long, quality int")
    out = quality_rules.apply_rules(documents, quality_rules.learn_rules(documents, labels))
    assert out.count() == documents.count() and out.where("kept AND base_failed").isEmpty()
    assert quality_rules.learn_rules(documents, labels.limit(0)) == []


def test_learnt_models_on_held_out_documents(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    rules = queries.quality_verdicts(spark, sf001).join(labels, "doc_id").where("NOT base_failed")
    assert rules.where("kept != (quality = 1)").count() <= 0.02 * rules.count()
    for scored, right in (
        (queries.document_quality(spark, sf001).join(labels, "doc_id"), "predicted = quality"),
        (queries.document_languages(spark, sf001).join(documents, "doc_id"), "lang_pred = lang"),
    ):
        unseen = scored.where("held_out")
        assert unseen.where(right).count() >= 0.95 * unseen.count() > 0


def test_models_on_odd_documents(spark, documents):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0), None) for i in range(40)], "doc_id long, quality int, rude int, worse int")
    scores = documents.select(quality_model.quality(quality_model.train(documents, labels)).alias("p"))
    assert scores.where("p BETWEEN 0 AND 1").count() == documents.count()
    model = language.train(documents.withColumn("lang", F.lit("en")))
    found = documents.select("text", language.predict(model).alias("l")).select("text", "l.*").collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert language.train(documents.limit(0).withColumn("lang", F.lit("en"))).languages == []
    chain = toxicity.train(documents, labels, ["rude", "worse"])
    assert documents.select(toxicity.toxicity(chain).alias("p")).where("p.rude BETWEEN 0 AND 1").count() == documents.count()
    empty = toxicity.train(documents, labels.limit(0), ["rude"])
    assert documents.select(toxicity.toxicity(empty).alias("p")).count() == documents.count()


def test_a_chain_finds_rude_words(spark):
    # Made-up texts: "blockhead" stands for a rude word.
    rows = [(i, f"some text number {i} about {i % 7} things" + (" you blockhead" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rude int")
    chain = toxicity.train(frame.where("doc_id < 300"), frame.select("doc_id", "rude", F.col("rude").alias("any")), ["rude", "any"])
    scored = frame.where("doc_id >= 300").select("rude", toxicity.toxicity(chain).alias("p"))
    assert scored.where("(p.any >= 0.5) != (rude = 1)").isEmpty()


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li>Menu</ul></nav><div class="cookie-notice">Cookies</div><div class="post post-%d"><h1>Title &amp; more</h1>
<p>First  line<br>goes on <b>here</b>.<p>Second one, long enough to count.<script>var a="<p>no</p>"</script>
<div class="ad">Buy</div><ul><li>a<li>b</ul><!-- <p>hidden</p> --></div>
<section id="comments"><p>A reader's very long comment that is longer than all of the article taken together, and on it goes and goes.</p></section>
<aside>Side</aside><form><p>Mail</p></form><footer>&copy; foot</footer></body></html>"""


def test_main_text(spark):
    rows = [(i, f"https://host.example/{i}", PAGE % i) for i in range(5)]
    rows += [(10, None, None), (11, "https://host.example/x", ""), (12, "no address", "<p>alone"), (13, "https://host.example/y", "plain < text")]
    found = extraction.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in found}
    article = "Title & more\nFirst line goes on here.\nSecond one, long enough to count.\na\nb"
    assert [text[i] for i in range(5)] == [article] * 5
    assert text[10] == text[11] == "" and text[12] == "alone"


def _alone(page: str) -> str:
    return extraction._text(extraction._read(page), None)


def test_an_article_loses_its_adverts_only():
    advert = '<div class="ad">' + "advert " * 500 + "</div>"
    page = f"""<body><ul><li><a href=/a>Some</a><li><a href=/b>links</a></ul><article><h1>Head</h1><p>one <span class="advert">buy</span>two
        <math><mi>x</mi></math>{advert}<h2>Next</h2><ul><li>a<li>b</ul><blockquote>quote</blockquote><p>see <span hidden>no <b>e</b></span>
        <a title="hidden" href="/x">link</a> <span class="ad">never closed</p><p>last <i class=ad><p>x<p>y</i><p>tail</article>"""
    assert _alone(page).split("\n") == ["Head", "one two x", "Next", "a", "b", "quote", "see link", "last", "tail"]


def test_a_short_heading_of_a_very_long_article_stays():
    page = "<body><article><h1>H</h1><div>" + "<p>many words here</p>" * 20_000 + "</div></article><footer>f</footer></body>"
    assert _alone(page).startswith("H\nmany words here\n") and _alone(page).count("\n") == 20_000


def test_unclosed_elements_take_little_memory():
    tracemalloc.start()
    assert _alone("<div class=a>" * 20_000 + "<b>deep</b>" + "</p>" * 20_000) == "deep"
    assert tracemalloc.get_traced_memory()[1] < 30_000_000
    tracemalloc.stop()


def test_pages_on_odd_tables(spark):
    schema = "page_id long, url string, html string, text string, _host string, _path int"
    assert extraction.main_text(spark.createDataFrame([], schema)).isEmpty()
    row = (1, "http://a.example/", "<p>x", "other", "h", 3)
    assert [tuple(r) for r in extraction.main_text(spark.createDataFrame([row, row, (None,) * 6], schema)).orderBy("page_id").collect()] == [
        (None, None, ""), (1, "http://a.example/", "x"), (1, "http://a.example/", "x")
    ]


def test_words_are_read_whole_and_texts_apart():
    """Long words with one beginning differ, and a text's numbers don't depend on its neighbours."""
    from ledgerlake.llm.language import _grams
    from ledgerlake.llm.tokens import runs

    texts = [b"understanding understandable", "Страна страница".encode(), b"un", b""]
    hashes, owner, lengths, _ = runs(texts)
    assert len(set(hashes.tolist())) == 5 and owner.tolist() == [0, 0, 1, 1, 2] and lengths[0] == 13
    for i in range(3):
        assert runs([b"abc", texts[i]])[0][1:].tolist() == runs([texts[i]])[0].tolist() == hashes[owner == i].tolist()
    alone = _grams(["un"])[0][:, :2]
    for before in ("Gesicht", "a", "s u"):
        grams, starts, _ = _grams([before, "un"])
        assert (grams[:, starts[1] : starts[1] + 2] == alone).all()
