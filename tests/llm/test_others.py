"""Language model scores, vector search, main text, URL rules and fixity against small worked cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F
from tillwright.llm.fixity import corrupt_records, record_digests, warc_records
from tillwright.llm.language_model import MASS, scored_texts
from tillwright.llm.main_text import main_text, with_main_text
from tillwright.llm.top_k import nearest, whole_vectors
from tillwright.llm.url_filter import EXAMPLE_RULES, judged


def test_scores_match_the_formula(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices("aa Bb cc dd ee ff".split(), k=rng.randint(1, 12))), i % 3 != 0) for i in range(40)]
    rows += [(50, None, True), (51, "new words", False), (51, "new words", False)]
    token = {i: [*(t or "").lower().split(), "\n"] for i, t, _ in rows}
    one = Counter(w for i, _, trained in rows if trained for w in token[i])
    two = Counter(p for i, _, trained in rows if trained for p in zip(token[i], token[i][1:]))
    total = sum(one.values())
    root = lambda w: (one[w] + 0.5) / (total + 0.5 * (len(one) + 1))
    arc = lambda a, w: (two[a, w] + MASS * root(w)) / (one[a] + MASS)
    out = scored_texts(spark.createDataFrame(rows, "doc_id bigint, text string, trained boolean")).collect()
    assert len(out) == len(rows)
    for r in out:
        words = token[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(one[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10(root(w)) for w in words), rel_tol=1e-9)
        expected = math.log10(root(words[0])) + sum(math.log10(arc(a, w)) for a, w in zip(words, words[1:]))
        assert math.isclose(r.score, expected, rel_tol=1e-9)


def test_no_texts_to_score(spark):
    assert scored_texts(spark.createDataFrame([], "doc_id bigint, text string, trained boolean")).count() == 0


def test_nearest_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)] + [(400, None), (401, [1.0, None]), (402, [float("nan")]), (403, [0.5])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {*range(320), 403} and whole[403] == [128]
    found = nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 403"), 5).collect()
    for q in (0, 50, 100, 150, 200, 250, 300, 403):
        score = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        best = sorted(score, key=lambda i: (-score[i], i))[:5]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(i, score[i]) for i in best]


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies to improve this site for all of our readers.</div>
{open}<h1>A title &amp; more</h1><p>First   paragraph, with <b>bold</b> words and<br>a break in its line.
<p>Second paragraph, which is also long enough to count as text.</p><p>End.</p>{close}
<aside>Other stories that you may want to read when you are done here.</aside>
<section id="comments"><p>I liked this very much and will come back to read it again.</p></section>
<form><p>Leave your address to get our letter every week or so.</p></form><footer>&copy; us</footer></body></html>"""
TEXT = """A title & more

First paragraph, with bold words and a break in its line.

Second paragraph, which is also long enough to count as text.

End."""


@pytest.mark.parametrize("tag", ["article", "main", "div", 'div class="content"'])
def test_main_text_of_a_page(tag):
    assert main_text(PAGE.format(open=f"<{tag}>", close=f"</{tag.split()[0]}>")) == TEXT


def test_marked_inline_elements_leave_the_rest_of_the_line():
    cases = {
        "<p>Opening words <span class='share'>x</span> and the rest</p>": "Opening words and the rest",
        "<p>See <a class='related' href='/'>this</a>, please.</p>": "See , please.",
        "<p>Never closed <span class='ad'>buy<p>The next block": "Never closed\n\nThe next block",
        "<p>Before <span class='ad'><b>buy</b><i>now</i></span>after</p>": "Before after",
        "<p>super<wbr>market and a pic<img src='x'>ture</p>": "supermarket and a picture",
        "<div>one<br>two<div class='ad'>three</div>four</div>": "one two\n\nfour",
    }
    assert {html: main_text(html) for html in cases} == cases
    assert {html: main_text(f"<article>{html}</article>") for html in cases} == cases


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, None, "<nav>menu</nav>"), (4, "u", "plain words"), (5, "u", "<p>cut off in the mid"), (5, "u", "<p>x</p>" * 5000)]
    out = with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.text for r in out] == ["", "", "", "plain words", "cut off in the mid", "\n\n".join("x" * 5000)]
    assert all(r.n_chars == len(r.text) for r in out)


def test_url_rules(spark):
    cases = {
        "http://a.example.org/es/1": ("example.org/es/", "block"),
        "http://EXAMPLE.org/en/17?x=/es/": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://badexample.org/es/": ("org/", "allow"),
        "https://x.com/de/y#z": ("com/de/", "block"),
        "https://x.com/fr/": ("com/fr/", "allow"),
        "https://x.com": (None, "allow"),
        "x.com/de/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id bigint, url string")
    rules = spark.createDataFrame(EXAMPLE_RULES, "host string, path string, verdict string")
    out = judged(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in out] == list(cases.values())
    assert (out[1].host, out[1].path, out[9].host, out[9].path) == ("example.org", "/en/17", "", "")
    assert judged(pages, rules.where("false")).where("verdict = 'allow'").count() == len(cases)


def test_fixity_finds_exactly_the_damage(spark):
    rows = [(i, f"http://x/{i}", "body " * (i % 700)) for i in range(2500)] + [(None, "http://n", None), (7, "http://x/7", "again")]
    records = warc_records(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    # Made-up damage: two records altered in place, and the last record of an archive lost.
    replica = records.withColumn(
        "record", F.when(F.col("place").isin(600, 1400), F.translate("record", "b", "d")).otherwise(F.col("record"))
    ).where("place != 1999")
    found = corrupt_records(record_digests(records), record_digests(replica)).collect()
    assert {(r.archive, r.place, r.problem) for r in found} == {
        ("pages-0.warc", 600, "changed"), ("pages-1.warc", 1400, "changed"), ("pages-1.warc", 1999, "missing")
    }
    assert corrupt_records(record_digests(records), record_digests(records)).count() == 0
    empty = records.where("false")
    assert corrupt_records(record_digests(empty), record_digests(empty)).count() == 0


def test_fixity_finds_damage_that_moves_later_records(spark):
    rows = [("a", i, f"record {i} " * 900) for i in range(60)] + [("a", 30, "repeated place")]
    # Made-up damage in mid-archive: one record lost, one cut short, one added, one of two at a place changed.
    damaged = [(a, i, r[:50] if i == 20 else "REPEATED place" if r == "repeated place" else r) for a, i, r in rows if i != 10]
    damaged.append(("a", 40, "added"))
    schema = "archive string, place bigint, record string"
    primary, replica = (record_digests(spark.createDataFrame(x, schema)) for x in (rows, damaged))
    found = sorted((r.place, r.problem) for r in corrupt_records(primary, replica).collect())
    assert found == [(10, "missing"), (20, "changed"), (30, "changed"), (40, "added")]
