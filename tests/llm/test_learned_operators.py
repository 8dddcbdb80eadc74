"""Trained operators: held-out accuracy, recall against exact search, and odd rows."""

import base64
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidewater.llm.html import PRIOR, content, main_text, minimum_cut, parsed, train_blocks
from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.quality import quality_scores, train_quality
from tidewater.llm.tokens import PATTERN, Encoder, section_tokens
from tidewater.llm.toxicity import is_held_out, toxicity_scores, train_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: 'vile' marks toxic ones, repeated shouting marks bad ones."""
    rng, rows, labels = random.Random(1), [], []
    for i in range(1500):
        words = [rng.choice("abcdefghij") + rng.choice("xyz") * rng.randrange(1, 4) for _ in range(60)]
        toxic, bad = i % 6 == 0, i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = "vile"
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words)))
        if i % 2:
            labels.append((i, int(not bad), int(toxic)))
        elif toxic:
            labels.append((i, None, 1))
    docs = spark.createDataFrame([*rows, (9001, None), (9002, ""), (None, "vile"), (3, "again")], "doc_id BIGINT, text STRING")
    return docs, spark.createDataFrame([*labels, labels[0]], "doc_id BIGINT, quality INT, toxic INT")


def test_toxicity_of_held_out_documents(labelled):
    docs, labels = labelled
    scores = toxicity_scores(docs, train_toxicity(docs, labels))
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    held = scores.where(is_held_out(F.col("doc_id")) & (F.col("doc_id") < 1500) & (F.col("doc_id") != 3)).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 6 == 0) for r in held]) > 0.95


def test_quality_of_held_out_documents(labelled):
    docs, labels = labelled
    model = train_quality(docs, labels, ~is_held_out(F.col("doc_id")))
    scores = quality_scores(docs, model)
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").count() == 0
    held = scores.where(is_held_out(F.col("doc_id")) & (F.col("doc_id") < 1500) & (F.col("doc_id") != 3)).collect()
    assert np.mean([(r["score"] >= 0.3) == (r["doc_id"] % 5 != 0) for r in held]) > 0.95


def test_models_without_labels(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    assert toxicity_scores(docs, train_toxicity(docs, none)).where("score >= 0.5").count() == 0
    assert quality_scores(docs, train_quality(docs, none, F.lit(True))).where("score = 0.5").count() == docs.count()


def test_recall_against_exact_search(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 6000)] + 0.4 * rng.normal(size=(6000, 16))
    vectors[100:400] = vectors[100]  # one very common vector
    odd = [(7000, None), (7001, []), (7002, [0.0] * 16), (7003, [None] * 16), (7004, [float("nan")] * 16), (7050, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd],
                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 6000, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        hits += len(set(np.lexsort((np.arange(6000), -cosine))[:5].tolist()) & set(got[q]))
    assert len(got) == 120 and hits >= 0.9 * 600
    assert got[150] == [100, 101, 102, 103, 104]
    few = table.where("vec_id in (0, 1, 2)")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies.</div><nav><a href="/">Home</a></nav>
<article><h1>Title &amp; more</h1><p>First   para<b>graph</b>.<br><p>Second&nbsp;one.</p><form>Sign up</form>
<div class="ad">Buy now.</div></article><div id="comments"><p>Nice article, thank you.</p></div>
<aside>Links</aside><footer>&copy; us</footer></body>"""


def test_main_text_of_named_parts(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<article><p>Cut off &am", "x")],
                                  "page_id BIGINT, html STRING, text STRING")
    got = {r["page_id"]: r["main_text"] for r in main_text(pages, train_blocks(pages)).collect()}
    assert got == {1: "Title & more\nFirst paragraph.\nSecond one.", 2: "", 3: "", 4: "Cut off &am"}
    assert content(parsed("plain"), PRIOR) in ([], ["plain"])


STORY = """<h1>A title</h1></header><p>The first paragraph has a few sentences. This is one. So is this.</p>
<p>The second paragraph is here as well, with a little more to say. It ends here.</p>"""
MENU = '<nav><a href="/">Home</a></nav>'
REPLIES = '<div id="comments"><h2>Replies</h2><article class="comment-body"><p>I liked it. Thank you.</p></article></div>'


@pytest.mark.parametrize("html", [
    f'<body class="single right-sidebar">{MENU}<article><header>{STORY}</article>{REPLIES}',
    f'<body>{MENU}<div class="content-sidebar-wrap"><main><header class="entry-header">{STORY}</main>{REPLIES}</div>',
    f'<body>{MENU}<div class="has-sidebar"><main><article><header class="header">{STORY}</article>{REPLIES}</main></div>',
    f'<form id="page">{MENU}<div class="with-banner"><article class="post category-social"><header>{STORY}</article></div></form>{REPLIES}',
    f'<div class="right-sidebar">{MENU}<div id="content"><div class="no-ads"><div class="entry"><header class="entry-header">{STORY}'
    f'</div></div></div></div>{REPLIES}',
    f'<div class="post">{MENU}<header class="post-header">{STORY}</div>{REPLIES}',
])
def test_main_text_inside_names_of_the_layout(html):
    text = content(parsed(html), PRIOR)
    assert [t[:10] for t in text] == ["A title", "The first ", "The second"]


@pytest.mark.parametrize("name", ["related-work", "social-impact", "search-algorithm", "menu-price", "share-of-votes"])
def test_subjects_of_the_article_stay(name):
    part = f'<section id="{name}"><h2>A part</h2><p>It has a few sentences, too. They belong to the article.</p></section>'
    text = content(parsed(f'<body>{MENU}<article><header>{STORY}{part}<p hidden>A note that opens on a click. It is long.</p></article>{REPLIES}'), PRIOR)
    assert [t[:6] for t in text] == ["A titl", "The fi", "The se", "A part", "It has", "A note"]


def test_deep_nesting_takes_no_more_than_its_length():
    page = parsed("<div><b>" * 60_000 + "<p>Deep down there is a text. It has two sentences.")
    assert page.texts == ["Deep down there is a text. It has two sentences."]


def test_form_and_neighbours_can_outweigh_a_name():
    lines = "".join(f"<p>This is sentence {i} of the story. Another one follows it.</p>" for i in range(4))
    page = parsed(f'<article>{lines}<p class="notice">One more sentence. It looks like all the others.</p>{lines}</article>')
    assert page.signs.count(-1) == 1
    assert len(content(page, PRIOR * 3)) == 9 and len(content(page, PRIOR * 0)) == 8


def test_formulas_stay_in_their_paragraph():
    formula = ("<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>"
               '<annotation encoding="application/x-tex">E=mc^2</annotation></semantics></math>')
    shown = f'<span class="katex"><span class="katex-mathml">{formula}</span><span class="katex-html">E=mc2</span></span>'
    page = f"<article><p>Energy is {formula} at rest.</p><p>Again {shown} here.</p></article>"
    assert content(parsed(page), PRIOR) == ["Energy is E=mc2 at rest.", "Again E=mc2 here."]


def test_minimum_cut_matches_all_labellings():
    rng = np.random.default_rng(3)
    for _ in range(60):
        gains = rng.normal(size=8)
        edges = [(a, b, float(rng.random())) for a in range(8) for b in range(a) if rng.random() < 0.4]

        def value(chosen, gains=gains, edges=edges):
            return gains[chosen].sum() - sum(w for a, b, w in edges if chosen[a] != chosen[b])

        best = max(value(np.array([m >> i & 1 for i in range(8)], dtype=bool)) for m in range(256))
        assert value(minimum_cut(gains, edges)) == pytest.approx(best)


def test_sections_add_up_to_the_document(spark, tmp_path):
    docs = spark.createDataFrame([(1, "First line\n\n\n  second été line\nend"), (2, None), (3, ""), (4, "x" * 5000), (4, "\n")],
                                 "doc_id BIGINT, text STRING")
    # A small vocabulary: all bytes, and a few merges that reach across line ends.
    tokens = [*(bytes([i]) for i in range(256)), b"\n\n", b"\n\n\n", b"li", b"xx", b"xxxx"]
    file = str(tmp_path / "small.tiktoken")
    (tmp_path / "small.tiktoken").write_text("\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(tokens)))
    by_rule = [section_tokens(docs, file, rule).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("tokens"), F.sum("n_chars").alias("chars"), F.count("*").alias("lines")).collect()
        for rule in ("first", "most")]
    first = {r["doc_id"]: r for r in by_rule[0]}
    assert {r["doc_id"]: r["tokens"] for r in by_rule[1]} == {i: r["tokens"] for i, r in first.items()}
    assert (first[1]["chars"], first[1]["lines"]) == (34, 5) and first[2]["tokens"] == 0 and first[4]["chars"] == 5001


def test_long_runs_of_white_space_are_encoded_as_by_the_pattern():
    merges = {t: i for i, t in enumerate([*(bytes([i]) for i in range(256)), b"  ", b"    ", b" a", b"\n\n"])}
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice([" ", " ", "  ", "\n", "\t", "\x1c", "\u00a0", "\u3000", "a", "1", "."]) for _ in range(rng.randrange(14)))
        assert Encoder(merges, long_run=3).encode(text) == whole.encode_ordinary(text)
    assert len(Encoder(merges).encode("a" + " " * 1_000_001 + "a")) == 250_002
