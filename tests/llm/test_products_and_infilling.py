"""Searches by inner product and the fill-in-middle form, against plain answers."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewater.llm.hard_negatives import hard_negatives, spanning_tree
from tidewater.llm.infilling import fill_in_middle, original_text, parts_of
from tidewater.llm.largest_products import allowed_range, largest_products

NAN = float("nan")
ODD = [(9000, None, 1), (9001, [], 1), (9100, [None] * 8, 1), (9003, [NAN] * 8, 1), (9004, [1.0], 1), (9200, [1e300] * 8, 1)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors of very different lengths in a few clusters, with copies, a zero vector and odd rows."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(12, 8))[rng.integers(0, 12, 9000)] + 0.3 * rng.normal(size=(9000, 8))
    rows *= rng.lognormal(0, 0.7, size=(9000, 1))
    rows[500:900] = rows[500]
    rows[7] = 0
    labels = rng.integers(0, 4, 9000)
    table = spark.createDataFrame([*((i, r.tolist(), int(n)) for i, (r, n) in enumerate(zip(rows, labels))), *ODD,
                                   (9300, [1.0] * 8, None)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    return table.withColumn("rank", F.lit("clash")), rows, labels


def _order(ids, scores):
    return np.lexsort((ids, -scores))


def test_largest_products_are_exact(vectors):
    table, rows, _ = vectors
    whole = np.floor(1024 * np.vstack([rows, np.ones((1, 8))])).astype(np.int64)
    ids = np.append(np.arange(9000), 9300)
    got = {}
    for r in largest_products(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == {*range(0, 9000, 100), 9300}
    for q, found in got.items():
        at = int(np.flatnonzero(ids == q)[0])
        scores = whole @ whole[at]
        best = [i for i in _order(ids, scores) if i != at][:10]
        assert found == [(ids[i], scores[i]) for i in best]


def test_fewer_rows_than_asked_for(vectors):
    table = vectors[0]
    assert largest_products(table.where("vec_id in (0, 1, 7)"), F.col("vec_id") == 7).count() == 2
    assert largest_products(table.where("vec_id = 1"), F.lit(True)).count() == 0
    assert largest_products(table.limit(0), F.lit(True)).count() == 0
    assert largest_products(table.where("vec_id in (1, 2)").union(table.where("vec_id = 1")), F.lit(True)).count() == 6
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(table.where("vec_id = 1"), F.lit(True)).count() == 0


def test_allowed_range_holds_every_vector_that_is_near_enough():
    rng = np.random.default_rng(1)
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.normal(size=(2, 5000, 4)))
    low, high = allowed_range(a[:, 0], (a * b).sum(axis=1))
    assert np.all((b[:, 0] >= low) & (b[:, 0] <= high))


def test_hard_negatives_are_exact(vectors):
    table, rows, labels = vectors
    whole, ids = np.floor(256 * rows).astype(np.int64), np.arange(9000)
    expected = set()
    for a in range(0, 9000, 100):
        scores = whole @ whole[a]
        order = _order(ids, scores)
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, int(p), k + 1, int(i), int(scores[p]), int(scores[i])) for k, i in enumerate(fits[:5])}
    got = [tuple(r) for r in hard_negatives(table.where("vec_id < 9300"), (F.col("vec_id") % 100 == 0) & (F.col("vec_id") < 9000)).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_spanning_tree_is_the_shortest():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    tree = spanning_tree(points)
    assert [r for r, _, _ in tree] == [0, 2, 4, 1, 3] and sum(d for _, _, d in tree) == 11
    assert spanning_tree(np.zeros((3, 2)))[-1][2] == 0


def _expected(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_move_and_texts_come_back(spark):
    texts = ["", None, "a", "<", "<P", "has <M> inside", "zwölf Boxkämpfer 日本語 \U0001f600\n", "é " * 40, "long é " * 400_000]
    docs = [(i, texts[i % len(texts)], "x") for i in range(120)] + [(None, "no id", "x"), (5, "again", None)]
    made = fill_in_middle(spark.createDataFrame(docs, "doc_id BIGINT, text STRING, n STRING").repartition(3))
    rows = made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", "output",
                       original_text("output", "form").alias("back"), F.col("doc.n").alias("kept")).collect()
    assert sorted(map(repr, [tuple(r)[:6] for r in rows])) == sorted(repr((i, *_expected(i, t))) for i, t, _ in docs)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"} and sum(r["kept"] == "x" for r in rows) == 121
    assert sorted(r["back"] for r in rows) == sorted(t or "" for _, t, _ in docs)
    assert fill_in_middle(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


def test_pieces_of_a_text_join_again():
    texts = pa.array(["left out", "héllo wörld", "", "日本語テキスト", "x" * 30]).slice(1)
    first, second = np.array([1, 0, 2, 5]), np.array([7, 0, 4, 29])
    for piece in (1, 2, 7, 1000):
        parts = [p.to_pylist() for p in parts_of(texts, first, second, piece)]
        assert parts == [["h", "", "日本", "x" * 5], ["éllo w", "", "語テ", "x" * 24], ["örld", "", "キスト", "x"]]
