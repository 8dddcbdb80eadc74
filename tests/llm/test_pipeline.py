"""Every pipeline stage on rows with nulls, repeats and columns named like the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = ["before", "score", "size", "hash", "target", "taken", "copies", "predicted", "item_id", "spans", "class_id",
         "links", "toxic", "label", "held_out", "weight", "id", "key", "value", "n"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small made-up corpus with its labels and benchmark."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=40)), "en", "ab"[i % 2], 1) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "a", 0), (62, rows[0][1], "en", "b", 1),
             (63, "word " * 20_000, None, None, None)]
    base = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs.write.parquet(str(base / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(40)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(
        str(base / "labels.parquet"))
    spark.createDataFrame([(1, rows[3][1]), (2, None)], "item_id BIGINT, text STRING").write.parquet(
        str(base / "benchmark.parquet"))
    return str(base)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_of_any_name(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for column in EXTRA:
        docs = docs.withColumn(column, F.concat(F.lit(column), F.col("doc_id").cast("string")))
    out = stage(spark, docs, folder)
    rows = out.collect()
    assert set(docs.columns) <= set(out.columns)
    assert rows and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in EXTRA)


def test_stages_accept_no_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_masked_secrets_bring_lengths_up_to_date(spark, folder):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "password=Hx92kQ0zz1 ends", 7), (2, "no secret", 7)], "doc_id INT, text STRING, n_chars BIGINT")
    rows = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert "Hx92kQ0zz1" not in rows[1]["text"] and rows[1]["n_chars"] == len(rows[1]["text"])
    assert (rows[2]["text"], rows[2]["n_chars"]) == ("no secret", 7)
