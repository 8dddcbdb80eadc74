"""The text and vector operators applied to the stored tables, each over all of its rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import leaked_passages
from tidewater.llm.html import main_text, train_blocks
from tidewater.llm.infilling import fill_in_middle, original_text
from tidewater.llm.jaccard import similar_documents
from tidewater.llm.largest_products import largest_products
from tidewater.llm.mixing import mix_sources
from tidewater.llm.neighbours import nearest_neighbours
from tidewater.llm.quality import quality_scores, train_quality
from tidewater.llm.repeats import remove_repeats
from tidewater.llm.secrets import FORMATS, KINDS, find_secrets
from tidewater.llm.tokens import section_tokens
from tidewater.llm.toxicity import is_held_out, toxicity_scores, train_toxicity
from tidewater.session import join_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mix_sources(table(spark, data_dir, "documents"), columns=["doc_id", "source"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies",
        "doc.source")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents, exact or with replaced words."""
    return leaked_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates and its number of links."""
    return similar_documents(table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out fifth's labels."""
    docs = table(spark, data_dir, "documents")
    return toxicity_scores(docs, train_toxicity(docs, table(spark, data_dir, "labels"))).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, and all spans as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1), s["start"], s["end"])), ",")

    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, (name, *_) in enumerate(FORMATS)]
    return found.select("doc.doc_id", *counts, F.sha2(listed(F.filter(
        "spans", lambda s: s["kind"] < len(FORMATS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out fifth's labels."""
    docs = table(spark, data_dir, "documents")
    model = train_quality(docs, table(spark, data_dir, "labels"), ~is_held_out(F.col("doc_id")))
    return quality_scores(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.3).cast("int").alias("predicted"))


def count_section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document, as the whole document's encoding has them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return section_tokens(table(spark, data_dir, "documents"), join_path(folder, "byte_bpe_multi_50k.tiktoken"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    return main_text(pages, train_blocks(pages)).select("page_id", "url", F.col("main_text").alias("text"),
                                                        F.length("main_text").cast("long").alias("n_chars"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector (by id), searched among all."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when 100-byte strings that stand earlier in the corpus are removed."""
    left = remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def search_largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector (by id), exact, among all."""
    return largest_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in the middle, and digests of both texts."""
    made = fill_in_middle(table(spark, data_dir, "documents"), columns=["doc_id"])
    return made.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
