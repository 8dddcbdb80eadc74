"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents carry information; everything else is
unlabelled and may be toxic too. A linear classifier over hashed words is
trained to minimise the risk on the positives plus the risk of the unlabelled
documents as negatives, less the part of it that positives among them cause.
That difference can't be negative in truth, so steps that would push it below
zero are reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import frugal
from tidewater.llm.words import blocks, word_hashes

BITS = 18


def is_held_out(id_column: Column) -> Column:
    """True for the fifth of all ids that no label is learned from, and for null ids."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, hashed distinct words and bounds, for each block of texts."""
    for first, last in blocks(texts):
        hashes, bounds = word_hashes(texts[first:last], letters=True)
        owner = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(bounds))
        codes = np.unique((owner << np.uint64(BITS)) | (hashes >> np.uint64(64 - BITS)))
        sizes = np.bincount((codes >> np.uint64(BITS)).astype(np.int64), minlength=last - first)
        yield first, (codes & np.uint64(2 ** BITS - 1)).astype(np.int64), np.concatenate(([0], np.cumsum(sizes)))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [codes[a:b].astype(np.int32).tobytes() for _, codes, bounds in features(batch["text"].to_pylist())
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["sure"], batch["drawn"], pa.array(rows, pa.binary())],
                                         ["sure", "drawn", "codes"])


class ToxicityModel:
    """Weights of the hashed words; :meth:`scores` gives probabilities."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), bias

    def scores(self, texts: list[str | None]) -> np.ndarray:
        out = np.empty(len(texts))
        for first, codes, bounds in features(texts):
            sums = np.concatenate(([0.0], np.cumsum(self.weights[codes], dtype=np.float64)))
            out[first:first + len(bounds) - 1] = sums[bounds[1:]] - sums[bounds[:-1]] + self.bias
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
               least_documents: int = 5) -> ToxicityModel:
    """Fit the non-negative risk estimate of the logistic loss, in two passes.

    Words of fewer than ``least_documents`` positives get no weight. In the
    first pass an L1 penalty holds a word's weight at zero unless its share
    among the positives exceeds what the model explains by more than chance
    would; this keeps words of single topics or copied texts out. The second pass
    fits the words that are left without that penalty.
    """
    if not positive:
        return ToxicityModel(np.zeros(2 ** BITS), -30.0)
    unlabelled = unlabelled or positive
    words = np.flatnonzero(np.bincount(np.concatenate(positive), minlength=2 ** BITS) >= least_documents)
    weights = _descend(positive, unlabelled, words, prior, 0.4 / len(positive) ** 0.5 * prior, rounds=100)
    words = words[weights[:-1] > 0]
    weights = _descend(positive, unlabelled, words, prior, 0.0, rounds=300)
    full = np.zeros(2 ** BITS)
    full[words] = weights[:-1]
    return ToxicityModel(full, float(weights[-1]))


def _descend(positive: list[np.ndarray], unlabelled: list[np.ndarray], words: np.ndarray, prior: float,
             penalty: float, rounds: int, rate: float = 0.05) -> np.ndarray:
    """Weights of ``words``, then the bias, after ``rounds`` proximal Adam steps on all documents."""
    column = np.full(2 ** BITS, -1)
    column[words] = np.arange(len(words))

    def matrix(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        kept = [c[c >= 0] for c in (column[d] for d in documents)]
        return np.concatenate(kept), np.repeat(np.arange(len(kept)), [len(c) for c in kept]), len(kept)

    toxic, other = matrix(positive), matrix(unlabelled)
    weights = np.zeros(len(words) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def chance(side: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
        sums = np.bincount(side[1], weights[side[0]], side[2]) + weights[-1]
        return 1 / (1 + np.exp(-np.clip(sums, -20, 20)))

    def slope(side: tuple[np.ndarray, np.ndarray, int], factor: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(side[0], factor[side[1]], len(words)), factor.sum()) / side[2]

    for step in range(1, rounds + 1):
        p, u = chance(toxic), chance(other)
        as_negative = prior * np.log1p(-p).mean() - np.log1p(-u).mean()
        gradient = slope(other, u) - prior * slope(toxic, p)
        # Below zero the estimate is overfitted: go back up that part alone.
        gradient = prior * slope(toxic, p - 1) + gradient if as_negative >= 0 else -gradient
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        pace = rate / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-4)
        weights -= pace * mean / (1 - 0.9 ** step)
        weights[:-1] = np.sign(weights[:-1]) * np.maximum(np.abs(weights[:-1]) - pace[:-1] * penalty, 0)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_column: str = "doc_id",
                   text_column: str = "text") -> ToxicityModel:
    """Train on about ``sample`` documents that aren't held out, drawn by a hash of their id.

    Half at most are confirmed toxic ones, the positives. The rest is drawn
    from all documents alike and counts as unlabelled, whatever its label. The
    share of toxic documents among the labelled ones is the class prior. The
    sample's size bounds what this process holds.
    """
    marked = labels.where(~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic, judged = marked.select(F.sum("toxic"), F.count("toxic")).first()
    prior = min(max((toxic or 0) / max(judged, 1), 1e-3), 0.5)
    texts = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text")).where(
        ~is_held_out(F.col("doc_id")))
    total = texts.select("doc_id").count()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1e6)
    # At most about half the sample, so the texts stay where they are.
    confirmed = F.broadcast(marked.where("toxic = 1").where(place < sample / 2 / max(toxic or 0, 1)))
    rows = texts.join(confirmed, "doc_id", "left").select(
        "text", F.col("toxic").isNotNull().alias("sure"), (place < sample / 2 / max(total, 1)).alias("drawn")).where(
        "sure or drawn").mapInArrow(_hashed, "sure boolean, drawn boolean, codes binary").toArrow()
    codes = [np.frombuffer(c, dtype=np.int32) for c in rows["codes"].to_pylist()]
    return train_nnpu([c for c, sure in zip(codes, rows["sure"].to_pylist(), strict=True) if sure],
                      [c for c, drawn in zip(codes, rows["drawn"].to_pylist(), strict=True) if drawn], prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1) of every document; null and empty texts get the score of no words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sent.value.scores(batch["text"].to_pylist()))], ["id", "score"])

    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed(
        "id", id_column)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents scored below ``threshold``, with all their columns."""
    sent, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.scores(batch.column(place).to_pylist()) < threshold))

    return docs.mapInArrow(frugal(keep), docs.schema)
