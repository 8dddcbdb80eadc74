"""Quality scores by nearest-neighbour voting in a latent semantic space.

A document becomes a histogram of hashed words, of word shapes (letters,
capitals, digits and punctuation in their order) and of how much it repeats
itself. The histograms of a sample of labelled documents are weighted and
reduced by singular value decomposition. The labelled vectors are broadcast,
every document is compared with all of them, and its nearest ones vote,
weighted by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import blocks, prefix_hashes, range_hashes, shingles, word_hashes, word_spans

WORDS, SHAPES, LEVELS = 1024, 512, 16
WIDTH = WORDS + SHAPES + 2 * LEVELS
KINDS = np.array([ord("0") if chr(i).isdigit() else ord("A") if chr(i).isupper() else
                  ord("a") if i > 127 or chr(i).isalpha() else i for i in range(256)], dtype=np.uint8)


def _shapes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words' shapes (runs of one kind of character count once), and each text's bounds."""
    encoded = [(text or "").encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(encoded), dtype=np.uint8)
    start, end = word_spans(data)
    kinds = KINDS[data]
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    place = np.concatenate(([0], np.cumsum(kept)))
    hashes = range_hashes(prefix_hashes(kinds[kept]), place[start], place[end])
    return hashes, np.searchsorted(start, np.cumsum([0] + [len(e) + 1 for e in encoded]))


def _counts(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = owner * width + (hashes % np.uint64(width)).astype(np.int64)
    return np.bincount(codes, minlength=(len(bounds) - 1) * width).reshape(-1, width)


def histograms(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """First text and one row of weighted counts per text, for each block of texts."""
    for first, last in blocks(texts):
        words, bounds = word_hashes(texts[first:last])
        grams, spans = shingles(words, bounds)
        owner = np.repeat(np.arange(last - first), np.diff(spans))
        order = np.lexsort((grams, owner))
        again = (np.diff(grams[order]) == 0) & (np.diff(owner[order]) == 0)
        total = np.maximum(np.diff(spans), 1)
        repeated = np.bincount(owner[order][1:][again], minlength=last - first) / total
        out = np.zeros((last - first, WIDTH), dtype=np.float32)
        for start, part in ((0, _counts(words, bounds, WORDS)), (WORDS, _counts(*_shapes(texts[first:last]), SHAPES))):
            part = np.sqrt(part / np.maximum(part.sum(axis=1, keepdims=True), 1))
            out[:, start:start + part.shape[1]] = part
        rows = np.arange(last - first)
        out[rows, WORDS + SHAPES + np.ceil(repeated * (LEVELS - 1)).astype(int)] = 1
        size = np.minimum(np.log2(np.diff(bounds) + 1).astype(int), LEVELS - 1)
        out[rows, WORDS + SHAPES + LEVELS + size] = 0.5
        yield first, out


class QualityModel:
    """Labelled latent vectors and the projection into their space."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 25):
        self.neighbours, self.labels = min(neighbours, len(labels)), labels.astype(np.float32)
        self.mean = rows.mean(axis=0) if len(rows) else np.zeros(WIDTH, dtype=np.float32)
        centred = rows - self.mean
        _, vectors = np.linalg.eigh(centred.T @ centred)
        self.projection = np.ascontiguousarray(vectors[:, :-dimensions - 1:-1]).astype(np.float32)
        self.known = self._latent(rows)

    def _latent(self, rows: np.ndarray) -> np.ndarray:
        latent = (rows - self.mean) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents; 0.5 if there are none."""
        out = np.full(len(texts), 0.5)
        for first, rows in histograms(texts) if self.neighbours else ():
            for start in range(0, len(rows), 512):
                cosine = self._latent(rows[start:start + 512]) @ self.known.T
                near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
                weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 1e-6) ** 4
                out[first + start:first + start + len(near)] = (
                    (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1))
        return np.clip(out, 0, 1)


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 6_000, id_column: str = "doc_id",
                  text_column: str = "text") -> QualityModel:
    """Fit on at most about ``sample`` labelled documents for which ``usable`` (of ``doc_id``) holds.

    The sample is drawn by a hash of the id; its size bounds what is broadcast.
    A document labelled more than once has the lowest of its labels.
    """
    marked = labels.where("quality is not null").where(usable).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, sample / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for _, part in histograms(batch["text"].to_pylist()) for row in part]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(rows, pa.binary())], ["quality", "counts"])

    rows = docs.select(docs[f"`{id_column}`"].alias("doc_id"), docs[f"`{text_column}`"].alias("text")).join(
        drawn, "doc_id").select("text", F.col("quality").cast("int")).mapInArrow(
        run, "quality int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), dtype=np.float16).reshape(-1, WIDTH)
    return QualityModel(counts.astype(np.float32), rows["quality"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Id and ``score`` (0 to 1, higher is better) of every document, null and empty texts included."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sent.value.scores(batch["text"].to_pylist()))], ["id", "score"])

    rows = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed(
        "id", id_column)
