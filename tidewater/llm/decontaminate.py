"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask laid over a run of words: the words under a 1 are
hashed, those under a 0 are ignored. Seeds of the benchmark items are joined
with seeds of the documents, so a passage is still met when words in it were
replaced. Each hit fixes how item and document line up, and the overlap around
it is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import frugal
from tidewater.llm.words import blocks, mixed, powers, word_hashes

# Any 13 words with two of them replaced leave one of these masks untouched somewhere.
MASKS = ("11010011", "1110101", "11111")
# Items of fewer words are met as a whole only, word for word.
INEXACT = 8
# Seed hits that are held at once, and alignments of one text and item that are looked at one by one.
HITS, FEW = 1_000_000, 16
SPANS = "item_id {item}, first_word long, last_word long, n_words long, n_replaced long"


def seeds(hashes: np.ndarray, bounds: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of ``mask`` wherever it fits inside one text."""
    span = len(mask)
    start = np.arange(max(0, len(hashes) - span + 1))
    end = np.repeat(bounds[1:], np.diff(bounds))[:len(start)]
    start = start[start + span <= end]
    total = np.full(len(start), span, dtype=np.uint64)
    for offset, factor in zip((i for i, c in enumerate(mask) if c == "1"), powers(span + 1)[1:]):
        total += hashes[start + offset] * factor
    return mixed(total), start


class Passages:
    """The seeds and words of one block of benchmark items."""

    def __init__(self, items: list, texts: list[str], window: int, replaced: int):
        self.items, self.window, self.replaced = items, window, replaced
        self.words, self.bounds = word_hashes(texts)
        self.seeds = []
        for mask in MASKS:
            hashes, start = seeds(self.words, self.bounds, mask)
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((mask, hashes[order], start[order]))
        sizes = np.diff(self.bounds)
        for size in np.unique(sizes[(sizes > 0) & (sizes < INEXACT)]):
            hashes, start = seeds(self.words, self.bounds, "1" * size)
            whole = np.isin(start, self.bounds[:-1][sizes == size])
            order = np.argsort(hashes[whole], kind="stable")
            self.seeds.append(("1" * size, hashes[whole][order], start[whole][order]))

    def _lined_up(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) of all seed hits; shift is document position less item position."""
        found = []
        for mask, known, place in self.seeds:
            here, start = seeds(hashes, bounds, mask)
            low = np.searchsorted(known, here)
            hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == here) if len(known) else []
            if not len(hit):
                continue
            counts = np.searchsorted(known, here[hit], side="right") - low[hit]
            for some in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(counts) // HITS)) + 1):
                count, mine = counts[some], hit[some]
                first = np.repeat(low[mine] - np.cumsum(count) + count, count)
                there, at = place[first + np.arange(len(first))], np.repeat(start[mine], count)
                found.append(np.unique(np.stack([np.searchsorted(bounds, at, side="right") - 1, np.searchsorted(
                    self.bounds, there, side="right") - 1, at - there], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), dtype=np.int64)

    def _passage(self, hashes: np.ndarray, bounds: np.ndarray, text: int, item: int, shift: int) -> tuple[int, int, int] | None:
        """First and last word in the text, and replaced words, of what this alignment has in common."""
        first = max(self.bounds[item], bounds[text] - shift)
        last = min(self.bounds[item + 1], bounds[text + 1] - shift)
        window = min(self.window, self.bounds[item + 1] - self.bounds[item])
        if last - first < window:
            return None
        wrong = np.concatenate(([0], np.cumsum(self.words[first:last] != hashes[first + shift:last + shift])))
        allowed = self.replaced if window == self.window else self.replaced // 2 if window >= INEXACT else 0
        good = np.flatnonzero(wrong[window:] - wrong[:-window] <= allowed)
        if not len(good):
            return None
        start, end = good[0], good[-1] + window
        return first + shift + start - bounds[text], first + shift + end - 1 - bounds[text], wrong[end] - wrong[start]

    def overlaps(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first and last word in the text, and replaced words, of each leaked passage.

        Where a text repeats itself it lines up with an item in very many ways.
        Some at a distance are tried first; then those that could add words.
        """
        lined = self._lined_up(hashes, bounds)
        edges = np.flatnonzero((lined[1:, :2] != lined[:-1, :2]).any(axis=1)) + 1
        for group in np.split(lined, edges):
            if not len(group):
                continue
            (text, item), shifts = group[0, :2], group[:, 2]
            covered = np.zeros(bounds[text + 1] - bounds[text] if len(shifts) > FEW else 0, dtype=bool)
            if len(shifts) > FEW:
                size = self.bounds[item + 1] - self.bounds[item]
                apart = np.zeros(len(shifts), dtype=bool)
                apart[np.unique(shifts // max(1, size // 2), return_index=True)[1]] = True
                for shift in shifts[apart]:
                    if found := self._passage(hashes, bounds, text, item, shift):
                        covered[found[0]:found[1] + 1] = True
                        yield text, item, *found
                sums = np.concatenate(([0], np.cumsum(~covered)))
                start, end = (np.clip(self.bounds[item + i] + shifts - bounds[text], 0, len(covered)) for i in (0, 1))
                shifts = shifts[~apart & (sums[end] > sums[start])]
            for shift in shifts:
                found = self._passage(hashes, bounds, text, item, shift)
                if found and not (len(covered) and covered[found[0]:found[1] + 1].all()):
                    covered[found[0]:found[1] + 1] = True
                    yield text, item, *found


def _passages(benchmark: DataFrame, item_column: str, text_column: str, window: int, replaced: int,
              shortest: int, block_chars: int) -> Iterator[Passages]:
    """The benchmark in blocks of about ``block_chars`` characters, so that a broadcast has a fixed bound."""
    items, texts, held = [], [], 0
    known = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= shortest)
    for row in known.toLocalIterator():
        items.append(row["item"])
        texts.append(row["text"])
        held += len(row["text"])
        if held >= block_chars:
            yield Passages(items, texts, window, replaced)
            items, texts, held = [], [], 0
    if items:
        yield Passages(items, texts, window, replaced)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, replaced: int = 2, shortest: int = 1,
                    block_chars: int = 8_000_000, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id") -> DataFrame:
    """Where documents repeat benchmark items: one row per document, item and alignment.

    If a document lines up with an item in many ways, as lists of one word do,
    alignments that add no words of the document are left out.

    A leak is a run of ``window`` words, or a whole shorter item, of which at
    most ``replaced`` words differ (half as many for a shorter item, none for
    one of fewer than 8 words). Columns:
    the document id, ``item_id``, ``first_word`` and ``last_word`` (positions
    in the document, from 0), ``n_words`` and ``n_replaced``.

    Words are compared without regard to case. A short item can be met by
    chance: ``n_words`` tells, and items of fewer than ``shortest`` words are
    left out, as are null texts. Documents without a leak have no row. Repeated
    documents and items are reported each. A benchmark larger than one block
    is searched block by block over all documents.
    """
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, " + SPANS.format(
        item=benchmark.schema[item_column].dataType.simpleString())
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _passages(benchmark, item_column, text_column, window, replaced, shortest, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].to_pylist()
                for first, last in blocks(texts):
                    found = [(first + text, sent.value.items[item], start, end, end - start + 1, wrong)
                             for text, item, start, end, wrong in sent.value.overlaps(*word_hashes(texts[first:last]))]
                    if found:
                        rows, *columns = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch["id"].take(pa.array(rows)), *(pa.array([int(v) if isinstance(v, np.integer) else v
                                                                           for v in c]) for c in columns)],
                            ["id", "item_id", "first_word", "last_word", "n_words", "n_replaced"])

        result = result.unionByName(texts.mapInArrow(search, schema))
    return result.withColumnRenamed("id", id_column)


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, replaced: int = 2, shortest: int = 8,
                  block_chars: int = 8_000_000, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The documents that :func:`leaked_passages` finds nothing in, with all their columns, in one pass.

    Items of fewer than ``shortest`` words are too short to tell a leak from
    chance and remove no document.
    """
    place = docs.columns.index(text_column)
    for block in _passages(benchmark, item_column, text_column, window, replaced, shortest, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, clean = batch.column(place).to_pylist(), np.ones(batch.num_rows, dtype=bool)
                for first, last in blocks(texts):
                    for text, *_ in sent.value.overlaps(*word_hashes(texts[first:last])):
                        clean[first + text] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(frugal(keep), docs.schema)
    return docs
