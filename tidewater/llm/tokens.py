"""Token counts by section: whole documents are encoded once, tokens are attributed by position.

Encoding sections one by one counts other tokens than the document has, since
tokens may span a section's end. Here the byte span of every token of the
whole document is joined to the spans of its sections, and a token that
crosses a boundary is given to one of them by a stated rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "most")
# Runs of white space from this length on are found outside the pattern, which would need too deep a stack.
LONG_RUN = 50_000


class Encoder:
    """Encodes whole texts with the vocabulary of a rank file, runs of white space of any length included."""

    def __init__(self, merges: dict[bytes, int], long_run: int = LONG_RUN):
        self.words, self.spaces = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
                                   for pattern in (PATTERN, r"\s+"))
        # White space as the pattern has it: without the separators U+001C to U+001F.
        self.runs = re.compile(rf"[^\S\x1c-\x1f]{{{long_run},}}")

    def encode(self, text: str) -> list[int]:
        """The tokens of a text.

        The pattern takes a run of white space as one piece, but leaves its
        last character to a word that follows.
        """
        tokens, start = [], 0
        for run in self.runs.finditer(text):
            end = run.end() - (run.end() < len(text))
            tokens += self.words.encode_ordinary(text[start:run.start()]) + self.spaces.encode_ordinary(text[run.start():end])
            start = end
        return tokens + self.words.encode_ordinary(text[start:])


@cache
def _encoder(ranks: bytes) -> tuple[Encoder, np.ndarray]:
    """The encoder of a rank file's content, and the byte length of each of its tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(merges.values()) + 1, dtype=np.int64)
    for token, rank in merges.items():
        sizes[rank] = len(token)
    return Encoder(merges), sizes


def attribute(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; section i covers ``[bounds[i], bounds[i + 1])``.

    ``first``: the section of the token's first byte. ``most``: the one that
    holds most of its bytes, the first of them if equal.
    """
    first = np.searchsorted(bounds, starts, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    best, most = first.copy(), np.minimum(ends, bounds[first + 1]) - starts
    for step in range(1, int((last - first).max(initial=0)) + 1):
        here = np.minimum(first + step, last)
        held = np.minimum(ends, bounds[here + 1]) - np.maximum(starts, bounds[here])
        best, most = np.where(held > most, here, best), np.maximum(held, most)
    return best


def section_tokens(docs: DataFrame, ranks_file: str, rule: str = "first", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document and section (line): its characters and its tokens.

    Columns: the id, ``section`` (from 0), ``first_char`` and ``n_chars`` (a
    line holds the line feed that ends it), ``n_tokens`` and ``n_shared``
    (tokens given to it that reach into other sections). The sections of a
    document add up to the tokens of the whole text. ``rule`` is explained at
    :func:`attribute`.

    Null and empty texts have one empty section without tokens. Repeated rows
    are counted each. ``ranks_file`` is read by the calling process and sent
    along; it needs to exist nowhere else.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoder(ranks.value)
        for batch in batches:
            rows, columns = [], [[] for _ in range(5)]
            for row, text in enumerate(batch["text"].to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
                ends = np.cumsum(sizes[np.array(encoder.encode(text or ""), dtype=np.int64)])
                starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                lines = np.flatnonzero(data == 10) + 1
                bounds = np.concatenate(([0], lines[lines < len(data)], [len(data)]))
                owner = attribute(starts, ends, bounds, rule)
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
                shared = (starts < bounds[owner]) | (ends > bounds[owner + 1])
                count = len(bounds) - 1
                rows.append(np.full(count, row))
                for column, values in zip(columns, (
                        np.arange(count), chars[:-1], np.diff(chars), np.bincount(owner, minlength=count),
                        np.bincount(owner[shared], minlength=count)), strict=True):
                    column.append(values)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                    ["id", "section", "first_char", "n_chars", "n_tokens", "n_shared"])

    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, section long, first_char long, "
                                 "n_chars long, n_tokens long, n_shared long").withColumnRenamed("id", id_column)
