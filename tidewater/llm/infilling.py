"""Documents rearranged for learning to fill in the middle.

Two cuts, drawn by a hash of the document's id, part a text into prefix, middle
and suffix. The middle moves to the end, behind marks that name the parts. In
the ``psm`` form the prefix comes first, in the ``spm`` form the suffix. Some
documents stay ``plain``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes of text whose characters are held one by one at a time.
PIECE = 1 << 20


def _joined(pieces: pa.Array, parents: np.ndarray, count: int) -> pa.Array:
    """The strings of each parent, in order, as one string."""
    bounds = np.searchsorted(parents, np.arange(count + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(bounds, pieces), "")


def parts_of(texts: pa.Array, first: np.ndarray, second: np.ndarray, piece: int = PIECE) -> list[pa.Array]:
    """Each text's characters before ``first``, up to ``second``, and after it.

    Characters are put into lists by text and flattened with the number of
    their text. Their place in the text gives their part; each part's lists
    are rebuilt and joined. Long texts take several pieces.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    cuts = pa.array(first), pa.array(second)
    done, found = np.zeros(len(texts), dtype=np.int64), [[], [], []]
    start = ends[0]
    while start < ends[-1]:
        stop = min(start + piece, ends[-1])
        while stop < ends[-1] and data[stop] & 0xC0 == 0x80:  # not inside a character
            stop += 1
        opening = np.append(np.flatnonzero(data[start:stop] & 0xC0 != 0x80), stop - start).astype(np.int32)
        units = pa.StringArray.from_buffers(len(opening) - 1, pa.py_buffer(opening), pa.py_buffer(data[start:stop]))
        lists = pa.ListArray.from_arrays(np.searchsorted(opening, np.clip(ends - start, 0, stop - start)).astype(np.int32), units)
        parents, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
        before = pa.array(np.asarray(lists.offsets)[:-1] - done)
        places = pc.subtract(pa.array(np.arange(len(flat))), pc.take(before, parents))
        part = pc.add(*(pc.greater_equal(places, pc.take(cut, parents)).cast(pa.int8()) for cut in cuts))
        for role in range(3):
            mine = pc.equal(part, role)
            owners = parents.filter(mine).to_numpy()
            some = np.unique(owners)
            found[role].append((_joined(flat.filter(mine), np.searchsorted(some, owners), len(some)), some))
        done += np.asarray(pc.list_value_length(lists))
        start = stop
    empty = (pa.array([], pa.string()), np.zeros(0, np.int64))
    return [_joined(pa.concat_arrays([p for p, _ in [empty, *pieces]]), np.concatenate([o for _, o in [empty, *pieces]]), len(texts))
            for pieces in found]


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = pc.fill_null(batch["prefix_chars"], 0).to_numpy()
        second = first + pc.fill_null(batch["middle_chars"], 0).to_numpy()
        prefix, middle, suffix = parts_of(batch["text"], first, second)
        psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
        spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
        form = batch["form"]
        output = pc.if_else(pc.equal(form, "plain"), batch["text"], pc.if_else(pc.equal(form, "psm"), psm, spm))
        names = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), output], [*names, "output"])


def fill_in_middle(docs: DataFrame, columns: Sequence[str] | None = None, seed: str = "1", plain_percent: int = 10,
                   spm_percent: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document as a training text for filling in the middle.

    Columns: ``doc`` (the document's ``columns``, by default all but its text),
    ``n`` (characters), ``form``, ``prefix_chars``, ``middle_chars`` (null if
    plain) and ``output``. :func:`original_text` turns outputs back.

    A null text counts as empty. Empty texts stay plain, as do those that hold
    one of the marks, and ``plain_percent`` of the others; of the rest,
    ``spm_percent`` take that form. All draws follow from ``seed`` and the id,
    so repeated ids get equal draws; a null id counts as empty text. Texts of
    any length are taken whole, about a million bytes at a time.
    """
    kept = [F.col(f"`{c}`") for c in (columns or [c for c in docs.columns if c != text_column])]
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(*[F.lit(i) for i in (1, 9, 17, 25)]),
                        lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("long"))
    drawn = docs.select(F.struct(*kept).alias("doc"), text.alias("text"), draws.alias("h"), F.char_length(text).cast("long").alias("n"))
    h, n = F.col("h"), F.col("n")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = F.when((n == 0) | marked | (h[2] % 100 >= 100 - plain_percent), "plain").when(
        h[3] % 100 < spm_percent, "spm").otherwise("psm")
    cuts = h[0] % (n + 1), h[1] % (n + 1)
    rows = drawn.select("doc", "text", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high")).select(
        "doc", "text", "n", "form", F.when(F.col("form") != "plain", F.col("low")).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.col("high") - F.col("low")).alias("middle_chars"))
    schema = rows.drop("text").schema.add("output", "string")
    return rows.mapInArrow(_rearranged, schema)


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` gave this output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
