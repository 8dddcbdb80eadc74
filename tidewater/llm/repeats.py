"""Removal of passages that stand earlier in the corpus, by a depth-limited radix sort.

Every suffix of every text is of interest only to a depth of ``window`` bytes:
suffixes that agree so far start a repeated window. They are told apart digit
by digit, the most significant first, and a suffix that is alone in its group
leaves at once:

1. The first digit is the content of one short run of bytes in the window, the
   one with the smallest hash. Neighbouring suffixes mostly share that run, so
   they travel as one unit.
2. The second digit is everything the suffixes of a unit cover. Equal units
   repeat all their windows.
3. Units that agree in the first digit only, at the edges of repeated passages,
   are sorted to the full depth, one suffix each.

Within one text repeats are found on the spot, so across texts a group needs no
more than its smallest id. Groups are compared by 64-bit hashes: among n
windows, the chance that one is taken for another is about n / 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import key_filter, may_hold, stored
from tidewater.llm.words import mixed, prefix_hashes, range_hashes

PIECE = 250_000
PLACE_BITS = np.uint64(20)


def _pieces(texts: Iterable[str | None], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of several texts, and per piece of text: its row, its place in the joined bytes, its place in the text.

    Pieces of one text overlap by a window less one byte, so that every window
    starts in exactly one piece.
    """
    held, rows, places, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        for start in range(0, max(1, len(data) - window + 1), PIECE):
            piece = data[start:start + PIECE + window - 1]
            if held and size + len(piece) > PIECE:
                yield _joined(held), np.array(rows), np.cumsum([0] + [len(h) for h in held]), np.array(places)
                held, rows, places, size = [], [], [], 0
            held.append(piece)
            rows.append(row)
            places.append(start)
            size += len(piece)
    if held:
        yield _joined(held), np.array(rows), np.cumsum([0] + [len(h) for h in held]), np.array(places)


def _read(column: pa.Array) -> Iterator[str | None]:
    """The texts one by one, so that a batch isn't held twice."""
    return (text.as_py() for text in column)


def _joined(pieces: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(pieces), dtype=np.uint8)


def units(texts: Iterable[str | None], window: int) -> Iterator[dict[str, np.ndarray]]:
    """The suffixes of ``texts`` as units: row, first digit, second digit, first start and number of starts."""
    run = window // 2
    for data, rows, bounds, places in _pieces(texts, window):
        count = len(data) - window + 1
        if count <= 0:
            continue
        prefix = prefix_hashes(data)
        start = np.arange(len(data) - run + 1)
        digits = range_hashes(prefix, start, start + run)
        # Hash above, place below: the smallest one is the leftmost among equals.
        least = ((digits >> PLACE_BITS) << PLACE_BITS) | start.astype(np.uint64)
        width, wanted = 1, window - run + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), np.diff(bounds))[:count]
        inside = np.flatnonzero(np.arange(count) + window <= bounds[owner + 1])
        if not len(inside):
            continue
        new = np.ones(len(inside), dtype=bool)
        new[1:] = (anchor[inside][1:] != anchor[inside][:-1]) | (owner[inside][1:] != owner[inside][:-1])
        first = inside[new]
        last = np.append(inside[np.flatnonzero(new)[1:] - 1], inside[-1])
        at = anchor[first]
        form = ((at - first) * window + last - first).astype(np.uint64)
        # The smallest hashes crowd near zero; scrambled again they spread over all values.
        yield {"row": rows[owner[first]], "digit": mixed(~digits[at]).view(np.int64),
               "whole": (range_hashes(prefix, first, last + window) + form).view(np.int64),
               "start": first - bounds[owner[first]] + places[owner[first]], "starts": last - first + 1}


def _first_digits(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in units(_read(batch["text"]), window):
                digit, count = np.unique(found["digit"], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(digit), pa.array(count)], ["digit", "units"])
    return run


def _shared_units(window: int, shared):
    """The units whose first digit may be shared; ``again`` marks those that their own text repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, seen = -1, np.zeros(0, dtype=np.int64)
            for found in units(_read(batch["text"]), window):
                keep = may_hold(shared.value, found["digit"].view(np.uint64))
                row, digit, whole, start, starts = (c[keep] for c in found.values())
                again = _repeats(row, whole)
                # A long text goes on from one portion to the next.
                again |= (row == last) & np.isin(whole, seen)
                if len(row):
                    more = whole[row == row[-1]]
                    last, seen = row[-1], np.concatenate((seen, more)) if row[-1] == last else more
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(row)), *map(pa.array, (digit, whole, start, starts, again))],
                    ["id", "digit", "whole", "start", "starts", "again"])
    return run


def _repeats(row: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Which entries repeat an earlier one of the same row."""
    order = np.lexsort((whole, row))
    again = np.zeros(len(row), dtype=bool)
    again[order[1:]] = (np.diff(whole[order]) == 0) & (np.diff(row[order]) == 0)
    return again


def _full_depth(window: int):
    """One row per suffix of the open units of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, opened) in enumerate(zip(batch["text"], batch["open"], strict=True)):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), dtype=np.uint8)
                first, count = (f.to_numpy() for f in opened.values.flatten())
                offset = np.repeat(np.cumsum(count) - count, count)
                start = np.unique(np.repeat(first, count) + np.arange(count.sum()) - offset)
                start = start[start + window <= len(data)]
                whole = range_hashes(prefix_hashes(data), start, start + window).view(np.int64)
                same = np.full(len(start), row)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(same)), *map(pa.array, (whole, start, _repeats(same, whole)))],
                    ["id", "whole", "start", "again"])
    return run


def repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of byte ranges made of windows that start earlier; ranges may overlap."""
    id_type = texts.schema["id"].dataType.simpleString()
    digits = texts.select("text").mapInArrow(_first_digits(window), "digit long, units long")
    shared = key_filter(digits.groupBy("digit").agg(F.sum("units").alias("units")).where("units > 1"), "digit")
    found = stored(texts.select("id", "text").mapInArrow(
        _shared_units(window, shared), f"id {id_type}, digit long, whole long, start long, starts long, again boolean"),
        "units")
    groups = found.groupBy("digit", "whole").agg(F.min("id").alias("first"))
    kinds = groups.groupBy("digit").agg(F.count("*").alias("kinds")).where("kinds > 1")
    later = F.col("again") | ~F.col("id").eqNullSafe(F.col("first"))
    placed = stored(found.join(groups, ["digit", "whole"]).select("id", "digit", "start", "starts", later.alias("later")),
                    "placed-units")
    copied = placed.where("later").select("id", "start", (F.col("start") + F.col("starts") - 1 + window).alias("end"))
    # Only the first of equal units can still have windows of its own; the others are repeats already.
    opened = stored(placed.where("not later").join(kinds, "digit").groupBy("id").agg(
        F.collect_list(F.struct("start", "starts")).alias("open")), "open-units")
    suffixes = stored(_only(texts, opened).join(
        opened.withColumnRenamed("id", "owner"), F.col("id").eqNullSafe(F.col("owner"))).select("id", "text", "open").mapInArrow(
        _full_depth(window), f"id {id_type}, whole long, start long, again boolean"), "suffixes")
    firsts = suffixes.groupBy("whole").agg(F.min("id").alias("first"), F.count("*").alias("members")).where("members > 1")
    edges = suffixes.join(firsts, "whole").where(later).select("id", "start", (F.col("start") + window).alias("end"))
    return copied.unionByName(edges)


def _only(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose id may be among ``wanted``: a filter before a join, not instead of it."""
    known = _ids(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["id", "text"]).filter(pa.array(_held(known, batch)))

    return texts.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(run, texts.select("id", "text").schema)


def _ids(wanted: DataFrame) -> Broadcast:
    return key_filter(wanted.select(F.xxhash64("id").alias("hash")), "hash", bits=24)


def _held(known: Broadcast, batch: pa.RecordBatch) -> np.ndarray:
    return may_hold(known.value, batch["hash"].to_numpy().view(np.uint64), bits=24)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and its removed spans with touching ones merged."""
    for batch in batches:
        kept, spans, sizes = [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            removed = np.zeros(len(data) + 1, dtype=np.int64)
            if ranges.is_valid:
                start, end = (np.minimum(f.to_numpy(), len(data)) for f in ranges.values.flatten())
                np.add.at(removed, start, 1)
                np.add.at(removed, end, -1)
            gone = np.cumsum(removed)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            kept.append(np.frombuffer(data, dtype=np.uint8)[~gone].tobytes() if len(edges) else data)
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["id", "kept", "n_bytes", "spans"])


def remove_repeats(docs: DataFrame, window: int = 100, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Every document without the bytes covered by a ``window``-byte string that also starts earlier.

    Earlier is a smaller id (null last), or the same document and an earlier
    start; strings may overlap themselves, and are judged on the whole input,
    not on what is left of it. Columns: the id, ``kept`` (UTF-8 bytes, which
    may be cut inside a character), ``n_bytes`` of the whole text and
    ``spans``, the removed ranges of bytes.

    Texts shorter than a window, empty and null ones lose nothing. Rows that
    share an id count as one document: equal rows don't remove each other.
    """
    texts = docs.select(docs[f"`{id_column}`"].alias("id"), docs[f"`{text_column}`"].alias("text"))
    ranges = stored(repeated_ranges(texts, window).groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")), "repeated-ranges")
    known, id_type = _ids(ranges), texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, kept binary, n_bytes long, spans array<struct<start:long,end:long>>"

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pa.array(~_held(known, batch)))
            yield from _cut([rest.append_column("ranges", pa.nulls(rest.num_rows))])

    # Documents without a repeat need no join.
    others = texts.withColumn("hash", F.xxhash64("id")).mapInArrow(whole, schema)
    touched = _only(texts, ranges).join(ranges.withColumnRenamed("id", "owner"), F.col("id").eqNullSafe(F.col("owner")),
                                        "left").select("id", "text", "ranges").mapInArrow(_cut, schema)
    return touched.unionByName(others).withColumnRenamed("id", id_column)
