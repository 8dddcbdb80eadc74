"""Intermediate tables and bounded membership filters shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage: later steps reread files that every executor sees, so a
    lost executor costs a reread and random or order-dependent steps are not
    repeated. The files stay beside the session's checkpoints.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, column: str, bits: int = 26) -> Broadcast:
    """A broadcast bit set of the 64-bit hashes in ``column``, of ``2**bits`` bits at most.

    It answers "may this hash be among the keys?" without false negatives, so
    rows that fail it can skip a shuffle. Its size is fixed: with more keys
    than bits it lets more rows through, and the join that follows stays exact.
    """
    position = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # positions count from 1
    pages = keys.groupBy(F.bitmap_bucket_number(position).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")).toArrow()
    table = np.zeros(2 ** bits // 8 + 4096, dtype=np.uint8)
    for page, content in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        start = (page - 1) * 4096
        table[start:start + len(content)] = np.frombuffer(content, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray, bits: int = 26) -> np.ndarray:
    """Which of ``hashes`` (uint64) may be among the keys of :func:`key_filter`."""
    position = hashes >> np.uint64(64 - bits)
    return (table[position >> np.uint64(3)] >> (position & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, giving back the memory of its batches at the end of a partition.

    Python workers live on for later stages, beside tasks that need theirs.
    """
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
    return tidied


def batches_of(rows: Iterator[pa.RecordBatch], key: str, limit: int = 5_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that no key is cut between two tables.

    A table closes at the first change of key after ``limit`` rows.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in rows:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < limit:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        change = np.flatnonzero(keys[1:] != keys[:-1])
        if len(change):
            cut = int(change[-1]) + 1
            yield table.slice(0, cut).combine_chunks()
            held, count = table.slice(cut).to_batches(), table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
