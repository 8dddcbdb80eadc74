"""Approximate nearest neighbours with learned partitions.

A neighbour graph over a bounded sample of the vectors is cut into parts of
about equal size, so that few neighbours are separated. A small neural
classifier learns the parts. It then assigns every vector of the table to its
most probable part, and routes every query to several of them, where all
vectors are compared exactly. How many parts a query visits is measured on the
sample, for the recall that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import batches_of, stored

BLOCK = 4_096


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def neighbour_graph(rows: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest other rows of each row (unit vectors), by exact search in blocks."""
    out = np.empty((len(rows), count), dtype=np.int64)
    for start in range(0, len(rows), 512):
        cosine = rows[start:start + 512] @ rows.T
        cosine[np.arange(len(cosine)), np.arange(start, start + len(cosine))] = -np.inf
        out[start:start + 512] = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(rows: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8, slack: float = 1.1) -> np.ndarray:
    """Parts of at most ``slack`` times the mean size that keep neighbours together.

    Starts from median splits along principal directions; then rows move to
    the part that holds most of their neighbours while it has room.
    """
    part = np.zeros(len(rows), dtype=np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(2 ** level):
            mine = np.flatnonzero(part == p)
            centred = rows[mine] - rows[mine].mean(axis=0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[mine[np.argsort(along)[len(mine) // 2:]]] += 2 ** level
    room = int(slack * len(rows) / parts) + 1
    sizes = np.bincount(part, minlength=parts)
    back = np.argsort(graph.ravel(), kind="stable") // graph.shape[1]
    bounds = np.searchsorted(np.sort(graph.ravel()), np.arange(len(rows) + 1))
    order = np.random.default_rng(3)
    for _ in range(rounds):
        moved = 0
        for row in order.permutation(len(rows)):
            near = np.bincount(part[np.concatenate((graph[row], back[bounds[row]:bounds[row + 1]]))], minlength=parts)
            here = part[row]
            best = int(np.argmax(np.where(sizes < room, near, -1)))
            if near[best] > near[here]:
                sizes[here] -= 1
                sizes[best] += 1
                part[row] = best
                moved += 1
        if moved < len(rows) // 200:
            break
    return part


class Router:
    """A classifier with one hidden layer: log odds of the parts for unit vectors."""

    def __init__(self, rows: np.ndarray, targets: np.ndarray, hidden: int = 128, epochs: int = 30, rate: float = 2e-3):
        random = np.random.default_rng(5)
        sizes = [(rows.shape[1], hidden), (hidden,), (hidden, targets.shape[1]), (targets.shape[1],)]
        self.weights = [random.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in sizes]
        mean, square = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
        scaled, step = rows * rows.shape[1] ** 0.5, 0
        for _ in range(epochs):
            shuffled = random.permutation(len(rows))
            for batch in np.array_split(shuffled, max(1, len(rows) // 256)):
                step += 1
                x = scaled[batch]
                inner = np.maximum(x @ self.weights[0] + self.weights[1], 0)
                odds = inner @ self.weights[2] + self.weights[3]
                chance = np.exp(odds - odds.max(axis=1, keepdims=True))
                error = (chance / chance.sum(axis=1, keepdims=True) - targets[batch]) / len(batch)
                below = (error @ self.weights[2].T) * (inner > 0)
                for i, slope in enumerate((x.T @ below, below.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                    mean[i] = 0.9 * mean[i] + 0.1 * slope
                    square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                    self.weights[i] -= rate * mean[i] / (1 - 0.9 ** step) / (
                        np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        inner = np.maximum(rows * rows.shape[1] ** 0.5 @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]


class Partitions:
    """The router and how many parts a query visits."""

    def __init__(self, sample: np.ndarray, total: int, neighbours: int = 5, recall: float = 0.97):
        rows = _unit(np.unique(sample, axis=0)) if len(sample) else sample
        # A power of two: about a thousand vectors a part, but enough sampled ones in each to learn it.
        self.parts = 2 ** max(0, int(np.log2(max(1, min(total / 1_000, len(rows) / 100)))))
        self.probes, self.router = 1, None
        if self.parts == 1:
            return
        graph = neighbour_graph(rows, 10)
        part = balanced_parts(rows, graph, self.parts)
        targets = np.zeros((len(rows), self.parts))
        for column in (np.arange(len(rows)), *graph.T):
            targets[np.arange(len(rows)), part[column]] += 1 / 11
        learned = np.random.default_rng(11).random(len(rows)) < 0.8
        self.router = Router(rows[learned], targets[learned])
        odds = self.router.odds(rows)
        rank = np.argsort(np.argsort(-odds[~learned], axis=1), axis=1)
        near = neighbour_graph(rows, neighbours)[~learned]
        visited = np.sort(np.take_along_axis(rank, np.argmax(odds, axis=1)[near], axis=1).ravel())
        self.probes = int(visited[int(np.ceil(recall * len(visited))) - 1]) + 1

    def route(self, rows: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` most probable parts of each vector, best first."""
        if self.router is None:
            return np.zeros((len(rows), 1), dtype=np.int64)
        return np.argsort(-self.router.odds(_unit(rows)), axis=1, kind="stable")[:, :probes]


def _nearest(table: pa.Table, neighbours: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per query of one key: its nearest candidates there, ties to the smaller id."""
    asks = table["asks"].to_numpy()
    ids, row = table["vec_id"].to_numpy(), table["row"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    size = np.sqrt((vectors * vectors).sum(axis=1))
    queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    for start in range(0, len(queries) if len(others) else 0, 256):
        some = queries[start:start + 256]
        cosine = (vectors[some] @ vectors[others].T) / size[some, None] / size[others]
        cosine[row[some, None] == row[others]] = -np.inf
        count = min(neighbours, len(others))
        least = -np.partition(-cosine, count - 1, axis=1)[:, count - 1:count]
        # The product above may differ in the last bits between equal vectors: order by a sum that doesn't.
        q, c = np.nonzero((cosine >= least - 1e-12) & np.isfinite(cosine))
        score = (vectors[some[q]] * vectors[others[c]]).sum(axis=1) / (size[some[q]] * size[others[c]])
        order = np.lexsort((ids[others[c]], -score, q))
        q, c, score = q[order], c[order], score[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < neighbours
        yield row[some[q[keep]]], ids[some[q[keep]]], ids[others[c[keep]]], score[keep]


def _searched(neighbours: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_of(batches, "key", limit=1):
            key = table["key"].to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                for columns in _nearest(table.slice(start, end - start), neighbours):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                     ["row", "query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, neighbours: int = 5, sample: int = 16_000,
                       recall: float = 0.97, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The nearest rows, by cosine, of every row for which ``is_query`` (of ``vec_id``) holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    cosine in double precision. Ties go to the smaller id. All rows are
    searched but the query's own.

    Vectors that are null, empty or zero, or hold null or non-finite values,
    take no part, nor do those of another length than most. Repeated rows are
    separate candidates. At most about ``sample`` vectors, drawn by a hash of
    their id, reach this process to learn the parts. A part of any size is
    searched in blocks.
    """
    raw = vectors.select(vectors[f"`{id_column}`"].cast("long").alias("vec_id"),
                         vectors[f"`{vector_column}`"].cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    numbered = raw.where("vec_id is not null").where(usable)
    lengths = numbered.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).orderBy(
        F.desc("rows"), "length").first()
    length, total = (lengths["length"], lengths["rows"]) if lengths else (0, 0)
    numbered = numbered.where(F.size("vector") == length)
    drawn = numbered.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1e6 * min(1.0, sample / max(total, 1)))
    known = drawn.select("vector").toArrow()["vector"].combine_chunks().flatten().to_numpy()
    parts = Partitions(known.reshape(-1, max(length, 1)), total, neighbours, recall)
    sent = vectors.sparkSession.sparkContext.broadcast(parts)

    def routed(probes: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rows = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(sent.value.route(rows, probes)))], [*batch.schema.names, "parts"])
        return run

    schema = "row long, vec_id long, vector array<double>, parts array<long>"
    index = stored(numbered.select(F.monotonically_increasing_id().alias("row"), "vec_id", "vector").mapInArrow(
        routed(1), schema).select("row", "vec_id", "vector", F.col("parts")[0].alias("part")), "vectors")
    queries = index.where(is_query).select("row", "vec_id", "vector").mapInArrow(routed(parts.probes), schema).select(
        "row", "vec_id", "vector", F.explode("parts").alias("part"))
    # One row per part: how many blocks its candidates and its queries make.
    blocks = index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("held")).join(
        queries.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("asked")), "part")

    def spread(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, theirs = F.pmod(F.xxhash64("row"), own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        pair = rows.join(F.broadcast(blocks), "part").select("row", "vec_id", "vector", "part", mine.alias("mine"),
                                                             theirs.alias("theirs"))
        held, asked = ("theirs", "mine") if asks else ("mine", "theirs")
        return pair.select(F.xxhash64("part", held, asked).alias("key"), F.lit(asks).alias("asks"), "row", "vec_id", "vector")

    found = spread(index, "held", "asked", False).unionByName(spread(queries, "asked", "held", True)).repartition(
        "key").sortWithinPartitions("key").mapInArrow(
        _searched(neighbours), "row long, query_id long, vec_id long, score double")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")
