"""Exact search for the largest inner products, in buckets of vectors of similar length.

A first look at the longest vectors gives every query a score that its results
must reach. Divided by the lengths of the query and of a bucket's longest
vector, that is the least cosine a result there can have. A bucket whose least
cosine is above 1 is skipped. In the others each query takes the rule that
leaves fewer rows: only vectors that are long enough, or only those whose
coordinates lie where the cosine allows. Products decide about what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.products import exact_type, first_rows, matrix, meeting_blocks, meetings, ranked, whole_vectors
from tidewater.llm.store import stored
from tidewater.operators.ordered import quantile_ranges

# Vectors of the first look, and the most buckets of similar length.
LEADERS, BUCKETS = 4_096, 64
# Bounds are computed in floating point: they give way by this much.
SLACK = 1e-9


def _first_look(leaders: Broadcast, count: int):
    """The ``count``-th largest product of each query with the leaders; minus infinity if there are fewer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors, norms = leaders.value
        for batch in batches:
            least = np.full(batch.num_rows, -np.inf)
            if len(rows) > count and batch.num_rows:
                table = pa.Table.from_batches([batch])
                kind = exact_type(norms, table["norm"].to_numpy())
                scores = (matrix(table).astype(kind) @ vectors.T.astype(kind)).astype(np.float64)
                scores[table["row"].to_numpy()[:, None] == rows] = -np.inf
                least = np.partition(scores, len(rows) - count, axis=1)[:, len(rows) - count]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], [*batch.schema.names, "least"])
    return run


def allowed_range(coordinate: np.ndarray, cosine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a coordinate of a unit vector can lie if its cosine to another, with ``coordinate`` there, is enough."""
    own, reach = np.arccos(np.clip(coordinate, -1, 1)), np.arccos(np.clip(cosine, -1, 1))
    return np.cos(np.minimum(np.pi, own + reach)) - SLACK, np.cos(np.maximum(0, own - reach)) + SLACK


def _candidates(vectors: np.ndarray, norms: np.ndarray, asked: np.ndarray, asked_norms: np.ndarray, least: np.ndarray,
                coordinates: int = 3) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the rows that its bounds leave. ``norms`` ascend."""
    with np.errstate(divide="ignore", invalid="ignore"):
        unit = np.where(norms[:, None] > 0, vectors / norms[:, None], 0)
        asked_unit = np.where(asked_norms[:, None] > 0, asked / asked_norms[:, None], 0)
        # Without a positive score to reach there is no bound; nothing reaches one without length.
        shortest = np.where(least > 0, least / asked_norms * (1 - SLACK), 0)
        cosine = np.where(least > 0, least / (asked_norms * norms[-1]) - SLACK, -1)
    cosine = np.where(np.isnan(cosine), 2, cosine)
    start = np.searchsorted(norms, shortest)
    order, ordered = np.argsort(unit, axis=0), np.sort(unit, axis=0)
    strongest = np.argsort(-np.abs(asked_unit), axis=1)[:, :coordinates]
    low, high = allowed_range(np.take_along_axis(asked_unit, strongest, axis=1), cosine[:, None])
    for q in np.flatnonzero(cosine <= 1):
        first = strongest[q, 0]
        a, b = np.searchsorted(ordered[:, first], [low[q, 0], high[q, 0]])
        if b - a >= len(norms) - start[q]:
            yield q, np.arange(start[q], len(norms))
            continue
        rows = order[a:b, first]
        for f, bottom, top in zip(strongest[q, 1:], low[q, 1:], high[q, 1:], strict=True):
            rows = rows[(unit[rows, f] >= bottom) & (unit[rows, f] <= top)]
        yield q, rows[rows >= start[q]]


def _largest(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in meetings(batches):
            held = held.sort_by("norm")
            norms, asked_norms = held["norm"].to_numpy(), asked["norm"].to_numpy()
            kind = exact_type(norms, asked_norms)
            vectors, queries = matrix(held).astype(kind), matrix(asked).astype(kind)
            ids, row, own = held["vec_id"].to_numpy(), held["row"].to_numpy(), asked["row"].to_numpy()
            least = asked["least"].to_numpy()
            found: list[tuple[np.ndarray, ...]] = []
            for q, rows in _candidates(vectors, norms, queries, asked_norms, least):
                scores = (vectors[rows] @ queries[q]).astype(np.int64)
                good = (scores >= least[q]) & (row[rows] != own[q])
                rows, scores = rows[good], scores[good]
                best = first_rows(scores, ids[rows], count)
                found.append((np.full(len(best), q), ids[rows[best]], scores[best]))
            if found:
                q, near, scores = (np.concatenate(part) for part in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(own[q]), asked["vec_id"].combine_chunks().take(pa.array(q)),
                                                  pa.array(near), pa.array(scores)], ["row", "query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, is_query: Column, count: int = 10, scale: int = 1024,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The rows with the largest inner products for every row for which ``is_query`` (of ``vec_id``) holds.

    Each component ``x`` counts as ``floor(scale * x)``, so that products are
    whole numbers and exact. Columns: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. Ties go to the smaller id. All rows are searched
    but the query's own; a query has fewer results only if there are fewer rows.

    Rows that can't be compared take no part: see :func:`whole_vectors`. Zero
    vectors and repeated rows are candidates like all others.
    """
    rows = whole_vectors(vectors, scale, id_column, vector_column).drop("label")
    longest = rows.orderBy(F.desc("norm"), "row").limit(LEADERS).toArrow()
    first = vectors.sparkSession.sparkContext.broadcast(
        (longest["row"].to_numpy(), matrix(longest) if len(longest) else np.zeros((0, 1)), longest["norm"].to_numpy()))
    buckets = min(BUCKETS, -(-rows.count() // LEADERS))
    held = quantile_ranges(rows, "norm", "bucket", buckets) if buckets > 1 else rows
    lengths = held.groupBy("bucket").agg(F.max("norm").alias("longest")).collect()  # one row a bucket
    schema = "row long, vec_id long, vector array<long>, norm double, least double"
    asked = stored(rows.drop("bucket").where(is_query).mapInArrow(_first_look(first, count), schema), "queries")
    reached = F.array(*[F.when(F.col("norm") * b["longest"] * (1 + SLACK) >= F.col("least"), F.lit(b["bucket"]))
                        for b in lengths]).cast("array<int>")
    asked = asked.withColumn("bucket", F.explode(F.array_compact(reached)))
    found = meeting_blocks(held, asked).mapInArrow(_largest(count), "row long, query_id long, vec_id long, score long")
    return ranked(found, ["row"], "score", "vec_id", count).select("query_id", "rank", "vec_id", "score")
