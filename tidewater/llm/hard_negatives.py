"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors that meet the same candidates are joined by a spanning tree of short
edges. All candidates are scored against the tree's root. From there every
anchor inherits bounds: moving from a parent to a child at distance ``d``
changes the score of a candidate of length ``n`` by ``d * n`` at most. Only
candidates whose bounds overlap the scores that are looked for are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.products import exact_type, first_rows, matrix, meeting_blocks, meetings, ranked, together, whole_vectors
from tidewater.llm.store import stored


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """``(row, parent, distance)`` of a minimum spanning tree, parents first; the root is row 0 with parent -1."""
    near, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    left = np.ones(len(vectors), dtype=bool)
    tree, row, distance = [], 0, 0.0
    for _ in range(len(vectors)):
        tree.append((row, int(parent[row]), distance))
        left[row] = False
        lengths = np.sqrt(((vectors - vectors[row]) ** 2).sum(axis=1))
        closer = left & (lengths < near)
        near[closer], parent[closer] = lengths[closer], row
        row = int(np.argmin(np.where(left, near, np.inf)))
        distance = float(near[row])
    return tree


class _Scores:
    """Scores of one block of candidates along the tree of one block of anchors."""

    def __init__(self, held: pa.Table, asked: pa.Table):
        self.ids, self.row, self.label = (held[c].to_numpy() for c in ("vec_id", "row", "label"))
        self.norms = held["norm"].to_numpy()
        kind = exact_type(self.norms, asked["norm"].to_numpy())
        self.vectors, self.anchors = matrix(held).astype(kind), matrix(asked).astype(kind)

    def windows(self, window) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the candidates, with their scores, whose bounds overlap its window.

        ``window(anchor, low, high)`` gives the least and largest score looked
        for, and which candidates count, once their bounds are known.
        """
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        tree = spanning_tree(self.anchors.astype(np.float64))
        children = np.bincount([p for _, p, _ in tree if p >= 0], minlength=len(tree))
        for anchor, parent, distance in tree:
            if parent < 0:
                low, high = np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf)
            else:
                # Sums of squares are rounded: a little more than the distance keeps the bounds true.
                reach = distance * self.norms * (1 + 1e-9) + 1e-6
                low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
                children[parent] -= 1
                if not children[parent]:
                    del bounds[parent]
            least, most, counts = window(anchor, low, high)
            near = np.flatnonzero((high >= least) & (low <= most) & counts) if parent >= 0 else np.arange(len(low))
            scores = (self.vectors[near] @ self.anchors[anchor]).astype(np.int64)
            low[near] = high[near] = scores
            if children[anchor]:
                bounds[anchor] = (low, high)
            fits = (scores >= least) & (scores <= most) & counts[near]
            yield anchor, near[fits], scores[fits]


def _positives(held: pa.Table, asked: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each anchor's own label."""
    scores, own, label = _Scores(held, asked), asked["row"].to_numpy(), asked["label"].to_numpy()

    def window(anchor, low, high):
        counts = (scores.label == label[anchor]) & (scores.row != own[anchor])
        sure = low[counts]  # at least `count` rows score as high as the `count`-th largest lower bound
        least = np.partition(sure, len(sure) - count)[len(sure) - count] if len(sure) > count else -np.inf
        return least, np.inf, counts

    for anchor, rows, found in scores.windows(window):
        best = first_rows(found, scores.ids[rows], count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(best), own[anchor])), pa.array(scores.row[rows[best]]),
             pa.array(scores.ids[rows[best]]), pa.array(found[best])], ["row", "positive_row", "positive_id", "positive_score"])


def _negatives(held: pa.Table, asked: pa.Table, count: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each positive the best candidates of other labels within its window."""
    scores, own, label = _Scores(held, asked), asked["row"].to_numpy(), asked["label"].to_numpy()
    positives = asked["positives"].to_pylist()

    def least_of(score: int) -> int:
        return -(-score * percent // 100)

    def window(anchor, low, high):
        ends = [p["positive_score"] for p in positives[anchor]]
        return least_of(min(ends)), max(ends), scores.label != label[anchor]

    for anchor, rows, found in scores.windows(window):
        for p in positives[anchor]:
            top = p["positive_score"]
            some = np.flatnonzero((found <= top) & (found >= least_of(top)))
            best = some[first_rows(found[some], scores.ids[rows[some]], count)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(best), v)) for v in (own[anchor], p["positive_row"], p["positive_id"], top)]
                + [pa.array(scores.ids[rows[best]]), pa.array(found[best])],
                ["row", "positive_row", "positive_id", "positive_score", "negative_id", "negative_score"])


def _met(search, *options):
    """``search`` applied to the candidates and anchors of each key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in meetings(batches):
            yield from together(search(held, asked, *options))
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """Hard negatives for each anchor (a row for which ``is_anchor``, of ``vec_id``, holds) and positive.

    An anchor's positives are the ``positives`` other rows of its label with
    the largest inner products. Its hard negatives are, for each of them, the
    ``negatives`` best rows of other labels among those that score at least
    ``percent`` of the positive's score and at most as much. Fewer only if
    there are fewer; a positive with a score below 0 has none. Ties go to the
    smaller id. Each component ``x`` counts as ``floor(scale * x)``.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows without a
    label, or whose vector can't be compared, take no part: see
    :func:`whole_vectors`. Repeated rows are rows of their own.
    """
    rows = whole_vectors(vectors, scale, id_column, vector_column, label_column)
    anchors = rows.where(is_anchor)
    best = ranked(meeting_blocks(rows, anchors).mapInArrow(
        _met(_positives, positives), "row long, positive_row long, positive_id long, positive_score long"),
        ["row"], "positive_score", "positive_id", positives)
    looked_for = stored(best.where("positive_score >= 0").groupBy("row").agg(F.collect_list(
        F.struct("positive_row", "positive_id", "positive_score")).alias("positives")), "positives")
    found = meeting_blocks(rows, anchors.join(looked_for, "row")).mapInArrow(
        _met(_negatives, negatives, percent), "row long, positive_row long, positive_id long, positive_score long, "
                                              "negative_id long, negative_score long")
    return ranked(found, ["row", "positive_row"], "negative_score", "negative_id", negatives).join(
        anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
