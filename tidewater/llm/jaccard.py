"""Join of documents whose word shingles overlap, with Bayesian candidate pruning.

Documents with equal shingle sets form one *text class*. Each class gets a
MinHash signature. Classes that agree on a band of it are compared value by
value, a few at a time; a pair is dropped as soon as the posterior probability
that its Jaccard similarity reaches the threshold falls below the tolerance.
What survives ties the classes into candidate groups. Inside a group every
pair is pruned the same way again and the rest is verified exactly.

Large buckets and groups are cut into blocks, and tasks compare pairs of
blocks. They return link counts and a spanning forest, never all pairs. Copies
of one text cost nothing more than the text. Among *different* texts that are
all alike each link is counted, so comparisons there grow with the square of
their number; and as each block meets every other, so do the rows sent to the
tasks, divided by the size of a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.store import batches_of, frugal, key_filter, may_hold, stored
from tidewater.llm.words import blocks, mixed, shingles, word_hashes

VALUES = 96
BAND = 4
STEP = 16
# Classes to a block: signatures alone are small, shingle sets aren't.
SIGNATURE_BLOCK, SET_BLOCK = 2_048, 256


def needed_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """Fewest equal values, after each step, that keep a pair.

    With a uniform prior, P(similarity >= t | m of n equal) is the
    probability of at most m successes in n + 1 trials of chance t.
    """
    def posterior(n: int, m: int) -> float:
        return sum(comb(n + 1, i) * threshold ** i * (1 - threshold) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if posterior(n, m) >= tolerance) for n in range(STEP, VALUES + 1, STEP)}


def _classes(texts: list[str | None], words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of the first text, distinct shingles and their bounds, for each block of texts."""
    for first, last in blocks(texts):
        grams, bounds = shingles(*word_hashes(texts[first:last]), words)
        owner = np.repeat(np.arange(last - first), np.diff(bounds))
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), dtype=bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        yield first, grams[new], np.concatenate(([0], np.cumsum(np.bincount(owner[new], minlength=last - first))))


def _signed(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts that have words: their indexes, class hashes and signatures."""
    some = np.flatnonzero(np.diff(bounds))
    if not len(some):
        return some, np.zeros(0, np.uint64), np.zeros((0, VALUES), np.uint32)
    start = bounds[some]
    node = mixed(np.add.reduceat(mixed(grams), start) + np.diff(bounds)[some].astype(np.uint64))
    factors = np.random.default_rng(7).integers(0, 2 ** 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values = np.empty((len(some), VALUES), dtype=np.uint32)
    for k, factor in enumerate(factors):
        values[:, k] = np.minimum.reduceat(grams * factor, start) >> np.uint64(32)
    return some, node, values


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            nodes, values = np.zeros(len(texts), dtype=np.uint64), [None] * len(texts)
            for first, grams, bounds in _classes(texts, words):
                some, node, signature = _signed(grams, bounds)
                nodes[first + some] = node
                for i, row in zip(some, signature, strict=True):
                    values[first + i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(nodes.view(np.int64), mask=np.array([v is None for v in values], dtype=bool)),
                 pa.array(values, pa.binary())], ["id", "node", "signature"])
    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and band: the hash of the band's values."""
    for batch in batches:
        values = _matrix(batch["signature"])
        bands = values.reshape(len(values), -1, BAND).astype(np.uint64)
        hashes = np.repeat(np.arange(bands.shape[1], dtype=np.uint64)[None], len(values), axis=0)
        for k in range(BAND):
            hashes = mixed(hashes + bands[:, :, k])
        yield pa.RecordBatch.from_arrays(
            [pa.array(hashes.ravel().view(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), bands.shape[1]))],
            ["bucket", "node"])


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint32).reshape(-1, VALUES)


def _block_pairs(df: DataFrame, key: str, members: Column, block: int) -> DataFrame:
    """Each row once per pair of blocks that its own block is in; ``part`` names the pair.

    ``half`` tells the two blocks of a pair apart: it is -1 where a block
    meets itself, and there all rows are compared.
    """
    count = F.ceil(members / block)
    return df.withColumn("blocks", count).withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn(
        "part", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).withColumn(
        "half", F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))).drop("blocks", "own", "other")


def _likely_pairs(table: pa.Table, need: dict[int, int],
                  wanted: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of one part that pass the incremental comparison, in bounded portions.

    ``wanted`` is asked before each portion which of its pairs to compare.
    """
    part, half = table["part"].to_numpy(), table["half"].to_numpy()
    values = _matrix(table["signature"])
    for distance in range(1, len(part)):
        left = np.flatnonzero(part[distance:] == part[:-distance])
        if not len(left):
            return
        right = left + distance
        meet = (half[left] == -1) | (half[left] != half[right])
        if wanted:
            meet &= wanted(left, right)
        left, right = left[meet], right[meet]
        equal = np.zeros(len(left), dtype=np.int64)
        for done in range(0, VALUES, STEP):
            equal += (values[left, done:done + STEP] == values[right, done:done + STEP]).sum(axis=1)
            keep = equal >= need[done + STEP]
            left, right, equal = left[keep], right[keep], equal[keep]
        if len(left):
            yield left, right


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row is tied to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _joined_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``root`` after more rows were tied."""
    return _roots(len(root), np.concatenate((left, np.arange(len(root)))), np.concatenate((right, root)))


def _tied(table: pa.Table, need: dict[int, int]) -> np.ndarray:
    """The smallest row that each row is tied to by pairs that survive pruning.

    Rows that are tied already aren't compared again, so texts that are all
    alike cost little here.
    """
    root = np.arange(table.num_rows)
    for left, right in _likely_pairs(table, need, lambda a, b: root[a] != root[b]):
        root = _joined_roots(root, left, right)
    return root


def _candidates(need: dict[int, int]):
    """Ties between classes of a bucket that survive pruning, as a spanning forest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_of(batches, "part"):
            root, node = _tied(table, need), table["node"].to_numpy()
            tied = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["node", "other"])
    return run


def _sets(words: int, wanted):
    """Shingle sets and signatures of the classes that may be in a candidate group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            seen: set[int] = set()
            for _, grams, bounds in _classes(texts, words):
                some, node, signature = _signed(grams, bounds)
                rows = [i for i in np.flatnonzero(may_hold(wanted.value, node))
                        if not (int(node[i]) in seen or seen.add(int(node[i])))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[rows].view(np.int64)),
                     pa.array([signature[i].tobytes() for i in rows], pa.binary()),
                     pa.array([grams[bounds[some[i]]:bounds[some[i] + 1]].tobytes() for i in rows], pa.binary())],
                    ["node", "signature", "grams"])
    return run


def _verified(need: dict[int, int], threshold: float):
    """Per class of a part: linked documents, linked classes, and a tie of the spanning forest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_of(batches, "part", limit=2_000):
            size = table.num_rows
            copies, node = table["copies"].to_numpy(), table["node"].to_numpy()
            grams = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()]
            links, alike = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
            root = np.arange(size)
            for left, right in _likely_pairs(table, need):
                shared = np.array([len(np.intersect1d(grams[a], grams[b], assume_unique=True))
                                   for a, b in zip(left, right, strict=True)])
                union = np.array([len(grams[a]) + len(grams[b]) for a, b in zip(left, right, strict=True)]) - shared
                true = shared >= threshold * union
                left, right = left[true], right[true]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                np.add.at(alike, left, 1)
                np.add.at(alike, right, 1)
                if len(left):
                    root = _joined_roots(root, left, right)
            some = np.flatnonzero(alike)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some]), pa.array(alike[some])],
                ["node", "other", "links", "alike"])
    return run


def similar_documents(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its group of similar documents and its number of links.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``. Columns: the id,
    ``class_id`` (smallest id of the documents it is tied to by any chain of
    links, its own if none), ``n_links`` (other documents it is linked with,
    copies included) and ``n_similar_texts`` (different texts among them).

    A text of fewer words than a shingle has one shingle, all its words. Null
    and empty texts have none and are linked with nothing. Repeated rows count
    as documents of their own. Null ids never name a class unless all ids of
    the class are null. Pairs at exactly the threshold are missed with a
    probability below 1e-4 where no third text ties them.
    """
    need = needed_matches(threshold, tolerance)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(frugal(_signatures(words)), f"id {id_type}, node long, signature binary"), "signatures")
    classes = stored(signed.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("signature").alias("signature")), "classes")
    bands = classes.select("node", "signature").mapInArrow(_bands, "bucket long, node long")
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(bands.join(crowded, "bucket"), "bands")
    signatures = classes.select("node", "signature")
    ties = _block_pairs(members, "bucket", F.col("members"), SIGNATURE_BLOCK).join(signatures, "node").repartition(
        "part").sortWithinPartitions("part").mapInArrow(_candidates(need), "node long, other long")
    groups = components(ties, "node", "other")
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    wanted = key_filter(groups, "node")
    sets = texts.select("text").mapInArrow(frugal(_sets(words, wanted)), "node long, signature binary, grams binary").groupBy(
        "node").agg(F.any_value("signature").alias("signature"), F.any_value("grams").alias("grams"))
    grouped = groups.join(sizes, "root").join(classes.select("node", "copies"), "node")
    links = stored(
        _block_pairs(grouped, "root", F.col("members"), SET_BLOCK).join(sets, "node").repartition("part").sortWithinPartitions(
            "part").mapInArrow(frugal(_verified(need, threshold)), "node long, other long, links long, alike long"), "links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("alike").alias("alike"))
    rooted = classes.select("node", "first_id", "copies").join(components(links, "node", "other"), "node", "left")
    named = rooted.where("root is not null").groupBy("root").agg(F.min("first_id").alias("class_id"))
    # Only classes with copies or links say more than the document itself does.
    known = rooted.where("root is not null or copies > 1").join(named, "root", "left").join(
        counts, "node", "left").select("node", F.coalesce("class_id", "first_id").alias("class_id"),
                                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                       F.coalesce("alike", F.lit(0)).alias("n_similar_texts"))
    return signed.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_similar_texts", F.lit(0)).cast("long").alias("n_similar_texts"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without their near-duplicates: of each group the smallest id stays, with all columns.

    Of rows that repeat both id and text one stays. Documents without words
    and documents without an id always stay.
    """
    found = similar_documents(docs, id_column=id_column, text_column=text_column, **options).groupBy(id_column).agg(
        F.count("*").alias("rows"), F.max(F.col("class_id") != F.col(id_column)).alias("other"))
    marks = stored(found.where("other or rows > 1"), "near-duplicates")
    kept = docs.join(marks.where("other").select(id_column), id_column, "left_anti")
    repeated = marks.where("rows > 1 and not other").select(id_column)
    if not repeated.isEmpty():
        kept = kept.join(repeated, id_column, "left_anti").unionByName(
            kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column, text_column]))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])
