"""Sign-ups of the same person under different ids, linked by what they have in common.

Sign-ups that share an email, phone, home or name are compared field by field.
How much each outcome says is learned without examples: the comparisons are
taken for a mixture of pairs of one person and pairs of two, and expectation
maximisation finds both from nothing but the counts of outcomes. Pairs that are
likelier one person than two are links; people are what links join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import work_path

# Letters with marks, and the plain letters that are typed for them.
MARKED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"
FIELDS = ("first", "last", "email", "phone", "home")
# Outcomes of a comparison: a value is missing, differs, fits as an initial, is close, or is equal.
MISSING, DIFFERENT, INITIAL, CLOSE, EQUAL = range(5)


def tidy(signups: DataFrame, key: str = "signup_id") -> DataFrame:
    """Names, emails, phones and homes in the form in which they are compared; empty ones null."""
    def text(name: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))

    def filled(value: Column) -> Column:
        return F.when(value != "", value)

    name = F.translate(text("name"), MARKED, PLAIN)
    turned = F.contains(name, F.lit(","))
    first = F.when(turned, F.substring_index(name, ",", -1)).when(F.contains(name, F.lit(" ")), F.regexp_extract(name, r"^(.*) [^ ]+$", 1))
    last = F.when(turned, F.substring_index(name, ",", 1)).otherwise(F.substring_index(name, " ", -1))
    street = F.regexp_replace(text("street"), r" (street|str\.?|st\.?)$", "")
    return signups.select(
        F.col(key).alias("id"), filled(F.trim(F.replace(first, F.lit("."), F.lit("")))).alias("first"), filled(F.trim(last)).alias("last"),
        filled(text("email")).alias("email"), filled(F.regexp_replace("phone", "[^0-9]", "")).alias("phone"),
        filled(street).alias("street"), F.concat_ws(" ", filled(street), text("postcode")).alias("_home")).withColumn(
        "home", F.when(F.col("street").isNotNull(), F.col("_home"))).drop("_home", "street")


def candidate_pairs(people: DataFrame, near: int = 10, crowd: int = 1_000) -> DataFrame:
    """Pairs of sign-ups ``a`` and ``b`` worth comparing.

    Those that share a value are put in order of their names, and each meets
    the next ``near``. Values shared by more than ``crowd``, such as a
    company's phone, only bring together those who share a last name, too.
    """
    shared = F.explode(F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), c)) for c in ("email", "phone", "home")], F.when(
        F.col("first").isNotNull(), F.xxhash64(F.lit("name"), "first", "last")))))
    row = F.struct("id", *FIELDS)
    rows = people.select(shared.alias("shared"), row.alias("row"))
    crowds = rows.groupBy("shared").agg(F.count("*").alias("members")).where("members > 1")
    place = F.when(F.col("members") > crowd, F.xxhash64("shared", "row.last")).otherwise(F.col("shared"))
    order = Window.partitionBy("place").orderBy("row.last", "row.first", "row.id")
    met = rows.join(crowds, "shared").select(place.alias("place"), "row").withColumn(
        "next", F.collect_list("row").over(order.rowsBetween(1, near)))
    pairs = met.select(F.col("row").alias("a"), F.explode("next").alias("b"))
    return pairs.where("a.id != b.id").select(F.when(F.col("a.id") < F.col("b.id"), F.struct("a", "b")).otherwise(
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"))).alias("pair")).select("pair.*").dropDuplicates(["a", "b"])


def outcomes(pairs: DataFrame) -> DataFrame:
    """The outcome of each field's comparison."""
    def outcome(field: str) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        result = F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
        if field in ("first", "last"):
            short = F.least(F.length(a), F.length(b))
            result = result.when((short == 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1)), INITIAL).when(
                (short > 3) & (F.levenshtein(a, b) <= F.when(short > 5, 2).otherwise(1)), CLOSE)
        return result.otherwise(DIFFERENT).alias(field)

    return pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), *[outcome(f) for f in FIELDS])


@dataclass
class Weights:
    """What each outcome says: the log of how much likelier it is for one person than for two, per field and outcome."""

    share: float
    evidence: np.ndarray

    def total(self) -> Column:
        """The log odds that a compared pair is one person."""
        total = F.lit(float(np.log(self.share / (1 - self.share))))
        for field, weights in zip(FIELDS, self.evidence, strict=True):
            total = total + F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col(field) + 1)
        return total


def learn_weights(compared: DataFrame, rounds: int = 200) -> Weights:
    """Expectation maximisation over the counts of outcomes, a few hundred rows however many pairs there are.

    Starts from the belief that one person's values agree more often. A
    missing value says nothing.
    """
    counts = compared.groupBy(*FIELDS).count().collect()
    seen = np.array([[r[f] for f in FIELDS] for r in counts], dtype=np.int64).reshape(-1, len(FIELDS))
    n = np.array([r["count"] for r in counts], dtype=np.float64)
    same = np.tile([1, 0.1, 0.1, 0.3, 0.5], (len(FIELDS), 1))
    other = np.tile([1, 0.8, 0.05, 0.05, 0.1], (len(FIELDS), 1))
    share, fields = 0.5, np.arange(len(FIELDS))
    for _ in range(rounds if len(n) else 0):
        odds = [np.log(p) + np.log(t[fields, seen]).sum(axis=1) for p, t in ((share, same), (1 - share, other))]
        likely = 1 / (1 + np.exp(np.clip(odds[1] - odds[0], -500, 500)))
        share = float(np.clip((n * likely).sum() / n.sum(), 1e-6, 1 - 1e-6))
        for table, weight in ((same, n * likely), (other, n * (1 - likely))):
            for f in fields:
                held = np.bincount(seen[:, f], weight, minlength=5)[1:] + 0.5
                table[f, 1:] = held / held.sum()
    return Weights(share, np.log(same / other))


def joined(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``id`` and ``group``, the smallest id that it is linked with by any chain.

    Every pass takes the smallest group around each id, then that group's own
    group, so chains shorten quickly. Passes are stored.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = work_path(spark, "links")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    both = stored(links.select(F.col(left).alias("id"), F.col(right).alias("near")).unionByName(
        links.select(F.col(right).alias("id"), F.col(left).alias("near"))).distinct())
    groups, before = stored(both.groupBy("id").agg(F.least(F.min("near"), "id").alias("group"))), None
    while True:
        mark = groups.agg(F.count("*"), F.sum(F.col("group").cast("decimal(38,0)"))).first()
        if mark == before:
            return groups
        before = mark
        around = both.join(groups.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("group").alias("least"))
        nearer = groups.join(around, "id").select("id", F.least("group", "least").alias("group"))
        jump = groups.select(F.col("id").alias("group"), F.col("group").alias("further"))
        groups = stored(nearer.join(jump, "group", "left").select("id", F.least("group", "further").alias("group")))


def linked_people(signups: DataFrame, threshold: float = 0.0, key: str = "signup_id") -> tuple[DataFrame, Weights]:
    """``signup_id`` and ``person_id``, the lowest id of the same person's sign-ups; and the weights that were learned.

    ``threshold`` is the log odds from which a pair is a link. A sign-up
    without name, email, phone and street stands alone.
    """
    path = work_path(signups.sparkSession, "compared_signups")
    outcomes(candidate_pairs(tidy(signups, key))).write.parquet(path)
    compared = signups.sparkSession.read.parquet(path)
    weights = learn_weights(compared)
    groups = joined(compared.where(weights.total() > threshold))
    return signups.select(F.col(key).alias("id")).join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("group", "id").alias("person_id")), weights


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """The learned weight of each field and outcome."""
    names = ("missing", "different", "initial", "close", "equal")
    return spark.createDataFrame([(f, o, float(w)) for f, row in zip(FIELDS, weights.evidence, strict=True)
                                  for o, w in zip(names, row, strict=True)], "field STRING, outcome STRING, weight DOUBLE")


def agreement(people: DataFrame, cards: DataFrame, key: str = "signup_id", card: str = "loyalty_card") -> tuple[float | None, float | None]:
    """(precision, recall) of pairs taken for one person, judged by the cards that some of them gave."""
    known = people.join(cards.where(F.col(card).isNotNull()).select(key, card), key)

    def pairs(*columns: str) -> int:
        return int(known.groupBy(*columns).count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0)

    right, taken, true = pairs("person_id", card), pairs("person_id"), pairs(card)
    return right / taken if taken else None, right / true if true else None
