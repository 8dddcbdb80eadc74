"""Keys, dependencies and references that hold in stored tables, as candidates for quality rules.

Combinations of columns are searched by size. The rows are grouped by all
combinations that are still open: a combination is a key if no group has two
rows, and determines a column if no group has two values of it. One group that
breaks a rule refutes it, so large tables are first grouped in part, by whole
groups; only what no such group refutes is decided over all rows. Whatever
contains a rule that holds is not looked at again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

#: Of so many groups one is looked at first, and then one of so many, in tables with LEAST_GROUPS times as many rows.
PARTS = (64, 8)
LEAST_GROUPS = 2000

RULES = "table_name STRING, kind STRING, columns STRING, target_table STRING, target_column STRING"


def _plain(table: DataFrame) -> DataFrame:
    """The columns that hold single values."""
    return table.select(*[F.col(f"`{f.name}`") for f in table.schema.fields if isinstance(f.dataType, AtomicType)])


def _hashed(table: DataFrame, names: list[str]) -> DataFrame:
    """Two hashes of each value, null for none: equal values have equal hashes, and numbers need little room."""
    none = F.lit(None).cast("long")
    return table.select(*[F.array(*[F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.lit(seed), f"`{c}`")) for c in names], none).alias(h)
                          for seed, h in enumerate("vw")])


def _groups(hashed: DataFrame, names: list[str], sets: dict[tuple[str, ...], list[str]], part: int = 1) -> dict[tuple[str, ...], dict]:
    """For each set of columns, over groups without nulls in it: the largest, and per target of the set whether values differ.

    The sets are of one size. With ``part`` above 1, about one group of so many
    is looked at, with all of its rows.
    """
    at, size, width = {c: i for i, c in enumerate(names)}, len(next(iter(sets))), max(map(len, sets.values()))
    # Position len(names) of the hashes is always null and stands for a target that a set does not have.
    each = [F.struct(F.lit(i).alias("set"), *[F.lit(at[c]).alias(f"c{j}") for j, c in enumerate(s)],
                     *[F.lit(at[c]).alias(f"t{j}") for j, c in enumerate(targets)],
                     *[F.lit(len(names)).alias(f"t{j}") for j in range(len(targets), width)]) for i, (s, targets) in enumerate(sets.items())]
    values = [F.col("v")[F.col(f"c{j}")] for j in range(size)]
    rows = hashed.select("v", "w", F.inline(F.array(*each))).where(reduce(lambda a, b: a & b, [v.isNotNull() for v in values])).select(
        "set", F.xxhash64(*values).alias("a"), F.xxhash64(*[F.col("w")[F.col(f"c{j}")] for j in range(size)]).alias("b"),
        *[F.col("v")[F.col(f"t{j}")].alias(f"y{j}") for j in range(width)]).where(F.pmod("a", F.lit(part)) == 0)
    ends = [f(f"y{j}").alias(f"{n}{j}") for j in range(width) for n, f in (("low", F.min), ("high", F.max))]
    groups = rows.groupBy("set", "a", "b").agg(F.count("*").alias("rows"), *ends)
    differ = [F.bool_or(F.col(f"low{j}") != F.col(f"high{j}")).alias(f"differ{j}") for j in range(width)]
    found = {r["set"]: r for r in groups.groupBy("set").agg(F.max("rows").alias("largest"), *differ).collect()}  # one row a set
    return {s: {"largest": found[i]["largest"], **{c: found[i][f"differ{j}"] for j, c in enumerate(targets)}}
            for i, (s, targets) in enumerate(sets.items()) if i in found}


def keys_and_dependencies(table: DataFrame) -> tuple[list[tuple[str, ...]], list[tuple[tuple[str, ...], str]]]:
    """All minimal keys, and all minimal dependencies of one column on others, of a table.

    A key has no nulls. A dependency ignores rows with a null in any of its
    columns, of which some must remain.
    """
    table = _plain(table)
    names = sorted(table.columns)
    filled = table.agg(F.count("*").alias("_all"), *[F.count(f"`{c}`").alias(c) for c in names]).first()
    hashed = _hashed(table, names)
    keys: list[tuple[str, ...]] = []
    determined: dict[str, list[tuple[str, ...]]] = {c: [] for c in names}

    def known(rules: Iterable[tuple[str, ...]], columns: tuple[str, ...]) -> bool:
        return any(set(r) <= set(columns) for r in rules)

    for size in range(1, len(names) + 1 if filled["_all"] else 0):
        open_ = {s: [c for c in names if c not in s and not known(determined[c], s)] for s in combinations(names, size)}
        may_be_key = {s for s in open_ if all(filled[c] == filled["_all"] for c in s) and not known(keys, s)}
        for part in [p for p in PARTS if filled["_all"] >= p * LEAST_GROUPS] + [1]:
            open_ = {s: targets for s, targets in open_.items() if targets or s in may_be_key}
            found = _groups(hashed, names, open_, part) if open_ else {}
            may_be_key -= {s for s, f in found.items() if f["largest"] > 1}
            if part > 1:
                open_ = {s: [c for c in targets if not found.get(s, {}).get(c)] for s, targets in open_.items()}
        keys += [s for s in found if s in may_be_key]
        for s, f in found.items():
            for c in open_[s]:
                if f[c] is False:  # null: no row has values in all of the columns
                    determined[c].append(s)
    return keys, [(s, c) for c, sets in determined.items() for s in sets]


def inclusions(tables: dict[str, DataFrame]) -> list[tuple[tuple[str, str], tuple[str, str]]]:
    """Pairs of columns of different tables, equal in type: all values of the first occur in the second.

    Each distinct value is grouped once with the columns that hold it. Only
    the different sets of columns, not the values, are brought together.
    """
    columns = [(t, f.name, f.dataType.simpleString()) for t, df in tables.items() for f in _plain(df).schema.fields]
    values = None
    for t, df in tables.items():
        mine = [F.struct(F.lit(i).alias("at"), F.lit(kind).alias("kind"), F.col(f"`{c}`").cast("string").alias("value"))
                for i, (name, c, kind) in enumerate(columns) if name == t]
        part = df.select(F.inline(F.array(*mine))).where("value IS NOT NULL")
        values = part if values is None else values.unionByName(part)
    holders = [set(r[0]) for r in values.groupBy("kind", "value").agg(F.array_sort(F.collect_set("at")).alias("held")).select(
        "held").distinct().collect()]
    found = []
    for i, (table, column, _) in enumerate(columns):
        mine = [h for h in holders if i in h]
        found += [((table, column), columns[j][:2]) for j in (set.intersection(*mine) if mine else set()) if columns[j][0] != table]
    return found


def learned_rules(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every minimal key and dependency, and every inclusion between tables, one row each."""
    rules = []
    for name, table in tables.items():
        keys, dependencies = keys_and_dependencies(table)
        rules += [(name, "key", ",".join(k), None, None) for k in keys]
        rules += [(name, "dependency", ",".join(s), name, c) for s, c in dependencies]
    rules += [(*held, *other) for held, other in (((t, "inclusion", c), o) for (t, c), o in inclusions(tables))]
    return spark.createDataFrame(rules, RULES)
