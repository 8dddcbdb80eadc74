"""Secret scans: known key formats, and strings too random to be words.

Strings that look like keys are scanned with a sliding window whose Shannon
entropy is kept up to date from the counts of its characters: a character that
enters or leaves changes one count. The limit depends on the character class
of the string. Everything is built from column functions and stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known formats: kind, pattern, the group that holds the secret, and its least length.
# Runs that would be too short are skipped in the pattern where that can't change other matches.
FORMATS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
# Whole runs of key characters with a digit or a capital after a small letter among them; plain words have neither.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{20,}"
# Least entropy, in bits a character, of a window of each class: the fewer characters to choose from, the lower. The
# class is that of the first pattern found, so that a prefix such as "key-" doesn't hide it. Letters of one case alone
# are no class: their entropy is that of words.
CLASSES = (
    # Hexadecimal digits.
    (r"(?<![A-Za-z0-9])(?=[0-9]*[A-Fa-f])([0-9a-f]{20,}|[0-9A-F]{20,})(?![A-Za-z0-9])", 3.0),
    # Letters of one case and digits, base32 among them.
    (r"(?<![A-Za-z0-9])(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])([a-z0-9]{20,}|[A-Z0-9]{20,})(?![A-Za-z0-9])", 3.4),
    # Letters of both cases and digits.
    (r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,}", 3.6),
    # Letters of both cases, unless they are joined words: those have no two capitals in a row, as in "getElementsByName",
    # or long words around an abbreviation, as in "parseXMLDocument".
    (r"(?<![A-Za-z0-9])(?=[A-Z]*[a-z]+[A-Z])(?=[A-Za-z]*[A-Z]([A-Z]|(?![A-Za-z])))"
     r"(?=[a-z][A-Z]|[A-Za-z]*([A-Z][a-z](?![a-z])|[A-Z]{2}[A-Za-z]{0,40}[a-z][A-Z]{2}))[A-Za-z]{20,}(?![A-Za-z0-9])", 3.6),
    # Anything else with a digit.
    (r"[0-9]", 3.8),
)
# Strings that look random but are no secrets: UUIDs, dates and times, placeholders, numbers.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-][0-9-]+Z?$",
    r"(?i)(example|sample|dummy|placeholder|changeme|xxxx)",
    r"^[0-9+/_=-]+$",
)
KINDS = (*(name for name, *_ in FORMATS), "entropy")
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(rows: DataFrame, name: str, pattern: str, group: int) -> DataFrame:
    """Adds the text between matches, the matches, and their secret parts; null where nothing matches."""
    met = F.col("text").rlike(pattern)
    return rows.withColumns({
        f"{name}_gaps": F.when(met, F.split("text", pattern, -1)),
        f"{name}_found": F.when(met, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))),
        f"{name}_part": F.when(met, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))),
    })


def _placed(name: str, kind: int, good) -> Column:
    """The spans of the matches whose secret part is ``good``, from the lengths before them."""
    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.element_at(f"{name}_gaps", i))
        end = start + F.length(F.element_at(f"{name}_found", i))
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(good(F.element_at(f"{name}_part", i)), F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.size(f"{name}_found") > 0, F.aggregate(
        F.sequence(F.lit(1), F.size(f"{name}_found")), start, step, lambda state: state["spans"])).otherwise(
        F.array().cast(SPAN))


def window_entropy(codes: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy of any ``window`` consecutive codes (an array of integers below 128).

    The state holds the count of every code in the window and the sum of
    count * log2(count), from which the entropy follows.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        new, old = F.element_at(codes, i), F.when(i > window, F.element_at(codes, F.greatest(i - window, F.lit(1))))
        entering, leaving = F.element_at(state["counts"], new + 1), F.element_at(state["counts"], old + 1)
        total = state["total"] + F.when(new.eqNullSafe(old), 0.0).otherwise(
            term(entering + 1) - term(entering) + F.coalesce(term(leaving - 1) - term(leaving), F.lit(0.0)))
        counts = F.transform(state["counts"], lambda count, code: count + F.when(code == new, 1).otherwise(0)
                             - F.when(code == old, 1).otherwise(0))
        entropy = F.lit(float(window)).cast("double")
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(i >= window, F.greatest(
            state["most"], F.log2(entropy) - total / window)).otherwise(state["most"]).alias("most"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most"))
    return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda state: state["most"])


def _random(part: Column) -> Column:
    limit = F.coalesce(*[F.when(part.rlike(pattern), least) for pattern, least in CLASSES])
    known = F.lit(False)
    for pattern in ALLOWED:
        known |= part.rlike(pattern)
    return ~known & limit.isNotNull() & (window_entropy(F.transform(F.split(part, ""), F.ascii)) >= limit)


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``doc`` (the whole input row as a struct) and ``spans`` of the secrets in its text.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``,
    the index in ``KINDS``; spans are ordered by start, then kind. Spans of
    known formats may overlap. A random string is added unless a known format
    covers all of it. Null and empty texts have no spans; rows are neither
    dropped nor merged.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                       F.coalesce(docs[f"`{text_column}`"], F.lit("")).alias("text"))
    for name, pattern, group, _ in FORMATS:
        rows = _matches(rows, name, pattern, group)
    rows = _matches(rows, "entropy", CANDIDATE, 0)
    known = F.concat(*[_placed(name, kind, lambda part, least=least: F.length(part) >= least)
                       for kind, (name, _, _, least) in enumerate(FORMATS)])
    rows = rows.select("doc", known.alias("known"), _placed("entropy", len(FORMATS), _random).alias("random"))
    added = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
    return rows.select("doc", F.array_sort(F.concat("known", added)).alias("spans"))


def without_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[SECRET]",
                    length_column: str | None = None) -> DataFrame:
    """The documents with every span of a secret replaced by ``mark``; all other text and columns stay.

    Overlapping spans are replaced once. A null text stays null. A
    ``length_column`` gets the new length in characters where a text changed.
    """
    length = F.when(F.size("spans") > 0, F.length("clean").cast("long"))
    text = F.col(f"doc.`{text_column}`")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        ).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.when(F.size("spans") == 0, text).otherwise(F.aggregate(
        "spans", start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))
    return find_secrets(docs, text_column).withColumn("clean", clean).select(
        *[F.col("clean").alias(c) if c == text_column
          else F.coalesce(length, F.col(f"doc.`{c}`")).alias(c) if c == length_column
          else F.col(f"doc.`{c}`") for c in docs.columns])
