r"""CSV files with line breaks inside quotes, parsed by many tasks at once.

Where a record ends depends on every quote before it, so a reader normally
goes through a file from its start. Here a file is a row of blocks, cut
anywhere. One pass finds, for each state in which a block may begin, the state
in which it ends and how many records end in it. Such maps can be joined in
any grouping: maps of 256 neighbours become one, and so on, until a file has a
single map. On the way back every block learns its own first state and record
number, and blocks are parsed independently. Only records that cross a block's
end are put together from their pieces.

The rules are those of a sequential reader. Commas end fields; ``\n``,
``\r\n`` and a lone ``\r`` end records. A double quote opens a quoted value
only as a field's first character; inside, two quotes stand for one and a
single one closes the value. What follows up to the field's end is added
unchanged. A value left open runs to the end of the file. Records without any
character are skipped, so that ``\n`` after ``\r`` never counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import work_path

# All repetitions are possessive: they need no stack, however long a value is.
_INSIDE = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_INSIDE}"[^,\r\n]*+|(?!")[^,\r\n]*+)'
# A whole record with at least one character, right after the one before.
_RECORD = rf"\G[\r\n]*+(?=[^\r\n])((?:{_FIELD},)*+{_FIELD})[\r\n]"
_LAST_FIELD = rf"\G{_FIELD},"

# The states between two characters, and a text that leads from the start of a file to each of them.
RECORD_START, FIELD_START, UNQUOTED, QUOTED, QUOTE_SEEN = range(5)
_LEADING = ["", ",", "x", '"', '""']


def _unfinished(text: Column) -> Column:
    """What follows the last whole record."""
    return F.regexp_replace(F.regexp_replace(text, _RECORD, ""), r"^[\r\n]+", "")


def _state_after(rest: Column, field: Column) -> Column:
    """The state at the end of an unfinished record, given its last field."""
    return (F.when(rest == "", RECORD_START).when(field == "", FIELD_START).when(~field.startswith('"'), UNQUOTED)
            .when(field.rlike(rf"^{_INSIDE}\z"), QUOTED).when(field.rlike(rf'^{_INSIDE}"\z'), QUOTE_SEEN).otherwise(UNQUOTED))


def block_maps(blocks: DataFrame) -> DataFrame:
    """``map`` of each block: for each first state the last one (``to``) and the number of records that ``ended``."""
    starts = {s: F.concat(F.lit(_LEADING[s]), "content") for s in (RECORD_START, UNQUOTED, QUOTED)}
    # After a quote inside quotes only another quote makes a difference.
    starts[QUOTE_SEEN] = F.when(F.col("content").startswith('"'), F.concat(F.lit('""'), "content"))
    texts = blocks.select("file_name", "block_number", (F.col("content") == "").alias("empty"),
                          F.col("content").rlike(r"^[\r\n]").alias("breaks"), *[t.alias(f"text{s}") for s, t in starts.items()])
    rests = texts.select("file_name", "block_number", "empty", "breaks",
                         *[F.regexp_count(f"text{s}", F.lit(_RECORD)).cast("bigint").alias(f"ended{s}") for s in starts],
                         *[_unfinished(F.col(f"text{s}")).alias(f"rest{s}") for s in starts])
    fields = rests.select("*", *[F.regexp_replace(f"rest{s}", _LAST_FIELD, "").alias(f"field{s}") for s in starts])

    def after(state: int) -> Column:
        return F.struct(_state_after(F.col(f"rest{state}"), F.col(f"field{state}")).alias("to"), F.col(f"ended{state}").alias("ended"))

    def stays(state: int) -> Column:
        return F.struct(F.lit(state).alias("to"), F.lit(0).cast("bigint").alias("ended"))

    first = after(RECORD_START)
    field_start = F.struct(first["to"].alias("to"), (first["ended"] + F.col("breaks").cast("bigint")).alias("ended"))
    return fields.select("file_name", "block_number", F.array(
        first, F.when(F.col("empty"), stays(FIELD_START)).otherwise(field_start), after(UNQUOTED), after(QUOTED),
        F.when(F.col("empty"), stays(QUOTE_SEEN)).when(F.col(f"rest{QUOTE_SEEN}").isNotNull(), after(QUOTE_SEEN))
        .otherwise(after(UNQUOTED))).alias("map"))


def _through(at: Column, step: Column) -> Column:
    """Where ``at`` (a state and the records ended so far) leads through a map."""
    to = step[at["to"]]
    return F.struct(to["to"].alias("to"), (at["ended"] + to["ended"]).alias("ended"))


def first_states(maps: DataFrame) -> DataFrame:
    """``to``, each block's first state, and ``ended``, the records of its file that end before it."""
    def start(state: int) -> Column:
        return F.struct(F.lit(state).alias("to"), F.lit(0).cast("bigint").alias("ended"))

    levels, last = [maps], maps.agg(F.max("block_number")).first()[0] or 0
    while last or len(levels) == 1:
        last >>= 8
        parts = levels[-1].groupBy("file_name", F.shiftright("block_number", 8).alias("block_number")).agg(
            F.sort_array(F.collect_list(F.struct("block_number", "map"))).alias("parts"))
        levels.append(parts.withColumn("map", F.aggregate(
            "parts", F.array(*[start(s) for s in range(5)]), lambda all_, p: F.transform(all_, lambda at: _through(at, p["map"])))))
    found = levels[-1].select("file_name", "block_number", start(RECORD_START).alias("at"))
    for level in reversed(levels[1:]):
        states = F.aggregate("parts", F.array("at"), lambda all_, p: F.concat(all_, F.array(_through(F.element_at(all_, -1), p["map"]))))
        found = level.join(found, ["file_name", "block_number"]).select("file_name", "parts", states.alias("states")).select(
            "file_name", F.inline(F.transform("parts", lambda p, i: F.struct(p["block_number"], F.col("states")[i].alias("at")))))
    return found.select("file_name", "block_number", "at.*")


def record_fields(record: Column) -> Column:
    """The values of one record: quotes undone, empty ones null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf',({_INSIDE}(?:"[^,]*+|\z)|[^,]*+)'), 1)

    def value(field: Column) -> Column:
        quoted = rf'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\z'
        text = F.when(field.startswith('"'), F.concat(F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"')),
                                                      F.regexp_extract(field, quoted, 2))).otherwise(field)
        return F.when(text != "", text)

    return F.transform(raw, value)


def csv_records(blocks: DataFrame) -> DataFrame:
    """The records of CSV files stored in blocks: ``file_name``, ``record_number`` and ``fields``.

    ``blocks`` has ``file_name``, ``block_number`` (0 or more, growing along the
    file) and ``content``. Record 0 is the file's header. Each block is moved
    once, to meet its first state.
    """
    path = work_path(blocks.sparkSession, "csv_block_maps")
    maps = block_maps(blocks)
    maps.write.parquet(path)
    states = first_states(blocks.sparkSession.read.schema(maps.schema).parquet(path))
    leading = F.element_at(F.array(*[F.lit(p) for p in _LEADING]), F.col("to") + 1)
    text = blocks.join(states, ["file_name", "block_number"]).select(
        "file_name", "block_number", "ended", leading.alias("leading"), F.concat(leading, "content").alias("text"))
    cut = text.select("file_name", "block_number", "ended", "leading",
                      F.regexp_extract_all("text", F.lit(_RECORD), 1).alias("whole"), _unfinished(F.col("text")).alias("rest"))
    pieces = F.concat("whole", F.when(F.col("rest") != "", F.array("rest")).otherwise(F.array().cast("array<string>")))

    def piece(text: Column, i: Column) -> Column:
        begun = (i == 0) & (F.col("leading") != "")
        return F.struct((F.col("ended") + i).alias("record_number"), (begun | (i == F.size("whole"))).alias("crosses"),
                        F.when(begun, F.substring(text, F.length("leading") + 1, F.length(text))).otherwise(text).alias("record"))

    found = cut.select("file_name", "block_number", F.inline(F.transform(pieces, piece)))
    joined = found.where("crosses").groupBy("file_name", "record_number").agg(
        F.sort_array(F.collect_list(F.struct("block_number", "record"))).alias("parts")).select(
        "file_name", "record_number", F.array_join("parts.record", "").alias("record"))
    return found.where("not crosses").select("file_name", "record_number", "record").unionByName(joined).select(
        "file_name", "record_number", record_fields(F.col("record")).alias("fields"))


def _lines_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each file split as one block per batch."""
    split, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]).append_column("row", pa.array(range(batch.num_rows)))
        ends = table.group_by(["file_name", "start"], use_threads=False).aggregate([("row", "min"), ("row", "max")]).sort_by("row_min")
        bounds = pa.array([*ends["row_min"].to_pylist(), batch.num_rows], pa.int32())
        text = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["value"]), "\n")
        keys, numbers = list(zip(ends["file_name"].to_pylist(), ends["start"].to_pylist(), strict=True)), []
        for key in keys:
            count = count + 1 if key == split else 0
            split = key
            numbers.append(key[1] + count)  # a block has a byte at least, so numbers of splits don't meet
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys]), pa.array(numbers, pa.int64()),
                                          pc.binary_join_element_wise(text, "", "\n")], ["file_name", "block_number", "content"])


def file_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The files of a CSV folder as blocks for :func:`csv_records`, read by as many tasks as their size allows.

    Every file ends with a line feed, also if the stored one doesn't; only a
    quoted value that is never closed can show it.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"))
    return lines.mapInArrow(_lines_joined, "file_name string, block_number long, content string")


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder with headers as a table of text columns, line breaks inside quotes included.

    Unlike a reader of whole files this splits a large file over many tasks.
    Columns are those of all headers; a file that lacks one has nulls there,
    as have short records. Values beyond a file's header are dropped. A record
    that repeats its file's header stays a record.
    """
    records = csv_records(file_blocks(spark, path))
    headers = records.where("record_number = 0").select("file_name", F.col("fields").alias("header"))
    variants = [r["header"] for r in headers.select("header").distinct().orderBy("header").collect()]
    names = reduce(lambda known, header: known + [n for n in header if n is not None and n not in known], variants, [])
    rows = records.where("record_number > 0")
    if len(variants) == 1:
        return rows.select(*[F.get("fields", F.lit(variants[0].index(n))).alias(n) for n in names])
    return rows.join(headers, "file_name").select(
        *[F.get("fields", F.array_position("header", F.lit(n)).cast("int") - 1).alias(n) for n in names])
