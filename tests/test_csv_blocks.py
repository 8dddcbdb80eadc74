"""CSV records parsed from blocks equal those of a reader that goes through the file from its start."""

import random
from tidewater.sources.csvblocks import csv_records, read_csv_table


def _sequential(text):
    records, fields, value, state, any_, i = [], [], "", "start", False, 0
    while i < len(text):
        c = text[i]
        if state == "quoted":
            if c == '"' and text[i + 1:i + 2] == '"':
                value, i = value + '"', i + 1
            elif c == '"':
                state = "plain"
            else:
                value += c
        elif c in ",\r\n":
            if c == "," or any_:
                fields.append(value or None)
            any_ = c == ","
            if c != "," and fields:
                records.append(fields)
                fields = []
            value, state = "", "start"
        else:
            state = "quoted" if c == '"' and state == "start" else "plain"
            value, any_ = value + (c if state == "plain" else ""), True
        i += 1
        any_ = any_ or bool(fields)
    return [*records, [*fields, value or None]] if any_ else records


def test_blocks_cut_anywhere(spark):
    rng, rows, expected = random.Random(5), [], {}
    texts = ["".join(rng.choice('",\r\na",\nb') for _ in range(rng.randrange(40))) for _ in range(600)]
    # Over 256 blocks, so that maps are joined twice; the quoted value spans most of them.
    texts.append('h\n' + '"a\n""b,' * 200 + '"\n1,2\n')
    for f, text in enumerate(texts):
        expected |= {(f"f{f}", i): r for i, r in enumerate(_sequential(text))}
        at, number = 0, 1
        while at < len(text):
            size = rng.choice([0, 1, 2, 3, 5, 9]) if f < 600 else 3
            rows.append((f"f{f}", number, text[at:at + size]))
            at, number = at + size, number + 1
    blocks = spark.createDataFrame(rows, "file_name STRING, block_number BIGINT, content STRING")
    assert {(r[0], r[1]): r[2] for r in csv_records(blocks).collect()} == expected
    assert csv_records(blocks.limit(0)).count() == 0


def test_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n3\n")
    (tmp_path / "b.csv").write_text('y,z\r\n"4\r\n",5,6')
    rows = {tuple(r) for r in read_csv_table(spark, str(tmp_path)).select("x", "y", "z").collect()}
    assert rows == {("1", "2", None), ("3", None, None), (None, "4\r\n", "5")}
