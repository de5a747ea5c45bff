"""Export-feed readers against a plain character-by-character CSV reader."""

from __future__ import annotations

import pandas as pd
import pytest

from delayscope.plans import feeds
from delayscope.sources.feed import FEED_COLUMNS, FEED_HEADER, RAW_TABLE_TYPES
from delayscope.sources.incremental import load_new_files, loaded_table
from tests.conftest import data_dir

NAME_OF = dict(zip(FEED_HEADER, FEED_COLUMNS))


def split_line(line: str) -> list[str | None]:
    """RFC 4180 fields of one line; an empty unquoted field is None."""
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed:
                fields.append("".join(buf))
                k = line.find(",", j)
                if k < 0:
                    return fields
                i = k + 1
                continue
        k = line.find(",", i)
        text = line[i:] if k < 0 else line[i:k]
        fields.append(text if text != "" else None)
        if k < 0:
            return fields
        i = k + 1


def expected_rows(folder: str, keep_malformed: bool) -> dict:
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    headers = {r.file_name: split_line(r.line) for r in lines[lines.line_no == 1].itertuples()}
    out = {}
    for r in lines[(lines.line_no > 1) & (lines.line != "")].itertuples():
        header = headers[r.file_name]
        fields = split_line(r.line)
        if len(fields) != len(header) and not keep_malformed:
            continue
        row = {name: None for name in FEED_COLUMNS}
        for pos, head in enumerate(header):
            if head in NAME_OF and pos < len(fields):
                row[NAME_OF[head]] = fields[pos]
        out[(r.file_name, r.line_no)] = row
    return out


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def check_rows(df, expected):
    got = {(r["file_name"], r["line_no"]): r for r in df.collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for c in FEED_COLUMNS:
            number = {"report_id": 63, "students": 31}.get(c)
            fits = want[c] is None or number is None or (want[c].strip().lstrip("+-").isdigit() and abs(int(want[c])) < 2**number)
            assert _as_text(row[c]) == (want[c] if fits else None), (key, c, row[c], want[c])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_drops_malformed_and_binds_by_name(spark, scale):
    df = feeds.ingest_snapshot(spark, data_dir(scale))
    assert df.columns == ["file_name", "line_no", *FEED_COLUMNS]
    types = dict(df.dtypes)
    assert types["report_id"] == "bigint" and types["students"] == "int"
    assert all(types[c] == "string" for c in FEED_COLUMNS if c not in ("report_id", "students"))
    check_rows(df, expected_rows(data_dir(scale), keep_malformed=False))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strings_keep_malformed_lines_as_text(spark, scale):
    df = feeds.csv_strings(spark, data_dir(scale))
    expected = expected_rows(data_dir(scale), keep_malformed=True)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in df.collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        assert {c: got[key][c] for c in FEED_COLUMNS} == want, key


def test_inferred_keeps_snapshot_types(spark):
    snap = feeds.ingest_snapshot(spark, data_dir("sf0.01"))
    kept = feeds.csv_inferred(spark, data_dir("sf0.01"))
    assert kept.dtypes == snap.dtypes
    assert kept.count() == len(expected_rows(data_dir("sf0.01"), keep_malformed=True))
    assert snap.join(kept, ["file_name", "line_no"], "left_anti").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_binds_by_position(spark, scale):
    df = feeds.csv_typed(spark, data_dir(scale))
    lines = pd.read_parquet(f"{data_dir(scale)}/feed_lines.parquet")
    body = lines[(lines.line_no > 1) & (lines.line != "")]
    rows = {(r["file_name"], r["line_no"]): r for r in df.collect()}
    assert len(rows) == len(body)
    for r in body.itertuples():
        fields = split_line(r.line)
        got = rows[(r.file_name, r.line_no)]
        for i, c in enumerate(FEED_COLUMNS):
            text = fields[i] if i < len(fields) else None
            if c in ("report_id", "students"):
                try:
                    num = float(text) if text is not None else None
                except ValueError:
                    num = None
                assert got[c] == num or (num is not None and got[c] is None and c == "report_id"), (r.line, c)
            else:
                assert got[c] == text, (r.line, c)


def test_partial_schema_nulls_times(spark):
    df = feeds.csv_partial_schema(spark, data_dir("sf0.01"))
    assert df.columns[-1] == "students" and len(df.columns) == 14
    assert df.where("occurred_at IS NOT NULL OR created_at IS NOT NULL").count() == 0
    assert df.where("report_id IS NOT NULL").count() > 0
    lines = pd.read_parquet(f"{data_dir('sf0.01')}/feed_lines.parquet")
    texts = [(i, c) for i, c in enumerate(df.columns[2:]) if c not in ("report_id", "occurred_at", "created_at", "students")]
    wanted = []
    for line in lines[(lines.line_no > 1) & (lines.line != "")].line:
        fields = split_line(line)
        wanted.append(tuple(fields[i] if i < len(fields) else None for i, _ in texts))
    found = [tuple(r) for r in df.select(*[c for _, c in texts]).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, wanted))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_check_counts(spark, scale):
    folder = data_dir(scale)
    df = feeds.feed_header_check(spark, folder)
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet").sort_values(["file_name", "line_no"])
    got = {r["file_name"]: r for r in df.collect()}
    for name, group in lines.groupby("file_name"):
        header = split_line(group[group.line_no == 1].line.iloc[0])
        by_no = dict(zip(group.line_no, group.line))
        data = group[(group.line_no > 1) & (group.line != "")]
        row = got[name]
        assert row["header_fields"] == len(header)
        assert row["current_header"] == (group[group.line_no == 1].line.iloc[0] == ",".join(FEED_HEADER))
        assert row["missing_columns"] == [h for h in FEED_HEADER if h not in header]
        assert row["data_lines"] == len(data)
        assert row["malformed_lines"] == sum(len(split_line(t)) != len(header) for t in data.line)
        assert row["repeated_lines"] == sum(by_no.get(n - 1) == t for n, t in zip(data.line_no, data.line))


def test_incremental_load_resumes_without_loss_or_repeat(spark, work_dir):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/feed_lines.parquet")
    table = f"{work_dir}/raw"
    assert load_new_files(spark, lines, table, RAW_TABLE_TYPES, upto_file="bus_delays_2017") > 0
    # A stop after writing a load's rows but before recording it: the rows
    # are invisible and the next run replaces them.
    partial = loaded_table(spark, table).count()
    lines.where("file_name < 'bus_delays_2019'").limit(50).write.mode("overwrite").parquet(f"{table}/data/batch=1")
    assert loaded_table(spark, table).count() == partial
    load_new_files(spark, lines, table, RAW_TABLE_TYPES, upto_file="bus_delays_2020")
    load_new_files(spark, lines, table, RAW_TABLE_TYPES)
    assert load_new_files(spark, lines, table, RAW_TABLE_TYPES) == 0
    loaded = loaded_table(spark, table)
    snap = feeds.ingest_snapshot(spark, data_dir("sf0.01"))
    assert loaded.count() == snap.count()
    assert loaded.exceptAll(snap).count() == 0 and snap.exceptAll(loaded).count() == 0


def test_incremental_feed_load_equals_snapshot(spark):
    loaded = feeds.incremental_feed_load(spark, data_dir("sf0.001"))
    snap = feeds.ingest_snapshot(spark, data_dir("sf0.001"))
    assert loaded.exceptAll(snap).count() == 0 and snap.exceptAll(loaded).count() == 0


def _encode(fields):
    out = []
    for f in fields:
        if f is None:
            out.append("")
        elif f == "" or any(c in f for c in ',"') or f != f.strip():
            out.append('"' + f.replace('"', '""') + '"')
        else:
            out.append(f)
    return ",".join(out)


def test_tokenizer_round_trips_random_fields(spark):
    import random

    from pyspark.sql import functions as F

    from delayscope.functions.csv import csv_fields

    rng = random.Random(17)
    alphabet = ['a', 'B', '7', ' ', ',', '"', "'", '(', ')', '-', '–', 'é']
    rows, expected = [], []
    for i in range(400):
        fields = []
        for _ in range(rng.randint(1, 8)):
            kind = rng.random()
            if kind < 0.15:
                fields.append(None)
            elif kind < 0.2:
                fields.append("")
            else:
                fields.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))))
        rows.append((i, _encode(fields)))
        expected.append(fields)
    df = spark.createDataFrame(rows, "i int, line string").select("i", csv_fields(F.col("line")).alias("f"))
    got = {r["i"]: r["f"] for r in df.collect()}
    for i, fields in enumerate(expected):
        assert got[i] == fields, (rows[i][1], got[i], fields)


def test_loaded_table_is_empty_before_any_load(spark, work_dir):
    empty = loaded_table(spark, f"{work_dir}/never_loaded")
    assert empty.count() == 0
    assert empty.columns == ["file_name", "line_no", *FEED_COLUMNS]


def test_long_quoted_fields_and_fixed_types(spark):
    from delayscope.functions.csv import csv_fields
    from delayscope.sources.feed import FEED_HEADER, parse_feed

    # Made-up lines: one very long field, small report numbers, a bad count.
    long = "a, b" * 7_500 + '""' * 20_000
    fields = spark.createDataFrame([(f'1,"{long}",2',)], "line string").select(csv_fields("line")).first()[0]
    assert fields == ["1", long.replace('""', '"'), "2"]
    values = {"Busbreakdown_ID": "7", "Number_Of_Students_On_The_Bus": "n/a"}
    lines = [("f", 1, ",".join(FEED_HEADER)), ("f", 2, ",".join(values.get(h, "x") for h in FEED_HEADER))]
    parsed = parse_feed(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert dict(parsed.dtypes)["report_id"] == "bigint" and dict(parsed.dtypes)["students"] == "int"
    assert parsed.select("report_id", "students").first() == (7, None)
