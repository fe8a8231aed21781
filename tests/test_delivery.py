"""The delivery scanner against a sequential character-by-character parser."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from postcast.functions.cleaning import MISSING_VALUE_WORDS
from postcast.plans.ingest import ingest, stored_records
from postcast.sources import delivery
from postcast.sources.tables import read_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def parse_file(lines):
    """Records of one file, scanning characters in line order."""
    records, rec = [], None
    for line_no, line in lines:
        if rec is None:
            if line == "":
                continue
            rec = {"first": line_no, "count": 0, "fields": [], "cur": "", "mode": "start"}
        else:
            rec["cur"] += "\n"
        rec["count"] += 1
        for ch in line:
            mode = rec["mode"]
            if mode == "start":
                if ch == '"':
                    rec["mode"] = "quoted"
                elif ch == "\t":
                    rec["fields"].append(rec["cur"])
                    rec["cur"] = ""
                else:
                    rec["cur"] += ch
                    rec["mode"] = "plain"
            elif mode in ("plain", "after"):
                if ch == "\t":
                    rec["fields"].append(rec["cur"])
                    rec["cur"], rec["mode"] = "", "start"
                else:
                    rec["cur"] += ch
            elif mode == "quoted":
                if ch == '"':
                    rec["mode"] = "closing"
                else:
                    rec["cur"] += ch
            elif mode == "closing":
                if ch == '"':
                    rec["cur"] += '"'
                    rec["mode"] = "quoted"
                elif ch == "\t":
                    rec["fields"].append(rec["cur"])
                    rec["cur"], rec["mode"] = "", "start"
                else:
                    rec["cur"] += ch
                    rec["mode"] = "after"
        if rec["mode"] != "quoted":
            rec["fields"].append(rec["cur"])
            records.append(rec)
            rec = None
    if rec is not None:
        rec["fields"].append(rec["cur"])
        records.append(rec)
    return records


def parse_time(text):
    for pattern, fmt in (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        (r"[0-9]{8}", "%Y%m%d"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def valid_count(text):
    return re.fullmatch(r"-?[0-9]+", text) is not None and INT_MIN <= int(text) <= INT_MAX


def judge(rec):
    f = rec["fields"]
    if len(f) != 7:
        return "field_count", None
    if not all(valid_count(x) for x in f[3:6]):
        return "count", None
    time = parse_time(f[2])
    if time is None:
        return "time", None
    content = "" if f[6] in MISSING_VALUE_WORDS else f[6]
    post = (f[0] or None, f[1] or None, time, int(f[3]), int(f[4]), int(f[5]), content)
    return None, post


def reference(rows):
    by_file = {}
    for file_name, line_no, line in rows:
        by_file.setdefault(file_name, []).append((line_no, line))
    out = []
    for file_name, lines in by_file.items():
        for rec in parse_file(sorted(lines)):
            reason, post = judge(rec)
            out.append((file_name, rec["first"], rec["count"], reason, post))
    return sorted(out, key=lambda r: (r[0], r[1]))


def spark_rows(parsed):
    rows = parsed.select("file_name", "line_no", "line_count", "reason", "_post").collect()
    return sorted(
        ((r[0], r[1], r[2], r[3], tuple(r[4]) if r[4] is not None else None) for r in rows),
        key=lambda r: (r[0], r[1]),
    )


# Invented delivery lines exercising each rule of the dialect (made up for the test).
EDGE_LINES = [
    ("edge.part1", 1, 'u1\tm1\t2015-03-01 10:00:00\t1\t2\t3\tplain text'),
    ("edge.part1", 2, ""),
    ("edge.part1", 3, 'u2\tm2\t2015-03-01 10:00:00\t0\t0\t0\t"tab\there ""q"" and'),
    ("edge.part1", 4, ""),
    ("edge.part1", 5, 'line two"""'),
    ("edge.part1", 6, '"u3"\tm3\t20150302\t-1\t0\t0\t"open" rest'),
    ("edge.part1", 7, "u4\tm4\t2015-02-30 10:00:00\t0\t0\t0\tbad day"),
    ("edge.part1", 8, "u5\tm5\t2015-03-01\t1.5\t0\t0\tbad count"),
    ("edge.part1", 9, "u6\tm6\t2015-03-01\t1\t0\t0"),
    ("edge.part1", 10, "\tm7\t2015-03-01\t2147483648\t0\t0\tx\textra"),
    ("edge.part1", 11, "\t\t2015-03-01\t1\t1\t1\tNA"),
    ("edge.part1", 12, 'u8\tm8\t2015-03-01\t1\t1\t1\t"never closed'),
    ("edge.part1", 13, "u9\tm9\t2015-03-01\t1\t1\t1\tstill inside"),
    ("edge.part2", 1, 'u10\tm10\t2015-06-31\t0\t0\t0\t"a'),
    ("edge.part2", 2, 'b"\tc'),
    ("edge.part2", 3, "  "),
    ("edge.part2", 4, 'x"y\tm11\tbad\t0\t0\t0\tz'),
]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 7, 1_000_000])
def test_edge_lines_match_sequential_parser(spark, block_lines):
    lines = spark.createDataFrame(EDGE_LINES, "file_name string, line_no bigint, line string")
    got = spark_rows(delivery.parsed_delivery(lines, block_lines))
    assert got == reference(EDGE_LINES)


@pytest.mark.parametrize("block_lines", [5, 64, 1_000_000])
def test_delivery_table_matches_sequential_parser(spark, sf01, odd, block_lines):
    for folder in (sf01, odd):
        lines = read_table(spark, folder, "post_lines")
        rows = [tuple(r) for r in lines.collect()]
        assert spark_rows(delivery.parsed_delivery(lines, block_lines)) == reference(rows)


def test_valid_and_rejected_partition_the_records(spark, sf01):
    parsed = delivery.parsed_delivery(read_table(spark, sf01, "post_lines"))
    valid = delivery.valid_posts(parsed).count()
    rejected = delivery.rejected_records(parsed).count()
    assert valid + rejected == parsed.count()
    assert rejected > 0 and valid > 0


LINE_SCHEMA = "file_name string, line_no bigint, line string"


def test_ingest_rerun_adds_nothing(spark, sf01, tmp_path):
    lines = read_table(spark, sf01, "post_lines")
    places = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    first = ingest(spark, lines, *places)
    n1, r1 = first.posts.count(), first.rejects.count()
    again = ingest(spark, lines, *places)
    assert (again.posts.count(), again.rejects.count()) == (n1, r1)
    # A second delivery file adds its own partition and keeps the first.
    more = ingest(spark, spark.createDataFrame(EDGE_LINES[:1], LINE_SCHEMA), *places)
    assert more.posts.count() == 1
    assert stored_records(spark, places[0], more.posts).count() == n1 + 1


def test_ingest_of_files_without_valid_or_without_bad_records(spark, tmp_path):
    # Made-up deliveries; a file may be named like a number.
    places = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    good = "u1\tm1\t2015-03-01 10:00:00\t1\t2\t3\ttext"

    def deliver(*rows):
        done = ingest(spark, spark.createDataFrame(rows, LINE_SCHEMA), *places)
        return [[tuple(r)[:2] for r in frame.select("file_name", "line_no").collect()] for frame in (done.posts, done.rejects)]

    assert deliver(("007", 1, good)) == [[("007", 1)], []]
    assert deliver(("008", 1, "one field")) == [[], [("008", 1)]]
    assert deliver(("009", 1, "")) == [[], []]
    # The file comes again, now without a valid record: its old rows go.
    assert deliver(("007", 2, "one field")) == [[], [("007", 2)]]
    assert deliver(("007", 3, good)) == [[("007", 3)], []]


def test_resolve_parts_prefers_the_named_file(spark):
    rows = [("d.txt", 1, "a"), ("d.txt.partab", 1, "b"), ("d.txt.partaa", 1, "c"), ("D.txt.partac", 1, "d")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    exact = delivery.selected_files(lines, "d.txt").collect()
    assert [(r.file_name, r.read_order) for r in exact] == [("d.txt", 1)]
    parts = delivery.selected_files(lines.where(F.col("file_name") != "d.txt"), "d.txt").orderBy("read_order")
    assert [(r.file_name, r.read_order) for r in parts.collect()] == [("d.txt.partaa", 1), ("d.txt.partab", 2)]
    with pytest.raises(FileNotFoundError):
        delivery.require_files(delivery.selected_files(lines, "other.txt"), "other.txt")


LINE_PIECES = ["a", "b", '"', '""', "\t", " ", "7", "2015-03-01", "x\ty"]


def test_random_lines_match_sequential_parser(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up lines built from quote, tab and text pieces, several files.
    line = st.lists(st.sampled_from(LINE_PIECES), max_size=8).map("".join)
    files = st.lists(st.lists(line, min_size=1, max_size=12), min_size=1, max_size=3)

    @settings(max_examples=25, deadline=None)
    @given(files=files, block_lines=st.integers(min_value=1, max_value=5))
    def check(files, block_lines):
        rows = [(f"f{i}", n + 1, text) for i, lines in enumerate(files) for n, text in enumerate(lines)]
        frame = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
        assert spark_rows(delivery.parsed_delivery(frame, block_lines)) == reference(rows)

    check()
