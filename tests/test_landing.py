"""Export-line parsing against a straightforward Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from marketlens.sources import landing
from marketlens.sources.tables import load_landing_lines
from tests.conftest import data_dir

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def parse_line(line_no: int, line: str):
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if line_no == 1:
        return "header", None, None
    if text.strip(" ") == "":
        return "blank", None, None
    raw = split_fields(text)
    fields = []
    for f in raw:
        if f == "":
            fields.append(None)
        elif len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            fields.append(f[1:-1].replace('""', '"') or None)
        else:
            fields.append(f)
    if len(fields) != 8:
        return "reject", "field_count", None
    if not fields[0]:
        return "reject", "missing_order_id", None
    typed = list(fields[:3])
    for f in fields[3:]:
        if f is None or f == "":
            typed.append(None)
            continue
        m = TIME.match(f)
        try:
            typed.append(dt.datetime(*map(int, m.groups())) if m else None)
        except ValueError:
            typed.append(None)
        if typed[-1] is None:
            return "reject", "bad_timestamp", None
    return "valid", None, typed


def split_fields(text: str) -> list[str]:
    """Split on commas outside double quotes, reading from left to right."""
    parts, quoted = [""], False
    for ch in text:
        quoted ^= ch == '"'
        if ch == "," and not quoted:
            parts.append("")
        else:
            parts[-1] += ch
    return parts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_valid_and_rejected_lines_match_a_plain_reading(spark, folder):
    tables = data_dir(folder)
    table = pq.read_table(os.path.join(tables, "orders_landing.parquet")).to_pylist()
    want_valid, want_rejects = set(), set()
    for r in table:
        kind, reason, typed = parse_line(r["line_no"], r["line"])
        if kind == "valid":
            want_valid.add((r["file_name"], r["line_no"], *typed))
        elif kind == "reject":
            want_rejects.add((r["file_name"], r["line_no"], r["line"], reason))
    classified = landing.classify_lines(load_landing_lines(spark, tables))
    got_valid = {tuple(x) for x in landing.valid_orders(classified).collect()}
    got_rejects = {tuple(x) for x in landing.rejected_lines(classified).collect()}
    assert got_valid == want_valid
    assert got_rejects == want_rejects
    assert {r[3] for r in want_rejects} >= {"field_count", "bad_timestamp"}


def test_every_line_is_header_blank_valid_or_one_reject(spark):
    tables = data_dir("sf0.01")
    classified = landing.classify_lines(load_landing_lines(spark, tables))
    kinds = {r["kind"]: r["count"] for r in classified.groupBy("kind").count().collect()}
    assert set(kinds) <= {"header", "blank", "valid", "reject"}
    assert sum(kinds.values()) == pq.read_metadata(os.path.join(tables, "orders_landing.parquet")).num_rows


def test_quoted_fields_and_odd_lines(spark):
    # Lines made up for the test: a quoted status, a doubled quote, a bad date,
    # too few fields, a byte-order mark on the header and a trailing CR.
    rows = [
        ("f.csv", 1, "﻿order_id,customer_id,order_status,a,b,c,d,e\r"),
        ("f.csv", 2, 'o1,c1,"deli,vered",2022-01-01 10:00:00,,,,2022-01-20 00:00:00\r'),
        ("f.csv", 3, 'o2,"c""2",shipped,2022-02-30 10:00:00,,,,\r'),
        ("f.csv", 4, "o3,c3,shipped\r"),
        ("f.csv", 5, "   "),
        ("f.csv", 6, ",c4,shipped,,,,,"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    c = {r["line_no"]: r for r in landing.classify_lines(lines).collect()}
    assert [c[i]["kind"] for i in range(1, 7)] == ["header", "valid", "reject", "reject", "blank", "reject"]
    assert c[2]["order_status"] == "deli,vered"
    assert c[2]["order_purchase_timestamp"] == dt.datetime(2022, 1, 1, 10, 0, 0)
    assert [c[3]["reason"], c[4]["reason"], c[6]["reason"]] == ["bad_timestamp", "field_count", "missing_order_id"]


def test_stray_quotes_leap_seconds_empty_quotes_and_long_lines(spark):
    # Lines made up for the test.
    rest = ",c,shipped,2022-01-01 10:00:00,,,,"
    rows = [
        ("f.csv", 2, 'o"1' + rest),
        ("f.csv", 3, "o2" + rest + '"x'),
        ("f.csv", 4, "o3,c,shipped,2022-01-01 10:00:60,,,,"),
        ("f.csv", 5, 'o4,"",shipped,"",,,,'),
        ("f.csv", 6, '"a,""' * 16000),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    c = {r["line_no"]: r for r in landing.classify_lines(lines).collect()}
    assert [c[i]["reason"] for i in range(2, 7)] == ["field_count", "bad_timestamp", "bad_timestamp", None, "field_count"]
    assert c[5]["customer_id"] is None and c[5]["order_purchase_timestamp"] is None
