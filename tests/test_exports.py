"""Export parsing checked against a plain-Python parser and a hand-computed fixture."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from gaugeflow import jobs
from gaugeflow.plans.ingest import export_samples
from gaugeflow.sources import exports
from gaugeflow.sources.tables import EXPORT_FILES, table_location

LABEL = re.compile(r"^([A-Z][a-z]{2}) ([A-Z][a-z]{2}) (\d{1,2}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) GMT([+-]\d{4})$")
NUMBER = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def parse_label(text: str):
    text = re.sub(r"\s*\(.*\)\s*$", "", text).strip()
    m = LABEL.match(text)
    if not m:
        return None
    stamp = dt.datetime.strptime(" ".join(m.groups()[1:7]) + " " + m.group(8), "%b %d %Y %H %M %S %z")
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)


def brute_force_cells(files):
    """Cells of every file, parsed with the csv module, one file at a time."""
    out, failures = [], {}
    for name, content in files:
        text = content[1:] if content.startswith("﻿") else content
        if text.strip() == "":
            failures[name] = "empty"
            continue
        lines = re.split(r"\r?\n", text)
        header = next(csv.reader([lines[0]]))
        if "metric (sf_metric)" not in header:
            failures[name] = "no_metric_column"
            continue
        mpos = header.index("metric (sf_metric)")
        labels = [(i + 1, parse_label(h)) for i, h in enumerate(header) if i >= 4]
        data = [ln for ln in lines[1:] if ln.strip() != ""]
        for line_no, line in enumerate(data, start=1):
            cells = next(csv.reader([line]))
            metric = cells[mpos] if mpos < len(cells) else None
            for field_no, ts in labels:
                if ts is None or field_no > len(cells):
                    continue
                cell = cells[field_no - 1].strip()
                if NUMBER.match(cell):
                    out.append((name, line_no, field_no, metric, ts, float(cell)))
    return out, failures


def test_cells_match_plain_parser(spark, sf_small):
    files = duckdb.sql(
        f"SELECT file_name, content FROM read_parquet('{table_location(sf_small, 'export_files')}')"
    ).fetchall()
    expected, expected_failures = brute_force_cells(files)
    got = [tuple(r) for r in jobs.export_cells(spark, sf_small).collect()]
    assert sorted(got) == sorted(expected)
    failures = {r.file_name: r.reason for r in jobs.export_ingest_failures(spark, sf_small).collect()}
    assert failures == expected_failures


def test_cells_on_odd_files(spark, odd_dir):
    files = duckdb.sql(
        f"SELECT file_name, content FROM read_parquet('{table_location(odd_dir, 'export_files')}')"
    ).fetchall()
    expected, _ = brute_force_cells(files)
    got = [tuple(r) for r in jobs.export_cells(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected)


def _files(spark, rows):
    return spark.createDataFrame(
        [(name, dt.datetime(2026, 3, 2), text) for name, text in rows], EXPORT_FILES
    )


HEADER = "Plot name,metric (sf_metric),Value Prefix,Value Suffix"


def label(hms: str, offset: str = "-0500") -> str:
    return f"Sun Mar 01 2026 {hms} GMT{offset} (zona local)"


def test_hand_computed_fixture(spark):
    """Two overlapping files of one metric, with junk cells and a stray header.

    The files are made up for the test; their values follow a hand-computed table.
    """
    first = ",".join([HEADER] + [label(t) for t in ("06:00:00", "06:00:10", "06:00:20", "06:00:30")])
    first += "\ndemo,m,,,100,120,110,x\n"
    second = ",".join(
        [HEADER] + [label(t) for t in ("06:00:20", "06:00:30", "06:00:50", "06:03:00", "06:03:10")] + ["junk"]
    )
    second += "\r\ndemo,m,,,999,110,150,400,370,5"
    files = _files(spark, [("a (1).csv", first), ("a.csv", second)])
    rows = export_samples(files, None).orderBy("timestamp").collect()
    assert [r.value for r in rows] == [100, 120, 110, 110, 150, 400, 370]
    assert [r.net_flow for r in rows] == [None, 2.0, -1.0, 0.0, 2.0, None, -3.0]
    assert [r.net_growth for r in rows] == [0.0, 2.0, 0.0, 0.0, 2.0, 0.0, 0.0]
    assert [r.net_attrition for r in rows] == [0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 3.0]
    assert rows[5].delta_seconds == 130.0 and rows[5].delta is None
    assert rows[0].timestamp == dt.datetime(2026, 3, 1, 11, 0, 0)
    assert exports.export_cells(files).count() == 8


def test_quoted_names_bom_and_offsets(spark):
    """A quoted plot name with a comma, a byte-order mark and another offset (made up for the test)."""
    text = "﻿" + ",".join([HEADER, label("06:00:00", "-0300"), label("06:00:10", "+0100"), "Total"])
    text += '\n"Venues, online",v,,,"1,5",2.5,7\n'
    cells = exports.export_cells(_files(spark, [("b.csv", text)])).orderBy("field_no").collect()
    assert [(c.metric, c.field_no, c.value) for c in cells] == [("v", 6, 2.5)]
    assert cells[0].timestamp == dt.datetime(2026, 3, 1, 5, 0, 10)


def test_quoted_line_breaks_stay_in_their_field(spark):
    """Names and labels with line breaks, doubled and unclosed quotes, against the csv module (made up for the test)."""
    first, second = label("06:00:00"), label("06:00:10")
    broken_label = second.replace(" (", "\n(")
    text = f'{HEADER},{first},"{broken_label}"\r\n"Venues\r\nonline","a ""b""\n,c",,,1,2\r\n\r\n5" pipe,plain,,,3,"4"\n"",x,,,"5",6'
    expected = []
    header, *data = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    for line_no, row in enumerate(data, start=1):
        expected += [(line_no, n + 1, row[1], parse_label(header[n].replace("\n", " ")), float(row[n])) for n in (4, 5)]
    cells = exports.export_cells(_files(spark, [("q.csv", text)])).orderBy("line_no", "field_no").collect()
    assert [(c.line_no, c.field_no, c.metric, c.timestamp, c.value) for c in cells] == expected
    assert {c.metric for c in cells} == {'a "b"\n,c', "plain", "x"}

    # An unclosed quote costs its own field, not the lines after it.
    torn = f'{HEADER},{first}\nv,"m,,,1\nv,n,,,2\n"v,o,,,3'
    cells = exports.export_cells(_files(spark, [("t.csv", torn)])).orderBy("line_no").collect()
    assert [(c.metric, c.value) for c in cells] == [('"m', 1.0), ("n", 2.0), ("o", 3.0)]


def test_very_long_quoted_records(spark):
    """Thousands of quoted fields and a field of a megabyte (made up for the test)."""
    many = ",".join(['"1"'] * 20_000)
    text = f'{HEADER},{label("06:00:00")}\n"{"long " * 200_000}\n",m,,,{many}\n'
    assert [c.value for c in exports.export_cells(_files(spark, [("l.csv", text)])).collect()] == [1.0]


def test_failures_and_empty_folder(spark):
    # Deliberately broken files, made up for the test.
    files = _files(spark, [("e.csv", "  \n"), ("n.csv", "Plot name,x\n1,2"), ("h.csv", HEADER + "," + label("06:00:00"))])
    reasons = {r.file_name: r.reason for r in exports.ingest_failures(files).collect()}
    assert reasons == {"e.csv": "empty", "n.csv": "no_metric_column"}
    assert exports.export_cells(files).count() == 0
    from gaugeflow.plans.ingest import ingest_exports

    with pytest.raises(ValueError):
        ingest_exports(spark, files.where(F.lit(False)), None, "/nonexistent-never-written")


def test_folder_of_files_reads_like_the_table(spark, sf_small, tmp_path):
    """Files written byte for byte from the table parse to the same cells."""
    rows = duckdb.sql(
        f"SELECT file_name, content FROM read_parquet('{table_location(sf_small, 'export_files')}')"
    ).fetchall()
    for name, content in rows:
        (tmp_path / name).write_bytes(content.encode("utf-8"))
    (tmp_path / "notes.txt").write_text("not an export")
    folder = exports.read_export_folder(spark, str(tmp_path))
    assert sorted(r.file_name for r in folder.select("file_name").collect()) == sorted(n for n, _ in rows)
    from_folder = sorted(tuple(r) for r in exports.export_cells(folder).collect())
    from_table = sorted(tuple(r) for r in jobs.export_cells(spark, sf_small).collect())
    assert from_folder == from_table


def test_empty_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        exports.read_export_folder(spark, str(tmp_path))


def test_ingest_outputs_load_back(spark, sf_tiny, tmp_path):
    from gaugeflow.plans.ingest import ingest_datapoints
    from gaugeflow.plans.store import load_outputs
    from gaugeflow.sources.tables import read_table

    out = str(tmp_path / "ingest")
    ingest_datapoints(
        spark, read_table(spark, sf_tiny, "datapoints"), read_table(spark, sf_tiny, "gauge_series"), out, reports=True
    )
    tables = load_outputs(spark, out, forecast_dir=str(tmp_path / "no-training-run"))
    assert {"samples", "rollup_minute", "rollup_hour", "summary_report"} <= set(tables)
    assert "forecast" not in tables
    assert tables["samples"].count() == jobs.datapoint_samples(spark, sf_tiny).count()
    record = tables["summary_report"].first()
    assert record.period.total_points == tables["samples"].count()
    assert len(record.metrics) == 1
    assert tables["summary_report"].count() == tables["samples"].select("metric").distinct().count()
