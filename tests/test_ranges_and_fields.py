"""Ranges without rows, ranges in other zones, and empty first CSV fields. The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gaugeflow import jobs
from gaugeflow.operators.rollups import adaptive_timeseries
from gaugeflow.sources.exports import fields_of


def test_minutes_are_kept_when_the_range_has_none(spark):
    at = dt.datetime(2026, 1, 5, 10, 5)
    schema = "metric string, timestamp timestamp, value double, net_flow double"
    minute = spark.createDataFrame([("m", at, 1.0, 0.0)], schema)
    hour = spark.createDataFrame([("m", at.replace(minute=0), 1.0, 0.0)], schema)
    empty = adaptive_timeseries(minute, hour, at.replace(minute=0), at.replace(minute=2))
    assert empty.count() == 0
    assert [r.granularity for r in adaptive_timeseries(minute, hour).collect()] == ["minute"]


def test_time_range_does_not_depend_on_the_zone(spark, sf_tiny):
    bounds = "2026-01-23T00:00:00Z", "2026-01-23T04:59:00Z"
    counts = {tz: jobs.time_range_samples(spark, sf_tiny, *bounds, tz=tz).count() for tz in ("America/Bogota", "UTC")}
    assert counts["UTC"] == counts["America/Bogota"] > 0


def test_fields_keep_their_places(spark):
    lines = {",m,,,100,120": ["", "m", "", "", "100", "120"], '"a, ""b""",,': ['a, "b"', "", ""], "": [""], ",": ["", ""]}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r.line: r.f for r in rows.select("line", fields_of(F.col("line")).alias("f")).collect()} == lines
