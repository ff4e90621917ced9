"""Plan shape: built-in expressions only, partitioned windows, pruning reaches the scan."""

from __future__ import annotations

import re

import pytest

from gaugeflow import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


HOT_PATHS = [
    "datapoint_samples",
    "robust_zscore",
    "top_anomalies",
    "hourly_pattern",
    "heatmap_grid",
    "top_peaks",
    "metric_summary",
    "rollup_minute",
    "daily_coverage",
    "export_cells",
    "hourly_training_set",
]


@pytest.mark.parametrize("name", HOT_PATHS)
def test_no_python_udf_and_no_global_window(spark, sf_tiny, name):
    text = plan(getattr(jobs, name)(spark, sf_tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert window.strip() != "", f"window without partition keys in {name}"


def test_time_range_prunes_partitions_and_pushes_filters(spark, sf_tiny):
    import datetime as dt

    from pyspark.sql import functions as F

    everything = jobs.time_range_samples(spark, sf_tiny)
    first = everything.agg(F.min("timestamp")).first()[0]
    start, end = first + dt.timedelta(days=3), first + dt.timedelta(days=9, hours=12)
    df = jobs.time_range_samples(spark, sf_tiny, start=start.isoformat(), end=end.isoformat())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(local_date" in text
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text
    expected = everything.where(F.col("timestamp").between(start, end)).count()
    assert expected > 0 and df.count() == expected


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    text = plan(jobs.build_datapoint_samples(spark, sf_tiny))
    assert "collector" not in text
