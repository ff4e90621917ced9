"""Batch ingest jobs: raw feeds in, stored sample tables and reports out.

``ingest_datapoints`` turns the push feed into the sample table;
``ingest_exports`` does the same for a folder of wide CSV exports and also
writes the minute and hour rollups, the summary report and the list of files
that could not be loaded. Every output goes below ``out_dir``:

==========================  ==============================================
``samples/``                Parquet, partitioned by local date
``rollup_minute/``          dense minute rollup (Parquet)
``rollup_hour/``            dense hour rollup (Parquet)
``summary_report/``         nested JSON, one record per metric
``ingest_failures/``        Parquet, exports only
==========================  ==============================================

``mode`` is passed to every writer; use ``"overwrite"`` to rerun a job over its
own earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ
from gaugeflow.operators import rollups
from gaugeflow.operators.samples import SAMPLE_COLUMNS, derive_samples, series_intervals
from gaugeflow.plans.store import read_samples, write_samples
from gaugeflow.sources.exports import EXPORT_ORDER, export_cells, ingest_failures


# Declared schema of the summary report, so the metric map reads back as a map.
SUMMARY_SCHEMA = (
    "period STRUCT<start: TIMESTAMP, `end`: TIMESTAMP, total_points: BIGINT, duration_hours: DOUBLE>, "
    "metrics MAP<STRING, STRUCT<value_first: DOUBLE, value_last: DOUBLE, value_max: DOUBLE, "
    "value_min: DOUBLE, value_mean: DOUBLE, value_max_at: TIMESTAMP, avg_net_flow: DOUBLE, "
    "avg_growth_when_positive: DOUBLE, avg_attrition_when_negative: DOUBLE, n_samples_growing: BIGINT, "
    "n_samples_shrinking: BIGINT, n_samples_total: BIGINT, max_net_growth_per_sec: DOUBLE, "
    "max_net_attrition_per_sec: DOUBLE, peak_growth_at: TIMESTAMP, peak_attrition_at: TIMESTAMP>>"
)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a written summary report with its declared schema."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)


def export_samples(
    export_files: DataFrame, gauge_series: DataFrame | None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Sample table of a set of export files (lazy), with each key's winning cell.

    Per ``(metric, timestamp)`` the cell of the first file in code-point order
    wins, then the earlier line, then the earlier field.
    """
    intervals = series_intervals(gauge_series) if gauge_series is not None else None
    return derive_samples(
        export_cells(export_files), EXPORT_ORDER, intervals, tz=tz, keep_origin=True
    )


def summary_report(samples: DataFrame) -> DataFrame:
    """Nested summary records: the whole period and a map from the metric to its KPIs.

    There is one record per metric, so no record gathers every metric; the
    union of the maps is the whole-dataset view. The period is one global
    aggregate row, fetched once and attached as a literal.
    """
    period = rollups.period_summary(samples).first()
    kpis = rollups.metric_summary(samples)
    fields = [c for c in kpis.columns if c != "metric"]
    return kpis.select(
        F.struct(
            F.lit(period["start"]).cast("timestamp").alias("start"),
            F.lit(period["end"]).cast("timestamp").alias("end"),
            F.lit(period["total_points"]).cast("long").alias("total_points"),
            F.lit(period["duration_hours"]).cast("double").alias("duration_hours"),
        ).alias("period"),
        F.create_map(F.col("metric"), F.struct(*fields)).alias("metrics"),
    )


def write_reports(spark: SparkSession, samples_path: str, out_dir: str, mode: str) -> None:
    """Rollups and the summary report of a stored sample table."""
    stored = read_samples(spark, samples_path).select(*SAMPLE_COLUMNS)
    for unit in ("minute", "hour"):
        rollups.rollup(stored, unit).write.mode(mode).parquet(os.path.join(out_dir, f"rollup_{unit}"))
    summary_report(stored).write.mode(mode).json(os.path.join(out_dir, "summary_report"))


def ingest_datapoints(
    spark: SparkSession,
    datapoints: DataFrame,
    gauge_series: DataFrame | None,
    out_dir: str,
    mode: str = "errorifexists",
    tz: str = DEFAULT_TZ,
    reports: bool = False,
) -> str:
    """Write the push feed's sample table (and optionally its reports); return its path."""
    from gaugeflow.operators.samples import datapoint_samples

    path = os.path.join(out_dir, "samples")
    write_samples(datapoint_samples(datapoints, gauge_series, tz=tz, keep_origin=True), path, tz, mode)
    if reports:
        write_reports(spark, path, out_dir, mode)
    return path


def ingest_exports(
    spark: SparkSession,
    export_files: DataFrame,
    gauge_series: DataFrame | None,
    out_dir: str,
    mode: str = "errorifexists",
    tz: str = DEFAULT_TZ,
) -> str:
    """The export ingest job; returns the path of the written sample table.

    An empty set of files is an error. Files that cannot be loaded are listed
    in ``ingest_failures`` and the rest still load.
    """
    if export_files.isEmpty():
        raise ValueError("no export files to ingest")
    ingest_failures(export_files).write.mode(mode).parquet(os.path.join(out_dir, "ingest_failures"))
    path = os.path.join(out_dir, "samples")
    write_samples(export_samples(export_files, gauge_series, tz), path, tz, mode)
    write_reports(spark, path, out_dir, mode)
    return path
