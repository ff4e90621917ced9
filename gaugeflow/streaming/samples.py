"""Streaming ingest: keep stored sample tables current as readings arrive.

Each micro-batch is merged into the stored table with
:func:`gaugeflow.plans.merge.merge_readings`, which rewrites only the local-date
partitions the batch changes and corrects the successor of every late sample.
No reading is dropped for lateness, because the merge reorders by instant
rather than by arrival. The stream's checkpoint records which input files
were consumed. A batch that stopped half-way is replayed: the merge first
finishes what the stopped one had prepared, so no date is left half-merged.

Hooks run within each merge with the rewritten dates, so derived tables (the
minute rollup, anomaly alerts) are refreshed for exactly those partitions, and
again when the job stopped before they were done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date, with_local_calendar
from gaugeflow.operators import anomalies
from gaugeflow.operators.forecast_checks import held_against_forecast
from gaugeflow.operators.samples import DATAPOINT_ORDER, readings_from_datapoints, valid_flow
from gaugeflow.operators.training import hourly_flow
from gaugeflow.plans import merge
from gaugeflow.plans.merge import Hook
from gaugeflow.plans.store import PARTITION_COLUMN
from gaugeflow.sources import exports
from gaugeflow.sources.tables import DATAPOINTS, EXPORT_FILES

ALERT_SCHEMA = (
    "metric STRING, timestamp TIMESTAMP, net_flow DOUBLE, hour INT, hour_median DOUBLE, hour_mad DOUBLE, "
    "z_robust DOUBLE, is_anomaly BOOLEAN, direction STRING, local_date DATE"
)
FORECAST_ALERT_SCHEMA = (
    "metric STRING, target_hour TIMESTAMP, actual DOUBLE, pred_net_flow DOUBLE, pred_net_flow_low DOUBLE, "
    "pred_net_flow_high DOUBLE, direction STRING, excess DOUBLE, local_date DATE"
)


def read_datapoint_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """The push feed as a stream of Parquet files landing in ``folder``."""
    return (
        spark.readStream.schema(DATAPOINTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_export_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Export files (one row per CSV file) as a stream of Parquet files in ``folder``."""
    return (
        spark.readStream.schema(EXPORT_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def datapoint_sample_stream(
    spark: SparkSession,
    datapoints: DataFrame,
    table_path: str,
    checkpoint: str,
    intervals: DataFrame | None,
    tz: str = DEFAULT_TZ,
    hooks: list[Hook] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of the push feed into the sample table at ``table_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.merge_readings(
            spark, readings_from_datapoints(batch), table_path, DATAPOINT_ORDER, intervals, tz, hooks or ()
        )

    return _start(datapoints, handle, checkpoint, available_now)


def export_sample_stream(
    spark: SparkSession,
    export_files: DataFrame,
    table_path: str,
    failures_path: str,
    checkpoint: str,
    intervals: DataFrame | None,
    tz: str = DEFAULT_TZ,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every micro-batch of landed export files into the export sample table.

    Files that cannot be loaded are added to the failure report at
    ``failures_path``, one partition per batch, so a replayed batch replaces its
    own entries.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)
        failed = exports.ingest_failures(batch).withColumn("batch_id", F.lit(batch_id))
        failed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            failures_path
        )
        merge.merge_readings(
            spark, exports.export_cells(batch), table_path, exports.EXPORT_ORDER, intervals, tz
        )

    return _start(export_files, handle, checkpoint, available_now)


def _touched_rows(spark: SparkSession, table_path: str, touched: list[dt.date]) -> DataFrame:
    return (
        spark.read.option("basePath", table_path)
        .parquet(table_path)
        .where(F.col(PARTITION_COLUMN).isin(touched))
    )


def _overwrite_partitions(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        PARTITION_COLUMN
    ).parquet(path)


def minute_rollup_hook(table_path: str, rollup_path: str) -> Hook:
    """Refresh the non-empty minute rollup of every rewritten date partition."""

    def refresh(spark: SparkSession, touched: list[dt.date]) -> None:
        rows = _touched_rows(spark, table_path, touched)
        minutes = rows.groupBy("metric", PARTITION_COLUMN, F.date_trunc("minute", "timestamp").alias("_m")).agg(
            F.max_by("value", "timestamp").alias("value"), F.avg("net_flow").alias("net_flow")
        )
        _overwrite_partitions(
            minutes.select("metric", F.col("_m").alias("timestamp"), "value", "net_flow", PARTITION_COLUMN),
            rollup_path,
        )

    return refresh


def anomaly_alert_hook(
    table_path: str, alerts_path: str, profile: DataFrame, cutoff: dt.datetime, threshold: float, tz: str = DEFAULT_TZ
) -> Hook:
    """Score the rewritten partitions' samples at or after ``cutoff`` against ``profile``.

    ``profile`` holds ``metric, hour, hour_median, hour_mad`` learned from the
    history before the cutoff; it has at most 24 rows per metric.
    """

    def refresh(spark: SparkSession, touched: list[dt.date]) -> None:
        rows = _touched_rows(spark, table_path, touched)
        fresh = with_local_calendar(valid_flow(rows).where(F.col("timestamp") >= F.lit(cutoff)), tz)
        scored = anomalies.score_against(fresh.drop("date"), profile, threshold)
        _overwrite_partitions(
            scored.select(
                "metric",
                "timestamp",
                "net_flow",
                "hour",
                "hour_median",
                "hour_mad",
                "z_robust",
                "is_anomaly",
                "direction",
                PARTITION_COLUMN,
            ),
            alerts_path,
        )

    return refresh


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The scored samples kept by :func:`anomaly_alert_hook`; empty while none is past the cutoff."""
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).drop(PARTITION_COLUMN)


def forecast_alert_hook(table_path: str, alerts_path: str, forecasts: DataFrame, tz: str = DEFAULT_TZ) -> Hook:
    """Hold every hour of the rewritten partitions against its forecast.

    ``forecasts`` is the result of
    :func:`gaugeflow.operators.forecast_checks.current_forecasts`. Hours inside
    their band are written too: a partition is only replaced by one with rows,
    so an alert that a late reading refutes has to be overwritten by its
    all-clear. :func:`read_forecast_alerts` leaves those out. Hours must lie
    within one local date, as they do in zones that are whole hours from UTC.
    """

    def refresh(spark: SparkSession, touched: list[dt.date]) -> None:
        actual = hourly_flow(valid_flow(_touched_rows(spark, table_path, touched)))
        checked = held_against_forecast(actual, forecasts)
        _overwrite_partitions(checked.withColumn(PARTITION_COLUMN, local_date("target_hour", tz)), alerts_path)

    return refresh


def read_forecast_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The hours whose flow is outside its band by all readings merged so far."""
    checked = spark.read.schema(FORECAST_ALERT_SCHEMA).parquet(alerts_path)
    return checked.where(F.col("direction").isNotNull()).drop(PARTITION_COLUMN)


def daily_coverage_hook(table_path: str, coverage_path: str, intervals: DataFrame | None, tz: str = DEFAULT_TZ) -> Hook:
    """Refresh the daily coverage report of every rewritten date partition.

    Coverage of a local date depends only on that date's samples, so the
    partitions a micro-batch rewrote are recomputed and replaced, nothing else.
    """
    from gaugeflow.operators.quality import daily_coverage

    def refresh(spark: SparkSession, touched: list[dt.date]) -> None:
        rows = _touched_rows(spark, table_path, touched)
        report = daily_coverage(rows.drop(PARTITION_COLUMN), intervals, tz)
        _overwrite_partitions(report.withColumn(PARTITION_COLUMN, F.col("date")), coverage_path)

    return refresh
