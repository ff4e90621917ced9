"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and the folder holding the input Parquet tables
(``gauge_series``, ``datapoints``, ``export_files``, ``outlier_windows``,
``events``) and returns a lazy DataFrame. Ingest jobs persist their tables
below the session's store folder (see :mod:`gaugeflow.session`), and later
jobs read the stored copy.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date, with_local_calendar
from gaugeflow.operators import (
    anomalies,
    forecast_checks,
    incidents,
    peaks,
    periods,
    profiles,
    quality,
    rollups,
    training,
)
from gaugeflow.operators import samples as sample_ops
from gaugeflow.plans import ingest, merge, served_set, store
from gaugeflow.session import use_utc
from gaugeflow.sources import exports
from gaugeflow.sources.tables import read_table

SAMPLES = "datapoint_samples"
EXPORT_SOURCES = ("export_files", "gauge_series")
TRAINING_SOURCES = ("datapoints", "gauge_series", "outlier_windows")


# ---------------------------------------------------------------------------
# The sample table of the push feed
# ---------------------------------------------------------------------------


def build_datapoint_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derive the sample table of the push feed from the raw tables (lazy)."""
    use_utc(spark)
    return sample_ops.datapoint_samples(
        read_table(spark, base_dir, "datapoints"),
        read_table(spark, base_dir, "gauge_series"),
        keep_origin=True,
    )


def _write_datapoint_samples(spark: SparkSession, base_dir: str, path: str) -> str:
    return store.write_samples(build_datapoint_samples(spark, base_dir), path, mode="overwrite")


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored sample table, with its ``local_date`` partition column."""
    return store.stored(
        spark, base_dir, SAMPLES, lambda path: _write_datapoint_samples(spark, base_dir, path)
    )


def datapoint_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch ingest of the push feed into the sample table.

    Drops readings without an instant or a finite value, keeps the
    earliest-received reading per ``(metric, timestamp)``, derives the
    gap-aware rate of change and writes the table partitioned by local date.
    Later queries are served from the new table. A rerun replaces the copy
    before the last one, so storage does not grow with the number of runs.
    """
    table = store.rebuilt(spark, base_dir, SAMPLES, lambda path: _write_datapoint_samples(spark, base_dir, path))
    return table.select(*sample_ops.SAMPLE_COLUMNS)


def calendar_flow(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Valid-flow samples with local hour, weekday and date.

    In the zone that the table is partitioned in, date and weekday come from the
    partition, so filters on them skip the files of other dates.
    """
    flow = sample_ops.valid_flow(samples(spark, base_dir))
    dated = with_local_calendar(flow, tz)
    if tz == DEFAULT_TZ:
        day = F.col(store.PARTITION_COLUMN)
        dated = dated.withColumns({"date": day, "dow_num": F.weekday(day).cast("int")})
    return dated.drop(store.PARTITION_COLUMN, "origin")


def local_calendar(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every valid-flow sample with the service's local hour, weekday and date."""
    return calendar_flow(spark, base_dir, tz)


# ---------------------------------------------------------------------------
# Anomalies
# ---------------------------------------------------------------------------


def robust_zscore(
    spark: SparkSession, base_dir: str, threshold: float = 6.0, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Robust z-score of every valid-flow sample against its hour-of-day profile."""
    return anomalies.robust_zscore(calendar_flow(spark, base_dir, tz), threshold)


def robust_zscore_approx(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 6.0,
    accuracy: int = anomalies.APPROX_ACCURACY,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Robust z-scores with approximate hour medians, for very long metrics."""
    scored = anomalies.robust_zscore(
        calendar_flow(spark, base_dir, tz), threshold, approx=True, accuracy=accuracy
    )
    return scored.drop("direction")


def top_anomalies(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 6.0,
    top_n: int = 15,
    hour: int | None = None,
    dow: int | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Strongest anomalies per metric, optionally for one local hour and weekday."""
    scored = robust_zscore(spark, base_dir, threshold, tz)
    return anomalies.top_anomalies(scored, top_n, hour, dow)


def anomaly_counts(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 6.0,
    hour: int | None = None,
    dow: int | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Per metric: samples scored, anomalies, and anomalies passing the filters."""
    return anomalies.anomaly_counts(robust_zscore(spark, base_dir, threshold, tz), hour, dow)


def anomaly_digest(
    spark: SparkSession,
    base_dir: str,
    threshold: float = 6.0,
    top_n: int = 10,
    hour: int | None = None,
    dow: int | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Compact anomaly list per metric, as a chat answer would give it."""
    return anomalies.anomaly_digest(robust_zscore(spark, base_dir, threshold, tz), top_n, hour, dow)


def anomaly_days(
    spark: SparkSession, base_dir: str, threshold: float = 6.0, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per metric and local date: scored samples, anomalies by type and the strongest score."""
    scored = anomalies.robust_zscore(calendar_flow(spark, base_dir, tz), threshold)
    return anomalies.anomaly_days(with_local_calendar(scored.drop("hour", "dow_num"), tz))


def anomaly_incidents(
    spark: SparkSession, base_dir: str, threshold: float = 6.0, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Anomalies grouped into incidents, with the number of other metrics affected at the time."""
    return incidents.anomaly_incidents(robust_zscore(spark, base_dir, threshold, tz), tz=tz)


def pooled_hour_report(
    spark: SparkSession, base_dir: str, threshold: float = 6.0, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Typical flow, spread and anomalies of each local hour over all metrics together."""
    return anomalies.pooled_hour_report(calendar_flow(spark, base_dir, tz), threshold)


def events_as_readings(events: DataFrame) -> DataFrame:
    """Treat each event type of the shared events table as a gauge.

    ``ts`` is read as UTC; ``event_id`` orders repeated instants. Events
    without a type, an instant or a finite value cannot be samples.
    """
    return events.where(
        F.col("event_type").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan("value")
    ).select(
        F.col("event_type").alias("metric"),
        F.col("ts").cast("timestamp").alias("timestamp"),
        "value",
        "event_id",
    )


def events_anomaly_entry(
    spark: SparkSession,
    base_dir: str,
    interval_s: int = 3600,
    threshold: float = 6.0,
    top_n: int = 15,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Most unusual moments of each event type for their local hour of day.

    Events are hourly-scale, so the expected interval is an hour: a step over
    two hours is a gap.
    """
    use_utc(spark)
    readings = events_as_readings(read_table(spark, base_dir, "events"))
    samples_df = sample_ops.derive_samples(
        readings, ["event_id"], intervals=None, default_interval_s=interval_s
    )
    flow = with_local_calendar(sample_ops.valid_flow(samples_df), tz)
    scored = anomalies.robust_zscore(flow, threshold)
    return anomalies.top_anomalies(scored, top_n)


# ---------------------------------------------------------------------------
# Calendar profiles
# ---------------------------------------------------------------------------


def hourly_pattern(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Average net flow per local hour for each metric, always 24 rows."""
    return profiles.hourly_pattern(calendar_flow(spark, base_dir, tz))


def hourly_pattern_by_daytype(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Average net flow per local hour, for weekdays and weekends separately."""
    return profiles.hourly_pattern_by_daytype(calendar_flow(spark, base_dir, tz))


def weekday_pattern(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Average net flow per local weekday with data."""
    return profiles.weekday_pattern(calendar_flow(spark, base_dir, tz))


def daily_balance(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily mean flow, summed growth and attrition rates, peak value and count."""
    return profiles.daily_balance(calendar_flow(spark, base_dir, tz))


def heatmap(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean net flow per observed local weekday and hour."""
    return profiles.heatmap(calendar_flow(spark, base_dir, tz))


def heatmap_scale(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Colour scale of each metric's heatmap with an exact 95th percentile."""
    return profiles.heatmap_scale(heatmap(spark, base_dir, tz))


def heatmap_scale_approx(
    spark: SparkSession, base_dir: str, accuracy: int = 10_000, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Colour scale of each metric's heatmap with an approximate 95th percentile."""
    return profiles.heatmap_scale(heatmap(spark, base_dir, tz), approx=True, accuracy=accuracy)


def heatmap_grid(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The full 7 x 24 weekday-hour grid per metric with colour intensities."""
    cells = heatmap(spark, base_dir, tz)
    return profiles.heatmap_grid(cells, profiles.heatmap_scale(cells))


def calendar_labels(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Spanish day names, hour label and day-month label of every valid-flow sample."""
    return profiles.calendar_labels(calendar_flow(spark, base_dir, tz))


# ---------------------------------------------------------------------------
# Period statistics
# ---------------------------------------------------------------------------


def calendar_slice(
    spark: SparkSession,
    base_dir: str,
    hour: int | None = None,
    day: str | None = None,
    date_from=None,
    date_to=None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Valid-flow samples of a local hour, weekday, date or inclusive date range."""
    return periods.calendar_slice(calendar_flow(spark, base_dir, tz), hour, day, date_from, date_to)


def describe_dataset(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Overview of each metric's valid-flow history."""
    return periods.describe_dataset(calendar_flow(spark, base_dir, tz))


def hour_stats(spark: SparkSession, base_dir: str, hour: int = 8, tz: str = DEFAULT_TZ) -> DataFrame:
    """Net-flow statistics of one local hour of day (08h unless given)."""
    return periods.hour_stats(calendar_flow(spark, base_dir, tz), hour)


def weekday_stats(
    spark: SparkSession, base_dir: str, day: str = "miercoles", tz: str = DEFAULT_TZ
) -> DataFrame:
    """Statistics of one local weekday (Wednesday unless given)."""
    return periods.weekday_stats(calendar_flow(spark, base_dir, tz), day)


def date_stats(
    spark: SparkSession, base_dir: str, date: str = "2026-02-10", tz: str = DEFAULT_TZ
) -> DataFrame:
    """Value and net-flow statistics of one local date."""
    return periods.date_stats(calendar_flow(spark, base_dir, tz), date)


def date_range_stats(
    spark: SparkSession,
    base_dir: str,
    start_date: str = "2026-01-10",
    end_date: str = "2026-02-10",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Statistics over an inclusive range of local dates."""
    return periods.date_range_stats(calendar_flow(spark, base_dir, tz), start_date, end_date)


def compare_periods(
    spark: SparkSession,
    base_dir: str,
    period_a: str = "lunes",
    period_b: str = "martes",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Compare two periods (weekday names or dates): mean flow and peak value."""
    return periods.compare_periods(calendar_flow(spark, base_dir, tz), period_a, period_b)


def rank_by_dimension(
    spark: SparkSession,
    base_dir: str,
    dimension: str = "hour",
    score: str = "net_flow_mean",
    top_n: int = 5,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Top local hours or weekdays of each metric by a flow or value statistic."""
    return periods.rank_by_dimension(calendar_flow(spark, base_dir, tz), dimension, score, top_n)


# ---------------------------------------------------------------------------
# Peaks
# ---------------------------------------------------------------------------


def top_peaks(spark: SparkSession, base_dir: str, top_n: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """Top growth and attrition peaks per metric with the glitch flag."""
    return peaks.top_peaks(calendar_flow(spark, base_dir, tz), top_n)


def result_records(spark: SparkSession, base_dir: str, top_n: int = 10, tz: str = DEFAULT_TZ) -> DataFrame:
    """The peak list rendered as dashboard JSON records with local-offset times."""
    from gaugeflow.functions.records import result_records as render

    return render(top_peaks(spark, base_dir, top_n, tz), tz)


def suspicious_peaks(
    spark: SparkSession, base_dir: str, top_n: int = 10, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Flagged peaks with their nearest opposite peak."""
    return peaks.suspicious_peaks(calendar_flow(spark, base_dir, tz), top_n)


def extreme_events(
    spark: SparkSession,
    base_dir: str,
    direction: str = "growth",
    top_n: int = 5,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Strongest growth (or attrition) moments per metric with the gauge value."""
    return peaks.extreme_events(calendar_flow(spark, base_dir, tz), direction, top_n)


# ---------------------------------------------------------------------------
# Rollups, summaries and series serving
# ---------------------------------------------------------------------------


def _sample_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return samples(spark, base_dir).select(*sample_ops.SAMPLE_COLUMNS)


def _write_rollup(spark: SparkSession, base_dir: str, unit: str, path: str) -> str:
    rollups.rollup(_sample_rows(spark, base_dir), unit).write.mode("overwrite").parquet(path)
    return path


def _stored_rollup(spark: SparkSession, base_dir: str, unit: str) -> DataFrame:
    name = f"rollup_{unit}"
    return store.stored(
        spark, base_dir, name, lambda path: _write_rollup(spark, base_dir, unit, path)
    )


def rollup_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense per-minute rollup: last value and mean net flow, empty minutes included.

    Writes the minute rollup table.
    """
    return store.rebuilt(
        spark, base_dir, "rollup_minute", lambda path: _write_rollup(spark, base_dir, "minute", path)
    )


def rollup_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense per-hour rollup computed from samples; writes the hour rollup table."""
    return store.rebuilt(spark, base_dir, "rollup_hour", lambda path: _write_rollup(spark, base_dir, "hour", path))


def stride_downsample(spark: SparkSession, base_dir: str, cap: int = rollups.DEFAULT_CAP) -> DataFrame:
    """The minute rollup thinned to about ``cap`` rows per metric."""
    return rollups.stride_downsample(_stored_rollup(spark, base_dir, "minute"), "minute", cap)


def adaptive_timeseries(
    spark: SparkSession,
    base_dir: str,
    start=None,
    end=None,
    granularity: str = "auto",
    cap: int = rollups.DEFAULT_CAP,
) -> DataFrame:
    """Series for a range at minute or hour resolution, thinned to about ``cap`` points."""
    start, end = parse_instant(start), parse_instant(end)
    return rollups.adaptive_timeseries(
        _stored_rollup(spark, base_dir, "minute"),
        _stored_rollup(spark, base_dir, "hour"),
        start,
        end,
        granularity,
        cap,
    )


def period_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall period of the sample table, all metrics pooled."""
    return rollups.period_summary(_sample_rows(spark, base_dir))


def metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-metric KPI record; also writes the nested JSON summary report."""
    rows = _sample_rows(spark, base_dir)

    def write_report(path: str) -> str:
        ingest.summary_report(rows).write.mode("overwrite").json(path)
        return path

    store.replaced(spark, base_dir, "summary_report", write_report)
    return rollups.metric_summary(rows)


def parse_instant(value):
    """An inclusive bound as an aware UTC datetime (``None`` stays ``None``).

    Accepts a datetime, a date (midnight UTC) or ISO text; text or datetimes
    without a zone are UTC. Aware values keep Spark literals independent of
    the local clock of the process building the query.
    """
    import datetime as _dt

    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        parsed = value
    elif isinstance(value, _dt.date):
        parsed = _dt.datetime(value.year, value.month, value.day)
    else:
        parsed = _dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        return parsed.replace(tzinfo=_dt.timezone.utc)
    return parsed.astimezone(_dt.timezone.utc)


def time_range_samples(
    spark: SparkSession,
    base_dir: str,
    start=None,
    end=None,
    valid_only: bool = False,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Stored samples between two optional instants, reading only matching date partitions.

    The bounds are instants, so ``tz`` doesn't change the rows; partitions are
    chosen by the zone that the table is partitioned in.
    """
    start, end = parse_instant(start), parse_instant(end)
    df = store.with_partition_bounds(samples(spark, base_dir), start, end)
    df = rollups.in_range(df, start, end)
    if valid_only:
        df = sample_ops.valid_flow(df)
    return df.select(*sample_ops.SAMPLE_COLUMNS)


# ---------------------------------------------------------------------------
# Data quality
# ---------------------------------------------------------------------------


def datapoint_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw deliveries the sample table does not use, with the reason.

    Writes the quarantine table beside the samples.
    """
    use_utc(spark)
    rows = quality.datapoint_quarantine(read_table(spark, base_dir, "datapoints"))

    def write(path: str) -> str:
        rows.write.mode("overwrite").parquet(path)
        return path

    return store.rebuilt(spark, base_dir, "datapoint_quarantine", write, ("datapoints",))


def _intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_ops.series_intervals(read_table(spark, base_dir, "gauge_series"))


def series_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap in each metric's samples."""
    return quality.series_gap_report(_sample_rows(spark, base_dir), _intervals(spark, base_dir))


def daily_coverage(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per metric and local date: completeness against the declared cadence."""
    return quality.daily_coverage(_sample_rows(spark, base_dir), _intervals(spark, base_dir), tz)


def catalog_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared and undeclared metrics, their row counts and cadence."""
    return quality.catalog_reconcile(
        read_table(spark, base_dir, "gauge_series"),
        read_table(spark, base_dir, "datapoints"),
        _sample_rows(spark, base_dir),
    )


# ---------------------------------------------------------------------------
# Wide CSV exports
# ---------------------------------------------------------------------------

EXPORTS = "exports"


def export_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable cell of every loadable export file, before dedup."""
    use_utc(spark)
    return exports.export_cells(read_table(spark, base_dir, "export_files"))


def export_ingest_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export files that cannot be loaded, and why."""
    return exports.ingest_failures(read_table(spark, base_dir, "export_files"))


def _run_export_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    return ingest.ingest_exports(
        spark,
        read_table(spark, base_dir, "export_files"),
        read_table(spark, base_dir, "gauge_series"),
        out_dir,
        mode="overwrite",
    )


def export_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export ingest job: parse every file under its own header, dedup, derive rates.

    Writes the sample table (partitioned by local date), the minute and hour
    rollups, the summary report and the failure list below the store folder,
    from which later queries are served. A rerun replaces every output.
    """
    table = store.rebuilt(
        spark, base_dir, EXPORTS, lambda path: _run_export_ingest(spark, base_dir, path), EXPORT_SOURCES
    )
    return table.select(*sample_ops.SAMPLE_COLUMNS)


def stored_export_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored export sample table, running the ingest when there is none for these files."""
    return store.stored(
        spark,
        base_dir,
        EXPORTS,
        lambda path: _run_export_ingest(spark, base_dir, path),
        EXPORT_SOURCES,
    )


def export_ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row audit of an export ingest: files, failures, cells, rows, gaps, range, metrics."""
    files = read_table(spark, base_dir, "export_files")
    rows = stored_export_samples(spark, base_dir)
    parts = [
        files.agg(F.count(F.lit(1)).alias("files")),
        exports.ingest_failures(files).agg(F.count(F.lit(1)).alias("failed_files")),
        exports.export_cells(files).agg(F.count(F.lit(1)).alias("cells_before_dedup")),
        rows.agg(
            F.count(F.lit(1)).alias("rows_after_dedup"),
            F.count_if(F.col("rate_per_sec").isNull() & F.col("delta_seconds").isNotNull()).alias("gaps"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_distinct("metric").alias("distinct_metrics"),
        ),
    ]
    # Four one-row global aggregates stacked and folded into a single row.
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    cols = ["files", "failed_files", "cells_before_dedup", "rows_after_dedup", "gaps",
            "first_timestamp", "last_timestamp", "distinct_metrics"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def export_overlap_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instants exported more than once with disagreeing values, and the value kept."""
    use_utc(spark)
    cells = exports.export_cells(read_table(spark, base_dir, "export_files"))
    return exports.overlap_conflicts(cells)


def combined_samples(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """One sample table from the push feed and the exports, each filling the other's gaps.

    Writes the table, partitioned by local date.
    """

    def build(path: str) -> str:
        combined = sample_ops.combined_samples(
            samples(spark, base_dir),
            stored_export_samples(spark, base_dir),
            read_table(spark, base_dir, "gauge_series"),
            tz,
        )
        return store.write_samples(combined, path, tz, mode="overwrite")

    table = store.rebuilt(spark, base_dir, "combined_samples", build, ("export_files", *store.SAMPLE_SOURCES), tz)
    return table.drop(store.PARTITION_COLUMN)


# ---------------------------------------------------------------------------
# Hourly training set, backtests and forecasts
# ---------------------------------------------------------------------------


def _windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "outlier_windows")


def hourly_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean valid flow per metric and UTC hour, known-bad hours removed, 24-row lag attached."""
    flow = sample_ops.valid_flow(_sample_rows(spark, base_dir))
    return training.hourly_training_set(flow, _windows(spark, base_dir))


def exclude_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly buckets removed by the known-outlier windows, counted per metric."""
    flow = sample_ops.valid_flow(_sample_rows(spark, base_dir))
    return training.exclude_intervals(training.hourly_flow(flow), _windows(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ten calendar features and the lag of every hourly training row."""
    return training.calendar_features(hourly_training_set(spark, base_dir), tz)


def walk_forward_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding training sets and 18-hour test blocks counted back from the end."""
    return training.walk_forward_folds(hourly_training_set(spark, base_dir))


def _hourly_and_folds(spark: SparkSession, base_dir: str):
    """The hourly set and its folds, checkpointed once for the many branches that use them.

    Both are small (one row per metric and hour), and a reliable checkpoint in
    the shared folder keeps every later fit and join from re-deriving them.
    """
    return _with_folds(hourly_training_set(spark, base_dir))


def _with_folds(hourly: DataFrame):
    from gaugeflow.session import checkpoint_dir

    checkpoint_dir(hourly.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    return hourly, training.walk_forward_folds(hourly).checkpoint(eager=True)


def baseline_fit(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Median hourly flow per local hour, per fold and for the final model (fold -1)."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    return training.baseline_fit(hourly, folds, tz)


def baseline_predict(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Baseline predictions of every test hour with their errors."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    return training.baseline_predict(hourly, folds, training.baseline_fit(hourly, folds, tz), tz)


def fold_metrics_baseline(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """MAE, RMSE and R squared of the baseline on each fold."""
    return training.fold_metrics(baseline_predict(spark, base_dir, tz))


def ridge_backtest(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Walk-forward ridge predictions with per-fold scores."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    return training.ridge_backtest(hourly, folds, tz)


def exact_leaderboard(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Leaderboard of the exactly reproducible candidates: baseline and ridge."""
    from gaugeflow.plans import forecast as forecast_plan

    hourly, folds = _hourly_and_folds(spark, base_dir)
    return forecast_plan.leaderboard(hourly, folds, tz, candidates=("baseline", "ridge"))


def model_quality_grade(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Grade of each exact candidate's mean R squared."""
    board = exact_leaderboard(spark, base_dir, tz)
    return board.select("metric", "model", "r2", training.quality_grade(F.col("r2")).alias("grade"))


def baseline_feature_importance(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of each local hour in the final baseline's absolute medians."""
    return training.baseline_importance(baseline_fit(spark, base_dir, tz))


def top_features(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The eight most important hours of each metric's final baseline."""
    return training.top_features(baseline_feature_importance(spark, base_dir, tz))


def ridge_feature_importance(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Coefficients and their shares for a ridge fitted on all lagged hourly rows."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    return training.ridge_importance(training.ridge_final(hourly, folds, tz))


def residual_spread(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """In-sample residual spread of the final baseline, which sets the forecast band."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    fit = training.baseline_fit(hourly, folds, tz)
    return training.baseline_residual_spread(hourly, folds, fit, tz)


def forecast_baseline(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """48-hour baseline forecast per metric with its band; writes the forecast table."""
    return store.rebuilt(
        spark, base_dir, "forecast", lambda path: _write_forecast(spark, base_dir, tz, path), TRAINING_SOURCES, tz
    )


def _write_forecast(spark: SparkSession, base_dir: str, tz: str, path: str) -> str:
    _baseline_forecast(hourly_training_set(spark, base_dir), tz).write.mode("overwrite").parquet(path)
    return path


def _baseline_forecast(hourly: DataFrame, tz: str) -> DataFrame:
    hourly, folds = _with_folds(hourly)
    fit = training.baseline_fit(hourly, folds, tz)
    band = training.baseline_residual_spread(hourly, folds, fit, tz)
    return training.forecast_baseline(hourly, folds, fit, band, tz)


def forecast_horizon(spark: SparkSession, base_dir: str, hours_ahead: int = 24) -> DataFrame:
    """The first ``hours_ahead`` hours (1 to 48) of each metric's stored forecast."""
    if isinstance(hours_ahead, bool) or int(hours_ahead) != hours_ahead or not 1 <= hours_ahead <= 48:
        raise ValueError(f"hours_ahead must be 1 to 48, got {hours_ahead!r}")
    fc = store.stored(
        spark,
        base_dir,
        "forecast",
        lambda path: _write_forecast(spark, base_dir, DEFAULT_TZ, path),
        TRAINING_SOURCES,
        DEFAULT_TZ,
    )
    return fc.withColumn(
        "_r", F.row_number().over(Window.partitionBy("metric").orderBy("timestamp"))
    ).where(F.col("_r") <= int(hours_ahead)).drop("_r")


def forecast_recursive_ridge(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """48-hour recursive ridge forecast with its in-sample band."""
    hourly, folds = _hourly_and_folds(spark, base_dir)
    coefs = training.ridge_final(hourly, folds, tz).checkpoint(eager=True)
    band = training.ridge_residual_spread(hourly, folds, coefs, tz)
    return training.forecast_recursive_ridge(hourly, folds, coefs, band, tz)


def forecast_heldout_band(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """48-hour ridge forecast on the flow of exactly a day before, with a band from unseen hours."""
    hourly, folds = _with_folds(training.with_flow_a_day_before(hourly_training_set(spark, base_dir)))
    spread = training.heldout_spread(training.ridge_backtest(hourly, folds, tz)).checkpoint(eager=True)
    coefs = training.ridge_final(hourly, folds, tz).checkpoint(eager=True)
    forecast = training.forecast_recursive_ridge(hourly, folds, coefs, spread, tz)
    return forecast.join(spread.select("metric", "heldout_std"), "metric")


def forecast_accuracy_after_the_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of stored forecasts per metric and hours ahead, by the samples that came since."""
    actual = training.hourly_flow(sample_ops.valid_flow(_sample_rows(spark, base_dir)))
    return forecast_checks.forecast_accuracy(read_table(spark, base_dir, "stored_forecasts"), actual)


# ---------------------------------------------------------------------------
# Tables served together
# ---------------------------------------------------------------------------


def _served_members(spark: SparkSession, base_dir: str, tz: str) -> list[served_set.Member]:
    readings = store.source_state(spark, base_dir, store.SAMPLE_SOURCES, tz)
    training_state = store.source_state(spark, base_dir, TRAINING_SOURCES, tz)

    def data(_) -> DataFrame:
        rows = sample_ops.datapoint_samples(
            read_table(spark, base_dir, "datapoints"), read_table(spark, base_dir, "gauge_series"), tz
        )
        return rows.withColumn(store.PARTITION_COLUMN, local_date("timestamp", tz))

    def forecast(tables) -> DataFrame:
        flow = sample_ops.valid_flow(tables["data"])
        return _baseline_forecast(training.hourly_training_set(flow, _windows(spark, base_dir)), tz)

    member = served_set.Member
    return [
        member("data", readings, data, lambda rows, path: store.write_samples(rows, path, tz, mode="overwrite")),
        member("by_minute", readings, lambda tables: rollups.rollup(tables["data"], "minute")),
        member("by_hour", readings, lambda tables: rollups.rollup(tables["data"], "hour")),
        member("summary", readings, lambda tables: rollups.metric_summary(tables["data"])),
        member("forecast", training_state, forecast),
    ]


def served_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The tables that the last complete :func:`refresh_store` left, without reading any source."""
    use_utc(spark)
    return served_set.read_set(spark, store.session_table(spark, base_dir, "served"))


def refresh_store(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Bring samples, rollups, summary and forecast up to date together; report what is stored.

    Readers (:func:`served_tables`) see either the complete old set or the complete new one.
    """
    use_utc(spark)
    root = store.session_table(spark, base_dir, "served")
    reports = []
    for name, table in served_set.refresh_set(spark, root, _served_members(spark, base_dir, tz)).items():
        time = F.col("timestamp") if "timestamp" in table.columns else F.lit(None).cast("timestamp")
        counts = table.groupBy("metric").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(time).alias("first_timestamp"),
            F.max(time).alias("last_timestamp"),
        )
        reports.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------------------
# Incremental merges
# ---------------------------------------------------------------------------

DEFAULT_MERGE_CUTOFF = "2026-02-01T00:00:00"


def _fresh_run(spark: SparkSession, base_dir: str, name: str) -> str:
    import uuid

    return store.session_table(spark, base_dir, name, uuid.uuid4().hex[:8])


def samples_late_merge(
    spark: SparkSession, base_dir: str, cutoff=DEFAULT_MERGE_CUTOFF, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Upsert readings received at or after ``cutoff`` into the table built before it.

    The existing table is the sample table of every reading received before
    the cutoff; the late readings are merged in place, rewriting only the
    local-date partitions they change. The result equals a full rebuild.
    """
    use_utc(spark)
    cutoff = parse_instant(cutoff)
    datapoints = read_table(spark, base_dir, "datapoints")
    intervals = _intervals(spark, base_dir)
    path = os.path.join(_fresh_run(spark, base_dir, "late_merge"), "samples")
    received = F.col("received_at") < F.lit(cutoff)
    merge.merge_readings(
        spark,
        sample_ops.readings_from_datapoints(datapoints.where(received)),
        path,
        sample_ops.DATAPOINT_ORDER,
        intervals,
        tz,
    )
    merge.merge_readings(
        spark,
        sample_ops.readings_from_datapoints(datapoints.where(~received)),
        path,
        sample_ops.DATAPOINT_ORDER,
        intervals,
        tz,
    )
    return merge.read_table(spark, path)


def export_incremental_merge(
    spark: SparkSession, base_dir: str, cutoff=DEFAULT_MERGE_CUTOFF, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Merge export files uploaded at or after ``cutoff`` into the table of earlier files.

    Only the batch's files are parsed; their failures are written to the run's
    failure report. A kept cell is replaced when a batch file precedes its file
    in code-point order, and the successors of changed samples are corrected.
    """
    use_utc(spark)
    cutoff = parse_instant(cutoff)
    files = read_table(spark, base_dir, "export_files")
    intervals = _intervals(spark, base_dir)
    run = _fresh_run(spark, base_dir, "export_merge")
    path = os.path.join(run, "samples")
    old = files.where(F.col("uploaded_at") < F.lit(cutoff))
    new = files.where(F.col("uploaded_at") >= F.lit(cutoff))
    merge.merge_readings(spark, exports.export_cells(old), path, exports.EXPORT_ORDER, intervals, tz)
    exports.ingest_failures(new).write.mode("append").parquet(os.path.join(run, "ingest_failures"))
    merge.merge_readings(spark, exports.export_cells(new), path, exports.EXPORT_ORDER, intervals, tz)
    return merge.read_table(spark, path)


# ---------------------------------------------------------------------------
# Four-candidate backtest, selection, refit and the training job
# ---------------------------------------------------------------------------


def _tree_backtest(spark: SparkSession, base_dir: str, model: str, tz: str) -> DataFrame:
    """A tree candidate's walk-forward backtest, stored for the present state of its sources."""
    from gaugeflow.operators import models

    def build(path: str) -> str:
        hourly, folds = _hourly_and_folds(spark, base_dir)
        models.tree_backtest(hourly, folds, model, tz).write.mode("errorifexists").parquet(path)
        return path

    return store.stored(spark, base_dir, f"{model}_backtest", build, TRAINING_SOURCES, tz)


def gbt_backtest(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Walk-forward backtest of boosted trees (100 trees, depth 3, rate 0.05, seed 42)."""
    return _tree_backtest(spark, base_dir, "gbt", tz)


def forest_backtest(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Walk-forward backtest of a random forest (200 trees, depth 8, leaves of 2+, seed 42)."""
    return _tree_backtest(spark, base_dir, "forest", tz)


def model_leaderboard(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Leaderboard of all four candidates per metric with skill against the baseline.

    It is the leaderboard of the last training job on the same sources (run on first use).
    """
    return spark.read.parquet(_forecast_run(spark, base_dir, tz)["leaderboard"])


def pick_winner(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per metric, the candidate with the lowest walk-forward MAE."""
    board = model_leaderboard(spark, base_dir, tz)
    return board.where(F.col("is_winner")).select(
        "metric", F.col("model").alias("winner"), "mae", "rmse", "r2", "skill_vs_baseline"
    )


def _forecast_run(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ, retrain: bool = False) -> dict[str, str]:
    """Output paths of the training job for the present sources; ``retrain`` always runs it."""
    from gaugeflow.plans import forecast as forecast_plan

    use_utc(spark)
    where = store.pointer(spark, base_dir, "forecast_job", TRAINING_SOURCES, tz)
    found = None if retrain else store.recall(spark, where)
    if found is not None:
        return forecast_plan.output_paths(found)
    out_dir = _fresh_run(spark, base_dir, "forecast_job")
    flow = sample_ops.valid_flow(_sample_rows(spark, base_dir))
    hourly_all = training.hourly_flow(flow)
    excluded = training.excluded_hours(hourly_all, _windows(spark, base_dir))
    trees = {model: _tree_backtest(spark, base_dir, model, tz) for model in ("gbt", "forest")}
    paths = forecast_plan.run_forecast_job(
        spark,
        hourly_training_set(spark, base_dir),
        excluded,
        out_dir,
        tz,
        mode="errorifexists",
        tree_backtests=trees,
    )
    store.remember(spark, where, out_dir)
    return paths


def forecast_job(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The training job: backtest, pick, refit, forecast 48 hours; returns the forecast.

    Writes the forecast, the final models, the leaderboard and the report. Every
    call trains and writes anew; only tree backtests on the same sources are reused.
    """
    return spark.read.parquet(_forecast_run(spark, base_dir, tz, retrain=True)["forecast"])


def refit_winner(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each metric's winner refitted on all lagged rows: where its model is saved."""
    from gaugeflow.plans import forecast as forecast_plan

    paths = _forecast_run(spark, base_dir, tz)
    report = forecast_plan.read_report(spark, paths["report"])
    saved = spark.read.parquet(paths["saved_models"])
    return report.join(saved, "metric").select(
        "metric", "winner", F.col("trained_on.n_hours").alias("rows_trained"), "model_path"
    )


def model_info(spark: SparkSession, base_dir: str, flat: bool = True, tz: str = DEFAULT_TZ) -> DataFrame:
    """The model report read back, flattened per metric (or whole with ``flat=False``)."""
    from gaugeflow.plans import forecast as forecast_plan

    report = forecast_plan.read_report(spark, _forecast_run(spark, base_dir, tz)["report"])
    return forecast_plan.flatten_report(report) if flat else report


def pooled_model_backtest(spark: SparkSession, base_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """All four candidates on folds cut at shared instants, scored and chosen per metric."""
    from gaugeflow.plans import forecast as forecast_plan
    from gaugeflow.session import checkpoint_dir

    checkpoint_dir(spark)
    hourly = hourly_training_set(spark, base_dir).checkpoint(eager=True)
    folds = forecast_plan.shared_cutoff_folds(hourly)
    return forecast_plan.leaderboard(hourly, folds, tz)
