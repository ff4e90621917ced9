"""Data-quality reports: quarantined deliveries, gaps, coverage and the catalog.

These explain the sample table: which raw readings were set aside and why,
where each series has holes, how complete each day was against the declared
cadence, and how the metric catalog lines up with what the feed delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date
from gaugeflow.functions.numeric import clean_double
from gaugeflow.functions.quantiles import grouped_median
from gaugeflow.operators.samples import DATAPOINT_SAMPLES_SQL, DEFAULT_INTERVAL_S

REASONS = ("no_timestamp", "no_value", "duplicate", "conflict")


def datapoint_quarantine(datapoints: DataFrame) -> DataFrame:
    """Every datapoints row that the sample table does not use, with the reason.

    The kept reading of a ``(metric, ts_ms)`` key is the earliest received,
    then the smallest ``point_id``, among rows with a finite value. Every other
    row of the key is a ``duplicate`` (same value as the kept one) or a
    ``conflict``. Byte-identical copies of the kept row are duplicates too:
    exactly one copy of each kept row is left out.

    Both steps are grouped aggregates whose partial step collapses copies
    before the shuffle: identical rows are counted once per task, and the kept
    reading of each key is a ``min_by``. Labelled rows are then expanded back
    to their copy counts, so no group of copies is ever gathered in one task.
    """
    usable = F.col("ts_ms").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    copies = datapoints.groupBy("point_id", "metric", "ts_ms", "value", "received_at").agg(
        F.count(F.lit(1)).alias("_n")
    )
    kept = (
        datapoints.where(usable)
        .groupBy("metric", "ts_ms")
        .agg(F.min_by(F.struct("value", "received_at", "point_id"), F.struct("received_at", "point_id")).alias("_k"))
    )
    labelled = copies.join(kept, ["metric", "ts_ms"], "left").withColumn("_usable", usable)
    is_kept = (
        F.col("_usable")
        & (F.col("received_at") == F.col("_k.received_at"))
        & (F.col("point_id") == F.col("_k.point_id"))
    )
    reason = (
        F.when(F.col("ts_ms").isNull(), "no_timestamp")
        .when(~F.col("_usable"), "no_value")
        .when(F.col("value") == F.col("_k.value"), "duplicate")
        .otherwise("conflict")
    )
    n_out = F.when(is_kept, F.col("_n") - 1).otherwise(F.col("_n")).cast("int")
    return (
        labelled.where(n_out > 0)
        .select(
            "point_id",
            "metric",
            "ts_ms",
            clean_double("value").alias("value"),
            "received_at",
            reason.alias("reason"),
            F.explode(F.array_repeat(F.lit(0), n_out)).alias("_copy"),
        )
        .drop("_copy")
    )


def _with_interval(samples: DataFrame, intervals: DataFrame | None) -> DataFrame:
    if intervals is None:
        return samples.withColumn("interval_s", F.lit(DEFAULT_INTERVAL_S))
    return samples.join(intervals, "metric", "left").withColumn(
        "interval_s", F.coalesce(F.col("interval_s"), F.lit(DEFAULT_INTERVAL_S)).cast("int")
    )


def series_gap_report(samples: DataFrame, intervals: DataFrame | None) -> DataFrame:
    """Every gap: a step longer than twice the metric's expected interval.

    The gap start is recovered from the step length, so no second window over
    the series is needed.
    """
    gaps = samples.where(F.col("delta_seconds").isNotNull() & F.col("rate_per_sec").isNull())
    start = F.timestamp_micros(
        F.unix_micros("timestamp") - F.round(F.col("delta_seconds") * F.lit(1_000_000.0)).cast("long")
    )
    return _with_interval(gaps, intervals).select(
        "metric",
        start.alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        F.col("delta_seconds").alias("gap_seconds"),
        "interval_s",
    )


def daily_coverage(samples: DataFrame, intervals: DataFrame | None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per metric and local date: samples against the cadence, gaps and valid flow."""
    daily = samples.groupBy("metric", local_date("timestamp", tz).alias("date")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count("net_flow").alias("n_valid_flow"),
        F.count_if(F.col("rate_per_sec").isNull() & F.col("delta_seconds").isNotNull()).alias("n_gaps"),
        F.min("timestamp").alias("first_sample"),
        F.max("timestamp").alias("last_sample"),
    )
    expected = F.lit(86400.0) / F.col("interval_s")
    return _with_interval(daily, intervals).select(
        "metric",
        "date",
        "n_samples",
        "n_valid_flow",
        "n_gaps",
        expected.alias("expected_samples"),
        (F.col("n_samples") / expected).alias("coverage"),
        "first_sample",
        "last_sample",
    )


def catalog_reconcile(gauge_series: DataFrame, datapoints: DataFrame, samples: DataFrame) -> DataFrame:
    """Declared versus delivered metrics: row counts and observed versus declared cadence."""
    catalog = gauge_series.groupBy("metric").agg(
        F.max("expected_interval_s").cast("int").alias("declared_interval_s")
    ).withColumn("_in_catalog", F.lit(True))
    feed = datapoints.groupBy("metric").agg(F.count(F.lit(1)).alias("raw_rows"))
    steps = samples.groupBy("metric").agg(F.count(F.lit(1)).alias("n_samples")).join(
        grouped_median(samples, ["metric"], "delta_seconds").withColumnRenamed("median", "median_step_s"),
        "metric",
        "left",
    )
    joined = catalog.join(feed, "metric", "full_outer").join(steps, "metric", "left")
    return joined.select(
        "metric",
        F.coalesce("_in_catalog", F.lit(False)).alias("in_catalog"),
        F.col("raw_rows").isNotNull().alias("in_feed"),
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"),
        "declared_interval_s",
        "median_step_s",
    )


# DuckDB SQL stating the same results; the tests compare the jobs with it.
DATAPOINT_QUARANTINE_SQL = """
WITH r AS (
  SELECT point_id, metric, ts_ms, value, received_at,
         ts_ms IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AS usable
  FROM datapoints
), k AS (
  SELECT *, row_number() OVER w AS rn, first(value) OVER w AS kept_value
  FROM r WINDOW w AS (PARTITION BY metric, ts_ms ORDER BY usable DESC, received_at, point_id)
)
SELECT point_id, metric, ts_ms, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at,
       CASE WHEN ts_ms IS NULL THEN 'no_timestamp' WHEN NOT usable THEN 'no_value'
            WHEN value = kept_value THEN 'duplicate' ELSE 'conflict' END AS reason
FROM k WHERE NOT usable OR rn > 1
"""

_S = "WITH s AS (" + DATAPOINT_SAMPLES_SQL + """),
iv AS (SELECT metric, coalesce(max(expected_interval_s), 10) AS interval_s FROM gauge_series GROUP BY metric)
"""

SERIES_GAP_REPORT_SQL = _S + """
SELECT s.metric, make_timestamp(epoch_us(timestamp) - round(delta_seconds * 1000000)::BIGINT) AS gap_start,
       timestamp AS gap_end, delta_seconds AS gap_seconds, coalesce(iv.interval_s, 10)::INTEGER AS interval_s
FROM s LEFT JOIN iv ON s.metric = iv.metric
WHERE delta_seconds IS NOT NULL AND rate_per_sec IS NULL
"""

DAILY_COVERAGE_SQL = _S + """
, d AS (
  SELECT metric, CAST(timestamp - INTERVAL 5 HOUR AS DATE) AS date, count(*) AS n_samples,
         count(net_flow) AS n_valid_flow,
         count(*) FILTER (WHERE rate_per_sec IS NULL AND delta_seconds IS NOT NULL) AS n_gaps,
         min(timestamp) AS first_sample, max(timestamp) AS last_sample
  FROM s GROUP BY 1, 2
)
SELECT d.metric, date, n_samples, n_valid_flow, n_gaps,
       86400.0 / coalesce(iv.interval_s, 10) AS expected_samples,
       n_samples / (86400.0 / coalesce(iv.interval_s, 10)) AS coverage, first_sample, last_sample
FROM d LEFT JOIN iv ON d.metric = iv.metric
"""

CATALOG_RECONCILE_SQL = _S + """
, c AS (SELECT metric, max(expected_interval_s)::INTEGER AS declared_interval_s FROM gauge_series GROUP BY metric),
fd AS (SELECT metric, count(*) AS raw_rows FROM datapoints GROUP BY metric),
st AS (SELECT metric, count(*) AS n_samples, median(delta_seconds) AS median_step_s FROM s GROUP BY metric),
m AS (SELECT metric FROM c UNION SELECT metric FROM fd)
SELECT m.metric, c.metric IS NOT NULL AS in_catalog, fd.metric IS NOT NULL AS in_feed,
       coalesce(fd.raw_rows, 0)::BIGINT AS raw_rows, coalesce(st.n_samples, 0)::BIGINT AS n_samples,
       c.declared_interval_s, st.median_step_s
FROM m LEFT JOIN c ON c.metric = m.metric LEFT JOIN fd ON fd.metric = m.metric LEFT JOIN st ON st.metric = m.metric
"""
