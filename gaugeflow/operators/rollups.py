"""Time rollups and series serving: dense buckets, thinning and range reads.

A rollup bucket is a UTC minute or hour ``[t, t + unit)`` labelled by ``t``.
Per metric, every bucket from the first one holding a sample to the last one
appears once; buckets without samples hold nulls (nothing is filled forward).

The bucket spine is generated per metric and *day*: days between a metric's
first and last bucket are exploded first, then the buckets inside each day, so
no single row ever carries a year-long array and the spine spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.samples import DATAPOINT_SAMPLES_SQL

UNITS = {"minute": 60, "hour": 3600}
DEFAULT_CAP = 3000
GRANULARITIES = ("auto", "minute", "hour")


def _unit_seconds(unit: str) -> int:
    if unit not in UNITS:
        raise ValueError(f"unit must be 'minute' or 'hour', got {unit!r}")
    return UNITS[unit]


def bucket_start(ts: Column, unit: str) -> Column:
    """Start of the UTC bucket holding ``ts``."""
    return F.date_trunc(unit, ts)


def bucket_spine(bounds: DataFrame, unit: str) -> DataFrame:
    """Every bucket between ``first`` and ``last`` (inclusive) of each metric."""
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    days = bounds.select(
        "metric",
        "first",
        "last",
        F.explode(
            F.sequence(F.date_trunc("day", "first"), F.date_trunc("day", "last"), F.expr("INTERVAL 1 DAY"))
        ).alias("_day"),
    )
    day_end = F.col("_day") + F.expr("INTERVAL 1 DAY") - F.expr(f"INTERVAL {_unit_seconds(unit)} SECONDS")
    return days.select(
        "metric",
        F.explode(
            F.sequence(F.greatest("_day", "first"), F.least(day_end, F.col("last")), step)
        ).alias("timestamp"),
    )


def rollup(samples: DataFrame, unit: str) -> DataFrame:
    """Dense rollup: last value and mean net flow per bucket, empty buckets included."""
    _unit_seconds(unit)
    filled = samples.groupBy("metric", bucket_start(F.col("timestamp"), unit).alias("timestamp")).agg(
        F.max_by("value", "timestamp").alias("value"), F.avg("net_flow").alias("net_flow")
    )
    bounds = filled.groupBy("metric").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return bucket_spine(bounds, unit).join(filled, ["metric", "timestamp"], "left").select(
        "metric", "timestamp", "value", "net_flow"
    )


def stride_downsample(series: DataFrame, unit: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Thin a dense bucket series to about ``cap`` rows per metric.

    With ``n`` rows, every ``n // cap + 1``-th row from the first is kept when
    ``n > cap``. On a dense series a row's position is its bucket offset from
    the metric's first bucket, so the thinning needs only a per-metric count
    and first bucket (a partial aggregate), not a window over the whole series.
    """
    if cap is None or int(cap) < 1:
        raise ValueError(f"cap must be at least 1, got {cap!r}")
    seconds = _unit_seconds(unit)
    stats = series.groupBy("metric").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first")
    )
    position = (F.unix_seconds("timestamp") - F.unix_seconds("_first")) / F.lit(seconds)
    step = F.floor(F.col("_n") / F.lit(int(cap))) + F.lit(1)
    return (
        series.join(stats, "metric")
        .where((F.col("_n") <= F.lit(int(cap))) | (position.cast("long") % step == 0))
        .drop("_n", "_first")
    )


def in_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose ``timestamp`` lies within the inclusive bounds (either optional)."""
    if start is not None:
        df = df.where(F.col("timestamp") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("timestamp") <= F.lit(end))
    return df


def adaptive_timeseries(
    minute: DataFrame,
    hour: DataFrame,
    start=None,
    end=None,
    granularity: str = "auto",
    cap: int = DEFAULT_CAP,
) -> DataFrame:
    """A metric's series for a range: minutes when small enough, else hours, thinned.

    ``auto`` picks minutes for a metric whose minute buckets in range (empty
    ones included) number at most ``cap``; one without any has no rows. The choice is a per-metric count
    joined back with semi and anti joins, so no series passes through one task.
    """
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    m = in_range(minute, start, end)
    h = in_range(hour, start, end)
    if granularity == "minute":
        parts = [(m, "minute")]
    elif granularity == "hour":
        parts = [(h, "hour")]
    else:
        large = m.groupBy("metric").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > cap)
        parts = [
            (m.join(large, "metric", "left_anti"), "minute"),
            (h.join(large, "metric", "left_semi"), "hour"),
        ]
    out = None
    for df, unit in parts:
        thinned = stride_downsample(df, unit, cap).select(
            "metric", F.lit(unit).alias("granularity"), "timestamp", "value", "net_flow"
        )
        out = thinned if out is None else out.unionByName(thinned)
    return out


def period_summary(samples: DataFrame) -> DataFrame:
    """First and last instant, sample count and duration in hours, all metrics pooled."""
    return samples.agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("total_points"),
    ).select(
        "start",
        "end",
        "total_points",
        ((F.unix_micros("end") - F.unix_micros("start")) / F.lit(3_600_000_000.0)).alias(
            "duration_hours"
        ),
    )


def metric_summary(samples: DataFrame) -> DataFrame:
    """Per-metric KPIs: value extremes and mean, flow means, counts and peak times.

    Value statistics use every sample; flow statistics use valid-flow samples
    only. Empty sides give 0 for means and maxima and null for times.
    """
    nf = F.col("net_flow")
    ts = F.col("timestamp")
    v = F.col("value")
    return samples.groupBy("metric").agg(
        F.min_by("value", "timestamp").alias("value_first"),
        F.max_by("value", "timestamp").alias("value_last"),
        F.max("value").alias("value_max"),
        F.min("value").alias("value_min"),
        F.avg("value").alias("value_mean"),
        F.min_by("timestamp", F.when(v.isNotNull(), F.struct(-v, ts))).alias("value_max_at"),
        F.avg(nf).alias("avg_net_flow"),
        F.coalesce(F.avg(F.when(nf > 0, nf)), F.lit(0.0)).alias("avg_growth_when_positive"),
        F.coalesce(F.avg(F.when(nf < 0, -nf)), F.lit(0.0)).alias("avg_attrition_when_negative"),
        F.count_if(nf > 0).alias("n_samples_growing"),
        F.count_if(nf < 0).alias("n_samples_shrinking"),
        F.count(nf).alias("n_samples_total"),
        F.coalesce(F.max(nf), F.lit(0.0)).alias("max_net_growth_per_sec"),
        F.coalesce(-F.min(nf), F.lit(0.0)).alias("max_net_attrition_per_sec"),
        F.min_by("timestamp", F.when(nf.isNotNull(), F.struct(-nf, ts))).alias("peak_growth_at"),
        F.min_by("timestamp", F.when(nf.isNotNull(), F.struct(nf, ts))).alias("peak_attrition_at"),
    )


# DuckDB SQL over the sample table of the push feed; the tests compare the jobs with it.
_S = "WITH s AS (" + DATAPOINT_SAMPLES_SQL + ")\n"


def _rollup_sql(unit: str) -> str:
    return _S + f"""
, b AS (
  SELECT metric, date_trunc('{unit}', timestamp) AS timestamp,
         arg_max(value, s.timestamp) AS value, avg(net_flow) AS net_flow
  FROM s GROUP BY metric, date_trunc('{unit}', timestamp)
), g AS (
  SELECT metric, unnest(generate_series(min(timestamp), max(timestamp), INTERVAL 1 {unit})) AS timestamp
  FROM b GROUP BY metric
)
SELECT g.metric, g.timestamp, b.value, b.net_flow
FROM g LEFT JOIN b ON b.metric = g.metric AND b.timestamp = g.timestamp
"""


ROLLUP_MINUTE_SQL = _rollup_sql("minute")
ROLLUP_HOUR_SQL = _rollup_sql("hour")

STRIDE_DOWNSAMPLE_SQL = (
    "WITH r AS (" + ROLLUP_MINUTE_SQL + """),
n AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS rn,
         count(*) OVER (PARTITION BY metric) AS n FROM r
)
SELECT metric, timestamp, value, net_flow FROM n
WHERE n <= 3000 OR (rn - 1) % (n // 3000 + 1) = 0
"""
)

PERIOD_SUMMARY_SQL = _S + """
SELECT min(timestamp) AS start, max(timestamp) AS "end", count(*) AS total_points,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3600000000.0 AS duration_hours
FROM s
"""

METRIC_SUMMARY_SQL = _S + """
SELECT metric, arg_min(value, timestamp) AS value_first, arg_max(value, timestamp) AS value_last,
       max(value) AS value_max, min(value) AS value_min, avg(value) AS value_mean,
       arg_min(timestamp, (-value, timestamp)) AS value_max_at,
       avg(net_flow) AS avg_net_flow,
       coalesce(avg(net_flow) FILTER (WHERE net_flow > 0), 0.0) AS avg_growth_when_positive,
       coalesce(avg(-net_flow) FILTER (WHERE net_flow < 0), 0.0) AS avg_attrition_when_negative,
       count(*) FILTER (WHERE net_flow > 0) AS n_samples_growing,
       count(*) FILTER (WHERE net_flow < 0) AS n_samples_shrinking,
       count(net_flow) AS n_samples_total,
       coalesce(max(net_flow), 0.0) AS max_net_growth_per_sec,
       coalesce(-min(net_flow), 0.0) AS max_net_attrition_per_sec,
       arg_min(timestamp, (-net_flow, timestamp)) FILTER (WHERE net_flow IS NOT NULL) AS peak_growth_at,
       arg_min(timestamp, (net_flow, timestamp)) FILTER (WHERE net_flow IS NOT NULL) AS peak_attrition_at
FROM s GROUP BY metric
"""

ADAPTIVE_TIMESERIES_SQL = (
    "WITH m AS (" + ROLLUP_MINUTE_SQL + "), h AS (" + ROLLUP_HOUR_SQL + """),
nm AS (SELECT metric, count(*) AS n FROM m GROUP BY metric),
chosen AS (
  SELECT m.metric, 'minute' AS granularity, m.timestamp, m.value, m.net_flow FROM m JOIN nm USING (metric) WHERE nm.n <= 3000
  UNION ALL
  SELECT h.metric, 'hour' AS granularity, h.timestamp, h.value, h.net_flow FROM h JOIN nm USING (metric) WHERE nm.n > 3000
), n AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS rn,
         count(*) OVER (PARTITION BY metric) AS cnt FROM chosen
)
SELECT metric, granularity, timestamp, value, net_flow FROM n
WHERE cnt <= 3000 OR (rn - 1) % (cnt // 3000 + 1) = 0
"""
)
