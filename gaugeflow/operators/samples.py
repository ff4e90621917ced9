"""From raw readings to the sample table: dedup, rate of change and flow split.

A *reading* is one delivered value of a gauge at an instant. Several readings
may share ``(metric, timestamp)``; one of them is kept by a source-specific
order. The *sample table* holds the kept readings with their change since the
previous sample of the same metric:

``delta``, ``delta_seconds``, ``rate_per_sec`` (null on the first sample),
``net_flow`` (the rate, null across a gap), and its non-negative parts
``net_growth`` and ``net_attrition`` (0, never null).

A step longer than twice the metric's expected interval is a gap: the delta and
rate are nulled, ``delta_seconds`` stays.

Scale: dedup is a grouped ``min_by`` per ``(metric, timestamp)``, whose
partial aggregate collapses repeated deliveries before the shuffle, however
many copies one key has. The series window then runs on the deduplicated
samples, partitioned by metric *and local date*, so a metric with a long or
dense history spreads over many tasks and each task holds whole date
partitions of the stored table. Each date's first sample takes its predecessor
from a small per-(metric, date) table of last samples, lagged over dates and
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date

DEFAULT_INTERVAL_S = 10
# Which reading of the push feed wins a (metric, timestamp) key.
DATAPOINT_ORDER = ["received_at", "point_id"]

SAMPLE_COLUMNS = [
    "metric",
    "timestamp",
    "value",
    "delta",
    "delta_seconds",
    "rate_per_sec",
    "net_flow",
    "net_growth",
    "net_attrition",
]


def series_intervals(gauge_series: DataFrame) -> DataFrame:
    """``metric, interval_s``: the declared sampling cadence of each metric."""
    return gauge_series.groupBy("metric").agg(
        F.max("expected_interval_s").cast("int").alias("interval_s")
    )


def readings_from_datapoints(datapoints: DataFrame) -> DataFrame:
    """Usable readings of the push feed: an instant and a finite value.

    Rows without ``ts_ms`` or with a null or NaN value are dropped here, before
    dedup, so a bad redelivery never hides a good one.
    """
    return datapoints.where(
        F.col("ts_ms").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    ).select(
        "metric",
        F.timestamp_millis("ts_ms").alias("timestamp"),
        "value",
        "received_at",
        "point_id",
    )


def derive_samples(
    readings: DataFrame,
    order_by: list[str],
    intervals: DataFrame | None = None,
    default_interval_s: int = DEFAULT_INTERVAL_S,
    tz: str = DEFAULT_TZ,
    prior_days: DataFrame | None = None,
    keep_origin: bool = False,
    per_key: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep one reading per ``(metric, timestamp)`` and add rates of change.

    ``readings`` has ``metric, timestamp, value`` plus the ``order_by`` columns;
    the first reading in ``order_by`` order wins each key. ``intervals`` maps
    metrics to their expected cadence (``metric, interval_s``); a metric with
    none uses ``default_interval_s``.

    The series window runs per metric and local date. ``prior_days`` (see
    :func:`day_index`) supplies the last sample of dates that are not being
    recomputed, so a subset of dates can be rebuilt on its own. With
    ``keep_origin`` the result also carries ``local_date`` and an ``origin``
    struct of the winning reading's ``order_by`` values. ``per_key`` names further
    aggregates over all readings of a key; they become columns of the result.
    """
    per_key = per_key or {}
    day = "local_date"
    order = F.struct(*order_by)
    # Copies of a reading collapse in the map-side partial aggregate, so even a
    # group of copies holding a large share of all rows reaches the shuffle as
    # one partial row per task.
    kept = readings.where(F.col("metric").isNotNull() & F.col("timestamp").isNotNull())
    kept = kept.groupBy("metric", "timestamp").agg(
        F.min_by("value", order).alias("value"),
        F.min(order).alias("origin"),
        *[column.alias(name) for name, column in per_key.items()],
    ).withColumn(day, local_date("timestamp", tz))
    w_kept = Window.partitionBy("metric", day).orderBy("timestamp")
    within = kept.withColumns(
        {"_prev_ts": F.lag("timestamp").over(w_kept), "_prev_value": F.lag("value").over(w_kept)}
    )

    # Each date's last sample comes straight from the readings: the winning
    # reading at the date's latest instant is the one first in
    # (latest instant, source order). This aggregate shuffles one partial row
    # per task and date, so the readings go through one large shuffle only.
    latest_first = F.struct((-F.unix_micros("timestamp")).alias("_t"), *[F.col(c) for c in order_by])
    day_last = (
        readings.where(F.col("metric").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn(day, local_date("timestamp", tz))
        .groupBy("metric", day)
        .agg(
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            F.min_by("value", latest_first).alias("last_value"),
        )
    )
    if prior_days is not None:
        outside = prior_days.select(*DAY_INDEX_COLUMNS).join(
            day_last.select("metric", day), ["metric", day], "left_anti"
        )
        day_last = day_last.unionByName(outside)
    w_days = Window.partitionBy("metric").orderBy(day)
    carry = day_last.select(
        "metric",
        day,
        F.lag("last_ts").over(w_days).alias("_carry_ts"),
        F.lag("last_value").over(w_days).alias("_carry_value"),
    )
    if intervals is not None:
        carry = carry.join(intervals, "metric", "left")
        interval = F.coalesce(F.col("interval_s"), F.lit(default_interval_s))
    else:
        carry = carry.withColumn("interval_s", F.lit(default_interval_s))
        interval = F.col("interval_s")
    carry = carry.withColumn("interval_s", interval.cast("int"))

    joined = within.join(carry, ["metric", day], "left")
    first_in_day = F.col("_prev_ts").isNull()
    prev_ts = F.when(first_in_day, F.col("_carry_ts")).otherwise(F.col("_prev_ts"))
    prev_value = F.when(first_in_day, F.col("_carry_value")).otherwise(F.col("_prev_value"))
    extra = [*([day, "origin"] if keep_origin else []), *per_key]
    return with_flow_columns(
        joined.select(
            "metric",
            "timestamp",
            "value",
            prev_ts.alias("_p_ts"),
            prev_value.alias("_p_value"),
            "interval_s",
            *extra,
        ),
        extra,
    )


DAY_INDEX_COLUMNS = ["metric", "local_date", "first_ts", "last_ts", "last_value"]


def day_index(samples: DataFrame) -> DataFrame:
    """One row per metric and local date: first and last instant, last value.

    It is tiny next to the samples (one row per series-day) and lets a job
    find the sample just before or after a date without reading that date.
    """
    return samples.groupBy("metric", "local_date").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max_by("value", "timestamp").alias("last_value"),
    )


def with_flow_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Sample columns from ``value``, the previous sample and the interval.

    Expects ``_p_ts``, ``_p_value`` (null on a metric's first sample) and
    ``interval_s``; returns :data:`SAMPLE_COLUMNS` plus the ``extra`` columns.
    """
    extra = extra or []
    delta_seconds = (F.unix_micros("timestamp") - F.unix_micros("_p_ts")) / F.lit(1_000_000.0)
    in_step = delta_seconds <= F.lit(2.0) * F.col("interval_s")
    delta = F.when(in_step, F.col("value") - F.col("_p_value"))
    rate = F.when(in_step, F.try_divide(F.col("value") - F.col("_p_value"), delta_seconds))
    out = df.select(
        "metric",
        "timestamp",
        "value",
        delta.alias("delta"),
        delta_seconds.alias("delta_seconds"),
        rate.alias("rate_per_sec"),
        *extra,
    )
    return out.select(
        *SAMPLE_COLUMNS[:6],
        F.col("rate_per_sec").alias("net_flow"),
        F.when(F.col("rate_per_sec") > 0, F.col("rate_per_sec")).otherwise(F.lit(0.0)).alias(
            "net_growth"
        ),
        F.when(F.col("rate_per_sec") < 0, -F.col("rate_per_sec")).otherwise(F.lit(0.0)).alias(
            "net_attrition"
        ),
        *extra,
    )


def datapoint_samples(
    datapoints: DataFrame,
    gauge_series: DataFrame | None,
    tz: str = DEFAULT_TZ,
    prior_days: DataFrame | None = None,
    keep_origin: bool = False,
) -> DataFrame:
    """Sample table of the push feed.

    Per ``(metric, timestamp)`` the earliest-received reading wins, then the
    smallest ``point_id``. Metric names are exact text; metrics missing from the
    catalog keep the default cadence.
    """
    intervals = series_intervals(gauge_series) if gauge_series is not None else None
    return derive_samples(
        readings_from_datapoints(datapoints),
        DATAPOINT_ORDER,
        intervals,
        tz=tz,
        prior_days=prior_days,
        keep_origin=keep_origin,
    )


def combined_samples(
    feed: DataFrame, exported: DataFrame, gauge_series: DataFrame | None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """One sample table from two: the push feed's and the chart exports'.

    Every instant found in either is kept once, with the exported value where
    both have it. ``source`` tells who delivered it (``feed``, ``export`` or
    ``both``) and ``is_conflict`` whether two values differ. Rates are derived
    anew over the combined rows, so a gap that the other source fills is none.
    """
    columns = ["metric", "timestamp", "value"]
    readings = exported.select(*columns, F.lit(0).alias("place")).unionByName(
        feed.select(*columns, F.lit(1).alias("place"))
    )
    source = F.when(F.max("place") == 0, "export").when(F.min("place") == 1, "feed").otherwise("both")
    return derive_samples(
        readings,
        ["place"],
        series_intervals(gauge_series) if gauge_series is not None else None,
        tz=tz,
        per_key={"source": source, "is_conflict": F.max("value") > F.min("value")},
    )


def valid_flow(samples: DataFrame) -> DataFrame:
    """Samples that have a rate of change, the input of every calendar query."""
    return samples.where(F.col("net_flow").isNotNull())


# DuckDB SQL for the sample table of the push feed, an independent statement of
# the same rules that the tests compare the jobs with. Instants are naive UTC.
DATAPOINT_SAMPLES_SQL = """
WITH iv AS (
  SELECT metric, max(expected_interval_s) AS interval_s FROM gauge_series GROUP BY metric
), r AS (
  SELECT metric, epoch_ms(ts_ms) AS timestamp, value, received_at, point_id
  FROM datapoints
  WHERE ts_ms IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), k AS (
  SELECT metric, timestamp, value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, timestamp ORDER BY received_at, point_id) AS rn
    FROM r
  ) WHERE rn = 1
), l AS (
  SELECT k.metric, k.timestamp, k.value,
         (epoch_us(k.timestamp) - epoch_us(lag(k.timestamp) OVER w)) / 1000000.0::DOUBLE AS delta_seconds,
         k.value - lag(k.value) OVER w AS raw_delta,
         coalesce(iv.interval_s, 10) AS interval_s
  FROM k LEFT JOIN iv ON k.metric = iv.metric
  WINDOW w AS (PARTITION BY k.metric ORDER BY k.timestamp)
), d AS (
  SELECT metric, timestamp, value,
         CASE WHEN delta_seconds <= 2 * interval_s THEN raw_delta END AS delta,
         delta_seconds,
         CASE WHEN delta_seconds <= 2 * interval_s THEN raw_delta / delta_seconds END AS rate_per_sec
  FROM l
)
SELECT metric, timestamp, value, delta, delta_seconds, rate_per_sec, rate_per_sec AS net_flow,
       CASE WHEN rate_per_sec > 0 THEN rate_per_sec ELSE 0.0 END AS net_growth,
       CASE WHEN rate_per_sec < 0 THEN -rate_per_sec ELSE 0.0 END AS net_attrition
FROM d
"""

# Valid flow with local calendar fields (the service clock is UTC-5).
CALENDAR_FLOW_SQL = (
    "WITH s AS (" + DATAPOINT_SAMPLES_SQL + ")\n"
    "SELECT s.*, hour(timestamp - INTERVAL 5 HOUR)::INTEGER AS hour,\n"
    "       (isodow(timestamp - INTERVAL 5 HOUR) - 1)::INTEGER AS dow_num,\n"
    "       CAST(timestamp - INTERVAL 5 HOUR AS DATE) AS date\n"
    "FROM s WHERE net_flow IS NOT NULL"
)
