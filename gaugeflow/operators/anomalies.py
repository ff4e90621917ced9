"""Robust anomaly scores against each metric's hour-of-day profile.

For every metric and local hour of day, the median of the valid net flow and
the median absolute deviation (MAD) around it are computed over the metric's
whole history. A sample's robust z-score is
``(net_flow - median) / (1.4826 * MAD)``; a zero MAD gives no score.

The statistics table has at most 24 rows per metric, so it is broadcast wherever
samples meet it, and the samples themselves are never shuffled for a join.
Exact medians come from :func:`gaugeflow.functions.quantiles.grouped_median`,
which sorts small groups in place and narrows large ones with sketch brackets,
so a hot metric never lands whole in one task. ``approx=True`` uses
``percentile_approx`` instead (one pass, bounded error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import day_name_short
from gaugeflow.functions.quantiles import MAX_EXACT, grouped_median, largest_group

MAD_SCALE = 1.4826
DEFAULT_THRESHOLD = 6.0
APPROX_ACCURACY = 10_000


def check_threshold(threshold: float) -> float:
    if threshold is None or not (1 <= float(threshold) <= 12):
        raise ValueError(f"threshold must be between 1 and 12, got {threshold!r}")
    return float(threshold)


def check_hour(hour: int | None, required: bool = False) -> int | None:
    if hour is None:
        if required:
            raise ValueError("hour is required")
        return None
    if isinstance(hour, bool) or int(hour) != hour or not 0 <= int(hour) <= 23:
        raise ValueError(f"hour must be 0 to 23, got {hour!r}")
    return int(hour)


def check_dow(dow: int | None) -> int | None:
    if dow is None:
        return None
    if isinstance(dow, bool) or int(dow) != dow or not 0 <= int(dow) <= 6:
        raise ValueError(f"dow must be 0 to 6, got {dow!r}")
    return int(dow)


def check_top_n(top_n: int, high: int | None, low: int = 1) -> int:
    if top_n is None or isinstance(top_n, bool) or int(top_n) != top_n:
        raise ValueError(f"top_n must be an integer, got {top_n!r}")
    if int(top_n) < low or (high is not None and int(top_n) > high):
        raise ValueError(f"top_n must be between {low} and {high}, got {top_n!r}")
    return int(top_n)


def hour_profile(
    flow: DataFrame, approx: bool = False, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """``metric, hour, hour_median, hour_mad`` over the whole history.

    ``flow`` holds valid-flow samples with a local ``hour`` column. Exact
    medians use :func:`gaugeflow.functions.quantiles.grouped_median`, which
    never gathers a large group in one task.
    """
    keys = ["metric", "hour"]
    if approx or largest_group(flow, keys, "net_flow") <= MAX_EXACT:
        # Sketch medians, or exact medians of groups small enough for one task.
        def median(c):
            return F.percentile_approx(c, 0.5, accuracy) if approx else F.median(c)

        medians = flow.groupBy(*keys).agg(median(F.col("net_flow")).alias("hour_median"))
        deviations = flow.select(*keys, "net_flow").join(F.broadcast(medians), keys)
        # The median is constant within a group, so grouping by it as well carries
        # it through without a second aggregate or join.
        return deviations.groupBy(*keys, "hour_median").agg(
            median(F.abs(F.col("net_flow") - F.col("hour_median"))).alias("hour_mad")
        )
    medians = grouped_median(flow, keys, "net_flow", few_groups=True).withColumnRenamed("median", "hour_median")
    medians = medians.checkpoint(eager=True)
    deviations = flow.select(*keys, "net_flow").join(F.broadcast(medians), keys).withColumn(
        "_dev", F.abs(F.col("net_flow") - F.col("hour_median"))
    )
    mads = grouped_median(deviations, keys, "_dev", few_groups=True).withColumnRenamed("median", "hour_mad")
    return medians.join(mads, keys)


def score_against(flow: DataFrame, profile: DataFrame, threshold: float) -> DataFrame:
    """Join each sample to its hour statistics and add z, anomaly flag and direction."""
    z = F.when(
        F.col("hour_mad") != 0,
        (F.col("net_flow") - F.col("hour_median")) / (F.lit(MAD_SCALE) * F.col("hour_mad")),
    )
    scored = flow.join(F.broadcast(profile), ["metric", "hour"]).withColumn("z_robust", z)
    return scored.withColumns(
        {
            "is_anomaly": F.coalesce(F.abs("z_robust") > F.lit(threshold), F.lit(False)),
            "direction": F.when(F.col("z_robust") >= 0, "growth_spike").otherwise(
                "attrition_spike"
            ),
        }
    )


def robust_zscore(
    flow: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    approx: bool = False,
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Score every valid-flow sample against its metric's hour-of-day profile."""
    threshold = check_threshold(threshold)
    scored = score_against(flow, hour_profile(flow, approx, accuracy), threshold)
    return scored.select(
        "metric",
        "timestamp",
        "value",
        "net_flow",
        "hour",
        "dow_num",
        "hour_median",
        "hour_mad",
        "z_robust",
        "is_anomaly",
        "direction",
    )


def _filtered(scored: DataFrame, hour: int | None, dow: int | None) -> DataFrame:
    cond = F.col("is_anomaly")
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(hour))
    if dow is not None:
        cond = cond & (F.col("dow_num") == F.lit(dow))
    return scored.where(cond)


def _ranked(df: DataFrame, top_n: int) -> DataFrame:
    w = Window.partitionBy("metric").orderBy(F.abs("z_robust").desc(), F.col("timestamp"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)


def top_anomalies(
    scored: DataFrame, top_n: int = 15, hour: int | None = None, dow: int | None = None
) -> DataFrame:
    """Strongest anomalies per metric; hour and weekday filters apply after scoring.

    The per-metric top-k runs as a window group limit, so each task keeps only
    its best ``top_n`` rows per metric before the final ranking.
    """
    top_n = check_top_n(top_n, 50)
    hour, dow = check_hour(hour), check_dow(dow)
    ranked = _ranked(_filtered(scored, hour, dow), top_n)
    return ranked.select(
        "metric",
        F.col("rank").cast("int").alias("rank"),
        "timestamp",
        "value",
        "net_flow",
        "z_robust",
        "hour",
        day_name_short("dow_num").alias("dow"),
        "hour_median",
        "direction",
    )


def anomaly_counts(scored: DataFrame, hour: int | None = None, dow: int | None = None) -> DataFrame:
    """Scored rows, anomalies, and anomalies passing the hour and weekday filters."""
    hour, dow = check_hour(hour), check_dow(dow)
    passes = F.col("is_anomaly")
    if hour is not None:
        passes = passes & (F.col("hour") == F.lit(hour))
    if dow is not None:
        passes = passes & (F.col("dow_num") == F.lit(dow))
    return scored.groupBy("metric").agg(
        F.count(F.lit(1)).alias("total_points"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        F.count_if(passes).alias("n_filtered"),
    )


def anomaly_digest(
    scored: DataFrame, top_n: int = 10, hour: int | None = None, dow: int | None = None
) -> DataFrame:
    """Compact anomaly list per metric with the number of rows returned.

    Unlike the dashboard list, the type is ``growth_spike`` only for a strictly
    positive score, and ``n_found`` counts the rows kept after the limit.
    """
    top_n = check_top_n(top_n, None)
    hour, dow = check_hour(hour), check_dow(dow)
    ranked = _ranked(_filtered(scored, hour, dow), top_n)
    return ranked.select(
        "metric",
        "timestamp",
        "net_flow",
        "z_robust",
        "hour",
        "hour_median",
        F.when(F.col("z_robust") > 0, "growth_spike").otherwise("attrition_spike").alias("type"),
        F.count(F.lit(1)).over(Window.partitionBy("metric")).alias("n_found"),
    )


def pooled_hour_report(
    flow: DataFrame, threshold: float = DEFAULT_THRESHOLD, max_exact: int = MAX_EXACT
) -> DataFrame:
    """Each local hour of day over all metrics together: typical flow, spread and anomalies.

    ``flow`` holds valid-flow samples with a local ``hour``. Samples are scored
    as in :func:`robust_zscore`, but against the hour of all metrics. There are
    always 24 rows. The 24 groups hold all samples between them, so their
    medians are narrowed down in several passes and no group is gathered.
    """
    threshold = check_threshold(threshold)
    rows = flow.select("metric", "timestamp", "hour", "net_flow")
    medians = grouped_median(rows, ["hour"], "net_flow", max_exact, few_groups=True)
    medians = F.broadcast(medians.withColumnRenamed("median", "hour_median"))
    centred = rows.join(medians, "hour").withColumn("_off", F.col("net_flow") - F.col("hour_median"))
    spreads = grouped_median(centred.withColumn("_abs", F.abs("_off")), ["hour"], "_abs", max_exact, few_groups=True)
    spreads = F.broadcast(spreads.withColumnRenamed("median", "hour_mad"))
    z = F.when(F.col("hour_mad") != 0, F.col("_off") / (F.lit(MAD_SCALE) * F.col("hour_mad")))
    scored = centred.join(spreads, "hour").withColumn("z", z)
    anomaly = F.abs("z") > F.lit(threshold)
    # The least of these is the strongest anomaly, ties by earlier time and then by metric.
    strongest = F.struct((-F.abs("z")).alias("rank"), "timestamp", "metric", "z")
    # Metrics are counted as groups, which needs no set of their names.
    per_metric = scored.groupBy("hour", "metric", "hour_median", "hour_mad").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net_flow").alias("flow"),
        F.count_if(anomaly).alias("n_anomalies"),
        F.min(F.when(anomaly, strongest)).alias("top"),
    )
    hours = per_metric.groupBy("hour", "hour_median", "hour_mad").agg(
        F.sum("n").alias("n_samples"),
        F.count(F.lit(1)).alias("n_metrics"),
        (F.sum("flow") / F.sum("n")).alias("avg_net_flow"),
        F.sum("n_anomalies").alias("n_anomalies"),
        F.min("top").alias("top"),
    )
    every = flow.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    filled = every.join(hours, "hour", "left")
    return filled.select(
        "hour",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_samples", "n_metrics")],
        F.coalesce("avg_net_flow", F.lit(0.0)).alias("avg_net_flow"),
        "hour_median",
        "hour_mad",
        F.coalesce("n_anomalies", F.lit(0)).alias("n_anomalies"),
        F.col("top.metric").alias("top_metric"),
        F.col("top.timestamp").alias("top_timestamp"),
        F.col("top.z").alias("top_z"),
    )


def _scored_sql(flow_sql: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    return f"""
WITH f AS ({flow_sql}),
m AS (SELECT metric, hour, median(net_flow) AS hour_median FROM f GROUP BY metric, hour),
d AS (
  SELECT m.metric, m.hour, median(abs(f.net_flow - m.hour_median)) AS hour_mad
  FROM f JOIN m ON f.metric = m.metric AND f.hour = m.hour GROUP BY m.metric, m.hour
),
z AS (
  SELECT f.metric, f.timestamp, f.value, f.net_flow, f.hour, f.dow_num, m.hour_median, d.hour_mad,
         CASE WHEN d.hour_mad <> 0 THEN (f.net_flow - m.hour_median) / (1.4826 * d.hour_mad) END AS z_robust
  FROM f JOIN m ON f.metric = m.metric AND f.hour = m.hour
         JOIN d ON f.metric = d.metric AND f.hour = d.hour
)
SELECT *, coalesce(abs(z_robust) > {threshold}, false) AS is_anomaly,
       CASE WHEN z_robust >= 0 THEN 'growth_spike' ELSE 'attrition_spike' END AS direction
FROM z
"""


def _top_sql(scored_sql: str, top_n: int) -> str:
    return f"""
WITH z AS ({scored_sql}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY abs(z_robust) DESC, timestamp) AS rank
  FROM z WHERE is_anomaly
)
SELECT metric, rank::INTEGER AS rank, timestamp, value, net_flow, z_robust, hour,
       ['Lun','Mar','Mié','Jue','Vie','Sáb','Dom'][dow_num + 1] AS dow, hour_median, direction
FROM r WHERE rank <= {top_n}
"""


def _calendar_flow_sql() -> str:
    from gaugeflow.operators.samples import CALENDAR_FLOW_SQL

    return CALENDAR_FLOW_SQL


# DuckDB SQL for the default scoring and the default top list; the tests compare the jobs with it.
ROBUST_ZSCORE_SQL = _scored_sql(_calendar_flow_sql())
TOP_ANOMALIES_SQL = _top_sql(ROBUST_ZSCORE_SQL, 15)

POOLED_HOUR_REPORT_SQL = f"""
WITH f AS ({_calendar_flow_sql()}),
m AS (SELECT hour, median(net_flow) AS hour_median FROM f GROUP BY hour),
d AS (SELECT hour, median(abs(net_flow - hour_median)) AS hour_mad FROM f JOIN m USING (hour) GROUP BY hour),
z AS (
  SELECT f.*, hour_median, hour_mad,
         CASE WHEN hour_mad <> 0 THEN (net_flow - hour_median) / (1.4826 * hour_mad) END AS z
  FROM f JOIN m USING (hour) JOIN d USING (hour)
),
t AS (SELECT * FROM z WHERE abs(z) > 6
      QUALIFY row_number() OVER (PARTITION BY hour ORDER BY abs(z) DESC, timestamp, metric) = 1)
SELECT h.range::INTEGER AS hour, count(z.metric) AS n_samples, count(DISTINCT z.metric) AS n_metrics,
       coalesce(avg(z.net_flow), 0) AS avg_net_flow, any_value(z.hour_median) AS hour_median,
       any_value(z.hour_mad) AS hour_mad, count(*) FILTER (WHERE abs(z.z) > 6) AS n_anomalies,
       any_value(t.metric) AS top_metric, any_value(t.timestamp) AS top_timestamp, any_value(t.z) AS top_z
FROM range(24) h LEFT JOIN z ON z.hour = h.range LEFT JOIN t ON t.hour = h.range GROUP BY h.range
"""

ANOMALY_COUNTS_SQL = f"""
WITH z AS ({ROBUST_ZSCORE_SQL})
SELECT metric, count(*) AS total_points, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
       count(*) FILTER (WHERE is_anomaly) AS n_filtered
FROM z GROUP BY metric
"""

ANOMALY_DIGEST_SQL = f"""
WITH z AS ({ROBUST_ZSCORE_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY abs(z_robust) DESC, timestamp) AS rank
  FROM z WHERE is_anomaly
)
SELECT metric, timestamp, net_flow, z_robust, hour, hour_median,
       CASE WHEN z_robust > 0 THEN 'growth_spike' ELSE 'attrition_spike' END AS type,
       count(*) OVER (PARTITION BY metric) AS n_found
FROM r WHERE rank <= 10
"""

# Samples of the shared events table: every event type is a gauge with an
# hourly cadence, and the smallest event id wins a repeated instant.
_EVENT_FLOW_SQL = """
WITH r AS (
  SELECT event_type AS metric, ts AS timestamp, value, event_id FROM events
  WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), k AS (
  SELECT metric, timestamp, value FROM (
    SELECT *, row_number() OVER (PARTITION BY metric, timestamp ORDER BY event_id) AS rn FROM r
  ) WHERE rn = 1
), l AS (
  SELECT metric, timestamp, value,
         (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1000000.0::DOUBLE AS ds,
         value - lag(value) OVER w AS d
  FROM k WINDOW w AS (PARTITION BY metric ORDER BY timestamp)
)
SELECT metric, timestamp, value, CASE WHEN ds <= 7200 THEN d / ds END AS net_flow,
       hour(timestamp - INTERVAL 5 HOUR)::INTEGER AS hour,
       (isodow(timestamp - INTERVAL 5 HOUR) - 1)::INTEGER AS dow_num
FROM l WHERE ds <= 7200
"""

EVENTS_ANOMALY_ENTRY_SQL = _top_sql(_scored_sql(_EVENT_FLOW_SQL), 15)


def anomaly_days(scored: DataFrame) -> DataFrame:
    """Per metric and local date: samples scored, anomalies by type, strongest score.

    Shows whether unusual moments cluster on particular days (an outage, a
    replay) or spread evenly; one grouped aggregate over the scored samples.
    """
    z = F.col("z_robust")
    return scored.groupBy("metric", "date").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        F.count_if(F.col("is_anomaly") & (z >= 0)).alias("n_growth_spikes"),
        F.count_if(F.col("is_anomaly") & (z < 0)).alias("n_attrition_spikes"),
        F.max(F.abs(z)).alias("max_abs_z"),
    )


ANOMALY_DAYS_SQL = f"""
WITH z AS ({ROBUST_ZSCORE_SQL})
SELECT metric, CAST(timestamp - INTERVAL 5 HOUR AS DATE) AS date, count(*) AS n_scored,
       count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
       count(*) FILTER (WHERE is_anomaly AND z_robust >= 0) AS n_growth_spikes,
       count(*) FILTER (WHERE is_anomaly AND z_robust < 0) AS n_attrition_spikes,
       max(abs(z_robust)) AS max_abs_z
FROM z GROUP BY 1, 2
"""
