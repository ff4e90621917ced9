"""Statistics over calendar slices: an hour of day, a weekday, a date or a range.

These answer questions such as "how does 08h usually look?" or "was Monday
busier than 2026-02-10?" for every metric at once. Each is a filter followed
by one grouped aggregate per metric, so partial aggregation runs before the
shuffle. Inputs are valid-flow samples with local ``hour``, ``dow_num`` and
``date`` columns.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import day_name_long, hour_label, weekday_number
from gaugeflow.functions.numeric import round_even, truncate_to_long
from gaugeflow.functions.quantiles import grouped_median
from gaugeflow.operators.anomalies import check_hour, check_top_n
from gaugeflow.operators.samples import CALENDAR_FLOW_SQL, SAMPLE_COLUMNS

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")

RANK_SCORES = ("net_flow_mean", "net_flow_max", "net_flow_min", "value_max", "value_mean")
RANK_DIMENSIONS = ("hour", "dow")


def parse_date(text) -> dt.date:
    """A local calendar date given as ``YYYY-MM-DD``; anything else raises."""
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _DATE_RE.match(text.strip()):
        raise ValueError(f"date must be YYYY-MM-DD, got {text!r}")
    try:
        return dt.date.fromisoformat(text.strip())
    except ValueError as exc:
        raise ValueError(f"invalid date {text!r}") from exc


def period_condition(period) -> Column:
    """Row condition of a period given as a weekday name or a ``YYYY-MM-DD`` date."""
    if isinstance(period, dt.date) or (isinstance(period, str) and _DATE_RE.match(period.strip())):
        return F.col("date") == F.lit(parse_date(period))
    return F.col("dow_num") == F.lit(weekday_number(period))


def _earliest_at_max(value: str) -> Column:
    """Earliest timestamp holding the maximum of ``value`` (nulls ignored)."""
    v = F.col(value)
    return F.min_by("timestamp", F.when(v.isNotNull(), F.struct(-v, F.col("timestamp"))))


def calendar_slice(
    flow: DataFrame,
    hour: int | None = None,
    day: str | None = None,
    date_from=None,
    date_to=None,
) -> DataFrame:
    """Valid-flow samples matching every given local hour, weekday and date bound."""
    hour = check_hour(hour)
    cond = F.lit(True)
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(hour))
    if day is not None:
        cond = cond & (F.col("dow_num") == F.lit(weekday_number(day)))
    if date_from is not None:
        cond = cond & (F.col("date") >= F.lit(parse_date(date_from)))
    if date_to is not None:
        cond = cond & (F.col("date") <= F.lit(parse_date(date_to)))
    return flow.where(cond).select(*SAMPLE_COLUMNS, "hour", "dow_num", "date")


def describe_dataset(flow: DataFrame) -> DataFrame:
    """Overview of each metric's valid-flow history."""
    return flow.groupBy("metric").agg(
        F.min("timestamp").alias("period_start"),
        F.max("timestamp").alias("period_end"),
        F.count(F.lit(1)).alias("total_observations"),
        F.max("value").alias("value_max"),
        _earliest_at_max("value").alias("value_max_at"),
        F.max_by("value", "timestamp").alias("value_last"),
        F.avg("value").alias("value_mean"),
        F.max("net_flow").alias("max_net_growth_per_sec"),
        (-F.min("net_flow")).alias("max_net_attrition_per_sec"),
        F.avg("net_flow").alias("avg_net_flow_per_sec"),
    )


def hour_stats(flow: DataFrame, hour: int) -> DataFrame:
    """Net-flow statistics of one local hour of day across the whole history."""
    hour = check_hour(hour, required=True)
    rows = flow.where(F.col("hour") == F.lit(hour))
    median = grouped_median(rows, ["metric"], "net_flow").withColumnRenamed("median", "net_flow_median")
    return (
        rows.groupBy("metric")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.avg("net_flow").alias("net_flow_mean"),
            F.stddev_samp("net_flow").alias("net_flow_std"),
            F.max("net_flow").alias("net_flow_max"),
            F.min("net_flow").alias("net_flow_min"),
            F.avg("value").alias("value_mean"),
        )
        .join(median, "metric")
        .select(
            "metric",
            F.lit(hour).cast("int").alias("hour"),
            "n_observations",
            "net_flow_mean",
            "net_flow_median",
            "net_flow_std",
            "net_flow_max",
            "net_flow_min",
            "value_mean",
        )
    )


def weekday_stats(flow: DataFrame, day: str) -> DataFrame:
    """Statistics of one local weekday over all its dates, warning when few dates exist."""
    dow = weekday_number(day)
    rows = flow.where(F.col("dow_num") == F.lit(dow))
    median = grouped_median(rows, ["metric"], "net_flow").withColumnRenamed("median", "net_flow_median")
    return (
        rows.groupBy("metric")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.count_distinct("date").alias("n_dates"),
            F.avg("net_flow").alias("net_flow_mean"),
            F.max("value").alias("value_max"),
            F.avg("value").alias("value_mean"),
        )
        .join(median, "metric")
        .select(
            "metric",
            F.lit(dow).cast("int").alias("dow_num"),
            "n_observations",
            "n_dates",
            (F.col("n_dates") <= 2).alias("low_sample_warning"),
            "net_flow_mean",
            "net_flow_median",
            "value_max",
            "value_mean",
        )
    )


def date_stats(flow: DataFrame, date) -> DataFrame:
    """Value and net-flow statistics of one local date."""
    day = parse_date(date)
    nf = F.col("net_flow")
    return (
        flow.where(F.col("date") == F.lit(day))
        .groupBy("metric")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.max("value").alias("value_max"),
            _earliest_at_max("value").alias("value_max_at"),
            F.avg("value").alias("value_mean"),
            F.avg(nf).alias("net_flow_mean"),
            F.max(nf).alias("net_flow_max"),
            F.min(nf).alias("net_flow_min"),
            F.count_if(nf > 0).alias("n_samples_growing"),
            F.count_if(nf < 0).alias("n_samples_shrinking"),
        )
        .select("metric", F.lit(day).alias("date"), *[
            "n_observations",
            "value_max",
            "value_max_at",
            "value_mean",
            "net_flow_mean",
            "net_flow_max",
            "net_flow_min",
            "n_samples_growing",
            "n_samples_shrinking",
        ])
    )


def date_range_stats(flow: DataFrame, start_date, end_date) -> DataFrame:
    """Statistics over an inclusive range of local dates."""
    start, end = parse_date(start_date), parse_date(end_date)
    nf = F.col("net_flow")
    return (
        flow.where(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("metric")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.max("value").alias("value_max"),
            F.avg("value").alias("value_mean"),
            F.avg(nf).alias("net_flow_mean"),
            F.max(nf).alias("net_flow_max"),
            F.min(nf).alias("net_flow_min"),
        )
        .select(
            "metric",
            F.lit(start).alias("range_start"),
            F.lit(end).alias("range_end"),
            "n_observations",
            "value_max",
            "value_mean",
            "net_flow_mean",
            "net_flow_max",
            "net_flow_min",
        )
    )


def compare_periods(flow: DataFrame, period_a, period_b) -> DataFrame:
    """Mean net flow and peak value of two periods per metric, and the higher side.

    Both sides are aggregated in one pass with conditional aggregates; a row
    may count on both sides. Comparisons use rounded means and truncated peaks,
    and ties go to B.
    """
    in_a, in_b = period_condition(period_a), period_condition(period_b)
    nf = F.col("net_flow")
    sides = flow.where(in_a | in_b).groupBy("metric").agg(
        F.count_if(in_a).alias("_na"),
        F.count_if(in_b).alias("_nb"),
        F.avg(F.when(in_a, nf)).alias("_ma"),
        F.avg(F.when(in_b, nf)).alias("_mb"),
        F.max(F.when(in_a, F.col("value"))).alias("_va"),
        F.max(F.when(in_b, F.col("value"))).alias("_vb"),
    )
    out = sides.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "metric",
        round_even("_ma", 2).alias("a_net_flow_mean"),
        round_even("_mb", 2).alias("b_net_flow_mean"),
        truncate_to_long("_va").alias("a_value_max"),
        truncate_to_long("_vb").alias("b_value_max"),
    )
    return out.withColumns(
        {
            "higher_mean": F.when(F.col("a_net_flow_mean") > F.col("b_net_flow_mean"), "A").otherwise("B"),
            "higher_peak": F.when(F.col("a_value_max") > F.col("b_value_max"), "A").otherwise("B"),
        }
    )


def rank_by_dimension(flow: DataFrame, dimension: str, score: str, top_n: int) -> DataFrame:
    """Rank local hours or weekdays of each metric by a flow or value statistic."""
    if dimension not in RANK_DIMENSIONS:
        raise ValueError(f"dimension must be one of {RANK_DIMENSIONS}, got {dimension!r}")
    if score not in RANK_SCORES:
        raise ValueError(f"score must be one of {RANK_SCORES}, got {score!r}")
    top_n = check_top_n(top_n, None)
    bucket = "hour" if dimension == "hour" else "dow_num"
    stat = {
        "net_flow_mean": F.avg("net_flow"),
        "net_flow_max": F.max("net_flow"),
        "net_flow_min": F.min("net_flow"),
        "value_max": F.max("value"),
        "value_mean": F.avg("value"),
    }[score]
    buckets = flow.groupBy("metric", F.col(bucket).alias("bucket")).agg(
        round_even(stat, 2).alias("score_value")
    )
    order = F.col("score_value").asc() if score == "net_flow_min" else F.col("score_value").desc()
    w = Window.partitionBy("metric").orderBy(order, F.col("bucket"))
    ranked = buckets.withColumns(
        {
            "rank": F.row_number().over(w),
            "n_buckets": F.count(F.lit(1)).over(Window.partitionBy("metric")),
        }
    ).where(F.col("rank") <= top_n)
    label = hour_label("bucket") if dimension == "hour" else day_name_long("bucket")
    return ranked.select(
        "metric",
        F.col("rank").cast("int").alias("rank"),
        F.col("bucket").cast("int").alias("bucket"),
        label.alias("bucket_label"),
        "score_value",
        F.col("n_buckets").cast("int").alias("n_buckets"),
    )


# DuckDB SQL for the jobs' default parameters; the tests compare the jobs with it.
_F = "WITH f AS (" + CALENDAR_FLOW_SQL + ")\n"

DESCRIBE_DATASET_SQL = _F + """
SELECT metric, min(timestamp) AS period_start, max(timestamp) AS period_end, count(*) AS total_observations,
       max(value) AS value_max, arg_min(timestamp, (-value, timestamp)) AS value_max_at,
       arg_max(value, timestamp) AS value_last, avg(value) AS value_mean,
       max(net_flow) AS max_net_growth_per_sec, -min(net_flow) AS max_net_attrition_per_sec,
       avg(net_flow) AS avg_net_flow_per_sec
FROM f GROUP BY metric
"""

HOUR_STATS_SQL = _F + """
SELECT metric, 8::INTEGER AS hour, count(*) AS n_observations, avg(net_flow) AS net_flow_mean,
       median(net_flow) AS net_flow_median, stddev_samp(net_flow) AS net_flow_std,
       max(net_flow) AS net_flow_max, min(net_flow) AS net_flow_min, avg(value) AS value_mean
FROM f WHERE hour = 8 GROUP BY metric
"""

WEEKDAY_STATS_SQL = _F + """
SELECT metric, 2::INTEGER AS dow_num, count(*) AS n_observations, count(DISTINCT date) AS n_dates,
       count(DISTINCT date) <= 2 AS low_sample_warning, avg(net_flow) AS net_flow_mean,
       median(net_flow) AS net_flow_median, max(value) AS value_max, avg(value) AS value_mean
FROM f WHERE dow_num = 2 GROUP BY metric
"""

DATE_STATS_SQL = _F + """
SELECT metric, DATE '2026-02-10' AS date, count(*) AS n_observations, max(value) AS value_max,
       arg_min(timestamp, (-value, timestamp)) AS value_max_at, avg(value) AS value_mean,
       avg(net_flow) AS net_flow_mean, max(net_flow) AS net_flow_max, min(net_flow) AS net_flow_min,
       count(*) FILTER (WHERE net_flow > 0) AS n_samples_growing,
       count(*) FILTER (WHERE net_flow < 0) AS n_samples_shrinking
FROM f WHERE date = DATE '2026-02-10' GROUP BY metric
"""

DATE_RANGE_STATS_SQL = _F + """
SELECT metric, DATE '2026-01-10' AS range_start, DATE '2026-02-10' AS range_end, count(*) AS n_observations,
       max(value) AS value_max, avg(value) AS value_mean, avg(net_flow) AS net_flow_mean,
       max(net_flow) AS net_flow_max, min(net_flow) AS net_flow_min
FROM f WHERE date BETWEEN DATE '2026-01-10' AND DATE '2026-02-10' GROUP BY metric
"""

COMPARE_PERIODS_SQL = _F + """
, s AS (
  SELECT metric,
         round_even(avg(net_flow) FILTER (WHERE dow_num = 0), 2) AS a_net_flow_mean,
         round_even(avg(net_flow) FILTER (WHERE dow_num = 1), 2) AS b_net_flow_mean,
         trunc(max(value) FILTER (WHERE dow_num = 0))::BIGINT AS a_value_max,
         trunc(max(value) FILTER (WHERE dow_num = 1))::BIGINT AS b_value_max,
         count(*) FILTER (WHERE dow_num = 0) AS na, count(*) FILTER (WHERE dow_num = 1) AS nb
  FROM f GROUP BY metric
)
SELECT metric, a_net_flow_mean, b_net_flow_mean, a_value_max, b_value_max,
       CASE WHEN a_net_flow_mean > b_net_flow_mean THEN 'A' ELSE 'B' END AS higher_mean,
       CASE WHEN a_value_max > b_value_max THEN 'A' ELSE 'B' END AS higher_peak
FROM s WHERE na > 0 AND nb > 0
"""

RANK_BY_DIMENSION_SQL = _F + """
, b AS (SELECT metric, hour AS bucket, round_even(avg(net_flow), 2) AS score_value FROM f GROUP BY metric, hour),
r AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY score_value DESC, bucket) AS rank,
         count(*) OVER (PARTITION BY metric) AS n_buckets
  FROM b
)
SELECT metric, rank::INTEGER AS rank, bucket::INTEGER AS bucket, lpad(bucket::VARCHAR, 2, '0') || 'h' AS bucket_label,
       score_value, n_buckets::INTEGER AS n_buckets
FROM r WHERE rank <= 5
"""

# With no parameter given the slice keeps every valid-flow sample.
CALENDAR_SLICE_SQL = CALENDAR_FLOW_SQL
