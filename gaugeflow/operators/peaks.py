"""Peaks of net flow: the strongest growth and attrition moments per metric.

A top growth peak followed closely by a top attrition peak (or the reverse) is
often a monitoring glitch rather than real movement, so each top peak is
flagged when the other side's top list has a peak within five minutes.

The per-metric top-k is a ranked window with a limit, which Spark runs as a
window group limit: every task keeps only its best rows per metric before the
shuffle. The proximity check joins the two top lists of a metric, at most
``top_n`` x ``top_n`` pairs, on the metric key plus a time band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numeric import truncate_to_long
from gaugeflow.operators.anomalies import check_top_n
from gaugeflow.operators.samples import CALENDAR_FLOW_SQL

PEAK_WINDOW_S = 300
SIDES = ("growth", "attrition")


def _side(flow: DataFrame, side: str, top_n: int) -> DataFrame:
    nf = F.col("net_flow")
    if side == "growth":
        rows, order = flow.where(nf > 0), nf.desc()
    else:
        rows, order = flow.where(nf < 0), nf.asc()
    w = Window.partitionBy("metric").orderBy(order, F.col("timestamp"))
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("metric", F.lit(side).alias("side"), F.col("rank").cast("int").alias("rank"),
                "timestamp", "value", "net_flow")
    )


def top_lists(flow: DataFrame, top_n: int) -> DataFrame:
    """``metric, side, rank, timestamp, value, net_flow`` for both sides."""
    return _side(flow, "growth", top_n).unionByName(_side(flow, "attrition", top_n))


def _counterparts(peaks: DataFrame, window_s: int) -> DataFrame:
    """Pairs of opposite-side peaks of a metric at most ``window_s`` apart."""
    other = peaks.select(
        F.col("metric").alias("_o_metric"),
        F.col("side").alias("_o_side"),
        F.col("timestamp").alias("_o_ts"),
    )
    gap = F.abs(F.unix_micros("timestamp") - F.unix_micros("_o_ts")) / F.lit(1_000_000.0)
    return peaks.join(
        other,
        (F.col("metric") == F.col("_o_metric"))
        & (F.col("side") != F.col("_o_side"))
        & (gap <= F.lit(float(window_s))),
    ).select("metric", "side", "timestamp", "_o_ts", gap.alias("_gap"))


def top_peaks(flow: DataFrame, top_n: int = 10, window_s: int = PEAK_WINDOW_S) -> DataFrame:
    """Top ``top_n`` growth and attrition peaks per metric with the glitch flag."""
    top_n = check_top_n(top_n, 50)
    peaks = top_lists(flow, top_n)
    flagged = _counterparts(peaks, window_s).select("metric", "side", "timestamp").distinct()
    return peaks.join(
        flagged.withColumn("is_suspicious", F.lit(True)), ["metric", "side", "timestamp"], "left"
    ).select(
        "metric",
        "side",
        "rank",
        "timestamp",
        "value",
        "net_flow",
        F.coalesce("is_suspicious", F.lit(False)).alias("is_suspicious"),
    )


def suspicious_peaks(flow: DataFrame, top_n: int = 10, window_s: int = PEAK_WINDOW_S) -> DataFrame:
    """Each flagged peak with its nearest opposite peak (earlier on a tie) and the distance."""
    top_n = check_top_n(top_n, 50)
    peaks = top_lists(flow, top_n)
    pairs = _counterparts(peaks, window_s)
    nearest = pairs.groupBy("metric", "side", "timestamp").agg(
        F.min_by("_o_ts", F.struct("_gap", "_o_ts")).alias("counterpart_timestamp"),
        F.min("_gap").alias("seconds_apart"),
    )
    return peaks.join(nearest, ["metric", "side", "timestamp"]).select(
        "metric", "side", "timestamp", "net_flow", "counterpart_timestamp", "seconds_apart"
    )


def extreme_events(flow: DataFrame, direction: str, top_n: int = 5) -> DataFrame:
    """One side of the peak list with the gauge value at that moment, fraction dropped."""
    if direction not in SIDES:
        raise ValueError(f"direction must be 'growth' or 'attrition', got {direction!r}")
    top_n = check_top_n(top_n, 30)
    return _side(flow, direction, top_n).select(
        "metric", "rank", "timestamp", "net_flow", truncate_to_long("value").alias("value_at_moment")
    )


# DuckDB SQL for the default peak list; the tests compare the jobs with it.
TOP_PEAKS_SQL = "WITH f AS (" + CALENDAR_FLOW_SQL + ")\n" + """
, p AS (
  SELECT metric, 'growth' AS side,
         row_number() OVER (PARTITION BY metric ORDER BY net_flow DESC, timestamp)::INTEGER AS rank,
         timestamp, value, net_flow FROM f WHERE net_flow > 0
  QUALIFY rank <= 10
  UNION ALL
  SELECT metric, 'attrition' AS side,
         row_number() OVER (PARTITION BY metric ORDER BY net_flow ASC, timestamp)::INTEGER AS rank,
         timestamp, value, net_flow FROM f WHERE net_flow < 0
  QUALIFY rank <= 10
)
SELECT p.*, EXISTS (
  SELECT 1 FROM p q WHERE q.metric = p.metric AND q.side <> p.side
    AND abs(epoch_us(q.timestamp) - epoch_us(p.timestamp)) <= 300000000
) AS is_suspicious
FROM p
"""

SUSPICIOUS_PEAKS_SQL = "WITH t AS (" + TOP_PEAKS_SQL + """)
SELECT p.metric, p.side, p.timestamp, p.net_flow,
       arg_min(q.timestamp, (abs(epoch_us(q.timestamp) - epoch_us(p.timestamp)), q.timestamp)) AS counterpart_timestamp,
       min(abs(epoch_us(q.timestamp) - epoch_us(p.timestamp))) / 1000000.0 AS seconds_apart
FROM t p JOIN t q ON q.metric = p.metric AND q.side <> p.side
  AND abs(epoch_us(q.timestamp) - epoch_us(p.timestamp)) <= 300000000
GROUP BY p.metric, p.side, p.timestamp, p.net_flow
"""

EXTREME_EVENTS_SQL = "WITH f AS (" + CALENDAR_FLOW_SQL + """)
SELECT metric, rank::INTEGER AS rank, timestamp, net_flow, trunc(value)::BIGINT AS value_at_moment FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY net_flow DESC, timestamp) AS rank
  FROM f WHERE net_flow > 0)
WHERE rank <= 5
"""
