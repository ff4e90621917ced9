"""Incidents: anomalous samples grouped by time, and what else was affected then.

An incident is a run of anomalies of one metric with at most ``gap`` seconds
between neighbours. How many other metrics had one at about the same time tells
a glitch of a single gauge from trouble behind several of them.

Scale: both steps work on slices of time, so neither a metric with very many
anomalies nor a moment at which every metric fails has to fit in one task.
Overlaps are counted from sorted start and end times; pairs are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date
from gaugeflow.operators.anomalies import ROBUST_ZSCORE_SQL
from gaugeflow.session import checkpoint_dir

DEFAULT_GAP_S = 300
#: Overlaps are counted hour by hour. A metric has few incidents in an hour, since they lie apart.
SLICE_US = 3_600_000_000


def group_by_gap(events: DataFrame, gap_s: int = DEFAULT_GAP_S, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add ``started_at``: the first event of the run that each event belongs to.

    Runs are found per metric and local date. A run that goes on from an earlier
    date takes its start from a small table with a row per metric and date.
    """
    day = Window.partitionBy("metric", "_day")
    ordered = day.orderBy("timestamp")
    dated = events.withColumn("_day", local_date("timestamp", tz))
    micros = F.unix_micros("timestamp")
    step = micros - F.lag(micros).over(ordered)
    # Until the date's first event is compared with the day before, it opens no run.
    marked = dated.withColumn("_opens", F.when(step > gap_s * 1_000_000, F.col("timestamp")))
    last_opened = F.max("_opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = marked.withColumn("_run", last_opened)

    days = marked.groupBy("metric", "_day").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.max("_opens").alias("_opened")
    )
    by_day = Window.partitionBy("metric").orderBy("_day")
    apart = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_day))
    days = days.withColumn("_opens_day", F.when(F.coalesce(apart > gap_s * 1_000_000, F.lit(True)), F.col("_first")))
    # The run that is open at the end of each date began at the latest opening up to then.
    opened = F.max(F.greatest("_opened", "_opens_day"))
    before = opened.over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = days.select("metric", "_day", F.coalesce("_opens_day", before).alias("_carried"))
    return (
        marked.join(carried, ["metric", "_day"])
        .withColumn("started_at", F.coalesce("_run", "_carried"))
        .drop("_day", "_opens", "_run", "_carried")
    )


def count_below(x: np.ndarray, y: np.ndarray, n_first: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of the first ``n_first`` points by ``x`` have ``y`` under ``limit``.

    The prefix is cut into blocks of powers of two, each sorted by ``y`` once
    for all queries.
    """
    ranks = np.unique(y)
    y = np.searchsorted(ranks, y)[np.argsort(x, kind="stable")].astype(np.int64)
    limit = np.searchsorted(ranks, limit).astype(np.int64)
    total = np.zeros(len(limit), np.int64)
    span = len(ranks) + 1
    for bit in range(int(len(y)).bit_length()):
        block = np.arange(len(y)) >> bit
        keys = np.sort(block * span + y)
        asked = (n_first >> bit) & 1 == 1
        chosen = (n_first[asked] >> bit) - 1
        total[asked] += np.searchsorted(keys, chosen * span + limit[asked]) - (chosen << bit)
    return total


def _affected_in_slice(table: pa.Table, reach_us: int) -> pa.Table:
    """Per incident near this slice, the metrics whose first incident within reach is seen here."""
    start, end, previous = (table[c].to_numpy() for c in ("start", "end", "previous_end"))
    low, high = int(table["slice"][0].as_py()) * SLICE_US, (int(table["slice"][0].as_py()) + 1) * SLICE_US
    here = (start < high) & (end >= low)
    p_start, p_end, p_previous = start[here], end[here], previous[here]
    since, until = start - reach_us, end + reach_us
    begun = np.searchsorted(np.sort(p_start), until, side="right")
    found = count_below(p_start, p_previous, begun, since)
    # Not those over before the reach begins, nor those that an earlier slice has counted.
    over = np.searchsorted(np.sort(p_end), since)
    counted = np.searchsorted(np.sort(p_previous[p_start < low]), since)
    found -= np.where(since >= low, over, counted)
    return table.select(["metric", "start"]).append_column("n", pa.array(found, pa.int64()))


def overlapping_metrics(incidents: DataFrame, reach_s: int = DEFAULT_GAP_S) -> DataFrame:
    """``metric, started_at, n_other_metrics``: metrics with an incident at most ``reach_s`` from each.

    A metric counts through its first incident that is not over before the reach
    of the given one begins. Incidents of a metric must not overlap.
    """
    reach = reach_s * 1_000_000
    by_metric = Window.partitionBy("metric").orderBy("start")
    spans = incidents.select(
        "metric", F.unix_micros("started_at").alias("start"), F.unix_micros("ended_at").alias("end")
    ).withColumn("previous_end", F.coalesce(F.lag("end").over(by_metric), F.lit(-(1 << 62))))
    slices = F.sequence(F.floor((F.col("start") - reach) / SLICE_US), F.floor((F.col("end") + reach) / SLICE_US))
    counts = (
        spans.withColumn("slice", F.explode(slices))
        .groupBy("slice")
        .applyInArrow(lambda table: _affected_in_slice(table, reach), "metric string, start long, n long")
    )
    return counts.groupBy("metric", "start").agg((F.sum("n") - 1).alias("n_other_metrics")).select(
        "metric", F.timestamp_micros("start").alias("started_at"), "n_other_metrics"
    )


def anomaly_incidents(scored: DataFrame, gap_s: int = DEFAULT_GAP_S, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents of each metric's anomalies, with their peak and the other metrics affected.

    ``is_suspicious`` marks an incident with both rises and falls: a gauge that
    jumps and jumps back is more likely misread than real.
    """
    checkpoint_dir(scored.sparkSession)
    # Read several times below; the scores behind them are worked out once.
    events = scored.where("is_anomaly").select("metric", "timestamp", "net_flow", "z_robust").checkpoint()
    strongest = F.struct(-F.abs("z_robust"), F.col("timestamp"))
    peak = F.min_by(F.struct("z_robust", "timestamp"), strongest)
    incidents = (
        group_by_gap(events, gap_s, tz)
        .groupBy("metric", "started_at")
        .agg(
            F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("n_anomalies"),
            peak.alias("_peak"),
            ((F.max("net_flow") > 0) & (F.min("net_flow") < 0)).alias("is_suspicious"),
        )
    )
    return incidents.join(overlapping_metrics(incidents, gap_s), ["metric", "started_at"]).select(
        "metric",
        "started_at",
        "ended_at",
        "n_anomalies",
        F.col("_peak.z_robust").alias("peak_z"),
        F.col("_peak.timestamp").alias("peak_at"),
        "is_suspicious",
        "n_other_metrics",
    )


# DuckDB SQL of the incidents, with the overlaps stated as pairs.
ANOMALY_INCIDENTS_SQL = f"""
WITH a AS (SELECT * FROM ({ROBUST_ZSCORE_SQL}) WHERE is_anomaly),
o AS (
  SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 300000000, true)::INTEGER AS opens
  FROM a WINDOW w AS (PARTITION BY metric ORDER BY timestamp)
),
r AS (SELECT *, sum(opens) OVER (PARTITION BY metric ORDER BY timestamp) AS run FROM o),
i AS (
  SELECT metric, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_anomalies,
         first(z_robust ORDER BY abs(z_robust) DESC, timestamp) AS peak_z,
         first(timestamp ORDER BY abs(z_robust) DESC, timestamp) AS peak_at,
         max(net_flow) > 0 AND min(net_flow) < 0 AS is_suspicious
  FROM r GROUP BY metric, run
)
SELECT i.*, (
  SELECT count(DISTINCT b.metric) FROM i b WHERE b.metric <> i.metric
  AND b.started_at <= i.ended_at + INTERVAL 300 SECOND AND b.ended_at >= i.started_at - INTERVAL 300 SECOND
) AS n_other_metrics
FROM i
"""
