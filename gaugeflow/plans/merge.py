"""Merging new readings into a stored sample table, one small partition at a time.

A merged sample table is partitioned by local date and, below it, by *bucket*: a
hash of the metric deals the series into a fixed number of them. So one late
reading rewrites its bucket of a date, not all series of that date. Each row carries the
``origin`` of the reading that won its ``(metric, timestamp)`` key (arrival
time and id for the push feed; file, line and field for exports). Next to it
sits a tiny *day index* with the same partitions: per metric and date, the first and last instant and
the last value.

Merging a batch of readings:

1. keep the best reading of each key of the batch and compare it with the stored winner
   (only the partitions that the batch falls into are read); a key changes when it is new or its reading precedes
   the stored one in the source order;
2. the partitions to rewrite are those of changed keys plus, per metric, that of the
   next date holding a sample (its first sample may follow a changed key);
3. those partitions are rebuilt from their stored rows plus the changed keys, which takes
   one shuffle and one sort, since stored rows are unique by key already. The predecessor of
   each date's first sample comes from the day index;
4. the rebuilt rows are written to a *pending* folder next to the table and
   marked ready; only then do they replace the old partitions (dynamic
   partition overwrite) and the day index, and the hooks of derived tables run.

Nothing else is read or written, and the result equals a full rebuild over
all readings. Replacing the touched partitions of the given table is the
purpose of a merge; no other path is ever removed.

A merge may stop anywhere. Before the ready mark the table is untouched, so the
batch is simply merged again. After it the next merge first repeats step 4 from
the pending rows, which are complete, and then looks at its own batch. So a
replayed batch leaves the same table, index and derived tables as an
undisturbed one. A table has one merging job at a time.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date
from gaugeflow.operators.samples import (
    DAY_INDEX_COLUMNS,
    DEFAULT_INTERVAL_S,
    SAMPLE_COLUMNS,
    day_index,
    with_flow_columns,
)
from gaugeflow.plans import files
from gaugeflow.plans.store import PARTITION_COLUMN
from gaugeflow.session import checkpoint_dir

DAY_INDEX_SUFFIX = "_days"
PENDING_SUFFIX = "_pending"
BUCKETS_SUFFIX = "_buckets"
BUCKET_COLUMN = "series_bucket"
PARTITIONS = [PARTITION_COLUMN, BUCKET_COLUMN]
#: Buckets of a new table. More of them make smaller rewrites for many series, and more files.
SERIES_BUCKETS = 8

# Refreshes a derived table for the rewritten dates.
Hook = Callable[[SparkSession, list[dt.date]], None]


def index_path(table_path: str) -> str:
    return table_path.rstrip("/") + DAY_INDEX_SUFFIX


def _bucket_count(spark: SparkSession, table_path: str, wanted: int) -> int:
    """Buckets of the table, which never change once it has been begun."""
    where = table_path.rstrip("/") + BUCKETS_SUFFIX
    known = files.text_of(spark, where)
    if not known:
        files.touch(spark, where, str(wanted))
    return int(known or wanted)


def _in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64("metric"), F.lit(buckets)).cast("int"))


def _partition() -> Column:
    """Name of a row's partition. A filter on it prunes, since it reads partition columns only."""
    return F.concat_ws("/", *PARTITIONS)


def _names(partitions: DataFrame) -> list[str]:
    """Distinct partition names: bounded by the calendar and the buckets, not by rows."""
    return sorted(r[0] for r in partitions.select(_partition()).distinct().collect())


def _write_partitions(df: DataFrame, path: str) -> None:
    (
        df.sortWithinPartitions(*PARTITIONS, "metric", "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def _write_index(index: DataFrame, table_path: str) -> None:
    # Few rows but many small files: a fixed number of tasks writes them side by side.
    tasks = index.sparkSession.sparkContext.defaultParallelism
    index.select(*DAY_INDEX_COLUMNS, BUCKET_COLUMN).repartition(tasks, *PARTITIONS).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*PARTITIONS).parquet(index_path(table_path))


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def _pending_merges(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of merges that are ready but not finished, oldest first."""
    folder = table_path.rstrip("/") + PENDING_SUFFIX
    runs = [os.path.join(folder, name) for name in files.names(spark, folder)]
    return [r for r in runs if files.exists(spark, f"{r}/ready") and not files.exists(spark, f"{r}/finished")]


def _next_pending(spark: SparkSession, table_path: str) -> str:
    """A new folder that sorts after every earlier one of the table."""
    folder = table_path.rstrip("/") + PENDING_SUFFIX
    last = max((int(name) for name in files.names(spark, folder)), default=0)
    return os.path.join(folder, f"{last + 1:012d}")


def _apply(spark: SparkSession, pending: str, table_path: str, hooks: Sequence[Hook]) -> list[dt.date]:
    """Put a ready merge into effect; repeating it changes nothing."""
    rows = spark.read.parquet(os.path.join(pending, "rows"))
    buckets = _bucket_count(spark, table_path, SERIES_BUCKETS)
    # One entry per calendar date touched: bounded by the calendar span, not by rows.
    touched = sorted(r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect())
    _write_partitions(rows, table_path)  # gathered when they were prepared, and read file by file
    _write_index(_in_buckets(day_index(rows), buckets), table_path)
    for hook in hooks:
        hook(spark, touched)
    files.touch(spark, f"{pending}/finished")
    return touched


def changed_keys(spark: SparkSession, readings: DataFrame, table_path: str, order_by: list[str]) -> DataFrame:
    """Readings of the batch, which knows its partitions, that are new or precede the stored one of their key."""
    stored = _stored_rows(spark, table_path).where(_partition().isin(_names(readings)))
    joined = readings.join(stored.select("metric", "timestamp", F.col("origin").alias("_old")), ["metric", "timestamp"], "left")
    return joined.where(F.col("_old").isNull() | (F.struct(*order_by) < F.col("_old"))).drop("_old")


def merge_readings(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    order_by: list[str],
    intervals: DataFrame | None,
    tz: str = DEFAULT_TZ,
    hooks: Sequence[Hook] = (),
    buckets: int = SERIES_BUCKETS,
) -> list[dt.date]:
    """Merge ``readings`` into the stored table at ``table_path``.

    Returns the local dates in which partitions were rewritten (empty when the
    batch changes nothing), those of an interrupted merge that this call
    finished included. Creates the table, with ``buckets`` below each date, when it
    does not exist yet. ``hooks`` run with the dates of each merge before it
    counts as finished. Readings without a metric or an instant are left out.
    """
    checkpoint_dir(spark)
    finished = [day for run in _pending_merges(spark, table_path) for day in _apply(spark, run, table_path, hooks)]
    buckets = _bucket_count(spark, table_path, buckets)
    readings = readings.where(F.col("metric").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct(*order_by)
    best = readings.groupBy("metric", "timestamp").agg(F.min_by("value", order).alias("value"), F.min(order).alias("_origin"))
    best = best.select("metric", "timestamp", "value", "_origin.*", local_date("timestamp", tz).alias(PARTITION_COLUMN))
    best = _in_buckets(best, buckets).checkpoint(eager=True)
    rebuilt = _rebuilt_partitions(spark, best, table_path, order_by, intervals, buckets)
    if rebuilt is None:
        return sorted(set(finished))

    pending = _next_pending(spark, table_path)
    _write_partitions(rebuilt, os.path.join(pending, "rows"))
    files.touch(spark, f"{pending}/ready")
    touched = _apply(spark, pending, table_path, hooks)
    files.remove_own(spark, os.path.join(pending, "rows"))
    return sorted({*finished, *touched})


def _rebuilt_partitions(
    spark: SparkSession,
    readings: DataFrame,
    table_path: str,
    order_by: list[str],
    intervals: DataFrame | None,
    buckets: int,
) -> DataFrame | None:
    """New rows of every partition that the batch changes, or None when it changes nothing.

    ``readings`` holds one reading per key, and its partition.
    """
    begun = files.exists(spark, index_path(table_path))
    changed = changed_keys(spark, readings, table_path, order_by).checkpoint(eager=True) if begun else readings
    last = F.struct("last_ts", "last_value")
    days = day_index(changed).select("metric", PARTITION_COLUMN, last.alias("_last"), F.lit(True).alias("_changed"))
    if begun:
        index = spark.read.parquet(index_path(table_path))
        days = days.unionByName(index.select("metric", PARTITION_COLUMN, last.alias("_last"), F.lit(False).alias("_changed")))
    # Of two last samples at one instant, the changed one replaces the stored one.
    days = days.groupBy("metric", PARTITION_COLUMN).agg(
        F.max_by("_last", F.struct("_last.last_ts", "_changed")).alias("_last"), F.max("_changed").alias("_changed")
    )
    earlier = Window.partitionBy("metric").orderBy(PARTITION_COLUMN)
    days = days.select(
        "metric",
        PARTITION_COLUMN,
        F.lag("_last").over(earlier).alias("_before"),
        (F.col("_changed") | F.lag("_changed", 1, False).over(earlier)).alias("_touched"),
    )
    days = _in_buckets(days, buckets).checkpoint(eager=True)
    touched = _names(days.where("_touched"))
    if not touched:
        return None

    # Each series' date is opened by a row with the last sample before it and the
    # series' cadence, so the rows themselves need no join.
    openings = days.where(_partition().isin(touched))
    if intervals is not None:
        openings = openings.join(intervals, "metric", "left")
    else:
        openings = openings.withColumn("interval_s", F.lit(None).cast("int"))
    openings = openings.select(
        "metric",
        F.col("_before.last_ts").alias("timestamp"),
        F.col("_before.last_value").alias("value"),
        *PARTITIONS,
        F.coalesce("interval_s", F.lit(DEFAULT_INTERVAL_S)).cast("int").alias("interval_s"),
    )
    columns = ["metric", "timestamp", "value", "origin", *PARTITIONS]
    rows = changed.withColumn("origin", F.struct(*order_by)).select(*columns)
    if begun:
        rows = rows.unionByName(_stored_rows(spark, table_path).where(_partition().isin(touched)).select(*columns))
    rows = rows.unionByName(openings, allowMissingColumns=True).repartition(*PARTITIONS)

    series = Window.partitionBy(*PARTITIONS, "metric")
    best_first, in_time = series.orderBy("timestamp", "origin"), series.orderBy("timestamp")
    rows = rows.withColumn("_same", F.col("timestamp") == F.lag("timestamp").over(best_first))
    rows = rows.where(~F.coalesce("_same", F.lit(False))).withColumns(
        {
            "_p_ts": F.lag("timestamp").over(in_time),
            "_p_value": F.lag("value").over(in_time),
            "interval_s": F.max("interval_s").over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return with_flow_columns(rows.where(F.col("origin").isNotNull()), ["origin", *PARTITIONS])


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged sample table with the sample columns."""
    return _stored_rows(spark, table_path).select(*SAMPLE_COLUMNS)
