"""Stored tables: written once per state of their source, read by every query.

The ingest jobs write the sample table as Parquet partitioned by local date.
Dashboard and report queries read that stored table instead of re-deriving it,
so the dedup shuffle and the series window run once per source, and queries
with a time range read only the date partitions that can hold it.

Every stored table is found through a small *pointer* file, named after the
state of its source files (names, lengths, change times) and its options. Any
session that meets the same state reads the same table; new source rows or
another time zone lead to another pointer, so a stale table is never served. A
pointer is written after its table is complete, so an interrupted run leaves
nothing that could be read.

A job that writes a table anew puts it in one of two places and leaves the last
copy in the other, so reruns replace tables instead of piling them up, and a
reader of the last copy can finish. One run at a time may rewrite a table. Only a
table that a question finds missing gets a folder of its own, since several
sessions may ask at once.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import DEFAULT_TZ, local_date
from gaugeflow.operators.samples import SAMPLE_COLUMNS
from gaugeflow.plans import files
from gaugeflow.session import table_path, use_utc
from gaugeflow.sources.tables import table_location

PARTITION_COLUMN = "local_date"
SAMPLE_SOURCES = ("datapoints", "gauge_series")
# Raise when the meaning of a stored table changes, so that older ones are rebuilt.
TABLE_FORMAT = 1
PLACES = ("a", "b")


def source_key(base_dir: str) -> str:
    """A short stable folder name for a source folder."""
    return hashlib.sha1(os.path.abspath(base_dir).encode("utf-8")).hexdigest()[:12]


def write_samples(
    samples: DataFrame, path: str, tz: str = DEFAULT_TZ, mode: str = "errorifexists"
) -> str:
    """Write a sample table partitioned by local date.

    Rows are first brought together by date, a busy date split over several
    tasks, so there are few files per date. Inside each they are sorted by metric
    and time, so Parquet min/max statistics let readers skip row groups.
    Further columns are kept, such as ``origin`` (which reading won each key),
    with which later batches can be merged in.
    """
    extra = [c for c in samples.columns if c not in (*SAMPLE_COLUMNS, PARTITION_COLUMN)]
    if PARTITION_COLUMN not in samples.columns:
        samples = samples.withColumn(PARTITION_COLUMN, local_date("timestamp", tz))
    (
        samples.select(*SAMPLE_COLUMNS, *extra, PARTITION_COLUMN)
        .hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "metric", "timestamp")
        .write.mode(mode)
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return path


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored sample table; ``local_date`` stays available for pruning."""
    return spark.read.option("basePath", path).parquet(path)


def session_table(spark: SparkSession, base_dir: str, *names: str) -> str:
    """Path below the store folder for ``base_dir``."""
    return table_path(spark, source_key(base_dir), *names)


def new_version(spark: SparkSession, base_dir: str, name: str) -> str:
    """A fresh folder for a copy of table ``name`` that no other session writes to."""
    return session_table(spark, base_dir, name, "v-" + uuid.uuid4().hex[:10])


def source_state(spark: SparkSession, base_dir: str, sources=SAMPLE_SOURCES, options: str = "") -> str:
    """A short text that changes with the files of the source tables and with the options."""
    state = [files.fingerprint(spark, table_location(base_dir, table)) for table in sources]
    return hashlib.sha256(repr((TABLE_FORMAT, state, options)).encode("utf-8")).hexdigest()[:20]


def pointer(spark: SparkSession, base_dir: str, name: str, sources=SAMPLE_SOURCES, options: str = "") -> str:
    """Path of the pointer to table ``name`` for the present state of its sources."""
    return session_table(spark, base_dir, name, f"current-{source_state(spark, base_dir, sources, options)}")


def remember(spark: SparkSession, where: str, path: str) -> None:
    """Let the pointer ``where`` lead to the complete table at ``path``."""
    files.touch(spark, where, path)


def recall(spark: SparkSession, where: str) -> str | None:
    """The table that the pointer leads to, if there is one and no other took its place."""
    path = files.text_of(spark, where)
    if not path or not files.exists(spark, path):
        return None
    for place in PLACES:
        folder = os.path.join(os.path.dirname(where), place)
        if path == folder or path.startswith(folder + "/"):
            return path if files.text_of(spark, folder + ".owner") == where else None
    return path


def replaced(spark: SparkSession, base_dir: str, name: str, build, sources=SAMPLE_SOURCES, options: str = "") -> str:
    """Write table ``name`` anew, over the copy before the last one, and return where it lies.

    ``build(path)`` must overwrite what is at ``path``, and return the path of the
    table, which may lie below it.
    """
    use_utc(spark)
    where = pointer(spark, base_dir, name, sources, options)
    newest = session_table(spark, base_dir, name, "newest")
    place = PLACES[files.text_of(spark, newest) == PLACES[0]]
    folder = session_table(spark, base_dir, name, place)
    files.touch(spark, folder + ".owner")  # from here on, no pointer may lead to the old copy
    path = build(folder)
    files.touch(spark, folder + ".owner", where)
    remember(spark, where, path)
    files.touch(spark, newest, place)
    return path


def stored(spark: SparkSession, base_dir: str, name: str, build, sources=SAMPLE_SOURCES, options: str = "") -> DataFrame:
    """Read table ``name``, writing it with ``build`` when its sources or options are new.

    ``build(path)`` must write the table at ``path`` or below it and return where.
    """
    use_utc(spark)
    where = pointer(spark, base_dir, name, sources, options)
    path = recall(spark, where)
    if path is None:
        path = build(new_version(spark, base_dir, name))
        remember(spark, where, path)
    return read_samples(spark, path)


def rebuilt(spark: SparkSession, base_dir: str, name: str, build, sources=SAMPLE_SOURCES, options: str = "") -> DataFrame:
    """Write table ``name`` anew, whatever is stored, and read it."""
    return read_samples(spark, replaced(spark, base_dir, name, build, sources, options))


def with_partition_bounds(
    samples: DataFrame, start=None, end=None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Add partition predicates implied by inclusive instant bounds.

    A sample at instant ``t`` sits in the partition of its local date, so only
    partitions between the local dates of ``start`` and ``end`` can hold it.
    """
    if start is not None:
        samples = samples.where(F.col(PARTITION_COLUMN) >= local_date(F.lit(start), tz))
    if end is not None:
        samples = samples.where(F.col(PARTITION_COLUMN) <= local_date(F.lit(end), tz))
    return samples


def load_outputs(spark: SparkSession, ingest_dir: str, forecast_dir: str | None = None) -> dict[str, DataFrame]:
    """Open the written outputs of an ingest run and, optionally, a training run.

    Returns lazy DataFrames for whatever exists: ``samples``, ``rollup_minute``,
    ``rollup_hour``, ``summary_report``, ``ingest_failures``, and from the
    training run ``report``, ``leaderboard`` and ``forecast``. The forecast is
    only opened when its report exists too, so a half-written training run is
    not served.
    """
    from gaugeflow.plans.forecast import read_report
    from gaugeflow.plans.ingest import read_summary

    out: dict[str, DataFrame] = {}
    samples_path = os.path.join(ingest_dir, "samples")
    if files.exists(spark, samples_path):
        out["samples"] = read_samples(spark, samples_path)
    for name in ("rollup_minute", "rollup_hour", "ingest_failures"):
        path = os.path.join(ingest_dir, name)
        if files.exists(spark, path):
            out[name] = spark.read.parquet(path)
    summary = os.path.join(ingest_dir, "summary_report")
    if files.exists(spark, summary):
        out["summary_report"] = read_summary(spark, summary)
    if forecast_dir is not None and files.exists(spark, os.path.join(forecast_dir, "report")):
        out["report"] = read_report(spark, os.path.join(forecast_dir, "report"))
        for name in ("leaderboard", "forecast"):
            path = os.path.join(forecast_dir, name)
            if files.exists(spark, path):
                out[name] = spark.read.parquet(path)
    return out
