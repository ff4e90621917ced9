"""Stored tables follow their source, and questions about dates read only those dates."""

from __future__ import annotations

import os
import shutil

import pytest

from gaugeflow import jobs
from gaugeflow.plans import store


def test_new_rows_reach_derived_tables(spark, sf_tiny, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    for name in ("gauge_series", "outlier_windows"):
        shutil.copy(f"{sf_tiny}/{name}.parquet", f"{folder}/{name}.parquet")
    feed = spark.read.parquet(f"{sf_tiny}/datapoints.parquet")
    feed.where("received_at < '2026-02-01'").write.parquet(f"{folder}/datapoints.parquet")
    first = jobs.hourly_pattern(spark, folder).collect()
    known = store.pointer(spark, folder, jobs.SAMPLES)
    assert store.recall(spark, known) is not None
    jobs.hourly_pattern(spark, folder)
    assert len([n for n in store.files.names(spark, os.path.dirname(known)) if n.startswith("v-")]) == 1

    feed.where("received_at >= '2026-02-01'").write.mode("append").parquet(f"{folder}/datapoints.parquet")
    second = sorted(map(str, jobs.hourly_pattern(spark, folder).collect()))
    assert second == sorted(map(str, jobs.hourly_pattern(spark, sf_tiny).collect())) != sorted(map(str, first))


def test_reruns_replace_tables(spark, tmp_path):
    """Two places take turns; a pointer to a place that another table took leads nowhere."""
    folder, rows = str(tmp_path), lambda n: spark.range(n)

    def written(n, options=""):
        def build(path):
            rows(n).write.mode("overwrite").parquet(f"{path}/rows")
            return f"{path}/rows"

        return store.replaced(spark, folder, "numbers", build, (), options)

    paths = [written(n) for n in (1, 2, 3)]
    assert paths[0] == paths[2] != paths[1]
    known = store.pointer(spark, folder, "numbers", ())
    assert spark.read.parquet(store.recall(spark, known)).count() == 3

    def stopped(path):
        rows(9).write.mode("overwrite").parquet(f"{path}/rows")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.replaced(spark, folder, "numbers", stopped, ())
    assert spark.read.parquet(store.recall(spark, known)).count() == 3

    written(4, "other options")
    assert spark.read.parquet(store.recall(spark, known)).count() == 3
    written(5, "other options")
    assert store.recall(spark, known) is None
    assert len([n for n in store.files.names(spark, os.path.dirname(known)) if n in ("a", "b") or n.startswith("v-")]) == 2


@pytest.mark.parametrize(
    "query",
    [
        lambda s, d: jobs.date_stats(s, d),
        lambda s, d: jobs.date_range_stats(s, d),
        lambda s, d: jobs.calendar_slice(s, d, date_from="2026-02-01", date_to="2026-02-03"),
        lambda s, d: jobs.compare_periods(s, d, "lunes", "2026-02-10"),
    ],
    ids=["date_stats", "date_range_stats", "calendar_slice", "compare_periods"],
)
def test_date_questions_prune_partitions(spark, sf_tiny, query):
    plan = query(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "local_date" in filters
