"""A merge that stops anywhere and is replayed must end like an undisturbed one. The readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.samples import DATAPOINT_ORDER, derive_samples
from gaugeflow.plans import merge

# Metric, instant (UTC, across the local midnight at 05:00), value. One tuple per batch.
BATCHES = [
    [("m", "04:59:40", 10.0), ("m", "05:00:10", 20.0)],
    [("m", "04:59:50", 13.0)],
    [("m", "05:00:20", 25.0)],
]


class Stopped(Exception):
    pass


def _readings(spark, numbers):
    rows = [
        (metric, dt.datetime.fromisoformat(f"2026-03-02T{at}"), value, dt.datetime(2026, 3, 3, n), n)
        for n in numbers
        for metric, at, value in BATCHES[n]
    ]
    return spark.createDataFrame(rows, "metric string, timestamp timestamp, value double, received_at timestamp, point_id long")


def _stop_before_index(monkeypatch):
    def stop(*_):
        raise Stopped

    monkeypatch.setattr(merge, "_write_index", stop)


def _stop_between_partitions(monkeypatch):
    write = merge._write_partitions

    def first_date_only(rows, path):
        if path.endswith("/rows"):
            return write(rows, path)
        write(rows.where(F.col("local_date") == "2026-03-01"), path)
        raise Stopped

    monkeypatch.setattr(merge, "_write_partitions", first_date_only)


def _stop_before_ready(monkeypatch):
    def stop(*_):
        raise Stopped

    monkeypatch.setattr(merge.files, "touch", stop)


@pytest.mark.parametrize("interrupt", [_stop_before_index, _stop_between_partitions, _stop_before_ready])
@pytest.mark.parametrize("stopped", [0, 1])
def test_replayed_batch_gives_the_full_rebuild(spark, tmp_path, interrupt, stopped):
    table = str(tmp_path / "samples")
    for n in range(len(BATCHES)):
        if n == stopped:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
                interrupt(patch)
                merge.merge_readings(spark, _readings(spark, [n]), table, DATAPOINT_ORDER, None)
        merge.merge_readings(spark, _readings(spark, [n]), table, DATAPOINT_ORDER, None)
    full = derive_samples(_readings(spark, range(len(BATCHES))), DATAPOINT_ORDER)
    got = sorted(tuple(r) for r in merge.read_table(spark, table).collect())
    assert got == sorted(tuple(r) for r in full.collect())
    after_midnight = next(r for r in got if r[1] == dt.datetime(2026, 3, 2, 5, 0, 10))
    assert after_midnight[3:5] == (7.0, 20.0)


def test_hooks_run_again_after_a_stop(spark, tmp_path):
    table, seen = str(tmp_path / "samples"), []

    def stopping(spark, touched):
        raise Stopped

    with pytest.raises(Stopped):
        merge.merge_readings(spark, _readings(spark, [0]), table, DATAPOINT_ORDER, None, hooks=[stopping])
    both = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    keep = lambda spark, touched: seen.append(touched)
    assert merge.merge_readings(spark, _readings(spark, [0]), table, DATAPOINT_ORDER, None, hooks=[keep]) == both
    assert merge.merge_readings(spark, _readings(spark, [0]), table, DATAPOINT_ORDER, None, hooks=[keep]) == []
    assert seen == [both]
