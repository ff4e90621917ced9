"""Incremental merges must equal a full rebuild, whatever the cutoff."""

import datetime as dt

import pytest

from gaugeflow import jobs
from gaugeflow.operators import samples
from gaugeflow.plans import merge

from oracle import assert_same, duck


@pytest.mark.parametrize("cutoff", ["2026-02-01T00:00:00", "2026-01-20T12:00:00"])
def test_late_merge_equals_rebuild(spark, sf_small, cutoff):
    merged = jobs.samples_late_merge(spark, sf_small, cutoff=cutoff)
    assert_same(merged, duck(sf_small, samples.DATAPOINT_SAMPLES_SQL), ["metric", "timestamp"])


def test_late_merge_on_odd_rows(spark, odd_dir):
    merged = jobs.samples_late_merge(spark, odd_dir)
    assert_same(merged, duck(odd_dir, samples.DATAPOINT_SAMPLES_SQL), ["metric", "timestamp"])


@pytest.mark.parametrize("cutoff", ["2026-02-01T00:00:00", "2026-02-17T00:00:00"])
def test_export_merge_equals_rebuild(spark, sf_small, cutoff):
    merged = jobs.export_incremental_merge(spark, sf_small, cutoff=cutoff)
    full = jobs.export_samples(spark, sf_small).toPandas()
    assert_same(merged, full, ["metric", "timestamp"])


def test_one_late_reading_rewrites_one_bucket(spark, tmp_path):
    """Forty series over three days (made up for the test); a late reading of one of them leaves the other buckets' files."""
    schema = "metric string, timestamp timestamp, value double, received_at timestamp, point_id long"
    rows = [
        (f"m{m}", dt.datetime(2026, 3, day, 12, 0, second), float(m + second), dt.datetime(2026, 3, day, 13), 100 * m + second)
        for m in range(40)
        for day in (2, 3, 4)
        for second in (0, 20)
    ]
    late = [("m7", dt.datetime(2026, 3, 3, 12, 0, 10), 50.0, dt.datetime(2026, 3, 5), 9000)]
    table = str(tmp_path / "samples")
    merge.merge_readings(spark, spark.createDataFrame(rows, schema), table, samples.DATAPOINT_ORDER, None, buckets=4)
    files = lambda: {str(f.relative_to(table)) for f in (tmp_path / "samples").rglob("*.parquet")}
    before = files()
    assert len({f.rsplit("/", 1)[0] for f in before}) == 3 * 4

    # The number of buckets stays that of the table.
    touched = merge.merge_readings(spark, spark.createDataFrame(late, schema), table, samples.DATAPOINT_ORDER, None, buckets=9)
    assert touched == [dt.date(2026, 3, 3), dt.date(2026, 3, 4)]
    changed = {f.rsplit("/", 1)[0] for f in before ^ files()}
    assert len(changed) == 2 and len({f.split("/")[1] for f in changed}) == 1
    full = samples.derive_samples(spark.createDataFrame(rows + late, schema), samples.DATAPOINT_ORDER)
    assert sorted(map(tuple, merge.read_table(spark, table).collect())) == sorted(map(tuple, full.collect()))


def test_changed_keys_compare_readings_without_sorting_out_the_best(spark, tmp_path, capsys):
    """Of two copies and a late repeat (made up for the test), only what precedes the stored reading changes a key."""
    schema = "metric string, timestamp timestamp, value double, received_at timestamp, point_id long"
    at = [dt.datetime(2026, 3, 2, 12, 0, second) for second in (0, 10, 20)]
    stored = [("m", at[0], 1.0, at[1], 5), ("m", at[1], 2.0, at[2], 6)]
    batch = [("m", at[0], 1.0, at[1], 5), ("m", at[0], 9.0, at[2], 4), ("m", at[1], 3.0, at[1], 7), ("m", at[2], 4.0, at[2], 8)]
    table = str(tmp_path / "samples")
    merge.merge_readings(spark, spark.createDataFrame(stored, schema), table, samples.DATAPOINT_ORDER, None, buckets=1)
    readings = spark.createDataFrame(batch, schema).selectExpr("*", "DATE'2026-03-02' AS local_date", "0 AS series_bucket")
    changed = merge.changed_keys(spark, readings, table, samples.DATAPOINT_ORDER)
    assert {r.timestamp for r in changed.collect()} == set(at[1:])
    changed.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_rebuilding_partitions_shuffles_and_sorts_once(spark, tmp_path, capsys):
    """A late reading and a repeat (made up for the test) join the stored rows without a second pass over them."""
    schema = "metric string, timestamp timestamp, value double, received_at timestamp, point_id long"
    at = [dt.datetime(2026, 3, day, 12, 0, second) for day in (2, 3) for second in (0, 10, 20)]
    stored = [("m", at[0], 1.0, at[5], 1), ("m", at[2], 2.0, at[5], 2), ("m", at[3], 3.0, at[5], 3)]
    batch = [("m", at[1], 5.0, at[5], 4), ("m", at[2], 7.0, at[4], 5)]
    table = str(tmp_path / "samples")
    merge.merge_readings(spark, spark.createDataFrame(stored, schema), table, samples.DATAPOINT_ORDER, None, buckets=1)
    readings = spark.createDataFrame(batch, schema).selectExpr("*", "DATE'2026-03-02' AS local_date", "0 AS series_bucket")
    rebuilt = merge._rebuilt_partitions(spark, readings, table, samples.DATAPOINT_ORDER, None, 1)
    rebuilt.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Join"), plan.count("Aggregate")) == (1, 1, 0, 0)
    full = samples.derive_samples(spark.createDataFrame(stored + batch, schema), samples.DATAPOINT_ORDER)
    assert sorted(map(tuple, rebuilt.select(*samples.SAMPLE_COLUMNS).collect())) == sorted(map(tuple, full.collect()))
