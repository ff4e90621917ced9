"""Streaming ingest ends equal to the batch table, across restarts, late and replayed files."""

from __future__ import annotations

import datetime as dt

from gaugeflow.operators import samples
from gaugeflow.plans import merge
from gaugeflow.sources.tables import DATAPOINTS
from gaugeflow.streaming import samples as streams

T0 = 1_772_366_400_000  # 2026-03-01 12:00 UTC in epoch milliseconds


def _batch(spark, rows):
    # Made-up deliveries for the test: (point id, metric, seconds after T0, value, arrival hour).
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(p, m, T0 + s * 1000, float(v), base + dt.timedelta(hours=h), "c") for p, m, s, v, h in rows]
    return spark.createDataFrame(data, DATAPOINTS)


def test_stream_restart_late_and_replayed_files(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "samples"), str(tmp_path / "ckpt")
    first = [(1, "m", 0, 10, 0), (2, "m", 10, 12, 0), (3, "m", 30, 15, 0), (4, "n", 0, 1, 0)]
    late = [(5, "m", 20, 20, 5), (6, "m", 10, 99, 6), (7, "n", 86_400, 3, 6)]
    second = [(8, "m", 40, 14, 7)]
    gs = spark.createDataFrame([("m", 10), ("n", 10)], "metric string, expected_interval_s int")
    intervals = samples.series_intervals(gs.selectExpr("metric", "expected_interval_s"))

    def run():
        q = streams.datapoint_sample_stream(
            spark, streams.read_datapoint_stream(spark, landing), table, ckpt, intervals
        )
        q.awaitTermination()

    _batch(spark, first).coalesce(1).write.mode("append").parquet(landing)
    run()
    _batch(spark, late).coalesce(1).write.mode("append").parquet(landing)
    _batch(spark, first).coalesce(1).write.mode("append").parquet(landing)  # a replayed delivery
    run()
    _batch(spark, second).coalesce(1).write.mode("append").parquet(landing)
    run()

    everything = _batch(spark, first + late + first + second)
    expected = sorted(tuple(r) for r in samples.datapoint_samples(everything, gs).collect())
    got = sorted(tuple(r) for r in merge.read_table(spark, table).collect())
    assert got == expected
    by_key = {(r[0], r[1]): r for r in got}
    late_row = by_key[("m", dt.datetime(2026, 3, 1, 12, 0, 20))]
    after = by_key[("m", dt.datetime(2026, 3, 1, 12, 0, 30))]
    assert late_row[2] == 20.0 and after[3] == -5.0 and after[4] == 10.0
    assert by_key[("m", dt.datetime(2026, 3, 1, 12, 0, 10))][2] == 12.0


def test_coverage_hook_matches_batch_report(spark, tmp_path):
    from gaugeflow.operators.quality import daily_coverage

    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "samples"), str(tmp_path / "ckpt")
    coverage = str(tmp_path / "coverage")
    rows = [(1, "m", 0, 1, 0), (2, "m", 10, 2, 0), (3, "m", 86_400, 3, 0), (4, "n", 5, 1, 0)]
    late = [(5, "m", 5, 9, 3), (6, "m", 86_410, 4, 3)]
    gs = spark.createDataFrame([("m", 10)], "metric string, expected_interval_s int")
    intervals = samples.series_intervals(gs)

    def run():
        streams.datapoint_sample_stream(
            spark,
            streams.read_datapoint_stream(spark, landing),
            table,
            ckpt,
            intervals,
            hooks=[streams.daily_coverage_hook(table, coverage, intervals)],
        ).awaitTermination()

    _batch(spark, rows).coalesce(1).write.mode("append").parquet(landing)
    run()
    _batch(spark, late).coalesce(1).write.mode("append").parquet(landing)
    run()
    expected = daily_coverage(samples.datapoint_samples(_batch(spark, rows + late), gs), intervals)
    got = spark.read.parquet(coverage).drop("local_date").select(*expected.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
