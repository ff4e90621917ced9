"""Tables that are replaced together, and sample tables joined from two sources."""

import datetime as dt
import os

import pytest

from gaugeflow import jobs
from gaugeflow.operators import rollups, samples
from gaugeflow.plans import served_set
from gaugeflow.sources.tables import DATAPOINTS, GAUGE_SERIES, OUTLIER_WINDOWS
from oracle import assert_same, duck

T0 = dt.datetime(2026, 1, 5)
NAMES = ["data", "by_minute", "by_hour", "summary", "forecast"]


def _write(df, folder, name, mode="append"):
    df.write.mode(mode).parquet(os.path.join(folder, f"{name}.parquet"))


def _readings(spark, metric, hours, first_id, start=0):
    """A reading every ten minutes; made-up values."""
    rows = [
        (first_id + i, metric, int((T0 - dt.datetime(1970, 1, 1)).total_seconds() + 600 * (start + i)) * 1000,
         float((i * i) % 97), T0 + dt.timedelta(days=30), "c1")
        for i in range(6 * hours)
    ]
    return spark.createDataFrame(rows, DATAPOINTS)


def _listing(root):
    return sorted(
        (os.path.join(path, f), os.path.getmtime(os.path.join(path, f)))
        for path, _, found in os.walk(root) for f in found
    )


def _same_as_built_from_nothing(spark, folder):
    served = jobs.served_tables(spark, folder)
    assert list(served) == NAMES
    expected = {
        "data": jobs.datapoint_samples(spark, folder),
        "by_minute": jobs.rollup_minute(spark, folder),
        "by_hour": jobs.rollup_hour(spark, folder),
        "summary": jobs.metric_summary(spark, folder),
        "forecast": jobs.forecast_baseline(spark, folder),
    }
    for name, table in served.items():
        keys = [c for c in ("metric", "timestamp") if c in table.columns]
        assert_same(table.drop("local_date"), expected[name].toPandas(), keys)


def test_set_follows_its_sources_and_survives_a_stop(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    series = [(1, "long", "Long", None, "stream", 600, T0, None, None), (2, "short", "Short", None, "stream", 600, T0, None, None)]
    _write(spark.createDataFrame(series, GAUGE_SERIES), folder, "gauge_series")
    _write(spark.createDataFrame([], OUTLIER_WINDOWS), folder, "outlier_windows")
    _write(_readings(spark, "long", 24 * 6, 0), folder, "datapoints")
    _write(_readings(spark, "short", 5, 10_000), folder, "datapoints")

    report = {(r.table_name, r.metric): r for r in jobs.refresh_store(spark, folder).collect()}
    assert report["data", "long"].n_rows == 6 * 24 * 6 and report["data", "long"].first_timestamp == T0
    assert report["forecast", "long"].n_rows == 48 and report["summary", "short"].last_timestamp is None
    # Too short for a forecast, but in every other table.
    assert {name for name, metric in report if metric == "short"} == set(NAMES) - {"forecast"}
    _same_as_built_from_nothing(spark, folder)

    root = jobs.store.session_table(spark, folder, "served")
    before = _listing(root)
    jobs.refresh_store(spark, folder).collect()
    assert _listing(root) == before

    # New and late readings; the run stops after three of the five tables.
    _write(_readings(spark, "long", 10, 20_000, start=24 * 6 * 6), folder, "datapoints")
    old = {name: table.toPandas() for name, table in jobs.served_tables(spark, folder).items()}
    summary = rollups.metric_summary

    def stop(rows):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(rollups, "metric_summary", stop)
    with pytest.raises(RuntimeError):
        jobs.refresh_store(spark, folder)
    monkeypatch.setattr(rollups, "metric_summary", summary)
    for name, table in jobs.served_tables(spark, folder).items():
        assert_same(table, old[name], [c for c in ("metric", "timestamp") if c in table.columns])

    jobs.refresh_store(spark, folder).collect()
    _same_as_built_from_nothing(spark, folder)

    # A new outlier window changes the forecast alone, so nothing else is written.
    _write(
        spark.createDataFrame([(1, None, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=5, hours=3), None, T0)], OUTLIER_WINDOWS),
        folder, "outlier_windows",
    )
    data = _listing(os.path.join(root, "data"))
    jobs.refresh_store(spark, folder).collect()
    assert _listing(os.path.join(root, "data")) == data
    _same_as_built_from_nothing(spark, folder)
    assert all(len(os.listdir(os.path.join(root, name))) <= 2 for name in NAMES)


def test_set_of_empty_tables(spark, tmp_path):
    folder = str(tmp_path)
    for name, schema in (("datapoints", DATAPOINTS), ("gauge_series", GAUGE_SERIES), ("outlier_windows", OUTLIER_WINDOWS)):
        _write(spark.createDataFrame([], schema), folder, name)
    assert jobs.served_tables(spark, folder) == {}
    assert jobs.refresh_store(spark, folder).collect() == []
    assert list(jobs.served_tables(spark, folder)) == NAMES


def test_second_writer_of_a_manifest_fails(spark, tmp_path):
    root = str(tmp_path)
    table = lambda _: spark.range(3)
    served_set.refresh_set(spark, root, [served_set.Member("t", "1", table)])

    def overtaken(_):
        served_set.refresh_set(spark, root, [served_set.Member("t", "other", table)])
        return spark.range(5)

    with pytest.raises(FileExistsError):
        served_set.refresh_set(spark, root, [served_set.Member("u", "2", overtaken)])


def test_combined_samples_fill_gaps(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    schema = "metric string, timestamp timestamp, value double"
    feed = spark.createDataFrame([("a", at(0), 1.0), ("a", at(10), 2.0), ("a", at(50), 9.0), ("b", at(0), 5.0), ("b", at(90), 6.0)], schema)
    exported = spark.createDataFrame([("a", at(10), 4.0), ("a", at(30), 5.0), ("c", at(5), 0.0), ("a", at(50), 9.0)], schema)
    got = samples.combined_samples(feed, exported, None).orderBy("metric", "timestamp").collect()
    assert [(r.metric, r.value, r.rate_per_sec, r.source, r.is_conflict) for r in got] == [
        ("a", 1.0, None, "feed", False),
        ("a", 4.0, 0.3, "both", True),
        ("a", 5.0, 0.05, "export", False),
        ("a", 9.0, 0.2, "both", False),
        ("b", 5.0, None, "feed", False),
        ("b", 6.0, None, "feed", False),
        ("c", 0.0, None, "export", False),
    ]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_combined_samples_against_pandas(spark, request, folder):
    tables = request.getfixturevalue(folder)
    columns = ["metric", "timestamp", "value"]
    feed = jobs.datapoint_samples(spark, tables).toPandas()
    exported = jobs.export_samples(spark, tables).toPandas()
    both = feed[columns].merge(exported[columns], "outer", ["metric", "timestamp"], suffixes=("_f", "_e"))
    both["value"] = both.value_e.fillna(both.value_f)
    both["source"] = "both"
    both.loc[both.value_e.isna(), "source"] = "feed"
    both.loc[both.value_f.isna(), "source"] = "export"
    both["is_conflict"] = both.value_e.notna() & both.value_f.notna() & (both.value_e != both.value_f)
    both = both.sort_values(["metric", "timestamp"]).reset_index(drop=True)
    steps = duck(tables, "SELECT metric, max(expected_interval_s) AS i FROM gauge_series GROUP BY metric").set_index("metric").i
    seconds = both.groupby("metric").timestamp.diff().dt.total_seconds()
    delta = both.groupby("metric").value.diff().where(seconds <= 2 * both.metric.map(steps).fillna(10))
    both["delta"], both["delta_seconds"], both["rate_per_sec"] = delta, seconds, delta / seconds
    both["net_flow"] = both.rate_per_sec
    both["net_growth"] = both.rate_per_sec.clip(lower=0).fillna(0)
    both["net_attrition"] = (-both.rate_per_sec).clip(lower=0).fillna(0)
    expected = both[[*samples.SAMPLE_COLUMNS, "source", "is_conflict"]]
    assert_same(jobs.combined_samples(spark, tables), expected, ["metric", "timestamp"])
