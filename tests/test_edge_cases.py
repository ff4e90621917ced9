"""Hand-built edge cases for the rules that are easy to get subtly wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.calendar import weekday_number, with_local_calendar
from gaugeflow.operators import anomalies, peaks, periods, rollups, samples, training
from gaugeflow.sources.tables import DATAPOINTS, OUTLIER_WINDOWS

T0 = dt.datetime(2026, 3, 1, 11, 0, 0)


def readings(spark, rows):
    """Push-feed rows ``(metric, seconds after T0, value)``, one delivery each."""
    data = [
        (i, m, int((T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000), float(v),
         T0 + dt.timedelta(days=1), "c1")
        for i, (m, s, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, DATAPOINTS)


def test_interleaved_metrics_never_share_a_delta(spark):
    df = readings(spark, [("a", 0, 1), ("b", 5, 100), ("a", 10, 3), ("b", 15, 90)])
    out = {(r.metric, r.value): r.delta for r in samples.datapoint_samples(df, None).collect()}
    assert out == {("a", 1.0): None, ("a", 3.0): 2.0, ("b", 100.0): None, ("b", 90.0): -10.0}


def test_redelivery_conflict_and_bad_rows(spark):
    received = T0 + dt.timedelta(days=1)
    ms = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [
        (1, "m", ms, 10.0, received, "c"),
        (1, "m", ms, 10.0, received, "c"),
        (2, "m", ms, 99.0, received + dt.timedelta(hours=1), "c"),
        (3, "m", None, 5.0, received, "c"),
        (4, "m", ms + 10_000, float("nan"), received, "c"),
        (5, "m", ms + 10_000, 12.0, received + dt.timedelta(hours=2), "c"),
    ]
    df = spark.createDataFrame(rows, DATAPOINTS)
    kept = samples.datapoint_samples(df, None).orderBy("timestamp").collect()
    assert [(r.value, r.delta) for r in kept] == [(10.0, None), (12.0, 2.0)]
    from gaugeflow.operators.quality import datapoint_quarantine

    reasons = sorted((r.point_id, r.reason) for r in datapoint_quarantine(df).collect())
    assert reasons == [(1, "duplicate"), (2, "conflict"), (3, "no_timestamp"), (4, "no_value")]
    assert datapoint_quarantine(df).count() == df.count() - len(kept)


def test_gap_limit_is_inclusive_and_per_metric_interval(spark):
    gs = spark.createDataFrame([("slow", 60)], "metric string, expected_interval_s int")
    df = readings(spark, [("fast", 0, 1), ("fast", 20, 2), ("fast", 41, 3), ("slow", 0, 1), ("slow", 120, 2)])
    out = {(r.metric, r.value): r.rate_per_sec for r in samples.datapoint_samples(df, gs.withColumn("series_id", F.lit(1))).collect()}
    assert out[("fast", 2.0)] == pytest.approx(0.05)
    assert out[("fast", 3.0)] is None
    assert out[("slow", 2.0)] == pytest.approx(1 / 120)


def test_local_date_boundary(spark):
    df = spark.createDataFrame(
        [("m", dt.datetime(2026, 3, 1, 4, 59, 59)), ("m", dt.datetime(2026, 3, 1, 5, 0, 0))],
        "metric string, timestamp timestamp",
    )
    dates = [r.date for r in with_local_calendar(df).orderBy("timestamp").collect()]
    assert dates == [dt.date(2026, 2, 28), dt.date(2026, 3, 1)]


def test_weekday_names():
    assert weekday_number("miercoles") == weekday_number("Miércoles") == weekday_number(" WEDNESDAY ") == 2
    assert weekday_number("Sábado") == 5 and weekday_number("sunday") == 6
    with pytest.raises(ValueError):
        weekday_number("funday")


def _flow(spark, rows):
    df = spark.createDataFrame(rows, "metric string, timestamp timestamp, value double, net_flow double")
    return with_local_calendar(df)


def test_peak_window_bound_is_inclusive(spark):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [
        ("near", base, 1.0, 5.0),
        ("near", base + dt.timedelta(seconds=300), 1.0, -5.0),
        ("far", base, 1.0, 5.0),
        ("far", base + dt.timedelta(seconds=301), 1.0, -5.0),
    ]
    flags = {(r.metric, r.side): r.is_suspicious for r in peaks.top_peaks(_flow(spark, rows), top_n=1).collect()}
    assert flags == {("near", "growth"): True, ("near", "attrition"): True, ("far", "growth"): False,
                     ("far", "attrition"): False}
    near = peaks.suspicious_peaks(_flow(spark, rows), top_n=1).collect()
    assert sorted(r.seconds_apart for r in near) == [300.0, 300.0]


def test_zero_mad_gives_no_score(spark):
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [("m", base + dt.timedelta(seconds=10 * i), 1.0, 0.0) for i in range(10)]
    rows.append(("m", base + dt.timedelta(seconds=200), 1.0, 50.0))
    scored = anomalies.robust_zscore(_flow(spark, rows), threshold=1).collect()
    assert all(r.z_robust is None and not r.is_anomaly for r in scored)
    assert {r.direction for r in scored} == {"attrition_spike"}


def test_same_period_on_both_sides_goes_to_b(spark):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [("m", base, 3.0, 1.5), ("m", base + dt.timedelta(seconds=10), 4.0, -0.5)]
    r = periods.compare_periods(_flow(spark, rows), "lunes", "2026-03-02").collect()[0]
    assert (r.higher_mean, r.higher_peak) == ("B", "B")
    assert r.a_net_flow_mean == r.b_net_flow_mean == 0.5


def test_stride_keeps_expected_counts(spark):
    spine = spark.range(6000).select(
        F.lit("m").alias("metric"),
        (F.lit(T0) + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("timestamp"),
        F.lit(1.0).alias("value"),
        F.lit(0.0).alias("net_flow"),
    )
    for n, kept in [(3000, 3000), (3001, 1501), (6000, 2000)]:
        part = spine.orderBy("timestamp").limit(n)
        assert rollups.stride_downsample(part, "minute").count() == kept


def test_rollup_is_dense_and_not_filled(spark):
    df = readings(spark, [("m", 0, 100), ("m", 10, 120), ("m", 190, 400), ("m", 200, 370)])
    s = samples.datapoint_samples(df, None)
    out = {r.timestamp: (r.value, r.net_flow) for r in rollups.rollup(s, "minute").collect()}
    assert len(out) == 4
    assert out[T0] == (120.0, 2.0)
    assert out[T0 + dt.timedelta(minutes=1)] == (None, None)
    assert out[T0 + dt.timedelta(minutes=3)] == (370.0, -3.0)


def _hourly(spark, n_rows):
    start = dt.datetime(2026, 1, 1)
    rows = [("m", start + dt.timedelta(hours=i), float(i % 24)) for i in range(n_rows)]
    df = spark.createDataFrame(rows, "metric string, timestamp timestamp, net_flow double")
    return training.hourly_training_set(df, None)


@pytest.mark.parametrize("n_rows,expected", [(113, 0), (114, 1), (132, 2), (150, 3)])
def test_fold_counts(spark, n_rows, expected):
    folds = training.walk_forward_folds(_hourly(spark, n_rows))
    assert folds.select("fold").distinct().count() == expected
    if expected:
        counts = {r.fold: r.n for r in folds.where("role = 'test'").groupBy("fold").agg(F.count("*").alias("n")).collect()}
        assert set(counts.values()) == {18}
        first = folds.where("fold = 0 and role = 'train'").agg(F.max("timestamp")).first()[0]
        test_start = folds.where("fold = 0 and role = 'test'").agg(F.min("timestamp")).first()[0]
        assert first < test_start


def test_exclusion_window_removes_two_hours(spark):
    flow = spark.createDataFrame(
        [("m", dt.datetime(2026, 2, 10, 1, 0) + dt.timedelta(minutes=30 * i), 1.0) for i in range(8)],
        "metric string, timestamp timestamp, net_flow double",
    )
    windows = spark.createDataFrame(
        [
            (1, "m", dt.datetime(2026, 2, 10, 1, 0), dt.datetime(2026, 2, 10, 2, 0), "replay", T0),
            (1, "m", dt.datetime(2026, 2, 10, 1, 0), dt.datetime(2026, 2, 10, 2, 0), "replay", T0),
            (2, "m", dt.datetime(2026, 2, 10, 4, 0), dt.datetime(2026, 2, 10, 3, 0), "inverted", T0),
        ],
        OUTLIER_WINDOWS,
    )
    removed = training.exclude_intervals(training.hourly_flow(flow), windows).collect()
    assert sorted(r.timestamp.hour for r in removed) == [1, 2]
    assert {r.n_excluded for r in removed} == {2}
    assert training.hourly_training_set(flow, windows).count() == 2


def test_identical_days_give_zero_baseline_error(spark):
    start = dt.datetime(2026, 1, 1, 5)  # local midnight (UTC-5)
    rows = [
        ("m", start + dt.timedelta(days=d, hours=h), float(h))
        for d in range(11)
        for h in range(24)
        if not 1 <= h <= 5
    ]
    flow = spark.createDataFrame(rows, "metric string, timestamp timestamp, net_flow double")
    hourly = training.hourly_training_set(flow, None)
    folds = training.walk_forward_folds(hourly)
    fit = training.baseline_fit(hourly, folds)
    scores = training.fold_metrics(training.baseline_predict(hourly, folds, fit)).collect()
    assert scores and all(r.mae == 0.0 for r in scores)
    ridge = training.fold_metrics(training.ridge_backtest(hourly, folds).select("metric", "fold", "timestamp", "actual", "predicted", "error"))
    board = training.leaderboard(
        spark.createDataFrame(
            [(r.metric, "baseline", r.fold, r.mae, r.rmse, r.r2) for r in scores]
            + [(r.metric, "ridge", r.fold, r.mae, r.rmse, r.r2) for r in ridge.collect()],
            "metric string, model string, fold int, mae double, rmse double, r2 double",
        )
    ).collect()
    assert {r.model: r.skill_vs_baseline for r in board} == {"baseline": None, "ridge": None}
    band = training.baseline_residual_spread(hourly, folds, fit)
    fc = training.forecast_baseline(hourly, folds, fit, band).collect()
    missing = [r.pred_net_flow for r in fc if 1 <= (r.timestamp.hour - 5) % 24 <= 5]
    assert missing and all(v == 0.0 for v in missing)
