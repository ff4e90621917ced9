"""The forecast with a held-out band against NumPy, and alerts that late readings withdraw."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from gaugeflow.functions.calendar import MODEL_FEATURES
from gaugeflow.operators import forecast_checks, training
from gaugeflow.plans import merge
from gaugeflow.sources.tables import DATAPOINTS, STORED_FORECASTS
from gaugeflow.streaming import samples as streams

T0 = dt.datetime(2026, 1, 5)
HOUR = dt.timedelta(hours=1)


def _features(at, lag):
    """The eleven model features of one hour, UTC-5."""
    local = at - 5 * HOUR
    h, d = local.hour, local.weekday()
    weekend = float(d >= 5)
    hs, hc = math.sin(2 * math.pi * h / 24), math.cos(2 * math.pi * h / 24)
    ds, dc = math.sin(2 * math.pi * d / 7), math.cos(2 * math.pi * d / 7)
    values = {
        "hour": h, "day_of_week": d, "is_weekend": weekend, "hour_sin": hs, "hour_cos": hc, "dow_sin": ds,
        "dow_cos": dc, "hour_sin_x_weekend": hs * weekend, "hour_cos_x_weekend": hc * weekend,
        "is_edge_hour": float(h <= 7 or h >= 22), "net_flow_lag_24h": lag,
    }
    return [values[name] for name in MODEL_FEATURES]


def _ridge(rows):
    x, y = np.array([_features(t, lag) for t, lag, _ in rows]), np.array([v for *_, v in rows])
    b = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(x.shape[1]), (x - x.mean(0)).T @ (y - y.mean()))
    return lambda t, lag: y.mean() + (np.array(_features(t, lag)) - x.mean(0)) @ b


def test_heldout_band_with_missing_hours(spark):
    rng = np.random.default_rng(3)
    series = {}
    for metric, n in (("holes", 260), ("full", 150), ("short", 60)):
        kept = [i for i in range(n) if metric != "holes" or rng.random() > 0.15]
        series[metric] = {T0 + i * HOUR: float(np.sin(i / 4) * 20 + rng.normal()) for i in kept}
    rows = [(m, t, v, None) for m, seen in series.items() for t, v in seen.items()]
    schema = "metric string, timestamp timestamp, net_flow double, net_flow_lag_24h double"
    hourly = training.with_flow_a_day_before(spark.createDataFrame(rows, schema)).checkpoint()
    folds = training.walk_forward_folds(hourly)
    spread = training.heldout_spread(training.ridge_backtest(hourly, folds))
    forecast = training.forecast_recursive_ridge(hourly, folds, training.ridge_final(hourly, folds), spread)
    got = {(r.metric, r.timestamp): r for r in forecast.collect()}
    bands = {r.metric: r.heldout_std for r in spread.collect()}

    assert set(bands) == {"holes", "full"} and len(got) == 96
    for metric in bands:
        seen = series[metric]
        lagged = [(t, seen[t - 24 * HOUR], v) for t, v in sorted(seen.items()) if t - 24 * HOUR in seen]
        n, errors = len(lagged), []
        for fold in range(3):
            start = n - 18 * (fold + 1)
            if start < 72:
                break
            model = _ridge(lagged[:start])
            errors += [v - model(t, lag) for t, lag, v in lagged[start : start + 18]]
        assert bands[metric] == pytest.approx(round(float(np.std(errors)), 3), abs=1e-9)
        model, known = _ridge(lagged), dict(seen)
        for step in range(1, 49):
            t = max(seen) + step * HOUR
            known[t] = model(t, known.get(t - 24 * HOUR, np.mean(list(seen.values()))))
            row = got[metric, t]
            assert row.pred_net_flow == pytest.approx(known[t], rel=1e-7, abs=1e-9)
            assert row.pred_net_flow_high - row.pred_net_flow == pytest.approx(1.96 * bands[metric])


def test_current_forecast_of_an_hour(spark):
    nan = float("nan")
    rows = [
        (1, "a", T0, T0 + HOUR, 1.0, 0.0, 2.0),
        (2, "a", T0 + HOUR / 2, T0 + HOUR, 2.0, 0.0, 3.0),
        (3, "a", T0 + HOUR / 2, T0 + HOUR, 3.0, 0.0, 4.0),
        (3, "a", T0 + HOUR / 2, T0 + HOUR, 3.0, 0.0, 4.0),
        (4, "a", T0 + HOUR * 0.9, T0 + HOUR, nan, 0.0, 4.0),
        (5, "a", T0 + HOUR * 0.9, T0 + HOUR, 5.0, None, 4.0),
        (6, "a", T0 + HOUR, T0 + HOUR, 6.0, 0.0, 9.0),
    ]
    chosen = forecast_checks.current_forecasts(spark.createDataFrame(rows, STORED_FORECASTS)).collect()
    assert [tuple(r)[2:] for r in chosen] == [(3.0, 0.0, 4.0)]


def test_late_readings_withdraw_alerts(spark, tmp_path):
    landing, table, alerts, checkpoint = (str(tmp_path / name) for name in ("landing", "samples", "alerts", "checkpoint"))
    epoch = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    forecast = [(i, "a", T0 - HOUR, T0 + i * HOUR, 0.0, -0.5, 0.5) for i in range(3)]
    current = forecast_checks.current_forecasts(spark.createDataFrame(forecast, STORED_FORECASTS))

    def land(first_id, readings):
        rows = [(first_id + i, "a", (epoch + s) * 1000, v, T0, "c") for i, (s, v) in enumerate(readings)]
        spark.createDataFrame(rows, DATAPOINTS).coalesce(1).write.mode("append").parquet(landing)
        streams.datapoint_sample_stream(
            spark, streams.read_datapoint_stream(spark, landing), table, checkpoint, None,
            hooks=[streams.forecast_alert_hook(table, alerts, current)],
        ).awaitTermination()
        return {
            (int((r.target_hour - T0).total_seconds()) // 3600, r.direction): r.excess
            for r in streams.read_forecast_alerts(spark, alerts).collect()
        }

    # One step of +10 a second in the first hour, one of exactly the upper bound in the second.
    assert land(0, [(0, 0.0), (10, 100.0), (3600, 0.0), (3610, 5.0)]) == {(0, "above"): 9.5}
    # Late readings bring the first hour back into its band; the third falls below it.
    assert land(10, [(20, 0.0), (7200, 100.0), (7210, 0.0)]) == {(2, "below"): 9.5}
    assert merge.read_table(spark, table).count() == 7
    assert os.path.exists(alerts)
