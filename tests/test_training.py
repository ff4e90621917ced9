import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow import jobs
from gaugeflow.functions.calendar import MODEL_FEATURES
from gaugeflow.operators import training

from oracle import assert_same, duck

CASES = [
    ("hourly_training_set", training.HOURLY_TRAINING_SET_SQL, ["metric", "timestamp"]),
    ("exclude_intervals", training.EXCLUDE_INTERVALS_SQL, ["metric", "timestamp"]),
    ("calendar_features", training.CALENDAR_FEATURES_SQL, ["metric", "timestamp"]),
    ("walk_forward_folds", training.WALK_FORWARD_FOLDS_SQL, ["metric", "fold", "timestamp"]),
    ("baseline_fit", training.BASELINE_FIT_SQL, ["metric", "fold", "hour"]),
    ("baseline_predict", training.BASELINE_PREDICT_SQL, ["metric", "fold", "timestamp"]),
    ("fold_metrics_baseline", training.FOLD_METRICS_BASELINE_SQL, ["metric", "fold"]),
    ("residual_spread", training.RESIDUAL_SPREAD_SQL, ["metric"]),
    ("forecast_baseline", training.FORECAST_BASELINE_SQL, ["metric", "timestamp"]),
    ("forecast_horizon", training.FORECAST_HORIZON_SQL, ["metric", "timestamp"]),
    ("baseline_feature_importance", training.BASELINE_FEATURE_IMPORTANCE_SQL, ["metric", "hour"]),
    ("top_features", training.TOP_FEATURES_SQL, ["metric", "rank"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_training_step_matches_duckdb_sql(spark, sf_small, name, sql, keys):
    assert_same(getattr(jobs, name)(spark, sf_small), duck(sf_small, sql), keys)


def _closed_form(x: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    design = np.hstack([np.ones((len(x), 1)), x])
    penalty = alpha * np.eye(design.shape[1])
    penalty[0, 0] = 0.0
    beta = np.linalg.solve(design.T @ design + penalty, design.T @ y)
    return beta[0], beta[1:]


def test_ridge_matches_closed_form(spark, sf_small):
    feats = jobs.calendar_features(spark, sf_small)
    hourly = jobs.hourly_training_set(spark, sf_small)
    folds = jobs.walk_forward_folds(spark, sf_small)
    rows = folds.join(feats, ["metric", "timestamp"]).join(
        hourly.select("metric", "timestamp", "net_flow"), ["metric", "timestamp"]
    ).toPandas()
    got = jobs.ridge_backtest(spark, sf_small).toPandas()
    assert len(got) > 0
    for (metric, fold), part in rows.groupby(["metric", "fold"]):
        part = part.sort_values("timestamp")
        train, test = part[part.role == "train"], part[part.role == "test"]
        c, b = _closed_form(train[MODEL_FEATURES].to_numpy(float), train["net_flow"].to_numpy(float))
        expected = c + test[MODEL_FEATURES].to_numpy(float) @ b
        mine = got[(got.metric == metric) & (got.fold == fold)].sort_values("timestamp")
        np.testing.assert_allclose(mine["predicted"].to_numpy(), expected, rtol=1e-6, atol=1e-9)


def test_ridge_importances_sum_to_one(spark, sf_small):
    imp = jobs.ridge_feature_importance(spark, sf_small)
    sums = imp.groupBy("metric").agg(F.sum("importance").alias("s"), F.count("*").alias("n")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 and r.n == 11 for r in sums)


def test_leaderboard_picks_lowest_mae(spark, sf_small):
    board = jobs.exact_leaderboard(spark, sf_small).collect()
    by_metric = {}
    for r in board:
        by_metric.setdefault(r.metric, []).append(r)
    for rows in by_metric.values():
        winners = [r for r in rows if r.is_winner]
        assert len(winners) == 1
        assert winners[0].mae == min(r.mae for r in rows)
        assert all(r.skill_vs_baseline is None for r in rows if r.model == "baseline")
