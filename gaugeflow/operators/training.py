"""Hourly forecasting of net flow: training set, backtest, baseline and ridge.

The training set has one row per metric and UTC hour holding valid flow, with
known-bad hours removed and the flow 24 *rows* earlier attached as a lag
feature. Candidates are scored walk-forward: fixed 18-row test blocks counted
back from the end, each trained on every earlier row.

Two candidates are exact and scale to any number of metrics:

* the hour-of-day median baseline is a grouped median per (metric, fold, hour);
* ridge regression is solved from per-(metric, fold) sufficient statistics:
  feature means, the centred cross-product matrix and the centred products
  with the target are grouped sums (partial aggregation before the shuffle),
  and the 11 x 11 system of each group is solved on that group's single
  statistics row. No series passes through one task.

Every series gets its own model; metrics are independent groups throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.calendar import (
    DEFAULT_TZ,
    MODEL_FEATURES,
    calendar_feature_columns,
    local_hour,
)
from gaugeflow.functions.numeric import round_even
from gaugeflow.functions.quantiles import grouped_median

LAG_ROWS = 24
MIN_TRAIN = 72
N_FOLDS = 3
TEST_SIZE = 18
HORIZON = 48
BAND_Z = 1.96
RIDGE_ALPHA = 1.0
FINAL_FOLD = -1
MODEL_ORDER = ["baseline", "ridge", "gbt", "forest"]


# ---------------------------------------------------------------------------
# Training set
# ---------------------------------------------------------------------------


def hourly_flow(flow: DataFrame) -> DataFrame:
    """Mean valid net flow per metric and UTC hour; hours without flow are absent."""
    return flow.groupBy("metric", F.date_trunc("hour", "timestamp").alias("timestamp")).agg(
        F.avg("net_flow").alias("net_flow")
    )


def window_hours(windows: DataFrame) -> DataFrame:
    """Hour starts covered by each outlier window: ``window_id, metric, timestamp``.

    A window covers the hour buckets whose start lies in ``[starts_at, ends_at]``.
    Expanding windows into hour keys turns the range match into an equi-join;
    inverted windows cover nothing and repeated windows collapse.
    """
    valid = windows.where(F.col("starts_at") <= F.col("ends_at")).select(
        "window_id", "metric", "starts_at", "ends_at"
    ).distinct()
    first_hour = F.date_trunc("hour", "starts_at")
    first_hour = F.when(first_hour < F.col("starts_at"), first_hour + F.expr("INTERVAL 1 HOUR")).otherwise(
        first_hour
    )
    last_hour = F.date_trunc("hour", "ends_at")
    return valid.where(first_hour <= last_hour).select(
        "window_id",
        "metric",
        F.explode(F.sequence(first_hour, last_hour, F.expr("INTERVAL 1 HOUR"))).alias("timestamp"),
    )


def excluded_hours(hourly: DataFrame, windows: DataFrame) -> DataFrame:
    """Hourly rows matched by an outlier window: ``metric, timestamp, net_flow, window_id``.

    Windows naming a metric match on ``(metric, timestamp)``; windows with a
    null metric match every metric on ``timestamp``. The smallest matching
    window id is reported.
    """
    hours = window_hours(windows)
    specific = hourly.join(hours.where(F.col("metric").isNotNull()), ["metric", "timestamp"])
    everyone = hourly.join(
        hours.where(F.col("metric").isNull()).drop("metric"), ["timestamp"]
    )
    cols = ["metric", "timestamp", "net_flow", "window_id"]
    return (
        specific.select(*cols)
        .unionByName(everyone.select(*cols))
        .groupBy("metric", "timestamp")
        .agg(F.first("net_flow").alias("net_flow"), F.min("window_id").alias("window_id"))
    )


def exclude_intervals(hourly: DataFrame, windows: DataFrame) -> DataFrame:
    """Removed hourly buckets with their window and the count removed per metric."""
    removed = excluded_hours(hourly, windows)
    return removed.withColumn(
        "n_excluded", F.count(F.lit(1)).over(Window.partitionBy("metric"))
    ).select("metric", "timestamp", "net_flow", "window_id", "n_excluded")


def hourly_training_set(flow: DataFrame, windows: DataFrame | None) -> DataFrame:
    """``metric, timestamp, net_flow, net_flow_lag_24h`` with known-bad hours removed."""
    hourly = hourly_flow(flow)
    if windows is not None:
        removed = excluded_hours(hourly, windows).select("metric", "timestamp")
        hourly = hourly.join(removed, ["metric", "timestamp"], "left_anti")
    w = Window.partitionBy("metric").orderBy("timestamp")
    return hourly.withColumn("net_flow_lag_24h", F.lag("net_flow", LAG_ROWS).over(w))


def with_flow_a_day_before(hourly: DataFrame) -> DataFrame:
    """Replace the lag by the flow of exactly 24 hours earlier, null where that hour is missing.

    The lag of :func:`hourly_training_set` counts rows, so after missing hours it
    comes from another time of day.
    """
    earlier = hourly.select(
        "metric", (F.col("timestamp") + F.expr("INTERVAL 24 HOURS")).alias("timestamp"), F.col("net_flow").alias("_lag")
    )
    return hourly.join(earlier, ["metric", "timestamp"], "left").select(
        "metric", "timestamp", "net_flow", F.col("_lag").alias("net_flow_lag_24h")
    )


def calendar_features(hourly: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ten calendar features and the lag of every hourly row, in model order."""
    feats = calendar_feature_columns("timestamp", tz)
    return hourly.select(
        "metric",
        "timestamp",
        *[feats[name].alias(name) for name in MODEL_FEATURES[:-1]],
        "net_flow_lag_24h",
    )


# ---------------------------------------------------------------------------
# Walk-forward folds
# ---------------------------------------------------------------------------


def lagged_positions(hourly: DataFrame) -> DataFrame:
    """Rows with a lag, their 0-based position by time and the metric's count ``n``."""
    lagged = hourly.where(F.col("net_flow_lag_24h").isNotNull())
    w = Window.partitionBy("metric").orderBy("timestamp")
    return lagged.withColumns(
        {
            "pos": F.row_number().over(w) - 1,
            "n": F.count(F.lit(1)).over(Window.partitionBy("metric")),
        }
    )


def walk_forward_folds(
    hourly: DataFrame, min_train: int = MIN_TRAIN, n_folds: int = N_FOLDS, test_size: int = TEST_SIZE
) -> DataFrame:
    """``metric, fold, timestamp, role`` for every made fold.

    Fold ``i`` tests positions ``[n - test_size*(i+1), n - test_size*i)`` and
    trains on all earlier positions. A fold whose training part would be
    shorter than ``min_train`` is not made, nor any later one.
    """
    rows = lagged_positions(hourly).where(F.col("n") >= min_train + test_size)
    folds = rows.select(
        "metric", "timestamp", "pos", "n", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")
    )
    test_start = F.col("n") - F.lit(test_size) * (F.col("fold") + 1)
    test_end = F.col("n") - F.lit(test_size) * F.col("fold")
    role = F.when(F.col("pos") < test_start, "train").when(F.col("pos") < test_end, "test")
    return (
        folds.where(test_start >= min_train)
        .select("metric", F.col("fold").cast("int").alias("fold"), "timestamp", role.alias("role"))
        .where(F.col("role").isNotNull())
    )


def fold_rows(hourly: DataFrame, folds: DataFrame) -> DataFrame:
    """Fold assignments with the hourly values attached."""
    return folds.join(hourly, ["metric", "timestamp"])


def final_rows(hourly: DataFrame, folds: DataFrame) -> DataFrame:
    """All lagged rows of metrics that have at least one made fold, as fold -1."""
    made = folds.select("metric").distinct()
    return (
        hourly.where(F.col("net_flow_lag_24h").isNotNull())
        .join(made, "metric", "left_semi")
        .withColumns({"fold": F.lit(FINAL_FOLD), "role": F.lit("train")})
    )


# ---------------------------------------------------------------------------
# Hour-of-day median baseline
# ---------------------------------------------------------------------------


def baseline_fit(hourly: DataFrame, folds: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Median hourly net flow per local hour, per fold and for the final model (fold -1)."""
    train = fold_rows(hourly, folds).where(F.col("role") == "train").select(
        "metric", "fold", "timestamp", "net_flow"
    )
    rows = train.unionByName(final_rows(hourly, folds).select("metric", "fold", "timestamp", "net_flow"))
    rows = rows.withColumn("hour", local_hour("timestamp", tz))
    return grouped_median(rows, ["metric", "fold", "hour"], "net_flow").withColumnRenamed(
        "median", "hour_median"
    )


def baseline_predict(
    hourly: DataFrame, folds: DataFrame, fit: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Each test hour predicted by its local hour's training median (0 when unseen)."""
    test = fold_rows(hourly, folds).where(F.col("role") == "test").select(
        "metric", "fold", "timestamp", "net_flow", local_hour("timestamp", tz).alias("hour")
    )
    joined = test.join(fit, ["metric", "fold", "hour"], "left")
    predicted = F.coalesce(F.col("hour_median"), F.lit(0.0))
    return joined.select(
        "metric",
        "fold",
        "timestamp",
        F.col("net_flow").alias("actual"),
        predicted.alias("predicted"),
        (F.col("net_flow") - predicted).alias("error"),
    )


def r_squared(actual: Column, error: Column) -> Column:
    """Share of the variance of ``actual`` that is explained; rows with null columns don't count."""
    sse = F.sum(error * error)
    sst = F.var_pop(actual) * F.count(error)
    return F.when(sst == 0, F.when(F.max(F.abs(error)) == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - sse / sst
    )


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """MAE, RMSE and R squared per metric and fold, with the test size."""
    e = F.col("error")
    return predictions.groupBy("metric", "fold").agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r_squared(F.col("actual"), e).alias("r2"),
        F.count(F.lit(1)).alias("n_test"),
    )


def baseline_importance(fit: DataFrame) -> DataFrame:
    """Share of each local hour in the final baseline's summed absolute medians."""
    final = fit.where(F.col("fold") == FINAL_FOLD)
    total = F.sum(F.abs("hour_median")).over(Window.partitionBy("metric"))
    return final.select(
        "metric",
        F.col("hour").cast("int").alias("hour"),
        F.format_string("hora_%02dh", F.col("hour")).alias("feature"),
        (F.abs("hour_median") / F.when(total == 0, F.lit(1.0)).otherwise(total)).alias("importance"),
    )


def top_features(importance: DataFrame, top_n: int = 8, order_col: str = "hour") -> DataFrame:
    """The ``top_n`` most important features per metric, ties by position."""
    w = Window.partitionBy("metric").orderBy(F.col("importance").desc(), F.col(order_col))
    return (
        importance.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("metric", F.col("rank").cast("int").alias("rank"), "feature", "importance")
    )


# ---------------------------------------------------------------------------
# Ridge regression from sufficient statistics
# ---------------------------------------------------------------------------

_N_FEAT = len(MODEL_FEATURES)
RIDGE_COEFS = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    ]
)


def _feature_array(prefix: str = "") -> Column:
    return F.array(*[F.col(prefix + f).cast("double") for f in MODEL_FEATURES])


def ridge_fit(train: DataFrame, alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Fit ``net_flow ~ c + x.b`` with penalty ``alpha * |b|^2`` per (metric, fold).

    ``train`` holds ``metric, fold``, the model features and ``net_flow``.
    Statistics are computed around each group's means (two grouped passes) to
    keep the normal equations well conditioned; the intercept is unpenalised.
    """
    means = train.groupBy("metric", "fold").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("net_flow").alias("_ybar"),
        *[F.avg(F.col(f).cast("double")).alias(f"_m_{i}") for i, f in enumerate(MODEL_FEATURES)],
    )
    centred = train.join(means, ["metric", "fold"]).select(
        "metric",
        "fold",
        *[(F.col(f).cast("double") - F.col(f"_m_{i}")).alias(f"_x{i}") for i, f in enumerate(MODEL_FEATURES)],
        (F.col("net_flow") - F.col("_ybar")).alias("_y"),
    )
    sums = [
        F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_xx_{i}_{j}")
        for i in range(_N_FEAT)
        for j in range(i, _N_FEAT)
    ] + [F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"_xy_{i}") for i in range(_N_FEAT)]
    stats = centred.groupBy("metric", "fold").agg(*sums).join(means, ["metric", "fold"])
    packed = stats.select(
        "metric",
        F.col("fold").cast("int").alias("fold"),
        "_ybar",
        F.array(*[F.col(f"_m_{i}") for i in range(_N_FEAT)]).alias("means"),
        F.array(
            *[F.col(f"_xx_{min(i, j)}_{max(i, j)}") for i in range(_N_FEAT) for j in range(_N_FEAT)]
        ).alias("xtx"),
        F.array(*[F.col(f"_xy_{i}") for i in range(_N_FEAT)]).alias("xty"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            intercepts, coefs = [], []
            for xtx, xty, means_, ybar in zip(pdf["xtx"], pdf["xty"], pdf["means"], pdf["_ybar"]):
                a = np.asarray(xtx, dtype=float).reshape(_N_FEAT, _N_FEAT) + alpha * np.eye(_N_FEAT)
                b = np.linalg.solve(a, np.asarray(xty, dtype=float))
                coefs.append(b.tolist())
                intercepts.append(float(ybar - np.dot(np.asarray(means_, dtype=float), b)))
            yield pd.DataFrame(
                {"metric": pdf["metric"], "fold": pdf["fold"], "intercept": intercepts, "coefficients": coefs}
            )

    return packed.mapInPandas(solve, RIDGE_COEFS)


def ridge_apply(rows: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``predicted = c + x.b`` to rows holding the model features."""
    joined = rows.join(coefs, keys)
    dot = F.aggregate(
        F.zip_with(_feature_array(), F.col("coefficients"), lambda x, b: x * b),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    return joined.withColumn("predicted", F.col("intercept") + dot).drop("intercept", "coefficients")


def ridge_backtest(
    hourly: DataFrame, folds: DataFrame, tz: str = DEFAULT_TZ, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """Per-row test predictions of ridge on every made fold, with the fold's scores."""
    feats = calendar_features(hourly, tz).join(hourly.select("metric", "timestamp", "net_flow"), ["metric", "timestamp"])
    rows = folds.join(feats, ["metric", "timestamp"])
    coefs = ridge_fit(rows.where(F.col("role") == "train"), alpha)
    test = ridge_apply(rows.where(F.col("role") == "test"), coefs, ["metric", "fold"])
    preds = test.select(
        "metric",
        "fold",
        "timestamp",
        F.col("net_flow").alias("actual"),
        "predicted",
        (F.col("net_flow") - F.col("predicted")).alias("error"),
    )
    scores = fold_metrics(preds).select(
        "metric", "fold", F.col("mae").alias("fold_mae"), F.col("rmse").alias("fold_rmse"), F.col("r2").alias("fold_r2")
    )
    return preds.join(scores, ["metric", "fold"])


def ridge_final(
    hourly: DataFrame, folds: DataFrame, tz: str = DEFAULT_TZ, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """Ridge fitted on every lagged row of metrics with a made fold (fold -1)."""
    feats = calendar_features(hourly, tz).join(hourly.select("metric", "timestamp", "net_flow"), ["metric", "timestamp"])
    rows = final_rows(hourly, folds).select("metric", "timestamp", "fold").join(feats, ["metric", "timestamp"])
    return ridge_fit(rows, alpha)


def ridge_importance(coefs: DataFrame) -> DataFrame:
    """Share of each feature in the summed absolute coefficients of the final ridge."""
    final = coefs.where(F.col("fold") == FINAL_FOLD)
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    total = F.aggregate(F.transform("coefficients", lambda c: F.abs(c)), F.lit(0.0), lambda a, v: a + v)
    exploded = final.select(
        "metric",
        total.alias("_total"),
        F.posexplode(F.arrays_zip(names.alias("feature"), F.col("coefficients").alias("coefficient"))).alias(
            "_pos", "_f"
        ),
    )
    divisor = F.when(F.col("_total") == 0, F.lit(1.0)).otherwise(F.col("_total"))
    return exploded.select(
        "metric",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_f.feature").alias("feature"),
        F.col("_f.coefficient").alias("coefficient"),
        (F.abs(F.col("_f.coefficient")) / divisor).alias("importance"),
    )


# ---------------------------------------------------------------------------
# Residual spread, leaderboard and forecasts
# ---------------------------------------------------------------------------


def last_lagged_rows(hourly: DataFrame, folds: DataFrame, n: int = TEST_SIZE) -> DataFrame:
    """The last ``n`` lagged rows of each metric with a made fold."""
    rows = final_rows(hourly, folds)
    w = Window.partitionBy("metric").orderBy(F.col("timestamp").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def spread(residuals: DataFrame) -> DataFrame:
    """``metric, residual_std, band``: population deviation and 1.96 x its 3-decimal rounding."""
    return residuals.groupBy("metric").agg(F.stddev_pop("residual").alias("residual_std")).withColumn(
        "band", F.lit(BAND_Z) * round_even("residual_std", 3)
    )


def baseline_residual_spread(hourly: DataFrame, folds: DataFrame, fit: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """In-sample residual spread of the final baseline over the last 18 lagged hours."""
    final = fit.where(F.col("fold") == FINAL_FOLD).select("metric", "hour", "hour_median")
    rows = last_lagged_rows(hourly, folds).withColumn("hour", local_hour("timestamp", tz))
    res = rows.join(final, ["metric", "hour"], "left").select(
        "metric", (F.col("net_flow") - F.coalesce("hour_median", F.lit(0.0))).alias("residual")
    )
    return spread(res)


def ridge_residual_spread(hourly: DataFrame, folds: DataFrame, coefs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """In-sample residual spread of the final ridge over the last 18 lagged hours."""
    rows = calendar_features(last_lagged_rows(hourly, folds).select("metric", "timestamp", "net_flow_lag_24h"), tz)
    rows = rows.join(hourly.select("metric", "timestamp", "net_flow"), ["metric", "timestamp"])
    pred = ridge_apply(rows, coefs.where(F.col("fold") == FINAL_FOLD).drop("fold"), ["metric"])
    return spread(pred.select("metric", (F.col("net_flow") - F.col("predicted")).alias("residual")))


def heldout_spread(predictions: DataFrame) -> DataFrame:
    """``metric, heldout_std, band`` from errors on hours that the models had not seen.

    The deviation is taken over the test rows of all folds and rounded to 3 decimals.
    """
    errors = predictions.groupBy("metric").agg(round_even(F.stddev_pop("error"), 3).alias("heldout_std"))
    return errors.withColumn("band", F.lit(BAND_Z) * F.col("heldout_std"))


def leaderboard(fold_scores: DataFrame) -> DataFrame:
    """Averaged fold scores per metric and model, skill against the baseline, winner.

    ``fold_scores`` has ``metric, model, fold, mae, rmse, r2``. MAE and RMSE
    are rounded to 3 decimals, R squared and skill to 4; the winner has the
    lowest rounded MAE, ties in the order baseline, ridge, boosting, forest.
    """
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    avg = fold_scores.groupBy("metric", "model").agg(
        round_even(F.avg("mae"), 3).alias("mae"),
        round_even(F.avg("rmse"), 3).alias("rmse"),
        round_even(F.avg("r2"), 4).alias("r2"),
        F.count(F.lit(1)).cast("int").alias("n_folds"),
    )
    w = Window.partitionBy("metric")
    base_mae = F.max(F.when(F.col("model") == "baseline", F.col("mae"))).over(w)
    skill = F.when(
        (F.col("model") != "baseline") & (base_mae != 0),
        round_even(F.lit(1.0) - F.col("mae") / base_mae, 4),
    )
    best = F.min(F.struct("mae", order.alias("_o"))).over(w)
    return avg.select(
        "metric",
        "model",
        "mae",
        "rmse",
        "r2",
        "n_folds",
        skill.alias("skill_vs_baseline"),
        ((F.col("mae") == best["mae"]) & (order == best["_o"])).alias("is_winner"),
    )


def quality_grade(r2: Column) -> Column:
    """Grade a rounded R squared: strong, reasonable, partial or weak."""
    return (
        F.when(r2 >= 0.85, "strong")
        .when(r2 >= 0.65, "reasonable")
        .when(r2 >= 0.40, "partial")
        .otherwise("weak")
    )


def forecast_hours(hourly: DataFrame, folds: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``metric, step, timestamp``: the ``horizon`` hours after each metric's last hourly row."""
    made = folds.select("metric").distinct()
    last = hourly.join(made, "metric", "left_semi").groupBy("metric").agg(F.max("timestamp").alias("_last"))
    return last.select(
        "metric",
        "_last",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
    ).withColumn("timestamp", F.col("_last") + F.make_dt_interval(hours=F.col("step")))


def forecast_baseline(
    hourly: DataFrame, folds: DataFrame, fit: DataFrame, band: DataFrame, tz: str = DEFAULT_TZ, horizon: int = HORIZON
) -> DataFrame:
    """Hour-median forecast for the next ``horizon`` hours with a constant band."""
    hours = forecast_hours(hourly, folds, horizon).withColumn("hour", local_hour("timestamp", tz))
    final = fit.where(F.col("fold") == FINAL_FOLD).select("metric", "hour", "hour_median")
    pred = F.coalesce(F.col("hour_median"), F.lit(0.0))
    return (
        hours.join(final, ["metric", "hour"], "left")
        .join(band.select("metric", "band"), "metric", "left")
        .select(
            "metric",
            "timestamp",
            pred.alias("pred_net_flow"),
            (pred - F.col("band")).alias("pred_net_flow_low"),
            (pred + F.col("band")).alias("pred_net_flow_high"),
        )
    )


def forecast_recursive_ridge(
    hourly: DataFrame, folds: DataFrame, coefs: DataFrame, band: DataFrame, tz: str = DEFAULT_TZ, horizon: int = HORIZON
) -> DataFrame:
    """Ridge forecast feeding its own predictions back as the 24-hour lag.

    The lag of an hour is the observed flow exactly 24 hours earlier, else the
    prediction already made for that hour, else the metric's mean hourly flow.
    The only dependency is 24 hours back, so the horizon is predicted in
    24-hour rounds, each one batch prediction joined to the previous round.
    """
    final = coefs.where(F.col("fold") == FINAL_FOLD).drop("fold")
    hours = forecast_hours(hourly, folds, horizon)
    mean_flow = hourly.groupBy("metric").agg(F.avg("net_flow").alias("_mean"))
    observed = hourly.select("metric", F.col("timestamp").alias("_lag_ts"), F.col("net_flow").alias("_obs"))
    predicted = None
    for start in range(1, horizon + 1, LAG_ROWS):
        batch = hours.where(F.col("step").between(start, start + LAG_ROWS - 1)).withColumn(
            "_lag_ts", F.col("timestamp") - F.expr("INTERVAL 24 HOURS")
        )
        batch = batch.join(observed, ["metric", "_lag_ts"], "left").join(mean_flow, "metric", "left")
        lag = F.col("_obs")
        if predicted is not None:
            prior = predicted.select(
                "metric", F.col("timestamp").alias("_lag_ts"), F.col("predicted").alias("_prev_pred")
            )
            batch = batch.join(prior, ["metric", "_lag_ts"], "left")
            lag = F.coalesce(lag, F.col("_prev_pred"))
        batch = batch.withColumn("net_flow_lag_24h", F.coalesce(lag, F.col("_mean")))
        feats = calendar_features(batch.select("metric", "timestamp", "net_flow_lag_24h"), tz)
        scored = ridge_apply(feats, final, ["metric"]).select("metric", "timestamp", "predicted")
        predicted = scored if predicted is None else predicted.unionByName(scored)
    return predicted.join(band.select("metric", "band"), "metric", "left").select(
        "metric",
        "timestamp",
        F.col("predicted").alias("pred_net_flow"),
        (F.col("predicted") - F.col("band")).alias("pred_net_flow_low"),
        (F.col("predicted") + F.col("band")).alias("pred_net_flow_high"),
    )


# DuckDB SQL for the exactly specified training steps; the tests compare the jobs with it.
def _sql_with(**ctes: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in ctes.items()) + "\n"


def _sql_ctes() -> dict[str, str]:
    from gaugeflow.operators.samples import CALENDAR_FLOW_SQL

    return {
        "f": CALENDAR_FLOW_SQL,
        "h0": "SELECT metric, date_trunc('hour', timestamp) AS timestamp, avg(net_flow) AS net_flow "
        "FROM f GROUP BY 1, 2",
        "w": "SELECT DISTINCT window_id, metric, make_timestamp(epoch_us(starts_at)) AS s, "
        "make_timestamp(epoch_us(ends_at)) AS e FROM outlier_windows WHERE starts_at <= ends_at",
        "x": "SELECT h0.metric, h0.timestamp, any_value(h0.net_flow) AS net_flow, min(w.window_id) AS window_id "
        "FROM h0 JOIN w ON (w.metric IS NULL OR w.metric = h0.metric) AND h0.timestamp BETWEEN w.s AND w.e "
        "GROUP BY 1, 2",
        "h": "SELECT metric, timestamp, net_flow, lag(net_flow, 24) OVER (PARTITION BY metric ORDER BY timestamp) "
        "AS net_flow_lag_24h FROM h0 WHERE NOT EXISTS "
        "(SELECT 1 FROM x WHERE x.metric = h0.metric AND x.timestamp = h0.timestamp)",
        "l": "SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) - 1 AS pos, "
        "count(*) OVER (PARTITION BY metric) AS n FROM h WHERE net_flow_lag_24h IS NOT NULL",
        "folds": "SELECT l.metric, fd.range::INTEGER AS fold, l.timestamp, l.net_flow, "
        "CASE WHEN pos < n - 18 * (fd.range + 1) THEN 'train' ELSE 'test' END AS role "
        "FROM l CROSS JOIN range(3) fd WHERE n >= 90 AND n - 18 * (fd.range + 1) >= 72 AND pos < n - 18 * fd.range",
        "fin": "SELECT metric, -1 AS fold, timestamp, net_flow FROM l "
        "WHERE metric IN (SELECT metric FROM folds)",
        "fit": "SELECT metric, fold, hour(timestamp - INTERVAL 5 HOUR)::INTEGER AS hour, median(net_flow) AS hour_median "
        "FROM (SELECT metric, fold, timestamp, net_flow FROM folds WHERE role = 'train' UNION ALL SELECT * FROM fin) "
        "GROUP BY 1, 2, 3",
        "pred": "SELECT t.metric, t.fold, t.timestamp, t.net_flow AS actual, coalesce(fit.hour_median, 0.0) AS predicted, "
        "t.net_flow - coalesce(fit.hour_median, 0.0) AS error FROM folds t LEFT JOIN fit ON fit.metric = t.metric "
        "AND fit.fold = t.fold AND fit.hour = hour(t.timestamp - INTERVAL 5 HOUR) WHERE t.role = 'test'",
        "last18": "SELECT * FROM (SELECT fin.*, row_number() OVER (PARTITION BY metric ORDER BY timestamp DESC) AS r "
        "FROM fin) WHERE r <= 18",
        "spread": "SELECT q.metric, stddev_pop(q.net_flow - coalesce(fit.hour_median, 0.0)) AS residual_std "
        "FROM last18 q LEFT JOIN fit ON fit.metric = q.metric AND fit.fold = -1 "
        "AND fit.hour = hour(q.timestamp - INTERVAL 5 HOUR) GROUP BY q.metric",
    }


_C = _sql_ctes()

HOURLY_TRAINING_SET_SQL = _sql_with(**{k: _C[k] for k in ("f", "h0", "w", "x", "h")}) + "SELECT * FROM h"

EXCLUDE_INTERVALS_SQL = _sql_with(**{k: _C[k] for k in ("f", "h0", "w", "x")}) + (
    "SELECT metric, timestamp, net_flow, window_id, count(*) OVER (PARTITION BY metric) AS n_excluded FROM x"
)

CALENDAR_FEATURES_SQL = _sql_with(**{k: _C[k] for k in ("f", "h0", "w", "x", "h")}) + """
, c AS (SELECT metric, timestamp, net_flow_lag_24h, hour(timestamp - INTERVAL 5 HOUR)::INTEGER AS hour,
               (isodow(timestamp - INTERVAL 5 HOUR) - 1)::INTEGER AS day_of_week FROM h)
SELECT metric, timestamp, hour, day_of_week, (day_of_week >= 5)::INTEGER AS is_weekend,
       sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
       sin(2 * pi() * day_of_week / 7.0) AS dow_sin, cos(2 * pi() * day_of_week / 7.0) AS dow_cos,
       sin(2 * pi() * hour / 24.0) * (day_of_week >= 5)::INTEGER AS hour_sin_x_weekend,
       cos(2 * pi() * hour / 24.0) * (day_of_week >= 5)::INTEGER AS hour_cos_x_weekend,
       (hour <= 7 OR hour >= 22)::INTEGER AS is_edge_hour, net_flow_lag_24h
FROM c
"""

_TRAIN = ("f", "h0", "w", "x", "h", "l", "folds")

WALK_FORWARD_FOLDS_SQL = _sql_with(**{k: _C[k] for k in _TRAIN}) + "SELECT metric, fold, timestamp, role FROM folds"

BASELINE_FIT_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit")}) + "SELECT * FROM fit"

BASELINE_PREDICT_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit", "pred")}) + "SELECT * FROM pred"

FOLD_METRICS_BASELINE_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit", "pred")}) + """
SELECT metric, fold, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       CASE WHEN var_pop(actual) = 0 THEN CASE WHEN max(abs(error)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2,
       count(*) AS n_test
FROM pred GROUP BY metric, fold
"""

RESIDUAL_SPREAD_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit", "last18", "spread")}) + (
    "SELECT metric, residual_std, 1.96 * round_even(residual_std, 3) AS band FROM spread"
)

FORECAST_BASELINE_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit", "last18", "spread")}) + """
, hrs AS (
  SELECT metric, max(timestamp) + INTERVAL (s.range) HOUR AS timestamp
  FROM h CROSS JOIN range(1, 49) s WHERE metric IN (SELECT metric FROM folds) GROUP BY metric, s.range
)
SELECT hrs.metric, hrs.timestamp, coalesce(fit.hour_median, 0.0) AS pred_net_flow,
       coalesce(fit.hour_median, 0.0) - 1.96 * round_even(sp.residual_std, 3) AS pred_net_flow_low,
       coalesce(fit.hour_median, 0.0) + 1.96 * round_even(sp.residual_std, 3) AS pred_net_flow_high
FROM hrs LEFT JOIN fit ON fit.metric = hrs.metric AND fit.fold = -1 AND fit.hour = hour(hrs.timestamp - INTERVAL 5 HOUR)
LEFT JOIN spread sp ON sp.metric = hrs.metric
"""

FORECAST_HORIZON_SQL = "WITH fc AS (" + FORECAST_BASELINE_SQL + """)
SELECT metric, timestamp, pred_net_flow, pred_net_flow_low, pred_net_flow_high FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY timestamp) AS r FROM fc) WHERE r <= 24
"""

BASELINE_FEATURE_IMPORTANCE_SQL = _sql_with(**{k: _C[k] for k in _TRAIN + ("fin", "fit")}) + """
SELECT metric, hour, 'hora_' || lpad(hour::VARCHAR, 2, '0') || 'h' AS feature,
       abs(hour_median) / CASE WHEN sum(abs(hour_median)) OVER (PARTITION BY metric) = 0 THEN 1.0
                               ELSE sum(abs(hour_median)) OVER (PARTITION BY metric) END AS importance
FROM fit WHERE fold = -1
"""

TOP_FEATURES_SQL = "WITH imp AS (" + BASELINE_FEATURE_IMPORTANCE_SQL + """)
SELECT metric, rank::INTEGER AS rank, feature, importance FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY importance DESC, hour) AS rank FROM imp)
WHERE rank <= 8
"""
