"""Stored forecasts against what really happened.

The actual value of an hour is the mean valid net flow of its samples
(:func:`gaugeflow.operators.training.hourly_flow`), so a forecast and its
outcome meet in a join on metric and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numeric import clean_double
from gaugeflow.operators.samples import DATAPOINT_SAMPLES_SQL
from gaugeflow.operators.training import r_squared

PREDICTION = ["pred_net_flow", "pred_net_flow_low", "pred_net_flow_high"]


def forecast_accuracy(forecasts: DataFrame, actual_hours: DataFrame) -> DataFrame:
    """Errors of stored forecasts per metric and hours ahead.

    Records with one ``forecast_id`` are one forecast. Those of hours without
    samples, or without a usable prediction, count in ``n_forecasts`` only. A
    forecast made at or after the start of its hour is no forecast and left out.
    """
    ahead = (F.unix_micros("target_hour") - F.unix_micros("issued_at")) / F.lit(3_600_000_000)
    rows = (
        forecasts.dropDuplicates(["forecast_id"])
        .where(F.col("target_hour") > F.col("issued_at"))
        .select(
            "metric",
            F.col("target_hour").alias("timestamp"),
            F.ceil(ahead).cast("int").alias("horizon_hour"),
            *[clean_double(c).alias(c) for c in PREDICTION],
        )
        .join(actual_hours.withColumnRenamed("net_flow", "actual"), ["metric", "timestamp"], "left")
    )
    scored = F.col("actual").isNotNull() & F.col("pred_net_flow").isNotNull()
    actual = F.when(scored, F.col("actual"))
    error = F.when(scored, F.col("actual") - F.col("pred_net_flow"))
    low, high = F.col("pred_net_flow_low"), F.col("pred_net_flow_high")
    inside = F.when(low.isNotNull() & high.isNotNull(), actual.between(low, high).cast("double"))
    return rows.groupBy("metric", "horizon_hour").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count(error).alias("n_scored"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        r_squared(actual, error).alias("r2"),
        F.avg(error).alias("bias"),
        F.avg(inside).alias("band_coverage"),
    )


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per metric and hour, the forecast to hold the hour against: ``metric, target_hour`` and its band.

    That is the latest one issued before the hour, of those with a prediction
    and both bounds; of forecasts issued at once, the one stored last.
    """
    usable: Column = F.col("issued_at") < F.col("target_hour")
    for name in PREDICTION:
        usable = usable & clean_double(name).isNotNull()
    latest = F.max_by(F.struct(*PREDICTION), F.struct("issued_at", "forecast_id"))
    chosen = forecasts.where(usable).groupBy("metric", "target_hour").agg(latest.alias("_f"))
    return chosen.select("metric", "target_hour", "_f.*")


def held_against_forecast(actual_hours: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each forecast hour with samples, and whether its flow left the predicted band.

    ``direction`` is ``below``, ``above``, or null inside the band, bounds
    included; ``excess`` is the distance to the bound that was passed.
    """
    actual = F.col("actual")
    low, high = F.col("pred_net_flow_low"), F.col("pred_net_flow_high")
    hours = actual_hours.select("metric", F.col("timestamp").alias("target_hour"), F.col("net_flow").alias("actual"))
    return hours.join(forecasts, ["metric", "target_hour"]).select(
        "metric",
        "target_hour",
        "actual",
        *PREDICTION,
        F.when(actual < low, "below").when(actual > high, "above").alias("direction"),
        F.when(actual < low, low - actual).when(actual > high, actual - high).alias("excess"),
    )


# DuckDB SQL of both reports over the sample rules.
_ACTUAL_SQL = f"""
h AS (SELECT metric, date_trunc('hour', timestamp) AS target_hour, avg(net_flow) AS actual
      FROM ({DATAPOINT_SAMPLES_SQL}) WHERE net_flow IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT forecast_id, metric, make_timestamp(epoch_us(issued_at)) AS issued_at,
             make_timestamp(epoch_us(target_hour)) AS target_hour,
             CASE WHEN NOT isnan(pred_net_flow) THEN pred_net_flow END AS pred_net_flow,
             CASE WHEN NOT isnan(pred_net_flow_low) THEN pred_net_flow_low END AS pred_net_flow_low,
             CASE WHEN NOT isnan(pred_net_flow_high) THEN pred_net_flow_high END AS pred_net_flow_high
      FROM stored_forecasts WHERE target_hour > issued_at)"""

FORECAST_ACCURACY_SQL = f"""
WITH {_ACTUAL_SQL},
e AS (SELECT p.*, ceil((epoch_us(target_hour) - epoch_us(issued_at)) / 3600000000)::INTEGER AS horizon_hour,
             CASE WHEN pred_net_flow IS NOT NULL THEN actual END AS actual, actual - pred_net_flow AS error
      FROM p LEFT JOIN h USING (metric, target_hour))
SELECT metric, horizon_hour, count(*) AS n_forecasts, count(error) AS n_scored, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse,
       CASE WHEN count(error) = 0 THEN NULL
            WHEN var_pop(actual) = 0 THEN (max(abs(error)) = 0)::INTEGER::DOUBLE
            ELSE 1 - sum(error * error) / (var_pop(actual) * count(error)) END AS r2,
       avg(error) AS bias,
       avg((actual BETWEEN pred_net_flow_low AND pred_net_flow_high)::INTEGER)
         FILTER (WHERE pred_net_flow_low IS NOT NULL AND pred_net_flow_high IS NOT NULL) AS band_coverage
FROM e GROUP BY ALL
"""

FORECAST_ALERTS_SQL = f"""
WITH {_ACTUAL_SQL},
l AS (SELECT * FROM p WHERE pred_net_flow IS NOT NULL AND pred_net_flow_low IS NOT NULL AND pred_net_flow_high IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY metric, target_hour ORDER BY issued_at DESC, forecast_id DESC) = 1)
SELECT metric, target_hour, actual, pred_net_flow, pred_net_flow_low, pred_net_flow_high,
       CASE WHEN actual < pred_net_flow_low THEN 'below' ELSE 'above' END AS direction,
       greatest(pred_net_flow_low - actual, actual - pred_net_flow_high) AS excess
FROM l JOIN h USING (metric, target_hour)
WHERE actual < pred_net_flow_low OR actual > pred_net_flow_high
"""
