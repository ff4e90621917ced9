"""Readers for the input tables, each with a declared schema.

Declaring the schema keeps the scan from inferring types and lets Catalyst
prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GAUGE_SERIES = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("plot_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("expected_interval_s", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

DATAPOINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("collector", T.StringType()),
    ]
)

EXPORT_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

OUTLIER_WINDOWS = T.StructType(
    [
        T.StructField("window_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("starts_at", T.TimestampType()),
        T.StructField("ends_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("noted_at", T.TimestampType()),
    ]
)

STORED_FORECASTS = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("target_hour", T.TimestampType()),
        T.StructField("pred_net_flow", T.DoubleType()),
        T.StructField("pred_net_flow_low", T.DoubleType()),
        T.StructField("pred_net_flow_high", T.DoubleType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "gauge_series": GAUGE_SERIES,
    "datapoints": DATAPOINTS,
    "export_files": EXPORT_FILES,
    "outlier_windows": OUTLIER_WINDOWS,
    "stored_forecasts": STORED_FORECASTS,
    "events": EVENTS,
}


def table_location(base_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(base_dir, name))
