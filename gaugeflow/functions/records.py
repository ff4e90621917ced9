"""Rows rendered as JSON records the way the dashboard receives them.

Every column becomes a key, nulls included. Instants are written on the
service's local clock with its offset, e.g. ``2026-02-09T14:15:20-05:00``
(``.ffffff`` microseconds appended when not zero). The rendering is a column
expression, so it runs inside the JVM with the rest of the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.functions.calendar import DEFAULT_TZ, local_time


def local_iso(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """ISO-8601 text of an instant on the local clock, with the zone's offset."""
    c = F.col(ts) if isinstance(ts, str) else ts
    local = local_time(c, tz)
    offset_min = ((F.unix_micros(local) - F.unix_micros(c)) / F.lit(60_000_000)).cast("long")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.format_string(
        "%s%02d:%02d", sign, (F.abs(offset_min) / 60).cast("long"), F.abs(offset_min) % 60
    )
    micros = F.unix_micros(c) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.format_string(".%06d", micros)).otherwise(F.lit(""))
    return F.when(
        c.isNotNull(), F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), fraction, offset)
    )


def json_records(df: DataFrame, tz: str = DEFAULT_TZ) -> Column:
    """A JSON object per row with every column, nulls written as null."""
    fields = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            fields.append(local_iso(F.col(field.name), tz).alias(field.name))
        else:
            fields.append(F.col(field.name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def result_records(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``metric, timestamp, record`` for rows keyed by metric and timestamp."""
    return df.select("metric", "timestamp", json_records(df, tz).alias("record"))
