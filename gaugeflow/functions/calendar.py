"""Local-calendar columns: hour, weekday, date, labels and model features.

Instants are stored in UTC. The service reads them on its own clock
(``America/Bogota`` by default, UTC-5 with no daylight saving), so every
calendar field is derived from the instant converted to that zone.
"""

from __future__ import annotations

import math
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Bogota"

# Spanish weekday names, Monday first, as the dashboard shows them.
DAY_NAMES_LONG = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]
DAY_NAMES_SHORT = ["Lun", "Mar", "Mié", "Jue", "Vie", "Sáb", "Dom"]
# English weekday names, Monday first, accepted as input.
DAY_NAMES_ENGLISH = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The ten calendar features, in model order; the lag feature follows them.
CALENDAR_FEATURES = [
    "hour",
    "day_of_week",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "hour_sin_x_weekend",
    "hour_cos_x_weekend",
    "is_edge_hour",
]
LAG_FEATURE = "net_flow_lag_24h"
MODEL_FEATURES = CALENDAR_FEATURES + [LAG_FEATURE]


def _fold_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


_WEEKDAY_LOOKUP = {}
for _num, (_es, _short, _en) in enumerate(zip(DAY_NAMES_LONG, DAY_NAMES_SHORT, DAY_NAMES_ENGLISH)):
    for _name in (_es, _short, _en, _en[:3]):
        _WEEKDAY_LOOKUP[_fold_text(_name)] = _num


def weekday_number(name: str) -> int:
    """Weekday number (Monday 0) of a Spanish or English name.

    Case, surrounding white space and accents are ignored, so ``"miercoles"``,
    ``"Miércoles"`` and ``" WEDNESDAY "`` all give 2. Unknown names raise.
    """
    if not isinstance(name, str):
        raise ValueError(f"weekday name expected, got {name!r}")
    key = _fold_text(name)
    if key not in _WEEKDAY_LOOKUP:
        raise ValueError(f"unknown weekday name: {name!r}")
    return _WEEKDAY_LOOKUP[key]


def local_time(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time of the instant in zone ``tz`` (read in a UTC session)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, tz)


def local_hour(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(local_time(ts, tz)).cast("int")


def local_weekday(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Local weekday with Monday 0 to Sunday 6."""
    return F.weekday(local_time(ts, tz)).cast("int")


def local_date(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    return F.to_date(local_time(ts, tz))


def with_local_calendar(df: DataFrame, tz: str = DEFAULT_TZ, ts: str = "timestamp") -> DataFrame:
    """Add local ``hour``, ``dow_num`` (Monday 0) and ``date`` columns."""
    local = local_time(ts, tz)
    return df.withColumns(
        {
            "hour": F.hour(local).cast("int"),
            "dow_num": F.weekday(local).cast("int"),
            "date": F.to_date(local),
        }
    )


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index + F.lit(1))


def day_name_long(dow: Column | str) -> Column:
    return _pick(DAY_NAMES_LONG, F.col(dow) if isinstance(dow, str) else dow)


def day_name_short(dow: Column | str) -> Column:
    return _pick(DAY_NAMES_SHORT, F.col(dow) if isinstance(dow, str) else dow)


def hour_label(hour: Column | str) -> Column:
    """Two-digit hour followed by ``h``, e.g. ``08h``."""
    return F.format_string("%02dh", F.col(hour) if isinstance(hour, str) else hour)


def date_label(date: Column | str) -> Column:
    """Local date as ``dd MMM`` with an English month, e.g. ``01 Feb``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "dd MMM")


def calendar_feature_columns(ts: Column | str, tz: str = DEFAULT_TZ) -> dict[str, Column]:
    """The ten calendar features of an hourly timestamp, in model order."""
    hour = local_hour(ts, tz)
    dow = local_weekday(ts, tz)
    weekend = F.when(dow >= 5, 1).otherwise(0)
    two_pi = 2.0 * math.pi
    hour_sin = F.sin(F.lit(two_pi) * hour / F.lit(24.0))
    hour_cos = F.cos(F.lit(two_pi) * hour / F.lit(24.0))
    return {
        "hour": hour,
        "day_of_week": dow,
        "is_weekend": weekend,
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "dow_sin": F.sin(F.lit(two_pi) * dow / F.lit(7.0)),
        "dow_cos": F.cos(F.lit(two_pi) * dow / F.lit(7.0)),
        "hour_sin_x_weekend": hour_sin * weekend,
        "hour_cos_x_weekend": hour_cos * weekend,
        "is_edge_hour": F.when((hour <= 7) | (hour >= 22), 1).otherwise(0),
    }
