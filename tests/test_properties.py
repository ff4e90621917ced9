"""Properties of the sample table: a brute-force twin, invariances and identities."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.operators import samples
from gaugeflow.sources.tables import DATAPOINTS

EPOCH_MS = 1_770_000_000_000
RECEIVED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def brute_force(rows, intervals, default=10):
    """The sample rules, one metric at a time, in plain Python."""
    best = {}
    for point_id, metric, ts_ms, value, received in rows:
        if ts_ms is None or value is None or value != value:
            continue
        key = (metric, ts_ms)
        if key not in best or (received, point_id) < best[key][0]:
            best[key] = ((received, point_id), value)
    out = {}
    by_metric = {}
    for (metric, ts_ms), (_, value) in best.items():
        by_metric.setdefault(metric, []).append((ts_ms, value))
    for metric, series in by_metric.items():
        series.sort()
        interval = intervals.get(metric) or default
        prev = None
        for ts_ms, value in series:
            delta = seconds = rate = None
            if prev is not None:
                seconds = (ts_ms - prev[0]) / 1000.0
                if seconds <= 2 * interval:
                    delta = value - prev[1]
                    rate = delta / seconds
            out[(metric, ts_ms)] = (value, delta, seconds, rate)
            prev = (ts_ms, value)
    return out


reading = st.tuples(
    st.integers(1, 40),
    st.sampled_from(["a", "b", "c d"]),
    st.one_of(st.none(), st.integers(0, 200).map(lambda s: EPOCH_MS + s * 5_000 + (s % 3) * 7)),
    st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float)),
    st.integers(0, 5),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=60))
def test_samples_equal_brute_force(spark, raw):
    # Made-up deliveries: random ids, instants, values and arrival offsets.
    rows = [(pid, m, ts, v, RECEIVED + dt.timedelta(hours=h), "c") for pid, m, ts, v, h in raw]
    # Rows sharing a point id are copies, as in the feed.
    first = {}
    rows = [first.setdefault(r[0], r) for r in rows]
    df = spark.createDataFrame(rows, DATAPOINTS)
    intervals = {"a": 10, "b": 3}
    gs = spark.createDataFrame(list(intervals.items()), "metric string, expected_interval_s int")
    got = {
        (r.metric, int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + 0.5)): (
            r.value,
            r.delta,
            r.delta_seconds,
            r.rate_per_sec,
        )
        for r in samples.datapoint_samples(df, gs).collect()
    }
    expected = brute_force([(p, m, t, v, h) for p, m, t, v, h, _ in rows], intervals)
    assert got.keys() == expected.keys()
    for key, (value, delta, seconds, rate) in expected.items():
        g = got[key]
        assert g[0] == value and g[1] == delta
        assert (g[2] is None and seconds is None) or abs(g[2] - seconds) < 1e-9
        assert (g[3] is None and rate is None) or abs(g[3] - rate) < 1e-9


def _key_rows(df):
    return sorted(tuple(r) for r in df.select(*samples.SAMPLE_COLUMNS).collect())


def test_order_and_partitioning_do_not_matter(spark, sf_tiny):
    from gaugeflow.sources.tables import read_table

    dp = read_table(spark, sf_tiny, "datapoints")
    gs = read_table(spark, sf_tiny, "gauge_series")
    base = _key_rows(samples.datapoint_samples(dp, gs))
    shuffled = dp.repartition(7).orderBy(F.rand(3))
    assert _key_rows(samples.datapoint_samples(shuffled, gs)) == base


def test_adding_a_series_leaves_the_others_unchanged(spark, sf_tiny):
    from gaugeflow.sources.tables import read_table

    dp = read_table(spark, sf_tiny, "datapoints")
    gs = read_table(spark, sf_tiny, "gauge_series")
    full = samples.datapoint_samples(dp, gs).where(F.col("metric") != "venues.online")
    alone = samples.datapoint_samples(dp.where(F.col("metric") != "venues.online"), gs)
    assert _key_rows(full) == _key_rows(alone)


def test_growth_minus_attrition_is_flow(spark, sf_tiny):
    from gaugeflow.sources.tables import read_table

    s = samples.datapoint_samples(read_table(spark, sf_tiny, "datapoints"), read_table(spark, sf_tiny, "gauge_series"))
    bad = s.where(
        (F.col("net_flow").isNotNull() & (F.abs(F.col("net_growth") - F.col("net_attrition") - F.col("net_flow")) > 1e-12))
        | (F.col("net_flow").isNull() & ((F.col("net_growth") != 0) | (F.col("net_attrition") != 0)))
        | (F.col("net_growth") < 0)
        | (F.col("net_attrition") < 0)
    )
    assert bad.count() == 0
