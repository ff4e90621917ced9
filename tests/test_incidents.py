"""Incidents and pooled hours against plain versions."""

import datetime as dt

import numpy as np
import pytest

from gaugeflow import jobs
from gaugeflow.operators import anomalies, forecast_checks, incidents
from oracle import assert_same, duck

T0 = dt.datetime(2026, 1, 5)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize(
    "name,sql,keys",
    [
        ("anomaly_incidents", incidents.ANOMALY_INCIDENTS_SQL, ["metric", "started_at"]),
        ("pooled_hour_report", anomalies.POOLED_HOUR_REPORT_SQL, ["hour"]),
        ("forecast_accuracy_after_the_fact", forecast_checks.FORECAST_ACCURACY_SQL, ["metric", "horizon_hour"]),
    ],
)
def test_report_matches_duckdb_sql(spark, request, folder, name, sql, keys):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables, sql), keys, rel=1e-7)


def test_incidents_of_random_anomalies(spark):
    """Many metrics at once, runs over midnight and for days, gaps of exactly the limit."""
    rng = np.random.default_rng(5)
    events = {}
    for metric in range(12):
        steps = rng.choice([1, 200, 299, 300, 301, 900, 5000, 40_000], size=300, p=[0.1, 0.2, 0.2, 0.2, 0.1, 0.1, 0.07, 0.03])
        at = np.cumsum(steps) + int(rng.integers(0, 600))
        events[f"m{metric}"] = [(int(t), float(rng.choice([-1, 1]) * rng.integers(7, 12))) for t in at]
    rows = [(m, T0 + dt.timedelta(seconds=t), z, z, True) for m, seen in events.items() for t, z in seen]
    rows.append(("quiet", T0, 1.0, 1.0, False))
    scored = spark.createDataFrame(rows, "metric string, timestamp timestamp, net_flow double, z_robust double, is_anomaly boolean")

    runs = {}
    for metric, seen in events.items():
        for t, z in seen:
            mine = runs.setdefault(metric, [])
            if mine and t - mine[-1][-1][0] <= 300:
                mine[-1].append((t, z))
            else:
                mine.append([(t, z)])
    expected = {}
    for metric, mine in runs.items():
        for run in mine:
            start, end = run[0][0], run[-1][0]
            others = {
                m for m, theirs in runs.items() for r in theirs
                if m != metric and r[0][0] <= end + 300 and r[-1][0] >= start - 300
            }
            peak = min(run, key=lambda e: (-abs(e[1]), e[0]))
            both = any(z > 0 for _, z in run) and any(z < 0 for _, z in run)
            expected[metric, start] = (end, len(run), peak[1], peak[0], both, len(others))
    seconds = lambda t: int((t - T0).total_seconds())
    got = {
        (r.metric, seconds(r.started_at)): (
            seconds(r.ended_at), r.n_anomalies, r.peak_z, seconds(r.peak_at), r.is_suspicious, r.n_other_metrics
        )
        for r in incidents.anomaly_incidents(scored).collect()
    }
    assert got == expected


def test_no_anomalies_no_incidents(spark):
    empty = spark.createDataFrame([], "metric string, timestamp timestamp, net_flow double, z_robust double, is_anomaly boolean")
    assert incidents.anomaly_incidents(empty).collect() == []


def test_pooled_hours_in_several_passes(spark, sf_small):
    """Medians narrowed down in passes are those found at once; one metric alone gives its own scores."""
    flow = jobs.calendar_flow(spark, sf_small)
    at_once = anomalies.pooled_hour_report(flow).toPandas()
    assert_same(anomalies.pooled_hour_report(flow, max_exact=300), at_once, ["hour"])

    single = flow.where("metric = 'venues.online'")
    own = {r.hour: (r.hour_median, r.hour_mad) for r in anomalies.hour_profile(single).collect()}
    pooled = {r.hour: (r.hour_median, r.hour_mad) for r in anomalies.pooled_hour_report(single).collect()}
    assert len(pooled) == 24 and {h: pooled[h] for h in own} == own
