"""Exact grouped medians, including groups far over the in-task bound."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.quantiles import grouped_median


@pytest.mark.parametrize("max_exact", [200_000, 50, 7])
def test_grouped_median_matches_numpy(spark, max_exact):
    rng = np.random.default_rng(7)
    rows = []
    # A hot group with most rows, heavy ties and outliers; small, even and odd groups.
    hot = np.concatenate([rng.normal(0, 1, 3000).round(2), np.zeros(800), [1e9, -1e9]])
    rows += [("hot", 0, float(v)) for v in hot]
    rows += [("ties", 0, 5.0)] * 400 + [("ties", 0, 6.0)] * 401
    rows += [("even", 1, float(v)) for v in [1, 2, 3, 10]]
    rows += [("one", 2, 4.5)]
    rows += [("nulls", 3, None), ("nulls", 3, 2.0), ("nulls", 3, 8.0)]
    df = spark.createDataFrame(rows, "g string, h int, v double")
    got = {(r.g, r.h): r.median for r in grouped_median(df, ["g", "h"], "v", max_exact=max_exact).collect()}
    expected = {}
    for key in {(g, h) for g, h, _ in rows}:
        vals = [v for g, h, v in rows if (g, h) == key and v is not None]
        expected[key] = float(np.median(vals))
    assert got == pytest.approx(expected)


def test_matches_spark_median_on_samples(spark, sf_small):
    from gaugeflow import jobs

    flow = jobs.calendar_flow(spark, sf_small)
    mine = {(r.metric, r.hour): r.median for r in grouped_median(flow, ["metric", "hour"], "net_flow", max_exact=100).collect()}
    ref = {(r.metric, r.hour): r.m for r in flow.groupBy("metric", "hour").agg(F.median("net_flow").alias("m")).collect()}
    assert mine == pytest.approx(ref)
