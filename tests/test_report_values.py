"""Values of reports that no SQL states, against plain versions in pandas and Python."""

from __future__ import annotations

import numpy as np
import pytest

from gaugeflow import jobs
from gaugeflow.functions.calendar import MODEL_FEATURES
from gaugeflow.operators import training


def _off_rank(values: np.ndarray, value: float, rank: float) -> float:
    """How far ``value``, which must be one of the values, is from the 0-based rank."""
    ordered = np.sort(values)
    first, last = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right") - 1
    assert first <= last, "not a value of its group"
    return max(first - rank, rank - last, 0)


def test_approximate_medians_are_near_the_middle(spark, sf_small):
    rows = jobs.robust_zscore_approx(spark, sf_small).toPandas()
    assert len(rows) == jobs.local_calendar(spark, sf_small).count()
    for _, group in rows.groupby(["metric", "hour"]):
        median, mad = group.hour_median.iloc[0], group.hour_mad.iloc[0]
        assert group.hour_median.nunique() == group.hour_mad.nunique() == 1
        flow, middle = group.net_flow.to_numpy(), (len(group) - 1) / 2
        allowed = max(0.01 * len(group), 0.5)
        assert _off_rank(flow, median, middle) <= allowed
        assert _off_rank(np.abs(flow - median), mad, middle) <= allowed


def test_approximate_heatmap_scale(spark, sf_small):
    cells = jobs.heatmap(spark, sf_small).toPandas()
    for scale in jobs.heatmap_scale_approx(spark, sf_small).collect():
        own = np.array([round(v, 2) for v in cells[cells.metric == scale.metric].net_flow])
        assert (scale.min_cell, scale.max_cell) == (own.min(), own.max())
        assert _off_rank(np.abs(own), scale.abs_max, 0.95 * (len(own) - 1)) <= max(1, 0.02 * len(own))


def test_export_audit_and_conflicts(spark, sf_small):
    cells = jobs.export_cells(spark, sf_small).toPandas()
    rows = jobs.export_samples(spark, sf_small).toPandas()
    audit = jobs.export_ingest_audit(spark, sf_small).first()
    assert audit.files == spark.read.parquet(f"{sf_small}/export_files.parquet").count()
    assert audit.failed_files == jobs.export_ingest_failures(spark, sf_small).count()
    assert (audit.cells_before_dedup, audit.rows_after_dedup) == (len(cells), len(rows))
    assert audit.gaps == (rows.rate_per_sec.isna() & rows.delta_seconds.notna()).sum()
    assert (audit.first_timestamp, audit.last_timestamp) == (rows.timestamp.min(), rows.timestamp.max())
    assert audit.distinct_metrics == rows.metric.nunique()

    expected = set()
    ordered = cells.sort_values(["file_name", "line_no", "field_no"])
    for (metric, at), same in ordered.groupby(["metric", "timestamp"]):
        values, kept = same.value, same.iloc[0]
        if values.nunique() > 1:
            expected.add((metric, at, len(same), values.nunique(), values.min(), values.max(), kept.value, kept.file_name))
    found = jobs.export_overlap_conflicts(spark, sf_small).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_quality_grades(spark):
    scores = {0.85: "strong", 0.8499: "reasonable", 0.65: "reasonable", 0.6499: "partial", 0.4: "partial", 0.3999: "weak", -2.0: "weak"}
    rows = spark.createDataFrame([(r2,) for r2 in scores], "r2 double")
    assert {r.r2: r.grade for r in rows.select("r2", training.quality_grade(rows.r2).alias("grade")).collect()} == scores


def test_recursive_ridge_forecast_hour_by_hour(spark, sf_small):
    hourly = jobs.hourly_training_set(spark, sf_small)
    folds = training.walk_forward_folds(hourly)
    fitted = {r.metric: (r.intercept, r.coefficients) for r in training.ridge_final(hourly, folds).collect()}
    feats = lambda rows: training.calendar_features(rows, jobs.DEFAULT_TZ).toPandas().set_index(["metric", "timestamp"])
    history, known = hourly.toPandas(), feats(hourly)
    forecast_rows = jobs.forecast_recursive_ridge(spark, sf_small)
    calendar = feats(forecast_rows.selectExpr("metric", "timestamp", "0D AS net_flow_lag_24h"))
    got = forecast_rows.toPandas()
    assert len(got) == 48 * len(fitted) > 0
    for metric, rows in got.sort_values("timestamp").groupby("metric"):
        own = history[history.metric == metric].sort_values("timestamp")
        flow, mean = dict(zip(own.timestamp, own.net_flow)), own.net_flow.mean()
        intercept, weights = fitted[metric]
        score = lambda row: intercept + float(np.dot(row[MODEL_FEATURES].to_numpy(float), weights))
        recent = own[own.net_flow_lag_24h.notna()].tail(18)
        errors = [r.net_flow - score(known.loc[(metric, r.timestamp)]) for r in recent.itertuples()]
        band = 1.96 * round(float(np.std(errors)), 3)
        assert rows.timestamp.iloc[0] - own.timestamp.iloc[-1] == np.timedelta64(1, "h")
        for r in rows.itertuples():
            row = calendar.loc[(metric, r.timestamp)].copy()
            row["net_flow_lag_24h"] = flow.get(r.timestamp - np.timedelta64(24, "h"), mean)
            flow[r.timestamp] = score(row)
            assert r.pred_net_flow == pytest.approx(flow[r.timestamp], rel=1e-6, abs=1e-8)
            assert r.pred_net_flow_high - r.pred_net_flow == pytest.approx(band, abs=1e-8)
            assert r.pred_net_flow - r.pred_net_flow_low == pytest.approx(band, abs=1e-8)
