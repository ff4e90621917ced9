from gaugeflow import jobs
from gaugeflow.operators import anomalies, samples

from oracle import assert_same, duck


def test_samples_match_duckdb_sql(spark, sf_small):
    expected = duck(sf_small, samples.DATAPOINT_SAMPLES_SQL)
    assert_same(jobs.datapoint_samples(spark, sf_small), expected, ["metric", "timestamp"])


def test_samples_on_odd_rows(spark, odd_dir):
    expected = duck(odd_dir, samples.DATAPOINT_SAMPLES_SQL)
    assert_same(jobs.datapoint_samples(spark, odd_dir), expected, ["metric", "timestamp"])


def test_robust_zscore(spark, sf_small):
    expected = duck(sf_small, anomalies.ROBUST_ZSCORE_SQL)
    assert_same(jobs.robust_zscore(spark, sf_small), expected, ["metric", "timestamp"])


def test_top_anomalies(spark, sf_small):
    expected = duck(sf_small, anomalies.TOP_ANOMALIES_SQL)
    assert_same(jobs.top_anomalies(spark, sf_small), expected, ["metric", "rank"])

def test_scoring_shuffles_no_samples_for_a_join(spark, sf_small):
    """The hour statistics go to the samples, whatever size Spark expects them to have."""
    flow = jobs.calendar_flow(spark, sf_small)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = anomalies.robust_zscore(flow)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
