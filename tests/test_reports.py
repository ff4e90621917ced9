import pytest

from gaugeflow import jobs
from gaugeflow.operators import  quality


def test_result_records_round_trip(spark, sf_small):
    import datetime as dt
    import json

    peaks_rows = {(r.metric, r.side, r.rank): r for r in jobs.top_peaks(spark, sf_small).collect()}
    records = jobs.result_records(spark, sf_small).collect()
    assert len(records) == len(peaks_rows)
    for rec in records:
        obj = json.loads(rec.record)
        assert set(obj) == {"metric", "side", "rank", "timestamp", "value", "net_flow", "is_suspicious"}
        row = peaks_rows[(obj["metric"], obj["side"], obj["rank"])]
        local = dt.datetime.fromisoformat(obj["timestamp"])
        assert obj["timestamp"][-6:] == "-05:00"
        assert local.astimezone(dt.timezone.utc).replace(tzinfo=None) == row.timestamp == rec.timestamp
        assert obj["value"] == row.value and obj["net_flow"] == row.net_flow
        assert obj["is_suspicious"] is row.is_suspicious


def test_records_keep_nulls_and_fractions(spark):
    import datetime as dt
    import json

    from gaugeflow.functions.records import result_records

    df = spark.createDataFrame(
        [("m", dt.datetime(2026, 2, 9, 19, 15, 20, 123000), None), ("m", dt.datetime(2026, 2, 9, 5, 0), 1.5)],
        "metric string, timestamp timestamp, value double",
    )
    got = {r.timestamp: json.loads(r.record) for r in result_records(df).collect()}
    first = got[dt.datetime(2026, 2, 9, 19, 15, 20, 123000)]
    assert first == {"metric": "m", "timestamp": "2026-02-09T14:15:20.123000-05:00", "value": None}
    assert got[dt.datetime(2026, 2, 9, 5, 0)]["timestamp"] == "2026-02-09T00:00:00-05:00"
