"""Documents are parsed in the scan's own splits unless a session asks for more tasks."""

from __future__ import annotations

from geopulse.plans import events, streams
from geopulse.tables import INPUT_PARTITIONS


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_no_exchange_between_scan_and_parse(spark, sf001):
    assert "Repartition" not in plan_of(events.clean_events(spark, sf001))
    assert "Repartition" not in plan_of(streams.record_stream(spark, sf001))


def test_setting_spreads_small_inputs(spark, sf001):
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        assert events.event_records(spark, sf001).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
