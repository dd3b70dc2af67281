"""Streaming jobs: day close, late rows, restart and watermark progress.

Each micro-batch is one Parquet file of topic records in a fresh folder,
read one file per trigger in modification-time order.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from geopulse.plans import events as E
from geopulse.sources.topics import read_topic_stream
from geopulse.streaming import pipelines as P
from geopulse.streaming.sinks import RecordSink

_offset = [0]


def _doc(day: int, hour: int, country: str, city: str, lat: float = 48.137, lon: float = 11.575) -> bytes:
    ms = int(dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"time": ms, "venue": {"country": country, "city": city, "lat": lat, "lon": lon}}).encode()


def _write_batch(folder: str, index: int, docs: list[bytes]) -> None:
    rows = []
    for d in docs:
        _offset[0] += 1
        rows.append({"key": None, "value": d, "topic": "geo-events", "partition": 0, "offset": _offset[0],
                     "timestamp": dt.datetime(2024, 2, 1), "timestampType": 0})
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us")),
                        ("timestampType", pa.int32())])
    path = os.path.join(folder, f"batch-{index:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _clean(spark, folder):
    E.prepare(spark)
    return P.clean_stream(read_topic_stream(spark, folder, max_files_per_trigger=1))


def _rankings(spark, sink):
    try:
        rows = sink.read(spark).collect()
    except Exception:
        return []
    return sorted(r.value.decode() for r in rows)


def _run_rankings(spark, source, sink, checkpoint):
    wm = P.with_event_time_watermark(_clean(spark, source))
    P.start_rankings(wm, sink, checkpoint, available_now=True).awaitTermination()


def test_day_close_late_rows_and_restart(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    batches = [
        [_doc(1, 10, "DE", "berlin"), _doc(1, 20, "FR", "paris")],
        [_doc(1, 21, "FR", "paris")],
        [_doc(1, 2, "DE", "berlin")],
        [_doc(2, 1, "IT", "rome")],
        [_doc(1, 3, "ES", "madrid")],
        [_doc(1, 4, "AT", "vienna")],
    ]
    for i, b in enumerate(batches):
        _write_batch(source, i, b)
    sink = RecordSink(path=os.path.join(tmp_folder, "out"))
    checkpoint = os.path.join(tmp_folder, "ckpt")
    _run_rankings(spark, source, sink, checkpoint)
    assert _rankings(spark, sink) == [
        "(2024-01-01,1,berlin,2)", "(2024-01-01,2,paris,2)", "(2024-01-01,3,madrid,1)",
    ]
    _write_batch(source, len(batches), [_doc(9, 0, "DE", "anywhere")])
    _run_rankings(spark, source, sink, checkpoint)
    assert _rankings(spark, sink) == [
        "(2024-01-01,1,berlin,2)", "(2024-01-01,2,paris,2)", "(2024-01-01,3,madrid,1)", "(2024-01-02,1,rome,1)",
    ]


def test_other_continents_advance_the_watermark(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    for i, b in enumerate([[_doc(1, 10, "DE", "berlin")], [_doc(3, 0, "US", "boston")], [_doc(3, 1, "US", "boston")]]):
        _write_batch(source, i, b)
    sink = RecordSink(path=os.path.join(tmp_folder, "out"))
    _run_rankings(spark, source, sink, os.path.join(tmp_folder, "ckpt"))
    assert _rankings(spark, sink) == ["(2024-01-01,1,berlin,1)"]


def test_hotspot_counts_resume_after_restart(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    _write_batch(source, 0, [_doc(1, 1, "DE", "München"), _doc(1, 2, "de", "munich")])
    _write_batch(source, 1, [_doc(1, 3, "DE", "muenchen", 48.15, 11.58)])
    sink = RecordSink(path=os.path.join(tmp_folder, "out"))
    ckpt = os.path.join(tmp_folder, "ckpt")
    P.start_hotspots(_clean(spark, source), sink, ckpt, available_now=True).awaitTermination()
    _write_batch(source, 2, [_doc(2, 1, "DE", "munich"), _doc(2, 1, "US", "munich")])
    P.start_hotspots(_clean(spark, source), sink, ckpt, available_now=True).awaitTermination()
    published = sorted((r.batch_id, r.key.decode(), r.value.decode()) for r in sink.read(spark).collect())
    assert published == [
        (0, "5348,863", "(5348,863,2)"), (1, "5350,864", "(5350,864,1)"), (2, "5348,863", "(5348,863,3)"),
    ]


def test_running_counts_carry_across_restart(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    _write_batch(source, 0, [_doc(1, 1, "DE", "munich")] * 3)
    sink = RecordSink(path=os.path.join(tmp_folder, "out"))
    ckpt = os.path.join(tmp_folder, "ckpt")
    P.start_running_cell_counts(_clean(spark, source), sink, ckpt, available_now=True).awaitTermination()
    _write_batch(source, 1, [_doc(1, 1, "DE", "munich")] * 2 + [_doc(1, 1, "DE", "munich", 48.2, 11.6)])
    P.start_running_cell_counts(_clean(spark, source), sink, ckpt, available_now=True).awaitTermination()
    rows = sorted((r.cell, r.running_count) for r in sink.read(spark).collect())
    assert rows == [("5348,863", n) for n in range(1, 6)] + [("5355,865", 1)]


def test_clean_events_stream_never_duplicates(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    _write_batch(source, 0, [_doc(1, 1, "DE", "berlin"), b"not json"])
    out, ckpt = os.path.join(tmp_folder, "table"), os.path.join(tmp_folder, "ckpt")
    P.start_clean_events(_clean(spark, source), out, ckpt, available_now=True).awaitTermination()
    P.start_clean_events(_clean(spark, source), out, ckpt, available_now=True).awaitTermination()
    _write_batch(source, 1, [_doc(1, 2, "FR", "paris")])
    P.start_clean_events(_clean(spark, source), out, ckpt, available_now=True).awaitTermination()
    assert sorted(r.city for r in spark.read.parquet(out).collect()) == ["berlin", "paris"]


def test_late_split_diverts_closed_days(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    _write_batch(source, 0, [_doc(1, 10, "DE", "berlin")])
    _write_batch(source, 1, [_doc(3, 0, "US", "boston")])
    _write_batch(source, 2, [_doc(1, 11, "DE", "berlin"), _doc(2, 23, "FR", "paris")])
    sinks = {n: RecordSink(path=os.path.join(tmp_folder, n)) for n in ("on_time", "late", "progress")}
    P.start_late_event_split(_clean(spark, source), sinks["on_time"], sinks["late"], sinks["progress"],
                             os.path.join(tmp_folder, "ckpt"), available_now=True).awaitTermination()
    late = sorted((r.city, r.event_time.day, r.day, r.behind_ms) for r in sinks["late"].read(spark).collect())
    on_time = sorted((r.city, r.event_time.day) for r in sinks["on_time"].read(spark).collect())
    assert late == [("berlin", 1, "2024-01-01", 37 * 3_600_000)]
    assert on_time == [("berlin", 1), ("boston", 3), ("paris", 2)]


def test_late_split_equals_batch_judgement(spark, sf001):
    from geopulse.plans import streams

    got = {(r.partition, r.offset): (r.day, r.behind_ms) for r in streams.late_events_stream(spark, sf001).collect()}
    want = {(r.partition, r.offset): (r.day, r.behind_ms) for r in E.late_events(spark, sf001).collect()}
    assert got == want and got


@pytest.mark.parametrize("job", ["top_cities_stream", "city_hotspots_stream", "stream_daily_city_counts"])
def test_one_batch_streams_equal_tables_on_closed_days(spark, sf001, job):
    from geopulse.plans import streams

    if job == "city_hotspots_stream":
        got = {r.cell: r.event_count for r in streams.city_hotspots_stream(spark, sf001).collect()}
        assert got == {r.cell: r.event_count for r in E.city_hotspots(spark, sf001).collect()}
        return
    clean = E.clean_event_table(spark, sf001)
    wm = clean.agg({"event_time": "max"}).first()[0] - dt.timedelta(hours=1)
    if job == "top_cities_stream":
        got = {(r.day, r.rank): (r.city, r.event_count) for r in streams.top_cities_stream(spark, sf001).collect()}
        table = E.top_cities(spark, sf001).collect()
        want = {(r.day, r.rank): (r.city, r.event_count) for r in table
                if dt.datetime.fromisoformat(r.day) + dt.timedelta(days=1) <= wm}
    else:
        got = {(r.day, r.city): r.event_count for r in streams.stream_daily_city_counts(spark, sf001).collect()}
        table = E.daily_city_counts(spark, sf001).collect()
        want = {(r.day, r.city): r.event_count for r in table
                if dt.datetime.fromisoformat(r.day) + dt.timedelta(days=1) <= wm}
    assert got == want


def test_two_outputs_from_one_stream_equal_tables(spark, sf001):
    from geopulse.plans import streams

    rows = streams.hotspots_and_rankings_stream(spark, sf001).collect()
    hot = {r.key: r.value for r in rows if r.output == "hotspots"}
    want_hot = {r.cell: f"({r.cell},{r.event_count})" for r in E.city_hotspots(spark, sf001).collect()}
    assert hot == want_hot
    clean = E.clean_event_table(spark, sf001)
    wm = clean.agg({"event_time": "max"}).first()[0] - dt.timedelta(hours=1)
    ranks = sorted(r.value for r in rows if r.output == "rankings")
    want = sorted(f"({r.day},{r.rank},{r.city},{r.event_count})" for r in E.top_cities(spark, sf001).collect()
                  if dt.datetime.fromisoformat(r.day) + dt.timedelta(days=1) <= wm)
    assert ranks == want


def test_two_outputs_resume_without_double_counting(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    os.makedirs(source)
    _write_batch(source, 0, [_doc(1, 10, "DE", "munich"), _doc(1, 11, "DE", "berlin")])
    sinks = (RecordSink(path=os.path.join(tmp_folder, "hot")), RecordSink(path=os.path.join(tmp_folder, "rank")))
    ckpt, staging = os.path.join(tmp_folder, "ckpt"), os.path.join(tmp_folder, "staging")

    def run():
        E.prepare(spark)
        records = read_topic_stream(spark, source, max_files_per_trigger=1)
        for q in P.start_hotspots_and_rankings(records, staging, *sinks, ckpt, available_now=True):
            q.awaitTermination()

    run()
    _write_batch(source, 1, [_doc(1, 12, "de", "munich"), _doc(3, 5, "US", "boston")])
    run()
    run()
    hot = sorted((r.batch_id, r.value.decode()) for r in sinks[0].read(spark).collect())
    assert hot[-1][1] == "(5348,863,2)"
    ranks = sorted(r.value.decode() for r in sinks[1].read(spark).collect())
    assert ranks == ["(2024-01-01,1,berlin,1)", "(2024-01-01,2,munich,2)"] or ranks == [
        "(2024-01-01,1,munich,2)", "(2024-01-01,2,berlin,1)"]


def test_landing_files_stream_resumes(spark, tmp_folder):
    from geopulse.sources.lines import read_lines_stream

    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    # Made-up landing file with a byte-order mark and Windows line ends.
    with open(os.path.join(landing, "a.json"), "wb") as f:
        f.write("﻿".encode() + _doc(1, 10, "DE", "munich") + b"\r\n" + b"# comment\r\n")
    sinks = (RecordSink(path=os.path.join(tmp_folder, "hot")), RecordSink(path=os.path.join(tmp_folder, "rank")))
    ckpt, staging = os.path.join(tmp_folder, "ckpt"), os.path.join(tmp_folder, "staging")

    def run():
        E.prepare(spark)
        records = P.lines_as_records(read_lines_stream(spark, landing))
        for q in P.start_hotspots_and_rankings(records, staging, *sinks, ckpt, available_now=True):
            q.awaitTermination()

    run()
    with open(os.path.join(landing, "b.json"), "wb") as f:
        f.write(_doc(1, 11, "DE", "münchen") + b"\n")
    os.utime(os.path.join(landing, "b.json"), (2_000_000_000, 2_000_000_000))
    run()
    hot = sorted((r.batch_id, r.value.decode()) for r in sinks[0].read(spark).collect())
    assert [v for _, v in hot] == ["(5348,863,1)", "(5348,863,2)"]


def test_stream_running_counts_number_each_cell_one_to_n(spark, sf001):
    from geopulse.plans import streams

    got = sorted((r.cell, r.running_count) for r in streams.stream_running_cell_counts(spark, sf001).collect())
    want = sorted((r.cell, i) for r in E.city_hotspots(spark, sf001).collect() for i in range(1, r.event_count + 1))
    assert got == want


def test_clean_events_stream_equals_table(spark, sf001):
    from geopulse.plans import streams

    assert sorted(streams.clean_events_stream(spark, sf001).collect()) == sorted(E.clean_events(spark, sf001).collect())


def test_live_rankings_equal_tables(spark, sf001):
    from geopulse.plans import streams

    got = streams.live_top_cities(spark, sf001).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(tuple(r) for r in E.top_cities(spark, sf001).collect())
    mark = E.clean_event_table(spark, sf001).agg({"event_time": "max"}).first()[0] - dt.timedelta(hours=1)
    assert {r.day: r.final for r in got} == {r.day: dt.datetime.fromisoformat(r.day) + dt.timedelta(days=1) <= mark for r in got}


def test_history_continues_as_a_stream(spark, sf001):
    from geopulse.plans import streams
    from geopulse.operators import counts, ranking

    start = dt.datetime(2025, 4, 1)
    clean = E.clean_event_table(spark, sf001)
    past = clean.where(clean["timestamp"] < start)
    closes = lambda df: df.agg({"event_time": "max"}).first()[0] - dt.timedelta(hours=1)
    first_open, end = closes(past).date(), closes(clean).date()
    day = clean["event_time"].cast("date")
    counted = clean.where((clean["timestamp"] < start) | (day >= first_open)).where(day < end)
    ranks = ranking.top_k(counts.daily_counts(E.european(counted), ["city"]), ["day"])
    want = {f"({r.day},{r.rank},{r.city},{r.event_count})" for r in ranks.collect()}
    rows = streams.continue_from_history(spark, sf001).collect()
    assert {r.value for r in rows if r.output == "rankings"} == want and len(rows) == len({(r.output, r.value) for r in rows})
    assert {r.value for r in rows if r.output == "hotspots"} == {f"({r.cell},{r.event_count})" for r in E.city_hotspots(spark, sf001).collect()}


def test_history_is_not_counted_again_after_a_stop(spark, tmp_folder):
    from geopulse.streaming import history

    stored, source = os.path.join(tmp_folder, "stored"), os.path.join(tmp_folder, "in")
    os.makedirs(stored), os.makedirs(source)
    _write_batch(stored, 0, [_doc(1, 5, "DE", "munich"), _doc(2, 9, "DE", "munich"), _doc(2, 10, "FR", "paris")])
    hot, ranks = (RecordSink(path=os.path.join(tmp_folder, n)) for n in ("hot", "ranks"))
    from geopulse.sources.topics import read_topic

    past = history.publish_history(P.clean_stream(read_topic(spark, stored)), os.path.join(tmp_folder, "past"), hot, ranks)
    for i, docs in enumerate([[_doc(1, 6, "DE", "munich"), _doc(2, 11, "FR", "paris")], [_doc(2, 12, "FR", "paris")], [_doc(5, 0, "US", "boston")]]):
        _write_batch(source, i, docs)
        for q in history.start_after_history(_clean(spark, source), past, hot, ranks, os.path.join(tmp_folder, "ckpt"), available_now=True):
            q.awaitTermination()
    assert _rankings(spark, ranks) == ["(2024-01-01,1,munich,1)", "(2024-01-02,1,paris,3)", "(2024-01-02,2,munich,1)"]
    assert _rankings(spark, hot) == ["(5348,863,2)", "(5348,863,3)"]
