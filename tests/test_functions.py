"""Grid cells, keys, values and the DuckDB statements of some jobs."""

from __future__ import annotations

import duckdb
import pytest

from geopulse.functions import codecs, grid
from geopulse.plans import events as E
from geopulse.plans import files as FL
from geopulse.plans import published as P
from geopulse.plans.sql import ORACLE_SQL

CELLS = [
    (48.137, 11.575, "5348,863"),
    (48.138, 11.576, "5348,863"),
    (48.150, 11.580, "5350,864"),
    (48.137, 11.5642, "5348,862"),
    (51.507, -0.005, "5723,0"),
    (51.507, 0.005, "5723,0"),
    (-33.869, 151.209, "-3763,11284"),
    (1e30, -1e30, "2147483647,-2147483648"),
    (float("nan"), 1.0, "0,74"),
]


def test_grid_cells(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in CELLS], "lat double, lon double")
    got = [r.cell for r in df.select(grid.cell_of("lat", "lon").alias("cell")).collect()]
    assert got == [c for _, _, c in CELLS]


def test_keys_and_values(spark):
    df = spark.createDataFrame([("a", "5348,863", 2, "2024-01-01", 1, "berlin")],
                               "line string, cell string, n long, day string, rank int, city string")
    row = df.select(
        codecs.record_key("line").alias("key"),
        codecs.hotspot_value("cell", "n").alias("hot"),
        codecs.ranking_value("day", "rank", "city", "n").alias("rank"),
    ).first()
    assert row.key == '{"hash": "cc175b9c0f1b6a831c399e269772661"}'
    assert row.hot == "(5348,863,2)"
    assert row.rank == "(2024-01-01,1,berlin,2)"


def test_value_parsers(spark):
    df = spark.createDataFrame([("(5348,863,2)", "(2024-01-01,3,a, b,c,17)"), ("(1,2)", "(x,1,y)")], "h string, r string")
    rows = df.select(codecs.parse_hotspot_value("h").alias("h"), codecs.parse_ranking_value("r").alias("r")).collect()
    assert tuple(rows[0].h) == (5348, 863, 2)
    assert tuple(rows[0].r) == ("2024-01-01", 3, "a, b,c", 17)
    assert rows[1].h is None and rows[1].r is None


def test_publish_round_trip(spark, sf001):
    cells = {r.cell: r.event_count for r in E.city_hotspots(spark, sf001).collect()}
    records = P.publish_hotspots(spark, sf001).collect()
    decoded = {}
    for r in records:
        a, b, n = r.value.decode()[1:-1].split(",")
        assert r.key.decode() == f"{a},{b}"
        decoded[r.key.decode()] = int(n)
    assert decoded == cells


def _duckdb(folder):
    con = duckdb.connect()
    for t in ("event_records", "hotspot_updates", "ranking_updates", "event_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone='UTC'")
    return con


JOBS = {
    "hotspot_update_anomalies": P.hotspot_update_anomalies,
    "verify_record_keys": E.verify_record_keys,
    "load_keyed_events": FL.load_keyed_events,
    "current_hotspot_totals": P.current_hotspot_totals,
    "merge_ranking_updates": P.merge_ranking_updates,
    "ranking_update_conflicts": P.ranking_update_conflicts,
    "partition_hourly_volume": E.partition_hourly_volume,
    "dedupe_replayed_records": E.dedupe_replayed_records,
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_oracle_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    want = sorted(tuple(r) for r in _duckdb(folder).execute(ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(r) for r in JOBS[name](spark, folder).collect())
    assert got == want


def test_watch_list_repeats_and_missing_steps(spark):
    from geopulse.operators import geo

    events = spark.createDataFrame(
        [("DE", "munich", 48.137, 11.575), ("DE", "münchen", 48.138, 11.576), ("CH", "zurich", 47.37, 8.54),
         ("AT", "wien", 48.2, 16.37)],
        "country string, city string, lat double, lon double",
    )
    watch = spark.createDataFrame(
        [(1, "DE", "munich", 0.009, 0.0134), (1, "DE", "münchen", 0.009, 0.0134), (1, "DE", "munich", 0.009, 0.0134),
         (5, "CH", "zurich", 0.009, None), (5, "CH", "zürich", 0.009, 0.0133), (7, "AT", "wien", None, None)],
        "watch_id long, country string, alias string, lat_step double, lon_step double",
    )
    got = sorted((r.watch_id, r.cell) for r in geo.match_watched_cities(events, watch).collect())
    # Repeated rows count once; a step missing on one row comes from the watch's other
    # rows; a watch with no step at all has no cells.
    assert got == [(1, "5348,863"), (1, "5348,863"), (5, "5263,642")]


def test_implausible_positions(spark):
    from geopulse.operators import geo

    rows = [(48.1, 11.5, False), (481.37, 11.5, True), (11.5, 181.0, True), (0.0, 0.0, True), (0.0, 1.0, False),
            (float("nan"), 1.0, True), (-90.0, -180.0, False)]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "lat double, lon double")
    got = [r.bad for r in df.select(geo.implausible_position().alias("bad")).collect()]
    assert got == [bad for _, _, bad in rows]
