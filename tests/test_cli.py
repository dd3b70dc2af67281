"""The command line runs jobs and upserts over a table folder."""

from __future__ import annotations

import os

from geopulse.__main__ import main


def test_job_and_upsert(spark, data_dir, tmp_folder):
    folder = f"{data_dir}/sf0.01"
    out = os.path.join(tmp_folder, "top")
    main(["job", "top_cities", "--tables", folder, "--out", out])
    assert spark.read.parquet(out).count() == 572
    table = os.path.join(tmp_folder, "rankings")
    main(["upsert", "merge_ranking_updates", "--tables", folder, "--table", table])
    main(["upsert", "top_cities", "--tables", folder, "--table", table])
    got = spark.read.schema("rank int, city string, event_count bigint, day string").parquet(table)
    restated = {(r.day, r.rank) for r in got.collect()}
    from geopulse.plans import published as P

    assert restated == {(r.day, r.rank) for r in P.restate_rankings(spark, folder).collect()}


def test_load_command(spark, tmp_folder):
    from geopulse.sources.topics import read_topic

    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    # Made-up landing file.
    with open(os.path.join(landing, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"time":1,"venue":{"country":"de","city":"x","lat":1,"lon":1}}\r\n# note\n')
    target = os.path.join(tmp_folder, "log")
    main(["load", "--input", landing, "--target", target])
    rows = sorted((r.offset, r.value.decode()) for r in read_topic(spark, target).collect())
    assert rows == [(0, '{"time":1,"venue":{"country":"de","city":"x","lat":1,"lon":1}}'), (1, "# note")]
