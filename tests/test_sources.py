"""Landing-file reading and loading into the event log."""

from __future__ import annotations

import hashlib
import os

import pytest

from geopulse.plans import files as FL
from geopulse.sources.digests import held_digests
from geopulse.sources.lines import read_lines
from geopulse.sources.topics import read_topic


def _write_files(folder):
    # Made-up landing lines: a byte-order mark, CRLF ends, blank, comment and junk lines.
    lines_a = ["﻿" + '{"time":1,"venue":{"country":"de","city":"x","lat":1,"lon":1}}'] + [
        f'{{"time":{i},"venue":{{"country":"fr","city":"c{i % 7}","lat":1,"lon":2}}}}' for i in range(2, 400)
    ] + ["", "# comment", "{broken"]
    lines_b = [f'{{"n":{i}}}\r' for i in range(250)]
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines_a) + "\n")
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines_b) + "\n")
    return {"a.json": lines_a, "b.json": lines_b}


def test_line_numbers_exact_across_splits(spark, tmp_folder):
    written = _write_files(tmp_folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_lines(spark, tmp_folder)
        assert df.rdd.getNumPartitions() > 2
        got = {(os.path.basename(r.file), r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(name, i + 1): v for name, lines in written.items() for i, v in enumerate(lines)}
    # The text reader drops a byte-order mark at the start of a file.
    want[("a.json", 1)] = want[("a.json", 1)].lstrip("﻿")
    assert got == want


def test_load_files_to_log(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    written = _write_files(src)
    target = os.path.join(tmp_folder, "log")
    FL.load_files_to_log(spark, src, target)
    rows = read_topic(spark, target).collect()
    assert len(rows) == sum(len(v) for v in written.values())
    assert sorted(r.offset for r in rows) == list(range(len(rows)))
    assert {r.partition for r in rows} == {0}
    for r in rows:
        value = r.value.decode("utf-8")
        assert not value.endswith("\r")
        digest = hashlib.md5(r.value).hexdigest().lstrip("0") or "0"
        assert r.key.decode() == '{"hash": "%s"}' % digest


def test_loaded_log_feeds_the_jobs(spark, tmp_folder):
    from geopulse.operators import validate

    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)
    _write_files(src)
    target = os.path.join(tmp_folder, "log")
    FL.load_files_to_log(spark, src, target)
    from_log = validate.clean_events(read_topic(spark, target)).count()
    from_lines = FL.clean_lines(read_lines(spark, src)).count()
    assert from_log == from_lines == 399


def test_kafka_without_connector_fails_with_a_clear_message(spark):
    import pytest

    from geopulse.sources.topics import require_kafka

    try:
        require_kafka(spark)
    except RuntimeError as exc:
        assert "Kafka connector" in str(exc)
        with pytest.raises(RuntimeError):
            read_topic(spark, format="kafka", options={"subscribe": "t"})


def test_line_numbers_without_final_newline_and_empty_files(spark, tmp_folder):
    # Made-up landing files: one without a final line feed, one empty.
    with open(os.path.join(tmp_folder, "a.json"), "w", encoding="utf-8") as f:
        f.write('{"n":1}\n{"n":2}\n{"n":3}')
    open(os.path.join(tmp_folder, "empty.json"), "w").close()
    got = sorted((os.path.basename(r.file), r.line_no, r.value) for r in read_lines(spark, tmp_folder).collect())
    assert got == [("a.json", 1, '{"n":1}'), ("a.json", 2, '{"n":2}'), ("a.json", 3, '{"n":3}')]


def test_repeated_loads_continue_offsets_and_add_only_what_is_missing(spark, tmp_folder):
    # Made-up landing files.
    src, more, target = (os.path.join(tmp_folder, name) for name in ("in", "more", "log"))
    for folder, lines in ((src, ["a", "b", "b"]), (more, ["b", "c", "c", "C"])):
        os.makedirs(folder)
        with open(os.path.join(folder, "x.json"), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
    FL.load_files_to_log(spark, src, target, only_missing=True)
    FL.load_files_to_log(spark, more, target, only_missing=True)
    FL.load_files_to_log(spark, more, target, only_missing=True)
    rows = read_topic(spark, target).collect()
    assert sorted(r.value.decode() for r in rows) == ["C", "a", "b", "b", "c", "c"]
    FL.load_files_to_log(spark, src, target)
    offsets = [r.offset for r in read_topic(spark, target).collect()]
    assert len(offsets) == len(set(offsets)) == 9


def test_loads_with_kept_digests_read_each_log_file_once(spark, tmp_folder):
    # Made-up landing files; the log's path has characters that addresses treat specially.
    target, digests = os.path.join(tmp_folder, "log 1%"), os.path.join(tmp_folder, "digests")
    loads = [["a", "b", "b", ""], ["b", "c", "c", "C"], ["a", "c", "é"], ["a", "c", "é"]]
    want, held = [], set()
    for i, lines in enumerate(loads):
        source = os.path.join(tmp_folder, f"in{i}")
        os.makedirs(source)
        with open(os.path.join(source, "x.json"), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))
        FL.load_files_to_log(spark, source, target, only_missing=True, digests=digests)
        want += [line for line in lines if line not in held]
        held |= set(lines)
        assert sorted(r.value.decode() for r in read_topic(spark, target).collect()) == sorted(want)
    held_digests(spark, target, digests)
    files = [r.file for r in spark.read.parquet(os.path.join(digests, "files")).collect()]
    assert sorted(files) == sorted(set(files)) == sorted(spark.read.parquet(target).inputFiles())
    # A load that stopped before it noted the files that it had read: they are read again, with the same answer.
    again = os.path.join(tmp_folder, "digests again")
    spark.read.parquet(os.path.join(digests, "values")).write.parquet(os.path.join(again, "values"))
    assert {bytes(r.digest) for r in held_digests(spark, target, again).collect()} == {hashlib.sha256(v.encode()).digest() for v in held}
    with pytest.raises(ValueError):
        FL.load_files_to_log(spark, source, target, digests=digests)
