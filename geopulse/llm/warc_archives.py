"""Writing web pages to WARC archives and reading them back.

Pages are sorted by address across the whole job and written as gzip-compressed
records, rolled into files by compressed size.  Of pages with equal payloads one is
written in full and the others refer to it.  Lengths, digests and record ids are
generated anew and depend on the pages alone, and so do the addresses at which shards begin: a
repeated run with as many shuffle partitions writes equal files.

Tasks write under temporary names, which the job turns into the final ones before it
stores the manifest; only files in the manifest count.  A task that is lost and run
again, or a job that breaks off, leaves temporary files but never a wrong archive.
Files are reached through ``pyarrow.fs``, so the folder can be on any shared store that
it supports (local or mounted folders, S3, GCS, HDFS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.tables import stage_table

ROLL_BYTES = 256 << 20
# Least pages of a shard, most bytes of its payloads on average, and pages looked at for each shard to choose where it begins.
SHARD_PAGES, SHARD_BYTES, SHARD_SAMPLE = 500, 1 << 30, 20
RECORD_DATE = "2025-01-01T00:00:00Z"
NO_PAGE = "none"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
FILES = "temporary string, name string, records long, bytes long"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{NO_PAGE if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or NO_PAGE).strip("<>").rpartition(":")[2]
    return None if number == NO_PAGE else int(number)


def record_bytes(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as its own gzip member."""
    head = {"WARC-Type": kind, **headers, "WARC-Date": RECORD_DATE, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode()) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None) -> bytes:
    """A page's response record, or its revisit record if another page holds the payload."""
    headers = {
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    head = HTTP_HEAD.format(size).encode()
    if refers_to is None:
        return record_bytes("response", headers, head + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["WARC-Refers-To"] = page_urn(refers_to)
    return record_bytes("revisit", headers, head)


def with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, url, payload, size, sha1, refers_to``: revisits have no payload but the page that holds it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("sha1"),
    )
    # Only payloads that come more than once; staged, so that Spark knows its size when it picks the join.
    copies = stage_table(
        keyed.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"),
        "repeated-payloads",
    )
    revisit = F.col("original").isNotNull() & (F.coalesce("page_id", F.col("original") - 1) < F.col("original"))
    return keyed.join(copies, "sha1", "left").withColumn("refers_to", F.when(revisit, F.col("original"))).withColumn(
        "payload", F.when(~revisit, F.col("payload"))
    ).drop("original")


def sort_key(url: str | None, page_id: int | None) -> tuple:
    """Orders pages as Spark does: by address, then id, nulls first."""
    return url is not None, url or "", page_id is not None, page_id or 0


def with_shards(pages: DataFrame, keyed: DataFrame) -> tuple[DataFrame, int]:
    """``keyed`` with the ``shard`` of every page, and the number of shards.

    Shards are ranges of about equal size: as many as there are shuffle partitions, or more
    where they would pass ``SHARD_BYTES``.  Their bounds come from pages chosen by a hash
    of address and id, so they are the same in every run.
    """
    names = pages.select("url", F.col("page_id").cast("long").alias("page_id"))
    count, size = pages.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("html").cast("long")), F.lit(0))).first()
    few = min(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // SHARD_PAGES)
    shards = max(1, few, -(-size // SHARD_BYTES))
    every = max(1, count // (shards * SHARD_SAMPLE))
    chosen = names.where(F.pmod(F.xxhash64("url", "page_id"), F.lit(every)) == 0).distinct().collect()
    ordered = sorted(sort_key(*row) for row in chosen)
    bounds = [ordered[len(ordered) * i // shards] for i in range(1, shards)] if ordered else []

    def shard_of(url: pa.Array, page_id: pa.Array) -> pa.Array:
        keys = map(sort_key, url.to_pylist(), page_id.to_pylist())
        return pa.array([bisect_right(bounds, key) for key in keys], pa.int32())

    return keyed.withColumn("shard", F.arrow_udf(shard_of, "int")("url", "page_id")), shards


def write_archives(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, revisit_from_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id, url, html``) to a new folder of ``.warc.gz`` files and a manifest.

    Of pages with equal payloads of at least ``revisit_from_bytes`` bytes, the one with the
    largest id is written in full.  A null ``html`` is an empty payload; a page without an
    id can refer to others but not be referred to.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, attempt, rolled = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        file, done = None, []

        def close() -> None:
            file.close()
            done[-1]["bytes"] = store.get_file_info(f"{root}/{done[-1]['temporary']}").size

        for batch in batches:
            for row in batch.to_pylist():
                if file is None or file.tell() >= roll_bytes:
                    if file is not None:
                        close()
                    name = f"pages-{shard:06d}-{rolled:04d}.warc.gz"
                    done.append({"temporary": f"{name}.{attempt}.part", "name": name, "records": 0})
                    file, rolled = store.open_output_stream(f"{root}/{done[-1]['temporary']}", compression=None), rolled + 1
                    info = f"format: WARC File Format 1.1\r\nfile: {name}\r\n".encode()
                    file.write(record_bytes("warcinfo", {"WARC-Record-ID": f"<urn:file:{name}>", "Content-Type": "application/warc-fields"}, info))
                file.write(page_record(row["page_id"], row["url"], row["payload"] or b"", row["size"], row["sha1"], row["refers_to"]))
                done[-1]["records"] += 1
        if file is not None:
            close()
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema(
                [("temporary", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    keyed, shards = with_shards(pages, with_originals(pages, revisit_from_bytes))
    ordered = keyed.repartitionById(shards, "shard").sortWithinPartitions("url", "page_id", "sha1")
    files = stage_table(ordered.mapInArrow(write, FILES), "archive-files")
    names = files.select("temporary", "name").toLocalIterator()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda row: store.move(f"{root}/{row.temporary}", f"{root}/{row.name}"), names))
    files.drop("temporary").write.parquet(manifest_of(folder))


def manifest_of(folder: str) -> str:
    return f"{folder.rstrip('/')}/manifest.parquet"


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a decompressed archive."""
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := file.readline().strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name] = value.strip()
        yield headers, file.read(int(headers["Content-Length"]))
        file.read(4)


def page_from_record(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    stored = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and stored != (found := base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"{headers['WARC-Record-ID']}: payload digest {found}, not {stored}")
    return {
        "page_id": page_of(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
        "payload_bytes": int(head.rpartition(b"Content-Length:")[2]), "payload_digest": stored,
        "record_type": headers["WARC-Type"], "refers_to": page_of(headers.get("WARC-Refers-To")),
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of all archives in the folder's manifest, one task per few files.

    Payload digests are recomputed; a payload that does not match its digest is an error.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as file:
                    rows = []
                    for headers, block in read_records(file):
                        if headers["WARC-Type"] != "warcinfo":
                            rows.append(page_from_record(headers, block))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    files = spark.read.parquet(manifest_of(folder)).select("name")
    tasks = max(1, min(files.count(), 100_000))
    return files.repartition(tasks, "name").mapInArrow(read, RECORDS)
