"""WARC archives written in parallel, the same way every time, and read back.

Records are cut into ranges of their keys with about equal bytes and sorted within each
range.  A task writes the records of a range into gzip files, each record a member of its
own, and starts a new file when the compressed size is reached.  Files are written under
temporary names; when all tasks have succeeded they get their final names, and a manifest
that lists them makes them valid at once.  Readers only read what the manifest lists, so
what a lost or repeated task left behind is never seen.

Headers and digests are made anew from the payload.  Of records with equal large payloads
one is stored in full and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.ordered import materialize

#: Payload bytes of a range, and compressed bytes after which a file is full.
RANGE_BYTES, FILE_BYTES = 32 << 20, 16 << 20
#: Smaller payloads are stored in full even if they repeat.
MIN_REVISIT_BYTES = 1000
#: Keys looked at to cut the ranges.
SAMPLE = 50_000
RECORD_DATE = "2026-01-01T00:00:00Z"

MANIFEST_SCHEMA = "name string, first_key bigint, last_key bigint, records bigint, bytes bigint, sha256 string"
RECORD_SCHEMA = ("key bigint, uri string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
                 "payload binary")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(key: int) -> str:
    return f"<urn:x-record:{key}>"


def warc_record(key: int, uri: str | None, payload: bytes, refers_to: int | None, date: str = RECORD_DATE) -> bytes:
    """One record with HTTP headers; a revisit has the headers of the full payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(key)),
               ("WARC-Date", date), ("WARC-Target-URI", quote(uri or f"urn:x-record:{key}", safe="!#$%&'()*+,/:;=?@[]~"))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", _record_id(refers_to)),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", _sha1(payload)),
                ("WARC-Block-Digest", _sha1(block)), ("Content-Length", str(len(block)))]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: gzip with a header that holds no time
    return packed.compress(data) + packed.flush()


def parse_record(data: bytes) -> dict:
    """Fields of one record, after checking its digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    if _sha1(block) != fields["WARC-Block-Digest"] or whole and _sha1(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"digest of {fields['WARC-Record-ID']} does not match")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {"key": number("WARC-Record-ID"), "uri": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(), "payload": payload if whole else None}


def read_members(source: io.IOBase, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The uncompressed members of a gzip file, one after the other."""
    unpacked, out, data = zlib.decompressobj(31), [], source.read(chunk)
    while data:
        out.append(unpacked.decompress(data))
        data = unpacked.unused_data
        if unpacked.eof:
            yield b"".join(out)
            unpacked, out = zlib.decompressobj(31), []
        data = data or source.read(chunk)


def _revisits(measured: DataFrame) -> DataFrame:
    """``key, digest, refers_to`` of records whose large payload a record with a larger key has too."""
    large = measured.where(F.col("size") >= MIN_REVISIT_BYTES)
    stored = large.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return large.join(stored, "digest").where("key < refers_to").select("key", "digest", "refers_to").distinct()


def _range_ends(measured: DataFrame, range_bytes: int) -> np.ndarray:
    """Last keys of all ranges but the last, from the keys with the smallest hashes: the same for the same records."""
    total = measured.agg(F.sum("size")).first()[0] or 0
    ranges = -(-total // range_bytes)
    if ranges < 2:
        return np.empty(0, np.int64)
    sample = measured.orderBy(F.xxhash64("key", F.lit(11)), "key").limit(SAMPLE).select("key", "size").toArrow()
    keys, sizes = sample.column(0).to_numpy(), sample.column(1).to_numpy() + 1.0
    order = np.argsort(keys, kind="stable")
    passed = np.cumsum(sizes[order])
    return np.unique(keys[order][np.searchsorted(passed, passed[-1] * np.arange(1, ranges) / ranges)])


def write_archives(records: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``records`` (``key`` bigint, ``uri``, ``payload`` string) under ``folder``; returns the manifest.

    The folder must be new and on storage that all executors reach.  A null payload is
    empty.  Rows without a key are left out, since a record needs an id; rows that repeat
    a key are written as often as they come.  The same records always give the same files.
    """
    spark = records.sparkSession
    records = records.select("key", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")).where("key is not null")
    measured = materialize(records.select("key", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("digest")))
    ends = _range_ends(measured, range_bytes)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, keys.to_numpy()), dtype="int32")

    # A revisit's reference sorts right before the record itself, so the payload moves only once.
    notes = _revisits(measured).select("key", F.lit(None).cast("string").alias("uri"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    rows = records.withColumn("digest", F.sha1("payload")).withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(notes).withColumn("range", range_of("key"))
    dealt = rows.repartitionById(len(ends) + 1, F.col("range")).sortWithinPartitions(
        "range", "key", "digest", F.col("payload").isNotNull(), F.xxhash64("uri", "payload"))

    attempt = f"{folder}/_temporary-{uuid.uuid4()}"
    _file_system(spark, attempt).mkdirs(_path(spark, attempt))
    written = dealt.mapInArrow(lambda batches: _write_ranges(batches, attempt, file_bytes), f"temporary string, {MANIFEST_SCHEMA}").collect()
    files = _file_system(spark, folder)
    for row in written:
        if not files.rename(_path(spark, f"{attempt}/{row.temporary}"), _path(spark, f"{folder}/{row.name}")):
            raise OSError(f"{folder}/{row.name} exists")
    manifest = spark.createDataFrame([row[1:] for row in sorted(written, key=lambda r: r.name)], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.parquet(f"{attempt}/manifest")
    if not files.rename(_path(spark, f"{attempt}/manifest"), _path(spark, f"{folder}/manifest")):
        raise OSError(f"{folder}/manifest exists")
    files.delete(_path(spark, attempt), True)  # what repeated tasks left in this run's own folder
    return spark.read.parquet(f"{folder}/manifest")


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _file_system(spark: SparkSession, name: str):
    return _path(spark, name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class _File:
    """A file that is being written in this task."""

    def __init__(self, folder: str, name: str):
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        self.name, self.temporary = name, f"{name}-{uuid.uuid4()}"
        self.stream = system.open_output_stream(f"{path}/{self.temporary}", compression=None)
        self.keys: list[int] = []
        self.records = self.bytes = 0
        self.digest = hashlib.sha256()

    def add(self, key: int, data: bytes) -> None:
        self.stream.write(data)
        self.digest.update(data)
        self.keys = [*self.keys[:1], key]
        self.records += 1
        self.bytes += len(data)

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        row = {"temporary": self.temporary, "name": self.name, "first_key": self.keys[0], "last_key": self.keys[-1],
               "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}
        return pa.RecordBatch.from_pylist([row])


def _write_ranges(batches, folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    file, at, part, noted, reference = None, None, 0, None, None
    for batch in batches:
        for key, uri, payload, digest, refers_to, number in zip(*(
                batch.column(c) for c in ("key", "uri", "payload", "digest", "refers_to", "range"))):
            key, payload, digest, number = key.as_py(), payload.as_py(), digest.as_py(), number.as_py()
            if payload is None:
                noted, reference = (key, digest), refers_to.as_py()
                continue
            if file and (number != at or file.bytes >= file_bytes):
                yield file.close()
                file = None
            if number != at:
                at, part = number, 0
            if not file:
                file, part = _File(folder, f"records-{number:06d}-{part:04d}.warc.gz"), part + 1
            # Small payloads are never noted; rows with equal keys and payloads share their note.
            file.add(key, _member(warc_record(key, uri.as_py(), payload, reference if noted == (key, digest) else None)))
    if file:
        yield file.close()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the folder's manifest, digests checked; a revisit's payload is null.

    ``payloads=False`` leaves the payload column null, for work on headers alone.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    names = manifest.select("name").repartition(max(1, manifest.count()), "name")

    def opened(batches):
        system, path = pyarrow.fs.FileSystem.from_uri(folder)
        schema = pa.schema([(c, pa.binary() if t == "binary" else pa.string() if t == "string" else pa.int64())
                            for c, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, held = [], 0
                    for data in read_members(source):
                        row = parse_record(data)
                        held += len(data)
                        rows.append(row if payloads else {**row, "payload": None})
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return names.mapInArrow(opened, RECORD_SCHEMA)
