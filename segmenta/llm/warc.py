"""Writing records to WARC archives in shards, and reading them back.

Records are sorted by key and cut into key ranges of about equal bytes, each written by one
task that starts a new file whenever the compressed size reaches a limit. A payload is stored
once; other records with it refer to the one with the largest key. Files are written under
temporary names. Only those that a successful task reported to the manifest are moved to their
final names, so lost executors and repeated tasks leave nothing half-written among them.

The archive folder must be one that PyArrow's file systems reach from every executor.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.tables import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLED_KEYS = 1_000_000
MANIFEST = "temporary string, name string, records long, bytes long, sha256 string"


def record_id(key: int, digest: bytes, copy: int) -> str:
    """A version 8 UUID that holds the record's key, the start of its digest and which copy it is."""
    key &= 2**64 - 1
    low = int.from_bytes(digest[:4], "big") << 16 | copy >> 10 & 0xFFFF
    return str(uuid.UUID(int=low << 80 | 8 << 76 | (copy & 0x3FF) << 66 | (key >> 62) << 64 | 2 << 62 | key & (2**62 - 1)))


def record_key(identifier: str) -> int:
    """The key inside a record's identifier."""
    n = uuid.UUID(identifier).int
    key = (n >> 64 & 3) << 62 | n & (2**62 - 1)
    return key - 2**64 if key >= 2**63 else key


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(key: int, url: str | None, payload: bytes, digest: bytes, copy: int, refers_to: str | None, date: str) -> bytes:
    """One record as its own gzip member; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <urn:uuid:{record_id(key, digest, copy)}>", f"WARC-Date: {date}",
             *([f"WARC-Target-URI: {uri}"] if uri else []),
             *([f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:uuid:{refers_to}>"] if refers_to else []),
             f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}", f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, attempt: str, file_bytes: int, least_revisit: int, date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        system.create_dir(f"{root}/{attempt}", recursive=True)
        stream, entry, check = None, None, None
        done: list[dict] = []
        shard, number, current, copy, refers = None, 0, None, 0, None

        def close() -> None:
            nonlocal stream
            if stream is not None:
                stream.close()
                done.append(entry | {"sha256": check.hexdigest()})
                stream = None

        for batch in batches:
            columns = [batch.column(c) for c in ("shard", "key", "digest", "target", "url", "payload")]
            for values in zip(*columns):
                next_shard, key, digest, target, url, payload = (v.as_py() for v in values)
                if (next_shard, key, digest) != current:
                    current, copy, refers = (next_shard, key, digest), 0, None
                if target is not None:
                    refers, copy = record_id(target, digest, 0), 1
                    continue
                if next_shard != shard:
                    close()
                    shard, number = next_shard, 0
                if stream is None:
                    name = f"shard-{shard:06d}-{number:04d}.warc.gz"
                    entry = {"temporary": f"{attempt}/{uuid.uuid4().hex}-{name}", "name": name, "records": 0, "bytes": 0}
                    stream, check, number = system.open_output_stream(f"{root}/{entry['temporary']}"), hashlib.sha256(), number + 1
                revisit = refers if len(payload) >= least_revisit else None
                record = record_bytes(key, url, payload, digest, copy, revisit, date)
                refers, copy = refers or record_id(key, digest, 0), copy + 1
                stream.write(record)
                check.update(record)
                entry["records"] += 1
                entry["bytes"] += len(record)
                if entry["bytes"] >= file_bytes:
                    close()
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done)
    return rows


def _publish(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, name in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
                if system.get_file_info(f"{root}/{temporary}").type != pa.fs.FileType.NotFound:
                    system.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select(["name", "records", "bytes", "sha256"])
    return rows


def write_archives(records: DataFrame, folder: str, shard_bytes: int = 1 << 26, file_bytes: int = 1 << 25,
                   most_shards: int = 20_000, least_revisit: int = 1, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records: key long, url string, payload binary`` to a new folder and return its manifest.

    A null payload is empty; a null URL leaves its header out; a null key is replaced by one made from
    the content. Of records with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest key holds the payload and the others revisit it; repeated keys revisit the first of them.
    The same records give the same files. Shards hold about ``shard_bytes``, or more where that would make over
    ``most_shards``; their bounds come from a sample of about ``SAMPLED_KEYS`` keys at most. The manifest (``name, records, bytes, sha256``) is also kept as
    the Parquet table ``manifest`` in the folder, and only files named there are part of the archive.
    """
    rows = records.select(F.coalesce("key", F.xxhash64("url", "payload")).alias("key"), "url",
                          F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    sizes = stored(rows.select("key", "digest", F.octet_length("payload").cast("long").alias("size")), "digests")
    count, total = sizes.agg(F.count("*"), F.coalesce(F.sum(F.col("size") + 512), F.lit(0))).first()
    shards = min(most_shards, max(1, -(-total // shard_bytes)))
    every = max(1, count // min(shards * 200, SAMPLED_KEYS))
    sample = (sizes.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).groupBy("key").agg(F.sum(F.col("size") + 512).alias("size"))
              .toArrow().sort_by("key"))
    reached = np.cumsum(sample["size"].to_numpy())
    cuts = sample["key"].to_numpy()[np.searchsorted(reached, reached[-1] * np.arange(1, shards) / shards)] \
        if len(reached) else np.zeros(0, np.int64)

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, keys.to_numpy(), "left").astype(np.int32))

    last = sizes.where(F.col("size") >= least_revisit).groupBy("digest").agg(F.max("key").alias("target"))
    revisits = (sizes.join(last, "digest").where("key < target").select("key", "digest", "target").distinct()
                .select("key", "digest", "target", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")))
    sorted_rows = (rows.select("key", "digest", F.lit(None).cast("long").alias("target"), "url", "payload").unionByName(revisits)
                   .withColumn("shard", shard_of("key")).repartitionById(shards, F.col("shard"))
                   .sortWithinPartitions("shard", "key", "digest", F.col("target").desc_nulls_last(), "url"))
    attempt = f"_writing-{uuid.uuid4().hex}"
    written = stored(sorted_rows.mapInArrow(_write(folder, attempt, file_bytes, least_revisit, date), MANIFEST), "written")
    manifest = f"{folder.rstrip('/')}/manifest"
    (written.orderBy("name").mapInArrow(_publish(folder), "name string, records long, bytes long, sha256 string")
     .write.parquet(manifest))
    system, root = pa.fs.FileSystem.from_uri(folder)
    if system.get_file_info(f"{root}/{attempt}").type != pa.fs.FileType.NotFound:
        system.delete_dir(f"{root}/{attempt}")
    return records.sparkSession.read.parquet(manifest)


def parse_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``WARC headers, HTTP headers, payload`` of each record in a compressed archive."""
    def headers(lines: Iterator[bytes]) -> dict[str, str]:
        return {k.lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}

    with gzip.GzipFile(fileobj=stream) as archive:
        while first := archive.readline():
            if not first.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {first[:40]!r}")
            warc = headers(iter(archive.readline, b"\r\n"))
            block = archive.read(int(warc["content-length"]))
            if archive.read(4) != b"\r\n\r\n" or f"sha1:{base32_sha1(block)}" != warc["warc-block-digest"]:
                raise ValueError(f"damaged record {warc['warc-record-id']}")
            http, _, payload = block.partition(b"\r\n\r\n")
            yield warc, headers(iter(http.split(b"\r\n")[1:])), payload


def _read(folder: str, with_payload: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pa.fs.FileSystem.from_uri(folder)
        for name in (n for batch in batches for n in batch["name"].to_pylist()):
            found, held = [], 0
            with system.open_input_stream(f"{root}/{name}") as stream:
                for warc, http, payload in parse_records(stream):
                    revisit = warc["warc-type"] == "revisit"
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and base32_sha1(payload) != digest:
                        raise ValueError(f"damaged payload in {warc['warc-record-id']}")
                    found.append({
                        "key": record_key(warc["warc-record-id"][10:-1]), "url": warc.get("warc-target-uri"),
                        "payload_bytes": int(http["content-length"]), "payload_digest": digest, "record_type": warc["warc-type"],
                        "refers_to": record_key(warc["warc-refers-to"][10:-1]) if revisit else None,
                        "payload": payload if with_payload and not revisit else None})
                    held += len(payload) if with_payload else 200
                    if held >= 1 << 23:
                        yield pa.RecordBatch.from_pylist(found, SCHEMA)
                        found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, SCHEMA)
    return rows


SCHEMA = pa.schema([("key", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives that the folder's manifest names, one task per file; digests are checked."""
    names = spark.read.parquet(f"{folder.rstrip('/')}/manifest").select("name")
    return names.repartition(max(1, names.count()), "name").mapInArrow(
        _read(folder, with_payload), "key long, url string, payload_bytes long, payload_digest string, record_type string, "
                                     "refers_to long, payload binary")
