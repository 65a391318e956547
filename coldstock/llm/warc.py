"""WARC archives with a two-level capture index.

Pages are dealt out by sorted key: the host reversed, then the rest of the URL. Each task
writes its range as one archive of gzipped WARC records, and beside it the index of those
records, sorted and gzipped in blocks of ``BLOCK`` lines. The directory has one row per
archive with the first key, place and length of each block. To look up a URL, the directory
is searched by halves, one block is read and searched, then the record itself is read; no
file is read whole.

Records with equal payloads of at least ``min_revisit`` bytes are stored once, by the page
with the largest id; the others are revisit records that refer to it. A null page body is an
empty payload. Null URLs have an empty key. Files are written under a name of the task
attempt, and the directory lists only those of tasks that succeeded, so a lost executor
leaves nothing half done behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldstock.llm.textarrays import slices
from coldstock.session import new_run_folder

BLOCK = 500
READ = "page_id long, key string, payload binary, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then path and query, in lower case."""
    parts = lambda i: F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]*)([^#]*)", i)
    host = F.array_join(F.reverse(F.split(parts(1), r"\.")), ",")
    return F.concat(host, F.lit(")"), parts(2))


def _record(kind: str, page: int, url: str, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "".join(f"{k}: {str(v).replace(chr(13), '').replace(chr(10), '')}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 0, partitions: int | None = None) -> DataFrame:
    """Write ``pages`` (id, url, html) to archives in ``folder`` and return their directory.

    ``folder`` must be one that all executors see. The directory is stored there as well.
    """
    spark = pages.sparkSession
    pages = pages.toDF("page", "url", "html").select(
        F.col("page").cast("long"), F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("body")
    )
    pages = pages.withColumn("sha1", F.unhex(F.sha1("body")))
    copies = pages.where(F.length("body") >= min_revisit).groupBy("sha1").agg(F.max("page").alias("first"), F.count("*").alias("n"))
    pages = pages.withColumn("key", url_key(F.col("url")))
    # Page bodies are shuffled once: what a revisit refers to travels as a short row ahead of its page.
    first = pages.select("key", "page", "sha1").join(copies.where("n > 1").select("sha1", "first"), "sha1")
    first = first.where("page < first").select("key", "page", "sha1", F.col("first").alias("refers_to")).distinct()
    pages = pages.select("key", "page", "sha1", "url", "body").unionByName(first, allowMissingColumns=True)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = pages.repartitionByRange(parts, "key", "page").sortWithinPartitions("key", "page", F.col("refers_to").asc_nulls_last())
    target = folder if "://" in folder else f"file://{folder}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(target)
        store.create_dir(root)
        name, lines = uuid.uuid4().hex, []
        keys, offsets = [], [0]
        archive, index = (store.open_output_stream(f"{root}/{name}.{end}", compression=None) for end in ("warc.gz", "cdx.gz"))

        def close_block() -> None:
            keys.append(lines[0][0])
            offsets.append(offsets[-1] + index.write(gzip.compress("".join(json.dumps(x) + "\n" for x in lines).encode(), 6)))
            lines.clear()

        at, last, refers = 0, None, {}
        for batch in slices(batches, "body"):
            for row in batch.to_pylist():
                if row["refers_to"] is not None:
                    refers = {k: v for k, v in refers.items() if k[0] == row["page"]}
                    refers[row["page"], row["sha1"]] = row["refers_to"]
                    continue
                digest, body = base64.b32encode(row["sha1"]).decode(), row["body"]
                source = refers.get((row["page"], row["sha1"]))
                kind, payload = ("response", body) if source is None else ("revisit", b"")
                record = gzip.compress(_record(kind, row["page"], row["url"], digest, source, payload), 6)
                archive.write(record)
                last = row["key"]
                lines.append([last, row["page"], at, len(record), len(body)])
                at += len(record)
                if len(lines) == BLOCK:
                    close_block()
        if lines:
            close_block()
        archive.close()
        index.close()
        if keys:
            entry = {"name": name, "keys": keys, "last": last, "offsets": offsets}
            yield pa.RecordBatch.from_pylist([entry], pa.schema([
                ("name", pa.string()), ("keys", pa.list_(pa.string())), ("last", pa.string()), ("offsets", pa.list_(pa.int64())),
            ]))

    directory = ordered.mapInArrow(write, "name string, keys array<string>, last string, offsets array<long>")
    directory.write.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/directory")


class Archives:
    """Range reads from the archives of one folder, inside a task."""

    def __init__(self, folder: str):
        self.store, self.root = pafs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")

    def _read(self, file: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
        with self.store.open_input_file(f"{self.root}/{file}") as f:
            for at, size in ranges:
                f.seek(at)
                yield f.read(size)

    def block(self, name: str, start: int, end: int) -> list[list]:
        """Index lines ``[key, page, offset, length, payload size]`` of one block."""
        (data,) = self._read(f"{name}.cdx.gz", [(start, end - start)])
        return [json.loads(line) for line in gzip.decompress(data).splitlines()]

    def records(self, name: str, lines: list[list]) -> Iterator[dict]:
        """Read the records of index lines, as rows of ``READ``."""
        places = [(line[2], line[3]) for line in lines]
        for line, data in zip(lines, self._read(f"{name}.warc.gz", places), strict=True):
            headers, payload = read_record(data)
            refers = headers.get("WARC-Refers-To")
            yield {
                "page_id": line[1],
                "key": line[0],
                "payload": payload,
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "record_type": headers["WARC-Type"],
                "refers_to": int(refers[len("<urn:page:") : -1]) if refers else None,
                "payload_bytes": line[4],
            }


SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("key", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
])
ROWS = f"{READ}, payload_bytes long"


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """All records of the archives, one task per group of index blocks.

    ``payload`` is empty for revisits; ``payload_bytes`` is the size of the full payload.
    A response whose bytes do not have the digest in its header raises an error.
    """
    blocks = directory.select("name", F.posexplode("keys").alias("i", "key"), "offsets")
    blocks = blocks.select("name", F.col("offsets")[F.col("i")].alias("start"), F.col("offsets")[F.col("i") + 1].alias("end"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows = list(archives.records(row["name"], archives.block(**row)))
                for x in rows:
                    if x["record_type"] == "response":
                        digest = base64.b32encode(hashlib.sha1(x["payload"]).digest()).decode()
                        if digest != x["payload_digest"] or len(x["payload"]) != x["payload_bytes"]:
                            raise ValueError(f"damaged record of page {x['page_id']} in {row['name']}")
                yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return blocks.repartition("name", "start").mapInArrow(read, ROWS)


def look_up(urls: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Records captured for ``urls`` (one column), found through the index.

    Each URL meets the archives whose key range holds it; the directory has one short row for
    each archive, and the block keys are read only where they are searched.
    """
    wanted = urls.select(url_key(F.col(urls.columns[0])).alias("wanted")).distinct()
    ranges = directory.withColumn("from", F.col("keys")[0])
    found = wanted.join(ranges, (F.col("wanted") >= F.col("from")) & (F.col("wanted") <= F.col("last")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder)
        for batch in batches:
            for row in batch.to_pylist():
                key, keys, offsets = row["wanted"].encode(), [k.encode() for k in row["keys"]], row["offsets"]
                for i in range(max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)):
                    lines = [x for x in archives.block(row["name"], offsets[i], offsets[i + 1]) if x[0].encode() == key]
                    yield pa.RecordBatch.from_pylist(list(archives.records(row["name"], lines)), SCHEMA)

    return found.select("wanted", "name", "keys", "offsets").mapInArrow(read, ROWS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and read all of them back through the capture index.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` (response or revisit) and ``refers_to``.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    folder = new_run_folder(spark, "warc")
    return read_archives(write_archives(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
