"""Web archives (WARC 1.1) written by many tasks at once, and read back.

Pages are dealt to shards by ranges of their ids, and each shard is written as a
row of gzip-compressed archives, starting the next file when one reaches its
size.  The borders between shards follow from the ids, and record headers, ids
and digests from the page alone, so a rerun writes the same files, byte for
byte, on any cluster.  Of pages with equal payloads the one with the smallest id is
stored as a response; the others become revisit records that point to it.

Tasks write under temporary names and report their files in a manifest that
Spark commits.  Only files in the manifest get their final names, and a second
manifest, written last, tells readers that the archive is whole.  What a lost
or repeated task leaves behind is never listed.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import written
from reelhouse.sources.tables import new_run_folder, read_table

FILE_BYTES = 64 << 20
BLOCK = 1 << 20
MOST_SHARDS = 10_000
PER_SHARD = 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "temporary string, file string, records bigint, bytes bigint"
RECORD = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
RECORD_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One archive record; a revisit keeps the HTTP headers and leaves the payload out."""
    digest = sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id, digest)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{sha1(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        lines += [
            f"WARC-Profile: {PROFILE}",
            f"WARC-Refers-To: {record_id(refers_to, digest)}",
            f"Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(data: bytes) -> bytes:
    """One gzip member; its header holds no time, so equal data gives equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def first_pages(payloads: DataFrame, least_bytes: int) -> DataFrame:
    """For pages whose payload others share: the digest and the smallest page id that has it."""
    keys = payloads.filter(F.col("page_id").isNotNull() & (F.col("bytes") >= least_bytes)).select("page_id", "sha1")
    firsts = keys.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return keys.distinct().join(firsts.drop("n"), "sha1")


def shard_borders(payloads: DataFrame) -> list[int]:
    """The first page id of each shard but the first, from the data alone.

    The number of shards grows with the square root of the bytes, as then both
    they and their sizes stay manageable: 175 shards for 30 GB, 10,000 for 100 TB.
    Their borders are quantiles of the ids with the smallest hashes, some
    PER_SHARD for each shard.
    """
    size = payloads.agg(F.count("page_id").alias("pages"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).first()
    shards = min(MOST_SHARDS, math.isqrt(size.bytes >> 20) + 1)
    share = PER_SHARD * shards / max(size.pages, 1)
    few = F.pmod(F.xxhash64("page_id"), F.lit(1 << 32)) < int(min(share, 1) * (1 << 32))
    ids = sorted(r[0] for r in payloads.filter(F.col("page_id").isNotNull() & few).select("page_id").distinct().collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


def shard_of(borders: list[int]) -> Column:
    """The shard of a row: the number of borders up to its page id.  Rows without an id are dealt by their payload.

    Borders are counted in blocks, so that a row is compared with few of them.
    """
    step = math.isqrt(len(borders)) + 1
    blocks = [borders[i : i + step] for i in range(0, len(borders), step)]
    if not blocks:
        return F.lit(0)

    def up_to_id(values: Column) -> Column:
        return F.size(F.filter(values, lambda border: border <= F.col("page_id")))

    longs = lambda values: "array(" + ",".join(f"{v}L" if v > -(1 << 63) else "bigint('-9223372036854775808')" for v in values) + ")"
    block = up_to_id(F.expr(longs([b[0] for b in blocks])))
    own = F.element_at(F.expr("array(" + ",".join(map(longs, blocks)) + ")"), F.greatest(block, F.lit(1)))
    by_id = F.greatest(block - 1, F.lit(0)) * step + up_to_id(own)
    return F.when(F.col("page_id").isNull(), F.pmod(F.xxhash64("html", "url"), F.lit(len(borders) + 1)).cast("int")).otherwise(by_id)


def write_archives(
    spark: SparkSession,
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    least_bytes: int = 0,
) -> DataFrame:
    """Write pages (page_id, url, html) as archives under a new folder; returns the manifest.

    Every row gives one record, repeated rows too: the first is the response and
    the others revisit it.  A missing html is an empty payload.  Pages without
    an id are always stored whole.  date is the archive's WARC-Date.
    """
    rows = pages.select(
        "page_id", F.lit(None).cast("bigint").alias("first"), F.lit(None).cast("string").alias("sha1"), "url", "html"
    )
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).cast("bigint").alias("bytes"))
    payloads = written(spark, digests, "payload-digests")
    borders = shard_borders(payloads)
    # The roles travel with the pages, ahead of their own page, so payloads are shuffled once.
    roles = first_pages(payloads, least_bytes).select(
        "page_id", "first", "sha1", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")
    )
    sorted_rows = (
        rows.unionByName(roles)
        .withColumn("shard", shard_of(borders))
        .repartitionById(len(borders) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", F.col("sha1").isNull(), F.sha1("html"), "html", "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/temporary")
        attempt = uuid.uuid4().hex[:12]
        done, out, name, size, n = [], None, "", 0, 0
        shard, files = None, 0
        page, firsts, stored = object(), {}, set()

        def close() -> None:
            if out is not None:
                out.close()
                done.append((f"temporary/{attempt}-{name}", name, n, size))

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, firsts, stored = row["page_id"], {}, set()
                if row["sha1"] is not None:
                    firsts[row["sha1"]] = row["first"]
                    continue
                payload = (row["html"] or "").encode()
                digest = hashlib.sha1(payload).hexdigest()
                refers_to = firsts.get(digest)
                if refers_to == page and digest not in stored:
                    refers_to = None
                stored.add(digest)
                data = compressed(record(page, row["url"], payload, date, refers_to))
                if row["shard"] != shard or size + len(data) > file_bytes:
                    close()
                    files = files + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name, size, n = f"pages-{shard:06d}-{files:06d}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/temporary/{attempt}-{name}", compression=None)
                out.write(data)
                size, n = size + len(data), n + 1
        close()
        columns = list(zip(*done)) or [[], [], [], []]
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["temporary", "file", "records", "bytes"]
        )

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                temporary, final = f"{root}/{row['temporary']}", f"{root}/{row['file']}"
                # A repeated task finds its files renamed already.
                if store.get_file_info(temporary).type != fs.FileType.NotFound:
                    store.move(temporary, final)
            yield batch

    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/staged")
    spark.read.schema(MANIFEST).parquet(f"{folder}/staged").mapInArrow(publish, MANIFEST).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def members(source) -> Iterator[bytes]:
    """The records of an archive, each a gzip member, without holding the whole file."""
    unpacker, parts = zlib.decompressobj(31), []
    data = source.read(BLOCK)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or source.read(BLOCK)


def headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def parsed(data: bytes) -> tuple:
    """The fields of RECORD; the payload of a response is measured and digested anew."""
    head, rest = data.split(b"\r\n\r\n", 1)
    warc = headers(head)
    http, payload = rest[: int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    whole = warc["WARC-Type"] == "response"
    number = lambda name: int(warc[name]) if name in warc else None
    return (
        number("Page-ID"),
        warc["WARC-Target-URI"],
        len(payload) if whole else int(headers(http)["Content-Length"]),
        sha1(payload) if whole else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
        warc["WARC-Type"],
        number("Refers-To-Page-ID"),
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives that the folder's manifest lists."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for data in members(source):
                        rows.append(parsed(data))
                        if len(rows) == 5000:
                            yield as_batch(rows)
                            rows = []
                yield as_batch(rows)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    return files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(read, RECORD)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in RECORD_ARROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, RECORD_ARROW)], schema=RECORD_ARROW
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back."""
    folder = new_run_folder(spark, "archives")
    write_archives(spark, read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
