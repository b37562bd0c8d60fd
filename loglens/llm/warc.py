"""WARC archives of web pages with a two-level capture index.

Pages become WARC 1.1 records; a page whose payload another page already has
becomes a revisit record that refers to it.  The archives are indexed from what
was really written: capture lines sorted by reversed-host URL are compressed in
blocks, and a sparse directory keeps only the first and last key of each block.
A look-up finds the block in the directory, searches its lines by bisection and
reads just the record's bytes from the archive.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import pick
from loglens.session import stored

#: Smaller payloads are stored again instead of being referred to.
MIN_SHARED_BYTES = 100
#: Bytes of an archive file, about, and capture lines of an index block.
FILE_BYTES = 32 << 20
BLOCK_LINES = 1000

BREAK = "\r\n"
HTTP = f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}{BREAK}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "url_key string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string,"
    " refers_to bigint, file string, offset bigint, length bigint"
)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's captures lie together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").lower()
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + port + ")" + rest


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages that repeat the payload of a smaller page_id."""
    digests = stored(pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", "digest"), "warc_digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where("refers_to < last").drop("last")
    return stored(digests.join(shared, "digest").where("page_id > refers_to").distinct(), "warc_revisits")


def _record(html: Column) -> Column:
    """The text of a record, without the two line breaks that end it."""
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(html))

    def record_id(page: Column) -> Column:
        uuid = F.regexp_replace(F.md5(page.cast("string")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
        return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))

    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id(F.coalesce("page_id", F.lit(-1))),
        "WARC-Date": F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        # A line break in a URL would end the header.
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("refers_to"))),
        "X-Page-ID": F.col("page_id").cast("string"),
        "X-Refers-To-Page-ID": F.col("refers_to").cast("string"),
        "X-Payload-Length": F.octet_length(html).cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(BREAK + BREAK), block)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of equal payloads of at least ``MIN_SHARED_BYTES`` bytes the one with the
    smallest page_id is a response and the others revisit it.  A null html is
    empty, a null url leaves its header out, and a page without page_id is a
    response of its own.  Rows repeated under the smallest page_id are all
    responses.  Other columns are ignored.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    narrow = pick(pages, page_id="page_id", url="url", html="html").withColumn("html", html)
    digested = narrow.withColumn("digest", F.sha2("html", 256))
    revisits = _revisits(digested)
    size = narrow.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records = digested.join(revisits, ["page_id", "digest"], "left").select(_record(F.col("html")).alias("record"))
    (
        records.write.option("lineSep", BREAK + BREAK)
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 600))))
        .text(path)
    )


HEADER = re.compile(rb"([A-Za-z-]+): ([^\r\n]*)")


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], int, int, bytes]]:
    """(headers, offset, length, payload) of every record of an archive file."""
    at = 0
    while at < len(content):
        body = content.index(b"\r\n\r\n", at) + 4
        headers = {name.decode(): value.decode() for name, value in HEADER.findall(content[at:body])}
        end = body + int(headers["Content-Length"])
        yield headers, at, end - at, content[content.index(b"\r\n\r\n", body) + 4 : end]
        at = end + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures in an archive folder, read from the archive files themselves."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for headers, offset, length, payload in parse_records(bytes(content)):
                    response = headers["WARC-Type"] == "response"
                    url, refers_to = headers.get("WARC-Target-URI"), headers.get("X-Refers-To-Page-ID")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if response and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record at byte {offset} of {file}")
                    page = headers.get("X-Page-ID")
                    size = len(payload) if response else int(headers["X-Payload-Length"])
                    rows.append(
                        (url_key(url), page and int(page), url, headers["WARC-Type"], size, digest)
                        + (refers_to and int(refers_to), file, offset, length)
                    )
                names = [field.split()[0] for field in CAPTURE.split(", ")]
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, CAPTURE)


def write_index(captures: DataFrame, path: str) -> None:
    """Write the capture index to the new folder ``path``: ``blocks`` and ``directory``."""

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_LINES):
                part = batch.iloc[at : at + BLOCK_LINES]
                data = zlib.compress("\n".join(part["line"]).encode())
                keys = part["url_key"]
                yield pd.DataFrame({"first_key": [keys.iloc[0]], "last_key": [keys.iloc[-1]], "block": [data]})

    fields = F.struct(*[F.col(c) for c in captures.columns if c != "url_key"])
    lines = stored(captures, "warc_captures").select("url_key", "page_id", F.to_json(fields).alias("line"))
    blocks = (
        lines.repartitionByRange("url_key", "page_id")
        .sortWithinPartitions("url_key", "page_id")
        .select("url_key", F.to_json(F.struct("url_key", "line")).alias("line"))
        .mapInPandas(compress, "first_key string, last_key string, block binary")
        .withColumn("block_id", F.monotonically_increasing_id())
    )
    blocks.write.parquet(f"{path}/blocks")
    directory = captures.sparkSession.read.parquet(f"{path}/blocks").select("first_key", "last_key", "block_id")
    directory.sort("first_key").write.parquet(f"{path}/directory")


def _lines(block: bytes) -> list[dict]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Every capture of an index, in key order within each block."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["block"]:
                yield pd.DataFrame({"line": [line["line"] for line in _lines(block)]})

    lines = spark.read.parquet(f"{path}/blocks").select("block").mapInPandas(expand, "line string")
    return lines.select(F.from_json("line", CAPTURE).alias("c")).select("c.*").drop("url_key")


def find_captures(spark: SparkSession, path: str, url: str) -> list[dict]:
    """The captures of one URL, by way of the directory and its block."""
    key = url_key(url)
    near = spark.read.parquet(f"{path}/directory").where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    numbers = [row.block_id for row in near.select("block_id").toLocalIterator()]
    found = []
    for row in spark.read.parquet(f"{path}/blocks").where(F.col("block_id").isin(numbers)).toLocalIterator():
        lines = _lines(row.block)
        at = bisect_left(lines, key, key=lambda line: line["url_key"])
        while at < len(lines) and lines[at]["url_key"] == key:
            found.append(json.loads(lines[at]["line"]))
            at += 1
    return sorted(found, key=lambda capture: capture.get("page_id", -1))


def read_payload(spark: SparkSession, capture: dict) -> bytes:
    """The payload of a capture, reading only its record's bytes from the archive."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["offset"])
        record = bytes(stream.readNBytes(capture["length"]))
    finally:
        stream.close()
    return next(parse_records(record))[3]
