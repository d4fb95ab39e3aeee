"""Web archives (WARC) compressed record by record with Zstandard and a shared dictionary.

An archive opens with a skippable frame that holds its dictionary. Each record
is a frame of its own, so a reader can start at any of them. Archives are
written and read by Spark's own file sources, on any storage they support: a
row of the text writer is one frame, and the "line separator" is an empty
skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import struct
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import new_run_dir
from tableworks.sources.parquet import scan_table, table_path

FRAME = 0xFD2FB528  # magic number of a data frame
DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds the dictionary
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

DICTIONARY_BYTES = 32 << 10
SAMPLES, SAMPLE_BYTES = 100, 8 << 10
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 16 << 10
BATCH_RECORDS = 500

RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


class ArchiveError(ValueError):
    """An archive that breaks the format: a bad frame, header or length."""


def build_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record. A revisit has no block; its headers describe the payload it stands for."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
        ("WARC-Refers-To", f"<{refers_to}>" if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Length", str(len(block))),
    ]
    lines = [f"{k}: {' '.join(v.split())}" for k, v in headers if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; raises :class:`ArchiveError` unless its headers and lengths hold."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("a record does not begin with a WARC version and headers")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise ArchiveError(f"not a header: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "content-length"} - headers.keys()
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ArchiveError(f"a record's block is not of the stated {length} bytes")
    block = rest[:-4]
    kind, payload = headers["warc-type"], block
    if headers.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]  # HTTP headers come before the payload
    digest = payload_digest(headers.get("warc-payload-digest"))
    if kind == "response" and digest and ":" not in digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ArchiveError(f"the payload of {headers['warc-record-id']} does not match its digest")
    return {
        "record_id": headers["warc-record-id"].strip("<>"),
        "record_type": kind,
        "url": headers.get("warc-target-uri"),
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "payload_digest": digest,
        "payload_bytes": int(headers.get("warc-payload-length", len(payload))),
        "payload": None if kind == "revisit" else payload,
    }


def payload_digest(header: str | None) -> str | None:
    """A SHA-1 digest as lower-case hex, whether the header has it in hex or, as most crawlers write it, in base 32.

    Digests of other kinds stay as they are, with their name.
    """
    name, _, value = (header or "").partition(":")
    if name.lower() != "sha1":
        return header
    try:
        return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()
    except binascii.Error as error:
        raise ArchiveError(f"not a digest: {header!r}") from error


def read_archive(content: bytes) -> Iterator[dict]:
    """Every record of one archive, in order."""
    at, dictionary = 0, None
    reader = zstandard.ZstdDecompressor()
    view = memoryview(content)
    while at < len(content):
        if at + 8 > len(content):
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", content, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(content):
                raise ArchiveError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_FRAME:
                words = content[8 : 8 + size]
                if words[:4] == struct.pack("<I", FRAME):  # the dictionary may itself be compressed
                    words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
                dictionary = zstandard.ZstdCompressionDict(words)
                reader = zstandard.ZstdDecompressor(dict_data=dictionary)
            at += 8 + size
        elif magic == FRAME:
            frame, record = reader.decompressobj(), []
            while not frame.eof:
                if at == len(content):
                    raise ArchiveError("the archive ends within a record")
                piece = view[at : at + READ_BYTES]
                try:
                    record.append(frame.decompress(piece))
                except zstandard.ZstdError as error:
                    raise ArchiveError(f"a broken frame near byte {at}: {error}") from error
                at += len(piece) - len(frame.unused_data)
            yield parse_record(b"".join(record))
        else:
            raise ArchiveError(f"no frame begins at byte {at}")


def _frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The frames of one archive; the dictionary is trained on its first records."""
    writer = None
    for rows in batches:
        records = [
            build_record(r.record_id, r.url, bytes(r.payload), r.digest, r.refers_to)
            for r in rows.astype(object).where(rows.notna(), None).itertuples()
        ]
        frames = []
        if writer is None and records:
            try:
                sample = [r[:SAMPLE_BYTES] for r in records[:SAMPLES]]
                dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=200, d=8)
                content = dictionary.as_bytes()
                frames.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            except zstandard.ZstdError:  # too little to train on: an archive without a dictionary
                dictionary = None
            writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        yield pd.DataFrame({"frame": frames + [writer.compress(r) for r in records]})


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_shared: int = 1000,
) -> None:
    """Write every page as a record into new archives under ``path``, of about ``ARCHIVE_BYTES`` each before compression.

    Of pages whose payloads are equal and at least ``least_shared`` bytes long, the one with the
    largest id is stored as a response and the others as revisits of it. Record ids are
    ``urn:<id_column>:<id>``.

    A null payload is empty; a null URL leaves its header out. A page without an id revisits an
    equal page that has one. Rows that repeat the largest id are all responses.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    urn = f"urn:{id_column}:"
    pages = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha1("payload")).withColumn("row", F.struct("id", "url", "digest"))
    long_enough = F.length("payload") >= least_shared

    # What revisits what is settled without payloads. These then cross the network once, dealt into archives by the
    # same key that joins them to the outcome.
    narrow = pages.where(long_enough).select("row", "id", "digest")
    stored = narrow.groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    revisits = narrow.join(stored, "digest").where(~F.col("id").eqNullSafe(F.col("stored")))
    revisits = revisits.where("stored is not null").groupBy("row").agg(F.first("stored").cast("string").alias("stored"))

    total = pages.agg(F.sum(F.length("payload"))).first()[0] or 0
    dealt = pages.repartition(total // ARCHIVE_BYTES + 1, "row").join(revisits, "row", "left")
    records = dealt.select(
        F.concat(F.lit(urn), F.coalesce(F.col("id").cast("string"), F.lit("none"))).alias("record_id"),
        "url",
        "payload",
        "digest",
        F.concat(F.lit(urn), "stored").alias("refers_to"),
    )
    frames = records.mapInPandas(_frames, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``; fails on one that breaks the format.

    ``payload`` is null for revisits, and for all records unless ``payloads`` are asked for.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for files in batches for c in files["content"]):
            found = read_archive(content)
            while some := list(islice(found, BATCH_RECORDS)):
                yield pd.DataFrame(some).assign(**({} if payloads else {"payload": None}))

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, RECORD)


def run_web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as it reads back from newly written archives."""
    path = f"{new_run_dir(spark, 'web-archives')}/archives"
    write_archives(scan_table(spark, table_path(source_dir, "pages")), path)
    return read_archives(spark, path, payloads=False).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id("refers_to").alias("refers_to"),
    )


def _page_id(record_id: str) -> Column:
    return F.substring_index(record_id, ":", -1).try_cast("bigint")
