"""WARC archives compressed with Zstandard: one frame per record, a shared dictionary in front.

Tasks write archives into a shared folder and report their paths; only reported archives are read,
so files that a lost executor left behind do no harm. An archive starts with a skippable frame
that holds the dictionary. The reader decodes one frame at a time and checks every record's
version, headers, length and digest.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.tables import materialize
from playlens.session import work_path

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on at most so many payloads of at most so many bytes.
SAMPLE_PAYLOADS = 200
SAMPLE_PAYLOAD_BYTES = 64 << 10
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_SCHEMA = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")


class InvalidRecord(ValueError):
    """An archive or record that does not follow the format."""


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A Zstandard dictionary of the payloads; with too few of them, their plain content serves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(payloads)[:DICTIONARY_BYTES]


def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record; a revisit refers to the record with the same payload and leaves the payload out."""
    block = b"" if refers_to is not None else HTTP_HEAD + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"),
               ("WARC-Record-ID", f"<urn:record:{record_id}>"),
               ("WARC-Payload-Digest", f"sha1:{digest}"), ("X-Payload-Length", str(len(payload)))]
    if url is not None:
        headers.append(("WARC-Target-URI", " ".join(url.split())))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:record:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def decode_record(data: bytes) -> dict:
    """Parse and check one record; raises :class:`InvalidRecord`."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidRecord(f"not a WARC record: {version[:40]!r}")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "content-length"} - headers.keys()
    if missing:
        raise InvalidRecord(f"headers missing: {sorted(missing)}")
    if rest[-4:] != b"\r\n\r\n" or len(rest) - 4 != int(headers["content-length"]):
        raise InvalidRecord(f"length of {headers['warc-record-id']} is {len(rest) - 4}, not {headers['content-length']}")
    payload = rest[:-4].partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if payload is not None and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise InvalidRecord(f"payload of {headers['warc-record-id']} does not match its digest")

    def bare(name: str) -> str | None:
        return headers[name][1:-1].removeprefix("urn:record:") if name in headers else None

    return {"record_id": bare("warc-record-id"), "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": bare("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": int(headers.get("x-payload-length", len(payload or b""))), "payload": payload}


def read_frames(stream) -> Iterator[bytes]:
    """The decoded frames of an open archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise InvalidRecord("the archive does not start with a dictionary frame")
    content = stream.read(size)
    if len(content) != size:
        raise InvalidRecord("the dictionary frame is cut off")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
    data = stream.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                raise InvalidRecord("the last record is cut off")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(READ_BYTES)
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _archive_writer(folder: str, dictionary: bytes):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        stream, name, records, written = None, "", 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if stream is None:
                    name, records = f"{uuid.uuid4().hex}.warc.zst", 0
                    stream = system.open_output_stream(f"{root}/{name}")
                    written = stream.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                refers_to = None if pd.isna(row.refers_to) else str(row.refers_to)
                written += stream.write(compressor.compress(encode_record(
                    str(row.record_id), row.url, bytes(row.payload), row.digest, refers_to)))
                records += 1
                if written >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pd.DataFrame({"archive": [name], "records": [records]})
        if stream is not None:
            stream.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})

    return write


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per page below ``folder`` and return the finished archives (archive, records).

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one with the largest id
    is a response and the others revisit it. A null page is empty; other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    sample = rows.filter(F.length("payload").between(1, SAMPLE_PAYLOAD_BYTES)).select("record_id").orderBy(
        F.xxhash64("record_id"), "record_id").limit(SAMPLE_PAYLOADS)
    payloads = rows.join(F.broadcast(sample), "record_id").select("record_id", "payload").orderBy("record_id").collect()
    dictionary = train_dictionary([bytes(r["payload"]) for r in payloads])
    rows = rows.withColumn("digest", F.sha1("payload"))
    keepers = rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("record_id").alias("keeper"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    rows = rows.join(keepers, "digest", "left").withColumn("same", F.col("keeper").isNotNull() & (
        F.col("keeper") != F.col("record_id")))
    rows = rows.select("record_id", "url", "payload", "digest",
                       F.when(F.col("same"), F.col("keeper").cast("string")).alias("refers_to"))
    return materialize(rows.mapInPandas(_archive_writer(folder, dictionary), "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, *, payloads: bool = True) -> DataFrame:
    """The records of archives named in ``archives``, checked; payload is null for revisits.

    Without ``payloads`` the contents are still decoded and checked but not returned.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{name}") as stream:
                    for frame in read_frames(stream):
                        record = decode_record(frame)
                        if not payloads:
                            record["payload"] = None
                        rows.append(record)
                        held += len(record["payload"] or b"") + 500
                        if held > 4 * READ_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return archives.select("archive").repartition(F.col("archive")).mapInPandas(read, READ_SCHEMA)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives on the session's shared storage."""
    return work_path(spark, "warc")
