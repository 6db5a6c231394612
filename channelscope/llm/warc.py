"""WARC archives compressed with Zstandard and a dictionary.

An archive starts with a skippable frame that holds the compression
dictionary; every record follows as a frame of its own, so a reader can start
at any record. Of pages with the same payload one is stored as a response and
the others as revisits that refer to it.

Archives go to the storage that all executors share. A task writes each under
a name of its own and reports it; archives of tasks that were lost are never
reported, and so never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import IO
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.common import new_folder, stored
from channelscope.llm.files import filesystem_of

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 64 << 20
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
_READ = 1 << 20


class WarcError(ValueError):
    """An archive or record that does not follow the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def build_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with the payload, or a revisit of the page ``refers_to`` without it."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id(page_id)}",
        # A page without an address is known by its id.
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:page:{page_id}'}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
        ]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_archive(out: IO[bytes], records: Iterable[bytes], dictionary: bytes) -> None:
    """The dictionary frame, if there is a dictionary, then one frame per record."""
    options = {}
    if dictionary:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=True, write_checksum=True, **options)
    for record in records:
        out.write(compressor.compress(record))


def read_archive(source: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record; never more than one record in memory.

    Raises ``WarcError`` for a broken frame, header or length.
    """
    data = source.read(8)
    options = {}
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:])[0]
        dictionary = source.read(size)
        if len(dictionary) != size:
            raise WarcError("the dictionary frame is cut off")
        if dictionary.startswith(ZSTD_MAGIC):
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
        data = b""
    decompressor = zstandard.ZstdDecompressor(**options)
    data = data or source.read(_READ)
    while data:
        frame = decompressor.decompressobj()
        record = []
        try:
            while True:
                record.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else source.read(_READ)
                if frame.eof:
                    break
                if not data:
                    raise WarcError("the last frame is cut off")
        except zstandard.ZstdError as e:
            raise WarcError(f"a frame cannot be decoded: {e}") from e
        yield parse_record(b"".join(record))
        data = data or source.read(_READ)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise WarcError(f"no WARC header: {record[:40]!r}")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise WarcError(f"a header line without a colon: {line!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing or not headers["content-length"].isdigit():
        raise WarcError(f"missing or bad headers: {sorted(missing) or 'content-length'}")
    size = int(headers["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise WarcError(f"{headers['warc-record-id']} has {len(rest) - 4} bytes instead of {size}")
    return headers, rest[:size]


def page_of_record(headers: dict[str, str], block: bytes) -> dict:
    """The page that a record stands for; a response's payload is checked against its digest."""
    page = lambda urn: int(urn.removeprefix("<urn:page:").removesuffix(">"))
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(
        int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")
    )
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    response = headers["warc-type"] == "response"
    if response and (len(payload) != length or payload_digest(payload) != digest):
        raise WarcError(f"{headers['warc-record-id']}: the payload does not match its digest or length")
    return {
        "page_id": page(headers["warc-record-id"]),
        "url": headers["warc-target-uri"],
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": headers["warc-type"],
        "refers_to": None if response else page(headers["warc-refers-to"]),
        "payload": payload if response else None,
    }


def _train(samples: list[bytes]) -> bytes:
    """A dictionary from the first records of an archive; none if they are too few to learn from."""
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_pages(pages: DataFrame) -> DataFrame:
    """Store ``pages`` (``page_id``, ``url``, ``html``) in archives; returns one row (``archive``, ``records``) each.

    A null page is stored with an empty payload. Of pages with the same
    payload the largest ``page_id`` becomes the response. Rows that repeat a
    ``page_id`` become records of their own; of the repeats of a response all
    are responses.
    """
    folder = new_folder(pages.sparkSession, "warc")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).where(
        F.col("page_id").isNotNull()
    )
    digests = rows.withColumn("digest", F.sha2("payload", 256))
    # Only payloads that occur more than once are joined back, without the pages themselves.
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    linked = digests.join(shared.drop("n"), "digest", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = filesystem_of(folder)
        filesystem.create_dir(root, recursive=True)
        records = (
            build_record(p, u, bytes(h), None if pd.isna(r) else int(r))
            for b in batches
            for p, u, h, r in zip(b["page_id"], b["url"], b["payload"], b["refers_to"], strict=True)
        )
        first = next(records, None)
        while first is not None:
            samples, size = [first], len(first)
            for record in records:
                samples.append(record)
                size += len(record)
                if size >= SAMPLE_BYTES:
                    break
            written = 0
            first = None

            def part() -> Iterator[bytes]:
                nonlocal written, size, first
                for record in samples:
                    written += 1
                    yield record
                for record in records:
                    if size + len(record) > ARCHIVE_BYTES:
                        first = record
                        return
                    size += len(record)
                    written += 1
                    yield record

            name = f"{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(f"{root}/{name}") as out:
                write_archive(out, part(), _train(samples))
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [written]})

    return stored(linked.mapInPandas(write, "archive string, records long"), "warc-list")


PAGE_FIELDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,"
    " payload binary"
)


def read_pages(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The pages in ``archives`` (a column ``archive`` of paths): one row per record.

    Revisits have no payload, but the length and digest of the one they refer to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["archive"]:
                filesystem, path = filesystem_of(uri)
                rows, size = [], 0
                with filesystem.open_input_stream(path) as source:
                    for headers, block in read_archive(source):
                        row = page_of_record(headers, block)
                        size += len(block)
                        rows.append(row if with_payload else row | {"payload": None})
                        if len(rows) >= 5000 or size >= 32 << 20:
                            yield _frame(rows)
                            rows, size = [], 0
                if rows:
                    yield _frame(rows)

    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInPandas(read, PAGE_FIELDS)


def _frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows).astype({"refers_to": "Int64"})
