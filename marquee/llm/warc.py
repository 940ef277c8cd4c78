"""Web archives written and read as chunked records.

Payloads that occur more than once are stored in one response record; the other
pages get revisit records that name it.  The reader streams an archive into
rows of one chunk each, carrying the running length and digest, so no record
has to fit in memory.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import files

CHUNK_BYTES = 1 << 20
# Rows of a batch hold about this many bytes together.
BATCH_BYTES = 8 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, refers_to string, target_uri string, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def record_head(page_id: str, url: str | None, n_bytes: int, digest: bytes, refers_to: str | None, date: str) -> bytes:
    """Header of a record and of the stored HTTP response, up to the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    uri = quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {uri}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(http) + (0 if refers_to else n_bytes)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a record; returns the archives' ``path``s.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with the
    largest ``page_id`` is the response and the others revisit it.  A null
    payload counts as empty; rows without ``page_id`` are not written.  Repeated
    rows each get a record of the same type.
    """
    folder, date = files.as_uri(folder), date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        with files.new_file(path) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
                        member.write(record_head(row.page_id, row.url, len(row.payload), row.digest, row.refers_to, date))
                        if not row.refers_to:
                            for at in range(0, len(row.payload), CHUNK_BYTES):
                                member.write(memoryview(row.payload)[at:at + CHUNK_BYTES])
                        member.write(b"\r\n\r\n")
        yield pd.DataFrame({"path": [path]})

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.where("page_id is not null").select("page_id", F.col("url").cast("string"), payload.alias("payload"))
            .withColumn("digest", F.unhex(F.sha1("payload"))))
    latest = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("latest"))
    other = F.when(F.col("page_id") != F.col("latest"), F.col("latest").cast("string"))
    return (rows.join(latest, "digest", "left")
            .select(F.col("page_id").cast("string"), "url", "payload", "digest", other.alias("refers_to"))
            .mapInPandas(write, "path string"))


def _record(stream: gzip.GzipFile) -> dict[str, str] | None:
    """The header fields of the next record; None at the end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _bare(value: str | None) -> str | None:
    return value.removeprefix("<urn:page:").removesuffix(">") if value else None


def record_chunks(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[tuple]:
    """Chunks of every record; a record without payload has one empty chunk.

    Length and digest cover the payload up to the chunk.  A revisit has those
    of the payload it stands for, from its headers.
    """
    while (head := _record(stream)) is not None:
        left, http = int(head["content-length"]), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            left -= len(line)
            name, _, value = line.decode("utf-8").partition(":")
            http[name.lower()] = value.strip()
        left -= len(line)
        fixed = _bare(head["warc-record-id"]), head["warc-type"], _bare(head.get("warc-refers-to")), head["warc-target-uri"]
        if head["warc-type"] == "revisit":
            yield *fixed, 0, b"", int(http["content-length"]), head["warc-payload-digest"].removeprefix("sha1:"), True
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {fixed[0]} is cut off")
            left, done = left - len(data), done + len(data)
            digest.update(data)
            yield *fixed, number, data, done, b32encode(digest.digest()).decode(), not left
            number += 1


def read_archives(paths: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of the archives named in ``paths`` (column ``path``).

    One row per record and chunk number, with the chunk's ``data`` and the
    length and base32 SHA-1 digest of the payload so far; ``last`` marks the
    row where they cover the whole payload.
    """
    names = [part.split()[0] for part in CHUNKS.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                with files.open_file(path) as file, gzip.GzipFile(fileobj=file) as stream:
                    rows, size = [], 0
                    for row in record_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[5]) + 500
                        if size >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    return paths.select("path").mapInPandas(read, CHUNKS)
