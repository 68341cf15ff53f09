"""WARC archives: written as one gzip stream, normalised to one gzip member per record.

Crawlers often store a whole archive as a single gzip stream, from which no record can be
read without inflating everything before it. The normaliser inflates such a stream once
and writes every record as a gzip member of its own, with a sidecar index of offsets, so
any record can then be fetched with one ranged read. Records whose payload another record
already holds become revisits of that record.

Archives are named by a table of paths. A task writes its archive under a name of its own
and only reports the name when the file is complete, so a repeated or lost task leaves at
most an unlisted file behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobsift.llm.tables import stored

CHUNK = 1 << 20
WRITTEN = pa.schema([("archive", pa.string()), ("page_id", pa.int64()), ("payload_digest", pa.string())])
INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                   ("payload_digest", pa.string())])
PAGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, the usual form in archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_for(path: str, mode: str):
    """A stream on any file system that Arrow knows, by URI or plain path."""
    fs, inner = pyarrow.fs.FileSystem.from_uri(path)
    if mode == "r":
        return fs.open_input_stream(inner, compression=None)
    fs.create_dir(inner.rpartition("/")[0], recursive=True)
    return fs.open_output_stream(inner, compression=None)


def header_value(text: str | None) -> str:
    """A value that cannot break out of its header line; null becomes empty."""
    return "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in text or "")


def record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None = None) -> bytes:
    """One record holding an HTTP response, or only its headers if it revisits another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {header_value(url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>",
                      "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def inflated(stream) -> Iterator[bytes]:
    """The content of a gzip stream of one or many members, in bounded pieces."""
    member = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield member.decompress(data, CHUNK)
            data = member.unconsumed_tail
            if member.eof:
                data = member.unused_data
                member = zlib.decompressobj(31)
    yield member.flush()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a gzipped archive, read in one go from start to end."""
    pieces, held = inflated(stream), bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in held):
        head = bytes(held[:held.index(b"\r\n\r\n")])
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        start, size = len(head) + 4, int(headers["Content-Length"])
        if not fill(lambda: len(held) >= start + size + 4):
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut off")
        yield headers, bytes(held[start:start + size])
        del held[:start + size + 4]


def page_of(header: str) -> int:
    return int(header.removeprefix("<urn:page:").removesuffix(">"))


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def one_task_each(archives: DataFrame) -> DataFrame:
    """Deal a short table of archives out so that each can be worked on in a task of its own."""
    return archives.repartition(max(1, archives.count()))


def write_monolithic(pages: DataFrame, folder: str, most_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each.

    Every row becomes a response record with its html in UTF-8; null html is an empty
    payload, and rows without a page_id are left out. An archive holds about
    ``most_bytes`` before compression, or one larger page. Returns one row per record:
    archive, page_id, payload_digest.
    """

    def write(batches):
        out = None
        for batch in batches:
            written = []
            for page_id, url, html in rows_of(batch):
                if out is None:
                    path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    out, gz = open_for(path, "w"), zlib.compressobj(6, zlib.DEFLATED, 31)
                payload = (html or "").encode()
                found = digest(payload)
                data = record(page_id, url, payload, found)
                out.write(gz.compress(data))
                size += len(data)
                written.append((path, page_id, found))
                if size >= most_bytes:
                    out.write(gz.flush())
                    out.close()
                    out = None
            yield batch_of(written, WRITTEN)
        if out is not None:
            out.write(gz.flush())
            out.close()

    rows = pages.select(F.col("page_id").cast("long"), "url", "html").where("page_id is not null")
    return rows.mapInArrow(write, from_arrow_schema(WRITTEN))


def revisits(written: DataFrame) -> DataFrame:
    """Of the records with equal payloads, all but that with the smallest id: archive, page_id, payload_digest, refers_to.

    Rows that repeat an id are told apart by their payload. Those that also repeat the
    payload all count as the same record and stay responses if its id is the smallest.
    """
    first = written.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return written.join(first, "payload_digest").where("page_id <> refers_to").select("archive", "page_id", "payload_digest", "refers_to")


def normalise(archives: DataFrame, repeated: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive as one gzip member per record, with an index beside it.

    ``archives`` names the archives (archive); ``repeated`` lists the records to turn into
    revisits (archive, page_id, payload_digest, refers_to). Each task streams through one archive at a
    time; beside it, it holds only that archive's revisits. Returns the index, which each
    new archive also has as a tab-separated file of the same name ending in ``.idx``.
    """

    def rewrite(batches):
        for batch in batches:
            for source, listed in rows_of(batch):
                refers = {(r["page_id"], r["payload_digest"]): r["refers_to"] for r in listed or []}
                path, offset, index = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                with open_for(source, "r") as stream, open_for(path, "w") as out:
                    for headers, block in records(stream):
                        page_id, found = page_of(headers["WARC-Record-ID"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        payload = block.partition(b"\r\n\r\n")[2]
                        gz = zlib.compressobj(6, zlib.DEFLATED, 31)
                        data = gz.compress(record(page_id, headers["WARC-Target-URI"], payload, found, refers.get((page_id, found)))) + gz.flush()
                        out.write(data)
                        index.append((path, offset, len(data), page_id, found))
                        offset += len(data)
                with open_for(path + ".idx", "w") as side:
                    for _, at, length, page_id, found in index:
                        side.write(f"{page_id}\t{found}\t{at}\t{length}\n".encode())
                yield batch_of(index, INDEX)

    own = repeated.groupBy("archive").agg(F.collect_list(F.struct("page_id", "payload_digest", "refers_to")).alias("repeated"))
    return one_task_each(archives.join(own, "archive", "left")).mapInArrow(rewrite, from_arrow_schema(INDEX))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the named archives, checked against its digest.

    A revisit's payload is null; its payload_bytes and payload_digest are those of the
    record that it refers to.
    """

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_for(path, "r") as stream:
                    for headers, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        found = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        revisit = headers["WARC-Type"] == "revisit"
                        if not revisit and digest(payload) != found:
                            raise ValueError(f"{path}: the payload of {headers['WARC-Record-ID']} does not match its digest")
                        rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                     int(http.rpartition(b"Content-Length: ")[2]), found, headers["WARC-Type"],
                                     page_of(headers["WARC-Refers-To"]) if revisit else None, None if revisit else payload))
                        held += len(block)
                        if held >= 16 * CHUNK:
                            yield batch_of(rows, PAGES)
                            rows, held = [], 0
                yield batch_of(rows, PAGES)

    return one_task_each(archives).mapInArrow(read, from_arrow_schema(PAGES))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as normalised archives under ``folder`` and return the names of the archives."""
    written = stored(write_monolithic(pages, f"{folder}/monolithic"), folder, "written")
    index = normalise(written.select("archive").distinct(), revisits(written), f"{folder}/archives")
    return stored(index, folder, "index").select("archive").distinct()
