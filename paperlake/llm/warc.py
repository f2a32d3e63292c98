"""Web archives with a shared Zstandard dictionary: written from pages by Spark tasks, and read back.

Each ``.warc.zst`` file begins with a skippable frame that holds the dictionary, and every record is
a frame of its own, so one record can be read without the others. Of pages with equal payloads one
is archived whole and the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.session import stored

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLE_RECORDS, SAMPLE_BYTES = 500, 16 * 1024
FILE_BYTES = 16 << 20
BROADCAST_ROWS = 2_000_000
#: Says that line breaks and percent signs of the address are escaped; other addresses are written as they are.
ESCAPED = "X-Escaped-Target-URI"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` it is a revisit and leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:x-page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None and ("\r" in url or "\n" in url):
        head += ["WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"), f"{ESCAPED}: yes"]
    elif url is not None:
        head.append("WARC-Target-URI: " + url)
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of sample records; empty if they are too few to build one from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


def _write(folder: str, dictionary: bytes, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        leading = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        out, name, count = None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(leading)
                out.write(packer.compress(record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)))
                count += 1
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})
    return run


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive every page below ``folder``, which all executors share; returns the files' ``name`` and ``records``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null html is an empty payload. Of pages with
    equal payloads of at least ``min_bytes`` bytes the one with the largest ``page_id`` is a response
    and the others are revisits of it. Smaller payloads, and pages with a null id, are all responses.
    Repeated rows are each archived. An empty table writes no files.

    A file is closed once it holds ``file_bytes``. A task that is run again writes new files; only
    those in the returned table belong to the archive.
    """
    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    narrow = plain.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha2("html", 256).alias("_digest")).where("page_id is not null")
    last = narrow.groupBy("_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1")
    revisits = stored(narrow.join(last, "_digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct())
    few = revisits.count() <= BROADCAST_ROWS
    rows = plain.join(F.broadcast(revisits) if few else revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")

    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # Ids are chosen first, so that no other page is sent to the driver.
    ids = plain.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).collect()
    chosen = plain.where(F.col("page_id").isin([r.page_id for r in ids])).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html"))
    sample = chosen.limit(SAMPLE_RECORDS).collect()
    dictionary = build_dictionary([record(r.page_id, r.url, r.html.encode(), None, date) for r in sample])
    _file_system(folder)[0].create_dir(_file_system(folder)[1])
    return stored(rows.mapInArrow(_write(folder, dictionary, date, file_bytes), "name string, records long"))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Header fields, payload and full payload length of each record in one archive file."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = archive[8:8 + size]
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    stream = io.BufferedReader(unpacker.stream_reader(io.BytesIO(archive[8 + size:]), read_across_frames=True))
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("a record does not begin with its version")
        head = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            head[name] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        yield head, payload, int(http.rpartition(b"Content-Length: ")[2])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda value: int(value[len("<urn:x-page:"):-1]) if value and value != "<urn:x-page:>" else None
    for batch in batches:
        for archive in batch.column(0):
            rows = []
            for head, payload, full in records(archive.as_py()):
                digest, whole = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                if whole and (payload_digest(payload) != digest or len(payload) != full):
                    raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
                url = head.get("WARC-Target-URI")
                if ESCAPED in head:
                    url = url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                rows.append({
                    "page_id": page(head["WARC-Record-ID"]), "url": url,
                    "record_type": head["WARC-Type"], "refers_to": page(head.get("WARC-Refers-To")), "payload_bytes": full, "payload_digest": digest, "payload": payload if whole else None,
                })
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


_ARROW = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The records of the listed archive files: ids, type, payload with its full length and digest, null for revisits.

    Payloads are checked against their digests; a damaged one fails the job.
    """
    if files.isEmpty():
        return spark.createDataFrame([], _RECORDS)
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    listed = found.withColumn("name", F.substring_index("path", "/", -1)).join(files.select("name"), "name", "left_semi")
    return listed.select("content").mapInArrow(_read, _RECORDS)
