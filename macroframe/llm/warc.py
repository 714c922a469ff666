"""WARC archives in Zstandard frames: one frame per record, a shared dictionary in front.

The first frame of an archive may be a skippable frame that holds the
dictionary for all others.  Archives are written with Spark's text writer,
so they can go wherever Spark writes and partial files of lost tasks never
show.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroframe.sources.joins import join_small

#: First bytes of a skippable frame that holds a dictionary, and of any Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = 0xFD2FB528
#: An empty skippable frame: what the text writer puts behind each record instead of a line break.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 1000
DICTIONARY_BYTES = 32 << 10
#: Bytes of records that a dictionary is trained on, at the start of each archive.
TRAINING_BYTES = 1 << 20
#: An archive ends once its frames have so many bytes; only a single larger record exceeds this by more.
ARCHIVE_BYTES = 64 << 20

RECORD = """archive string, offset long, record_id string, record_type string, target_uri string, refers_to string,
    payload_bytes long, payload_digest string, payload binary, error string"""

RECORD_SCHEMA = pa.schema([
    (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
    for name, kind in (column.split() for column in RECORD.split(","))
])


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``, null for pages to store in full.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with
    the largest ``page_id`` is stored and the others refer to it.
    """
    payload = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1 and stored is not null")
        .select("digest", "stored")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    return join_small(rows, repeated, "digest", "left", max_rows=500_000).select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def record_id(page_id: object) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_id_of(record_id: Column) -> Column:
    """The page id in a record id, null if there is none."""
    return F.regexp_extract(record_id, r"^<urn:page:(.+)>$", 1).try_cast("long")


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """One WARC record; a revisit holds the HTTP headers only, with the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = record_id(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archives(records: Iterator[bytes], most: int = ARCHIVE_BYTES) -> Iterator[bytes]:
    """The records in archives of about ``most`` bytes, all with the dictionary trained on the first ones.

    With too few records for training there is none.
    """
    import zstandard as zstd

    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= TRAINING_BYTES:
            break
    compressor, front = zstd.ZstdCompressor(level=3, write_content_size=True), []
    try:
        dictionary = zstd.train_dictionary(DICTIONARY_BYTES, [one[: 64 << 10] for one in first])
        compressor = zstd.ZstdCompressor(level=3, write_content_size=True, dict_data=dictionary)
        front = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()]
    except zstd.ZstdError:
        pass
    frames, size = [], 0
    for one in chain(first, records):
        frames.append(compressor.compress(one))
        size += len(frames[-1])
        if size >= most:
            yield EMPTY_FRAME.encode().join(front + frames)
            frames, size = [], 0
    if frames:
        yield EMPTY_FRAME.encode().join(front + frames)


def write_archives(rows: DataFrame, path: str, most: int = ARCHIVE_BYTES) -> None:
    """Write the rows of ``with_revisits`` as archives of about ``most`` bytes, each a file of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row.values()) for batch in batches for part in parts(batch) for row in part.to_pylist())
        for archive in archives(records, most):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    written = rows.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "archive binary")
    files = written.select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME).option("compression", "none")
    files.option("maxRecordsPerFile", 1).text(path)


def parts(batch: pa.RecordBatch, rows: int = 100) -> Iterator[pa.RecordBatch]:
    return (batch.slice(k, rows) for k in range(0, len(batch), rows))


def dictionary_of(content: bytes):
    """The dictionary that a leading skippable frame holds, plain or compressed."""
    import zstandard as zstd

    if content[:4] == struct.pack("<I", ZSTD_MAGIC):
        content = zstd.ZstdDecompressor().decompressobj().decompress(content)
    return zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content))


def archive_frames(data: memoryview) -> Iterator[tuple[int, bytes | str]]:
    """Offset and content of each record's frame, or what is wrong with it.

    Behind a frame that can't be decoded, reading goes on at the next empty
    frame, which archives written here have between records.  A damaged
    dictionary is reported too; frames that need it can't be decoded then.
    """
    import zstandard as zstd

    decompressor, at = zstd.ZstdDecompressor(), 0
    separator = re.compile(re.escape(EMPTY_FRAME.encode()))
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if at + 8 <= len(data) else (0, 0)
        frame, pieces, end, error = decompressor.decompressobj(), [], at, None
        if magic >> 4 == DICTIONARY_MAGIC >> 4:  # skippable
            end = at + 8 + size
            if end > len(data):
                error = "truncated frame"
            elif at == 0 and magic == DICTIONARY_MAGIC:
                try:
                    decompressor = dictionary_of(bytes(data[8:end]))
                except (zstd.ZstdError, MemoryError) as wrong:
                    yield at, f"bad dictionary: {wrong}"
        else:
            try:
                while not frame.eof and end < len(data):
                    step = data[end : end + (64 << 10)]
                    pieces.append(frame.decompress(step))
                    end += len(step)
                error = None if frame.eof else "truncated frame"
            except zstd.ZstdError as wrong:
                error = f"bad frame: {wrong}"
            if not error:
                yield at, b"".join(pieces)
                end -= len(frame.unused_data)
        if error:
            yield at, error
            following = separator.search(data, at + 1)
            end = following.end() if following else len(data)
        at = end


def headers_of(lines: bytes) -> dict[str, str]:
    """Named fields by lower-case name."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parsed(content: bytes | str) -> dict:
    """A record's fields, with ``error`` set if its headers, lengths or digest are wrong."""
    if isinstance(content, str):
        return {"error": content}
    head, found, rest = content.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        return {"error": "no WARC header"}
    fields = headers_of(head)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if missing := [name for name in ("warc-record-id", "warc-type", "warc-date", "content-length") if name not in fields]:
        return row | {"error": f"no {missing[0]}"}
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": "wrong content-length"}
    payload, size = rest[:-4], int(length)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = headers_of(http).get("content-length", str(len(payload)))
        size = int(stated) if stated.isdecimal() else -1
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": size, "payload_digest": digest or None}
    if size != len(payload):
        return row | {"error": "wrong payload length"}
    if digest and digest != hashlib.sha1(payload).hexdigest():
        return row | {"error": "wrong payload digest"}
    return row | {"payload_bytes": size, "payload_digest": digest or hashlib.sha1(payload).hexdigest(), "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``, in any store that Spark reads.

    ``payload`` is the HTTP body of a response, null for revisits and if
    ``payloads`` is false; ``payload_bytes`` and ``payload_digest`` are of the
    full payload either way.  A record that fails validation has ``error``
    set and no payload.  An archive may have 2 GB, Spark's limit for a value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for offset, content in archive_frames(memoryview(data.as_buffer())):
                    row = parsed(content)
                    rows.append({"archive": archive.as_py(), "offset": offset} | row | ({} if payloads else {"payload": None}))
                    size += len(content)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(run, RECORD)
