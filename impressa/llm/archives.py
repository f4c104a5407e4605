"""WARC archives compressed with Zstandard, one frame per record and a shared dictionary.

Each archive begins with a skippable frame that holds the dictionary, followed
by one compressed frame per record, so a record can be read on its own.  Spark's
text writer puts the frames into files, which works on every file system that
Spark reaches: the line separator is itself an empty skippable frame, which all
Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.tables import load, small_side, stored
from impressa.session import fresh_folder

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
#: An empty skippable frame: magic number 0x184D2A50 and length 0, low byte first.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Only payloads this long are stored once and referred to.
REVISIT_BYTES = 1000
#: Payloads the dictionary is trained on at most, and the bytes used of each.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 16_384
DICTIONARY_BYTES = 32_768
RECORD_ID = "urn:page:"


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at ``at`` ends, from its header and block sizes."""
    magic = struct.unpack_from("<I", data, at)[0]
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        return at + 8 + struct.unpack_from("<I", data, at + 4)[0]
    if magic != FRAME_MAGIC:
        raise ValueError(f"no Zstandard frame at byte {at}")
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return at + 4 * (flags >> 2 & 1)


def _record(page_id: int, url: str | None, digest: str, size: int, refers_to: int | None, payload: bytes,
            date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    address = "".join(url.split()) if url and url.strip() else f"{RECORD_ID}{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if they are too few to learn from."""
    sample = [bytes(r[0]) for r in pages.select(F.substring(F.encode("html", "utf-8"), 1, SAMPLE_BYTES))
              .filter("html IS NOT NULL").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``(page_id, url, html)`` as records to new archives in the folder ``path``, one for each partition.

    The payload is the page in UTF-8; null is empty.  Of equal payloads of at
    least 1,000 bytes only that of the largest ``page_id`` is stored, and the
    others refer to it.  Rows without an id are left out.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url"), payload.alias("html"),
        F.sha1(F.encode(payload, "utf-8")).alias("digest"), F.octet_length(payload).cast("bigint").alias("size"))
    copies = stored(known.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                    .agg(F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"),
                    "archives")
    refers_to = F.when(F.col("_kept") != F.col("page_id"), F.col("_kept"))
    rows = known.join(small_side(copies), "digest", "left").withColumn("refers_to", refers_to)
    dictionary = train_dictionary(pages)

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=learned, write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            size = 0
            for row in zip(*[batch.column(k) for k in range(batch.num_columns)]):
                page_id, url, digest, length, other, html = (v.as_py() for v in row)
                frames.append(compressor.compress(_record(page_id, url, digest, length, other, html.encode(), date)))
                size += len(frames[-1])
                if size > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames = []
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = rows.select("page_id", "url", "digest", "size", "refers_to", "html").mapInArrow(framed, "frame binary")
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR)
           .option("maxRecordsPerFile", 0).text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record; an archive that breaks the format raises an error."""
    data, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        end = _frame_end(data, at)
        if end > len(data):
            raise ValueError(f"the frame at byte {at} is cut off")
        magic = struct.unpack_from("<I", data, at)[0]
        if magic == DICTIONARY_MAGIC and at == 0 and end > 8:
            content = bytes(data[8:end])
            if content[:4] == struct.pack("<I", FRAME_MAGIC):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME_MAGIC:
            record = decompressor.decompressobj().decompress(data[at:end])
            head, found, rest = record.partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
            if not found or not lines[0].startswith("WARC/1."):
                raise ValueError(f"the record at byte {at} has no WARC header")
            missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(headers)
            if missing:
                raise ValueError(f"the record at byte {at} lacks {sorted(missing)}")
            if len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
                raise ValueError(f"the record at byte {at} is not as long as its header says")
            yield headers, rest[:-4]
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ``.warc.zst`` archives in a folder, checked while they are read.

    Returns ``record_id, record_type, target_uri, refers_to, payload_digest,
    payload_bytes, payload``.  Digests are lower-case hexadecimal SHA-1.  A
    revisit has no payload but the size and digest of the one it refers to.
    """
    schema = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes bigint, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for headers, block in _records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n")
                                  if x.lower().startswith(b"content-length:"))
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    revisit = headers["warc-type"] == "revisit"
                    if not revisit and (length != len(payload) or digest != hashlib.sha1(payload).hexdigest()):
                        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its header")
                    rows.append((headers["warc-record-id"].strip("<>"), headers["warc-type"],
                                 headers.get("warc-target-uri"), headers.get("warc-refers-to", "").strip("<>") or None,
                                 digest, length, None if revisit else payload))
                    size += len(payload)
                    if size > 1 << 24:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = fresh_folder(spark, "archives")
    write_archives(load(spark, data_dir, "pages"), path)
    number = lambda c: F.substring(F.col(c), len(RECORD_ID) + 1, 20).cast("bigint")
    return read_archives(spark, path).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                             "record_type", number("refers_to").alias("refers_to"))
