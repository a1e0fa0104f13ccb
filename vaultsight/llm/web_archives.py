"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive starts with a skippable frame that holds the dictionary of all other
frames. Pages with the same payload are stored once: the page with the smallest
key is a response, the others are revisits that refer to it. Archives are
written to and read from the shared folder as streams, so their size does not
matter.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import mounted_path, new_file, new_job_folder, stored, write_table
from vaultsight.llm.rewriting import NO_KEY
from vaultsight.llm.words import text_chunks
from vaultsight.sources import table_path

#: Magic number of the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D

#: The dictionary is trained on so many pages at most, of up to so many characters.
DICTIONARY_PAGES, DICTIONARY_PAGE_CHARS = 300, 50_000

_VERSION = b"WARC/1.1"
_READ_BYTES = 1 << 15
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, record_type string, target_uri string, payload_digest string, "
           "payload_bytes long, refers_to string, payload binary")


def train_dictionary(pages: DataFrame, payload: str) -> bytes:
    """Compression dictionary from some whole pages; empty if there is too little to learn from."""
    rows = (pages.select(F.col(payload).cast("binary"))
            .filter(F.length(payload).between(1, DICTIONARY_PAGE_CHARS)).limit(DICTIONARY_PAGES).collect())
    try:
        return zstandard.train_dictionary(1 << 15, [bytes(r[0]) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(key: int, uri: str, payload: bytes, digest: str, first: int | None) -> bytes:
    """A response record, or a revisit of the page ``first``. HTTP headers tell the payload's length."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response"}
    if first is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _REVISIT_PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return _VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 100) -> DataFrame:
    """Write one archive for each part of ``pages``; returns their paths and numbers of records.

    Missing payloads are empty, missing addresses too. Payloads shorter than
    ``min_revisit_bytes`` are always stored.
    """
    spark = pages.sparkSession
    location = new_job_folder(spark, "web-archives")
    folder = mounted_path(f"{location}/archives")
    one_line = F.regexp_replace(F.coalesce(F.col(uri).cast("string"), F.lit("")), r"[\r\n]", "%0A")
    rows = pages.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
                        one_line.alias("uri"), F.col(payload).cast("string").alias("text"))
    digest = F.sha2(F.col("text"), 256)
    part = lambda a: F.conv(F.substring("digest", a, 15), 16, 10).cast("long")
    first = write_table(
        rows.filter(F.octet_length("text") >= min_revisit_bytes).select("id", digest.alias("digest"))
        .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
        .select(F.shiftleft(part(1), 4).alias("a"), part(17).alias("b"), "first"), f"{location}/payloads")
    dictionary = train_dictionary(pages, payload)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, count = TaskContext.get().partitionId(), 0
        codec = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with new_file(folder, f"{number:06}.warc.zst") as out:
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                ids, uris = batch.column(0).to_numpy(), batch.column(1)
                for start, texts in text_chunks(batch, "text"):
                    digests = [hashlib.sha256(t).hexdigest() for t in texts]
                    a, b = (np.array([int(d[k:k + 15], 16) for d in digests], np.uint64) for k in (0, 16))
                    known, same, least = first.look_up(a * np.uint64(16), "b", "first")
                    again = known & (same == b) & (least.view(np.int64) != ids[start:start + len(texts)])
                    for k, text in enumerate(texts):
                        refers = int(least[k].astype(np.int64)) if again[k] else None
                        out.write(codec.compress(_record(int(ids[start + k]), uris[start + k].as_py(), text,
                                                         digests[k], refers)))
                    count += len(texts)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{number:06}.warc.zst"], "records": [count]})
    return stored(rows.mapInArrow(write, "path string, records long"), f"{location}/written")


def _records(file: IO[bytes]) -> Iterator[bytes]:
    """The content of each frame after the dictionary."""
    head = file.read(8)
    if len(head) < 8 or struct.unpack("<I", head[:4])[0] != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    size = struct.unpack("<I", head[4:])[0]
    dictionary = file.read(size)
    if len(dictionary) < size:
        raise ValueError("the dictionary frame is cut short")
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    codec = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = file.read(_READ_BYTES)
    while data:
        frame, parts = codec.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the last frame is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else file.read(_READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(_READ_BYTES)


def parse_record(record: bytes) -> tuple:
    """Check one record and return its fields in the order of the reader's columns."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.decode().partition(":") for x in lines)}
    needed = ("warc-type", "warc-record-id", "warc-payload-digest", "content-length")
    if version != _VERSION or not gap or any(n not in fields for n in needed):
        raise ValueError(f"bad record header: {head[:200]!r}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: its length is not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: its payload is damaged")
    return (fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"), digest,
            size, fields["warc-refers-to"].strip("<>") if revisit else None, None if revisit else payload)


def read_archives(archives: DataFrame, path: str = "path") -> DataFrame:
    """All records of the archives at the given paths, one row each.

    A damaged archive or record raises ``ValueError``. Revisits have the length
    and digest of the payload they refer to, and a null payload.
    """
    names = [c.split()[0] for c in _RECORD.split(", ")]
    kinds = [pa.int64() if c.endswith("long") else pa.binary() if c.endswith("binary") else pa.string()
             for c in _RECORD.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, size = [], 0
            with open(name, "rb") as file:
                for record in _records(file):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
    return archives.select(path).mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    records = read_archives(write_archives(spark.read.parquet(table_path(tables_dir, "pages"))))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "target_uri")
