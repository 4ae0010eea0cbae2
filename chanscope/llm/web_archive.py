"""Web pages as WARC files with a two-level capture index, written and read by Spark tasks.

- Archive: each task writes one WARC file, every record a gzip member of its own, so that a record can
  be read by its byte range. Pages with equal payloads are stored once; the others are ``revisit``
  records that refer to the stored one.
- Index: one line per capture under its reversed-host URL key (``com,example,blog)/path``), sorted
  across the cluster. Each sorted part is a file of compressed blocks of lines and a small directory
  with the first key and byte range of every block.
- Look-up: the part is found by binary search among the first keys of the parts, the block among the
  first keys of the part's directory, the capture among the lines of the block. Then its record is
  read, and nothing else of the archive.

Files are read and written through ``pyarrow.fs``, which takes the URIs of shared stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanscope.llm.tables import saved
from chanscope.session import scratch_dir
from chanscope.sources.tables import read_table

BLOCK_LINES = 300
PART_BYTES = 1 << 27  # of records that a part of the index covers, where that gives enough parts for all cores
LEAST_SHARED = 0  # bytes from which an equal payload is stored once
OPEN_FILES = 32
KEY_BREAKS = re.compile(r"[\x00-\x20\x7f]")

CAPTURE = "url_key string, page_id long, file string, start long, length long"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host parts reversed, without scheme, ``www.``, fragment or white space.

    A null URL has the key of an empty one; what can't be split as a URL is its own key.
    """
    text = KEY_BREAKS.sub(lambda m: f"%{ord(m[0]):02X}", (url or "").strip())
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return text
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzipped WARC record: a response, or a revisit without the payload if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": KEY_BREAKS.sub(lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    if revisit:
        fields["WARC-Refers-To"] = page_uri(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + content + b"\r\n\r\n", 6, mtime=0)


def fields_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = fields_of(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields_of(http), payload


def with_originals(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """page_id, url, html and refers_to: the largest page_id with the same payload, if that is another page.

    Payloads shorter than ``least`` bytes refer to nothing. Payloads meet by their SHA-1 digest; counts of
    it are combined before they travel, so one payload may fill a large part of the table.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("_digest"))
    originals = hashed.groupBy("_digest").agg(F.max("page_id").alias("_original"))
    other = (F.col("_original") != F.col("page_id")) & (F.octet_length("html") >= least)
    return hashed.join(originals, "_digest", "left").select(
        "page_id", "url", "html", F.when(other, F.col("_original")).alias("refers_to"))


def write_records(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url, html, refers_to as WARC files in ``folder``; one index row per record.

    A task that runs again writes a new file, and the index names only the files of the runs that counted.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, start = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(batch[c].astype(object).where(batch[c].notna(), None)
                                                           for c in ("page_id", "url", "html", "refers_to"))):
                    whole = [None if n is None else int(n) for n in (page_id, refers_to)]
                    data = record(whole[0], url, html.encode("utf-8", "replace"), whole[1], date)
                    out.write(data)
                    rows.append((url_key(url), whole[0], name, start, len(data)))
                    start += len(data)
                yield pd.DataFrame(rows, columns=["url_key", "page_id", "file", "start", "length"]).astype(
                    {"page_id": "Int64"})

    return pages.mapInPandas(write, CAPTURE)


def write_index(captures: DataFrame, folder: str) -> list[tuple[tuple[str, int], str]]:
    """Write sorted, compressed index parts; returns (first key, file) of each, one per task."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, start, directory, lines = uuid.uuid4().hex, 0, [], []

        with store.open_output_stream(f"{path}/{name}.blocks", compression=None) as out:
            def close_block() -> int:
                data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
                out.write(data)
                directory.append((lines[0][0], lines[0][1], start, len(data)))
                lines.clear()
                return start + len(data)

            for batch in batches:
                for line in zip(batch["url_key"], batch["page_id"].fillna(-1).astype(int), batch["file"],
                                batch["start"].astype(int), batch["length"].astype(int)):
                    lines.append([v.item() if hasattr(v, "item") else v for v in line])
                    if len(lines) == BLOCK_LINES:
                        start = close_block()
            if lines:
                start = close_block()
        if directory:
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(zlib.compress(json.dumps(directory).encode()))
            yield pd.DataFrame([(directory[0][0], directory[0][1], name)], columns=["url_key", "page_id", "file"])

    archived = captures.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    count = max(archived // PART_BYTES, captures.sparkSession.sparkContext.defaultParallelism)
    ordered = captures.repartitionByRange(count, "url_key", F.coalesce("page_id", F.lit(-1))).sortWithinPartitions(
        "url_key", F.coalesce("page_id", F.lit(-1)))
    parts = ordered.mapInPandas(write, "url_key string, page_id long, file string").collect()
    return sorted(((r["url_key"], r["page_id"]), r["file"]) for r in parts)


class CaptureIndex:
    """Finds and reads records by (URL key, page id); holds one directory and one block at a time."""

    def __init__(self, parts: list[tuple[tuple[str, int], str]], index_folder: str, record_folder: str):
        self.firsts = [first for first, _ in parts]
        self.files = [file for _, file in parts]
        self.store, self.index_path = fs.FileSystem.from_uri(index_folder)
        _, self.record_path = fs.FileSystem.from_uri(record_folder)
        self.opened = lru_cache(OPEN_FILES)(self.store.open_input_file)
        self.directory = lru_cache(1)(self._directory)
        self.block = lru_cache(1)(self._block)

    def read(self, path: str, start: int, length: int) -> bytes:
        return self.opened(path).read_at(length, start)

    def _directory(self, file: str) -> tuple[list[tuple[str, int]], list[tuple[int, int]]]:
        with self.store.open_input_file(f"{self.index_path}/{file}.directory") as data:
            rows = json.loads(zlib.decompress(data.read()))
        return [(key, page) for key, page, _, _ in rows], [(start, length) for _, _, start, length in rows]

    def _block(self, file: str, start: int, length: int) -> tuple[list[tuple[str, int]], list[list]]:
        text = zlib.decompress(self.read(f"{self.index_path}/{file}.blocks", start, length)).decode()
        lines = [json.loads(line) for line in text.split("\n")]
        return [(line[0], line[1]) for line in lines], lines

    def record(self, key: str, page_id: int) -> bytes | None:
        """The record of a capture, or None if there is none."""
        wanted = (key, page_id)
        part = bisect_right(self.firsts, wanted) - 1
        if part < 0:
            return None
        firsts, ranges = self.directory(self.files[part])
        keys, lines = self.block(self.files[part], *ranges[bisect_right(firsts, wanted) - 1])
        at = bisect_right(keys, wanted) - 1
        if keys[at] != wanted:
            return None
        _, _, file, start, length = lines[at]
        return self.read(f"{self.record_path}/{file}", start, length)


def look_up(captures: DataFrame, parts: list[tuple[tuple[str, int], str]], index_folder: str,
            record_folder: str) -> DataFrame:
    """Records of the given page_id and url, read through the index: page_id, payload_bytes, payload_digest,
    record_type, refers_to, payload (null for revisits).

    Look-ups are sorted as the index is and dealt into as many tasks as it has parts, so that each task reads
    neighbouring blocks once and about as many bytes as the others. Pages without a record are left out.
    """
    key = F.pandas_udf(lambda urls: urls.map(url_key), "string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(parts, index_folder, record_folder)
        for batch in batches:
            rows = []
            for wanted, page_id in zip(batch["url_key"], batch["page_id"]):
                data = index.record(wanted, int(page_id))
                if data is None:
                    continue
                warc, http, payload = parse(data)
                response = warc["WARC-Type"] == "response"
                digest = (base64.b32encode(hashlib.sha1(payload).digest()).decode() if response
                          else warc["WARC-Payload-Digest"].removeprefix("sha1:"))
                rows.append((page_of(warc["WARC-Record-ID"]),
                             len(payload) if response else int(http["Content-Length"]), digest, warc["WARC-Type"],
                             page_of(warc.get("WARC-Refers-To")), payload.decode() if response else None))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "payload"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    keyed = captures.select(key(F.coalesce("url", F.lit(""))).alias("url_key"), F.coalesce("page_id", F.lit(-1)).alias("page_id"))
    return (
        keyed.repartitionByRange(max(len(parts), 1), "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
        .mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                           "refers_to long, payload string")
    )


def archive_pages(pages: DataFrame, folder: str, least: int = LEAST_SHARED) -> list[tuple[tuple[str, int], str]]:
    """Write pages (page_id, url, html) and their index below ``folder``; returns the parts of the index.

    A null html is an empty payload. Repeated rows are records of their own.
    """
    captures = saved(write_records(with_originals(pages, least), f"{folder}/records"))
    return write_index(captures, f"{folder}/index")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read every page back from the archive."""
    pages = read_table(spark, tables_dir, "pages")
    folder = scratch_dir(spark, "web-archive")
    parts = archive_pages(pages, folder)
    return look_up(pages, parts, f"{folder}/index", f"{folder}/records").drop("payload")
