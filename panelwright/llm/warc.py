"""Write web pages to WARC 1.1 files and read them back through a capture index.

Each record is a separate gzip member, so it can be fetched with a single range read. The index is keyed by
reversed-host URL and then page id, so one capture, all captures of a URL or a whole site is a prefix lookup.
Payloads are deduplicated: one page stores the payload and the duplicates get revisit records, whose index entries
also hold the location of the original.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.llm.capture_index import ENTRIES_PER_BLOCK, CaptureIndex
from panelwright.llm.frames import (
    broadcast_if_small,
    map_partitions,
    aggregate_by_key,
    stage,
)
from panelwright.llm.members import MemberReader, MemberWriter
from panelwright.llm.urls import reversed_host_key
from panelwright.operators.slicing import get_shuffle_partitions
from panelwright.storage.workspace import exists, qualify_path, scratch_scope

TARGET_FILE_BYTES = 1 << 30
READ_SPAN_BYTES = 1 << 16
MIN_REVISIT_BYTES = 1_000
RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)

# Profile URI defined by the WARC standard for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WRITTEN_RECORD_SCHEMA = "page_id long, url string, shared binary, is_revisit boolean, file string, offset long, length long"
_EXTENT_TYPE = "struct<file: string, offset: long, length: long>"
_INDEX_ENTRY_SCHEMA = f"url string, record {_EXTENT_TYPE}, original {_EXTENT_TYPE}"


@dataclass(frozen=True)
class WebArchive:
    """An archive directory with WARC files under ``records`` and their index under ``index``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        captured_at: datetime | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
        block_entries: int = ENTRIES_PER_BLOCK,
    ) -> WebArchive:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new directory and build the index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response
        record and the rest get revisit records. Null html is stored as an empty payload. Null ids sort lowest, and
        rows tied for the largest id are all responses. Null ids, null URLs and duplicate rows are preserved on
        read. Other columns are not stored.
        """
        spark = pages.sparkSession
        if exists(spark, folder):
            raise FileExistsError(f"{folder} exists already.")
        archive = cls(spark, folder)
        records_folder = archive._records_folder()
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberWriter(records_folder, ".warc.gz", file_bytes) as writer:
                for (
                    page_id,
                    url,
                    payload,
                    shared_digest,
                    original_id,
                    original_url,
                ) in rows:
                    original = (
                        (original_id, original_url)
                        if shared_digest and original_id != page_id
                        else None
                    )
                    record = format_record(page_id, url, payload, date, original)
                    yield page_id, url, shared_digest, original is not None, *writer.append(
                        record
                    )

        with scratch_scope(spark):
            written_df = stage(
                map_partitions(
                    _with_originals(pages, min_revisit_bytes),
                    write_records,
                    _WRITTEN_RECORD_SCHEMA,
                )
            )
            CaptureIndex.build(
                stage(_index_entries(written_df)), f"{folder}/index", block_entries
            )
        return archive

    @property
    def index(self) -> CaptureIndex:
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def fetch_pages(self, page_keys: DataFrame) -> DataFrame:
        """Return the records for each distinct (``url``, ``page_id``) pair."""
        return self.fetch(page_keys.select(_capture_key().alias("prefix")))

    def fetch_urls(self, urls: DataFrame) -> DataFrame:
        """Return all captures of each distinct ``url``, ignoring scheme and fragment."""
        return self.fetch(
            urls.select(
                F.concat(reversed_host_key(F.col("url")), F.lit(" ")).alias("prefix")
            )
        )

    def fetch(self, prefixes: DataFrame) -> DataFrame:
        """Return the records whose index key starts with a ``prefix``, e.g. ``org,example,`` for all subdomains.

        The result has ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``. Revisits resolve
        to the payload of their original. The read fails if a payload does not match the digest in its record.
        """
        records_folder = self._records_folder()

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(records_folder) as reader, MemberReader(
                records_folder
            ) as original_reader:
                load_original = lru_cache(4)(
                    lambda *extent: parse_record(original_reader.read(*extent))
                )
                for url, file, offset, length, original in rows:
                    headers, payload = parse_record(reader.read(file, offset, length))
                    original_headers, payload = (
                        load_original(*original.values()) if original else ({}, payload)
                    )
                    if _payload_digest(payload) != headers["WARC-Payload-Digest"]:
                        raise DataError(
                            f"The record at {offset} of {file} does not match its digest."
                        )
                    yield _page_id(headers), url, headers["WARC-Type"], _page_id(
                        original_headers
                    ), payload

        entries_df = self.index.search(prefixes).select(
            F.from_json("value", _INDEX_ENTRY_SCHEMA).alias("entry")
        )
        extents_df = entries_df.select("entry.url", "entry.record.*", "entry.original")
        # Set the partition count explicitly, or Spark would size tasks by these small rows, not the records they reference.
        partitioned_df = extents_df.repartition(
            get_shuffle_partitions(self.spark),
            "file",
            F.floor(F.col("offset") / READ_SPAN_BYTES),
        )
        return map_partitions(
            partitioned_df.sortWithinPartitions("file", "offset"),
            read_records,
            RECORD_SCHEMA,
        )

    def _records_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/records")


def _capture_key() -> Column:
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    return F.concat(reversed_host_key(F.col("url")), F.lit(" "), page_id, F.lit(" "))


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return all pages, tagging duplicate payloads with their digest and the page that stores the original."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        digest.alias("digest"),
    )
    digests_df = hashed_df.groupBy(F.col("digest").alias("shared")).agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("digest").alias("copies"),
    )
    originals_df = broadcast_if_small(stage(digests_df.filter("copies > 1")))
    joined_df = hashed_df.join(originals_df, F.col("digest") == F.col("shared"), "left")
    original_cols = F.col("original.page_id").alias("original_id"), F.col(
        "original.url"
    ).alias("original_url")
    return joined_df.select("page_id", "url", "payload", "shared", *original_cols)


def _index_entries(written_records: DataFrame) -> DataFrame:
    extents_df = written_records.withColumn(
        "record", F.struct("file", "offset", "length")
    )
    responses_df = extents_df.filter("shared IS NOT NULL AND NOT is_revisit")
    originals_df = aggregate_by_key(
        responses_df, "shared", F.min("record").alias("original")
    )
    entry = F.struct(
        "url",
        "record",
        F.when(F.col("is_revisit"), F.col("original")).alias("original"),
    )
    resolved_df = extents_df.join(originals_df, "shared", "left")
    return resolved_df.select(
        _capture_key().alias("key"), F.to_json(entry).alias("value")
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target(url: str | None) -> str:
    """Percent-encode the URL for use in a WARC header."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None = None,
) -> bytes:
    """Serialise a response record, or a revisit record if ``original`` (page id, URL) is given."""
    digest = _payload_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(*original, digest, date)
        headers["WARC-Refers-To-Target-URI"] = _target(original[1])
        headers["WARC-Refers-To-Date"] = date
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP response body."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *header_lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    length = headers.get("Content-Length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise DataError("This is not a whole WARC record.")
    return headers, body[: int(length)].partition(b"\r\n\r\n")[2]
