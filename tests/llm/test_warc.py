from __future__ import annotations

import gzip
import random
from pathlib import Path

import pytest

from panelwright.errors import DataError
from panelwright.llm.capture_index import CaptureIndex
from panelwright.llm.warc import WebArchive, format_record, parse_record
from tests.llm.support import with_conflicting_columns
from tests.support import configured, rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

LARGE, ALMOST_LARGE = "é" * 500, "x" * 999
CRAWL_ROWS = [
    (
        page_id,
        f"https://{'abc'[page_id % 3]}.site.test/{page_id % 20}",
        f"<p>{page_id}</p>",
    )
    for page_id in range(100, 190)
] + [
    (1, "http://copy.test/1", LARGE),
    (10, "http://copy.test/10", LARGE),
    (10, "http://copy.test/10", LARGE),
    (None, "http://copy.test/none", LARGE),
    (2, "http://copy.test/2", ALMOST_LARGE),
    (3, "http://copy.test/2", ALMOST_LARGE),
    (4, None, None),
    (-5, "no scheme", ""),
    (None, None, "y" * 2_000_000),
    # CRLF injection: mimics the end of a header and the start of another record.
    (
        6,
        "http://odd.test/a b\r\nWARC-Type: revisit/日本🙂",
        "\r\n\r\nWARC/1.1\r\n\r\n\x00",
    ),
]


def expected(pages: list[tuple]) -> list[tuple]:
    types_and_refs = (
        ("revisit", 10) if html == LARGE and page_id != 10 else ("response", None)
        for page_id, _, html in pages
    )
    records = (
        (page_id, url, *type_and_ref, (html or "").encode())
        for (page_id, url, html), type_and_ref in zip(pages, types_and_refs)
    )
    return sorted(records, key=repr)


def collect_sorted_records(records_df) -> list[tuple]:
    return sorted(
        ((*row[:-1], bytes(row[-1])) for row in records_df.collect()), key=repr
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WebArchive:
    pages_df = with_conflicting_columns(
        table(spark, CRAWL_ROWS, PAGES_SCHEMA).repartition(3),
        "payload",
        "digest",
        "shared",
    )
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    with configured(spark, NO_COALESCE_CONF):
        return WebArchive.write(
            pages_df, str(archive_dir), file_bytes=4_000, block_entries=4
        )


def test_round_trip(spark, archive):
    assert collect_sorted_records(
        WebArchive(spark, archive.folder).fetch_pages(
            table(spark, CRAWL_ROWS, PAGES_SCHEMA)
        )
    ) == expected(CRAWL_ROWS)


def test_fetch_by_url_and_by_site(spark, archive):
    urls_df = table(
        spark,
        [
            ("https://COPY.test/1#top",),
            ("http://copy.test/2",),
            ("http://absent.test/",),
        ],
        "url string",
    )
    assert collect_sorted_records(archive.fetch_urls(urls_df)) == expected(
        [page for page in CRAWL_ROWS if page[0] in (1, 2, 3)]
    )
    assert collect_sorted_records(
        archive.fetch(table(spark, [("test,site,",)], "prefix string"))
    ) == expected(CRAWL_ROWS[:90])


def test_files_are_valid_warc_and_revisit_records_omit_payload(archive):
    headers, content = [], b""
    for file in Path(archive.folder, "records").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers.append(
                    dict(
                        line.decode().strip().split(": ", 1)
                        for line in iter(stream.readline, b"\r\n")
                    )
                )
                content += stream.read(int(headers[-1]["Content-Length"]))
                assert stream.read(4) == b"\r\n\r\n"
    page_id_by_record = {
        header["WARC-Record-ID"]: header.get("Page-ID") for header in headers
    }
    assert len(headers) == len(CRAWL_ROWS) and content.count(LARGE.encode()) == 2
    assert [
        page_id_by_record[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == ["10", "10"]


def test_prefix_search_matches_full_scan_and_prunes_blocks(spark, tmp_path):
    rng = random.Random(0)
    keys = (
        ["".join(rng.choices("abé\uffee🙂", k=4)) for _ in range(300)]
        + ["hot"] * 150
        + [None]
    )
    prefixes = ["", "a", "é🙂", "hot", "hots", "zz", keys[0]]
    entries = [(key, str(i)) for i, key in enumerate(keys)]
    with configured(spark, NO_COALESCE_CONF):
        index = CaptureIndex.build(
            table(spark, entries, "key string, value string"),
            str(tmp_path / "index"),
            10,
        )
    matches_df = index.search(
        table(spark, [(prefix,) for prefix in [*prefixes, "a", None]], "prefix string")
    )
    assert rows(matches_df) == sorted(
        (p, k or "", v) for p in prefixes for k, v in entries if (k or "").startswith(p)
    )
    assert index.locate(table(spark, [(keys[0],)], "prefix string")).count() <= 2


def test_truncated_record_raises_data_error():
    with pytest.raises(DataError):
        parse_record(
            format_record(1, "http://a.test/", b"payload", "2025-01-01T00:00:00Z")[:-8]
        )


def test_write_accepts_empty_table_and_rejects_existing_directory(spark, tmp_path):
    empty_archive = WebArchive.write(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "empty")
    )
    assert not empty_archive.fetch_pages(
        table(spark, CRAWL_ROWS[:2], PAGES_SCHEMA)
    ).collect()
    with pytest.raises(FileExistsError):
        WebArchive.write(table(spark, [], PAGES_SCHEMA), str(tmp_path))
