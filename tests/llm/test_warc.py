"""Test WARC round trips, the on-disk format and range read planning."""

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from farelake.llm.queries import archived_pages
from farelake.llm.warc import plan_ranges, read_pages, read_records, write_archives
from farelake.runtime.session import scoped_settings
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_matches_reference_sql, make_df, collect_sorted_rows

# Synthetic pages, including a URL and a body that attempt WARC header injection.
PAGES = [
    (5, "https://a.example/", "<p>é</p>"),
    (2, "https://b.example/x y\r\nWARC-Type: forged", "<p>é</p>"),
    (3, None, None),
    (4, "https://c.example/", ""),
    (6, "https://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "https://e.example/", generate_text(0, 200_000)),
    (8, "https://f.example/", "twice"),
    (8, "https://f.example/", "twice"),
    (None, "https://g.example/", "twice"),
]


def pages(spark, rows=PAGES):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = with_conflicting_columns(pages(spark), "payload", "digest").coalesce(1)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warc_date = datetime(2024, 1, 2, tzinfo=timezone.utc)
        return archive_dir, write_archives(
            pages_df, str(archive_dir), warc_date, max_file_bytes=1500
        )


def test_read_records_matches_index(archive):
    archive_dir, index_df = archive
    records_df = read_records(index_df, str(archive_dir))
    assert collect_sorted_rows(records_df, *index_df.columns) == collect_sorted_rows(
        index_df
    )
    revisits = collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to", "payload"
    )
    assert revisits == [(4, 3, None), (5, 2, None), (None, 8, None)]
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert collect_sorted_rows(
        index_df.filter("page_id = 5"), "payload_bytes", "payload_digest"
    ) == [(9, digest)]


def test_read_pages_restores_html_even_if_only_a_revisit_is_selected(spark, archive):
    archive_dir, index_df = archive
    expected = collect_sorted_rows(pages(spark).fillna(""), "page_id", "html")
    assert (
        collect_sorted_rows(read_pages(index_df, str(archive_dir)), "page_id", "html")
        == expected
    )
    assert collect_sorted_rows(
        read_pages(index_df.filter("page_id = 5"), str(archive_dir))
    ) == [PAGES[0]]


def test_archive_files_are_concatenated_warc_records(archive):
    headers = []
    paths = list(archive[0].glob("archives/*"))
    for path in paths:
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            length = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    assert len(paths) > 1 and len(headers) == len(PAGES) + len(paths)
    assert {header["WARC-Date"] for header in headers} == {"2024-01-02T00:00:00Z"}
    assert {header["WARC-Type"] for header in headers} == {
        "warcinfo",
        "response",
        "revisit",
    }
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_plan_ranges_merges_reads_within_max_gap_and_span(spark):
    rows = [("a", offset, 10) for offset in (36, 0, 10, 25, 95, 105)] + [
        ("a", 52, 9),
        ("b", 20, 5),
    ]
    index_df = make_df(spark, rows, file="string", offset="bigint", length="bigint")
    actual = collect_sorted_rows(
        plan_ranges(index_df, max_gap=5, max_span=100), "file", "offset", "range"
    )
    assert [start for *_, start in actual] == [0, 0, 0, 0, 52, 95, 105, 20]


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    index_df = write_archives(
        pages(spark, PAGES[:4]).coalesce(1), str(tmp_path), min_revisit_bytes=9
    )
    assert collect_sorted_rows(
        index_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(5,)]
    (path,) = tmp_path.glob("archives/*")
    # Deliberately corrupt the checksum of the last record.
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    assert read_records(index_df.filter("page_id != 4"), str(tmp_path)).count() == 3
    with pytest.raises(PythonException):
        read_records(index_df, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index_df = write_archives(pages(spark, []), str(tmp_path))
    assert collect_sorted_rows(read_records(index_df, str(tmp_path))) == []


def test_archived_pages_match_reference_sql(spark, data_root, corpus):
    result_df = archived_pages(spark, str(data_root / "sf0.001")).drop(
        "payload_digest", "url"
    )
    assert_matches_reference_sql(result_df, corpus, "llm/page_records")
