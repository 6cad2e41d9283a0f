"""Tests for WARC archives: format validity, payload deduplication and page round trips."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from holdfast.llm import warc
from holdfast.llm.warc_records import new_archive, new_record, read_archive
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import PAGE_SCHEMA, generate_text, table

# Synthetic pages. One payload and one URL embed WARC syntax to check that neither can corrupt a record.
HEADER_INJECTION_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0é"
LARGE_PAYLOAD = generate_text("page", 700_000)
ROWS = [
    (1, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/2", None),
    (3, "http://a.example/ü x\r\nWARC-Type: revisit", HEADER_INJECTION_PAYLOAD),
    (9, "http://a.example/9", "<p>same</p>"),
    (5, None, ""),
    (6, "http://a.example/6", LARGE_PAYLOAD),
    (None, "http://a.example/none", "<p>same</p>"),
    (7, "http://a.example/7", "twice"),
    (7, "http://a.example/7", "twice"),
    (4, "http://a.example/4", LARGE_PAYLOAD),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def summary(spark, archive_dir) -> list:
    resolved_df = warc.resolve_revisits(warc.read_headers(spark, str(archive_dir)))
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "original.page_id"
    ).collect()


def expected_summary(original_ids: list[int | None]) -> list[tuple]:
    return [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(ROWS, original_ids, strict=True)
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("warc") / "odd name 100%"
    pages_df = corpora.with_clashing_columns(table(spark, ROWS, PAGE_SCHEMA))
    headers_df = warc.write_archives(
        pages_df, str(root / "crawl"), datetime(2025, 3, 1, tzinfo=UTC)
    )
    assert_same_rows(headers_df, warc.read_headers(spark, str(root / "crawl")))
    warc.deduplicate_archives(headers_df, str(root / "once"))
    return root


def test_deduplication_keeps_payload_of_highest_page_id(spark, folder):
    assert_same_rows(
        summary(spark, folder / "once"),
        expected_summary([9, 5, None, None, None, None, 9, 7, None, 6]),
    )


def test_payloads_below_min_bytes_can_be_deduplicated_in_later_pass(spark, folder):
    warc.deduplicate_archives(
        warc.read_headers(spark, str(folder / "crawl")),
        str(folder / "large"),
        min_bytes=11,
    )
    assert_same_rows(
        summary(spark, folder / "large"),
        expected_summary([9, *[None] * 5, 9, None, None, 6]),
    )
    warc.deduplicate_archives(
        warc.read_headers(spark, str(folder / "large")), str(folder / "twice")
    )
    assert_same_rows(summary(spark, folder / "twice"), summary(spark, folder / "once"))


def test_pages_round_trip_after_deduplication(spark, folder):
    normalised_urls = {
        3: "http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit",
        5: "about:blank",
    }
    expected = [
        (page_id, normalised_urls.get(page_id, url), (html or "").encode())
        for page_id, url, html in ROWS
    ]
    assert_same_rows(warc.read_pages(spark, str(folder / "once")), expected)


def test_files_are_valid_warc_and_revisits_reference_originals(folder):
    files = sorted((folder / "once").iterdir())
    assert len(files) == 3 and all(file.name.endswith(".warc.gz") for file in files)
    contents = [gzip.decompress(file.read_bytes()) for file in files]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert b"".join(contents).count(b"<p>same</p>") == 1

    records = [record for file in files for record in read_archive(f"file:{file}")]
    fields_by_id = {
        record.fields["warc-record-id"]: record.fields for record in records
    }
    assert len(fields_by_id) == len(ROWS) + len(files)
    for fields, block, _ in records:
        assert fields["warc-block-digest"] == f"sha1:{digest(block.decode())}"
        if fields["warc-type"] == "revisit":
            original = fields_by_id[fields["warc-refers-to"]]
            assert original["warc-type"] == "response" and block.endswith(b"\r\n\r\n")
            assert fields["warc-payload-digest"] == original["warc-payload-digest"]
            assert fields["warc-refers-to-target-uri"] == original["warc-target-uri"]
            assert fields["warc-refers-to-date"] == "2025-03-01T00:00:00Z"


def test_empty_input_writes_no_archives_and_non_empty_output_dir_raises(
    spark, tmp_path, folder
):
    empty_df = warc.write_archives(
        table(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl")
    )
    warc.deduplicate_archives(empty_df, str(tmp_path / "once"))
    assert summary(spark, tmp_path / "once") == []
    with pytest.raises(FileExistsError):
        warc.deduplicate_archives(empty_df, str(folder / "once"))


def test_interrupted_write_leaves_no_archive_and_truncated_archive_raises(tmp_path):
    file = tmp_path / "a.warc.gz"
    record = new_record("resource", "one", {}, b"content")
    with pytest.raises(InterruptedError), new_archive(
        f"file:{file}", "2025-03-01T00:00:00Z"
    ) as stream:
        stream.write(record.member)
        raise InterruptedError
    assert not file.exists()
    file.write_bytes(record.member[:-5])
    with pytest.raises(EOFError):
        list(read_archive(f"file:{file}"))
