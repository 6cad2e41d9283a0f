"""Web archives: write pages, deduplicate payloads into revisit records, and resolve revisits on read.

Only headers are shuffled. To deduplicate, each task streams one archive into a new one, copying the retained responses
and writing new headers for the rest. Task retries are idempotent: they write the same bytes to the same path. Tasks
open the files with Arrow, which supports mounted folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import posixpath
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    struct,
    substring_index,
)

from holdfast.llm.runtime import Columns, map_partitions, slice_batches
from holdfast.llm.warc_records import (
    BLANK_LINE,
    Record,
    new_archive,
    new_record,
    read_archive,
    sha1_base32,
)
from holdfast.sources.files import list_folder, make_folder, qualify_path
from holdfast.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"
HEADERS_SCHEMA = (
    "archive string, record_no long, record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, payload_bytes long"
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 1024 * 1024


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write one response per row and one archive per partition to a new or empty folder.

    Returns the record headers with schema ``HEADERS_SCHEMA``.

    The payload is the UTF-8 html, or empty if null. Spaces, control and non-ASCII characters in the URL are
    percent-encoded, and a null or empty URL becomes ``about:blank``. A null page_id reads back as null. Duplicate rows
    each get a record, long pages are not truncated, extra columns are dropped, and empty input writes no archives.
    """
    output_folder = _prepare_output_folder(pages.sparkSession, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    df = pages.select(col("page_id").cast("long"), "url", payload).sortWithinPartitions(
        "page_id", "url", "payload"
    )
    return materialize(
        map_partitions(
            df,
            partial(_write_pages, output_folder, _format_warc_date(captured_at)),
            HEADERS_SCHEMA,
        )
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit headers from a folder's ``.warc.gz`` files, with schema ``HEADERS_SCHEMA``.

    A response's digest and size are computed from its payload. A revisit has its declared digest and a null size.
    """
    return materialize(
        map_partitions(
            _list_archives(spark, folder),
            partial(_read_archives, False),
            HEADERS_SCHEMA,
        )
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add ``original``, the headers of the response holding a revisit's payload, and fill in the revisit's size.

    ``original`` is null for responses, and for revisits whose payload is not in any of the archives.
    """
    is_revisit = col("record_type") == REVISIT
    resolved = headers.filter(is_revisit).join(
        _select_originals(headers), "payload_digest", "left"
    )
    with_size = resolved.withColumn("payload_bytes", col("original.payload_bytes"))
    return headers.filter(~is_revisit).unionByName(with_size, allowMissingColumns=True)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each capture's page_id, url and payload. A revisit gets its original's payload, or null if it is missing."""
    join_keys = ["archive", "record_no"]
    captures = resolve_revisits(read_headers(spark, folder)).select(
        "page_id",
        "url",
        *[coalesce(f"original.{name}", name).alias(name) for name in join_keys],
    )
    records = map_partitions(
        _list_archives(spark, folder),
        partial(_read_archives, True),
        f"{HEADERS_SCHEMA}, payload binary",
    )
    return captures.join(
        records.select(*join_keys, "payload").hint("merge"), join_keys
    ).drop(*join_keys)


def deduplicate_archives(headers: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Copy the archives listed in ``headers`` to a new or empty folder, deduplicating payloads.

    Among responses with the same payload digest and at least ``min_bytes``, the one with the largest page_id is kept.
    Nulls sort lowest, and ties go to the last record written. The others become revisits that refer to it. Existing
    revisits are updated to refer to it too, and other record types are copied.
    """
    output_folder = _prepare_output_folder(headers.sparkSession, folder)
    original = col("original")
    is_original = (original.archive == col("archive")) & (
        original.record_no == col("record_no")
    )
    duplicates = headers.join(_select_originals(headers), "payload_digest").filter(
        ~is_original & (original.payload_bytes >= min_bytes)
    )
    revisit = struct(
        "record_no",
        "original.record_id",
        "original.url",
        "original.date",
        "payload_digest",
    )
    revisits_by_archive = duplicates.groupBy("archive").agg(
        collect_list(revisit).alias("revisits")
    )
    jobs = materialize(
        headers.select("archive")
        .distinct()
        .join(revisits_by_archive, "archive", "left")
    )
    n_archives, n_names = jobs.agg(
        count("*"), count_distinct(substring_index("archive", "/", -1))
    ).collect()[0]
    if n_names < n_archives:
        raise ValueError(
            "archives that are deduplicated together need different file names"
        )
    rewrite = partial(_rewrite_archives, output_folder, _format_warc_date(None))
    rewritten = map_partitions(
        jobs.repartitionByRange(max(n_archives, 1), "archive"),
        rewrite,
        "archive string",
    )
    rewritten.write.format("noop").mode("append").save()


def _select_originals(headers: DataFrame) -> DataFrame:
    """Select the response to keep per digest, materialized so that adaptive execution can split skewed joins."""
    candidate = struct(
        "page_id", "archive", "record_no", "record_id", "url", "date", "payload_bytes"
    )
    responses = headers.filter(col("record_type") == RESPONSE)
    return materialize(
        responses.groupBy("payload_digest").agg(F.max(candidate).alias("original"))
    ).hint("merge")


def _format_warc_date(timestamp: datetime | None) -> str:
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    root = qualify_path(spark, folder)
    paths = [
        f"{root}/{name}"
        for name in list_folder(spark, root)
        if name.endswith(".warc.gz")
    ]
    listing = spark.createDataFrame(pa.table({"archive": pa.array(paths, pa.string())}))
    return listing.repartitionByRange(max(len(paths), 1), "archive")


def _records_to_columns(
    archive: str, records: Iterable[tuple[int, Record]], with_payload: bool
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for record_no, (fields, block, member) in records:
        record_type = fields.get("warc-type")
        page_id = fields.get("holdfast-page-id")
        if record_type == RESPONSE:
            payload = (
                block.partition(BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
            )
            digest, size = sha1_base32(payload), len(payload)
        elif record_type == REVISIT:
            payload = None
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            size = None
        else:
            continue
        capture = (
            page_id and int(page_id),
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
        )
        row = (
            archive,
            record_no,
            fields.get("warc-record-id"),
            record_type,
            *capture,
            digest,
            size,
        )
        rows.append((*row, payload) if with_payload else row)
        buffered_bytes += len(block) + len(member)
        if buffered_bytes >= _BATCH_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_archives(
    with_payload: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        yield from _records_to_columns(
            archive, enumerate(read_archive(archive)), with_payload
        )


def _write_pages(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    first_page = next(pages, None)
    archive = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"

    def write_records() -> Iterator[tuple[int, Record]]:
        with new_archive(archive, date) as stream:
            for record_no, page in enumerate(chain([first_page], pages), start=1):
                fields = {
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(
                        page["url"] or "about:blank", safe=string.punctuation
                    ),
                    "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
                    "Holdfast-Page-ID": page["page_id"],
                    "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
                }
                block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + page["payload"]
                record = new_record(RESPONSE, f"{archive}#{record_no}", fields, block)
                stream.write(record.member)
                yield record_no, record

    if first_page is not None:
        yield from _records_to_columns(archive, write_records(), with_payload=False)


def _as_revisit(record: Record, record_key: str, original: dict) -> Record:
    fields = {
        "WARC-Date": record.fields.get("warc-date"),
        "WARC-Target-URI": record.fields.get("warc-target-uri"),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{original['payload_digest']}",
        "WARC-Truncated": "length",
        "Holdfast-Page-ID": record.fields.get("holdfast-page-id"),
        "Content-Type": record.fields.get("content-type"),
    }
    http_headers = (
        record.block.partition(BLANK_LINE)[0] + BLANK_LINE
        if record.block.startswith(b"HTTP/")
        else b""
    )
    return new_record(REVISIT, record_key, fields, http_headers)


def _rewrite_archives(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for job in chain.from_iterable(batch.to_pylist() for batch in batches):
        originals = {revisit["record_no"]: revisit for revisit in job["revisits"] or []}
        archive = f"{folder}/{posixpath.basename(job['archive'])}"
        with new_archive(archive, date) as stream:
            for record_no, record in enumerate(read_archive(job["archive"])):
                if record_no in originals:
                    stream.write(
                        _as_revisit(
                            record, f"{archive}#{record_no}", originals[record_no]
                        ).member
                    )
                elif record.fields.get("warc-type") != "warcinfo":
                    stream.write(record.member)
        yield [[archive]]
