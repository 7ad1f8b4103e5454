"""Write indexed WARC archives and read them exclusively through the index.

Each task writes its own ``.warc.gz`` files and returns one index row per record. Writing the index
commits the output: Spark keeps the rows of only one attempt per task, so files orphaned by a lost
executor are never read. Readers select index rows, sort them by offset and coalesce nearby records
into a single range request.

Executors access the folder through PyArrow, so they need its client for that filesystem.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.columns import bytes_or_empty
from farelake.llm.tasks import iter_slices
from farelake.llm.warc_records import (
    REVISIT_PROFILE,
    base32_sha1,
    build_http_header,
    pack_record,
    record_id,
    split_message,
    target_uri,
    unpack_record,
)
from farelake.operators.joins import lookup_join, salted_join
from farelake.runtime import files
from farelake.runtime.session import get_shuffle_partitions
from farelake.runtime.workspace import materialize

_INDEX_FIELDS = [
    ("page_id", pa.int64()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("url", pa.string()),
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
INDEX_SCHEMA = pa.schema(_INDEX_FIELDS)
RECORD_SCHEMA = pa.schema([*_INDEX_FIELDS, ("payload", pa.binary())])
RECORDS_PER_FILE = 100_000


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    scheme, rest = folder.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@=')}"
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return all captures, linking each duplicate payload to its ``original`` capture."""
    captures = pages.select(
        F.struct(
            F.col("page_id").isNull().alias("unnamed"),
            F.col("page_id").cast("bigint").alias("page_id"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        ).alias("capture"),
        bytes_or_empty("html").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    duplicates = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("first"), F.count("*").alias("captures"))
        .where(F.col("captures") > 1)
    )
    original = F.when(F.col("first") != F.col("capture"), F.col("first"))
    joined = lookup_join(
        captures,
        materialize(duplicates.drop("captures")),
        ["digest"],
        "capture",
        "left",
    )
    return joined.select(
        "capture.page_id", "capture.url", "payload", original.alias("original")
    )


def _build_page_record(page: dict, date: str, gzip_level: int) -> tuple[bytes, dict]:
    """Build a page's compressed record and its index row, excluding the file location."""
    payload = page["payload"]
    original = page["original"]
    entry = {
        "page_id": page["page_id"],
        "payload_bytes": len(payload),
        "payload_digest": base32_sha1(payload),
        "record_type": "revisit" if original else "response",
        "refers_to": original and original["page_id"],
        "url": target_uri(page["url"]),
    }
    fields = {
        "WARC-Type": entry["record_type"],
        "WARC-Record-ID": record_id(
            page["page_id"], page["url"], date, entry["payload_digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": entry["url"],
        "WARC-Payload-Digest": f"sha1:{entry['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        original_key = (
            original["page_id"],
            original["url"],
            date,
            entry["payload_digest"],
        )
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(*original_key),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    block = build_http_header(len(payload)) + (b"" if original else payload)
    return pack_record(fields, block, gzip_level), entry


def _write_file(
    folder: str, records: Iterable[tuple[bytes, dict]], date: str, max_bytes: int
) -> pa.RecordBatch:
    """Write records to a new file up to its size or record limit, and return their index rows.

    The file is written under a hidden name and renamed once complete.
    """
    file_system, root = _resolve_filesystem(folder)
    name = f"pages-{uuid.uuid4().hex}.warc.gz"
    entries = []
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with file_system.open_output_stream(
        f"{root}/.{name}", None, buffer_size=1 << 20
    ) as stream:
        stream.write(pack_record(warcinfo_fields, b"software: farelake\r\n", level=1))
        for member, entry in records:
            entries.append(
                {**entry, "file": name, "offset": stream.tell(), "length": len(member)}
            )
            stream.write(member)
            if stream.tell() >= max_bytes or len(entries) == RECORDS_PER_FILE:
                break
    file_system.move(f"{root}/.{name}", f"{root}/{name}")
    return pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The first capture by page ID, then
    URL, is stored as a ``response``. The others are ``revisit`` records that reference it and
    contain no payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and null IDs sort last.
    Payloads are never truncated. Duplicate rows produce identical records. Other columns are
    ignored, and empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    archive_dir = files.qualify_path(spark, f"{folder}/archives")
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        records = (_build_page_record(row, date, gzip_level) for row in rows)
        for first_record in records:
            yield _write_file(
                archive_dir, chain([first_record], records), date, max_file_bytes
            )

    files.make_folder(spark, archive_dir)
    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its metadata, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
        files.escape_glob(f"{folder}/index")
    )


def plan_ranges(index_rows: DataFrame, max_gap: int, max_span: int) -> DataFrame:
    """Return index rows in read order, each with the start offset of its byte ``range``.

    Records share a range if they are at most ``max_gap`` bytes apart and start in the same
    ``max_span``-byte span of a file. Partitioning by span lets tasks read a large file in parallel.
    """
    offset = F.col("offset")
    span = F.expr(f"offset div {max_span}").alias("span")
    span_window = Window.partitionBy("file", "span").orderBy("offset")
    gap = offset - F.lag(offset + F.col("length")).over(span_window)
    return (
        index_rows.select("file", "offset", "length", span)
        .repartition(get_shuffle_partitions(index_rows.sparkSession), "file", "span")
        .withColumn("opens", F.when(gap.isNull() | (gap > max_gap), offset))
        .withColumn("range", F.max("opens").over(span_window))
        .sortWithinPartitions("file", "span", "offset")
        .select("file", "range", "offset", "length")
    )


def _parse_record(member: bytes) -> dict:
    fields, block = unpack_record(member)
    http_headers, payload = split_message(block)
    is_revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not is_revisit and base32_sha1(payload) != digest:
        raise ValueError(f"the payload of record {fields['warc-record-id']} is damaged")
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": (
            int(http_headers["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "url": fields["warc-target-uri"],
        "payload": None if is_revisit else payload,
    }


def read_records(
    index_rows: DataFrame, folder: str, max_gap: int = 64 << 10, max_span: int = 4 << 20
) -> DataFrame:
    """Read and parse the archive records for ``index_rows``, including their ``payload``.

    Only the planned ranges are fetched, one request each, and every payload is verified against its
    digest. Revisit records have a null payload; see :func:`read_pages`.
    """
    archive_dir = files.qualify_path(index_rows.sparkSession, f"{folder}/archives")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(archive_dir)
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in groupby(rows, itemgetter("file")):
            with file_system.open_input_file(f"{root}/{name}") as source:
                for start, range_rows in groupby(file_rows, itemgetter("range")):
                    records = list(range_rows)
                    data = source.read_at(
                        records[-1]["offset"] + records[-1]["length"] - start, start
                    )
                    for row in records:
                        buffer_offset = row["offset"] - start
                        row.update(
                            _parse_record(
                                data[buffer_offset : buffer_offset + row["length"]]
                            )
                        )
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return plan_ranges(index_rows, max_gap, max_span).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for ``index_rows``, resolving revisit records.

    Each distinct payload is fetched once from its response record, even if that record is not in
    ``index_rows``.
    """
    requested_pages = index_rows.select("page_id", "url", "payload_digest")
    responses = (
        read_index(index_rows.sparkSession, folder)
        .where(F.col("record_type") == "response")
        .join(requested_pages.select("payload_digest").distinct(), "payload_digest")
        .dropDuplicates(["payload_digest"])
    )
    payloads = read_records(responses, folder).select("payload_digest", "payload")
    pages = salted_join(requested_pages, payloads, ["payload_digest"], "page_id")
    return pages.select("page_id", "url", F.col("payload").cast("string").alias("html"))
