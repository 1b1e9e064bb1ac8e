"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import map_columns
from statloom.llm.warc_reader import locate
from statloom.llm.warc_records import format_record
from statloom.operators.joins import join_lookup
from statloom.operators.partials import iter_rows
from statloom.runtime import hadoop_path, materialize

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f]")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32, the WARC digest format. Ten hex digits give eight characters."""

    def hex_to_base32(digits: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digits, start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            )
        )

    digits = F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `digest`, `size`, and either its `payload` or the `original` page it duplicates."""
    payloads = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate payloads by SHA-256.
    payloads = payloads.select(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "url").alias("page"),
        F.unhex(F.sha2("payload", 256)).alias("content"),
        F.octet_length("payload").alias("size"),
        "payload",
    )
    duplicates = (
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = join_lookup(
        payloads, materialize(duplicates), ["content"], ["page"], "left"
    )
    is_revisit = F.coalesce(F.col("page") != F.col("original"), F.lit(False))
    return joined.select(
        "page",
        "content",
        "size",
        payload_digest(F.col("payload")).alias("digest"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _serialize_record(row: dict, date: str, compress_level: int | None) -> bytes:
    def build_record_id(page: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((date, page['page_id'], page['url'], row['content']))).urn}>"

    def build_target_uri(page: dict) -> str:
        return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), page["url"] or NO_URL)

    page, original = row["page"], row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    return format_record(
        headers, _HTTP_HEAD % row["size"] + (row["payload"] or b""), compress_level
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress_level: int | None = 1,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row and return a `(path, records, bytes)` manifest.

    `output_dir` must be new or empty. The payload is the UTF-8 encoded HTML, or empty if null. Among pages with
    identical payloads of at least `min_revisit_bytes`, the one with the smallest id (nulls last) gets the response
    record and the rest get revisit records. Duplicate rows produce identical records. Whitespace in a URL is
    percent-encoded, and a null URL becomes `NO_URL`.

    Each partition writes one hidden temporary file and renames it on completion, so a retry replaces the whole file.
    """
    filesystem, output_path = hadoop_path(pages.sparkSession, output_dir)
    if filesystem.exists(output_path) and len(filesystem.listStatus(output_path)):
        raise FileExistsError(f"{output_dir} is not empty")
    filesystem.mkdirs(output_path)
    uri = filesystem.makeQualified(output_path).toUri().toString()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        if (first_batch := next(batches, None)) is None:
            return
        (arrow_fs, root), num_records = locate(uri), 0
        name = f"part-{TaskContext.get().partitionId():06d}.warc{'' if compress_level is None else '.gz'}"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for row in iter_rows(itertools.chain([first_batch], batches)):
                file.write(_serialize_record(row, timestamp, compress_level))
                num_records += 1
            size = file.tell()
        arrow_fs.move(temp_path, f"{root}/{name}")
        yield [f"{uri}/{name}"], [num_records], [size]

    records = _plan_records(pages, min_revisit_bytes)
    return materialize(
        map_columns(
            records, write_partition, "path string, records bigint, bytes bigint"
        )
    )
