import base64
import gzip
import hashlib
import itertools
from collections import Counter

import duckdb
import pytest
from pyspark.errors import PythonException

from statloom.llm import jobs
from statloom.llm.definitions import load_corpus_sql
from statloom.llm.warc_reader import read_warc
from statloom.llm.warc_records import format_record
from statloom.llm.warc_writer import write_warc
from tests.llm.corpus import frame, collect_row_counts


def record(record_id: str, block: bytes, compress_level: int | None = None) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, compress_level
    )


def test_round_trip_job_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
        expected = connection.sql(load_corpus_sql("archived_pages"))
        result = jobs.warc_round_trip(spark, sample)
        assert result.columns == expected.columns and collect_row_counts(
            result
        ) == Counter(expected.fetchall())


def test_writes_standard_gzip_and_refuses_to_overwrite(spark, tmp_path):
    pages = frame(spark, [(1, "http://example.org/", "<p>é")], "pages")
    write_warc(pages, str(tmp_path))
    (archive,) = tmp_path.iterdir()
    header, _, body = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response")
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.startswith(b"HTTP/1.1 200 OK") and body.endswith(
        "\r\n\r\n<p>é\r\n\r\n".encode()
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


@pytest.mark.parametrize("split_bytes", [61, 700, 1 << 20])
def test_ignores_records_nested_in_payloads(spark, tmp_path, split_bytes):
    expected = set()
    # Level 0 stores data uncompressed, so the nested gzip members appear verbatim inside the outer ones.
    for name, level in (("plain.warc", None), ("stored.warc.gz", 0)):
        nested = b"".join(record(f"inner{n}", b"decoy" * n, level) for n in range(12))
        # The third block's last nested record ends with its outer record, so it leads to a real record boundary.
        blocks = [
            b"",
            nested,
            nested[:-4],
            b"WARC/1.1\r\nContent-Length: 999999\r\n\r\n",
            b"end",
        ]
        records = [record(f"{name}{n}", block, level) for n, block in enumerate(blocks)]
        (tmp_path / name).write_bytes(b"".join(records))
        offsets = itertools.accumulate(map(len, records), initial=0)
        expected |= {
            (f"{name}{n}", offset, block)
            for n, (offset, block) in enumerate(zip(offsets, blocks))
        }
    (tmp_path / "empty.warc").touch()
    result = read_warc(spark, str(tmp_path), split_bytes)
    assert collect_row_counts(
        result.select("record_id", "offset", "payload")
    ) == Counter(expected)


def test_corrupt_archive_raises_when_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    # Deliberately corrupt the archive by truncating its second record.
    (tmp_path / "a.warc").write_bytes(
        record("whole", b"a") + record("cut", b"b" * 300)[:-90] + record("lost", b"c")
    )
    assert [
        row.record_id
        for row in read_warc(spark, str(tmp_path), 200, strict=False).collect()
    ] == ["whole"]
    with pytest.raises(PythonException, match="has no record at byte"):
        read_warc(spark, str(tmp_path), 200).collect()
