"""Tests for writing WARC archives and reading them back with arbitrary split sizes."""

import gzip
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from ledgerstar.llm.queries import archive_pages
from ledgerstar.llm.sql import ARCHIVE_PAGES_SQL
from ledgerstar.llm.warc import read_warc, write_warc
from ledgerstar.llm.warc_format import (
    GZIP_MAGIC,
    BufferedFile,
    CorruptArchiveError,
    compress_record,
    records_in_range,
)
from ledgerstar.session import create_small_dataframe
from tests.llm.corpus import generate_text, run_sql, with_conflicting_columns
from tests.support import assert_tables_equal

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block, level=6):
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_splits(archive, split_size):
    file = BufferedFile(pa.BufferReader(archive))
    splits = (
        records_in_range(file, start, start + split_size)
        for start in range(0, len(archive), split_size)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_splits_read_each_record_once_despite_false_record_boundaries(size):
    nested = make_gzip_member(b"inner one") + make_gzip_member(b"inner two")
    random_bytes = Random(0).randbytes(500)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested,
        gzip.compress(b"WARC/ but not"),
        random_bytes,
    ]
    archive = b"".join(
        make_gzip_member(block, level) for level in (0, 6) for block in blocks
    )
    assert read_in_splits(archive, size) == blocks * 2


@pytest.mark.parametrize("size", [5000, 1 << 20])
def test_corrupt_archive_raises_error(size):
    archive = b"".join(make_gzip_member(Random(n).randbytes(3000)) for n in range(60))
    # Simulate corruption with a flipped byte and a truncated file.
    flipped = archive[:100_000] + bytes([archive[100_000] ^ 0xFF]) + archive[100_001:]
    for corrupted in (flipped, archive[:-5]):
        with pytest.raises(CorruptArchiveError):
            read_in_splits(corrupted, size)


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    long_html = " ".join(generate_text(Random(11), 100_000))
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n" * 10
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        long_html,
        warc_like_html,
        warc_like_html,
    ]
    rows = [
        (n, "http://a.example/é\r\nX: y" if n else None, html)
        for n, html in enumerate(htmls)
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark, [*rows, rows[4], (None, "u", "no id")], PAGE_SCHEMA
        )
    )
    output_dir = str(tmp_path / "web crawl")
    assert write_warc(pages_df, output_dir) == len(htmls)

    result = read_warc(spark, output_dir, split_bytes=40_000).collect()
    records = sorted(result, key=lambda record: int(record.headers["warc-page-id"]))
    expected_payloads = [
        b"" if n in (5, 8) else (html or "").encode() for n, html in enumerate(htmls)
    ]
    assert [record.payload for record in records] == expected_payloads
    revisits = {
        n: r.refers_to for n, r in enumerate(records) if r.record_type == "revisit"
    }
    assert revisits == {5: records[4].record_id, 8: records[7].record_id}
    assert {r.url for r in records} == {
        "about:blank",
        "http://a.example/%C3%A9%0D%0AX:%20y",
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_task_retry_does_not_duplicate_records(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    pages_df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS page_id", "'u' AS url", "hex(id) AS html"
    )
    write_warc(pages_df.mapInArrow(fail_once, pages_df.schema), str(tmp_path))
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == read_warc(spark, str(tmp_path)).count()
        == 200
    )


@pytest.mark.parametrize("count", [0, 300])
def test_query_matches_reference_sql(spark, tmp_path, count):
    htmls = ["hot " * 30, None, "short", *(f"page {n} " * 20 for n in range(40))]
    rows = [(n, "u", htmls[0 if n % 3 == 0 else n % len(htmls)]) for n in range(count)]
    pq.write_table(
        create_small_dataframe(spark, rows, PAGE_SCHEMA).toArrow(),
        tmp_path / "pages.parquet",
    )
    expected = run_sql(tmp_path, "pages", ARCHIVE_PAGES_SQL)
    assert_tables_equal(archive_pages(spark, str(tmp_path)).toArrow(), expected)
