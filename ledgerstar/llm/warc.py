"""Write web pages to WARC archives and read archives of any size in parallel.

Gzip files are not splittable, but an archive with one gzip member per record is. Each task scans
its byte range for the gzip magic number and decodes candidate headers until it finds a valid
record. A task reads all records that start within its range.

Tasks use Arrow filesystems, so the folder can be on HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions.columns import named_exprs
from ledgerstar.llm.inputs import deduplicate_by_key, sanitize_text
from ledgerstar.llm.tasks import MEGABYTE, Columns, Workspace, map_partitions
from ledgerstar.llm.warc_format import (
    BufferedFile,
    CorruptArchiveError,
    Record,
    compress_record,
    records_in_range,
)
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.files import Folder

PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_PER_BATCH = 8 * MEGABYTE
RECORDS_PER_BATCH = 4096

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Non-alphanumeric characters that are allowed unescaped in a URI.
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
_RECORDS_SCHEMA = (
    "path string, offset bigint, headers map<string,string>, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> int:
    """Write pages (``page_id``, ``url``, ``html``) as WARC files and return the record count.

    Identical HTML of at least ``min_revisit_bytes`` is deduplicated: the page with the lowest ID
    becomes a response record and the rest become revisit records referring to it. Each task writes
    one hidden temporary file and renames it on completion, so retries do not duplicate records.
    The ``_SUCCESS`` marker is written last. Raises :class:`FileExistsError` if the folder is not
    empty.

    Null HTML becomes an empty payload, and payloads are never truncated. URLs are percent-encoded
    as needed, and null URLs become 'about:blank'. Rows with a null ID are dropped, and for duplicate
    IDs the row whose HTML sorts last is kept. Other columns are ignored. Empty input produces no
    archive files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names("*"):
        raise FileExistsError(f"{folder} is not empty")
    target.make()
    unique_pages = deduplicate_by_key(
        pages, "page_id", sanitize_text("html"), sanitize_text("url")
    ).selectExpr(
        "page_id", "url", "CAST(html AS binary) AS payload", "sha2(html, 256) AS digest"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Workspace(pages.sparkSession) as workspace:
        duplicate_digests = (
            unique_pages.filter(f"length(payload) >= {min_revisit_bytes}")
            .groupBy("digest")
            .agg(*named_exprs(first_id="min(page_id)", pages="count(*)"))
            .filter("pages > 1")
        )
        first_ids = workspace.stage(duplicate_digests.drop("pages")).rows
        pages_with_first_id = lookup(
            unique_pages, first_ids, "digest", spread_by="page_id"
        )
        write = partial(
            _write_archive, folder=target.uri, date=date, level=compression_level
        )
        record_counts = map_partitions(pages_with_first_id, write, "records bigint")
        count = workspace.stage(
            record_counts, records="coalesce(sum(records), 0)"
        ).figures["records"]
    target.create_text("_SUCCESS", "")
    return count


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the records of a folder's ``*.warc.gz`` files in splits of ``split_bytes``.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, ``refers_to``,
    ``headers`` (keyed by lowercase name) and ``payload`` (empty for revisit records). The split
    size defaults to ``spark.sql.files.maxPartitionBytes``. A corrupt record fails the job.
    """
    split_bytes = split_bytes or spark._jconf.filesMaxPartitionBytes()
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    start_offsets_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = files.filter("length > 0").selectExpr(
        "_metadata.file_path AS path", start_offsets_expr
    )
    read = partial(_read_ranges, split_bytes=split_bytes)
    records = map_partitions(
        splits.repartition(max(splits.count(), 1)), read, _RECORDS_SCHEMA
    )
    return records.selectExpr(
        "path",
        "offset",
        "headers['warc-type'] AS record_type",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "payload",
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, path = FileSystem.from_uri(folder)
    temp_path = posixpath.join(path, f"_pending-{uuid.uuid4().hex}")
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=MEGABYTE
    ) as archive:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                archive.write(compress_record(*_build_record(**page, date=date), level))
            count += len(batch)
    fs.move(
        temp_path,
        posixpath.join(path, f"part-{TaskContext.get().partitionId():05d}.warc.gz"),
    )
    yield {"records": [count]}


def _build_record(
    page_id: int, url: str, payload: bytes, digest: str, first_id: int | None, date: str
) -> tuple[dict[str, object], bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URI_CHARACTERS) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD.format(len(payload)).encode()
    if first_id in (None, page_id):
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(first_id, digest, date),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_headers


def _record_id(page_id: int, digest: str, date: str) -> str:
    """Return a deterministic record ID that revisit records and task retries can recompute."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[Columns]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        records, buffered_bytes = [], 0
        for record in _read_file_range(
            split["path"], split["start"], split["start"] + split_bytes
        ):
            records.append(record)
            buffered_bytes += len(record.block)
            if buffered_bytes >= BYTES_PER_BATCH or len(records) == RECORDS_PER_BATCH:
                yield _records_to_columns(split["path"], records)
                records, buffered_bytes = [], 0
        yield _records_to_columns(split["path"], records)


def _read_file_range(uri: str, start: int, end: int) -> Iterator[Record]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        try:
            yield from records_in_range(BufferedFile(file), start, end)
        except CorruptArchiveError as error:
            error.add_note(f"in {uri}")
            raise


def _records_to_columns(uri: str, records: list[Record]) -> Columns:
    return {
        "path": [unquote(uri)] * len(records),
        "offset": [record.start for record in records],
        "headers": [record.headers for record in records],
        "payload": [record.payload for record in records],
    }
