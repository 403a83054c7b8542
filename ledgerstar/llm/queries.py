"""Queries that run each corpus operator on a full source table, with checksums for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.bpe import round_trip
from ledgerstar.llm.inputs import read_table
from ledgerstar.llm.jaccard import jaccard_join
from ledgerstar.llm.multi_index import find_near_duplicate_vectors
from ledgerstar.llm.neighbours import find_nearest_neighbours
from ledgerstar.llm.packing import pack_pieces
from ledgerstar.llm.pieces import tokenize_and_chunk
from ledgerstar.llm.quality import score_quality
from ledgerstar.llm.secret_scan import KNOWN_PATTERNS, RANDOM, scan_secrets
from ledgerstar.llm.substrings import remove_repeats
from ledgerstar.llm.warc import PAGE_ID_HEADER, read_warc, write_warc
from ledgerstar.llm.wrappers import extract_main_text
from ledgerstar.operators.joins import lookup
from ledgerstar.storage.scratch import new_shared_path, stage


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every vector whose id is divisible by 100."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"))


def link_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, source_dir, "documents"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(read_table(spark, source_dir, "documents"))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def link_similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and link count."""
    return find_near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report secrets per document: counts and a hash of known-pattern spans, and all spans as text."""
    known_spans_sql = f"filter(spans, span -> span.kind <> '{RANDOM}')"
    return scan_secrets(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{k}'))) AS n_{k}"
            for k in KNOWN_PATTERNS
        ),
        f"sha2({_format_spans_sql(known_spans_sql)}, 256) AS base_sha256",
        f"{_format_spans_sql('spans')} AS spans",
    )


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, source_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def tokenize_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return round_trip(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return one summary row per page.

    A revisit record reports the payload length and digest of the response it refers to.
    """
    archive_dir = new_shared_path(spark, "archives")
    write_warc(read_table(spark, source_dir, "pages"), archive_dir)
    record_metadata = read_warc(spark, archive_dir).selectExpr(
        f"bigint(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "bigint(length(payload)) AS bytes",
        "sha2(payload, 256) AS digest",
        "record_type",
        "coalesce(refers_to, record_id) AS response_id",
    )
    records = stage(record_metadata).rows
    responses = records.filter("record_type = 'response'").selectExpr(
        "response_id",
        "page_id AS first_id",
        "bytes AS payload_bytes",
        "digest AS payload_digest",
    )
    return lookup(records, responses, "response_id", spread_by="page_id").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', first_id, NULL) AS refers_to",
    )


def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the ``labels`` table and return each document's quality scores and ``kept`` flag."""
    documents, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels)


def _format_spans_sql(spans: str) -> str:
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
