"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of ``documents``. Every stage treats null text as empty,
processes long text without truncation, drops rows with a null id, deduplicates by id (keeping the
text that sorts last), and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.inputs import deduplicate_by_key, read_table
from ledgerstar.llm.jaccard import jaccard_join
from ledgerstar.llm.packing import pack_pieces
from ledgerstar.llm.pieces import tokenize_and_chunk
from ledgerstar.llm.quality import score_quality
from ledgerstar.llm.secret_scan import scan_secrets
from ledgerstar.llm.substrings import remove_repeats
from ledgerstar.llm.tasks import Workspace
from ledgerstar.storage.scratch import stage

METADATA = ("lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    return _drop_rejected_documents(
        docs, score_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return _drop_rejected_documents(docs, jaccard_join(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word."""
    deduplicated = remove_repeats(docs, carry=METADATA).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _with_updated_text(deduplicated, "text", changed="n_removed > 0")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder."""
    scanned = scan_secrets(_deduplicate_documents(docs), carry=("doc_id", *METADATA))
    return _with_updated_text(scanned, "redacted", changed="size(spans) > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and sequence position."""
    packed = pack_pieces(tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing and rereading each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with Workspace(spark) as workspace:
        for _, transform in cleaning_stages:
            docs = workspace.stage(transform(spark, docs, sf_dir)).rows
        return stage(final_transform(spark, docs, sf_dir)).rows


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, "doc_id", "text", *METADATA)


def _drop_rejected_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    return _deduplicate_documents(docs).join(
        filter_results.filter("NOT kept").select("doc_id"), "doc_id", "left_anti"
    )


def _with_updated_text(df: DataFrame, text_column: str, changed: str) -> DataFrame:
    n_chars_expr = f"IF({changed}, length({text_column}), n_chars) AS n_chars"
    return df.selectExpr(
        "doc_id", f"{text_column} AS text", "lang", "source", n_chars_expr
    )
