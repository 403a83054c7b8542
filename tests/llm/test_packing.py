"""Tests for document chunking and sequence packing."""

import math
import os
import struct
import zlib
from collections import defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

from ledgerstar.llm.packing import pack_best_fit, pack_pieces
from ledgerstar.llm.pieces import tokenize_and_chunk
from ledgerstar.llm.queries import pack_documents
from ledgerstar.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import to_sorted_tuples


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts, capacity, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_sequence_lengths(rows, capacity):
    """Assert that no sequence has gaps or overlaps or exceeds capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, piece int, length bigint")
    )


def test_best_fit_assigns_items_to_tightest_bin():
    bins, offsets = pack_best_fit([6, 8, 2, 5, 4], capacity=10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 2, 0], [0, 0, 8, 0, 6])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    edge_cases = [
        None,
        "",
        " \n",
        "ΟΔΟΣ İ it's  é ́a\xa0b <|endoftext|>x",
        "a " * 63,
        "a " * 64,
    ]
    texts = dict(enumerate([*edge_cases, " ".join(generate_text(Random(8), 20_000))]))
    df = documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    result_df = tokenize_and_chunk(df, 64, tokenizer_path(name))
    assert to_sorted_tuples(result_df) == list(expected_pieces(texts, 64, name))


def test_underfilled_bins_are_tree_merged_across_partitions(spark):
    packed_df = pack_pieces(
        make_pieces_df(spark, [1] * 200), 256, partition_items=16, fan_in=4
    )
    assert validate_sequence_lengths(packed_df.collect(), 256) == [200]


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = Random(9)
    lengths = [min(math.ceil(rng.lognormvariate(6, 1)), 2048) for _ in range(4000)]
    chunks_df = make_pieces_df(spark, lengths)
    input_dfs = chunks_df, chunks_df.repartition(5)
    baseline_rows, repartitioned_rows = (
        pack_pieces(df, partition_items=500).collect() for df in input_dfs
    )
    assert sorted(baseline_rows) == sorted(repartitioned_rows)
    assert sorted(row.doc_id for row in baseline_rows) == list(range(len(lengths)))
    assert (
        len(validate_sequence_lengths(baseline_rows, 2048))
        <= 1.005 * sum(lengths) / 2048
    )


def test_preserves_bins_that_cannot_be_merged(spark):
    packed_df = pack_pieces(
        make_pieces_df(spark, [6] * 60), 10, partition_items=16, fan_in=4
    )
    assert validate_sequence_lengths(packed_df.collect(), 10) == [6] * 60


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(make_pieces_df(spark, [3, length]), 10)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_chunk(documents(spark, []))).count() == 0


def test_pack_documents_returns_checksum_for_every_chunk(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    df = spark.read.parquet(str(source_dir / "documents.parquet"))
    expected_chunks = expected_pieces(dict(df.select("doc_id", "text").collect()), 2048)
    packed_rows = pack_documents(spark, str(source_dir)).collect()
    assert sorted(row[:5] for row in packed_rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    ]
    validate_sequence_lengths(packed_rows, 2048)
