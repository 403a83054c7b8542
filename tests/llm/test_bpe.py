"""Tests for the pair-index BPE codec, using the tokenizers library as the reference."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerstar.llm.bpe import Vocabulary, decode_ids, encode_texts
from ledgerstar.llm.inputs import read_vocabulary
from ledgerstar.llm.queries import tokenize_documents
from tests.llm.corpus import collect_by_key, documents
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}'!=0aasé²😀\0"]
TEXT_FRAGMENTS += ["re", "ll", "<|endoftext|>", "<|", "the"]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(read_vocabulary(None, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_vocabulary(None, "byte_bpe_50k.json"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@DETERMINISTIC_SETTINGS
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=20))
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]
    assert vocabulary.decode(ids) == texts


@DETERMINISTIC_SETTINGS
@given(ids=st.lists(st.one_of(st.integers(0, 255), st.integers(0, 50_300))))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int64())))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_repeated_symbols_merge_left_to_right(vocabulary, library):
    texts = [
        symbol * count
        for symbol in ("a", "=", "0", "ab", "\n")
        for count in range(1, 70)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text).ids for text in texts]


def test_edge_case_rows_round_trip(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "ab " * 400_000),
    ]
    decoded_df = decode_ids(encode_texts(documents(spark, texts)))
    assert set(to_sorted_tuples(decoded_df)) == {
        (doc_id, text or "") for doc_id, text in texts
    }
    assert decoded_df.count() == len(texts)
    assert encode_texts(documents(spark, [])).count() == 0


def test_tokenize_documents_hashes_match_reference_tokenizer(spark, data_dir, library):
    actual = collect_by_key(tokenize_documents(spark, str(data_dir / "sf0.001")))
    for row in pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist():
        ids = library.encode(row["text"]).ids
        expected = len(ids), sha256(",".join(map(str, ids))), sha256(row["text"])
        assert actual.pop(row["doc_id"])[1:] == expected
    assert not actual


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.parse(read_vocabulary(None, "word_bpe_49k.json"))
