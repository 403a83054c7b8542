"""End-to-end pipeline tests on a synthetic corpus with spam, duplicates, repeats and secrets."""

from random import Random

import corpus_pipeline
from ledgerstar.session import create_small_dataframe
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import expected_pieces, validate_sequence_lengths

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_corpus(spark, folder, texts, labels):
    documents(spark, texts).write.parquet(str(folder / "documents.parquet"))
    labels_df = create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def test_each_stage_applies_only_its_own_transformation(spark, tmp_path):
    rng = Random(13)
    clean = {n: " ".join(generate_text(rng, 150)) + "\n\nThe  end." for n in range(60)}
    spam = {n: "$$$ ".join(generate_text(rng, 150)).upper() for n in range(100, 130)}
    unique_text = " ".join(generate_text(rng, 100))
    passage = " ".join(clean[3].split()[20:80])
    secret_prefix = " ".join(generate_text(rng, 150))
    injected = {
        200: clean[1],
        201: clean[2] + " again",
        202: f"{unique_text} {passage}",
        203: passage,
        204: f"{secret_prefix} password=hunter22",
    }
    texts = [
        *(clean | spam | injected).items(),
        (0, clean[0]),
        (4, None),
        (None, clean[5]),
    ]
    labels = [(n, int(n in clean)) for n in clean | spam if n % 2]
    folder = write_corpus(spark, tmp_path, texts, labels)

    after_quality = clean | injected
    after_doc_dedup = {
        n: text for n, text in after_quality.items() if n not in (200, 201)
    }
    after_passage_dedup = clean | {202: unique_text, 204: injected[204]}
    after_redaction = after_passage_dedup | {204: f"{secret_prefix} password=[SECRET]"}
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    expected_outputs = (
        after_quality,
        after_doc_dedup,
        after_passage_dedup,
        after_redaction,
    )
    for (name, stage), expected in zip(cleaning_stages, expected_outputs, strict=True):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.columns == COLUMNS
        expected_rows = [
            (n, text, None, "web", len(text)) for n, text in sorted(expected.items())
        ]
        assert sorted(docs_df.collect()) == expected_rows

    packed = pack(spark, docs_df, folder).collect()
    pieces = sorted((*row[:4], row.ids) for row in packed)
    assert pieces == list(expected_pieces(after_redaction, 2048))
    validate_sequence_lengths(packed, 2048)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
