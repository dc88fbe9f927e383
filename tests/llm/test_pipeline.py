"""All personal data in these tests is synthetic."""

import pytest

import corpus_pipeline
from starmart.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, index_by_id, make_documents

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    generator = TextGenerator(1)
    bodies = [generator.words(40) for _ in range(7)]
    long_doc_words = generator.words(400).split()
    texts = [
        *(f"Home | About\n{body}" for body in bodies[:4]),
        "too short",
        "spam and eggs " * 30,
        bodies[0],
        f"{bodies[1].upper()}!\n{bodies[4]}",
        " ".join(long_doc_words),
        " ".join(long_doc_words[:200]) + "\n" + " ".join(long_doc_words[200:]),
        f"{bodies[5]} ana@mail.example.com {bodies[6]}",
    ]
    docs_df = make_documents(spark, texts)
    stage_outputs = []
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == DOCUMENT_COLUMNS
        stage_outputs.append(index_by_id(docs_df))

    dropped_ids = [
        sorted(set(range(len(texts))) - rows.keys()) for rows in stage_outputs
    ]
    assert dropped_ids == [[4, 5], [4, 5, 6], [4, 5, 6, 9], [4, 5, 6, 9]]
    expected_texts = [*bodies[:5], texts[8], f"{bodies[5]} [EMAIL] {bodies[6]}"]
    assert [
        (row.text, row.n_chars) for _, row in sorted(stage_outputs[-1].items())
    ] == [(text, len(text)) for text in expected_texts]
    packed_segments = corpus_pipeline.pack_sequences(
        spark, docs_df, str(tmp_path)
    ).collect()
    assert {segment.doc_id for segment in packed_segments} == stage_outputs[-1].keys()

    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    written_segments = [
        (segment.doc_id, sequence.ids[4 * segment.offset :][: 4 * segment.length])
        for sequence in spark.read.parquet(str(tmp_path / "sequences")).collect()
        for segment in sequence.segments
    ]
    assert_same_rows(
        written_segments, [(segment.doc_id, segment.ids) for segment in packed_segments]
    )


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality_rules", 3),
        ("line_dedup", len(EDGE_CASE_TEXTS) + 2),
        ("simhash_near_dedup", len(EDGE_CASE_TEXTS) - 3 + 1),
        ("pii", len(EDGE_CASE_TEXTS) + 3),
        ("packing", len(EDGE_CASE_TEXTS) + 3),
    ],
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, rows_out):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = TextGenerator(2).words(300)
    edge_case_df = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (50, text), (50, text), (None, text)]
    )
    assert len(stage(spark, edge_case_df, "").collect()) == rows_out
    assert not stage(spark, make_documents(spark, []), "").collect()
