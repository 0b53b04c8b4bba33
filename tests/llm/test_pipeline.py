"""Test each corpus pipeline stage on synthetic documents with one defect each. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    add_placeholder_columns,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TEXT_GENERATOR = TextGenerator(1)
CLEAN_DOCUMENTS = {doc_id: TEXT_GENERATOR.text(300) for doc_id in range(100)}
OWN = [TEXT_GENERATOR.text(150) for _ in range(2)]
PASSAGE = " ".join(CLEAN_DOCUMENTS[2].split()[100:160])
BAD_DOCUMENTS = {
    **{200 + i: TEXT_GENERATOR.text(300).replace(" ", " | ") for i in range(10)},
    **dict(enumerate(EDGE_CASE_TEXTS[:5], 300)),
    400: CLEAN_DOCUMENTS[0],
    401: TEXT_GENERATOR.edited(CLEAN_DOCUMENTS[1], 3),
    500: f"{OWN[0]} opens {PASSAGE} closes",
    501: PASSAGE,
    600: f"{OWN[1]} password=4be19c07d3a8f2651e",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in (CLEAN_DOCUMENTS | BAD_DOCUMENTS).items()
    ]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(COLUMNS, row)) for row in rows + rows[:1]],
            pa.schema(zip(COLUMNS, ["int64", *["string"] * 3, "int64"])),
        ),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(60), "quality": [1] * 60}), folder / "labels.parquet"
    )
    return str(folder)


def test_each_stage_fixes_its_defect_and_preserves_clean_documents(
    spark, corpus, folder
):
    segments_df = corpus_pipeline.run(spark, corpus, folder.path)
    quality_filtered = CLEAN_DOCUMENTS | {
        doc_id: text for doc_id, text in BAD_DOCUMENTS.items() if doc_id >= 400
    }
    doc_deduped = {
        doc_id: text
        for doc_id, text in quality_filtered.items()
        if doc_id not in (400, 401)
    }
    substring_deduped = CLEAN_DOCUMENTS | {
        500: f"{OWN[0]} opens closes",
        600: BAD_DOCUMENTS[600],
    }
    redacted = substring_deduped | {600: f"{OWN[1]} password=[SECRET]"}
    for (name, _), expected in zip(
        corpus_pipeline.STAGES,
        (quality_filtered, doc_deduped, substring_deduped, redacted),
    ):
        stage_df = spark.read.parquet((folder / name).path)
        assert stage_df.columns == COLUMNS and stage_df.count() == len(expected) + (
            expected is quality_filtered
        )
        assert collect_by_doc_id(stage_df, "text", "n_chars") == {
            doc_id: (text, len(text)) for doc_id, text in expected.items()
        }
    assert collect_by_doc_id(segments_df, "length").keys() == redacted.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_nulls_and_column_collisions(
    spark, corpus, name, stage
):
    extra_columns = ["kept", "n_words", "n_removed", "secrets", "others", "length"]
    docs = spark.read.parquet(f"{corpus}/documents.parquet").replace(7, None, "doc_id")
    docs = add_placeholder_columns(docs, *extra_columns)
    assert stage(spark, docs.limit(0), corpus).collect() == []
    result = stage(spark, docs, corpus)
    rows = result.collect()
    assert None in {row.doc_id for row in rows}
    assert name == "packing" or (
        result.columns == docs.columns
        and {row[c] for row in rows for c in extra_columns} == {"own"}
    )
