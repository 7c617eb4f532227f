import pyarrow.parquet as pq

import corpus_pipeline
from samewise.storage import write_table
from tests.helpers import list_stored_dirs
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    read_input_rows,
    words_of,
)


def test_each_stage_filters_out_its_target_document(spark, data_dir, tmp_path):
    input_dir = data_dir / "sf0.01"
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_input_rows(input_dir, "labels", "doc_id", "quality")
        if quality
    }
    texts = (
        text
        for doc_id, text in read_input_rows(input_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    )
    clean = next(text for text in texts if len(words_of(text)) > 400)
    # One synthetic corrupted variant for each filtering stage.
    corrupted_texts = [
        f"{clean} {clean}",
        clean.replace(" ", "### "),
        clean.replace(" ", "  ", 1),
        f"{clean} More.",
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (100, clean), *enumerate(corrupted_texts, 101)]
    )
    expected_dtypes = docs_df.dtypes
    expected_ids = {100, 101, 102, 103, 104}
    for dropped_id, (name, stage) in enumerate(corpus_pipeline.STAGES, 101):
        assert docs_df.dtypes == expected_dtypes
        docs_df = write_table(
            stage(spark, docs_df, str(input_dir)), f"{tmp_path}/{name}"
        )
        expected_ids.discard(dropped_id)
        assert {
            row.doc_id for row in docs_df.where("doc_id BETWEEN 100 AND 104").collect()
        } == expected_ids, name


def test_run_leaves_only_stage_output_tables(spark, data_dir):
    dirs_before = list_stored_dirs(spark)
    pieces_df = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    (run_dir,) = list_stored_dirs(spark) - dirs_before
    assert {stage_dir.name for stage_dir in run_dir.iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
    retained_ids = pq.read_table(run_dir / "near_dedup")["doc_id"].to_pylist()
    assert retained_ids and {row.doc_id for row in pieces_df.collect()} == set(
        retained_ids
    )


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(data_dir / "sf0.001" / name)[:0], tmp_path / name)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.count() == 0
