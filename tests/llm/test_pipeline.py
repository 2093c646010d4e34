"""Per-stage and end-to-end tests of the corpus pipeline. The email address is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import generate_text, read_column, table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BOILERPLATE_LINE = "This page is published under the terms of the site."
TEXTS = [
    (1, None),
    (2, ""),
    (3, " ".join(f"{word}###" for word in generate_text(3, 60).split())),
    *((n, f"{generate_text(n, 60)}\n{BOILERPLATE_LINE}") for n in range(10, 40)),
    (40, generate_text(40, 200)),
    (41, generate_text(40, 200) + " Indeed."),
    *[(42, generate_text(42, 60))] * 2,
    (43, f"{generate_text(43, 60)} Write to ann@example.org today."),
    (44, "\n".join(generate_text(n, 50) for n in range(100, 300))),
    (None, generate_text(45, 60)),
]


@pytest.fixture(scope="module")
def after(spark):
    """Output rows by stage name. Each input also has a null text and conflicting column names."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS]
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, table(spark, [*rows, (0, None, None, None, None)], SCHEMA), ""
        )
        results[name] = result_df.collect()
        rows = [row for row in results[name] if row.doc_id != 0]
    return results


def sorted_doc_ids(rows):
    return sorted(-1 if row.doc_id is None else row.doc_id for row in rows)


def test_intermediate_stages_return_document_columns(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(after[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS


def test_quality_rules_drop_only_low_quality_documents(after):
    assert sorted_doc_ids(after["quality_rules"]) == sorted([-1, *range(10, 45), 42])


def test_line_dedup_keeps_only_last_occurrence(after):
    assert [
        row.doc_id for row in after["line_dedup"] if BOILERPLATE_LINE in row.text
    ] == [39]
    assert all(row.n_chars == len(row.text) for row in after["line_dedup"])


def test_dedup_keeps_one_row_per_duplicate_group(after):
    assert sorted_doc_ids(after["jaccard_join"]) == [-1, 0, *range(10, 41), 42, 43, 44]


def test_masks_only_pii(after):
    before = {row.doc_id: row.text or "" for row in after["jaccard_join"]}
    changed = {
        row.doc_id: row.text for row in after["pii"] if row.text != before[row.doc_id]
    }
    assert changed == {43: before[43].replace("ann@example.org", "[EMAIL]")}


def test_packs_all_remaining_documents(after):
    chunks = after["best_fit_packing"]
    assert sorted_doc_ids(
        chunk for chunk in chunks if chunk.start == 0
    ) == sorted_doc_ids(after["pii"])
    assert [chunk.doc_id for chunk in chunks if chunk.bin_id is None] == [0]


def test_run_packs_most_input_documents(spark, small_dir):
    input_docs = read_column(small_dir, "documents", "doc_id", "n_chars")
    packed_ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, small_dir).collect()
    }
    assert packed_ids < set(input_docs) and len(packed_ids) > 0.7 * len(input_docs)


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
