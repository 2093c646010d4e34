"""Tests for substring deduplication on injected duplicates and for shift-resistant chunking."""

import random

import pyarrow as pa

from aidsift.llm import queries
from aidsift.llm.substring_dedup import (
    WINDOW_WORDS,
    split_into_chunks,
    remove_repeated_passages,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_column,
    split_words,
)


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_passages_over_fifty_words_are_kept_only_in_first_document(spark):
    templates = (
        f"{generate_text(1000 + n, n % 40 + 1)} {{}}\n{generate_text(2000 + n, 9)}"
        for n in range(600)
    )
    texts = [
        template.format(generate_text(n // 3, 51))
        for n, template in enumerate(templates)
    ]
    texts += [
        f"{generate_text(3000 + n, 30)} {generate_text(999, 20)}" for n in range(50)
    ]
    for row in remove_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        has_long_duplicate, text = row.doc_id < 600, texts[row.doc_id]
        assert (row.n_repeated_words >= 27) == has_long_duplicate
        assert (row.n_removed_words >= 27) == (
            has_long_duplicate and row.doc_id % 3 > 0
        )
        assert all(
            text[start:end] in generate_text(row.doc_id // 3, 51)
            for start, end in row.removed
        )
        assert row.text == remove_spans(text, row.removed)


def test_query_removes_only_previously_seen_text_and_empties_exact_duplicates(
    spark, small_dir
):
    texts = read_column(small_dir, "documents", "doc_id", "text")
    seen_text = ""
    rows = sorted(queries.substring_dedup(spark, small_dir).collect())
    assert len(rows) == len(texts) and any(row.removed for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        assert row.text == remove_spans(text, row.removed)
        for start, end in row.removed:
            assert set(split_words(text[start:end])) <= set(
                split_words(seen_text + text[:start])
            )
        assert not (
            f"\n\n{text}\n\n" in seen_text
            and len(split_words(text)) > 50
            and row.text.strip()
        )
        seen_text += f"\n\n{text}\n\n"


def test_handles_edge_cases(spark):
    long_text = generate_text(1, 40_000)
    repeating_text = (
        f"{generate_text(2, 60)} {generate_text(3, 30)} {generate_text(2, 60)}"
    )
    cjk_text = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9000), k=80)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (5, repeating_text),
    ]
    rows += [
        (6, cjk_text),
        (7, f"前置き{cjk_text}"),
        (8, long_text.replace(" ", "\n")),
        (9, "x" * 99_999),
    ]
    result_rows = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    text_by_id = {row.doc_id: row.text for row in result_rows}
    assert len(result_rows) == len(rows)
    assert [text_by_id[doc_id] for doc_id in (1, 2, 3, 4, 6, 8, None)] == [
        "",
        "",
        " \n",
        long_text,
        cjk_text,
        "",
        "",
    ]
    assert (
        text_by_id[5].count(generate_text(2, 60)) == 1
        and len(text_by_id[7]) < 30
        and len(text_by_id[9]) == 99_999
    )
    assert (
        remove_repeated_passages(create_documents_df(spark, [(1, None)])).first().text
        == ""
    )
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(4, 2000)
    before, after = (
        split_into_chunks(pa.array([t]))
        for t in (text, f"{text[:5000]}new{text[5000:]}")
    )
    assert len(set(before.digest) - set(after.digest)) <= 5
    assert before.words.sum() == 2000 and before.words.max() <= WINDOW_WORDS
