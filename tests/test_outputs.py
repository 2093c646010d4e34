"""Tests for the output files that queries write in addition to returning rows."""

import csv
import re

import pyarrow.parquet as pq

from aidsift.queries import evaluation, features, labels


def test_quality_report_uses_three_decimal_places(spark, small_dir, tmp_path):
    rows = evaluation.prf_by_label(spark, small_dir, str(tmp_path / "report")).collect()
    files = (
        path.read_text().splitlines() for path in sorted(tmp_path.glob("report/*.csv"))
    )
    records = [
        record for file in files for record in csv.DictReader(file, delimiter="\t")
    ]
    assert [(record["model"], record["label"]) for record in records] == sorted(
        row[:2] for row in rows
    )
    assert all(re.fullmatch(r"[01]\.\d{3}", record["f1"]) for record in records)


def test_label_matrix_and_vocabulary_are_written_to_output_path(
    spark, odd_dir, tmp_path
):
    for query in (labels.multi_hot_labels, features.feature_vocabulary):
        path = tmp_path / query.__name__
        assert (
            query(spark, odd_dir, str(path)).count() == pq.read_table(path).num_rows > 0
        )
