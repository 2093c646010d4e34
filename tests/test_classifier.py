"""End-to-end tests for classifier persistence, tuning and inference."""

import json
from dataclasses import replace

import pytest

from aidsift import cli
from aidsift.models import training_data
from aidsift.models.classifier import Classifier, IncompleteModelError, ClassifierConfig
from aidsift.models.features import FeatureSettings, Vocabulary
from aidsift.models.forests import ForestSettings, LabelForests
from aidsift.models.training_data import TrainingData
from aidsift.operators.splits import stratified_split
from aidsift.plans import classify
from aidsift.queries import inputs
from aidsift.sources.dictionaries import Lexicon
from aidsift.sources.tables import Tables
from aidsift.streaming.inbox import ClassifyInbox
from tests.support import read_rows, write_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=8, depth=2)
LABELS = ["asks_help", "lone_minor", "relevant", "water"]


@pytest.fixture(scope="module")
def data(spark, small_dir):
    return inputs.build_training_data(Tables(spark, small_dir), LABELS)


@pytest.fixture(scope="module")
def classifier(data):
    return data.fit(ClassifierConfig(forest=SMALL_FOREST_SETTINGS))


@pytest.fixture
def folder(classifier, tmp_path):
    classifier.save(str(tmp_path / "model"))
    return str(tmp_path / "model")


def collect_predictions(data, classifier):
    return sorted(data.verdicts(classifier).collect())


def test_save_overwrites_existing_model(spark, data, classifier, folder):
    assert collect_predictions(
        data, Classifier.load(spark, folder)
    ) == collect_predictions(data, classifier)
    config = ClassifierConfig(
        FeatureSettings(max_terms=40, use_idf=True), SMALL_FOREST_SETTINGS, chained=True
    )
    new_model = data.fit(config)
    for _ in range(2):
        new_model.save(folder)
        loaded = Classifier.load(spark, folder)
        assert (loaded.recipe.features, loaded.vocabulary.size) == (config.features, 40)
    assert (
        collect_predictions(data, loaded)
        == collect_predictions(data, new_model)
        != collect_predictions(data, classifier)
    )


def test_interrupted_save_is_never_loaded(
    spark, data, classifier, folder, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    new_model = replace(
        classifier, vocabulary=Vocabulary.fit(data.train, FeatureSettings(max_terms=3))
    )
    monkeypatch.setattr(LabelForests, "save", raise_interrupted)
    for model_dir in (folder, str(tmp_path / "new")):
        with pytest.raises(InterruptedError):
            new_model.save(model_dir)
    assert collect_predictions(
        data, Classifier.load(spark, folder)
    ) == collect_predictions(data, classifier)
    with pytest.raises(IncompleteModelError):
        Classifier.load(spark, str(tmp_path / "new"))


def test_truncated_manifest_is_ignored(spark, data, classifier, folder, tmp_path):
    # Simulate the partial file left by an interrupted manifest write.
    for model_dir in (tmp_path / "model", tmp_path):
        (model_dir / "manifest-2.json").write_text('{"format_version": 2, "par')
    assert collect_predictions(
        data, Classifier.load(spark, folder)
    ) == collect_predictions(data, classifier)
    with pytest.raises(IncompleteModelError):
        Classifier.load(spark, str(tmp_path))
    replace(classifier, recipe=ClassifierConfig(balanced=True)).save(folder)
    assert Classifier.load(spark, folder).recipe.balanced


def test_evaluate_matches_labels_by_name_without_modifying_model(
    spark, folder, tmp_path, caplog
):
    schema = "msg_seq bigint, Cat_water int, Cat_other int, label_sum int, cleaned_message string"
    rows = [(1, 1, 0, 1, "need water"), (2, 0, 1, 1, ""), (3, 0, 0, 0, "water")]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "store"))
    files_before = sorted((tmp_path / "model").rglob("*"))
    cli.main(
        [
            "evaluate",
            folder,
            str(tmp_path / "store"),
            "--report",
            str(tmp_path / "r.json"),
        ]
    )

    report = json.loads((tmp_path / "r.json").read_text())
    assert (report["only_in_model"], report["only_in_table"]) == (LABELS[:3], ["other"])
    assert [
        (metrics["label"], metrics["support"]) for metrics in report["by_label"]
    ] == [(label, label == "water") for label in LABELS]
    assert report["by_label"][LABELS.index("relevant")]["fp"] == 2
    assert report["settings"]["forest"]["trees"] == SMALL_FOREST_SETTINGS.trees
    assert "samples average" in caplog.text and "     0.000     0.000" in caplog.text
    assert sorted((tmp_path / "model").rglob("*")) == files_before


def test_non_broadcast_vocabulary_gives_same_predictions(data, classifier):
    non_broadcast_model = replace(
        classifier, vocabulary=Vocabulary.of(classifier.vocabulary.table, 1)
    )
    assert collect_predictions(data, non_broadcast_model) == collect_predictions(
        data, classifier
    )


def test_batch_streaming_and_ad_hoc_predictions_match(
    spark, small_dir, folder, tmp_path
):
    inbox_rows = read_rows(small_dir, "inbox")
    inbox_dir = tmp_path / "inbox"
    for i, file_rows in enumerate([inbox_rows[100:], inbox_rows[:150]]):
        write_rows(inbox_dir / f"{i}.parquet", "inbox", file_rows)
        cli.main(["classify", folder, str(inbox_dir), str(tmp_path / "batch")])
        cli.main(["classify-stream", folder, str(inbox_dir), str(tmp_path / "stream")])

    batch_df = classify.read_results(spark, str(tmp_path / "batch"))
    stream_df = ClassifyInbox(spark, str(tmp_path / "stream")).result()
    assert stream_df.count() == len({row[0] for row in inbox_rows})
    assert sorted(stream_df.collect()) == sorted(
        batch_df.select(stream_df.columns).collect()
    )
    examples = batch_df.orderBy("inbox_id").take(20)
    ad_hoc_df = classify.classify_texts(
        spark, folder, [row.message or "" for row in examples]
    )
    assert [row.flagged for row in sorted(ad_hoc_df.collect())] == [
        row.flagged for row in examples
    ]


@pytest.fixture
def vectorized(monkeypatch):
    """Record the DataFrames passed to ``Vocabulary.vectorize`` during a test."""
    input_dfs = []
    original_vectorize = Vocabulary.vectorize

    def spy_vectorize(vocabulary, df, *args):
        input_dfs.append(df)
        return original_vectorize(vocabulary, df, *args)

    monkeypatch.setattr(Vocabulary, "vectorize", spy_vectorize)
    return input_dfs


@pytest.fixture(scope="module")
def made_up(spark):
    """Synthetic training data in which one token perfectly predicts the label."""
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS msg_seq",
        "if(id % 2 = 1, array('odd'), array()) AS labels",
        "array(concat('a', id % 2), concat('b', id % 7)) AS tokens",
        "0d AS verb_flag",
        "'train' AS split",
    )
    return TrainingData(df, ["odd"], None)


def test_fit_vectorizes_only_sampled_training_rows(made_up, vectorized):
    model = made_up.fit(
        ClassifierConfig(forest=replace(SMALL_FOREST_SETTINGS, max_class_rows=50))
    )
    assert [df.count() for df in vectorized] == [sum(model.forests.class_rows["odd"])]


def test_stratified_split_materializes_tokens_once(spark, monkeypatch):
    materialized_columns = []
    original_materialize = training_data.materialize

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(training_data, "materialize", spy_materialize)
    # The messages are synthetic.
    messages_df = spark.range(100).selectExpr(
        "id AS msg_seq",
        "array(if(id < 20, 'rare', 'common')) AS labels",
        "concat('need ', id) AS cleaned_message",
    )
    labels = ["common", "rare"]
    data = TrainingData.prepare(
        messages_df, labels, Lexicon([], {}, ["need"]), stratified=True
    )
    assert sum("tokens" in columns for columns in materialized_columns) == 1
    splits = dict(stratified_split(messages_df, "msg_seq", labels).collect())
    assert sorted(data.rows.drop("labels").collect()) == [
        (seq, ["need", str(seq)], 1.0, splits[seq]) for seq in range(100)
    ]
