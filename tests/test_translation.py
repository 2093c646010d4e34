"""Tests for translation using a synthetic language: reversed English words with a "u" suffix."""

import random

import pytest

from aidsift.models.stages import TextStages
from aidsift.models.training_data import TrainingData
from aidsift.operators import translation
from aidsift.operators.translation import translate_foreign, add_english_translation
from aidsift.plans import classify
from aidsift.queries import text
from aidsift.sources import schemas
from aidsift.sources.dictionaries import Lexicon
from tests.support import physical_plan, write_rows

WORDS = """we need water food tents doctors please send help the bridge road is gone flooded our
village children are sick cold hungry after storm fire quake bring blankets rice fuel today
many people wait near school church river hill camp no power since night come quickly""".split()


def foreign(sentence: str) -> str:
    return " ".join(f"{word[::-1]}u" for word in sentence.split())


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(6)
    return [" ".join(rng.sample(WORDS, rng.randrange(3, 12))) for _ in range(650)]


@pytest.fixture(scope="module")
def translated(spark, sentences):
    pairs = [(sentence, foreign(sentence)) for sentence in sentences[:600]]
    pairs += [(foreign(sentence), None) for sentence in sentences[600:]]
    pairs += [
        (foreign(sentences[0]).upper() + "!", None),
        ("вода нужна", None),
        ("", None),
    ]
    rows = [
        (n, n, message, original, None) for n, (message, original) in enumerate(pairs)
    ]
    messages_df = spark.createDataFrame(
        [*rows, (-1, 1, None, "ym", None)], schemas.MESSAGES
    )
    return sorted(translate_foreign(messages_df).collect())


def test_english_messages_are_unchanged(translated, sentences):
    assert [(row.method, row.english) for row in translated[:600]] == [
        ("none", sentence) for sentence in sentences[:600]
    ]


def test_unseen_foreign_messages_are_translated_word_by_word(translated, sentences):
    assert [(row.method, row.english) for row in translated[600:650]] == [
        ("glossary", sentence) for sentence in sentences[600:]
    ]


def test_known_text_uses_translation_memory_and_unknown_text_is_marked_untranslated(
    translated, sentences
):
    assert [(row.method, row.english) for row in translated[650:]] == [
        ("memory", sentences[0]),
        ("untranslated", "вода нужна"),
        ("none", ""),
    ]


def test_foreign_message_gets_same_labels_as_english_translation(
    spark, sentences, tmp_path
):
    labels = ["fire", "water"]
    lexicon = Lexicon([], {}, [])
    model_path = str(tmp_path / "model")
    store_df = spark.createDataFrame(
        [
            (n, text, [name for name in labels if name in text])
            for n, text in enumerate(sentences)
        ],
        "msg_seq bigint, message string, labels array<string>",
    )
    cleaned_df = TextStages.of(lexicon).cleaner.transform(store_df)
    TrainingData.prepare(cleaned_df, labels, lexicon).fit().save(model_path)
    pairs = [(n, foreign(sentence), sentence) for n, sentence in enumerate(sentences)]
    write_rows(tmp_path / "pairs", "translation_pairs", pairs)
    texts = enumerate(["send water today", foreign("send water today"), None])
    write_rows(
        tmp_path / "inbox", "inbox", [(n, None, None, None, text) for n, text in texts]
    )

    def predict_labels(*pairs_path):
        classify.classify_inbox(
            spark, model_path, f"{tmp_path}/inbox", f"{tmp_path}/out", *pairs_path
        )
        results = classify.read_results(spark, f"{tmp_path}/out").collect()
        return [row.flagged for row in sorted(results)]

    assert predict_labels() == [["water"], [], []]
    assert predict_labels(f"{tmp_path}/pairs") == [["water"], ["water"], []]


def test_returns_one_row_per_message_with_text(spark, odd_dir, empty_dir):
    assert len(text.translate_foreign_messages(spark, odd_dir).collect()) == 19
    assert text.translate_foreign_messages(spark, empty_dir).collect() == []


def test_small_vocabulary_is_broadcast_and_large_vocabulary_is_joined(
    spark, sentences, monkeypatch
):
    rows = [(foreign(sentence), sentence) for sentence in sentences[:600]]
    pairs_df = spark.createDataFrame(rows, "original string, translation string")
    texts = [
        *map(foreign, sentences[590:]),
        *sentences[:5],
        "вода 12",
        "RETÂWU x",
        "?!",
        "",
        None,
    ]
    messages_df = spark.createDataFrame(
        list(enumerate(texts)), "key bigint, message string"
    )
    broadcast_df = add_english_translation(messages_df, "key", pairs_df)
    assert "posexplode" not in physical_plan(broadcast_df)
    monkeypatch.setattr(translation, "MAX_BROADCAST_WORDS", 10)
    joined_df = add_english_translation(messages_df, "key", pairs_df)
    assert "posexplode" in physical_plan(joined_df)
    broadcast_rows = sorted(broadcast_df.collect())
    assert broadcast_rows == sorted(joined_df.collect())
    assert {row.method for row in broadcast_rows} == {
        "none",
        "memory",
        "glossary",
        "untranslated",
    }
