"""Labelled messages, preprocessed once and reused across model fits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from aidsift.cluster import materialize
from aidsift.models.classifier import Classifier, ClassifierConfig
from aidsift.models.stages import TextStages
from aidsift.operators.balancing import ClassCounts
from aidsift.operators.consolidation import filter_labelled
from aidsift.operators.joins import force_shuffle_join
from aidsift.operators.splits import is_test_row, split_name, stratified_split
from aidsift.sources.dictionaries import Lexicon

KEY_COLUMN = "msg_seq"


@dataclass(frozen=True)
class TrainingData:
    """Tokenized messages with at least one label, split into ``train`` and ``test`` sets."""

    rows: DataFrame
    labels: Sequence[str]
    text: TextStages

    @classmethod
    def prepare(
        cls,
        messages: DataFrame,
        labels: Sequence[str],
        lexicon: Lexicon,
        stratified: bool = False,
    ) -> "TrainingData":
        """Tokenize the labelled messages and assign each to the train or test split.

        ``messages`` must have ``labels`` and ``cleaned_message`` columns. The split is random
        unless ``stratified`` is set, in which case it preserves each label's proportion.
        """
        text_stages = TextStages.of(lexicon)
        df = filter_labelled(messages)
        output_cols = KEY_COLUMN, "labels", "tokens", "verb_flag"
        if stratified:
            # Join the split assignments before tokenizing, as text is far smaller than its tokens.
            df = df.select(KEY_COLUMN, "labels", "cleaned_message")
            df = df.join(
                force_shuffle_join(stratified_split(df, KEY_COLUMN, labels)), KEY_COLUMN
            )
            df = materialize(text_stages.analyze(df).select(*output_cols, "split"))
        else:
            df = materialize(text_stages.analyze(df).select(*output_cols))
            df = df.select("*", split_name(is_test_row(KEY_COLUMN)))
        return cls(df, labels, text_stages)

    @cached_property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("split = 'train'")

    @cached_property
    def test(self) -> DataFrame:
        """The held-out test set, with ``labels`` renamed to ``actual`` to prevent label leakage."""
        return self.rows.filter("split = 'test'").withColumnRenamed("labels", "actual")

    @cached_property
    def counts(self) -> ClassCounts:
        """The class counts of the training set."""
        return ClassCounts.of(self.train, self.labels)

    def fit(self, recipe: ClassifierConfig = ClassifierConfig()) -> Classifier:
        """Fit a classifier on the training set."""
        return Classifier.fit(self.train, self.counts, self.text, recipe, KEY_COLUMN)

    def verdicts(self, classifier: Classifier) -> DataFrame:
        """Return the ``actual`` and ``predicted`` labels for each test row."""
        return classifier.predict(self.test, KEY_COLUMN).select(
            KEY_COLUMN, "actual", "predicted"
        )
