"""The end-to-end classifier, from raw text to predicted labels, and its persistence."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from aidsift.models.features import FeatureSettings, Vocabulary
from aidsift.models.forests import ForestSettings, LabelForests
from aidsift.models.stages import TextStages
from aidsift.operators import balancing
from aidsift.operators.balancing import ClassCounts
from aidsift.sources.folders import add_manifest, read_manifest

_FORMAT_VERSION = 2


class IncompleteModelError(FileNotFoundError):
    """Raised when a directory contains no completely saved model."""


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier hyperparameters. The defaults are the best known values.

    ``balanced`` gives the positive and negative classes of each label equal total weight.
    ``chained`` builds a classifier chain, where each label's forest uses the preceding labels as
    features: true labels during training and predicted labels at inference. Sample weights are
    raised to ``weight_power``, so by default all rows are weighted equally.
    """

    features: FeatureSettings = FeatureSettings(max_df_percent=75)
    forest: ForestSettings = ForestSettings()
    balanced: bool = False
    chained: bool = False
    weight_power: float = 0.0


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline of text stages, vocabulary and forests, with its training config."""

    text: TextStages
    vocabulary: Vocabulary
    forests: LabelForests
    recipe: ClassifierConfig
    class_weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        analyzed_df: DataFrame,
        counts: ClassCounts,
        text_stages: TextStages,
        config: ClassifierConfig = ClassifierConfig(),
        key: str = "msg_seq",
    ) -> "Classifier":
        """Fit on rows analyzed by ``text_stages``. ``counts`` must describe their ``labels``."""
        vocabulary = Vocabulary.fit(analyzed_df, config.features, counts.rows)
        sampled_df = sample_examples(analyzed_df, key, counts, config)
        examples_df = vectorize_examples(sampled_df, vocabulary, config.features)
        forests = fit_forests(examples_df, counts.labels, vocabulary, config)
        return cls(
            text_stages, vocabulary, forests, config, _class_weights(counts, config)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        """Load the latest completely saved model. The directory is self-contained."""
        manifest = read_manifest(spark, model_dir)
        if manifest is None:
            raise IncompleteModelError(f"{model_dir} holds no completely saved model.")
        if manifest["format_version"] != _FORMAT_VERSION:
            raise ValueError(
                f"{model_dir} was saved in format {manifest['format_version']}."
            )
        parts_dir = f"{model_dir}/{manifest['parts']}"
        config = manifest["recipe"]
        config["features"] = FeatureSettings(**config["features"])
        config["forest"] = ForestSettings(**config["forest"])
        return cls(
            TextStages.load(spark, f"{parts_dir}/stages.json"),
            Vocabulary.load(spark, f"{parts_dir}/vocabulary"),
            LabelForests.load(spark, f"{parts_dir}/forests", manifest["forests"]),
            ClassifierConfig(**config),
            manifest["class_weights"],
        )

    def save(self, model_dir: str) -> None:
        """Save this model as the latest version in ``model_dir``.

        Artifacts are written to a new subdirectory, then committed by writing the next numbered
        manifest. Nothing is overwritten, so an interrupted save leaves the previous model active.
        """
        spark = self.vocabulary.table.sparkSession
        subdir = f"parts-{uuid.uuid4().hex}"
        self.text.save(spark, f"{model_dir}/{subdir}/stages.json")
        self.vocabulary.save(f"{model_dir}/{subdir}/vocabulary")
        manifest = {
            "format_version": _FORMAT_VERSION,
            "parts": subdir,
            "recipe": asdict(self.recipe),
            "class_weights": self.class_weights,
            "forests": self.forests.save(spark, f"{model_dir}/{subdir}/forests"),
        }
        add_manifest(spark, model_dir, manifest)

    @property
    def labels(self) -> Sequence[str]:
        """The sorted labels that the classifier predicts."""
        return self.forests.labels

    def vectorize(self, analyzed_df: DataFrame, key: str) -> DataFrame:
        """Add this model's ``features`` column to analyzed rows."""
        return self.vocabulary.vectorize(analyzed_df, key, self.recipe.features)

    def predict(
        self, analyzed_df: DataFrame, key: str, output_col: str = "predicted"
    ) -> DataFrame:
        """Add the sorted predicted labels to analyzed rows as ``output_col``."""
        return self.forests.predict(self.vectorize(analyzed_df, key), output_col)

    def classify(self, messages_df: DataFrame, key: str) -> DataFrame:
        """Add ``cleaned_message`` and the ``flagged`` labels to rows with a raw ``message``."""
        return self.predict(self.text.prepare(messages_df), key, "flagged").drop(
            "tokens", "verb_flag"
        )


def sample_examples(
    analyzed_df: DataFrame, key: str, counts: ClassCounts, config: ClassifierConfig
) -> DataFrame:
    """Sample weighted training examples for each label, independently of the vocabulary."""
    df = analyzed_df.select(col(key).alias("key"), "labels", "tokens", "verb_flag")
    sampling_rates = counts.rates_within(config.forest.max_class_rows)
    sampled_df = balancing.sample_per_label(
        df, "key", sampling_rates, _class_weights(counts, config)
    )
    sample_weight = balancing.sample_weight(counts, config.weight_power)
    return sampled_df.withColumn("weight", col("weight") * sample_weight)


def vectorize_examples(
    examples_df: DataFrame, vocabulary: Vocabulary, settings: FeatureSettings
) -> DataFrame:
    """Replace the tokens of sampled examples with ``features``; unsampled rows need no vector."""
    keyed_df = examples_df.withColumn("example", concat_ws(" ", "label", "key"))
    return vocabulary.vectorize(keyed_df, "example", settings).drop(
        "example", "tokens", "verb_flag"
    )


def fit_forests(
    examples_df: DataFrame,
    labels: Sequence[str],
    vocabulary: Vocabulary,
    config: ClassifierConfig,
) -> LabelForests:
    """Fit one forest per label on examples whose ``features`` were built with ``vocabulary``."""
    return LabelForests.fit(
        examples_df, labels, vocabulary.size + 1, config.forest, config.chained
    )


def _class_weights(
    counts: ClassCounts, config: ClassifierConfig
) -> dict[str, Sequence[float]]:
    return (
        {label: counts.weights(label) for label in counts.labels}
        if config.balanced
        else {}
    )
