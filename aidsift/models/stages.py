"""Text preprocessing as ``pyspark.ml`` transformers.

The stages need no fitting. Each stores its word list as a param, so a saved model preprocesses
new messages exactly as it did in training, even if the dictionaries have changed since.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from aidsift.functions import tokens
from aidsift.functions.cleaning import clean_message
from aidsift.sources.dictionaries import Lexicon
from aidsift.sources.folders import read_json, write_json


class ColumnStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for persistable single-column transformers; subclasses define ``expression``."""

    def expression(self, column: Column) -> Column:
        """Return the output expression for the input column."""
        raise NotImplementedError

    def arguments(self) -> dict:
        """Return the constructor arguments needed to recreate this stage."""
        return {param.name: value for param, value in self.extractParamMap().items()}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self.expression(col(self.getInputCol()))
        )


class MessageCleaner(ColumnStage):
    """Normalizes and stems text, treating null as an empty string."""

    stopWords = Param(Params._dummy(), "stopWords", "words to drop")

    def __init__(
        self,
        stopWords: Sequence[str] = (),
        inputCol: str = "message",
        outputCol: str = "cleaned_message",
    ):
        super().__init__()
        self._set(stopWords=list(stopWords), inputCol=inputCol, outputCol=outputCol)

    def expression(self, column: Column) -> Column:
        return clean_message(column, self.getOrDefault(self.stopWords))


class LemmaTokenizer(ColumnStage):
    """Tokenizes and lemmatizes cleaned text."""

    lemmas = Param(Params._dummy(), "lemmas", "base form of each inflected form")

    def __init__(
        self,
        lemmas: Mapping[str, str] | None = None,
        inputCol: str = "cleaned_message",
        outputCol: str = "tokens",
    ):
        super().__init__()
        self._set(lemmas=dict(lemmas or {}), inputCol=inputCol, outputCol=outputCol)

    def expression(self, column: Column) -> Column:
        return tokens.lemmatize(
            tokens.extract_raw_tokens(column), self.getOrDefault(self.lemmas)
        )


class StartingVerbFlag(ColumnStage):
    """Outputs 1.0 if any cleaned sentence starts with a verb (typical of requests), else 0.0."""

    verbs = Param(Params._dummy(), "verbs", "raw tokens that count as a verb")

    def __init__(
        self,
        verbs: Sequence[str] = (),
        inputCol: str = "cleaned_message",
        outputCol: str = "verb_flag",
    ):
        super().__init__()
        self._set(verbs=list(verbs), inputCol=inputCol, outputCol=outputCol)

    def expression(self, column: Column) -> Column:
        return tokens.any_sentence_starts_with(
            column, self.getOrDefault(self.verbs)
        ).cast("double")


@dataclass(frozen=True)
class TextStages:
    """Stages that derive ``cleaned_message``, ``tokens`` and ``verb_flag`` from ``message``."""

    cleaner: MessageCleaner
    tokenizer: LemmaTokenizer
    verb_flag: StartingVerbFlag

    @classmethod
    def of(cls, lexicon: Lexicon) -> "TextStages":
        """Build the stages from the lexicon's word lists."""
        return cls(
            MessageCleaner(lexicon.stop_words),
            LemmaTokenizer(lexicon.lemmas),
            StartingVerbFlag(lexicon.verbs),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextStages":
        """Load the stages written by ``save``."""
        stage_params = read_json(spark, path)
        return cls(
            **{
                field.name: field.type(**stage_params[field.name])
                for field in fields(cls)
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters of all stages as one JSON document."""
        write_json(
            spark, path, {name: stage.arguments() for name, stage in vars(self).items()}
        )

    def analyze(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``tokens`` and ``verb_flag`` to cleaned rows, such as those in the message store."""
        return self.verb_flag.transform(self.tokenizer.transform(cleaned_df))

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Clean raw messages and add ``tokens`` and ``verb_flag``."""
        return self.analyze(self.cleaner.transform(messages))
