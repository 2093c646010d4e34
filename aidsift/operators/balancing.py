"""Class imbalance handling: class weights, sample weights and undersampling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_intersect,
    array_remove,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
)

from aidsift.functions.expressions import constant_array, deterministic_uniform
from aidsift.functions.label_sets import label_array
from aidsift.operators.label_statistics import carriers

_ALL_ROWS = "*"

# Maps each label to one value per class, ordered (negative, positive).
PerClassValues = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class ClassCounts:
    """The total row count and the number of positive rows for each label."""

    rows: int
    carriers: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, labels: Sequence[str]) -> "ClassCounts":
        """Count rows in total and per label, exploding each distinct ``labels`` array only once."""
        label_sets = df.groupBy("labels").count()
        count_keys = array_append(
            array_intersect("labels", label_array(labels)), _ALL_ROWS
        )
        by_label = label_sets.select(
            explode(count_keys).alias("label"), "count"
        ).groupBy("label")
        counts = dict(by_label.sum("count").collect())
        return cls(
            counts.get(_ALL_ROWS, 0), {label: counts.get(label, 0) for label in labels}
        )

    @property
    def labels(self) -> list[str]:
        """The label names, sorted."""
        return sorted(self.carriers)

    def class_rows(self, label: str) -> tuple[int, int]:
        """Return the label's ``(negative, positive)`` row counts."""
        return self.rows - self.carriers[label], self.carriers[label]

    def weights(self, label: str) -> tuple[float, float]:
        """Return balanced ``(negative, positive)`` class weights; both 1 if a class is empty."""
        negative_count, positive_count = self.class_rows(label)
        if not negative_count or not positive_count:
            return 1.0, 1.0
        return self.rows / (2 * negative_count), self.rows / (2 * positive_count)

    def rates_within(self, max_rows: int | None) -> PerClassValues:
        """Return sampling rates that cap each class at about ``max_rows`` rows."""
        return {
            label: self._rates(label, max_rows or self.rows) for label in self.labels
        }

    def balancing_rates(self) -> PerClassValues:
        """Return sampling rates that equalize class sizes; single-class labels keep all rows."""
        return {
            label: self._rates(label, min(self.class_rows(label)) or self.rows)
            for label in self.labels
        }

    def _rates(self, label: str, max_rows: int) -> list[float]:
        return [
            max_rows / size if size > max_rows else 1.0
            for size in self.class_rows(label)
        ]


def class_weights(label_sets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the row count and balanced weight for each label and non-empty class ``y``."""
    class_sizes = array(col("all_rows") - col("carriers"), "carriers")
    num_classes = F.size(array_remove(class_sizes, lit(0).cast("bigint")))
    weight = col("all_rows") / (col("class_rows") * num_classes)
    return (
        carriers(label_sets, vocabulary)
        .select("*", posexplode(class_sizes).alias("y", "class_rows"))
        .filter("class_rows > 0")
        .select("label", "y", "class_rows", weight.alias("weight"))
    )


def sample_weight(counts: ClassCounts, power: float = 1.0) -> Column:
    """Return each row's sample weight: the product of its class weights across all labels.

    The products can span many orders of magnitude; a ``power`` below 1 dampens them.
    """
    if power == 0:
        return lit(1.0)
    label_weights = constant_array(
        (
            {"label": label, "by_class": [w**power for w in counts.weights(label)]}
            for label in counts.labels
        ),
        "struct<label:string,by_class:array<double>>",
    )

    def multiply(product: Column, label_weight: Column) -> Column:
        return (
            product
            * label_weight.by_class[
                array_contains("labels", label_weight.label).cast("int")
            ]
        )

    return aggregate(label_weights, lit(1.0), multiply)


def sample_per_label(
    df: DataFrame,
    key_col: str,
    rates: PerClassValues,
    weights: PerClassValues | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample rows independently for each label, adding ``label``, class ``y`` and ``weight``.

    The weight is the inverse of the sampling rate times the class's entry in ``weights``. Rows are
    selected by a hash of their key, so no shuffle or sort is needed.
    """
    sampling_params = constant_array(
        (
            {
                "label": label,
                "rates": class_rates,
                "weights": (weights or {}).get(label, (1, 1)),
            }
            for label, class_rates in rates.items()
        ),
        "struct<label:string,rates:array<double>,weights:array<double>>",
    )
    return (
        df.select("*", inline(sampling_params))
        .withColumn("y", array_contains("labels", col("label")).cast("int"))
        .filter(deterministic_uniform(seed, "label", key_col) < expr("rates[y]"))
        .withColumn("weight", expr("weights[y] / rates[y]"))
        .drop("rates", "weights")
    )


def undersample(
    df: DataFrame, key_col: str, counts: ClassCounts, seed: int = 42
) -> DataFrame:
    """Randomly undersample each label's majority class to about the size of its minority class.

    Labels with only one class are omitted.
    """
    rates_by_label = counts.balancing_rates().items()
    rates = {
        label: class_rates
        for label, class_rates in rates_by_label
        if all(counts.class_rows(label))
    }
    return sample_per_label(df, key_col, rates, seed=seed).select("label", key_col, "y")
