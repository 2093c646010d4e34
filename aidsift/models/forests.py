"""Train, score and persist one MLlib random forest per label."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
    transform,
)

from aidsift.cluster import run_in_parallel, materialize, new_scratch_dir
from aidsift.functions.arrow_lists import (
    make_column_getter,
    flags_to_names,
    build_struct_lists,
    lookup_indices,
    sparse_vectors_to_coo,
)
from aidsift.functions.expressions import make_constant_lookup
from aidsift.functions.label_sets import FLAG_THRESHOLD, label_array
from aidsift.models.features import VECTOR_TYPE
from aidsift.models.mllib import (
    SavedForests,
    binary_target,
    fit_without_summary,
    to_ml_vector,
    root_nodes,
)
from aidsift.models.tree_votes import Tree, predict_probabilities
from aidsift.sources import folders

# MLlib stores four bytes per feature per row, so this is about 100 MB for 5000 terms.
_ROWS_PER_TASK = 5000

# Above this feature count, most features never occur in a given label's examples. No split can use
# them, but MLlib would still store and search them, so only the active features are passed to it.
_MAX_PLAIN_FEATURES = 8192


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for each label's random forest.

    Each node considers a random subset of ``candidates`` features, and each tree's bootstrap sample
    has at most ``rows_per_tree`` rows. MLlib's training time scales with rows times features, so a
    forest is fitted on a random sample of about ``max_class_rows`` rows per class, weighted to
    represent the full class. Raise both limits on a cluster; ``max_class_rows=None`` uses all rows.
    """

    trees: int = 50
    min_split: int = 3
    depth: int = 10
    candidates: int = 500
    bins: int = 3
    rows_per_tree: int = 500
    max_class_rows: int | None = 750
    seed: int = 42

    @property
    def min_leaf(self) -> int:
        """Minimum rows per child node, used to enforce ``min_split``, which MLlib lacks."""
        return math.ceil(self.min_split / 2)

    def estimator(self, row_count: int, feature_count: int) -> RandomForestClassifier:
        """Build the MLlib estimator for the given row and feature counts."""
        return RandomForestClassifier(
            featuresCol="vector",
            labelCol="y",
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=str(
                min(self.candidates, math.ceil(feature_count / 2))
            ),
            subsamplingRate=min(self.rows_per_tree / row_count, 1.0),
            seed=self.seed,
        )


@dataclass(frozen=True)
class LabelForests:
    """One forest for each label trained with both classes, plus class counts for all labels.

    In a ``chained`` model (a classifier chain), each forest has an extra binary feature for every
    preceding label. ``trees`` holds the same forests in the format used for batch scoring on
    executors. If a label has an entry in ``present``, its MLlib forest indexes features by their
    position in that list of active features.
    """

    forests: Mapping[str, RandomForestClassificationModel]
    trees: Mapping[str, Sequence[Tree]]
    class_rows: Mapping[str, Sequence[int]]
    feature_count: int
    settings: ForestSettings
    chained: bool = False
    present: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        feature_count: int,
        settings: ForestSettings = ForestSettings(),
        chained: bool = False,
    ) -> "LabelForests":
        """Fit the forests in parallel, each on the ``examples`` with the matching ``label``.

        Examples also need ``y``, ``weight``, ``features``, a ``key`` that is unique per label and,
        for a chain, the ground-truth ``labels``. They are written out partitioned by label, so each
        fit reads only its own partition. They are then repartitioned and sorted by key, so the
        result does not depend on the input partitioning.
        """
        features = col("features")
        vector_size = lit(feature_count)
        if chained:
            label_index = (
                array_position(label_array(labels), col("label")).cast("int") - 1
            )
            label_flags = transform(
                label_array(labels), lambda name: array_contains("labels", name)
            )
            features = _append_flag_features(
                features, F.slice(label_flags, 1, label_index), feature_count
            )
            vector_size += label_index
        active_features = {}
        if feature_count > _MAX_PLAIN_FEATURES:
            examples = materialize(examples.withColumn("features", features))
            active_features = _collect_active_features(examples, labels)
            size_lookup = make_constant_lookup(
                {label: len(indices) for label, indices in active_features.items()},
                "int",
            )
            features = _reindex_features(active_features)
            vector_size = size_lookup(col("label"))
        vector = to_ml_vector(features, vector_size).alias("vector")
        examples = examples.select("key", "y", "weight", vector, "label")
        spark = examples.sparkSession
        data_schema = examples.drop("label").schema
        scratch_dir = new_scratch_dir(spark, "examples")
        examples.hint("rebalance", "label").write.partitionBy("label").parquet(
            scratch_dir
        )
        class_counts = count_classes(
            spark.read.schema(examples.schema).parquet(scratch_dir), labels
        )

        def fit_label(label: str) -> tuple[RandomForestClassificationModel, list[dict]]:
            row_count = sum(class_counts[label])
            label_df = spark.read.schema(data_schema).parquet(
                f"{scratch_dir}/label={label}"
            )
            label_df = _sort_by_key(label_df, row_count).select(
                binary_target(col("y")), "weight", "vector"
            )
            label_feature_count = (
                len(active_features[label]) if active_features else feature_count
            )
            forest = fit_without_summary(
                settings.estimator(row_count, label_feature_count), label_df
            )
            return forest, root_nodes(spark, forest)

        trainable_labels = [label for label in labels if all(class_counts[label])]
        fitted = dict(
            zip(trainable_labels, run_in_parallel(spark, fit_label, trainable_labels))
        )
        folders.delete(spark, scratch_dir)
        forests = {label: forest for label, (forest, _) in fitted.items()}
        trees = _convert_trees(
            {label: roots for label, (_, roots) in fitted.items()}, active_features
        )
        return cls(
            forests,
            trees,
            class_counts,
            feature_count,
            settings,
            chained,
            active_features,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "LabelForests":
        """Load the forests from ``path`` using the metadata returned by ``save``."""
        trained_labels = [
            label for label, counts in metadata["class_rows"].items() if all(counts)
        ]
        forests = SavedForests(path, trained_labels)
        settings = ForestSettings(**metadata["settings"])
        roots = forests.root_nodes(spark)
        if any(len(roots[label]) != settings.trees for label in trained_labels):
            raise FileNotFoundError(f"Some trees of the forests in {path} are missing.")
        trees = _convert_trees(roots, metadata.get("present", {}))
        return cls(forests, trees, **metadata | {"settings": settings})

    def save(self, spark: SparkSession, path: str) -> dict:
        """Save each forest in MLlib's format and return the metadata that ``load`` needs."""
        forests = self.forests
        run_in_parallel(
            spark, lambda label: forests[label].save(f"{path}/label={label}"), forests
        )
        return {
            "class_rows": self.class_rows,
            "feature_count": self.feature_count,
            "settings": asdict(self.settings),
            "chained": self.chained,
            "present": self.present,
        }

    @property
    def labels(self) -> list[str]:
        """The labels in chain order."""
        return list(self.class_rows)

    def score(self, df: DataFrame, output_col: str = "scores") -> DataFrame:
        """Replace ``features`` with an array of per-label probabilities.

        A label that had only one class in training always scores as that class (0 or 1).
        """
        score_batch = self._batch_scorer()

        def score(features: pa.Array) -> pa.Array:
            scores = score_batch(features)
            offsets = np.arange(len(features) + 1) * scores.shape[1]
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        scores = arrow_udf(score, "array<double>")("features")
        return df.select(*df.drop("features").columns, scores.alias(output_col))

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Replace ``features`` with the labels whose probability exceeds 0.5."""
        return df.select(
            *df.drop("features").columns, self.prediction().alias(output_col)
        )

    def prediction(self) -> Column:
        """Return a column of the sorted labels predicted from each row's ``features``."""
        score_batch = self._batch_scorer()
        sorted_labels = sorted(self.labels)
        sort_order = [self.labels.index(label) for label in sorted_labels]

        def predict(features: pa.Array) -> pa.Array:
            return flags_to_names(
                score_batch(features)[:, sort_order] > FLAG_THRESHOLD, sorted_labels
            )

        return arrow_udf(predict, "array<string>")("features")

    def _batch_scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a serializable function mapping ``features`` to a (rows, labels) score matrix."""
        trees = self.trees
        class_counts = self.class_rows
        flag_offset = self.feature_count

        def score_batch(features: pa.Array) -> np.ndarray:
            row_count = len(features)
            get_input_column = make_column_getter(features)
            scores = np.empty((len(class_counts), row_count))

            def get_column(feature_index: int) -> tuple[np.ndarray, np.ndarray]:
                if feature_index < flag_offset:
                    return get_input_column(feature_index)
                positive_rows = np.flatnonzero(
                    scores[feature_index - flag_offset] > FLAG_THRESHOLD
                )
                return positive_rows, np.ones(len(positive_rows))

            for i, (label, (_, positive_count)) in enumerate(class_counts.items()):
                label_trees = trees.get(label)
                scores[i] = (
                    predict_probabilities(label_trees, get_column, row_count)
                    if label_trees
                    else positive_count > 0
                )
            return scores.T

        return score_batch


def count_classes(examples: DataFrame, labels: Sequence[str]) -> dict[str, list[int]]:
    """Return the ``[negative, positive]`` example counts for each label."""
    counts = {
        row[:2]: row[2] for row in examples.groupBy("label", "y").count().collect()
    }
    return {label: [counts.get((label, y), 0) for y in (0, 1)] for label in labels}


def _convert_trees(
    roots_by_label: Mapping[str, list[dict]], active_features: Mapping
) -> dict[str, list[Tree]]:
    return {
        label: [Tree.of(root, active_features.get(label)) for root in roots]
        for label, roots in roots_by_label.items()
    }


def _collect_active_features(
    examples: DataFrame, labels: Sequence[str]
) -> dict[str, list[int]]:
    """Return the sorted indices of the features that occur in each label's examples.

    A label without any gets ``[0]``, because MLlib needs at least one feature.
    """
    indices_df = examples.select(
        "label", explode("features.index").alias("index")
    ).distinct()
    indices_by_label = dict(
        indices_df.groupBy("label").agg(sort_array(collect_list("index"))).collect()
    )
    return {label: indices_by_label.get(label, [0]) for label in labels}


def _reindex_features(active_features: Mapping[str, Sequence[int]]) -> Column:
    """Remap the indices in ``features`` to positions among the label's active features."""
    label_names = pa.array(list(active_features), pa.string())
    active_indices = list(map(np.array, active_features.values()))

    def reindex(label: pa.Array, features: pa.Array) -> pa.Array:
        row_indices, feature_indices, values = sparse_vectors_to_coo(features)
        label_indices = lookup_indices(label, label_names)[row_indices]
        for label_index in np.unique(label_indices):
            mask = label_indices == label_index
            feature_indices[mask] = np.searchsorted(
                active_indices[label_index], feature_indices[mask]
            )
        return build_struct_lists(
            row_indices, len(features), index=feature_indices, value=values
        )

    return arrow_udf(reindex, VECTOR_TYPE)("label", "features")


def _sort_by_key(examples: DataFrame, row_count: int) -> DataFrame:
    """Partition the examples by ``key`` and sort each partition.

    MLlib plans its input several times and would repeat a shuffle, so input that fits in a single
    partition is coalesced instead.
    """
    num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    partitioned_df = (
        examples.coalesce(1)
        if num_partitions == 1
        else examples.repartition(num_partitions, "key")
    )
    return partitioned_df.sortWithinPartitions("key")


def _append_flag_features(features: Column, flags: Column, start_index: int) -> Column:
    def to_entry(flag: Column, position: Column) -> Column:
        return struct(
            (position + start_index).alias("index"), flag.cast("double").alias("value")
        )

    return concat(features, transform(flags, to_entry))
