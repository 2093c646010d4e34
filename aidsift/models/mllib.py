"""Helpers for fitting and loading MLlib classifiers and building their input columns."""

import json
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    from_json,
    lit,
    regexp_extract,
    struct,
    to_json,
    url_decode,
)
from pyspark.sql.types import StructType

_SPARSE_VECTOR_TYPE = 0


def fit_without_summary(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a model and drop its training summary so that it can be serialized to executors.

    The summary references the session, which is not serializable once it has observed a query.
    """
    model = estimator.fit(df)
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def root_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict]:
    """Return each tree's root node and its descendants as a nested dict.

    PySpark does not expose tree nodes, so they are serialized to JSON in the JVM.
    """
    jackson = spark._jvm.com.fasterxml.jackson
    mapper = jackson.databind.ObjectMapper().setVisibility(
        jackson.annotation.PropertyAccessor.FIELD,
        jackson.annotation.JsonAutoDetect.Visibility.ANY,
    )
    return [
        json.loads(mapper.writeValueAsString(tree.rootNode()))
        for tree in forest._java_obj.trees()
    ]


class SavedForests(Mapping):
    """A mapping from label to forest, loaded lazily from ``label=<name>`` subdirectories."""

    def __init__(self, path: str, labels: Sequence[str]):
        self._folders = {label: f"{path}/label={label}" for label in labels}

    def __getitem__(self, label: str) -> RandomForestClassificationModel:
        return RandomForestClassificationModel.load(self._folders[label])

    def __iter__(self) -> Iterator[str]:
        return iter(self._folders)

    def __len__(self) -> int:
        return len(self._folders)

    def root_nodes(self, spark: SparkSession) -> dict[str, list[dict]]:
        """Read the root nodes of all forests in one scan, avoiding MLlib's several jobs each."""
        roots, nodes = {label: [] for label in self}, {}
        if not roots:
            return roots
        nodes_df = spark.read.parquet(
            *(f"{model_dir}/data" for model_dir in self._folders.values())
        )
        encoded_label = regexp_extract(
            "_metadata.file_path", "/label=([^/]+)/data/[^/]+$", 1
        )
        table = nodes_df.select(
            url_decode(encoded_label).alias("label"), "treeID", "nodeData.*"
        ).toArrow()
        # Build each tree bottom-up: children have higher ids than their parent, and the root is 0.
        for row in table.sort_by(
            [("treeID", "ascending"), ("id", "descending")]
        ).to_pylist():
            label, split = row["label"], row["split"]
            node = nodes[label, row["id"]] = {
                "impurityStats": {"stats": row["impurityStats"]}
            }
            if row["leftChild"] >= 0:
                node["split"] = split | {
                    "threshold": split["leftCategoriesOrThreshold"][0]
                }
                node |= {
                    side: nodes[label, row[side]]
                    for side in ("leftChild", "rightChild")
                }
            if row["id"] == 0:
                roots[label].append(node)
        return roots


def to_ml_vector(features: Column, size: Column | int) -> Column:
    """Convert an array of ``(index, value)`` structs to a sparse MLlib vector within the JVM.

    No built-in function creates a sparse vector from arrays, so this round-trips through JSON.
    """
    fields = {
        "type": _SPARSE_VECTOR_TYPE,
        "size": size,
        "indices": features.index,
        "values": features.value,
    }
    vector = struct(*(lit(value).alias(name) for name, value in fields.items()))
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def binary_target(y: Column) -> Column:
    """Cast ``y`` to double with two-class metadata, which saves MLlib a pass to count classes."""
    return y.cast("double").alias(
        "y", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
