"""Streaming aggregations over the classifier prediction log."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, map_from_arrays
from pyspark.sql.streaming import StreamingQuery

from aidsift.cluster import materialize
from aidsift.functions.expressions import to_sql_string_literals, utc_date
from aidsift.functions.label_sets import label_array
from aidsift.operators.joins import HotKeys, find_hot_keys, lookup_join
from aidsift.operators.labels import label_names
from aidsift.operators.prediction_log import filter_scored_calls
from aidsift.sources.folders import read_json, write_json
from aidsift.streaming.duplicates import deduplicate_stream
from aidsift.streaming.job import StreamJob
from aidsift.streaming.labels import CurrentLabels
from aidsift.streaming.live_table import LiveTable

_CALL_COLUMNS = ("log_id", "model", "id", "flagged")
_CALL_SCHEMA = "log_id bigint, model string, id bigint, flagged array<string>"
_CONFUSION_COUNTS_SCHEMA = (
    "model string, label string, calls bigint, fp bigint, fn bigint, tp bigint"
)


class FlagCounts(StreamJob):
    """Count the classifier calls that flag each label, per UTC day and model."""

    schema = "log_date date, model string, label string, flagged bigint, calls bigint, share double"
    key = ("log_date", "model", "label")

    def start(
        self, log: DataFrame, labels: Sequence[str], interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. ``labels`` must not change between runs in the same folder."""
        log_date = utc_date(col("logged_at")).alias("log_date")
        calls = filter_scored_calls(log).select("log_id", log_date, "model", "flagged")
        counts_sql = ", ".join(
            f"count_if(array_contains(flagged, {to_sql_string_literals([label])}))"
            for label in labels
        )
        grouped_calls = deduplicate_stream(calls, "log_id").groupBy("log_date", "model")
        daily_counts = grouped_calls.agg(
            expr("count(*) AS calls"),
            expr(f"CAST(array({counts_sql}) AS array<bigint>) AS sums"),
        )
        label_counts = (
            daily_counts.select(
                "*", explode(map_from_arrays(label_array(labels), "sums"))
            )
            .filter("value > 0")
            .selectExpr(
                "log_date", "model", "key AS label", "value AS flagged", "calls"
            )
            .selectExpr("*", "flagged / calls AS share")
        )
        return self._start(label_counts, interval)


class LiveConfusion(StreamJob):
    """Maintain per-model confusion matrices from separate streams of calls and ground-truth labels.

    Each micro-batch retracts the counts of earlier calls whose ids were relabelled, then counts
    those calls and the new ones against the current labels. Counts are stored for every flagged
    label, so a label that first appears in the ground truth later still covers earlier calls.
    """

    schema = "model string, label string, tn bigint, fp bigint, fn bigint, tp bigint"
    key = ("model", "label")

    def start(
        self, log: DataFrame, categories: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query."""
        calls = filter_scored_calls(log).filter("id IS NOT NULL").select(*_CALL_COLUMNS)
        events = deduplicate_stream(calls, "log_id").unionByName(
            categories, allowMissingColumns=True
        )
        return self._start(events, interval, self._update)

    @cached_property
    def _state(self) -> tuple[CurrentLabels, LiveTable, LiveTable]:
        return (
            CurrentLabels(self.spark, f"{self.folder}/labels"),
            LiveTable(self.spark, f"{self.folder}/calls", _CALL_SCHEMA),
            LiveTable(
                self.spark, f"{self.folder}/tallies", _CONFUSION_COUNTS_SCHEMA, self.key
            ),
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        label_updates = batch.filter("cat_seq IS NOT NULL")
        labels, calls_table, counts_table = self._state

        relabelled_calls = calls_table.read(
            batch_id, ids=labels.upsert(label_updates, batch_id)
        ).select(*_CALL_COLUMNS)
        new_calls = calls_table.apply(
            batch.filter("log_id IS NOT NULL").select(*_CALL_COLUMNS), batch_id
        )
        affected_calls = new_calls.union(relabelled_calls)
        hot_keys = find_hot_keys(affected_calls, "id")
        deltas = _compute_count_deltas(
            relabelled_calls,
            labels.table.read(batch_id, ids=relabelled_calls),
            -1,
            hot_keys,
        ).union(
            _compute_count_deltas(
                affected_calls,
                labels.table.read(batch_id + 1, ids=affected_calls),
                1,
                hot_keys,
            )
        )
        totals = counts_table.read(batch_id).union(deltas).groupBy(*self.key).sum()
        totals = counts_table.apply(totals.toDF(*deltas.columns), batch_id)
        self.table.apply(
            _build_confusion_matrices(
                totals, self._labels_so_far(label_updates, batch_id)
            ),
            batch_id,
        )

    def _labels_so_far(self, label_updates: DataFrame, batch_id: int) -> list[str]:
        vocabulary_path = f"{self.folder}/vocabulary/{{:09d}}.json".format
        known_labels = (
            read_json(self.spark, vocabulary_path(batch_id - 1))["labels"]
            if batch_id
            else []
        )
        labels = sorted({*known_labels, *label_names(label_updates)})
        write_json(self.spark, vocabulary_path(batch_id), {"labels": labels})
        return labels


def _compute_count_deltas(
    calls: DataFrame, ground_truth: DataFrame, sign: int, hot_keys: HotKeys
) -> DataFrame:
    """Return signed count deltas per model and label. Null-label rows carry the call count."""
    labelled_calls = lookup_join(
        calls, ground_truth, "id", salt_by="log_id", hot=hot_keys, how="inner"
    )
    labels_sql = "array_append(array_union(labels, flagged), NULL)"
    is_true = "array_contains(labels, label)"
    is_flagged = "array_contains(flagged, label)"
    return labelled_calls.selectExpr("*", f"explode({labels_sql}) AS label").selectExpr(
        "model",
        "label",
        f"if(label IS NULL, {sign}, 0) AS calls",
        f"if(NOT {is_true} AND {is_flagged}, {sign}, 0) AS fp",
        f"if({is_true} AND NOT {is_flagged}, {sign}, 0) AS fn",
        f"if({is_true} AND {is_flagged}, {sign}, 0) AS tp",
    )


def _build_confusion_matrices(totals: DataFrame, labels: Sequence[str]) -> DataFrame:
    model_totals = totals.filter("label IS NULL AND calls > 0")
    model_labels = model_totals.select(
        "model", "calls", explode(label_array(labels)).alias("label")
    )
    counts = model_labels.join(totals.drop("calls"), ["model", "label"], "left").fillna(
        0
    )
    return counts.selectExpr(
        "model", "label", "calls - fp - fn - tp AS tn", "fp", "fn", "tp"
    )
