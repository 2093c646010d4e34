"""Train a maximum-entropy language model on a corpus and score documents with it.

Word counts cover all training text and stay in a DataFrame. Only the most frequent words and the
weight table, both of fixed size, are broadcast; counts for rarer words are looked up with a join.
Training runs for one epoch, split into a few rounds. In each round, all tasks take gradient steps
from the same initial weights, and their deltas are averaged by tree aggregation.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.llm.corpus import select_id_and_text
from aidsift.llm.maxent import MaxEntModel, MaxEntSettings, Tokens, tokenize
from aidsift.llm.text_bytes import (
    lengths_to_offsets,
    is_run_start,
    sum_runs,
    iter_slices,
)
from aidsift.operators.joins import lookup_join

# Large enough that a task spends far more time training than sending its deltas.
_TOKENS_PER_TRAINER = 2**23
_BLOCK_ROWS = 2**12
_FAN_IN = 128
_DELTA_SCHEMA = "block bigint, change binary"
_PARTIAL_SCORES_SCHEMA = """doc_id bigint, n_tokens bigint, n_common bigint, log_counts double,
    log_lift double, rare array<bigint>"""

# The weight matrix and the number of training examples seen by each of its rows.
WeightTable = tuple[np.ndarray, np.ndarray]


class Lexicon(NamedTuple):
    """The most frequent words by descending count, their counts, and smoothed counts per slot."""

    words: np.ndarray
    counts: np.ndarray
    slot_counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. Words are identified by 64-bit hashes.

    Null text is treated as empty and contains only the end token. Text is never truncated.
    Duplicate rows are trained on and scored once per occurrence, regardless of their ids. Other
    columns are ignored. A model fitted on empty input predicts a uniform distribution over slots.
    """

    settings: MaxEntSettings
    word_counts: DataFrame
    train_tokens: int
    vocabulary_size: int
    lexicon: Lexicon
    table: WeightTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: MaxEntSettings = MaxEntSettings(),
        common_words: int = 2**19,
    ) -> "LanguageModel":
        """Train on all of ``docs``. ``common_words`` limits broadcast size, not the vocabulary."""
        docs = select_id_and_text(docs)
        counts = materialize(_count_words(docs))
        by_slot = counts.groupBy(pmod("word", lit(settings.shared_slots)).alias("slot"))
        slot_totals = by_slot.agg(
            F.sum("n").alias("tokens"), count("*").alias("words")
        ).collect()
        n_tokens = sum(row.tokens for row in slot_totals)
        n_words = sum(row.words for row in slot_totals)
        lexicon = _build_lexicon(
            counts, slot_totals, settings, max(common_words, settings.slots)
        )

        n_rows = 2**settings.table_bits
        table = np.zeros((n_rows, settings.width), np.float32), np.zeros(
            n_rows, np.float32
        )
        n_trainers = max(math.ceil(n_tokens / settings.rounds / _TOKENS_PER_TRAINER), 1)
        for round_index in range(settings.rounds):
            shard = docs.where(
                pmod(xxhash64("doc_id"), lit(settings.rounds)) == round_index
            )
            table = _run_training_round(
                shard.select("text"), n_trainers, settings, lexicon, table
            )
        return cls(settings, counts, n_tokens, n_words, lexicon, table)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` under a unigram model
        with add-one smoothing, and ``score`` under the maximum-entropy model.
        """
        settings = self.settings
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (tuple(self.lexicon), self.table)
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(*broadcast.value[0])
            table = broadcast.value[1]
            model = MaxEntModel(settings, lexicon.slot_counts, *table)
            for batch, tokens, ranks, slots in _read(batches, settings, lexicon):
                yield _compute_partial_scores(
                    batch["doc_id"], tokens, ranks, slots, lexicon, model
                )

        partial_scores = select_id_and_text(docs).mapInArrow(
            score_partition, _PARTIAL_SCORES_SCHEMA
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", explode("rare").alias("word"))
        rare_word_stats = (
            lookup_join(
                rare_words, self.word_counts, "word", salt_by="row", how="inner"
            )
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
        log_total = math.log10(self.train_tokens + self.vocabulary_size + 1)
        return partial_scores.join(rare_word_stats.hint("merge"), "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_lift")).alias("score"),
        )


def _count_words(docs: DataFrame) -> DataFrame:
    """Return each ``word`` and its count ``n``, pre-aggregating per batch before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if len(batch)):
            hashes = np.concatenate(
                [tokenize(texts[row_slice]).hashes for row_slice in iter_slices(texts)]
            )
            hashes.sort()
            run_starts = np.flatnonzero(is_run_start(hashes))
            counts = np.diff(run_starts, append=len(hashes))
            yield pa.record_batch(
                {"word": hashes[run_starts].view(np.int64), "n": counts}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_lexicon(
    counts: DataFrame, slot_totals: list, settings: MaxEntSettings, size: int
) -> Lexicon:
    """Build the lexicon with add-one smoothing, plus one count per shared slot for unseen words."""
    top_words = counts.orderBy(desc("n"), "word").limit(size).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    words = top_words["word"].to_numpy()
    frequencies = top_words["n"].to_numpy()
    dedicated_counts = np.ones(settings.slots - settings.shared_slots)
    shared_counts = np.ones(settings.shared_slots)
    for row in slot_totals:
        shared_counts[row.slot] += row.tokens + row.words
    n_dedicated = min(len(dedicated_counts), len(words))
    dedicated_counts[:n_dedicated] += frequencies[:n_dedicated]
    np.subtract.at(
        shared_counts,
        words[:n_dedicated] % len(shared_counts),
        dedicated_counts[:n_dedicated],
    )
    return Lexicon(words, frequencies, np.append(dedicated_counts, shared_counts))


def _read(
    batches: Iterator[pa.RecordBatch], settings: MaxEntSettings, lexicon: Lexicon
):
    """Yield each slice of rows with its tokens, their lexicon ranks (-1 if absent) and slots."""
    index = pd.Index(lexicon.words)
    n_dedicated = settings.slots - settings.shared_slots
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            tokens = tokenize(batch["text"][row_slice])
            words = tokens.hashes.view(np.int64)
            ranks = index.get_indexer(words)
            has_dedicated_slot = (ranks >= 0) & (ranks < n_dedicated)
            slots = np.where(
                has_dedicated_slot, ranks, n_dedicated + words % settings.shared_slots
            )
            yield batch[row_slice], tokens, ranks, slots


def _compute_partial_scores(
    ids: pa.Array,
    tokens: Tokens,
    ranks: np.ndarray,
    slots: np.ndarray,
    lexicon: Lexicon,
    model,
) -> pa.RecordBatch:
    """Compute all score terms except the counts of ``rare`` words, which are listed for a join."""
    is_common = ranks >= 0
    log_counts = np.zeros(len(ranks))
    log_counts[is_common] = np.log10(lexicon.counts[ranks[is_common]] + 1)
    log_lift = (
        model.log10_probabilities(tokens, slots) - np.log10(lexicon.slot_counts)[slots]
    )
    n_tokens = np.diff(tokens.bounds)
    n_common = sum_runs(is_common, tokens.bounds)
    rare_words = tokens.hashes[~is_common].view(np.int64)
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": n_tokens,
            "n_common": n_common,
            "log_counts": sum_runs(log_counts, tokens.bounds),
            "log_lift": sum_runs(log_lift, tokens.bounds),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_tokens - n_common), rare_words
            ),
        }
    )


def _run_training_round(
    texts: DataFrame,
    n_trainers: int,
    settings: MaxEntSettings,
    lexicon: Lexicon,
    table: WeightTable,
) -> WeightTable:
    """Return the table with each row updated by the mean delta of the trainers that used it."""
    broadcast = texts.sparkSession.sparkContext.broadcast((tuple(lexicon), table))
    n_blocks = max(2**settings.table_bits // _BLOCK_ROWS, 1)
    delta_dtype = [
        ("weights", "<f2", (settings.width,)),
        ("seen", "<f4"),
        ("users", "<f4"),
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_lexicon, (weights, seen) = Lexicon(*broadcast.value[0]), broadcast.value[1]
        model = MaxEntModel(settings, task_lexicon.slot_counts, weights, seen)
        for _, tokens, _, slots in _read(batches, settings, task_lexicon):
            model.learn(tokens, slots)
        delta = np.zeros(len(seen), delta_dtype)
        delta["weights"], delta["seen"] = model.weights - weights, model.seen - seen
        delta["users"] = model.seen > seen
        serialized = [block.tobytes() for block in np.split(delta, n_blocks)]
        yield pa.record_batch({"block": np.arange(n_blocks), "change": serialized})

    deltas = _average_deltas(
        texts.coalesce(n_trainers).mapInArrow(train_partition, _DELTA_SCHEMA),
        n_trainers,
        delta_dtype,
    )
    mean_delta = np.zeros(2**settings.table_bits, delta_dtype)
    for block, delta in deltas.collect():
        mean_delta.reshape(n_blocks, -1)[block] = np.frombuffer(delta, delta_dtype)
    broadcast.destroy()
    return table[0] + mean_delta["weights"], table[1] + mean_delta["seen"]


def _average_deltas(
    deltas: DataFrame, n_partitions: int, delta_dtype: list
) -> DataFrame:
    """Average each block's deltas by tree aggregation, with enough levels to keep groups small."""

    def average_group(group: pa.Table) -> pa.Table:
        stacked = np.stack(
            [np.frombuffer(delta.as_buffer(), delta_dtype) for delta in group["change"]]
        )
        mean = np.zeros(stacked.shape[1], delta_dtype)
        mean["users"] = stacked["users"].sum(axis=0)
        fractions = stacked["users"] / np.maximum(mean["users"], 1)
        mean["seen"] = (stacked["seen"] * fractions).sum(axis=0)
        mean["weights"] = (stacked["weights"] * fractions[:, :, None]).sum(axis=0)
        return group.select(["sender", "block"])[:1].append_column(
            "change", [[mean.tobytes()]]
        )

    deltas = deltas.withColumn("sender", spark_partition_id().cast("bigint"))
    while n_partitions > 1:
        groups = deltas.withColumn("sender", expr(f"sender div {_FAN_IN}"))
        deltas = groups.groupBy("sender", "block").applyInArrow(
            average_group, groups.schema
        )
        n_partitions = math.ceil(n_partitions / _FAN_IN)
    return deltas.select("block", "change")
