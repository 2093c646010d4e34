"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

A single tree over the whole corpus would neither fit in a task nor prune well, so Spark first
uses blocking to narrow down which sets must be compared:

1. Identical sets are deduplicated by a 128-bit digest.
2. A prefix filter gives each set a few blocking keys, such that any match shares at least one.
   Most sets have none and need no further processing.
3. Each remaining set is indexed in one group (``family``), derived from one of its keys. It also
   probes (``is_guest``) the larger groups that contain any of its other keys.
4. Each group is partitioned into tiles of bounded size. In each tile, an R-tree stores the indexed
   sets' count vectors, bounds their overlap with indexed and probe sets, and verifies the
   remaining candidate pairs.

Tiles return a spanning forest rather than all matching pairs. No step samples or caps the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from aidsift.cluster import materialize
from aidsift.llm.components import connected_components
from aidsift.llm.corpus import select_id_and_text, map_slices
from aidsift.llm.count_tree import CountTree
from aidsift.llm.shared_keys import Entries, find_shared_keys
from aidsift.llm.shingles import SimilaritySettings
from aidsift.llm.text_bytes import to_binary_array, positions_in_runs, iter_slices
from aidsift.operators.joins import semi_join, lookup_join, force_shuffle_join

# Fixed cost of a set in a tile on top of its shingle count, measured in shingles.
_SET_OVERHEAD = 200
_OWNER_SEED, _CHECK_SEED = 1, 2


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the document's connected component. Text is split on
    ASCII whitespace and A-Z are lowercased. Shingles are compared by 64-bit hashes.
    ``tile_shingles`` limits the work per tree and does not affect the result.

    Null text or text without words has no shingles and matches nothing. Text is never truncated.
    Rows that share a ``doc_id`` are treated as one document with the matches of all its texts. A
    row with a null id matches nothing and has no component. Other columns are ignored, and empty
    input returns no rows.
    """
    docs = select_id_and_text(docs)
    digests = materialize(_compute_set_digests(docs, similarity))
    valid_digests = digests.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        valid_digests.groupBy("owner", "check", "n_shingles").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    representatives = distinct_sets.selectExpr(
        "owner", "check AS first_check", "doc_id AS root"
    )
    duplicates = lookup_join(
        valid_digests, representatives, "owner", salt_by="doc_id", how="inner"
    )

    candidates = materialize(_add_blocking_keys(docs, distinct_sets, similarity))
    searcher = _TileSearcher(docs, candidates, similarity, tile_shingles)
    candidates, local_edges = _build_local_clusters(candidates, searcher)
    probe_edges = searcher.link(
        candidates, materialize(_assign_probes(candidates, tile_shingles))
    )

    edges = duplicates.filter("check = first_check").select("doc_id", "root")
    for tile_edges in (local_edges, probe_edges):
        edges = edges.union(tile_edges.select("doc_id", "root"))
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return digests.join(force_shuffle_join(components), "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar_documents(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each component.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id
    are kept, and all columns are preserved.
    """
    duplicate_ids = materialize(
        cluster_similar_documents(docs, similarity)
        .groupBy("doc_id", "component_id")
        .count()
        .filter("count > 1 OR doc_id <> component_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unaffected_rows = rows.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "anti")
    tied_rows = semi_join(
        rows, duplicate_ids.filter("doc_id = component_id"), "doc_id", "row.text"
    )
    min_text_row = min_by("row", coalesce("row.text", lit(""))).alias("row")
    return unaffected_rows.union(tied_rows.groupBy("doc_id").agg(min_text_row)).select(
        "row.*"
    )


def _compute_set_digests(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's set size and digest, whose first half (``owner``) is the set's join key."""

    def digest_batch(batch: pa.RecordBatch) -> list:
        sets = similarity.sets_of(batch["text"])
        digest_halves = sets.digest(_OWNER_SEED), sets.digest(_CHECK_SEED)
        return [batch["doc_id"], np.diff(sets.bounds), *digest_halves]

    columns = ("doc_id", "n_shingles", "owner", "check")
    return map_slices(docs, digest_batch, pa.schema(dict.fromkeys(columns, pa.int64())))


def _add_blocking_keys(
    docs: DataFrame, distinct_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the sets that may have a match, with their blocking ``keys`` and main key (``home``).

    Each hash is replaced by a digest of the sets that contain it (``crowd``), so the many hashes
    shared by one pair of near-duplicates collapse into a single key.
    """

    def iter_signatures(batch: pa.RecordBatch) -> Iterator[Entries]:
        for row_slice in iter_slices(batch["text"]):
            sets = similarity.sets_of(batch["text"][row_slice])
            sizes = similarity.signature_size(np.diff(sets.bounds))
            prefix_indices = np.repeat(sets.bounds[:-1], sizes) + positions_in_runs(
                sizes
            )
            yield sets.hashes[prefix_indices], np.repeat(
                sets.digest(_OWNER_SEED), sizes
            )

    n_sets, mean_size = distinct_sets.agg(count("*"), avg("n_shingles")).first()
    expected_entries = n_sets * int(similarity.signature_size(mean_size or 0))
    shared = materialize(
        find_shared_keys(docs, iter_signatures, expected_entries)
        .select("key", "owner")
        .distinct()
    )
    key_stats = shared.groupBy("key").agg(
        count("*").alias("n"), bit_xor("owner").alias("crowd")
    )
    keys_by_frequency = (
        lookup_join(shared, key_stats, "key", salt_by="owner", how="inner")
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("n", "crowd"))).alias("ranked"))
    )
    prefix_length = size("ranked") - similarity.ignorable(col("n_shingles"))
    candidates = keys_by_frequency.join(
        force_shuffle_join(distinct_sets), "owner"
    ).filter(prefix_length > 0)
    candidates = candidates.withColumn(
        "ranked", F.slice("ranked", 1, prefix_length.cast("int"))
    )
    # Near-duplicates share their frequent keys, so the minimum of those keys usually matches too.
    frequent_keys = F.filter(
        "ranked", lambda key: 2 * key.n >= element_at("ranked", -1).n
    )
    return candidates.select(
        "owner",
        "doc_id",
        (col("n_shingles") + _SET_OVERHEAD).alias("weight"),
        size("ranked").alias("typicality"),
        array_distinct("ranked.crowd").alias("keys"),
        array_min(frequent_keys.crowd).alias("home"),
    )


class _TileSearcher:
    """Partitions indexed and probe sets into tiles and searches each tile with an R-tree."""

    def __init__(
        self,
        docs: DataFrame,
        candidates: DataFrame,
        similarity: SimilaritySettings,
        capacity: int,
    ):
        def shingle_batch(batch: pa.RecordBatch) -> list:
            sets = similarity.sets_of(batch["text"])
            return [
                batch["doc_id"],
                sets.digest(_OWNER_SEED),
                to_binary_array(*sets).cast("binary"),
            ]

        candidate_docs = semi_join(
            docs, candidates, "doc_id", salt_by="text"
        ).distinct()
        schema = pa.schema(
            {"doc_id": pa.int64(), "owner": pa.int64(), "shingles": pa.binary()}
        )
        self._sets = materialize(map_slices(candidate_docs, shingle_batch, schema))
        self._percent = similarity.min_percent
        self.capacity = capacity

    def link(self, indexed: DataFrame, probes: DataFrame) -> DataFrame:
        """Find the connected components within each tile.

        For each set in a tile, ``root`` is the smallest id in its component and ``met_guest`` is
        whether that component contains a probe. A group's indexed sets are partitioned by
        ``block`` and its probes by ``shift``; the tiles are the cross product of the two.
        """
        columns = ("owner", "family", "weight")
        combined = indexed.select(*columns, lit(False).alias("is_guest"))
        combined = combined.union(probes.select(*columns, lit(True)))
        is_probe = col("is_guest")
        grid_sizes = combined.groupBy("family").agg(
            self._parts(~is_probe).alias("blocks"),
            self._parts(is_probe).alias("shifts"),
            count("*").alias("sets"),
        )
        tile_assignments = (
            lookup_join(
                combined,
                grid_sizes.filter("sets > 1"),
                "family",
                salt_by="owner",
                how="inner",
            )
            .join(force_shuffle_join(self._sets), "owner")
            .withColumn("block", _explode_tile_indices("blocks", takes_all=is_probe))
            .withColumn("shift", _explode_tile_indices("shifts", takes_all=~is_probe))
        )
        min_percent = self._percent

        def search(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, min_percent)

        output_schema = "owner bigint, doc_id bigint, root bigint, met_guest boolean"
        return tile_assignments.groupBy("family", "block", "shift").applyInArrow(
            search, output_schema
        )

    def _parts(self, condition: Column) -> Column:
        total_weight = F.sum(when(condition, col("weight")))
        return greatest(ceil(total_weight / self.capacity), lit(1))


def _explode_tile_indices(count_col: str, takes_all: Column) -> Column:
    hash_partition = array(pmod("owner", count_col))
    return explode(
        when(takes_all, sequence(lit(0), col(count_col) - 1)).otherwise(hash_partition)
    )


def _search_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    tile = tile.sort_by("is_guest")
    ids = tile["doc_id"].to_numpy()
    is_probe = tile["is_guest"].to_numpy()
    sets = [np.frombuffer(packed, np.int64) for packed in tile["shingles"].to_pylist()]
    n_indexed = np.count_nonzero(~is_probe)
    labels = CountTree(sets, max(n_indexed, 1), min_percent).link_all()
    roots = np.full(len(ids), ids.max())
    np.minimum.at(roots, labels, ids)
    has_probe = np.bincount(labels, is_probe)[labels] > 0
    columns = [tile["owner"], ids, roots[labels], has_probe]
    return pa.table(columns, ["owner", "doc_id", "root", "met_guest"])


def _build_local_clusters(
    candidates: DataFrame, searcher: _TileSearcher
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their group (``family``) and its ``rank``, and any edges found.

    If the sets that share a ``home`` key exceed one tile, the one with the highest ``typicality``
    probes all their blocks as an anchor. Sets connected to the anchor form a *core* group, which
    needs no further internal comparisons. This keeps the work linear for very large clusters of
    near-duplicates.
    """
    anchor = max_by("owner", struct("typicality", "owner")).alias("anchor")
    home_stats = candidates.groupBy("home").agg(
        F.sum("weight").alias("home_weight"), anchor
    )
    candidates = materialize(
        lookup_join(candidates, home_stats, "home", salt_by="owner")
    )
    oversized = candidates.filter(col("home_weight") > searcher.capacity)
    if oversized.count():
        oversized = oversized.withColumn("family", col("home"))
        edges = materialize(
            searcher.link(oversized, oversized.filter("owner = anchor"))
        )
        core_flags = edges.groupBy("owner").agg(F.min("met_guest").alias("is_core"))
        candidates = materialize(
            candidates.join(force_shuffle_join(core_flags), "owner", "left").fillna(
                False
            )
        )
    else:
        edges = oversized.withColumn("root", col("doc_id"))
        candidates = candidates.withColumn("is_core", lit(False))
    rank = struct("home_weight", "home", "is_core")
    return (
        candidates.withColumns({"family": xxhash64("home", "is_core"), "rank": rank}),
        edges,
    )


def _assign_probes(candidates: DataFrame, capacity: int) -> DataFrame:
    """Assign each set to the groups it must probe.

    A set probes every higher-ranked group it shares a key with. A non-core set also probes its
    own group if its ``home`` exceeds one tile.
    """
    keys = candidates.select(
        "owner", "weight", "family", "rank", explode("keys").alias("key")
    )
    groups_by_key = keys.select(
        "key", "family", col("rank").alias("host_rank")
    ).distinct()
    key_matches = lookup_join(
        keys.drop("family"), groups_by_key, "key", salt_by="owner", how="inner"
    )
    intra_group_probes = candidates.filter(
        (col("home_weight") > capacity) & ~col("is_core")
    )
    columns = ("owner", "family", "weight")
    cross_group_probes = (
        key_matches.filter(col("rank") < col("host_rank")).select(*columns).distinct()
    )
    return cross_group_probes.union(intra_group_probes.select(*columns))
