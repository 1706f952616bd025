"""Exact near-duplicate detection: a self-join on the Jaccard similarity of word shingles.

Implements the grouped prefix join of Bouros, Ge and Mamoulis (PVLDB 6(1), 2012). With every set
sorted by ascending document frequency, two similar sets must share a shingle in their short
prefixes. Sets with the same size and prefix form a group, the filters run once per pair of groups,
and only the members of the remaining candidate pairs are compared.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Compute each shingle's document frequency. A shingle that occurs once cannot match, so it is dropped
   but still counts towards the prefix length. A set whose entire prefix is dropped has no match.
3. Apply the size and position filters to per-shingle aggregates, without generating pairs. A group that
   passes is routed to the bucket of the shingle's representative: the set with the smallest id or, for
   a shingle in many sets, the most central one.
4. Verify the members of each oversized bucket against its representative. Then reapply the filters,
   keeping only shingles that are still shared across components.
5. Join the remaining candidates in tiles of bounded size, skipping pairs within a component and pruning
   most others with a bitmap filter (Sandes, Teodoro and Melo, 2020). Each task returns a spanning
   forest, so pairs are never materialized as rows.

Within a cluster of similar documents, the cost is quadratic only in the members that pass every filter
but do not match a representative.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.distributed.components import connected_components
from wagelens.distributed.joins import join_by_id, lookup_join
from wagelens.distributed.lineage import materialize_and_release_shuffles
from wagelens.llm import arrays
from wagelens.llm.frames import (
    get_document_texts,
    map_groups,
    map_shards,
    deduplicate_by_id,
    shard_count,
)
from wagelens.llm.words import WHITESPACE_TRANSLATION, Words, rolling_hashes

MAX_HOT_SHINGLES = 100_000

_POSTING_COLUMNS = ("shingle", "group", "leader", "size", "reach")
# A set's contribution to the tile size. The fixed overhead bounds the number of sets per tile.
_WEIGHT_SQL = "size(shingles) + 256"
_FILTER_PASSES = 2
_STRIPE_BLOCKS = 3
_SAMPLES_PER_HOT_SHINGLE = 10


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, plus three tuning sizes that affect the execution plan but never the result."""

    shingle_words: int = 5
    min_percent: int = 75
    shard_shingles: int = 1_000_000
    block_shingles: int = 400_000
    hot_documents: int = 10_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )

    def overlap_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that two sets of these sizes must share to match."""
        return -(-self.min_percent * (size + other_size) // (100 + self.min_percent))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size, and therefore minimum overlap, of any set matching one of this size."""
        return -(-self.min_percent * size // 100)


def jaccard_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles`` and ``component_id`` for each ``doc_id``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace
    with A-Z lowercased and compared by 64-bit hash. A shorter text is a single shingle. Two documents
    match if their intersection is at least ``min_percent`` of their union, and ``component_id`` is the
    smallest id in the resulting connected component. Null or blank texts never match, and long texts
    are not truncated. Rows with a null id are dropped, duplicate ids count once, other columns are
    ignored, and empty input produces an empty result.
    """
    texts = get_document_texts(documents)
    profile_schema = "doc_id bigint, n_shingles bigint, digest binary, repeats array<struct<shingle: bigint, n: bigint>>"
    profiles = materialize_and_release_shuffles(
        texts.mapInArrow(partial(_profile_shingle_sets, settings), profile_schema)
    )
    members = materialize_and_release_shuffles(
        _assign_set_ids(profiles.drop("repeats"))
    )
    deduplicated_texts = join_by_id(
        texts,
        members.filter("doc_id != set_id").select("doc_id"),
        "doc_id",
        "left_anti",
    )
    sizes = members.filter("doc_id = set_id").select("doc_id", "n_shingles")
    sets = materialize_and_release_shuffles(
        _build_ordered_sets(
            deduplicated_texts,
            sizes,
            _broadcast_hot_shingles(profiles, settings),
            settings,
        )
    )
    labeled = lookup_join(
        members,
        _assign_component_ids(_find_similarity_edges(sets, settings)),
        ["set_id"],
    )
    return labeled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, set_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` cluster, with all its columns."""
    duplicate_ids = (
        jaccard_components(documents, settings)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_by_id(
        deduplicate_by_id(documents, "doc_id", "text"),
        duplicate_ids,
        "doc_id",
        "left_anti",
    )


def _assign_set_ids(profiles: DataFrame) -> DataFrame:
    """Assign each document a ``set_id``: the smallest id with an identical shingle set."""
    by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    return lookup_join(profiles, duplicates, ["digest"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(set_id, doc_id) AS set_id"
    )


def _broadcast_hot_shingles(profiles: DataFrame, settings: JoinSettings) -> Broadcast:
    """Broadcast the sorted shingles that are too frequent to count in one task, with their estimated counts."""
    counts = (
        profiles.selectExpr("inline(repeats)")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    hot = counts.filter(F.col("n") >= settings.hot_documents).orderBy(
        F.desc("n"), "shingle"
    )
    table = hot.limit(MAX_HOT_SHINGLES).toArrow().sort_by("shingle")
    return profiles.sparkSession.sparkContext.broadcast(
        (table["shingle"].to_numpy(), table["n"].to_numpy())
    )


def _build_ordered_sets(
    texts: DataFrame, sizes: DataFrame, hot: Broadcast, settings: JoinSettings
) -> DataFrame:
    """Return the sets that could have a match, with their shared ``shingles`` sorted by ascending frequency."""
    [(total_shingles,)] = sizes.selectExpr("coalesce(sum(n_shingles), 0)").collect()
    shards = shard_count(texts.sparkSession, total_shingles, settings.shard_shingles)
    posting_schema = "shard int, doc_id array<bigint>, shingle array<bigint>"
    postings = texts.mapInArrow(
        partial(_postings, settings, hot, shards), posting_schema
    )
    count_shingles = partial(_count_shingles, hot=hot, shards=shards)
    shared_postings = map_shards(
        postings, shards, count_shingles, f"{posting_schema}, frequency array<bigint>"
    )
    ordered = map_shards(
        shared_postings,
        shards,
        _order_shingles,
        "doc_id bigint, shingles array<bigint>",
    )
    min_overlap_sql = f"({settings.min_percent} * n_shingles + 99) DIV 100"
    sets = join_by_id(ordered, sizes, "doc_id", "inner")
    prefix_size_sql = f"int(size(shingles) - {min_overlap_sql} + 1) AS prefix_size"
    group_sql = "xxhash64(n_shingles, slice(shingles, 1, prefix_size)) AS `group`"
    return (
        sets.selectExpr("*", prefix_size_sql)
        .filter("prefix_size > 0")
        .selectExpr("*", group_sql, f"{_WEIGHT_SQL} AS weight")
    )


class _Routing(NamedTuple):
    """Filtered prefix postings, distinct set-to-``bucket`` assignments, and bucket weights."""

    postings: DataFrame
    routes: DataFrame
    buckets: DataFrame


def _find_similarity_edges(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges ``(a, b)`` that produce the same connected components as an all-pairs comparison."""
    members = sets.selectExpr("doc_id", "`group`", "weight", "doc_id AS component")
    routing = _route_to_buckets(
        _build_prefix_postings(sets, settings), members, settings
    )
    oversized_buckets = routing.buckets.filter(
        F.col("total") > settings.block_shingles
    ).select("bucket")
    if oversized_buckets.isEmpty():
        return materialize_and_release_shuffles(_join_tiles(sets, routing, settings))
    representative_edges = materialize_and_release_shuffles(
        _find_representative_edges(sets, routing.routes, oversized_buckets, settings)
    )
    known_components = connected_components(representative_edges).selectExpr(
        "node AS doc_id", "component AS known"
    )
    members = join_by_id(members, known_components, "doc_id").withColumn(
        "component", F.coalesce("known", "doc_id")
    )
    routing = _route_to_buckets(
        routing.postings,
        materialize_and_release_shuffles(members.drop("known")),
        settings,
    )
    return materialize_and_release_shuffles(_join_tiles(sets, routing, settings)).union(
        representative_edges
    )


def _build_prefix_postings(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per group and prefix shingle, with the smallest id as ``leader`` and the set ``size``.

    ``reach`` is the maximum size of a matching set for which this can be the first shared shingle.
    """
    prefix = F.expr("any_value(slice(shingles, 1, prefix_size)) AS prefix")
    groups = sets.groupBy(
        "group", F.col("n_shingles").alias("size"), F.size("shingles").alias("shared")
    )
    exploded = groups.agg(F.min("doc_id").alias("leader"), prefix).selectExpr(
        "*", "posexplode(prefix) AS (at, shingle)"
    )
    max_match_size_sql = f"bigint(shared - at) * {100 + settings.min_percent} DIV {settings.min_percent} - size"
    return materialize_and_release_shuffles(
        exploded.withColumn("reach", F.expr(max_match_size_sql)).select(
            *_POSTING_COLUMNS
        )
    )


def _route_to_buckets(
    postings: DataFrame, members: DataFrame, settings: JoinSettings
) -> _Routing:
    """Filter the postings and assign buckets so that any two matching sets in different components share one."""
    component_ranges = members.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high")
    )
    postings = lookup_join(
        postings.select(*_POSTING_COLUMNS), component_ranges, ["group"], "inner"
    )
    is_large_sql = f"sum(size) > {settings.block_shingles // 4}"
    for _ in range(_FILTER_PASSES):
        shingle_stats = postings.groupBy("shingle").agg(
            F.expr("min(low) != max(high) AS contested"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("largest"),
            F.expr(
                f"if({is_large_sql}, min((size - reach, leader)).leader, min(leader)) AS bucket"
            ),
        )
        candidate_shingles = shingle_stats.filter(
            "contested AND smallest <= largest"
        ).drop("contested")
        candidate_postings = lookup_join(
            postings.drop("bucket"), candidate_shingles, ["shingle"], "inner"
        )
        postings = materialize_and_release_shuffles(
            candidate_postings.filter("reach >= smallest AND size <= largest").drop(
                "smallest", "largest"
            )
        )
    group_buckets = postings.groupBy("group").agg(
        F.collect_set("bucket").alias("buckets")
    )
    routed_members = lookup_join(members, group_buckets, ["group"], "inner")
    routes = materialize_and_release_shuffles(
        routed_members.selectExpr(
            "doc_id", "weight", "component", "explode(buckets) AS bucket"
        )
    )
    component_weights = routes.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.sum("weight").alias("total"), F.expr("max((weight, component)) AS major")
    )
    return _Routing(
        postings,
        routes,
        materialize_and_release_shuffles(buckets.filter("total > major.weight")),
    )


def _find_representative_edges(
    sets: DataFrame,
    routes: DataFrame,
    oversized_buckets: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return edges from the sets in each oversized bucket to its representative, where they match."""
    routes_by_document = lookup_join(
        routes, oversized_buckets, ["bucket"], "left_semi"
    ).groupBy("doc_id")
    routed_sets = join_by_id(
        sets,
        routes_by_document.agg(F.collect_list("bucket").alias("buckets")),
        "doc_id",
        "inner",
    )
    candidates = routed_sets.selectExpr(
        "doc_id AS a", "n_shingles", "shingles", "explode(buckets) AS b"
    )
    representative_sets = join_by_id(
        sets, oversized_buckets.toDF("doc_id"), "doc_id", "left_semi"
    )
    representatives = representative_sets.selectExpr(
        "doc_id AS b", "n_shingles AS its_size", "shingles AS its_shingles"
    )
    pairs = lookup_join(candidates, representatives, ["b"], "inner")
    scaled_overlap_sql = (
        f"{100 + settings.min_percent}L * size(array_intersect(shingles, its_shingles))"
    )
    return pairs.filter(
        f"{scaled_overlap_sql} >= {settings.min_percent} * (n_shingles + its_size)"
    ).select("a", "b")


def _join_tiles(
    sets: DataFrame, routing: _Routing, settings: JoinSettings
) -> DataFrame:
    tile_assignments = (
        _tiles(routing, settings)
        .groupBy("doc_id", "component")
        .agg(F.expr("collect_set((tile, side)) AS seats"))
    )
    tiled_sets = (
        join_by_id(sets, tile_assignments, "doc_id", "inner")
        .selectExpr("*", "inline(seats)")
        .drop("seats")
    )
    return map_groups(
        tiled_sets.groupBy("tile"),
        partial(_join_tile, settings=settings),
        "a bigint, b bigint",
    )


def _tiles(routing: _Routing, settings: JoinSettings) -> DataFrame:
    """Assign each set to every ``tile`` it is compared in. Sets with the same nonzero ``side`` are not compared.

    Small buckets share tiles. A large bucket is split into stripes: ``inner`` stripes hold its largest
    component by weight, and ``outer`` stripes, numbered first, hold the rest. Each pair of stripes with
    at least one outer stripe gets a tile.
    """
    block_size = settings.block_shingles
    [(small_bucket_weight,)] = routing.buckets.selectExpr(
        f"coalesce(sum(total) FILTER (WHERE total <= {block_size}), 0)"
    ).collect()
    num_shared_tiles = shard_count(
        routing.buckets.sparkSession, small_bucket_weight, block_size
    )
    layout = routing.buckets.selectExpr(
        "bucket",
        f"if(total > {block_size}, major.component, NULL) AS heaviest",
        f"ceil((total - major.weight) / {_STRIPE_BLOCKS * block_size}) AS outer_stripes",
        f"if(total > {block_size}, ceil(major.weight / {_STRIPE_BLOCKS * block_size}), 0) AS inner_stripes",
    )
    stripe_sql = """if(component <=> heaviest,
        outer_stripes + pmod(xxhash64(doc_id), inner_stripes), pmod(xxhash64(doc_id), outer_stripes)) AS stripe"""
    other_stripe_sql = "explode(sequence(0, outer_stripes + if(component <=> heaviest, 0, inner_stripes) - 1)) AS other"
    pair_hash_sql = "xxhash64(bucket, least(stripe, other), greatest(stripe, other))"
    tile_sql = f"nvl2(heaviest, {pair_hash_sql}, pmod(xxhash64(bucket), {num_shared_tiles})) AS tile"
    striped = lookup_join(routing.routes, layout, ["bucket"], "inner").selectExpr(
        "*", stripe_sql, other_stripe_sql
    )
    return striped.selectExpr(
        "doc_id", "component", tile_sql, "int(sign(stripe - other)) AS side"
    )


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    """Map each ``set_id`` that has an edge to the smallest id in its connected component."""
    nodes = materialize_and_release_shuffles(connected_components(edges))
    component_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(nodes, component_ids, ["component"]).selectExpr(
        "node AS set_id", "component_id"
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words(texts, WHITESPACE_TRANSLATION)
    ngrams = dict(rolling_hashes(words.hashes(), shingle_words))
    sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        width = min(max(count, 1), shingle_words)
        shingles = np.sort(ngrams[width][start : start + count - width + 1])
        sets.append(shingles[arrays.run_start_mask(shingles)])
    return sets


def _profile_shingle_sets(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest. Each slice's first row also holds shingle counts for hot-key detection.

    Shingles that occur once in a slice are sampled, so hot shingles spread across slices are still detected.
    """
    sampling_factor = max(settings.hot_documents // _SAMPLES_PER_HOT_SHINGLE, 2)
    for batch in arrays.slice_batches(batches):
        sets = _build_shingle_sets(batch["text"], settings.shingle_words)
        shingles = np.sort(np.concatenate(sets))
        starts, counts = arrays.find_equal_runs(shingles)
        is_sampled = (
            arrays.assign_shards(
                shingles[starts] ^ batch["doc_id"][0].as_py(), sampling_factor
            )
            == 0
        )
        counts[is_sampled & (counts == 1)] = sampling_factor
        repeats = pa.StructArray.from_arrays(
            [shingles[starts[counts > 1]], counts[counts > 1]], ["shingle", "n"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "repeats": arrays.to_list_array(
                    repeats, [0] + [len(repeats)] * len(sets)
                ),
            }
        )


def _postings(
    settings: JoinSettings,
    hot: Broadcast,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Shard (document, shingle) postings by shingle, salting hot shingles by document to avoid skew."""
    hot_shingles, _ = hot.value
    for batch in arrays.slice_batches(batches):
        sets = _build_shingle_sets(batch["text"], settings.shingle_words)
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingle_set) for shingle_set in sets]
        )
        shard_keys = shingles.copy()
        salted, _ = arrays.find_sorted(hot_shingles, shingles)
        shard_keys[salted] = doc_ids[salted]
        yield arrays.pack_by_shard(
            arrays.assign_shards(shard_keys, shards), doc_id=doc_ids, shingle=shingles
        )


def _count_shingles(shard: pa.Table, hot: Broadcast, shards: int) -> pa.Table:
    """Add document frequencies to the postings, drop shingles that occur once, and reshard by document."""
    doc_ids, shingles = arrays.unpack_columns(shard, "doc_id", "shingle")
    order = np.argsort(shingles)
    starts, counts = arrays.find_equal_runs(shingles[order])
    hot_shingles, hot_counts = hot.value
    totals = counts.copy()
    salted, hot_indices = arrays.find_sorted(hot_shingles, shingles[order[starts]])
    totals[salted] = hot_counts[hot_indices]
    frequency = np.empty(len(order), np.int64)
    frequency[order] = np.repeat(totals, counts)
    shared = np.flatnonzero(frequency > 1)
    columns = {
        "doc_id": doc_ids[shared],
        "shingle": shingles[shared],
        "frequency": frequency[shared],
    }
    return pa.table(
        arrays.pack_by_shard(arrays.assign_shards(doc_ids[shared], shards), **columns)
    )


def _order_shingles(shard: pa.Table) -> pa.Table:
    doc_ids, shingles, frequency = arrays.unpack_columns(
        shard, "doc_id", "shingle", "frequency"
    )
    order = np.lexsort((shingles, frequency, doc_ids))
    starts, counts = arrays.find_equal_runs(doc_ids[order])
    shingle_lists = arrays.to_list_array(
        shingles[order], arrays.sizes_to_offsets(counts)
    )
    return pa.table({"doc_id": doc_ids[order[starts]], "shingles": shingle_lists})


def _join_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Merge matching components in a tile, returning edges from each merged ``a`` to its representative ``b``."""
    tile = tile.sort_by(
        [(name, "ascending") for name in ("n_shingles", "group", "side", "doc_id")]
    )
    sizes = tile["n_shingles"].to_numpy()
    lengths = pc.list_value_length(tile["shingles"]).to_numpy()
    offsets = arrays.sizes_to_offsets(lengths)
    tokens = (
        pc.list_flatten(tile["shingles"])
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    bitmaps = _build_bitmaps(tokens, lengths)
    token_mask = np.zeros(len(tokens), bool)
    input_components = tile["component"].to_numpy()
    component_ids, labels = np.unique(input_components, return_inverse=True)

    def count_overlaps(row: int, candidates: np.ndarray) -> np.ndarray:
        row_tokens = tokens[offsets[row] : offsets[row + 1]]
        token_mask[row_tokens] = True
        is_shared = token_mask.take(
            tokens[arrays.concat_ranges(offsets[candidates], lengths[candidates])]
        )
        token_mask[row_tokens] = False
        return np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(lengths[candidates])[:-1], dtype=np.int32
        )

    for group_rows, group_candidates in _iter_candidate_groups(
        tile, tokens, offsets, settings
    ):
        for row in group_rows:
            candidates = group_candidates[
                (group_candidates < row) & (labels[group_candidates] != labels[row])
            ]
            hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int32
            )
            max_overlap = (lengths[row] + lengths[candidates] - hamming_distance) // 2
            candidates = candidates[
                max_overlap >= settings.overlap_needed(sizes[row], sizes[candidates])
            ]
            # One match is enough to merge a component, so verify one set per component before the rest.
            for to_verify in (
                (
                    candidates[np.unique(labels[candidates], return_index=True)[1]],
                    candidates,
                )
                if len(candidates)
                else ()
            ):
                to_verify = to_verify[labels[to_verify] != labels[row]]
                matches = to_verify[
                    count_overlaps(row, to_verify)
                    >= settings.overlap_needed(sizes[row], sizes[to_verify])
                ]
                labels[np.isin(labels, labels[matches], kind="table")] = labels[row]
    is_relabeled = component_ids[labels] != input_components
    return pa.table(
        {"a": input_components[is_relabeled], "b": component_ids[labels[is_relabeled]]}
    )


def _build_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each set in about two bits per shingle. Hamming distance is a lower bound on differing shingles."""
    bits = np.zeros((len(lengths), 64 * (len(tokens) // len(lengths) // 32 + 1)), bool)
    bits[np.repeat(np.arange(len(lengths)), lengths), tokens % bits.shape[1]] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _iter_candidate_groups(
    tile: pa.Table, tokens: np.ndarray, offsets: np.ndarray, settings: JoinSettings
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield each group's rows with the rows of it and earlier groups that pass the prefix and position filters."""
    group = tile["group"].to_numpy()
    side = tile["side"].to_numpy()
    first_rows = np.flatnonzero(
        arrays.run_start_mask(group) | arrays.run_start_mask(side)
    )
    counts = np.diff(first_rows, append=len(group))
    starts = offsets[first_rows]
    lengths = np.diff(offsets)[first_rows]
    side = side[first_rows]
    sizes, prefix_sizes = (
        tile[name].to_numpy()[first_rows] for name in ("n_shingles", "prefix_size")
    )

    # Index a shorter prefix: a group is only probed by sets at least as large, which require more overlap.
    index_prefix_sizes = np.maximum(
        lengths - settings.overlap_needed(sizes, sizes) + 1, 0
    )
    positions = arrays.concat_ranges(starts, index_prefix_sizes)
    order = np.argsort(tokens[positions])
    index_groups = np.repeat(np.arange(len(first_rows)), index_prefix_sizes)[order]
    index_suffix_lengths = (starts + lengths)[index_groups] - positions[order]
    posting_counts = np.bincount(tokens[positions], minlength=len(tokens))
    posting_offsets = arrays.sizes_to_offsets(posting_counts)

    for probe, first_row in enumerate(first_rows):
        prefix = tokens[starts[probe] : starts[probe] + prefix_sizes[probe]]
        entries = arrays.concat_ranges(posting_offsets[prefix], posting_counts[prefix])
        max_overlap = np.minimum(
            index_suffix_lengths[entries],
            np.repeat(lengths[probe] - np.arange(len(prefix)), posting_counts[prefix]),
        )
        hits = index_groups[entries]
        filtered_hits = hits[
            max_overlap >= settings.overlap_needed(sizes[probe], sizes)[hits]
        ]
        candidates = np.flatnonzero(np.bincount(filtered_hits)[: probe + 1])
        candidates = candidates[side[candidates] * side[probe] != 1]
        if len(candidates):
            yield range(first_row, first_row + counts[probe]), arrays.concat_ranges(
                first_rows[candidates], counts[candidates]
            )
