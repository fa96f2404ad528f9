"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each shingle set has two small collections of *half keys*, left and right. Each (left, right) pair
is the key for one hash table, so 2 x 20 half keys of three minhashes give 400 tables of six at the
cost of 120 minhashes instead of 2,400. The probability that two sets share no bucket is then
1 in 29,000 at Jaccard similarity 0.75, and 1 in 850,000 at 0.8.

1. Deduplicate rows with identical shingle sets into one *node*.
2. Build bucket keys only from half keys shared with another node.
3. Compare each node with the most frequent leader (smallest node) of its buckets, rather than with
   every member.
4. Run the exact search in ``overlaps`` on buckets that still span multiple components. This finds
   the edges missed in step 3 without capping bucket sizes or generating all pairs in a bucket.

Every edge is verified against the full shingle sets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm import overlaps
from threadmood.llm.columns import (
    broadcast_if_small,
    join_aggregates,
    row_key,
    temp_column_name,
)
from threadmood.llm.components import connected_components, with_roots
from threadmood.llm.shingles import shingle_set, sketch
from threadmood.runtime import ensure_min_parallelism
from threadmood.sources.folders import materialize

_SET = ["set_high", "set_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH settings. Lower thresholds need more half keys."""

    shingle_words: int = 5
    jaccard_percent: int = 75
    halves_per_side: int = 20
    minhashes_per_half: int = 3

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.jaccard_percent > 100:
            raise ValueError(
                "All settings must be positive, and the threshold at most 100."
            )

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        side_miss_probability = (
            1 - jaccard**self.minhashes_per_half
        ) ** self.halves_per_side
        return 1 - (1 - side_miss_probability) ** 2


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning doc_id, n_shingles, component_id and kept per input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``kept`` is true for rows with that id. Null texts and texts without words match nothing.
    Duplicate rows get identical results, and rows that share an id are matched independently by
    text. A row with a null id is matched normally, but is kept only if every id in its group is
    null. Empty input produces an empty result.
    """
    return _assign_duplicate_groups(documents, config).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, with the group's smallest id. All columns are preserved."""
    min_id_rows = _assign_duplicate_groups(documents, config).where("kept")
    singleton_key = F.when(F.col("root").isNull(), F.col("key"))
    key_col = temp_column_name()
    canonical_keys = (
        min_id_rows.groupBy("root", singleton_key)
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    keyed_docs = documents.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return keyed_docs.join(canonical_keys, key_col, "semi").drop(key_col)


def _assign_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    texts = ensure_min_parallelism(documents.select(row_key().alias("key"), "text"))
    sketch_params = (
        config.shingle_words,
        2 * config.halves_per_side,
        config.minhashes_per_half,
    )
    sketches = texts.select(
        "key", sketch(F.col("text"), *sketch_params).alias("sketch")
    )
    sketches = materialize(sketches.select("key", "sketch.*"), "sketches")
    nodes = (
        sketches.where("n_shingles > 0")
        .groupBy(*_SET)
        .agg(
            F.min("key.doc_id").alias("first_id"),
            F.min("key").alias("key"),
            F.first("halves").alias("halves"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    node_roots = with_roots(
        nodes.select("node", "first_id", *_SET),
        _find_similar_components(texts, nodes, config),
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled_docs = sketches.join(
        join_aggregates(node_roots, component_ids, "root"), _SET, "left"
    )
    doc_id = F.col("key.doc_id")
    labeled_docs = labeled_docs.withColumn(
        "component_id", F.coalesce("component_id", doc_id)
    )
    return labeled_docs.withColumn("kept", doc_id.eqNullSafe(F.col("component_id")))


def _find_similar_components(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the node similarity graph."""
    threshold_percent = config.jaccard_percent
    candidates = materialize(
        _find_shared_half_keys(nodes, config.halves_per_side), "suspects"
    )
    candidate_keys = nodes.select("node", "key").join(candidates, "node", "semi")
    shingle_sets = texts.join(
        broadcast_if_small(candidate_keys, candidates.count()), "key"
    ).dropDuplicates(["node"])
    shingles = shingle_set(F.col("text"), config.shingle_words).alias("shingles")
    shingle_sets = materialize(shingle_sets.select("node", shingles), "shingle-sets")

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = materialize(
            overlaps.confirm(pairs, shingle_sets, threshold_percent), "links"
        )
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    components = connected_components(
        overlaps.confirm(
            _pair_with_bucket_leaders(candidates), shingle_sets, threshold_percent
        )
    )
    unresolved_nodes = materialize(
        _find_cross_component_nodes(with_roots(candidates, components)), "unsettled"
    )
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(unresolved_nodes, unresolved_nodes.count()), "node"
    )
    prefix_index = materialize(
        overlaps.prefixes(unresolved_sets, threshold_percent), "prefixes"
    )
    if prefix_index.isEmpty():
        return components
    components = merge_components(
        components, overlaps.find_best_candidate_pairs(prefix_index)
    )
    return merge_components(
        components,
        overlaps.find_remaining_candidate_pairs(with_roots(prefix_index, components)),
    )


def _find_shared_half_keys(nodes: DataFrame, halves_per_side: int) -> DataFrame:
    """Return nodes that can collide in a bucket, with their shared ``left`` and ``right`` keys."""
    half_keys = nodes.select("node", F.posexplode("halves").alias("index", "half"))
    shared_keys = half_keys.groupBy("half").count().where("count > 1").select("half")
    is_left = F.col("index") < halves_per_side
    return (
        join_aggregates(half_keys, shared_keys, "half")
        .groupBy("node")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
        )
        .where((F.size("left") > 0) & (F.size("right") > 0))
    )


def _assign_lsh_buckets(candidates: DataFrame) -> DataFrame:
    """Return one row per node and hash table.

    Each half key's hash includes its index, so the bucket key also identifies the table.
    """
    keys = candidates.withColumn("left", F.explode("left")).withColumn(
        "right", F.explode("right")
    )
    return keys.withColumn("bucket", F.xxhash64("left", "right")).drop("left", "right")


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket leader (smallest node), excluding itself."""
    members = _assign_lsh_buckets(candidates)
    leaders = members.groupBy("bucket").agg(
        F.min("node").alias("partner"), F.count("*").alias("n")
    )
    return (
        join_aggregates(members, leaders.where("n > 1").drop("n"), "bucket")
        .where("node <> partner")
        .groupBy("node")
        .agg(F.mode("partner", deterministic=True).alias("partner"))
    )


def _find_cross_component_nodes(candidates: DataFrame) -> DataFrame:
    """Return (node, root) for nodes that share a bucket with a node in another component."""
    members = _assign_lsh_buckets(candidates)
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    unresolved_nodes = join_aggregates(members, bucket_flags.where("divided"), "bucket")
    return unresolved_nodes.select("node", "root").distinct()
