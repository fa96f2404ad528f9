"""Exact set similarity join using prefix filtering (Xiao et al., 2008).

Each set's shingles are ordered by ascending document frequency. Two sets can reach the threshold
only if enough shingles follow their first shared shingle in both lists. Passages shared by many
sets sort last, outside the prefix, so they generate no candidate pairs however frequent they are.

Sets are DataFrames with ``node`` and ``shingles`` columns. Nodes that already share a ``root`` are
never paired, so the cost of a large near-duplicate cluster is linear in its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import broadcast_if_small, join_aggregates
from threadmood.sources.folders import materialize


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``partner``) pairs whose full sets meet the Jaccard threshold.

    The two nodes of a pair may be swapped in the result.
    """
    pairs = materialize(salt_pairs(materialize(pairs, "pairs")), "pairs-in-parts")
    size_estimate = 3 * pairs.count()
    salted_keys = pairs.select("partner", "part").distinct()
    node_sets = sets.join(broadcast_if_small(pairs, size_estimate), "node")
    partner_sets = sets.toDF("partner", "other").join(
        broadcast_if_small(salted_keys, size_estimate), "partner"
    )
    joined = node_sets.join(partner_sets, ["partner", "part"])
    overlap = F.size(F.array_intersect("shingles", "other")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other")
    return joined.where((100 + percent) * overlap >= percent * total_size).select(
        "node", "partner"
    )


def salt_pairs(pairs: DataFrame) -> DataFrame:
    """Make the higher-degree node of each pair the ``partner``, and add the salt column ``part``.

    A set in n pairs gets sqrt(n) salt buckets. It is replicated once per bucket, and each bucket
    compares about sqrt(n) sets, so even a set paired with a third of the corpus causes no skew.
    """
    degrees = (
        pairs.select(F.explode(F.array("node", "partner")).alias("end"))
        .groupBy("end")
        .count()
    )
    for endpoint in ("node", "partner"):
        pairs = join_aggregates(
            pairs, degrees.toDF(endpoint, f"{endpoint}_uses"), endpoint
        )
    endpoints = [
        F.struct(F.col(f"{endpoint}_uses").alias("uses"), F.col(endpoint).alias("end"))
        for endpoint in ("node", "partner")
    ]
    low_degree = F.least(*endpoints)
    high_degree = F.greatest(*endpoints)
    salt = F.pmod(F.xxhash64(low_degree["end"]), F.floor(F.sqrt(high_degree["uses"])))
    return pairs.select(low_degree["end"], high_degree["end"], salt).toDF(
        "node", "partner", "part"
    )


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the shingles that could be a set's first match with a similar set of another root.

    Columns are shingle, node, size and reach (the maximum size of such a partner).
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", "root", size, F.explode("shingles").alias("shingle"))
    cross_root_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("root") < F.max("root")).alias("contested"),
        )
        .where("contested")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("holders", "shingle")), asc=False
    )
    ranked = (
        join_aggregates(postings, cross_root_shingles, "shingle")
        .groupBy("node", "size")
        .agg(by_frequency_desc["shingle"].alias("contested"))
        .where(100 * F.size("contested").cast("long") >= percent * F.col("size"))
    )
    # No pair can reach the threshold if fewer shingles than this follow its first shared shingle.
    min_suffix_length = (F.ceil(percent * F.col("size") / 100) - 1).cast("int")
    prefix = F.slice("contested", min_suffix_length + 1, F.size("contested"))
    max_overlap = (min_suffix_length + F.col("rank") + 1).cast("long")
    max_partner_size = F.floor((100 + percent) * max_overlap / percent) - F.col("size")
    entries = ranked.select(
        "node", "size", F.posexplode(prefix).alias("rank", "shingle")
    )
    return entries.select("shingle", "node", "size", max_partner_size.alias("reach"))


def find_best_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Pair each prefix entry with the same-shingle entry that has the most slack (reach - size)."""
    by_slack = F.struct(
        (F.col("reach") - F.col("size")).alias("room"), *_partner_columns()
    )
    best_partners = (
        entries.groupBy("shingle")
        .agg(F.max(by_slack).alias("best"))
        .select("shingle", "best.*")
    )
    candidates = join_aggregates(entries, best_partners, "shingle").where(
        _passes_size_filter()
    )
    return candidates.select("node", "partner").where("node <> partner").distinct()


def find_remaining_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return all candidate pairs of prefix entries with different roots.

    Entries are first pruned against per-component size bounds, then joined to component members.
    """
    # The smaller set of a pair must have a reach of at least its own size.
    smaller_entries = entries.where("reach >= size").select(
        "shingle", F.col("root").alias("partner_root"), *_partner_columns()
    )
    component_bounds = smaller_entries.groupBy("shingle", "partner_root").agg(
        F.min("partner_size").alias("partner_size"),
        F.max("partner_reach").alias("partner_reach"),
    )
    pruned = (
        join_aggregates(entries, component_bounds, "shingle")
        .where((F.col("root") != F.col("partner_root")) & _passes_size_filter())
        .drop("partner_size", "partner_reach")
    )
    is_ordered = F.struct("partner_size", "partner") < F.struct("size", "node")
    candidates = pruned.join(smaller_entries, ["shingle", "partner_root"]).where(
        _passes_size_filter() & is_ordered
    )
    return candidates.select("node", "partner").distinct()


def _partner_columns() -> list[Column]:
    aliases = {"node": "partner", "size": "partner_size", "reach": "partner_reach"}
    return [F.col(name).alias(new_name) for name, new_name in aliases.items()]


def _passes_size_filter() -> Column:
    return (F.col("partner_size") <= F.col("reach")) & (
        F.col("size") <= F.col("partner_reach")
    )
