"""Connected components of similar items, built from hash buckets without comparing all pairs.

Items are identified by a numeric `node` ID. Candidate pairs and edges are (a, b) rows, and bucket
members are (bucket, node) rows. Only DataFrame operations are used. Buckets and neighbourhoods are
partially aggregated before any shuffle, and joins read materialized tables, so adaptive query
execution can split skewed keys.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.llm.workspace import Workspace, broadcast_if_small

# Buckets are salted into parts of about this many members to spread comparisons across tasks.
MEMBERS_PER_PART = 512
# A node is compared with a sample of about this size before the rest of a larger component.
TRIAL_PARTNERS = 32

Verifier = Callable[[DataFrame], DataFrame]


def connected_components(workspace: Workspace, pairs: DataFrame) -> DataFrame:
    """Return (node, component) for each non-root node, where `component` is the root (minimum) ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even for long chains.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    ordered = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = workspace.table(ordered.filter(high != low))
    while True:
        nodes = workspace.table(_summarise_nodes(edges))
        parents = nodes.filter(F.col("parent").isNotNull()).select("node", "parent")
        if nodes.filter(~F.col("is_settled")).isEmpty():
            return parents.withColumnRenamed("parent", "component")
        with_parents = edges.join(parents, low == F.col("node"), "left")
        edges = workspace.table(
            with_parents.select(high, F.coalesce("parent", low).alias("low"))
        )
        min_neighbours = workspace.table(
            edges.groupBy(high).agg(F.min(low).alias("lowest"))
        )
        new_high = F.when(low == lowest, high).otherwise(low)
        rewired = edges.join(min_neighbours, "high").select(
            new_high.alias("high"), lowest.alias("low")
        )
        edges = workspace.table(rewired.distinct())


def find_bucket_components(
    workspace: Workspace,
    members: DataFrame,
    verify: Verifier,
    generate_candidates: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the same `connected_components` as verifying every pair within each bucket would.

    Each member is first verified against only its bucket's leader, which merges groups of near
    duplicates in linear time. After that, only cross-component pairs can change the result.
    `generate_candidates` receives (bucket, node, component, size) rows for the buckets that contain
    such pairs and returns the pairs to verify.
    """
    leaders = workspace.table(
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_leaders = members.join(broadcast_if_small(leaders), "bucket")
    non_leaders = workspace.table(with_leaders.filter(F.col("node") != F.col("leader")))
    pairs = non_leaders.select(
        F.col("node").alias("a"), F.col("leader").alias("b")
    ).distinct()
    components = connected_components(workspace, verify(workspace.table(pairs)))

    remaining = non_leaders.filter(F.col("size") > 2).select("bucket", "node")
    labelled = workspace.table(with_components(remaining, components))
    mixed_buckets = workspace.table(
        labelled.groupBy("bucket")
        .agg(
            F.when(F.min("component") != F.max("component"), F.count("*")).alias("size")
        )
        .dropna()
    )
    if mixed_buckets.isEmpty():
        return components
    unresolved = workspace.table(labelled.join(mixed_buckets, "bucket"))
    edges = workspace.table(
        verify(workspace.table(generate_candidates(unresolved).distinct()))
    )
    if edges.isEmpty():
        return components
    return connected_components(workspace, edges.union(components.toDF("a", "b")))


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node's own ID."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def find_cross_component_pairs(
    workspace: Workspace,
    members: DataFrame,
    verify: Verifier,
    pair_filter: Column,
    probe_filter: Column | None = None,
) -> DataFrame:
    """Return enough candidate pairs to merge all components that share an edge within a bucket.

    Every edge must satisfy `pair_filter` in at least one direction. The filter refers to the two
    members' columns as `x.NAME` and `y.NAME`, where x is a member that satisfies `probe_filter`.

    Members of a bucket's largest component (`inside`) are never compared with each other. Any other
    node that matches one of a sample of them joins that component and skips the rest.
    """
    inside = F.col("inside")
    outside = F.col("outside")
    member_hash = F.xxhash64("node", "bucket")
    in_largest = F.col("component") == F.col("largest")
    probe_filter = F.lit(True) if probe_filter is None else probe_filter

    def salted_join(
        left: DataFrame, left_salt: Column, right: DataFrame, right_salt: Column
    ) -> DataFrame:
        return (
            left.filter(probe_filter)
            .withColumn("part", left_salt)
            .alias("x")
            .join(right.withColumn("part", right_salt).alias("y"), ["bucket", "part"])
            .filter((F.col("x.component") != F.col("y.component")) & pair_filter)
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        )

    buckets = workspace.table(_find_multi_component_buckets(members))
    edge_dfs = []
    if not buckets.filter(inside > TRIAL_PARTNERS).isEmpty():
        large_buckets = members.join(buckets.filter(inside > TRIAL_PARTNERS), "bucket")
        salt = F.pmod(member_hash, F.ceil(inside / TRIAL_PARTNERS))
        sampled_pairs = salted_join(
            large_buckets.filter(~in_largest),
            salt,
            large_buckets.filter(in_largest),
            salt,
        )
        edge_dfs.append(
            edges := workspace.table(verify(workspace.table(sampled_pairs.distinct())))
        )
        members = workspace.table(_reassign_components(members, edges))
        buckets = workspace.table(_find_multi_component_buckets(members))

    # The largest component uses negative salts; all other members use non-negative ones.
    inside_parts, outside_parts = (
        F.ceil(size / MEMBERS_PER_PART) for size in (inside, outside)
    )
    member_salt = F.when(in_largest, -1 - F.pmod(member_hash, inside_parts)).otherwise(
        F.pmod(member_hash, outside_parts)
    )
    probe_salts = F.sequence(
        F.when(in_largest, 0).otherwise(-inside_parts), outside_parts - 1
    )
    joined = members.join(buckets, "bucket")
    pairs = reduce(
        DataFrame.union,
        edge_dfs,
        salted_join(joined, F.explode(probe_salts), joined, member_salt),
    )
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def get_distinct_nodes(workspace: Workspace, pairs: DataFrame) -> DataFrame:
    """Return the distinct `node` IDs in `pairs`."""
    return workspace.table(
        pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-component bucket's `largest` component and member counts in and outside it."""
    return (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", "count").alias("largest"),
            F.max("count").alias("inside"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        .filter(F.col("outside") > 0)
    )


def _reassign_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `members` with each node `a` in `edges` moved to the component of a neighbour `b`."""
    neighbours = members.select(F.col("node").alias("b"), "component").distinct()
    updates = (
        edges.join(neighbours, "b")
        .groupBy("a")
        .agg(F.min("component"))
        .toDF("node", "moved")
    )
    joined = members.join(updates, "node", "left")
    return joined.withColumn("component", F.coalesce("moved", "component")).drop(
        "moved"
    )


def _summarise_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour and whether it is purely a star centre or leaf."""
    as_high = edges.select(F.col("high").alias("node"), "low")
    as_low = edges.select(
        F.col("low").alias("node"), F.lit(None).cast("long").alias("low")
    )
    has_converged = (F.count("low") == 0) | (F.count("*") == 1)
    aggregations = [F.min("low").alias("parent"), has_converged.alias("is_settled")]
    return as_high.union(as_low).groupBy("node").agg(*aggregations)
