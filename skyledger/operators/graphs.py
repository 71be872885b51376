"""Graph algorithms implemented as iterative joins. Edges are DataFrames with `src` and `dst`.

Each iteration is materialized to shared storage, and the write doubles as the convergence check.
Each algorithm uses shortcuts that grow with every iteration, so long chains are not traversed one
edge at a time. All run until convergence and retain only their final result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import salted_left_join, union_all
from skyledger.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
    materialize_and_check_any,
)

# A single task can handle this many rows, so joining them on a root needs no salting.
FEW_ROWS = 100_000
HOPS_PER_PASS = 4
TRIMS = 2


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total `length` per connected pair, breaking ties by fewest `legs`.

    Edge lengths must be positive. Once all shortest paths of up to n legs are known, a longer one
    is a known path of exactly n legs followed by another known path, so only paths of exactly n
    legs are extended.
    """
    return materialize_result(edges.sparkSession, lambda: _shortest_paths(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's `root`, the smallest node. Roots are omitted.

    Each node is attached to its smallest neighbour and the resulting trees are contracted to single
    nodes, which at least halves the graph every two iterations.
    """
    return materialize_result(
        edges.sparkSession,
        lambda: _connected_components(
            *materialize_and_count(_canonicalize_edges(edges))
        ),
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its strongly connected component. Roots are omitted.

    Bidirectional edges are contracted first, and nodes lacking incoming or outgoing edges are
    trimmed. A remaining node is assigned to the node that ranks first among both its ancestors and
    its descendants. Edges whose endpoints differ in either label cannot lie on a cycle and are
    dropped.
    """
    return materialize_result(edges.sparkSession, lambda: _strong_components(edges))


def flatten_forest(forest: DataFrame, max_rows: int) -> DataFrame:
    """Map each `node` directly to its tree's root, for a forest of at most `max_rows` rows."""
    changed = max_rows > 0
    while changed:
        parents = forest.toDF("root", "above")
        for _ in range(HOPS_PER_PASS):
            forest = _lookup_join(
                forest.drop("above"), parents, "root", "node", max_rows
            )
            forest = forest.select(
                "node", F.coalesce("above", "root").alias("root"), "above"
            )
        forest, changed = materialize_and_check_any(forest, F.col("above").isNotNull())
        forest = forest.drop("above")
    return forest


def add_roots(nodes: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the `root` of the node in `node_col`, defaulting to the node itself if unmatched."""
    joined = nodes.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", F.coalesce("root", node_col))


def _shortest_paths(edges: DataFrame) -> DataFrame:
    edge_count, max_length = edges.agg(
        F.count("*"), F.zeroifnull(F.max("length"))
    ).first()
    # Encode cost as length * scale + legs: a scalar allows hash aggregation, a pair needs a sort.
    scale = 2 * edge_count + 1
    cost = F.col("cost")
    cost_type = "bigint" if scale**2 * max_length < 2**62 else "decimal(38,0)"
    legs = cost % scale

    paths = edges.withColumn("cost", F.col("length").cast(cost_type) * scale + 1)
    depth = 1
    while True:
        min_costs = (
            paths.where("src != dst")
            .groupBy("src", "dst")
            .agg(F.min(cost).alias("cost"))
        )
        best, can_extend = materialize_and_check_any(min_costs, legs == depth)
        if not can_extend:
            break
        stride = (depth + 1) // 2
        # The join fans out, so repartition across all cores even when the input is small.
        known = best.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "src"
        )
        suffixes = best.where(legs <= stride).toDF("dst", "onward", "more")
        extended = known.where(legs == depth).join(suffixes, "dst")
        paths = known.union(extended.select("src", "onward", cost + F.col("more")))
        depth += stride
    length = F.call_function("div", cost, F.lit(scale))
    return best.select(
        "src", "dst", length.alias("length"), legs.cast("int").alias("legs")
    )


def _connected_components(edges: DataFrame, max_rows: int) -> DataFrame:
    """Compute components from at most `max_rows` distinct edges, each with `src` > `dst`."""
    forests = [edges.toDF("node", "root").where(F.lit(False))]
    has_edges = max_rows > 0
    while has_edges:
        parents = edges.groupBy(F.col("src").alias("node")).agg(
            F.min("dst").alias("root")
        )
        forests.append(flatten_forest(materialize(parents), max_rows))
        edges, has_edges = materialize_and_check_any(
            _canonicalize_edges(_contract_edges(edges, forests[-1], max_rows))
        )
    return (
        flatten_forest(union_all(forests), max_rows)
        if len(forests) > 2
        else forests[-1]
    )


def _strong_components(edges: DataFrame) -> DataFrame:
    directions = F.bit_or(F.when(F.col("src") > F.col("dst"), 1).otherwise(2)).alias(
        "directions"
    )
    pairs, edge_count = materialize_and_count(edges.select("src", "dst"))
    bidirectional = (
        pairs.groupBy(*_ordered_endpoints()).agg(directions).where("directions = 3")
    )
    forests = [_connected_components(bidirectional.drop("directions"), edge_count)]
    contracted = (
        _contract_edges(pairs, forests[0], edge_count).where("src != dst").distinct()
    )
    remaining, has_remaining = materialize_and_check_any(contracted)
    while has_remaining:
        for _ in range(TRIMS):
            if has_remaining:
                remaining, has_remaining = materialize_and_check_any(
                    _trim_edges(remaining)
                )
        if not has_remaining:
            break
        is_resolved = F.col("sides.ancestor") == F.col("sides.descendant")
        labels, has_remaining = materialize_and_check_any(
            _propagate_min_labels(remaining), ~is_resolved
        )
        resolved = labels.where(is_resolved).select(
            "node", F.col("sides.ancestor").alias("root")
        )
        forests.append(resolved.where("node != root"))
        if not has_remaining:
            break
        unresolved = labels.where(~is_resolved)
        remaining, has_remaining = materialize_and_check_any(
            remaining.join(unresolved.toDF("src", "sides"), "src")
            .join(unresolved.toDF("dst", "sides"), ["dst", "sides"])
            .select("src", "dst")
        )
    return (
        flatten_forest(union_all(forests), edge_count)
        if len(forests) > 1
        else forests[0]
    )


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose `src` has an incoming edge and whose `dst` has an outgoing edge."""
    with_incoming = edges.select(F.col("dst").alias("src"))
    with_outgoing = edges.select(F.col("src").alias("dst"))
    return edges.join(with_incoming, "src", "left_semi").join(
        with_outgoing, "dst", "left_semi"
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` with a `sides` struct of its first-ranked ancestor and descendant.

    A node counts as its own ancestor and descendant. Nodes are ranked by hash so that the ID order
    along a chain cannot slow label propagation. A node receives labels from its neighbours, from
    the node it is labelled with, and from a `far` pointer whose distance doubles each iteration.
    """
    flows = union_all(
        edges.select(
            F.lit(is_forward).alias("down"),
            F.col(a).alias("source"),
            F.col(b).alias("node"),
        )
        for is_forward, a, b in ((True, "src", "dst"), (False, "dst", "src"))
    )
    node, source = F.col("node"), F.col("source")
    node_label, source_label = (
        F.struct(F.xxhash64(col).alias("rank"), col.alias("node"))
        for col in (node, source)
    )
    seeds = [
        flows.select(
            "down",
            node,
            F.least(node_label, source_label).alias("label"),
            source.alias("far"),
        ),
        flows.select("down", source.alias("node"), source_label.alias("label")),
    ]
    min_aggs = F.min("label").alias("label"), F.min("far").alias("far")
    labels = materialize(union_all(seeds).groupBy("down", "node").agg(*min_aggs))
    changed = True
    while changed:
        shortcuts = [
            labels.selectExpr("down", "label.node AS source", "node"),
            labels.selectExpr("down", "far AS source", "node", "true AS leaps"),
        ]
        messages = (
            union_all([flows, *shortcuts])
            .join(labels.withColumnRenamed("node", "source"), ["down", "source"])
            .withColumn("far", F.when(F.col("leaps"), F.col("far")))
        )
        merged, changed = materialize_and_check_any(
            union_all([messages, labels.drop("far").withColumn("old", F.col("label"))])
            .groupBy("down", "node")
            .agg(*min_aggs, F.min("old").alias("old")),
            F.col("label") != F.col("old"),
        )
        labels = merged.drop("old")
    is_forward = F.col("down")
    label_node = F.col("label.node")
    label_pair = F.struct(
        F.min(F.when(is_forward, label_node)).alias("ancestor"),
        F.min(F.when(~is_forward, label_node)).alias("descendant"),
    )
    return labels.groupBy("node").agg(label_pair.alias("sides"))


def _ordered_endpoints() -> tuple[Column, Column]:
    return F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that `src` > `dst`, and deduplicate."""
    return edges.where("src != dst").select(*_ordered_endpoints()).distinct()


def _contract_edges(edges: DataFrame, roots: DataFrame, max_rows: int) -> DataFrame:
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        edges = _lookup_join(
            edges, roots.toDF(endpoint, "root"), endpoint, opposite, max_rows
        )
        edges = edges.select(F.coalesce("root", endpoint).alias(endpoint), opposite)
    return edges


def _lookup_join(
    rows: DataFrame, table: DataFrame, key: str, salt_by: str, max_rows: int
) -> DataFrame:
    if max_rows <= FEW_ROWS:
        return rows.join(table, key, "left")
    return salted_left_join(rows, table, key, salt_by)
