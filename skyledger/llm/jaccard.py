"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

A single group can hold a third of the corpus, so no step enumerates all pairs within a group:

1. Compute PartEnum signatures and prune documents that share too few with the rest of the corpus
   to have a match. This eliminates most documents, even when they share boilerplate.
2. Deduplicate the remaining shingle sets into one node per distinct set.
3. Compare each node with the most central node in its signature buckets. This connects a cluster
   of near-duplicates with one comparison per member.
4. Prune nodes that share too few signatures with other components. Compare the rest across
   components, using prefix filtering on their rarest shingles to select candidate pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import (
    add_row_keys,
    run_staged_job,
    text_or_empty,
    add_arrow_columns,
)
from skyledger.llm.partenum import build_shingle_sets, compute_signatures
from skyledger.llm.ragged import RaggedArray, mix64
from skyledger.operators.graphs import connected_components, flatten_forest, add_roots
from skyledger.operators.merge import salted_left_join
from skyledger.sources.scratch import materialize, materialize_and_count

_SIGNED = "signed array<struct<needed: long, signatures: array<long>>>"


def find_similarity_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest id in its component).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Two documents are connected if the Jaccard
    similarity of their shingle sets is at least `percent`. Shingles are compared by 64-bit hash.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id
    are separate documents, and a component whose ids are all null has a null id.
    """
    groups = run_staged_job(
        docs.sparkSession, partial(_assign_groups, docs, shingle_words, percent)
    )
    return groups.select(
        "place.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the lowest-id row of each group from `find_similarity_groups`, with all its columns.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    groups = run_staged_job(
        docs.sparkSession, partial(_assign_groups, docs, shingle_words, percent)
    )
    duplicates = groups.where(F.col("place") != F.col("leader")).select(
        "place.id", "place.content"
    )
    distinct_docs = add_row_keys(docs).dropDuplicates(["id", "content"])
    return distinct_docs.join(
        duplicates.distinct(), ["id", "content"], "left_anti"
    ).select("doc.*")


def _assign_groups(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each row's sort key as `place` and its group's minimum sort key as `leader`."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity a percentage from 1 to 100"
        )
    rows = materialize(
        _prefilter_documents(docs.select("doc_id", "text"), shingle_words, percent)
    )
    is_candidate = F.col("digest").isNotNull()
    nodes, n_nodes = materialize_and_count(
        rows.where(is_candidate)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("place").alias("place"),
            F.first("shingles").alias("shingles"),
            F.first("signed").alias("signed"),
        )
    )
    roots = flatten_forest(*materialize_and_count(_link_to_centres(nodes, percent)))
    candidates, n_candidates = materialize_and_count(
        _find_cross_component_candidates(nodes, roots)
    )
    if n_candidates:
        merged_roots = connected_components(
            _find_cross_component_edges(candidates, percent)
        )
        roots = flatten_forest(roots.unionByName(merged_roots), n_nodes)

    members = add_roots(nodes.select("node", "digest", "place"), "node", roots)
    min_keys = members.groupBy("root").agg(F.min("place").alias("leader"))
    leaders = salted_left_join(members, min_keys, "root", "node").select(
        "digest", "leader"
    )
    doc_metadata = rows.select("node", "place", "n_shingles", "digest")
    grouped = salted_left_join(
        doc_metadata.where(is_candidate), leaders, "digest", "node"
    )
    singletons = doc_metadata.where(~is_candidate).withColumn("leader", F.col("place"))
    return grouped.unionByName(singletons).drop("node", "digest")


def _prefilter_documents(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return each row's shingle count, plus shingles, digest and signatures for candidates only."""
    signature_fn = partial(_compute_text_signatures, shingle_words, percent)
    unshared = (
        _explode_signatures(
            add_arrow_columns(docs, lambda: signature_fn, _SIGNED), "doc_id"
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("count"),
            *(F.min(c).alias(c) for c in ("doc_id", "side")),
        )
        .where("count = 1")
        .groupBy("doc_id")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"unshared{side}")
                for side in (0, 1)
            )
        )
    )
    # Counts are aggregated by id, so they cannot be used to prune rows with duplicate ids.
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1")
    with_counts = docs.join(
        unshared.join(duplicate_ids, "doc_id", "left_anti"), "doc_id", "left"
    )
    prefilter_fn = partial(_prefilter_texts, shingle_words, percent)
    return add_arrow_columns(
        add_row_keys(with_counts),
        lambda: prefilter_fn,
        f"n_shingles long, digest binary, shingles array<long>, {_SIGNED}",
        F.make_valid_utf8(text_or_empty("doc.text")),
        F.zeroifnull("doc.unshared0"),
        F.zeroifnull("doc.unshared1"),
    ).select(
        F.monotonically_increasing_id().alias("node"),
        F.struct("id", "content", "doc.doc_id").alias("place"),
        *("n_shingles", "digest", "shingles", "signed"),
    )


def _compute_text_signatures(
    shingle_words: int, percent: int, texts: pa.Array
) -> list[pa.Array]:
    return [
        compute_signatures(build_shingle_sets(texts, shingle_words), percent).to_arrow(
            np.ones(len(texts), bool)
        )
    ]


def _prefilter_texts(
    shingle_words: int, percent: int, texts: pa.Array, *unshared: pa.Array
) -> list:
    sets = build_shingle_sets(texts, shingle_words)
    signatures = compute_signatures(sets, percent)
    n_shared = (
        signatures.signatures.sizes
        - np.array(unshared)[signatures.sides, signatures.sets]
    )
    is_candidate = np.isin(
        np.arange(len(sets)), signatures.sets[n_shared >= signatures.needed]
    )
    checksums = np.column_stack([sets.sums(), sets.holding(mix64(sets.values)).sums()])
    digests = pa.array(map(bytes, checksums), pa.binary(), mask=~is_candidate)
    candidate_sets = RaggedArray.of_sizes(
        sets.values[is_candidate[sets.owners]].view(np.int64), sets.sizes * is_candidate
    )
    return [
        sets.sizes,
        digests,
        candidate_sets.to_lists(),
        signatures.to_arrow(is_candidate),
    ]


def _explode_signatures(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per `signature`, with its `side` and that side's required overlap `needed`."""
    sides = df.select(*passthrough_cols, F.posexplode("signed").alias("side", "entry"))
    signature = F.explode("entry.signatures").alias("signature")
    return sides.select(*passthrough_cols, "side", "entry.needed", signature)


def _link_to_centres(nodes: DataFrame, percent: int) -> DataFrame:
    """Build a forest that links each `node` to a similar, more central node as its `root`.

    Centrality is based on average bucket size. The original document in a near-duplicate cluster
    has no rare signatures, so it scores highest.
    """
    n_signatures = F.size(F.flatten("signed.signatures"))
    entries = _explode_signatures(
        nodes.withColumn("total", n_signatures), "node", "total"
    )
    buckets = materialize(entries.groupBy("signature").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")) / F.col("total")
    rank = F.struct(centrality.alias("fullness"), "node").alias("rank")
    ranked = materialize(
        entries.join(buckets, "signature").select("signature", "side", rank)
    )
    centres = materialize(
        ranked.groupBy("signature").agg(F.max("rank").alias("centre"))
    )
    pairs = (
        ranked.join(centres, "signature")
        .where("rank.node != centre.node")
        .groupBy(
            F.col("rank.node").alias("node"),
            "side",
            F.col("centre.node").alias("other"),
        )
        .count()
        .groupBy("node", "side")
        .agg(F.max_by("other", "count").alias("other"))
    )
    return (
        _similar(pairs, nodes, percent)
        .groupBy("node")
        .agg(F.min("other").alias("root"))
    )


def _find_cross_component_candidates(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes, with their `root`, that share enough signatures with other components."""
    entries = _explode_signatures(
        add_roots(nodes.select("node", "signed"), "node", roots), "node", "root"
    )
    candidates = (
        entries.join(
            _find_cross_component_features(entries, "signature"), "signature", "left"
        )
        .groupBy("node", "root", "side", "needed")
        .agg(F.count("frequency").alias("shared"))
        .where("shared >= needed")
        .select("node", "root")
    )
    return nodes.select("node", "shingles").join(candidates.distinct(), "node")


def _find_cross_component_features(rows: DataFrame, feature_col: str) -> DataFrame:
    spans_components = (F.min("root") < F.max("root")).alias("is_mixed")
    features = rows.groupBy(feature_col).agg(
        F.count("*").alias("frequency"), spans_components
    )
    return materialize(features.where("is_mixed").drop("is_mixed"))


def _find_cross_component_edges(candidates: DataFrame, percent: int) -> DataFrame:
    """Return all edges between different components, from root `src` to root `dst`.

    With shingles ordered rarest first, two sets can only overlap from their first shared shingle
    onwards. This gives each shingle a `reach`: the maximum size of a matching set for which it
    could be the rarest shared shingle.
    """
    size = F.col("size")
    with_sizes = candidates.withColumn("size", F.size("shingles").cast("bigint"))
    postings = with_sizes.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window).cast("bigint")
    prefixes = materialize(
        postings.join(_find_cross_component_features(postings, "shingle"), "shingle")
        .withColumn("reach", F.floor(max_overlap * (100 + percent) / percent) - size)
        .where(100 * F.col("reach") >= percent * size)
        .drop("frequency")
    )
    prefix_index = prefixes.where("reach >= size").select(
        "shingle",
        F.col("node").alias("other"),
        F.struct("root", "size", "reach").alias("kind"),
    )
    # Join distinct (root, size, reach) groups first to avoid enumerating same-component pairs.
    eligible = prefixes.join(
        materialize(prefix_index.drop("other").distinct()), "shingle"
    ).where(
        "root != kind.root AND kind.size <= least(size, reach) AND size <= kind.reach"
    )
    pairs = eligible.join(prefix_index, ["shingle", "kind"]).select(
        "node", "other", F.col("root").alias("src"), F.col("kind.root").alias("dst")
    )
    return _similar(pairs.distinct(), candidates, percent).select("src", "dst")


def _similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    sets = nodes.select("node", "shingles")
    joined = pairs.join(sets, "node").join(sets.toDF("other", "others"), "other")
    overlap = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    total_size = F.size("shingles").cast("bigint") + F.size("others")
    return joined.where((100 + percent) * overlap >= percent * total_size)
