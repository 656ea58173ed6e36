"""Cluster a corpus by the exact Jaccard similarity of its SpotSigs fingerprints.

Two sets can only be similar if they are in the same or adjacent length partitions (length
filtering) and share one of their rarest signatures (prefix filtering). Such sets share a bucket.
Each set is first compared with its bucket's centre, which connects a large cluster of
near-duplicates in linear time. After that, only sets in different components need to be compared.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.classes import assign_component_ids
from tallyfold.llm.spotsigs import (
    SIMILARITY_THRESHOLD,
    SpotSigs,
    length_partition,
    passes_length_filter,
    jaccard_similarity,
)
from tallyfold.operators.graph import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.sources.parquet import materialize

_BUCKET_KEY = ["partition", "signature"]


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``node`` and bucket, with the set's ``size`` and suffix length ``left``.

    Signatures are ordered rarest first, and ``left`` counts those from the current one onwards.
    At a similar pair's first shared signature, both sets must have enough left to reach the
    threshold, so later signatures, and those unique to one set, produce no posting.
    """
    sized = sets.withColumn("size", F.size("signatures"))
    exploded = sized.select("node", "size", F.explode("signatures").alias("signature"))
    shared_counts = exploded.groupBy("signature").count().filter("count > 1")
    suffix_window = Window.partitionBy("node").orderBy(F.desc("count"), "signature")
    ranked = lookup(exploded, shared_counts, ["signature"], "inner")
    ranked = ranked.withColumn("left", F.row_number().over(suffix_window))
    part_id = length_partition(F.col("size"), threshold)
    return ranked.filter(F.col("left") >= F.col("size") * threshold - 1e-9).select(
        F.explode(F.array(part_id, part_id - 1)).alias("partition"),
        "signature",
        "node",
        "size",
        "left",
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(source, target)`` pairs with a Jaccard similarity of at least ``threshold``."""
    pairs = pairs.toDF("source", "target").filter("source != target").distinct()
    for side in ("source", "target"):
        pairs = lookup(pairs, sets.toDF(side, f"{side}_set"), [side], "inner")
    is_similar = jaccard_similarity("source_set", "target_set", threshold) >= threshold
    return pairs.filter(is_similar).select("source", "target")


def _generate_candidate_pairs(
    postings: DataFrame, edges: DataFrame, threshold: float
) -> DataFrame:
    """Return unconnected pairs that share a bucket and pass the length and positional filters."""
    members = lookup(postings, connected_components(edges), ["node"])
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = members.groupBy(*_BUCKET_KEY, "component").count()
    largest = sizes.groupBy(_BUCKET_KEY).agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    non_largest = lookup(members, largest, _BUCKET_KEY).filter(
        "component != largest.component"
    )
    other = F.struct("node", "size", "left", "component").alias("other")
    pairs = lookup(
        members, non_largest.select(*_BUCKET_KEY, other), _BUCKET_KEY, "inner"
    )
    min_overlap = (F.col("size") + F.col("other.size")) * threshold / (1 + threshold)
    return pairs.filter(
        (F.col("component") != F.col("other.component"))
        & passes_length_filter(F.col("size"), F.col("other.size"), threshold)
        & (F.least("left", "other.left") >= min_overlap - 1e-9)
    ).select(F.least("node", "other.node"), F.greatest("node", "other.node"))


def cluster_by_spotsigs(
    documents: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    extractor: SpotSigs = SpotSigs(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` and ``component_id``, the lowest key in its connected component.

    Documents are connected if their fingerprints have a Jaccard similarity of at least
    ``threshold``. Null texts and texts with no words form a single cluster. Duplicate rows are
    preserved.
    """
    fingerprints = documents.select(
        F.col(key).alias("key"), extractor.of(text).alias("signatures")
    )
    digest = F.struct(
        F.xxhash64("signatures").alias("a"), F.hash("signatures").alias("b")
    )
    fingerprints = materialize(fingerprints.withColumn("node", digest))
    sets = materialize(fingerprints.select("node", "signatures").distinct())

    postings = materialize(_build_postings(sets, threshold))
    # The set with the most potential overlap with its bucket is the most likely cluster centre.
    centrality = F.struct(F.col("left") / F.col("size"), "node")
    centres = postings.groupBy(_BUCKET_KEY).agg(
        F.max(centrality)["node"].alias("centre")
    )
    centre_pairs = lookup(postings, centres, _BUCKET_KEY).select("node", "centre")
    edges = materialize(_verify_pairs(centre_pairs, sets, threshold))
    edges = edges.union(
        _verify_pairs(
            _generate_candidate_pairs(postings, edges, threshold), sets, threshold
        )
    )
    clusters = assign_component_ids(fingerprints.select("key", "node"), edges)
    return clusters.select(F.col("key").alias(key), "component_id")
