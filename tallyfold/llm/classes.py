"""Cluster documents by their linked fingerprints and keep one representative per cluster.

``members`` has one row per document, with its ``key`` and its fingerprint as ``node``. ``edges``
connects nodes rather than documents, so any number of exact duplicates adds only one node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import unique_column_name
from tallyfold.operators.graph import connected_components
from tallyfold.operators.joins import lookup
from tallyfold.operators.ordering import top_n_per_group
from tallyfold.sources.parquet import materialize


def _compute_node_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum key (``lowest``) and its connected ``component``."""
    nodes = members.groupBy("node").agg(F.min("key").alias("lowest"))
    nodes = lookup(nodes, connected_components(edges), ["node"])
    return nodes.withColumn("component", F.coalesce("component", "node"))


def assign_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum key in each member's connected component."""
    nodes = _compute_node_components(members, edges)
    component_ids = nodes.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    node_labels = lookup(nodes, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return lookup(members, node_labels, ["node"])


def keep_representatives(
    documents: DataFrame,
    members: DataFrame,
    edges: DataFrame,
    node: Column,
    key: str,
    text: str,
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row with the minimum key per cluster.

    Rows with a duplicate key may belong to different clusters, so ``node`` is recomputed for those
    rows only to disambiguate them. Ties are broken by the lowest node, then the lowest text.
    """
    keyed_nodes = _compute_node_components(members, edges).filter(
        F.col("lowest").isNotNull()
    )
    component_mins = keyed_nodes.groupBy("component").agg(
        F.min(F.struct("lowest", "node")).alias("first")
    )
    node_col = unique_column_name(documents, "_node")
    rank_col = unique_column_name(documents, "_copy")
    # Materialize so that Spark has size statistics before deciding whether to shuffle the texts.
    representatives = materialize(component_mins.select("first.*")).toDF(key, node_col)
    candidates = lookup(documents, representatives.select(key), [key], "left_semi")
    duplicate_keys = (
        members.groupBy("key")
        .count()
        .filter("count > 1")
        .select(F.col("key").alias(key))
    )
    if duplicate_keys.isEmpty():
        return candidates

    ambiguous = lookup(candidates, duplicate_keys, [key], "left_semi").withColumn(
        node_col, node
    )
    matched = lookup(ambiguous, representatives, [key, node_col], "left_semi")
    deduplicated = top_n_per_group(matched, [key, node_col], [text], 1, rank_col).drop(
        node_col, rank_col
    )
    return lookup(candidates, duplicate_keys, [key], "left_anti").union(deduplicated)
