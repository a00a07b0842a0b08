"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import Lookup
from termloom.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the bigint endpoints of the edges (a, b), ignoring self-loops.

    Each iteration permutes the node ids and relabels every node with the minimum id among itself and its neighbours.
    Dropping the resulting self-loops leaves a smaller graph. A constant fraction of the nodes is removed each time,
    so even a long chain takes O(log n) iterations, and no component is ever collected into a single task.
    """
    contractions: list[Lookup] = []
    while not (edges := _distinct_links(edges)).isEmpty():
        min_id = F.least(
            _permute_node_id("a", len(contractions)),
            _permute_node_id("b", len(contractions)),
        )
        candidate_labels = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_id.alias("offer")
        )
        contraction = Lookup(
            candidate_labels.groupBy("node").agg(F.min("offer").alias("component")),
            "node",
        )
        partly_relabelled = contraction.join(
            edges.toDF("node", "b"), salt_by="b"
        ).select("b", "component")
        edges = contraction.join(
            partly_relabelled.toDF("node", "a"), salt_by="a"
        ).select("a", F.col("component").alias("b"))
        contractions.append(contraction)

    labels = contractions[0].table if contractions else edges.toDF("node", "component")
    for step, contraction in enumerate(contractions[1:], 1):
        if not contraction.is_small:
            # A salted join reads its input twice, so materialize to avoid recomputing the upstream joins.
            labels = materialize(labels)
        relabelled = contraction.join(
            labels.toDF("member", "node"), "left", salt_by="member"
        )
        labels = relabelled.select(
            "member", F.coalesce("component", _permute_node_id("node", step))
        ).toDF("node", "component")
    return labels


def _distinct_links(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where(F.col("a") != F.col("b")).distinct())


def _permute_node_id(node_col: str, step: int) -> Column:
    """Permute node ids for the given step. xxhash64 is a bijection on a single bigint, so ids never collide."""
    return F.xxhash64(F.lit(step), node_col)
