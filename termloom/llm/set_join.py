"""An exact set-similarity join distributed over many small R-trees.

A corpus doesn't fit in one tree, and in high dimensions bounding boxes can't separate unrelated sets. The sets are
therefore partitioned into pages of bounded size, with related sets (a family) co-located and one tree per page. Each
page is probed by its own sets and by the pages that share a prefix element with it. This is prefix filtering: with
elements in a global order, rarest first, two similar sets must share one of their first few elements (Bayardo, Ma and
Srikant, 2007). Every candidate pair is thus compared exactly once.

Tasks emit one row per linked set rather than one per pair. A family of near duplicates is spread over one task per
pair of its pages. Counting its links exactly is quadratic in the number of distinct members. When only the clusters
are needed, adjacent pages are joined first, and the sets connected by that pass are not compared again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.count_tree import find_similar_pairs
from termloom.operators.components import connected_components
from termloom.operators.joins import Lookup, merge_join, repartition_for_compute
from termloom.scratch import materialize

PAGE_SETS = 2048
# A set uses at least this many of a page's `PAGE_SETS * SET_ELEMENTS` slots, so a page holds fewer sets if they are large.
SET_ELEMENTS = 512


def min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of elements that a set of this size shares with any similar set."""
    return F.floor((percent * size + 99) / 100)


def cluster_similar_sets(
    sets: DataFrame, percent: int, page_sets: int = PAGE_SETS, count_links: bool = True
) -> DataFrame:
    """Return (node, cluster, linked_rows) for each set that is similar to another.

    `sets` is a materialized table of (node, size, core, rows). `core` lists the elements shared with other sets, rarest
    first. `rows` is the number of documents the set represents, and `linked_rows` is its sum over the set's neighbours.
    Without `count_links`, `linked_rows` is only guaranteed to be positive. Connected sets have the same `cluster`.

    Element, family and cluster keys can be heavily skewed, so the joins with their aggregates are salted.
    """
    page_places = page_sets * SET_ELEMENTS
    shared_prefixes = _shared_prefixes(sets, percent)
    members = materialize(
        shared_prefixes.groupBy("node", "places").agg(F.min("relative").alias("family"))
    )
    assignments = _assign_pages(
        members.withColumn("is_cluster", F.lit(False)), page_places
    )

    def join_pages(pages: DataFrame, meetings: DataFrame) -> DataFrame:
        return _join_tiles(
            sets, merge_join(pages, _seats(meetings, page_places), "page"), percent
        )

    if count_links or assignments.where(F.col("page.part") > 1).isEmpty():
        return _merge_tile_components(
            join_pages(assignments, _candidate_page_pairs(shared_prefixes, assignments))
        )
    adjacent_links = join_pages(
        assignments, _adjacent_page_pairs(assignments.where(F.col("page.parts") > 1))
    )
    assignments = _assign_pages(
        _isolate_large_clusters(
            members, _merge_tile_components(adjacent_links), page_places
        ),
        page_places,
    )
    return _merge_tile_components(
        adjacent_links.union(
            join_pages(assignments, _candidate_page_pairs(shared_prefixes, assignments))
        )
    )


def _shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return (element, node, places, relative) for shared prefix elements; `relative` is the element's minimum node."""
    prefix = F.slice(
        "core",
        1,
        (F.size("core") - min_overlap(F.col("size"), percent) + 1).cast("int"),
    )
    slots = F.greatest(F.size("core"), F.lit(SET_ELEMENTS)).alias("places")
    prefixes = sets.select("node", slots, F.explode(prefix).alias("element"))
    element_stats = prefixes.groupBy("element").agg(
        F.min("node").alias("relative"), F.count("*").alias("holders")
    )
    return materialize(
        Lookup(element_stats.where("holders > 1").drop("holders"), "element").join(
            prefixes, salt_by="node"
        )
    )


def _assign_pages(members: DataFrame, page_places: int) -> DataFrame:
    """Hash-partition each family into as many pages as it needs and return (node, page)."""
    family_key = ["family", "is_cluster"]
    family_sizes = Lookup(
        members.groupBy(*family_key).agg(F.sum("places").alias("total")), family_key
    )
    num_pages = F.ceil(F.col("total") / page_places)
    part = F.pmod(F.xxhash64("node"), num_pages).alias("part")
    slots_per_page = F.ceil(F.col("total") / num_pages).alias("places")
    page = F.struct(
        slots_per_page, "family", "is_cluster", part, num_pages.alias("parts")
    )
    return materialize(
        family_sizes.join(members, salt_by="node").select("node", page.alias("page"))
    )


def _isolate_large_clusters(
    members: DataFrame, node_clusters: DataFrame, page_places: int
) -> DataFrame:
    """Return `members` with each cluster that fills at least one page reassigned to its own family."""
    clustered = materialize(merge_join(members, node_clusters, "node", "left"))
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("node").alias("head"), F.sum("places").alias("total")
    )
    with_stats = Lookup(
        cluster_stats.where(F.col("total") >= page_places), "cluster"
    ).join(clustered, "left", salt_by="node")
    regrouped = with_stats.withColumns(
        {
            "family": F.coalesce("head", "family"),
            "is_cluster": F.col("head").isNotNull(),
        }
    )
    return materialize(regrouped.select("node", "places", "family", "is_cluster"))


def _candidate_page_pairs(
    shared_prefixes: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return (host, page) for pages that share a prefix element and are not in the same cluster.

    The larger page is the build side (`host`) and the smaller is the probe side (`page`).
    """

    def explode_cluster_pages(page: Column) -> Column:
        parts = F.transform(
            F.sequence(F.lit(0), page["parts"] - 1),
            lambda part: page.withField("part", part),
        )
        return F.explode(F.when(page["is_cluster"], parts).otherwise(F.array(page)))

    # In the self-join, a cluster's first page represents all of its pages.
    page, host = F.col("page"), F.col("host")
    representative = F.when(
        page["is_cluster"], page.withField("part", F.lit(0).cast("long"))
    ).otherwise(page)
    element_pages = materialize(
        merge_join(shared_prefixes, assignments, "node")
        .select("element", representative.alias("page"))
        .distinct()
    )
    pairs = merge_join(
        element_pages, element_pages.toDF("element", "host"), "element"
    ).select("host", "page")
    pairs = pairs.where(
        (page < host) | ((page == host) & ~page["is_cluster"])
    ).distinct()
    return pairs.withColumn("host", explode_cluster_pages(host)).withColumn(
        "page", explode_cluster_pages(page)
    )


def _adjacent_page_pairs(assignments: DataFrame) -> DataFrame:
    """Return (host, page), pairing every page with itself and with the previous page in its family."""
    previous_page = F.col("host").withField("part", F.col("host.part") - 1)
    build_pages = assignments.select(F.col("page").alias("host")).distinct()
    return build_pages.withColumn(
        "page", F.explode(F.array("host", previous_page))
    ).where(F.col("page.part") >= 0)


def _seats(meetings: DataFrame, page_places: int) -> DataFrame:
    """Batch the page pairs in `meetings` into tiles and return (host, sitting, page, is_host).

    A tile, keyed by (host, sitting), holds the build page and about one page's worth of probe sets.
    """
    is_build_page = F.col("page") == F.col("host")
    probe_slots = F.when(is_build_page, 0).otherwise(F.col("page.places"))
    preceding_slots = (
        F.sum(probe_slots).over(Window.partitionBy("host").orderBy(F.desc("page")))
        - probe_slots
    )
    batched_pairs = meetings.withColumn(
        "sitting", F.floor(preceding_slots / page_places)
    )
    tile_pages = batched_pairs.select(
        "host", "sitting", F.explode(F.array("page", "host")).alias("page")
    ).distinct()
    return materialize(tile_pages.withColumn("is_host", is_build_page))


def _join_tiles(
    sets: DataFrame, tile_assignments: DataFrame, percent: int
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile.sort_by([("is_host", "descending")]), percent)

    tiles = merge_join(
        sets.select("node", "size", "core", "rows"),
        tile_assignments.drop("page"),
        "node",
    )
    tiles = repartition_for_compute(tiles, "host", "sitting").groupBy("host", "sitting")
    return materialize(
        tiles.applyInArrow(join_tile, "node bigint, root bigint, linked_rows bigint")
    )


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Join the probe sets to the build sets, and self-join the build sets in their page's first tile.

    `root` identifies a connected component within the tile.
    """
    nodes, sizes, row_counts = (
        tile[name].to_numpy() for name in ("node", "size", "rows")
    )
    num_build_sets = int(tile["is_host"].to_numpy().sum())
    first_probe = num_build_sets if tile["sitting"][0].as_py() else 0
    roots = np.arange(len(nodes))
    linked_rows = np.zeros(len(nodes), np.int64)
    for a, b in find_similar_pairs(
        tile["core"].combine_chunks(), sizes, num_build_sets, first_probe, percent
    ):
        np.add.at(linked_rows, a, row_counts[b])
        np.add.at(linked_rows, b, row_counts[a])
        roots = _union_roots(roots, a, b)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "linked_rows": linked_rows}
    ).filter(linked_rows > 0)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_tile_components(tile_components: DataFrame) -> DataFrame:
    """Merge components from different tiles that share a set. Most clusters lie within one tile."""
    nodes = materialize(
        tile_components.groupBy("node").agg(
            F.min("root").alias("a"), F.sum("linked_rows").alias("linked_rows")
        )
    )
    root_edges = merge_join(
        nodes, tile_components.select("node", F.col("root").alias("b")), "node"
    )
    component_lookup = Lookup(
        connected_components(root_edges).toDF("a", "component"), "a"
    )
    cluster = F.struct(
        "component", F.when(F.col("component").isNull(), F.col("a")).alias("node")
    )
    return component_lookup.join(nodes, "left", salt_by="node").select(
        "node", cluster.alias("cluster"), "linked_rows"
    )
