"""Main text extraction from web pages using per-host wrapper induction.

1. Parse each page once into a layout and text blocks.
2. Align each distinct layout with its host's most common layout to assign every node a slot.
3. Count the texts in each slot across all of the host's pages. Duplicate pages count once.
4. Build a wrapper per layout, holding each node's role and constant texts.
5. Join the wrappers to the pages and apply them.

Python UDFs process one page or layout at a time. Host-level work uses aggregations or size-aware salted joins, so a
whole host is never collected into a single task.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.llm.batches import map_arrow_batches
from termloom.llm.documents import text_or_empty
from termloom.llm.html_pages import parse_page
from termloom.llm.urls import extract_host
from termloom.llm.wrappers import (
    CONTENT,
    MIN_PAGES,
    TEMPLATE,
    SlotStats,
    assign_roles,
    load_layout,
    assign_slots,
)
from termloom.operators.joins import Lookup, merge_join
from termloom.scratch import materialize, stage_table

# Within a variable slot, a text is constant if it appears on at least this fraction of the slot's pages.
CONSTANT_TEXT_SHARE = 0.8

PARSED_SCHEMA = "layout string, blocks array<struct<node int, text string, link_chars int, in_article boolean>>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) per row, joining content blocks in page order with two newlines.

    Character references are decoded and whitespace within a block is collapsed to one space. Null html or a page with
    no content yields an empty string. A page whose URL is null or has no host is treated as its own host.
    """
    content = F.filter("blocks", lambda block: block["role"] == CONTENT)["text"]
    texts = classify_blocks(pages).select(
        "page_id", "url", F.array_join(content, "\n\n").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def classify_blocks(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, blocks), with each visible block as (role, text). See `wrappers.assign_roles`."""
    parsed = stage_table(_parse_pages(pages))
    layouts = parsed.groupBy("site", "layout_key", "layout").agg(
        F.count_distinct("version").alias("pages")
    )
    layouts = materialize(layouts)
    nodes = _align_layouts(layouts)
    wrappers = Lookup(
        _build_wrappers(layouts, nodes.table, _slot_statistics(parsed, nodes)),
        "layout_key",
    )

    def classify_block(block: Column) -> Column:
        node = F.col("wrapper")[block["node"]]
        is_constant = F.array_contains(node["constants"], F.xxhash64(block["text"]))
        role = F.when(is_constant, TEMPLATE).otherwise(node["role"])
        return F.struct(role.alias("role"), block["text"].alias("text"))

    page_counts = layouts.select("layout_key", F.col("pages").alias("count"))
    joined = wrappers.join(parsed, salt_by="page_id", key_counts=page_counts)
    return joined.select(
        "page_id", "url", F.transform("blocks", classify_block).alias("blocks")
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into layouts and blocks. `version` hashes the article text, or all text if there is no article."""

    def parse_batch(htmls: pa.Array) -> list:
        layouts, blocks = zip(*map(parse_page, htmls.to_pylist()))
        return [list(map(json.dumps, layouts)), blocks]

    parsed = pages.select(
        "page_id",
        "url",
        map_arrow_batches(text_or_empty("html"), PARSED_SCHEMA, parse_batch).alias(
            "page"
        ),
    )
    article = F.filter("blocks", lambda block: block["in_article"])
    content_hash = F.xxhash64(
        F.when(F.size(article) > 0, article).otherwise(F.col("blocks"))["text"]
    )
    parsed = parsed.select("page_id", "url", "page.*").withColumn(
        "version", content_hash
    )
    site = F.coalesce(
        F.nullif(extract_host(F.col("url")), F.lit("")), F.concat(F.lit("/"), "version")
    )
    layout_key = F.unhex(F.md5(F.concat_ws("/", "site", "layout")))
    return parsed.withColumn("site", site).withColumn("layout_key", layout_key)


def _align_layouts(layouts: DataFrame) -> Lookup:
    """Return a lookup of (layout_key, node, site, slot, slot_pages) for every node of every layout."""

    def align_batch(pairs: pa.Array) -> list:
        return [
            [
                list(assign_slots(*map(load_layout, pair.split("\n"))))
                for pair in pairs.to_pylist()
            ]
        ]

    reference_layouts = layouts.groupBy("site").agg(
        F.max(F.struct("pages", "layout"))["layout"].alias("model")
    )
    slots = map_arrow_batches(
        F.concat_ws("\n", "layout", "model"), "slots array<bigint>", align_batch
    )["slots"]
    aligned = (
        Lookup(reference_layouts, "site")
        .join(layouts, salt_by="layout_key")
        .withColumn("slots", slots)
    )
    nodes = materialize(
        aligned.select(
            "layout_key", "site", "pages", F.posexplode("slots").alias("node", "slot")
        )
    )
    slot_totals = Lookup(
        nodes.groupBy("site", "slot").agg(F.sum("pages").alias("slot_pages")),
        ["site", "slot"],
    )
    return Lookup(
        slot_totals.join(nodes.drop("pages"), salt_by="layout_key"),
        ["layout_key", "node"],
    )


def _slot_statistics(parsed: DataFrame, nodes: Lookup) -> DataFrame:
    """Aggregate text statistics per slot.

    Each constant appears on most of the slot's pages, so the `constants` list is about as small as one page's blocks.
    """
    blocks = parsed.select("layout_key", "version", F.inline("blocks"))
    blocks = blocks.withColumns(
        {"hash": F.xxhash64("text"), "chars": F.length("text")}
    ).drop("text", "in_article")
    text_stats = (
        nodes.join(blocks, salt_by="hash")
        .groupBy("site", "slot", "slot_pages", "hash")
        .agg(
            F.count_distinct("version").alias("pages"),
            F.max("chars").alias("chars"),
            F.max("link_chars").alias("links"),
        )
    )
    page_share = F.col("pages") / F.col("slot_pages")
    is_constant = (F.col("pages") >= MIN_PAGES) & (page_share >= CONSTANT_TEXT_SHARE)
    return text_stats.groupBy("site", "slot").agg(
        F.count_if(F.col("pages") == 1).alias("own_texts"),
        F.sum(F.when(~is_constant, page_share * F.col("chars"))).alias("chars"),
        F.sum(F.when(~is_constant, page_share * F.col("links"))).alias("link_chars"),
        F.collect_list(F.when(is_constant, F.col("hash"))).alias("constants"),
    )


def _build_wrappers(
    layouts: DataFrame, nodes: DataFrame, slot_stats: DataFrame
) -> DataFrame:
    """Return (layout_key, wrapper), where `wrapper` holds (role, constants) for each node in preorder."""

    def assign_roles_batch(payloads: pa.Array) -> list:
        pairs = (payload.split("\n") for payload in payloads.to_pylist())
        return [
            [
                assign_roles(
                    load_layout(layout_json),
                    [SlotStats(**slot) for slot in json.loads(stats_json)],
                )
                for layout_json, stats_json in pairs
            ]
        ]

    nodes_with_stats = (
        Lookup(slot_stats, ["site", "slot"]).join(nodes, "left", "layout_key").fillna(0)
    )
    stats = F.struct(
        F.col("slot_pages").alias("pages"), "own_texts", "chars", "link_chars"
    ).alias("stats")
    preorder_nodes = collect_in_order(F.struct(stats, "constants"), "node").alias(
        "nodes"
    )
    nodes_by_layout = nodes_with_stats.groupBy("layout_key").agg(preorder_nodes)
    payload = F.concat_ws("\n", "layout", F.to_json("nodes.stats"))
    roles = map_arrow_batches(
        payload,
        "roles array<struct<role string, is_known boolean>>",
        assign_roles_batch,
    )["roles"]

    def build_entry(assignment: Column, constants: Column) -> Column:
        return F.struct(
            assignment["role"].alias("role"),
            F.when(assignment["is_known"], constants).alias("constants"),
        )

    layouts_with_roles = merge_join(nodes_by_layout, layouts, "layout_key").withColumn(
        "roles", roles
    )
    return layouts_with_roles.select(
        "layout_key",
        F.zip_with("roles", "nodes.constants", build_entry).alias("wrapper"),
    )
