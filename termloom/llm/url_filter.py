"""Filter URLs using a per-host tree of path templates learned from labelled pages.

The trees for all hosts are built together, one level per iteration, from counts per distinct path. Under each parent:

- Numbers and long hexadecimal ids are replaced up front by the wildcards `{n}` and `{id}`.
- If many segments are rare, they are treated as values of a path variable and become `{any}`.
- Branches whose bad-label rate is statistically indistinguishable from the pooled sibling rate merge into `{alike}`.

Merged branches pool their subtrees. Each leaf is a template, which is blocked if its smoothed bad-label rate is high.
Only aggregations and size-aware joins are used, so even a host with a third of all pages does not cause task skew.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    longest_matching_rule,
    extract_host,
    extract_path,
)
from termloom.operators.joins import Lookup
from termloom.scratch import materialize

COUNT_COLUMNS = ("pages", "labelled", "bad")
# URL keywords that suggest gambling, adult, pharmacy, advertising or spam sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class TreeSettings(NamedTuple):
    """Parameters for learning the path-template tree.

    Attributes:
        min_pages: A segment with fewer pages than this is rare.
        min_values: Number of rare siblings needed to infer a path variable.
        merge_z: Branches within this many standard errors of the pooled rate are merged.
        smoothing: Pseudo-count added to both the good and the bad labels of each template.
        min_purity: Smoothed bad-label rate at or above which a template is blocked.
        depth: Maximum tree depth. Deeper segments collapse into a single `{rest}` wildcard.
    """

    min_pages: int = 5
    min_values: int = 8
    merge_z: float = 1.0
    smoothing: float = 1.0
    min_purity: float = 0.8
    depth: int = 8


def weak_label(
    url: Column, rules: Sequence[Rule], words: Sequence[str] = SUSPECT_WORDS
) -> Column:
    """Return a noisy `is_bad` for unlabelled crawls: a rule blocks the URL, or one of `words` appears as a whole word."""
    is_blocked = longest_matching_rule(extract_host(url), extract_path(url), rules)[
        "verdict"
    ].eqNullSafe(BLOCK)
    suspect_pattern = (
        f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, words)) or '(?!)'})(?![a-z])"
    )
    return is_blocked | F.concat(extract_host(url), extract_path(url)).rlike(
        suspect_pattern
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, template, purity) for each input row.

    `is_bad` labels the rows of `pages` and is null for unlabelled rows. The verdict comes from the longest matching
    rule, falling back to the template. A template without labels has a purity of 0.5. URLs that are null or lack
    `://` have an empty host and path, and share one template. Duplicate rows are counted each time they occur.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        is_bad.alias("is_bad"),
    )
    parsed = parsed.withColumn("pattern", _with_wildcards(F.col("path")))
    templates = Lookup(learn_templates(parsed, settings), ["host", "pattern"])
    matched = templates.join(parsed, "left", "page_id").withColumn(
        "fit", longest_matching_rule(parsed.host, parsed.path, rules)
    )
    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return matched.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def learn_templates(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn (host, pattern, template, purity) for each distinct host and pattern in (host, pattern, is_bad) rows."""
    counts = [F.count("*"), F.count("is_bad"), F.count_if("is_bad")]
    paths = pages.groupBy("host", "pattern").agg(
        *(count.alias(name) for count, name in zip(counts, COUNT_COLUMNS))
    )
    segments = F.array_remove(F.split("pattern", "/"), "")
    paths = materialize(
        paths.withColumns({"segments": segments, "template": F.lit("")})
    )
    max_path_depth = paths.agg(F.max(F.size("segments"))).first()[0] or 0
    leaves = []
    for level in range(min(max_path_depth, settings.depth)):
        leaves.append(paths.where(F.size("segments") == level))
        paths = materialize(
            _extend_templates(paths.where(F.size("segments") > level), level, settings)
        )
    rest_suffix = F.when(F.size("segments") > settings.depth, "/{rest}").otherwise("")
    paths = paths.withColumn("template", F.concat("template", rest_suffix))
    for leaf_paths in leaves:
        paths = paths.unionByName(leaf_paths)

    purity = (F.sum("bad") + settings.smoothing) / (
        F.sum("labelled") + 2 * settings.smoothing
    )
    purities = Lookup(
        paths.groupBy("host", "template").agg(purity.alias("purity")),
        ["host", "template"],
    )
    return purities.join(paths, salt_by="pattern").select(
        "host", "pattern", "template", "purity"
    )


def _extend_templates(
    paths: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend each template in `paths` by one segment."""
    parent_key = ["host", "template"]
    with_segment = paths.withColumn("segment", F.col("segments")[level])
    branches = materialize(
        with_segment.groupBy(*parent_key, "segment").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )
    )
    is_rare = F.col("pages") < settings.min_pages
    has_labels = F.col("labelled") > 0
    sibling_stats = branches.groupBy(*parent_key).agg(
        (F.count_if(is_rare) >= settings.min_values).alias("has_variable"),
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("pooled"),
    )
    expected = F.col("labelled") * F.col("pooled")
    is_alike = F.abs(F.col("bad") - expected) <= settings.merge_z * F.sqrt(
        expected * (1 - F.col("pooled"))
    )
    wildcard = F.when(F.col("has_variable") & is_rare, "{any}").when(
        has_labels & is_alike, "{alike}"
    )
    branches = (
        Lookup(sibling_stats, parent_key)
        .join(branches, salt_by="segment")
        .withColumn("kind", wildcard)
    )

    merge_flags = branches.groupBy(*parent_key).agg(
        (F.count_if(F.col("kind") == "{alike}") > 1).alias("has_merger")
    )
    name = F.when((F.col("kind") == "{any}") | F.col("has_merger"), F.col("kind"))
    replacements = (
        Lookup(merge_flags, parent_key)
        .join(branches, salt_by="segment")
        .select(*parent_key, "segment", name.alias("name"))
    )
    joined = Lookup(replacements.dropna(), [*parent_key, "segment"]).join(
        with_segment, "left", "pattern"
    )
    template = F.concat("template", F.lit("/"), F.coalesce("name", "segment"))
    return joined.withColumn("template", template).select(*paths.columns)


def _with_wildcards(path: Column) -> Column:
    masked_path = F.regexp_replace(
        path, r"(?<![0-9A-Za-z-])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+(?![G-Zg-z])", "{id}"
    )
    return F.regexp_replace(masked_path, "[0-9]+", "{n}")
