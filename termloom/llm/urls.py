"""Extract the host and path from URLs and match them against hand-written rules."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the text between the first `://` and the next `/`, `?` or `#`, with ASCII letters lowercased.

    The result is empty if the URL is null or has no `://`.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the path without query or fragment, or an empty string if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return (rule, verdict) for the longest matching rule, or null if none matches. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule string, verdict string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = best_match.when(is_match, rule_struct)
    return best_match


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)
