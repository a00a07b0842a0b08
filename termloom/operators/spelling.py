"""Fuzzy term matching by edit distance, using equi-joins on deletion variants (symmetric delete).

Two strings within k edits become equal when at most k code points are deleted from each (Bocek, Hunt and
Stiller, 2007), so two terms are compared only if they share a deletion variant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.components import connected_components
from termloom.operators.joins import Lookup, merge_join, repartition_for_compute
from termloom.scratch import materialize

MAX_DISTANCE = 2
KEY_LENGTH = 32
LONG_WORD_THRESHOLD = 4 * KEY_LENGTH


def suggest_terms(requested_terms: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Return (typed_term, suggestion, distance, requests) for each requested term that isn't known.

    `requested_terms` is (term, requests) and `known_terms` is (term, postings). The suggestion is the nearest
    known term within two edits. Ties are broken by highest posting count, then lexicographically.
    """
    known_terms = materialize(repartition_for_compute(known_terms, "term"))
    unknown_terms = merge_join(
        requested_terms.where(F.col("term") != ""), known_terms, "term", "left_anti"
    )
    unknown_terms = materialize(unknown_terms.withColumnRenamed("term", "typed_term"))
    typed_variants = Lookup(
        _generate_deletion_variants(unknown_terms, "typed_term")
        .select("remainder", "typed_term")
        .distinct(),
        "remainder",
    )

    # If an edit script turns a term into a typed one, it does the same for all terms that differ only in the code
    # points that it deletes or replaces. Keeping the top candidate per group is enough, and bounds the join's fan-out.
    # This holds only if neither word was truncated, so each term that may match a truncated key gets its own group.
    candidates = typed_variants.screen(_generate_deletion_variants(known_terms, "term"))
    long_term = F.when(F.length("term") + MAX_DISTANCE > KEY_LENGTH, F.col("term"))
    candidate_groups = candidates.groupBy(
        "remainder", "first_gap", "second_gap", long_term
    )
    top_candidates = candidate_groups.agg(
        F.min(F.struct(-F.col("postings"), "term")).alias("leader")
    )
    if not typed_variants.is_small:
        # A salted join reads its input twice, so materialize it to avoid recomputing the deletion variants.
        top_candidates = materialize(top_candidates)
    distance = F.levenshtein("typed_term", "leader.term", MAX_DISTANCE)
    matches = (
        typed_variants.join(top_candidates, salt_by="leader")
        .withColumn("distance", distance)
        .where(F.col("distance") >= 0)
    )
    best_matches = matches.groupBy("typed_term").agg(
        F.min(F.struct("distance", "leader")).alias("best")
    )
    return merge_join(unknown_terms, best_matches, "typed_term", "left").select(
        "typed_term",
        F.col("best.leader.term").alias("suggestion"),
        "best.distance",
        "requests",
    )


def group_spelling_variants(dictionary: DataFrame, min_length: int = 7) -> DataFrame:
    """Return (term, df, head_term, group_size) for words connected by chains of single edits.

    Only words of at least `min_length` letters are included, since short words are one edit apart by chance.
    A group's head term is the word with the highest document frequency.
    """
    is_word = F.col("term").rlike(r"\A\p{L}++\z") & (F.length("term") >= min_length)
    words = repartition_for_compute(dictionary.where(is_word), "term")
    words = materialize(
        words.select("term", "df", F.monotonically_increasing_id().alias("node"))
    )
    components = connected_components(
        _build_single_edit_edges(_drop_isolated_long_words(words))
    )
    members = materialize(merge_join(words, components, "node").drop("node"))
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("df"), "term"))["term"].alias("head_term"),
        F.count("*").alias("group_size"),
    )
    return Lookup(groups, "component").join(members, salt_by="term").drop("component")


def _drop_isolated_long_words(words: DataFrame) -> DataFrame:
    """Drop very long words that can't have an edge, since pattern generation is quadratic in word length.

    One edit changes the length by at most one and leaves either the prefix or the suffix of a long word unchanged.
    """
    length = F.length("term")
    affixes = [F.substring("term", start, KEY_LENGTH) for start in (1, -KEY_LENGTH)]
    blocking_keys = F.array_distinct(
        F.array(
            *(
                F.xxhash64(affix, length + delta)
                for affix in affixes
                for delta in (0, 1)
            )
        )
    )
    node_keys = words.where(length >= LONG_WORD_THRESHOLD - 1).select(
        "node", F.explode(blocking_keys).alias("mark")
    )
    shared_keys = Lookup(
        node_keys.groupBy("mark").count().where(F.col("count") > 1), "mark"
    )
    long_candidates = merge_join(
        words.where(length >= LONG_WORD_THRESHOLD),
        shared_keys.join(node_keys, salt_by="node"),
        "node",
        "left_semi",
    )
    return words.where(length < LONG_WORD_THRESHOLD).unionByName(long_candidates)


def _build_single_edit_edges(words: DataFrame) -> DataFrame:
    """Return enough edges (a, b) to connect all words that are one edit apart.

    Each word generates patterns with a wildcard replacing each letter or inserted at each position. Words that
    share a pattern are all one edit apart, so each is linked to the smallest node ID instead of to every other.
    """

    def build_pattern(skip_chars: int) -> Column:
        text = F.concat(
            F.left("term", "gap"),
            F.lit("?"),
            F.substr("term", F.col("gap") + skip_chars + 1),
        )
        # Hash long patterns so that shuffle size isn't quadratic in word length.
        return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))

    positions = words.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length("term")))
    )
    patterns = positions.select(
        "node", F.explode(F.array(build_pattern(0), build_pattern(1))).alias("pattern")
    )
    node_ranges = patterns.groupBy("pattern").agg(
        F.min("node").alias("least"), F.max("node").alias("greatest")
    )
    shared_patterns = Lookup(
        node_ranges.where(F.col("least") != F.col("greatest")).drop("greatest"),
        "pattern",
    )
    return (
        shared_patterns.join(patterns, salt_by="node")
        .select("least", "node")
        .toDF("a", "b")
    )


def _generate_deletion_variants(terms: DataFrame, term_column: str) -> DataFrame:
    """Emit a row per variant (`remainder`) with up to two deletions, at `first_gap` and `second_gap` (0 for none).

    If two strings are within two edits, their first `KEY_LENGTH` code points also share a variant. Truncating to
    that prefix bounds the number of join keys per word without losing matches; distances use the full words.
    """

    def delete_char(text_column: str, position_column: str) -> Column:
        return F.concat(
            F.left(text_column, F.col(position_column) - 1),
            F.substr(text_column, F.col(position_column) + 1),
        )

    prefixes = terms.withColumn("remainder", F.substring(term_column, 1, KEY_LENGTH))
    first_pass = prefixes.withColumn(
        "second_gap", F.explode(F.sequence(F.lit(0), F.length("remainder")))
    )
    first_pass = first_pass.withColumn(
        "remainder", delete_char("remainder", "second_gap")
    )
    second_pass = first_pass.withColumn(
        "first_gap",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("second_gap") - 1, F.lit(0)))),
    )
    return second_pass.withColumn("remainder", delete_char("remainder", "first_gap"))
