"""Evaluate rankings against relevance judgments of the form (search_id, file_name, grade)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import merge_join
from termloom.operators.ordering import top_rows
from termloom.operators.search import rank_hits
from termloom.scratch import materialize


def ranking_quality(
    searches: DataFrame,
    hits: DataFrame,
    judgments: DataFrame,
    k: int = 10,
    min_relevant_grade: int = 2,
) -> DataFrame:
    """Compute precision@k, nDCG@k, recall and reciprocal rank for each search that has a relevant file.

    A file's gain is its highest grade. Unjudged hits are removed from the ranking rather than treated as
    irrelevant. Judged files that were not retrieved still count towards recall and the ideal ranking.
    """
    grouped_judgments = judgments.where(F.col("grade").isNotNull()).groupBy(
        "search_id", "file_name"
    )
    gains = materialize(grouped_judgments.agg(F.max("grade").alias("gain")))
    is_relevant = F.col("gain") >= min_relevant_grade
    in_top_k = F.col("rank") <= k
    dcg = F.sum(F.when(in_top_k, F.col("gain") / F.log2(F.col("rank") + 1)))

    totals = gains.groupBy("search_id").agg(
        F.count("*").alias("judged"), F.count_if(is_relevant).alias("relevant")
    )
    ideal = top_rows(gains, [F.desc("gain"), "file_name"], k, ["search_id"])
    ideal = ideal.groupBy("search_id").agg(dcg.alias("ideal_gain"))
    ranked_hits = rank_hits(
        merge_join(hits, gains, ["search_id", "file_name"]), ["search_id"]
    )
    hit_stats = ranked_hits.groupBy("search_id").agg(
        F.count_if(is_relevant & in_top_k).alias("found_on_top"),
        F.count_if(is_relevant).alias("found"),
        F.min(F.when(is_relevant, F.col("rank"))).alias("first_found"),
        dcg.alias("gain"),
    )

    search_stats = merge_join(
        totals.where(F.col("relevant") > 0), searches, "search_id", "left_semi"
    )
    search_stats = merge_join(
        merge_join(search_stats, ideal, "search_id"), hit_stats, "search_id", "left"
    )
    metrics = {
        f"precision_at_{k}": F.col("found_on_top") / k,
        "recall": F.col("found") / F.col("relevant"),
        "reciprocal_rank": 1 / F.col("first_found"),
        f"ndcg_at_{k}": F.try_divide("gain", "ideal_gain"),
    }
    zero_filled_metrics = (
        F.coalesce(value, F.lit(0.0)).alias(name) for name, value in metrics.items()
    )
    return search_stats.select("search_id", "judged", *zero_filled_metrics)
