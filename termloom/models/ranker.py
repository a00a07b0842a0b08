"""Pointwise learning to rank: predict relevance grades from search-file match features using ridge regression."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scoring import bm25_idf, bm25_saturation
from termloom.operators.indexing import document_frequencies, join_dictionary
from termloom.operators.joins import Lookup, merge_join
from termloom.operators.ordering import rank_rows
from termloom.operators.saved_searches import (
    compute_corpus_length_stats,
    count_terms_by_file,
    explode_search_terms,
    get_search_term_frequencies,
)
from termloom.scratch import materialize

# Features do not depend on the specific search or on corpus size, so a model transfers to other searches and corpora.
FEATURES = (
    "holds_any",
    "holds_all",
    "term_share",
    "rarity_share",
    "saturation",
    "bm25_share",
)
INTERCEPT = "intercept"
WORST_GRADE, BEST_GRADE = 0.0, 3.0


def graded_pairs(
    searches: DataFrame,
    corpus: DataFrame,
    judgments: DataFrame,
    hold_out_every: int = 4,
) -> DataFrame:
    """Return (search_id, file_name, mean_grade, held_out) for graded files, with the holdout split by search."""
    held_out = (F.col("rank") % hold_out_every == 0).alias("held_out")
    splits = rank_rows(searches.select("search_id"), ["search_id"]).select(
        "search_id", held_out
    )
    grades = (
        judgments.groupBy("search_id", "file_name")
        .agg(F.avg("grade").alias("mean_grade"))
        .dropna()
    )
    grades_with_split = Lookup(splits, "search_id").join(grades)
    corpus_grades = merge_join(
        grades_with_split, corpus.select("file_name"), "file_name", "left_semi"
    )
    return corpus_grades.select("search_id", "file_name", "mean_grade", "held_out")


def with_features(
    pairs: DataFrame, searches: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Add `FEATURES` to (search_id, file_name) pairs. All features are 0 for a file that contains no query term."""
    query_terms = Lookup(explode_search_terms(searches), "term")
    files = materialize(count_terms_by_file(corpus, query_terms))
    length_stats = compute_corpus_length_stats(files)
    frequencies = get_search_term_frequencies(files, query_terms)
    idfs = document_frequencies(frequencies).withColumn(
        "rarity", bm25_idf(length_stats.files)
    )
    terms = merge_join(query_terms.table, idfs, "term")
    terms = merge_join(
        terms,
        terms.groupBy("search_id").agg(F.sum("rarity").alias("all_rarity")),
        "search_id",
    )
    matches = merge_join(
        join_dictionary(frequencies, terms),
        pairs,
        ["search_id", "file_name"],
        "left_semi",
    )
    idf_share = F.col("rarity") / F.col("all_rarity")
    saturation = bm25_saturation(length_stats.mean)
    features = matches.groupBy("search_id", "file_name").agg(
        F.lit(1.0).alias("holds_any"),
        (F.count("*") == F.max("asked")).cast("double").alias("holds_all"),
        (F.count("*") / F.max("asked")).alias("term_share"),
        F.sum(idf_share).alias("rarity_share"),
        F.sum(saturation / F.col("asked")).alias("saturation"),
        F.sum(idf_share * saturation).alias("bm25_share"),
    )
    return merge_join(pairs, features, ["search_id", "file_name"], "left").fillna(
        0.0, list(FEATURES)
    )


def train_ranker(examples: DataFrame, reg_param: float = 0.001) -> DataFrame:
    """Fit a ridge regression of mean_grade on `FEATURES` and return (feature, coefficient) rows."""
    coefficients = {INTERCEPT: (WORST_GRADE + BEST_GRADE) / 2}
    if not examples.isEmpty():
        assembled = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        model = LinearRegression(
            labelCol="mean_grade", regParam=reg_param, solver="normal"
        ).fit(assembled)
        coefficients = {
            INTERCEPT: model.intercept,
            **dict(zip(FEATURES, model.coefficients.tolist())),
        }
    coefficient_map = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    return examples.sparkSession.range(0, 1, 1, 1).select(
        F.explode(coefficient_map).alias("feature", "coefficient")
    )


def rank_by_model(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Score each pair, replacing `FEATURES` with the `predicted` grade and its `rank` within the search."""
    coefficients = dict(
        model.where(F.col("feature").isin(INTERCEPT, *FEATURES)).collect()
    )
    grade = sum(
        (F.col(name) * coefficients.get(name, 0.0) for name in FEATURES),
        F.lit(coefficients[INTERCEPT]),
    )
    predicted = F.greatest(
        F.lit(WORST_GRADE), F.least(F.lit(BEST_GRADE), F.round(grade, 6))
    )
    scored = pairs.withColumn("predicted", predicted).drop(*FEATURES)
    return rank_rows(scored, [F.desc("predicted"), "file_name"], ["search_id"])
