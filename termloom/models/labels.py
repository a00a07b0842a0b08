"""Classify files by subject with multinomial naive Bayes.

The model is a distributed table with one row per co-occurring term and category. It is never collected to one machine,
needs no feature hashing or vocabulary pruning, and supports any number of categories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import term_counts, terms_of
from termloom.operators.joins import Lookup, merge_join
from termloom.scratch import materialize

# Sentinel term added once to every file, so its count in a category equals the category's file count.
ALL_FILES_TERM = ""
# Log probabilities are fixed-point integers (millionths). Their sums are exact, so identical texts get the same label.
SCALE = 1_000_000


def train_classifier(labelled: DataFrame, smoothing: float = 0.3) -> DataFrame:
    """Train on (file_name, body, category) rows and return (term, category, prior, unseen, gain) in log space.

    A term's log probability in a category is `unseen + gain` if the pair has a row, and `unseen` otherwise.
    """
    counts = materialize(
        _count_terms(labelled, "category")
        .groupBy("term", "category")
        .agg(F.sum("tf").alias("tf"))
    )
    is_word = F.col("term") != ALL_FILES_TERM
    vocab_size = counts.select("term").distinct().count()
    n_words, n_files = (
        F.sum(F.when(condition, F.col("tf")).otherwise(0))
        for condition in (is_word, ~is_word)
    )
    unseen = _scaled_log(smoothing / (n_words + smoothing * vocab_size)).alias("unseen")
    category_stats = Lookup(
        counts.groupBy("category").agg(
            _scaled_log(n_files + smoothing).alias("prior"), unseen
        ),
        "category",
    )
    gains = counts.where(is_word).select(
        "term", "category", _scaled_log(1 + F.col("tf") / smoothing).alias("gain")
    )
    majority_category = category_stats.table.orderBy(F.desc("prior"), "category").limit(
        1
    )
    fallback = majority_category.withColumns(
        {"term": F.lit(ALL_FILES_TERM), "gain": F.lit(0)}
    )
    return category_stats.join(gains, salt_by="term").unionByName(fallback)


def predict_labels(files: DataFrame, model: DataFrame) -> DataFrame:
    """Return `files` with `body` replaced by `predicted`, which is null only if the model is empty.

    The candidates are the categories that share a term with the file, plus the most frequent category.
    """
    # Re-alias the columns so Catalyst can tell the model's `category` from that of `files` when scoring the training set.
    model_lookup = Lookup(model.toDF(*model.columns), "term")
    known_terms = materialize(
        model_lookup.join(_count_terms(files, "file_name"), "left_semi")
    )
    lengths = known_terms.groupBy("file_name").agg((F.sum("tf") - 1).alias("length"))
    gains = model_lookup.join(known_terms).groupBy(
        "file_name", "category", "prior", "unseen"
    )
    gains = gains.agg(F.sum(F.col("tf") * F.col("gain")).alias("gain"))
    score = F.col("prior") + F.col("length") * F.col("unseen") + F.col("gain")
    best_category = F.min(F.struct(-score, "category"))["category"].alias("predicted")
    labels = (
        merge_join(gains, lengths, "file_name").groupBy("file_name").agg(best_category)
    )
    return merge_join(files.drop("body"), labels, "file_name", "left")


def _scaled_log(value: Column) -> Column:
    return (F.log(value) * SCALE).cast("long")


def _count_terms(files: DataFrame, key: str) -> DataFrame:
    return files.select(
        key,
        F.inline(
            term_counts(F.concat(F.array(F.lit(ALL_FILES_TERM)), terms_of("body")))
        ),
    )
