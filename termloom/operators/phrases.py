"""Collocation extraction: find bigrams that occur in a corpus far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bind_once
from termloom.functions.text import term_counts, terms_of
from termloom.operators.indexing import join_dictionary, term_statistics, with_weight
from termloom.operators.joins import Lookup
from termloom.scratch import materialize, materialize_with_metric


def phrase_postings(
    corpus: DataFrame, min_doc_freq: int = 5, min_lift: int = 10
) -> DataFrame:
    """Return (term, file_name, tf, df, weight, lift) for every phrase, represented as a space-separated bigram.

    Lift is n * T / (a * b), where n is the bigram count, a and b are its unigram counts, and T is the total token count.
    It is compared with `min_lift` exactly. Unigrams and bigrams are counted together, within each file's row.
    """
    counts_by_file = materialize(
        corpus.select(
            "file_name",
            term_counts(bind_once(terms_of("body"), _append_bigrams)).alias("counts"),
        )
    )
    frequencies = counts_by_file.select("file_name", F.inline("counts"))
    is_bigram = F.col("term").contains(" ")
    is_frequent = F.col("df") >= min_doc_freq
    ngram_stats = (
        term_statistics(frequencies).drop("max_tf").where(is_frequent | ~is_bigram)
    )
    ngram_stats, total_tokens = materialize_with_metric(
        ngram_stats, F.sum(F.when(~is_bigram, F.col("total_tf")))
    )

    unigrams = Lookup(
        ngram_stats.where(is_frequent & ~is_bigram)
        .select("term", "total_tf")
        .toDF("word", "seen"),
        "word",
    )
    bigrams = ngram_stats.where(is_bigram)
    for word_index, count_col in ((1, "a"), (-1, "b")):
        keyed_bigrams = bigrams.withColumn(
            "word", F.substring_index("term", " ", word_index)
        )
        bigrams = unigrams.join(keyed_bigrams, salt_by="term").withColumnRenamed(
            "seen", count_col
        )
    observed = F.col("total_tf").cast("decimal(19)") * total_tokens
    expected = F.col("a").cast("decimal(19)") * F.col("b")
    lift = (observed.cast("double") / expected.cast("double")).alias("lift")
    phrases = bigrams.where(observed >= min_lift * expected).select("term", "df", lift)
    return with_weight(join_dictionary(frequencies.where(is_bigram), phrases))


def _append_bigrams(terms: Column) -> Column:
    bigrams = F.transform(
        terms, lambda term, index: F.concat(term, F.lit(" "), F.get(terms, index + 1))
    )
    return F.concat(terms, F.array_compact(bigrams))
