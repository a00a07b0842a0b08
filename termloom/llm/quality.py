"""Quality filtering by a hashed n-gram likelihood ratio (after Xie, Santurkar, Ma and Liang, 2023).

Words, punctuation runs and their bigrams are hashed into a fixed number of buckets. One multinomial is estimated from
the trusted documents and one from the whole corpus. A document's score is its mean log ratio per n-gram: about 0 for
text that resembles the trusted documents, and well below 0 for text whose n-grams only occur in the rest of the corpus.

Fitting takes one pass in which each task emits one table of counts. Scoring takes a second pass with no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    map_arrow_batches,
    run_starts,
    iter_slices,
    sum_by_group,
)
from termloom.llm.documents import text_or_empty
from termloom.llm.words import (
    NON_WHITESPACE_CLASSES,
    WHITE_SPACE,
    WORD_AND_PUNCTUATION_CLASSES,
    Words,
    byte_classes,
    split_words,
    window_hashes,
)
from termloom.operators.joins import Lookup

NUM_BUCKETS = 2**14
# Additive smoothing for a bucket's observed and expected counts, so that sparse buckets have little effect.
PSEUDO_COUNT = 5.0
# Drop a document if its n-grams are, by geometric mean, less than 65% as likely among the trusted documents.
MIN_SCORE = float(np.log(0.65))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
LINE_CLASSES = byte_classes(bytes(range(256)).replace(b"\n", b""))

VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, score double"
)


def fit_log_ratios(
    docs: DataFrame, trusted_ids: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Fit the model on all of `docs` and return log(P_trusted / P_corpus) for each bucket.

    `trusted_ids` lists doc_id values; duplicate, null and unknown ids are ignored. If there is no trusted
    text, all ratios are 1 and only the base rules apply.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_buckets, np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
            for texts in iter_slices(batch["text"]):
                bucket_ids, text_indices = _hashed_ngrams(texts, num_buckets)
                counts += np.bincount(
                    2 * bucket_ids + is_trusted[text_indices], minlength=len(counts)
                )
                is_trusted = is_trusted[len(texts) :]
        yield pa.record_batch(
            {
                "bucket": np.arange(num_buckets),
                "others": counts[0::2],
                "trusted": counts[1::2],
            }
        )

    trusted_lookup = Lookup(
        trusted_ids.select("doc_id", F.lit(True).alias("mark")).distinct(), "doc_id"
    )
    flagged_docs = trusted_lookup.join(
        docs.select("doc_id", "text"), "left", salt_by=None
    )
    texts = flagged_docs.select(
        text_or_empty().alias("text"), F.col("mark").isNotNull().alias("trusted")
    )
    counts = texts.mapInArrow(
        count_ngrams, "bucket bigint, others bigint, trusted bigint"
    )
    totals = (
        counts.groupBy("bucket")
        .agg(F.sum("others").alias("others"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    trusted_counts, corpus_counts = np.zeros((2, num_buckets))
    trusted_counts[totals["bucket"].to_numpy()] = totals["trusted"].to_numpy()
    corpus_counts[totals["bucket"].to_numpy()] = (
        totals["others"].to_numpy() + totals["trusted"].to_numpy()
    )
    expected_counts = corpus_counts * trusted_counts.sum() / max(corpus_counts.sum(), 1)
    return np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return doc_id and the following quality metrics for every row. Words are delimited by ASCII whitespace.

    - n_words; word_chars, their total code points; n_symbols, the characters matching `SYMBOL_PATTERN`
    - n_dup_lines: non-blank lines that duplicate an earlier line
    - n_repeat_words: words in a trigram that occurs more than once
    - base_failed: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them repeated
    - score: the mean log ratio, or 0 if there are no n-grams; kept: not base_failed, and score >= `min_score`

    A null or empty text has all counts equal to 0 and fails the base rules.
    """
    return docs.select(
        "doc_id", _quality_verdict(log_ratios, min_score).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as kept, with all columns unchanged."""
    return docs.where(_quality_verdict(log_ratios, min_score)["kept"])


def _quality_verdict(log_ratios: np.ndarray, min_score: float) -> Column:
    def evaluate_batch(texts: pa.Array) -> list:
        words = split_words(texts, NON_WHITESPACE_CLASSES)
        n_words = np.diff(words.bounds)
        n_repeat_words = sum_by_group(_repeated_trigram_mask(words), words.bounds)
        word_chars = sum_by_group(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds
        )
        counts = [
            n_words,
            word_chars,
            pc.count_substring_regex(texts, SYMBOL_PATTERN),
            _count_duplicate_lines(texts),
            n_repeat_words,
        ]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        bucket_ids, text_indices = _hashed_ngrams(texts, len(log_ratios))
        ngram_counts = np.bincount(text_indices, minlength=len(texts))
        score = np.bincount(
            text_indices, log_ratios[bucket_ids], len(texts)
        ) / np.maximum(ngram_counts, 1)
        return [*counts, base_failed, ~base_failed & (score >= min_score), score]

    return map_arrow_batches(text_or_empty(), VERDICT_SCHEMA, evaluate_batch)


def _hashed_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    tokens = split_words(texts, WORD_AND_PUNCTUATION_CLASSES)
    hashes = tokens.hashes()
    text_indices = tokens.owners()
    bigram_starts = tokens.windows(2)
    ngram_hashes = np.concatenate(
        [hashes, window_hashes(hashes, bigram_starts, (0, 1))]
    )
    return ((ngram_hashes >> 32) * np.uint64(num_buckets) >> 32).view(
        np.int64
    ), np.concatenate([text_indices, text_indices[bigram_starts]])


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Flag the words in trigrams that repeat within a text.

    Prefixes are dictionary-encoded one word at a time and unique ones are pruned, so the result is exact and
    needs no n-gram hashes.
    """
    starts = words.windows(3)
    vocab_size = len(words.vocabulary)
    prefix_ids = words.owners()[starts] * vocab_size + words.codes[starts]
    for offset in (1, 2):
        ngram_ids = pc.dictionary_encode(
            prefix_ids * vocab_size + words.codes[starts + offset]
        ).indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = ngram_ids[is_repeated].astype(np.int64)
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, LINE_CLASSES)
    has_word = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, WHITE_SPACE)).to_numpy() > 0
    )
    vocab_size = max(len(lines.vocabulary), 1)
    keys = np.sort((lines.owners() * vocab_size + lines.codes)[has_word[lines.codes]])
    return np.bincount(
        np.delete(keys, run_starts(keys)) // vocab_size, minlength=len(texts)
    )
