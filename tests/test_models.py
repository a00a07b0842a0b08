"""Tests for the trained models against dense linear algebra references and held-out labels and relevance grades."""

from collections import Counter

import numpy as np
import pytest
from termloom.models.labels import predict_labels, train_classifier
from tests.helpers import CORPUS_SCHEMA, make_df, reference_vectors, rows, sql_rows


def dense_vectors(data_dir):
    return reference_vectors(
        sql_rows(data_dir, "SELECT file_name, body FROM corpus_files")
    )


def purity(data_dir, cluster_by_file):
    """Return the fraction of labelled files that belong to their cluster's most common category."""
    labels = sql_rows(
        data_dir,
        "SELECT file_name, category FROM corpus_files WHERE category IS NOT NULL",
    )
    counts = Counter(
        (cluster_by_file[name], category)
        for name, category in labels
        if name in cluster_by_file
    )
    majority_counts = {
        cluster: count for (cluster, _), count in reversed(counts.most_common())
    }
    return sum(majority_counts.values()) / counts.total()


def make_topic_corpus(num_files=200):
    """Generate a corpus with four disjoint topics, where each topic word appears in about a quarter of the files."""
    rng = np.random.default_rng(0)
    token_lists = (
        [f"s{i % 4}w{word_id}" for word_id in rng.integers(10, size=40)]
        for i in range(num_files)
    )
    return [
        (f"f{i:03d}", " ".join(["the"] * 20 + tokens))
        for i, tokens in enumerate(token_lists)
    ]


def test_classifier_supports_high_cardinality_labels(spark):
    examples = [(f"f{i}", f"word{i} shared", f"c{i}") for i in range(1500)]
    train_df = make_df(
        spark, "file_name string, body string, category string", examples
    )
    predictions = predict_labels(train_df, train_classifier(train_df))
    assert rows(predictions) == sorted(
        (name, category, category) for name, _, category in examples
    )


def test_predict_labels_handles_unseen_terms_null_text_and_empty_training_set(spark):
    train_df = make_df(
        spark,
        "body string, category string",
        [("ka", "rare"), ("lo", "usual"), (None, "usual")],
    )
    test_df = make_df(
        spark, CORPUS_SCHEMA, [("known", "ka ka"), ("unknown", "zu"), ("void", None)]
    )
    assert rows(predict_labels(test_df, train_classifier(train_df)), "predicted") == [
        ("rare",),
        ("usual",),
        ("usual",),
    ]
    assert (
        rows(predict_labels(test_df, train_classifier(train_df.limit(0))), "predicted")
        == [(None,)] * 3
    )
