"""Test PII patterns against a reference regex search and the tagger on held-out text. All PII here is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import crf, pii, queries
from termloom.llm.pii_examples import generate_synthetic_examples
from termloom.llm.skip_chain import SKIP, tag
from tests.helpers import make_df, rows
from tests.llm.samples import collect_by_id, documents, read_table_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return {
            "email": lambda: True,
            "ip": lambda: all(int(octet) <= 255 for octet in match.split(".")),
            "card": lambda: 16 <= len(digits) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0,
            "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    candidates = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def extract_tagged_spans(text, model=None):
    spans = tag(pa.array([text]), model or pii.default_tagger()).get(0, [])
    return [(kind, text[start:end]) for kind, start, end in spans]


def test_pattern_spans_match_reference_regex_search(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789..  -+@_()a😀é\n",
        "a@b.c",
        "1.2.3",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+1 (555) 010-",
        "٣",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(4000)),
    ]
    actual = collect_by_id(pii.find_personal_data(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span)
            for span in actual[doc_id].spans
            if span.kind in REFERENCE_PATTERNS
        ] == reference_spans(text)
    assert {span.kind for row in actual.values() for span in row.spans} >= set(
        REFERENCE_PATTERNS
    )


def test_scans_long_repetitive_text_in_linear_time(spark):
    texts = ["x" * 10**6 + " a@b.cc", "9" * 10**6 + " " + "0" * 9_000 + "1.2.3.4"]
    texts.append("Dr. Okoro. " + "Then Then. " * 50_000)
    assert [
        [span.kind for span in spans]
        for _, spans in rows(pii.find_personal_data(documents(spark, texts)))
    ] == [
        ["email"],
        ["ip"],
        ["name"],
    ]


def test_skip_edges_propagate_labels_to_distant_mentions():
    text_without_cue = (
        "the ward was quiet and " * 200
        + "a note from Okoro arrived in Lisbon. it was sealed and OKORO left"
    )
    text = f"“É” we saw Dr. Okoro today. {text_without_cue}"
    assert extract_tagged_spans(text) == [
        ("name", "Okoro"),
        ("name", "Okoro"),
        ("name", "OKORO"),
    ]
    assert extract_tagged_spans(text_without_cue) == []
    model = pii.default_tagger()
    linear_chain_model = model._replace(
        couplings=model.couplings * (np.arange(2) != SKIP)
    )
    assert extract_tagged_spans(text, linear_chain_model) == [("name", "Okoro")]
    assert list(tag(pa.array([text_without_cue, text, text_without_cue]), model)) == [1]


def test_tagger_precision_and_recall_on_held_out_examples():
    examples = generate_synthetic_examples(300, seed=1)
    spans_by_row = tag(pa.array([text for text, _ in examples]), pii.default_tagger())
    predicted = {
        (row, span.kind, span.end)
        for row, spans in spans_by_row.items()
        for span in spans
    }
    expected = {
        (row, span.kind, span.end)
        for row, (_, spans) in enumerate(examples)
        for span in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([(0, 1), (1, 2), (1, 3)], 1e-6), ([(0, 1), (1, 2), (2, 0)], 0.03)],
)
def test_belief_propagation_matches_exact_marginals(edges, tolerance):
    potentials = np.random.default_rng(0).normal(size=(4, 3))
    couplings = np.array([1.0, 0.5, 0.8])
    exact = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        pairwise_score = couplings @ [labels[a] == labels[b] for a, b in edges]
        exact[range(4), labels] += np.exp(
            potentials[range(4), labels].sum() + pairwise_score
        )
    actual = crf.compute_marginals(potentials, np.array(edges).T, couplings)
    np.testing.assert_allclose(
        actual, exact / exact.sum(axis=1, keepdims=True), atol=tolerance
    )


def test_tagger_learns_new_cues_from_annotations(spark):
    names = [f"Zu{letter}ta" for letter in "abcdefghijklmnop"]
    examples = [(f"we met comrade {name} here", [("name", 15, 20)]) for name in names]
    annotated = make_df(
        spark,
        f"text string, {pii.SPANS_SCHEMA}",
        [*examples, (None, []), ("x", None), ("y", [None])],
    )
    text = "and comrade Ivanov spoke"
    assert (
        extract_tagged_spans(text),
        extract_tagged_spans(text, pii.fit_tagger(annotated)),
    ) == ([], [("name", "Ivanov")])


def test_redaction_replaces_only_pii_spans(spark):
    texts = [
        "😀 Dear Ada Obi, write to ada@example.org or call (555) 010-2233 on 2024-05-17",
        'it said token = "00aa11bb22cc33dd44ee55ff66aa77bb" at 10.0.0.1@example.org',
        "Nothing here. Order 1234567890123456",
        None,
    ]
    assert [text for _, text in rows(pii.redact(documents(spark, texts)))] == [
        "😀 Dear [NAME], write to [EMAIL] or call [TELEPHONE] on 2024-05-17",
        'it said token = "[SECRET]" at [EMAIL]',
        *texts[2:],
    ]


def test_personal_data_query_detects_generated_pii_without_flagging_prose(
    spark, medium_dir
):
    actual = collect_by_id(queries.personal_data(spark, medium_dir))
    for doc in read_table_rows(medium_dir, "documents"):
        base_spans, row = reference_spans(doc["text"]), actual[doc["doc_id"]]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        extra_spans = [
            span.split(":") for span in row.spans[len(serialized) :].split(",") if span
        ]
        assert all(
            kind == "secret" and int(end) - int(start) >= 20
            for kind, start, end in extra_spans
        )
        assert len(extra_spans) >= doc["text"].count('token = "')
