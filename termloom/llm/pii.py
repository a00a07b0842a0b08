"""Detect and redact PII, using regular expressions for four entity kinds and a skip-chain CRF tagger for the rest.

Each document is processed independently within its task, so there is no shuffle. The model has a few thousand weights.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import map_arrow_batches
from termloom.llm.crf import Model
from termloom.llm.documents import text_or_empty
from termloom.llm.pii_examples import generate_synthetic_examples
from termloom.llm.skip_chain import KINDS, Span, tag, train_tagger

# A cheap prefilter and the full pattern for each kind. The lookbehinds do not affect the matches. They prevent the
# search from restarting at every character of a long run.
PATTERNS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    ),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])+"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
ALL_KINDS = (*PATTERNS, *KINDS)
SPANS_SCHEMA = "spans array<struct<kind string, start bigint, end bigint>>"
MAX_TRAINING_DOCUMENTS = 5_000


@cache
def default_tagger() -> Model:
    """Return the corpus-independent tagger trained only on `generate_synthetic_examples`."""
    return train_tagger(generate_synthetic_examples())


def fit_tagger(
    annotated: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> Model:
    """Train a tagger on the synthetic examples plus up to `max_documents` (`text`, `spans`) rows, sampled by hash."""
    valid_rows = annotated.select(
        "text", F.array_compact("spans").alias("spans")
    ).dropna()
    sample = valid_rows.orderBy(F.xxhash64("text", "spans")).take(max_documents)
    return train_tagger([*generate_synthetic_examples(), *sample])


def find_personal_data(docs: DataFrame, tagger: Model | None = None) -> DataFrame:
    """Return (doc_id, spans) for every row. Spans are (kind, start, end) in code points, ordered by `ALL_KINDS`, then start.

    Each kind in `PATTERNS` is matched independently, left to right, so their spans may overlap. A match is dropped
    if an IP address has an octet over 255, a card lacks 16 to 19 digits that pass the Luhn check, or a phone number
    lacks 8 to 15 digits. The tagger adds only spans that overlap none of these. A null or empty text has no spans.
    """
    model = tagger or default_tagger()

    def detect_batch(texts: pa.Array) -> list:
        spans_by_row = _find_spans(texts, model)
        return [[spans_by_row.get(row, []) for row in range(len(texts))]]

    return docs.select(
        "doc_id",
        map_arrow_batches(text_or_empty(), SPANS_SCHEMA, detect_batch)["spans"].alias(
            "spans"
        ),
    )


def redact(docs: DataFrame, tagger: Model | None = None) -> DataFrame:
    """Replace every span that `find_personal_data` detects in `text` with a placeholder for its kind, such as [EMAIL].

    Overlapping spans are merged and take the kind of the first. Texts without spans, including nulls, are unchanged.
    """
    model = tagger or default_tagger()

    def redact_batch(texts: pa.Array) -> list:
        redacted = {
            row: _redact_text(texts[row].as_py(), spans)
            for row, spans in _find_spans(texts, model).items()
        }
        return [[redacted.get(row) for row in range(len(texts))]]

    return docs.withColumn(
        "text",
        F.coalesce(
            map_arrow_batches(text_or_empty(), "text string", redact_batch)["text"],
            "text",
        ),
    )


def _find_spans(texts: pa.Array, model: Model) -> dict[int, list[Span]]:
    spans_by_row: dict[int, list[Span]] = {}
    for row, span in _find_pattern_spans(texts):
        spans_by_row.setdefault(row, []).append(span)
    for row, tagged_spans in tag(texts, model).items():
        text = texts[row].as_py()
        pattern_mask = np.zeros(len(text), bool)
        for _, start, end in spans_by_row.setdefault(row, []):
            pattern_mask[start:end] = True
        for kind, start, end in sorted(
            tagged_spans, key=lambda span: KINDS.index(span.kind)
        ):
            include_open_paren = (
                text[start - 1 : start] == "(" and ")" in text[start:end]
            )
            if not pattern_mask[start:end].any():
                spans_by_row[row].append(Span(kind, start - include_open_paren, end))
    return spans_by_row


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, (prefilter, pattern) in PATTERNS.items():
        find_matches = regex.compile(pattern).finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            for match in find_matches(texts[row].as_py()):
                if _is_valid(kind, match[0]):
                    yield row, Span(kind, *match.span())


def _is_valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    if kind == "phone":
        return 8 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
