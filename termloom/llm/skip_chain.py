"""Tagging names, numbers and secrets with a skip-chain conditional random field (Sutton and McCallum, 2004).

Nodes are the words with an uppercase letter or a digit; all other words get the default label. Chain edges connect
adjacent words. Skip edges connect mentions of the same word anywhere in a document, ignoring case and hyphens, so
"Dr. Okoro" in the first line also tags "OKORO" in the last. Skip edges form a shallow tree rather than a clique.

Word shape alone can't distinguish a person from a place or a heading. Belief propagation therefore runs only on
subgraphs with a cue, a word or context that nearly always indicated an entity in training. All other nodes keep the
default label.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm import crf
from termloom.llm.batches import sizes_to_offsets, strings_to_buffers, run_starts
from termloom.llm.words import (
    LETTERS_AND_DIGITS,
    byte_classes,
    combine_hashes,
    hash_strings,
    replace_unicode_punctuation,
    split_words,
)

KINDS = ("name", "telephone", "account", "secret")
CHAIN, SKIP = range(2)

TOKEN_CLASSES = byte_classes(LETTERS_AND_DIGITS + b"_-")
# Separators allowed between two words of the same entity.
JOINING_GAPS = (b" ", b".", b") ")
GAP_BYTES = 4
SKIP_FANOUT = 4
KEY_LENGTH = 20
# Number of leading node features that identify specific words.
LEXICAL_FEATURES = 5
# A lexical feature is a cue if it occurs in at least this many training texts and predicts entities with this precision.
MIN_CUE_TEXTS, CUE_PRECISION = 7, 0.95


class Span(NamedTuple):
    """A labelled text span in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class Mentions(NamedTuple):
    """The nodes of a batch of texts in reading order: text indices (`owners`), byte offsets and the CRF graph."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    graph: crf.Graph


def train_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> crf.Model:
    """Train the CRF on texts in which all spans of `KINDS` are annotated."""
    texts = replace_unicode_punctuation(
        pa.array([text for text, _ in examples], pa.string())
    )
    mentions = _extract_mentions(texts)
    starts = _to_code_point_offsets(texts, mentions.owners, mentions.starts)
    labels = np.zeros(len(starts), np.int64)
    for text_index, (_, spans) in enumerate(examples):
        text_nodes = slice(*mentions.owners.searchsorted([text_index, text_index + 1]))
        for kind, start, end in spans:
            if kind in KINDS:
                labels[text_nodes][
                    (starts[text_nodes] >= start) & (starts[text_nodes] < end)
                ] = 1 + KINDS.index(kind)
    is_cue = _cue_mask(
        mentions.graph.features[:, :LEXICAL_FEATURES], mentions.owners, labels > 0
    )
    return crf.train(
        _keep_cue_features(mentions.graph, is_cue), labels, 1 + len(KINDS), 2
    )


def tag(texts: pa.Array, model: crf.Model) -> dict[int, list[Span]]:
    """Return the predicted spans keyed by index in `texts`, omitting texts with no spans."""
    texts = replace_unicode_punctuation(texts)
    mentions = _extract_mentions(texts)
    is_cue = model.knows(mentions.graph.features[:, :LEXICAL_FEATURES])
    features, scales, edges, edge_kinds = _keep_cue_features(mentions.graph, is_cue)
    is_active = _reachable_nodes(is_cue.any(axis=1), edges)
    if not is_active.any():
        return {}
    is_active_edge = is_active[edges].all(axis=0)
    subgraph_edges = (np.cumsum(is_active) - 1)[edges[:, is_active_edge]]
    potentials = model.potentials(features[is_active], scales[is_active])
    labels = np.zeros(len(is_active), np.int64)
    labels[is_active] = crf.compute_marginals(
        potentials, subgraph_edges, model.couplings[edge_kinds[is_active_edge]]
    ).argmax(axis=1)

    continues_span = np.zeros(len(labels) + 1, bool)
    continues_span[
        edges[1, (edge_kinds == CHAIN) & (labels[edges[0]] == labels[edges[1]])]
    ] = True
    first_nodes = np.flatnonzero((labels > 0) & ~continues_span[:-1])
    last_nodes = np.flatnonzero((labels > 0) & ~continues_span[1:])
    text_indices = mentions.owners[first_nodes]
    starts, ends = _to_code_point_offsets(
        texts,
        text_indices,
        np.stack([mentions.starts[first_nodes], mentions.ends[last_nodes]]),
    ).tolist()
    spans_by_text: dict[int, list[Span]] = {}
    for text_index, label, start, end in zip(
        text_indices.tolist(), labels[first_nodes], starts, ends
    ):
        spans_by_text.setdefault(text_index, []).append(
            Span(KINDS[label - 1], start, end)
        )
    return spans_by_text


def _cue_mask(
    features: np.ndarray, text_indices: np.ndarray, is_entity: np.ndarray
) -> np.ndarray:
    *_, feature_ids, counts = np.unique_all(features)
    entity_counts = np.bincount(feature_ids[is_entity].ravel(), minlength=len(counts))
    doc_frequencies = np.bincount(
        np.unique(text_indices[:, None] * len(counts) + feature_ids) % len(counts)
    )
    return (
        (doc_frequencies >= MIN_CUE_TEXTS) & (entity_counts >= CUE_PRECISION * counts)
    )[feature_ids]


def _keep_cue_features(graph: crf.Graph, is_cue: np.ndarray) -> crf.Graph:
    """Zero out non-cue lexical features and average each node's cues, so each cue is trained to suffice on its own."""
    scales = graph.scales.copy()
    scales[:, :LEXICAL_FEATURES] *= is_cue / np.maximum(
        is_cue.sum(axis=1, keepdims=True), 1
    )
    return graph._replace(scales=scales)


def _reachable_nodes(reached: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Expand the `reached` mask in place to all nodes within `crf.BP_ITERATIONS` hops, and return it."""
    for _ in range(crf.BP_ITERATIONS):
        frontier = edges[:, reached[edges[0]] != reached[edges[1]]]
        if not frontier.size:
            break
        reached[frontier] = True
    return reached


def _extract_mentions(texts: pa.Array) -> Mentions:
    words = split_words(texts, TOKEN_CLASSES)
    is_candidate = pc.match_substring_regex(words.vocabulary, r"[\p{Lu}0-9]").to_numpy(
        zero_copy_only=False
    )
    # The extra last column is padding for positions before and after a text.
    word_features = np.zeros((4, len(is_candidate) + 1), np.uint64)
    word_features[:, np.flatnonzero(is_candidate)] = list(
        map(hash_strings, _extract_word_features(words.vocabulary.filter(is_candidate)))
    )
    shapes, coarse_shapes, identities, normalized_forms = word_features

    positions = np.flatnonzero(is_candidate[words.codes])
    text_indices = words.bounds.searchsorted(positions, "right") - 1
    window = positions[:, None] + np.arange(-3, 2)
    in_bounds = (window >= words.bounds[text_indices, None]) & (
        window < words.bounds[text_indices + 1, None]
    )
    window = np.where(in_bounds, window, positions[:, None])
    prev3, prev2, prev1, current, next1 = np.where(in_bounds, words.codes[window], -1).T
    data = strings_to_buffers(texts)[0]
    prev_gap = _encode_gaps(data, words.ends[window[:, 2]], words.starts[positions])
    next_gap = _encode_gaps(data, words.ends[positions], words.starts[window[:, 4]])

    lower_hashes = np.append(
        hash_strings(pc.utf8_lower(words.vocabulary)), np.uint64(0)
    )
    shape = shapes[current]
    context_features = [
        (lower_hashes[prev1], prev_gap, coarse_shapes[current]),
        (lower_hashes[prev2], lower_hashes[prev1], coarse_shapes[current]),
        (lower_hashes[prev2], coarse_shapes[prev1], prev_gap, coarse_shapes[current]),
        (
            lower_hashes[prev3],
            lower_hashes[prev2],
            coarse_shapes[prev1],
            prev_gap,
            coarse_shapes[current],
        ),
    ]
    surface_features = [
        (identities[current],),
        (shape,),
        (shapes[prev1], prev_gap, shape),
        (shape, next_gap, shapes[next1]),
    ]
    features = [
        combine_hashes(*parts) + index
        for index, parts in enumerate(
            [*context_features, *surface_features, (np.zeros_like(shape),)]
        )
    ]

    skip_edges, mention_counts = _build_skip_edges(
        combine_hashes(text_indices.astype(np.uint64), normalized_forms[current])
    )
    # Divide surface features by the word's mention count, so that ten mentions without a cue don't outweigh one with a cue.
    scales = np.where(
        np.arange(len(features)) < len(context_features),
        1.0,
        1.0 / mention_counts[:, None],
    )
    chain_sources = np.flatnonzero(
        (np.diff(positions) == 1)
        & np.isin(prev_gap[1:], [int.from_bytes(gap) for gap in JOINING_GAPS])
    )
    edges = np.concatenate(
        [np.stack([chain_sources, chain_sources + 1]), skip_edges], axis=1
    )
    edge_kinds = np.repeat([CHAIN, SKIP], [len(chain_sources), skip_edges.shape[1]])
    graph = crf.Graph(np.stack(features, axis=1), scales, edges, edge_kinds)
    return Mentions(text_indices, words.starts[positions], words.ends[positions], graph)


def _extract_word_features(words: pa.Array) -> tuple[pa.Array, ...]:
    """Return each word's shape, coarse shape, identity feature, and the normalized form that links its mentions.

    Shapes look like `Aa` or `000-0000`, and a coarse shape collapses each number to `0`. A long uppercase or mixed
    alphanumeric word has the shape `key` and uses its first three characters as its identity.
    """
    shapes = words
    for pattern, replacement in (
        (r"\p{Lu}+", "A"),
        (r"[^A0-9_-]+", "a"),
        (r"[1-9]", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_mixed = pc.match_substring_regex(shapes, "[Aa].*0|0.*[Aa]")
    is_key = pc.and_(
        pc.or_(is_mixed, pc.equal(shapes, "A")),
        pc.greater_equal(pc.binary_length(words), KEY_LENGTH),
    )
    shapes = pc.if_else(is_key, "key", pc.if_else(is_mixed, "mixed", shapes))
    lowercased = pc.utf8_lower(words)
    return (
        shapes,
        pc.replace_substring_regex(shapes, "0[0-]*", "0"),
        pc.if_else(
            is_key,
            pc.utf8_slice_codeunits(words, 0, 3),
            pc.utf8_replace_slice(lowercased, 0, 0, "="),
        ),
        pc.replace_substring(lowercased, "-", ""),
    )


def _encode_gaps(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack the last `GAP_BYTES` bytes of each gap between words into an integer; 0 at either end of a text."""
    packed = np.zeros(len(starts), np.uint64)
    for offset in range(GAP_BYTES, 0, -1):
        packed = packed << 8 | np.where(
            ends - offset >= starts, data[np.maximum(ends - offset, 0)], 0
        )
    return packed


def _build_skip_edges(group_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree over each group's nodes in reading order. Return the edges and each node's group size."""
    order = group_keys.argsort(kind="stable")
    group_starts = run_starts(group_keys[order])
    group_sizes = np.diff(group_starts, append=len(order))
    roots = np.repeat(group_starts, group_sizes)
    children = np.flatnonzero(np.arange(len(order)) > roots)
    parents = roots[children] + (children - roots[children] - 1) // SKIP_FANOUT
    mention_counts = np.empty(len(order), np.int64)
    mention_counts[order] = np.repeat(group_sizes, group_sizes)
    return np.stack([order[parents], order[children]]), mention_counts


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    data, text_offsets = strings_to_buffers(texts)
    code_point_offsets = sizes_to_offsets((data & 0xC0) != 0x80)
    return (
        code_point_offsets[byte_offsets]
        - code_point_offsets[text_offsets[text_indices]]
    )
