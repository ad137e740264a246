"""Brute-force reference implementations of the deduplication operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, compress, groupby

import numpy as np


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def compute_duplicate_masks(sequences, length):
    """Return a mask per sequence marking elements in any n-gram that repeats within the corpus."""

    def iter_ngrams(sequence):
        return (sequence[i : i + length] for i in range(len(sequence) - length + 1))

    counts = Counter(ngram for sequence in sequences for ngram in iter_ngrams(sequence))
    masks = [np.zeros(len(sequence), bool) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for i, ngram in enumerate(iter_ngrams(sequence)):
            if counts[ngram] > 1:
                mask[i : i + length] = True
    return masks


def find_repeated_bytes(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            mask.sum(),
            sum(is_removed for is_removed, _ in groupby(mask.tolist())),
            sha256(np.frombuffer(text, np.uint8)[~mask].tobytes()),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, compute_duplicate_masks(texts, length)
        )
    ]


def find_repeated_bytes_and_phrases(rows, n_bytes, n_words):
    texts = [(text or "").encode() for _, text in rows]
    spans_by_phrase = defaultdict(list)
    for doc_index, text in enumerate(texts):
        words = text.split()
        spans = [word.span() for word in re.finditer(rb"\S+", text)]
        for i, ((start, _), (_, end)) in enumerate(zip(spans, spans[n_words - 1 :])):
            spans_by_phrase[tuple(words[i : i + n_words])].append(
                (doc_index, start, end)
            )
    masks = [np.zeros(len(text), bool) for text in texts]
    for occurrences in spans_by_phrase.values():
        for doc_index, start, end in occurrences:
            masks[doc_index][start:end] |= len(occurrences) > 1
    return [
        (*report, mask.sum())
        for report, mask in zip(find_repeated_bytes(rows, n_bytes), masks)
    ]


def repeated_phrases(rows, length):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    return [
        (doc_id, len(words), mask.sum(), b" ".join(compress(words, ~mask)).decode())
        for (doc_id, _), words, mask in zip(
            rows, texts, compute_duplicate_masks(texts, length)
        )
    ]


def find_component_min_ids(ids, edges):
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def shingles(text, width=5):
    words = tuple((text or "").encode().lower().split())
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_jaccard(rows, threshold_pct=75, width=5):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= threshold_pct * len(left_set | right_set)
    ]
    return list(zip(ids, map(len, shingle_sets), find_component_min_ids(ids, edges)))


def cluster_by_cosine(rows, min_cosine=0.98):
    blocks = {}
    for node, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            blocks.setdefault((label, len(values)), {})[node] = values / np.linalg.norm(
                values
            )
    edges = []
    for block in blocks.values():
        nodes = np.array(list(block))
        unit_vectors = np.array(list(block.values()))
        edges += nodes[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    return [
        (ids[node], degrees[node], min_id, ids[node] == min_id)
        for node, min_id in enumerate(find_component_min_ids(ids, edges))
    ]
