"""Plain Python reference implementations of the exact operators. Documents are ordered lists of (id, text) pairs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

Documents = list[tuple[int, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def compute_base_counts(text: str | None) -> tuple:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows(tokens, 5))
        if counts[window] > 1
        for offset in range(5)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    is_low_quality = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(
        tokens
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        is_low_quality,
    )


def _build_keep_mask(length: int, starts: list[int], width: int) -> list[bool]:
    keep_mask = [True] * length
    for start in starts:
        keep_mask[start : start + width] = [False] * width
    return keep_mask


def remove_duplicate_byte_spans(
    documents: Documents, width: int
) -> list[tuple[bytes, int]]:
    """Remove all occurrences of duplicate byte windows; return each document's remaining bytes and removed span count."""
    texts = [(text or "").encode() for _, text in documents]
    counts = Counter(hash(window) for text in texts for window in windows(text, width))
    results = []
    for text in texts:
        duplicate_starts = [
            start
            for start, window in enumerate(windows(text, width))
            if counts[hash(window)] > 1
        ]
        keep_mask = _build_keep_mask(len(text), duplicate_starts, width)
        span_count = sum(
            prev and not current for prev, current in zip([True, *keep_mask], keep_mask)
        )
        results.append(
            (bytes(byte for byte, keep in zip(text, keep_mask) if keep), span_count)
        )
    return results


def remove_duplicate_word_spans(documents: Documents, width: int) -> list[list[str]]:
    """Return each document's words after removing all windows that occurred earlier in the corpus."""
    seen, results = set(), []
    for _, text in documents:
        tokens, duplicate_starts = tuple(words(text)), []
        for start, window in enumerate(windows(tokens, width)):
            if window in seen:
                duplicate_starts.append(start)
            seen.add(window)
        results.append(
            [
                word
                for word, keep in zip(
                    tokens, _build_keep_mask(len(tokens), duplicate_starts, width)
                )
                if keep
            ]
        )
    return results


def shingles(text: str | None, width: int) -> frozenset:
    tokens = tuple(word.encode().lower() for word in words(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(
    documents: Documents, width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return (id, shingle count, component, keep flag) per document, by Jaccard similarity of all pairs sharing a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in documents}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    roots = components(
        shingle_sets,
        (
            (a, b)
            for a, b in pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
        ),
    )
    return [
        (doc_id, len(doc_shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]
