"""Test induced suffix sorting against a naive sort, and byte-span deduplication against brute-force window counts."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest

from leadflow.llm.external_memory import SuffixQueue, Workspace
from leadflow.llm.induced_sorting import sort_suffixes
from leadflow.llm.queries import suffix_array_dedup
from leadflow.llm.suffix_dedup import remove_duplicate_spans
from tests.llm.brute_force import remove_duplicate_byte_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    sort_rows,
    read_documents,
)


def test_queue_returns_spilled_items_in_priority_order(tmp_path):
    queue = SuffixQueue(
        Workspace(str(tmp_path), capacity=16, block=5), 200, np.int32, np.uint8
    )
    for priorities in np.sort(
        np.random.default_rng(1).permutation(200).reshape(20, 10)
    ):
        queue.push(priorities, priorities * 2, priorities % 7)
    popped = [
        pair
        for positions, prefixes in queue.drain()
        for pair in zip(positions, prefixes)
    ]
    assert popped == [(priority * 2, priority % 7) for priority in range(200)]


@pytest.mark.parametrize(("capacity", "block"), [(9, 4), (64, 100), (1 << 20, 1 << 10)])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, capacity, block):
    rng = random.Random(capacity)
    fibonacci = [[1], [1, 2]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        rng.choices(range(1, alphabet_size), k=length)
        for alphabet_size in (2, 3, 30)
        for length in (0, 1, 2, 3, 17, 200)
    ]
    for text in (*texts, *(text[:7] * 20 + text for text in texts), fibonacci[-1]):
        text, max_lcp = [*text, 0], rng.choice([1, 6, 300])
        actual = sort_suffixes(
            np.array(text, np.int16),
            30,
            max_lcp,
            Workspace(str(tmp_path), capacity, block),
        )
        suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
        lcp_array = [
            min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]])))
            for a, b in zip(suffix_array, suffix_array[1:])
        ]
        assert (actual.positions.tolist(), actual.prefixes.tolist()) == (
            suffix_array,
            [0, *lcp_array, 0],
        )


def test_external_sort_bounds_peak_memory_when_text_exceeds_capacity(tmp_path):
    text = np.frombuffer(
        TextGenerator(1).text(50_000).encode() * 2 + b"\0", np.uint8
    ).astype(np.int16)
    expected = sort_suffixes(text, 256, 200, Workspace(str(tmp_path)))
    tracemalloc.start()
    actual = sort_suffixes(
        text, 256, 200, Workspace(str(tmp_path), capacity=1 << 13, block=1 << 11)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(map(np.array_equal, actual, expected))
    assert peak_bytes < expected.positions.nbytes / 2 and not os.listdir(tmp_path)


@pytest.mark.parametrize(
    "settings",
    [
        {"window": 200},
        {"window": 40, "shard_bytes": 1, "memory_items": 1000},
        {"window": 40, "max_picks": 5},
        {"window": 3},
    ],
)
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, settings):
    generator = TextGenerator(2)
    long_text = generator.text(120_000) if settings["window"] == 200 else ""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generator.patchwork(150),
                "z" * 201,
                "y" * 200,
                long_text + long_text[5000:9000],
            ]
        )
    )
    result = remove_duplicate_spans(documents(spark, rows), **settings).selectExpr(
        "*", "size(spans) AS n_spans"
    )
    assert collect_by_doc_id(result, "remaining", "n_spans") == dict(
        enumerate(remove_duplicate_byte_spans(rows, settings["window"]))
    )


def test_rows_count_as_one_document_only_when_id_and_text_match(spark):
    first = TextGenerator(3).text(100)
    second = TextGenerator(4).text(100)
    rows = [(1, first), (1, first), (2, second), (None, second), (2, "other")]
    deduped_rows = (
        remove_duplicate_spans(documents(spark, rows))
        .selectExpr("doc_id", "string(remaining)")
        .collect()
    )
    assert sort_rows(deduped_rows) == sort_rows(
        [(1, first), (1, first), (2, ""), (None, ""), (2, "other")]
    )


def test_query_matches_brute_force(spark, sample):
    rows = read_documents(sample.folder)
    assert collect_by_doc_id(
        suffix_array_dedup(spark, sample.folder),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            n_spans,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (remaining_bytes, n_spans) in zip(
            rows, remove_duplicate_byte_spans(rows, 200)
        )
    }
