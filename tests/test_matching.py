"""Test the graph and similarity operators against brute-force results on random input."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadflow.operators.graphs import connected_components, resolve_terminal_nodes
from leadflow.operators.similarity import (
    most_similar_set,
    find_lsh_candidates,
    match_within_one_edit,
)
from leadflow.plans.matching import (
    contact_identity_clusters,
    website_redirect_resolution,
)
from leadflow.storage import pinned
from tests.support import collect_rows


def create_single_column_df(spark, values, schema):
    return pinned(
        spark.createDataFrame([(value,) for value in values], schema).coalesce(2)
    )


def generate_single_edit_variants(text, positions):
    return {
        text[:i] + char + text[i + deleted :]
        for i in positions
        for char in ("", *"abc")
        for deleted in (0, 1)
    }


def test_connected_components_handles_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *[(1000, leaf) for leaf in range(1001, 1300)],
        (5000, 5000),
    ]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    expected = []
    for edge in ({a, b} for a, b in edges if a != b):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in actual) == sorted(map(sorted, expected))


def test_resolve_terminal_nodes_matches_traversal_and_detects_cycles(spark):
    rng = random.Random(2)
    links = {node: node + 1 for node in range(150)} | {
        node: rng.randrange(1000, 1210) for node in range(1000, 1200)
    }
    links |= {2000: 2000, 2001: 2002, 2002: 2001, 2003: 2001}

    def traverse(node):
        for hops in range(1, len(links) + 1):
            node = links[node]
            if node not in links:
                return node, hops
        return None

    actual = resolve_terminal_nodes(
        spark.createDataFrame(list(links.items()), "node int, target int")
    ).collect()
    assert len(actual) == len(links)
    assert {
        row.node: (row.target, row.hops) if row.ended else None for row in actual
    } == {node: traverse(node) for node in links}


def test_components_remain_readable_after_intermediate_data_cleanup(spark):
    components_df = connected_components(spark.sql("SELECT 1 AS a, 2 AS b"))
    for _ in range(2):
        assert collect_rows(
            components_df.selectExpr("count(node)", "count(DISTINCT component)")
        ) == [(2, 1)]


def test_resolved_paths_remain_readable_after_intermediate_data_cleanup(spark):
    paths_df = resolve_terminal_nodes(
        spark.sql("SELECT * FROM VALUES (1, 2), (2, 3) AS links(node, target)")
    )
    for _ in range(2):
        assert collect_rows(paths_df.orderBy("node")) == [
            (1, 3, 2, True),
            (2, 3, 1, True),
        ]


def test_emails_sharing_contact_ids_form_one_identity_cluster(spark, make_tables):
    # The email addresses are synthetic.
    a, b, c, unlinked = (f"{name}@firm.example" for name in "abcd")
    activities = [
        {
            "activity_id": activity_id,
            "revision": 1,
            "is_deleted": False,
            "contact_id": contact_id,
            "email": email,
        }
        for activity_id, (contact_id, email) in enumerate(
            [(1, a), (1, b), (2, b), (2, c), (None, c), (None, unlinked)]
        )
    ]
    clusters_df = contact_identity_clusters(
        spark, make_tables(crm_activities=activities).folder
    )
    assert sorted(collect_rows(clusters_df)) == [
        (a, a, 3, 2, 5),
        (b, a, 3, 2, 5),
        (c, a, 3, 2, 5),
        (unlinked, unlinked, 1, 0, 1),
    ]


def test_redirects_are_classified_as_resolved_dead_end_or_loop(spark, make_tables):
    # The hostnames are synthetic.
    redirects = {
        "a.example": "b.example",
        "b.example": "c.example",
        "d.example": "x.example",
        "e.example": "e.example",
    }
    pages = [
        {
            "page_id": page_id,
            "url": f"https://{host}/",
            "http_status": 301,
            "redirect_url": f"https://{target}/",
        }
        for page_id, (host, target) in enumerate(redirects.items())
    ]
    pages.append({"page_id": 9, "url": "https://c.example/", "http_status": 200})
    assert sorted(
        collect_rows(
            website_redirect_resolution(spark, make_tables(company_pages=pages).folder)
        )
    ) == [
        ("a.example", "resolved", "c.example", 9, 2),
        ("b.example", "resolved", "c.example", 9, 1),
        ("c.example", "resolved", "c.example", 9, 0),
        ("d.example", "dead_end", None, None, None),
        ("e.example", "loop", None, None, None),
    ]


def test_match_within_one_edit_finds_all_pairs_for_short_and_long_strings(spark):
    short_texts = [
        "".join(letters)
        for length in range(1, 5)
        for letters in product("ab", repeat=length)
    ]
    long_text = "".join(random.Random(3).choices("abc", k=150))
    texts = {
        *short_texts,
        *generate_single_edit_variants(long_text, [0, 1, 70, 71, 149]),
    }
    expected = [
        (text, other, int(text != other))
        for text in texts
        for other in texts & generate_single_edit_variants(text, range(len(text) + 1))
    ]
    probes_df = create_single_column_df(spark, texts, "probe string")
    assert sorted(
        collect_rows(match_within_one_edit(probes_df, probes_df.toDF("known")))
    ) == sorted(expected)


def generate_similar_sets(count, min_size, max_size, seed):
    """Generate perturbed copies of ``count / 4`` base sets, sampled from 144 items with highly skewed frequencies."""
    base_rng = random.Random(0)
    variant_rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 145)]

    def sample_set(rng, size, items=()):
        items = set(items)
        while len(items) < size:
            items.update(rng.choices(range(144), weights))
        return frozenset(items)

    base_sets = [
        sample_set(base_rng, base_rng.randint(min_size, max_size))
        for _ in range(count // 4)
    ]
    copies = (variant_rng.choice(base_sets) for _ in range(count))
    return {
        sample_set(
            variant_rng,
            len(items),
            variant_rng.sample(
                sorted(items), len(items) * variant_rng.randint(7, 10) // 10
            ),
        )
        for items in copies
    }


@pytest.mark.parametrize("sizes", [(1, 12), (13, 40)])
def test_most_similar_set_finds_near_best_match_for_90_percent_of_matchable_probes(
    spark, sizes
):
    probes, known = (generate_similar_sets(800, *sizes, seed) for seed in (1, 2))
    max_similarity = {
        probe: max(len(probe & other) / len(probe | other) for other in known)
        for probe in probes
    }
    matches_df = most_similar_set(
        create_single_column_df(spark, map(sorted, probes), "probe array<int>"),
        create_single_column_df(spark, map(sorted, known), "known array<int>"),
    )
    pairs = [
        (frozenset(row.probe), frozenset(row.known), row.similarity)
        for row in matches_df.collect()
    ]
    assert all(
        similarity == len(a & b) / len(a | b) >= 0.5 for a, b, similarity in pairs
    )
    num_within_tolerance = sum(
        max_similarity[probe] - similarity <= 0.1 for probe, _, similarity in pairs
    )
    assert (
        num_within_tolerance
        >= 0.9 * sum(similarity >= 0.5 for similarity in max_similarity.values())
        > 300
    )


def generate_independent_sets(count, min_size, max_size, seed):
    """Return a sorted list of distinct sorted tuples, sampled from 144 items with highly skewed frequencies."""
    rng = np.random.default_rng(seed)
    permutations = np.argsort(rng.exponential(np.arange(1, 145), (count, 144)))
    sizes = rng.integers(min_size, max_size + 1, count)
    return sorted(
        {
            tuple(sorted(permutation[:size].tolist()))
            for permutation, size in zip(permutations, sizes)
        }
    )


def brute_force_best_matches(probes, known):
    membership_matrix = np.zeros((144, len(known)), np.int8)
    for i, items in enumerate(known):
        membership_matrix[list(items), i] = 1
    sizes = membership_matrix.sum(axis=0)
    for probe in probes:
        intersection_sizes = membership_matrix[list(probe)].sum(axis=0)
        similarities = intersection_sizes / (len(probe) + sizes - intersection_sizes)
        if similarities.max() >= 0.5:
            yield probe, known[similarities.argmax()], similarities.max()


def collect_matches(spark, probes, known):
    matches_df = most_similar_set(
        create_single_column_df(spark, map(list, probes), "probe array<int>"),
        create_single_column_df(spark, map(list, known), "known array<int>"),
    )
    return sorted(
        (tuple(row.probe), tuple(row.known), row.similarity)
        for row in matches_df.collect()
    )


def test_most_similar_set_matches_brute_force_on_large_skewed_input(spark):
    probes = generate_independent_sets(600, 13, 13, 1)
    known = generate_independent_sets(20_000, 13, 13, 2)
    expected = list(brute_force_best_matches(probes, known))
    assert len(expected) > 300 and collect_matches(spark, probes, known) == expected


def test_most_similar_set_matches_brute_force_for_mixed_sizes_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("leadflow.operators.similarity._SETS_PER_BLOCK", 16)
    probes = generate_independent_sets(600, 1, 90, 1)
    known = generate_independent_sets(1000, 1, 90, 2)
    assert collect_matches(spark, probes, known) == list(
        brute_force_best_matches(probes, known)
    )


def test_lsh_candidate_count_scales_roughly_linearly(spark):
    def build_candidates(count):
        probes, known = (
            map(sorted, generate_similar_sets(count, 13, 13, seed)) for seed in (1, 2)
        )
        return find_lsh_candidates(
            create_single_column_df(spark, probes, "probe array<int>"),
            create_single_column_df(spark, known, "known array<int>"),
        )

    assert build_candidates(8000).count() < 2.5 * build_candidates(4000).count()
