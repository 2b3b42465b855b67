"""Test the Jaccard join's connected components against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from reelwise.llm import jaccard_join
from reelwise.llm.components import connected_components
from reelwise.llm.jaccard_join import choose_size_boundary, find_near_duplicates
from reelwise.sources.literals import literal_table
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    canonicalize_rows,
    split_words,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 4
        ).split()
    return " ".join(words)


def near_duplicate_rows():
    rng = random.Random(3)
    texts = [
        "One two",
        "one\tTWO",
        "ÉTÉ",
        "été",
        "a a a a a a",
        "a a a a",
        "a b a b a b",
        "b a b a b",
    ]
    for length, num_copies in [
        (9, 6),
        (12, 8),
        (25, 12),
        (60, 12),
        (150, 70),
        (900, 4),
    ]:
        base = random_text(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + length // 25))
            for _ in range(num_copies)
        ]
    chain = random_text(rng, 200).split()
    texts += [" ".join(chain[start : start + 40]) for start in range(0, 120, 3)]
    texts += [" ".join(chain[170 : 170 + length]) for length in (8, 9, 10, 20, 23, 28)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def reference_components(rows, n, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - n + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + n]) for start in starts})
    components = [{row} for row in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        yield doc_id, len(shingles), min(
            {rows[row][0] for row in component} - {None}, default=None
        )


@pytest.mark.parametrize(
    ("n", "percent", "boundary", "slice_sets"),
    [(4, 85, None, 400), (5, 80, 36, 5), (4, 85, 1000, 400)],
    ids=["by_cost", "crowded", "all_small"],
)
def test_components_match_brute_force(
    spark, monkeypatch, n, percent, boundary, slice_sets
):
    monkeypatch.setattr(jaccard_join, "SLICE_SETS", slice_sets)
    rows = near_duplicate_rows()
    result = find_near_duplicates(documents(spark, rows), n, percent, boundary)
    actual = result.select("doc_id", "n_shingles", "component_id").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_components(rows, n, percent)
    )


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(doc_frequency):
        rows = [
            (size, [doc_frequency] * size)
            for size in (5, 20, 80, 320, 1280)
            for _ in range(400)
        ]
        return choose_size_boundary(
            literal_table(spark, rows, "size long, holders array<long>"), 85
        )

    assert compute_boundary(2) < 20 < compute_boundary(200) < 320


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [*zip(nodes, nodes[1:]), (1000, 1001), (1001, 1000), (2000, 2000)]
    actual = connected_components(
        literal_table(spark, edges, "node long, root long")
    ).collect()
    assert canonicalize_rows(actual) == canonicalize_rows(
        [(n, min(nodes)) for n in sorted(nodes)[1:]] + [(1001, 1000)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
