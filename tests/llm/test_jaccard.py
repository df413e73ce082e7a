"""Tests for the Jaccard join and its candidate pruning against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from airshed.llm.jaccard import JaccardJoin
from airshed.llm.set_relations import iter_candidate_pairs
from airshed.llm.words import WORD_PATTERN
from tests.llm.build import documents, make_documents, with_conflicting_columns


def brute_force(texts, width, threshold):
    """Compute the expected ``components`` and ``link_counts`` rows by comparing all pairs."""
    tokenized = [
        re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        for text in texts
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label) for i, label in enumerate(component_ids)
    ], list(enumerate(link_counts))


def make_near_duplicates(seed):
    """Generate texts by randomly editing earlier ones, so similarities fall above and below the threshold."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(400)}" for _ in range(length)]
        for length in (3, 12, 40, 90, 90, 150)
    ]
    for _ in range(220):
        words = list(rng.choice([texts[3], rng.choice(texts), texts[-1]]))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = [
                f"W{rng.randrange(400)}" for _ in range(rng.randrange(4))
            ]
        texts.append(words)
    rng.shuffle(texts)
    return [rng.choice([" ", "\n\t"]).join(words) for words in texts]


def assert_matches_brute_force(spark, texts, width, threshold, **limits):
    join = JaccardJoin(make_documents(spark, texts), width, threshold, **limits)
    expected_components, expected_link_counts = brute_force(texts, width, threshold)
    assert sorted(map(tuple, join.components().collect())) == expected_components
    assert sorted(map(tuple, join.link_counts().collect())) == expected_link_counts


def test_block_skipping_preserves_all_candidate_pairs():
    rng = np.random.default_rng(0)
    sizes = rng.integers(20, 28, 60)
    is_probe = rng.random(60) < 0.8
    is_indexed = rng.random(60) < 0.6
    max_match_sizes = sizes + rng.integers(-5, 6, 60)
    eligible_pairs = {
        (a, b)
        for a, b in np.ndindex(60, 60)
        if sizes[b] <= sizes[a] <= max_match_sizes[b] and sizes[b] <= max_match_sizes[a]
    }
    actual_pairs = list(
        zip(
            *iter_candidate_pairs(sizes, max_match_sizes, is_probe, is_indexed),
            strict=True,
        )
    )
    assert sorted(actual_pairs) == sorted(
        (a, b) for a, b in eligible_pairs if is_probe[a] and is_indexed[b]
    )


def test_links_are_exact_when_posting_lists_and_groups_are_split(spark):
    assert_matches_brute_force(
        spark, make_near_duplicates(1), 5, 0.8, tile_entries=4, pack_members=3
    )


def test_links_are_exact_with_custom_parameters_and_no_broadcast(
    spark, small_broadcasts
):
    assert_matches_brute_force(spark, make_near_duplicates(2), 2, 0.9)


def test_boilerplate_heavy_near_duplicates_avoid_all_pairs_comparison(spark):
    def make_words(prefix, count):
        return [f"{prefix}-{i}" for i in range(count)]

    boilerplate = make_words("footer", 170)
    original = make_words("story", 30) + boilerplate
    near_duplicates = [
        [*original[: 5 + n % 190], f"edit-{n}", *original[6 + n % 190 :]]
        for n in range(600)
    ]
    texts = [
        *near_duplicates,
        original,
        *(make_words(n, 28) + boilerplate for n in range(900)),
    ]
    join = JaccardJoin(make_documents(spark, map(" ".join, texts)))
    assert [row.component_id for row in sorted(join.components().collect())] == [
        0
    ] * 601 + [*range(601, 1501)]
    assert join.candidates.count() < len(texts)


def test_edge_case_rows(spark):
    def make_number_text(stop):
        return " ".join(map(str, range(stop)))

    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "A b"),
        (4, "A b"),
        (5, "a\tB"),
        (6, "É"),
        (7, "é"),
        (None, "a b"),
    ]
    rows += [
        (8, "one text"),
        (8, "two texts"),
        (9, "TWO texts"),
        (10, make_number_text(12)),
        (11, make_number_text(14)),
    ]
    rows += [
        (12, make_number_text(17)),
        (13, make_number_text(60_000)),
        (-14, make_number_text(59_000)),
    ]
    join = JaccardJoin(with_conflicting_columns(documents(spark, rows)))
    assert sorted(
        map(tuple, join.components().collect()), key=lambda row: row[0] or 0
    ) == [
        (-14, 58_996, -14),
        (None, 1, None),
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 8),
        ],
        *[(10, 8, 10), (11, 10, 10), (12, 13, 12), (13, 59_996, -14)],
    ]
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == join.documents.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        -14,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
    ]


def test_empty_table_and_invalid_threshold(spark):
    assert JaccardJoin(make_documents(spark, [])).components().count() == 0
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(make_documents(spark, []), threshold=0)
