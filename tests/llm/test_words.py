"""Tokenization, Viterbi decoding and chain marginals, checked against plain Python reference implementations."""

import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.chains import viterbi_decode, compute_marginals
from airshed.llm.words import (
    WORD_PATTERN,
    WordCodePoints,
    TokenizedTexts,
    lengths_to_bounds,
    chunk_texts,
)

TEXTS = st.lists(
    st.text("ab É\t\n\x0b\x0c\r\x1c\x85\xa0\x00😀", max_size=12), max_size=6
)
BOUNDS = lengths_to_bounds(np.array([4, 0, 1, 6, 3, 0]))


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenization_matches_word_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:])
    tokens = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    assert [tokens[start:stop] for start, stop in pairwise(tokenized.bounds)] == [
        re.findall(WORD_PATTERN, t) for t in texts
    ]
    assert tokenized.followed().tolist() == [
        i for start, stop in pairwise(tokenized.bounds) for i in range(start, stop - 1)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_chunking_does_not_split_texts(texts):
    assert [
        text
        for chunk in chunk_texts(pa.array(texts, pa.string()), 7)
        for text in chunk.to_pylist()
    ] == texts


def test_word_hashes_are_distinct_and_shared_prefix_hashes_match():
    word_hashes, prefix_hashes = WordCodePoints.of(
        pa.array(["abc", "acb", "abd", "ab"])
    ).hashes(2)
    assert len(set(word_hashes)) == 4
    assert (prefix_hashes == prefix_hashes[0]).tolist() == [True, False, True, False]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 2.0, 100.0])
def test_viterbi_matches_brute_force(penalty):
    scores = np.random.default_rng(1).normal(size=(3, BOUNDS[-1]))
    best_path = viterbi_decode(scores, np.arange(BOUNDS[-1]), BOUNDS, penalty)
    for start, stop in pairwise(BOUNDS):
        paths = [
            np.array(states, int) for states in product(range(3), repeat=stop - start)
        ]
        path_scores = [
            scores[p, np.arange(start, stop)].sum()
            - penalty * np.count_nonzero(np.diff(p))
            for p in paths
        ]
        assert best_path[start:stop].tolist() == paths[np.argmax(path_scores)].tolist()


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 1.5])
def test_marginals_match_brute_force(coupling):
    scores = np.random.default_rng(2).normal(size=BOUNDS[-1])
    marginals, pair_expectation = compute_marginals(scores, BOUNDS, coupling)
    for start, stop in pairwise(BOUNDS):
        tag_sequences = np.array(list(product([0, 1], repeat=stop - start)))
        pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ scores[start:stop] + coupling * pair_counts)
        assert marginals[start:stop] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        pair_expectation -= weights @ pair_counts / weights.sum()
    assert pair_expectation == pytest.approx(0, abs=1e-9)
