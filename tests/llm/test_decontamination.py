"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from airshed.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.build import (
    collect_by_id,
    documents,
    make_documents,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force(text, items, window):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        width = min(window, len(item))
        windows = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + width]) in windows
        ):
            hit_positions |= set(range(start, start + width))
            matched_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids), sorted(hit_positions)


def assert_matches_brute_force(spark, window, gram, item_lengths):
    # A three-word vocabulary makes repeated k-grams and ties within a window common.
    rng = random.Random(window)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é1", "b"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(num_words)
        )

    items = [(7 + i, make_random_text(length)) for i, length in enumerate(item_lengths)]
    texts = [
        make_random_text(rng.randrange(300))
        + rng.choice(items)[1][rng.randrange(9) :]
        + make_random_text(i % 4)
        for i in range(60)
    ]
    texts += [item for _, item in items] + [
        make_random_text(length) for length in range(12)
    ]
    marked_by_id = collect_by_id(
        mark_contamination(
            make_documents(spark, texts),
            spark.createDataFrame(items, ITEMS_SCHEMA),
            window,
            gram,
        )
    )
    for doc_id, text in enumerate(texts):
        row = marked_by_id[doc_id]
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, row.n_hit, row.item_ids, hit_positions) == brute_force(
            text, items, window
        )


@pytest.mark.parametrize(
    ("window", "gram", "item_lengths"),
    [
        (10, 5, [10, 11, 40, 25]),
        (10, 5, [0, 1, 4, 5, 8, 30]),
        (6, 6, [6, 20]),
        (50, 3, [50, 80]),
    ],
)
def test_finds_all_matching_windows(spark, window, gram, item_lengths):
    assert_matches_brute_force(spark, window, gram, item_lengths)


def test_benchmark_too_large_to_broadcast(spark, small_broadcasts, small_tasks):
    assert_matches_brute_force(spark, 8, 2, [7, 30, 30])


def test_edge_case_rows(spark):
    passage = "one two three four five six seven eight nine zéro"
    items = [
        (10, passage),
        (10, passage),
        (9, passage.title()),
        (None, "no id"),
        (1, None),
        (2, "?!"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, passage.upper()),
        (4, passage),
        (4, passage),
        (4, "clean"),
        (None, "No-ID"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "id"), (5, "so " * 100_000 + passage)])
    )
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEMS_SCHEMA))
    marked_df = mark_contamination(docs_df, benchmark_df).selectExpr(
        "coalesce(doc_id, 0)", "n_words", "n_hit", "item_ids"
    )
    assert sorted(map(tuple, marked_df.collect())) == [
        *[
            (0, 1, 0, []),
            (0, 2, 2, []),
            (1, 0, 0, []),
            (2, 0, 0, []),
            (3, 10, 0, []),
            (4, 1, 0, []),
        ],
        *[
            (4, 10, 10, ["10", "9"]),
            (4, 10, 10, ["10", "9"]),
            (5, 100_010, 10, ["10", "9"]),
        ],
    ]
    clean_rows = {
        row
        for row in docs_df.collect()
        if row.text in (None, "", passage.upper(), "clean", "id")
    }
    assert set(drop_contaminated(docs_df, benchmark_df).collect()) == clean_rows


def test_empty_tables_and_invalid_parameters(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert mark_contamination(make_documents(spark, []), benchmark_df).count() == 0
    assert (
        mark_contamination(make_documents(spark, ["a b"]), benchmark_df.limit(0))
        .first()
        .n_hit
        == 0
    )
    with pytest.raises(ValueError, match="gram"):
        mark_contamination(make_documents(spark, []), benchmark_df, window=3, gram=4)
