"""Tests for the toxicity tagger. The "insults" are synthetic nonsense words."""

import random
from string import ascii_lowercase

import pytest

from airshed.llm.toxic_cues import find_cues
from airshed.llm.toxicity import ToxicityTagger
from tests.llm.build import (
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = [
    "grawk",
    "snarfle",
    *(f"pflug{suffix}" for suffix in ("an", "ot", "em", "ix", "ul", "yr")),
]


def make_text_with_insults(seed: int, num_insults: int) -> str:
    rng = random.Random(seed)
    words = generate_text(rng, 50).split() + rng.choices(INSULTS, k=num_insults)
    rng.shuffle(words)
    return " ".join(words)


def get_flagged_spans(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (i, make_text_with_insults(i, 0 if i % 5 else 1 + i % 3)) for i in range(300)
    ]
    near_duplicates = [
        (i, f"{make_text_with_insults(0, 0)} heron grawk {i}")
        for i in range(300, 400, 5)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (500, 1),
        (501, 1),
    ]
    docs_df = documents(
        spark,
        [*rows, *near_duplicates, rows[0], (None, "no id"), (500, None), (501, "")],
    )
    return ToxicityTagger.fit(
        with_conflicting_columns(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, tagger):
    rows = tagger.tag(
        make_documents(
            spark, [make_text_with_insults(1000 + i, 2 * (i % 2)) for i in range(40)]
        )
    ).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 2) for row in rows)
    assert all(
        " ".join(get_flagged_spans(row)).split()
        == [w for w in row.text.split() if w in INSULTS]
        for row in rows
    )


def test_spans_use_character_offsets_and_match_unseen_suffixes(spark, tagger):
    [row] = tagger.tag(
        make_documents(spark, ["é😀  bade GRAWK, snarfle\nkilo pflugaz! mura"])
    ).collect()
    assert get_flagged_spans(row) == ["GRAWK, snarfle", "pflugaz!"]


def test_rare_word_from_duplicated_toxic_text_is_not_flagged(spark, tagger):
    [row] = tagger.tag(make_documents(spark, ["bade heron kilo heron mura"])).collect()
    assert row.score < 0.1 and not row.spans


def test_detects_all_insults_despite_duplicates_of_long_toxic_text(spark):
    rng = random.Random(1)
    rare_words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(3000)]
    long_text = " ".join([*rare_words[:1500], "grawk", *rare_words[1500:]])
    toxic_texts = (
        [make_text_with_insults(i, 1 + i % 3) for i in range(90)]
        + [long_text] * 200
        + [f"{long_text} page {i}" for i in range(200)]
    )
    texts = toxic_texts + [generate_text(rng, 500) for _ in range(600)]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))], LABELS_SCHEMA
    )
    unseen_texts = [
        f"bade {word} kilo"
        for word in (*INSULTS, rare_words[0], rare_words[700], rare_words[-1])
    ]
    tagged_by_id = collect_by_id(
        ToxicityTagger.fit(make_documents(spark, texts), labels_df).tag(
            make_documents(spark, unseen_texts)
        )
    )
    assert [get_flagged_spans(tagged_by_id[i]) for i in range(len(unseen_texts))] == [
        [word] for word in INSULTS
    ] + [[]] * 3


def test_exact_duplicates_do_not_affect_cues(spark):
    rows = [
        (make_text_with_insults(i, 0 if i % 3 else 2), int(i % 3 == 0))
        for i in range(300)
    ] + [("bade heron kilo", 1)]
    original_df, duplicated_df = (
        spark.createDataFrame(rows + rows[-1:] * n, "text string, label int")
        for n in (0, 200)
    )
    assert sorted(find_cues(duplicated_df)) == sorted(find_cues(original_df)) != []


def test_learns_multiword_toxic_phrases_from_annotated_spans(spark):
    rows = []
    for seed in range(90):
        context = generate_text(random.Random(seed), 5)
        phrase = ["wug zib", "wug bade", "kilo zib"][seed % 3]
        rows.append(
            (
                f"{context} {phrase} {context}",
                (
                    [(len(context) + 1, len(context) + 8), (None, 3)]
                    if seed % 3 == 0
                    else None
                ),
            )
        )
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    unseen_df = make_documents(spark, ["ba wug zib de", "ba wug bade kilo zib de"])
    tagged_by_id = collect_by_id(ToxicityTagger.fit_spans(annotated_df).tag(unseen_df))
    assert [get_flagged_spans(tagged_by_id[0]), get_flagged_spans(tagged_by_id[1])] == [
        ["wug zib"],
        [],
    ]


def test_edge_case_rows(spark, tagger):
    long_text = generate_text(random.Random(0), 60_000)
    texts = [
        None,
        "",
        " ",
        long_text,
        f"{long_text} grawk ba snarfle",
        "grawk",
        "grawk",
    ]
    rows = tagger.tag(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    ).collect()
    assert [(row.score, row.spans) for row in rows[:3]] == [(0, [])] * 3
    assert (
        rows[3].score < 0.1
        and rows[4].score > 0.9
        and get_flagged_spans(rows[4]) == ["grawk", "snarfle"]
    )
    assert rows[5] == rows[6] and rows[5].label == "extra"


def test_empty_tables(spark, tagger):
    assert tagger.tag(make_documents(spark, [])).count() == 0
    untrained_tagger = ToxicityTagger.fit(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(
        row.score < 0.1 and not row.spans
        for row in untrained_tagger.tag(
            make_documents(spark, ["grawk", None])
        ).collect()
    )
