"""Tests for language identification, using synthetic languages."""

import random

import pytest

from airshed.llm.language import LanguageModel
from tests.llm.build import (
    collect_by_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "sch pf ung ach tz", "cc": "да не ко лу ми"}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    return generate_text(random.Random(seed), num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(language, 200, seed), language)
        for language in SYLLABLES
        for seed in range(1, 4)
    ]
    edge_case_rows = [(None, None, "aa"), (9, "xxx", None), (9, "", "dd")]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + edge_case_rows))
    )


def test_spans_cover_mixed_text_and_split_at_language_boundaries(spark, model):
    segments = [
        f" 😀 {generate_language_text('aa', 30)} 12 ",
        f"{generate_language_text('cc', 5)}\n",
        f"{generate_language_text('bb', 65)}!",
    ]
    [row] = model.label(make_documents(spark, ["".join(segments)])).collect()
    assert [(span.lang, row.text[span.start : span.end]) for span in row.spans] == list(
        zip(["aa", "cc", "bb"], segments)
    )
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.65))


def test_switch_penalty_controls_single_word_spans(spark, model):
    docs_df = make_documents(
        spark,
        [f"{generate_language_text('aa', 20)} ach {generate_language_text('aa', 20)}"],
    )
    assert [
        len(model.label(docs_df, penalty).first().spans) for penalty in (1.0, 20.0)
    ] == [3, 1]


def test_unseen_characters_fall_back_to_script(spark, model):
    rows = collect_by_id(model.label(make_documents(spark, ["ЩЪЭ", "ก ข"])))
    assert (rows[0].lang_pred, rows[0].score) == ("cc", 1.0)
    assert rows[1].lang_pred in SYLLABLES and rows[1].score == pytest.approx(
        1 / 3, abs=0.01
    )


def test_edge_case_rows(spark, model):
    tied_text = f"{generate_language_text('bb', 20)} {generate_language_text('aa', 20)}"
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 😀",
        generate_language_text("bb", 60_000),
        tied_text,
        tied_text,
    ]
    rows = model.label(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    ).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 4 + ["bb", "aa", "aa"]
    assert [(row.score, row.spans) for row in rows[:4]] == [(0, [])] * 4
    assert rows[-1] == rows[-2] and rows[0]["_row"] == rows[0]["odd.name"] == "extra"
    assert model.languages == ("aa", "bb", "cc")


def test_empty_tables(spark, model):
    assert model.label(make_documents(spark, [])).count() == 0
    assert model.label(make_documents(spark, [None])).first().lang_pred == "und"
    assert (
        LanguageModel.fit(make_documents(spark, []))
        .label(make_documents(spark, ["some words"]))
        .first()
        .lang_pred
        == "und"
    )
