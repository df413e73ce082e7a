"""Tests for the corpus pipeline, using sample documents with injected test cases."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from airshed.llm.token_shards import TokenShards
from airshed.sources.scratch import stage_to_parquet
from tests.llm.build import documents, with_conflicting_columns


def run_stages(spark, docs_df, data_dir):
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes, docs_df = docs_df.dtypes, stage_to_parquet(
            stage(spark, docs_df, data_dir)
        )
        assert name == "tokens" or docs_df.dtypes == input_dtypes
        counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    return counts_by_stage


@pytest.fixture(scope="module")
def good_texts(sample):
    labelled_pdf = pd.read_parquet(f"{sample}/documents.parquet").merge(
        pd.read_parquet(f"{sample}/labels.parquet")
    )
    high_quality_pdf = labelled_pdf[
        (labelled_pdf.quality == 1)
        & (labelled_pdf.lang == "en")
        & labelled_pdf.n_chars.between(2000, 6000)
    ]
    # Reverse the word order so that no passage overlaps with the benchmark.
    return [" ".join(reversed(text.split())) for text in high_quality_pdf.text]


def test_each_stage_handles_injected_and_edge_case_rows(spark, sample, good_texts):
    first, second, third, fourth, fifth, *remaining = good_texts
    benchmark_text = pd.read_parquet(f"{sample}/benchmark.parquet").text[2]
    rows = [
        (1, first),
        (1, first),
        (2, f"{first} the end"),
        (3, second.upper().replace(" ", "!! ")),
    ]
    rows += [(4, None), (5, "")]
    rows += [
        (6, f"{third} {benchmark_text}"),
        (None, fourth),
        (7, fifth, "en", "rare"),
        (8, " ".join(remaining), "en", "vast"),
    ]
    counts_by_stage = run_stages(
        spark, with_conflicting_columns(documents(spark, rows)), sample
    )
    assert counts_by_stage["quality"] == Counter([1, 1, 2, 6, None, 7, 8])
    assert counts_by_stage["near_duplicates"] == Counter([1, 6, None, 7, 8])
    assert counts_by_stage["decontamination"] == Counter([1, None, 7, 8])
    assert counts_by_stage["mixing"] - Counter([8, 8]) == Counter(
        [1, None, 7] * 2
    ) and counts_by_stage["mixing"][8] in (1, 2)
    assert counts_by_stage["tokens"] == counts_by_stage["mixing"]


def test_no_documents(spark, tiny):
    assert not any(run_stages(spark, documents(spark, []), tiny).values())


def test_run_writes_contiguous_shards_to_output_dir(spark, tiny, tmp_path):
    result_pdf = (
        corpus_pipeline.run(spark, tiny, str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values("start")
    )
    assert (
        result_pdf.doc_id.is_monotonic_increasing
        and 100 < result_pdf.doc_id.nunique() < len(result_pdf)
    )
    assert list(result_pdf.start) == list(
        result_pdf.n_tokens.cumsum() - result_pdf.n_tokens
    )
    assert (
        sum(
            row.n_tokens
            for row in TokenShards(spark, str(tmp_path)).manifest().collect()
        )
        == result_pdf.n_tokens.sum()
    )
