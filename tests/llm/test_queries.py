"""Tests for the corpus queries on the sample tables, checked against SQL definitions or held-out labels."""

import duckdb
import pandas as pd
import pytest

from airshed.llm import definitions, queries
from tests.compare import assert_same_rows


def held_out(spark, query, data_dir, ground_truth_table):
    result_pdf = query(spark, data_dir).toArrow().to_pandas()
    assert sorted(result_pdf.doc_id) == sorted(
        pd.read_parquet(f"{data_dir}/documents.parquet").doc_id
    )
    assert result_pdf.score.between(0, 1).all()
    return result_pdf[result_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/{ground_truth_table}.parquet")
    )


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "archived_pages", "source_mix", "benchmark_overlap"],
)
def test_exact_queries_match_sql_definitions(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(definitions, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample), expected)


def test_held_out_language_accuracy(spark, sample):
    held_out_pdf = held_out(spark, queries.document_languages, sample, "documents")
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98


def test_held_out_quality_recall_per_class(spark, sample):
    held_out_pdf = held_out(spark, queries.quality_scores, sample, "labels")
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    held_out_pdf = held_out(
        spark, queries.toxicity_scores, str(data_root / "sf0.1"), "labels"
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.85 * held_out_pdf.toxic.sum()
        and true_positives >= 0.9 * held_out_pdf.predicted.sum()
    )


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.quality_scores, queries.toxicity_scores],
)
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, tiny, tmp_path, query
):
    baseline = query(spark, tiny).drop("spans").toArrow()
    held_out_ids = baseline.filter(baseline["held_out"])["doc_id"].to_pylist()
    docs_pdf, labels_pdf = (
        pd.read_parquet(f"{tiny}/{name}.parquet") for name in ("documents", "labels")
    )
    docs_pdf.loc[docs_pdf.doc_id.isin(held_out_ids), "lang"] = "xx"
    labels_pdf.loc[labels_pdf.doc_id.isin(held_out_ids), ["quality", "toxic"]] ^= 1
    docs_pdf.assign(source="other").to_parquet(tmp_path / "documents.parquet")
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(query(spark, str(tmp_path)).drop("spans"), baseline)
