"""Queries that run each corpus operator on the full tables of a data folder. All take ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import recipe, warc
from airshed.llm.decontamination import mark_contamination
from airshed.llm.jaccard import JaccardJoin
from airshed.llm.language import LanguageModel
from airshed.llm.mixing import WORD_COUNT_EXPR
from airshed.llm.nearest import nearest_neighbours
from airshed.llm.recipe import (
    HELD_OUT,
    QUALITY_THRESHOLD,
    TOXICITY_HELD_OUT,
    TOXICITY_THRESHOLD,
    table,
)
from airshed.llm.toxicity import ToxicityTagger
from airshed.operators.frames import with_columns
from airshed.sources.scratch import create_scratch_folder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document and its spans, training on 80% of the documents."""
    documents = table(spark, folder, "documents")
    predictions = LanguageModel.fit(documents.filter(f"NOT {HELD_OUT}")).label(
        documents
    )
    return predictions.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "lang_pred", "score", "spans"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on 80% of the labels."""
    scored = recipe.train_quality_classifier(spark, folder).score(
        table(spark, folder, "documents")
    )
    prediction_expr = f"int(score >= {QUALITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", prediction_expr
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    query_vectors = vectors.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return nearest_neighbours(vectors, query_vectors, k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(table(spark, folder, "documents")).components()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC archives, storing duplicate payloads as revisit records."""
    archive_folder = create_scratch_folder(spark)
    warc.write_pages(table(spark, folder, "pages"), archive_folder)
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_folder, payloads=False)
    )
    return captures.selectExpr(
        f"{warc.extract_page_id('metadata')} AS page_id",
        "coalesce(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        f"{warc.extract_page_id('original.metadata')} AS refers_to",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    documents = table(spark, folder, "documents")
    document_counts = with_columns(
        recipe.build_mixture(documents).count_copies(documents), size=WORD_COUNT_EXPR
    )
    return document_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    contamination = mark_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write token shards and read back each document's offset, length and checksum."""
    return recipe.build_token_shards(table(spark, folder, "documents")).documents(
        with_ids=False
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, training on two thirds of the labels."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    tagged = ToxicityTagger.fit(
        documents, labels.filter(f"NOT {TOXICITY_HELD_OUT}")
    ).tag(documents)
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return tagged.selectExpr(
        "doc_id", f"{TOXICITY_HELD_OUT} AS held_out", "score", prediction_expr, "spans"
    )
