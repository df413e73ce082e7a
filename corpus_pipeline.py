"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and
the benchmark. All but the last return rows of ``docs`` with the schema unchanged, regardless of
column names, and return empty output for empty input. Stages that send text to Python workers lower
the session's Arrow batch size unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import recipe
from airshed.llm.decontamination import drop_contaminated
from airshed.llm.jaccard import JaccardJoin
from airshed.llm.task_memory import configure_small_batches
from airshed.sources.scratch import stage_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier trained on ``sf_dir``, including null and empty texts."""
    configure_small_batches(spark)
    return recipe.train_quality_classifier(spark, sf_dir).keep(
        docs, recipe.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or no id are not clustered."""
    configure_small_batches(spark)
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, recipe.table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Repeated rows keep their id."""
    return recipe.build_mixture(docs).emit(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write all rows to token shards, including duplicates and empty texts, and read back a summary of each row."""
    configure_small_batches(spark)
    return recipe.build_token_shards(docs, target).documents(with_ids=False)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Shards are written to ``target``, or by default to a scratch folder that lasts until the application ends.
    """
    docs = recipe.table(spark, sf_dir, "documents")
    *selection_stages, (_, tokenize) = STAGES
    for _, stage in selection_stages:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return tokenize(spark, docs, sf_dir, target)
