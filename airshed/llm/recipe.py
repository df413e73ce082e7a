"""Production settings for the corpus operators, shared by the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airshed.llm.mixing import Mixture, round_robin_weights
from airshed.llm.quality import QualityClassifier
from airshed.llm.token_shards import TokenShards
from airshed.sources import files
from airshed.sources.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 2


def _holdout_predicate(num_folds: int, holdout_fold: int) -> str:
    """Build a SQL predicate for held-out documents. Null ids belong to no training fold, so they are held out."""
    return f"coalesce(crc32(string(doc_id)) % {num_folds} = {holdout_fold}, true)"


HELD_OUT = _holdout_predicate(5, 0)
TOXICITY_HELD_OUT = _holdout_predicate(3, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from a data folder."""
    return spark.read.parquet(files.join_path(folder, f"{name}.parquet"))


def train_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train a quality classifier on a folder's documents, excluding held-out labels."""
    labels = table(spark, folder, "labels").filter(f"NOT {HELD_OUT}")
    return QualityClassifier.fit(table(spark, folder, "documents"), labels)


def build_mixture(documents: DataFrame) -> Mixture:
    """Plan a mixture of 150% of all words, with round-robin source weights 5, 2 and 1 and at most 2x upsampling."""
    return Mixture.plan(
        documents, round_robin_weights([5, 2, 1]), volume=1.5, max_rate=2
    )


def build_token_shards(
    documents: DataFrame,
    output_folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> TokenShards:
    """Write token shards to ``output_folder``, or to a scratch folder that lasts until the application ends.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE
    )
    folder = output_folder or create_scratch_folder(documents.sparkSession)
    return TokenShards.write(
        documents, folder, tokenizer_file, _EOS_TOKEN_ID, by_word=True
    )
