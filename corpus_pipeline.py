"""Turns raw documents into a training corpus, stage by stage.

Poor documents go, one document of each group of near duplicates stays, documents that repeat test
passages go, personal data is replaced, and texts are passed through the tokenizer as a model would
read them.  Each stage is stored before the next one reads it, so a lost executor costs little.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.labels import training_rows
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.pieces import read_model, through_pieces
from starmart.llm.private_data import replace_private_data
from starmart.llm.quality import fit_quality
from starmart.session import scratch_path
from starmart.sources.tables import read_table

#: Documents with a lower probability of being good are left out.
LEAST_QUALITY = 0.3
#: The secret key that replacements of personal data follow from.  Set PRIVATE_DATA_KEY to give people the
#: same replacements in every run; without it, each process draws a key that nobody knows.
PRIVATE_KEY = os.environ.get("PRIVATE_DATA_KEY") or secrets.token_hex(16)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels")
    network = fit_quality(training_rows(docs, labels, "quality", F.lit(True)))
    return docs.where(network.score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return replace_private_data(docs, PRIVATE_KEY)


def as_read_by_models(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return through_pieces(docs, read_model())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("test passages", keep_untested),
    ("private data", hide_private_data),
    ("pieces", as_read_by_models),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the documents of a data folder, with their columns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
