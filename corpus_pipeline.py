"""Clean a document corpus and pack it for training, stage by stage.

``run(spark, data_dir)`` applies the stages to the documents of a data folder. Each stage's
result is written as Parquet to the shared folder and read again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sharedvocab.llm import decontamination, ngram_join, packing, personal_data, toxicity
from sharedvocab.llm.common import durable, narrow, read
from sharedvocab.session import scratch_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents but those with the given ids."""
    return docs.join(narrow(durable(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not call toxic."""
    chain = toxicity.toxicity_model(docs, read(spark, data_dir, "labels"))
    return _without(docs, toxicity.score(docs, chain, toxicity.CATEGORIES).where("p_toxic >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return _without(docs, ngram_join.near_duplicate_groups(docs).where("doc_id <> component_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.contaminated(docs, read(spark, data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the data folder's documents after all stages."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "pipeline")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
