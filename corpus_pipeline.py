"""Corpus preparation in one pass: five stages from raw documents to token ids.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  A lost
executor therefore repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorstats.llm.bpe import encoded_documents
from sensorstats.llm.common import written
from sensorstats.llm.mixing import mixed_documents
from sensorstats.llm.near_duplicates import one_of_each_class
from sensorstats.llm.quality_rules import keep_good_documents
from sensorstats.llm.toxicity import civil_documents, fitted_model
from sensorstats.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels table does not find toxic."""
    return civil_documents(docs, fitted_model(docs, read_table(spark, data_dir, "labels")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of every document of the mix."""
    return encoded_documents(docs)


STAGES = [
    ("drop toxic", drop_toxic),
    ("drop low quality", drop_low_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
