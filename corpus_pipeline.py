"""From raw documents to a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns a table of
the same columns; ``run`` stores every stage's result in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.llm.credentials import without_credentials
from viewledger.llm.decontamination import without_benchmark_text
from viewledger.llm.inputs import read_table
from viewledger.llm.mixing import mixed_documents
from viewledger.llm.quality_model import good_documents
from viewledger.llm.similarity import one_of_each_class
from viewledger.sources.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return good_documents(docs, read_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_class(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_text(docs, read_table(spark, base_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials by their kind."""
    return without_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("credentials", mask_credentials),
    ("mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training corpus made of the ``documents`` table in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
