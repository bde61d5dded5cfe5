"""From raw documents to a training mix, one stage after the other.

Every stage works on all that the one before it kept.  Its result is written as
Parquet and read again, so a stage can be repeated by itself, and no plan grows
over several stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plowline.llm import decontamination, mixing, near_duplicates, passages, queries, toxicity
from plowline.sources.shared_folder import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that classifiers fitted on the ``labels`` table do not reject."""
    labels = queries.category_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, toxicity.fit_chain(docs, labels, queries.CATEGORIES))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.first_of_each_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages that one with a smaller id already has."""
    return passages.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often in ``copies``."""
    sizes = mixing.kept(queries.document_sizes(docs))
    mixed = mixing.mix_sources(sizes, queries.cycled_weights(sizes)).where("copies > 0")
    # Columns of documents may have any name, so the two sides are told apart by alias.
    taken = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).alias("mix")
    kept = docs.alias("docs").join(taken, F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id")))
    columns = [F.col(f"docs.`{name}`") for name in docs.columns if name != "copies"]
    return kept.select(*columns, F.col("mix.copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``tables_dir``.

    Each run keeps the results of its stages in a folder of its own under
    ``spark.checkpoint.dir``.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{stage.__name__}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
