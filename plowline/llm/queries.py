"""The operators applied to the corpus tables of a folder, each over its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plowline.llm import (
    decontamination, license_scan, long_contexts, mixing, near_duplicates, passages, quality_rules, source_audit,
    suffix_tree, token_counts, token_files, toxicity, url_filter, word_counts,
)
from plowline.sources.shared_folder import shared_folder

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
#: Text categories in the order they are predicted; the last decides.
CATEGORIES = ("low_quality", "toxic")
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def category_labels(labels: DataFrame) -> DataFrame:
    """The labels table with one 0/1 column for each of ``CATEGORIES``."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of each category, from classifiers fitted on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    chain = toxicity.fit_chain(docs, category_labels(_table(spark, tables_dir, "labels")), CATEGORIES)
    return toxicity.score_toxicity(docs, chain)


def quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and verdict, with its source as host."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def near_duplicates_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return near_duplicates.near_duplicate_components(_table(spark, tables_dir, "documents"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (0 for a null text)."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def cycled_weights(sizes: DataFrame) -> DataFrame:
    """Sources in code-point order, a null last, with the weights 1, 2, 3 in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sizes.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of the sources by ``cycled_weights`` takes each document."""
    sizes = mixing.kept(document_sizes(_table(spark, tables_dir, "documents")))
    return mixing.mix_sources(sizes, cycled_weights(sizes)).drop("source", "copies")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    return passages.removal_digests(_table(spark, tables_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_benchmark_items(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a context of ``MAX_TOKENS``.

    The tokenizer file is taken from the folder that ``TOKENIZER_DIR`` names.
    Each run begins a cache of its own, so its cost does not depend on earlier ones.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    cache = f"{shared_folder(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under models of nine tenths of the documents, by words and by bytes.

    Documents whose id has a CRC-32 that ends in 0 are held out of the training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    # Each row goes by a number of its own, so that repeated and missing ids do no harm.
    rows = _table(spark, tables_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), "text", held_out.alias("held_out"))
    docs = rows.select(F.col("row").alias("doc_id"), "text", (~F.col("held_out")).alias("trains"))
    tree = suffix_tree.fit_suffix_tree(docs.where("trains"))
    scored = word_counts.word_familiarity(docs).join(long_contexts.score_texts(docs, tree), "doc_id")
    return scored.join(rows.select("row", "id", "held_out"), F.col("doc_id") == F.col("row")).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` let each page into the corpus."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files, which are written for this run."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = f"{shared_folder(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, folder)
    return token_files.read_token_files(spark, folder, with_ids=False)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"))
