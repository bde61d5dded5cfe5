"""The queries over whole tables, and the pipeline stage by stage."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from plowline.llm import queries

FOLDER = {"small": "sf0.001", "odd": "odd"}


@pytest.mark.parametrize("folder", FOLDER.values())
@pytest.mark.parametrize("name, table", [
    ("toxicity_scores", "documents"), ("quality_by_source", "documents"), ("near_duplicates_joined", "documents"),
    ("source_mix", "documents"), ("repeated_passages", "documents"), ("license_labels", "documents"),
    ("document_tokens", "documents"), ("language_scores", "documents"), ("page_verdicts", "pages"),
])
def test_every_row_gets_a_result(spark, name, table, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    key = "page_id" if table == "pages" else "doc_id"
    wanted = [row[0] for row in spark.read.parquet(f"{tables}/{table}.parquet").select(key).collect()]
    rows = getattr(queries, name)(spark, tables).collect()
    assert sorted(row[key] for row in rows) == sorted(wanted)
    if name == "language_scores":
        assert {row.doc_id for row in rows if row.held_out} == {
            doc for doc in wanted if zlib.crc32(str(doc).encode()) % 10 == 0
        }
        assert -6 < sum(row.score for row in rows if row.held_out) / sum(row.n_tokens for row in rows if row.held_out) < -1


@pytest.mark.parametrize("folder", FOLDER.values())
def test_stages_keep_the_columns_and_only_take_away(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        now = [row.doc_id for row in docs.collect()]
        assert set(now) <= left and len(now) == len(set(now)), name
        assert len(now) > 0.5 * len(left) or stage is corpus_pipeline.mix_by_source
        left = set(now)
        assert docs.columns[: len(columns)] == columns
    assert docs.where("copies < 1 OR copies > 3").count() == 0


def test_the_pipeline_runs_from_folder_to_mix(spark):
    mixed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert mixed.count() > 20


def test_language_scores_keep_repeated_and_missing_ids(spark, documents, scratch_dir):
    documents([(1, "a b"), (1, "a c"), (None, "a"), (2, None)]).write.parquet(f"{scratch_dir}/ids/documents.parquet")
    rows = queries.language_scores(spark, f"{scratch_dir}/ids").collect()
    assert sorted((row.doc_id or 0, row.n_tokens) for row in rows) == [(0, 2), (1, 3), (1, 3), (2, 1)]


def test_token_counts_run_through_their_cache(spark, documents, scratch_dir):
    documents(["a b", "a b", None]).write.parquet(f"{scratch_dir}/cached/documents.parquet")
    rows = queries.document_tokens(spark, f"{scratch_dir}/cached").collect()
    assert sorted((row.n_bytes, row.n_tokens, row.over_limit) for row in rows) == [(0, 0, False), (3, 2, False), (3, 2, False)]
