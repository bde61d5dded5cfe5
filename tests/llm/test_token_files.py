"""Token files read back what the tokenizer gives, and the coder gives back all numbers."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from plowline.llm import token_files
from plowline.llm.range_coding import FrequencyTable, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 512, 513, 200_000])
def test_numbers_come_back_from_any_place(size):
    numbers = np.minimum(np.random.default_rng(size).zipf(1.3, size), 60_000)
    table = FrequencyTable(np.bincount(numbers, minlength=1))
    block = encode(numbers, table)
    assert (decode(block, table) == numbers).all()
    for start, end in ((0, 1), (131_071, 131_073), (150_000, 199_999), (size - 1, size)):
        if 0 <= start < end <= size:
            assert (decode(block, table, start, end) == numbers[start:end]).all()


def test_the_coder_comes_near_the_entropy():
    numbers = np.random.default_rng(1).geometric(0.1, 250_000)
    counts = np.bincount(numbers)
    shares = counts[counts > 0] / len(numbers)
    assert len(encode(numbers, FrequencyTable(counts)).words) * 32 < 1.01 * -(shares * np.log2(shares)).sum() * len(numbers)


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer, start, found = Tokenizer.from_file(PATH), 0, []
    for number, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        found.append((number, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    return found


def test_files_hold_the_ids_in_order(spark, documents, odd_texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 300)
    texts = [text for text in odd_texts if len(text or "") < 5000] * 3 + ["word " * 900, "y" * 3000, "Don't stop, it's 12.5% off."]
    rows = [(number * 7 % 41 - 5, text) for number, text in enumerate(texts)]
    token_files.write_token_files(documents(rows), PATH, f"{scratch_dir}/tokens")
    found = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect()
    assert [tuple(row) for row in found] == expected(rows)


def test_repeated_and_missing_ids_keep_their_rows(spark, documents, scratch_dir):
    rows = [(None, "a b"), (3, "same"), (3, "same"), (1, None)]
    token_files.write_token_files(documents(rows), PATH, f"{scratch_dir}/repeated")
    found = token_files.read_token_files(spark, f"{scratch_dir}/repeated").orderBy("start").collect()
    assert [tuple(row) for row in found] == expected(rows)


def test_no_documents_and_damaged_blocks(spark, documents, scratch_dir):
    token_files.write_token_files(documents([]), PATH, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    token_files.write_token_files(documents(["some text"]), PATH, f"{scratch_dir}/whole")
    # Made up for the test: a block whose checksum is wrong.
    spark.read.parquet(f"{scratch_dir}/whole/blocks").selectExpr("* EXCEPT (checksum)", "checksum + 1 AS checksum").write.parquet(
        f"{scratch_dir}/damaged/blocks")
    spark.read.parquet(f"{scratch_dir}/whole/frequencies").write.parquet(f"{scratch_dir}/damaged/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, f"{scratch_dir}/damaged").collect()
