"""A language model over bytes: a probabilistic suffix tree.

The next byte is predicted from the bytes before it.  A context is only kept if
it occurs often enough and its next bytes differ enough from those of the
shorter context it would fall back to; each text position uses the longest kept
context.  Distributions are smoothed with those of the shorter context.

This part of the tree has contexts of up to ``DEPTH`` bytes.  There are at most
2^16 of them, however large the corpus is, so every task can hold them all;
``long_contexts`` has the longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.words import Texts, blocks
from plowline.sources.shared_folder import stored

DEPTH = 2
#: Stands before and after each text; no UTF-8 text has this byte.
END = 0xFF
#: Occurrences in the training texts that a context needs.
LEAST = 30
_CODE = np.uint64((1 << (8 * (DEPTH + 1))) - 1)
_CHUNK = 4_000_000


def text_grams(texts: Texts, before: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end, in order, one number of it and the ``before`` bytes before it; and where each text begins."""
    line = np.full(len(texts.data) + before * (len(texts) + 1), END, np.uint8)
    row = np.repeat(np.arange(1, len(texts) + 1), np.diff(texts.offsets))
    line[np.arange(len(texts.data)) + before * row] = texts.data
    grams = line[before:].astype(np.uint64)
    for back in range(1, before + 1):
        grams |= line[before - back : len(line) - back].astype(np.uint64) << np.uint64(8 * back)
    # After a text come its end and more of the same, which only lead up to the next text.
    wanted = np.ones(len(grams), bool)
    ends = texts.offsets[1:] + before * np.arange(len(texts))
    for more in range(1, before):
        wanted[ends + more] = False
    return grams[wanted], texts.offsets[:-1] + np.arange(len(texts))


@dataclass
class SuffixTree:
    """Kept contexts by length, and the chances of all bytes after none and after each of them."""

    contexts: list[np.ndarray]
    chances: np.ndarray

    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """The row of chances for each ``DEPTH`` bytes, and log10 of all chances."""
        state = np.zeros(1 << (8 * DEPTH), np.int32)
        row = 1
        for length, contexts in enumerate(self.contexts, 1):
            state.reshape(-1, 1 << (8 * length))[:, contexts] = np.arange(row, row + len(contexts))
            row += len(contexts)
        return state, np.log10(self.chances).astype(np.float32).ravel()

    def gram_logs(self, grams: np.ndarray) -> np.ndarray:
        """The log10 chance of each number's lowest byte after the bytes above it."""
        state, logs = self._lookup()
        codes = (grams & _CODE).astype(np.int64)
        return logs[state[codes >> 8].astype(np.int64) * 256 + (codes & 255)]

    def scorer(self):
        """A function from texts to their log10 probabilities."""

        def score(texts: Texts) -> np.ndarray:
            grams, begin = text_grams(texts.lowered(), DEPTH)
            found = self.gram_logs(grams).astype(np.float64)
            return np.add.reduceat(found, begin) if len(texts) else found

        return score


def fit_suffix_tree(docs: DataFrame) -> SuffixTree:
    """Fit the tree on every whole text of ``docs``; null texts count as empty ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            codes = np.sort(np.concatenate(chunk))
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            sizes = np.diff(np.append(first, len(codes)))
            return pa.RecordBatch.from_arrays([pa.array(codes[first].astype(np.int64)), pa.array(sizes)], names=["code", "n"])

        for _, texts in blocks(batches):
            chunk.append((text_grams(texts.lowered(), DEPTH)[0] & _CODE).astype(np.uint32))
            if sum(map(len, chunk)) > _CHUNK:
                yield rows()
                chunk.clear()
        if chunk:
            yield rows()

    grams = stored(docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    symbol = F.col("code").bitwiseAND(255).alias("symbol")
    tables = []
    for length in range(DEPTH + 1):
        context = F.shiftright("code", 8).bitwiseAND((1 << (8 * length)) - 1).alias("context")
        cells = grams.groupBy(context, symbol).agg(F.sum("n").alias("n"))
        frequent = cells.groupBy("context").agg(F.collect_list(F.struct("symbol", "n")).alias("next"), F.sum("n").alias("size"))
        rows = frequent.where((F.col("size") >= LEAST) | F.lit(length == 0)).select("context", F.explode("next").alias("next"))
        tables.append(rows.select("context", "next.symbol", "next.n").toPandas())
    return _grow(tables)


def _grow(tables: list[pd.DataFrame]) -> SuffixTree:
    """Keep the contexts whose next bytes differ from those of the context they fall back to."""
    root = np.ones(256)
    root[tables[0]["symbol"].to_numpy(int)] += tables[0]["n"].to_numpy()
    chances, kept_contexts = [root[None, :] / root.sum()], []
    shorter = np.zeros(1, np.int64)
    rows = 1
    for length, table in enumerate(tables[1:], 1):
        contexts, place = np.unique(table["context"].to_numpy(np.int64), return_inverse=True)
        counts = np.zeros((len(contexts), 256))
        counts[place, table["symbol"].to_numpy(int)] = table["n"]
        size, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        before = np.concatenate(chances)[shorter[contexts & ((1 << (8 * (length - 1))) - 1)]]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(counts > 0, counts * np.log(counts / size / before), 0.0).sum(axis=1)
        passes = gain > 0.5 * kinds[:, 0] * np.log(np.maximum(size[:, 0], 2))
        contexts = contexts[passes]
        chances.append(((counts + kinds * before) / (size + kinds))[passes])
        kept_contexts.append(contexts)
        state = np.tile(shorter, 256)
        state[contexts] = np.arange(rows, rows + len(contexts))
        shorter, rows = state, rows + len(contexts)
    return SuffixTree(kept_contexts, np.concatenate(chances))
