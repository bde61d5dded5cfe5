"""Longer contexts for the suffix tree, as many as the corpus has.

The tree of ``suffix_tree`` is small enough for every task.  Here it is refined by
contexts of up to ``LONG`` bytes.  A context needs a fixed number of
occurrences, so a larger corpus has more of them, and no machine holds them all:

1. Texts are dealt into chunks.  Each chunk asks for its different grams, a
   gram being a byte with the ``LONG`` bytes before it, and tells how often it trains on them.
2. Grams with the same last ``DEPTH`` + 1 bytes of context meet in one task, which
   thus knows all longer contexts that end in these, and answers with chances.
3. The answers go back to the chunks, where each text adds up its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.shared_keys import pack, unpack
from plowline.llm.suffix_tree import DEPTH, LEAST, SuffixTree, text_grams
from plowline.llm.words import Texts, blocks, mix
from plowline.sources.shared_folder import stored

LONG = 6
_CHUNK = 4_000_000


def _counted(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different grams in order, and the sum of the counts of each."""
    if counts is None:
        grams = np.sort(grams)
    else:
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(grams))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts
    return grams[first], sizes.astype(np.int64)


def _chunk_grams(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Different grams of all texts, in order, and their counts in training texts."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def settle(trains: bool) -> None:
        if held[trains]:
            grams, counts = _counted(np.concatenate(held[trains]))
            found.append((grams, counts * trains))
            held[trains].clear()

    for part, texts in blocks(batches):
        marks = np.asarray(part.column("trains").to_numpy(zero_copy_only=False), bool)
        grams, begin = text_grams(texts.lowered(), LONG)
        trained = np.repeat(marks, np.diff(np.append(begin, len(grams))))
        for trains in held:
            held[trains].append(grams[trained == trains])
            if sum(map(len, held[trains])) > _CHUNK:
                settle(trains)
    settle(True)
    settle(False)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return _counted(*map(np.concatenate, zip(*found, strict=True)))


def _targets(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of grams by the task that answers for them, and where each task's begin."""
    near = (grams >> np.uint64(8)) & np.uint64((1 << (8 * (DEPTH + 1))) - 1)
    target = (mix(near) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(target, kind="stable")
    return order, np.searchsorted(target[order], np.arange(parts + 1))


def gram_chances(grams: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Refine the tree's ``chances`` of different grams by the contexts that are frequent and tell more than shorter ones."""
    for length in range(DEPTH + 1, LONG + 1):
        cells, cell = np.unique(grams & np.uint64((1 << (8 * (length + 1))) - 1), return_inverse=True)
        n = np.bincount(cell, weights=counts, minlength=len(cells))
        before = np.zeros(len(cells))
        before[cell] = chances
        context = cells >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(cells))))
        size, kinds = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(float), first)
        seen = np.maximum(n, 1)
        gain = np.add.reduceat(np.where(n > 0, n * np.log(seen / np.maximum(size, 1)[place] / before), 0.0), first)
        passes = (size >= LEAST) & (gain > 0.5 * kinds * np.log(np.maximum(size, 2)))
        refined = (n + kinds[place] * before) / np.maximum(size + kinds, 1)[place]
        chances = np.where(passes[place], refined, before)[cell]
    return chances


def _finder(grams: np.ndarray):
    """A function from grams, all of them known, to their places in the sorted ``grams``."""
    bits = max(10, len(grams).bit_length() + 2)
    slot = lambda wanted: (wanted * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    table = np.zeros(1 << bits, np.int32)
    table[slot(grams)] = np.arange(len(grams))

    def find(wanted: np.ndarray) -> np.ndarray:
        place = table[slot(wanted)]
        other = np.flatnonzero(grams[place] != wanted)
        place[other] = np.searchsorted(grams, wanted[other])
        return place

    return find


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """``doc_id`` and ``score``, the log10 probability of each whole text and its end.

    Longer contexts are learned from the texts marked ``trains``, those that the tree was fitted on.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("chunk")
    texts = docs.select(chunk, "doc_id", "text", "trains")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        grams, counts = _chunk_grams(iter(held))
        order, edges = _targets(grams, parts)
        grams, counts = grams[order], counts[order].astype(np.uint32)
        used = np.flatnonzero(np.diff(edges))
        cuts = [slice(edges[part], edges[part + 1]) for part in used]
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array([held[0].column("chunk")[0].as_py()] * len(used), pa.int32()),
             *(pa.array([pack(values[cut]) for cut in cuts], pa.binary()) for values in (grams, counts))],
            names=["part", "chunk", "grams", "counts"],
        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [
            (part, chunk, unpack(grams, np.uint64), unpack(counts, np.uint32))
            for batch in batches for part, chunk, grams, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True)
        ]
        if not held:
            return
        grams, place = np.unique(np.concatenate([item[2] for item in held]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([item[3] for item in held]))
        logs = np.log10(gram_chances(grams, counts, 10 ** tree.gram_logs(grams))).astype(np.float32)
        at = 0
        for part, chunk, own, _ in held:
            values = pack(logs[place[at : at + len(own)]])
            at += len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk], pa.int32()), pa.array([part], pa.int32()), pa.array([values], pa.binary())],
                names=["chunk", "part", "logs"],
            )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, answers = [], {}
        for batch in batches:
            told = batch.filter(batch.column("part").is_valid())
            answers.update(zip(told.column("part").to_pylist(), told.column("logs").to_pylist(), strict=True))
            own.append(batch.filter(batch.column("part").is_null()))
        if not any(batch.num_rows for batch in own):
            return
        grams, _ = _chunk_grams(iter(own))
        order, _ = _targets(grams, parts)
        logs = np.zeros(len(grams))
        logs[order] = np.concatenate([unpack(answers[part], np.float32) for part in sorted(answers)])
        find = _finder(grams)
        for part, block in blocks(iter(own)):
            wanted, begin = text_grams(block.lowered(), LONG)
            sums = np.add.reduceat(logs[find(wanted)], begin)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sums)], names=["doc_id", "score"])

    answers = stored(
        texts.repartitionById(parts, "chunk").mapInArrow(ask, "part int, chunk int, grams binary, counts binary")
        .repartitionById(parts, "part").mapInArrow(answer, "chunk int, part int, logs binary")
    )
    return (
        texts.unionByName(answers, allowMissingColumns=True)
        .repartitionById(parts, "chunk").mapInArrow(add_up, "doc_id long, score double")
    )
