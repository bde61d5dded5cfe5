"""How familiar the words of each document are to a training corpus.

Every word of every document has to learn its count in the training texts.
Frequent words are few; their counts travel to all tasks.  The others meet by
hash, packed, and the sums for each document travel back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.shared_keys import pack, unpack
from plowline.llm.words import KnownHashes, Words, blocks, mix
from plowline.sources.shared_folder import stored

ADDED = 0.1
#: A word is frequent if it makes up this share of the words that some task reads in a row.
FREQUENT_SHARE = 1 / 2000
_CHUNK = 1_500_000


def _word_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Word hashes with their rows, document ids and training marks, many documents at a time."""
    hashes, rows, docs, marks, size, start = [], [], [], [], 0, 0
    for part, texts in blocks(batches):
        words = Words(texts.lowered())
        hashes.append(words.hashes())
        rows.append(words.text + start)
        docs.append(part.column("doc_id").to_numpy())
        marks.append(part.column("trains").to_numpy(zero_copy_only=False))
        size, start = size + len(words), start + len(texts)
        if size > _CHUNK:
            yield tuple(map(np.concatenate, (hashes, rows, docs, marks)))
            hashes, rows, docs, marks, size, start = [], [], [], [], 0, 0
    if size:
        yield tuple(map(np.concatenate, (hashes, rows, docs, marks)))


def frequent_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words that are frequent somewhere, and their counts in the training texts."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, *_ in _word_chunks(batches):
            words, counts = np.unique(hashes, return_counts=True)
            words = words[counts > max(50, FREQUENT_SHARE * len(hashes))]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], names=["word"])

    found = docs.mapInArrow(often, "word long").groupBy("word").agg(F.count("*").alias("n"))
    # Any set would give right results; the limit bounds what each task gets.
    found = found.orderBy(F.desc("n"), "word").limit(20_000).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    known = KnownHashes(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.hashes), np.int64)
        for hashes, rows, _, marks in _word_chunks(batches):
            total += np.bincount(known.find(hashes[marks[rows]])[1], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])

    counts = np.zeros(len(known.hashes), np.int64)
    for row in docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        counts[row.place] = row.n
    return known.hashes, counts


def other_words(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Of the words not in ``frequent``: for each document the sum of log10 (count + ``ADDED``) and how many are known.

    Rows without a document carry in ``words`` how many different ones the training texts have.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownHashes(frequent)
        for hashes, rows, docs_, marks in _word_chunks(batches):
            rest = np.ones(len(hashes), bool)
            rest[known.find(hashes)[0]] = False
            order = np.argsort(hashes[rest])
            hashes, rows = hashes[rest][order], rows[rest][order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else rows
            words, times = hashes[first], np.diff(np.append(first, len(hashes)))
            target = ((words >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            edges = np.searchsorted(target, np.arange(parts + 1, dtype=np.uint64))
            spots = np.append(first, len(hashes))[edges]
            out: list[tuple] = []
            for part in np.flatnonzero(np.diff(edges)).tolist():
                used, local = np.unique(rows[spots[part] : spots[part + 1]], return_inverse=True)
                cut = slice(edges[part], edges[part + 1])
                out.append((part, words[cut].tobytes(), pack(times[cut].astype(np.uint32)), pack(local.astype(np.uint32)),
                            pack(docs_[used]), marks[used].tobytes()))
            if out:
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(column, pa.binary()) for column in columns[1:])],
                    names=["part", "words", "times", "rows", "docs", "marks"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for words, times, rows, docs_, marks in zip(*(batch.column(at).to_pylist() for at in range(1, 6)), strict=True):
                words, times, rows = np.frombuffer(words, np.uint64), unpack(times, np.uint32), unpack(rows, np.uint32)
                trained = np.frombuffer(marks, bool)[rows]
                trains = np.add.reduceat(trained.astype(np.int64), np.cumsum(times, dtype=np.int64) - times)
                held.append((words, times, rows, unpack(docs_, np.int64), trains))
        if not held:
            return
        words, place = np.unique(np.concatenate([item[0] for item in held]), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate([item[4] for item in held])).astype(np.int64)
        logs, at, docs_out, sums = np.log10(counts + ADDED), 0, [], []
        for own, times, rows, docs_, _ in held:
            mine = np.repeat(place[at : at + len(own)], times)
            at += len(own)
            docs_out.append(docs_)
            sums.append(np.stack([
                np.bincount(rows, weights=logs[mine], minlength=len(docs_)),
                np.bincount(rows, weights=counts[mine] > 0, minlength=len(docs_)),
            ]).astype(float))
        docs_all, sums_all = np.concatenate(docs_out), np.concatenate(sums, axis=1)
        target = mix(docs_all.view(np.uint64)) % np.uint64(parts)
        order = np.argsort(target, kind="stable")
        docs_all, sums_all = docs_all[order], sums_all[:, order]
        edges = np.searchsorted(target[order], np.arange(parts + 1, dtype=np.uint64))
        # Only partitions with documents of this one get a row; the first of them carries the number of words.
        used = np.flatnonzero(np.diff(edges)).tolist()
        seen = int((counts > 0).sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(used, pa.int32()), pa.array([seen] + [0] * (len(used) - 1), pa.int64()),
                *(pa.array([values[edges[part] : edges[part + 1]].tobytes() for part in used], pa.binary())
                  for values in (docs_all, *sums_all)),
            ],
            names=["part", "words", "docs", "logs", "known"],
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_, words = [np.zeros(0, np.int64)], 0
        sums: tuple[list[np.ndarray], ...] = ([np.zeros(0)], [np.zeros(0)])
        for batch in batches:
            words += int(batch.column("words").to_numpy().sum())
            docs_ += [np.frombuffer(value, np.int64) for value in batch.column("docs").to_pylist()]
            for name, column in zip(("logs", "known"), sums, strict=True):
                column += [np.frombuffer(value, np.float64) for value in batch.column(name).to_pylist()]
        ids, place = np.unique(np.concatenate(docs_), return_inverse=True)
        logs, known = (np.bincount(place, weights=np.concatenate(column), minlength=len(ids)) for column in sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *ids.tolist()], pa.int64()), pa.array(np.append(0.0, logs)),
             pa.array(np.append(0, known).astype(np.int64)), pa.array([words] + [0] * len(ids), pa.int64())],
            names=["doc_id", "logs", "known", "words"],
        )

    return (
        docs.mapInArrow(send, "part int, words binary, times binary, rows binary, docs binary, marks binary")
        .repartitionById(parts, "part")
        .mapInArrow(meet, "part int, words long, docs binary, logs binary, known binary")
        .repartitionById(parts, "part")
        .mapInArrow(gather, "doc_id long, logs double, known long, words long")
    )


def word_familiarity(docs: DataFrame) -> DataFrame:
    """Score every document by how often its words occur in the documents marked ``trains``.

    Words end at white space and A-Z count as lower case; each text has an end
    as its last token.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens`` and ``word_score``, the sum over
    tokens of log10 ((c + a) / (N + a (V + 1))) with c the token's count, N all
    tokens and V different ones of the training texts, and a = ``ADDED``.  A
    null text is an empty one.  Ids tell documents apart.
    """
    docs = docs.select("doc_id", "text", "trains").where("doc_id IS NOT NULL")
    frequent, counts = frequent_words(docs)
    others = stored(other_words(docs, frequent))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = KnownHashes(frequent), np.log10(counts + ADDED)
        for part, texts in blocks(batches):
            words = Words(texts.lowered())
            at, place = known.find(words.hashes())
            # Without any word, bincount gives whole numbers.
            sums = (np.bincount(words.text[at], weights=values[place], minlength=len(texts)).astype(float) for values in (logs, counts > 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("trains"), pa.array(words.counts + 1), *map(pa.array, sums)],
                names=["doc_id", "trains", "n_tokens", "near_logs", "near_known"],
            )

    own = stored(docs.mapInArrow(near, "doc_id long, trains boolean, n_tokens long, near_logs double, near_known double"))
    total = own.where("trains").agg(F.count("*").alias("texts"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).first()
    kinds = int((counts > 0).sum()) + (total.texts > 0) + (others.agg(F.sum("words")).first()[0] or 0)
    scale = float(np.log10(total.tokens + ADDED * (kinds + 1)))
    end = float(np.log10(total.texts + ADDED))
    rest = others.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("other_doc"), "logs", "known")
    zero = F.lit(0)
    return own.join(rest, F.col("doc_id") == F.col("other_doc"), "left").select(
        "doc_id", "n_tokens",
        (F.col("near_known") + F.coalesce("known", zero) + int(total.texts > 0)).cast("long").alias("n_known"),
        F.lit(total.tokens).cast("long").alias("train_tokens"),
        (F.col("near_logs") + F.coalesce("logs", F.lit(0.0)) + end - F.col("n_tokens") * scale).alias("word_score"),
    )
