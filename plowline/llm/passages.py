"""Remove passages that an earlier document already has, byte for byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id.  All such strings are found:

1. A text whose bytes equal an earlier text goes as a whole.
2. Every string has an anchor, its piece of ``PIECE`` bytes with the smallest hash, so
   equal strings have equal anchors.  Anchors found in one text only are
   dropped, and with them most of the corpus.
3. Around each remaining anchor, the stretch of text made of the strings that
   it stands for is cut out; equal stretches count once, with their smallest id.
4. The stretches of one anchor meet in one task.  A suffix array over them
   brings equal strings together, and the smallest id among them decides.

The edges of a passage found in very many texts differ in most of them, so its
outer anchors have too many stretches for one task.  There each string is a
stretch of its own, and its hash takes the anchor's place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plowline.llm.shared_keys import shared_places
from plowline.llm.suffix_array import common_prefixes, suffix_array
from plowline.llm.words import KnownHashes, Texts, blocks, mix
from plowline.sources.shared_folder import stored

LENGTH = 50
PIECE = 24
_REACH = LENGTH - PIECE + 1
#: Bytes of stretches that one suffix array is made for.
SORTED_BYTES = 1 << 20
#: An anchor with about so many different stretches is crowded: its strings are dealt out one by one.
CROWDED = 20_000
#: One in so many documents is looked at to find crowded anchors; the result is the same for any choice of them.
SAMPLED = 64


def _sliding(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


def _anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the piece at each byte, the smallest of each string, and where anchors are."""
    size = len(texts.data)
    if size < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(size - PIECE + 1)
    pieces = texts.hashes(at, at + PIECE)
    smallest = _sliding(np.minimum, pieces, _REACH)
    crossing = np.zeros(size + 1, np.int32)
    np.add.at(crossing, np.maximum(texts.offsets[1:] - LENGTH + 1, 0), 1)
    np.subtract.at(crossing, texts.offsets[1:], 1)
    smallest[np.cumsum(crossing)[: len(smallest)] > 0] = 0
    around = np.concatenate([np.zeros(_REACH - 1, np.uint64), smallest, np.zeros(_REACH - 1, np.uint64)])
    return pieces, smallest, np.flatnonzero(_sliding(np.maximum, around, _REACH) == pieces)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes`` and the SHA-256 of each whole text; a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("digest"))


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for part, texts in blocks(batches):
        pieces, _, at = _anchors(texts)
        rows = np.searchsorted(texts.offsets, at, "right") - 1
        owners = texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)
        yield pieces[at], rows, at - texts.offsets[rows], owners, part.column("doc_id").to_numpy()


def _single_strings(
    crowded: np.ndarray, rows: np.ndarray, first: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Index, row, start and end of each stretch, with those marked ``crowded`` cut into their strings."""
    pieces = np.where(crowded, end - first - LENGTH + 1, 1)
    index = np.repeat(np.arange(len(first)), pieces)
    start = first[index] + np.arange(len(index)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return index, rows[index], start, np.where(crowded[index], start + LENGTH, end[index])


def _stretches(with_text: bool, crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each shared anchor of a text: its hash, and the stretch of the strings it stands for.

    For the anchors in ``crowded``, each string is a stretch, with its own hash as anchor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownHashes(crowded)
        for part, texts in blocks(batches):
            pieces, smallest, _ = _anchors(texts)
            places = part.column("places")
            at = places.flatten().to_numpy()
            rows = np.repeat(np.arange(len(texts)), np.diff(places.offsets.to_numpy()))
            at = at + texts.offsets[rows]
            padded = np.concatenate([np.zeros(_REACH - 1, np.uint64), smallest, np.zeros(_REACH - 1, np.uint64)])
            stands = padded[at[:, None] + np.arange(_REACH)] == pieces[at][:, None]
            first = at - _REACH + 1 + np.argmax(stands, axis=1)
            end = at + 1 - np.argmax(stands[:, ::-1], axis=1) + LENGTH - 1
            single = np.zeros(len(at), bool)
            single[known.find(pieces[at])[0]] = True
            index, rows, first, end = _single_strings(single, rows, first, end)
            stretch = texts.hashes(first, end)
            anchor = np.where(single[index], stretch, pieces[at[index]])
            docs = part.column("doc_id").to_numpy()[rows]
            if with_text:
                # Equal stretches of a block leave as one row, so a passage found everywhere makes few rows.
                _, one, place = np.unique(mix(stretch) ^ anchor, return_index=True, return_inverse=True)
                low, high = np.full(len(one), np.iinfo(np.int64).max), np.full(len(one), np.iinfo(np.int64).min)
                np.minimum.at(low, place, docs)
                np.maximum.at(high, place, docs)
                raw = texts.data.tobytes()
                cut_out = [raw[a:b] for a, b in zip(first[one].tolist(), end[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[one].view(np.int64)), pa.array(stretch[one].view(np.int64)),
                     pa.array(low), pa.array(high), pa.array(cut_out, pa.binary())],
                    names=["anchor", "stretch", "low", "high", "bytes"],
                )
            else:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                     pa.array(first - texts.offsets[rows])],
                    names=["doc_id", "anchor", "stretch", "start"],
                )

    return cut




def _first_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string, in order: the smallest id of a document that has it, its stretch, its place there."""
    column = Texts(batch.column("bytes"))
    data, ids = column.data, batch.column("low").to_numpy()
    order = suffix_array(data, LENGTH)
    owner = np.searchsorted(column.offsets, order, "right") - 1
    whole = order + LENGTH <= column.offsets[owner + 1]
    new = common_prefixes(data, order, LENGTH) < LENGTH
    # A suffix that runs over its stretch's end may stand among equal ones, but takes no part.
    group = np.cumsum(new)
    smallest = np.full(group[-1] + 1 if len(group) else 0, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group[whole], ids[owner[whole]])
    first = np.zeros(len(data), np.int64)
    first[order] = smallest[group]
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets))
    strings = np.flatnonzero(np.arange(len(data)) + LENGTH <= column.offsets[1:][rows])
    return first[strings], rows[strings], strings - column.offsets[rows[strings]]


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches, sorted by anchor, to the parts of them that a later document has from an earlier one."""

    def answer(table: pa.Table) -> pa.RecordBatch:
        batch = table.combine_chunks().to_batches(max_chunksize=table.num_rows)[0]
        firsts, rows, offsets = _first_ids(batch)
        runs = np.flatnonzero(np.concatenate([[True], (np.diff(firsts) != 0) | (np.diff(rows) != 0)])) if len(rows) else rows
        ends = offsets[np.append(runs[1:], len(rows)) - 1] + LENGTH if len(rows) else rows
        firsts, rows, offsets = firsts[runs], rows[runs], offsets[runs]
        useful = firsts < batch.column("high").to_numpy()[rows]
        rows = pa.array(rows[useful])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("anchor").take(rows), batch.column("stretch").take(rows),
                *(pa.array(values[useful]) for values in (offsets, ends, firsts)),
            ],
            names=["anchor", "stretch", "from", "to", "first"],
        )

    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        before = Texts(batch.column("bytes")).offsets
        changes = np.flatnonzero(np.concatenate([[last is None or anchors[0] != last], anchors[1:] != anchors[:-1]]))
        start = 0
        while True:
            full = np.searchsorted(before[changes], before[start] + SORTED_BYTES - size)
            if full == len(changes):
                break
            cut = int(changes[full])
            held.append(batch.slice(start, cut - start))
            if sum(part.num_rows for part in held):
                yield answer(pa.Table.from_batches(held))
            held, size, start = [], 0, cut
            changes = changes[full + 1 :]
        held.append(batch.slice(start))
        size += int(before[-1] - before[start])
        last = anchors[-1]
    if held:
        yield answer(pa.Table.from_batches(held))


def _shared_anchors(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """``doc_id`` and ``places`` of anchors that other texts have too, for the first document of each text."""
    return stored(shared_places(docs, _anchor_keys).join(copies, "doc_id", "left_anti"))


def _crowded_anchors(docs: DataFrame, anchors: DataFrame) -> np.ndarray:
    """Anchors with about ``CROWDED`` different stretches or more, judged by a sample of the documents."""
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0
    found = docs.where(sampled).join(anchors.where(sampled), "doc_id").mapInArrow(
        _stretches(False, np.zeros(0, np.uint64)), "doc_id long, anchor long, stretch long, start long"
    )
    sizes = found.select("anchor", "stretch").distinct().groupBy("anchor").count()
    crowded = sizes.where(F.col("count") * SAMPLED >= CROWDED).select("anchor").toPandas()
    return crowded["anchor"].to_numpy(np.int64).view(np.uint64)


def _different_stretches(docs: DataFrame, anchors: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Each stretch once, with the lowest and highest id of its documents."""
    # All stretches of an anchor go to one task, which is also where equal ones are put together.
    return (
        docs.join(anchors, "doc_id").mapInArrow(
            _stretches(True, crowded), "anchor long, stretch long, low long, high long, bytes binary"
        )
        .repartition("anchor").groupBy("anchor", "stretch")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("bytes").alias("bytes"))
    )


def _shared_parts(docs: DataFrame, anchors: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Parts (``from``, ``to``) of stretches, with the ``first`` document that has their strings."""
    return stored(
        _different_stretches(docs, anchors, crowded).sortWithinPartitions("anchor")
        .mapInArrow(_settle, "anchor long, stretch long, `from` long, `to` long, first long")
    )


def repeated_spans(docs: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``spans``, the byte ranges (``begin``, ``end``) that an earlier document has.

    Ranges may overlap.  Documents without any have no row.  All strings are
    judged on the given texts, not on what is left of them.  Ids tell documents
    apart; rows without an id have no ranges and give none to others.
    ``digests`` may hold the documents' ``text_digests``.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    digests = stored(text_digests(docs)) if digests is None else digests.where("doc_id IS NOT NULL")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = stored(digests.join(first, "digest").where("doc_id > first").select("doc_id", "n_bytes").distinct())
    anchors = _shared_anchors(docs, copies.select("doc_id"))
    crowded = _crowded_anchors(docs, anchors)
    parts = _shared_parts(docs, anchors, crowded)
    spans = (
        docs.join(anchors, "doc_id").mapInArrow(
            _stretches(False, crowded), "doc_id long, anchor long, stretch long, start long"
        )
        .join(parts, ["anchor", "stretch"])
        .where("first < doc_id").selectExpr("doc_id", "start + `from` AS begin", "start + `to` AS end")
    )
    whole = copies.where(F.col("n_bytes") >= LENGTH).selectExpr("doc_id", "0L AS begin", "n_bytes AS end")
    return stored(
        spans.union(whole).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    )


def _rest(text: pa.Scalar, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside the spans, and how many runs the spans form."""
    raw, pieces, end, runs = text.as_buffer().to_pybytes(), [], 0, 0
    for span in sorted(spans, key=lambda span: (span["begin"], span["end"])):
        if span["begin"] > end or not runs:
            pieces.append(raw[end : span["begin"]])
            runs += 1
        end = max(end, span["end"])
    return b"".join([*pieces, raw[end:]]), runs


def removal_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    ``n_spans`` counts the runs of removed bytes; the digest is that of the
    remaining bytes put together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                rest, runs = _rest(text, spans)
                rows.append((len(text.as_buffer()) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, kind) for values, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                names=["changed", "n_removed", "n_spans", "rest"],
            )

    digests = stored(text_digests(docs))
    changed = docs.select("doc_id", "text").join(repeated_spans(docs, digests), "doc_id").mapInArrow(
        digest, "changed long, n_removed long, n_spans long, rest string"
    ).dropDuplicates(["changed"])
    zero = F.lit(0).cast("long")
    return digests.join(changed, F.col("doc_id") == F.col("changed"), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("rest", "digest").alias("kept_sha256"),
    )


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``, their texts without passages that an earlier document has.

    Characters of which only a part would stay go as well.  A column
    ``n_chars`` is brought up to date.
    """
    spans = repeated_spans(docs).select(F.col("doc_id").alias("cut_doc"), F.col("spans").alias("cut_spans"))
    text = F.when(F.col("cut_spans").isNull(), F.col("text")).otherwise(_remaining_text("text", "cut_spans"))
    joined = docs.join(spans, F.col("doc_id") == F.col("cut_doc"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return joined.select(docs.columns)


@F.pandas_udf(StringType())
def _remaining_text(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([
        text if own is None else _rest(pa.scalar(text), [dict(span) for span in own])[0].decode(errors="ignore")
        for text, own in zip(texts, spans, strict=True)
    ], dtype=object)
