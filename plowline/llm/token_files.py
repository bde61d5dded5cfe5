"""Token ids of a corpus as compressed files that are decoded in parallel.

A folder holds two Parquet tables: ``blocks``, whose rows each code the ids of some
documents in a row, and ``frequencies``, the table that all blocks share.  Documents
stand in ascending order of their ids and are never cut; every block has a
checksum of its token ids and can be read by itself.

Texts are dealt out by ranges of document ids and encoded once.  Their ids are
stored plainly first, since the table needs the counts of all of them.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plowline.llm.range_coding import LANES, Block, FrequencyTable, decode, encode
from plowline.llm.token_counts import byte_letters, piece_starts, splits_at_spaces
from plowline.llm.words import Texts, blocks
from plowline.sources.shared_folder import stored

#: Token ids of a block, or of one document if it has more.
BLOCK_IDS = 1 << 18
END_ID = 0
_SLOTS = 21
_HELD_IDS = 1 << 24
_ENCODERS: dict[str, Callable[[Texts], tuple[np.ndarray, np.ndarray]]] = {}
_BLOCKS = ("part int, place long, doc_ids array<long>, sizes array<int>, n_ids int, words binary, states binary,"
           " places binary, checksum long")


class _PieceIds:
    """Encodes texts piece by piece and remembers the ids of pieces it has seen.

    The memory is a table with one entry for each slot of hashes: a newer piece
    takes the place of an older one, and everything goes once too much is held.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _SLOTS, np.uint64)
        self.starts = np.zeros(1 << _SLOTS, np.int32)
        self.sizes = np.zeros(1 << _SLOTS, np.int32)
        self.held = np.zeros(_HELD_IDS >> 4, np.uint32)
        self.used = 0

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        found: list[list[int]] = [[]] * len(pieces)
        rest = []
        for place, piece in enumerate(pieces):
            word = piece[piece[:1] == " " :]
            if word.isalpha():
                spelled = (" " * (piece[:1] == " ") + word).encode().decode("latin-1").translate(self.letters)
                found[place] = [token.id for token in self.tokenizer.model.tokenize(spelled)]
            else:
                rest.append(place)
        if rest:
            encoded = self.tokenizer.encode_batch_fast([pieces[place] for place in rest], add_special_tokens=False)
            for place, item in zip(rest, encoded, strict=True):
                found[place] = item.ids
        return found

    def _learn(self, texts: Texts, keys: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = texts.data
        ids = self._encode([raw[a:b].tobytes().decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter((number for piece in ids for number in piece), np.uint32, int(sizes.sum()))
        while self.used + len(new) > len(self.held):
            self.held = np.concatenate([self.held, np.zeros_like(self.held)])
        self.held[self.used : self.used + len(new)] = new
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += len(new)
        slots = keys >> np.uint64(64 - _SLOTS)
        self.keys[slots], self.starts[slots], self.sizes[slots] = keys, starts, sizes
        return starts, sizes

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if self.used > _HELD_IDS:
            self._forget()
        cuts = piece_starts(texts)
        ends = np.append(cuts[1:], len(texts.data))
        keys = texts.hashes(cuts, ends) if len(cuts) else np.zeros(0, np.uint64)
        slots = keys >> np.uint64(64 - _SLOTS)
        starts, sizes = self.starts[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        unknown = np.flatnonzero(self.keys[slots] != keys)
        if len(unknown):
            new, first, place = np.unique(keys[unknown], return_index=True, return_inverse=True)
            at = unknown[first]
            own_starts, own_sizes = self._learn(texts, new, cuts[at], ends[at])
            starts[unknown], sizes[unknown] = own_starts[place], own_sizes[place]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.held[np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(cuts, texts.offsets)])


def text_encoder(content: bytes) -> Callable[[Texts], tuple[np.ndarray, np.ndarray]]:
    """A function from a block's texts to all their token ids and how many each text has.

    No special tokens are added; special strings inside a text are read as the
    library reads them.  A process keeps one for each tokenizer.
    """
    version = hashlib.sha256(content).hexdigest()
    if version not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def plain(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
            ids = [item.ids for item in tokenizer.encode_batch_fast(texts.strings(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter((number for own in ids for number in own), np.uint32, int(sizes.sum())), sizes

        _ENCODERS[version] = _PieceIds(tokenizer) if splits_at_spaces(content) else plain
    return _ENCODERS[version]


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Slices of an array, of ``sizes`` items each, as binary values."""
    offsets = np.concatenate([[0], np.cumsum(sizes * values.itemsize)])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)]
    ).cast(pa.binary())


def _encoded(docs: DataFrame, content: bytes) -> DataFrame:
    """``part`` and ``place`` of each document in the order of ids, and its token ids with the end id."""
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for rows, texts in blocks(batches):
            ids, sizes = encoder(texts)
            ids = np.insert(ids, np.cumsum(sizes), END_ID).astype(np.uint32)
            places = np.arange(place, place + len(texts))
            place += len(texts)
            # Side by side, the high bytes of ids compress well.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(texts), part, np.int32)), pa.array(places), rows.column("doc_id"),
                 _binary((ids & np.uint32(0xFFFF)).astype(np.uint16), sizes + 1), _binary((ids >> np.uint32(16)).astype(np.uint16), sizes + 1)],
                names=["part", "place", "doc_id", "low", "high"],
            )

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode_texts, "part int, place long, doc_id long, low binary, high binary")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    low, high = (Texts(batch.column(name)) for name in ("low", "high"))
    joined = np.frombuffer(low.data.tobytes(), np.uint16) | np.frombuffer(high.data.tobytes(), np.uint16).astype(np.uint32) << np.uint32(16)
    return joined, np.diff(low.offsets) // 2


def _id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each token id occurs: one number for each id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            found = np.bincount(_ids(batch)[0])
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    table = encoded.select("low", "high").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(table["id"].max()) + 1 if len(table) else 0, np.int64)
    counts[table["id"]] = table["n"]
    return counts


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Write the token ids of every whole text of ``docs`` (``doc_id``, ``text``) to a new folder.

    A null text is an empty one; each document ends with ``END_ID``.  Documents
    without an id come first; repeated ids stay apart, next to each other.
    Without documents the tables are empty.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    encoded = stored(_encoded(docs, content))
    counts = _id_counts(encoded)
    spark.createDataFrame([(counts.tolist(),)], "counts array<long>").coalesce(1).write.parquet(f"{folder}/frequencies")
    shared = spark.sparkContext.broadcast(counts)

    def row(held: list[tuple]) -> pa.RecordBatch:
        part, place = held[0][:2]
        ids = np.concatenate([item[4] for item in held])
        coded = encode(ids, _table(shared.value))
        docs_, sizes = pa.concat_arrays([item[2] for item in held]), np.concatenate([item[3] for item in held])
        columns = [pa.array([part], pa.int32()), pa.array([place], pa.int64()), pa.ListArray.from_arrays([0, len(docs_)], docs_),
                   pa.ListArray.from_arrays([0, len(sizes)], pa.array(sizes, pa.int32())), pa.array([len(ids)], pa.int32())]
        columns += [pa.array([values.tobytes()], pa.binary()) for values in (coded.words, coded.states, coded.places)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([zlib.crc32(ids)], pa.int64())],
            names=["part", "place", "doc_ids", "sizes", "n_ids", "words", "states", "places", "checksum"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, after = 0, None
        for batch in batches:
            ids, sizes = _ids(batch)
            parts, places, ends = batch.column("part").to_numpy(), batch.column("place").to_numpy(), np.cumsum(sizes)
            start = 0
            while start < len(sizes):
                if after != (parts[start], places[start]) and held:
                    yield row(held)
                    held, size = [], 0
                # Rows of one part in a row, up to a full block.
                run = np.flatnonzero((parts[start:] != parts[start]) | (np.diff(places[start:], prepend=places[start] - 1) != 1))
                end = start + int(run[0]) if len(run) else len(sizes)
                before = ends[start] - sizes[start]
                end = min(end, max(start + 1, int(np.searchsorted(ends, before + BLOCK_IDS - size, "right"))))
                held.append((parts[start], places[start], batch.column("doc_id").slice(start, end - start), sizes[start:end],
                             ids[before : ends[end - 1]]))
                size, after = size + int(ends[end - 1] - before), (parts[end - 1], places[end - 1] + 1)
                if size >= BLOCK_IDS or end < len(sizes):
                    yield row(held)
                    held, size = [], 0
                start = end
        if held:
            yield row(held)

    encoded.mapInArrow(code, _BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


_TABLES: list[tuple[np.ndarray, FrequencyTable]] = []


def _table(counts: np.ndarray) -> FrequencyTable:
    """The frequency table of some counts; a process keeps the last one."""
    if not _TABLES or not np.array_equal(_TABLES[0][0], counts):
        _TABLES[:] = [(counts, FrequencyTable(counts))]
    return _TABLES[0][1]


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``start`` counts the ids of all documents before it.  A block that does not
    match its checksum is an error.
    """
    counts = np.array(spark.read.parquet(f"{folder}/frequencies").first()["counts"], np.int64)
    shared = spark.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, place, docs, sizes, n_ids, words, states, places, checksum = (column[at] for column in batch.columns)
                ids = decode(coded_block(n_ids.as_py(), words, states, places), _table(shared.value))
                if zlib.crc32(ids) != checksum.as_py():
                    raise ValueError(f"damaged block {part}-{place} in {folder}")
                sizes = sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(np.full(len(sizes), part.as_py(), np.int32)), pa.array(place.as_py() + np.arange(len(sizes))),
                           docs.values, pa.array(sizes), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["part", "place", "doc_id", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    schema = "part int, place long, doc_id long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = spark.read.parquet(f"{folder}/blocks")
    docs = rows.mapInArrow(read, schema)
    # One row for each part says how many ids stand before it; inside a part, documents are summed in order.
    parts = rows.groupBy(F.col("part").alias("of_part")).agg(F.sum(F.col("n_ids").cast("long")).alias("ids_in_part"))
    before = F.sum("ids_in_part").over(Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("of_part", F.coalesce(before, F.lit(0)).alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    started = docs.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0)))
    return started.join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("before_part") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def coded_block(size: int, words: pa.Scalar, states: pa.Scalar, places: pa.Scalar) -> Block:
    """A stored block, ready to be decoded."""
    return Block(size, np.frombuffer(words.as_buffer(), np.uint32), np.frombuffer(states.as_buffer(), np.uint64).reshape(-1, LANES),
                 np.frombuffer(places.as_buffer(), np.int64))
