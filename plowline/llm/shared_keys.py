"""Which keys of a document also occur in another one, for billions of keys.

Keys travel packed: each task sends one row for each target partition, with all
its keys for it, instead of a row for each key.  A key that two documents of
one task share is settled there; only one mark for it goes out, so a key found
everywhere costs each target no more than one entry from each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plowline.llm.words import mix

#: Keys that a task sorts at a time.
CHUNK_KEYS = 400_000
_SCHEMA = "part int, keys binary, rows binary, places binary, docs binary, owners binary"

#: From record batches to (keys, the row each is in, a number to return for each, owner of each row, id of each row).
Entries = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]]


def pack(values: np.ndarray) -> bytes:
    """Little integers have many zero bytes; side by side they compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _in_several(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: the start of each run of equal ones, and whether it has two owners."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    other = owners != np.repeat(owners[starts], sizes)
    return starts, np.logical_or.reduceat(other, starts) if len(keys) else np.zeros(0, bool)


def shared_places(frame: DataFrame, entries: Entries) -> DataFrame:
    """``doc_id`` and ``places``: the numbers, in order, of a document's keys that another owner has too.

    A document has one row, or none without such keys.  Documents of one owner
    do not count as different.
    """
    parts = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(chunk: list[tuple[np.ndarray, ...]], number: int) -> Iterator[pa.RecordBatch]:
        base = np.cumsum([0, *(len(docs) for *_, docs in chunk)])
        # Keys chosen as the smallest of several hashes are mostly small; mixed, they fill all partitions alike.
        keys = mix(np.concatenate([entry[0] for entry in chunk]))
        order = np.argsort(keys)
        keys = keys[order]
        rows = np.concatenate([entry[1] + start for entry, start in zip(chunk, base, strict=False)])[order]
        places = np.concatenate([entry[2] for entry in chunk])[order].astype(np.int32)
        owners, docs = (np.concatenate([entry[place] for entry in chunk]).astype(np.int64) for place in (3, 4))
        starts, several = _in_several(keys, owners[rows])
        settled = np.repeat(several, np.diff(np.append(starts, len(keys))))
        marks = np.zeros(len(keys), bool)
        marks[starts[several]] = True
        places_out = np.where(marks, np.int32(-1), places)

        def row(part: int, keys: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple:
            used, rows = np.unique(rows, return_inverse=True)
            packed = (pack(rows.astype(np.uint32)), pack(places), pack(docs[used]), pack(owners[used]))
            return part, keys.tobytes(), *packed

        out = []
        if settled.any():
            out.append(row(number % parts, keys[:0], rows[settled], places[settled]))
        sent = ~settled | marks
        keys, rows, places_out = keys[sent], rows[sent], places_out[sent]
        target = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        edges = np.searchsorted(target, np.arange(parts + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(edges)).tolist():
            cut = slice(edges[part], edges[part + 1])
            out.append(row(part, keys[cut], rows[cut], places_out[cut]))
        columns = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(next(columns), pa.int32()), *(pa.array(column, pa.binary()) for column in columns)],
            names=["part", "keys", "rows", "places", "docs", "owners"],
        )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, number = [], 0, 0
        for entry in entries(batches):
            chunk.append(entry)
            size += len(entry[0])
            number = number or int(entry[4][:1].sum())
            if size >= CHUNK_KEYS:
                yield from send(chunk, number)
                chunk, size, number = [], 0, number + 1
        if size:
            yield from send(chunk, number)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for keys, rows, places, docs, owners in zip(*(batch.column(at).to_pylist() for at in range(1, 6)), strict=True):
                rows, places = unpack(rows, np.uint32), unpack(places, np.int32)
                docs = unpack(docs, np.int64)
                if keys:
                    found.append((np.frombuffer(keys, np.uint64), docs[rows], places, unpack(owners, np.int64)[rows]))
                else:
                    yield answer(docs[rows], places)
        if found:
            keys, docs, places, owners = (np.concatenate(column) for column in zip(*found, strict=True))
            found.clear()
            order = np.argsort(keys)
            keys, docs, places, owners = keys[order], docs[order], places[order], owners[order]
            starts, several = _in_several(keys, owners)
            several |= np.logical_or.reduceat(places < 0, starts)
            shared = np.repeat(several, np.diff(np.append(starts, len(keys)))) & (places >= 0)
            yield answer(docs[shared], places[shared])

    def answer(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        target = mix(docs.view(np.uint64)) % np.uint64(parts)
        order = np.argsort(target, kind="stable")
        docs, places = docs[order], places[order]
        edges = np.searchsorted(target[order], np.arange(parts + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(edges))
        cuts = [slice(edges[part], edges[part + 1]) for part in used]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(used.astype(np.int32)), pa.array([docs[cut].tobytes() for cut in cuts], pa.binary()),
                pa.array([pack(places[cut]) for cut in cuts], pa.binary()),
            ],
            names=["part", "docs", "places"],
        )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for batch in batches:
            docs += [np.frombuffer(value, np.int64) for value in batch.column("docs").to_pylist()]
            places += [unpack(value, np.int32) for value in batch.column("places").to_pylist()]
        yield _by_document(np.concatenate(docs), np.concatenate(places))

    return (
        frame.mapInArrow(spread, _SCHEMA)
        .repartitionById(parts, "part")
        .mapInArrow(meet, "part int, docs binary, places binary")
        .repartitionById(parts, "part")
        .mapInArrow(gather, "doc_id long, places array<int>")
    )


def _by_document(docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]])) if len(docs) else np.zeros(0, int)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(docs)).astype(np.int32)), pa.array(places))
    return pa.RecordBatch.from_arrays([pa.array(docs[starts]), lists], names=["doc_id", "places"])
