"""Words of many texts at once, as numpy arrays over an Arrow batch's own bytes.

A block is a slice of a record batch whose texts together stay near
``BLOCK_BYTES``; all arrays made for it are a small multiple of that size,
however large the batch is.  Words are maximal runs of a byte class; since both
classes here contain every byte of a multi-byte character, they can be found
in the UTF-8 bytes without decoding.  Each word gets a 64-bit hash of its
bytes, so equal words have equal hashes and n-grams are compared as integers.
Two different words share a hash with probability 2^-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 512 << 10

_BYTES = np.arange(256)
#: Bytes of words that end at white space: everything but space and \t \n \v \f \r.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of words made of lower-case letters, digits and non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEPS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, kept between blocks."""
    if len(_STEPS["up"]) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _STEPS[name] = np.cumprod(steps, dtype=np.uint64)
    return _STEPS["up"], _STEPS["down"]


class Texts:
    """The bytes of a string or binary column; a null counts as an empty text."""

    _sums: np.ndarray | None = None

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        column = pc.fill_null(column, b"") if column.null_count else column
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        raw = column.buffers()[2]
        self.data = (
            np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]
            if raw is not None and len(offsets)
            else np.zeros(0, np.uint8)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        other = object.__new__(Texts)
        other.offsets, other.data = self.offsets, _LOWER[self.data]
        return other

    def strings(self) -> list[str]:
        return [self.data[a:b].tobytes().decode() for a, b in zip(self.offsets[:-1], self.offsets[1:], strict=True)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        up, down = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


class Words:
    """All words of a block's texts in order.

    ``starts`` and ``ends`` are byte positions, ``first[i]`` the index of text
    i's first word, ``text`` the text each word belongs to.
    """

    def __init__(self, texts: Texts, members: np.ndarray = NOT_SPACE):
        inside = members[texts.data]
        edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        before = np.empty_like(inside)
        before[:1], before[1:] = False, inside[:-1]
        before[edges] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:], after[:-1] = False, inside[1:]
        after[edges[1:] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.texts = texts

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """Indexes of the words that begin a run of ``size`` words of one text."""
        at = np.arange(max(0, len(self) - size + 1))
        return at[self.text[at] == self.text[at + size - 1]]


def ngrams(hashes: np.ndarray, at: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``at + offset`` for each offset, in order."""
    total = np.zeros(len(at), np.uint64)
    for place, offset in enumerate(offsets):
        total += hashes[at + offset] * np.uint64(pow(_BASE, 2 * place + 1, 1 << 64))
    return mix(total)


def blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        texts = Texts(batch.column(column))
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(texts.offsets, texts.offsets[start] + size, "right")) - 1
            end = min(max(end, start + 1), len(texts))
            part = batch.slice(start, end - start)
            yield part, Texts(part.column(column))
            start = end


class KnownHashes:
    """Finds the places of a small set of hashes among many."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._bits = np.uint64(64 - max(16, min(24, len(self.hashes).bit_length() + 4)))
        self._filter = np.zeros(1 << int(np.uint64(64) - self._bits), bool)
        self._filter[self.hashes >> self._bits] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of ``wanted`` that are known, and the place of each in ``hashes``."""
        maybe = np.flatnonzero(self._filter[wanted >> self._bits])
        place = np.minimum(np.searchsorted(self.hashes, wanted[maybe]), max(0, len(self.hashes) - 1))
        same = self.hashes[place] == wanted[maybe] if len(self.hashes) else np.zeros(len(maybe), bool)
        return maybe[same], place[same]


def selected(docs: DataFrame, make: Callable[[], Callable[[Texts], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose whole text passes, with all their columns.

    ``make`` builds, once in each task, a function from a block's texts to a
    boolean for each.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make()
        for part, texts in blocks(batches):
            yield part.filter(pa.array(passes(texts)))

    return docs.mapInArrow(keep, docs.schema)
