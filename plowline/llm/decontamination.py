"""Find passages of benchmark items in documents, also with words replaced.

A seed is a mask over consecutive words that looks at some of them only, so a
word replaced at a place it ignores does not hide a match.  Equal seeds of an
item and a document line the two up; the words of both are then compared along
that line, and the best stretch counts if enough of its words are equal.

Items too short for that are looked up by all of their words in a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.words import ALPHANUMERIC, KnownHashes, Texts, Words, blocks, ngrams, selected

#: Places that count (1).  Whichever two words of a passage of 16 are replaced, one of these still matches.
MASKS = ("111011011", "111000010111", "1011001111", "111010100011")
MIN_EQUAL_WORDS = 12
EQUAL_FOR_EACH_OTHER = 4
#: A document that has no more of the benchmark than an item of fewer words stays in the corpus.
LEAST_WORDS = 5
#: Words of benchmark items that are looked for in one pass over the documents.
BLOCK_WORDS = 500_000
#: Hits held at a time: a repetitive item meets a repetitive text at every pair of places.
HITS = 1_000_000

_PLACES = tuple(tuple(place for place, mark in enumerate(mask) if mark == "1") for mask in MASKS)


class BenchmarkBlock:
    """Some benchmark items with their seeds."""

    def __init__(self, ids: pa.Array, texts: Texts):
        words = Words(texts.lowered(), ALPHANUMERIC)
        self.ids, self.hashes, self.first = ids, words.hashes(), words.first
        seeds, places = [], []
        for mask, counted in zip(MASKS, _PLACES, strict=True):
            at = words.windows(len(mask))
            seeds.append(ngrams(self.hashes, at, counted))
            places.append(at)
        self.seeds, self.places = np.concatenate(seeds), np.concatenate(places)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.places = self.seeds[order], self.places[order]
        #: By number of words: hashes of whole short items in order, and the items.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(1, MIN_EQUAL_WORDS):
            items = np.flatnonzero(words.counts == size)
            if len(items):
                whole = ngrams(self.hashes, self.first[items], range(size))
                order = np.argsort(whole, kind="stable")
                self.short[size] = whole[order], items[order]

    def finder(self) -> Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        known = _Places(self.seeds)
        short = {size: _Places(whole) for size, (whole, _) in self.short.items()}

        def find(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Text, item and number of equal words of each match."""
            words = Words(texts.lowered(), ALPHANUMERIC)
            hashes = words.hashes()
            lines = [np.zeros((0, 3), np.int64)]
            for mask, counted in zip(MASKS, _PLACES, strict=True):
                at = words.windows(len(mask))
                for found, seed in known.find(ngrams(hashes, at, counted)):
                    lines.append(self._lines(words, at[found], self.places[seed]))
            here, there, _ = np.concatenate(lines).T
            best: dict[tuple[int, int], int] = {}
            for h, t, i in self._lines(words, here, there).tolist():
                text = int(words.text[h])
                back = min(h - words.first[text], t - self.first[i])
                on = min(words.first[text + 1] - h, self.first[i + 1] - t)
                equal = hashes[h - back : h + on] == self.hashes[t - back : t + on]
                best[text, i] = max(best.get((text, i), 0), _equal_words(equal))
            best = {key: n for key, n in best.items() if n >= MIN_EQUAL_WORDS}
            for size, items in short.items():
                at = words.windows(size)
                for found, place in items.find(ngrams(hashes, at, range(size))):
                    pairs = np.unique(np.column_stack([words.text[at[found]], self.short[size][1][place]]), axis=0)
                    best |= dict.fromkeys(map(tuple, pairs.tolist()), size)
            rows = np.array([(*key, n) for key, n in best.items()], np.int64).reshape(-1, 3)
            return rows[:, 0], rows[:, 1], rows[:, 2]

        return find

    def _lines(self, words: Words, here: np.ndarray, there: np.ndarray) -> np.ndarray:
        """One hit (place in the texts, place in the items, item) of each line that hits lie on."""
        item = np.searchsorted(self.first, there, "right") - 1
        # Hits on one line have the same word of the text at the item's first word.
        _, first = np.unique(np.column_stack([words.text[here], item, here - there]), axis=0, return_index=True)
        return np.column_stack([here, there, item])[first]


class _Places:
    """All places of hashes in a sorted array that may hold some several times."""

    def __init__(self, hashes: np.ndarray):
        self.known = KnownHashes(hashes)
        self.begin = np.searchsorted(hashes, self.known.hashes)
        self.count = np.diff(np.append(self.begin, len(hashes)))

    def find(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Indexes of ``wanted``, each with a place that holds it, about ``HITS`` at a time."""
        all_found, all_places = self.known.find(wanted)
        hits = np.cumsum(self.count[all_places])
        cuts = np.searchsorted(hits, np.arange(HITS, hits[-1] if len(hits) else 0, HITS))
        for found, place in zip(np.split(all_found, cuts), np.split(all_places, cuts), strict=True):
            times = self.count[place]
            offset = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            yield np.repeat(found, times), np.repeat(self.begin[place], times) + offset


def _equal_words(equal: np.ndarray) -> int:
    """Most equal words in a stretch with ``EQUAL_FOR_EACH_OTHER`` of them for each other word."""
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 1, -EQUAL_FOR_EACH_OTHER))])
    count = np.concatenate([[0], np.cumsum(equal)])
    # The last end for each start: the highest gain from a place on falls with the place.
    ahead = np.maximum.accumulate(gain[::-1])
    last = len(gain) - 1 - np.searchsorted(ahead, gain)
    return int((count[last] - count).max())


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The items (``item_id``, ``text``) in blocks of about ``block_words`` words."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // (5 * block_words) + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        yield BenchmarkBlock(rows["item_id"].combine_chunks().cast(pa.int64()), Texts(pa.array(rows["text"].to_pylist(), pa.string())))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``equal_words`` of each item found in a document.

    A match has at least ``MIN_EQUAL_WORDS`` equal words in a stretch with four
    equal words for each other one; items of fewer words match where all of them
    stand in a row.  Null and empty texts match nothing.  Items without an id are
    reported without one.
    """
    found = None
    for block in benchmark_blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            find = shared.value.finder()
            for part, texts in blocks(batches):
                text, item, equal = find(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), shared.value.ids.take(pa.array(item)), pa.array(equal)],
                    names=["doc_id", "item_id", "equal_words"],
                )

        rows = docs.select("doc_id", "text").mapInArrow(match, "doc_id long, item_id long, equal_words long")
        found = rows if found is None else found.unionByName(rows)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item of ``LEAST_WORDS`` words or more is found."""
    for block in benchmark_blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def make(shared=shared) -> Callable[[Texts], np.ndarray]:
            find = shared.value.finder()

            def clean(texts: Texts) -> np.ndarray:
                passes = np.ones(len(texts), bool)
                text, _, equal = find(texts)
                passes[text[equal >= LEAST_WORDS]] = False
                return passes

            return clean

        docs = selected(docs, make)
    return docs
