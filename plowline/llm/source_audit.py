"""How far the words of each source are from those of other sources and of the whole language.

Only digests of terms and counts are shuffled; strings come back late:

1. Tasks count terms by their digests.  A language keeps the terms that enough
   of its documents have.
2. For kept digests, the smallest and the largest string that has each are
   looked up.  If they differ, the digest stands for several terms, which are
   counted again by their strings.
3. Shares, distances and ranks need digests and counts only.  The strings are
   joined to the terms that are returned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plowline.llm.words import Texts, Words, blocks
from plowline.sources.shared_folder import stored

LEAST_DOCS = 30
TOP_TERMS = 50
#: Added to each count, so that a term a source lacks has a share as well.
ADDED = 5
SCALE = 1_000_000_000
#: Bits of the filter that tells which digests are looked up; others pass it by chance only.
_FILTER_BITS = 24
_CHUNK_WORDS = 1_500_000
#: Shares, of terms times sources, that a task compares at a time.
_CELLS = 100_000

_BYTES = np.arange(256)
LETTERS = ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


#: From the batches of a task to its rows.
Rows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _group_counts(digests: np.ndarray, texts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each digest and group of texts: digest, group, occurrences and texts; ``texts`` ascends."""
    order = np.argsort(digests, kind="stable")
    digests, texts = digests[order], texts[order]
    first = np.flatnonzero(np.concatenate([[True], (digests[1:] != digests[:-1]) | (texts[1:] != texts[:-1])])) if len(digests) else order
    times = np.diff(np.append(first, len(digests)))
    digests, groups = digests[first], groups[texts[first]]
    order = np.lexsort((groups, digests))
    digests, groups, times = digests[order], groups[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (digests[1:] != digests[:-1]) | (groups[1:] != groups[:-1])])) if len(digests) else order
    docs = np.diff(np.append(new, len(digests)))
    return digests[new], groups[new], np.add.reduceat(times, new) if len(new) else times, docs


def _counted_terms(digest_bits: int) -> Rows:
    """From documents to occurrences and documents of each term, by digests of so many bits."""
    drop = np.uint64(64 - digest_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, texts, langs, groups, size, start = [], [], [], [], 0, 0

        def rows() -> pa.RecordBatch:
            known, place = np.unique(np.concatenate(groups), return_inverse=True)
            lang = np.zeros(len(known), np.int64)
            lang[place] = np.concatenate(langs)
            found, group, times, docs = _group_counts(np.concatenate(digests), np.concatenate(texts), place)
            return pa.RecordBatch.from_arrays(
                [pa.array(lang[group]), pa.array(known[group]), pa.array(found.view(np.int64)), pa.array(times), pa.array(docs)],
                names=["lang_key", "group_key", "digest", "n", "docs"])

        for part, block in blocks(batches):
            lowered = block.lowered()
            words = Words(lowered, LETTERS)
            digests.append(words.hashes() >> drop)
            texts.append(words.text + start)
            langs.append(part.column("lang_key").to_numpy())
            groups.append(part.column("group_key").to_numpy())
            size, start = size + len(words), start + len(block)
            if size > _CHUNK_WORDS:
                yield rows()
                digests, texts, langs, groups, size, start = [], [], [], [], 0, 0
        if size:
            yield rows()

    return count


def _bits(digests: DataFrame) -> np.ndarray:
    """A filter of fixed size that all given digests pass."""
    place = F.pmod("digest", F.lit(1 << _FILTER_BITS))
    rows = digests.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    found = np.zeros((1 << _FILTER_BITS) + 32_768, bool)
    for row in rows:
        # Bucket 1 begins with position 1, bucket 0 ends with position 0.
        bits = np.unpackbits(np.frombuffer(bytes(row.bits), np.uint8), bitorder="little")
        at = (row.bucket - 1) * 32_768 + 1 if row.bucket > 0 else 0
        found[at : at + len(bits)] |= bits[: len(found) - at].astype(bool)
    return found[: 1 << _FILTER_BITS]


def _strings(docs: DataFrame, digests: DataFrame, digest_bits: int) -> DataFrame:
    """``digest``, ``low`` and ``high``: the smallest and the largest term of each given digest."""
    shared, drop = docs.sparkSession.sparkContext.broadcast(np.packbits(_bits(digests))), np.uint64(64 - digest_bits)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(shared.value).astype(bool)
        told: dict[int, bytes] = {}
        for _, block in blocks(batches):
            lowered = block.lowered()
            words = Words(lowered, LETTERS)
            found = words.hashes() >> drop
            at = np.flatnonzero(passes[found & np.uint64((1 << _FILTER_BITS) - 1)])
            keys, first, place = np.unique(found[at], return_index=True, return_inverse=True)
            one = at[first]
            # Words that differ from the first one with their digest are told as well.
            sizes = words.ends - words.starts
            other = at[_differ(lowered.data, words.starts[at], words.starts[one][place], sizes[at], sizes[one][place])]
            out = []
            raw, numbers = lowered.data, found.view(np.int64)
            for word in [*one.tolist(), *other.tolist()]:
                digest, text = int(numbers[word]), raw[words.starts[word] : words.ends[word]].tobytes()
                if told.get(digest) != text:
                    told[digest] = text
                    out.append((digest, text))
            if len(told) > 500_000:
                told.clear()
            columns = list(zip(*out, strict=True)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()).cast(pa.string())],
                                             names=["digest", "term"])

    found = docs.select("text").mapInArrow(look_up, "digest long, term string")
    return found.join(digests, "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))


def _differ(data: np.ndarray, a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Indexes of the pairs of byte ranges that are not equal."""
    unequal = a_size != b_size
    same = np.flatnonzero(~unequal & (a != b))
    sizes = a_size[same]
    if len(same):
        first = np.cumsum(sizes) - sizes
        inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
        differs = data[np.repeat(a[same], sizes) + inside] != data[np.repeat(b[same], sizes) + inside]
        unequal[same] = np.logical_or.reduceat(differs, first)
    return np.flatnonzero(unequal)


def _counted_strings(docs: DataFrame, digests: DataFrame, digest_bits: int) -> DataFrame:
    """Counts like those of ``_counted_terms`` for the terms of few digests, with the terms themselves."""
    shared, drop = docs.sparkSession.sparkContext.broadcast(np.packbits(_bits(digests))), np.uint64(64 - digest_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(shared.value).astype(bool)
        for part, block in blocks(batches):
            lowered = block.lowered()
            words = Words(lowered, LETTERS)
            found = words.hashes() >> drop
            at = np.flatnonzero(passes[found & np.uint64((1 << _FILTER_BITS) - 1)])
            times = Counter(
                (text, digest, lowered.data[a:b].tobytes()) for text, digest, a, b in zip(
                    words.text[at].tolist(), found.view(np.int64)[at].tolist(), words.starts[at].tolist(), words.ends[at].tolist(), strict=True))
            texts, keys, terms = list(zip(*times, strict=True)) or [(), (), ()]
            rows = pa.array(texts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("lang_key").take(rows), part.column("group_key").take(rows), pa.array(keys, pa.int64()),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(times.values(), pa.int64()), pa.array([1] * len(keys), pa.int64())],
                names=["lang_key", "group_key", "digest", "term", "n", "docs"])

    found = docs.mapInArrow(count, "lang_key long, group_key long, digest long, term string, n long, docs long")
    return found.join(digests, "digest", "left_semi")


def _frequent(counts: DataFrame, least_docs: int, *term: str) -> DataFrame:
    """The counts of terms that ``least_docs`` documents of their language have."""
    # Dealt out by term, so that one shuffle serves the sums for groups and for the language.
    dealt = counts.repartition("lang_key", *term).groupBy("lang_key", *term, "group_key").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang_key", *term))
    return dealt.withColumn("lang_docs", in_lang).where(F.col("lang_docs") >= least_docs).drop("docs", "lang_docs")


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with number keys for their language and group, and the groups; keys of different groups differ."""
    named = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    seed = 0
    while True:
        keys = {"lang_key": F.xxhash64(F.lit(seed), "lang"), "group_key": F.xxhash64(F.lit(seed), "lang", "source")}
        groups = stored(named.select("lang", "source").distinct().withColumns(keys))
        sizes = groups.agg(F.count(F.lit(1)), F.count_distinct("group_key"), F.count_distinct("lang"), F.count_distinct("lang_key")).first()
        if sizes[0] == sizes[1] and sizes[2] == sizes[3]:
            return named.withColumns(keys).drop("lang", "source"), groups
        seed += 1


def _share(n: Column, total: Column, kinds: Column) -> Column:
    """The smoothed share of a count, as a whole number of ``SCALE`` parts; exact for counts of any size."""
    above = (n + ADDED).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + ADDED * kinds).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _distances(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between the sources of a language over some of its terms.

    Rows without a term give each source's share of terms that it lacks.
    """
    table = pa.Table.from_batches(list(batches))
    lacks = table.filter(pc.is_null(table["term_no"]))
    sources, absent = lacks["group_key"].to_numpy(), lacks["share"].to_numpy()
    order = np.argsort(sources)
    sources, absent = sources[order], absent[order]
    has = table.filter(pc.is_valid(table["term_no"]))
    terms, row = np.unique(has["term_no"].to_numpy(), return_inverse=True)
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    shares[np.searchsorted(sources, has["group_key"].to_numpy()), row] = has["share"].to_numpy()
    for place in range(len(sources) - 1):
        apart = np.abs(shares[place + 1 :] - shares[place]).sum(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(apart), sources[place])), pa.array(sources[place + 1 :]), pa.array(apart)], names=["a", "b", "value"])


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most above its language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null is an empty string.
    Terms are letters in a row, A-Z in lower case.  A language keeps terms that
    ``least_docs`` of its documents have.  Shares are in ``SCALE`` parts, counts
    raised by ``ADDED``.  For each ``lang`` and ``source``, rows of ``part`` "pair"
    have in ``item`` every other source of the language and in ``value`` the summed
    difference of shares over all kept terms; rows of ``part`` "term" have terms
    and how far the share exceeds the language's, up to rank ``top_terms``.
    ``rank`` counts from 1 by value, ties by item.  Digests of fewer bits give the
    same result, but more terms to count by their strings.
    """
    keyed, groups = _keyed(docs)
    counts = stored(_frequent(keyed.mapInArrow(_counted_terms(digest_bits), "lang_key long, group_key long, digest long, n long, docs long"),
                              least_docs, "digest"))
    strings = stored(_strings(keyed, counts.select("digest").distinct(), digest_bits))
    shared_digests = strings.where("low <> high").select("digest")
    none = F.lit(None).cast("string").alias("term")
    if not shared_digests.isEmpty():
        again = stored(_frequent(_counted_strings(keyed, shared_digests, digest_bits), least_docs, "digest", "term"))
        counts = counts.join(shared_digests, "digest", "left_anti").select("*", none).unionByName(again)
    else:
        counts = counts.select("*", none)

    # Every kept term gets a number, by which it goes from here on.
    terms = stored(counts.groupBy("lang_key", "digest", "term").agg(F.sum("n").alias("lang_n"))
                   .withColumn("term_no", F.monotonically_increasing_id()))
    same = (counts["lang_key"] == terms["lang_key"]) & (counts["digest"] == terms["digest"]) & counts["term"].eqNullSafe(terms["term"])
    numbered = counts.join(terms, same).select(counts["group_key"], "n", "term_no", "lang_n")
    langs = terms.groupBy(F.col("lang_key").alias("of_lang")).agg(F.count(F.lit(1)).alias("kinds"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(F.col("group_key").alias("of_group")).agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sized = stored(groups.join(totals, F.col("group_key") == F.col("of_group"), "left")
                   .join(langs, F.col("lang_key") == F.col("of_lang"), "left")
                   .select("lang", "source", "lang_key", "group_key", *(F.coalesce(name, zero).alias(name) for name in ("total", "kinds", "lang_total")),
                           F.count(F.lit(1)).over(Window.partitionBy("lang_key")).alias("sources")))
    kept_terms = stored(numbered.join(sized, "group_key").select(
        "lang_key", "group_key", "term_no", "sources", "kinds", _share(F.col("n"), F.col("total"), F.col("kinds")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("kinds")).alias("lang_share")))

    slices = F.greatest(F.ceil(F.col("kinds") * F.col("sources") / _CELLS), F.lit(1))
    has = kept_terms.select("lang_key", F.pmod(F.xxhash64("term_no"), slices).alias("slice"), "group_key", "term_no", "share")
    lacks = sized.select(
        "lang_key", F.explode(F.sequence(zero, slices - 1)).alias("slice"), "group_key", F.lit(None).cast("long").alias("term_no"),
        F.when(F.col("kinds") > 0, _share(zero, F.col("total"), F.col("kinds"))).otherwise(zero).alias("share"))
    apart = has.unionByName(lacks).groupBy("lang_key", "slice").applyInArrow(_distances, "a long, b long, value long").groupBy("a", "b").agg(
        F.sum("value").alias("value"))
    both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    names = sized.select("lang", "source", "group_key")
    others = sized.select(F.col("source").alias("item"), F.col("group_key").alias("other"))
    pairs = both.join(names, F.col("a") == F.col("group_key")).join(others, F.col("b") == F.col("other")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    above = kept_terms.where("share > lang_share").select("group_key", "term_no", (F.col("share") - F.col("lang_share")).alias("value"))
    # Ties at the last rank stay until their strings are known.
    near = above.withColumn("place", F.rank().over(Window.partitionBy("group_key").orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    texts = terms.join(strings, "digest", "left").select("term_no", F.coalesce("term", "low").alias("item"))
    top = near.join(texts, "term_no").join(names, "group_key").select("lang", "source", F.lit("term").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.unionByName(top).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
