"""Documents linked by near-equal text, found exactly.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; the result is each document's connected component.
No link between different texts is lost, and pairs within a group of copies are
never listed:

1. Equal sets count as one document, the one with the smallest id.
2. A linked document shares three quarters of its shingles at least.  Half of
   all shingles, chosen by hash, are compared across the corpus; documents that
   share too few of those have no link and are done.
3. The rest are put into groups of similar documents by min-hashing.  Each is
   compared with one document of its group only, and linked ones are merged.
4. A token-group matrix says in which other groups each shingle occurs.  The
   shingles that a document shares with a group's union bound its similarity
   to every member, so only the few groups that could hold a link are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.components import components
from plowline.llm.shared_keys import shared_places
from plowline.llm.shingles import shingle_sets
from plowline.llm.words import blocks, mix
from plowline.sources.shared_folder import kept, stored

#: Similarity as a fraction: 3 of 4.
NUMERATOR, DENOMINATOR = 3, 4
#: Ways in which documents are grouped by their smallest hash.
GROUPINGS = 6
#: Documents in one group, and shingles of all of them together; larger groups are split.
GROUP_MEMBERS = 512
GROUP_SHINGLES = 2_000_000
_HALF = np.uint64(1 << 63)


def _needed(size: int | np.ndarray) -> int | np.ndarray:
    """Shingles that a set of this size has in common with a linked one at least."""
    return -(-size * NUMERATOR // DENOMINATOR)


def _linked(first: np.ndarray, second: np.ndarray) -> bool:
    both = np.concatenate([first, second])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return DENOMINATOR * common >= NUMERATOR * (len(both) - common)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for long arrays of hashes, sorting is faster than a hash table."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint64) for value in column]


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart, whatever the order of their members."""
    return np.array([mix(shingles).sum(), mix(~shingles).sum()], np.uint64).tobytes()


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, how many of them are in the compared half, and a digest of the set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([int(np.searchsorted(own, _HALF)) for own in sets], pa.int64()),
                    pa.array([_digest(own) for own in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "n_half", "digest"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        measure, "doc_id long, n_shingles long, n_half long, digest binary"
    )


def _half_of_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for part, texts in blocks(batches):
        sets = shingle_sets(texts)
        # Documents with equal sets have one owner: they do not make each other's shingles shared.
        owners = np.array([mix(own).sum() for own in sets], np.uint64).view(np.int64)
        halves = [own[: np.searchsorted(own, _HALF)] for own in sets]
        rows = np.repeat(np.arange(len(sets)), [len(half) for half in halves])
        yield np.concatenate(halves), rows, np.zeros(len(rows)), owners, part.column("doc_id").to_numpy()


def candidate_sets(docs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``doc_id`` and ``shingles`` of one document for each set that may have a link."""
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shared = shared_places(docs, _half_of_text).select("doc_id", F.size("places").alias("shared"))
    first = sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "n_half")).alias("own"))
    needed = F.ceil(F.col("n_shingles") * NUMERATOR / DENOMINATOR) - (F.col("n_shingles") - F.col("n_half"))
    wanted = stored(
        first.select("own.*").join(shared, "doc_id", "left")
        .where(F.coalesce("shared", F.lit(0)) >= needed).select("doc_id")
    )
    del shared

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            sets = pa.array([own.tobytes() for own in shingle_sets(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "shingles"])

    return docs.join(wanted, "doc_id").mapInArrow(build, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of documents whose sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passes = map(_linked, _sets(batch.column("first")), _sets(batch.column("second")))
            yield batch.select(["a", "b"]).filter(pa.array(list(passes), pa.bool_()))

    first, second = (sets.toDF(name, values) for name, values in (("a", "first"), ("b", "second")))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(check, "a long, b long")


def grouped_pairs(sets: DataFrame) -> DataFrame:
    """Each document with the first one of every group it is in.

    A group is all documents with the same smallest shingle under one of
    several hash functions, which near-equal sets mostly have.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column("shingles"))
            for way in range(GROUPINGS):
                keys = np.array([mix(own ^ np.uint64(way + 1)).min() for own in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(keys.view(np.int64))], names=["doc_id", "group"]
                )

    members = kept(sets.mapInArrow(smallest, "doc_id long, group long"))
    first = members.groupBy("group").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where("size > 1")
    return members.join(first, "group").select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()


def _with_component(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        sets = _sets(batch.column("shingles"))
        rows = np.repeat(np.arange(len(sets)), [len(own) for own in sets])
        places = np.concatenate([np.arange(len(own)) for own in sets]) if sets else np.zeros(0)
        keys = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        yield keys, rows, places, batch.column("component").to_numpy(), batch.column("doc_id").to_numpy()


def open_sets(sets: DataFrame) -> DataFrame:
    """The sets (``doc_id``, ``shingles``, ``component``) that may link to another component.

    ``outside`` has the places of the shingles found in other components; a
    linked document has three quarters of its shingles there.
    """
    outside = shared_places(sets, _with_component).withColumnRenamed("places", "outside")
    needed = F.ceil(F.octet_length("shingles") / 8 * NUMERATOR / DENOMINATOR)
    return sets.join(outside, "doc_id").where(F.size("outside") >= needed)


def _pack_groups(sets: DataFrame) -> DataFrame:
    """One row for each group of open sets: its members' ids, components, sizes and outside shingles."""

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outside = [
                own[places.values.to_numpy()]
                for own, places in zip(_sets(batch.column("shingles")), batch.column("outside"), strict=True)
            ]
            sizes = [len(own) for own in _sets(batch.column("shingles"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("component"), pa.array(sizes, pa.int64()),
                    pa.array([int(mix(own).min().view(np.int64)) for own in outside], pa.int64()),
                    pa.array([own.view(np.int64) for own in outside], pa.list_(pa.int64())),
                ],
                names=["doc_id", "component", "size", "likeness", "shared"],
            )

    members = kept(sets.mapInArrow(
        trim, "doc_id long, component long, size long, likeness long, shared array<long>"
    ))
    blocks_ = members.groupBy("likeness").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_MEMBERS, F.sum(F.size("shared")) / GROUP_SHINGLES
    )).alias("blocks"))
    group = F.xxhash64("likeness", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return kept(members.join(blocks_, "likeness").select(group.alias("group"), "doc_id", "component", "size", "shared"))


def _qualifying_groups(members: DataFrame) -> DataFrame:
    """Pairs of groups (``first``, ``second``) that may hold a link between them.

    Two linked sets share one of their rarest outside shingles already, if each
    looks at as many as it could lack in common with the other, and one more.
    """
    cells = members.select("group", "doc_id", "size", F.explode("shared").alias("shingle"))
    spread = cells.select("shingle", "group").distinct().groupBy("shingle").agg(F.count("*").alias("groups"))
    spread = spread.where("groups > 1")
    rare = cells.join(spread, "shingle", "left").select(
        "group", "doc_id", "size", F.struct(F.coalesce("groups", F.lit(1)).alias("groups"), "shingle").alias("cell")
    )
    needed = F.ceil(F.col("size") * NUMERATOR / DENOMINATOR).cast("int")
    first = rare.groupBy("doc_id", "group", "size").agg(F.array_sort(F.collect_list("cell")).alias("cells")).select(
        "group", F.explode(F.slice("cells", F.lit(1), F.greatest(F.size("cells") - needed + 1, F.lit(0)))).alias("cell")
    )
    matrix = kept(first.where("cell.groups > 1").select("cell.shingle", "group").distinct())
    pairs = matrix.withColumnRenamed("group", "first").join(matrix.withColumnRenamed("group", "second"), "shingle")
    own = members.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return pairs.where("first < second").select("first", "second").distinct().union(
        own.select("group", F.col("group").alias("second"))
    )


def _similar(first: dict, second: dict) -> list[tuple[int, int]]:
    """Pairs of components that a link between members of two groups joins."""
    sides = []
    for side in (first, second):
        shared = [np.asarray(own, np.int64) for own in side["shared"]]
        rows = np.repeat(np.arange(len(shared)), [len(own) for own in shared])
        sides.append((np.concatenate(shared), rows, np.asarray(side["sizes"]), np.asarray(side["components"])))
    union = np.intersect1d(_distinct(sides[0][0]), _distinct(sides[1][0]), assume_unique=True)
    inside = []
    for shingles, rows, sizes, components_ in sides:
        place = np.minimum(np.searchsorted(union, shingles), max(0, len(union) - 1))
        known = union[place] == shingles if len(union) else np.zeros(len(shingles), bool)
        # The bound: what a set shares with all members of the other group together.
        able = np.bincount(rows[known], minlength=len(sizes)) >= _needed(sizes)
        known &= able[rows]
        order = np.cumsum(able) - 1
        inside.append((place[known], order[rows[known]], sizes[able], components_[able]))
    common = np.zeros((len(inside[0][2]), len(inside[1][2])), np.float32)
    if not common.size:
        return []
    for start in range(0, len(union), 4096):
        cells = []
        for place, rows, sizes, _ in inside:
            cut = (place >= start) & (place < start + 4096)
            cell = np.zeros((len(sizes), min(4096, len(union) - start)), np.float32)
            cell[rows[cut], place[cut] - start] = 1
            cells.append(cell)
        common += cells[0] @ cells[1].T
    total = inside[0][2][:, None] + inside[1][2][None, :] - common
    a, b = np.nonzero(DENOMINATOR * common >= NUMERATOR * total)
    joined = {(int(min(x, y)), int(max(x, y))) for x, y in zip(inside[0][3][a], inside[1][3][b], strict=True) if x != y}
    return sorted(joined)


def links_between_components(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between the components of ``sets`` that grouping has missed."""
    members = _pack_groups(open_sets(sets))
    packed = members.groupBy("group").agg(
        F.collect_list(F.struct("size", "component", "shared")).alias("members")
    ).select("group", F.struct(
        F.col("members.size").alias("sizes"), F.col("members.component").alias("components"),
        F.col("members.shared").alias("shared"),
    ).alias("members"))

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for name in ("one", "other"):
                    side = batch.column(name)[row]
                    sides.append({
                        "sizes": side["sizes"].values.to_numpy(), "components": side["components"].values.to_numpy(),
                        "shared": [own.values.to_numpy() for own in side["shared"].values],
                    })
                found = np.array(_similar(*sides), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return (
        _qualifying_groups(members)
        .join(packed.toDF("first", "one"), "first").join(packed.toDF("second", "other"), "second")
        .select("one", "other").mapInArrow(open_, "a long, b long")
    )


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Texts without words (null ones too) have no shingles and no
    link.  Ids tell documents apart: rows that repeat an id and its text are the
    same document, and rows without an id get no component.
    """
    sizes = stored(set_sizes(docs))
    sets = stored(candidate_sets(docs, sizes))
    merged = components(linked_pairs(grouped_pairs(sets), sets))
    grouped = kept(
        sets.join(merged, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "shingles", F.coalesce("component", "doc_id").alias("component"))
    )
    later = components(links_between_components(grouped)).toDF("earlier", "joined")
    found = grouped.join(later, F.col("component") == F.col("earlier"), "left").select(
        F.col("doc_id").alias("first"), F.coalesce("joined", "component").alias("component")
    )
    classes = (
        sizes.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"))
        .join(found, "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sizes.join(classes, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def first_of_each_component(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the one with the smallest id.

    Rows without an id stay.  Of rows that repeat an id, one stays.
    """
    others = near_duplicate_components(docs).where("component_id <> doc_id").select("doc_id")
    named = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).join(others, "doc_id", "left_anti")
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))
