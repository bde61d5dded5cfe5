"""The trie of conversation prefixes, with what each node's conversations would save if they shared it.

1. Each turn becomes a fixed-width record, a digest and its length, and a
   conversation the row of its records.  Equal conversations are put together
   first, however many there are.
2. Conversations are sorted by these rows over the whole cluster, so each
   stretch of the order is a shard whose conversations share prefixes, and no
   prefix, however common, has to fit into one shard.
3. A shard packs its turns into a double-array trie.  Conversations walk it all
   at once, and sums climb from the leaves to the top.
4. Only the first and the last conversation of a shard can share nodes with other
   shards.  The parts of these upper nodes are merged for all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.sources.shared_folder import stored

#: Turns that one double array is packed for, or those of one conversation if it has more.
SHARD_TURNS = 500_000
#: Ids of equal conversations that are joined to one text at a time.
_ID_RANGE = 1000
_DIGEST = 16
_RECORD = _DIGEST + 4
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("node string, parent string, upper boolean, conv_id long, depth long, parent_conv_id long, n_convs long,"
          " n_children long, n_leaves long, saved_tokens long, length long, ends_sha256 string")


class DoubleArray:
    """A trie packed into two arrays: the child of node ``s`` by ``code`` is ``base[s] + code`` if ``check`` of that is ``s``.

    ``rows`` holds sequences of codes from 1 on, sorted and all different,
    filled up with zeros.  Codes stand for turns; node 0 is the root.
    """

    def __init__(self, rows: np.ndarray):
        count, width = rows.shape
        self.base, self.check = np.zeros(16, np.int64), np.full(16, -1, np.int64)
        self.check[0] = 0
        self.free = 1
        #: The node that each sequence reaches after each turn, -1 past its end.
        at = np.zeros(count, np.int64)
        for depth in range(width):
            live = np.flatnonzero(rows[:, depth])
            if not len(live):
                break
            codes, nodes = rows[live, depth], at[live]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(nodes) != 0) | (np.diff(codes) != 0)]))
            first = np.flatnonzero(np.concatenate([[True], np.diff(nodes[new]) != 0]))
            for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(new)], strict=True):
                self._place(int(nodes[new[begin]]), codes[new[begin:end]])
            at[live] = self.base[nodes] + codes
        self.size = int(np.flatnonzero(self.check >= 0)[-1]) + 1

    def _place(self, node: int, codes: np.ndarray) -> None:
        """Put a node's children into free cells, the first child as far left as all of them fit."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        cell, offsets = self.free, codes - codes[0]
        while True:
            if cell + offsets[-1] >= len(self.check):
                more = max(len(self.check), int(cell + offsets[-1]) + 1 - len(self.check))
                self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
                self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            if (self.check[cell + offsets] < 0).all():
                break
            cell += 1
        self.base[node] = cell - codes[0]
        self.check[cell + offsets] = node

    def walk(self, codes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``, -1 where there is none."""
        child = self.base[nodes] + codes
        known = (child > 0) & (child < self.size) & (codes > 0) & (nodes >= 0)
        known &= self.check[np.where(known, child, 0)] == nodes
        return np.where(known, child, -1)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` of each conversation: one record for each turn, in order.

    Turns are ordered by ``turn``, a null first, ties by role and the start of the text; a null
    role or text is an empty one.  A conversation whose only rows have neither
    a turn, a role nor a text has no turns.  Rows without a ``conv_id`` belong
    to no conversation.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), F.concat(role, text)), 256).substr(1, 2 * _DIGEST)
    record = F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))
    empty = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    entry = F.when(~empty, F.struct(F.col("turn").alias("turn"), role.alias("role"), text.substr(1, 64).alias("start"), record.alias("record")))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["record"]), "")
    return rows.groupBy("conv_id").agg(F.unhex(joined).alias("path"))


def _equal_conversations(paths: DataFrame) -> DataFrame:
    """Each different path once: how many conversations have it, their smallest id, and the digest of all their ids.

    Ids are joined to texts a range at a time, so the task that digests all ids of a path reads few rows and holds one.
    """
    ranges = paths.groupBy(F.sha2("path", 256).alias("key"), F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(
        F.min("path").alias("path"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("low"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, row, sha = None, None, None
        for batch in batches:
            out = []
            for this, path, n, low, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if this == key:
                    sha.update(b"," + ids.encode())
                    row[1] += n
                    continue
                if key is not None:
                    out.append((*row, sha.hexdigest()))
                key, row, sha = this, [path, n, low], hashlib.sha256(ids.encode())
            yield rows(out)
        if key is not None:
            yield rows([(*row, sha.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["path", "n", "low", "ends"])

    return ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "path", "n", "low", "ids").mapInArrow(
        digest, "path binary, n long, low long, ends string")


def _prefix_keys(path: np.ndarray) -> list[str]:
    """A name for each prefix of a path, the empty one first."""
    sha, keys = hashlib.sha256(), [_NO_ENDS]
    for record in path:
        sha.update(record.tobytes())
        keys.append(sha.hexdigest())
    return keys


def shard_nodes(paths: list[bytes], n: np.ndarray, low: np.ndarray, ends: list[str]) -> pd.DataFrame:
    """All nodes of a shard, whose ``paths`` are sorted and all different.

    Nodes on the first and the last path are ``upper`` ones, with the sums of
    the finished nodes below them; all others are final.
    """
    depths = np.array([len(path) // _RECORD for path in paths])
    records = np.frombuffer(b"".join(paths), np.dtype((np.void, _RECORD)))
    kinds, codes = np.unique(records, return_inverse=True)
    grid = np.zeros((len(paths), max(1, depths.max())), np.int64)
    grid[np.arange(grid.shape[1]) < depths[:, None]] = codes + 1
    raw = np.frombuffer(kinds.tobytes(), np.uint8).reshape(-1, _RECORD)
    lengths = raw[:, _DIGEST:].copy().view(">u4").ravel().astype(np.int64)
    trie = DoubleArray(grid)
    size = trie.size
    members, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depth_of, length, upper, ended = (np.zeros(size, np.int64) for _ in range(4))
    ended[:] = -1
    at, levels = np.zeros(len(paths), np.int64), []
    for depth in range(grid.shape[1] + 1):
        live = np.flatnonzero(at >= 0)
        nodes = at[live]
        np.add.at(members, nodes, n[live])
        np.minimum.at(least, nodes, low[live])
        upper[at[[0, -1]][at[[0, -1]] >= 0]] = 1
        ended[nodes[depths[live] == depth]] = live[depths[live] == depth]
        depth_of[nodes] = depth
        levels.append(np.unique(nodes))
        if depth < grid.shape[1]:
            at = trie.walk(grid[:, depth], at)
            known = at >= 0
            length[at[known]] = lengths[grid[known, depth] - 1]
    parent = trie.check[:size]
    own = (members - 1) * length
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for nodes in levels[:0:-1]:
        done = nodes[upper[nodes] == 0]
        leaves[done] += children[done] == 0
        saved[done] += own[done]
        for sums, values in ((children, 1), (leaves, leaves[done]), (saved, saved[done])):
            np.add.at(sums, parent[done], values)
    used = np.concatenate(levels)
    names = np.full(size, None, object)
    for path in {0, len(paths) - 1}:
        node = 0
        for depth, key in enumerate(_prefix_keys(records[depths[:path].sum() : depths[: path + 1].sum()])):
            node = node if depth == 0 else int(trie.walk(grid[path, depth - 1 : depth], np.array([node]))[0])
            names[node] = key
    above = np.where(depth_of[used] > 0, parent[used], -1)
    return pd.DataFrame({
        "node": names[used], "parent": np.where(above >= 0, names[above], None), "upper": upper[used] == 1, "conv_id": least[used],
        "depth": depth_of[used], "parent_conv_id": np.where(above >= 0, least[above], -1), "n_convs": members[used],
        "n_children": children[used], "n_leaves": leaves[used], "saved_tokens": saved[used], "length": length[used],
        "ends_sha256": [ends[row] if row >= 0 else _NO_ENDS for row in ended[used].tolist()],
    })


def _sharded(shard_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From sorted paths to the nodes of shards of about so many turns."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def nodes() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            found = shard_nodes(table["path"].to_pylist(), table["n"].to_numpy(), table["low"].to_numpy(), table["ends"].to_pylist())
            return pa.RecordBatch.from_pandas(found, preserve_index=False)

        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("path")).to_numpy()) // _RECORD
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + shard_turns - size, "right")))
                held.append(batch.slice(start, end - start))
                size += int(ends[min(end, batch.num_rows) - 1] - before)
                start = end
                if size >= shard_turns or start < batch.num_rows:
                    yield nodes()
                    held, size = [], 0
        if held:
            yield nodes()

    return shards


def merge_upper_nodes(nodes: pd.DataFrame) -> pd.DataFrame:
    """Finish nodes whose parts of all shards are summed: children, leaves and savings climb level by level."""
    nodes = nodes.reset_index(drop=True)
    above = nodes["parent"].map(pd.Series(nodes.index, index=nodes["node"])).fillna(-1).to_numpy(int)
    children, leaves, saved = (nodes[name].to_numpy(np.int64).copy() for name in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, above[above >= 0], 1)
    leaves[children == 0] += 1
    saved += (nodes["n_convs"].to_numpy() - 1) * nodes["length"].to_numpy()
    depth = nodes["depth"].to_numpy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[above[level] >= 0]
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])
    lows = nodes["conv_id"].to_numpy()
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, parent_conv_id=np.where(above >= 0, lows[above], -1))


def prefix_trie(turns: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each different sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text`` (see
    ``conversation_paths``).  A node has ``conv_id``, the smallest of the ``n_convs``
    conversations that start with it, ``depth``, its parent's ``parent_conv_id``,
    ``n_children``, and of its subtree ``n_leaves`` and ``saved_tokens``, the
    characters of last turns that all but one conversation could share.
    ``ends_sha256`` digests the ids of conversations that end there.  Without
    conversations there are no nodes.
    """
    spark = turns.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    different = _equal_conversations(conversation_paths(turns))
    nodes = stored(different.repartitionByRange(partitions, "path").sortWithinPartitions("path").mapInArrow(_sharded(shard_turns), _NODES))
    sums = [F.sum(name).cast("long").alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # The ids of conversations that end at a node are known to one shard only.
    ended = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS))
    parts = nodes.where("upper").groupBy("node", "parent", "depth", "length").agg(
        F.min("conv_id").alias("conv_id"), *sums, ended.alias("ends_sha256"))
    # As many rows as shards times the turns of the two paths at their edges.
    whole = stored(parts.withColumns({"upper": F.lit(True), "parent_conv_id": F.lit(-1).cast("long")}).select(*nodes.columns)
                   .groupBy("upper").applyInPandas(merge_upper_nodes, _NODES))
    final = nodes.where("NOT upper")
    known = whole.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv"))
    below = final.join(known, F.col("parent") == F.col("above"), "left").withColumn(
        "parent_conv_id", F.coalesce("above_conv", "parent_conv_id")).select(*nodes.columns)
    return whole.unionByName(below).select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
