"""Allow and block URLs by rules on host and path.

The rules are kept as a sorted array of 64-bit xxHash digests with their
strings behind it, in one file that every worker maps into memory.  A URL can
only match the strings made of its host or a parent domain and a start of its
path as long as some rule's; each of those is looked up by binary search over
all URLs of a batch at once, and a hit counts only if the stored string is
the same.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules in one digest file; more rules make more files, probed one after the other.
RULES_PER_FILE = 5_000_000

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


def url_parts(url: str = "url") -> dict:
    """Columns ``host`` (A-Z lower-cased) and ``path``, both empty without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    return {
        "host": F.translate(F.regexp_extract(text, _HOST, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(text, _PATH, 1),
    }


class DigestArray:
    """Strings with a one-byte value each, found by binary search over their digests."""

    @staticmethod
    def write(path: str, values: dict[str, int]) -> None:
        texts = [text.encode() for text in values]
        digests = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [texts[place] for place in order]
        ends = np.cumsum([0, *map(len, texts)]).astype(np.uint64)
        flags = np.array(list(values.values()), np.uint8)[order]
        with open(path, "wb") as file:
            for part in (np.uint64([len(texts)]), digests[order], ends, flags):
                file.write(part.tobytes())
            file.write(b"".join(texts))

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        count = int(data[:8].view(np.uint64)[0])
        self.digests = data[8 : 8 + 8 * count].view(np.uint64)
        self.ends = data[8 + 8 * count : 16 + 16 * count].view(np.uint64)
        self.flags = data[16 + 16 * count : 16 + 17 * count]
        self.texts = data[16 + 17 * count :]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """Place of each string in the array, or -1."""
        wanted = np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64)
        found = np.full(len(texts), -1)
        places = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(places < len(self.digests))
        for row in hits[self.digests[places[hits]] == wanted[hits]].tolist():
            at = int(places[row])
            while at < len(self.digests) and self.digests[at] == wanted[row]:
                if self.texts[int(self.ends[at]) : int(self.ends[at + 1])].tobytes() == texts[row]:
                    found[row] = at
                    break
                at += 1
        return found


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", url: str = "url"
) -> DataFrame:
    """The rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` gives (verdict, host, path) with verdict ``allow`` or ``block``
    and a path that begins with a slash, the start of the paths it is for.  A rule holds for its host and all subdomains; of several that
    fit, the longest decides, and ``default`` where none fits.  Existing columns
    of those names are replaced.  A null URL has empty parts and fits no rule.
    """
    spark = pages.sparkSession
    names, lengths, part = [], set(), {}

    def ship() -> None:
        folder = tempfile.mkdtemp(prefix="url-rules-")
        name = f"rules-{os.path.basename(folder)}.bin"
        DigestArray.write(os.path.join(folder, name), part)
        spark.sparkContext.addFile(os.path.join(folder, name))
        names.append(name)
        part.clear()

    for verdict, host, path in rules:
        part[host.lower() + path] = int(verdict == "block")
        lengths.add(len(path))
        if len(part) >= RULES_PER_FILE:
            ship()
    if part or not names:
        ship()
    sizes = sorted(lengths, reverse=True)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in names]
        for batch in batches:
            keys, rows = [], []
            for row, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)):
                labels = host.split(".") if host else []
                for first in range(len(labels)):
                    domain = ".".join(labels[first:])
                    starts = [path[:size] for size in sizes if len(path) >= size]
                    keys += [(domain + start).encode() for start in starts]
                    rows += [row] * len(starts)
            best: list[str | None] = [None] * batch.num_rows
            verdicts = [default] * batch.num_rows
            for array in arrays:
                found = array.find(keys)
                for place in np.flatnonzero(found >= 0).tolist():
                    rule, row = keys[place].decode(), rows[place]
                    if best[row] is None or len(rule) > len(best[row]):
                        best[row], verdicts[row] = rule, ("allow", "block")[array.flags[found[place]]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(verdicts, pa.string())],
                names=[*batch.schema.names, "rule", "verdict"],
            )

    split = pages.drop("rule", "verdict").withColumns(url_parts(url))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in split.dtypes)
    return split.mapInArrow(probe, f"{schema}, rule string, verdict string")
