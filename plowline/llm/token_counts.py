"""Token counts of documents, with a cache keyed by content and tokenizer.

Each text is identified by the SHA-256 of its bytes and each tokenizer by the
SHA-256 of its file.  Counts found in the cache are joined; of the rest, each
distinct text is encoded once and its count appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plowline.llm.words import NOT_SPACE, Texts, blocks
from plowline.sources.shared_folder import kept

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
_MEMO_WORDS = 400_000
#: Bytes after which a space surely begins a new token: printable ASCII, and last
#: bytes of characters beyond ASCII that no white-space character ends with.
_CUT_AFTER = np.zeros(256, bool)
_CUT_AFTER[0x21:0x7F] = True
_CUT_AFTER[0x8B:0xC0] = True
_CUT_AFTER[[0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
_LETTER = np.array([chr(byte).isalpha() and byte < 0x80 for byte in range(256)])
_MARKS = ".,;:!?"
_MARK = np.isin(np.arange(256), list(_MARKS.encode()))


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies use for each byte.

    Printable characters of Latin-1 stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


def splits_at_spaces(content: bytes) -> bool:
    """Whether a tokenizer treats the pieces between ``piece_starts`` alike wherever they stand in a text."""
    settings = json.loads(content)
    step = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and step.get("type") == "ByteLevel"
        and step.get("use_regex", True)
        and not step.get("add_prefix_space", True)
        and settings["model"].get("type") == "BPE"
        and not settings["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"] or not token["content"].strip()
            or token["content"].isalpha() or set(token["content"]) & {" ", *_MARKS}
            for token in settings.get("added_tokens", ())
        )
    )


def piece_starts(texts: Texts) -> np.ndarray:
    """Where each text begins, and places in texts that no token of a byte-level vocabulary spans.

    These are before white space and, after an ASCII letter, before one of ``_MARKS``.
    """
    data = texts.data
    before, after = data[:-1], data[1:]
    begins = np.zeros(len(data), bool)
    begins[1:] = (_CUT_AFTER[before] & ~NOT_SPACE[after]) | (_LETTER[before] & _MARK[after])
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(begins)


class _WordMemo:
    """Counts texts word by word and remembers the words it has seen."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.letters = byte_letters()
        self.seen: dict[int, int] = {}

    def _encode(self, pieces: list[str]) -> list[int]:
        found, rest = [0] * len(pieces), []
        for place, piece in enumerate(pieces):
            word = piece[piece[:1] == " " :]
            if word.isalpha():
                spelled = (" " * (piece[:1] == " ") + word).encode().decode("latin-1").translate(self.letters)
                found[place] = len(self.tokenizer.model.tokenize(spelled))
            else:
                rest.append(place)
        if rest:
            encoded = self.tokenizer.encode_batch_fast([pieces[place] for place in rest], add_special_tokens=False)
            for place, item in zip(rest, encoded, strict=True):
                found[place] = len(item)
        return found

    def __call__(self, texts: Texts) -> np.ndarray:
        data, cuts = texts.data, piece_starts(texts)
        if not len(cuts):
            return np.zeros(len(texts), np.int64)
        ends = np.append(cuts[1:], len(data))
        keys, first, place = np.unique(texts.hashes(cuts, ends), return_index=True, return_inverse=True)
        counts = np.fromiter(map(self.seen.get, keys.tolist(), [-1] * len(keys)), np.int64, len(keys))
        new = np.flatnonzero(counts < 0)
        if len(new):
            raw = data.tobytes()
            at = first[new]
            counts[new] = self._encode([raw[a:b].decode() for a, b in zip(cuts[at].tolist(), ends[at].tolist(), strict=True)])
            if len(self.seen) > _MEMO_WORDS:
                self.seen.clear()
            self.seen.update(zip(keys[new].tolist(), counts[new].tolist(), strict=True))
        sums = np.concatenate([[0], np.cumsum(counts[place])])
        return np.diff(sums[np.searchsorted(cuts, texts.offsets)])


def text_counter(name: str, content: bytes) -> Callable[[Texts], np.ndarray]:
    """A function that counts the tokens of a block's texts.

    ``name`` tells the library by its ending: ``.json`` for tokenizers,
    ``.model`` for sentencepiece.  No begin, end or other special tokens are
    added; special strings inside a text count as the library reads them.
    """
    if name.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(content.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if splits_at_spaces(content):
            return _WordMemo(tokenizer)
        return lambda texts: np.array(
            [len(item) for item in tokenizer.encode_batch_fast(texts.strings(), add_special_tokens=False)], np.int64
        )
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: np.array([len(ids) for ids in pieces.encode(texts.strings(), num_threads=1)], np.int64)
    raise ValueError(f"no library is known for the tokenizer file {name}")


def encode_counts(texts: DataFrame, name: str, content: bytes) -> DataFrame:
    """``digest`` and ``n_tokens`` of each row's whole text."""
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(name, shared.value)
        for part, block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("digest"), pa.array(counter(block), pa.int64())], names=["digest", "n_tokens"]
            )

    return texts.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    A null text counts as an empty one and has no tokens.  ``cache_dir`` is a
    folder of earlier counts in a store that all machines see; it is created
    if missing, and counts made here are appended to it.  Without it nothing
    outlives the call.  Two runs that append the same text at the same time
    leave equal rows, of which one is used.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    known = docs.select("doc_id", text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    wanted = known.select("digest", "text")
    stored = None
    if cache_dir is not None:
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
        stored = (
            spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
        )
        wanted = wanted.join(stored, "digest", "left_anti")
    misses = kept(encode_counts(wanted.dropDuplicates(["digest"]), tokenizer_file, content))
    counts = misses
    if stored is not None:
        counts = kept(stored.unionByName(misses))
        misses.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    sizes = known.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
