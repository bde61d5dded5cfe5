"""Quality rules of documents, and verdicts on the hosts they come from.

A document fails by its own text if it is very short, repeats itself, or consists
of symbols or repeated lines.  A host is judged by how many of its documents fail
each rule: the raw rate of a host with few documents says little, so each rate is
shrunk towards the mean of all hosts by a beta prior fitted to the hosts
themselves.  A host with a shrunk rate that is too high loses all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plowline.llm.words import NOT_SPACE, Texts, Words, blocks, mix, ngrams
from plowline.sources.shared_folder import kept

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_SYMBOL_PERCENT = 10
MIN_WORDS_PER_REPEATED_LINE = 20
MAX_HOST_FAILURE_RATE = 0.5

#: When a document fails, by the measures of its text.
RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repeats_words": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "mostly_symbols": f"100 * n_symbols > {MAX_SYMBOL_PERCENT} * word_chars",
    "repeats_lines": f"{MIN_WORDS_PER_REPEATED_LINE} * n_dup_lines > n_words",
}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(keys: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """How many of the keys of each text repeat an earlier one of the same text."""
    _, first = np.unique(mix(keys + text.astype(np.uint64)), return_index=True)
    return np.bincount(text, minlength=n_texts) - np.bincount(text[first], minlength=n_texts)


def repeated_lines(texts: Texts, words: Words) -> np.ndarray:
    """Lines that have a word and equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    text = np.searchsorted(texts.offsets[1:-1], starts, "right")
    # A break at the very end of a text starts an empty line that belongs to it, not to the next text.
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text = starts[filled], ends[filled], text[filled]
    return _per_text(texts.hashes(starts, ends), text, len(texts))


def repeated_words(words: Words, size: int = REPEAT_WINDOW) -> np.ndarray:
    """Words that lie in a window of ``size`` words found twice or more in their text."""
    at = words.windows(size)
    keys = mix(ngrams(words.hashes(), at, range(size)) + words.text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    change[at[twice]] += 1
    np.subtract.at(change, at[twice] + size, 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return np.diff(covered[words.first])


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the host and the measures of every whole text.

    Words end at white space.  A null or empty text has zero of everything.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = Words(texts)
            data = texts.data
            marks = np.stack([_CHARACTER_STARTS[data] & NOT_SPACE[data], _SYMBOLS[data]])
            sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(marks, axis=1)], axis=1)
            word_chars, n_symbols = np.diff(sums[:, texts.offsets], axis=1)
            values = (words.counts, word_chars, n_symbols, repeated_lines(texts, words), repeated_words(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), *(pa.array(v.astype(np.int64)) for v in values)],
                names=["doc_id", "host", *_MEASURES],
            )

    return docs.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        measure, "doc_id long, host string, " + ", ".join(f"{name} long" for name in _MEASURES)
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """For each host and rule the share of documents that fail, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the share of all documents that fail the rule.  Its
    strength comes from how far host rates scatter beyond what chance gives hosts
    of their size; hosts that scatter no more than that share one rate.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("host_docs"), *(F.sum(F.col(rule).cast("long")).alias(rule) for rule in RULES)
    )
    total = hosts.agg(
        F.sum("host_docs").alias("docs"), F.count("*").alias("hosts"),
        *(F.struct(F.sum(rule).alias("failed"), F.sum(F.col(rule) * F.col(rule) / F.col("host_docs")).alias("squares"))
          .alias(rule) for rule in RULES),
    ).first()
    docs = total.docs or 1

    def shrunk(rule: str) -> Column:
        mean = (total[rule].failed or 0) / docs
        spread = mean * (1 - mean)
        between = (total[rule].squares or 0.0) / docs - mean * mean - spread * total.hosts / docs
        strength = min(max(spread / between - 1, 1.0), 1e6) if between > 0 else 1e6
        return (F.col(rule) + F.lit(mean * strength)) / (F.col("host_docs") + F.lit(strength))

    return hosts.select("host", F.struct(*(shrunk(rule).alias(rule) for rule in RULES)).alias("host_rates"))


def judge_documents(
    docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``kept``, the rules it fails and its host's rates.

    ``base_failed`` is true for documents that are too short or repeat their words.
    ``kept`` is false for documents that fail any of ``RULES`` and for all
    documents of a host whose shrunk rate is above ``max_host_rate`` for any of
    them.  Documents without a host form one host.  Repeated rows are judged one
    by one.
    """
    measured = kept(document_measures(docs, host))
    judged = measured.withColumns({rule: F.expr(failed) for rule, failed in RULES.items()})
    rates = host_rates(judged).withColumnRenamed("host", "rated_host")
    failures = F.filter(F.array(*(F.when(F.col(rule), F.lit(rule)) for rule in RULES)), F.isnotnull)
    return (
        judged.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left")
        .withColumn("base_failed", F.col("too_short") | F.col("repeats_words"))
        .withColumn("failures", failures)
        .withColumn("host_rate", F.greatest(*(F.col("host_rates")[rule] for rule in RULES)))
        .withColumn("kept", (F.size("failures") == 0) & (F.col("host_rate") <= max_host_rate))
        .select("doc_id", *_MEASURES, "base_failed", "kept", "failures", "host", "host_rate", "host_rates")
    )
