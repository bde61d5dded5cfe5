"""Find licence notices, whole or in part, in the words of texts.

All templates go into one suffix automaton over their words.  Streaming a text
through it gives, at each word, the longest run ending there that some template
contains; its suffix links give the shorter runs of the other templates.  A word
that no template has ends every run, so only runs of template words are streamed.
Long runs of one template that follow each other in the text as in the template
are chained.  A chain that covers enough of its template is a notice, with the
span of words from its first run to its last.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plowline.llm.words import ALPHANUMERIC, Texts, Words, blocks, ngrams

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices as licences ask for them to be put into files, and short forms in common use.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3 of the License, "
              "or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)

MIN_RUN = 4
MAX_GAP = 12
MIN_COVERED = 0.75

_NOTICE = pa.struct([
    ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64()),
])


def _words_of(text: str) -> np.ndarray:
    return Words(Texts(pa.array([text])).lowered(), ALPHANUMERIC).hashes()


class SuffixAutomaton:
    """All runs of words of several sequences, with where each run ends in them."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for name, sequence in enumerate(sequences):
            last = 0
            for place, word in enumerate(sequence):
                last = self._append(last, word)
                self.ends[last].add((name, place))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.next.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.length) - 1

    def _split(self, source: int, word: int) -> int:
        """The state of exactly the longest run of ``source`` followed by ``word``."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        part = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = part
            source = self.link[source]
        return part

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _ending(self, state: int, length: int, least: int) -> dict[tuple[int, int], int]:
        """Length of the longest run of ``least`` words or more up to each place of each sequence."""
        found: dict[tuple[int, int], int] = {}
        while length >= least:
            for place in self.ends[state]:
                found.setdefault(place, length)
            state = self.link[state]
            length = self.length[state]
        return found

    def runs(self, words: list[int], least: int) -> Iterator[tuple[int, int, int, int]]:
        """(end, length, sequence, last place in it) of each run of ``least`` words or more that can't go on.

        A run is one for its sequence alone: where a short sequence ends, its run
        ends, though a longer one may go on.
        """
        state = length = 0
        open_: dict[tuple[int, int], int] = {}
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            longer = self._ending(state, length, least)
            for (name, last), size in open_.items():
                if (name, last + 1) not in longer:
                    yield place, size, name, last
            open_ = longer
        for (name, last), size in open_.items():
            yield len(words), size, name, last


class Chain(NamedTuple):
    """Runs of one template in a text: words ``first`` up to, not including, ``end``."""

    first: int
    end: int
    share: float


def chains(runs: Iterable[tuple[int, int, int, int]], lengths: list[int]) -> dict[int, list[Chain]]:
    """The chains of each template, from runs in order of their end; of those that overlap, the fullest.

    A run is (end in the text, length, template, last place in it).  In a chain,
    both the places in the text and those in the template go up, and at most
    ``MAX_GAP`` words of the text lie between two runs.
    """
    found: dict[int, list[Chain]] = {}
    open_: dict[int, deque[tuple[int, int, int, int]]] = {}
    for end, length, name, last in runs:
        before = open_.setdefault(name, deque())
        while before and before[0][0] < end - length - MAX_GAP:
            before.popleft()
        start, covered = end - length, length
        for other_end, other_last, other_start, other_covered in before:
            if other_last < last:
                overlap = max(0, other_last + length - last, other_end - (end - length))
                if other_covered + length - overlap > covered:
                    start, covered = other_start, other_covered + length - overlap
        before.append((end, last, start, covered))
        chain = Chain(start, end, min(1.0, covered / lengths[name]))
        kept = found.setdefault(name, [])
        if not kept or kept[-1].end <= chain.first:
            kept.append(chain)
        elif chain.share > kept[-1].share:
            kept[-1] = chain
    return found


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES
) -> DataFrame:
    """One row per document with the phrases and template notices in its whole text.

    ``n_phrases`` counts the places where the words of a phrase stand in a row,
    ``first_word`` and ``last_word`` are the smallest and largest of them (null
    without any), ``phrase_labels`` their labels.  ``labels`` adds those of
    templates covered to ``MIN_COVERED`` or more; ``score`` is the largest share
    covered of any template.  Labels are sorted and joined by commas.
    ``notices`` lists the places of templates covered that far: label, first and
    last word, share covered; equal places of one label are listed once.  A null
    text is an empty one, and repeated rows are scanned one by one.
    """
    phrase_words = {label: _words_of(text) for label, text in phrases.items()}
    sequences = [_words_of(text).tolist() for _, text in templates]
    automaton = SuffixAutomaton(sequences)
    vocabulary = np.unique(np.array([word for sequence in sequences for word in sequence], np.uint64))
    lengths = [len(sequence) for sequence in sequences]

    def chains_of(hashes: np.ndarray, words: Words) -> dict[int, list[tuple[str, Chain]]]:
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        cut = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(known, words.text, -1), [-1]])))
        sizes = np.diff(cut)
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        for start, size in zip(cut[:-1][sizes >= MIN_RUN].tolist(), sizes[sizes >= MIN_RUN].tolist(), strict=True):
            if known[start]:
                text = int(words.text[start])
                offset = start - int(words.first[text])
                runs.setdefault(text, []).extend(
                    (offset + end, *run) for end, *run in automaton.runs(hashes[start : start + size].tolist(), MIN_RUN)
                )
        return {
            text: [(templates[name][0], chain) for name, found in chains(of_text, lengths).items() for chain in found]
            for text, of_text in runs.items()
        }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in blocks(batches):
            words = Words(texts.lowered(), ALPHANUMERIC)
            hashes = words.hashes()
            count = np.zeros(len(texts), np.int64)
            first, last = np.full(len(texts), len(words) + 1), np.full(len(texts), -1)
            labels: dict[int, set[str]] = {}
            for label, phrase in phrase_words.items():
                at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                at = at[(ngrams(hashes, at, range(len(phrase))) == ngrams(phrase, np.zeros(1, int), range(len(phrase))))
                        & (words.text[at] == words.text[at + len(phrase) - 1])]
                count += np.bincount(words.text[at], minlength=len(texts))
                np.minimum.at(first, words.text[at], at - words.first[words.text[at]])
                np.maximum.at(last, words.text[at], at - words.first[words.text[at]])
                for text in np.unique(words.text[at]).tolist():
                    labels.setdefault(text, set()).add(label)
            chained = chains_of(hashes, words)
            notices = [
                sorted({
                    (label, chain.first, chain.end - 1, chain.share)
                    for label, chain in chained.get(text, ()) if chain.share >= MIN_COVERED
                }, key=lambda notice: (notice[1], notice[2], notice[0]))
                for text in range(len(texts))
            ]
            base = [",".join(sorted(labels.get(text, ()))) for text in range(len(texts))]
            every = [
                ",".join(sorted(labels.get(text, set()) | {label for label, *_ in notices[text]}))
                for text in range(len(texts))
            ]
            score = [max((chain.share for _, chain in chained.get(text, ())), default=0.0) for text in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(count),
                    pa.array(first, pa.int64(), mask=last < 0), pa.array(last, pa.int64(), mask=last < 0),
                    pa.array(base), pa.array(every), pa.array(score, pa.float64()),
                    pa.array([[dict(zip(_NOTICE.names, notice, strict=True)) for notice in found] for found in notices],
                             pa.list_(_NOTICE)),
                ],
                names=["doc_id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score",
                       "notices"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_phrases long, first_word long, last_word long, "
        "phrase_labels string, labels string, score double, "
        "notices array<struct<label string, first_word long, last_word long, share double>>",
    )
