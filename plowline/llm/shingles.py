"""Sets of five-word shingles."""

from __future__ import annotations

import numpy as np

from plowline.llm.words import Texts, Words, mix, ngrams

SHINGLE_WORDS = 5


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text, A-Z in lower case.

    A text with fewer words has all of them as its only shingle; one without
    words has none.
    """
    words = Words(texts.lowered())
    hashes = words.hashes()
    at = words.windows(SHINGLE_WORDS)
    grams = ngrams(hashes, at, range(SHINGLE_WORDS))
    edges = np.searchsorted(at, words.first).tolist()
    sets = []
    for text, (first, count) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True)):
        if count >= SHINGLE_WORDS:
            own = np.sort(grams[edges[text] : edges[text + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif count:
            sets.append(mix(ngrams(hashes, np.array([first]), range(count)) + np.uint64(count)))
        else:
            sets.append(grams[:0])
    return sets
