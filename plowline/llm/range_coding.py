"""Asymmetric numeral systems: numbers coded in about as many bits as their frequency asks for.

All blocks share one static table of frequencies.  A block is coded by ``LANES``
interleaved coders, each for every ``LANES``-th number, so numpy takes a step of all
of them at once.  Words that coders push out stand in one stream, in the order
in which decoding needs them.  Every ``STEPS`` steps a checkpoint keeps the coders'
states, from which decoding can start in the middle of a block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 512
STEPS = 256
#: States stay between this and 2^32 times as much.
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


class FrequencyTable:
    """Whole frequencies, 1 at least for each number that occurs, with a power of two as their sum."""

    def __init__(self, counts: np.ndarray):
        present = np.flatnonzero(counts)
        self.bits = np.uint64(max(16, len(counts).bit_length() + 4))
        room = (1 << int(self.bits)) - len(present)
        shares = np.zeros(len(counts), np.int64)
        if len(present):
            shares[present] = np.floor(counts[present] / counts.sum() * room).astype(np.int64) + 1
            shares[np.argmax(shares)] += (1 << int(self.bits)) - shares.sum()
        self.sizes = shares.astype(np.uint64)
        self.starts = (np.cumsum(shares) - shares).astype(np.uint64)
        self.slots = np.repeat(np.arange(len(counts), dtype=np.uint32), shares)
        self.common = int(np.argmax(shares)) if len(counts) else 0


@dataclass
class Block:
    """A coded block: how many numbers, the stream of words, and a row of states with its place in the stream per checkpoint."""

    size: int
    words: np.ndarray
    states: np.ndarray
    places: np.ndarray


def encode(numbers: np.ndarray, table: FrequencyTable) -> Block:
    """Code numbers that all occur in the table."""
    steps = -(-len(numbers) // LANES)
    grid = np.full(steps * LANES, table.common, np.int64)
    grid[: len(numbers)] = numbers
    grid = grid.reshape(steps, LANES)
    state = np.full(LANES, _LOW, np.uint64)
    pushed, total = [], 0
    states, places = [], []
    limit = np.uint64(63) - table.bits
    for step in range(steps - 1, -1, -1):
        size = table.sizes[grid[step]]
        full = np.flatnonzero(state >= size << limit)
        if len(full):
            pushed.append(state[full[::-1]].astype(np.uint32))
            state[full] >>= _WORD
            total += len(full)
        whole = state // size
        state = (whole << table.bits) + (state - whole * size) + table.starts[grid[step]]
        if step % STEPS == 0:
            states.append(state.copy())
            places.append(total)
    words = np.concatenate(pushed)[::-1] if pushed else np.zeros(0, np.uint32)
    kept = np.array(states[::-1], np.uint64).reshape(-1, LANES)
    return Block(len(numbers), words, kept, total - np.array(places[::-1], np.int64))


def decode(block: Block, table: FrequencyTable, start: int = 0, end: int | None = None) -> np.ndarray:
    """The numbers from ``start`` to ``end`` of a block, read from the checkpoint before them on."""
    end = block.size if end is None else end
    if end <= start:
        return np.zeros(0, np.uint32)
    first = start // (LANES * STEPS)
    state, at = block.states[first].copy(), int(block.places[first])
    begin, steps = first * STEPS, -(-end // LANES)
    found = np.empty((steps - begin, LANES), np.uint32)
    mask = np.uint64((1 << int(table.bits)) - 1)
    for step in range(steps - begin):
        slot = state & mask
        number = table.slots[slot]
        found[step] = number
        state = table.sizes[number] * (state >> table.bits) + slot - table.starts[number]
        short = np.flatnonzero(state < _LOW)
        if len(short):
            state[short] = (state[short] << _WORD) | block.words[at : at + len(short)]
            at += len(short)
    return found.ravel()[start - begin * LANES : end - begin * LANES]
