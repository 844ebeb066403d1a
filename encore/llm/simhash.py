"""SimHash of lines in blocks, in NumPy.

A line's features are its runs of a few characters. Each belongs to one block of the hash, and
those with the least hashes of a block vote on its bits. A change leaves most blocks as they
are, so similar lines have a block in common. Lines that only share frequent runs don't.
"""

from __future__ import annotations

import numpy as np

from encore.llm.texts import BYTE_VALUES, RollingHash, mixed

#: Share of characters that similar lines have in common, by edit distance.
SIMILARITY = 0.9
#: Blocks of the hash, and characters of a run, by octave of the length in characters. Longer
#: lines have the last numbers.
BLOCKS = np.array([4, 4, 4, 4, 6, 12, 16, 16, 12])
RUNS = np.array([2, 2, 2, 2, 3, 4, 5, 5, 7])
#: Features that vote in a block, and the fewest that make a key.
VOTERS, VOTES = 5, 3

#: Every fourth bit: 16 counters of up to 15 votes in 64 bits.
_COUNTERS = np.uint64(0x1111111111111111)
#: Bits of a feature that are left beside the number of its line and block.
_BITS = 43


def _voters(features: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The least different features of each place, below the place's number, in order."""
    both = np.sort(place.astype(np.uint64) << np.uint64(_BITS) | features >> np.uint64(64 - _BITS))
    both = both[np.r_[True, both[1:] != both[:-1]][: len(both)]]
    place = both >> np.uint64(_BITS)
    return both[np.r_[np.ones(VOTERS, bool), place[VOTERS:] != place[:-VOTERS]][: len(both)]]


def _keys(voters: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and key of each block. ``kind`` is that of each line."""
    place = (voters >> np.uint64(_BITS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    number = np.diff(np.r_[first, len(place)])
    if not len(first):
        return first, voters
    place, votes = place[first], mixed(voters << np.uint64(64 - _BITS))
    key = mixed((place % 16 + 16 * kind[place // 16] + 1).astype(np.uint64))
    lift = (7 - number // 2).astype(np.uint64) * _COUNTERS  # to 8 where more than half have voted for a bit
    for bit in range(3):
        key = mixed(key ^ (np.add.reduceat(votes >> np.uint64(bit) & _COUNTERS, first) + lift & _COUNTERS << np.uint64(3)))
    return place[number >= VOTES] // 16, key[number >= VOTES]


def line_keys(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and key, in order of the lines, for each block of the hash of each line. A line
    that may be the longer one of a pair across two octaves has the keys of both."""
    starts = np.flatnonzero(data & 0xC0 != 0x80)  # of characters
    ends = np.searchsorted(starts, ends)
    size = np.diff(ends)
    starts, sums = np.r_[starts, len(data)], RollingHash(BYTE_VALUES[data])
    own, lower = (np.minimum(np.log2(np.maximum(n, 1)).astype(np.int64), len(BLOCKS) - 1) for n in (size, np.ceil(size * SIMILARITY)))
    found = []
    for kind, use in ((own, size > 0), (lower, lower < own)):
        number = np.where(use, np.maximum(size - RUNS[kind] + 1, 0), 0)
        line = np.repeat(np.arange(len(size)), number)
        at = np.arange(len(line)) + np.repeat(ends[:-1] - np.cumsum(number) + number, number)
        features = sums.of(starts[at], starts[at + RUNS[kind][line]])
        place = line * 16 + (features % BLOCKS[kind][line].astype(np.uint64)).astype(np.int64)
        # most features of a long line are too large to vote
        most = np.minimum(3.0 * VOTERS * BLOCKS[kind] / np.maximum(number, 1), 1.0) * (2.0**64 - 2048)
        small = features <= most.astype(np.uint64)[line]
        voters = _voters(features[small], place[small])
        full = np.bincount((voters >> np.uint64(_BITS + 4)).astype(np.int64), minlength=len(size)) == VOTERS * BLOCKS[kind]
        rest = ~full[line]
        voters = np.r_[voters[full[(voters >> np.uint64(_BITS + 4)).astype(np.int64)]], _voters(features[rest], place[rest])]
        found.append(_keys(voters, kind))
    line, key = np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
    order = np.argsort(line, kind="stable")
    return line[order], key[order]
