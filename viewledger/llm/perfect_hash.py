"""A minimal perfect hash of words: each known word has a slot of its own, from 0 without gaps.

Words are placed level by level.  On each level every word left has one place in a
bit field; a word that is alone there stays, the others go on to the next level.  A
word's slot is the number of places taken before its own.  As an unknown word may
fall on a taken place too, the words themselves are stored in order of their slots
and compared letter by letter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from viewledger.llm.words import gathered, mixed

#: Places on a level for each word left.
SPACE = 2

#: Words still left after so many levels have the same hash.
MOST_LEVELS = 64


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    turned = mixed(hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    return (turned % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    sizes: list[int]
    bits: list[np.ndarray]
    ranks: list[np.ndarray]
    letters: np.ndarray
    offsets: np.ndarray

    def slots(self, hashes: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of each word ``letters[starts[i]:ends[i]]``, or -1 if it isn't known."""
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for level, (size, bits, ranks) in enumerate(zip(self.sizes, self.bits, self.ranks)):
            places = _places(hashes[left], level, size)
            byte, bit = places >> 3, np.uint8(1) << (places & 7).astype(np.uint8)
            here = bits[byte] & bit != 0
            before = np.bitwise_count(bits[byte] & (bit - np.uint8(1)))
            found[left[here]] = (ranks[byte] + before)[here]
            left = left[~here]
        at = np.flatnonzero(found >= 0)
        slot = found[at]
        fits = self.offsets[slot + 1] - self.offsets[slot] == ends[at] - starts[at]
        found[at[~fits]] = -1
        at, slot = at[fits], slot[fits]
        own, offsets = gathered(letters, starts[at], ends[at])
        known, _ = gathered(self.letters, self.offsets[slot], self.offsets[slot + 1])
        wrong = np.diff(np.concatenate([[0], np.cumsum(own != known)])[offsets]) != 0
        found[at[wrong]] = -1
        return found


def perfect_hash(hashes: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
                 ) -> tuple[PerfectHash, np.ndarray]:
    """Place words with distinct hashes; also returns the word in each slot."""
    sizes, bits, ranks, order = [], [], [], [np.zeros(0, np.int64)]
    taken, left = 0, np.arange(len(hashes))
    while len(left):
        if len(sizes) == MOST_LEVELS:
            raise ValueError("two words have the same hash")
        size = SPACE * len(left) + 1
        places = _places(hashes[left], len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        here = alone[places]
        order.append(left[here][np.argsort(places[here])])
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little"))
        ones = np.bitwise_count(bits[-1]).astype(np.int64)
        ranks.append(taken + np.cumsum(ones) - ones)
        taken += len(order[-1])
        left = left[~here]
    word_of = np.concatenate(order)
    return PerfectHash(sizes, bits, ranks, *gathered(letters, starts[word_of], ends[word_of])), word_of
