"""Vectorised word splitting over Arrow text columns.

A word is a run of ASCII digits and letters (A-Z read as a-z) and non-ASCII
characters; everything else separates words.  The functions here work on the
UTF-8 bytes of many documents at once, so that one numpy call covers about a
megabyte of text instead of one word.  A document is never cut: one that is
longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the memory of a Python worker.
SLICE_BYTES = 1 << 20

#: The same where words are counted: fewer slices repeat fewer words.
COUNTED_BYTES = 1 << 23

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _letter_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Byte to its lower-case word byte, or 0 where the byte separates words."""
    table = np.zeros(256, np.uint8)
    for first, last in ranges:
        table[first:last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _letter_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

#: Words without digits.
LETTER_BYTES = _letter_table((0x61, 0x7A), (0x80, 0xFF))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of documents.

    ``bounds[d]:bounds[d + 1]`` are the words of document ``d``;
    ``letters[starts[w]:ends[w]]`` are the lower-cased bytes of word ``w``.
    """

    data: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether they all
        lie in the word's document."""
        total = len(self.hashes)
        inside = np.arange(total) + size <= np.repeat(self.bounds[1:], self.counts)
        sums = np.zeros(total, np.uint64)
        if total >= size:
            span = total - size + 1
            part = self.hashes[:span].copy()
            for step in range(1, size):
                part *= np.uint64(_MULTIPLIER)
                part += self.hashes[step:step + span]
            sums[:span] = mixed(part)
        return sums, inside

    def text(self, first: int, size: int) -> str:
        """``size`` words from ``first`` on, joined by blanks."""
        return b" ".join(
            self.letters[self.starts[w]:self.ends[w]].tobytes()
            for w in range(first, first + size)
        ).decode("utf-8", "replace")

    def spelled(self, at: np.ndarray) -> pa.Array:
        """The words at the places ``at``."""
        return strings(*gathered(self.letters, self.starts[at], self.ends[at]))


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes ``data[starts[i]:ends[i]]`` one after the other, and their offsets."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ]).cast(pa.string())


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct value, and the number of the distinct value at each place."""
    number, distinct = pd.factorize(values)
    place = np.zeros(len(distinct), np.int64)
    place[number] = np.arange(len(values))
    return place, number


class WordSplitter:
    """Splits documents into hashed words; one instance serves one task."""

    def __init__(self, alphabet: np.ndarray = WORD_BYTES) -> None:
        self.alphabet = alphabet
        # Fixed random weights make the hash of a word depend on every byte.
        self.weights = np.random.default_rng(20240229).integers(
            1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.powers = np.ones(0, np.uint64)
        self.inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) >= size:
            return
        inverse = pow(_MULTIPLIER, -1, 1 << 64)
        for name, factor in (("powers", _MULTIPLIER), ("inverses", inverse)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def _hashes(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            base = starts[first]
            last = max(first + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            size = int(ends[last - 1] - base)
            self._grow(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(self.weights[letters[base:base + size]] * self.powers[:size], out=sums[1:])
            here = starts[first:last] - base
            out[first:last] = (sums[ends[first:last] - base] - sums[here]) * self.inverses[here]
            first = last
        return mixed(out)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        letters = self.alphabet[data]
        inner = letters != 0
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inner
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inner
        # No word reaches over the border of two documents.
        before[offsets] = False
        after[offsets] = False
        starts = np.flatnonzero(inner & ~before[:-1])
        ends = np.flatnonzero(inner & ~after[1:]) + 1
        return Words(data, offsets, letters, starts, ends, np.searchsorted(starts, offsets),
                     self._hashes(letters, starts, ends))


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into row slices of about ``size`` bytes of text, each with
    its UTF-8 bytes and the documents' offsets in them.  Null reads as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    all_offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(all_offsets, all_offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        offsets = all_offsets[first:last + 1]
        yield (batch.slice(first, last - first), data[offsets[0]:offsets[-1]],
               offsets - offsets[0])
        first = last


def word_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                alphabet: np.ndarray = WORD_BYTES, size: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The words of every document, slice by slice."""
    splitter = WordSplitter(alphabet)
    for batch in batches:
        for rows, data, offsets in text_slices(batch, column, size):
            yield rows, splitter.split(data, offsets)
