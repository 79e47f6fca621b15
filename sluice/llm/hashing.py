"""Hashes of words and of word runs, for whole batches of texts at once."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes, and so about as many words as fit the processor's cache
_PLACES = 1 << 16
_LONGEST = 8  # words in a run


@cache
def _tables() -> dict[str, np.ndarray]:
    """Seeded constants: byte codes, powers and multipliers for hashing."""
    rng = np.random.RandomState(20240229)
    odd = lambda n: rng.randint(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return {"space": space, "codes": np.where(space, np.uint64(0), odd(256)), "powers": odd(_PLACES), "run": odd(_LONGEST)}


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of adjacent texts and where each begins, with the end; null is empty. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    return data, offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in adjacent texts, and the place of each text's first word, with the end.

    Words are what white space (space, tab to carriage return) separates. Texts
    are read in blocks that end at white space, so memory follows the words.
    """
    t = _tables()
    hashes, positions, at, end = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + BLOCK, end)
        while to < end and not t["space"][data[to]]:
            gap = np.flatnonzero(t["space"][data[to : to + 4096]])
            to = to + int(gap[0]) if len(gap) else min(to + 4096, end)
        block = data[at:to]
        blank = t["space"][block]
        begins = ~blank
        begins[1:] &= blank[:-1]
        texts = offsets[(offsets >= at) & (offsets < to)] - at
        begins[texts] = ~blank[texts]
        if len(starts := np.flatnonzero(begins)):
            first = starts[0]
            inside = np.arange(first, len(block)) - np.repeat(starts, np.diff(starts, append=len(block)))
            coded = t["codes"][block[first:]] * t["powers"][inside & (_PLACES - 1)]
            hashes.append(np.add.reduceat(coded, starts - first))
            positions.append(starts + at)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, counts: np.ndarray, length: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words in adjacent texts of ``counts`` words, and the text of each.

    A text with fewer words is one run if ``whole``, else each of its words is one.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_tables()["run"][: min(length, len(words))]):
        runs[: len(words) - k] += np.where(left[: len(words) - k] > k, words[k:] * factor, np.uint64(0))
    short = counts[text] < length
    if whole:
        keep = (left >= length) | (short & (left == counts[text]))
    else:
        runs, keep = np.where(short, words, runs), short | (left >= length)
    return mix(runs[keep]), text[keep]
