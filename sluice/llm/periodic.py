"""Periodic runs of words: stretches that repeat one phrase over and over.

Every run repeats a Lyndon word, one that is less than all its proper suffixes,
under an order of the words or under the reverse order. The longest Lyndon word
at each place comes from the first phase of Baier's suffix sorter: suffixes are
grouped by their first word, and the groups are taken from the greatest down. A
group's suffixes extend the group members that stand right before them, which
splits lesser groups further. When all groups are done, every suffix is grouped
by its longest Lyndon prefix. Places where the same Lyndon word stands twice in a
row are extended both ways as far as words agree.
"""

from __future__ import annotations

from collections import Counter
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.hashing import BLOCK, run_hashes, text_bytes, word_hashes

_KIND = pa.struct([("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())])


def lyndon_lengths(words: list, reverse: bool = False) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    ``reverse`` turns the order of the words around. The end is less than any
    word under both orders. Time and memory grow with the number of words.
    """
    members: dict = {}
    for i, word in enumerate(words):
        members.setdefault(word, []).append(i)
    groups = [members[word] for word in sorted(members, reverse=reverse)]
    group = [0] * len(words)
    for g, own in enumerate(groups):
        for i in own:
            group[i] = g
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))  # the next group down, and up
    lengths, before, done = [1] * len(words), list(range(-1, len(words) - 1)), bytearray(len(words))
    now = len(groups) - 1
    above[now] = -1
    while now >= 0:
        own = [i for i in groups[now] if group[i] == now]  # others have moved to a greater group
        for i in own:
            done[i] = 1
        for i in own:  # the nearest earlier place of a lesser group; ``before`` skips what lies between
            j = before[i]
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
        extended = Counter([before[i] for i in own])
        extended.pop(-1, None)
        parts: dict = {}
        for i, times in extended.items():
            parts.setdefault((-times, group[i]), []).append(i)
        for times, old in sorted(parts):  # what is extended most often becomes the greatest part of its group
            part, new, up = parts[times, old], len(groups), above[old]
            groups.append(part)
            below.append(old)
            above.append(up)
            below[up] = above[old] = new
            for i in part:
                group[i] = new
                lengths[i] -= times * lengths[own[0]]
        now = below[now]
    return lengths


def runs_of(words: list, repeats: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period; ``repeats`` is 3 or more."""
    found, n = set(), len(words)
    for reverse in (False, True):
        lengths = lyndon_lengths(words, reverse)
        reached: dict[int, int] = {}  # where the last stretch of each period ended
        for i, period in enumerate(lengths):
            twice = i + period < n and lengths[i + period] == period
            if not twice or i + period < reached.get(period, 0):
                continue  # a run holds its Lyndon word at least twice in a row, and is extended from the first
            start, end = i, i + period
            while end < n and words[end] == words[end - period]:
                end += 1
            reached[period] = end
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            if end - start >= max(least, repeats * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: np.ndarray, counts: np.ndarray, times: int) -> list[tuple[int, int]]:
    """(from, to) of all stretches that can hold a run: each three words in them occur ``times`` times there.

    Stretches are looked through again until nothing more falls away.
    """
    starts, sizes = np.cumsum(counts) - counts, counts
    while True:
        starts, sizes = starts[sizes > 2], sizes[sizes > 2]
        if not len(starts):
            return []
        places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        runs, stretch = run_hashes(words[places], sizes, 3, whole=True)
        at = np.repeat(starts - (np.cumsum(sizes - 2) - (sizes - 2)), sizes - 2) + np.arange(len(runs))
        order = np.lexsort((runs, stretch))
        changes = np.flatnonzero(np.r_[True, (runs[order][1:] != runs[order][:-1]) | (stretch[order][1:] != stretch[order][:-1])])
        often = np.zeros(len(runs), bool)
        often[order] = np.repeat(np.diff(changes, append=len(runs)) >= times, np.diff(changes, append=len(runs)))
        if often.all():
            return list(zip(starts.tolist(), (starts + sizes).tolist()))
        at, stretch = at[often], stretch[often]
        first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (stretch[1:] != stretch[:-1])][: len(at)])
        starts, sizes = at[first], np.diff(first, append=len(at)) + 2


def _periodic(texts: pa.Array, repeats: int, least: int) -> pa.Array:
    hashes, ends = word_hashes(*text_bytes(texts))
    runs, at = [[] for _ in texts], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK)) - 1)
        words = hashes[ends[at] : ends[to]]
        for start, end in _stretches(words, np.diff(ends[at : to + 1]), min(repeats, max(repeats, least) - 1) - 1):
            text = int(np.searchsorted(ends, ends[at] + start, "right")) - 1
            offset = int(ends[at] + start - ends[text])
            runs[text] += [{"start": s + offset, "length": n, "period": p} for s, n, p in runs_of(words[start:end].tolist(), repeats, least)]
        at = to
    out = []
    for text, found in zip(texts, runs):
        words = (text.as_py() or "").encode().split()  # of bytes: white space from tab to carriage return
        kept = np.ones(len(words), bool)
        for run in found:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        out.append({"runs": found, "collapsed": b" ".join(compress(words, kept.tolist()) if found else words).decode()})
    return pa.array(out, _KIND)


def periodic_runs(text: Column | str, repeats: int = 4, least: int = 6) -> Column:
    """A struct of a text's periodic runs and the text with every run collapsed to one period.

    ``runs`` has (start, length, period) of each stretch of words, numbered from 0,
    that repeats with this smallest period at least ``repeats`` times (3 or more),
    has at least ``least`` words, and cannot be extended with that period. Runs
    may overlap, and are sorted by start and period. ``collapsed`` leaves out each
    word that stands in a run after its first period, and joins the rest by single
    spaces. Words are what white space (space, tab to carriage return) separates.
    Null, empty and blank texts have no runs and collapse to an empty text.
    """
    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    # Else Spark searches again for every use of the result.
    return F.arrow_udf(lambda texts: _periodic(texts, repeats, least), kind).asNondeterministic()(text)
