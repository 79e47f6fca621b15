"""Document fingerprints by consistent weighted sampling.

A text is a bag of terms: its runs of five words, each weighted by how often it
occurs. For every sample, each term draws a gamma-distributed rate and offset
from its whole hash, and the term that minimises the sampling formula wins.
Two texts agree on a sample with a probability equal to the generalised Jaccard
similarity of their bags (sum of the lesser weights over sum of the greater).
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.hashing import BLOCK, mix, run_hashes, text_bytes, word_hashes

SAMPLES = 64
WORDS = 5
DIGITS = 4  # hexadecimal digits of a sample


@cache
def _multipliers() -> np.ndarray:
    """One odd number for each sample, which ranks the terms anew."""
    return np.random.RandomState(20240301).randint(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _weighed(drawn: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
    """Keys of terms that occur more than once, from their keys at weight one.

    The formula takes a rate r and a number c, both gamma-distributed, and a
    uniform shift b. At weight one it gives c * exp(-r * (1 - b)), which is
    exponentially distributed, so the hash itself ranks such terms. Here that
    value is the first part of c. Its second part and that of r are drawn
    anew; sums and shares of such parts have just the distributions asked for.
    """
    exponential = lambda x: -np.log1p(-((x >> np.uint64(11)) + 0.5) * 2.0**-53)
    least = exponential(drawn)
    log_c = np.log(least + exponential(mix(drawn)))
    early, late = log_c - np.log(least), exponential(mix(~drawn))  # r * (1 - b) and r * b
    step = np.floor((log_weight + late) / (early + late))
    value = -np.expm1(-np.exp(log_c + late - (early + late) * (step + 1)))
    rank = (np.minimum(value, 1 - 2.0**-53) * 2.0**64).astype(np.uint64)
    name = mix(drawn + step.astype(np.uint64))
    return np.where(step > 0, (rank & ~np.uint64(0xFFFF)) | (name & np.uint64(0xFFFF)), drawn)


def _samples(terms: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """The winning term's digits for each of ``n`` texts and each sample; 0 where a text has no term."""
    out = np.zeros((n, SAMPLES), ">u2")
    if not len(terms):
        return out
    order = np.argsort(terms, kind="stable")
    order = order[np.argsort(text[order].astype(np.uint16 if n < 1 << 16 else np.int64), kind="stable")]
    terms, text = terms[order], text[order]
    fresh = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])
    weight = np.diff(fresh, append=len(terms))
    terms, text = terms[fresh], text[fresh]
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    heavy = np.flatnonzero(weight > 1)
    log_weight = np.log(weight[heavy])
    for k, factor in enumerate(_multipliers()):
        key = terms * factor
        if len(heavy):
            key[heavy] = _weighed(key[heavy], log_weight)
        out[text[starts], k] = np.maximum(np.minimum.reduceat(key, starts) & np.uint64(0xFFFF), 1)
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    hashes, ends = word_hashes(*text_bytes(texts))
    out, at = [], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK // 8)) - 1)
        terms, text = run_hashes(hashes[ends[at] : ends[to]], np.diff(ends[at : to + 1]), WORDS, whole=False)
        out += [row.tobytes().hex() for row in _samples(terms, text, to - at)]
        at = to
    return pa.array(out, pa.string())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text: 64 samples of four hexadecimal digits.

    Equal texts have equal fingerprints. Words are what white space (space, tab
    to carriage return) separates. A text of fewer than five words has its single
    words as terms; null, empty and blank texts have none, and a fingerprint of
    zeros. Any length of text is read whole.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of samples on which two fingerprints agree: their estimated similarity, 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, i: x.substr(i * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: part(a, i) == part(b, i))) / SAMPLES
