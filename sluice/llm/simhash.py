"""Near-duplicate groups by SimHash, with vantage points to find close fingerprints.

A fingerprint has 64 bits, so its Hamming distance to a fixed vantage point
bounds its distance to everything else (triangle inequality). Each vantage
point halves the fingerprints into near and far ones; all halvings together
name a shard. A fingerprint lives in one shard and is looked up in every shard
that its search radius touches, so no close pair is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.graph import connected_components
from sluice.session import stored

_SLICE = 1 << 16
_LEAF = 512


def _simhash(text: bytes, words: int) -> int:
    parts = text.lower().split()  # of bytes: A-Z, and white space from tab to carriage return
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(parts) - words + 1)]
    ends = ends[min(words, len(parts)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _SLICE):
        spans = zip(starts[at : at + _SLICE].tolist(), ends[at : at + _SLICE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column | str, words: int) -> Column:
    """64-bit SimHash of the lower-cased text's word runs, as a signed long; 0 without words.

    A bit is set where more than half of the runs' hashes set it. Repeated runs
    count each time; a text of fewer words than a run is one run.
    """

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash((x.as_py() or "").encode(), words) for x in texts], pa.int64())

    return F.arrow_udf(hashed, "long")(text)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


def _close(points: np.ndarray, home: np.ndarray, asked: np.ndarray, radius: int):
    """Index pairs (asked, home) within ``radius``, by a vantage-point tree over ``home``."""
    todo = [(home, asked)]
    while todo:
        home, asked = todo.pop()
        if not len(asked) or not len(home):
            continue
        if len(home) > _LEAF:
            vantage = points[home[len(home) // 2]]
            near, query = _distance(points[home], vantage), _distance(points[asked], vantage)
            middle = int(np.median(near))
            if middle < near.max():
                todo.append((home[near <= middle], asked[query <= middle + radius]))
                todo.append((home[near > middle], asked[query > middle - radius]))
                continue
        for at in range(0, len(asked), _LEAF):
            block = asked[at : at + _LEAF]
            i, j = np.nonzero(_distance(points[block, None], points[home][None, :]) <= radius)
            yield block[i], home[j]


def _join(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Put linked items under one root, the least; every item points at its root before and after."""
    while True:
        i, j = parent[i], parent[j]
        apart = i != j
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(parent, np.maximum(i, j), np.minimum(i, j))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _shard_links(radius: int):
    def links(shard: pd.DataFrame) -> pd.DataFrame:
        points, every = shard["bits"].to_numpy().view(np.uint64), np.arange(len(shard))
        parent = every.copy()
        for i, j in _close(points, np.flatnonzero(shard["home"].to_numpy()), every, radius):
            _join(parent, i, j)
        moved = parent != every
        bits = shard["bits"].to_numpy()
        return pd.DataFrame({"a": bits[parent[moved]], "b": bits[moved]})

    return links


def close_fingerprints(bits: DataFrame, distance: int, shard_size: int = 16384) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints of column ``bits`` within ``distance`` bits.

    A shard returns a link from each linked fingerprint to its group's root, not
    every pair, so a dense group costs as many rows as it has fingerprints.
    ``shard_size`` is how many fingerprints live in a shard on average.
    """
    levels = max(0, math.ceil(math.log2(max(1, bits.count()) / shard_size)))
    sample = bits.orderBy(F.xxhash64("bits")).limit(4096).toPandas()["bits"].to_numpy().view(np.uint64)
    own, reached = F.lit(0).cast("long"), F.array(F.lit(0).cast("long"))
    for vantage in sample[:levels]:
        middle = int(np.median(_distance(sample, vantage)))
        away = F.bit_count(F.col("bits").bitwiseXOR(F.lit(int(vantage.view(np.int64)))))
        own = own * 2 + (away > middle).cast("long")
        near = F.when(away - distance <= middle, F.transform(reached, lambda x: x * 2)).otherwise(F.array())
        far = F.when(away + distance > middle, F.transform(reached, lambda x: x * 2 + 1)).otherwise(F.array())
        reached = F.concat(near, far)
    routed = bits.select("bits", own.alias("own"), F.explode(reached).alias("shard")).select("bits", "shard", (F.col("own") == F.col("shard")).alias("home"))
    return routed.groupBy("shard").applyInPandas(_shard_links(distance), "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row: which documents are near copies.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the least id that links reach. Null, empty and blank
    texts have fingerprint 0 and are linked like any other. Rows with a null id
    keep it and never name a component. Repeated rows are returned each time.
    """
    hashed = stored(docs.select(F.col(id).alias("id"), simhash(text, words).alias("bits")), "simhash")
    points = stored(hashed.groupBy("bits").agg(F.min("id").alias("first")), "fingerprints")
    linked = connected_components(close_fingerprints(points.select("bits"), distance), "a", "b")
    groups = points.join(linked, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component_id", "bits").alias("root")
    )
    roots = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(roots, "root").select("bits", "component_id")
    return hashed.join(named, "bits").select(
        F.col("id").alias(id), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Rows that repeat an id count as one document. Rows with a null id cannot be
    told apart and are all kept.
    """
    groups = near_duplicates(docs.where(F.col(id).isNotNull()), id, text, words, distance)
    kept = stored(groups.where(F.col(id) == F.col("component_id")).select(id).distinct(), "kept")
    return docs.join(kept, id, "left_semi").dropDuplicates([id]).select(docs.columns).union(docs.where(F.col(id).isNull()))
