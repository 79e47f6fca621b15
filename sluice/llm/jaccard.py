"""Exact Jaccard join of texts on their word runs, filtered under several token orders.

Two sets that are similar enough lack few of each other's tokens. Under any fixed
order of all tokens, they therefore share one among the first few of each set. A
pair must pass this test under three orders before it is verified:

1. by hash: a longer beginning is read, and a set stays only if others hold
   enough of it. Most texts have no near copy, and end here;
2. rarest first, among the sets that stayed: shared tokens name the candidates;
3. by hash from the other end, tested for each candidate pair, as is the first.

Equal sets are one class from the start. Neighbours are linked first, so that a
large group of near copies is one component before all other pairs are tried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.hashing import BLOCK, mix, run_hashes, text_bytes, word_hashes
from sluice.operators.graph import connected_components
from sluice.session import stored

_CHAINED = 100_000  # sets that share a token and are put in order by one task


def _spare(n: str, percent: int) -> str:
    """SQL for how many of a set's ``n`` tokens a similar set may lack."""
    return f"({n} * {100 - percent} div 100)"


def _token_sets(words: int, part: Callable[[np.ndarray], np.ndarray] | None) -> Callable:
    """Reader of batches (id, text): id, set size n, a hash of the whole set, and its first tokens by hash.

    ``part`` says how many tokens to return for sets of given sizes; all without it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, ends = word_hashes(*text_bytes(batch.column(1), lower=True))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK)) - 1)
                tokens, text = run_hashes(hashes[ends[at] : ends[to]], np.diff(ends[at : to + 1]), words, whole=True)
                order = np.lexsort((tokens, text))
                tokens, text = tokens[order], text[order]
                fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])][: len(tokens)]
                tokens, text = tokens[fresh], text[fresh]
                n = np.bincount(text, minlength=to - at)
                starts = np.cumsum(n) - n
                names = np.zeros(to - at, np.uint64)
                names[n > 0] = np.add.reduceat(mix(tokens), starts[n > 0]) if len(tokens) else 0
                kept = n if part is None else np.minimum(part(n), n)
                tokens = tokens[np.arange(len(tokens)) - starts[text] < kept[text]]
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(kept)].astype(np.int32), pa.array(tokens.view(np.int64)))
                columns = [batch.column(0).slice(at, to - at), pa.array(n, pa.int64()), pa.array(names.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set", "tokens"])
                at = to

    return read


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar, verified on whole sets once both hash orders admit them."""
    side = lambda s: sets.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("tokens").alias(f"tokens_{s}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")
    first = lambda s: f"slice(tokens_{s}, 1, int({_spare(f'n_{s}', percent)}) + 1)"
    last = lambda s: f"slice(tokens_{s}, -int({_spare(f'n_{s}', percent)}) - 1, int({_spare(f'n_{s}', percent)}) + 1)"
    admitted = met.where(f"arrays_overlap({first('a')}, {first('b')}) and arrays_overlap({last('a')}, {last('b')})")
    common = admitted.withColumn("common", F.size(F.array_intersect("tokens_a", "tokens_b")))
    return common.where(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component_id): which distinct sets (set, n, tokens) are linked, directly or through others.

    ``tokens`` ascend. Sets that no other is similar to are left out.
    """
    tokens = sets.select("set", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    rarest = Window.partitionBy("set").orderBy("holders", "token")
    # Tokens that no other set holds come first, and need no row.
    place = F.col("n") - F.count("*").over(Window.partitionBy("set")) + F.row_number().over(rarest)
    begun = tokens.join(shared, "token").withColumn("place", place).where(F.col("place") <= F.expr(_spare("n", percent)) + 1)
    ends = sets.select("set", F.element_at("tokens", 1).alias("first"), F.element_at("tokens", -1).alias("last"))
    prefix = stored(begun.join(ends, "set"), "prefixes")

    part = F.pmod(F.xxhash64("set"), F.floor(F.col("holders") / _CHAINED) + 1)
    chains = [prefix.select("set", F.lag("set").over(Window.partitionBy("token", part).orderBy(*order)).alias("other")) for order in (("first", "n", "set"), ("last", "n", "set"))]
    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    near = chains[0].union(chains[1]).where("other is not null").select(*pair("set", "other")).distinct()
    links = stored(_similar(near, sets, percent), "links")
    known = connected_components(links, "a", "b")

    # All other candidates: sets of different components that share a token of their beginnings.
    named = stored(prefix.join(known, F.col("set") == F.col("node"), "left").select("token", "set", "n", "place", F.coalesce("component_id", "set").alias("component")), "prefixes")
    apart = named.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("token")
    open_ = named.join(apart, "token")
    a, b = (open_.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("set", "n", "place", "component"))) for s in "ab")
    fits = f"""component_a < component_b and n_a * 100 >= n_b * {percent} and n_b * 100 >= n_a * {percent}
        and (1 + least(n_a - place_a, n_b - place_b)) * {100 + percent} >= (n_a + n_b) * {percent}"""
    rest = a.join(b, "token").where(fits).select(*pair("set_a", "set_b")).distinct()
    more = stored(_similar(rest, sets, percent), "links")
    return known if more.isEmpty() else connected_components(links.union(more), "a", "b")


def jaccard_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id) of every row: which texts are similar by their runs of words.

    A text's set holds its distinct runs of ``words`` lower-cased (A-Z) words; a
    shorter text is one run. Two texts are linked if they share at least
    ``percent`` of all runs in either. ``component_id`` is the least id that links
    reach, itself included. Null, empty and blank texts have an empty set and are
    linked with nothing. A row with a null id has a null component and links
    nothing. Repeated rows are returned each time; other columns play no part.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, n long, set long, tokens array<long>"
    # Half as many tokens again as a similar set may lack: the least similar set shares at least such a half of its own.
    sample = lambda n: 1 + (spare := n * (100 - percent) // 100) + spare // 2
    every = stored(rows.mapInArrow(_token_sets(words, sample), schema), "sets")
    usable = every.where("id is not null and n > 0")
    tokens = usable.select("id", "set", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("set").alias("least"), F.max("set").alias("most")).where("least < most").select("token")
    met = tokens.select("id", "token").join(stored(shared, "shared"), "token").groupBy("id").agg(F.count("*").alias("m"))
    enough = F.expr(f"{_spare('(n - ' + _spare('n', percent) + ')', percent)} div 2") + 1
    stay = usable.select("id", "set", "n").join(met, "id").where(F.col("m") >= enough).groupBy("set").agg(F.min("id").alias("id"))
    stay = stored(stay, "candidates")
    again = rows.join(stay.select("id"), "id", "left_semi").mapInArrow(_token_sets(words, None), schema)
    whole = stored(again.join(stay, ["id", "set"], "left_semi").drop("id"), "sets")
    if whole.count() > stay.count():  # repeated rows
        whole = stored(whole.dropDuplicates(["set"]), "sets")

    linked = similar_sets(whole, percent)
    classes = usable.groupBy("set").agg(F.min("id").alias("id"))
    groups = classes.join(linked, F.col("set") == F.col("node"), "left").select("set", "id", F.coalesce("component_id", "set").alias("root"))
    firsts = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    named = groups.join(firsts, "root").select("set", "component_id")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")))
    return every.drop("tokens").join(named, "set", "left").select(F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"))
