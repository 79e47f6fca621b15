"""Toxicity by the nearest labelled examples under TF-IDF cosine.

Every word that toxic examples use more often than clean ones is a term. It
weighs by TF-IDF times its correlation with the label, since most words of a toxic
text are as harmless as any. The examples are indexed by term, in blocks of similar
ones, with the greatest weight of each term in each block. These bound the cosines
of a whole block, so blocks are read from the most promising down until no other
can hold a nearer example. The result is exact.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.fingerprints import DIGITS, fingerprint
from sluice.session import stored

_TERM = re.compile(r"[^\W\d_]+(['’-][^\W\d_]+)*")  # letters only: no key and no number
_AROUND = """!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»„“”‘’‚‹›…–—¿¡·"""  # signs that may stand around a word
_PRIOR = 0.05  # votes for the average
_BLOCK = 64
_TOGETHER = 256  # texts that are compared with a block at once
_OFTEN = 20  # a term is common if more than one in so many examples holds it


class ExampleIndex:
    """Labelled examples as postings by term, in blocks of which the greatest weights are known.

    ``counts`` has, for each example, its terms and how often each occurs;
    ``factors`` has what a term's frequency is multiplied by. Terms that many
    examples hold have one weight for every place of a block, so that a block is
    read by one matrix product; those of other terms are listed. ``read`` counts
    the blocks that searches have read.
    """

    def __init__(self, ids: list, toxic: np.ndarray, counts: list[tuple], factors: np.ndarray):
        self.prior, self.factors, self.read = float(toxic.mean()) if len(toxic) else 0.0, factors, 0
        used = np.array([len(terms) > 0 for terms, _ in counts], bool)
        self.unseen = (float(toxic[~used].sum()) + _PRIOR * self.prior) / (float((~used).sum()) + _PRIOR)
        vectors = [(np.asarray(t, int), self._weights(np.asarray(c), factors[np.asarray(t, int)])) for t, c in counts]
        # Examples with the same strongest term stand together, so that most blocks lack most terms.
        order = sorted(np.flatnonzero(used).tolist(), key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
        self.ids, self.toxic = [ids[i] for i in order], toxic[order].astype(float)
        rows = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        terms = np.concatenate([np.empty(0, int), *(vectors[i][0] for i in order)])
        weights = np.concatenate([np.empty(0), *(vectors[i][1] for i in order)])
        held = np.bincount(terms, minlength=len(factors))
        often = held * _OFTEN > len(order)
        self.common = np.where(often, np.cumsum(often) - 1, -1)
        self.blocks = np.zeros((-(-len(order) // _BLOCK), int(often.sum()), _BLOCK))
        dense = often[terms]
        self.blocks[rows[dense] // _BLOCK, self.common[terms[dense]], rows[dense] % _BLOCK] = weights[dense]
        self.greatest = self.blocks.max(axis=2)
        listed = np.flatnonzero(~dense)
        listed = listed[np.argsort(terms[listed], kind="stable")]
        self.rows, self.posted = rows[listed], weights[listed]
        self.begins = np.searchsorted(terms[listed], np.arange(len(factors) + 1))

    @staticmethod
    def _weights(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * factors
        return weights / np.sqrt(weights @ weights) if len(weights) else weights

    def nearest(self, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the k examples nearest to each text, of those that share a term with it.

        Entry i says that text ``texts[i]`` (ascending from 0) holds term ``terms[i]`` ``counts[i]`` times. Ties go to the earlier place.
        """
        size = int(texts[-1]) + 1 if len(texts) else 0
        asked = (1 + np.log(counts)) * self.factors[terms]
        asked /= np.sqrt(np.bincount(texts, asked * asked, size))[texts]
        common, places = self.common[terms], len(self.blocks) * _BLOCK
        rare = common < 0
        begins, sizes = self.begins[terms[rare]], self.begins[terms[rare] + 1] - self.begins[terms[rare]]
        postings = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        cells = np.repeat(texts[rare] * places, sizes) + self.rows[postings]
        scores = np.bincount(cells, self.posted[postings] * np.repeat(asked[rare], sizes), size * places).astype(float)
        scores = scores.reshape(size, len(self.blocks), _BLOCK)
        vectors = np.zeros((size, self.blocks.shape[1]))
        vectors[texts[~rare], common[~rare]] = asked[~rare]

        bounds = vectors @ self.greatest.T + scores.max(axis=2)
        rank = np.argsort(np.argsort(-bounds, axis=1, kind="stable"), axis=1)
        least, at, step = np.zeros(size), 0, 4
        while at < len(self.blocks):
            read = (rank >= at) & (rank < at + step) & (bounds > 0) & (bounds >= least[:, None] - 1e-9)
            for block in np.flatnonzero(read.any(axis=0)):
                asking = np.flatnonzero(read[:, block])
                scores[asking, block] += vectors[asking] @ self.blocks[block]
            more = np.flatnonzero(read.any(axis=1))
            if places > k and len(more):
                least[more] = np.partition(scores[more].reshape(-1, places), -k, axis=1)[:, -k]
            self.read += int(read.sum())
            at, step = at + step, 2 * step
        found = []
        for row, low in zip(scores.reshape(size, places).round(9), least.round(9)):
            near = np.flatnonzero((row >= low) & (row > 0))
            near = near[np.argsort(-row[near], kind="stable")][:k]
            found.append((near, row[near]))
        return found

    def score(self, texts: np.ndarray, terms: np.ndarray, counts: np.ndarray, k: int, own: list) -> list[tuple[float, list]]:
        """For each text: the share of toxic votes, weighted by cosine, with a small vote for the average; and the voters.

        An example never votes on itself: ``own`` has the ids of the texts.
        """
        out = [(self.unseen, [])] * len(own)
        for start in range(0, len(own), _TOGETHER):
            a, b = np.searchsorted(texts, (start, start + _TOGETHER))
            with_terms, row = np.unique(texts[a:b], return_inverse=True)
            for i, (places, cosines) in zip(with_terms.tolist(), self.nearest(row, terms[a:b], counts[a:b], k + 1)):
                others = [n for n, place in enumerate(places.tolist()) if own[i] is None or self.ids[place] != own[i]][:k]
                places, cosines = places[others], cosines[others]
                share = (cosines @ self.toxic[places] + _PRIOR * self.prior) / (cosines.sum() + _PRIOR)
                out[i] = float(min(1.0, share)), [self.ids[place] for place in places]
        return out


def _words(texts: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text, without the signs around them; null has none."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    ends = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.utf8_trim(split.flatten(), characters=_AROUND))


def _term_counts(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which term how often, by text and term."""
    words = _words(texts)
    found = pc.fill_null(pc.index_in(words.values, value_set=terms), -1).to_numpy()
    cells = np.repeat(np.arange(len(texts)) * len(terms), np.diff(words.offsets.to_numpy())) + found
    cells, counts = np.unique(cells[found >= 0], return_counts=True)
    return cells // max(1, len(terms)), cells % max(1, len(terms)), counts


def labelled_examples(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, most: int) -> DataFrame:
    """(id, text, toxic) of at most ``most`` labelled documents, up to a quarter of them toxic.

    Examples are picked by a hash of their id. Near copies count as one example, that of the least id.
    """
    marked = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(id).alias("id")).agg(F.max(label).alias("toxic"))
    pick = lambda toxic, n: marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(n)
    chosen = F.broadcast(pick(1, most // 4).union(pick(0, most - most // 4)))  # at most ``most`` rows of two numbers
    examples = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    alike = fingerprint("text").substr(1, 2 * DIGITS)
    examples = stored(examples.withColumn("alike", alike), "examples")
    return examples.groupBy("alike", "toxic").agg(F.min(F.struct("id", "text")).alias("first")).select("first.*", "toxic")


def toxic_terms(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Terms that toxic examples use more often than clean ones, and the weight of each.

    A term counts once for each example. Its weight is the correlation between
    holding the term and being toxic. A word of one toxic
    example has nothing to confirm it, and is no term.
    """

    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(filter(_TERM.fullmatch, set(t))) for t in _words(texts).to_pylist()], pa.list_(pa.string()))

    toxic, total = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not toxic or toxic == total:
        return pa.array([], pa.string()), np.empty(0)
    used = examples.select("toxic", F.explode(F.arrow_udf(words, "array<string>")("text")).alias("term"))
    a, n, clean = F.col("a").cast("double"), F.col("n").cast("double"), total - toxic
    apart = a * (clean - (n - a)) - (n - a) * (toxic - a)
    found = used.groupBy("term").agg(F.sum("toxic").alias("a"), F.count("*").alias("n")).where((apart > 0) & (n < total) & (a > 1))
    table = found.select("term", (apart / F.sqrt(n * (total - n) * toxic * clean)).alias("weight")).orderBy("term").toArrow()
    return table["term"].combine_chunks().cast(pa.string()), table["weight"].to_numpy()


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples: int = 2048,
    neighbours: int = 15,
    name: str = "toxicity",
) -> DataFrame:
    """``docs`` with a struct (score, evidence) under ``name``, which no column of theirs may have.

    ``labels`` marks some documents as toxic (1) or clean (0). The classifier is
    fitted on at most ``examples`` of them; how rare a term is comes from all of
    ``docs``. ``score`` (0 to 1) is the toxic share of the nearest examples'
    votes and ``evidence`` their ids, nearest first; a text is no example of itself. A text without any term, as
    null and empty ones, scores as examples without terms do. Without labels of
    both kinds every text has the same score.
    """
    spark = docs.sparkSession
    known = labelled_examples(docs, labels, id, text, label, examples)
    terms, weights = toxic_terms(known)
    words = spark.sparkContext.broadcast(terms)

    def used(batches):
        total = np.zeros(len(words.value), np.int64)
        for batch in batches:
            total += np.bincount(_term_counts(batch.column(0), words.value)[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["term", "n"])

    def counted(batches):
        for batch in batches:
            texts, *found = _term_counts(batch.column(2), words.value)
            ends = pa.array(np.searchsorted(texts, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["id", "toxic", "terms", "counts"])

    factors = np.full(len(terms), np.log(1 + docs.count()) + 1)
    if len(terms):
        frequency = docs.select(text).mapInArrow(used, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        factors[frequency["term"].to_numpy()] -= np.log(1 + frequency["n"].to_numpy())
    schema = f"id {dict(known.dtypes)['id']}, toxic int, terms array<int>, counts array<int>"
    rows = known.select("id", F.col("toxic").cast("int"), "text").mapInArrow(counted, schema).orderBy("id").toArrow()
    lists = [[x.values.to_numpy() for x in rows[c]] for c in ("terms", "counts")]
    index = spark.sparkContext.broadcast(ExampleIndex(rows["id"].to_pylist(), rows["toxic"].to_numpy(), list(zip(*lists)), factors * weights))

    def scored(texts: pa.Array, own: pa.Array) -> pa.Array:
        out = index.value.score(*_term_counts(texts, words.value), neighbours, own.to_pylist())
        ids = pa.array([e for _, e in out], pa.list_(pa.from_numpy_dtype(np.int64) if id_is_long else pa.string()))
        return pa.StructArray.from_arrays([pa.array([s for s, _ in out], pa.float64()), ids], ["score", "evidence"])

    id_is_long = dict(docs.dtypes)[id] == "bigint"
    kind = f"struct<score: double, evidence: array<{'bigint' if id_is_long else 'string'}>>"
    return docs.select("*", F.arrow_udf(scored, kind)(text, id).alias(name))
