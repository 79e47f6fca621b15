import re
from collections import Counter, defaultdict

from sluice.llm.divergence import source_divergence

COLUMNS = "doc_id long, text string, lang string, source string, value int, item string"


def brute_force(rows, least_docs=3, most=200):
    """The same table from plain counts."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((r[1] or "", r[2] or "", r[3] or "") for r in rows):
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang, source].update(terms)
        held[lang].update(set(terms))
    out = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = sum((c for (l, _), c in groups.items() if l == lang), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = shares(own), shares(whole)
        value = lambda q, term: (p[term] - q[term]) ** 2 // q[term]
        others = {s: shares(c) for (l, s), c in groups.items() if l == lang and s != source}
        pairs = [(-sum(value(other, t) for t in kept), s.encode()) for s, other in others.items()]
        terms = [(-value(q, t), t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
            out |= {(lang, source, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(items, 1)}
    return out


def test_equals_plain_counts_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = source_divergence(docs).collect()
    expected = brute_force(docs.select("doc_id", "text", "lang", "source").collect())
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_ties_nulls_and_groups_without_terms(spark):
    rows = [(i, f"same same Word{i % 5} é É ﬁ {'x' * (i % 3)}", "a", f"s{i % 4}", 1, "x") for i in range(40)]
    rows += [(None, None, None, None, None, None), (50, "", "a", None, 1, ""), (51, "12 34", "a", "digits", 1, ""), (51, "12 34", "a", "digits", 1, "")]
    rows += [(60 + i, f"only once {i}", "b", f"s{i}", 1, "") for i in range(2)]
    rows += [(70 + i, " ".join(f"t{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(300)), "c", f"s{i % 2}", 1, "") for i in range(4)]
    rows += [(80 + i, "tail " * (i + 1), "c", "s0", 1, "") for i in range(3)] + [(90, "long " * 200_000, "c", "s1", 1, "")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for most in (1, 3, 200):
        found = source_divergence(docs, most=most).collect()
        assert {tuple(r) for r in found} == brute_force(rows, most=most)
    assert source_divergence(docs.where("false")).count() == 0
