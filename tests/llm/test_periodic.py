import random

from sluice.llm.periodic import lyndon_lengths, periodic_runs, runs_of


def plain_runs(words, repeats=4, least=6):
    """All runs by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // repeats + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, repeats * period) and end > start:
                found.setdefault((start, end - start + period), period)  # a smaller period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randrange(1, 5)):
        phrase = [rng.choice("abc") for _ in range(rng.randrange(1, 6))]
        words += phrase * rng.randrange(1, 9) + phrase[: rng.randrange(len(phrase))] + [rng.choice("abcd") for _ in range(rng.randrange(4))]
    return words


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.randrange(3) for _ in range(rng.randrange(1, 24))]
        for reverse in (False, True):
            code = [2 - w if reverse else w for w in words]
            is_lyndon = lambda i, j: all(code[i:j] < code[k:j] for k in range(i + 1, j))
            assert lyndon_lengths(words, reverse) == [max(j - i for j in range(i + 1, len(code) + 1) if is_lyndon(i, j)) for i in range(len(code))]


def test_runs_match_all_periods():
    rng = random.Random(7)
    for _ in range(400):
        words = made_up_words(rng)
        for repeats, least in ((4, 6), (3, 3), (5, 20)):
            assert runs_of(words, repeats, least) == plain_runs(words, repeats, least)


def test_texts_and_their_collapsed_form(spark):
    rng = random.Random(9)
    texts = [" ".join(made_up_words(rng)) for _ in range(300)]
    texts += [" ".join([*map(str, range(rng.randrange(200))), *made_up_words(rng), *map(str, range(50))]) for _ in range(100)]
    texts += [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "ﬁ é ﬁ " * 9, "x\ty\r\nx  y\x0bx y x y x", "same " * 200_000, "a b a c " * 50_000]
    docs = spark.createDataFrame([(t, 1, 2) for t in texts], "text string, runs int, collapsed int").repartition(3)
    for text, found in docs.select("text", periodic_runs("text")).collect():
        words = (text or "").encode().split()
        runs = [tuple(r) for r in found.runs]
        if len(words) < 1000:
            assert runs == plain_runs(words)
        else:
            assert runs == [(0, len(words), 1 if text[0] == "s" else 4)]
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)] if len(words) < 1000 else words[: runs[0][2]]
        assert found.collapsed == b" ".join(kept).decode()
    assert docs.where("false").select(periodic_runs("text")).count() == 0
