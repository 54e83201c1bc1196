"""Source divergence against exact arithmetic over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rentscope.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, value string"


def expected(rows, least_docs, k):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    share = lambda count, total, terms: 1 + 10**9 * (count + 2) // (total + 2 * terms)
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        mine = {s: [c[t] for t in kept] for (held, s), c in counts.items() if held == lang}
        p = {s: [share(n, sum(c), len(kept)) for n in c] for s, c in mine.items()}
        common = [sum(c) for c in zip(*mine.values(), strict=True)]
        q = [share(n, sum(common), len(kept)) for n in common]
        for source in mine:
            pairs = [(-sum(map(differ, p[source], p[o])), o.encode()) for o in mine if o != source]
            terms = [
                (-differ(a, b), t.encode()) for a, b, n, t in zip(p[source], q, mine[source], kept, strict=True) if n and a > b
            ]
            for part, some in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                out += [(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(some, 1)]
    return Counter(out)


def test_equals_exact_arithmetic(spark):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in "AbčDeéz" for b in ("x", "ÿ", "Q", "日本", "")]
    rows = [(None, None, None, "x"), ("fr", "only", "deux mots", None), ("de", "", "", None), ("en", "long", "b c " * 50_000, None)]
    for i in range(300):
        some = words[: 5 + i % 30]
        rows.append((draw.choice(["en", "de", None]), "hot" if i % 3 else f"s{i % 7}", "1-".join(draw.choices(some, k=i % 40)), "x"))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert Counter(map(tuple, divergence.divergence(docs, 10, 10).collect())) == expected(rows, 10, 10)
    assert Counter(map(tuple, divergence.divergence(docs, 2, 3).collect())) == expected(rows, 2, 3)
    assert divergence.divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_whatever_fewer_than_k_dominate():
    draw = np.random.default_rng(2)
    count, common = draw.integers(1, 30, (2, 2000))
    place = draw.permutation(2000)
    rivals = (count >= count[:, None]) & (common <= common[:, None]) & (place < place[:, None])
    assert set(divergence.skyband(count, common, place, 5)) == set(np.flatnonzero(rivals.sum(1) < 5))


def test_shares_of_huge_counts_are_exact():
    count = np.array([0, 5, 3 * 10**12, 10**13])
    want = [1 + 10**9 * (int(c) + 2) // (10**13 + 2 * 10**7) for c in count]
    assert divergence.shares(count, 10**13, 10**7).tolist() == want
