"""Search, source divergence and language model against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from corridor.llm import lexical_search

SCHEMA = "doc_id long, text string, lang string, source string, score string, term string, index string"


def small_letters(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Texts with common and rare terms, ties, repeated rows, nulls, odd characters, a long one and a missing id."""
    pick = random.Random(4)
    words = ["the", "The", "of", "É1", "été", "x9", "rare", "über-alt", "a_b", "日本", *[f"w{i}" for i in range(60)]]
    texts = [" ".join(pick.choices(words, weights=[40, 20, 20, 9, 5, 5, 1, 3, 3, 2, *[1] * 60], k=pick.randint(1, 80))) for _ in range(240)]
    texts += [texts[0], None, "", " \n?! ", "{~}", " ".join(pick.choices(words, k=20_000))]
    full = [(i, t, ["en", "de", None][i % 3 if i % 7 else 0], ["a", "b", None, "c"][i % 4], "s", "t", "i") for i, t in enumerate(texts)]
    return [*full, full[1], full[1], (None, texts[2], "en", "a", "s", "t", "i"), (900, "lonely words", "xx", "a", "s", "t", "i")]


def plain_search(rows, queries, k=10):
    found = {}
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small_letters(t))
    docs = [(r[0], Counter(terms(r[1]))) for r in rows]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    n_docs, n_terms = len(docs), sum(n for _, _, n in docs)
    holding = Counter(t for _, c, _ in docs for t in c)
    for item, text in queries:
        scored = []
        for doc_id, counts, n in docs:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if t in counts
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found.update({(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)})
    return found


@pytest.mark.parametrize("terms_at_once", [3, 500_000])
def test_search_equals_plain_ranking(spark, rows, terms_at_once):
    queries = [(1, "the of"), (2, "RARE été the rare w3 w4"), (3, "unknown"), (4, None), (5, ""), (6, "w1 w2 w3 w4 w5 w6 w7 of of of"), (7, "日本")]
    found = lexical_search.search_documents(
        spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id int, text string"), 10, terms_at_once
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()} == plain_search(rows, queries)


def test_search_in_empty_tables(spark, rows):
    docs, queries = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "the")], "item_id int, text string")
    for a, b in [(docs.limit(0), queries), (docs, queries.limit(0)), (docs.select("doc_id", "text").where("text = ''"), queries)]:
        assert lexical_search.search_documents(a, b).count() == 0


def plain_divergence(rows, least=10):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(r[2] or "", r[3] or "", Counter(term.findall(small_letters(r[1])))) for r in rows]
    found = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        holding = Counter(t for d in own for t in d[2])
        kept = {t for t, n in holding.items() if n >= least}
        counts = defaultdict(Counter)
        for _, source, c in own:
            counts[source].update({t: n for t, n in c.items() if t in kept})
        everywhere = sum(counts.values(), Counter())

        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for source, c in counts.items():
            pairs = [(-sum(apart(share(c, t), share(o, t)) for t in kept), s) for s, o in counts.items() if s != source]
            terms = [(-apart(share(c, t), share(everywhere, t)), t) for t in kept if c[t] and share(c, t) > share(everywhere, t)]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found
