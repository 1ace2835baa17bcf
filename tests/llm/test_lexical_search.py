"""Ranked search against scoring every document for every query, on rows made up for the test."""

import math
import random
import re
from collections import Counter

from outreach.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(docs, queries, top):
    count = {i: Counter(TERM.findall((text or "").translate(LOWER))) for i, (_, text) in enumerate(docs)}
    size, total = sum(bool(c) for c in count.values()), sum(c.total() for c in count.values())
    held = Counter(term for c in count.values() for term in c)
    out = []
    for query, text in queries:
        found = []
        for i, terms in count.items():
            damping = 75 + 25 * terms.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1)))
                        * (10**9 * terms[t] // (1000 * terms[t] + 12 * damping))
                        for t in TERM.findall((text or "").translate(LOWER)) if terms[t])
            if score:
                found.append((-score, docs[i][0] is None, docs[i][0] or 0))
        out += [(query, rank, None if missing else key, -score)
                for rank, (score, missing, key) in enumerate(sorted(found)[:top], 1)]
    return sorted(out, key=str)


def test_search_against_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(90)] + ["É", "año", "WORD", "the"] * 5
    docs = [(i, " ".join(pick.choices(words, k=pick.choice([1, 5, 40, 400])))) for i in range(300)]
    docs += [(i + 1000, docs[7][1]) for i in range(60)] + [(None, docs[7][1]), (5, docs[5][1]), (900, None), (901, " .,\n")]
    queries = [(i, " ".join(pick.choices(words, k=pick.choice([1, 4, 150])))) for i in range(12)]
    queries += [(3, docs[7][1]), (50, None), (51, "?!"), (52, "nowhere"), (None, "the the año-word")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    given = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    got = sorted(map(tuple, lexical_search.search(given, asked, top=7).collect()), key=str)
    assert got == by_hand(docs, queries, 7)
    monkeypatch.setattr(lexical_search, "ROUND_CHARS", 100)
    assert sorted(map(tuple, lexical_search.search(given, asked, top=7).collect()), key=str) == got
    assert lexical_search.search(given.limit(0), asked).count() == 0 == lexical_search.search(given, asked.limit(0)).count()


def test_terms_with_more_than_64_bits_of_mask(spark):
    text = " ".join(f"t{i}" for i in range(200))
    docs = spark.createDataFrame([(1, text), (2, text[:200]), (3, "t199"), (4, "other")], "doc_id long, text string")
    found = lexical_search.search(docs, spark.createDataFrame([("q", text)], "item_id string, text string")).collect()
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3]
