"""The divergence of sources against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from tessera.llm import divergence

PICK = random.Random(9)


def plain_divergence(rows, min_docs):
    documents, occurrences, groups = Counter(), Counter(), set()
    for row in rows:
        lang, source = row.lang or "", row.source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), row.text or ""))
        documents.update((lang, term) for term in set(terms))
        occurrences.update((lang, source, term) for term in terms)
    result = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for (of, term), n in documents.items() if of == lang and n >= min_docs]
        sources = [source for of, source in groups if of == lang]

        def prices(names):
            counts = {term: sum(occurrences[lang, name, term] for name in names) for term in kept}
            total = sum(counts.values()) + 2 * len(kept)
            return {term: 1 + 10**9 * (count + 2) // total for term, count in counts.items()}

        whole = prices(sources)
        for source in sources:
            p = prices([source])
            found = {"pair": [], "term": []}
            for other in set(sources) - {source}:
                q = prices([other])
                found["pair"].append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()))
            for t in kept:
                if occurrences[lang, source, t] and p[t] > whole[t]:
                    found["term"].append((-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()))
            for part, items in found.items():
                items = sorted(items)[:10 if part == "term" else None]
                result += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence_equals_brute_force(spark, odd_docs, no_docs, monkeypatch, small):
    if small:  # many ranges, blocks and partial counts
        for name, value in (("RANGE_TERMS", 7), ("BLOCK_SOURCES", 2), ("HELD_COUNTS", 5)):
            monkeypatch.setattr(divergence, name, value)
    words = ["alpha", "Beta", "GAMMA", "ärger", "Ärger", "漢字", "x", "don't", "a1b", *(f"w{chr(97 + i)}" for i in range(20))]
    more = [(i, " ".join(PICK.choices(words, range(1, len(words) + 1), k=PICK.randint(0, 30))), PICK.choice(["a", "b", "c", "é", None]),
             PICK.choice(["en", "de", None, "rare"] if i % 50 == 0 else ["en", "de"])) for i in range(300)]
    docs = spark.createDataFrame([*more, (999, None, "empty", "en")], "doc_id long, text string, source string, lang string")
    docs = docs.unionByName(odd_docs.selectExpr("doc_id", "text", "source", "key AS lang"))
    docs = docs.withColumn("n", docs.text).withColumn("term", docs.text)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == plain_divergence(docs.collect(), 10)
    assert divergence.source_divergence(no_docs.withColumn("lang", no_docs.source)).count() == 0


def test_prices_do_not_overflow():
    total = 7 * 10**15
    for count in (2, 10**9, 3 * 10**15 + 1, total):
        assert divergence.price(count, total) == 1 + 10**9 * count // total
        assert divergence.price(np.array([count]), total).tolist() == [1 + 10**9 * count // total]
