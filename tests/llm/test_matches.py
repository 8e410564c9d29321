"""Near copies, benchmark passages, toxicity, archives and licences."""

import collections
import itertools
import random

import numpy as np
from tessera.llm import decontaminate, jaccard, licences, toxicity, warc
from tessera.llm.shared import work_dir

PICK = random.Random(4)


def text(n, pick=PICK):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def test_near_copies_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_CLASSES", 8)  # several tasks for the group of near copies
    base = text(200).split()
    copies = []
    for i in range(40):
        words = list(base)
        for _ in range(i % 6):
            words[PICK.randrange(200)] = f"new{i}"
        copies.append((100 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame(copies + [(300 + i, text(60)) for i in range(20)], "doc_id long, text string"))
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = []
    for r in rows:
        w = (r.text or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    group, links = list(range(len(rows))), [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    first = {g: min(r.doc_id for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r.doc_id, first[g], n) for r, g, n in zip(rows, group, links))
    got = jaccard.near_duplicates(docs).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == want
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, None, 0)]
    kept = sorted(r.doc_id for r in jaccard.one_of_each(docs).collect() if r.doc_id is not None)
    assert kept == sorted(set(first.values()))
    assert jaccard.near_duplicates(no_docs).count() == 0


def edit_distance_inside(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    for _ in range(200):
        item = "".join(PICK.choice("abc") for _ in range(PICK.randint(1, 80)))
        other = "".join(PICK.choice("abc") for _ in range(PICK.randint(0, 90)))
        assert decontaminate.Pattern(item).distance(other) == edit_distance_inside(item, other)


def test_benchmark_items_with_edits_are_found(spark, odd_docs, no_docs):
    item = text(20)
    edited = item[:30] + "X" + item[31:60] + item[62:]
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(50, f"{text(30)} {item.upper()}\n{text(9)}"), (51, f"{text(5)} {edited} {text(5)}"), (52, text(90))], "doc_id long, text string"),
        allowMissingColumns=True)
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(50, 7, 0)] * 2 + [(51, 7, 3)] * 2
    assert decontaminate.drop_leaks(docs, items).count() == docs.count() - 2
    assert decontaminate.find_leaks(no_docs, items).count() == 0 and decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_no_evidence(spark):
    # Made-up items and texts.
    docs = spark.createDataFrame(
        [(1, "My eyes hurt in 1942 for a day"), (2, "They sell redwood chairs."), (3, "We saw RED wood\nchair, once"), (4, "今天我们去公园散步看花吃饭")],
        "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, "yes"), (2, "A"), (3, " 42 "), (4, None), (5, "red wood chair"), (6, "我们去公园散步看花吃饭"), (7, "今天我们去公园散步看花吃"), (8, "a" + " " * 20), (9, "ell redwood ch")],
        "item_id long, text string")
    assert sorted(tuple(r) for r in decontaminate.find_leaks(docs, items).collect()) == [(3, 5, 0), (4, 7, 0)]
    assert sorted(r.item_id for r in decontaminate.too_short(items).collect()) == [1, 2, 3, 4, 6, 8]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [1, 2]


def test_search_equals_brute_force():
    # Items cut out of made-up texts, then edited at random: found exactly where the distance is within the budget.
    texts = [text(40) for _ in range(30)]
    items = {}
    for i in range(120):
        source = PICK.choice(texts)
        start = PICK.randrange(len(source) - 90)
        item = list(source[start:start + PICK.randint(24, 90)])
        for _ in range(PICK.randrange(9)):
            item[PICK.randrange(len(item))] = PICK.choice(["", "x", "yz"])
        items[i] = "".join(item).strip()
    finder = decontaminate.Finder(items)
    for t in texts:
        want = {(i, d) for i, item in items.items()
                if (d := edit_distance_inside(decontaminate.normal(item), t)) <= decontaminate.Pattern(decontaminate.normal(item)).budget}
        assert set(finder.leaks(t)) == want


def test_pairs_of_terms_are_learned():
    # Toxic only if both words are there: no sum of single weights with this bias tells them apart as well.
    pick = np.random.default_rng(2)
    has = pick.random((3000, 2)) < 0.5
    texts = [np.array([1, *(t for t, h in zip((5, 9), row) if h)]) for row in has]
    toxic = has.all(axis=1)
    model = toxicity.fit(texts, toxic, toxic.mean())
    a, b = model.terms[5], model.terms[9]
    assert model.score([a, b]) > 0.5 > max(model.score([a]), model.score([b]), model.score([]))


def test_words_that_tell_only_together_are_learned():
    # Made-up texts: words 5 and 9 are equally common in both classes; toxic ones have both or none of them.
    pick = np.random.default_rng(3)
    has = pick.random((4000, 2)) < 0.5
    texts = [np.unique(np.concatenate(([t for t, h in zip((5, 9), row) if h], pick.integers(10, 300, 40)))).astype(np.int64) for row in has]
    toxic = has[:, 0] == has[:, 1]
    model = toxicity.fit(texts, toxic, toxic.mean())
    assert {5, 9} <= model.terms.keys() and len(model.terms) < 20
    a, b = model.terms[5], model.terms[9]
    assert min(model.score([a, b]), model.score([])) > 0.5 > max(model.score([a]), model.score([b]))


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    # Made-up texts; "grumblewort" stands for an insult.
    rows = [(i, text(30) + (" Grumblewort!" if i % 3 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (9999, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    repeated = docs.unionByName(docs.where("doc_id < 9")).unionByName(docs.where("doc_id = 3"))
    assert toxicity.train(repeated, labels).terms.keys() == model.terms.keys()
    scored = toxicity.score_texts(docs, model).where("held_out").collect()
    assert len(scored) > 80 and all(r.predicted == (r.doc_id % 3 == 0) for r in scored)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_texts(odd_docs, model).collect())
    assert toxicity.score_texts(no_docs, toxicity.train(docs, labels.limit(0))).count() == 0


def test_archives_give_back_every_page(spark):
    pages = spark.createDataFrame(
        [(3, "http://a/ü x", "<p>é</p>"), (1, None, "<p>é</p>"), (1, None, "<p>é</p>"), (4, "u", None), (5, "u\r\nX: y", ""), (None, "u", "z" * 100_000)],
        "page_id long, url string, html string")

    def read(df):
        folder = work_dir(spark, "warc")
        return warc.read_archives(warc.write_archives(warc.with_references(df), folder), folder)

    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read(pages).collect()}
    digest = warc.payload_digest
    assert got == {
        (1, 9, digest("<p>é</p>".encode()), "response", None), (3, 9, digest("<p>é</p>".encode()), "revisit", 1),
        (4, 0, digest(b""), "response", None), (5, 0, digest(b""), "revisit", 4), (None, 100_000, digest(b"z" * 100_000), "response", None)}
    assert read(pages).count() == 6 and read(pages.limit(0)).count() == 0


def test_licence_notices(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([
        (60, "Hello.\nReleased under the MIT License."), (61, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0."),
        (62, "My driver license expired."), (63, text(300))], "doc_id long, text string"), allowMissingColumns=True)
    got = {(r.doc_id, r.line): r.family for r in licences.find_licences(docs).collect()}
    assert got == {(60, 1): "mit", (61, 0): "cc-by-nc", (61, 1): "apache", (62, 0): "unknown"}
    assert licences.find_licences(no_docs).count() == 0


def test_licence_notices_over_several_lines(spark):
    docs = spark.createDataFrame([
        (1, "Some text.\nThis work is licensed under a Creative\nCommons Attribution 4.0 International License.\nMore text."),
        (2, "/*\n * Permission is hereby\n * granted, free of\n * charge, to any person\n * obtaining a copy of this\n * software\n */"),
        (3, "Licensed under the Apache\nLicense, Version 2.0\nSPDX-License-Identifier: MIT\n\nSPDX-License-Identifier: GPL-3.0"),
        (4, "Released under the MIT License. Parts are licensed under\nthe Apache License, Version 2.0."),
    ], "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect())
    assert got == [(1, 1, "cc-by"), (2, 1, "mit"), (3, 0, "apache"), (3, 2, "mit"), (3, 4, "gpl"), (4, 0, "apache"), (4, 0, "mit")]


def test_two_notices_on_one_line_give_two_rows(spark):
    # Made-up notices, the second pair behind a long text.
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([(1, both), (2, f"{text(3000)}. {both}")], "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect())
    assert got == [(1, 0, "apache"), (1, 0, "mit"), (2, 0, "apache"), (2, 0, "mit")]


def test_licences_named_without_the_word(spark):
    # Made-up notices and sentences.
    texts = {
        "Copyright 2021 J. Doe, CC BY 4.0": "cc-by", "GPL-3.0-or-later": "gpl", "Lizenziert unter der GPL": "gpl", "(c) 2019 J. Doe, MIT": "mit",
        "Apache-2.0": "apache", "MPL 2.0": "mpl", "BSD-3-Clause": "bsd", "Creative Commons Attribution-NonCommercial": "cc-by-nc",
        "Die Lizenz wurde mit dem Vertrag erteilt.": "unknown", "Er kam mit dem Zug.": None, "The Apache helicopter landed.": None,
    }
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.family for r in licences.find_licences(docs).collect()}
    assert {text: got.get(i) for i, text in enumerate(texts)} == texts


def test_licence_threshold_comes_from_paragraphs_like_the_judged_ones(spark):
    # Made-up prose that speaks of licences but names none.
    prose = [(i, f"The {text(2)} are licensed under the rules of {text(1)}.") for i in range(400)]
    docs = spark.createDataFrame(prose + [(1000 + i, text(30)) for i in range(100)], "doc_id long, text string")
    marked = licences.paragraphs(docs.where("doc_id < 1000"))
    model, least = licences.train(docs, marked)
    more = spark.createDataFrame([(i, f"The {text(2)} are licensed under the rules of {text(1)}.") for i in range(400)], "doc_id long, text string")
    scored = model.transform(licences._features(licences.paragraphs(more))).select("probability").collect()
    assert sum(max(r.probability[1:]) > least for r in scored) <= 8
    assert {r.family for r in licences.find_licences(docs).collect()} == {"unknown"}


def test_every_telling_term_enters_the_model():
    pick = np.random.default_rng(5)
    toxic = np.arange(6000) % 2 == 0
    texts = [np.unique(np.append(pick.integers(10, 810, 12), 1)) if side else np.array([1]) for side in toxic]
    model = toxicity.fit(texts, toxic, 0.5, steps=60)
    assert len(model.terms) == 800
    assert all(model.score([row]) > model.score([]) for row in model.terms.values())


def test_near_copies_keep_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y")], "doc_id long, text string, _row string")
    assert [tuple(r) for r in jaccard.one_of_each(docs).collect()] == [(1, "a b c d e f", "x")]


def test_near_copies_are_removed_row_by_row(spark):
    x, y, z = text(60), text(60), text(60)
    docs = spark.createDataFrame([(3, x), (5, x), (5, y), (None, z), (None, z), (None, y)], "doc_id long, text string")
    kept = [tuple(r) for r in jaccard.one_of_each(docs).collect()]
    assert len(kept) == 3 and set(kept) == {(3, x), (5, y), (None, z)}


def test_licence_classifier_learns_from_every_paragraph(spark):
    # Made-up texts; each has a word of its own.
    docs = spark.createDataFrame([(i, f"Rare{i} words.\nSome licence of number{i}.") for i in range(5000)], "doc_id long, text string")
    every = licences.paragraphs(docs).persist()
    marked = every.where("line = 1")
    counts = {r.bucket: r.n for r in licences.ngram_counts(docs, marked).collect()}
    wanted = collections.Counter(i for r in licences._features(every.where("line = 0")).collect() for i in r._features.indices.tolist())
    assert counts == wanted and sum(counts.values()) > 15_000
    model, _ = licences.train(docs, marked)
    assert model.summary.predictions.count() > len(wanted) + 3500
