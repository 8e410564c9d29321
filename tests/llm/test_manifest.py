"""The Merkle manifest against plain trees."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
from tessera.llm import manifest

PICK = random.Random(9)


def sha(data):
    return hashlib.sha256(data.encode()).hexdigest()


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def others(levels, index):
    path = []
    for level in levels[:-1]:
        first = index // 8 * 8
        path.append(("".join(level[first:index]), "".join(level[index + 1:first + 8])))
        index //= 8
    return path


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 513, 700, 4096])
def test_positions_in_the_log(leaves):
    digests = [sha(str(i)) for i in range(leaves)]
    levels = levels_of(digests)
    log = manifest.completion_log(digests, manifest.height(leaves))
    assert len(log) == sum(map(len, levels)) and log[-1] == levels[-1][0]
    for level, nodes in enumerate(levels):
        assert [log[manifest.position(level, i, leaves, len(levels) - 1)] for i in range(len(nodes))] == nodes


def plain_manifest(rows):
    def leaf(row, text):
        values = (row.doc_id, row.source, row.lang, row.n_chars, text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for row in rows:
        trees.setdefault(b"" if row.lang is None else b"=" + row.lang.encode(), []).append(row)
    names = sorted(trees)
    built = {}
    for name in names:
        found = sorted(((-1 if r.doc_id is None else r.doc_id), leaf(r, r.text), r) for r in trees[name])
        built[name] = levels_of([digest for _, digest, _ in found]), found
    top = levels_of([built[name][0][-1][0] for name in names])
    result = []
    for at, name in enumerate(names):
        levels, found = built[name]
        for index, (_, digest, row) in enumerate(found):
            path = others(levels, index) + others(top, at)
            changed = row.doc_id is not None and row.text is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0
            folded = leaf(row, re.sub("[A-Z]", lambda c: c[0].lower(), row.text)) if changed else digest
            for before, after in path:
                folded = sha(before + folded + after)
            proof = sha("".join(before + after for before, after in path))
            result.append((row.doc_id, digest, levels[-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return Counter(result)


@pytest.mark.parametrize("fanout_levels", [1, 4])
def test_manifest_equals_plain_trees(spark, odd_docs, no_docs, monkeypatch, fanout_levels):
    monkeypatch.setattr(manifest, "LEVELS", fanout_levels)  # 1: several tiers of builders
    monkeypatch.setattr(manifest, "BLOCK", 8**fanout_levels)
    langs = ["en"] * 12 + ["é", "", None, "de"]
    more = [(100 + i, PICK.choice(["Upper Case", "lower", None, "", "ÄÖ Ü"]), "s", PICK.choice(langs), i) for i in range(700)]
    more.append((5000, "only one", None, "alone", None))
    docs = spark.createDataFrame(more, "doc_id long, text string, source string, lang string, n_chars long").unionByName(
        odd_docs.selectExpr("doc_id", "text", "source", "key AS lang", "n_chars"))
    got = Counter(tuple(row) for row in manifest.audit(docs.withColumn("tree", docs.text).withColumn("path", docs.text)).collect())
    assert got == plain_manifest(docs.collect())
    one = docs.where("doc_id = 5000")
    assert Counter(tuple(row) for row in manifest.audit(one).collect()) == plain_manifest(one.collect())
    assert manifest.audit(no_docs.withColumn("lang", no_docs.source)).count() == 0
