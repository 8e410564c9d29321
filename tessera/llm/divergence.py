"""How the sources of a corpus differ in their words.

For every source of a language: how far its word probabilities lie from those of each
other source, and which words it uses more than the language as a whole. A source that
drifts from all others, or whose telling words are boilerplate, needs a look before it
is trained on.

Each source has a sorted array of (term id, count). Two sources are compared by a merge
of their arrays: the shorter one's ids are looked up in the longer one, each search
going on from the last hit. Common terms, terms of one side only and terms that both
lack are priced apart, the last by their number alone, so the work follows the terms
that occur. Arrays are cut into ranges of term ids and sources into blocks; a task gets
one range of two blocks, so none grows with the vocabulary or the number of sources, and
with few sources no array is copied.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from .shared import materialize, slices, table

MIN_DOCS = 10
TOP_TERMS = 10
#: Probabilities are whole numbers of this fraction; 1000 ** 3.
SCALE_STEPS = 3

#: Terms are runs of letters and of all signs beyond ASCII; only A-Z are lower-cased.
FOLD = bytes(
    code + 32 if 0x41 <= code <= 0x5A else code if code >= 0x80 or 0x61 <= code <= 0x7A else 0x20 for code in range(256))

SLICE_BYTES = 4 * 1024 * 1024
#: A task passes its counts on when it holds so many, to bound its memory.
HELD_COUNTS = 400_000

RANGE_TERMS = 65_536
BLOCK_SOURCES = 32


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of ``docs`` (lang, source, text): occurrences and documents with the term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in counts.items():
                n = len(occurrences)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                    pa.array(occurrences.keys(), pa.binary()).cast(pa.string()), pa.array(occurrences.values(), pa.int64()),
                    pa.array(map(documents.__getitem__, occurrences), pa.int64())], names=["lang", "source", "term", "n", "docs"])
            counts.clear()

        for batch in batches:
            for start, texts in slices(batch.column("text"), max_bytes=SLICE_BYTES):
                groups: dict[tuple[str, str], list[list[bytes]]] = {}
                keys = zip(*(batch.column(c).slice(start, len(texts)).to_pylist() for c in ("lang", "source")))
                for key, text in zip(keys, texts):
                    groups.setdefault(key, []).append(text.translate(FOLD).split())
                for key, terms in groups.items():
                    occurrences, documents = counts.setdefault(key, (Counter(), Counter()))
                    occurrences.update(chain.from_iterable(terms))
                    documents.update(chain.from_iterable(map(set, terms)))
                if sum(len(occurrences) for occurrences, _ in counts.values()) > HELD_COUNTS:
                    yield from rows()
        yield from rows()

    partial = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    # Dealt by term, so that the counts of a term over all sources meet without another shuffle.
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def whole_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def price(count, total, div: Callable = operator.floordiv):
    """1 + floor(10^9 * count / total) for columns or arrays of 64-bit numbers, without overflow."""
    quotient = div(count, total)
    rest = count - quotient * total
    for _ in range(SCALE_STEPS):
        digit = div(rest * 1000, total)
        rest = rest * 1000 - digit * total
        quotient = quotient * 1000 + digit
    return quotient + 1


def gap(p, q, div: Callable = operator.floordiv):
    return div((p - q) * (p - q), p + q)


def merge_gap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int], terms: int) -> int:
    """Sum of the gaps of two sources over a range of so many terms, from their sorted ids and counts."""
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    (short, short_counts), (long, long_counts) = a, b
    at = np.searchsorted(long, short)
    common = at < len(long)
    common[common] = long[at[common]] == short[common]
    only = np.ones(len(long), bool)
    only[at[common]] = False
    p, q = price(short_counts + 2, totals[0]), price(long_counts + 2, totals[1])
    p0, q0 = price(2, totals[0]), price(2, totals[1])
    absent = terms - len(short) - int(only.sum())
    return int(gap(p[common], q[at[common]]).sum() + gap(p[~common], q0).sum() + gap(p0, q[only]).sum()) + absent * gap(p0, q0)


def pair_gaps(arrays: DataFrame) -> DataFrame:
    """(lang, a, b, value) for each unordered pair of sources of a language, by their numbers, a < b.

    ``arrays`` has, for every source and range of term ids: lang, part (the range), terms
    (in the range), number (of the source), sources (of the language), total, ids and counts.
    """
    def run(key: tuple, group: pa.Table) -> pa.Table:
        lang, first, second = (value.as_py() for value in (key[0], key[2], key[3]))
        rows = group.sort_by("number").to_batches()
        sources = []
        for batch in rows:
            totals, numbers, terms = (batch.column(c).to_pylist() for c in ("total", "number", "terms"))
            for i, number in enumerate(numbers):
                ids, counts = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("ids", "counts"))
                sources.append((number, totals[i], terms[i], (ids, counts)))
        pairs = [
            (a[0], b[0], merge_gap(a[3], b[3], (a[1], b[1]), a[2]))
            for i, a in enumerate(sources) for b in sources[i + 1:]
            if a[0] // BLOCK_SOURCES == first and b[0] // BLOCK_SOURCES == second]
        a, b, values = zip(*pairs) if pairs else ((), (), ())
        return pa.table({"lang": pa.array([lang] * len(pairs), pa.string()), "a": pa.array(a, pa.int32()),
                         "b": pa.array(b, pa.int32()), "value": pa.array(values, pa.int64())})

    own = F.col("number").cast("int") / F.lit(BLOCK_SOURCES)
    blocks = F.expr(f"sequence(0, (sources - 1) div {BLOCK_SOURCES})")
    tasks = arrays.withColumn("own", F.floor(own)).withColumn("other", F.explode(blocks))
    tasks = tasks.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
    return (
        tasks.select("lang", "part", "first", "second", "number", "terms", "total", "ids", "counts")
        .groupBy("lang", "part", "first", "second").applyInArrow(run, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    )


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distance of every source to each other one of its language (``pair``), and its telling terms (``term``).

    Compared are the terms in at least ``min_docs`` documents of the language. NULL texts,
    languages and sources count as empty; a source without any term is compared as well.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    by_term = Window.partitionBy("lang", "term")
    counts = count_terms(docs).withColumn("lang_docs", F.sum("docs").over(by_term)).withColumn("lang_n", F.sum("n").over(by_term))
    # The ids follow the order in the stored files: unique, and the same for every use.
    counts = materialize(
        counts.where(F.col("lang_docs") >= min_docs).groupBy("lang", "term", "lang_n")
        .agg(F.collect_list(F.struct("source", "n")).alias("sources")).withColumn("id", F.monotonically_increasing_id()), "kept-terms")
    kept = counts.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    used = counts.select("lang", "term", "lang_n", "id", F.inline("sources"))
    of_lang = Window.partitionBy("lang")
    groups = materialize(
        docs.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(kept, "lang", "left")
        .fillna(0, ["total", "v", "lang_total"])
        .withColumn("number", F.row_number().over(of_lang.orderBy("source")) - 1).withColumn("sources", F.count("*").over(of_lang)), "sources")

    # Ranges of term ids: by hash, as many as the largest vocabulary needs.
    most = kept.agg(F.max("v")).first()[0] or 0
    parts = most // RANGE_TERMS + 1
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    ranges = counts.groupBy("lang", part).agg(F.count("*").alias("terms"))
    entries = F.sort_array(F.collect_list(F.struct("id", "n")))
    arrays = (
        used.groupBy("lang", "source", part).agg(entries.alias("entries"))
        .select("lang", "source", "part", F.col("entries.id").alias("ids"), F.col("entries.n").alias("counts")))
    every = (
        groups.where("sources > 1").select("lang", "source", "number", "sources", (F.col("total") + 2 * F.col("v")).alias("total"),
                                           F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")).alias("part"))
        .join(ranges, ["lang", "part"], "left").join(arrays, ["lang", "source", "part"], "left")
        .withColumn("terms", F.coalesce("terms", F.lit(0).cast("long")))
        .withColumn("total", F.greatest("total", F.lit(1)))
    )
    nothing = F.array().cast("array<long>")
    gaps = pair_gaps(every.withColumn("ids", F.coalesce("ids", nothing)).withColumn("counts", F.coalesce("counts", nothing)))

    names = groups.select("lang", "number", "source")
    both = gaps.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("number"), F.col("b").alias("other"), "value"),
        F.struct(F.col("b").alias("number"), F.col("a").alias("other"), "value"))))
    pairs = both.join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    order = [F.col("value").desc(), F.col("item")]
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    def probability(count: str, total: str) -> Column:
        return price(F.col(count) + 2, F.col(total) + 2 * F.col("v"), whole_div)

    terms = (
        used.join(groups.select("lang", "source", "total", "lang_total", "v"), ["lang", "source"])
        .withColumn("p", probability("n", "total")).withColumn("q", probability("lang_n", "lang_total")).where("p > q")
        .select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q"), whole_div).alias("value"))
    )
    terms = top_k_per_group(terms, ["lang", "source"], order, top, "rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of the documents, per language."""
    return source_divergence(table(spark, tables_dir, "documents"))
