"""Documents whose word n-grams overlap: a Jaccard join by MinHash banding.

1. Every text becomes its set of hashed five-word n-grams and a MinHash signature, cut
   into bands. Texts with equal sets form one class, which takes part once.
2. Classes that share a band hash are candidates. The number of bands and the rows of
   each follow from the recall wanted at the threshold. Members of a bucket are linked
   to its smallest member only, so a bucket of n gives n - 1 rows.
3. The full n-gram sets of each connected candidate group are compared: large groups are
   dealt into chunks, and each pair of chunks is one task, which counts shared n-grams
   by matrix products. Only the links of each class and a spanning tree leave the task,
   so thousands of near copies of one text never become millions of rows.
4. Linked classes are joined to groups over any chain of links.

The result has a row for every document: its group and its number of links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .shared import free_name, materialize, slices, table

NGRAM = 5
#: Similarity 4/5, as whole numbers so that the comparison is exact.
SHARED, OF = 4, 5
RECALL = 0.999
MAX_HASHES = 256

#: A task compares two chunks of at most about this many classes and n-grams each.
CHUNK_CLASSES, CHUNK_NGRAMS = 512, 500_000
COLUMNS = 8192

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 2**64))


def bands_and_rows(similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The longest bands, and how many, that find a pair of this similarity with this probability."""
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


BANDS, ROWS = bands_and_rows(SHARED / OF)
_random = np.random.default_rng(12)
MULTIPLY = _random.integers(0, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
ADD = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in (BASE, BACK))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word: a polynomial of its bytes, from one running sum over the text."""
    gap = SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    starts, ends = edges[::2], edges[1::2]
    up, back = _powers(max(16, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])))
    return starts, _mix((sums[ends] - sums[starts]) * back[starts])


def ngram_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted hashed n-grams of each text. A text of fewer words is one n-gram, one without words has none."""
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    starts, words = _word_hashes(data)
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    ends = np.searchsorted(starts, text_ends)
    grams = np.zeros(max(len(words) - NGRAM + 1, 0), np.uint64)
    for i in range(NGRAM):
        grams = grams * BASE + words[i:i + len(grams)]
    grams = _mix(grams)
    sets = []
    for first, end in zip(np.concatenate(([0], ends[:-1])), ends):
        if end - first >= NGRAM:
            sets.append(np.unique(grams[first:end - NGRAM + 1]))
        else:
            short = np.uint64(0)
            for word in words[first:end]:
                short = np.uint64((int(short) * int(BASE) + int(word)) % 2**64)
            sets.append(_mix(np.array([short] if end > first else [], np.uint64)))
    return sets


def band_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash for each band of the MinHash signature of a set."""
    low = np.full(len(MULTIPLY), 2**32 - 1, np.uint32)
    values = grams.astype(np.uint32)
    for start in range(0, len(values), 20_000):
        part = values[start:start + 20_000]
        low = np.minimum(low, (np.multiply.outer(MULTIPLY, part) + ADD[:, None]).min(axis=1))
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        bands = _mix(bands * BASE + row)
    return bands.view(np.int64)


def _class_key(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, key, n_grams, bands) of every row with an id; ``key`` is equal for equal n-gram sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                sets = ngram_sets(texts)
                bands = [band_hashes(grams) if len(grams) else [] for grams in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(map(_class_key, sets), pa.binary()),
                    pa.array([len(grams) for grams in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "key", "n_grams", "bands"])

    rows = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    kind = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(run, f"doc_id {kind}, key binary, n_grams long, bands array<long>"), "sketches")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(vertex, component) of the classes that share a band hash with another, over any chain."""
    banded = classes.select("key", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = banded.join(buckets, "band").where(F.col("key") != F.col("first")).select(
        F.col("key").alias("src"), F.col("first").alias("dst")).distinct()
    return connected_components(links.select(F.col("src").alias("vertex")).limit(0), links)


def _with_ngrams(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``members`` (doc_id, key, ...) with the n-gram set of the document's text as ``grams``."""
    columns = members.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.names.index("_text")
            for start, texts in slices(batch.column(at)):
                sets = ngram_sets(texts)
                part = batch.slice(start, len(texts)).select(columns)
                grams = pa.array([grams.view(np.int64) for grams in sets], pa.list_(pa.int64()))
                # A repeated id may bring the text of another class.
                own = pa.array([key == _class_key(grams) for key, grams in zip(part.column("key").to_pylist(), sets)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*part.columns, grams], names=[*columns, "grams"]).filter(own)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields)
    texts = docs.select("doc_id", F.col("text").alias("_text"))
    # Sorted and merged at every size: the candidates grow with the corpus and are not broadcast.
    return members.hint("merge").join(texts, "doc_id").mapInArrow(run, f"{fields}, grams array<long>")


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Which sets of ``a`` and ``b`` reach the similarity, as a matrix of truth values."""
    values, at = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    sizes_a, sizes_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    row = np.repeat(np.arange(len(a) + len(b)), np.concatenate((sizes_a, sizes_b)))
    in_a = np.bincount(at[row < len(a)], minlength=len(values)) > 0
    in_b = np.bincount(at[row >= len(a)], minlength=len(values)) > 0
    column = np.cumsum(in_a & in_b) - 1
    use = (in_a & in_b)[at]
    row, at = row[use], column[at[use]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    both = np.zeros((len(a), len(b)), np.float32)
    for start in range(0, int(column[-1]) + 1, COLUMNS):
        first, end = np.searchsorted(at, (start, start + COLUMNS))
        held = np.zeros((len(a) + len(b), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[row[first:end], at[first:end] - start] = 1
        both += held[:len(a)] @ held[len(a):].T
    shared = both.astype(np.int64)
    return OF * shared >= SHARED * (sizes_a[:, None] + sizes_b[None, :] - shared)


def _verify(group: pa.Table) -> pa.Table:
    """Links of the classes in one pair of chunks: (src, dst, links), dst being the smallest class reached."""
    rows = {key: i for i, key in enumerate(group["key"].to_pylist())}
    group = group.take(pa.array(rows.values()))
    keys, chunk = list(rows), np.array(group["chunk"].to_pylist())
    copies = np.array(group["copies"].to_pylist())
    sets = [np.array(grams.values) for grams in group["grams"]]
    sides = [np.flatnonzero(chunk == c) for c in np.unique(chunk)]
    same = group["i"][0].as_py() == group["j"][0].as_py()
    linked = np.zeros((len(keys), len(keys)), bool)
    if same or len(sides) == 2:
        a, b = sides[0], sides[-1]
        found = similar_pairs([sets[i] for i in a], [sets[i] for i in b])
        linked[np.ix_(a, b)] = found
        linked[np.ix_(b, a)] = found.T
        np.fill_diagonal(linked, False)
    order = np.argsort(np.array(keys, object))
    label = np.empty(len(keys), np.int64)
    label[order] = np.arange(len(keys))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(keys)).min(axis=1))
        if (least == label).all():
            break
        label = least
    has = np.flatnonzero(linked.any(axis=1))
    return pa.table({
        "src": pa.array([keys[i] for i in has], pa.binary()),
        "dst": pa.array([keys[order[label[i]]] for i in has], pa.binary()),
        "links": pa.array((linked @ copies)[has], pa.int64()),
    })


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) of every row of ``docs``.

    ``class_id`` is the smallest doc_id among the documents reached over links, the
    document's own if it has none. ``n_links`` counts the other rows whose n-gram sets
    have a similarity of 0.8 or more, copies included. A NULL or text without words has
    no links. A row without a doc_id cannot be linked: its class is NULL. Texts of fewer
    than five words match only if all their words are equal.
    """
    sketches = _sketches(docs)
    classes = materialize(sketches.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
        F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands")), "classes")
    groups = _candidate_groups(classes)
    members = classes.select("key", "doc_id", "copies", "n_grams").join(groups.withColumnRenamed("vertex", "key"), "key")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / CHUNK_CLASSES), F.ceil(F.sum("n_grams") / CHUNK_NGRAMS)).cast("int").alias("chunks"))
    members = materialize(members.join(sizes, "component").select(
        "key", "doc_id", "copies", "component", "chunks",
        F.pmod(F.xxhash64("key"), F.col("chunks")).cast("int").alias("chunk")), "candidates")

    paired = _with_ngrams(members, docs).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "component", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"),
        "chunk", "key", "copies", "grams")
    links = materialize(paired.groupBy("component", "i", "j").applyInArrow(_verify, "src binary, dst binary, links long"), "links")

    reached = connected_components(links.select(F.col("src").alias("vertex")), links)
    counted = links.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    grouped = classes.select("key", "doc_id", "copies").join(reached.withColumnRenamed("vertex", "key"), "key")
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    linked = grouped.join(first, "component").join(counted, "key").select("key", "class_id", "links")
    named = materialize(classes.select("key", "doc_id", "copies").join(linked, "key", "left").select(
        "key", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")).where(
        # Alone in its class and without links: the document itself says so.
        F.col("n_links") > 0), "near-duplicates")
    with_id = sketches.select("doc_id", "key").join(named, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    without = docs.where(F.col("doc_id").isNull()).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return with_id.unionByName(without)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Each row is judged by its own text, so different texts under one doc_id all stay. A
    row without a doc_id stays only if no near copy has one.
    """
    number = free_name(docs, "_row")
    rows = materialize(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(number).alias("row"))
    found = near_duplicates(rows.select(own.alias("doc_id"), "text")).where(F.col("n_links") > 0)
    others = found.where(F.col("doc_id.row") != F.col("class_id.row")).select(F.col("doc_id.row").alias(number))
    return rows.join(others.hint("merge"), number, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
