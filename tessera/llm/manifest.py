"""Merkle manifest of a dataset: one digest for all rows, and short proofs for single rows.

Every document is a leaf; the leaves of one language form a tree in which each node is
the digest of up to eight below it, and the trees' roots form one more tree.

Nodes are kept in append logs: a builder takes an aligned block of 4,096 leaves and
writes each node as soon as all below it are complete, which is postorder. Where a node
stands then follows from the sizes of the subtrees before it, so the siblings on the way
from a leaf to the root are read from the log without any stored addresses. The roots of
the blocks are the leaves of the next tier of builders, until one block is left; so no
task holds more than a block, however large a tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import materialize, table

FANOUT = 8
LEVELS = 4
BLOCK = FANOUT**LEVELS
HEX = 64  # characters of a digest in a log

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields in a form that keeps apart what other values would give: length, colon, value; ``-`` for NULL."""
    def text(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(text, fields)), 256)


def parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a block, until one node is left."""
    levels = 0
    while FANOUT**levels < leaves:
        levels += 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        if level < levels:
            open_runs[level].append(digest)
            if len(open_runs[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        add(level + 1, parent(run))

    for leaf in leaves:
        add(0, leaf)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where node ``index`` of a level stands in the log of a block with so many leaves."""
    start, end = index * FANOUT**level, min((index + 1) * FANOUT**level, leaves)
    below = sum(-(-end // FANOUT**k) for k in range(level + 1))
    above = sum(start // FANOUT**k for k in range(level + 1, levels + 1))
    return below + above - 1


def siblings(log: str, index: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """For each level from a leaf up: the digests of its run before and after the node on the way."""
    path = []
    for level in range(levels):
        first = index // FANOUT * FANOUT
        last = min(first + FANOUT, -(-leaves // FANOUT**level))
        run = [log[HEX * at:HEX * (at + 1)] for at in (position(level, i, leaves, levels) for i in range(first, last))]
        path.append({"before": "".join(run[:index - first]), "after": "".join(run[index - first + 1:])})
        index //= FANOUT
    return path


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``index``, their place in their ``tree`` by ``order`` from 0, and ``n``, the tree's size.

    The rows are sorted over all tasks, so a large tree is split. Each task's rows are
    counted once per tree, and these few counts give every task its start.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.monotonically_increasing_id()
    rows = rows.repartitionByRange(n, "tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at)
    rows = materialize(rows, "sorted-leaves").withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("tree", "task").agg(F.count("*").alias("here"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "task", F.sum("here").over(tree).alias("n"),
        (F.sum("here").over(tree.orderBy("task")) - F.col("here") - F.col("first")).alias("shift"))
    return rows.join(starts, ["tree", "task"]).withColumn("index", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def build(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, a table per tier, from ``nodes`` (tree, index, n, digest).

    Each row is a block: tree, index (of the block in its tier), n (blocks there), leaves,
    levels, log and root. The tables are on shared storage.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("index")
        tree, first, n = (group.column(c)[0].as_py() for c in ("tree", "index", "n"))
        leaves = group.column("digest").to_pylist()
        levels = LEVELS if n > BLOCK else height(n)
        log = completion_log(leaves, levels)
        return pa.table({
            "tree": [tree], "index": [first // BLOCK], "n": [-(-n // BLOCK)], "leaves": pa.array([len(leaves)], pa.int32()),
            "levels": pa.array([levels], pa.int32()), "log": ["".join(log)], "root": [log[-1]]})

    tiers: list[DataFrame] = []
    while True:
        blocks = nodes.select("tree", "index", "n", "digest").groupBy("tree", F.expr(f"index div {BLOCK}")).applyInArrow(
            run, "tree string, index long, n long, leaves int, levels int, log string, root string")
        tiers.append(materialize(blocks, "manifest-log"))
        nodes = tiers[-1].where("n > 1").withColumnRenamed("root", "digest")
        if nodes.isEmpty():
            return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root) of every tree."""
    done = [tier.where("n = 1").select("tree", "root") for tier in tiers]
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0]


def prove(nodes: DataFrame, tiers: list[DataFrame]) -> DataFrame:
    """``nodes`` (tree, index and any others) with ``path``: the siblings on each level up to the tree's root.

    ``nodes`` may be all leaves or a choice of them.
    """
    log, *higher = tiers
    if higher:
        above = prove(log.where("n > 1").select("tree", "index"), higher).withColumnRenamed("path", "above")
        log = log.join(above, ["tree", "index"], "left")
    else:
        log = log.withColumn("above", F.lit(None).cast(PATH))
    nodes = nodes.withColumn("path", F.lit(None).cast(PATH))
    schema = nodes.schema

    def run(group: pa.Table, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        if not group.num_rows:
            return
        block = blocks.select(["log", "leaves", "levels", "above"]).to_pylist()[0]
        above = block["above"] or []
        for part in group.to_batches(max_chunksize=256):
            paths = [siblings(block["log"], index % BLOCK, block["leaves"], block["levels"]) + above
                     for index in part.column("index").to_pylist()]
            at = part.schema.get_field_index("path")
            yield part.set_column(at, part.schema.field(at), pa.array(paths, part.schema.field(at).type))

    def whole(group: pa.Table, blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(run(group, blocks), group.schema)

    return nodes.groupBy("tree", F.expr(f"index div {BLOCK}")).cogroup(log.groupBy("tree", "index")).applyInArrow(whole, schema)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def tampered(doc_id: Column, text: Column) -> Column:
    """The text in lower case (A-Z only) for about every third document: a change that a proof must reveal."""
    return F.when(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 0, F.translate(text, UPPER, LOWER)).otherwise(text)


def audit(docs: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a copy with some texts altered still fits the manifest.

    Rows with equal doc_id stand in order of their digests, NULL ids first; documents
    without a language form a tree of their own. Columns other than doc_id, source, lang,
    n_chars and text are not covered.
    """
    # The tree's name is never NULL and sorts as the language does, NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    altered = [tampered(F.col("doc_id"), F.col(name)) if name == "text" else F.col(name) for name in FIELDS]
    leaves = materialize(docs.select(
        tree.alias("tree"), "doc_id", leaf_digest(*map(F.col, FIELDS)).alias("digest"), leaf_digest(*altered).alias("found")), "leaves")
    leaves = numbered(leaves, ["doc_id", "digest"])
    tiers = build(leaves)
    subroots = numbered(roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    top = build(subroots)
    total = roots(top).select("tree", "root")
    subroots = materialize(
        prove(subroots, top).join(total, "tree")
        .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("above")), "manifest-roots")
    path = F.concat("path", "above")
    digests = F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")
    return (
        prove(leaves.select("tree", "index", "doc_id", "digest", "found"), tiers).join(subroots, "tree")
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(digests, 256).alias("proof_sha256"),
                fold(F.col("found"), path).alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle manifest of the documents, with a tampering check of every row."""
    return audit(table(spark, tables_dir, "documents"))
