"""Secrets in texts, told apart from widely copied examples by who else has them.

Patterns find candidates. A credential in use sits in the files of its owner; one from a
tutorial turns up everywhere. So every candidate's value is hashed, and over the whole
corpus the distinct repositories and owners of each hash are counted. Values with few
owners look live, the rest are examples. Plain words ("the secret: practice") and the
digests of commits and files are rare too, so neither of them counts as live: an assigned
value needs a digit, and a hex number must not be introduced as a digest.

Assignments, access keys and long hex numbers are always reported. Tokens with a
provider's prefix and private key blocks are reported only where they look live.
Positions count code points; an end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import free_name, materialize, slices, table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
PREFIXED = re.compile(r"(?:gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abprs]-|AIza)[A-Za-z0-9_-]{20,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----BEGIN ))+?-----END [A-Z ]*PRIVATE KEY-----")

#: What every candidate contains; texts without it need no closer look.
TRACES = r"(?i)passw|secret|token|api_?key|AKIA|[0-9a-f]{24}|gh[oprsu]_|github_pat_|glpat-|sk_live_|xox[abprs]-|AIza|PRIVATE KEY"

#: What stands right before a hex number that names content, such as a commit or a file.
DIGEST_OF = re.compile(
    r"(?:\b|_)(?:commit|revision|rev|merge|tree|blob|sha-?\d*|md5|hash|digest|checksum|etag|integrity)s?[^\w\n]{0,4}$", re.IGNORECASE | re.ASCII)
DIGEST_OF_CHARS = 24

#: In the order in which spans with one start are listed; the first three are always reported.
KINDS = ("assign", "access", "hex", "prefixed", "key_block")
BASE_KINDS = 3
MIN_ASSIGNED = 6

#: A value found with this many owners or repositories is a copied example.
WIDELY_COPIED = 4

MASK = "[SECRET]"
SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string,credible:boolean>>"


def find_spans(text: str) -> list[dict]:
    """Every candidate as start, kind number, end, a digest of its value, and whether that can be a credential."""
    found = [(m.start(), 0, m.end(), m[2], any(map(str.isdigit, m[2]))) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    for kind, pattern in enumerate((ACCESS, HEX, PREFIXED, KEY_BLOCK), start=1):
        found += [(m.start(), kind, m.end(), m[0], kind != 2 or not DIGEST_OF.search(text[max(0, m.start() - DIGEST_OF_CHARS):m.start()]))
                  for m in pattern.finditer(text)]
    return [{"start": start, "kind": kind, "end": end, "value": hashlib.sha256(value.encode()).hexdigest(), "credible": credible}
            for start, kind, end, value, credible in sorted(found)]


def candidates(docs: DataFrame, columns: dict[str, Column], text: str = "text") -> DataFrame:
    """``columns`` of every row of ``docs`` and its candidates as ``found``; written once to shared storage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string()), ("credible", pa.bool_())]))
        for batch in batches:
            last = batch.num_columns - 1
            found = [find_spans(value or "") for _, texts in slices(batch.column(last)) for value in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:last], pa.array(found, kind)], names=[*batch.schema.names[:last], "found"])

    rows = docs.select(*[c.alias(name) for name, c in columns.items()], F.col(text).alias("_text"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return materialize(rows.mapInArrow(run, f"{fields}, found {SPANS}"), "secret-candidates")


def copied_values(found: DataFrame, widely: int = WIDELY_COPIED) -> DataFrame:
    """Digests of the values with at least ``widely`` distinct owners or repositories.

    ``found`` has owner, repository and found; rows without an owner count as one owner.
    """
    held = found.select(F.explode("found.value").alias("value"), "owner", "repository").distinct()
    return held.groupBy("value").agg(
        F.count_distinct(F.coalesce(F.col("owner").cast("string"), F.lit(""))).alias("owners"),
        F.count_distinct(F.coalesce(F.col("repository").cast("string"), F.lit(""))).alias("repositories"),
    ).where((F.col("owners") >= widely) | (F.col("repositories") >= widely)).select("value")


def judged_spans(found: DataFrame, key: str) -> DataFrame:
    """(key, spans) of the rows that have candidates, each span with ``live`` added, in order."""
    copied = copied_values(found).withColumn("copied", F.lit(True))
    return (
        found.select(key, F.explode("found").alias("s")).select(key, "s.*").join(copied, "value", "left")
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", (F.col("copied").isNull() & F.col("credible")).alias("live")))).alias("spans"))
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """Counts and spans of the secrets of every row; NULL and empty texts have none.

    ``spans`` lists what is reported, ``live_spans`` the part of it that looks live.
    Repeated rows are judged each by itself but belong to one owner.
    """
    found = candidates(docs, {
        "row": F.monotonically_increasing_id(), "doc_id": F.col("doc_id"), "owner": F.col(owner), "repository": F.col(repository)})
    rows = found.select("row", "doc_id").join(judged_spans(found, "row"), "row", "left")
    spans = F.coalesce("spans", F.array())
    base = F.filter(spans, lambda s: s["kind"] < BASE_KINDS)

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.filter(spans, lambda s: (s["kind"] < BASE_KINDS) | s["live"])).alias("spans"),
        _listed(F.filter(spans, lambda s: s["live"])).alias("live_spans"),
    )


def mask_live(docs: DataFrame, text: str = "text", owner: str = "source", repository: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced by a mask; other texts and columns are unchanged.

    Equal texts have equal spans, so spans are attached by a digest of the text: rows
    need no key, and repeated rows are masked alike. Texts without a trace of a secret
    are passed through and take no part in the join.
    """
    key, places = free_name(docs, "_digest"), free_name(docs, "_spans")
    digest = F.sha2(F.col(text), 256)
    traces = F.coalesce(F.col(text).rlike(TRACES), F.lit(False))
    suspects = docs.where(traces)
    found = candidates(suspects, {
        "digest": digest, "owner": F.col(owner), "repository": F.col(repository)}, text)
    found = found.where(F.size("found") > 0)
    one = found.groupBy("digest").agg(F.first("found").alias("found"))
    copied = copied_values(found).withColumn("copied", F.lit(True))
    live = (
        one.select(F.col("digest").alias(key), F.explode("found").alias("s")).select(key, "s.*").where("credible")
        .join(copied, "value", "left_anti").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(places))
    )
    live = materialize(live, "live-secrets")

    def merge(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (s["start"] < F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    merged = F.aggregate(places, F.array().cast("array<struct<start:bigint,end:bigint>>"), merge)
    masked = F.aggregate(F.reverse(merged), F.col(text), lambda t, s: F.concat(
        F.substring(t, F.lit(1), s["start"].cast("int")), F.lit(MASK), F.substring(t, s["end"].cast("int") + 1, F.length(t))))
    masked_docs = suspects.withColumn(key, digest).join(live, key, "left").withColumn(
        text, F.when(F.col(places).isNotNull(), masked).otherwise(F.col(text))).select(*docs.columns)
    return docs.where(~traces).unionByName(masked_docs)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with the sources as owners and repositories."""
    return secret_report(table(spark, tables_dir, "documents"))
