"""Allow and block rules for URLs, judged by a sorted sweep.

A rule names a host and a path prefix; it fits that host and all its subdomains. The
labels of a host are reversed (``blog.example.org`` becomes ``org.example.blog.``) and
cut to as many labels as the rule has, then the path follows. On these keys every rule
is an interval: all keys that start with the rule's key. Intervals of prefixes nest, so
one pass over rules and pages in key order needs only the stack of rules that enclose
the last rule passed; the deepest of them that still encloses the page is the answer.

Pages are dealt over buckets by a hash of the row, and each bucket gets the rules, so
a host with a third of all pages is swept by many tasks. The rules are copied once per
bucket through the shuffle; they are not broadcast. One sweep is made for each number
of host labels that the rules use, on the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import table

#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, ASCII letters lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_key(host: Column, path: Column, labels: int) -> Column:
    """Sort key of a URL for rules whose host has ``labels`` labels; NULL if the host has fewer."""
    parts = F.reverse(F.split(host, r"\."))
    return F.when(F.size(parts) >= labels,
                  F.concat(F.array_join(F.slice(parts, 1, labels), "."), F.lit("."), path))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules])
    return spark.range(1).select(F.inline(rows))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the stack of rules that enclose it, itself last.

    A rule is found from another by one of the other's prefixes, an equality join.
    Of rules with equal host and path, block wins.
    """
    keyed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("labels", F.size(F.split("host", r"\.")))
        .withColumn("key", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."), F.col("path")))
    )
    prefixes = keyed.select(
        "labels", F.col("key").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("key"),
    )
    one = F.struct(
        F.length("key").alias("depth"), "key", F.concat("host", "path").alias("rule"), F.col("verdict").alias("verdict"),
        F.length("host").alias("host_chars"),
    )
    return prefixes.join(keyed, ["labels", "key"]).groupBy("labels", F.col("inner").alias("key")).agg(
        F.sort_array(F.collect_list(one)).alias("stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               buckets: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    The longest fitting rule decides (host and path characters together; of equally
    long ones the longer host). A page without a fitting rule has a NULL rule and the
    ``default`` verdict. NULL URLs and those without ``://`` have an empty host and
    path. Each row is judged by itself, repeated rows and NULL keys included; columns
    of ``pages`` with one of the new names are replaced.
    """
    spark = pages.sparkSession
    stacks = _rule_stacks(rules)
    levels = sorted(r["labels"] for r in stacks.select("labels").distinct().collect())
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    page = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in kept]), F.lit(n)).cast("int").alias("bucket"),
    ).withColumns({f"key{k}": canonical_key(F.col("host"), F.col("path"), k) for k in levels})
    rule_rows = stacks.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("bucket"), "stack",
        *[F.when(F.col("labels") == k, F.col("key")).alias(f"key{k}") for k in levels],
    )
    swept = page.unionByName(rule_rows, allowMissingColumns=True)
    for k in levels:
        # Rules sort before pages of the same key, so a page on a rule's first key is inside it.
        order = Window.partitionBy("bucket").orderBy(f"key{k}", F.col("page").isNotNull()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        stack = F.last(F.when(F.col(f"key{k}").isNotNull() & F.col("page").isNull(), F.col("stack")), ignorenulls=True)
        swept = swept.withColumn(f"active{k}", stack.over(order))

    def deepest(k: int) -> Column:
        inside = F.filter(f"active{k}", lambda rule: F.col(f"key{k}").startswith(rule["key"]))
        return F.get(inside, F.size(inside) - 1)

    fits = [deepest(k) for k in levels]
    hit = F.array_max(F.transform(F.array_compact(F.array(*fits)), lambda r: F.struct(
        F.length(r["rule"]).alias("chars"), r["host_chars"].alias("host_chars"), r["rule"].alias("rule"),
        r["verdict"].alias("verdict")))) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")
    return swept.where(F.col("page").isNotNull()).select("page.*", "host", "path", hit.alias("_hit")).select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", F.col("_hit.rule").alias("rule"),
        F.coalesce("_hit.verdict", F.lit(default)).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).drop("url")
