"""Document quality rules, run as a short-circuit cascade.

A rule rejects a document by counts taken from its text. Which rule runs first does
not change what is kept, only what it costs, so the order is measured: on a sample
each rule is timed and its share of rejected documents counted, and the rules run by
rejections per second. A document rejected by one rule is not looked at by the next.

Words are maximal runs of characters other than space and the control characters
tab to carriage return. A NULL text has no words.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import let, table

SPACE = r"[ \t-\r]"
NO_SPACE = r"[^ \t-\r]"
SYMBOLS = "#*$%&|<>"

#: The sample on which the cascade is ordered holds about this many documents.
SAMPLE_DOCS = 2000

Counts = Callable[[str], Column]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def repeated_words(w: Column) -> Column:
    """Words that lie in a window of three words found more than once in the array ``w``.

    If the hashes of the windows are all different, so are the windows. Otherwise the
    windows themselves are sorted, so equal ones are neighbours; the start positions of
    those that have an equal neighbour are then laid over the text, each covering three words.
    """
    # The last two starts have no full window: a NULL word, which equals nothing.
    def same(a: Column, b: Column) -> Column:
        return F.coalesce((a["c"] == b["c"]) & (a["b"] == b["b"]) & (a["a"] == b["a"]), F.lit(False))

    hashes = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    windows = F.transform(w, lambda x, i: F.struct(
        x.alias("a"), F.get(w, i + 1).alias("b"), F.get(w, i + 2).alias("c"), i.alias("at")))

    def covered(s: Column) -> Column:
        repeats = F.filter(s, lambda g, i: same(g, F.get(s, i - 1)) | same(g, F.get(s, i + 1)))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda g: g["at"])),
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
            lambda acc: acc["n"],
        )

    different = let(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h))
    return F.when(different, 0).otherwise(let(F.sort_array(windows), covered))


def written_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(NO_SPACE))


#: Counts that rules may use, each from the text alone.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(words(text)),
    "word_chars": lambda text: F.length(F.array_join(words(text), "")),
    "n_symbols": lambda text: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{SYMBOLS}]+", "")),
    "n_capitals": lambda text: F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{Lu}]+", "")),
    "n_lines": lambda text: F.size(written_lines(text)),
    "n_dup_lines": lambda text: let(written_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))),
    "n_repeat_words": lambda text: let(words(text), repeated_words),
}


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a function that gives the Column of a named count."""

    name: str
    rejects: Callable[[Counts], Column]


BASE_RULES = (
    Rule("few_words", lambda n: n("n_words") < 50),
    Rule("repeated_words", lambda n: 100 * n("n_repeat_words") > 50 * n("n_words")),
)
MORE_RULES = (
    Rule("symbols", lambda n: 10 * n("n_symbols") > 3 * n("n_words")),
    Rule("capitals", lambda n: 10 * n("n_capitals") > 4 * n("word_chars")),
    Rule("repeated_lines", lambda n: (10 * n("n_dup_lines") > 7 * n("n_lines")) & (n("n_lines") > 4)),
    Rule("word_length", lambda n: (n("word_chars") < 2 * n("n_words")) | (n("word_chars") > 25 * n("n_words"))),
)
RULES = BASE_RULES + MORE_RULES


def from_text(text: Column) -> Counts:
    return lambda name: COUNTS[name](text)


def cascade_order(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                  sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by rejections per second, measured on a sample of about ``sample_docs`` documents.

    An empty table keeps the rules in the given order. Only the order depends on the
    measurement, never the verdict.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = docs.select(F.col(text).alias("_text")).sample(min(1.0, sample_docs / total), seed=7).persist()
    sample.count()
    count = from_text(F.col("_text"))

    def gain(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects(count)).count()
        return rejected / max(time.perf_counter() - began, 1e-3)

    gains = {rule.name: gain(rule) for rule in rules}
    sample.unpersist()
    return sorted(rules, key=lambda rule: -gains[rule.name])


def rejected(rules: Sequence[Rule], count: Counts) -> Column:
    """True if any rule rejects; later rules are evaluated only where the earlier ones pass."""
    return reduce(lambda rest, rule: F.when(rule.rejects(count), True).otherwise(rest), reversed(list(rules)), F.lit(False))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Rows of ``docs`` that no rule rejects, all columns unchanged."""
    return docs.where(~rejected(cascade_order(docs, text, rules), from_text(F.col(text))))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its counts, whether a base rule fails, and the cascade's verdict.

    Rows are never merged: repeated rows and NULL keys give a row each. A NULL or empty
    text has zero counts and fails for having too few words.
    """
    t = F.col(text)
    counted = docs.select(
        F.col(key).alias("doc_id"),
        let(words(t), lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        )).alias("w"),
        let(written_lines(t), lambda x: F.struct(
            F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        )).alias("l"),
        COUNTS["n_symbols"](t).alias("n_symbols"),
        t.alias("text"),
    )
    flat = counted.select("doc_id", "w.*", "l.*", "n_symbols", "text")
    more = cascade_order(docs, text, MORE_RULES)

    def count(name: str) -> Column:
        """A count of the report, or one taken from the text only where the rules before it pass."""
        return F.col(name) if name in flat.columns else COUNTS[name](F.col("text"))

    base_failed = rejected(BASE_RULES, F.col)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flat.select(
        "doc_id",
        *[F.col(c).cast("long").alias(c) for c in counts],
        base_failed.alias("base_failed"),
        (~base_failed & ~rejected(more, count)).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(table(spark, tables_dir, "documents"))
