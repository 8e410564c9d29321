"""Benchmark passages in a corpus, found with a few edits in them.

A test item may differ from its copy by k edits (inserted, deleted or changed
characters). Cut into k + 1 pieces, at least one piece is then unchanged, so a search
for exact pieces misses nothing. All pieces are searched in one pass over the text; the
place around each hit is verified with Myers' bit-parallel edit distance, which keeps a
column of the distance matrix in the bits of one integer.

Items and texts are compared in lower case with each white-space gap as one space. The
budget grows with the item: one edit for each 12 characters after the first 12, so that
pieces are long enough to be rare. An item without a budget must stand in the text as
whole words. Items of fewer than 12 characters, such as "yes" or "42", are in many texts
that never saw the benchmark; they are no evidence of a leak and are not searched.
``too_short`` lists them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import slices, table

PIECE_CHARS = 12

#: Items are searched in blocks of at most about this many characters, one pass over the texts each.
BLOCK_CHARS = 4_000_000


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def in_one_word(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts without spaces have no such words."""
    return a.isalnum() and b.isalnum() and max(a, b) < "\u2e80"


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word reaches over either end of ``text[start:end]``."""
    return not (start > 0 and in_one_word(text[start - 1], text[start]) or end < len(text) and in_one_word(text[end - 1], text[end]))


def pieces(item: str) -> list[tuple[int, str]]:
    """(offset, piece) of the item's edit budget plus one pieces."""
    n = max(1, len(item) // PIECE_CHARS)
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


class Pattern:
    """An item prepared for Myers' algorithm."""

    def __init__(self, item: str) -> None:
        self.length = len(item)
        self.budget = len(pieces(item)) - 1
        self._places: dict[str, int] = defaultdict(int)
        for i, char in enumerate(item):
            self._places[char] |= 1 << i

    def distance(self, text: str) -> int:
        """The fewest edits that turn the item into any part of ``text``."""
        full = (1 << self.length) - 1
        top = 1 << (self.length - 1)
        up, down, score, best = full, 0, self.length, self.length
        places = self._places.get
        for char in text:
            equal = places(char, 0)
            across = equal | down
            diagonal = (((equal & up) + up) ^ up) | equal
            right = down | ~(diagonal | up) & full
            left = up & diagonal
            if right & top:
                score += 1
            elif left & top:
                score -= 1
                if score < best:
                    best = score
            right, left = right << 1 & full, left << 1 & full
            up, down = left | ~(across | right) & full, right & across
        return best


@dataclass(frozen=True)
class Block:
    """Items that are searched together, known by a key of their own."""

    key: str
    items: dict[object, str] = field(compare=False)


class Finder:
    def __init__(self, items: dict[object, str]) -> None:
        import ahocorasick

        self._patterns: dict[str, Pattern] = {}
        self._ids: dict[str, list] = defaultdict(list)
        places: dict[str, list[tuple[str, int]]] = defaultdict(list)
        for key, text in items.items():
            item = normal(text or "")
            if len(item) >= PIECE_CHARS:
                self._ids[item].append(key)
        for item in self._ids:
            self._patterns[item] = Pattern(item)
            for offset, piece in pieces(item):
                places[piece].append((item, offset))
        self._search = ahocorasick.Automaton()
        for piece, found in places.items():
            self._search.add_word(piece, (len(piece), found))
        self._search.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[object, int]]:
        """(item, edits) of each item that the text holds within the item's budget."""
        if not text or not self._ids:
            return []
        text = normal(text)
        windows: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for end, (length, found) in self._search.iter(text):
            for item, offset in found:
                pattern = self._patterns[item]
                start = end + 1 - length - offset
                if not pattern.budget and not whole_words(text, start, end + 1):
                    continue
                windows[item].append((max(0, start - pattern.budget), start + pattern.length + pattern.budget))
        leaks = []
        for item, spans in windows.items():
            spans.sort()
            joined = [spans[0]]
            for start, end in spans[1:]:
                if start <= joined[-1][1]:
                    joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
                else:
                    joined.append((start, end))
            pattern = self._patterns[item]
            edits = min(pattern.distance(text[a:b]) for a, b in joined)
            if edits <= pattern.budget:
                leaks += [(key, edits) for key in self._ids[item]]
        return leaks


@lru_cache(maxsize=1)
def _finder(block: Block) -> Finder:
    """The finder of a block, built once for each Python process and not for every task."""
    return Finder(block.items)


def _blocks(items: DataFrame) -> Iterator[Block]:
    """The items in blocks of bounded size, each small enough to be sent to every task."""
    kept = items.where(F.col("text").isNotNull()).select("item_id", "text")
    chars = kept.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for i in range(n):
        block = kept.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).collect()
        yield Block(uuid.uuid4().hex, {(row, r["item_id"]): r["text"] for row, r in enumerate(block)})


def too_short(items: DataFrame) -> DataFrame:
    """The rows of ``items`` that are not searched: NULL, empty, or too short to be evidence of a leak."""
    length = F.length(F.trim(F.regexp_replace(F.lower("text"), r"(?U)[\s\x1c-\x1f]+", " ")))
    return items.where(F.coalesce(length, F.lit(0)) < PIECE_CHARS)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits) for each document row and benchmark item that it holds.

    NULL and empty texts match nothing, nor do items that are ``too_short``. An item shorter
    than two pieces must appear unchanged, as whole words. Repeated rows of either table
    give a row each.
    """
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int"

    def search(block: Block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(block)
            for batch in batches:
                found = [(start + i, key[1], edits) for start, texts in slices(batch.column(1))
                         for i, text in enumerate(texts) for key, edits in finder.leaks(text)]
                at, keys, edits = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(keys, item_type), pa.array(edits, pa.int32())],
                    names=["doc_id", "item_id", "edits"])

        return rows.mapInArrow(run, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(items.schema["item_id"].dataType)
    first, *more = [search(block) for block in _blocks(items)]
    for part in more:
        first = first.unionByName(part)
    return first


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no benchmark item, all columns unchanged."""
    at = docs.columns.index("text")

    def clean(rows: DataFrame, block: Block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(block)
            for batch in batches:
                keep = [not finder.leaks(text) for _, texts in slices(batch.column(at)) for text in texts]
                yield batch.filter(pa.array(keep, pa.bool_()))

        return rows.mapInArrow(run, docs.schema)

    for block in _blocks(items):
        docs = clean(docs, block)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with the item and its edits."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
