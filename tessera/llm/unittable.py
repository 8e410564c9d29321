"""Token ids of text units seen before.

Tokenizers never merge across a gap between words, so a word has the same ids wherever
it stands and is encoded once. The table keeps the units met first, up to a limit; later
ones are encoded for the call and forgotten, so memory is bounded and no text is skipped.
Text without spaces makes long units that seldom come again: when the characters and ids
of all units reach a limit of their own, the table starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class _Rows(dict):
    """Unit to row number; asking for an unknown unit gives it the next number."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, unit: str) -> int:
        row = self[unit] = len(self)
        self.new.append(unit)
        return row


class UnitTable:
    """``encode`` gives the ids of many units one after another, and the number of ids of each."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000,
                 max_size: int = 12_000_000) -> None:
        self._encode = encode
        self._limit = limit
        self._max_size = max_size
        self._clear()

    def _clear(self) -> None:
        self._rows = _Rows()
        self._chars = 0
        self._ends = np.zeros(1, np.int64)  # of each row's ids in the pool, after a leading 0
        self._ids = np.empty(0, np.int32)

    def _append_new(self) -> None:
        done = len(self._rows) - len(self._rows.new)
        added, counts = self._encode(self._rows.new)
        self._chars += sum(map(len, self._rows.new))
        used = self._ends[done]
        ends = used + np.cumsum(counts, dtype=np.int64)
        self._rows.new = []
        if len(self._ends) < done + 1 + len(ends):
            self._ends = np.resize(self._ends, 2 * (done + 1 + len(ends)))
        self._ends[done + 1:done + 1 + len(ends)] = ends
        if len(self._ids) < ends[-1]:
            self._ids = np.resize(self._ids, 2 * ends[-1] + 1)
        self._ids[used:ends[-1]] = added

    def ids(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of all units one after another, the number of ids of each unit)."""
        rows = np.fromiter(map(self._rows.__getitem__, units), np.int64, len(units))
        if self._rows.new:
            self._append_new()
        first = self._ends[rows]
        counts = self._ends[rows + 1] - first
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        ids = self._ids[at]
        if self._chars + self._ends[len(self._rows)] > self._max_size:
            self._clear()
        while len(self._rows) > self._limit:
            self._chars -= len(self._rows.popitem()[0])
        return ids, counts


def ids_of_texts(table: UnitTable, units: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """(the ids of all texts one after another, their number for each text) from each text's units."""
    ids, counts = table.ids([unit for text in units for unit in text])
    ends = np.concatenate(([0], np.cumsum(counts)))
    text_ends = ends[np.concatenate(([0], np.cumsum([len(text) for text in units], dtype=np.int64)))]
    return ids, np.diff(text_ends)
